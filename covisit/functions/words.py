"""Tokenization for the word count job."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import rtrim, split, when


def split_words(line: Column) -> Column:
    """Split a line on single spaces, dropping trailing empty tokens.

    Leading and consecutive spaces produce empty tokens. An empty line yields one empty token, and a
    line of only spaces yields null. Other whitespace is not a delimiter.
    """
    trimmed = rtrim(line)
    return when((line == "") | (trimmed != ""), split(trimmed, " "))
