"""Tokenization and word counts for batch or streaming DataFrames with a `line_text` column."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, explode, posexplode

from covisit.functions.words import split_words


def words(lines: DataFrame) -> DataFrame:
    """Split lines into one row per `word` occurrence."""
    return lines.select(explode(split_words(col("line_text"))).alias("word"))


def explode_words(lines: DataFrame) -> DataFrame:
    """Return one row per word occurrence, with its `line_id` and 1-based position `word_no`."""
    indexed_words = lines.select(
        "line_id", posexplode(split_words(col("line_text"))).alias("at", "word")
    )
    return indexed_words.selectExpr("line_id", "at + 1 AS word_no", "word")


def word_counts(lines: DataFrame) -> DataFrame:
    """Return each `word` with its count `n`. Frequent words are partially aggregated before the shuffle."""
    return words(lines).groupBy("word").agg(count("*").alias("n"))


def count_lines_containing(
    lines: DataFrame, search_terms: Mapping[str, str]
) -> DataFrame:
    """Return one row with `n_lines` and, for each named search term, the number of lines containing it."""
    match_counts = (
        count_if(col("line_text").contains(term)).alias(name)
        for name, term in search_terms.items()
    )
    return lines.agg(count("*").alias("n_lines"), *match_counts)
