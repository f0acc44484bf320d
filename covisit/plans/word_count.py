"""Word count job that reads text files and writes `word:count` lines."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat_ws, left, length, substring_index

from covisit.operators.text import word_counts
from covisit.sources import filesystem
from covisit.sources.text_files import read_text, write_text


def counts_path(output: str) -> str:
    """Return the directory from which consumers read the latest run's text files."""
    return f"{output}/counts"


def run_word_count(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Count the words in the files at `source` and replace `<output>/counts` with the result.

    Output is written to a staging directory and then moved into place, so readers never see a
    partial write. The previous output is archived under `<output>/_earlier`.

    Returns `(word, n, output_line)` read back from the output. Words may contain colons, so each
    line is split on its last colon.
    """
    run_id = uuid.uuid4().hex
    target_path = counts_path(output)
    lines = word_counts(read_text(spark, source)).select(
        concat_ws(":", "word", "n").alias("line_text")
    )
    write_text(lines, f"{output}/_incoming/{run_id}")
    if filesystem.exists(spark, target_path):
        filesystem.move(spark, target_path, f"{output}/_earlier/{run_id}")
    filesystem.move(spark, f"{output}/_incoming/{run_id}", target_path)

    count = substring_index("output_line", ":", -1)
    word = left("output_line", length("output_line") - length(count) - 1)
    output_lines = read_text(spark, target_path).toDF("output_line")
    return output_lines.select(
        word.alias("word"), count.cast("bigint").alias("n"), "output_line"
    )
