"""Read and write plain UTF-8 text files, with one `line_text` row per line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, monotonically_increasing_id, when

BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"


def read_text(spark: SparkSession, path: str) -> DataFrame:
    """Read lines from a file, a folder of files or a glob pattern."""
    return spark.read.text(path).toDF("line_text")


def write_text(lines: DataFrame, path: str, append: bool = False) -> None:
    """Write lines to a new folder, or `append` to an existing one, so they round-trip through `read_text`.

    Readers strip a byte order mark (BOM) at the start of a file, so if a file's first line starts
    with a BOM, it is escaped by prepending another.
    """
    line = col("line_text")
    flagged = lines.withColumn("opens_file", monotonically_increasing_id() % 2**33 == 0)
    needs_extra_bom = col("opens_file") & line.startswith(BYTE_ORDER_MARK)
    escaped_line = when(needs_extra_bom, concat(lit(BYTE_ORDER_MARK), line)).otherwise(
        line
    )
    flagged.select(escaped_line).write.mode("append" if append else "error").option(
        "maxRecordsPerFile", 0
    ).text(path)
