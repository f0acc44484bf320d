"""Ingest raw log folders into a table of validated views, with audit counts covering every line."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, when

from covisit.operators.visits import (
    ACCEPTED,
    REJECTION_REASONS,
    VISIT_COLUMNS,
    with_status,
)
from covisit.scratch import materialize
from covisit.session import run_concurrently
from covisit.sources.log_folders import DailyLogFolders, parse_lines
from covisit.sources.versioned import DailyTable

BLANK = "blank"
MALFORMED = "malformed"
# Statuses that need manual review; blank lines and other project types are expected.
QUARANTINE_STATUSES = [MALFORMED, *REJECTION_REASONS.values()]


def classify_lines(lines: DataFrame) -> DataFrame:
    """Return each line's `log_date` and `status`, plus view columns if accepted or `raw_line` if quarantined."""
    is_blank = col("raw_line").rlike(r"\A[ \t]*\z")
    status = (
        when(col("is_record"), col("status")).when(is_blank, BLANK).otherwise(MALFORMED)
    )
    quarantined_line = when(col("status").isin(QUARANTINE_STATUSES), col("raw_line"))
    classified = with_status(parse_lines(lines)).withColumn("status", status)
    return classified.select(
        "log_date", "status", *VISIT_COLUMNS, quarantined_line.alias("raw_line")
    )


class IngestTables:
    """The daily tables under `root`: `views`, `quarantine` and `ledger` (line counts per status)."""

    def __init__(self, spark: SparkSession, root: str):
        self.views = DailyTable(
            spark,
            f"{root}/views",
            "log_date date, user_id string, city int, project int",
        )
        self.quarantine = DailyTable(
            spark, f"{root}/quarantine", "log_date date, status string, raw_line string"
        )
        self.ledger = DailyTable(
            spark, f"{root}/ledger", "log_date date, status string, n_lines bigint"
        )

    def load(
        self, folders: DailyLogFolders, days: Sequence[date] | None = None
    ) -> None:
        """Load the given days, or all days by default. Reloading a day overwrites only that day.

        The ledger is written last, so any day it lists is complete in the other two tables.
        """
        days = folders.days() if days is None else days
        lines = materialize(
            classify_lines(folders.read_lines(days)), "classified-lines"
        )
        status = col("status")
        run_concurrently(
            folders.spark,
            lambda: self.views.replace_days(lines.filter(status == ACCEPTED), days),
            lambda: self.quarantine.replace_days(
                lines.filter(status.isin(QUARANTINE_STATUSES)), days
            ),
        )
        self.ledger.replace_days(
            lines.groupBy("log_date", "status").agg(count("*").alias("n_lines")), days
        )
