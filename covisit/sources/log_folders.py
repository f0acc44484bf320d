"""Read, write and parse raw logs, stored as one folder of JSON lines per day."""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    date_format,
    lit,
    octet_length,
    regexp_extract,
    replace,
    to_date,
    when,
)

from covisit.functions.once import evaluate_once
from covisit.functions.strict_json import raw_json_value, json_object
from covisit.scratch import write_with_metrics, new_scratch_path
from covisit.settings import DayWindow
from covisit.sources import filesystem
from covisit.sources.text_files import BYTE_ORDER_MARK, write_text

# Daily folder path relative to the log root; each `*` is a placeholder for the date as yyyyMMdd.
FOLDER_TEMPLATE = "*/accesslog_*/"

# Maps the JSON fields used by the recommender to their column names.
LOG_FIELDS = {"userId": "user_id", "cityId": "city_id", "projectId": "project_id"}


class MissingLogFolders(FileNotFoundError):
    """Raised when the log folder for one or more required days is missing."""


@dataclass(frozen=True)
class DailyLogFolders:
    """Reader and writer for the daily log folders under `root`."""

    spark: SparkSession
    root: str
    template: str = FOLDER_TEMPLATE

    def path(self, day: date) -> str:
        """Return the folder path for `day`."""
        return f"{self.root}/{self.template.replace('*', f'{day:%Y%m%d}')}"

    def days(self) -> list[date]:
        """Return the dates that have a log folder, oldest first."""
        paths = filesystem.glob_paths(self.spark, f"{self.root}/{self.template}")
        matches = (re.search(f"{self._pattern}$", path) for path in paths)
        return sorted(date.fromisoformat(match[1]) for match in matches if match)

    def without_lines(self, days: Iterable[date]) -> list[date]:
        """Return the dates in `days` whose folder is missing or has no data."""
        return [
            day
            for day in days
            if not filesystem.has_content(self.spark, self.path(day))
        ]

    def read_lines(self, days: Sequence[date], skip_missing: bool = False) -> DataFrame:
        """Read `(log_date, raw_line)` rows for `days` without listing or opening any other folder."""
        paths = [self.path(day) for day in days]
        missing = [path for path in paths if not filesystem.exists(self.spark, path)]
        if missing and not skip_missing:
            raise MissingLogFolders(", ".join(missing))
        return self._dated(
            self.spark.read.text([path for path in paths if path not in missing])
        )

    def follow_lines(self, max_files_per_batch: int) -> DataFrame:
        """Stream `(log_date, raw_line)` rows from existing and newly arriving files."""
        reader = self.spark.readStream.option("maxFilesPerTrigger", max_files_per_batch)
        return self._dated(
            reader.text(f"{self.root}/{self.template.replace('*', '[0-9]' * 8)}")
        )

    def write_lines(self, lines: DataFrame, extra_days: Iterable[date] = ()) -> None:
        """Write `(log_date, raw_line)` rows to new daily folders; `extra_days` get a folder even if empty.

        The lines are staged once, without a shuffle, and each day's folder is then moved into
        place. The root must be on the same file system as `spark.checkpoint.dir`.
        """
        staging_path = new_scratch_path(self.spark, "log-lines")
        # Readers strip a byte order mark (BOM) at the start of a file; `write_text` preserves it.
        has_bom = col("raw_line").startswith(BYTE_ORDER_MARK)
        _, days_with_bom = write_with_metrics(
            lambda df: df.filter(~has_bom)
            .write.partitionBy("log_date")
            .text(staging_path),
            lines.select("log_date", "raw_line"),
            collect_set(when(has_bom, col("log_date").cast("string"))),
        )
        for day in days_with_bom:
            bom_lines = lines.filter(has_bom & (col("log_date") == day)).selectExpr(
                "raw_line AS line_text"
            )
            write_text(bom_lines, f"{staging_path}/log_date={day}", append=True)
        for folder in filesystem.glob_paths(self.spark, f"{staging_path}/log_date=*"):
            filesystem.move(
                self.spark,
                folder,
                self.path(date.fromisoformat(folder.rpartition("=")[2])),
            )
        for day in extra_days:
            filesystem.make_folder(self.spark, self.path(day))

    @property
    def _pattern(self) -> str:
        escaped_template = re.escape(self.template.rstrip("/"))
        return escaped_template.replace(r"\*", "([0-9]{8})", 1).replace(
            r"\*", r"(?:\1)"
        )

    def _dated(self, lines: DataFrame) -> DataFrame:
        url_pattern = self._pattern.replace(re.escape(" "), "%20")
        date_str = regexp_extract("_metadata.file_path", f"/{url_pattern}/", 1)
        return lines.select(
            to_date(date_str, "yyyyMMdd").alias("log_date"),
            col("value").alias("raw_line"),
        )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse `raw_line`, adding the log fields and an `is_record` flag (true for one complete JSON object).

    Fields are returned as strings regardless of JSON type, and are neither trimmed nor validated.
    """
    parsed = lines.withColumn(
        "record", evaluate_once(json_object(col("raw_line"), list(LOG_FIELDS)))
    )
    fields = (
        raw_json_value("raw_line", field, f"record.{field}").alias(column)
        for field, column in LOG_FIELDS.items()
    )
    return parsed.select(
        *lines.columns, col("record").isNotNull().alias("is_record"), *fields
    )


def extract_log_records(lines: DataFrame) -> DataFrame:
    """Return `(log_date, user_id, city_id, project_id)` for each line that is a valid JSON object."""
    return (
        parse_lines(lines).filter("is_record").select("log_date", *LOG_FIELDS.values())
    )


def summarize_folders(
    lines: DataFrame, window: DayWindow, template: str = FOLDER_TEMPLATE
) -> DataFrame:
    """Return the folder, line count, byte count and `present` flag for each day in `window`."""
    calendar = lines.sparkSession.range(
        1, len(window.days) + 1, numPartitions=1
    ).selectExpr(
        f"date_sub(DATE '{window.last}', int(id) - 1) AS log_date",
        "int(id) AS days_back",
    )
    folder = replace(lit(template), lit("*"), date_format("log_date", "yyyyMMdd"))
    daily_sizes = (
        lines.filter(window.holds())
        .groupBy("log_date")
        .agg(
            count("*").alias("n_lines"),
            F.sum(octet_length("raw_line")).alias("n_bytes"),
        )
    )
    summary = (
        calendar.withColumn("folder", folder)
        .join(daily_sizes, "log_date", "left")
        .fillna(0)
    )
    return summary.withColumn("present", col("n_lines") > 0)
