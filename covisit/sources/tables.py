"""The site's Parquet tables. Schemas are declared explicitly to avoid schema inference."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "access_log": (
        "user_id string, city_id string, project_id string, log_date date, "
        "event_time timestamp, channel string, referrer string"
    ),
    "raw_log_lines": "log_date date, raw_line string",
    "listings": (
        "listing_id bigint, city_id bigint, project_no bigint, title string, price int, "
        "price_type string, features array<double>"
    ),
    "rec_store": "store_key string, store_value string",
    "corpus_lines": "line_id bigint, line_text string",
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read `<folder>/<name>.parquet`, which may be a single file or a folder of files."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{folder}/{name}.parquet")
