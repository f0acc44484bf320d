"""Streaming jobs that append incoming log lines or views to a table with exactly-once semantics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter

from covisit.functions.ids import ITEM_COLUMNS
from covisit.operators.skew import salted_join
from covisit.operators.store import first_recommendations
from covisit.operators.visits import (
    ACCEPTED,
    VISIT_COLUMNS,
    distinct_visits,
    extract_project_views,
)
from covisit.plans.ingest import QUARANTINE_STATUSES, classify_lines
from covisit.scratch import materialize
from covisit.sources.versioned import VersionedTable
from covisit.streaming.running import StreamJob, idempotent_batch_writer

VISIT_SCHEMA = "user_id string, city int, project int"


class LogIngestJob(StreamJob):
    """Consumes `(log_date, raw_line)` rows, storing accepted views and quarantining invalid lines.

    Both go to one table partitioned by date and status, so each line is parsed once and one commit
    covers both.
    """

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        classified = classify_lines(stream).filter(
            col("status").isin(ACCEPTED, *QUARANTINE_STATUSES)
        )
        return (
            classified.writeStream.format("parquet")
            .partitionBy("log_date", "status")
            .option("path", self._path)
        )

    @property
    def _path(self) -> str:
        return f"{self.root}/lines"

    def _lines(self) -> DataFrame:
        schema = f"{VISIT_SCHEMA}, raw_line string, log_date date, status string"
        return self.spark.read.schema(schema).parquet(self._path)

    def result(self) -> DataFrame:
        return (
            self._lines()
            .filter(col("status") == ACCEPTED)
            .select("log_date", *VISIT_COLUMNS)
        )

    def quarantine(self) -> DataFrame:
        """Return the quarantined lines, unmodified, with their date and status."""
        return (
            self._lines()
            .filter(col("status") != ACCEPTED)
            .select("log_date", "status", "raw_line")
        )


class DistinctVisitsJob(StreamJob):
    """Consumes log rows and appends each visit when first seen, dropping duplicates however late they arrive."""

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        return (
            distinct_visits(stream)
            .writeStream.format("parquet")
            .option("path", f"{self.root}/visits")
        )

    def result(self) -> DataFrame:
        return self.spark.read.schema(VISIT_SCHEMA).parquet(f"{self.root}/visits")


class StoreLookupJob(StreamJob):
    """Consumes log rows and appends each view, enriched with its top recommendation from `store`."""

    def __init__(self, spark: SparkSession, root: str, store: DataFrame):
        super().__init__(spark, root)
        schema = "user_id string, event_time timestamp, city int, project int, has_key boolean, top_project string"
        self._table = VersionedTable(spark, f"{root}/views", schema)
        self._store = store

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        # Parse the store's JSON once at startup, not once per view or batch.
        top_recs = materialize(
            first_recommendations(self._store), "first-recommendations"
        )

        def enrich_batch(views: DataFrame, label: str) -> None:
            self._table.append(
                salted_join(views, top_recs, ITEM_COLUMNS, "left").fillna(
                    {"has_key": False}
                ),
                label,
            )

        return extract_project_views(stream, "event_time").writeStream.foreachBatch(
            idempotent_batch_writer(self._table, enrich_batch)
        )

    def result(self) -> DataFrame:
        return self._table.read()
