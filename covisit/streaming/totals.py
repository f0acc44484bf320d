"""Streaming aggregations. Spark keeps running totals as state, and each batch upserts those that changed."""

from __future__ import annotations

from abc import abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.streaming import DataStreamWriter

from covisit.operators.text import word_counts
from covisit.operators.visits import extract_project_views
from covisit.sources.versioned import UpsertTable
from covisit.streaming.running import StreamJob, idempotent_batch_writer


class _AggregationJob(StreamJob):
    schema: str
    keys: tuple[str, ...]

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self._table = UpsertTable(spark, f"{root}/totals", self.schema, self.keys)

    @abstractmethod
    def _totals(self, stream: DataFrame) -> DataFrame:
        """Return the streaming aggregation to maintain."""

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        upsert_batch = idempotent_batch_writer(self._table, self._table.merge)
        return (
            self._totals(stream)
            .writeStream.outputMode("update")
            .foreachBatch(upsert_batch)
        )

    def result(self) -> DataFrame:
        return self._table.read()


class WordCountJob(_AggregationJob):
    """Consumes text lines and maintains running word counts."""

    schema = "word string, n bigint"
    keys = ("word",)

    def _totals(self, stream: DataFrame) -> DataFrame:
        return word_counts(stream)


class HourlyTrafficJob(_AggregationJob):
    """Consumes log rows and maintains exact counts of views, distinct users and distinct items per city and UTC hour.

    There is no watermark, so late rows always update their hour. Each user or item in an hour has
    its own state row, so a busy hour never produces a single large state value.
    """

    schema = (
        "hour_start timestamp, city int, n_views bigint, n_users bigint, n_items bigint"
    )
    keys = ("hour_start", "city")

    def _totals(self, stream: DataFrame) -> DataFrame:
        hour_start_expr = "timestamp_micros(unix_micros(event_time) - pmod(unix_micros(event_time), 3600000000))"
        timestamped_views = extract_project_views(
            stream.filter("event_time IS NOT NULL"), "event_time"
        )
        views = timestamped_views.withColumn("hour_start", expr(hour_start_expr))
        distinct_users_and_items = (
            views.selectExpr(
                *self.keys,
                "stack(2, 'users', user_id, 'items', string(project)) AS (kind, id)",
            )
            .distinct()
            .drop("id")
        )
        count_exprs = (
            expr(f"count_if(kind = '{kind}') AS n_{kind}")
            for kind in ("views", "users", "items")
        )
        events = views.selectExpr(*self.keys, "'views' AS kind").unionByName(
            distinct_users_and_items
        )
        return events.groupBy(*self.keys).agg(*count_exprs)
