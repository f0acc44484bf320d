"""Streaming jobs that update co-visit counts or co-visit lists as views arrive.

Visit history is stored in a bucketed table rather than in one state value per user, so crawlers are
handled as in the batch jobs, and each micro-batch reads only the affected buckets. Every write
carries the batch's label, so a retried batch skips the writes it has already committed.
"""

from __future__ import annotations

from abc import abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamWriter

from covisit.operators.similarity import (
    covisit_lists,
    collect_lists,
    pair_count_changes,
)
from covisit.operators.skew import salted_join
from covisit.operators.visits import VISIT_COLUMNS, extract_project_views
from covisit.plans.publishing import COVISIT_STORE_SCHEMA, build_covisit_payload
from covisit.plans.sliding_window import pair_count_table
from covisit.scratch import materialize
from covisit.sources.versioned import N_BUCKETS, BucketSpec, UpsertTable, VersionedTable
from covisit.streaming.running import StreamJob, idempotent_batch_writer
from covisit.streaming.views import VISIT_SCHEMA


class _VisitStreamJob(StreamJob):
    """Consumes log rows and stores all `visits`, bucketed by `related_by`, the join key for related visits."""

    def __init__(self, spark: SparkSession, root: str, related_by: str, n_buckets: int):
        super().__init__(spark, root)
        self._related_by = related_by
        self.visits = VersionedTable(
            spark, f"{root}/visits", VISIT_SCHEMA, BucketSpec(related_by, n_buckets)
        )

    @abstractmethod
    def _apply(self, visit_changes: DataFrame, label: str) -> None:
        """Update the output from a batch's new visits (`change` = 1) and related existing visits (`change` = 0)."""

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        return extract_project_views(stream).writeStream.foreachBatch(
            idempotent_batch_writer(self.visits, self._absorb)
        )

    def _absorb(self, views: DataFrame, label: str) -> None:
        """Process a micro-batch. Visits are committed last so that a retry identifies the same visits as new."""
        batch_visits = materialize(views.distinct(), "arriving-visits")
        affected_keys = materialize(
            batch_visits.select(self._related_by).distinct(), "touched"
        )
        existing_visits = salted_join(
            self.visits.read(near=batch_visits),
            affected_keys,
            [self._related_by],
            "left_semi",
        )
        visit_changes = materialize(
            existing_visits.selectExpr("*", "0 AS change")
            .unionByName(batch_visits.selectExpr("*", "1 AS change"))
            .groupBy(*VISIT_COLUMNS)
            .agg(F.min("change").alias("change")),
            "moves",
        )
        self._apply(visit_changes, label)
        self.visits.merge(visit_changes.filter("change = 1"), label)


class PairCountJob(_VisitStreamJob):
    """Consumes log rows and maintains the number of shared users for each item pair."""

    def __init__(self, spark: SparkSession, root: str, n_buckets: int = N_BUCKETS):
        super().__init__(spark, root, "user_id", n_buckets)
        self._pairs = pair_count_table(spark, f"{root}/pair_counts", n_buckets)

    def _apply(self, visit_changes: DataFrame, label: str) -> None:
        if not self._pairs.ends_with(label):
            self._pairs.merge(pair_count_changes(visit_changes), label)

    def result(self) -> DataFrame:
        return self._pairs.read()


class StoreRefreshJob(_VisitStreamJob):
    """Consumes log rows and upserts each co-visit list whose order or scores change.

    One new visitor to a project changes the scores of all its co-visited projects, which can span the
    whole city if there is a crawler. So instead of storing pairs, the job re-ranks each affected city
    from its visits. The store is seeded from `initial`; `recs` is null until the job writes the key.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        initial: DataFrame,
        n_buckets: int = N_BUCKETS,
    ):
        super().__init__(spark, root, "city", n_buckets)
        city_buckets = BucketSpec(
            "substring_index(store_key, '^', 2)", n_buckets, rebalanced=False
        )
        self._store = UpsertTable(
            spark, f"{root}/store", COVISIT_STORE_SCHEMA, ["store_key"], city_buckets
        )
        self._initial = initial

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        if not self._store.current():
            self._store.replace(self._initial.withColumn("recs", lit(None)))
        return super()._writer(stream)

    def _apply(self, visit_changes: DataFrame, label: str) -> None:
        if not self._store.ends_with(label):
            payload = materialize(
                build_covisit_payload(collect_lists(covisit_lists(visit_changes))),
                "fresh-lists",
            )
            published = self._store.read(near=payload).filter("recs IS NOT NULL")
            self._store.merge(
                payload.join(published, ["store_key", "store_value"], "left_anti"),
                label,
            )

    def result(self) -> DataFrame:
        return self._store.read()
