"""Incrementally sync a serving store by sending only changed keys."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from covisit.operators.store import expiry_outcomes
from covisit.operators.visits import materialize_visits
from covisit.plans.publishing import COVISIT_STORE_SCHEMA, build_covisit_snapshot
from covisit.scratch import scratch_scope
from covisit.settings import WINDOW_DAYS, DayWindow
from covisit.sources.key_value import Store
from covisit.sources.versioned import VersionedTable

_KEY_VALUE_COLUMNS = ["store_key", "store_value"]


class StoreSync:
    """Writes change sets to `<root>/change_sets` and applies them to one store.

    Each change set is persisted before it is applied. If delivery is interrupted, the next call
    replays it first, so new changes are always computed against the store's actual state.
    """

    def __init__(self, spark: SparkSession, root: str, store: Store):
        self._change_sets = VersionedTable(
            spark, f"{root}/change_sets", COVISIT_STORE_SCHEMA
        )
        self._store = store

    def send_night(
        self, log: DataFrame, run_date: date, window_days: int = WINDOW_DAYS
    ) -> DataFrame:
        """Upsert the run's new or changed co-visit lists and delete the keys of projects with no visits.

        Other applications' keys are preserved. Returns the change set, which is empty on a rerun of the same date.
        """

        def compute_changes(current_state: DataFrame) -> DataFrame:
            visits = materialize_visits(
                log.filter(DayWindow.before(run_date, window_days).holds())
            )
            expired_keys = (
                expiry_outcomes(current_state, visits)
                .filter("outcome = 'expired'")
                .select("store_key")
            )
            upserts = build_covisit_snapshot(visits).join(
                current_state, _KEY_VALUE_COLUMNS, "left_anti"
            )
            return upserts.unionByName(expired_keys, allowMissingColumns=True)

        return self._send(compute_changes, str(run_date))

    def send_table(self, desired_state: DataFrame) -> DataFrame:
        """Sync the store to exactly the key/value pairs in `desired_state` and return the change set."""

        def compute_changes(current_state: DataFrame) -> DataFrame:
            joined = desired_state.join(
                current_state.withColumnRenamed("store_value", "held"),
                "store_key",
                "full",
            )
            return joined.filter("NOT store_value <=> held").withColumn(
                "recs", lit(None)
            )

        return self._send(compute_changes, "table")

    def _send(
        self, compute_changes: Callable[[DataFrame], DataFrame], label_prefix: str
    ) -> DataFrame:
        self._deliver()
        with scratch_scope(self._change_sets.spark):
            change_set = self._change_sets.replace(
                compute_changes(self._store.read()),
                f"{label_prefix}.{uuid.uuid4().hex}",
            )
        self._deliver()
        return change_set

    def _deliver(self) -> None:
        for version in self._change_sets.current():
            if not self._store.ends_with(version.label):
                self._store.merge(self._change_sets.read(), version.label)
