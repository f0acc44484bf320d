"""Incrementally maintain visits and pair counts over a sliding window, one day of logs at a time."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, lit, when

from covisit.functions.ids import ITEM_COLUMNS
from covisit.operators.baskets import count_common_users, find_large_baskets
from covisit.operators.similarity import PAIR, pair_count_changes
from covisit.operators.skew import salted_join
from covisit.operators.visits import VISIT_COLUMNS, extract_project_views
from covisit.scratch import materialize
from covisit.settings import WINDOW_DAYS, DayWindow
from covisit.sources.versioned import N_BUCKETS, BucketSpec, CountTable, VersionedTable


def pair_count_table(
    spark: SparkSession, root: str, n_buckets: int = N_BUCKETS
) -> CountTable:
    """Return the table at `root` that stores `n_common` per item pair, bucketed by pair."""
    schema = ", ".join([*(f"{key} int" for key in PAIR), "n_common bigint"])
    return CountTable(
        spark,
        root,
        schema,
        PAIR,
        BucketSpec(", ".join(PAIR), n_buckets, rebalanced=False),
    )


class VisitWindow:
    """A persisted sliding window of visits, each with the `last_date` on which it was seen."""

    def __init__(self, spark: SparkSession, root: str, days: int = WINDOW_DAYS):
        self.visits = VersionedTable(
            spark,
            f"{root}/visits",
            "user_id string, city int, project int, last_date date",
        )
        self._days = days

    def start(self, log: DataFrame, end_date: date) -> DataFrame:
        """Save the full window ending on `end_date` and return its visits."""
        views = extract_project_views(
            log.filter(DayWindow.ending(end_date, self._days).holds()), "log_date"
        )
        return self.visits.replace(
            views.groupBy(*VISIT_COLUMNS).agg(F.max("log_date").alias("last_date")),
            str(end_date),
        )

    def advance(self, log: DataFrame, day: date) -> DataFrame:
        """Upsert the next day's visits and drop expired ones. Rerunning the same day leaves the table unchanged.

        Returns the existing and incoming visits with their `last_date` and an `outcome`:
        `inserted`, `updated`, `kept` or `expired`.
        """
        merged = self._merged(log, day)
        self._save(merged, day)
        return merged

    def _merged(self, log: DataFrame, day: date) -> DataFrame:
        saved_end_dates = [
            date.fromisoformat(version.label) for version in self.visits.current()
        ]
        if saved_end_dates not in ([day], [day - timedelta(1)]):
            raise ValueError(
                f"{day} does not follow the saved window, which ends on {saved_end_dates or 'no day'}"
            )
        incoming_views = extract_project_views(
            log.filter(col("log_date") == day)
        ).withColumn("arrived", lit(day))
        outcome = (
            when(col("saved").isNull(), "inserted")
            .when(col("arrived").isNotNull(), "updated")
            .when(col("saved") < DayWindow.ending(day, self._days).first, "expired")
            .otherwise("kept")
        )
        merged = (
            self.visits.read()
            .unionByName(incoming_views, allowMissingColumns=True)
            .groupBy(*VISIT_COLUMNS)
            .agg(F.max("last_date").alias("saved"), F.max("arrived").alias("arrived"))
            .select(
                *VISIT_COLUMNS,
                greatest("saved", "arrived").alias("last_date"),
                outcome.alias("outcome"),
            )
        )
        return materialize(merged, "merged-visits")

    def _save(self, merged: DataFrame, day: date) -> None:
        if self.visits.current()[-1].label != str(day):
            self.visits.replace(merged.filter("outcome != 'expired'"), str(day))


class PairCountWindow(VisitWindow):
    """A visit window that also maintains the number of common users for each item pair."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        days: int = WINDOW_DAYS,
        n_buckets: int = N_BUCKETS,
    ):
        super().__init__(spark, root, days)
        self.pair_counts = pair_count_table(spark, f"{root}/pair_counts", n_buckets)

    def start(self, log: DataFrame, end_date: date) -> DataFrame:
        visits = super().start(log, end_date)
        self.pair_counts.replace(
            count_common_users(visits, ITEM_COLUMNS, [], find_large_baskets(visits)),
            "start",
        )
        return visits

    def advance(self, log: DataFrame, day: date) -> DataFrame:
        """Advance both tables by one day, generating pairs only for inserted or expired visits.

        Returns the changed pairs with `n_before` and `n_after`. The visits are saved last,
        so a run that fails between the two writes is safe to retry.
        """
        merged = self._merged(log, day)
        if self.pair_counts.current()[-1].label != str(day):
            delta_expr = "CASE outcome WHEN 'inserted' THEN 1 WHEN 'expired' THEN -1 ELSE 0 END AS change"
            visit_deltas = merged.selectExpr(*VISIT_COLUMNS, delta_expr)
            affected_users = (
                visit_deltas.filter("change != 0").select("user_id").distinct()
            )
            affected_user_visits = materialize(
                salted_join(visit_deltas, affected_users, ["user_id"], "left_semi"),
                "moves",
            )
            self.pair_counts.merge(pair_count_changes(affected_user_visits), str(day))
        self._save(merged, day)
        return self._latest_changes()

    def _latest_changes(self) -> DataFrame:
        """Return the pair counts before and after the latest delta.

        Scans only the buckets containing changed pairs and aggregates only those pairs.
        """
        table = self.pair_counts
        latest_delta = next(version for version in table.history() if not version.whole)
        changes = table.scan([latest_delta]).withColumnRenamed("n_common", "change")
        return (
            table.scan(table.current(), near=changes)
            .join(changes, PAIR, "left_semi")
            .unionByName(changes, allowMissingColumns=True)
            .groupBy(*PAIR)
            .agg(
                F.sum("change").alias("change"),
                expr("coalesce(sum(n_common), 0) AS n_after"),
            )
            .selectExpr(*PAIR, "n_after - change AS n_before", "n_after")
        )
