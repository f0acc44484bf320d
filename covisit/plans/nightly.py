"""The nightly job: read recent log folders, train, rank, and publish recommendations."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, count, lit, sort_array, when

from covisit.functions.store_format import store_key, store_value
from covisit.operators.hybrid import Recommender
from covisit.operators.similarity import partner_counts
from covisit.operators.skew import range_bucket
from covisit.operators.visits import (
    ACCEPTED,
    OTHER_TYPE,
    REJECTION_REASONS,
    VISIT_COLUMNS,
)
from covisit.plans.ingest import BLANK, MALFORMED, classify_lines
from covisit.plans.models import ModelStore
from covisit.scratch import materialize, scratch_scope
from covisit.session import run_concurrently, create_small_df
from covisit.settings import DayWindow, Settings
from covisit.sources.key_value import StoreTable
from covisit.sources.log_folders import DailyLogFolders
from covisit.sources.versioned import UpsertTable

logger = logging.getLogger(__name__)

_STATUSES_BY_COUNT_COLUMN = {
    "blank_rows": [BLANK],
    "malformed_rows": [MALFORMED],
    "other_rows": [OTHER_TYPE],
    "visit_rows": [ACCEPTED],
    "rejected_rows": list(REJECTION_REASONS.values()),
}
COUNT_COLUMNS = [
    "log_rows",
    *_STATUSES_BY_COUNT_COLUMN,
    "n_user_items",
    "n_users",
    "n_items",
    "similarity_entries",
    "n_lists",
]


@dataclass(frozen=True)
class NightlyRunResult:
    """The result of a nightly run: the updated `store`, the run's recommendations and its counts."""

    store: DataFrame
    recommendations: DataFrame
    counts: dict[str, int]


def aggregate_log_rows(classified_log: DataFrame) -> DataFrame:
    """Aggregate the log to one row per visit and per non-accepted status; sum `n_rows` by status for row counts.

    This is the run's only scan of the log: the visits and all counts are derived from the result. As in
    `materialize_visits`, visits are clustered by user and city.
    """
    grouped = classified_log.groupBy(
        "user_id", "city", range_bucket("project"), "status"
    ).agg(sort_array(collect_set("project")).alias("run"), count("*").alias("n_rows"))
    visits = grouped.selectExpr("*", "posexplode_outer(run) AS (at, project)")
    return materialize(
        visits.selectExpr("status", *VISIT_COLUMNS, "if(at > 0, 0, n_rows) AS n_rows"),
        "tally",
    )


def extract_visits(aggregated_log: DataFrame) -> DataFrame:
    """Return the distinct visits from the output of `aggregate_log_rows`."""
    return aggregated_log.filter(col("status") == ACCEPTED).select(*VISIT_COLUMNS)


def compute_run_counts(aggregated_log: DataFrame) -> DataFrame:
    """Return a single row with the `COUNT_COLUMNS` metrics used to monitor a run."""
    visits = extract_visits(aggregated_log)
    status_counts = (
        when(col("status").isin(statuses), col("n_rows")).alias(name)
        for name, statuses in _STATUSES_BY_COUNT_COLUMN.items()
    )
    partial_counts = aggregated_log.select(
        col("n_rows").alias("log_rows"), *status_counts
    )
    for counts_df in (
        visits.groupBy("user_id").agg(
            count("*").alias("n_user_items"), lit(1).alias("n_users")
        ),
        visits.select("city", "project").distinct().selectExpr("1 AS n_items"),
        partner_counts(visits).selectExpr(
            "partners AS similarity_entries", "1 AS n_lists"
        ),
    ):
        partial_counts = partial_counts.unionByName(counts_df, allowMissingColumns=True)
    return partial_counts.selectExpr(
        *(f"coalesce(sum({name}), 0) AS {name}" for name in COUNT_COLUMNS)
    )


def run_nightly(
    folders: DailyLogFolders,
    run_date: date,
    output: str,
    settings: Settings = Settings(),
    skip_missing: bool = False,
) -> NightlyRunResult:
    """Read the log folders in the run's lookback window and call `train_and_publish`.

    A missing daily folder fails the run before anything is written, unless `skip_missing` is set.
    """
    days = DayWindow.before(run_date, settings.window_days).days
    return train_and_publish(
        classify_lines(folders.read_lines(days, skip_missing)),
        run_date,
        output,
        settings,
    )


def train_and_publish(
    classified_log: DataFrame,
    run_date: date,
    output: str,
    settings: Settings = Settings(),
) -> NightlyRunResult:
    """Train and publish recommendations from the window's log rows, which must have a `status` column.

    Under `output`, saves the model to `model`, upserts recommendations into `store`, and records counts
    in `runs`. Keys from other runs are retained until a later run overwrites them or they expire.
    Rerunning a date is idempotent.
    """
    spark = classified_log.sparkSession
    with scratch_scope(spark) as retain:
        aggregated_log = aggregate_log_rows(classified_log)
        visits = extract_visits(aggregated_log)
        recommender, counts = run_concurrently(
            spark,
            lambda: Recommender.train(visits, settings),
            lambda: compute_run_counts(aggregated_log).first(),
        )
        recommendations, _ = run_concurrently(
            spark,
            lambda: retain(recommender.recommendations(), "recommendations"),
            lambda: ModelStore(spark, f"{output}/model").save_for_fold_in(
                visits, recommender.model
            ),
        )

    store = StoreTable(spark, f"{output}/store")
    run_date_column = lit(run_date).alias("run_date")
    store.publish(
        recommendations.select(store_key(), store_value("score"), run_date_column),
        str(run_date),
    )
    schema = ", ".join(["run_date date", *(f"{name} bigint" for name in COUNT_COLUMNS)])
    runs_table = UpsertTable(spark, f"{output}/runs", schema, ["run_date"])
    runs_table.merge(
        create_small_df(spark, [(run_date, *counts)], schema), str(run_date)
    )
    logger.info("run of %s published: %s", run_date, counts)
    return NightlyRunResult(store.read(), recommendations, counts.asDict())
