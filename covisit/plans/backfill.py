"""Backfill recommendations for past run dates, each with its own lookback window."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, count, exists, lit, max_by

from covisit.functions.ids import ITEM_COLUMNS
from covisit.functions.store_format import store_key, store_value
from covisit.operators.hybrid import recommend
from covisit.operators.visits import VISIT_COLUMNS, extract_project_views
from covisit.scratch import materialize, scratch_scope
from covisit.session import run_concurrently, create_small_df
from covisit.settings import DayWindow, Settings
from covisit.sources.key_value import StoreTable
from covisit.sources.log_folders import DailyLogFolders, extract_log_records
from covisit.sources.versioned import VersionedTable

logger = logging.getLogger(__name__)

SNAPSHOT_SCHEMA = "city int, project int, entries array<struct<rec_project: int, jaccard: double, score: double>>"


def backfill(
    log: DataFrame,
    run_dates: Sequence[date],
    output: str,
    settings: Settings = Settings(),
    max_concurrency: int = 3,
) -> DataFrame:
    """Write a recommendation snapshot to `<output>/<run date>` for each date without a committed one.

    The log is scanned once for all dates. Returns the union of all requested snapshots, with a `run_date` column.
    """
    spark = log.sparkSession
    snapshots = {
        day: _get_snapshot_table(spark, output, day) for day in sorted(run_dates)
    }
    pending_dates = [
        day for day, snapshot in snapshots.items() if not snapshot.current()
    ]
    windows = {
        day: DayWindow.before(day, settings.window_days) for day in pending_dates
    }

    def write_snapshot(run_date: date, dated_visits: DataFrame) -> None:
        window = windows[run_date]
        in_window = exists("days", lambda day: day.between(window.first, window.last))
        with scratch_scope(spark):
            visits = materialize(
                dated_visits.filter(in_window).select(*VISIT_COLUMNS), "visits"
            )
            snapshots[run_date].replace(recommend(visits, settings))
        logger.info("snapshot of %s written", run_date)

    if pending_dates:
        scan_window = DayWindow(
            windows[pending_dates[0]].first, windows[pending_dates[-1]].last
        )
        views = extract_project_views(log.filter(scan_window.holds()), "log_date")
        all_visits = materialize(
            views.groupBy(*VISIT_COLUMNS).agg(collect_set("log_date").alias("days")),
            "dated-visits",
        )
        run_concurrently(
            spark,
            *(partial(write_snapshot, day, all_visits) for day in pending_dates),
            at_once=max_concurrency,
        )
    snapshot_dfs = (
        table.read().select(lit(day).alias("run_date"), "*")
        for day, table in snapshots.items()
    )
    return reduce(DataFrame.unionByName, snapshot_dfs)


@dataclass(frozen=True)
class CatchUpResult:
    """The result of a catch-up run.

    `newest` holds each item's latest recommendation list with its `run_date` and `n_runs`.
    `skipped` maps each skipped run date to its missing or empty log folders.
    """

    newest: DataFrame
    skipped: dict[date, list[str]]


def catch_up(
    folders: DailyLogFolders,
    run_dates: Sequence[date],
    output: str,
    settings: Settings = Settings(),
) -> CatchUpResult:
    """Run `backfill` from the log folders and upsert each item's latest list into `<output>/store`.

    A run date is skipped if any day in its window has no log lines; a later call retries it. Only the
    folders needed for pending run dates are read, and lists from later runs are never overwritten.
    """
    spark = folders.spark
    pending_dates = (
        day
        for day in run_dates
        if not _get_snapshot_table(spark, output, day).current()
    )
    windows = {
        day: set(DayWindow.before(day, settings.window_days).days)
        for day in pending_dates
    }
    missing_days = set(folders.without_lines(set().union(*windows.values())))
    skipped = {
        day: [*map(folders.path, sorted(days & missing_days))]
        for day, days in windows.items()
        if days & missing_days
    }
    for day, paths in skipped.items():
        logger.warning("run of %s skipped for lack of %s", day, ", ".join(paths))

    required_days = sorted(
        set().union(*(days for day, days in windows.items() if day not in skipped))
    )
    if runnable_dates := [day for day in run_dates if day not in skipped]:
        recommendations = backfill(
            extract_log_records(folders.read_lines(required_days)),
            runnable_dates,
            output,
            settings,
        )
    else:
        recommendations = create_small_df(
            spark, [], f"run_date date, {SNAPSHOT_SCHEMA}"
        )
    agg_exprs = count("*").cast("int"), F.max("run_date"), max_by("entries", "run_date")
    latest_lists = materialize(
        recommendations.groupBy(*ITEM_COLUMNS)
        .agg(*agg_exprs)
        .toDF(*ITEM_COLUMNS, "n_runs", "run_date", "entries"),
        "newest-lists",
    )
    StoreTable(spark, f"{output}/store").publish(
        latest_lists.select(store_key(), store_value("score"), "run_date")
    )
    return CatchUpResult(latest_lists, skipped)


def _get_snapshot_table(
    spark: SparkSession, output: str, run_date: date
) -> VersionedTable:
    return VersionedTable(spark, f"{output}/{run_date}", SNAPSHOT_SCHEMA)
