"""Command-line interface with one subcommand per job."""

from __future__ import annotations

import argparse
import hashlib
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from covisit import queries
from covisit.operators.visits import extract_project_views
from covisit.plans.backfill import catch_up
from covisit.plans.incremental import measure_model_staleness, run_incremental
from covisit.plans.ingest import IngestTables
from covisit.plans.nightly import run_nightly
from covisit.plans.publishing import expire_stale_keys
from covisit.plans.store_sync import StoreSync
from covisit.plans.word_count import counts_path, run_word_count
from covisit.session import build_session
from covisit.settings import (
    FACTOR_RANK,
    LIST_LENGTH,
    SIMILARITIES,
    WINDOW_DAYS,
    DayWindow,
    Settings,
)
from covisit.sources.key_value import ServerStore, StoreTable, redis_connector
from covisit.sources.log_folders import (
    FOLDER_TEMPLATE,
    DailyLogFolders,
    MissingLogFolders,
    summarize_folders,
    extract_log_records,
)
from covisit.streaming.views import LogIngestJob

_DATE_ARGUMENT = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}
_OPTIONS = {
    "--log-root": {"required": True, "help": "folder that holds the daily log folders"},
    "--folder-template": {
        "default": FOLDER_TEMPLATE,
        "help": "a day's folder; each star is the day as yyyyMMdd",
    },
    "--tables": {
        "required": True,
        "help": "folder that holds access_log.parquet and the other tables",
    },
    "--input": {"required": True, "help": "text file, folder or glob"},
    "--output": {"required": True, "help": "folder for the results"},
    "--store": {
        "required": True,
        "help": "the key/value table, such as <nightly output>/store",
    },
    "--model": {
        "required": True,
        "help": "the saved model, such as <nightly output>/model",
    },
    "--url": {
        "required": True,
        "help": "the Redis server, such as redis://host:6379/0",
    },
    "--run-date": {
        "required": True,
        "help": "the run uses the days before this one",
        **_DATE_ARGUMENT,
    },
    "--run-dates": {
        "required": True,
        "nargs": 2,
        "help": "first and last run date",
        **_DATE_ARGUMENT,
    },
    "--days": {
        "nargs": "+",
        "help": "the days to load (default: all)",
        **_DATE_ARGUMENT,
    },
    "--skip-missing": {
        "action": "store_true",
        "help": "go on although some days have no folder",
    },
    "--window-days": {
        "type": int,
        "default": WINDOW_DAYS,
        "help": "days of log per run",
    },
    "--rank": {"type": int, "default": FACTOR_RANK, "help": "factors per project"},
    "--list-length": {
        "type": int,
        "default": LIST_LENGTH,
        "help": "recommendations per project",
    },
    "--similarity": {
        "choices": SIMILARITIES,
        "default": "dot",
        "help": "how factors are compared",
    },
    "--files-per-batch": {
        "type": int,
        "default": 1000,
        "help": "most files to take at a time",
    },
    "--every": {
        "metavar": "INTERVAL",
        "help": "keep running, such as '1 minute' (default: stop when caught up)",
    },
    "name": {
        "choices": sorted(queries.get_queries_by_name()),
        "metavar": "name",
        "help": "one of: %(choices)s",
    },
}
_LOG_OPTIONS = ("--log-root", "--folder-template")
_RANKING_OPTIONS = ("--window-days", "--list-length", "--similarity")
_SETTINGS_OPTIONS = (*_RANKING_OPTIONS, "--rank")


def _folders(spark: SparkSession, args: argparse.Namespace) -> DailyLogFolders:
    return DailyLogFolders(spark, args.log_root, args.folder_template)


def _read_window_log(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return extract_log_records(
        _folders(spark, args).read_lines(
            DayWindow.before(args.run_date, args.window_days).days
        )
    )


def _build_settings(args: argparse.Namespace) -> Settings:
    return Settings(
        **{
            field.name: getattr(args, field.name, field.default)
            for field in fields(Settings)
        }
    )


def _audit_log(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print the log volume for each day in a run's window."""
    window = DayWindow.before(args.run_date, args.window_days)
    lines = _folders(spark, args).read_lines(window.days, skip_missing=True)
    for row in sorted(summarize_folders(lines, window, args.folder_template).collect()):
        print(json.dumps(row.asDict(), default=str))


def _nightly(spark: SparkSession, args: argparse.Namespace) -> None:
    """Train on the days before a run date and publish the recommendations."""
    run = run_nightly(
        _folders(spark, args),
        args.run_date,
        args.output,
        _build_settings(args),
        args.skip_missing,
    )
    print(json.dumps(run.counts))


def _refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish recommendations for a run date from a saved nightly model, without retraining."""
    run_incremental(
        _read_window_log(spark, args),
        args.run_date,
        args.model,
        args.output,
        _build_settings(args),
    )


def _staleness(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print how well a saved model fits each run date's visits, compared with a retrained model."""
    run_dates = DayWindow(*args.run_dates)
    days = DayWindow.before(
        run_dates.last, args.window_days + len(run_dates.days) - 1
    ).days
    log = extract_log_records(_folders(spark, args).read_lines(days))
    for row in measure_model_staleness(
        log, run_dates, args.model, _build_settings(args)
    ).collect():
        print(json.dumps(row.asDict(), default=str))


def _backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    """Backfill and publish recommendations for past run dates. Skip and print dates with missing log folders."""
    skipped = catch_up(
        _folders(spark, args),
        DayWindow(*args.run_dates).days,
        args.output,
        _build_settings(args),
    ).skipped
    for run_date, missing in skipped.items():
        print(json.dumps({"skipped": str(run_date), "missing": missing}))


def _expire(spark: SparkSession, args: argparse.Namespace) -> None:
    """Expire the recommendation lists of projects with no visits in a run's window."""
    outcomes = expire_stale_keys(
        StoreTable(spark, args.store),
        extract_project_views(_read_window_log(spark, args)),
    )
    print(json.dumps(dict(outcomes.groupBy("outcome").count().collect())))


def _create_store_sync(spark: SparkSession, root: str, url: str) -> StoreSync:
    """Create a sync with a per-server state directory under `root`. The URL is hashed as it may contain a password."""
    state_dir = f"{root}/_servers/{hashlib.sha256(url.encode()).hexdigest()[:16]}"
    return StoreSync(
        spark,
        state_dir,
        ServerStore(redis_connector(url), StoreTable(spark, f"{state_dir}/sent")),
    )


def _print_changes(changes: DataFrame) -> None:
    counts = changes.selectExpr(
        "count(store_value) AS `set`", "count_if(store_value IS NULL) AS deleted"
    )
    print(json.dumps(counts.first().asDict()))


def _send(spark: SparkSession, args: argparse.Namespace) -> None:
    """Sync the key/value table to Redis, sending only keys set or expired since the last send."""
    _print_changes(
        _create_store_sync(spark, args.store, args.url).send_table(
            StoreTable(spark, args.store).read()
        )
    )


def _sync(spark: SparkSession, args: argparse.Namespace) -> None:
    """Upsert a run's new or changed co-visit lists into Redis and delete expired keys."""
    sync = _create_store_sync(spark, args.output, args.url)
    _print_changes(
        sync.send_night(_read_window_log(spark, args), args.run_date, args.window_days)
    )


def _ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load log folders into clean and quarantine tables."""
    IngestTables(spark, args.output).load(_folders(spark, args), args.days)


def _follow_log(spark: SparkSession, args: argparse.Namespace) -> None:
    """Stream new log files and append their page views to a table."""
    trigger = {"processingTime": args.every} if args.every else {"availableNow": True}
    lines = _folders(spark, args).follow_lines(args.files_per_batch)
    LogIngestJob(spark, args.output).start(lines, **trigger).awaitTermination()


def _word_count(spark: SparkSession, args: argparse.Namespace) -> None:
    """Count words in text files and print the path of the word:count output."""
    run_word_count(spark, args.input, args.output)
    print(counts_path(args.output))


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the result of a predefined query to a new Parquet folder."""
    queries.get_queries_by_name()[args.name](spark, args.tables).write.parquet(
        args.output
    )


_COMMANDS: dict[
    str, tuple[Callable[[SparkSession, argparse.Namespace], None], Sequence[str]]
] = {
    "audit-log": (_audit_log, ["--run-date", *_LOG_OPTIONS, "--window-days"]),
    "nightly": (
        _nightly,
        ["--run-date", *_LOG_OPTIONS, "--output", "--skip-missing", *_SETTINGS_OPTIONS],
    ),
    "refresh": (
        _refresh,
        ["--run-date", *_LOG_OPTIONS, "--model", "--output", *_RANKING_OPTIONS],
    ),
    "staleness": (
        _staleness,
        ["--run-dates", *_LOG_OPTIONS, "--model", "--window-days", "--rank"],
    ),
    "backfill": (
        _backfill,
        ["--run-dates", *_LOG_OPTIONS, "--output", *_SETTINGS_OPTIONS],
    ),
    "expire": (_expire, ["--run-date", *_LOG_OPTIONS, "--store", "--window-days"]),
    "send": (_send, ["--store", "--url"]),
    "sync": (
        _sync,
        ["--run-date", *_LOG_OPTIONS, "--output", "--url", "--window-days"],
    ),
    "ingest": (_ingest, [*_LOG_OPTIONS, "--output", "--days"]),
    "follow-log": (
        _follow_log,
        [*_LOG_OPTIONS, "--output", "--files-per-batch", "--every"],
    ),
    "word-count": (_word_count, ["--input", "--output"]),
    "query": (_query, ["name", "--tables", "--output"]),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected job."""
    parser = argparse.ArgumentParser(
        prog="covisit", description="Project-to-project recommendations on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    for name, (job, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
    args = parser.parse_args(argv)

    logging.basicConfig(format="%(asctime)s %(name)s %(message)s")
    logging.getLogger("covisit").setLevel(logging.INFO)
    try:
        args.job(build_session(f"covisit {args.command}"), args)
    except MissingLogFolders as exc:
        parser.exit(
            1,
            f"covisit: nothing was written, because these log folders are missing: {exc}\n",
        )
