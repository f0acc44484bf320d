"""Tests for nightly runs and backfills: inputs, published output and crash recovery."""

from __future__ import annotations

from datetime import date, timedelta

import pytest

from covisit.plans.backfill import backfill, catch_up
from covisit.plans.incremental import run_incremental
from covisit.plans.nightly import run_nightly
from covisit.settings import DayWindow, Settings
from covisit.sources.key_value import StoreTable
from covisit.sources.log_folders import DailyLogFolders, MissingLogFolders
from tests.brute_force import ReferenceSite, decode_store, extract_log_visits
from tests.sample_site import DAY, generate_log_rows, log_line, random_visits, view
from tests.support import collect_sorted, crash_during_write, create_table_df

RUN_DATE = date(2024, 3, 6)
WINDOW = DayWindow.before(RUN_DATE)
LOG = generate_log_rows(random_visits(seed=4))
# Synthetic lines that a run must skip: blank, truncated, wrong project type, and missing user ID.
INVALID_LINES = [
    (DAY, ""),
    (DAY, '{"userId"'),
    log_line(("a", "1", "20000012", DAY)),
    log_line(view(None, 1, 1)),
]


@pytest.fixture(scope="module")
def folders(spark, tmp_path_factory):
    folders = DailyLogFolders(spark, str(tmp_path_factory.mktemp("log")))
    folders.write_lines(
        create_table_df(spark, "raw_log_lines", [*map(log_line, LOG), *INVALID_LINES])
    )
    return folders


def test_window_covers_eleven_days_before_run_date():
    assert (WINDOW.first, WINDOW.last, len(WINDOW.days)) == (
        date(2024, 2, 24),
        date(2024, 3, 5),
        11,
    )


@pytest.mark.parametrize(
    "wrong", [{"rank": 0}, {"window_days": -1}, {"similarity": "euclid"}]
)
def test_invalid_settings_are_rejected(wrong):
    with pytest.raises(ValueError):
        Settings(**wrong)


def test_rerun_after_crash_publishes_each_key_once(spark, folders, tmp_path):
    settings = Settings(rank=4, list_length=3)
    with crash_during_write("/runs"):
        run_nightly(folders, RUN_DATE, str(tmp_path), settings)
    run = run_nightly(folders, RUN_DATE, str(tmp_path), settings)

    site = ReferenceSite(extract_log_visits(LOG, WINDOW))
    rec_lists = decode_store(StoreTable(spark, f"{tmp_path}/store").read().collect())
    assert set(rec_lists) == site.paired
    for item, entries in rec_lists.items():
        site.check_list(
            item,
            [project for project, _ in entries],
            [score for _, score in entries],
            n=3,
            rank=4,
        )

    n_views = sum(row[3] in WINDOW.days for row in LOG)
    assert run.counts == {
        "log_rows": n_views + 4,
        "blank_rows": 1,
        "malformed_rows": 1,
        "other_rows": 1,
        "visit_rows": n_views,
        "rejected_rows": 1,
        "n_user_items": len(site.visits),
        "n_users": len(site.users),
        "n_items": len(site.items),
        "similarity_entries": 2 * len(site.pair_counts),
        "n_lists": len(site.paired),
    }


def test_missing_log_folder_fails_run_before_any_write(folders, tmp_path):
    with pytest.raises(MissingLogFolders, match="20240307/accesslog_20240307"):
        run_nightly(folders, RUN_DATE + timedelta(2), str(tmp_path))
    assert not list(tmp_path.iterdir())


def test_restarted_backfill_reprocesses_only_partially_written_date(spark, tmp_path):
    log_df = create_table_df(spark, "access_log", LOG)
    dates = DayWindow.ending(RUN_DATE, 2)
    with crash_during_write(str(dates.last)):
        backfill(log_df, dates.days, str(tmp_path))
    rows = collect_sorted(backfill(log_df, dates.days, str(tmp_path)))

    assert [len(list((tmp_path / str(day)).iterdir())) for day in dates.days] == [1, 2]
    paired_items = {
        day: ReferenceSite(extract_log_visits(LOG, DayWindow.before(day))).paired
        for day in dates.days
    }
    assert [row[:3] for row in rows] == sorted(
        (day, *item) for day, items in paired_items.items() for item in items
    )


def test_catch_up_skips_dates_with_missing_folders_and_preserves_newer_lists(
    spark, folders, tmp_path
):
    early_date, late_date, unavailable_date = (
        RUN_DATE + timedelta(days) for days in (-1, 1, 2)
    )
    store = StoreTable(spark, f"{tmp_path}/store")
    newer_rows = set(
        collect_sorted(run_nightly(folders, late_date, str(tmp_path)).store)
    )

    result = catch_up(folders, [early_date, unavailable_date], str(tmp_path))
    assert result.skipped == {unavailable_date: [folders.path(late_date)]}
    paired_items = [
        ReferenceSite(extract_log_visits(LOG, DayWindow.before(day))).paired
        for day in (early_date, late_date)
    ]
    assert (
        newer_rows <= set(collect_sorted(store.read()))
        and set(decode_store(store.read().collect()))
        == paired_items[0] | paired_items[1]
    )

    # A completed run date is not reprocessed, so its log folders are no longer required.
    rerun = catch_up(
        DailyLogFolders(spark, f"{tmp_path}/nowhere"), [early_date], str(tmp_path)
    )
    assert (collect_sorted(rerun.newest), rerun.skipped) == (
        collect_sorted(result.newest),
        {},
    )
    assert [path.parent.name for path in tmp_path.glob("2024-*/*")] == [str(early_date)]


def test_incremental_run_requires_complete_model_and_does_not_modify_it(
    spark, folders, tmp_path
):
    log_df = create_table_df(spark, "access_log", LOG)
    model_path = f"{tmp_path}/full/model"
    output_path = f"{tmp_path}/next"
    with pytest.raises(LookupError, match="no finished model"):
        run_incremental(log_df, RUN_DATE, model_path, output_path)
    with crash_during_write("/svd_user_profiles"):
        run_nightly(folders, RUN_DATE, f"{tmp_path}/full")
    with pytest.raises(LookupError, match="no finished user profiles"):
        run_incremental(log_df, RUN_DATE, model_path, output_path)
    assert not (tmp_path / "next").exists()

    full_run = run_nightly(folders, RUN_DATE, f"{tmp_path}/full")
    model_files = sorted(tmp_path.glob("full/model/**/*"))
    for _ in range(2):
        run_incremental(log_df, RUN_DATE, model_path, output_path)
    assert collect_sorted(
        StoreTable(spark, f"{output_path}/store").read()
    ) == collect_sorted(full_run.store)
    assert sorted(tmp_path.glob("full/model/**/*")) == model_files
