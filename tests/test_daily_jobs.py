"""Tests that the incremental daily jobs are idempotent and can resume after a failure."""

from __future__ import annotations

from collections import Counter
from datetime import date, timedelta

import pytest
from pyspark.sql import Row

from covisit.functions.store_format import KEY_PREFIX
from covisit.operators.derived_lists import apply_list_changes
from covisit.plans.backfill import SNAPSHOT_SCHEMA
from covisit.plans.ingest import IngestTables
from covisit.plans.models import ModelStore
from covisit.plans.publishing import (
    expire_stale_keys,
    publish_change_set,
    publish_covisit_snapshot,
    publish_lists,
)
from covisit.plans.sliding_window import PairCountWindow, VisitWindow
from covisit.plans.store_sync import StoreSync
from covisit.settings import DayWindow
from covisit.sources.key_value import ServerStore, StoreTable
from covisit.sources.log_folders import DailyLogFolders
from tests.brute_force import ReferenceSite, decode_store, extract_log_visits
from tests.sample_site import DAY, generate_log_rows, log_line, random_visits, view
from tests.support import (
    make_file_backed_client,
    create_df,
    collect_sorted,
    crash_during_write,
    create_table_df,
    create_visits_df,
)

LOG = generate_log_rows(random_visits(seed=6))
MONDAY, TUESDAY, WEDNESDAY = (date(2024, 3, day) for day in (4, 5, 6))


def build_reference_site(last_day: date) -> ReferenceSite:
    return ReferenceSite(extract_log_visits(LOG, DayWindow.ending(last_day)))


@pytest.fixture
def log(spark):
    return create_table_df(spark, "access_log", LOG)


def test_reloading_day_overwrites_only_that_day(spark, tmp_path):
    next_day = DAY + timedelta(1)
    original_logs = DailyLogFolders(spark, f"{tmp_path}/first")
    corrected_logs = DailyLogFolders(spark, f"{tmp_path}/corrected")
    # The malformed line is synthetic test data.
    lines = [
        log_line(view("a", 1, 1)),
        (DAY, ' {"cut": '),
        (DAY, " "),
        log_line(view("b", 1, 2, next_day)),
    ]
    original_logs.write_lines(create_table_df(spark, "raw_log_lines", lines))
    corrected_logs.write_lines(
        create_table_df(spark, "raw_log_lines", [log_line(view("c", 1, 3))] * 2)
    )

    tables = IngestTables(spark, f"{tmp_path}/clean")
    tables.load(original_logs)
    assert collect_sorted(tables.quarantine.read()) == [(DAY, "malformed", ' {"cut": ')]
    tables.load(corrected_logs)
    assert collect_sorted(tables.views.read()) == [
        (DAY, "c", 1, 3),
        (DAY, "c", 1, 3),
        (next_day, "b", 1, 2),
    ]
    assert collect_sorted(tables.quarantine.read()) == []
    assert collect_sorted(tables.ledger.read()) == [
        (DAY, "accepted", 2),
        (next_day, "accepted", 1),
    ]


def test_visit_window_advance_is_idempotent(spark, log, tmp_path):
    window = VisitWindow(spark, str(tmp_path))
    window.start(log, MONDAY)
    window.advance(log, TUESDAY)
    first_run_rows = collect_sorted(window.visits.read())
    window.advance(log, TUESDAY)
    assert collect_sorted(window.visits.read()) == first_run_rows
    assert [row[:3] for row in first_run_rows] == sorted(
        build_reference_site(TUESDAY).visits
    )


def test_visit_window_rejects_non_consecutive_day(spark, log, tmp_path):
    window = VisitWindow(spark, str(tmp_path))
    window.start(log, MONDAY)
    with pytest.raises(ValueError, match="does not follow"):
        window.advance(log, WEDNESDAY)


def test_pair_counts_stay_correct_after_crash_and_rerun(spark, log, tmp_path):
    window = PairCountWindow(spark, str(tmp_path))
    window.start(log, MONDAY)
    with crash_during_write("/visits"):
        window.advance(log, TUESDAY)
    window.advance(log, TUESDAY)
    window.advance(log, WEDNESDAY)
    changes_df = window.advance(log, WEDNESDAY)

    before = build_reference_site(TUESDAY).pair_counts
    after = build_reference_site(WEDNESDAY).pair_counts
    assert collect_sorted(window.pair_counts.read()) == sorted(
        (*pair, n) for pair, n in after.items()
    )
    assert collect_sorted(changes_df) == sorted(
        (*p, before[p], after[p]) for p in before | after if before[p] != after[p]
    )


def test_single_pair_change_reads_only_one_bucket(spark, tmp_path):
    earlier_views = [view("a", 1, project) for project in range(40)]
    log_df = create_table_df(
        spark,
        "access_log",
        [*earlier_views, view("b", 1, 1, TUESDAY), view("b", 1, 2, TUESDAY)],
    )
    window = PairCountWindow(spark, str(tmp_path))
    window.start(log_df, MONDAY)
    changes_df = window.advance(log_df, TUESDAY)
    assert collect_sorted(changes_df) == [(1, 1, 1, 2, 1, 2)]
    assert len({file.split("/")[-2] for file in changes_df.inputFiles()}) == 1


def test_extend_dictionaries_preserves_indices_and_skips_existing_ids(spark, tmp_path):
    model_store = ModelStore(spark, str(tmp_path))
    new_visits_df = create_visits_df(spark, [("a", 1, 10), ("z", 1, 9)])
    model_store.extend_dictionaries(create_visits_df(spark, [("z", 1, 9), ("m", 1, 9)]))
    assert collect_sorted(model_store.extend_dictionaries(new_visits_df)) == [
        ("item", "1_10", 1),
        ("user", "a", 2),
    ]
    assert collect_sorted(model_store.extend_dictionaries(new_visits_df)) == []
    users_df = model_store.table("dictionaries").read().filter("kind = 'user'")
    assert collect_sorted(users_df) == [
        ("user", "a", 2),
        ("user", "m", 0),
        ("user", "z", 1),
    ]


@pytest.fixture
def store(spark, tmp_path):
    table = StoreTable(spark, str(tmp_path))
    rows = [
        (f"{KEY_PREFIX}1^1", "old"),
        (f"{KEY_PREFIX}1^9", "stale"),
        ("basket^1", "not ours"),
    ]
    table.replace(create_table_df(spark, "rec_store", rows))
    return table


def test_publish_lists_upserts_keys_and_preserves_others(spark, store):
    lists_df = create_df(spark, SNAPSHOT_SCHEMA, [(1, 1, [(2, 0.5, 0.25)]), (2, 1, [])])
    with crash_during_write(store.root):
        publish_lists(store, lists_df)
    outcomes = [
        Counter(row.outcome for row in publish_lists(store, lists_df).collect())
        for _ in range(2)
    ]
    assert outcomes == [
        {"kept": 2, "overwritten": 1, "inserted": 1},
        {"kept": 2, "overwritten": 2},
    ]
    assert collect_sorted(store.read()) == [
        ("basket^1", "not ours"),
        (f"{KEY_PREFIX}1^1", '[{"item":{"cityid":1,"projectId":"2"},"value":0.25}]'),
        (f"{KEY_PREFIX}1^9", "stale"),
        (f"{KEY_PREFIX}2^1", "[]"),
    ]


def test_expire_stale_keys_is_idempotent(spark, store):
    views_df = create_visits_df(spark, [("a", 1, 1), ("a", 3, 3)])
    assert [row[1] for row in collect_sorted(expire_stale_keys(store, views_df))] == [
        "foreign",
        "kept",
        "expired",
    ]
    assert [row[1] for row in collect_sorted(expire_stale_keys(store, views_df))] == [
        "foreign",
        "kept",
    ]
    assert collect_sorted(store.read()) == [
        ("basket^1", "not ours"),
        (f"{KEY_PREFIX}1^1", "old"),
    ]


def test_snapshot_overwrites_previous_snapshot(spark, tmp_path):
    publish_covisit_snapshot(
        create_visits_df(spark, [("a", 1, 1), ("a", 1, 2)]), str(tmp_path)
    )
    snapshot_df = publish_covisit_snapshot(
        create_visits_df(spark, [("a", 1, 1), ("a", 2, 1), ("b", 3, 1)]), str(tmp_path)
    )
    assert collect_sorted(snapshot_df) == [
        (f"{KEY_PREFIX}1^1", "[]", []),
        (f"{KEY_PREFIX}2^1", "[]", []),
    ]


def test_applying_change_set_to_old_lists_yields_new_lists(spark, log, tmp_path):
    def build_reference_lists(day: date) -> list[tuple]:
        site = build_reference_site(day)
        return [
            (*item, [p for p, _ in entries])
            for item in site.items
            if (entries := site.covisit_list(item))
        ]

    changes_df = publish_change_set(
        log, DayWindow.ending(MONDAY), DayWindow.ending(TUESDAY), str(tmp_path)
    )
    old_lists_df = create_df(
        spark, "city int, project int, recs array<int>", build_reference_lists(MONDAY)
    )
    assert collect_sorted(
        apply_list_changes(old_lists_df, changes_df)
    ) == build_reference_lists(TUESDAY)


@pytest.mark.parametrize(
    "resumed_on", [TUESDAY, WEDNESDAY], ids=["the same night", "the next night"]
)
def test_store_sync_recovers_from_partial_send(spark, log, store, tmp_path, resumed_on):
    client_cls = make_file_backed_client(tmp_path / "server")
    client_cls().mset(dict(store.read().collect()) | {f"{KEY_PREFIX}7^7": "gone"})
    store.merge(create_table_df(spark, "rec_store", [(f"{KEY_PREFIX}7^7", "gone")]))

    class FailingClient(client_cls):
        def mset(self, pairs):
            super().mset(dict(list(pairs.items())[:5]))
            raise ConnectionError("lost midway")

    with pytest.raises(Exception, match="lost midway"):
        StoreSync(
            spark, f"{tmp_path}/sync", ServerStore(FailingClient, store)
        ).send_night(log, TUESDAY)
    sync = StoreSync(spark, f"{tmp_path}/sync", ServerStore(client_cls, store))
    sync.send_night(log, resumed_on)
    assert sync.send_night(log, resumed_on).isEmpty()

    server_data = client_cls().contents()
    site = build_reference_site(resumed_on - timedelta(1))
    assert (
        server_data == dict(store.read().collect())
        and server_data.pop("basket^1") == "not ours"
    )
    assert server_data.keys() <= {
        f"{KEY_PREFIX}{city}^{project}" for city, project in site.items
    }
    lists = decode_store(
        Row(store_key=key, store_value=value)
        for key, value in server_data.items()
        if value[0] == "["
    )
    assert all(lists[item] == site.covisit_list(item) for item in site.paired)
