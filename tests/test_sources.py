"""Tests for log folders, text files, versioned tables, the key/value sink and scratch storage."""

from __future__ import annotations

import json
import uuid
from datetime import timedelta
from pathlib import Path
from unittest.mock import Mock

import pytest

from covisit.scratch import IterationState, materialize, new_scratch_path, scratch_scope
from covisit.session import run_concurrently, override_session_settings
from covisit.sources import filesystem, versioned
from covisit.sources.key_value import send_to_server
from covisit.sources.log_folders import DailyLogFolders, MissingLogFolders
from covisit.sources.text_files import read_text, write_text
from covisit.sources.versioned import (
    BucketSpec,
    CountTable,
    UpsertTable,
    VersionedTable,
)
from tests.sample_site import DAY
from tests.support import create_df, collect_sorted, crash_during_write, create_table_df

NEXT_DAY, QUIET_DAY, MISSING_DAY = (DAY + timedelta(days) for days in (1, 2, 3))
SCHEMA = "key string, n bigint"


@pytest.mark.parametrize("template", ["*/accesslog_*/", "day=*", "site (old)/*.log/"])
def test_reads_only_folders_for_requested_days(spark, tmp_path, template):
    folders = DailyLogFolders(spark, str(tmp_path), template)
    folders.write_lines(
        create_table_df(
            spark, "raw_log_lines", [(DAY, "a"), (DAY, ""), (NEXT_DAY, "b")]
        ),
        [QUIET_DAY],
    )
    assert folders.days() == [DAY, NEXT_DAY, QUIET_DAY]
    assert collect_sorted(folders.read_lines([DAY, QUIET_DAY])) == [
        (DAY, ""),
        (DAY, "a"),
    ]
    assert collect_sorted(
        folders.read_lines([NEXT_DAY, MISSING_DAY], skip_missing=True)
    ) == [(NEXT_DAY, "b")]
    assert collect_sorted(folders.read_lines([MISSING_DAY], skip_missing=True)) == []
    with pytest.raises(MissingLogFolders):
        folders.read_lines([DAY, MISSING_DAY])


def test_byte_order_mark_is_preserved_on_any_line(spark, tmp_path):
    bom_line = "\N{ZERO WIDTH NO-BREAK SPACE}{}"
    lines = [(DAY, bom_line), (NEXT_DAY, bom_line), (DAY, bom_line), (DAY, "{}")]
    folders = DailyLogFolders(spark, str(tmp_path))
    folders.write_lines(
        create_table_df(spark, "raw_log_lines", lines).coalesce(1), [QUIET_DAY]
    )
    assert collect_sorted(folders.read_lines([DAY, NEXT_DAY])) == sorted(lines)
    assert folders.without_lines([DAY, NEXT_DAY, QUIET_DAY, MISSING_DAY]) == [
        QUIET_DAY,
        MISSING_DAY,
    ]


def test_text_files_round_trip(spark, tmp_path):
    lines = [
        ("\N{ZERO WIDTH NO-BREAK SPACE}a",),
        ("",),
        (' "b" \\ \t',),
        ("\x00\x85\N{LINE SEPARATOR}😀",),
        ("",),
    ]
    write_text(
        create_df(spark, "line_text string", lines).coalesce(1), f"{tmp_path}/text"
    )
    assert collect_sorted(read_text(spark, f"{tmp_path}/text")) == sorted(lines)


def test_partially_written_version_is_not_visible(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), SCHEMA)
    assert collect_sorted(table.read()) == []
    table.replace(create_df(spark, SCHEMA, [("a", 1)]), "first")
    with crash_during_write(table.root):
        table.replace(create_df(spark, SCHEMA, [("b", 2)]), "second")
    table.append(table.read(), "third")
    assert collect_sorted(table.read()) == [("a", 1), ("a", 1)]
    assert [version.label for version in table.history()] == ["third", "first"]
    assert [table.ends_with(label) for label in ("first", "second", "third")] == [
        False,
        False,
        True,
    ]


def test_lookup_reads_one_bucket_and_bounded_file_count_after_many_writes(
    spark, tmp_path
):
    table = VersionedTable(spark, str(tmp_path), SCHEMA, BucketSpec("key", 4))
    for n in range(40):
        table.merge(create_df(spark, SCHEMA, [("a", n), (f"other {n}", n)]))
    bucket_df = table.read(near=create_df(spark, "key string", [("a",)]))
    assert collect_sorted(bucket_df.filter("key = 'a'")) == [
        ("a", n) for n in range(40)
    ]
    assert len({Path(file).parent.name for file in bucket_df.inputFiles()}) == 1
    assert len(bucket_df.inputFiles()) <= versioned.MAX_CHANGE_SETS
    assert table.read().count() == 80


def test_versions_with_different_or_no_bucketing_are_fully_scanned(spark, tmp_path):
    df = create_df(spark, SCHEMA, [(key, 1) for key in "abcdef"])
    for bucket_spec in (None, BucketSpec("key", 3), BucketSpec("key", 5)):
        table = CountTable(spark, str(tmp_path), SCHEMA, ["key"], bucket_spec)
        table.merge(df)
    assert ("a", 3) in collect_sorted(table.read(near=df.filter("key = 'a'")))


@pytest.mark.parametrize(
    ("kind", "expected"),
    [
        (UpsertTable, [("a", 5), ("b", -2), ("c", 3)]),
        (CountTable, [("a", 10), ("c", 3)]),
    ],
)
@pytest.mark.parametrize("max_change_sets", [2, 16])
def test_compaction_does_not_change_merge_results(
    spark, tmp_path, monkeypatch, kind, expected, max_change_sets
):
    monkeypatch.setattr(versioned, "MAX_CHANGE_SETS", max_change_sets)
    table = kind(spark, str(tmp_path), SCHEMA, ["key"])
    for rows in ([("a", 1), ("b", 2)], [("c", 3)], [("a", 4)], [("a", 5), ("b", -2)]):
        table.merge(create_df(spark, SCHEMA, rows))
    assert collect_sorted(table.read()) == expected
    assert len(table.current()) <= max_change_sets


def test_label_with_path_traversal_is_rejected(spark, tmp_path):
    with pytest.raises(ValueError, match="label"):
        VersionedTable(spark, str(tmp_path), SCHEMA).append(
            create_df(spark, SCHEMA, []), "/../other"
        )


def test_all_keys_are_sent_to_server_in_bounded_batches(spark, tmp_path):
    class RecordingClient:
        def mset(self, pairs):
            Path(tmp_path, uuid.uuid4().hex).write_text(json.dumps(pairs))

        def close(self):
            pass

    pairs = [(f"key {n:02}", f"value {n}") for n in range(25)]
    send_to_server(
        create_table_df(spark, "rec_store", pairs).coalesce(2),
        RecordingClient,
        keys_per_request=10,
    )
    requests = [json.loads(path.read_text()) for path in tmp_path.iterdir()]
    assert sorted(pair for request in requests for pair in request.items()) == pairs
    assert max(map(len, requests)) == 10


def test_scratch_tables_use_configured_checkpoint_dir(spark, tmp_path):
    with override_session_settings(
        spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    ):
        with override_session_settings(spark, {"spark.checkpoint.dir": str(tmp_path)}):
            files = materialize(spark.range(3), "numbers").inputFiles()
    assert files and all(file.startswith(tmp_path.as_uri()) for file in files)


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    cluster_session = Mock()
    cluster_session.conf.get.return_value = (
        cluster_session.sparkContext.getCheckpointDir.return_value
    ) = None
    cluster_session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(cluster_session, "anything")


def test_iteration_state_deletes_previous_iteration_files(spark):
    state = IterationState("doubling")
    first_df = state.advance(spark.range(3))
    second_df = state.advance(first_df.selectExpr("2 * id AS id"))
    assert collect_sorted(second_df) == [(0,), (2,), (4,)]
    assert not any(filesystem.exists(spark, file) for file in first_df.inputFiles())


def test_scratch_scope_deletes_only_its_own_tables(spark):
    before_df = materialize(spark.range(3), "numbers")
    with scratch_scope(spark) as retain:
        (scoped_df,) = run_concurrently(
            spark, lambda: materialize(before_df, "numbers")
        )
        retained_df = retain(scoped_df, "result")
    assert collect_sorted(retained_df) == collect_sorted(before_df)
    after_df = materialize(before_df, "numbers")
    assert [
        filesystem.exists(spark, df.inputFiles()[0])
        for df in (before_df, scoped_df, after_df)
    ] == [True, False, True]
