"""End-to-end tests that run each job through the CLI with input and output paths."""

from __future__ import annotations

import json
import sys
from types import SimpleNamespace

import pytest

from covisit.cli import main
from covisit.plans.ingest import IngestTables
from covisit.settings import DayWindow
from covisit.sources.key_value import StoreTable
from covisit.sources.log_folders import DailyLogFolders
from covisit.streaming.views import LogIngestJob
from tests.brute_force import decode_store
from tests.sample_site import DAY, FIRST_DAY, log_line, view, write_tables
from tests.support import make_file_backed_client, collect_sorted, create_table_df

URL = "redis://store.invalid"
LOG = [view("a", 1, 1), view("a", 1, 2, FIRST_DAY), view("b", 1, 3)]
VIEWS = [(FIRST_DAY, "a", 1, 2), (DAY, "a", 1, 1), (DAY, "b", 1, 3)]


@pytest.fixture(scope="module")
def log_root(spark, tmp_path_factory) -> str:
    log_folders = DailyLogFolders(spark, str(tmp_path_factory.mktemp("log")))
    log_folders.write_lines(
        create_table_df(spark, "raw_log_lines", list(map(log_line, LOG))),
        DayWindow(FIRST_DAY, DAY).days,
    )
    return log_folders.root


@pytest.fixture
def run(spark, capsys):
    def run_and_capture_stdout(command: str) -> str:
        main(command.split())
        return capsys.readouterr().out.strip()

    return run_and_capture_stdout


def test_audit_log_reports_missing_days(run, log_root):
    days = map(
        json.loads,
        run(
            f"audit-log --run-date 2024-03-03 --window-days 2 --log-root {log_root}"
        ).splitlines(),
    )
    assert [(day["folder"], day["n_lines"], day["present"]) for day in days] == [
        ("20240301/accesslog_20240301/", 2, True),
        ("20240302/accesslog_20240302/", 0, False),
    ]


def test_nightly_publishes_lists_and_expire_removes_stale_keys(
    spark, run, log_root, tmp_path
):
    run_args = f"--run-date 2024-03-02 --log-root {log_root}"
    store = StoreTable(spark, f"{tmp_path}/store")
    assert (
        json.loads(
            run(f"nightly {run_args} --output {tmp_path} --skip-missing --rank 1")
        )["n_lists"]
        == 2
    )
    assert json.loads(
        run(f"expire {run_args} --store {store.root} --window-days 1")
    ) == {"kept": 1, "expired": 1}
    assert decode_store(store.read().collect()) == {
        (1, 1): [(2, pytest.approx(0.5)), (3, 0)]
    }


def test_nightly_fails_and_reports_missing_folders(run, log_root, tmp_path, capsys):
    with pytest.raises(SystemExit, match="1"):
        run(
            f"nightly --run-date 2024-03-03 --window-days 2 --log-root {log_root} --output {tmp_path}"
        )
    assert "20240302/accesslog_20240302" in capsys.readouterr().err


@pytest.fixture
def server(tmp_path, monkeypatch):
    """Mock the Redis server at the dummy `URL` and return a file-backed client for it."""
    client_cls = make_file_backed_client(tmp_path / "server")
    monkeypatch.setitem(
        sys.modules,
        "redis",
        SimpleNamespace(from_url=lambda url: {URL: client_cls}[url]()),
    )
    return client_cls()


def test_send_pushes_only_upserts_and_deletes_since_last_run(
    spark, run, server, tmp_path
):
    store = StoreTable(spark, f"{tmp_path}/store")
    send_command = f"send --store {tmp_path}/store --url {URL}"
    store.replace(
        create_table_df(
            spark, "rec_store", [("same", "[]"), ("changed", "[]"), ("expired", "[]")]
        )
    )
    assert json.loads(run(send_command)) == {"set": 3, "deleted": 0}
    store.merge(
        create_table_df(
            spark, "rec_store", [("same", "[]"), ("changed", "[1]"), ("expired", None)]
        )
    )
    assert json.loads(run(send_command)) == {"set": 1, "deleted": 1}
    assert json.loads(run(send_command)) == {"set": 0, "deleted": 0}
    assert server.contents() == {"same": "[]", "changed": "[1]"}


def test_sync_sends_lists_for_run_date(run, server, log_root, tmp_path):
    sync_command = f"sync --run-date 2024-03-02 --window-days 9 --log-root {log_root} --output {tmp_path} --url {URL}"
    assert json.loads(run(sync_command)) == {"set": 2, "deleted": 0}
    assert len(server.contents()) == 2


def test_refresh_and_staleness_reuse_nightly_model(spark, run, log_root, tmp_path):
    log_args = f"--window-days 9 --log-root {log_root}"
    model_args = f"--model {tmp_path}/full/model"
    run(f"nightly --run-date 2024-03-02 {log_args} --output {tmp_path}/full --rank 1")
    run(
        f"refresh --run-date 2024-03-02 {log_args} {model_args} --output {tmp_path}/next"
    )
    assert set(
        decode_store(StoreTable(spark, f"{tmp_path}/next/store").read().collect())
    ) == {(1, 1), (1, 2)}
    metrics = json.loads(
        run(f"staleness --run-dates 2024-03-02 2024-03-02 {log_args} {model_args}")
    )
    assert (metrics["saved_share"], metrics["fresh_share"]) == pytest.approx((2 / 3, 1))


def test_backfill_writes_snapshot_per_run_date_and_reports_skipped_dates(
    run, log_root, tmp_path
):
    date_args = "--run-dates 2024-03-01 2024-03-03 --window-days 1"
    stdout = run(f"backfill {date_args} --log-root {log_root} --output {tmp_path}")
    assert [json.loads(line)["skipped"] for line in stdout.splitlines()] == [
        "2024-03-01",
        "2024-03-03",
    ]
    assert sorted(path.parts[-3] for path in tmp_path.glob("*/*/_SUCCESS")) == [
        "2024-03-02",
        "store",
    ]


def test_batch_and_streaming_ingest_produce_same_views(spark, run, log_root, tmp_path):
    run(f"ingest --log-root {log_root} --output {tmp_path}/batch")
    run(f"follow-log --log-root {log_root} --output {tmp_path}/stream")
    assert (
        collect_sorted(IngestTables(spark, f"{tmp_path}/batch").views.read()) == VIEWS
    )
    assert collect_sorted(LogIngestJob(spark, f"{tmp_path}/stream").result()) == VIEWS


def test_word_count_overwrites_previous_output(spark, run, tmp_path):
    for text in ("gone\n", "a b:  a \n"):
        (tmp_path / "text").write_text(text)
        assert (
            run(f"word-count --input {tmp_path}/text --output {tmp_path}")
            == f"{tmp_path}/counts"
        )
    assert collect_sorted(spark.read.text(f"{tmp_path}/counts")) == [
        (":1",),
        ("a:2",),
        ("b::1",),
    ]
    assert (tmp_path / "text").exists()


def test_query_writes_result_as_parquet(spark, run, tmp_path):
    tables_dir = write_tables(tmp_path, {"access_log": LOG})
    run(f"query items_without_pairs --tables {tables_dir} --output {tmp_path}/out")
    assert collect_sorted(spark.read.parquet(f"{tmp_path}/out")) == [(1, 3, 1)]
