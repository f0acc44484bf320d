"""Streaming jobs produce the same final table regardless of batch boundaries or failure points."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from covisit.functions.store_format import KEY_PREFIX
from covisit.sources.log_folders import DailyLogFolders
from covisit.sources.tables import SCHEMAS
from covisit.streaming.covisits import PairCountJob, StoreRefreshJob
from covisit.streaming.running import StreamJob, replay_as_stream
from covisit.streaming.totals import HourlyTrafficJob, WordCountJob
from covisit.streaming.views import DistinctVisitsJob, LogIngestJob, StoreLookupJob
from tests.brute_force import (
    ReferenceSite,
    decode_store,
    extract_log_visits,
    tokenize_line,
)
from tests.sample_site import (
    DAY,
    EDGE_CASE_ROWS,
    arrow_table,
    generate_log_rows,
    log_line,
    random_visits,
    encode_store_value,
    view,
)
from tests.support import collect_sorted, crash_during_write, create_table_df

SITE = ReferenceSite(random_visits(seed=7))
LOG = generate_log_rows(SITE.visits)
random.Random(0).shuffle(LOG)


class FileStreamSource:
    """A directory-backed streaming source that reads one file per micro-batch."""

    def __init__(self, spark, folder: Path, table_name: str):
        folder.mkdir()
        self._folder, self._table = folder, table_name
        self.stream = (
            spark.readStream.schema(SCHEMAS[table_name])
            .option("maxFilesPerTrigger", 1)
            .parquet(str(folder))
        )

    def deliver(self, *batches: list[tuple]) -> None:
        for rows in batches:
            pq.write_table(
                arrow_table(self._table, rows),
                self._folder / f"{len(list(self._folder.iterdir()))}",
            )


def delete_batch_commit(job: StreamJob, batch_id: int) -> None:
    """Delete a batch's checkpoint commit to simulate a crash after its writes and force a replay."""
    for name in (f"{batch_id}", f".{batch_id}.crc"):
        Path(job.root, "progress", "commits", name).unlink()


def run_with_repeated_batch(
    job: StreamJob, table_name: str, rows: list[tuple]
) -> list[tuple]:
    source = FileStreamSource(job.spark, Path(job.root, "inbox"), table_name)
    source.deliver(rows[::2])
    job.catch_up(source.stream)
    delete_batch_commit(job, 0)
    source.deliver(rows[1::2])
    return collect_sorted(job.catch_up(source.stream))


def test_replay_as_stream_emits_all_rows_in_multiple_batches(spark, tmp_path):
    batches = []
    writer = replay_as_stream(spark.range(100)).writeStream.foreachBatch(
        lambda batch_df, _: batches.append(collect_sorted(batch_df))
    )
    writer.option("checkpointLocation", str(tmp_path)).trigger(
        availableNow=True
    ).start().awaitTermination()
    assert len(batches) == 3
    assert sorted(sum(batches, [])) == [(n,) for n in range(100)]


def test_each_visit_is_emitted_once(spark, tmp_path):
    assert run_with_repeated_batch(
        DistinctVisitsJob(spark, str(tmp_path)), "access_log", LOG
    ) == sorted(SITE.visits)


def test_words_are_counted_once(spark, tmp_path):
    lines = EDGE_CASE_ROWS["corpus_lines"] * 3
    expected = Counter(word for _, line in lines for word in tokenize_line(line))
    assert run_with_repeated_batch(
        WordCountJob(spark, str(tmp_path)), "corpus_lines", lines
    ) == sorted(expected.items())


def test_late_rows_update_hourly_aggregates(spark, tmp_path):
    hourly_views = defaultdict(list)
    for user, city, project, _, event_time, _ in LOG:
        hourly_views[event_time.timestamp(), int(city)].append((user, project))
    expected = [
        (*key, len(views), *(len(set(ids)) for ids in zip(*views)))
        for key, views in hourly_views.items()
    ]
    null_time_row = ("no clock", "1", "10000001", DAY, None)
    rows = run_with_repeated_batch(
        HourlyTrafficJob(spark, str(tmp_path)), "access_log", [*LOG, null_time_row]
    )
    assert [(hour.timestamp(), *rest) for hour, *rest in rows] == sorted(expected)


def test_each_view_is_enriched_once(spark, tmp_path):
    pairs = [
        (f"{KEY_PREFIX}1^1", encode_store_value((1, "7", 0.5), (1, "8", 0.25))),
        (f"{KEY_PREFIX}1^2", "[]"),
    ]
    job = StoreLookupJob(
        spark, str(tmp_path), create_table_df(spark, "rec_store", pairs)
    )
    rows = run_with_repeated_batch(
        job, "access_log", [view("a", 1, project) for project in (1, 1, 2, 3)]
    )
    assert [row[3:] for row in rows] == [
        (1, True, "7"),
        (1, True, "7"),
        (2, True, None),
        (3, False, None),
    ]


def test_log_files_are_ingested_once_as_they_arrive(spark, tmp_path):
    folders = DailyLogFolders(spark, f"{tmp_path}/log")
    job = LogIngestJob(spark, f"{tmp_path}/job")
    early_lines, late_lines = (
        [log_line(row) for row in LOG if (row[3] > DAY) == is_late]
        for is_late in (False, True)
    )
    # The malformed line is synthetic test data.
    folders.write_lines(
        create_table_df(
            spark, "raw_log_lines", [*early_lines, (DAY, "not JSON"), (DAY, "")]
        ).coalesce(1)
    )
    job.catch_up(folders.follow_lines(100))
    delete_batch_commit(job, 0)
    folders.write_lines(create_table_df(spark, "raw_log_lines", late_lines).coalesce(1))

    expected = sorted(
        (row[3], *visit) for row in LOG for visit in extract_log_visits([row])
    )
    assert collect_sorted(job.catch_up(folders.follow_lines(100))) == expected
    assert collect_sorted(job.quarantine()) == [(DAY, "malformed", "not JSON")]


def test_pairs_are_counted_once_when_batch_crashes_between_writes(spark, tmp_path):
    source = FileStreamSource(spark, tmp_path / "inbox", "access_log")
    source.deliver(LOG[::2], LOG[1::2])
    with crash_during_write("/visits", after_writes=1):
        PairCountJob(spark, str(tmp_path)).catch_up(source.stream)
    counts_df = PairCountJob(spark, str(tmp_path)).catch_up(source.stream)
    assert collect_sorted(counts_df) == sorted(
        (*pair, n) for pair, n in SITE.pair_counts.items()
    )


@pytest.mark.parametrize(("table", "after_writes"), [("/store", 2), ("/visits", 1)])
def test_new_visitor_refreshes_all_covisited_item_lists_after_crash(
    spark, tmp_path, table, after_writes
):
    source = FileStreamSource(spark, tmp_path / "inbox", "access_log")
    source.deliver(LOG, [view("newcomer", 2, 3)])
    initial_df = create_table_df(
        spark,
        "rec_store",
        [(f"{KEY_PREFIX}1^20", "old"), (f"{KEY_PREFIX}2^200", "old")],
    )
    with crash_during_write(table, after_writes):
        StoreRefreshJob(spark, str(tmp_path), initial_df).catch_up(source.stream)
    store_df = StoreRefreshJob(spark, str(tmp_path), initial_df).catch_up(source.stream)

    site = ReferenceSite(SITE.visits | {("newcomer", 2, 3)})
    expected_lists = {
        item: entries for item in site.items if (entries := site.covisit_list(item))
    }
    assert decode_store(store_df.filter("recs IS NOT NULL").collect()) == expected_lists
    assert collect_sorted(store_df.filter("recs IS NULL")) == [
        (f"{KEY_PREFIX}2^200", "old", None)
    ]


def test_crawler_state_is_limited_to_visits_and_small_batch_reads_only_its_city(
    spark, tmp_path
):
    crawler_views = [view("crawler", 52, project) for project in range(20_000)]
    source = FileStreamSource(spark, tmp_path / "inbox", "access_log")
    source.deliver([*crawler_views, view("a", 1, 1)])
    job = StoreRefreshJob(
        spark, f"{tmp_path}/job", create_table_df(spark, "rec_store", [])
    )
    expected_lists = {
        (52, a): [(b, 1.0) for b in range(11) if b != a][:10] for a in range(20_000)
    }
    assert decode_store(job.catch_up(source.stream).collect()) == expected_lists
    row_counts = {
        file: pq.read_metadata(file).num_rows
        for file in Path(job.root).rglob("*.parquet")
    }
    assert sum(row_counts.values()) == len(crawler_views) + 1 + len(expected_lists)

    # Temporarily corrupt the crawled city's files. A batch for a city in another bucket must still succeed.
    original_contents = {
        file: file.read_bytes() for file, n_rows in row_counts.items() if n_rows > 1
    }
    for file in original_contents:
        file.write_bytes(b"not Parquet")
    source.deliver([view("a", 1, 2)])
    job.catch_up(source.stream)
    for file, content in original_contents.items():
        file.write_bytes(content)
    assert decode_store(job.result().collect()) == expected_lists | {
        (1, 1): [(2, 1.0)],
        (1, 2): [(1, 1.0)],
    }
