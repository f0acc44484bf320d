"""Tests that passage deduplication holds few texts in memory at a time. All texts are synthetic."""

from __future__ import annotations

from random import Random

import pytest

from covisit import scratch
from covisit.llm import passage_dedup, queries, rows
from covisit.llm.passage_dedup import drop_repeated_passages
from covisit.session import override_session_settings
from tests.llm.corpus import documents, generate_text, tally
from tests.llm.test_passage_dedup import assert_equals_brute_force


def generate_texts_with_shared_passage(n_texts: int) -> list[str]:
    rng = Random(0)
    passage = generate_text(rng, 100)
    return [
        f"{generate_text(rng, 50)} {passage} {generate_text(rng, 50)}"
        for _ in range(n_texts)
    ]


def patch_pre_write_hook(monkeypatch, hook):
    original_store = scratch._stored

    def store_with_hook(df, path):
        hook(df)
        return original_store(df, path)

    monkeypatch.setattr(scratch, "_stored", store_with_hook)


def test_texts_are_sent_to_python_in_small_arrow_batches(spark, monkeypatch):
    def enforce_batch_limit(batches):
        for batch in batches:
            if batch.nbytes > 10_000:
                raise MemoryError(f"a batch of {batch.nbytes} bytes")
            yield batch

    monkeypatch.setattr(rows, "SLICE_BYTES", 5_000)
    docs = documents(spark, enumerate(generate_texts_with_shared_passage(60)))
    drop_repeated_passages(docs.mapInArrow(enforce_batch_limit, docs.schema))


def test_full_texts_are_read_in_small_batches_and_not_sorted(
    spark, tmp_path, monkeypatch, capsys
):
    batch_size_key = "spark.sql.parquet.columnarReaderBatchSize"
    plans = []
    batch_sizes = []

    def record_plan_and_batch_size(df):
        df.collect()
        df.explain()
        plans.append(capsys.readouterr().out.partition("== Initial Plan ==")[0])
        batch_sizes.append(int(spark.conf.get(batch_size_key)))

    documents(spark, enumerate(generate_texts_with_shared_passage(20))).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    patch_pre_write_hook(monkeypatch, record_plan_and_batch_size)
    with override_session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1", batch_size_key: "4000"}
    ):
        report = queries.repeated_passages(spark, str(tmp_path))
        assert spark.conf.get(batch_size_key) == "4000"
    assert [
        plan for plan in plans if "SortMergeJoin" in plan or "first(data" in plan
    ] == []
    assert "kept_sha256" in plans[-1]
    assert set(batch_sizes) == {rows.TEXTS_PER_READ}
    assert report.filter("n_removed >= 400").count() == 20


@pytest.mark.parametrize("broadcast_limit", ["-1", "10m"])
def test_duplicate_texts_across_tasks_emit_each_segment_once(
    spark, monkeypatch, broadcast_limit
):
    counts = []

    def record_segment_counts(df):
        if "lead" in df.columns:
            counts.extend(tally(df.selectExpr("hex(digest)", "begin")).values())

    patch_pre_write_hook(monkeypatch, record_segment_counts)
    with override_session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}
    ):
        assert_equals_brute_force(
            spark,
            list(
                enumerate(
                    generate_texts_with_shared_passage(3) * 8
                    + generate_texts_with_shared_passage(5)
                )
            ),
            400,
        )
    assert set(counts) == {1}


def test_digest_cache_eviction_does_not_change_results(spark, monkeypatch, any_limits):
    monkeypatch.setattr(passage_dedup, "REMEMBERED_DIGESTS", 1)
    assert_equals_brute_force(
        spark,
        list(
            enumerate(
                generate_texts_with_shared_passage(6) * 4
                + generate_texts_with_shared_passage(15)
            )
        ),
        400,
    )
