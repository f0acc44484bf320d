"""Sweeps avoid shuffling item vectors and keep peak memory usage low."""

from __future__ import annotations

import numpy as np
import pytest

from covisit.operators import visit_matrix
from covisit.operators.visit_matrix import VisitMatrix, identity_response
from covisit.session import override_session_settings


def sweep_ones_vector(matrix: VisitMatrix, response_fn=identity_response):
    """Return the row sums of A'A and their total, which equals the sum of squared per-user visit counts."""
    initial_vectors = matrix.placed(matrix.random_vectors(1))
    return matrix.sweep(
        initial_vectors,
        np.ones_like,
        response_fn,
        lambda _, sums: sums,
        lambda rows: rows.sum(axis=0),
    )


def test_large_shard_processes_users_in_bounded_batches(spark):
    def size_limited_response(sums: np.ndarray) -> np.ndarray:
        if len(sums) > 10_000:
            raise MemoryError(f"{len(sums)} users at once")
        return sums

    visits_df = spark.range(48_000).selectExpr(
        "string(id DIV 2) AS user_id", "1 AS city", "int(id % 97) AS project"
    )
    with VisitMatrix(visits_df) as matrix:
        assert sweep_ones_vector(matrix, size_limited_response)[1] == pytest.approx(
            [24_000 * 2**2]
        )


def test_most_item_vectors_are_not_shuffled(spark, monkeypatch):
    shuffled_counts = []
    original_shuffle = visit_matrix._sent_off

    def shuffle_spy(keyed_rdd, n_partitions):
        shuffled_counts.extend(
            len(vectors) for _, (_, _, vectors) in keyed_rdd.collect()
        )
        return original_shuffle(keyed_rdd, n_partitions)

    monkeypatch.setattr(visit_matrix, "VISITS_PER_SHARD", 2000)
    monkeypatch.setattr(visit_matrix, "VISITS_PER_BLOCK", 250)
    visits_df = spark.range(8000).selectExpr(
        "string(id DIV 4) AS user_id",
        "int(id DIV 80) AS city",
        "int(id * 7 % 23) AS project",
    )
    with VisitMatrix(visits_df) as matrix:
        vectors, _ = sweep_ones_vector(matrix)
        monkeypatch.setattr(visit_matrix, "_sent_off", shuffle_spy)
        _, total = matrix.sweep(
            vectors,
            np.ones_like,
            identity_response,
            lambda _, sums: sums,
            lambda rows: rows.sum(axis=0),
        )
    assert total == pytest.approx([2000 * 4**2])
    assert sum(shuffled_counts) < 100 * 23 / 2


def test_shards_are_spread_across_python_tasks_before_shuffle(spark, monkeypatch):
    shards_per_task = []
    original_shuffle = visit_matrix._sent_off

    def shuffle_spy(keyed_rdd, n_partitions):
        shards_per_task.extend(keyed_rdd.glom().map(len).collect())
        return original_shuffle(keyed_rdd, n_partitions)

    monkeypatch.setattr(visit_matrix, "VISITS_PER_SHARD", 100)
    monkeypatch.setattr(visit_matrix, "_sent_off", shuffle_spy)
    visits_df = spark.range(1600).selectExpr(
        "string(id DIV 2) AS user_id", "1 AS city", "int(id % 97) AS project"
    )
    with override_session_settings(spark, {"spark.sql.files.minPartitionNum": "1"}):
        VisitMatrix(visits_df)
    assert sum(shards_per_task) == 16
    assert max(shards_per_task) <= 5


def test_block_size_is_bounded_with_few_visits_per_item(spark):
    visits_df = spark.range(30_000).selectExpr(
        "string(id DIV 2) AS user_id", "1 AS city", "int(id) AS project"
    )
    with VisitMatrix(visits_df) as matrix:
        vectors, total = sweep_ones_vector(matrix)
        assert vectors.map(lambda block: len(block.items)).max() < 12_000
    assert total == pytest.approx([15_000 * 2**2])


def test_sweeps_are_checkpointed_periodically_and_recomputed_when_uncached(
    spark, monkeypatch
):
    monkeypatch.setattr(visit_matrix, "VISITS_PER_SHARD", 10)
    visits_df = spark.range(20).selectExpr(
        "string(id DIV 2) AS user_id", "1 AS city", "int(id % 10) AS project"
    )
    with VisitMatrix(visits_df) as matrix:
        vectors, _ = sweep_ones_vector(matrix)
        n_checkpoints = vectors.isCheckpointed()
        for _ in range(6):
            vectors, total = matrix.sweep(
                vectors,
                identity_response,
                identity_response,
                lambda _, sums: sums,
                np.sum,
            )
            n_checkpoints += vectors.isCheckpointed()
    assert n_checkpoints == 1
    assert not vectors.is_cached
    assert matrix.total(vectors, np.sum) == total == [10 * 4**7]
