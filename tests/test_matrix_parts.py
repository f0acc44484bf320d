"""Tests for the memory usage of matrix operations on a single shard."""

from __future__ import annotations

import tracemalloc

import numpy as np

from covisit.operators.matrix_parts import Part, user_sums


def test_user_sums_retains_single_copy_of_wide_item_vectors():
    n_items, n_dims = 20_000, 55
    shard = Part(
        lengths=np.full(100, 200), columns=np.arange(n_items), peers=np.zeros(n_items)
    )
    tracemalloc.start()
    try:
        item_vector_blocks = [
            np.full((n_items // 100, n_dims), float(sender)) for sender in range(100)
        ]
        batches = user_sums(shard, item_vector_blocks)
        sums = next(batches)
        current_memory_ratio, peak_memory_ratio = (
            n_bytes / (n_items * n_dims * 8)
            for n_bytes in tracemalloc.get_traced_memory()
        )
    finally:
        tracemalloc.stop()
    assert sums.tolist() == [[200.0 * user] * n_dims for user in range(100)]
    assert current_memory_ratio < 1.5
    assert peak_memory_ratio < 2.5
