"""Lowered size limits so that small inputs exercise the code paths for very large corpora."""

from __future__ import annotations

import pytest

from covisit.llm import (
    embedding_dedup,
    jaccard_join,
    mixing,
    passage_dedup,
    prefixes,
    rows,
    sharding,
    shingles,
    stretches,
)


@pytest.fixture
def tiny_limits(tiny_limits, monkeypatch):
    for module, name, value in [
        (rows, "SLICE_BYTES", 2_000),
        (mixing, "LEVELS_PER_TASK", 3),
        (sharding, "PAGE_BITS", 3),
        (shingles, "CHUNK_BYTES", 5_000),
        (shingles, "FAN_OUT", 3),
        (prefixes, "CLASS_LEVELS", (1, 3)),
        (jaccard_join, "PIVOT_GROWTH", 4),
        (embedding_dedup, "TILE_SIZE", 40),
        (embedding_dedup, "BLOCK_SIZE", 16),
        (stretches, "WINDOWS_PER_SLAB", 100),
        (passage_dedup, "STRETCHES_PER_SORT", 12),
    ]:
        monkeypatch.setattr(module, name, value)
