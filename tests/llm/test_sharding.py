"""Test shard assignment against a reference that splits oversized buckets one hash bit at a time."""

from __future__ import annotations

from collections import Counter
from random import Random

import pytest
from pyspark.errors import AnalysisException

from covisit.llm.sharding import assign_shards, write_shards
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    uses_python_udf,
    tally,
)

random = Random(0)
ROWS = [(n, generate_text(random, random.randint(1, 40), "de")) for n in range(300)] + [
    (300, "long " * 900),
    *EDGE_CASE_ROWS,
]


def split(rows: list, shard: str, max_bytes: int) -> list[tuple]:
    if (
        sum(len((r.text or "").encode()) for r in rows) <= max_bytes
        or len({r.bits for r in rows}) == 1
    ):
        return [(r.doc_id, r.text, shard, len(shard) - 1) for r in rows]
    children = (
        (shard + bit, [r for r in rows if r.bits[len(shard) - 1] == bit])
        for bit in "01"
    )
    return [
        assignment
        for child_shard, child_rows in children
        for assignment in split(child_rows, child_shard, max_bytes)
    ]


@pytest.mark.parametrize("limit", [2_000, 10**6])
def test_splits_only_oversized_buckets(spark, any_limits, limit):
    docs = documents(spark, ROWS)
    hashed_rows = docs.selectExpr(
        "*", "lpad(bin(xxhash64(doc_id, text)), 64, '0') AS bits"
    ).collect()
    sharded_df = assign_shards(docs, limit)
    assert tally(sharded_df.drop("n_bytes")) == tally(split(hashed_rows, "s", limit))
    assert not uses_python_udf(sharded_df)


def test_adding_documents_reassigns_only_rows_in_overflowing_shards(spark):
    before, after = (
        assign_shards(documents(spark, ROWS[:n]), 2_000).collect() for n in (250, 300)
    )
    new_shards = {row.doc_id: row.shard for row in after}
    for row in before:
        exceeds_limit = (
            sum(other.n_bytes for other in after if other.shard.startswith(row.shard))
            > 2_000
        )
        assert (
            new_shards[row.doc_id].startswith(row.shard)
            and (new_shards[row.doc_id] != row.shard) == exceeds_limit
        )
    assert 0 < sum(new_shards[row.doc_id] != row.shard for row in before) < len(before)


def test_duplicate_rows_are_split_across_shards_within_size_limit(spark):
    rows = (
        ROWS[:50]
        + [(7, "thirty bytes of the same text.")] * 100
        + [(8, "x" * 1001)] * 2
    )
    sharded_rows = assign_shards(documents(spark, rows), 1000).collect()
    assert tally((r.doc_id, r.text) for r in sharded_rows) == tally(rows)
    for shard, n_rows in Counter(r.shard for r in sharded_rows).items():
        assert (
            n_rows == 1
            or sum(r.n_bytes for r in sharded_rows if r.shard == shard) <= 1000
        )
    assert len({r.shard for r in sharded_rows if r.text.startswith("thirty")}) == 4


def test_writes_one_file_per_shard_and_fails_if_path_exists(spark, tmp_path):
    written_df = write_shards(documents(spark, ROWS), str(tmp_path / "shards"), 20_000)
    assert tally(written_df.select("doc_id", "text")) == tally(ROWS)
    partition_dirs = sorted(
        file.parent.name for file in tmp_path.glob("shards/*/*.parquet")
    )
    assert (
        partition_dirs == sorted({f"shard={row.shard}" for row in written_df.collect()})
        and len(partition_dirs) > 2
    )
    with pytest.raises(AnalysisException, match="already exists"):
        write_shards(documents(spark, []), str(tmp_path / "shards"))
