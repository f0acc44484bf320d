"""Shards of bounded size by extendible hashing, in SQL functions alone.

A directory is indexed by the leading bits of each document's hash, and its slots point to buckets.
A bucket that is too large splits on one more bit while the others stay, so when documents are
added, only those in the shards that overflow move.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    lit,
    monotonically_increasing_id,
    octet_length,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

from covisit.llm.rows import restore_columns, stash_columns, text_or_empty
from covisit.operators.numbering import numbered
from covisit.operators.skew import salted_join
from covisit.scratch import materialize, materialize_measured

SHARD_BYTES = 32 << 20
HASH_BITS = 63

# The directory has pages, so that one deep bucket does not double all of it. A further page covers
# this many more bits, for those buckets only that are still too large.
PAGE_BITS = 8


def assign_shards(docs: DataFrame, max_bytes: int = SHARD_BYTES) -> DataFrame:
    """Add each row's `n_bytes` of UTF-8 text, its `shard` and the `depth` of that shard in bits.

    A shard is named by its bits, such as `s0110`, and holds at most `max_bytes`, except that a
    longer document is alone in its shard. A null text has no bytes, and a null id is hashed like
    any other. No bit can part rows that repeat both id and text; if they are too many for one
    shard, they are dealt over overflow shards `s0110-0`, `s0110-1` and so on.
    Other columns pass through unless they are named like a result; an empty table gives no rows.
    """
    if max_bytes < 1:
        raise ValueError("max_bytes must be positive")
    rows = stash_columns(
        docs,
        hash=shiftrightunsigned(xxhash64("doc_id", "text"), 64 - HASH_BITS),
        n_bytes=octet_length(text_or_empty()).cast("bigint"),
        bucket=lit(None),
    )
    sizes, total = materialize_measured(
        rows.select("hash", "n_bytes"), "sizes", F.sum("n_bytes")
    )
    waiting, overflowing = sizes, False
    first = 0
    last = ((total or 0) // max_bytes).bit_length() + 2
    while True:
        page, placed, overflow = _directory_page(waiting, first, last, max_bytes)
        slot = shiftright("hash", HASH_BITS - last)
        looked_up = salted_join(
            rows.withColumn("slot", slot),
            page,
            ["slot"],
            "left",
            sizes.withColumn("slot", slot),
        )
        rows = looked_up.withColumn("bucket", coalesce("bucket", "entry")).drop(
            "slot", "entry"
        )
        overflowing |= overflow
        if placed:
            break
        waiting = salted_join(
            waiting.withColumn("slot", slot), page, ["slot"], "left_anti"
        )
        first = last + 1
        last = min(last + PAGE_BITS, HASH_BITS)

    named = rows.withColumn(
        "shard", expr("concat('s', lpad(bin(bucket.prefix), bucket.depth, '0'))")
    )
    if overflowing:
        named = _with_overflow_shards(named)
    return restore_columns(named, docs, "n_bytes", "shard", depth=col("bucket.depth"))


def write_shards(docs: DataFrame, path: str, max_bytes: int = SHARD_BYTES) -> DataFrame:
    """Write one Parquet file for each shard to `<path>/shard=<name>/`, and return what was written.

    The path must not exist yet.
    """
    sharded = assign_shards(docs, max_bytes)
    sharded.repartition("shard").write.partitionBy("shard").parquet(path)
    return docs.sparkSession.read.schema(sharded.schema).parquet(path)


def _directory_page(
    sizes: DataFrame, first: int, last: int, max_bytes: int
) -> tuple[DataFrame, bool, bool]:
    """The `entry` of each `slot` of `last` bits that lies in a bucket of `first` to `last` bits.

    Also tells whether that places all rows, and whether any bucket overflows. The rows are read
    once: their sums by slot give the size of every bucket that splitting could reach.
    """
    totals = [
        expr(f"{how}({name}) AS {name}")
        for how, name in [("sum", "n_bytes"), ("min", "low"), ("max", "high")]
    ]
    candidates = (
        sizes.selectExpr(
            f"shiftright(hash, {HASH_BITS - last}) AS slot",
            "n_bytes",
            "hash AS low",
            "hash AS high",
        )
        .groupBy("slot")
        .agg(*totals, count("*").alias("n_rows"))
        .selectExpr("*", f"explode(sequence({first}, {last})) AS depth")
        .groupBy("depth", expr(f"shiftright(slot, {last} - depth) AS prefix"))
        .agg(*totals, F.sum("n_rows").alias("n_rows"))
    )
    with_sibling = "OVER (PARTITION BY shiftright(prefix, 1), depth)"
    reached, unplaced, overflowing = materialize_measured(
        candidates.withColumns(
            {
                "splits": _must_split("n_bytes", "low", "high", max_bytes),
                "parent_splits": _must_split(
                    f"sum(n_bytes) {with_sibling}",
                    f"min(low) {with_sibling}",
                    f"max(high) {with_sibling}",
                    max_bytes,
                ),
                "parts": expr(
                    f"if(n_bytes > {max_bytes} AND low = high,"
                    f" ceil(n_rows / greatest({max_bytes} DIV (n_bytes DIV n_rows), 1)), 1)"
                ),
            }
        ).filter("depth = 0 OR parent_splits"),
        "buckets",
        count_if(expr(f"splits AND depth = {last}")),
        count_if(expr("parts > 1")),
    )
    slots = f"sequence(shiftleft(prefix, {last} - depth), ~shiftleft(~prefix, {last} - depth))"
    page = reached.filter("NOT splits").selectExpr(
        f"explode({slots}) AS slot", "struct(depth, prefix, parts) AS entry"
    )
    return materialize(page, "directory"), not unplaced, bool(overflowing)


def _must_split(
    n_bytes: str, lowest_hash: str, highest_hash: str, max_bytes: int
) -> Column:
    return expr(f"{n_bytes} > {max_bytes} AND {lowest_hash} < {highest_hash}")


def _with_overflow_shards(rows: DataFrame) -> DataFrame:
    """Deal the rows of each bucket that has several `parts` over them in turn."""
    repeats = rows.filter("bucket.parts > 1").withColumn(
        "arrival", monotonically_increasing_id()
    )
    in_turn, _ = numbered(materialize(repeats, "repeats"), ["hash", "arrival"], "turn")
    dealt = in_turn.withColumn("shard", expr("concat(shard, '-', turn % bucket.parts)"))
    return rows.filter("bucket.parts = 1").unionByName(dealt.select(*rows.columns))
