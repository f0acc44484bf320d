"""Data skew helpers that spread a hot key, such as a promoted project or a crawler, across tasks."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    shiftright,
    sort_array,
    spark_partition_id,
    xxhash64,
)

from covisit.scratch import materialize_measured
from covisit.session import fits_broadcast, get_shuffle_partitions

ROWS_PER_LANE = 100_000

# Caps the size of the hot key broadcast. Any key beyond the cap is joined unsalted, and accounts
# for less than 0.01% of the rows.
MAX_HOT_KEYS = 10_000

_SCREENING_BUCKETS = 16_384
_FILTER_BUCKETS = 2**20
_BAND_BITS = 16


def find_oversized_groups(
    rows: DataFrame, keys: Sequence[str], max_rows: int
) -> DataFrame | None:
    """Return the keys with more than `max_rows` rows and their `n_rows`, or None if there are none."""
    oversized = (
        rows.groupBy(*keys)
        .agg(count("*").alias("n_rows"))
        .filter(col("n_rows") > max_rows)
    )
    table, n_groups = materialize_measured(oversized, "oversized", count("*"))
    return table if n_groups else None


def find_rare_oversized_groups(
    rows: DataFrame, keys: Sequence[str], max_rows: int
) -> DataFrame | None:
    """Like `find_oversized_groups`, for high-cardinality keys. Shuffles keys only if a hash bucket exceeds `max_rows`."""
    if not fits_broadcast(rows):
        buckets = rows.select(
            pmod(xxhash64(*keys), lit(_SCREENING_BUCKETS)).alias("bucket")
        )
        if find_oversized_groups(buckets, ["bucket"], max_rows) is None:
            return None
    return find_oversized_groups(rows, keys, max_rows)


def with_tiles(
    rows: DataFrame,
    large_groups: DataFrame | None,
    keys: Sequence[str],
    member_col: str,
    size: int,
) -> DataFrame:
    """Split each of `large_groups` into `n_tiles` tiles of about `size` rows by hashing `member_col`.

    All other groups get a single `tile`.
    """
    if large_groups is None:
        return rows.selectExpr("*", "1L AS n_tiles", "0L AS tile")
    return (
        salted_join(rows, large_groups, keys, "left")
        .select(*rows.columns, expr(f"coalesce(ceil(n_rows / {size}), 1) AS n_tiles"))
        .withColumn("tile", pmod(xxhash64(member_col), col("n_tiles")))
    )


def choose_partition_count(rows: DataFrame, rows_per_task: int) -> int:
    """Return a partition count for a materialized table that uses all cores and bounds the rows per task."""
    return max(
        rows.sparkSession.sparkContext.defaultParallelism,
        math.ceil(rows.count() / rows_per_task),
    )


def find_hot_keys(
    rows: DataFrame, keys: Sequence[str], rows_per_bucket: int
) -> DataFrame | None:
    """Return a broadcast table of hot keys and their salt bucket counts (`lanes`), or None if there are none."""
    oversized = find_oversized_groups(rows, keys, rows_per_bucket)
    if oversized is None:
        return None
    max_buckets = 8 * get_shuffle_partitions(rows.sparkSession)
    return broadcast(
        oversized.orderBy(desc("n_rows"), *keys)
        .limit(MAX_HOT_KEYS)
        .selectExpr(
            *keys, f"least(ceil(n_rows / {rows_per_bucket}), {max_buckets}) AS lanes"
        )
    )


def into_lanes(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    hot: DataFrame | None,
    salt: Column,
) -> tuple[DataFrame, DataFrame]:
    """Add a salt bucket column, `lane`, to both sides of a join or cogroup.

    For each `hot` key, `rows` are distributed across its buckets by `salt`, and the matching rows of
    `table` are replicated to every bucket. All other keys use a single bucket.
    """
    if hot is None:
        return rows.selectExpr("*", "0L AS lane"), table.selectExpr("*", "0L AS lane")
    n_buckets = coalesce("lanes", lit(1))
    salt_bucket = pmod(salt, n_buckets).alias("lane")
    all_salt_buckets = explode(sequence(lit(0), n_buckets - 1)).alias("lane")
    return (
        rows.join(hot, list(keys), "left").select(*rows.columns, salt_bucket),
        table.join(hot, list(keys), "left").select(*table.columns, all_salt_buckets),
    )


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    like: DataFrame | None = None,
    salt: Column | None = None,
) -> DataFrame:
    """Join `rows`, which may have skewed keys or duplicates, to the lookup `table`, salting hot keys.

    Salting is skipped if Spark will broadcast `table`, since `rows` is then not shuffled.
    Otherwise hot keys are detected by scanning `rows`, or `like`, a cheaper table with the same keys.
    The salt defaults to the source partition ID; pass `salt` for a finer-grained distribution.
    """
    if fits_broadcast(table):
        return rows.join(table, list(keys), how)
    hot = find_hot_keys(rows if like is None else like, keys, ROWS_PER_LANE)
    salted_rows, replicated_table = into_lanes(
        rows, table, keys, hot, spark_partition_id() if salt is None else salt
    )
    return salted_rows.join(replicated_table, [*keys, "lane"], how).drop("lane")


def prefilter_by_key_hash(
    rows: DataFrame, filter_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Filter `rows` to the keys in a small `filter_df` without shuffling `rows`. May keep false positives.

    Only the keys' hash buckets are broadcast, so the fixed bucket count bounds the broadcast size.
    """
    bucket = pmod(
        xxhash64(*(col(key).cast("string") for key in keys)), lit(_FILTER_BUCKETS)
    )
    filter_buckets = filter_df.select(bucket.alias("wanted_bucket")).distinct()
    return rows.join(
        broadcast(filter_buckets), bucket == col("wanted_bucket"), "left_semi"
    )


def range_bucket(value_col: str) -> Column:
    """Bucket consecutive integers into ranges small enough to collect into one row."""
    return shiftright(value_col, _BAND_BITS)


def deduplicate_in_runs(rows: DataFrame, value_col: str) -> DataFrame:
    """Deduplicate `rows`, grouping those that differ only by nearby `value_col` values into sorted runs.

    `value_col` must be non-null. Each run is shuffled as one row and compresses well afterwards.
    A run spans one `range_bucket`, which bounds its size.
    """
    group_cols = [column for column in rows.columns if column != value_col]
    runs = rows.groupBy(*group_cols, range_bucket(value_col)).agg(
        collect_set(value_col).alias("run")
    )
    return runs.withColumn(value_col, explode(sort_array("run"))).select(*rows.columns)


def top_per_group(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the top `n` rows of each group, with a 1-based `list_rank`.

    Spark also applies the limit before the shuffle (for n up to 1000), so even a very large group
    shuffles at most `n` rows per task.
    """
    row_number = F.row_number().over(
        Window.partitionBy(*finest_first(keys)).orderBy(*order_by)
    )
    return rows.withColumn("list_rank", row_number).filter(col("list_rank") <= n)


def finest_first(keys: Sequence[str]) -> list[str]:
    """Reverse coarse-to-fine keys, since Spark sorts fastest when the first key is the most selective."""
    return list(reversed(keys))
