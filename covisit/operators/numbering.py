"""Assign dense indices to users and items, and build the matrices that use them."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, lit, monotonically_increasing_id

from covisit.functions.ids import ITEM_COLUMNS, item_id
from covisit.operators.skew import salted_join
from covisit.scratch import materialize
from covisit.session import run_concurrently

DICTIONARY_SCHEMA = "kind string, original_id string, idx bigint"

# Number of low bits that `monotonically_increasing_id` uses for the row index within a partition.
_ROW_BITS = 33


def numbered(
    df: DataFrame, order_cols: Sequence[str], index_col: str, start: int = 0
) -> tuple[DataFrame, int]:
    """Add a consecutive index in the given sort order, and return the result with its row count.

    An unpartitioned window would run in a single task. Instead, the rows are sorted across
    partitions and materialized with their position in the partition, which also keeps the indices
    stable across retries. Only one count per partition is collected.
    """
    sorted_df = materialize(
        df.orderBy(*order_cols).withColumn(index_col, monotonically_increasing_id()),
        "numbered",
    )
    partition_expr = f"int(shiftright({index_col}, {_ROW_BITS}))"
    partition_sizes = dict(sorted_df.groupBy(expr(partition_expr)).count().collect())
    offsets = accumulate(
        (partition_sizes.get(i, 0) for i in range(max(partition_sizes, default=0))),
        initial=start,
    )
    index_expr = f"array({', '.join(map(str, offsets))})[{partition_expr}] + {index_col} % {2**_ROW_BITS}"
    return sorted_df.withColumn(index_col, expr(index_expr)), sum(
        partition_sizes.values()
    )


def item_indices(visits: DataFrame) -> tuple[DataFrame, int]:
    """Return the visited items with an `item_idx` in ascending city and project order, and their count."""
    return numbered(visits.select(*ITEM_COLUMNS).distinct(), ITEM_COLUMNS, "item_idx")


def new_dictionary_entries(
    visits: DataFrame, existing: DataFrame | None = None
) -> DataFrame:
    """Return `(kind, original_id, idx)` entries for the users and items missing from `existing`.

    Within each kind, indices continue from the existing ones and are assigned in id order.
    """
    existing_counts = (
        {} if existing is None else dict(existing.groupBy("kind").count().collect())
    )

    def build_entries(kind: str, ids: DataFrame) -> DataFrame:
        ids = ids.toDF("original_id")
        if existing is not None:
            ids = ids.join(
                existing.filter(col("kind") == kind), "original_id", "left_anti"
            )
        indexed, _ = numbered(ids, ["original_id"], "idx", existing_counts.get(kind, 0))
        return indexed.select(lit(kind).alias("kind"), "original_id", "idx")

    users, items = run_concurrently(
        visits.sparkSession,
        lambda: build_entries("user", visits.select("user_id").distinct()),
        lambda: build_entries(
            "item", visits.select(*ITEM_COLUMNS).distinct().select(item_id())
        ),
    )
    return users.unionByName(items)


def rating_entries(visits: DataFrame) -> DataFrame:
    """Convert each visit to a visit matrix entry with `user_idx`, `item_idx` and a `rating` of 1."""
    indexed_visits, (users, _) = run_concurrently(
        visits.sparkSession,
        lambda: materialize(
            salted_join(visits, item_indices(visits)[0], ITEM_COLUMNS), "entries"
        ),
        lambda: numbered(visits.select("user_id").distinct(), ["user_id"], "user_idx"),
    )
    entries = salted_join(indexed_visits, users, ["user_id"])
    return entries.select(
        "user_id", item_id(), "user_idx", "item_idx", lit(1.0).alias("rating")
    )


def user_rows(visits: DataFrame) -> DataFrame:
    """Return each user's sparse row of the visit matrix: `item_idxs`, `n_items` and `vector_size`."""
    items, n_items = item_indices(visits)
    return (
        salted_join(visits, items, ITEM_COLUMNS)
        .repartition("user_id")
        .groupBy("user_id")
        .agg(
            expr("sort_array(collect_list(item_idx)) AS item_idxs"),
            count("*").alias("n_items"),
        )
        .withColumn("vector_size", lit(n_items).cast("bigint"))
    )
