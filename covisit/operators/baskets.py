"""Group each user's viewed items into baskets and generate co-occurrence pairs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import collect_list, count, sort_array, struct

from covisit.operators.skew import finest_first, find_oversized_groups, with_tiles
from covisit.session import get_shuffle_partitions

BASKET_SIZE = 1024


def baskets(
    df: DataFrame,
    basket_keys: Sequence[str],
    member: Column,
    large_baskets: DataFrame | None,
    size: int,
) -> DataFrame:
    """Collect each basket's sorted `members`, splitting `large_baskets` into one row per `tile` of about `size`.

    Rows are repartitioned before aggregating because map-side `collect_list` would not reduce shuffle size.
    """
    tiled = with_tiles(
        df.select(*basket_keys, member.alias("member")),
        large_baskets,
        basket_keys,
        "member",
        size,
    )
    repartitioned = (
        tiled.repartition(*basket_keys)
        if large_baskets is None
        else tiled.repartition(*basket_keys, "tile")
    )
    members = sort_array(collect_list("member")).alias("members")
    return repartitioned.groupBy(*finest_first(basket_keys), "n_tiles", "tile").agg(
        members
    )


def find_large_baskets(df: DataFrame, scope: Sequence[str] = ()) -> DataFrame | None:
    """Return the users whose baskets `member_pairs` must split into tiles, or None if there are none."""
    return find_oversized_groups(df, [*scope, "user_id"], BASKET_SIZE)


def member_pairs(
    df: DataFrame,
    member_cols: Sequence[str],
    scope: Sequence[str],
    large_baskets: DataFrame | None,
) -> DataFrame:
    """Generate one row per pair of members for each user and scope, with the smaller member first.

    `df` must contain distinct `(*scope, user_id, *member_cols)` rows. Output member columns are
    suffixed with `_a` and `_b`. `large_baskets` are split into tiles, with one row per tile pair,
    so pair generation for heavy users such as crawlers is distributed across the cluster. Callers
    aggregate the pairs in the stage that generates them, so individual pairs are never shuffled.

    If the first member column is the boolean `passive`, pairs of two passive members are skipped.
    """
    active_predicate = "NOT {}.passive" if member_cols[0] == "passive" else "true"
    tiles = baskets(
        df, [*scope, "user_id"], struct(*member_cols), large_baskets, BASKET_SIZE
    )
    pairs = (
        tiles.filter("size(members) > 1")
        .selectExpr(*scope, "members", "posexplode(members) AS (at, a)")
        .filter(active_predicate.format("a"))
        .selectExpr(*scope, "a", "explode(slice(members, at + 2, size(members))) AS b")
    )
    if large_baskets is not None:
        pairs = pairs.unionByName(
            _cross_tile_pairs(tiles.filter("n_tiles > 1"), scope, active_predicate)
        )
    return pairs.selectExpr(
        *scope, *(f"{side}.{c} AS {c}_{side}" for side in "ab" for c in member_cols)
    )


def _cross_tile_pairs(
    tiles: DataFrame, scope: Sequence[str], active_predicate: str
) -> DataFrame:
    basket_keys = [*scope, "user_id"]
    all_tiles_expr = "explode(sequence(0, n_tiles - 1))"
    lower = tiles.selectExpr(
        *basket_keys, "tile AS low", f"{all_tiles_expr} AS high", "members AS xs"
    )
    upper = tiles.selectExpr(
        *basket_keys, f"{all_tiles_expr} AS low", "tile AS high", "members AS ys"
    )
    # Set the partition count explicitly: small inputs explode into many pairs here, and adaptive
    # query execution (AQE) would coalesce the partitions based on their size in bytes.
    join_keys = [*basket_keys, "low", "high"]
    n_partitions = get_shuffle_partitions(tiles.sparkSession)
    return (
        lower.filter("low < high")
        .join(upper, join_keys)
        .repartition(n_partitions, *join_keys)
        .selectExpr(
            "*", f"filter(ys, y -> {active_predicate.format('y')}) AS active_ys"
        )
        .selectExpr(*scope, "ys", "active_ys", "explode(xs) AS x")
        .selectExpr(
            *scope,
            "x",
            f"explode(if({active_predicate.format('x')}, ys, active_ys)) AS y",
        )
        .selectExpr(*scope, "least(x, y) AS a", "greatest(x, y) AS b")
    )


def count_common_users(
    df: DataFrame,
    member_cols: Sequence[str],
    scope: Sequence[str],
    large_baskets: DataFrame | None,
) -> DataFrame:
    """Count the shared users (`n_common`) of each distinct pair from `member_pairs`."""
    pairs = member_pairs(df, member_cols, scope, large_baskets)
    return pairs.groupBy(*pairs.columns).agg(count("*").alias("n_common"))


def symmetrize_pairs(pairs: DataFrame, member_cols: Sequence[str]) -> DataFrame:
    """Emit each pair in both directions in a single pass over `pairs`."""
    pair_cols = [f"{column}_{side}" for side in "ab" for column in member_cols]
    swapped_cols = [f"{column}_{side}" for side in "ba" for column in member_cols]
    stack_expr = (
        f"stack(2, {', '.join(pair_cols + swapped_cols)}) AS ({', '.join(pair_cols)})"
    )
    return pairs.selectExpr(
        *(column for column in pairs.columns if column not in pair_cols), stack_expr
    )
