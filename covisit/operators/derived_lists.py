"""Rankings that need no factor model (per-user, two-hop and popularity), and diffs between list versions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    col,
    count_distinct,
    desc,
    expr,
    posexplode,
    size,
)

from covisit.functions.ids import ITEM_COLUMNS
from covisit.operators.skew import (
    find_rare_oversized_groups,
    salted_join,
    choose_partition_count,
    top_per_group,
)
from covisit.operators.visits import VISIT_COLUMNS, visitor_counts
from covisit.scratch import materialize
from covisit.session import run_concurrently
from covisit.settings import LIST_LENGTH

# Each task ranks the candidates for about this many visits. This doesn't affect results.
VISITS_PER_TASK = 150_000


def _score_descending(decimals: int) -> Column:
    """Return a descending sort key on `score`, rounded so that summation order cannot break ties."""
    return expr(f"floor(score * 1e{decimals} + 0.5D)").desc()


def _sum_scores_excluding_keys(
    candidates: DataFrame, excluded_keys: DataFrame
) -> DataFrame:
    """Sum `score` per key and drop `excluded_keys`, in a single shuffle."""
    return _sum_scores_unless_null(
        candidates.unionByName(excluded_keys, allowMissingColumns=True),
        excluded_keys.columns,
    )


def _sum_scores_unless_null(candidates: DataFrame, key: list[str]) -> DataFrame:
    """Sum `score` per key, dropping keys that have any null score."""
    return (
        candidates.groupBy(*key)
        .agg(F.sum("score").alias("score"), expr("every(score IS NOT NULL) AS allowed"))
        .filter("allowed")
        .drop("allowed")
    )


def user_lists(visits: DataFrame, lists: DataFrame, n: int = LIST_LENGTH) -> DataFrame:
    """Return each user's top `n` unvisited items, by similarity summed over their visited items' lists.

    Lists are joined to visits as arrays and exploded only in the task that ranks that user's candidates.
    Individual candidates are shuffled only for users with too many visits for one task.
    """
    nested_lists = lists.groupBy("project", "city").agg(
        expr("collect_list(struct(rec_project, jaccard)) AS entries")
    )
    packed_lists, large_users, n_partitions = run_concurrently(
        visits.sparkSession,
        lambda: materialize(
            nested_lists.select(
                *ITEM_COLUMNS, "entries.rec_project", "entries.jaccard"
            ),
            "packed-lists",
        ),
        lambda: find_rare_oversized_groups(visits, ["user_id"], VISITS_PER_TASK),
        lambda: choose_partition_count(visits, VISITS_PER_TASK),
    )

    def join_lists(user_visits: DataFrame) -> DataFrame:
        return salted_join(
            user_visits.select(*VISIT_COLUMNS), packed_lists, ITEM_COLUMNS, "left"
        )

    def rank_candidates(visits_with_lists: DataFrame) -> DataFrame:
        # Append the visited project so that arrays_zip pads its score with null, which excludes it.
        candidates_expr = "arrays_zip(array_append(coalesce(rec_project, array()), project), coalesce(jaccard, array()))"
        candidates = visits_with_lists.selectExpr(
            "user_id", "city", f"inline({candidates_expr}) AS (project, score)"
        )
        top_items = top_per_group(
            _sum_scores_unless_null(candidates, VISIT_COLUMNS),
            ["user_id"],
            [_score_descending(9), *ITEM_COLUMNS],
            n,
        )
        return top_items.select("user_id", "list_rank", *ITEM_COLUMNS, "score")

    if large_users is None:
        return rank_candidates(join_lists(visits).repartition(n_partitions, "user_id"))
    regular_visits, large_user_visits = (
        join_lists(salted_join(visits, large_users, ["user_id"], how))
        for how in ("left_anti", "left_semi")
    )
    return rank_candidates(
        regular_visits.repartition(n_partitions, "user_id")
    ).unionByName(rank_candidates(large_user_visits))


def two_hop_entries(lists: DataFrame, n: int = LIST_LENGTH) -> DataFrame:
    """Return two-hop neighbours to backfill the nested `lists` that have fewer than `n` entries."""
    existing_entries = lists.filter(size("entries") < n).selectExpr(
        *ITEM_COLUMNS, "size(entries) AS taken", "inline(entries)"
    )
    first_hops = existing_entries.selectExpr(
        *ITEM_COLUMNS, "taken", "rec_project AS via", "jaccard AS first"
    )
    second_hops = lists.selectExpr("city", "project AS via", "inline(entries)")
    candidates = (
        salted_join(first_hops, second_hops, ["city", "via"])
        .filter("rec_project != project")
        .selectExpr(*ITEM_COLUMNS, "taken", "rec_project", "first * jaccard AS score")
    )
    new_entries = _sum_scores_excluding_keys(
        candidates, existing_entries.select(*ITEM_COLUMNS, "taken", "rec_project")
    )
    return (
        top_per_group(
            new_entries, ITEM_COLUMNS, [_score_descending(12), "rec_project"], n
        )
        .selectExpr(
            *ITEM_COLUMNS, "list_rank + taken AS list_rank", "rec_project", "score"
        )
        .filter(col("list_rank") <= n)
    )


def popular_items(visits: DataFrame, n: int = LIST_LENGTH) -> DataFrame:
    """Return each city's top `n` items by `visitors`, with `reach`, the share of its users who visited."""
    city_user_counts = visits.groupBy("city").agg(
        count_distinct("user_id").alias("users")
    )
    return (
        top_per_group(
            visitor_counts(visits), ["city"], [desc("visitors"), "project"], n
        )
        .join(city_user_counts, "city")
        .selectExpr(
            "city", "list_rank", "project", "visitors", "visitors / users AS reach"
        )
    )


def popularity_lists(items: DataFrame, n: int = LIST_LENGTH) -> DataFrame:
    """For each item, return the top `n` other items in its city by `visitors`."""
    top_items = (
        top_per_group(items, ["city"], [desc("visitors"), "project"], n + 1)
        .groupBy("city")
        .agg(
            expr(
                "sort_array(collect_list(struct(list_rank, project))).project AS leaders"
            )
        )
    )
    other_items = posexplode(
        F.slice(array_remove("leaders", col("project")), 1, n)
    ).alias("at", "rec_project")
    entries = salted_join(items, top_items, ["city"]).select(*ITEM_COLUMNS, other_items)
    return entries.selectExpr(*ITEM_COLUMNS, "at + 1 AS list_rank", "rec_project")


def list_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the items whose `recs` differ between two versions, treating a missing list as empty."""
    return (
        old.selectExpr(*ITEM_COLUMNS, "recs AS old")
        .join(new.selectExpr(*ITEM_COLUMNS, "recs AS new"), ITEM_COLUMNS, "full")
        .selectExpr(
            *ITEM_COLUMNS,
            "coalesce(old, array()) AS old_recs",
            "coalesce(new, array()) AS new_recs",
        )
        .filter("old_recs != new_recs")
        .selectExpr(
            "*",
            "size(array_except(new_recs, old_recs)) AS n_added",
            "size(array_except(old_recs, new_recs)) AS n_removed",
        )
    )


def apply_list_changes(old: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply the output of `list_changes` to `old` and return the new version of `(city, project, recs)`."""
    upserts = changes.filter("size(new_recs) > 0").selectExpr(
        *ITEM_COLUMNS, "new_recs AS recs"
    )
    return old.join(changes, ITEM_COLUMNS, "left_anti").unionByName(upserts)
