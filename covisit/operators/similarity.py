"""Item-item Jaccard similarity: the intersection over union of two items' user sets.

Every function expects deduplicated visits and scans them more than once, so pass a materialized
table such as the result of `visits.materialize_visits`.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, expr, sort_array, struct

from covisit.functions.ids import ITEM_COLUMNS, unpack_item_key, item_key
from covisit.operators import baskets
from covisit.operators.baskets import (
    count_common_users,
    find_large_baskets,
    member_pairs,
)
from covisit.operators.covisits import CoVisits, best_partners_local, jaccard
from covisit.operators.skew import (
    finest_first,
    find_oversized_groups,
    salted_join,
    choose_partition_count,
)
from covisit.operators.visits import with_visitor_counts
from covisit.scratch import materialize
from covisit.session import run_concurrently, fits_broadcast
from covisit.settings import LIST_LENGTH

# Users with more projects than this in one city are counted by cohort. Does not affect results.
HEAVY_IN_CITY = 256
# Cities with more visits than this have their pairs distributed across the cluster. Does not affect results.
CITY_VISITS_IN_ONE_TASK = 250_000

PAIR = ["city_a", "project_a", "city_b", "project_b"]


def similar_pairs(
    visits: DataFrame,
    member_cols: Sequence[str] = ITEM_COLUMNS,
    scope: Sequence[str] = (),
) -> DataFrame:
    """Return all member pairs within a scope that share a user, with their counts and `jaccard`.

    Members are identified by `member_cols` (items by default). The lower member's columns end in `_a`.
    """
    visits_with_counts, large_baskets = run_concurrently(
        visits.sparkSession,
        lambda: with_visitor_counts(visits, [*scope, *member_cols]),
        lambda: find_large_baskets(visits, scope),
    )
    return count_common_users(
        visits_with_counts, [*member_cols, "visitors"], scope, large_baskets
    ).withColumn("jaccard", jaccard())


def covisit_lists(
    visits: DataFrame, n: int = LIST_LENGTH, scope: Sequence[str] = ()
) -> DataFrame:
    """Return each item's `n` most similar items in the same city, breaking ties by lowest project ID.

    The output is `(*scope, city, project, list_rank, rec_project, n_common, jaccard)`. Each `scope`
    group is processed independently. Cross-city pairs are never generated.
    """
    top_partners = _best_partners(visits, [*scope, "city"], n)
    _, rec_project = unpack_item_key("item_b", "rec_{}")
    return top_partners.select(
        *scope,
        *unpack_item_key("item_a"),
        "list_rank",
        rec_project,
        "n_common",
        "jaccard",
    )


def _best_partners(visits: DataFrame, city: list[str], n: int) -> DataFrame:
    """Find each item's top `n` partners, shuffling pairs only for skewed cities.

    A city is skewed if it has too many visits for one task or a heavy user such as a crawler.
    For inputs of a few megabytes, detecting skew would take longer than shuffling all pairs.
    """
    if fits_broadcast(visits):
        return CoVisits.of(visits, city, HEAVY_IN_CITY).best_partners(n)
    n_tasks, *oversized = run_concurrently(
        visits.sparkSession,
        lambda: choose_partition_count(visits, CITY_VISITS_IN_ONE_TASK),
        lambda: find_oversized_groups(visits, city, CITY_VISITS_IN_ONE_TASK),
        lambda: find_oversized_groups(visits, [*city, "user_id"], HEAVY_IN_CITY),
    )
    skewed_city_dfs = [
        groups.select(*city) for groups in oversized if groups is not None
    ]
    if not skewed_city_dfs:
        return best_partners_local(visits, city, n, n_tasks)
    # Wrap the join key in a struct so that the join is null-safe on scope columns.
    skewed_cities = materialize(
        reduce(DataFrame.union, skewed_city_dfs)
        .distinct()
        .select(struct(*city).alias("place")),
        "crowded",
    )
    keyed_visits = visits.select(
        *city, "user_id", "project", struct(*city).alias("place")
    )
    regular_visits, skewed_visits = (
        salted_join(keyed_visits, skewed_cities, ["place"], how).drop("place")
        for how in ("left_anti", "left_semi")
    )
    skewed_partners = CoVisits.of(
        materialize(skewed_visits, "crowded-visits"), city, HEAVY_IN_CITY
    ).best_partners(n)
    return best_partners_local(regular_visits, city, n, n_tasks).unionByName(
        skewed_partners
    )


def collect_lists(lists: DataFrame) -> DataFrame:
    """Aggregate each list into one row with sorted `entries` of `(list_rank, rec_project, jaccard)`."""
    entries = sort_array(collect_list(struct("list_rank", "rec_project", "jaccard")))
    return (
        lists.groupBy(*finest_first(ITEM_COLUMNS))
        .agg(entries.alias("entries"))
        .select(*ITEM_COLUMNS, "entries")
    )


def partner_counts(visits: DataFrame) -> DataFrame:
    """Count `partners` and `same_city_partners` for each item that shares a user with another item."""
    counts = CoVisits.unweighted(visits, baskets.BASKET_SIZE).partner_counts()
    return counts.select(*unpack_item_key(), "partners", "same_city_partners")


def pair_count_changes(visits: DataFrame, same_city: bool = False) -> DataFrame:
    """Compute the delta in each pair's `n_common` from inserted and deleted visits.

    `visits` must contain all visits of the affected users, with a `change` of 1 (inserted),
    -1 (deleted) or 0 (unchanged). Pairs of two unchanged visits are never generated.
    """
    scope = ["city"] if same_city else []
    flagged_visits = visits.select(
        *scope, "user_id", expr("change = 0 AS passive"), "change", item_key()
    )
    return (
        member_pairs(
            flagged_visits,
            ["passive", "change", "item"],
            scope,
            find_large_baskets(flagged_visits, scope),
        )
        .filter("change_a + change_b != 0")
        .groupBy(
            expr("least(item_a, item_b) AS low"),
            expr("greatest(item_a, item_b) AS high"),
        )
        .agg(F.sum("change_a").alias("n_common"))
        .filter("n_common != 0")
        .select(
            *unpack_item_key("low", "{}_a"),
            *unpack_item_key("high", "{}_b"),
            "n_common",
        )
    )
