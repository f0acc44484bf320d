"""Item co-occurrence counts that avoid generating item pairs for heavy users.

A crawler that views m items generates m * (m - 1) / 2 pairs, which carry little signal.
Items with the same set of heavy users form a *cohort*. The number of heavy users two items share
depends only on their cohorts, so it is counted once per cohort pair, and only regular users
generate item pairs. Lists and partner counts are identical to those from generating every pair.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, desc, expr, lit, struct

from covisit.functions.ids import item_key
from covisit.operators.baskets import (
    count_common_users,
    find_large_baskets,
    member_pairs,
    symmetrize_pairs,
)
from covisit.operators.skew import (
    deduplicate_in_runs,
    find_oversized_groups,
    salted_join,
    top_per_group,
)
from covisit.operators.visits import visitor_counts
from covisit.scratch import materialize, materialize_measured
from covisit.session import run_concurrently, fits_broadcast

# A large user is heavy if they rank in the top FOREMOST_USERS of their scope by visit count or exceed
# HEAVY_SHARE of the largest user's count. These thresholds don't affect results.
FOREMOST_USERS = 8
HEAVY_SHARE = 1 / 16

_NO_COHORT = -1
_MEMBER = ["item", "visitors"]
_PAIR = ["item_a", "visitors_a", "item_b", "visitors_b"]


def jaccard() -> Column:
    """Compute a pair's Jaccard similarity from `n_common`, `visitors_a` and `visitors_b`."""
    return expr("n_common / (visitors_a + visitors_b - n_common)")


def top_similar_pairs(
    pairs: DataFrame, group_cols: Sequence[str], partner_col: str, n: int
) -> DataFrame:
    """Return each group's top `n` directed pairs by `jaccard`, with `list_rank`; ties go to the lower partner ID."""
    return top_per_group(
        pairs.withColumn("jaccard", jaccard()),
        group_cols,
        [desc("jaccard"), partner_col],
        n,
    )


def best_partners_local(
    visits: DataFrame, scope: Sequence[str], n: int, n_partitions: int
) -> DataFrame:
    """Like `CoVisits.best_partners`, for scopes that fit in one task and have no large users.

    Visits are shuffled once, by scope. Pairs are then generated, counted and ranked within each partition.
    """
    baskets = (
        visits.select(*scope, "user_id", "project")
        .repartition(n_partitions, *scope)
        .select(*scope, "user_id", item_key())
        .withColumn("visitors", count("*").over(Window.partitionBy("item", *scope)))
        .groupBy("user_id", *scope)
        .agg(collect_list(struct(*_MEMBER)).alias("members"))
    )
    pairs = (
        baskets.selectExpr(*scope, "members", "inline(members) AS (item_a, visitors_a)")
        .selectExpr(
            *scope, "item_a", "visitors_a", "inline(members) AS (item_b, visitors_b)"
        )
        .filter("item_a < item_b")
        .groupBy(*scope, *_PAIR)
        .agg(count("*").alias("n_common"))
    )
    return top_similar_pairs(
        symmetrize_pairs(pairs, _MEMBER), [*scope, "item_a"], "item_b", n
    )


@dataclass(frozen=True)
class CoVisits:
    """Item co-occurrences within each scope.

    `direct` holds the pairs that share a regular user, in both directions. Its `n_common` counts
    all shared users and `n_heavy` the heavy ones among them. `cohorts` maps each item visited by
    a heavy user to its cohort, and `overlaps` holds `n_heavy` per cohort pair; both are
    None if there are no heavy users.
    """

    scope: list[str]
    direct: DataFrame
    cohorts: DataFrame | None = None
    overlaps: DataFrame | None = None

    @classmethod
    def of(
        cls, visits: DataFrame, scope: Sequence[str], heavy_threshold: int
    ) -> CoVisits:
        """Build co-occurrences; only users with more than `heavy_threshold` items in a scope can be heavy."""
        scope = list(scope)
        user_cols = [*scope, "user_id"]
        item_cols = [*scope, "item"]
        user_items = visits.select(*user_cols, item_key())
        items, large_users = run_concurrently(
            visits.sparkSession,
            lambda: materialize(
                visitor_counts(user_items, item_cols), "visitor-counts"
            ),
            lambda: find_oversized_groups(user_items, user_cols, heavy_threshold),
        )
        if large_users is not None:
            return cls._by_cohorts(user_items, items, large_users, scope)
        pairs = count_common_users(
            salted_join(user_items, items, item_cols), _MEMBER, scope, None
        )
        return cls(
            scope, symmetrize_pairs(pairs.withColumn("n_heavy", lit(0)), _MEMBER)
        )

    @classmethod
    def unweighted(cls, visits: DataFrame, heavy_threshold: int) -> CoVisits:
        """Build co-occurrences over the whole log for `partner_counts`, which needs no user counts on direct pairs."""
        user_items = visits.select("user_id", item_key())
        if (
            large_users := find_oversized_groups(
                user_items, ["user_id"], heavy_threshold
            )
        ) is not None:
            return cls._by_cohorts(
                user_items,
                materialize(visitor_counts(user_items, ["item"]), "visitor-counts"),
                large_users,
                [],
            )
        pairs = deduplicate_in_runs(
            member_pairs(user_items, ["item"], [], None), "item_b"
        )
        return cls([], symmetrize_pairs(pairs.withColumn("n_heavy", lit(0)), ["item"]))

    @classmethod
    def _by_cohorts(
        cls,
        visits: DataFrame,
        items: DataFrame,
        large_users: DataFrame,
        scope: list[str],
    ) -> CoVisits:
        user_cols = [*scope, "user_id"]
        heavy_users, other_large_users = _split_heavy_users(large_users, scope)
        heavy_visits = materialize(
            salted_join(visits, heavy_users, user_cols, "left_semi"), "crawled-visits"
        )
        items = _with_cohorts(items, heavy_visits, scope)
        cohorts = items.filter(col("cohort") != _NO_COHORT)
        overlaps = _count_cohort_overlaps(heavy_visits, cohorts, scope)

        regular_visits = salted_join(
            salted_join(visits, heavy_users, user_cols, "left_anti"),
            items,
            [*scope, "item"],
            like=visits,
        )
        pairs = count_common_users(
            regular_visits, [*_MEMBER, "cohort"], scope, other_large_users
        )
        if not fits_broadcast(overlaps):
            pairs = materialize(pairs, "pairs")
        pairs = (
            salted_join(pairs, overlaps, [*scope, "cohort_a", "cohort_b"], "left")
            .fillna({"n_heavy": 0})
            .selectExpr(*scope, *_PAIR, "n_common + n_heavy AS n_common", "n_heavy")
        )
        return cls(scope, symmetrize_pairs(pairs, _MEMBER), cohorts, overlaps)

    def best_partners(self, n: int) -> DataFrame:
        """Return the `n` most similar `item_b` per `item_a`, with `list_rank`, `n_common` and `jaccard`."""
        item_cols = [*self.scope, "item_a"]
        pairs = self.direct.drop("n_heavy")
        if self.cohorts is not None:
            # A direct pair may appear again with only its heavy users counted, so the top n are
            # among the first 2n rows. The following steps reuse this shuffle.
            candidates = top_similar_pairs(
                pairs.unionByName(self._best_heavy_links(n)), item_cols, "item_b", 2 * n
            )
            pairs = candidates.groupBy(*self.scope, *_PAIR).agg(
                F.max("n_common").alias("n_common")
            )
        return top_similar_pairs(pairs, item_cols, "item_b", n)

    def _best_heavy_links(self, n: int) -> DataFrame:
        """Return the pairs that could reach an item's top `n` through heavy users alone.

        Counting only heavy users, partners with equal `n_heavy` rank by ascending visitor count,
        then by item ID. Only the first n + 1 are needed, one of which may be the item itself.
        """
        scope = self.scope

        def with_suffix(items: DataFrame, suffix: str) -> DataFrame:
            return items.selectExpr(
                *scope,
                *(f"{column} AS {column}_{suffix}" for column in ["cohort", *_MEMBER]),
            )

        top_items = top_per_group(
            self.cohorts, [*scope, "cohort"], ["visitors", "item"], n + 1
        )
        cohort_partners = salted_join(
            self.overlaps, with_suffix(top_items, "b"), [*scope, "cohort_b"]
        )
        candidates = top_per_group(
            cohort_partners,
            [*scope, "n_heavy", "cohort_a"],
            ["visitors_b", "item_b"],
            n + 1,
        )
        return (
            salted_join(
                with_suffix(self.cohorts, "a"),
                materialize(candidates, "offers"),
                [*scope, "cohort_a"],
            )
            .filter("item_a != item_b")
            .selectExpr(*scope, *_PAIR, "n_heavy AS n_common")
        )

    def partner_counts(self) -> DataFrame:
        """Count `partners` and `same_city_partners` for each item that has a partner."""
        scope = self.scope

        def build_count_exprs(col_a: str, col_b: str, weight: str) -> list[str]:
            same_city = f"shiftright({col_a}, 32) = shiftright({col_b}, 32)"
            return [
                f"{weight} AS partners",
                f"if({same_city}, {weight}, 0) AS same_city_partners",
            ]

        sums = [
            F.sum(column).alias(column) for column in ("partners", "same_city_partners")
        ]
        counts = self.direct.filter("n_heavy = 0").selectExpr(
            *scope, "item_a AS item", *build_count_exprs("item_a", "item_b", "1L")
        )
        if self.cohorts is not None:
            cohort_sizes = self.cohorts.groupBy(
                *scope, col("cohort").alias("cohort_b")
            ).count()
            count_excluding_self = "count - int(cohort_a = cohort_b)"
            cohort_partner_counts = (
                salted_join(self.overlaps, cohort_sizes, [*scope, "cohort_b"])
                .selectExpr(
                    *scope,
                    "cohort_a AS cohort",
                    *build_count_exprs("cohort_a", "cohort_b", count_excluding_self),
                )
                .groupBy(*scope, "cohort")
                .agg(*sums)
            )
            heavy_counts = salted_join(
                self.cohorts,
                materialize(cohort_partner_counts, "cohort-reach"),
                [*scope, "cohort"],
            )
            counts = counts.unionByName(heavy_counts.select(*counts.columns))
        return counts.groupBy(*scope, "item").agg(*sums)


def _split_heavy_users(
    large_users: DataFrame, scope: list[str]
) -> tuple[DataFrame, DataFrame | None]:
    """Split `large_users` into heavy users and the rest (None if all are heavy).

    Treating many smaller crawlers as heavy would fragment a large crawler's items into so many
    cohorts that pairing the cohorts would cost more than pairing the smaller crawlers' items.
    """
    n_large, max_rows = large_users.agg(count("*"), F.max("n_rows")).first()
    top_users = top_per_group(
        large_users, scope, [desc("n_rows"), "user_id"], FOREMOST_USERS
    ).drop("list_rank")
    selected_users = top_users.unionByName(
        large_users.filter(col("n_rows") > HEAVY_SHARE * max_rows)
    ).distinct()
    heavy_users, n_heavy = materialize_measured(
        selected_users, "heavy-users", count("*")
    )
    return heavy_users, large_users.subtract(heavy_users) if n_heavy < n_large else None


def _with_cohorts(
    items: DataFrame, heavy_visits: DataFrame, scope: list[str]
) -> DataFrame:
    """Assign each city's items to cohorts by a 128-bit fingerprint of their heavy users.

    A cohort's ID is its lowest item key, so it also encodes the city.
    """
    fingerprint = expr(
        "struct(shiftright(item, 32) AS city, bit_xor(xxhash64(1, user_id)) AS high,"
        " bit_xor(xxhash64(2, user_id)) AS low) AS fingerprint"
    )
    item_fingerprints = heavy_visits.groupBy(*scope, "item").agg(fingerprint)
    cohort_ids = item_fingerprints.groupBy(*scope, "fingerprint").agg(
        F.min("item").alias("cohort")
    )
    item_cohorts = salted_join(
        item_fingerprints, cohort_ids, [*scope, "fingerprint"]
    ).drop("fingerprint")
    return materialize(
        items.join(item_cohorts, [*scope, "item"], "left").fillna(
            {"cohort": _NO_COHORT}
        ),
        "cohorts",
    )


def _count_cohort_overlaps(
    heavy_visits: DataFrame, cohorts: DataFrame, scope: list[str]
) -> DataFrame:
    """Count the heavy users shared by each cohort pair, in both directions and including self-pairs."""
    representative_visits = heavy_visits.join(
        cohorts.filter("item = cohort"), [*scope, "item"]
    )
    user_cohorts = representative_visits.select(*scope, "user_id", "cohort")
    cross_pairs = count_common_users(
        user_cohorts, ["cohort"], scope, find_large_baskets(user_cohorts, scope)
    )
    self_pairs = (
        user_cohorts.groupBy(*scope, "cohort")
        .count()
        .selectExpr(
            *scope, "cohort AS cohort_a", "cohort AS cohort_b", "count AS n_common"
        )
    )
    overlaps = symmetrize_pairs(cross_pairs, ["cohort"]).unionByName(self_pairs)
    return materialize(overlaps.withColumnRenamed("n_common", "n_heavy"), "overlaps")
