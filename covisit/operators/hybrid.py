"""Hybrid recommender: rank co-visited projects first, then backfill by factor similarity.

A *recommendation table* has one row per item that receives a list: `(city, project, entries)`. Each
entry is `(rec_project, jaccard, score)`, where `jaccard` is 0 for backfilled entries. `score` is
always the factor score, so a list is not necessarily sorted by it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, first, lit

from covisit.functions.ids import ITEM_COLUMNS
from covisit.functions.vectors import dot, unit_vector
from covisit.operators.neighbours import best_matches, large_groups
from covisit.operators.scoring import SearchParams
from covisit.operators.similarity import covisit_lists
from covisit.operators.skew import (
    finest_first,
    find_oversized_groups,
    salted_join,
    choose_partition_count,
)
from covisit.operators.svd import FactorModel, truncated_svd
from covisit.operators.visits import flag_paired_items
from covisit.scratch import materialize
from covisit.session import run_concurrently, fits_broadcast
from covisit.settings import Settings

# Target number of pairs scored per task. Does not affect results.
PAIRS_PER_TASK = 500_000


@dataclass(frozen=True)
class Candidates:
    """Recommendation candidates derived from co-visits, before factor scoring.

    `lists` holds co-visit lists of up to `n` entries. `items` holds all recommendable items, with
    flags for whether each receives a list (`gets_list`) and whether co-visits fill it (`full`).
    """

    n: int
    lists: DataFrame
    items: DataFrame
    large_cities: DataFrame | None

    @classmethod
    def of(cls, visits: DataFrame, items: DataFrame, n: int) -> Candidates:
        """Build ranked candidates for `items` `(city, project, gets_list, ...)` from their `visits`."""
        lists = materialize(covisit_lists(visits, n).drop("n_common"), "lists")
        full_items = lists.filter(col("list_rank") == n).select(
            *ITEM_COLUMNS, lit(True).alias("full")
        )
        items = materialize(
            items.join(full_items, ITEM_COLUMNS, "left").fillna({"full": False}),
            "candidates",
        )
        return cls(n, lists, items, large_groups(items, ["city"]))

    def filled(self, factors: DataFrame, params: SearchParams) -> DataFrame:
        """Build the recommendation table, backfilling from materialized `(city, project, factors)` rows.

        Every item that receives a list has a row, even if it is the only one in its city. Co-visited
        projects always rank first, so only incomplete lists need a factor search. Such a list already
        has all of its co-visited projects, so the top n by factors suffice even after deduplication.
        """
        covisited = with_factor_score(self.lists, factors, params.size)
        if params.decimals is not None:
            covisited = covisited.withColumn("score", F.round("score", params.decimals))
        entry_expr = "struct(list_rank, struct(rec_project, jaccard, score) AS entry)"
        is_first_occurrence = (
            "(e, at) -> array_position(offers.rec_project, e.rec_project) = at + 1"
        )
        return (
            covisited.unionByName(self._closest(factors, params))
            .unionByName(
                self.items.filter("gets_list AND NOT full").select(*ITEM_COLUMNS),
                allowMissingColumns=True,
            )
            .repartition(*ITEM_COLUMNS)
            .groupBy(*finest_first(ITEM_COLUMNS))
            .agg(
                expr(
                    f"sort_array(collect_list({entry_expr}) FILTER (WHERE list_rank > 0)).entry AS offers"
                )
            )
            .selectExpr(
                *ITEM_COLUMNS,
                f"slice(filter(offers, {is_first_occurrence}), 1, {self.n}) AS entries",
            )
        )

    def _closest(self, factors: DataFrame, params: SearchParams) -> DataFrame:
        """Return the top factor matches for each incomplete list, ranked after all co-visit entries."""
        vectors = self.items.join(factors, ITEM_COLUMNS).selectExpr(
            "city",
            "project AS id",
            "factors AS vector",
            "gets_list AND NOT full AS asks",
        )
        project_type = self.items.schema["project"].dataType
        return best_matches(vectors, ["city"], params, self.large_cities).select(
            "city",
            col("id").cast(project_type).alias("project"),
            (col("list_rank") + self.n).alias("list_rank"),
            col("rec_id").cast(project_type).alias("rec_project"),
            lit(0.0).alias("jaccard"),
            "score",
        )


@dataclass(frozen=True)
class Recommender:
    """Co-visit candidates and a factor model trained on the same visits."""

    candidates: Candidates
    model: FactorModel
    similarity: str

    @classmethod
    def train(
        cls,
        visits: DataFrame,
        settings: Settings = Settings(),
        include_unpaired: bool = False,
        catalog: DataFrame | None = None,
    ) -> Recommender:
        """Train on materialized, distinct visits, computing the candidates and factors concurrently.

        Items that share no user with another item receive a list only with `include_unpaired`. If a
        `catalog` of distinct items is given, items outside it neither receive a list nor appear in
        one, but their visits still contribute to the factors.
        """

        def build_candidates() -> Candidates:
            items = flag_paired_items(visits).withColumn(
                "gets_list", col("paired") | include_unpaired
            )
            if catalog is None:
                return Candidates.of(visits, items, settings.list_length)
            catalog_items = items.join(catalog, ITEM_COLUMNS, "left_semi")
            return Candidates.of(
                _visits_to(visits, catalog), catalog_items, settings.list_length
            )

        components = run_concurrently(
            visits.sparkSession,
            build_candidates,
            lambda: truncated_svd(visits, settings.rank),
        )
        return cls(*components, settings.similarity)

    def variant(self, rank: int, similarity: str) -> Recommender:
        """Return the recommender for a lower rank or another similarity metric, without retraining."""
        return Recommender(self.candidates, self.model.truncated(rank), similarity)

    def recommendations(self) -> DataFrame:
        """Build the recommendation table."""
        factors = self.model.factors
        normalize = self.similarity == "cosine"
        if normalize:
            factors = factors.withColumn("factors", unit_vector("factors"))
        return self.candidates.filled(
            factors, SearchParams(self.candidates.n, self.model.rank, unit=normalize)
        )


def recommend(visits: DataFrame, settings: Settings = Settings()) -> DataFrame:
    """Train on materialized, distinct visits and return the recommendation table."""
    return Recommender.train(visits, settings).recommendations()


def recommend_by_features(
    visits: DataFrame, catalog: DataFrame, params: SearchParams
) -> DataFrame:
    """Recommend from a materialized `catalog` `(city, project, factors)`, including unvisited items."""
    items = catalog.select(*ITEM_COLUMNS, lit(True).alias("gets_list"))
    return Candidates.of(_visits_to(visits, catalog), items, params.n).filled(
        catalog, params
    )


def _visits_to(visits: DataFrame, items: DataFrame) -> DataFrame:
    """Filter `visits` to the given items. Other visits do not affect their pairwise Jaccard similarity."""
    return materialize(
        salted_join(visits, items.select(*ITEM_COLUMNS), ITEM_COLUMNS, "left_semi"),
        "chosen-visits",
    )


def with_factor_score(
    pairs: DataFrame,
    factors: DataFrame,
    size: int,
    a: str = "project",
    b: str = "rec_project",
) -> DataFrame:
    """Add `score`, the dot product of the factors, to materialized `pairs` of projects in the same city."""
    if fits_broadcast(factors):
        joined = pairs
        for project_col in (b, a):
            project_factors = factors.selectExpr(
                "city", f"project AS {project_col}", f"factors AS {project_col}_factors"
            )
            joined = salted_join(
                joined, project_factors, ["city", project_col], like=pairs
            )
    else:
        joined = _with_pair_factors(pairs, factors, a, b)
    return joined.select(
        *pairs.columns, dot(f"{a}_factors", f"{b}_factors", size).alias("score")
    )


def _with_pair_factors(
    pairs: DataFrame, factors: DataFrame, a: str, b: str
) -> DataFrame:
    """Attach both projects' factors in one shuffle; two joins would shuffle a vector with every pair.

    A city with many pairs is partitioned into a square grid by the hashes of the two projects. Each
    project's factors are replicated to the cells in its row and column, where they sort ahead of
    the pairs that reference it so that a window can forward-fill them.
    """
    rows = pairs.unionByName(
        factors.selectExpr(
            "city", f"project AS {a}", f"project AS {b}", "factors", "true AS leads"
        ),
        allowMissingColumns=True,
    )
    partition_cols = ["city"]
    large_cities = find_oversized_groups(rows, partition_cols, PAIRS_PER_TASK)
    n_partitions = choose_partition_count(rows, PAIRS_PER_TASK)
    if large_cities is not None:
        replica_cells = "array_union(sequence(y * side, y * side + side - 1), sequence(x, side * side - 1, side))"
        rows = (
            salted_join(rows, large_cities, partition_cols, "left")
            .selectExpr(
                "*", f"coalesce(ceil(sqrt(n_rows / {PAIRS_PER_TASK})), 1) AS side"
            )
            .selectExpr(
                "*",
                f"pmod(xxhash64({a}), side) AS y",
                f"pmod(xxhash64({b}), side) AS x",
            )
            .selectExpr(
                *rows.columns,
                f"explode(if(leads, {replica_cells}, array(y * side + x))) AS cell",
            )
        )
        partition_cols = ["city", "cell"]
    rows = rows.repartition(n_partitions, *partition_cols)
    for project_col in (b, a):
        window = (
            Window.partitionBy(project_col, *partition_cols)
            .orderBy(desc("leads"))
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        rows = rows.withColumn(f"{project_col}_factors", first("factors").over(window))
    return rows.filter(
        f"leads IS NULL AND {a}_factors IS NOT NULL AND {b}_factors IS NOT NULL"
    )


def explode_recommendations(recommendations: DataFrame) -> DataFrame:
    """Return one row per entry: `(city, project, list_rank, rec_project, jaccard, score)`."""
    exploded = recommendations.selectExpr(
        *ITEM_COLUMNS, "posexplode(entries) AS (at, entry)"
    )
    return exploded.selectExpr(*ITEM_COLUMNS, "at + 1 AS list_rank", "entry.*")


def list_columns(*names: str) -> list[Column]:
    """Return columns derived from `entries`: any of `recs`, `scores`, `n_recs` and `jaccard_recs`."""
    expressions = {
        "recs": "entries.rec_project",
        "scores": "entries.score",
        "n_recs": "size(entries)",
        "jaccard_recs": "filter(entries, e -> e.jaccard > 0).rec_project",
    }
    return [expr(expressions[name]).alias(name) for name in names]
