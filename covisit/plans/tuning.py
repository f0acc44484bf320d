"""Select the recommender's method and hyperparameters by backtesting on held-out days."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, lit, row_number

from covisit.functions.ids import ITEM_COLUMNS
from covisit.operators.derived_lists import popularity_lists, two_hop_entries
from covisit.operators.evaluation import count_cases, count_hits, count_impressions
from covisit.operators.hybrid import Recommender, explode_recommendations
from covisit.operators.similarity import collect_lists
from covisit.operators.visits import materialize_visits
from covisit.scratch import materialize
from covisit.session import run_concurrently, create_small_df
from covisit.settings import (
    FACTOR_RANK,
    LIST_LENGTH,
    SIMILARITIES,
    WINDOW_DAYS,
    DayWindow,
    Settings,
)


@dataclass(frozen=True)
class ParameterGrid:
    """Hyperparameter values for a grid search; every combination is evaluated."""

    window_days: Sequence[int] = (5, WINDOW_DAYS)
    ranks: Sequence[int] = (3, FACTOR_RANK)
    list_lengths: Sequence[int] = (5, LIST_LENGTH)
    similarities: Sequence[str] = SIMILARITIES


def search_parameters(
    log: DataFrame, holdout_window: DayWindow, grid: ParameterGrid = ParameterGrid()
) -> DataFrame:
    """Run a grid search, evaluating on `holdout_window` after training on the days immediately before it.

    Lower-rank factors and shorter lists are prefixes of higher-rank factors and longer lists, so
    only one model is trained per window length. Longer lists raise the hit rate at the cost of
    `precision` per impression. The `place` column ranks combinations by `f1`, the harmonic mean of
    the two; ties go to the cheaper combination.
    """
    spark = log.sparkSession
    holdout_visits, *candidate_lists = run_concurrently(
        spark,
        lambda: materialize_visits(log.filter(holdout_window.holds())),
        *(
            partial(
                _build_candidate_lists,
                log,
                DayWindow.before(holdout_window.first, days),
                grid,
            )
            for days in grid.window_days
        ),
    )
    combinations = create_small_df(
        spark,
        product(grid.window_days, grid.ranks, grid.list_lengths, grid.similarities),
        "window_days int, factor_rank int, list_length int, similarity string",
    )
    return _rank_variants(
        combinations, reduce(DataFrame.unionByName, candidate_lists), holdout_visits
    )


def _build_candidate_lists(
    log: DataFrame, window: DayWindow, grid: ParameterGrid
) -> DataFrame:
    """Train once on `window` and build maximum-length lists for every rank and similarity metric."""
    max_settings = Settings(len(window.days), max(grid.ranks), max(grid.list_lengths))
    recommender = Recommender.train(
        materialize_visits(log.filter(window.holds())), max_settings
    )

    def build_variant_lists(rank: int, similarity: str) -> DataFrame:
        labels = {
            "window_days": max_settings.window_days,
            "factor_rank": rank,
            "similarity": similarity,
        }
        return _materialize_with_labels(
            explode_recommendations(
                recommender.variant(rank, similarity).recommendations()
            ),
            labels,
        )

    tasks = (
        partial(build_variant_lists, *params)
        for params in product(grid.ranks, grid.similarities)
    )
    return reduce(DataFrame.unionByName, run_concurrently(log.sparkSession, *tasks))


def compare_methods(
    log: DataFrame, holdout_window: DayWindow, settings: Settings = Settings()
) -> DataFrame:
    """Evaluate the `hybrid` recommender against three cheaper baselines on `holdout_window`.

    The baselines are the city's most `popular` projects, `covisit` lists alone, and co-visit lists
    padded with neighbours of neighbours (`two_hop`).
    """
    spark = log.sparkSession
    list_length = settings.list_length
    training_window = DayWindow.before(holdout_window.first, settings.window_days)
    visits, holdout_visits = run_concurrently(
        spark,
        *(
            partial(materialize_visits, log.filter(w.holds()))
            for w in (training_window, holdout_window)
        ),
    )
    recommender = Recommender.train(visits, settings)
    covisit_recs = recommender.candidates.lists
    two_hop_recs = two_hop_entries(
        materialize(collect_lists(covisit_recs), "lists"), list_length
    )
    methods = {
        "popular": popularity_lists(recommender.candidates.items, list_length),
        "covisit": covisit_recs,
        "two_hop": covisit_recs.unionByName(two_hop_recs, allowMissingColumns=True),
        "hybrid": explode_recommendations(recommender.recommendations()),
    }
    labelled_lists = run_concurrently(
        spark,
        *(
            partial(_materialize_with_labels, lists, {"method": name})
            for name, lists in methods.items()
        ),
    )
    variants = create_small_df(
        spark,
        ((method, list_length) for method in methods),
        "method string, list_length int",
    )
    return _rank_variants(
        variants, reduce(DataFrame.unionByName, labelled_lists), holdout_visits
    )


def _materialize_with_labels(
    lists: DataFrame, labels: dict[str, int | str]
) -> DataFrame:
    """Materialize the list entries with a literal column for each label."""
    label_columns = (lit(value).alias(name) for name, value in labels.items())
    return materialize(
        lists.select(*label_columns, *ITEM_COLUMNS, "list_rank", "rec_project"),
        "replayed-lists",
    )


def _rank_variants(
    variants: DataFrame, lists: DataFrame, holdout_visits: DataFrame
) -> DataFrame:
    """Add accuracy metrics and an F1 rank (`place`) to the small `variants` table.

    Each variant is evaluated on its `lists` truncated to `list_length`.
    """
    labels = [column for column in variants.columns if column != "list_length"]
    n_cases = count_cases(holdout_visits)
    hits_by_rank = (
        count_hits(lists, holdout_visits, labels)
        .groupBy(*labels, "list_rank")
        .agg(F.sum("n_hits").alias("n_hits"))
    )
    top_n_filter = "FILTER (WHERE list_rank <= list_length)"
    sum_inputs = {
        "n_hits": "n_hits",
        "n_slots": "n_slots",
        "reciprocal": "n_hits / list_rank",
    }
    sums = (
        F.expr(f"coalesce(sum({expr}) {top_n_filter}, 0) AS {name}")
        for name, expr in sum_inputs.items()
    )
    ratios = {
        "hit_rate": "n_hits, n_cases",
        "mrr": "reciprocal, n_cases",
        "precision": "n_hits, n_slots",
        "f1": "2 * n_hits, n_cases + n_slots",
    }
    return (
        variants.join(
            count_impressions(lists, holdout_visits, labels).unionByName(
                hits_by_rank, allowMissingColumns=True
            ),
            labels,
            "left",
        )
        .groupBy(*variants.columns)
        .agg(F.expr(f"{n_cases}L AS n_cases"), *sums)
        .withColumns(
            {
                name: F.expr(f"coalesce(try_divide({operands}), 0)")
                for name, operands in ratios.items()
            }
        )
        .drop("reciprocal")
        .withColumn(
            "place", row_number().over(Window.orderBy(desc("f1"), *variants.columns))
        )
    )
