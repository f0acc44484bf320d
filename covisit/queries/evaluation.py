"""Queries for evaluating recommendations, learning ranking weights and tuning hyperparameters."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from covisit.operators import evaluation
from covisit.operators.audience import city_coverage
from covisit.operators.logistic import fit_logistic
from covisit.operators.similarity import covisit_lists
from covisit.plans.models import ModelStore
from covisit.plans.tuning import compare_methods, search_parameters
from covisit.queries.common import (
    COVISITS_SQL,
    RUN_DATE,
    RUN_DAY_WINDOW,
    WINDOW,
    WINDOW_COVISITS_SQL,
    access_log,
    window_filter_sql,
    load_visits,
)
from covisit.scratch import materialize, new_scratch_path
from covisit.session import run_concurrently
from covisit.settings import DayWindow

HELD_OUT_DAYS = DayWindow.ending(RUN_DATE, 2)


def _build_evaluation_inputs(
    spark: SparkSession, folder: str, run_date: date = RUN_DATE
) -> tuple[DataFrame, ...]:
    """Return a run's co-visit lists, its training visits, and the holdout visits from the day the lists are served."""
    windows = DayWindow.before(run_date), DayWindow(run_date, run_date)
    visits, holdout_visits = run_concurrently(
        spark, *(partial(load_visits, spark, folder, window) for window in windows)
    )
    return materialize(covisit_lists(visits), "lists"), visits, holdout_visits


def recommendation_holdout_eval(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Evaluate, per city, how well a nightly run's co-visit lists predict the next day's co-visits."""
    lists, _, holdout_visits = _build_evaluation_inputs(spark, sf_dir)
    return evaluation.holdout_scores(lists, holdout_visits)


RECOMMENDATION_HOLDOUT_EVAL_SQL = f"""{WINDOW_COVISITS_SQL},
later AS (SELECT DISTINCT user_id, city, project FROM views WHERE {window_filter_sql(RUN_DAY_WINDOW)}),
cases AS (
    SELECT city, a.project, b.project AS rec_project
    FROM later a JOIN later b USING (user_id, city) WHERE a.project <> b.project
),
covered AS (SELECT DISTINCT city, project, 1 AS has_list FROM lists)
SELECT city, count(*) AS n_cases, count(has_list) AS n_covered, count(list_rank) AS n_hits,
       count(list_rank) / count(*) AS hit_rate, avg(coalesce(1 / list_rank, 0)) AS mrr
FROM cases LEFT JOIN covered USING (city, project) LEFT JOIN lists USING (city, project, rec_project)
GROUP BY city"""


def recommendation_exposure(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count how often each project is recommended, to reveal popularity bias and coverage gaps."""
    visits = load_visits(spark, sf_dir)
    return evaluation.item_exposure(covisit_lists(visits), visits)


RECOMMENDATION_EXPOSURE_SQL = f"""{COVISITS_SQL}
SELECT i.city, i.project, visitors, count(list_rank) AS times_listed,
       count(*) FILTER (list_rank = 1) AS times_first, min(list_rank) AS best_rank
FROM items i LEFT JOIN lists l ON l.city = i.city AND l.rec_project = i.project GROUP BY ALL"""


def city_coverage_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count, per city, the recommendation slots filled by co-visits and those that fall back to the factor model."""
    visits = load_visits(spark, sf_dir)
    return city_coverage(visits, covisit_lists(visits))


CITY_COVERAGE_REPORT_SQL = f"""{COVISITS_SQL},
partners AS (
    SELECT city, count(city_b) AS anywhere, count(*) FILTER (city_b = city) AS near
    FROM items LEFT JOIN pairs ON city_a = city AND project_a = project GROUP BY city, project
)
SELECT city, count(*) AS n_items, count(*) FILTER (anywhere > 0) AS n_lists,
       n_lists * (n_items - 1) AS n_candidates, count(*) FILTER (near >= 10) AS full_lists,
       sum(least(near, 10))::BIGINT AS jaccard_slots,
       n_lists * least(10, n_items - 1) - jaccard_slots AS fill_slots
FROM partners GROUP BY city"""


def _fit_rank_weights(
    model_store: ModelStore,
    lists: DataFrame,
    visits: DataFrame,
    holdout_visits: DataFrame,
) -> DataFrame:
    examples = materialize(
        evaluation.ranking_examples(lists, visits, holdout_visits), "examples"
    )
    return model_store.save_rank_weights(
        fit_logistic(examples, evaluation.RANK_FEATURES)
    )


def learned_rank_weights(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit and save ranking weights for similarity and popularity, using the next day's views as labels."""
    return _fit_rank_weights(
        ModelStore(spark, new_scratch_path(spark, "models")),
        *_build_evaluation_inputs(spark, sf_dir),
    )


def learned_rank_lists(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rerank the co-visit lists with weights learned from the previous night's run, returning old and new ranks."""
    model_store = ModelStore(spark, new_scratch_path(spark, "models"))
    visits = load_visits(spark, sf_dir, WINDOW)
    lists, _ = run_concurrently(
        spark,
        lambda: materialize(covisit_lists(visits), "lists"),
        lambda: _fit_rank_weights(
            model_store, *_build_evaluation_inputs(spark, sf_dir, WINDOW.last)
        ),
    )
    return evaluation.rerank_lists(lists, visits, model_store.load_rank_weights())


def ranking_method_comparison(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare the recommender with cheaper baselines on the last two days.

    Shows whether the factor model justifies its cost.
    """
    return compare_methods(access_log(spark, sf_dir), HELD_OUT_DAYS)


def recommender_parameter_search(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Grid-search window length, factor rank, list length and similarity metric, evaluating on the last two days."""
    return search_parameters(access_log(spark, sf_dir), HELD_OUT_DAYS)
