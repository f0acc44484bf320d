"""Latent factor models of the visit matrix."""

from __future__ import annotations

from datetime import date
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, lit

from covisit.functions.ids import item_id
from covisit.functions.vectors import unit_vector, vector_length
from covisit.operators.als import fit_implicit_als
from covisit.operators.hybrid import with_factor_score
from covisit.operators.lanczos import ROUGH, VALUES_ONLY
from covisit.operators.similarity import similar_pairs
from covisit.operators.svd import truncated_svd
from covisit.operators.visits import materialize_visits
from covisit.plans.incremental import measure_model_staleness
from covisit.plans.models import ModelStore
from covisit.queries.common import access_log, load_visits
from covisit.scratch import materialize, new_scratch_path
from covisit.session import run_concurrently, create_small_df
from covisit.settings import DayWindow

FOLD_IN_TRAINING = DayWindow.ending(date(2024, 3, 3))
LATER_RUN_DATES = DayWindow(date(2024, 3, 5), date(2024, 3, 7))


def svd_item_factors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train and save a rank-9 SVD, and return each project's raw and L2-normalized factors."""
    model_store = ModelStore(spark, new_scratch_path(spark, "models"))
    model_store.save_svd(truncated_svd(load_visits(spark, sf_dir)))
    return model_store.load_svd().factors.withColumns(
        {
            "factor_length": vector_length("factors"),
            "unit_factors": unit_vector("factors"),
        }
    )


def approx_svd_factors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Approximate the SVD factors using only the first few iterations of the decomposition."""
    return truncated_svd(load_visits(spark, sf_dir), accuracy=ROUGH).factors


def svd_spectrum(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each component's singular value and share of the visit matrix's energy, to assess the chosen rank."""
    visits = load_visits(spark, sf_dir)
    model, (n_users, n_visits) = run_concurrently(
        spark,
        lambda: truncated_svd(visits, accuracy=VALUES_ONLY),
        visits.agg(count_distinct("user_id"), count("*")).first,
    )
    singular_values = model.singular_values[:n_users]
    energy_shares = [min(value**2 / n_visits, 1.0) for value in singular_values]
    cumulative_shares = [min(total, 1.0) for total in accumulate(energy_shares)]
    return create_small_df(
        spark,
        zip(
            range(1, len(singular_values) + 1),
            singular_values,
            energy_shares,
            cumulative_shares,
        ),
        "component int, singular_value double, energy_share double, cumulative_share double",
    )


def svd_pair_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the factor score and Jaccard similarity of every co-visited pair within a city."""
    visits = load_visits(spark, sf_dir)
    columns = ["city", "project_a", "project_b", "jaccard"]
    model, pairs = run_concurrently(
        spark,
        lambda: truncated_svd(visits),
        lambda: materialize(
            similar_pairs(visits, ["project"], ["city"]).select(*columns), "pairs"
        ),
    )
    return with_factor_score(
        pairs, model.factors, model.rank, "project_a", "project_b"
    ).toDF(*columns, "dot")


def svd_fold_in_new_items(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute factors for projects first seen after training by folding them into the saved model."""
    model_root = new_scratch_path(spark, "models")
    _, new_visits = run_concurrently(
        spark,
        lambda: ModelStore(spark, model_root).train_for_fold_in(
            load_visits(spark, sf_dir, FOLD_IN_TRAINING)
        ),
        lambda: materialize_visits(
            access_log(spark, sf_dir).filter(col("log_date") > FOLD_IN_TRAINING.last)
        ),
    )
    return (
        ModelStore(spark, model_root)
        .fold_in(new_visits)
        .withColumn("factor_length", vector_length("factors"))
    )


def saved_model_staleness(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure how much a saved model degrades relative to a retrained one on each of the next three nightly runs."""
    model_root = new_scratch_path(spark, "models")
    ModelStore(spark, model_root).save_svd(
        truncated_svd(load_visits(spark, sf_dir, FOLD_IN_TRAINING)).without_zeros()
    )
    return measure_model_staleness(
        access_log(spark, sf_dir), LATER_RUN_DATES, model_root
    )


def implicit_feedback_factors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train and save user and project factors with implicit-feedback ALS, weighting visits above non-visits."""
    als_factors = fit_implicit_als(load_visits(spark, sf_dir))
    user_factors, item_factors = ModelStore(
        spark, new_scratch_path(spark, "models")
    ).save_implicit(*als_factors)
    return user_factors.selectExpr(
        "'user' AS kind", "user_id AS original_id", "factors"
    ).union(item_factors.select(lit("item"), item_id(), "factors"))
