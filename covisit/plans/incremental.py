"""Incremental jobs between full training runs: rank with a saved model and measure its staleness."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from covisit.functions.ids import ITEM_COLUMNS
from covisit.functions.store_format import store_key, store_value
from covisit.operators.hybrid import Candidates, Recommender
from covisit.operators.lanczos import VALUES_ONLY
from covisit.operators.svd import FactorModel, explained_energy, fold_in, truncated_svd
from covisit.operators.visits import (
    flag_paired_items,
    materialize_visits,
    visitor_counts,
)
from covisit.plans.models import ModelStore
from covisit.scratch import materialize, scratch_scope
from covisit.session import run_concurrently, create_small_df
from covisit.settings import DayWindow, Settings
from covisit.sources.key_value import StoreTable

STALENESS_SCHEMA = "run_date date, n_items bigint, n_new_items bigint, n_user_items bigint, saved_share double, fresh_share double"


def run_incremental(
    log: DataFrame,
    run_date: date,
    model_root: str,
    output: str,
    settings: Settings = Settings(),
) -> DataFrame:
    """Publish recommendations for `run_date` to `<output>/store` using a saved model, without retraining.

    Co-visits are computed over this run's window, and projects missing from the model are folded in.
    A missing or partially written model fails the run before anything is written. Returns the
    recommendations, with folded-in projects flagged as `is_new`.
    """
    spark = log.sparkSession
    saved_model, profiles = ModelStore(spark, model_root).load_for_fold_in()
    visits = materialize_visits(
        log.filter(DayWindow.before(run_date, settings.window_days).holds())
    )
    items = flag_paired_items(visits).withColumnRenamed("paired", "gets_list")
    new_factors = fold_in(visits, saved_model, profiles).selectExpr(
        *ITEM_COLUMNS, "factors", "true AS is_new"
    )
    # Represent a rank-0 model as a single all-zero factor, since both score everything as 0.
    combined_factors = new_factors.unionByName(
        saved_model.factors.withColumn("is_new", lit(False))
    ).withColumn("factors", col("factors") if saved_model.rank else lit([0.0]))
    candidates, factors = run_concurrently(
        spark,
        lambda: Candidates.of(visits, items, settings.list_length),
        lambda: materialize(combined_factors, "factors"),
    )
    recommender = Recommender(
        candidates,
        FactorModel(factors, saved_model.singular_values or [0.0]),
        settings.similarity,
    )
    recommendations = materialize(
        recommender.recommendations().join(factors.drop("factors"), ITEM_COLUMNS),
        "recommendations",
    )
    store_records = recommendations.select(
        store_key(), store_value("score"), lit(run_date).alias("run_date")
    )
    StoreTable(spark, f"{output}/store").publish(store_records, str(run_date))
    return recommendations


def measure_model_staleness(
    log: DataFrame,
    run_dates: DayWindow,
    model_root: str,
    settings: Settings = Settings(),
) -> DataFrame:
    """For each run date, compare the share of visit matrix energy explained by the saved and a retrained model."""
    spark = log.sparkSession
    saved_model = ModelStore(spark, model_root).load_svd()

    def compare_models(run_date: date) -> tuple:
        with scratch_scope(spark):
            visits = materialize_visits(
                log.filter(DayWindow.before(run_date, settings.window_days).holds())
            )
            items = visitor_counts(visits).join(
                saved_model.factors, ITEM_COLUMNS, "left"
            )
            counts = items.selectExpr(
                "count(*)", "count_if(factors IS NULL)", "sum(visitors)"
            )
            n_items, n_new_items, n_visits = counts.first()
            if not n_visits:
                return run_date, 0, 0, 0, None, None
            retrained_model = truncated_svd(visits, settings.rank, VALUES_ONLY)
            energies = explained_energy(
                visits, saved_model, retrained_model.training
            ), sum(value**2 for value in retrained_model.singular_values)
            return (
                run_date,
                n_items,
                n_new_items,
                n_visits,
                *(energy / n_visits for energy in energies),
            )

    return create_small_df(
        spark,
        run_concurrently(
            spark, *(partial(compare_models, day) for day in run_dates.days)
        ),
        STALENESS_SCHEMA,
    )
