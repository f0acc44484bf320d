"""Publish to the key/value table: upsert recommendation lists, expire stale keys, and write change sets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, expr, when

from covisit.functions.ids import ITEM_COLUMNS
from covisit.functions.store_format import store_key, store_value
from covisit.operators.derived_lists import list_changes
from covisit.operators.hybrid import list_columns
from covisit.operators.similarity import covisit_lists, collect_lists
from covisit.operators.store import expiry_outcomes
from covisit.operators.visits import flag_paired_items, materialize_visits
from covisit.scratch import materialize, materialize_measured
from covisit.session import run_concurrently
from covisit.settings import DayWindow
from covisit.sources.key_value import STORE_SCHEMA, StoreTable
from covisit.sources.versioned import VersionedTable

# The store schema plus an array of the recommended project IDs.
COVISIT_STORE_SCHEMA = f"{STORE_SCHEMA}, recs array<int>"
CHANGE_SET_SCHEMA = "city int, project int, old_recs array<int>, new_recs array<int>, n_added int, n_removed int"


def build_covisit_payload(collected_lists: DataFrame) -> DataFrame:
    """Convert collected co-visit lists to `COVISIT_STORE_SCHEMA` rows, using Jaccard similarity as the score."""
    return collected_lists.select(
        store_key(), store_value("jaccard"), *list_columns("recs")
    )


def build_covisit_snapshot(visits: DataFrame) -> DataFrame:
    """Return one `build_covisit_payload` row per paired item, even if its list is empty."""
    return build_covisit_payload(
        flag_paired_items(visits)
        .filter("paired")
        .join(collect_lists(covisit_lists(visits)), ITEM_COLUMNS, "left")
        .withColumn("entries", expr("coalesce(entries, array())"))
    )


def publish_covisit_snapshot(visits: DataFrame, output: str) -> DataFrame:
    """Overwrite the table at `output` with the result of `build_covisit_snapshot`."""
    return VersionedTable(visits.sparkSession, output, COVISIT_STORE_SCHEMA).replace(
        build_covisit_snapshot(visits)
    )


def publish_lists(store: StoreTable, recommendations: DataFrame) -> DataFrame:
    """Upsert the recommendation lists into the store, leaving other keys unchanged.

    Returns the updated store, with each key's `outcome` and the `n_recs` of its new list.
    """
    lists = materialize(recommendations, "recommendations")
    keys = lists.select(store_key(), *list_columns("n_recs"))
    existing_keys = store.read().selectExpr("store_key", "'overwritten' AS outcome")
    outcomes = materialize(
        keys.join(existing_keys, "store_key", "left").fillna({"outcome": "inserted"}),
        "outcomes",
    )
    store.merge(lists.select(store_key(), store_value("score")))
    return (
        store.read()
        .join(outcomes.select("store_key", "outcome", "n_recs"), "store_key", "left")
        .fillna({"outcome": "kept"})
    )


def expire_stale_keys(store: StoreTable, views: DataFrame) -> DataFrame:
    """Delete the recommender's keys for items with no views.

    Returns every pre-existing key with its `outcome` and resulting `store_value`.
    """
    is_retained = col("outcome") != "expired"
    outcomes = expiry_outcomes(store.read(), views).select(
        "store_key",
        "outcome",
        when(is_retained, col("store_value")).alias("store_value"),
    )
    outcomes, n_expired = materialize_measured(
        outcomes, "expiry", count_if(~is_retained)
    )
    if n_expired:
        store.merge(outcomes.filter(~is_retained))
    return outcomes


def publish_change_set(
    log: DataFrame, old_window: DayWindow, new_window: DayWindow, output: str
) -> DataFrame:
    """Write the co-visit lists that differ between two log windows to `output`."""

    def build_window_lists(window: DayWindow) -> DataFrame:
        lists = covisit_lists(materialize_visits(log.filter(window.holds())))
        return collect_lists(lists).select(*ITEM_COLUMNS, *list_columns("recs"))

    changes = list_changes(
        *run_concurrently(
            log.sparkSession,
            lambda: build_window_lists(old_window),
            lambda: build_window_lists(new_window),
        )
    )
    return VersionedTable(log.sparkSession, output, CHANGE_SET_SCHEMA).replace(
        changes, str(new_window.last)
    )
