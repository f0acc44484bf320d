"""Parsing and validation of a serving store, given as a `(store_key, store_value)` table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, when

from covisit.functions.ids import ITEM_COLUMNS
from covisit.functions.once import evaluate_once
from covisit.functions.store_format import (
    is_recommender_key,
    parse_store_key,
    store_key,
    parse_stored_entries,
    top_project,
)
from covisit.settings import LIST_LENGTH

_LIST_KEY_CONDITION = "city IS NOT NULL AND project IS NOT NULL"
_READABLE_CONDITION = "entries IS NOT NULL AND forall(entries, e -> e.rec_city IS NOT NULL AND e.rec_project IS NOT NULL)"


def _parse_store(store: DataFrame) -> DataFrame:
    entries = evaluate_once(parse_stored_entries(col("store_value")))
    return store.select(
        "store_key", *parse_store_key(col("store_key")), entries.alias("entries")
    )


def readable_lists(store: DataFrame) -> DataFrame:
    """Return each item whose key and list parse successfully, with the list's `entries`."""
    return (
        _parse_store(store)
        .filter(f"{_LIST_KEY_CONDITION} AND {_READABLE_CONDITION}")
        .select(*ITEM_COLUMNS, "entries")
    )


def decode_entries(store: DataFrame) -> DataFrame:
    """Explode every parseable list into one row per entry, exactly as stored."""
    return (
        readable_lists(store)
        .selectExpr(*ITEM_COLUMNS, "posexplode(entries) AS (at, entry)")
        .selectExpr(*ITEM_COLUMNS, "at + 1 AS list_rank", "entry.*")
    )


def audit(store: DataFrame, list_length: int = LIST_LENGTH) -> DataFrame:
    """Return each key's `status` (the first validation rule it fails, or `ok`) and its `n_recs`."""
    failure_conditions = {
        "bad_key": f"NOT ({_LIST_KEY_CONDITION})",
        "unreadable": f"NOT ({_READABLE_CONDITION})",
        "too_long": f"size(entries) > {list_length}",
        "other_city": "exists(entries, e -> e.rec_city != city)",
        "self": "array_contains(entries.rec_project, string(project))",
        "repeated": "size(array_distinct(entries.rec_project)) < size(entries)",
    }
    status = when(~is_recommender_key(col("store_key")), "foreign")
    for name, condition in failure_conditions.items():
        status = status.when(expr(condition), name)
    n_recs = expr(
        f"if({_LIST_KEY_CONDITION} AND {_READABLE_CONDITION}, size(entries), NULL) AS n_recs"
    )
    return _parse_store(store).select(
        "store_key", status.otherwise("ok").alias("status"), n_recs
    )


def expiry_outcomes(store: DataFrame, views: DataFrame) -> DataFrame:
    """Add an `outcome` column: `foreign` for non-recommender keys, `kept` for viewed items, else `expired`."""
    viewed_keys = (
        views.select(*ITEM_COLUMNS)
        .distinct()
        .select(store_key(), lit("kept").alias("outcome"))
    )
    outcome = when(
        is_recommender_key(col("store_key")), coalesce("outcome", lit("expired"))
    )
    return store.join(viewed_keys, "store_key", "left").withColumn(
        "outcome", outcome.otherwise("foreign")
    )


def lookup_hit_rates(views: DataFrame, store: DataFrame) -> DataFrame:
    """Count the views per day and city whose lookup misses, returns an empty list or is served.

    Views are pre-aggregated by item and day before the join, so a hot project is one row per day.
    """
    store_lookup = store.selectExpr("store_key", "store_value = '[]' AS empty")
    metric_conditions = {
        "n_views": "true",
        "n_missing": "empty IS NULL",
        "n_empty": "empty",
        "n_served": "NOT empty",
    }
    return (
        views.groupBy("log_date", *ITEM_COLUMNS)
        .count()
        .select("*", store_key())
        .join(store_lookup, "store_key", "left")
        .groupBy("log_date", "city")
        .agg(
            *(
                expr(f"sum(if({condition}, count, 0)) AS {name}")
                for name, condition in metric_conditions.items()
            )
        )
        .withColumn("served_share", col("n_served") / col("n_views"))
    )


def first_recommendations(store: DataFrame) -> DataFrame:
    """Return each item in the store with a `has_key` flag and the `top_project` of its list, if any."""
    top_rec = top_project(col("store_value")).alias("top_project")
    return store.select(
        *parse_store_key(col("store_key")), lit(True).alias("has_key"), top_rec
    ).filter(_LIST_KEY_CONDITION)
