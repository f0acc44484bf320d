"""Operational metrics on the size of a run and the sources of its recommendation lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    desc,
    expr,
    try_divide,
)

from covisit.functions.ids import ITEM_COLUMNS
from covisit.operators.skew import find_oversized_groups, salted_join
from covisit.operators.visits import VISIT_COLUMNS, flag_paired_items
from covisit.scratch import materialize
from covisit.settings import LIST_LENGTH, WINDOW_DAYS


def item_traffic(views: DataFrame) -> DataFrame:
    """Count distinct `visitors` and total views (`n_views`) per item."""
    return views.groupBy(*ITEM_COLUMNS).agg(
        count_distinct("user_id").alias("visitors"), count("*").alias("n_views")
    )


def drop_heavy_users(visits: DataFrame, max_items: int) -> DataFrame:
    """Filter out users with more than `max_items` visits."""
    heavy_users = find_oversized_groups(visits, ["user_id"], max_items)
    return (
        visits
        if heavy_users is None
        else materialize(
            salted_join(visits, heavy_users, ["user_id"], "left_anti"), "visits"
        )
    )


def rolling_visitors(views: DataFrame, window_days: int = WINDOW_DAYS) -> DataFrame:
    """Count each item's `visitors` and `active_days` in the lookback window before each `run_date`.

    A visit adds a distinct visitor only to runs whose window excludes the user's previous visit. Users
    can therefore be pre-aggregated by item and day, and only those counts are exploded across run dates.
    """
    gaps_expr = "transform(days, (day, at) -> struct(day, datediff(day, get(days, at - 1)) AS gap))"
    new_visitor_counts = ", ".join(
        f"count_if(gap IS NULL OR gap > {window_days - days_ahead})"
        for days_ahead in range(1, window_days + 1)
    )
    return (
        views.groupBy(*VISIT_COLUMNS)
        .agg(expr("sort_array(collect_set(log_date)) AS days"))
        .selectExpr(*ITEM_COLUMNS, f"inline({gaps_expr})")
        .groupBy(*ITEM_COLUMNS, "day")
        .agg(expr(f"array({new_visitor_counts}) AS newcomers"))
        .repartition(*ITEM_COLUMNS)
        .selectExpr(*ITEM_COLUMNS, "day", "posexplode(newcomers) AS (at, n)")
        .groupBy(expr("date_add(day, at + 1) AS run_date"), *ITEM_COLUMNS)
        .agg(F.sum("n").alias("visitors"), count("*").cast("int").alias("active_days"))
    )


def pair_counts_by_basket_size(visits: DataFrame) -> DataFrame:
    """Return user and pair counts per basket size, and the share of pairs from baskets at least that large.

    The unpartitioned windows run over the histogram, which has fewer than sqrt(2 * visits) rows.
    """
    cumulative_window = Window.orderBy(desc("n_items"))
    total_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    cumulative_share = try_divide(
        F.sum("n_pairs").over(cumulative_window), F.sum("n_pairs").over(total_window)
    )
    return (
        visits.groupBy("user_id")
        .agg(count("*").alias("n_items"))
        .groupBy("n_items")
        .agg(count("*").alias("n_users"))
        .withColumn("n_pairs", expr("n_users * (n_items * (n_items - 1) div 2)"))
        .withColumn("share_at_or_above", cumulative_share)
    )


def city_coverage(
    visits: DataFrame, recommendations: DataFrame, n: int = LIST_LENGTH
) -> DataFrame:
    """Count each city's candidates and the list slots that co-visit `recommendations` fill or leave empty."""
    slot_counts = recommendations.groupBy("city").agg(
        count_if(col("list_rank") == n).alias("full_lists"),
        count("*").alias("jaccard_slots"),
    )
    return (
        flag_paired_items(visits)
        .groupBy("city")
        .agg(count("*").alias("n_items"), count_if("paired").alias("n_lists"))
        .join(slot_counts, "city", "left")
        .fillna(0)
        .selectExpr(
            "city",
            "n_items",
            "n_lists",
            "n_lists * (n_items - 1) AS n_candidates",
            "full_lists",
            "jaccard_slots",
            f"n_lists * least({n}, n_items - 1) - jaccard_slots AS fill_slots",
        )
    )
