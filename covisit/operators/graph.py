"""Algorithms on the project graph: connected components, and PageRank over the recommendations."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr

from covisit.functions.ids import ITEM_COLUMNS, unpack_item_key, item_key
from covisit.operators.components import connected_components
from covisit.operators.skew import (
    find_oversized_groups,
    salted_join,
    choose_partition_count,
)
from covisit.scratch import materialize, materialize_measured
from covisit.session import override_session_settings

DAMPING = 0.85
MAX_STEPS = 320

# Number of iterations that run as one query and reuse one shuffle of the edges.
STEPS_PER_JOB = 8

# A city with up to this many items stays in one partition, so its iterations need no extra shuffle.
ITEMS_IN_ONE_TASK = 30_000
# Allow joins on the item columns to reuse the partitioning by city.
_JOIN_IN_PLACE = {"spark.sql.requireAllClusterKeysForCoPartition": "false"}

# Similarity is symmetric, so the transition matrix has nearly real eigenvalues and this momentum saves most
# iterations. If the lists form directed cycles instead, the later iterations without momentum still converge.
_MOMENTUM = 2 / (1 + (1 - DAMPING**2) ** 0.5) - 1
STEPS_WITH_MOMENTUM = 56


def item_components(visits: DataFrame) -> DataFrame:
    """Label each item with its component's lowest item and size; items that share a user are connected.

    Each user's items are connected as a star rather than pairwise.
    """
    user_items = visits.select("user_id", item_key())
    hubs = user_items.groupBy("user_id").agg(F.min("item").alias("b"))
    labels = connected_components(
        salted_join(user_items, hubs, ["user_id"])
        .selectExpr("item AS a", "b")
        .distinct()
    )
    components = labels.groupBy("leader").agg(
        F.min("node").alias("root"), count("*").alias("component_size")
    )
    return salted_join(labels, components, ["leader"]).select(
        *unpack_item_key("node"), *unpack_item_key("root", "root_{}"), "component_size"
    )


def pagerank(items: DataFrame, lists: DataFrame, tolerance: float = 5e-7) -> DataFrame:
    """Compute each item's PageRank `score` over the nested co-visit `lists`, normalized to a mean of 1.

    Scores are proportional to the solution of x = 1 + DAMPING * P'x, found by fixed-point
    iteration. Lists never cross cities, so a city stops iterating as soon as all of its
    residuals are within `tolerance`, which also bounds the relative error of every x.
    """
    links_expr = f"transform(entries, e -> struct(e.rec_project AS target, {DAMPING}D * e.jaccard / total AS share))"
    active_nodes = materialize(
        items.join(lists, ITEM_COLUMNS, "left")
        .selectExpr(
            "*", "aggregate(entries, 0D, (total, e) -> total + e.jaccard) AS total"
        )
        .selectExpr(
            *ITEM_COLUMNS,
            f"coalesce({links_expr}, array()) AS links",
            "1D AS guess",
            "1D AS last_guess",
        ),
        "walk",
    )
    large_cities = find_oversized_groups(active_nodes, ["city"], ITEMS_IN_ONE_TASK)
    n_partitions = choose_partition_count(active_nodes, ITEMS_IN_ONE_TASK)
    converged_dfs = []
    for step in range(0, MAX_STEPS, STEPS_PER_JOB):
        momentum = _MOMENTUM if step < STEPS_WITH_MOMENTUM else 0.0
        updated_nodes = reduce(
            DataFrame.unionByName,
            (
                _run_walk_steps(subset, momentum)
                for subset in _split_by_city_size(
                    active_nodes, large_cities, n_partitions
                )
            ),
        )
        with override_session_settings(items.sparkSession, _JOIN_IN_PLACE):
            state, max_error = materialize_measured(
                updated_nodes, "walk", expr("coalesce(max(error), 0)")
            )
        if max_error <= tolerance:
            raw_scores = reduce(DataFrame.unionByName, converged_dfs, state).select(
                *ITEM_COLUMNS, "score"
            )
            scores, mean = materialize_measured(raw_scores, "scores", avg("score"))
            return scores.select(
                *ITEM_COLUMNS, (col("score") / (mean or 1)).alias("score")
            )
        unconverged_cities = materialize(
            state.filter(col("error") > tolerance).select("city").distinct(),
            "unsettled",
        )
        converged_dfs.append(
            salted_join(state, unconverged_cities, ["city"], "left_anti")
        )
        active_nodes = salted_join(state, unconverged_cities, ["city"], "left_semi")
    raise ArithmeticError(f"the walk did not converge in {MAX_STEPS} steps")


def _split_by_city_size(
    nodes: DataFrame, large_cities: DataFrame | None, n_partitions: int
) -> list[DataFrame]:
    """Split nodes into those of regular cities, repartitioned by city, and those of `large_cities`, if any."""
    if large_cities is None:
        return [nodes.repartition(n_partitions, "city")]
    regular_nodes, large_city_nodes = (
        salted_join(nodes, large_cities, ["city"], how)
        for how in ("left_anti", "left_semi")
    )
    return [regular_nodes.repartition(n_partitions, "city"), large_city_nodes]


def _run_walk_steps(nodes: DataFrame, momentum: float) -> DataFrame:
    """Run `STEPS_PER_JOB` iterations. `score` is the last update before momentum, and `error` its absolute change."""
    # A zero-weight self-loop keeps every node in the aggregation and carries its previous estimates forward.
    edges = nodes.selectExpr(
        *ITEM_COLUMNS,
        "inline(array_append(links, struct(project AS target, 0D AS share)))",
    )
    previous_estimates = [
        expr(f"max({column}) FILTER (WHERE project = target)")
        for column in ("guess", "last_guess")
    ]
    estimates = nodes
    for _ in range(STEPS_PER_JOB):
        estimates = (
            edges.join(
                estimates.select(*ITEM_COLUMNS, "guess", "last_guess"), ITEM_COLUMNS
            )
            .groupBy("city", "target")
            .agg(expr("1 + sum(share * guess)"), *previous_estimates)
            .toDF(*ITEM_COLUMNS, "score", "last_guess", "earlier")
            .withColumn(
                "guess", col("score") + momentum * (col("score") - col("earlier"))
            )
        )
    return (
        nodes.select(*ITEM_COLUMNS, "links")
        .join(estimates, ITEM_COLUMNS)
        .selectExpr("*", "abs(score - last_guess) AS error")
    )
