"""Connected components of a graph stored as an edge list."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import count, min_by

from covisit.operators.arrays import rebatch
from covisit.operators.skew import salted_join
from covisit.scratch import materialize, materialize_measured

EDGES_PER_CONTRACTION = 1_000_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` of the bigint edges `(a, b)` with `leader`, its component's representative node.

    Each iteration contracts the components within each chunk of edges and merges the results by
    random priority, so the iteration count is logarithmic in the graph's size rather than growing
    with its diameter. Iteration stops once the remaining edges fit in a single chunk.
    """
    edges, n_edges = materialize_measured(edges.select("a", "b"), "edges", count("*"))
    merges: list[DataFrame] = []
    while n_edges > EDGES_PER_CONTRACTION:
        stars = materialize(_contract_to_stars(edges, seed=len(merges)), "stars")
        leaders = stars.groupBy("node").agg(min_by("root", "priority").alias("leader"))
        merges.append(materialize(leaders, "merges"))
        edges, n_edges = materialize_measured(
            _relabel_edges(stars, merges[-1]), "edges", count("*")
        )

    final_stars = _contract_to_stars(edges.coalesce(1), seed=len(merges))
    labels = materialize(final_stars.selectExpr("node", "root AS leader"), "labels")
    for step_labels in reversed(merges):
        final_labels = labels.selectExpr("node AS leader", "leader AS final")
        joined = salted_join(step_labels, final_labels, ["leader"], "left")
        labels = materialize(
            joined.selectExpr("node", "coalesce(final, leader) AS leader"), "labels"
        )
    return labels


def local_component_roots(a: np.ndarray, b: np.ndarray, n_nodes: int) -> np.ndarray:
    """Return the lowest reachable node ID for each node 0, 1, ... of an in-memory graph."""
    roots = np.arange(n_nodes)
    while (roots[a] != roots[b]).any():
        np.minimum.at(
            roots, np.maximum(roots[a], roots[b]), np.minimum(roots[a], roots[b])
        )
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots


def _contract_to_stars(edges: DataFrame, seed: int) -> DataFrame:
    """Contract each chunk of edges to `(node, root, priority)` star edges with the same connectivity."""

    def contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in rebatch(batches, EDGES_PER_CONTRACTION):
            nodes, priorities = (
                np.concatenate(
                    [
                        chunk[col_template.format(endpoint)].to_numpy()
                        for endpoint in "ab"
                    ]
                )
                for col_template in ("{}", "priority_{}")
            )
            # The hash of a bigint is one-to-one, so a priority uniquely identifies its node.
            priorities, first_idx, local_ids = np.unique(
                priorities, return_index=True, return_inverse=True
            )
            roots = local_component_roots(*local_ids.reshape(2, -1), len(first_idx))
            nodes = nodes[first_idx]
            yield pa.record_batch(
                {"node": nodes, "root": nodes[roots], "priority": priorities[roots]}
            )

    with_priorities = edges.selectExpr(
        "a",
        "b",
        *(f"xxhash64({seed}, {endpoint}) AS priority_{endpoint}" for endpoint in "ab"),
    )
    return with_priorities.mapInArrow(
        contract, "node bigint, root bigint, priority bigint"
    )


def _relabel_edges(stars: DataFrame, leaders: DataFrame) -> DataFrame:
    """Replace both endpoints of each star edge with their leaders, dropping self-loops and duplicates."""
    leader_to_root = (
        stars.join(leaders, "node").selectExpr("leader AS a", "root").distinct()
    )
    return (
        salted_join(
            leader_to_root,
            leaders.withColumnRenamed("node", "root"),
            ["root"],
            like=stars,
        )
        .filter("a != leader")
        .selectExpr("least(a, leader) AS a", "greatest(a, leader) AS b")
        .distinct()
    )
