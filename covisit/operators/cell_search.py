"""Top-n dot product search within groups that are too large to copy to a single task.

A group's distinct vectors (*points*) are sorted so that similar ones are adjacent, then split into
cells of bounded size. Each point is first scored against one promising cell to get its `floor`: a
lower bound on its n-th best score. It then traverses a shallow bounding box tree, pruning cells
that cannot beat that bound. Every step shuffles by cell, and hot cells are replicated across
several tasks.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, explode, expr, lit, xxhash64
from pyspark.sql.types import StructType

from covisit.functions.vectors import aggregate_vector, vector_length
from covisit.operators.arrays import to_matrix
from covisit.operators.numbering import numbered
from covisit.operators.scoring import SearchParams
from covisit.operators.skew import find_hot_keys, into_lanes, salted_join, top_per_group
from covisit.scratch import materialize, materialize_measured

CELL_SIZE = 4096
TREE_FAN_OUT = 256
PROBES_PER_TASK = 50_000


def search_cells(
    vectors: DataFrame, group_cols: list[str], params: SearchParams
) -> DataFrame:
    """Compute the same result as `neighbours.best_matches` for groups of any size."""
    # Search for one extra match, since a vector may match itself.
    extended_params = replace(params, n=params.n + 1)
    vectors = materialize(vectors, "large-groups")
    points, max_cell = _points_in_cells(vectors, group_cols, extended_params)
    matches = (
        top_per_group(
            _find_candidate_matches(points, group_cols, extended_params, max_cell),
            ["point"],
            [desc("score"), "rec_id"],
            extended_params.n,
        )
        .groupBy("point")
        .agg(
            expr(
                "sort_array(collect_list(struct(list_rank, rec_id, score))) AS matches"
            )
        )
        .join(points.select(*group_cols, "point", "vector"), "point")
    )
    non_self_matches = f"slice(filter(matches, m -> m.rec_id != id), 1, {params.n})"
    return (
        salted_join(vectors.filter("asks"), matches, [*group_cols, "vector"])
        .selectExpr(*group_cols, "id", f"posexplode({non_self_matches}) AS (at, match)")
        .selectExpr(
            *group_cols, "id", "at + 1 AS list_rank", "match.rec_id", "match.score"
        )
    )


def _points_in_cells(
    vectors: DataFrame, group_cols: list[str], params: SearchParams
) -> tuple[DataFrame, int]:
    """Return the deduplicated vectors with their `point` number and `cell`, and the highest cell number.

    Duplicate vectors always tie, so only their n lowest `ids` can be matches.
    """
    distinct_vectors = (
        top_per_group(vectors, [*group_cols, "asks", "vector"], ["id"], params.n)
        .groupBy(*group_cols, "vector")
        .agg(
            expr("max(asks) AS asks"),
            expr(f"slice(sort_array(collect_list(id)), 1, {params.n}) AS ids"),
        )
        .withColumn("length", vector_length("vector"))
        .withColumn("place", _z_order(params.size) if params.unit else -col("length"))
    )
    ordered, _ = numbered(distinct_vectors, [*group_cols, "place", "vector"], "point")
    group_offsets = ordered.groupBy(*group_cols).agg(F.min("point").alias("start"))
    cell = expr(f"(point - start) div {CELL_SIZE}")
    points = salted_join(ordered, group_offsets, group_cols).withColumn("cell", cell)
    return materialize_measured(points, "points", expr("coalesce(max(cell), 0)"))


def _z_order(size: int) -> Column:
    """Build a Z-order sort key by interleaving the leading bits of a unit vector's coordinates."""
    n_dims = min(size, 31)
    bits = min(62 // n_dims, 16)
    quantized = f"transform(slice(vector, 1, {n_dims}), x -> bigint((x + 1) * {2 ** (bits - 1) - 0.001}D))"
    append_bit = f"(key, at) -> 2 * key + bit_get(cells[at % {n_dims}], int({bits - 1} - at div {n_dims}))"
    return expr(
        f"transform(array({quantized}), cells -> aggregate(sequence(0, {bits * n_dims - 1}), 0L, {append_bit}))[0]"
    )


def _find_candidate_matches(
    points: DataFrame, group_cols: list[str], params: SearchParams, max_cell: int
) -> DataFrame:
    """Return `(point, rec_id, score)` candidates that include every query point's top matches."""
    cells = points.select(
        *group_cols, col("cell").alias("node"), "vector", explode("ids").alias("id")
    )
    # Unit vectors probe their own cell first; others start with the cell that has the largest norms.
    first_cell = col("cell") if params.unit else lit(0).cast("bigint")
    queries = points.filter("asks").select(
        *group_cols, "point", "vector", first_cell.alias("first_cell")
    )
    initial_probes = queries.selectExpr(
        "*", "first_cell AS node", "double('-inf') AS floor"
    )
    initial_matches = materialize(
        _score_probes(initial_probes, cells, group_cols, params), "first-scores"
    )

    lower_bound = expr(
        f"if(count(*) < {params.n}, double('-inf'), min(score)) AS floor"
    )
    probes = queries.join(
        initial_matches.groupBy("point").agg(lower_bound), "point"
    ).selectExpr("*", "0L AS node")
    for boxes in _build_bounding_box_tree(points, group_cols, params.size, max_cell):
        probes = _descend_tree(materialize(probes, "probes"), boxes, group_cols, params)
    remaining_probes = materialize(probes.filter("node != first_cell"), "probes")
    return initial_matches.unionByName(
        _score_probes(remaining_probes, cells, group_cols, params)
    )


def _build_bounding_box_tree(
    points: DataFrame, group_cols: list[str], size: int, max_cell: int
) -> list[DataFrame]:
    """Return the levels of the cell tree, root first, with a bounding box for each `child` of a `node`."""
    level = points.selectExpr(
        *group_cols,
        "cell AS node",
        "vector AS low",
        "vector AS high",
        "length AS radius",
    )
    levels: list[DataFrame] = []
    while not levels or max_cell >= TREE_FAN_OUT ** len(levels):
        boxes = level.groupBy(*group_cols, col("node").alias("child")).agg(
            aggregate_vector("min", "low", size).alias("low"),
            aggregate_vector("max", "high", size).alias("high"),
            F.max("radius").alias("radius"),
        )
        level = materialize(
            boxes.selectExpr("*", f"child div {TREE_FAN_OUT} AS node"), "boxes"
        )
        levels.insert(0, level)
    return levels


def _score_probes(
    probes: DataFrame, cells: DataFrame, group_cols: list[str], params: SearchParams
) -> DataFrame:
    """Return each probe's top matches within its target cell."""

    def score_batch(probe_batch: pa.Table, cell: pa.Table) -> pa.Table:
        cell = cell.sort_by("id")
        lower_bounds = probe_batch["floor"].to_numpy()
        matches = params.best(
            to_matrix(probe_batch["vector"]),
            to_matrix(cell["vector"]),
            floors=lower_bounds,
        )
        point = probe_batch["point"].take(matches.query)
        rec_id = cell["id"].take(matches.candidate)
        return pa.table({"point": point, "rec_id": rec_id, "score": matches.score})

    return _cogroup_probes_with_nodes(
        probes,
        cells,
        group_cols,
        score_batch,
        "point bigint, rec_id bigint, score double",
    )


def _descend_tree(
    probes: DataFrame, boxes: DataFrame, group_cols: list[str], params: SearchParams
) -> DataFrame:
    """Route each probe to the children of its node that could beat its score lower bound."""

    def descend(probe_batch: pa.Table, children: pa.Table) -> pa.Table:
        bounds = (
            to_matrix(children["low"]),
            to_matrix(children["high"]),
            children["radius"].to_numpy(),
        )
        probe_idx, child_idx = np.nonzero(
            params.reachable(
                to_matrix(probe_batch["vector"]),
                probe_batch["floor"].to_numpy(),
                *bounds,
            )
        )
        return (
            probe_batch.drop_columns(["node", "lane"])
            .take(probe_idx)
            .append_column("node", children["child"].take(child_idx))
        )

    return _cogroup_probes_with_nodes(probes, boxes, group_cols, descend, probes.schema)


def _cogroup_probes_with_nodes(
    probes: DataFrame,
    nodes: DataFrame,
    group_cols: list[str],
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: StructType | str,
) -> DataFrame:
    """Cogroup bounded batches of probes with the rows of their target node and apply `func`."""
    keys = [*group_cols, "node"]
    probes, nodes = into_lanes(
        probes,
        nodes,
        keys,
        find_hot_keys(probes, keys, PROBES_PER_TASK),
        xxhash64("point"),
    )
    # Both sides may share lineage, so re-alias the columns to avoid ambiguous references in the cogroup.
    nodes = nodes.toDF(*nodes.columns)

    def apply_to_group(probe_batch: pa.Table, node_rows: pa.Table) -> pa.Table:
        return func(probe_batch, node_rows) if len(probe_batch) else pa.table({})

    return (
        probes.groupBy(*keys, "lane")
        .cogroup(nodes.groupBy(*keys, "lane"))
        .applyInArrow(apply_to_group, schema)
    )
