"""Exact near-duplicate search over embeddings, using a tiled similarity join with PCA-based pruning.

After rotation onto the principal axes, most of a vector's norm is in its first few coordinates. Dot
products are accumulated in that order, and the product of the suffix norms bounds the remainder.
Vectors, blocks and whole tiles are pruned as soon as their upper bound falls below the threshold.
The savings depend on the data: without dominant axes, all tile pairs must still be compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise
from math import sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, col, count, desc, expr, lit, when, zip_with

from covisit.functions.vectors import unit_vector
from covisit.llm.rows import restore_columns, stash_columns
from covisit.operators.arrays import to_matrix
from covisit.operators.components import connected_components, local_component_roots
from covisit.operators.numbering import numbered
from covisit.operators.skew import salted_join
from covisit.scratch import materialize, materialize_measured, materialize_and_clean_up
from covisit.session import get_shuffle_partitions

# Each tile pair is processed by a single task, which compares one pair of blocks at a time.
TILE_SIZE = 4096
BLOCK_SIZE = 256
_TILES_PER_TASK = 32
_MAX_TASKS = 100_000

# Upper bounds are checked after these fractions of the dimensions, with a margin for rounding error.
_STAGES = (0.25, 0.5, 0.75)
_MARGIN = 1e-9

_USABLE = "forall(vector, x -> x IS NOT NULL AND abs(x) < double('inf')) AND exists(vector, x -> x != 0)"


def link_embeddings(embeddings: DataFrame, threshold: float = 0.9) -> DataFrame:
    """Cluster near duplicates, adding `n_links`, `component_id` and `kept` to rows with a `vec_id` and an `embedding`.

    Rows are linked if their double-precision cosine similarity is at least `threshold`. `component_id`
    is the smallest id in the connected component, and `kept` marks the rows with that id.

    Vectors that are null, empty or zero, or contain a null or non-finite element, are never linked,
    nor are vectors of different dimensions. Each row counts separately, so duplicate rows link to each
    other. A row with a null id is linked as usual, but is kept only if all ids in its component are null.
    Other columns pass through unless an output column overwrites them; empty input produces empty output.
    """
    if not -1 < threshold <= 1:
        raise ValueError("threshold must be above -1 and at most 1")
    df = stash_columns(
        embeddings,
        id=col("vec_id").cast("bigint"),
        vector=col("embedding").cast("array<double>"),
    )
    valid_rows = df.filter(_USABLE)
    vector_links = materialize_and_clean_up(
        df.sparkSession, "vector-links", lambda: _links_by_vector(valid_rows, threshold)
    )
    invalid_rows = df.filter(f"({_USABLE}) IS NOT TRUE").selectExpr(
        "*", "0L AS n_links", "id AS component_id"
    )
    result = salted_join(valid_rows, vector_links, ["vector"]).unionByName(invalid_rows)
    return restore_columns(
        result, embeddings, "n_links", "component_id", kept=expr("id <=> component_id")
    )


def compute_principal_axes(vectors: DataFrame, size: int) -> np.ndarray:
    """Return the principal axes of the normalized vectors of dimension `size`, as columns in descending eigenvalue order."""

    def compute_second_moments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        gram_matrix = np.zeros((size, size))
        for batch in batches:
            unit_vectors = batch["unit"].flatten().to_numpy().reshape(-1, size)
            gram_matrix += unit_vectors.T @ unit_vectors
        nonzero_indices = np.flatnonzero(gram_matrix)
        yield pa.record_batch(
            {"cell": nonzero_indices, "moment": gram_matrix.ravel()[nonzero_indices]}
        )

    moment_sums = (
        vectors.filter(F.size("vector") == size)
        .select(unit_vector("vector").alias("unit"))
        .mapInArrow(compute_second_moments, "cell bigint, moment double")
        .groupBy("cell")
        .agg(F.sum("moment").alias("moment"))
        .toArrow()
    )
    moments = np.bincount(
        moment_sums["cell"].to_numpy(), moment_sums["moment"].to_numpy(), size * size
    )
    return np.linalg.eigh(moments.reshape(size, size)).eigenvectors[:, ::-1].copy()


def _links_by_vector(df: DataFrame, threshold: float) -> DataFrame:
    """Compute `n_links` and `component_id` per distinct `vector`. Tasks emit counts and spanning trees, not all pairs."""
    distinct_vectors = materialize(
        df.groupBy("vector").agg(count("*").alias("copies"), F.min("id").alias("id")),
        "vectors",
    )
    most_common = (
        distinct_vectors.groupBy(F.size("vector").alias("size"))
        .count()
        .orderBy(desc("count"), "size")
        .first()
    )
    # Vectors of any other dimension are compared without rotation, which only makes pruning less effective.
    axes = compute_principal_axes(
        distinct_vectors, most_common["size"] if most_common else 1
    )
    products = zip_with(unit_vector("vector"), lit(axes[:, 0]), lambda x, y: x * y)
    projection = aggregate(products, lit(0.0), lambda acc, x: acc + x)
    leading_coord = when(F.size("vector") == len(axes), projection).otherwise(0.0)
    sorted_vectors, _ = numbered(
        distinct_vectors.withColumns(
            {"size": F.size("vector"), "leading": leading_coord}
        ),
        ["size", "leading", "id"],
        "node",
    )
    tiled_vectors = sorted_vectors.withColumn("tile", expr(f"node DIV {TILE_SIZE}"))

    def compare_tile_pair(tile_pair: pa.Table) -> pa.Table:
        return _compare_tiles(tile_pair, axes, threshold)

    tile_pairs, n_tile_copies = materialize_measured(
        _candidate_tile_pairs(tiled_vectors, threshold), "meetings", count("*")
    )
    n_partitions = max(
        get_shuffle_partitions(df.sparkSession),
        min(n_tile_copies // _TILES_PER_TASK, _MAX_TASKS),
    )
    tile_links = materialize(
        tiled_vectors.repartition(n_partitions, "size", "tile")
        .join(tile_pairs, ["size", "tile"])
        .select("size", "low", "high", "tile", "node", "copies", "vector")
        .repartition(n_partitions, "low", "high", "size")
        .groupBy("low", "high", "size")
        .applyInArrow(compare_tile_pair, "node bigint, root bigint, n_links bigint"),
        "tile-links",
    )
    components = connected_components(
        tile_links.selectExpr("node AS a", "root AS b").distinct()
    )
    link_counts = tile_links.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    vectors = materialize(
        sorted_vectors.join(
            link_counts.join(components, "node"), "node", "left"
        ).selectExpr(
            "vector",
            "id",
            "coalesce(n_links, 0) + copies - 1 AS n_links",
            "coalesce(leader, node) AS leader",
        ),
        "linked-vectors",
    )
    component_ids = materialize(
        vectors.groupBy("leader").agg(F.min("id").alias("component_id")), "components"
    )
    return salted_join(vectors, component_ids, ["leader"]).select(
        "vector", "n_links", "component_id"
    )


def _candidate_tile_pairs(tiled_vectors: DataFrame, threshold: float) -> DataFrame:
    """Return tile pairs `(low, high)` close enough on the first axis to match, with one row per `tile` in the pair."""
    tile_bounds = tiled_vectors.groupBy("size", "tile").agg(
        F.min("leading").alias("begins"), F.max("leading").alias("ends")
    )
    last_tiles = tile_bounds.groupBy("size").agg(F.max("tile").alias("last"))
    max_distance = sqrt(2 - 2 * threshold + _MARGIN)
    return (
        tile_bounds.join(last_tiles, "size")
        .repartition(get_shuffle_partitions(tiled_vectors.sparkSession), "tile")
        .selectExpr(
            "size", "tile AS low", "ends", "explode(sequence(tile, last)) AS high"
        )
        .join(
            tile_bounds.selectExpr("size", "tile AS high", "begins"), ["size", "high"]
        )
        .filter(col("begins") - col("ends") <= max_distance)
        .selectExpr(
            "size", "low", "high", "explode(array_distinct(array(low, high))) AS tile"
        )
    )


def _compare_tiles(tile_pair: pa.Table, axes: np.ndarray, threshold: float) -> pa.Table:
    """Return `n_links` and the local component `root` for each `node` with a link between the two tiles."""
    tile_pair = tile_pair.sort_by("node")
    nodes, copies, tiles = (
        tile_pair[name].to_numpy() for name in ("node", "copies", "tile")
    )
    low_indices, high_indices = (
        np.flatnonzero(tiles == tile_pair[name][0].as_py()) for name in ("low", "high")
    )
    vectors = to_matrix(tile_pair["vector"])
    # Scaling by a power of two loses no precision and prevents overflow when squaring.
    vectors = np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    )
    norms = np.linalg.norm(vectors, axis=1)
    rotated = (vectors @ axes if vectors.shape[1] == len(axes) else vectors) / norms[
        :, None
    ]
    suffix_norms = np.sqrt(np.cumsum(rotated[:, ::-1] ** 2, axis=1))[:, ::-1]
    # Bounds are only used for pruning, so float32 is enough; cosine similarities use float64.
    rotated = rotated.astype(np.float32)
    suffix_norms = suffix_norms.astype(np.float32)

    n_links = np.zeros(len(nodes), np.int64)
    roots = np.arange(len(nodes))
    for low_block in _split_into_blocks(low_indices):
        for high_block in (
            high_block
            for high_block in _split_into_blocks(high_indices)
            if high_block[-1] > low_block[0]
        ):
            a, b = prune_candidates(
                rotated, suffix_norms, low_block, high_block, threshold
            )
            similarities = vectors[a] @ vectors[b].T / np.outer(norms[a], norms[b])
            is_linked = (similarities >= threshold) & (a[:, None] < b)
            if is_linked.any():
                n_links[a] += is_linked @ copies[b]
                n_links[b] += copies[a] @ is_linked
                a_indices, b_indices = np.nonzero(is_linked)
                roots = local_component_roots(
                    roots[a[a_indices]], roots[b[b_indices]], len(nodes)
                )[roots]
    return pa.table({"node": nodes, "root": nodes[roots], "n_links": n_links}).filter(
        n_links > 0
    )


def prune_candidates(
    rotated: np.ndarray,
    suffix_norms: np.ndarray,
    a: np.ndarray,
    b: np.ndarray,
    threshold: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices in `a` and `b` whose similarity upper bound allows a match on the other side.

    `suffix_norms[row, i]` is the L2 norm of the unit vector's suffix `rotated[row, i:]`.
    """
    # Rounding lowers a bound by less than half an epsilon per coordinate and per additional operation.
    prune_threshold = (
        threshold
        - _MARGIN
        - (rotated.shape[1] + 10) * float(np.finfo(rotated.dtype).eps)
    )
    partial_dots = np.zeros((len(a), len(b)), rotated.dtype)
    for start, end in pairwise(
        [0, *(int(fraction * rotated.shape[1]) for fraction in _STAGES)]
    ):
        partial_dots += rotated[a, start:end] @ rotated[b, start:end].T
        is_candidate = (
            partial_dots + np.outer(suffix_norms[a, end], suffix_norms[b, end])
            >= prune_threshold
        )
        a_mask = is_candidate.any(axis=1)
        b_mask = is_candidate.any(axis=0)
        a = a[a_mask]
        b = b[b_mask]
        partial_dots = partial_dots[a_mask][:, b_mask]
        if not partial_dots.size:
            break
    return a, b


def _split_into_blocks(indices: np.ndarray) -> list[np.ndarray]:
    return [
        indices[start : start + BLOCK_SIZE]
        for start in range(0, len(indices), BLOCK_SIZE)
    ]
