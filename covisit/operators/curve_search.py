"""Approximate nearest neighbour search for unit vectors, at a fixed cost per vector.

A group's vectors are sorted along a Z-order curve, which mostly preserves locality, and split into
cells. Each vector is scored only against its own cell. This is repeated for several random
rotations of the space, so that neighbours separated on one curve can share a cell on another.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, lit

from covisit.operators.neighbours import rank_groups
from covisit.operators.numbering import numbered
from covisit.operators.scoring import SearchParams
from covisit.operators.skew import salted_join, top_per_group
from covisit.scratch import materialize


def approximate_matches(
    vectors: DataFrame,
    group_cols: Sequence[str],
    params: SearchParams,
    n_curves: int = 12,
    cell_size: int = 256,
) -> DataFrame:
    """Approximate `neighbours.best_matches` for unit vectors in rows `(*group_cols, id, vector)`; scores are exact.

    Every list has its full length. Each vector is scored against at most `n_curves * cell_size` others,
    regardless of group size. In nine dimensions the defaults achieve over 90% recall@10.
    """
    candidates = rank_groups(
        assign_cells(vectors, group_cols, params, n_curves, cell_size),
        [*group_cols, "curve", "cell"],
        params,
    )
    deduplicated = (
        candidates.repartition("id")
        .groupBy("id", *group_cols, "rec_id")
        .agg(F.max("score").alias("score"))
    )
    top_matches = top_per_group(
        deduplicated, [*group_cols, "id"], [desc("score"), "rec_id"], params.n
    )
    return top_matches.select(*group_cols, "id", "list_rank", "rec_id", "score")


def assign_cells(
    vectors: DataFrame,
    group_cols: Sequence[str],
    params: SearchParams,
    n_curves: int,
    cell_size: int,
) -> DataFrame:
    """Assign each vector a `cell` on each `curve`. A group's cells are evenly sized and at least half full."""
    if cell_size < 2 * (params.n + 1):
        raise ValueError("half a cell must hold a vector and its whole list")
    rotations = np.linalg.qr(
        np.random.default_rng(0).normal(size=(n_curves, params.size, params.size))
    ).Q

    def add_sort_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrix = batch["vector"].flatten().to_numpy().reshape(-1, params.size)
            rotated = np.einsum(
                "ri,rij->rj", matrix, rotations[batch["curve"].to_numpy()]
            )
            yield batch.append_column("place", _z_order(rotated))

    group_sizes = materialize(
        vectors.groupBy(*group_cols).agg(count("*").alias("n_rows")), "group-sizes"
    )
    # A group that fits in one cell gives the same result on every curve, so it needs only one.
    replicated = salted_join(vectors, group_sizes, group_cols).selectExpr(
        "*",
        f"explode(sequence(0, if(n_rows > {cell_size}, {n_curves - 1}, 0))) AS curve",
    )
    with_sort_keys = replicated.mapInArrow(
        add_sort_keys, replicated.withColumn("place", lit(b"")).schema
    )
    ordered, _ = numbered(
        with_sort_keys, [*group_cols, "curve", "place", "id"], "number"
    )
    curve_offsets = materialize(
        ordered.groupBy(*group_cols, "curve").agg(F.min("number").alias("start")),
        "curve-starts",
    )
    cell_expr = f"(number - start) * ceil(n_rows / {cell_size}) DIV n_rows AS cell"
    with_offsets = salted_join(ordered, curve_offsets, [*group_cols, "curve"])
    return with_offsets.selectExpr(
        *group_cols, "curve", cell_expr, "id", "vector", "true AS asks"
    )


def _z_order(vectors: np.ndarray) -> pa.Array:
    """Build Z-order sort keys by interleaving 16 bits of each coordinate."""
    quantized = ((vectors + 1) * 2**15).clip(0, 2**16 - 1).astype(">u2")
    bits = np.unpackbits(quantized.view(np.uint8)).reshape(*quantized.shape, 16)
    return pa.array(
        map(
            bytes,
            np.packbits(bits.transpose(0, 2, 1)).reshape(-1, 2 * quantized.shape[1]),
        ),
        pa.binary(),
    )
