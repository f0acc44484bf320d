"""Tests that tiling and bound-based pruning reduce work without changing embedding deduplication results."""

from __future__ import annotations

from math import inf, nan

import numpy as np

from covisit.llm.embedding_dedup import (
    link_embeddings,
    compute_principal_axes,
    prune_candidates,
)
from tests.llm import brute_force
from tests.llm.corpus import tally
from tests.support import create_df

SCHEMA = "vec_id bigint, embedding array<double>"
DIMENSION_SCALES = np.array([1, 1, 8, 1, 4, 1, 2, 1])


def links(spark, rows, **options):
    return tally(
        link_embeddings(create_df(spark, SCHEMA, rows), **options).drop("embedding")
    )


def test_links_match_brute_force(spark, any_limits):
    vectors = (
        np.random.default_rng(0).normal(size=(200, 8)) * DIMENSION_SCALES
    ).tolist()
    edge_cases = [
        None,
        [],
        [0.0] * 8,
        [nan] * 8,
        [inf, *vectors[0][1:]],
        [None, *vectors[0][1:]],
    ]
    edge_cases += [[1.0, 2.0], [2.0, 4.1], [3.0]]
    scaled = [[x * factor for x in vectors[1]] for factor in (1e300, 1e-300, -1)]
    rows = list(
        enumerate(vectors + edge_cases + edge_cases + scaled + [vectors[2]] * 100)
    )
    rows += [(3, vectors[3]), (3, vectors[4]), (None, vectors[5]), (None, None)]
    for threshold in (0.9, 0.97):
        assert links(spark, rows, threshold=threshold) == tally(
            brute_force.vector_links(rows, threshold)
        )


def test_cosine_threshold_is_inclusive(spark):
    rows = [(1, [1.0, 0, 0, 0]), (2, [9.0, 3, 3, 1]), (3, [9.0, -3, -3, -1.000001])]
    assert links(spark, rows) == tally(
        [(1, 1, 1, True), (2, 1, 1, False), (3, 0, 3, True)]
    )


def test_principal_axes_are_ordered_by_variance(spark):
    vectors = np.random.default_rng(1).normal(size=(500, 8)) * DIMENSION_SCALES
    axes = compute_principal_axes(
        create_df(
            spark, "vector array<double>", [(vector,) for vector in vectors.tolist()]
        ),
        8,
    )
    assert np.abs(axes).argmax(axis=0)[:3].tolist() == [2, 4, 6]


def test_prunes_dissimilar_pairs_before_reading_trailing_dimensions():
    unit_vectors = np.random.default_rng(2).normal(size=(200, 64))
    unit_vectors[150] = unit_vectors[7]
    unit_vectors /= np.linalg.norm(unit_vectors, axis=1, keepdims=True)
    suffix_norms = np.sqrt(np.cumsum(unit_vectors[:, ::-1] ** 2, axis=1))[:, ::-1]
    unit_vectors[:, 48:] = nan
    a, b = prune_candidates(
        unit_vectors, suffix_norms, np.arange(100), np.arange(100, 200), 0.9
    )
    assert (a.tolist(), b.tolist()) == ([7], [150])


def test_float32_bounds_keep_pairs_at_threshold():
    rng = np.random.default_rng(3)
    for n_dims in [8, 64, 1536] * 100:
        # The vectors differ only in their first coordinate, so every bound is as tight as possible.
        unit_vectors = np.tile(rng.normal(size=n_dims), (2, 1))
        unit_vectors[1, 0] *= -1
        unit_vectors /= np.linalg.norm(unit_vectors, axis=1, keepdims=True)
        suffix_norms = np.sqrt(np.cumsum(unit_vectors[:, ::-1] ** 2, axis=1))[:, ::-1]
        float32_inputs = unit_vectors.astype(np.float32), suffix_norms.astype(
            np.float32
        )
        a, b = prune_candidates(
            *float32_inputs,
            np.array([0]),
            np.array([1]),
            float(unit_vectors[0] @ unit_vectors[1]),
        )
        assert len(a) == len(b) == 1
