"""Top-N dot product search matches brute-force scoring for groups of any size."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis.extra.numpy import arrays
from hypothesis.strategies import integers, just, nothing, tuples

from covisit.operators.arrays import to_list_array
from covisit.operators.curve_search import assign_cells, approximate_matches
from covisit.operators.neighbours import best_matches, large_groups
from covisit.operators.scoring import SearchParams
from tests.support import create_df, collect_sorted

SIZE = 4


def sample_vectors(unit: bool, group_sizes=(1, 3, 40, 260)) -> list[tuple]:
    """Generate `(city, id, vector, asks)` rows. Larger groups include zero vectors and many duplicates of one vector."""
    rng = np.random.default_rng(5)
    rows = []
    for city, size in enumerate(group_sizes):
        vectors = rng.normal(size=(size, SIZE)) * rng.lognormal(size=(size, 1))
        if unit:
            vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
        vectors[5 : size // 3] = vectors[0]
        vectors[3:5] = 0
        rows += [
            (city, int(id_), x.tolist(), bool(id_ % 7))
            for id_, x in zip(rng.permutation(size) + 1, vectors)
        ]
    return rows


def brute_force_ranking(rows: list[tuple], n: int) -> list[tuple]:
    ranking = []
    for city, id_, vector, is_query in rows:
        scores = [
            (-round(np.dot(vector, x), 9), other_id)
            for c, other_id, x, _ in rows
            if c == city and other_id != id_
        ]
        top_n = sorted(scores)[: n if is_query else 0]
        ranking += [
            (city, id_, rank, other_id, -score)
            for rank, (score, other_id) in enumerate(top_n, start=1)
        ]
    return sorted(ranking)


def collect_best_matches(spark, rows: list[tuple], params: SearchParams) -> list[tuple]:
    vectors_df = create_df(
        spark, "city int, id bigint, vector array<double>, asks boolean", rows
    )
    return collect_sorted(
        best_matches(vectors_df, ["city"], params, large_groups(vectors_df, ["city"]))
    )


@pytest.mark.parametrize("unit", [False, True], ids=["dot", "cosine"])
def test_exact_search_matches_brute_force_and_breaks_ties_by_lower_id(
    spark, any_limits, unit
):
    rows = sample_vectors(unit)
    assert collect_best_matches(
        spark, rows, SearchParams(5, SIZE, decimals=9, unit=unit)
    ) == brute_force_ranking(rows, 5)


def test_approximate_search_returns_same_full_lists_regardless_of_limits(
    spark, request
):
    rows = [
        (*row[:3], True)
        for row in sample_vectors(unit=True, group_sizes=(1, 2, 35, 500))
        if any(row[2])
    ]
    vectors_df = create_df(spark, "city int, id bigint, vector array<double>", rows)
    actual = collect_sorted(
        approximate_matches(
            vectors_df,
            ["city"],
            SearchParams(10, SIZE, decimals=9, unit=True),
            cell_size=32,
        )
    )
    expected = brute_force_ranking(rows, 10)
    assert [row[:3] for row in actual] == [row[:3] for row in expected]

    vectors_by_id = {(city, id_): vector for city, id_, vector, _ in rows}
    true_scores = [
        np.dot(vectors_by_id[city, id_], vectors_by_id[city, other_id])
        for city, id_, _, other_id, _ in actual
    ]
    assert [row[4] for row in actual] == pytest.approx(true_scores)
    assert (
        np.mean(
            [
                approx_row[4] >= exact_row[4] - 1e-6
                for approx_row, exact_row in zip(actual, expected)
            ]
        )
        >= 0.9
    )

    request.getfixturevalue("tiny_limits")
    assert (
        collect_sorted(
            approximate_matches(
                vectors_df,
                ["city"],
                SearchParams(10, SIZE, decimals=9, unit=True),
                cell_size=32,
            )
        )
        == actual
    )


def test_cell_assignment_has_high_recall_with_few_candidates_in_large_city(spark):
    unit_vectors = np.random.default_rng(0).normal(size=(40_000, 9))
    unit_vectors /= np.linalg.norm(unit_vectors, axis=1, keepdims=True)
    table = pa.table(
        {
            "city": pa.repeat(1, len(unit_vectors)),
            "id": np.arange(len(unit_vectors)),
            "vector": to_list_array(unit_vectors),
        }
    )
    cells_df = assign_cells(
        spark.createDataFrame(table),
        ["city"],
        SearchParams(10, 9, unit=True),
        n_curves=12,
        cell_size=256,
    )
    cells = (
        cells_df.orderBy("id", "curve")
        .select("cell")
        .toArrow()["cell"]
        .to_numpy()
        .reshape(len(unit_vectors), -1)
    )

    shares_cell = (cells[:200, None] == cells).any(axis=2)
    nearest = np.argsort(-unit_vectors[:200] @ unit_vectors.T, axis=1)[:, 1:11]
    assert shares_cell.sum(axis=1).max() <= 12 * 256
    assert np.take_along_axis(shares_cell, nearest, axis=1).mean() > 0.95


@given(
    arrays(
        np.int8,
        tuples(integers(1, 200), just(2)),
        elements=integers(-3, 3),
        fill=nothing(),
    ),
    integers(1, 12),
)
@settings(deadline=None, database=None)
def test_single_task_ranking_matches_stable_sort_with_ties(vectors, n):
    matrix = vectors.astype(float)
    rows = np.arange(len(vectors))
    ranked = np.argsort(-matrix @ matrix.T, axis=1, kind="stable")
    expected = [
        (row, candidate)
        for row in rows
        for candidate in ranked[row][ranked[row] != row][:n]
    ]
    matches = SearchParams(n, 2).best(matrix, matrix, own=rows)
    assert list(zip(matches.query, matches.candidate)) == expected
