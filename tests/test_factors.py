"""Tests that the distributed factor models match dense linear algebra reference results."""

from __future__ import annotations

import numpy as np
import pytest

from covisit.operators import visit_matrix
from covisit.operators.als import fit_implicit_als
from covisit.operators.lanczos import ROUGH
from covisit.operators.svd import truncated_svd
from covisit.plans.models import ModelStore
from tests.brute_force import ReferenceSite
from tests.sample_site import random_visits
from tests.support import collect_sorted, create_visits_df

SITE = ReferenceSite(random_visits(seed=3))

DEGENERATE_SITES = {
    "one visit": {("a", 1, 1)},
    "one user": {("a", 1, project) for project in range(12)},
    "fewer items than factors": {
        (f"u{n}", 1, project) for n in range(8) for project in range(n % 5 + 1)
    },
    "equal singular values": {(f"u{n}", 1, n) for n in range(70)},
}


def factor_matrix(site: ReferenceSite, model) -> np.ndarray:
    rows = collect_sorted(model.factors)
    assert [row[:2] for row in rows] == site.items
    return np.array([row[2] for row in rows])


def test_svd_factors_match_leading_singular_vectors(spark, any_limits):
    model = truncated_svd(create_visits_df(spark, SITE.visits))
    factors, (singular_values, vectors) = factor_matrix(SITE, model), SITE.svd
    assert model.singular_values == pytest.approx(singular_values[:9], rel=1e-10)
    np.testing.assert_allclose(
        factors @ factors.T, vectors[:, :9] @ vectors[:, :9].T, atol=1e-10
    )


@pytest.mark.parametrize("name", DEGENERATE_SITES)
def test_svd_returns_orthonormal_vectors_for_degenerate_matrices(spark, name):
    site = ReferenceSite(DEGENERATE_SITES[name])
    model = truncated_svd(create_visits_df(spark, site.visits))
    assert model.singular_values == pytest.approx(site.svd[0][:9], abs=1e-9)
    site.check_singular_vectors(factor_matrix(site, model))


def test_svd_factors_stay_accurate_with_dominant_project(spark):
    n_extra_users = 300_000
    extra_visits_df = spark.range(n_extra_users).selectExpr(
        "concat('fan', id) AS user_id", "1 AS city", "20 AS project"
    )
    model = truncated_svd(create_visits_df(spark, SITE.visits).union(extra_visits_df))

    gram = SITE.matrix.T @ SITE.matrix
    dominant_index = SITE.items.index((1, 20))
    gram[dominant_index, dominant_index] += n_extra_users
    expected = np.linalg.eigh(gram)[1][:, -9:]
    factors = factor_matrix(SITE, model)
    np.testing.assert_allclose(
        factors @ factors.T, expected @ expected.T, rtol=1e-4, atol=1e-10
    )


def test_rough_svd_meets_tolerance_under_default_and_tiny_limits(spark, any_limits):
    model = truncated_svd(create_visits_df(spark, SITE.visits), accuracy=ROUGH)
    assert model.singular_values == pytest.approx(SITE.svd[0][:9], rel=1e-3)


def test_message_count_scales_roughly_linearly_with_shards(spark, monkeypatch):
    monkeypatch.setattr(visit_matrix, "VISITS_PER_SHARD", 400)
    monkeypatch.setattr(visit_matrix, "VISITS_PER_BLOCK", 100)
    for n_shards in (5, 20):
        visits_df = spark.range(400 * n_shards).selectExpr(
            "string(id DIV 4) AS user_id",
            "int(id DIV 80) AS city",
            "int(id * 7 % 23) AS project",
        )
        blocks_df = visit_matrix.VisitMatrix(visits_df).random_vectors(1)
        assert (
            blocks_df.selectExpr("sum(size(array_distinct(peers)))").first()[0]
            <= 7 * n_shards
        )


def test_implicit_als_reaches_local_optimum_and_outperforms_svd(spark, any_limits):
    users, items = map(
        collect_sorted, fit_implicit_als(create_visits_df(spark, SITE.visits))
    )
    assert ([row[0] for row in users], [row[:2] for row in items]) == (
        SITE.users,
        SITE.items,
    )
    SITE.check_implicit_factors(
        np.array([row[-1] for row in users]), np.array([row[-1] for row in items])
    )


def test_implicit_als_returns_all_factor_dimensions_for_single_visit(spark):
    users, items = map(
        collect_sorted,
        fit_implicit_als(create_visits_df(spark, DEGENERATE_SITES["one visit"])),
    )
    assert len(users[0][-1]) == len(items[0][-1]) == 9
    assert np.dot(users[0][-1], items[0][-1]) == pytest.approx(1)


def test_fold_in_gives_same_factors_to_new_project_with_same_audience(spark, tmp_path):
    ModelStore(spark, str(tmp_path)).train_for_fold_in(
        create_visits_df(spark, SITE.visits)
    )
    model_store = ModelStore(spark, str(tmp_path))
    saved_factors = collect_sorted(model_store.load_svd().factors)
    audience = SITE.audience[1, 20]
    new_visits = {(user, 5, 1) for user in audience | {"stranger"}} | {
        ("stranger", 5, 2),
        ("stranger", 1, 20),
    }

    same_audience_row, cold_start_row = collect_sorted(
        model_store.fold_in(create_visits_df(spark, new_visits))
    )
    assert same_audience_row == (
        5,
        1,
        len(audience),
        pytest.approx(saved_factors[SITE.items.index((1, 20))][2], abs=1e-9),
    )
    assert cold_start_row == (5, 2, 0, [0.0] * 9)
    assert collect_sorted(model_store.load_svd().factors) == saved_factors


def test_fold_in_rejects_user_profiles_from_different_training_run(spark, tmp_path):
    model_store = ModelStore(spark, str(tmp_path))
    model_store.train_for_fold_in(create_visits_df(spark, DEGENERATE_SITES["one user"]))
    assert model_store.load_svd().rank == 1
    model_store.save_svd(
        truncated_svd(create_visits_df(spark, DEGENERATE_SITES["one visit"]))
    )
    with pytest.raises(LookupError):
        model_store.fold_in(create_visits_df(spark, SITE.visits))
