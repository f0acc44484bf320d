"""Factor scores are computed without shuffling factor vectors along with each pair."""

from __future__ import annotations

from itertools import product

import pytest

from covisit.operators import hybrid
from tests.support import create_df, collect_sorted, get_shuffle_columns


@pytest.mark.parametrize("pairs_per_task", [20, 1000])
def test_pairs_are_shuffled_once_and_require_both_factors(
    spark, tiny_limits, monkeypatch, pairs_per_task
):
    monkeypatch.setattr(hybrid, "PAIRS_PER_TASK", pairs_per_task)
    pairs = [(1, a, b) for a, b in product(range(12), repeat=2)] + [
        (2, 1, 2),
        (2, 1, 2),
        (3, 1, 2),
    ]
    factors = [
        (city, project, [float(project), float(city)])
        for city in (1, 2)
        for project in range(11)
    ]
    scored_df = hybrid.with_factor_score(
        create_df(spark, "city int, project int, rec_project int", pairs),
        create_df(spark, "city int, project int, factors array<double>", factors),
        size=2,
    )
    assert not any(
        "rec_project_factors" in columns for columns in get_shuffle_columns(scored_df)
    )
    assert collect_sorted(scored_df) == [
        (city, a, b, a * b + city**2)
        for city, a, b in pairs
        if city < 3 and max(a, b) < 11
    ]
