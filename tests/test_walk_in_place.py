"""PageRank iterations need no shuffle within a city that fits in a single task."""

from __future__ import annotations

import pytest

from covisit.operators import graph
from tests.support import get_shuffle_columns
from tests.test_large_groups import SITE, compute_pagerank


def test_iterations_do_not_shuffle_partial_sums(spark, monkeypatch):
    shuffled_columns = []
    original_materialize = graph.materialize_measured

    def materialize_spy(df, *args):
        shuffled_columns.extend(
            column for columns in get_shuffle_columns(df) for column in columns
        )
        return original_materialize(df, *args)

    monkeypatch.setattr(graph, "materialize_measured", materialize_spy)
    assert compute_pagerank(spark, SITE) == pytest.approx(SITE.pagerank(), rel=0.004)
    assert "links" in shuffled_columns
    assert "sum" not in shuffled_columns


def test_scores_are_unchanged_when_city_exceeds_task_item_limit(spark, monkeypatch):
    baseline_scores = compute_pagerank(spark, SITE)
    cities = [city for city, _ in SITE.items]
    monkeypatch.setattr(
        graph, "ITEMS_IN_ONE_TASK", max(map(cities.count, set(cities))) - 1
    )
    assert compute_pagerank(spark, SITE) == pytest.approx(baseline_scores, rel=1e-12)
