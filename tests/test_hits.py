"""Tests that evaluating many list variants against holdout visits costs about the same as evaluating one."""

from __future__ import annotations

from covisit.operators.evaluation import count_hits
from tests.support import (
    create_df,
    collect_sorted,
    get_shuffle_columns,
    create_visits_df,
)


def test_visits_are_not_shuffled_once_per_variant(spark, tiny_limits):
    entries = [
        ("a", 1, 1, 1, 2),
        ("a", 1, 1, 2, 3),
        ("b", 1, 1, 1, 3),
        ("b", 1, 1, 2, 4),
        ("b", 2, 1, 1, 3),
    ]
    lists_df = create_df(
        spark,
        "variant string, city int, project int, list_rank int, rec_project int",
        entries,
    )
    holdout_df = create_visits_df(
        spark,
        [("u", 1, 1), ("u", 1, 2), ("u", 1, 3), ("v", 1, 1), ("v", 1, 3), ("v", 2, 1)],
    )
    hits_df = count_hits(lists_df, holdout_df, ["variant"])
    assert not any(
        {"user_id", "variant"} <= set(columns)
        for columns in get_shuffle_columns(hits_df)
    )
    assert collect_sorted(hits_df) == [
        ("a", 1, 1, 1, 2, 1),
        ("a", 1, 1, 2, 3, 2),
        ("b", 1, 1, 1, 3, 2),
    ]
