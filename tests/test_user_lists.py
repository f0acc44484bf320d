"""Per-user recommendation lists are ranked without shuffling individual candidates."""

from __future__ import annotations

from covisit.operators import derived_lists
from tests.support import (
    create_df,
    collect_sorted,
    get_shuffle_columns,
    create_visits_df,
)

VISITS = [("u", 1, 1), ("u", 1, 2), ("u", 1, 5), ("v", 1, 1), ("w", 2, 1)]
ENTRIES = [
    (1, 1, 2, 0.5),
    (1, 1, 3, 0.25),
    (1, 1, 5, 0.25),
    (1, 2, 3, 0.5),
    (1, 2, 4, 0.625),
]
EXPECTED = [
    ("u", 1, 1, 3, 0.75),
    ("u", 2, 1, 4, 0.625),
    ("v", 1, 1, 2, 0.5),
    ("v", 2, 1, 3, 0.25),
    ("v", 3, 1, 5, 0.25),
]


def user_lists(spark):
    lists_df = create_df(
        spark, "city int, project int, rec_project int, jaccard double", ENTRIES
    )
    return derived_lists.user_lists(create_visits_df(spark, VISITS), lists_df)


def test_candidates_are_aggregated_and_ranked_without_shuffling_scores(
    spark, any_limits
):
    lists_df = user_lists(spark)
    assert not any(
        {"score", "sum"} & set(columns) for columns in get_shuffle_columns(lists_df)
    )
    assert collect_sorted(lists_df) == EXPECTED


def test_list_is_unchanged_when_user_exceeds_task_visit_limit(
    spark, tiny_limits, monkeypatch
):
    monkeypatch.setattr(derived_lists, "VISITS_PER_TASK", 2)
    assert collect_sorted(user_lists(spark)) == EXPECTED
