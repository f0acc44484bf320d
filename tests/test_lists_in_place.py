"""Tests that, on a large log, item pairs are shuffled only for cities with too many visits for one task."""

from __future__ import annotations

from covisit.operators import similarity
from covisit.operators.similarity import covisit_lists
from covisit.session import override_session_settings
from tests.brute_force import ReferenceSite
from tests.sample_site import random_visits
from tests.support import collect_sorted, get_shuffle_columns, create_visits_df

SITE = ReferenceSite(random_visits(seed=8))
LISTS = [
    (*item, rank, *entry)
    for item in SITE.items
    for rank, entry in enumerate(SITE.covisit_list(item), start=1)
]
NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def test_unskewed_cities_are_ranked_with_single_shuffle(spark):
    with override_session_settings(spark, NO_BROADCAST):
        lists_df = covisit_lists(create_visits_df(spark, SITE.visits))
        assert get_shuffle_columns(lists_df) == [["city", "user_id", "project"]]
        assert collect_sorted(lists_df.drop("n_common")) == LISTS


def test_skewed_city_is_split_across_tasks_with_same_results(spark, monkeypatch):
    cities = [city for _, city, _ in SITE.visits]
    monkeypatch.setattr(
        similarity, "CITY_VISITS_IN_ONE_TASK", max(map(cities.count, set(cities))) - 1
    )
    with override_session_settings(spark, NO_BROADCAST):
        lists_df = covisit_lists(create_visits_df(spark, SITE.visits))
        assert any("item_b" in columns for columns in get_shuffle_columns(lists_df))
        assert collect_sorted(lists_df.drop("n_common")) == LISTS
