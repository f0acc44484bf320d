"""Pairs, co-visit lists and partner counts match the brute-force reference on every code path."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql.functions import col, expr

from covisit.operators import similarity
from covisit.operators.similarity import (
    PAIR,
    covisit_lists,
    pair_count_changes,
    partner_counts,
    similar_pairs,
)
from tests.brute_force import ReferenceSite
from tests.sample_site import random_visits
from tests.support import create_df, collect_sorted, create_visits_df

SITE = ReferenceSite(random_visits(seed=1))


def expected_lists(site: ReferenceSite, n: int) -> list[tuple]:
    return [
        (
            *item,
            rank,
            project,
            len(site.audience[item] & site.audience[item[0], project]),
            jaccard,
        )
        for item in site.items
        for rank, (project, jaccard) in enumerate(site.covisit_list(item, n), start=1)
    ]


def test_every_pair_is_counted_once(spark, any_limits):
    pairs_df = similar_pairs(create_visits_df(spark, SITE.visits)).select(
        *PAIR, "n_common", "jaccard"
    )
    expected = [
        (*pair, n, SITE.jaccard(pair[:2], pair[2:]))
        for pair, n in SITE.pair_counts.items()
    ]
    assert collect_sorted(pairs_df) == sorted(expected)


@pytest.mark.parametrize("n", [2, 10])
def test_lists_contain_most_similar_projects_in_same_city(spark, any_limits, n):
    assert collect_sorted(
        covisit_lists(create_visits_df(spark, SITE.visits), n)
    ) == expected_lists(SITE, n)


def test_scopes_are_computed_independently_with_many_heavy_users(spark, monkeypatch):
    monkeypatch.setattr(similarity, "HEAVY_IN_CITY", 2)
    sites = {"APP": ReferenceSite(random_visits(seed=2)), "WEB": SITE}
    visits = [
        (channel, *visit) for channel, site in sites.items() for visit in site.visits
    ]
    lists_df = covisit_lists(
        create_df(
            spark, "channel string, user_id string, city int, project int", visits
        ),
        3,
        ["channel"],
    )
    assert collect_sorted(lists_df) == [
        (channel, *row)
        for channel, site in sites.items()
        for row in expected_lists(site, 3)
    ]


def test_partners_are_counted_within_and_across_cities(spark, any_limits):
    total_counts = Counter()
    same_city_counts = Counter()
    for pair in SITE.pair_counts:
        for item in (pair[:2], pair[2:]):
            total_counts[item] += 1
            same_city_counts[item] += pair[0] == pair[2]
    expected = sorted(
        (*item, total_counts[item], same_city_counts[item]) for item in total_counts
    )
    assert (
        collect_sorted(partner_counts(create_visits_df(spark, SITE.visits))) == expected
    )


def test_pair_count_deltas_equal_new_minus_old_counts(spark, any_limits):
    new_site = ReferenceSite(random_visits(seed=2))
    visit_deltas = [
        (*visit, (visit in new_site.visits) - (visit in SITE.visits))
        for visit in SITE.visits | new_site.visits
    ]
    deltas_df = pair_count_changes(
        create_df(
            spark, "user_id string, city int, project int, change int", visit_deltas
        )
    )
    expected = Counter(new_site.pair_counts)
    expected.subtract(SITE.pair_counts)
    assert collect_sorted(deltas_df) == sorted(
        (*pair, n) for pair, n in expected.items() if n
    )


def test_city_wide_crawler_does_not_cause_pair_explosion(spark):
    n_projects = 200 * similarity.HEAVY_IN_CITY
    visits_df = spark.range(n_projects).selectExpr(
        "'crawler' AS user_id", "1 AS city", "int(id) AS project"
    )
    expected_project = expr("if(list_rank <= project, list_rank - 1, list_rank)")
    is_correct = (col("rec_project") == expected_project) & (col("jaccard") == 1)
    assert collect_sorted(covisit_lists(visits_df).groupBy(is_correct).count()) == [
        (True, 10 * n_projects)
    ]
