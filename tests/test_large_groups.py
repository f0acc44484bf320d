"""Tests that operators return complete, exact results on their code paths for hot keys and large groups."""

from __future__ import annotations

import json
import random

import pytest
from pyspark.sql.functions import spark_partition_id

from covisit.operators import graph, skew
from covisit.operators.audience import drop_heavy_users
from covisit.operators.catalog import concat_pages, paginate_listings
from covisit.operators.hybrid import list_columns, recommend
from covisit.operators.numbering import numbered
from covisit.operators.similarity import collect_lists
from covisit.operators.skew import salted_join
from covisit.session import override_session_settings
from tests.brute_force import ReferenceSite
from tests.sample_site import random_visits
from tests.support import create_df, collect_sorted, create_table_df, create_visits_df

SITE = ReferenceSite(random_visits(seed=8))


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where two thirds of the rows have key 0, and a lookup table with two rows for most keys."""
    skewed_df = spark.range(0, 3000, numPartitions=30).selectExpr(
        "if(id % 3 > 0, 0, nullif(id % 50, 1)) AS key"
    )
    return skewed_df, spark.range(80).selectExpr("id % 40 AS key", "id AS value")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(skewed, tiny_limits, how):
    skewed_df, lookup_df = skewed
    salted_df = salted_join(skewed_df, lookup_df, ["key"], how)
    unsalted_df = skewed_df.join(lookup_df, "key", how)
    assert sorted(salted_df.collect(), key=repr) == sorted(
        unsalted_df.collect(), key=repr
    )


def test_salted_join_distributes_hot_key_across_partitions(spark, skewed, tiny_limits):
    with override_session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        partition_sizes = [
            n
            for _, n in salted_join(*skewed, ["key"])
            .groupBy(spark_partition_id())
            .count()
            .collect()
        ]
    assert max(partition_sizes) < sum(partition_sizes) / 2


def test_row_numbers_are_consecutive_across_partitions(spark):
    df = spark.range(500).selectExpr("id * 7919 % 500 AS key")
    with override_session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        indexed_df, n_rows = numbered(df, ["key"], "idx", start=2**40)
    assert (collect_sorted(indexed_df), n_rows) == (
        [(key, 2**40 + key) for key in range(500)],
        500,
    )


def test_pages_concatenate_into_single_ordered_list(spark):
    listings = [(-n, 1, n, f"[{n}]") for n in range(23)] + [(100, 2, None, None)]
    pages_df = paginate_listings(
        create_table_df(spark, "listings", listings), page_size=10
    )
    assert [row[:3] for row in collect_sorted(pages_df)] == [
        (1, 1, 10),
        (1, 2, 10),
        (1, 3, 3),
        (2, 1, 1),
    ]
    multi_page_row, single_page_row = collect_sorted(concat_pages(pages_df))
    assert [record["name"] for record in json.loads(multi_page_row[2])] == [
        f"[{n}]" for n in reversed(range(23))
    ]
    assert single_page_row == (
        2,
        1,
        '[{"projectId":null,"name":null,"price":null,"priceType":null}]',
    )


def test_recommend_matches_reference_under_tiny_limits(spark, tiny_limits):
    lists_df = recommend(create_visits_df(spark, SITE.visits)).select(
        "city", "project", *list_columns("recs", "scores")
    )
    rows = collect_sorted(lists_df)
    assert [row[:2] for row in rows] == sorted(SITE.paired)
    for city, project, recs, scores in rows:
        SITE.check_list((city, project), recs, scores)


def test_long_chain_forms_single_connected_component(spark, tiny_limits):
    projects = random.Random(0).sample(range(1000), 300)
    chain_visits = {
        (f"link{i}", 50, project) for i in range(299) for project in projects[i : i + 2]
    }
    site = ReferenceSite(SITE.visits | chain_visits)
    assert (
        collect_sorted(graph.item_components(create_visits_df(spark, site.visits)))
        == site.components()
    )


def compute_pagerank(spark, site: ReferenceSite) -> list[float]:
    entries = [
        (*item, rank, *entry)
        for item in site.items
        for rank, entry in enumerate(site.covisit_list(item), start=1)
    ]
    lists_df = create_df(
        spark,
        "city int, project int, list_rank int, rec_project int, jaccard double",
        entries,
    )
    scores_df = graph.pagerank(
        create_df(spark, "city int, project int", site.items),
        collect_lists(lists_df),
        tolerance=0.002,
    )
    return [row[2] for row in collect_sorted(scores_df)]


def test_pagerank_matches_under_default_and_tiny_limits(spark, request):
    baseline_scores = compute_pagerank(spark, SITE)
    assert baseline_scores == pytest.approx(SITE.pagerank(), rel=0.004)
    request.getfixturevalue("tiny_limits")
    assert compute_pagerank(spark, SITE) == pytest.approx(baseline_scores, rel=1e-12)


def test_pagerank_converges_on_cyclic_graph(spark, monkeypatch):
    monkeypatch.setattr(graph, "STEPS_WITH_MOMENTUM", 8)
    entries = [(1, project, 1, (project + 1) % 3, 0.5) for project in range(4)]
    lists_df = create_df(
        spark,
        "city int, project int, list_rank int, rec_project int, jaccard double",
        entries,
    )
    scores_df = graph.pagerank(
        lists_df.select("city", "project"), collect_lists(lists_df), tolerance=0.01
    )
    assert [row[2] for row in collect_sorted(scores_df)] == pytest.approx(
        [1.2387, 1.3304, 1.2809, 0.15], rel=0.01
    )


def test_pagerank_raises_if_not_converged(spark, monkeypatch):
    monkeypatch.setattr(graph, "MAX_STEPS", 1)
    with pytest.raises(ArithmeticError):
        compute_pagerank(spark, SITE)


def test_drop_heavy_users_salts_crawler_visits(spark, tiny_limits, monkeypatch):
    counts_per_salt = []
    original_into_lanes = skew.into_lanes

    def record_salt_counts(*args):
        salted_df, replicated_df = original_into_lanes(*args)
        counts_per_salt.extend(
            collect_sorted(
                salted_df.filter("user_id = 'crawler'").groupBy("lane").count()
            )
        )
        return salted_df, replicated_df

    monkeypatch.setattr(skew, "into_lanes", record_salt_counts)
    visits_df = spark.range(0, 900, numPartitions=10).selectExpr(
        "if(id % 3 = 0, 'crawler', string(id)) AS user_id",
        "1 AS city",
        "int(id) AS project",
    )
    assert drop_heavy_users(visits_df, 50).count() == 600
    assert max(n for _, n in counts_per_salt) <= 60
