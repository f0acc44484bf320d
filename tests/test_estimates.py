"""Tests for sketch accuracy at capacity, and for clustering and logistic regression on degenerate input."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length

from covisit.operators import sketches
from covisit.operators.logistic import fit_logistic
from covisit.operators.segments import nearest_segment, segment_vectors
from covisit.plans.models import ModelStore
from covisit.session import override_session_settings
from tests.brute_force import ReferenceSite
from tests.sample_site import random_visits
from tests.support import create_df, collect_sorted, create_visits_df


def test_visitor_sketches_stay_small_and_estimate_distinct_users(spark):
    views_df = spark.range(300_000).selectExpr(
        "date_add(DATE '2024-03-01', int(id % 7)) AS log_date",
        "1 AS city",
        "1 AS project",
        "string(id % 100000) AS user_id",
    )
    daily_sketches_df = sketches.daily_visitor_sketches(views_df)
    assert daily_sketches_df.agg(F.max(length("sketch"))).first()[0] < 5000
    assert collect_sorted(sketches.estimate_visitors(daily_sketches_df)) == [
        (1, 1, pytest.approx(100_000, rel=0.05))
    ]


def test_similarity_of_large_audiences_is_estimated_from_samples(spark):
    n_users = 8 * sketches.USER_SAMPLE_SIZE
    offsets = [0, 0, *range(100, 2 * n_users, 300)]
    site = ReferenceSite(
        (f"u{n}", 1, project)
        for project, offset in enumerate(offsets)
        for n in range(offset, offset + n_users)
    )
    site.check_strong_pairs(
        collect_sorted(
            sketches.strongly_similar_pairs(create_visits_df(spark, site.visits))
        )
    )


def test_crawler_adds_no_candidate_pairs_between_disjoint_audiences(spark):
    organic_visits = {
        (f"u{project}-{n}", 1, project) for project in range(3000) for n in range(5)
    }
    same_audience_visits = {
        (user, 2, project) for user, _, project in organic_visits if project < 10
    }
    crawler_visits = {
        ("crawler", *visit[1:]) for visit in organic_visits | same_audience_visits
    }
    visits_df = create_visits_df(
        spark, organic_visits | same_audience_visits | crawler_visits
    )
    assert (
        sketches.candidate_pairs(sketches.user_samples(visits_df), 0.25).count() == 10
    )
    assert collect_sorted(sketches.strongly_similar_pairs(visits_df)) == [
        (1, n, 2, n, 1.0) for n in range(10)
    ]


def test_strongly_similar_pairs_has_full_recall_on_small_audiences(spark, any_limits):
    site = ReferenceSite(random_visits(seed=2))
    actual = collect_sorted(
        sketches.strongly_similar_pairs(create_visits_df(spark, site.visits))
    )
    similarities = (
        (*pair, site.jaccard(pair[:2], pair[2:])) for pair in sorted(site.pair_counts)
    )
    assert [row for row in actual if row[4] >= 0.25] == [
        row for row in similarities if row[4] >= 0.25
    ]


def test_frequent_words_finds_heavy_hitters_when_vocabulary_exceeds_sketch_size(spark):
    word_expr = "CASE WHEN id % 3 = 0 THEN '' WHEN id % 900 = 1 THEN 'barely' WHEN id % 2100 = 2 THEN 'rare' END"
    words_df = spark.range(630_000).selectExpr(
        f"coalesce({word_expr}, string(id)) AS word"
    )
    assert dict(sketches.frequent_words(words_df).collect()) == pytest.approx(
        {"": 210_000, "barely": 700}, abs=315
    )


@pytest.mark.parametrize("n", [0, 5])
def test_word_sketches_merge_across_empty_partitions(spark, n):
    words_df = (
        spark.range(n, numPartitions=1)
        .selectExpr("'only' AS word")
        .repartition(3, "word")
    )
    with override_session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        assert collect_sorted(sketches.frequent_words(words_df)) == (
            [("only", n)] if n else []
        )


@pytest.mark.parametrize("n_distinct", [1, 4, 10])
def test_rare_vectors_get_own_segments_despite_heavily_duplicated_vector(
    spark, tmp_path, n_distinct
):
    vectors = [
        [np.cos(angle), np.sin(angle)] for angle in 0.001 * np.arange(n_distinct) ** 3
    ]
    segments_df, centroids = segment_vectors(
        create_df(spark, "vector array<double>", zip(vectors + vectors[:1] * 300)), 10
    )
    assert (
        len(centroids)
        == len({row.segment for row in segments_df.collect()})
        == n_distinct
    )

    model_store = ModelStore(spark, str(tmp_path))
    model_store.save_centres(centroids)
    assert segments_df.filter(
        nearest_segment(model_store.load_centres()) != col("segment")
    ).isEmpty()


def test_regularization_keeps_weights_finite_on_separable_data(spark):
    training_df = create_df(
        spark, "x double, label double", [(50.0, 1.0), (-50.0, 0.0)] * 20
    )
    weight = fit_logistic(training_df, ["x"], tolerance=1e-8)["x"]
    assert weight == pytest.approx(40 * 50 / (1 + np.exp(50 * weight)))
