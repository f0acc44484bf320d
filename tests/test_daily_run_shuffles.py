"""Tests that the steps supporting the daily ranking avoid unnecessary shuffles."""

from __future__ import annotations

from datetime import date

import pytest

from covisit.operators import svd
from covisit.operators.lanczos import ROUGH
from covisit.operators.similarity import partner_counts
from covisit.operators.skew import deduplicate_in_runs, prefilter_by_key_hash
from covisit.operators.svd import (
    FactorModel,
    explained_energy,
    truncated_svd,
    user_profiles,
)
from covisit.session import override_session_settings
from covisit.sources.key_value import STORE_SCHEMA, StoreTable
from tests.sample_site import random_visits
from tests.support import (
    create_df,
    collect_sorted,
    get_shuffle_columns,
    create_visits_df,
)

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def test_partner_counts_does_not_shuffle_visitor_counts(spark):
    shuffle_columns = get_shuffle_columns(
        partner_counts(create_visits_df(spark, random_visits(seed=3)))
    )
    assert not [
        column
        for columns in shuffle_columns
        for column in columns
        if column.startswith("visitors")
    ]


def test_deduplicate_in_runs_returns_distinct_rows(spark):
    rows = [
        (key, number) for key in ("a", None) for number in (0, 1, 65_535, 65_536, 2**40)
    ]
    actual = deduplicate_in_runs(
        create_df(spark, "key string, number bigint", rows * 2), "number"
    ).collect()
    assert sorted(map(tuple, actual), key=repr) == sorted(rows, key=repr)


def test_user_profiles_skips_join_for_training_visits(spark, any_limits):
    visits_df = create_visits_df(spark, random_visits(seed=3))
    model = truncated_svd(visits_df, accuracy=ROUGH).truncated(4)
    profiles_df = user_profiles(visits_df, model)
    profiles_via_join = collect_sorted(
        user_profiles(visits_df, FactorModel(model.factors, model.singular_values))
    )
    assert get_shuffle_columns(profiles_df) == []
    assert collect_sorted(profiles_df) == [
        (user, pytest.approx(profile, abs=1e-12)) for user, profile in profiles_via_join
    ]


def test_explained_energy_of_other_model_skips_join_with_training_matrix(
    spark, any_limits, monkeypatch
):
    rows = random_visits(seed=3)
    items = sorted({row[1:] for row in rows})[5:20] + [(0, 0), (1, 2**31 - 1), (999, 1)]
    factors = [(*item, [i + 1.0, -0.5]) for i, item in enumerate(items)]
    visits_df = create_visits_df(spark, rows)
    other_model = FactorModel(create_df(spark, svd.FACTOR_SCHEMA, factors), [2.0, 1.0])
    energy_via_join = explained_energy(visits_df, other_model)
    training = truncated_svd(visits_df, accuracy=ROUGH).training
    monkeypatch.delattr(svd, "salted_join")
    assert explained_energy(visits_df, other_model, training) == energy_via_join > 0


def test_prefilter_drops_unmatched_rows_before_shuffle(spark):
    df = spark.range(5000).selectExpr("id AS key", "-id AS payload")
    with override_session_settings(spark, NO_BROADCAST):
        filtered_df = prefilter_by_key_hash(
            df, create_df(spark, "key int", [(7,), (7,), (4000,), (None,)]), ["key"]
        )
        assert get_shuffle_columns(filtered_df) == [["wanted_bucket"]]
        assert collect_sorted(filtered_df) == [(7, -7), (4000, -4000)]


def test_latest_run_is_published_without_shuffle(spark, tmp_path, monkeypatch):
    def create_store_df(day: int):
        return create_df(
            spark,
            f"{STORE_SCHEMA}, run_date date",
            [("key", str(day), date(2024, 3, day))],
        )

    store = StoreTable(spark, str(tmp_path))
    merged_dfs = []
    store.publish(create_store_df(5))
    monkeypatch.setattr(store, "merge", lambda df, label: merged_dfs.append(df))
    with override_session_settings(spark, NO_BROADCAST):
        store.publish(create_store_df(6))
        store.publish(create_store_df(4))
        assert get_shuffle_columns(merged_dfs[0]) == []
    assert [df.count() for df in merged_dfs] == [1, 0]
