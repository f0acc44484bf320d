"""A micro-batch looks up historical visits for its cities without shuffling those visits."""

from __future__ import annotations

from covisit.session import fits_broadcast, override_session_settings
from covisit.sources.key_value import STORE_SCHEMA
from covisit.streaming import covisits
from covisit.streaming.running import replay_as_stream
from tests.support import create_df


def test_large_batch_with_few_cities_broadcasts_city_keys(spark, tmp_path, monkeypatch):
    broadcast_checks = []
    original_join = covisits.salted_join

    def salted_join_spy(df, lookup_df, *args):
        broadcast_checks.append(fits_broadcast(lookup_df))
        return original_join(df, lookup_df, *args)

    monkeypatch.setattr(covisits, "salted_join", salted_join_spy)
    log_df = spark.range(40_000).selectExpr(
        "md5(string(id DIV 2)) AS user_id",
        "'1' AS city_id",
        "concat('100000', id % 2) AS project_id",
    )
    job = covisits.StoreRefreshJob(
        spark, str(tmp_path), create_df(spark, STORE_SCHEMA, [])
    )
    with override_session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "10k"}
    ):
        store_df = job.catch_up(replay_as_stream(log_df, batches=1))
    assert broadcast_checks == [True]
    assert sorted(row.recs for row in store_df.collect()) == [[0], [1]]
