"""Recommendation lists are serialized to JSON only when written to the store."""

from __future__ import annotations

from covisit.plans import publishing
from covisit.plans.backfill import SNAPSHOT_SCHEMA
from covisit.scratch import materialize
from covisit.sources.key_value import STORE_SCHEMA, StoreTable
from tests.support import create_df


def test_list_json_is_not_materialized_in_scratch_tables(spark, tmp_path, monkeypatch):
    materialized_columns = []

    def materialize_spy(df, purpose):
        materialized_columns.extend(df.columns)
        return materialize(df, purpose)

    monkeypatch.setattr(publishing, "materialize", materialize_spy)
    store = StoreTable(spark, str(tmp_path))
    store.replace(create_df(spark, STORE_SCHEMA, [("other", "[]")]))
    published_df = publishing.publish_lists(
        store, create_df(spark, SNAPSHOT_SCHEMA, [(7, 1, [(2, 0.5, 0.25)])])
    )
    assert {(row.outcome, row.n_recs) for row in published_df.collect()} == {
        ("kept", None),
        ("inserted", 1),
    }
    assert "store_value" not in materialized_columns
