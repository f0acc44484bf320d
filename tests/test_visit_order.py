"""Materialized visits colocate each user's rows, so grouping by user shuffles them as one aggregated row."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import input_file_name

from covisit.operators.visits import materialize_visits, with_status
from covisit.plans.nightly import aggregate_log_rows, extract_visits
from covisit.session import override_session_settings
from tests.support import collect_sorted


@pytest.mark.parametrize(
    "store",
    [
        materialize_visits,
        lambda log_df: extract_visits(aggregate_log_rows(with_status(log_df))),
    ],
)
def test_visits_for_same_user_and_city_are_written_to_one_file(spark, store):
    log_df = spark.range(1000).selectExpr(
        "string(id % 50) AS user_id",
        "'7' AS city_id",
        "concat('100007', id DIV 100) AS project_id",
    )
    with override_session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        visits_df = store(log_df)
    assert collect_sorted(visits_df) == sorted(
        (str(user), 7, project) for user in range(50) for project in range(10)
    )
    assert visits_df.select("user_id", input_file_name()).distinct().count() == 50
