"""Validate log rows and deduplicate them into visits.

A *view* is a log row for a new project with a user ID and valid project and city IDs. A *visit* is a
distinct `(user_id, city, project)`, so repeat views of a project count only once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, expr, inline, lit, struct, when

from covisit.functions.ids import (
    ITEM_COLUMNS,
    is_new_project,
    is_whole_number,
    project_digits,
)
from covisit.operators.skew import deduplicate_in_runs, salted_join
from covisit.scratch import materialize

VISIT_COLUMNS = ["user_id", *ITEM_COLUMNS]

ACCEPTED = "accepted"
OTHER_TYPE = "other_type"
# Maps a row's first invalid field to its status.
REJECTION_REASONS = {
    "user_id": "no_user",
    "project_id": "bad_project",
    "city_id": "bad_city",
}


def _field_validity_checks() -> dict[str, Column]:
    return {
        "user_id": col("user_id").isNotNull(),
        "project_id": is_whole_number(project_digits(col("project_id"))),
        "city_id": is_whole_number(col("city_id")),
    }


def _parse_item_columns() -> dict[str, Column]:
    return {
        "city": col("city_id").try_cast("int"),
        "project": project_digits(col("project_id")).try_cast("int"),
    }


def with_status(log: DataFrame) -> DataFrame:
    """Add a `status` column: `accepted` for valid views, otherwise the first reason for exclusion.

    `user_id`, `city` and `project` are null unless the row is accepted.
    """
    status = when(~is_new_project(col("project_id")).eqNullSafe(True), OTHER_TYPE)
    for field, is_valid in _field_validity_checks().items():
        status = status.when(~is_valid, REJECTION_REASONS[field])
    view_columns = {"user_id": col("user_id"), **_parse_item_columns()}
    accepted_columns = {
        name: when(col("status") == ACCEPTED, value)
        for name, value in view_columns.items()
    }
    return log.withColumn("status", status.otherwise(ACCEPTED)).withColumns(
        accepted_columns
    )


def extract_project_views(log: DataFrame, *keep: str) -> DataFrame:
    """Return valid views, including duplicates, as `(user_id, city, project, *keep)`."""
    is_view = is_new_project(col("project_id"))
    for is_valid in _field_validity_checks().values():
        is_view &= is_valid
    return (
        log.filter(is_view)
        .withColumns(_parse_item_columns())
        .select(*VISIT_COLUMNS, *keep)
    )


def distinct_visits(log: DataFrame, *keep: str) -> DataFrame:
    """Return valid views deduplicated on `(user_id, city, project, *keep)`."""
    return extract_project_views(log, *keep).distinct()


def materialize_visits(log: DataFrame, *keep: str) -> DataFrame:
    """Materialize distinct visits to a scratch table, for operators that read them several times.

    Visits are clustered by user and city, so later steps can aggregate them map-side before a shuffle.
    """
    return materialize(
        deduplicate_in_runs(extract_project_views(log, *keep), "project"), "visits"
    )


def summarize_rejected_values(log: DataFrame) -> DataFrame:
    """Return the row count and date range of each invalid field value in new-project rows."""
    invalid_fields = [
        when(
            ~is_valid,
            struct(lit(field).alias("field_name"), col(field).alias("raw_value")),
        )
        for field, is_valid in _field_validity_checks().items()
    ]
    return (
        log.filter(is_new_project(col("project_id")))
        .select("log_date", inline(array(*invalid_fields)))
        .filter(col("field_name").isNotNull())
        .groupBy("field_name", "raw_value")
        .agg(
            count("*").alias("n_rows"),
            F.min("log_date").alias("first_date"),
            F.max("log_date").alias("last_date"),
        )
    )


def visitor_counts(visits: DataFrame, keys: Sequence[str] = ITEM_COLUMNS) -> DataFrame:
    """Count the `visitors` of each item."""
    return visits.groupBy(*keys).agg(count("*").alias("visitors"))


def with_visitor_counts(
    visits: DataFrame, keys: Sequence[str] = ITEM_COLUMNS
) -> DataFrame:
    """Add the item's `visitors` count to each visit, salting hot join keys to handle skew."""
    return salted_join(
        visits, materialize(visitor_counts(visits, keys), "visitor-counts"), keys
    )


def flag_paired_items(visits: DataFrame) -> DataFrame:
    """Return each item's `visitors` count and a `paired` flag, true if it shares a user with another item.

    This avoids generating item pairs: an item is unpaired if and only if each of its visitors
    has exactly one visit.
    """
    single_visits = (
        visits.groupBy("user_id")
        .agg(
            count("*").alias("n_items"),
            *(F.min(column).alias(column) for column in ITEM_COLUMNS),
        )
        .filter("n_items = 1")
        .selectExpr(*ITEM_COLUMNS, "0 AS visitor", "1 AS single")
    )
    return (
        visits.selectExpr(*ITEM_COLUMNS, "1 AS visitor", "0 AS single")
        .unionByName(single_visits)
        .groupBy(*ITEM_COLUMNS)
        .agg(
            expr("sum(visitor) AS visitors"),
            expr("sum(visitor) > sum(single) AS paired"),
        )
    )
