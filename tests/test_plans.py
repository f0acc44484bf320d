"""Tests for physical plan properties that affect query scalability."""

from __future__ import annotations

import re

import pytest

from covisit import queries
from covisit.operators.visits import distinct_visits
from covisit.queries.common import WINDOW, access_log


@pytest.fixture
def plan_of(capsys):
    def get_formatted_plan(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return get_formatted_plan


def steps(plan: str) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def test_scan_prunes_columns_and_pushes_down_date_and_project_type_filters(
    spark, tables, plan_of
):
    plan = plan_of(distinct_visits(access_log(spark, tables, WINDOW)))
    assert (
        "ReadSchema: struct<user_id:string,city_id:string,project_id:string,log_date:date>"
        in plan
    )
    (pushed_filters,) = re.findall("PushedFilters: .*", plan)
    assert "StringStartsWith(project_id,1)" in pushed_filters
    assert "GreaterThanOrEqual(log_date,2024-02-24)" in pushed_filters
    assert steps(plan).count("Exchange") == 1


def test_jaccard_topn_shuffles_three_times_and_limits_before_last_shuffle(
    spark, tables, plan_of
):
    operators = steps(
        plan_of(queries.get_queries_by_name()["jaccard_topn"](spark, tables))
    )
    assert operators.count("Exchange") == 3
    assert operators.count("WindowGroupLimit") == 2


@pytest.mark.parametrize(
    "name",
    ["item_pair_jaccard", "dated_log_window_read", "store_audit", "tokenize_lines"],
)
def test_relational_queries_avoid_python_udfs_and_cross_joins(
    spark, tables, plan_of, name
):
    operators = " ".join(
        steps(plan_of(queries.get_queries_by_name()[name](spark, tables)))
    )
    assert not re.search("Python|Arrow|Pandas|Cartesian|NestedLoop", operators)


@pytest.mark.parametrize(
    "name", ["dated_log_window_read", "store_audit", "store_entries_decode"]
)
def test_json_is_parsed_once_per_row(spark, tables, plan_of, name):
    assert (
        plan_of(queries.get_queries_by_name()[name](spark, tables)).count("from_json")
        == 1
    )
