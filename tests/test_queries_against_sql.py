"""Every query with reference SQL matches the result of running that SQL in DuckDB."""

from __future__ import annotations

import duckdb
import pytest

from covisit import queries
from tests.sample_site import SCHEMAS
from tests.support import REFERENCE_SQL, assert_same_table, run_queries

FIXED_ROW_COUNTS = {
    "learned_rank_weights": 4,
    "ranking_method_comparison": 4,
    "recommender_parameter_search": 16,
    "saved_model_staleness": 3,
}


def expected(data_dir: str, query_name: str):
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return connection.sql(REFERENCE_SQL[query_name]).to_arrow_table()


@pytest.fixture(scope="module")
def results(spark, tables):
    return run_queries(spark, tables, REFERENCE_SQL, "toArrow")


@pytest.fixture(scope="module")
def results_without_rows(spark, empty_tables):
    return run_queries(spark, empty_tables, queries.get_queries_by_name(), "toArrow")


@pytest.mark.parametrize("name", REFERENCE_SQL)
def test_query_matches_reference_sql(results, tables, name):
    result = results[name].result()
    assert result.num_rows > 0
    assert_same_table(result, expected(tables, name))


@pytest.mark.parametrize("name", queries.get_queries_by_name())
def test_query_handles_empty_tables(results_without_rows, empty_tables, name):
    result = results_without_rows[name].result()
    if name in REFERENCE_SQL:
        assert_same_table(result, expected(empty_tables, name))
    else:
        assert result.num_rows == FIXED_ROW_COUNTS.get(name, 0)
