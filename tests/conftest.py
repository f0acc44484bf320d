"""Shared fixtures for the Spark session and test data directories."""

from __future__ import annotations

import os

import pytest

from covisit.operators import (
    baskets,
    cell_search,
    components,
    covisits,
    neighbours,
    similarity,
    skew,
    visit_matrix,
)
from covisit.session import build_session, override_session_settings
from tests import sample_site


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.leafNodeDefaultParallelism": "2",
        "spark.driver.memory": "4g",
        # Test jobs are too short to benefit from the optimising JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.driver.defaultJavaOptions": "-XX:+UseParallelGC",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("covisit tests", "local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def generated_tables() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def tables(generated_tables, tmp_path_factory) -> str:
    """Write the smallest generated tables plus handwritten edge-case rows, and return their directory."""
    return sample_site.write_tables(
        tmp_path_factory.mktemp("tables"), sample_site.EDGE_CASE_ROWS, generated_tables
    )


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory) -> str:
    return sample_site.write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def tiny_limits(spark, monkeypatch):
    """Lower every size limit so that small inputs exercise the code paths for very large groups."""
    for module, name, value in [
        (skew, "ROWS_PER_LANE", 40),
        (baskets, "BASKET_SIZE", 4),
        (similarity, "HEAVY_IN_CITY", 4),
        (covisits, "FOREMOST_USERS", 2),
        (covisits, "HEAVY_SHARE", 0.5),
        (neighbours, "MAX_GROUP_IN_ONE_TASK", 20),
        (neighbours, "MAX_COPIED_GROUP", 50),
        (cell_search, "CELL_SIZE", 16),
        (cell_search, "TREE_FAN_OUT", 6),
        (cell_search, "PROBES_PER_TASK", 100),
        (visit_matrix, "VISITS_PER_SHARD", 100),
        (visit_matrix, "VISITS_PER_BLOCK", 60),
        (visit_matrix, "ITEMS_PER_USER_PIECE", 10),
        (visit_matrix, "MAX_COLLECTED_SUMS", 2),
        (visit_matrix, "MAX_ITEM_RANGES", 3),
        (components, "EDGES_PER_CONTRACTION", 20),
    ]:
        monkeypatch.setattr(module, name, value)
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "20",
    }
    with override_session_settings(spark, settings):
        yield


@pytest.fixture(params=["usual limits", "tiny limits"])
def any_limits(request):
    """Run a test with the default limits, then with lowered limits to cover the large-group code paths."""
    if request.param == "tiny limits":
        request.getfixturevalue("tiny_limits")
