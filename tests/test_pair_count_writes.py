"""Pair count deltas are written without repartitioning."""

from __future__ import annotations

import pyarrow.parquet as pq

from covisit.plans.sliding_window import pair_count_table


def test_each_partition_writes_its_own_sorted_files(spark, tmp_path):
    deltas_df = spark.range(0, 600, numPartitions=3).selectExpr(
        "1 AS city_a",
        "id * 7 % 600 AS project_a",
        "2 AS city_b",
        "0 AS project_b",
        "1 AS n_common",
    )
    pair_count_table(spark, str(tmp_path), n_buckets=2).merge(deltas_df)
    projects_per_file = [
        pq.ParquetFile(path).read()["project_a"].to_pylist()
        for path in tmp_path.rglob("*.parquet")
    ]
    assert len(projects_per_file) == 3 * 2
    assert all(projects == sorted(projects) for projects in projects_per_file)
    assert sorted(
        project for projects in projects_per_file for project in projects
    ) == list(range(600))
