"""Find each vector's top matches within its group by dot product, without emitting all pairs.

Groups of a few megabytes are ranked by matrix multiplication inside tasks, which emit only the top
matches. A group that is too much work for one task is replicated to several that split its queries.
Larger groups use `cell_search`, which prunes most pairs and is still exact.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import ceil, col, explode, lit, pmod, sequence, xxhash64

from covisit.operators.arrays import to_matrix
from covisit.operators.cell_search import search_cells
from covisit.operators.scoring import SearchParams
from covisit.operators.skew import find_oversized_groups, salted_join
from covisit.session import get_shuffle_partitions

# Maximum group sizes for ranking in a single task and for replicating across tasks, respectively.
MAX_GROUP_IN_ONE_TASK = 16_384
MAX_COPIED_GROUP = 100_000


def large_groups(df: DataFrame, group_cols: Sequence[str]) -> DataFrame | None:
    """Return the groups too large for `best_matches` to rank in one task, or None if there are none."""
    return find_oversized_groups(df, group_cols, MAX_GROUP_IN_ONE_TASK)


def best_matches(
    vectors: DataFrame,
    group_cols: Sequence[str],
    params: SearchParams,
    oversized_groups: DataFrame | None,
) -> DataFrame:
    """Rank the other vectors in the group for each query row (`asks` is true), breaking ties by lowest id.

    `vectors` has columns `(*group_cols, id, vector, asks)` with finite vectors of equal dimension.
    `oversized_groups` is the result of `large_groups` for those rows.
    Returns `(*group_cols, id, list_rank, rec_id, score)`.
    """
    group_cols = list(group_cols)
    vectors = vectors.select(*group_cols, col("id").cast("bigint"), "vector", "asks")
    if oversized_groups is None:
        return rank_groups(vectors, group_cols, params)

    with_sizes = salted_join(vectors, oversized_groups, group_cols, "left").fillna(
        {"n_rows": 1}
    )
    needs_cell_search = col("n_rows") > MAX_COPIED_GROUP
    matches = rank_groups(
        _replicate_with_salt(with_sizes.filter(~needs_cell_search), group_cols),
        [*group_cols, "lane"],
        params,
    ).drop("lane")
    if oversized_groups.filter(needs_cell_search).isEmpty():
        return matches
    return matches.unionByName(
        search_cells(
            with_sizes.filter(needs_cell_search).drop("n_rows"), group_cols, params
        )
    )


def _replicate_with_salt(vectors: DataFrame, group_cols: list[str]) -> DataFrame:
    """Replicate each group of `n_rows` across salts (`lane`) to balance work. A row is a query in only one replica."""
    n_salts = ceil((col("n_rows") / MAX_GROUP_IN_ONE_TASK) ** 2)
    replicated = vectors.withColumn("lane", explode(sequence(lit(0), n_salts - 1)))
    is_query = col("asks") & (pmod(xxhash64("id"), n_salts) == col("lane"))
    salted = replicated.select(
        *group_cols, "lane", "id", "vector", is_query.alias("asks")
    )
    return salted.repartition(
        get_shuffle_partitions(vectors.sparkSession), *group_cols, "lane"
    )


def rank_groups(
    vectors: DataFrame, group_cols: list[str], params: SearchParams
) -> DataFrame:
    """Compute `best_matches` for groups that each fit in a single task."""

    def rank_group(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("id")
        matrix = to_matrix(rows["vector"])
        query_idx = np.flatnonzero(rows["asks"].to_numpy())
        matches = params.best(matrix[query_idx], matrix, own=query_idx)
        match_cols = {
            "list_rank": matches.rank,
            "rec_id": rows["id"].take(matches.candidate),
            "score": matches.score,
        }
        return pa.table(
            {
                key: rows[key].take(query_idx[matches.query])
                for key in [*group_cols, "id"]
            }
            | match_cols
        )

    schema = vectors.selectExpr(
        *group_cols, "id", "0 AS list_rank", "id AS rec_id", "0D AS score"
    ).schema
    return vectors.groupBy(*group_cols).applyInArrow(rank_group, schema)
