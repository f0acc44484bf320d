"""Offline evaluation of recommendation lists: accuracy on held-out co-visits, and item exposure.

`lists` has one row per entry: `(city, project, list_rank, rec_project, ...)`. A *case* is a user
and an ordered pair (a, b) of distinct projects in one city from that user's held-out visits.
Cases are counted from basket sizes and hits are derived from the lists, so cases are never enumerated.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    desc,
    exp,
    explode,
    expr,
    lit,
    row_number,
)

from covisit.functions.ids import ITEM_COLUMNS
from covisit.operators.skew import salted_join
from covisit.operators.visits import VISIT_COLUMNS, visitor_counts
from covisit.scratch import materialize

RANK_FEATURES = ["intercept", "jaccard", "log_users_a", "log_users_b"]


def count_hits(
    lists: DataFrame, held_out: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the list entries that match at least one case, with their `n_hits`.

    An item may have one list per value of `group_cols`. A project that appears in several is looked up once.
    """
    packed_lists = materialize(_packed(lists, group_cols), "packed-lists")
    distinct_recs = packed_lists.groupBy("project", "city").agg(
        expr("array_distinct(flatten(collect_list(recs))) AS recs")
    )
    targets = held_out.select(*VISIT_COLUMNS).withColumnRenamed(
        "project", "rec_project"
    )
    hit_counts = (
        salted_join(
            held_out.select(*VISIT_COLUMNS),
            materialize(distinct_recs, "named-projects"),
            ITEM_COLUMNS,
        )
        .select(*VISIT_COLUMNS, explode("recs").alias("rec_project"))
        .join(targets, targets.columns, "left_semi")
        .groupBy(*ITEM_COLUMNS, "rec_project")
        .count()
        .groupBy(*ITEM_COLUMNS)
        .agg(
            expr("map_from_entries(collect_list(struct(rec_project, count))) AS found")
        )
    )
    return (
        packed_lists.join(hit_counts, ITEM_COLUMNS)
        .selectExpr(
            *group_cols,
            *ITEM_COLUMNS,
            "found",
            "inline(arrays_zip(ranks, recs)) AS (list_rank, rec_project)",
        )
        .selectExpr(
            *group_cols,
            *ITEM_COLUMNS,
            "list_rank",
            "rec_project",
            "try_element_at(found, rec_project) AS n_hits",
        )
        .filter("n_hits > 0")
    )


def _packed(lists: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Aggregate entries into one row per list, with the parallel arrays `ranks` and `recs`."""
    agg_exprs = collect_list("list_rank").alias("ranks"), collect_list(
        "rec_project"
    ).alias("recs")
    return lists.groupBy("project", "city", *group_cols).agg(*agg_exprs)


def count_impressions(
    lists: DataFrame, held_out: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Count the held-out visits that would have been shown an entry at each `list_rank`, as `n_slots`."""
    impressions = (
        _packed(lists, group_cols)
        .join(visitor_counts(held_out), ITEM_COLUMNS)
        .withColumn("list_rank", explode("ranks"))
    )
    return impressions.groupBy(*group_cols, "list_rank").agg(
        F.sum("visitors").alias("n_slots")
    )


def count_cases(held_out: DataFrame) -> int:
    """Return the total number of cases across all cities."""
    basket_sizes = held_out.groupBy("city", "user_id").agg(count("*").alias("n"))
    return basket_sizes.selectExpr("coalesce(sum(n * (n - 1)), 0)").first()[0]


def case_counts(lists: DataFrame, held_out: DataFrame) -> DataFrame:
    """For each city with cases, count all of them (`n_cases`) and those whose project a has a list (`n_covered`)."""
    covered_items = lists.filter("list_rank = 1").select(*ITEM_COLUMNS, "list_rank")
    return (
        salted_join(held_out, covered_items, ITEM_COLUMNS, "left")
        .groupBy("city", "user_id")
        .agg(count("*").alias("n"), count("list_rank").alias("listed"))
        .filter("n > 1")
        .groupBy("city")
        .agg(
            expr("sum(n * (n - 1)) AS n_cases"),
            expr("sum(listed * (n - 1)) AS n_covered"),
        )
    )


def holdout_scores(lists: DataFrame, held_out: DataFrame) -> DataFrame:
    """Return `case_counts` with `n_hits`, `hit_rate` and the mean reciprocal rank `mrr`."""
    city_hits = (
        count_hits(lists, held_out)
        .groupBy("city")
        .agg(
            F.sum("n_hits").alias("n_hits"),
            expr("sum(n_hits / list_rank) AS reciprocal"),
        )
    )
    return (
        case_counts(lists, held_out)
        .join(city_hits, "city", "left")
        .fillna(0)
        .selectExpr(
            "city",
            "n_cases",
            "n_covered",
            "n_hits",
            "n_hits / n_cases AS hit_rate",
            "reciprocal / n_cases AS mrr",
        )
    )


def with_rank_features(lists: DataFrame, visits: DataFrame) -> DataFrame:
    """Return list entries with the `RANK_FEATURES`: an intercept, similarity and both projects' log popularity."""
    counts = materialize(visitor_counts(visits), "visitor-counts")
    features = lists
    for project_col, suffix in (("rec_project", "b"), ("project", "a")):
        popularity = counts.selectExpr(
            "city", f"project AS {project_col}", f"ln(visitors) AS log_users_{suffix}"
        )
        features = salted_join(features, popularity, ["city", project_col], like=lists)
    return features.withColumn("intercept", lit(1.0))


def ranking_examples(
    lists: DataFrame, visits: DataFrame, held_out: DataFrame
) -> DataFrame:
    """Build a training example per list entry: its `RANK_FEATURES`, and a `label` of 1 if it matches a case."""
    join_keys = [*ITEM_COLUMNS, "list_rank", "rec_project"]
    return (
        with_rank_features(lists, visits)
        .join(count_hits(lists, held_out), join_keys, "left")
        .selectExpr(*RANK_FEATURES, "double(n_hits IS NOT NULL) AS label")
    )


def rerank_lists(
    lists: DataFrame, visits: DataFrame, weights: Mapping[str, float]
) -> DataFrame:
    """Rerank each list by `chance`, the hit probability predicted from the logistic regression `weights`."""
    margin = sum(col(feature) * weights[feature] for feature in RANK_FEATURES)
    rank_window = Window.partitionBy(*ITEM_COLUMNS).orderBy(
        desc("chance"), "rec_project"
    )
    return (
        with_rank_features(lists, visits)
        .withColumns(
            {"jaccard_rank": col("list_rank"), "chance": 1 / (1 + exp(-margin))}
        )
        .withColumn("list_rank", row_number().over(rank_window))
        .select(*ITEM_COLUMNS, "list_rank", "rec_project", "jaccard_rank", "chance")
    )


def item_exposure(lists: DataFrame, visits: DataFrame) -> DataFrame:
    """Return `visitors`, `times_listed`, `times_first` and `best_rank` for each visited item."""
    exposure = lists.groupBy("city", col("rec_project").alias("project")).agg(
        count("*").alias("times_listed"),
        expr("count_if(list_rank = 1) AS times_first"),
        F.min("list_rank").alias("best_rank"),
    )
    return (
        visitor_counts(visits)
        .join(exposure, ITEM_COLUMNS, "left")
        .fillna(0, ["times_listed", "times_first"])
    )
