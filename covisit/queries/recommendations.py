"""Queries for the hybrid recommender, its variants, and rankings derived from its components."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from covisit.functions.ids import ITEM_COLUMNS
from covisit.functions.store_format import store_key
from covisit.operators import catalog, derived_lists
from covisit.operators.hybrid import (
    Recommender,
    explode_recommendations,
    list_columns,
    recommend,
    recommend_by_features,
)
from covisit.operators.scoring import SearchParams
from covisit.operators.similarity import covisit_lists, collect_lists
from covisit.operators.visits import distinct_visits, with_status
from covisit.plans.backfill import backfill, catch_up
from covisit.plans.incremental import run_incremental
from covisit.plans.nightly import (
    compute_run_counts,
    run_nightly,
    aggregate_log_rows,
    train_and_publish,
)
from covisit.queries.common import (
    COVISITS_SQL,
    RUN_DATE,
    USABLE_FEATURES_SQL,
    WINDOW,
    WINDOW_COVISITS_SQL,
    access_log,
    window_filter_sql,
    load_visits,
)
from covisit.queries.logs import raw_log_folders
from covisit.scratch import materialize, new_scratch_path
from covisit.session import run_concurrently
from covisit.settings import LIST_LENGTH, DayWindow, Settings
from covisit.sources.log_folders import DailyLogFolders
from covisit.sources.tables import read_table

BACKFILL_DATES = DayWindow.ending(RUN_DATE, 3)
CATCH_UP_DATES = DayWindow.ending(RUN_DATE + timedelta(2), 4)


def nightly_recommendation_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the nightly job end to end, from JSON log folders to published store keys and JSON lists."""
    nightly_run = run_nightly(
        raw_log_folders(spark, sf_dir), RUN_DATE, new_scratch_path(spark, "nightly")
    )
    summaries = nightly_run.recommendations.select(
        store_key(), *list_columns("n_recs", "jaccard_recs")
    )
    return nightly_run.store.join(summaries, "store_key", "left")


def incremental_recommendation_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the incremental job after a full run: load the saved model, fold in new projects, rank and publish."""
    output_path = new_scratch_path(spark, "recommender")
    train_and_publish(
        with_status(access_log(spark, sf_dir, WINDOW)), RUN_DATE, output_path
    )
    rec_lists = run_incremental(
        access_log(spark, sf_dir),
        RUN_DATE + timedelta(1),
        f"{output_path}/model",
        output_path,
    )
    return rec_lists.select(
        *ITEM_COLUMNS,
        "is_new",
        *list_columns("recs", "scores", "n_recs", "jaccard_recs"),
    )


def log_folder_catch_up(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Catch up on four missed nightly runs, as far as logs are available, and return each project's latest list."""
    log_folders = DailyLogFolders(spark, new_scratch_path(spark, "log"))
    log_folders.write_lines(read_table(spark, sf_dir, "raw_log_lines"))
    latest = catch_up(
        log_folders, CATCH_UP_DATES.days, new_scratch_path(spark, "catch-up")
    ).newest
    return latest.select(
        *ITEM_COLUMNS,
        "n_runs",
        "run_date",
        *list_columns("recs", "scores", "n_recs", "jaccard_recs"),
    )


def recommendation_backfill(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Backfill recommendations for the last three run dates, training each on its own window."""
    snapshots = backfill(
        access_log(spark, sf_dir),
        BACKFILL_DATES.days,
        new_scratch_path(spark, "backfill"),
    )
    return snapshots.select(
        "run_date", *ITEM_COLUMNS, *list_columns("recs", "n_recs", "jaccard_recs")
    )


def recommendation_run_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return a run's monitoring metrics: counts of rows, visits, similarity entries and lists."""
    log_counts = aggregate_log_rows(with_status(access_log(spark, sf_dir, WINDOW)))
    return compute_run_counts(log_counts).drop("blank_rows", "malformed_rows")


RECOMMENDATION_RUN_COUNTS_SQL = f"""{WINDOW_COVISITS_SQL},
totals AS (
    SELECT count(*) AS log_rows,
           count(*) FILTER (project_id IS NULL OR project_id NOT LIKE '1%') AS other_rows,
           (SELECT count(*) FROM views WHERE {window_filter_sql(WINDOW)}) AS visit_rows
    FROM access_log WHERE {window_filter_sql(WINDOW)}
)
SELECT *, log_rows - other_rows - visit_rows AS rejected_rows,
       (SELECT count(*) FROM visits) AS n_user_items,
       (SELECT count(DISTINCT user_id) FROM visits) AS n_users,
       (SELECT count(*) FROM items) AS n_items,
       (SELECT count(*) FROM pairs) AS similarity_entries,
       (SELECT count(DISTINCT (city_a, project_a)) FROM pairs) AS n_lists
FROM totals"""


def hybrid_ranking(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each recommendation with its hybrid ranking score and its published factor score."""
    hybrid_score_expr = "if(jaccard > 0, jaccard + 1, score) AS hybrid_score"
    ranking = explode_recommendations(recommend(load_visits(spark, sf_dir)))
    return ranking.selectExpr(
        *ITEM_COLUMNS, "list_rank", "rec_project", "jaccard", hybrid_score_expr, "score"
    )


def recommend_all_items(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return recommendations for every visited project, including those with no co-visits."""
    recommender = Recommender.train(load_visits(spark, sf_dir), include_unpaired=True)
    rec_lists = recommender.recommendations().join(
        recommender.candidates.items, ITEM_COLUMNS
    )
    return rec_lists.select(
        *ITEM_COLUMNS,
        "paired",
        *list_columns("recs", "scores", "n_recs", "jaccard_recs"),
    )


def recommend_cosine(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank with L2-normalized factors, so slots filled by factor score have no popularity bias."""
    ranking = explode_recommendations(
        recommend(load_visits(spark, sf_dir), Settings(similarity="cosine"))
    )
    return ranking.withColumn("score", expr("greatest(-1D, least(1D, score))"))


def recommend_listed_items(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return recommendations where both the source and the recommended projects have a listing."""
    listed_items = catalog.listed_items(read_table(spark, sf_dir, "listings"))
    rec_lists = Recommender.train(
        load_visits(spark, sf_dir), catalog=listed_items
    ).recommendations()
    return rec_lists.select(
        *ITEM_COLUMNS, *list_columns("recs", "n_recs", "jaccard_recs")
    )


def recommend_with_listing_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank with catalog features as factors, which also covers cold-start projects with no visits."""
    visits, features = run_concurrently(
        spark,
        lambda: load_visits(spark, sf_dir),
        lambda: materialize(
            catalog.item_features(read_table(spark, sf_dir, "listings")),
            "item-features",
        ),
    )
    return explode_recommendations(
        recommend_by_features(
            visits,
            features,
            SearchParams(LIST_LENGTH, catalog.FEATURE_SIZE, decimals=9),
        )
    )


RECOMMEND_WITH_LISTING_FEATURES_SQL = f"""{COVISITS_SQL},
offered AS (
    SELECT city_id AS city, project_no AS project, arg_min(features, listing_id) AS features
    FROM listings WHERE {USABLE_FEATURES_SQL} GROUP BY 1, 2
),
scored AS (
    SELECT city, a.project, b.project AS rec_project, coalesce(jaccard, 0) AS jaccard,
           round(list_dot_product(a.features, b.features), 9) AS score
    FROM offered a JOIN offered b USING (city)
    LEFT JOIN pairs ON city_a = city AND city_b = city AND project_a = a.project AND project_b = b.project
    WHERE a.project <> b.project
)
SELECT city, project, row_number() OVER best::INT AS list_rank, rec_project, jaccard, score
FROM scored WINDOW best AS (
    PARTITION BY city, project ORDER BY jaccard DESC, if(jaccard = 0, score, 0) DESC, rec_project
)
QUALIFY list_rank <= 10"""


def user_recommendations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each user's top 10 unvisited projects, drawn from the co-visit lists of the projects they visited."""
    visits = load_visits(spark, sf_dir)
    return derived_lists.user_lists(visits, materialize(covisit_lists(visits), "lists"))


USER_RECOMMENDATIONS_SQL = f"""{COVISITS_SQL},
offers AS (
    SELECT user_id, city, rec_project AS project, sum(jaccard) AS score
    FROM visits JOIN lists USING (city, project) GROUP BY 1, 2, 3
)
SELECT user_id, row_number() OVER best::INT AS list_rank, city, project, score
FROM offers ANTI JOIN visits USING (user_id, city, project)
WINDOW best AS (PARTITION BY user_id ORDER BY round(score, 9) DESC, city, project)
QUALIFY list_rank <= 10"""


def two_hop_fill(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return two-hop neighbors to fill the remaining slots of short co-visit lists."""
    rec_lists = collect_lists(covisit_lists(load_visits(spark, sf_dir)))
    return derived_lists.two_hop_entries(materialize(rec_lists, "lists"))


TWO_HOP_FILL_SQL = f"""{COVISITS_SQL},
taken AS (SELECT city, project, count(*) AS m FROM lists GROUP BY ALL),
offers AS (
    SELECT a.city, a.project, b.rec_project, sum(a.jaccard * b.jaccard) AS score
    FROM lists a JOIN lists b ON b.city = a.city AND b.project = a.rec_project
    WHERE b.rec_project <> a.project GROUP BY ALL
)
SELECT city, project, (m + row_number() OVER best)::INT AS list_rank, rec_project, score
FROM offers JOIN taken USING (city, project) ANTI JOIN lists USING (city, project, rec_project)
WINDOW best AS (PARTITION BY city, project ORDER BY round(score, 12) DESC, rec_project)
QUALIFY list_rank <= 10"""


def city_popular_items(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each city's top 10 projects by visitors, as a baseline and a fallback for pages without a list."""
    return derived_lists.popular_items(distinct_visits(access_log(spark, sf_dir)))


CITY_POPULAR_ITEMS_SQL = f"""{COVISITS_SQL},
audiences AS (SELECT city, count(DISTINCT user_id) AS users FROM visits GROUP BY city)
SELECT city, row_number() OVER (PARTITION BY city ORDER BY visitors DESC, project)::INT AS list_rank,
       project, visitors, visitors / users AS reach
FROM items JOIN audiences USING (city) QUALIFY list_rank <= 10"""
