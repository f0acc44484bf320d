"""Queries for user-project visits, visitor counts, dense indices and the visit matrix."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from covisit.functions.ids import ITEM_COLUMNS, item_id
from covisit.operators import audience, numbering, sketches
from covisit.operators.visits import (
    VISIT_COLUMNS,
    distinct_visits,
    extract_project_views,
    materialize_visits,
    with_visitor_counts,
)
from covisit.plans.models import ModelStore
from covisit.plans.sliding_window import VisitWindow
from covisit.queries.common import (
    COVISITS_SQL,
    PREVIOUS_WINDOW,
    WINDOW,
    access_log,
    load_visits,
)
from covisit.scratch import new_scratch_path
from covisit.sources.versioned import DailyTable

DICTIONARY_EXTENSION_START_DATE = date(2024, 3, 4)


def user_item_visits(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the distinct user-project pairs that all similarity computations are based on."""
    return distinct_visits(access_log(spark, sf_dir)).select(
        "user_id", item_id(), *ITEM_COLUMNS
    )


USER_ITEM_VISITS_SQL = f"""{COVISITS_SQL}
SELECT user_id, city || '_' || project AS item_id, city, project FROM visits"""


def visitors_per_item(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the distinct visitors and total views of each visited project."""
    return audience.item_traffic(
        extract_project_views(access_log(spark, sf_dir))
    ).select(item_id(), "*")


VISITORS_PER_ITEM_SQL = f"""{COVISITS_SQL}
SELECT city || '_' || project AS item_id, city, project,
       count(DISTINCT user_id) AS visitors, count(*) AS n_views
FROM views GROUP BY city, project"""


def visits_with_visitor_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each user-project pair with the project's visitor count."""
    return with_visitor_counts(load_visits(spark, sf_dir)).select(
        *VISIT_COLUMNS, "visitors"
    )


VISITS_WITH_VISITOR_COUNTS_SQL = (
    f"{COVISITS_SQL} SELECT user_id, city, project, visitors FROM counted"
)


def rolling_window_visitors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each project's distinct visitors over the 11-day rolling window of every run date."""
    return audience.rolling_visitors(
        extract_project_views(access_log(spark, sf_dir), "log_date")
    )


ROLLING_WINDOW_VISITORS_SQL = f"""{COVISITS_SQL}
SELECT log_date + ahead::INT AS run_date, city, project,
       count(DISTINCT user_id) AS visitors, count(DISTINCT log_date)::INT AS active_days
FROM (SELECT *, unnest(range(1, 12)) AS ahead FROM views) GROUP BY 1, 2, 3"""


def approx_window_visitors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate each project's distinct visitors in the run's window using only saved daily sketches."""
    views = extract_project_views(access_log(spark, sf_dir, WINDOW), "log_date")
    sketch_table = DailyTable(
        spark,
        new_scratch_path(spark, "visitor-sketches"),
        sketches.VISITOR_SKETCH_SCHEMA,
    )
    sketch_table.replace_days(sketches.daily_visitor_sketches(views), WINDOW.days)
    return sketches.estimate_visitors(sketch_table.read().filter(WINDOW.holds()))


def user_pair_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the project pairs generated per basket size, to help choose a threshold for filtering crawlers."""
    return audience.pair_counts_by_basket_size(
        distinct_visits(access_log(spark, sf_dir))
    )


USER_PAIR_LOAD_SQL = f"""{COVISITS_SQL},
sizes AS (
    SELECT n_items, count(*) AS n_users, count(*) * n_items * (n_items - 1) // 2 AS n_pairs
    FROM (SELECT count(*) AS n_items FROM visits GROUP BY user_id) GROUP BY n_items
)
SELECT *, sum(n_pairs) OVER (ORDER BY n_items DESC) / nullif(sum(n_pairs) OVER (), 0)
    AS share_at_or_above
FROM sizes"""


def user_item_daily_merge(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge one new day into a saved 11-day visit table and return the outcome for each user-project pair."""
    log_df = access_log(spark, sf_dir)
    window = VisitWindow(spark, new_scratch_path(spark, "window"))
    window.start(log_df, PREVIOUS_WINDOW.last)
    return window.advance(log_df, WINDOW.last)


USER_ITEM_DAILY_MERGE_SQL = f"""{COVISITS_SQL}
SELECT user_id, city, project, max(log_date) AS last_date,
       CASE WHEN min(log_date) = DATE '{WINDOW.last}' THEN 'inserted'
            WHEN max(log_date) = DATE '{WINDOW.last}' THEN 'updated'
            WHEN max(log_date) = DATE '{PREVIOUS_WINDOW.first}' THEN 'expired'
            ELSE 'kept' END AS outcome
FROM views WHERE log_date BETWEEN DATE '{PREVIOUS_WINDOW.first}' AND DATE '{WINDOW.last}'
GROUP BY 1, 2, 3"""


def id_dictionaries(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the dictionaries that map user and project IDs to dense matrix indices."""
    return numbering.new_dictionary_entries(load_visits(spark, sf_dir))


def id_dictionary_extension(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extend the saved dictionaries with IDs from later days, preserving existing indices."""
    log_df = access_log(spark, sf_dir)
    in_extension_period = col("log_date") >= DICTIONARY_EXTENSION_START_DATE
    models = ModelStore(spark, new_scratch_path(spark, "models"))
    old_entries = models.extend_dictionaries(
        materialize_visits(log_df.filter(~in_extension_period))
    ).withColumn("is_new", lit(False))
    new_entries = models.extend_dictionaries(
        materialize_visits(log_df.filter(in_extension_period))
    ).withColumn("is_new", lit(True))
    return old_entries.unionByName(new_entries).select(
        "kind", "original_id", "is_new", "idx"
    )


ID_DICTIONARY_ENTRIES_SQL = f"""{COVISITS_SQL},
ids AS (
    SELECT kind, original_id, min(log_date) >= DATE '{DICTIONARY_EXTENSION_START_DATE}' AS is_new
    FROM (SELECT 'user' AS kind, user_id AS original_id, log_date FROM views
          UNION ALL SELECT 'item', city || '_' || project, log_date FROM views)
    GROUP BY 1, 2
)"""
ID_DICTIONARIES_SQL = f"""{ID_DICTIONARY_ENTRIES_SQL}
SELECT kind, original_id, row_number() OVER (PARTITION BY kind ORDER BY original_id) - 1 AS idx
FROM ids"""
ID_DICTIONARY_EXTENSION_SQL = f"""{ID_DICTIONARY_ENTRIES_SQL}
SELECT *, row_number() OVER (PARTITION BY kind ORDER BY is_new, original_id) - 1 AS idx FROM ids"""


def rating_matrix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the visits as entries of a sparse binary user-by-project matrix with dense indices."""
    return numbering.rating_entries(load_visits(spark, sf_dir))


RATING_MATRIX_SQL = f"""{COVISITS_SQL}
SELECT user_id, city || '_' || project AS item_id,
       dense_rank() OVER (ORDER BY user_id) - 1 AS user_idx,
       dense_rank() OVER (ORDER BY city, project) - 1 AS item_idx, 1::DOUBLE AS rating
FROM visits"""


def user_row_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the visit matrix as one sparse row vector per user."""
    return numbering.user_rows(load_visits(spark, sf_dir))


USER_ROW_VECTORS_SQL = f"""{COVISITS_SQL}
SELECT user_id, list(idx ORDER BY idx) AS item_idxs, count(*) AS n_items,
       (SELECT count(*) FROM items) AS vector_size
FROM (SELECT user_id, dense_rank() OVER (ORDER BY city, project) - 1 AS idx FROM visits)
GROUP BY user_id"""
