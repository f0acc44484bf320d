"""Queries that publish to the serving store and audit its contents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from covisit.functions.store_format import KEY_PREFIX
from covisit.operators import moves, store
from covisit.operators.hybrid import recommend
from covisit.operators.visits import extract_project_views
from covisit.plans import publishing
from covisit.plans.store_sync import StoreSync
from covisit.queries.common import (
    COVISITS_SQL,
    PREVIOUS_COVISITS_SQL,
    PREVIOUS_WINDOW,
    RUN_DATE,
    STORE_KEY_SQL,
    WINDOW,
    WINDOW_COVISITS_SQL,
    access_log,
    parse_int_sql,
    load_visits,
)
from covisit.scratch import new_scratch_path
from covisit.settings import DayWindow
from covisit.sources.key_value import StoreTable
from covisit.sources.tables import read_table

SYNC_DATES = DayWindow.ending(RUN_DATE, 2)


def _create_writable_store(spark: SparkSession, sf_dir: str) -> StoreTable:
    table = StoreTable(spark, new_scratch_path(spark, "store"))
    table.replace(read_table(spark, sf_dir, "rec_store"))
    return table


def recommendation_store_upsert(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert one nightly run's recommendations and return the store. Other keys are left unchanged."""
    rec_lists = recommend(load_visits(spark, sf_dir, WINDOW))
    return publishing.publish_lists(_create_writable_store(spark, sf_dir), rec_lists)


def jaccard_store_payload(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish a snapshot of the co-visit lists in the store format. No factor model is required."""
    return publishing.publish_covisit_snapshot(
        load_visits(spark, sf_dir), new_scratch_path(spark, "snapshot")
    )


def store_delta_publish(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish only the co-visit lists that changed between consecutive nightly runs."""
    output_path = new_scratch_path(spark, "change-set")
    return publishing.publish_change_set(
        access_log(spark, sf_dir), PREVIOUS_WINDOW, WINDOW, output_path
    )


LISTED_PROJECTS_SQL = "SELECT city, project, list(rec_project ORDER BY list_rank) AS recs FROM lists GROUP BY ALL"
STORE_DELTA_PUBLISH_SQL = f"""
SELECT city, project, coalesce(earlier.recs, []) AS old_recs, coalesce(later.recs, []) AS new_recs,
       (len(new_recs) - len(list_intersect(old_recs, new_recs)))::INT AS n_added,
       (len(old_recs) - len(list_intersect(old_recs, new_recs)))::INT AS n_removed
FROM ({PREVIOUS_COVISITS_SQL} {LISTED_PROJECTS_SQL}) earlier
FULL JOIN ({WINDOW_COVISITS_SQL} {LISTED_PROJECTS_SQL}) later USING (city, project)
WHERE old_recs <> new_recs"""


def store_sync_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sync the store for two consecutive run dates and return the upserts and deletes sent."""
    sync = StoreSync(
        spark, new_scratch_path(spark, "sync"), _create_writable_store(spark, sf_dir)
    )
    action = expr("if(store_value IS NULL, 'delete', 'set') AS action")
    first_changes, second_changes = (
        sync.send_night(access_log(spark, sf_dir), day).withColumn("run_date", lit(day))
        for day in SYNC_DATES.days
    )
    return first_changes.unionByName(second_changes).select(
        "run_date", "store_key", action, "store_value", "recs"
    )


def store_expire_stale_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Expire the keys of projects with no visits in the window and return the outcome for each key."""
    views = extract_project_views(access_log(spark, sf_dir, WINDOW))
    return publishing.expire_stale_keys(_create_writable_store(spark, sf_dir), views)


STORE_EXPIRE_STALE_KEYS_SQL = f"""{WINDOW_COVISITS_SQL}
SELECT store_key,
       CASE WHEN NOT starts_with(store_key, '{KEY_PREFIX}') THEN 'foreign'
            WHEN visitors IS NULL THEN 'expired' ELSE 'kept' END AS outcome,
       CASE WHEN outcome <> 'expired' THEN store_value END AS store_value
FROM rec_store LEFT JOIN items ON store_key = {STORE_KEY_SQL}"""


STORED_ENTRIES_SQL = f"""
WITH keyed AS (
    SELECT store_key, {parse_int_sql("split_part(store_key, '^', 2)")} AS city,
           {parse_int_sql("split_part(store_key, '^', 3)")} AS project,
           coalesce(store_key = {STORE_KEY_SQL}, false) AS is_list_key,
           CASE WHEN NOT json_valid(store_value) THEN NULL
                WHEN json_type(store_value) = 'ARRAY' THEN json_extract(store_value, '$[*]') END AS elements
    FROM rec_store
),
parsed AS (
    SELECT *, [{{
        'rec_city': CASE WHEN json_type(e, '$.item.cityid') LIKE '%BIGINT'
                         THEN try_cast(e ->> '$.item.cityid' AS INT) END,
        'rec_project': CASE WHEN json_type(e, '$.item.projectId') = 'VARCHAR'
                            THEN e ->> '$.item.projectId' END,
        'score': CASE WHEN json_type(e, '$.value') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                      THEN try_cast(e ->> '$.value' AS DOUBLE) END
    }} FOR e IN elements] AS entries
    FROM keyed
),
checked AS (
    SELECT *, [e.rec_project FOR e IN entries] AS projects, [e.rec_city FOR e IN entries] AS cities,
           len([e FOR e IN entries IF e.rec_city IS NULL OR e.rec_project IS NULL]) IS NOT DISTINCT FROM 0
               AS is_readable
    FROM parsed
)"""


def store_entries_decode(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse the store's keys and JSON lists into one typed row per recommendation."""
    return store.decode_entries(read_table(spark, sf_dir, "rec_store"))


STORE_ENTRIES_DECODE_SQL = f"""{STORED_ENTRIES_SQL}
SELECT city, project, generate_subscripts(entries, 1)::INT AS list_rank, unnest(entries, recursive := true)
FROM checked WHERE is_list_key AND is_readable"""


def store_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Validate each stored list: at most 10 projects, same city, no duplicates and no self-recommendation."""
    return store.audit(read_table(spark, sf_dir, "rec_store"))


STORE_AUDIT_SQL = f"""{STORED_ENTRIES_SQL}
SELECT store_key,
       CASE WHEN NOT starts_with(store_key, '{KEY_PREFIX}') THEN 'foreign'
            WHEN NOT is_list_key THEN 'bad_key'
            WHEN NOT is_readable THEN 'unreadable'
            WHEN len(entries) > 10 THEN 'too_long'
            WHEN list_min(cities) <> city OR list_max(cities) <> city THEN 'other_city'
            WHEN list_contains(projects, project::VARCHAR) THEN 'self'
            WHEN list_unique(projects) < len(projects) THEN 'repeated'
            ELSE 'ok' END AS status,
       CASE WHEN is_list_key AND is_readable THEN len(entries)::INT END AS n_recs
FROM checked"""


def store_lookup_hit_rate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the store lookup hit rate of project views per day and city."""
    views = extract_project_views(access_log(spark, sf_dir), "log_date")
    return store.lookup_hit_rates(views, read_table(spark, sf_dir, "rec_store"))


STORE_LOOKUP_HIT_RATE_SQL = f"""{COVISITS_SQL}
SELECT log_date, city, count(*) AS n_views, count(*) FILTER (store_value IS NULL) AS n_missing,
       count(*) FILTER (store_value = '[]') AS n_empty,
       count(*) FILTER (store_value <> '[]') AS n_served, n_served / n_views AS served_share
FROM views LEFT JOIN rec_store ON store_key = {STORE_KEY_SQL} GROUP BY 1, 2"""


def store_follow_through(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute, per city, how often a user's next viewed project is among the stored recommendations."""
    views = extract_project_views(access_log(spark, sf_dir), "event_time")
    return moves.count_transition_hits(
        moves.count_transitions(views), read_table(spark, sf_dir, "rec_store")
    )


STORE_FOLLOW_THROUGH_SQL = f"""{COVISITS_SQL},
served AS ({STORED_ENTRIES_SQL} SELECT city, project, entries FROM checked WHERE is_list_key AND is_readable),
steps AS (
    SELECT city, project, lead(city) OVER later AS next_city, lead(project) OVER later AS next_project,
           lead(epoch_us(event_time)) OVER later - epoch_us(event_time) AS pause
    FROM views WHERE event_time IS NOT NULL
    WINDOW later AS (PARTITION BY user_id ORDER BY event_time, city, project)
),
moves AS (
    SELECT city, [e.rec_city = next_city AND e.rec_project = next_project::VARCHAR FOR e IN entries] AS matches
    FROM steps LEFT JOIN served USING (city, project)
    WHERE pause <= 1800000000 AND (city <> next_city OR project <> next_project)
)
SELECT city, count(*) AS n_moves, count(*) FILTER (len(matches) > 0) AS n_covered,
       count(*) FILTER (list_contains(matches, true)) AS n_followed, count(*) FILTER (matches[1]) AS n_first,
       n_followed / nullif(n_covered, 0) AS follow_rate
FROM moves GROUP BY city"""
