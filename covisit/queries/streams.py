"""Streaming queries. Each replays a full table in micro-batches and returns the job's output table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from covisit.queries.common import (
    COVISITS_SQL,
    LOWER_FIRST_SQL,
    STORE_KEY_SQL,
    access_log,
    views_sql,
)
from covisit.queries.logs import PARSED_LINES_SQL, raw_log_folders
from covisit.queries.text import TOKENIZE_LINES_SQL
from covisit.scratch import new_scratch_path
from covisit.sources.tables import read_table
from covisit.streaming.covisits import PairCountJob, StoreRefreshJob
from covisit.streaming.running import files_per_batch, replay_as_stream
from covisit.streaming.totals import HourlyTrafficJob, WordCountJob
from covisit.streaming.views import DistinctVisitsJob, LogIngestJob, StoreLookupJob


def _log_stream(spark: SparkSession, sf_dir: str, *extra_columns: str) -> DataFrame:
    return replay_as_stream(
        access_log(spark, sf_dir).select(
            "user_id", "city_id", "project_id", *extra_columns
        )
    )


def stream_log_ingest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream the log folders and append each valid view to a table exactly once."""
    log_folders = raw_log_folders(spark, sf_dir)
    lines = log_folders.follow_lines(
        files_per_batch(spark, f"{log_folders.root}/{log_folders.template}part-*")
    )
    return LogIngestJob(spark, new_scratch_path(spark, "log-ingest")).catch_up(lines)


STREAM_LOG_INGEST_SQL = f"""
WITH {PARSED_LINES_SQL}, {views_sql("parsed")} SELECT log_date, user_id, city, project FROM views"""


def stream_distinct_visits(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate the view stream, emitting each user-project pair on its first occurrence."""
    return DistinctVisitsJob(
        spark, new_scratch_path(spark, "distinct-visits")
    ).catch_up(_log_stream(spark, sf_dir))


STREAM_DISTINCT_VISITS_SQL = f"{COVISITS_SQL} SELECT * FROM visits"


def stream_hourly_city_traffic(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count views, distinct users and distinct projects per city and hour, updating as late data arrives."""
    return HourlyTrafficJob(spark, new_scratch_path(spark, "traffic")).catch_up(
        _log_stream(spark, sf_dir, "event_time")
    )


STREAM_HOURLY_CITY_TRAFFIC_SQL = f"""{COVISITS_SQL}
SELECT to_timestamp(floor(epoch(event_time) / 3600) * 3600) AS hour_start, city, count(*) AS n_views,
       count(DISTINCT user_id) AS n_users, count(DISTINCT project) AS n_items
FROM views WHERE event_time IS NOT NULL GROUP BY 1, 2"""


def stream_pair_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Incrementally update the common visitor count of every project pair as views arrive."""
    return PairCountJob(spark, new_scratch_path(spark, "pair-counts")).catch_up(
        _log_stream(spark, sf_dir)
    )


STREAM_PAIR_COUNTS_SQL = f"""{COVISITS_SQL}
SELECT city_a, project_a, city_b, project_b, n_common FROM pairs WHERE {LOWER_FIRST_SQL}"""


def stream_store_refresh(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Refresh the store's co-visit lists after every micro-batch instead of nightly, and return the store."""
    job = StoreRefreshJob(
        spark,
        new_scratch_path(spark, "store-refresh"),
        read_table(spark, sf_dir, "rec_store"),
    )
    return job.catch_up(_log_stream(spark, sf_dir))


def stream_store_lookup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Enrich each incoming view with its top recommendation from the store."""
    job = StoreLookupJob(
        spark,
        new_scratch_path(spark, "store-lookup"),
        read_table(spark, sf_dir, "rec_store"),
    )
    return job.catch_up(_log_stream(spark, sf_dir, "event_time"))


STREAM_STORE_LOOKUP_SQL = f"""{COVISITS_SQL}
SELECT user_id, event_time, city, project, store_key IS NOT NULL AS has_key,
       CASE WHEN NOT json_valid(store_value) THEN NULL
            WHEN json_type(store_value, '$[0].item.projectId') = 'VARCHAR'
            THEN store_value ->> '$[0].item.projectId' END AS top_project
FROM views LEFT JOIN rec_store ON store_key = {STORE_KEY_SQL}"""


def stream_word_count(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Maintain running word counts over a text stream."""
    lines = replay_as_stream(
        read_table(spark, sf_dir, "corpus_lines").select("line_text")
    )
    return WordCountJob(spark, new_scratch_path(spark, "word-totals")).catch_up(lines)


STREAM_WORD_COUNT_SQL = (
    f"SELECT word, count(*) AS n FROM ({TOKENIZE_LINES_SQL}) GROUP BY word"
)
