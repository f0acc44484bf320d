"""Queries for reading, validating and cleaning the access log."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from covisit.functions.ids import house_number
from covisit.operators.visits import summarize_rejected_values
from covisit.plans.ingest import IngestTables
from covisit.queries.common import WINDOW, access_log, window_filter_sql, parse_int_sql
from covisit.scratch import new_scratch_path
from covisit.settings import DayWindow
from covisit.sources.log_folders import (
    DailyLogFolders,
    summarize_folders,
    extract_log_records,
)
from covisit.sources.tables import read_table

AUDIT_DATE = date(2024, 3, 9)

PARSED_LINES_SQL = """
parsed AS (
    SELECT log_date, raw_line,
           CASE WHEN json_valid(raw_line) THEN json_type(raw_line) = 'OBJECT' ELSE false END
               AS is_record,
           CASE WHEN is_record THEN raw_line ->> '$.userId' END AS user_id,
           CASE WHEN is_record THEN raw_line ->> '$.cityId' END AS city_id,
           CASE WHEN is_record THEN raw_line ->> '$.projectId' END AS project_id
    FROM raw_log_lines
)"""


def raw_log_folders(spark: SparkSession, folder: str) -> DailyLogFolders:
    """Write `raw_log_lines` to daily folders, creating empty ones for days in the run window with no data."""
    log_folders = DailyLogFolders(spark, new_scratch_path(spark, "log"))
    log_folders.write_lines(read_table(spark, folder, "raw_log_lines"), WINDOW.days)
    return log_folders


def dated_log_window_read(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the user, city and project IDs from each JSON record in the eleven daily folders before the run date."""
    return extract_log_records(raw_log_folders(spark, sf_dir).read_lines(WINDOW.days))


DATED_LOG_WINDOW_READ_SQL = f"""
WITH {PARSED_LINES_SQL}
SELECT log_date, user_id, city_id, project_id FROM parsed WHERE is_record AND {window_filter_sql(WINDOW)}"""


def log_folder_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report line and byte counts for the daily folders an upcoming run requires, and flag missing ones."""
    return summarize_folders(
        read_table(spark, sf_dir, "raw_log_lines"), DayWindow.before(AUDIT_DATE)
    )


LOG_FOLDER_AUDIT_SQL = f"""
WITH days AS (SELECT DATE '{AUDIT_DATE}' - n::INT AS log_date, n::INT AS days_back FROM range(1, 12) t(n))
SELECT log_date, days_back, strftime(log_date, '%Y%m%d/accesslog_%Y%m%d/') AS folder,
       count(raw_line) AS n_lines, coalesce(sum(strlen(raw_line)), 0)::BIGINT AS n_bytes,
       count(raw_line) > 0 AS present
FROM days LEFT JOIN raw_log_lines USING (log_date) GROUP BY 1, 2"""


def log_ingest_with_quarantine(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest all log folders into clean and quarantine tables, and return line counts by day and status."""
    ingest_tables = IngestTables(spark, new_scratch_path(spark, "clean-log"))
    ingest_tables.load(raw_log_folders(spark, sf_dir))
    return ingest_tables.ledger.read()


LOG_INGEST_WITH_QUARANTINE_SQL = rf"""
WITH {PARSED_LINES_SQL}
SELECT log_date,
       CASE WHEN regexp_full_match(raw_line, '[ \t]*') THEN 'blank'
            WHEN NOT is_record THEN 'malformed'
            WHEN project_id IS NULL OR project_id NOT LIKE '1%' THEN 'other_type'
            WHEN user_id IS NULL THEN 'no_user'
            WHEN {parse_int_sql("substr(project_id, 7)")} IS NULL THEN 'bad_project'
            WHEN {parse_int_sql("city_id")} IS NULL THEN 'bad_city'
            ELSE 'accepted' END AS status,
       count(*) AS n_lines
FROM parsed GROUP BY 1, 2"""


def rejected_id_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the invalid ID values that cause rows to be rejected, with row counts and first and last dates seen."""
    return summarize_rejected_values(access_log(spark, sf_dir))


REJECTED_ID_REPORT_SQL = f"""
WITH wanted AS (SELECT * FROM access_log WHERE project_id LIKE '1%'),
faults(field_name, raw_value, log_date) AS (
    SELECT 'user_id', user_id, log_date FROM wanted WHERE user_id IS NULL
    UNION ALL SELECT 'city_id', city_id, log_date FROM wanted WHERE {parse_int_sql("city_id")} IS NULL
    UNION ALL SELECT 'project_id', project_id, log_date FROM wanted
    WHERE {parse_int_sql("substr(project_id, 7)")} IS NULL
)
SELECT field_name, raw_value, count(*) AS n_rows,
       min(log_date) AS first_date, max(log_date) AS last_date
FROM faults GROUP BY ALL"""


def origin_house_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the unpadded house number from each distinct project ID in the log, regardless of ID type."""
    id_counts = (
        access_log(spark, sf_dir)
        .filter("project_id IS NOT NULL")
        .groupBy("project_id")
        .count()
    )
    house_id = house_number(col("project_id")).alias("house_id")
    return id_counts.select("project_id", house_id, col("count").alias("n_rows"))


ORIGIN_HOUSE_IDS_SQL = """
SELECT project_id,
       CASE WHEN regexp_full_match(substr(project_id, 8), '[+-]?[0-9]+')
            THEN try_cast(substr(project_id, 8) AS BIGINT)::VARCHAR END AS house_id,
       count(*) AS n_rows
FROM access_log WHERE project_id IS NOT NULL GROUP BY project_id"""
