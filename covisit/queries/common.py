"""Run date, input loaders and SQL fragments shared by the queries."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from covisit.functions.store_format import KEY_PREFIX
from covisit.operators.visits import materialize_visits
from covisit.settings import DayWindow
from covisit.sources.tables import read_table

RUN_DATE = date(2024, 3, 6)
WINDOW = DayWindow.before(RUN_DATE)
PREVIOUS_WINDOW = DayWindow.before(RUN_DATE - timedelta(1))
RUN_DAY_WINDOW = DayWindow(RUN_DATE, RUN_DATE)


def access_log(
    spark: SparkSession, folder: str, window: DayWindow | None = None
) -> DataFrame:
    """Read the access log, optionally filtered to a date window."""
    log = read_table(spark, folder, "access_log")
    return log if window is None else log.filter(window.holds())


def load_visits(
    spark: SparkSession, folder: str, window: DayWindow | None = None
) -> DataFrame:
    """Materialize the log's distinct visits as a scratch table."""
    return materialize_visits(access_log(spark, folder, window))


def window_filter_sql(window: DayWindow) -> str:
    """Return a SQL predicate that checks whether `log_date` is within `window`."""
    return f"log_date BETWEEN DATE '{window.first}' AND DATE '{window.last}'"


def parse_int_sql(expr: str) -> str:
    """Return a SQL expression that parses a string of ASCII digits as an int, or yields null if invalid."""
    return f"(CASE WHEN regexp_full_match({expr}, '[0-9]+') THEN try_cast({expr} AS INTEGER) END)"


def views_sql(log_table: str = "access_log") -> str:
    """Return the `views` CTE over `log_table`."""
    return f"""
views AS (
    SELECT *, {parse_int_sql("city_id")} AS city, {parse_int_sql("substr(project_id, 7)")} AS project
    FROM {log_table}
    WHERE user_id IS NOT NULL AND project_id LIKE '1%' AND city IS NOT NULL AND project IS NOT NULL
)"""


def covisits_sql(condition: str = "true") -> str:
    """Return a WITH clause that computes co-visits from the views matching `condition`.

    Defines the CTEs `views` (unfiltered), `visits`, `items`, directed `pairs` and top-ten `lists`.
    """
    return f"""
WITH {views_sql()},
visits AS (SELECT DISTINCT user_id, city, project FROM views WHERE {condition}),
items AS (SELECT city, project, count(*) AS visitors FROM visits GROUP BY ALL),
counted AS (SELECT * FROM visits JOIN items USING (city, project)),
pairs AS (
    SELECT a.city AS city_a, a.project AS project_a, b.city AS city_b, b.project AS project_b,
           a.visitors AS n_a, b.visitors AS n_b, count(*) AS n_common,
           count(*) / (a.visitors + b.visitors - count(*)) AS jaccard
    FROM counted a JOIN counted b USING (user_id)
    WHERE (a.city, a.project) <> (b.city, b.project)
    GROUP BY 1, 2, 3, 4, 5, 6
),
lists AS (
    SELECT city_a AS city, project_a AS project,
           row_number() OVER (PARTITION BY city_a, project_a ORDER BY jaccard DESC, project_b)::INT
               AS list_rank,
           project_b AS rec_project, n_common, jaccard
    FROM pairs WHERE city_a = city_b QUALIFY list_rank <= 10
)"""


COVISITS_SQL = covisits_sql()
WINDOW_COVISITS_SQL = covisits_sql(window_filter_sql(WINDOW))
PREVIOUS_COVISITS_SQL = covisits_sql(window_filter_sql(PREVIOUS_WINDOW))
LOWER_FIRST_SQL = "(city_a, project_a) < (city_b, project_b)"
STORE_KEY_SQL = f"'{KEY_PREFIX}' || city || '^' || project"
USABLE_FEATURES_SQL = (
    "len(features) = 9 AND len([x FOR x IN features IF isfinite(x)]) = 9"
)
