"""Item similarity queries: co-visited pairs, co-visit lists and the co-visit graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from covisit.functions.ids import ITEM_COLUMNS
from covisit.operators import graph
from covisit.operators.audience import drop_heavy_users
from covisit.operators.baskets import symmetrize_pairs
from covisit.operators.numbering import item_indices
from covisit.operators.similarity import (
    PAIR,
    covisit_lists,
    collect_lists,
    partner_counts,
    similar_pairs,
)
from covisit.operators.sketches import strongly_similar_pairs
from covisit.operators.skew import salted_join
from covisit.operators.visits import (
    distinct_visits,
    flag_paired_items,
    extract_project_views,
    materialize_visits,
)
from covisit.plans.sliding_window import PairCountWindow
from covisit.queries.common import (
    COVISITS_SQL,
    LOWER_FIRST_SQL,
    PREVIOUS_COVISITS_SQL,
    PREVIOUS_WINDOW,
    WINDOW,
    WINDOW_COVISITS_SQL,
    access_log,
    covisits_sql,
    load_visits,
)
from covisit.scratch import materialize, new_scratch_path

MAX_ITEMS_PER_USER = 50

_PAIR_METRIC_EXPRS = ["visitors_a AS n_a", "visitors_b AS n_b", "n_common", "jaccard"]


def item_pair_jaccard(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the common visitor count and Jaccard similarity of every co-visited project pair."""
    return similar_pairs(load_visits(spark, sf_dir)).selectExpr(
        *PAIR, *_PAIR_METRIC_EXPRS
    )


ITEM_PAIR_JACCARD_SQL = f"{COVISITS_SQL} SELECT * FROM pairs WHERE {LOWER_FIRST_SQL}"


def jaccard_symmetric_matrix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the sparse, symmetric project-by-project similarity matrix with dense indices."""
    visits = load_visits(spark, sf_dir)
    indexed_visits = salted_join(
        visits, item_indices(visits)[0], ITEM_COLUMNS
    ).selectExpr("user_id", "item_idx AS idx")
    pairs = similar_pairs(
        materialize(indexed_visits, "indexed-visits"), ["idx"]
    ).select("idx_a", "idx_b", "jaccard")
    return symmetrize_pairs(pairs, ["idx"]).selectExpr(
        "idx_a AS row_idx", "idx_b AS col_idx", "jaccard"
    )


JACCARD_SYMMETRIC_MATRIX_SQL = f"""{COVISITS_SQL},
numbers AS (SELECT *, row_number() OVER (ORDER BY city, project) - 1 AS idx FROM items)
SELECT a.idx AS row_idx, b.idx AS col_idx, jaccard
FROM pairs JOIN numbers a ON a.city = city_a AND a.project = project_a
           JOIN numbers b ON b.city = city_b AND b.project = project_b"""


def jaccard_domain(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each project in the similarity matrix with the number of nonzero entries in its row."""
    return partner_counts(load_visits(spark, sf_dir))


JACCARD_DOMAIN_SQL = f"""{COVISITS_SQL}
SELECT city_a AS city, project_a AS project, count(*) AS partners,
       count(*) FILTER (city_a = city_b) AS same_city_partners
FROM pairs GROUP BY 1, 2"""


def items_without_pairs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return projects that get no recommendations because none of their visitors viewed another project."""
    return (
        flag_paired_items(distinct_visits(access_log(spark, sf_dir)))
        .filter("NOT paired")
        .drop("paired")
    )


ITEMS_WITHOUT_PAIRS_SQL = f"""{COVISITS_SQL}
SELECT * FROM items ANTI JOIN pairs ON city = city_a AND project = project_a"""


def jaccard_topn(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each project's 10 most similar projects in the same city, using co-visits only."""
    return covisit_lists(load_visits(spark, sf_dir))


JACCARD_TOPN_SQL = f"{COVISITS_SQL} SELECT * FROM lists"


def jaccard_topn_per_channel(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build separate co-visit lists for each traffic channel in a single run."""
    visits = materialize_visits(
        access_log(spark, sf_dir).filter("channel IS NOT NULL"), "channel"
    )
    return covisit_lists(visits, scope=["channel"]).drop("n_common")


JACCARD_TOPN_PER_CHANNEL_SQL = f"""{COVISITS_SQL},
seen AS (
    SELECT *, count(*) OVER (PARTITION BY channel, city, project) AS n
    FROM (SELECT DISTINCT channel, user_id, city, project FROM views)
),
scored AS (
    SELECT channel, city, a.project, b.project AS rec_project,
           count(*) / (a.n + b.n - count(*)) AS jaccard
    FROM seen a JOIN seen b USING (channel, city, user_id) WHERE a.project <> b.project
    GROUP BY 1, 2, 3, 4, a.n, b.n
)
SELECT channel, city, project, row_number() OVER best::INT AS list_rank, rec_project, jaccard
FROM scored WINDOW best AS (PARTITION BY channel, city, project ORDER BY jaccard DESC, rec_project)
QUALIFY list_rank <= 10"""


def jaccard_topn_without_heavy_users(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build co-visit lists excluding users above `MAX_ITEMS_PER_USER`, whose visits link unrelated projects."""
    return covisit_lists(
        drop_heavy_users(load_visits(spark, sf_dir), MAX_ITEMS_PER_USER)
    ).drop("n_common")


LIGHT_USERS_SQL = f"""
SELECT user_id FROM views GROUP BY 1 HAVING count(DISTINCT (city, project)) <= {MAX_ITEMS_PER_USER}"""
JACCARD_TOPN_WITHOUT_HEAVY_USERS_SQL = f"""{covisits_sql(f"user_id IN ({LIGHT_USERS_SQL})")}
SELECT * EXCLUDE (n_common) FROM lists"""


def city_overlap_jaccard(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the visitor overlap between cities, to show what the same-city filter excludes."""
    city_users = (
        extract_project_views(access_log(spark, sf_dir))
        .select("user_id", "city")
        .distinct()
    )
    pairs = similar_pairs(materialize(city_users, "city-users"), ["city"])
    return pairs.selectExpr("city_a", "city_b", *_PAIR_METRIC_EXPRS)


CITY_OVERLAP_JACCARD_SQL = f"""{COVISITS_SQL},
seen AS (
    SELECT *, count(*) OVER (PARTITION BY city) AS n FROM (SELECT DISTINCT user_id, city FROM visits)
)
SELECT a.city AS city_a, b.city AS city_b, a.n AS n_a, b.n AS n_b, count(*) AS n_common,
       count(*) / (a.n + b.n - count(*)) AS jaccard
FROM seen a JOIN seen b USING (user_id) WHERE a.city < b.city GROUP BY 1, 2, 3, 4"""


def pair_counts_window_slide(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Slide the window forward one day, update the saved pair counts and return the changed pairs."""
    log_df = access_log(spark, sf_dir)
    window = PairCountWindow(spark, new_scratch_path(spark, "window"))
    window.start(log_df, PREVIOUS_WINDOW.last)
    return window.advance(log_df, WINDOW.last)


PAIR_COUNTS_WINDOW_SLIDE_SQL = f"""
SELECT city_a, project_a, city_b, project_b,
       coalesce(earlier.n_common, 0) AS n_before, coalesce(later.n_common, 0) AS n_after
FROM ({PREVIOUS_COVISITS_SQL} FROM pairs) earlier
FULL JOIN ({WINDOW_COVISITS_SQL} FROM pairs) later USING (city_a, project_a, city_b, project_b)
WHERE n_before <> n_after AND {LOWER_FIRST_SQL}"""


def approx_similar_pairs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Use compact sketches to find project pairs with a similarity of roughly 0.25 or more."""
    return strongly_similar_pairs(distinct_visits(access_log(spark, sf_dir)))


def item_graph_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the connected components of the co-visit graph. Small components get no useful factors."""
    return graph.item_components(load_visits(spark, sf_dir))


def item_graph_pagerank(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each project's PageRank over the graph defined by the co-visit lists."""
    visits = load_visits(spark, sf_dir)
    return graph.pagerank(
        visits.select(*ITEM_COLUMNS).distinct(), collect_lists(covisit_lists(visits))
    )
