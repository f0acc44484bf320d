"""Listing catalogue queries: JSON export, reconciliation with the log, and feature vectors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from covisit.functions.vectors import is_finite_vector, unit_vector, vector_length
from covisit.operators import catalog
from covisit.operators.catalog import FEATURE_SIZE
from covisit.operators.scoring import SearchParams
from covisit.operators.segments import segment_vectors
from covisit.operators.visits import distinct_visits
from covisit.plans.models import ModelStore
from covisit.queries.common import COVISITS_SQL, USABLE_FEATURES_SQL, access_log
from covisit.scratch import materialize, new_scratch_path
from covisit.settings import LIST_LENGTH
from covisit.sources.tables import read_table

N_SEGMENTS = 10


def _read_listings(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "listings")


def catalog_reconciliation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Reconcile visits with the catalogue to find unlisted projects, unvisited projects and duplicate listings."""
    return catalog.reconcile(
        distinct_visits(access_log(spark, sf_dir)), _read_listings(spark, sf_dir)
    )


CATALOG_RECONCILIATION_SQL = f"""{COVISITS_SQL},
listed AS (
    SELECT city_id AS city, project_no AS project, count(*) AS n FROM listings
    WHERE city_id IS NOT NULL AND project_no IS NOT NULL GROUP BY 1, 2
)
SELECT city, project, coalesce(visitors, 0) AS visitors, coalesce(n, 0) AS n_listings,
       CASE WHEN n IS NULL THEN 'unlisted' WHEN items.visitors IS NULL THEN 'unvisited'
            ELSE 'matched' END AS status
FROM items FULL JOIN listed USING (city, project)"""


LISTING_RECORDS_SQL = """
WITH records AS (
    SELECT city_id, listing_id, row_number() OVER (PARTITION BY city_id ORDER BY listing_id) AS place,
           json_object('projectId', project_no::VARCHAR, 'name', title,
                       'price', price, 'priceType', price_type)::VARCHAR AS record
    FROM listings WHERE city_id IS NOT NULL
)"""


def city_listings_json(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Serialize each city's listings as one ordered JSON array of flat objects."""
    return catalog.concat_pages(city_listing_pages(spark, sf_dir))


CITY_LISTINGS_JSON_SQL = f"""{LISTING_RECORDS_SQL}
SELECT city_id, count(*) AS n_listings, '[' || string_agg(record, ',' ORDER BY place) || ']' AS payload
FROM records GROUP BY 1"""


def city_listing_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Paginate each city's listings into JSON arrays of up to 10,000, for cities too large for a single value."""
    return catalog.paginate_listings(_read_listings(spark, sf_dir))


CITY_LISTING_PAGES_SQL = f"""{LISTING_RECORDS_SQL}
SELECT city_id, ((place - 1) // {catalog.LISTINGS_PER_PAGE} + 1)::INT AS page, count(*) AS n_listings,
       '[' || string_agg(record, ',' ORDER BY place) || ']' AS payload
FROM records GROUP BY 1, 2"""


def normalize_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """L2-normalize each listing's feature vector so that dot products equal cosine similarities."""
    norm = when(is_finite_vector("features", FEATURE_SIZE), vector_length("features"))
    unit_features = when(col("vector_length") > 0, unit_vector("features")).alias(
        "unit_features"
    )
    return (
        _read_listings(spark, sf_dir)
        .withColumn("vector_length", norm)
        .select("listing_id", "vector_length", unit_features)
    )


NORMALIZE_VECTORS_SQL = f"""
SELECT listing_id, vector_length,
       CASE WHEN vector_length > 0 THEN [x / vector_length FOR x IN features] END AS unit_features
FROM (SELECT *, CASE WHEN {USABLE_FEATURES_SQL} THEN sqrt(list_sum([x * x FOR x IN features])) END
          AS vector_length FROM listings)"""


def _top_listings_sql(similarity_function: str, condition: str) -> str:
    return f"""
WITH usable AS MATERIALIZED (SELECT * FROM listings WHERE {USABLE_FEATURES_SQL} AND {condition}),
scored AS (
    SELECT a.listing_id, b.listing_id AS rec_listing_id,
           round({similarity_function}(a.features, b.features), 9) AS score
    FROM usable a JOIN usable b USING (city_id) WHERE a.listing_id <> b.listing_id
)
SELECT listing_id, row_number() OVER best::INT AS list_rank, rec_listing_id, score
FROM scored WINDOW best AS (PARTITION BY listing_id ORDER BY score DESC, rec_listing_id)
QUALIFY list_rank <= 10"""


def vector_topn_dot(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each listing's top ten matches in its city by the dot product of their feature vectors."""
    search_params = SearchParams(LIST_LENGTH, FEATURE_SIZE, decimals=9)
    return catalog.similar_listings(_read_listings(spark, sf_dir), search_params).drop(
        "city_id"
    )


VECTOR_TOPN_DOT_SQL = _top_listings_sql("list_dot_product", "true")


def vector_topn_cosine(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each listing's ten nearest neighbours in its city by the cosine similarity of their feature vectors."""
    search_params = SearchParams(LIST_LENGTH, FEATURE_SIZE, decimals=9, unit=True)
    return catalog.similar_listings(_read_listings(spark, sf_dir), search_params).drop(
        "city_id"
    )


VECTOR_TOPN_COSINE_SQL = _top_listings_sql(
    "list_cosine_similarity", "len([x FOR x IN features IF x <> 0]) > 0"
)


def approx_vector_topn(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find approximate nearest neighbours by cosine similarity, probing only a few nearby cells per listing."""
    return catalog.approximate_similar_listings(
        _read_listings(spark, sf_dir), LIST_LENGTH
    )


def listing_feature_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster listings into ten segments by their normalized feature vectors and save the centroids."""
    vectors = materialize(
        catalog.feature_vectors(_read_listings(spark, sf_dir), unit=True),
        "unit-features",
    )
    segments, centroids = segment_vectors(vectors, N_SEGMENTS)
    ModelStore(spark, new_scratch_path(spark, "models")).save_centres(centroids)
    return segments.select("listing_id", "segment", "distance")
