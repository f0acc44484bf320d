"""Listing catalogue operations: feature vectors, JSON export and reconciliation with the visit log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, min_by, to_json

from covisit.functions.ids import ITEM_COLUMNS
from covisit.functions.vectors import is_finite_vector, unit_vector
from covisit.operators.curve_search import approximate_matches
from covisit.operators.neighbours import best_matches, large_groups
from covisit.operators.numbering import numbered
from covisit.operators.scoring import SearchParams
from covisit.operators.skew import find_oversized_groups, salted_join
from covisit.operators.visits import visitor_counts

FEATURE_SIZE = 9
LISTINGS_PER_PAGE = 10_000


def listed_items(listings: DataFrame) -> DataFrame:
    """Count the listings (`n_listings`) for each listed item."""
    return (
        _with_item_columns(listings)
        .groupBy(*ITEM_COLUMNS)
        .agg(count("*").alias("n_listings"))
    )


def item_features(listings: DataFrame) -> DataFrame:
    """Return each item's `factors`: the valid feature vector with the lowest `listing_id`."""
    valid_listings = _with_item_columns(listings).filter(
        is_finite_vector("features", FEATURE_SIZE)
    )
    return valid_listings.groupBy(*ITEM_COLUMNS).agg(
        min_by("features", "listing_id").alias("factors")
    )


def _with_item_columns(listings: DataFrame) -> DataFrame:
    return listings.withColumnsRenamed(
        {"city_id": "city", "project_no": "project"}
    ).dropna(subset=ITEM_COLUMNS)


def feature_vectors(listings: DataFrame, unit: bool) -> DataFrame:
    """Select valid listing features as `vector`. If `unit` is set, drop zero vectors and scale to unit length."""
    valid_listings = listings.filter(is_finite_vector("features", FEATURE_SIZE))
    if unit:
        valid_listings = valid_listings.filter("exists(features, x -> x != 0)")
    vector = unit_vector("features") if unit else col("features")
    return valid_listings.select("listing_id", "city_id", vector.alias("vector"))


def similar_listings(listings: DataFrame, params: SearchParams) -> DataFrame:
    """Find each listing's top matches in its city, by cosine similarity if `params.unit`, else by dot product."""
    listings = listings.filter("city_id IS NOT NULL")
    vectors = feature_vectors(listings, params.unit)
    query_vectors = vectors.selectExpr(
        "city_id", "listing_id AS id", "vector", "true AS asks"
    )
    return _as_listings(
        best_matches(
            query_vectors, ["city_id"], params, large_groups(listings, ["city_id"])
        )
    )


def approximate_similar_listings(listings: DataFrame, n: int) -> DataFrame:
    """Approximate `similar_listings` by cosine similarity, at a per-listing cost independent of city size."""
    vectors = feature_vectors(
        listings.filter("city_id IS NOT NULL"), unit=True
    ).withColumnRenamed("listing_id", "id")
    return _as_listings(
        approximate_matches(
            vectors, ["city_id"], SearchParams(n, FEATURE_SIZE, decimals=13, unit=True)
        )
    )


def _as_listings(matches: DataFrame) -> DataFrame:
    return matches.selectExpr(
        "id AS listing_id", "list_rank", "city_id", "rec_id AS rec_listing_id", "score"
    )


def reconcile(visits: DataFrame, listings: DataFrame) -> DataFrame:
    """Return every visited or listed item with its `visitors`, `n_listings` and match `status`."""
    status_expr = "CASE WHEN n_listings = 0 THEN 'unlisted' WHEN visitors = 0 THEN 'unvisited' ELSE 'matched' END"
    visit_keys = visits.select(*(col(column).cast("bigint") for column in ITEM_COLUMNS))
    joined = (
        visitor_counts(visit_keys)
        .join(listed_items(listings), ITEM_COLUMNS, "full")
        .fillna(0)
    )
    return joined.withColumn("status", expr(status_expr))


def paginate_listings(
    listings: DataFrame, page_size: int = LISTINGS_PER_PAGE
) -> DataFrame:
    """Paginate each city's listings, ordered by id, into JSON arrays of at most `page_size` records.

    Returns `(city_id, page, n_listings, payload)` with pages numbered from 1.
    """
    struct_expr = "named_struct('projectId', string(project_no), 'name', title, 'price', price, 'priceType', price_type)"
    record = to_json(expr(struct_expr), {"ignoreNullFields": "false"})
    records = listings.filter("city_id IS NOT NULL").select(
        "city_id", "listing_id", record.alias("record")
    )
    if find_oversized_groups(records, ["city_id"], page_size) is None:
        paged = records.withColumn("page", lit(1))
    else:
        indexed, _ = numbered(records, ["city_id", "listing_id"], "place")
        city_offsets = indexed.groupBy("city_id").agg(F.min("place").alias("start"))
        page = expr(f"int((place - start) div {page_size}) + 1")
        paged = salted_join(indexed, city_offsets, ["city_id"]).withColumn("page", page)
    payload_expr = "'[' || array_join(sort_array(collect_list(struct(listing_id, record))).record, ',') || ']'"
    return paged.groupBy("city_id", "page").agg(
        count("*").alias("n_listings"), expr(payload_expr).alias("payload")
    )


def concat_pages(pages: DataFrame) -> DataFrame:
    """Concatenate each city's pages into one JSON array. Each page's records are already serialized and sorted.

    A single value cannot exceed 2 GB, so the largest cities must be served as pages.
    """
    records_expr = "substr(payload, 2, length(payload) - 2) AS records"
    payload_expr = f"'[' || array_join(sort_array(collect_list(struct(page, {records_expr}))).records, ',') || ']'"
    return pages.groupBy("city_id").agg(
        F.sum("n_listings").alias("n_listings"), expr(payload_expr).alias("payload")
    )
