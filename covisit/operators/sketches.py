"""Bounded-size sketches for approximating distinct visitors, similar pairs and frequent words."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    spark_partition_id,
    xxhash64,
)

from covisit.functions.ids import ITEM_COLUMNS, unpack_item_key, item_key
from covisit.operators.baskets import find_large_baskets, member_pairs
from covisit.operators.skew import salted_join, top_per_group
from covisit.scratch import materialize

VISITOR_SKETCH_SCHEMA = "log_date date, city int, project int, sketch binary"

# 2^12 HyperLogLog registers: at most about 4 kB, with a standard error of 1.6%.
VISITOR_SKETCH_BITS = 12
# Users sampled per item. Similarity is exact for items with fewer users, otherwise within about 0.03.
USER_SAMPLE_SIZE = 256
# Scales down the similarity threshold for sampled items to allow for sampling error in their overlap.
_SAMPLING_MARGIN = 0.8
_MERGE_BUCKETS = 256


def daily_visitor_sketches(views: DataFrame) -> DataFrame:
    """Build a HyperLogLog `sketch` of users for each `log_date` and item."""
    # Hash the IDs first because the sketch ignores the empty string, which is a valid user ID.
    sketch = hll_sketch_agg(xxhash64("user_id"), VISITOR_SKETCH_BITS)
    return views.groupBy("log_date", *ITEM_COLUMNS).agg(sketch.alias("sketch"))


def estimate_visitors(sketches: DataFrame) -> DataFrame:
    """Merge the daily sketches into one `visitors_estimate` per item."""
    estimate = hll_sketch_estimate(hll_union_agg("sketch"))
    return sketches.groupBy(*ITEM_COLUMNS).agg(estimate.alias("visitors_estimate"))


def strongly_similar_pairs(visits: DataFrame, threshold: float = 0.25) -> DataFrame:
    """Find nearly all item pairs with Jaccard similarity of at least `threshold`, with their `jaccard_estimate`.

    Each item is summarised by its users with the lowest hashes (a bottom-k sketch, Broder 1997).
    The estimate is the fraction of common users among the lowest hashes of both items combined.
    """
    sketches = user_samples(visits)
    pairs = candidates = materialize(candidate_pairs(sketches, threshold), "candidates")
    for side in "ab":
        pairs = salted_join(
            pairs,
            sketches.toDF(f"item_{side}", f"users_{side}"),
            [f"item_{side}"],
            like=candidates,
        )
    # Both sketches are complete up to the smaller of their k-th hashes (null if neither is full).
    kth_hashes_sql = ", ".join(
        f"get(users_{side}, {USER_SAMPLE_SIZE - 1})" for side in "ab"
    )
    total_size_sql = " + ".join(
        f"if(cut IS NULL, size(users_{side}), size(filter(users_{side}, u -> u <= cut)))"
        for side in "ab"
    )
    return (
        pairs.selectExpr(
            "*",
            f"least({kth_hashes_sql}) AS cut",
            "size(array_intersect(users_a, users_b)) AS shared",
        )
        .select(
            *unpack_item_key("item_a", "{}_a"),
            *unpack_item_key("item_b", "{}_b"),
            expr(f"shared / ({total_size_sql} - shared) AS jaccard_estimate"),
        )
        .filter(col("jaccard_estimate") >= _SAMPLING_MARGIN * threshold)
    )


def user_samples(visits: DataFrame) -> DataFrame:
    """Materialize a bottom-k sketch per `item`, with its lowest user hashes sorted in `users`."""
    hashed = visits.select(item_key(), xxhash64("user_id").alias("user"))
    bottom_k = top_per_group(hashed, ["item"], ["user"], USER_SAMPLE_SIZE)
    return materialize(
        bottom_k.groupBy("item").agg(expr("sort_array(collect_list(user)) AS users")),
        "user-samples",
    )


def candidate_pairs(sketches: DataFrame, threshold: float) -> DataFrame:
    """Use prefix filtering to find the pairs `(item_a, item_b)` whose samples could meet the threshold.

    Users are sorted by ascending item count. From their first common user onward, both items must
    have enough users remaining (`room`) to reach the minimum overlap, which is a larger fraction of
    the smaller item's users. Crawlers sort last, so they only pair items with very few other users.
    """
    sampled_visits = sketches.selectExpr("item", "explode(users) AS user_id")
    user_activity = materialize(
        sampled_visits.groupBy("user_id").count(), "user-activity"
    )
    sampled_threshold = _SAMPLING_MARGIN * threshold

    def min_overlap_sql(size_a: str, size_b: str | int) -> str:
        exact_bound = f"{threshold / (1 + threshold)} * ({size_a} + {size_b}) - 1e-9"
        return f"if(greatest({size_a}, {size_b}) < {USER_SAMPLE_SIZE}, {exact_bound}, {sampled_threshold * USER_SAMPLE_SIZE})"

    prefixes = materialize(
        salted_join(sampled_visits, user_activity, ["user_id"])
        .groupBy("item")
        .agg(expr("sort_array(collect_list(struct(count, user_id))).user_id AS users"))
        .selectExpr("item", "size(users) AS n", "posexplode(users) AS (at, user_id)")
        .selectExpr("item", "n", "user_id", "n - at AS room")
        .filter(f"room >= {sampled_threshold} * n")
        # A row with too few remaining users to be the smaller item of a pair can only be the larger.
        .withColumn(
            "passive",
            expr(
                f"room < least({min_overlap_sql('n', 'n')}, {min_overlap_sql('n', USER_SAMPLE_SIZE)})"
            ),
        ),
        "user-prefixes",
    )
    return (
        member_pairs(
            prefixes, ["passive", "item", "n", "room"], [], find_large_baskets(prefixes)
        )
        .filter(f"least(room_a, room_b) >= {min_overlap_sql('n_a', 'n_b')}")
        .selectExpr(
            "least(item_a, item_b) AS item_a", "greatest(item_a, item_b) AS item_b"
        )
        .distinct()
    )


def frequent_words(words: DataFrame, inverse_support: int = 1000) -> DataFrame:
    """Return words with a relative frequency of at least `1 / inverse_support`, with their `n_estimate`.

    Each task builds a fixed-size frequent-items sketch, and the sketches are merged in two stages.
    Counts are never underestimated, and are overestimated by less than half the threshold.
    """
    max_items_tracked = 8 * inverse_support
    return (
        words.groupBy((spark_partition_id() % _MERGE_BUCKETS).alias("lane"))
        .agg(
            expr(f"approx_top_k_accumulate(word, {max_items_tracked}) AS sketch"),
            count("*").alias("n"),
        )
        # Group by a constant: otherwise an empty partition yields an empty merge, which fails in Spark.
        .groupBy(lit("all"))
        .agg(
            expr(f"approx_top_k_combine(sketch, {max_items_tracked}) AS sketch"),
            F.sum("n").alias("n"),
        )
        .selectExpr(
            "n",
            f"inline(approx_top_k_estimate(sketch, {2 * inverse_support})) AS (word, n_estimate)",
        )
        .filter(col("n_estimate") * inverse_support >= col("n"))
        .drop("n")
    )
