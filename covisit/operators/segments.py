"""K-means clustering of vectors into segments with similar direction."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    desc,
    expr,
    lit,
    map_from_arrays,
    zip_with,
)

from covisit.functions.vectors import aggregate_vector, vector_length
from covisit.operators.arrays import to_matrix

# Maps each segment ID to its centroid.
Centres = dict[int, list[float]]

MAX_STEPS = 100
_SAME_POINT_TOLERANCE = 1e-12


def segment_vectors(
    df: DataFrame, k: int, max_reassignment_rate: float = 0.01, seed: int = 1
) -> tuple[DataFrame, Centres]:
    """Return `df` with `segment` and centroid `distance` columns, along with the centroids.

    `df` should be materialized. MLlib computes the initial clustering. Further iterations ensure
    that each centroid is the exact mean of its members, that at most `max_reassignment_rate` of the
    rows have a closer centroid, and that no segment is empty while another contains distinct vectors.
    """
    first_row = df.first()
    if first_row is None:
        return df.selectExpr("*", "0 AS segment", "0D AS distance"), {}
    dim = len(first_row.vector)
    assigned = _assign_initial_segments(df, k, seed)
    centroids, _ = _means_and_reassignment_rate(assigned, col("segment"), dim)
    for _ in range(MAX_STEPS):
        result = _with_distance(assigned, centroids)
        outlier = (
            result.orderBy(desc("distance"), "vector").first()
            if len(centroids) < k
            else None
        )
        needs_new_segment = (
            outlier is not None and outlier.distance > _SAME_POINT_TOLERANCE
        )
        if needs_new_segment:
            centroids[min(set(range(k)) - set(centroids))] = outlier.vector
        nearest = nearest_segment(centroids)
        means, reassignment_rate = _means_and_reassignment_rate(assigned, nearest, dim)
        if reassignment_rate <= max_reassignment_rate and not needs_new_segment:
            return result, centroids
        assigned = df.withColumn("segment", nearest)
        centroids = means
    raise ArithmeticError(f"the segments did not settle in {MAX_STEPS} steps")


def _assign_initial_segments(df: DataFrame, k: int, seed: int) -> DataFrame:
    # Avoid fetching the model's centroids. In Spark 4.1, the first MLlib object transferred to
    # Python silently truncates any `collect` running concurrently in another thread.
    features = df.withColumn("features", array_to_vector("vector"))
    model = KMeans(k=k, seed=seed, maxIter=40, tol=0.008, predictionCol="segment").fit(
        features
    )
    return model.transform(features).drop("features")


def nearest_segment(centroids: Centres) -> Column:
    """Return the ID of the segment whose centroid is nearest to each row's `vector`."""
    segment_ids = np.array(list(centroids), np.int32)
    centroid_matrix = np.array(list(centroids.values()))

    @arrow_udf("int")
    def predict_segment(vectors: pa.Array) -> pa.Array:
        offsets = to_matrix(pa.chunked_array([vectors]))[:, None] - centroid_matrix
        return pa.array(segment_ids[(offsets**2).sum(axis=2).argmin(axis=1)])

    return predict_segment("vector")


def _means_and_reassignment_rate(
    assigned: DataFrame, target: Column, dim: int
) -> tuple[Centres, float]:
    """Return the segment means under the `target` assignment and the fraction of rows it reassigns."""
    segment_stats = (
        assigned.withColumn("target", target)
        .groupBy("target")
        .agg(
            aggregate_vector("avg", "vector", dim).alias("mean"),
            expr("count_if(segment != target) AS arrivals"),
            count("*").alias("members"),
        )
        .collect()
    )
    means = {row.target: row.mean for row in sorted(segment_stats)}
    return means, sum(row.arrivals for row in segment_stats) / sum(
        row.members for row in segment_stats
    )


def _with_distance(assigned: DataFrame, centroids: Centres) -> DataFrame:
    assigned_centroid = map_from_arrays(
        lit(list(centroids)), lit(list(centroids.values()))
    )[col("segment")]
    offsets = assigned.withColumn(
        "offsets", zip_with("vector", assigned_centroid, lambda x, c: x - c)
    )
    return offsets.select(*assigned.columns, vector_length("offsets").alias("distance"))
