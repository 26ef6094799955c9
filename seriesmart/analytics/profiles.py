"""Clustering of series by seasonal profile."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    broadcast,
    col,
    collect_list,
    count,
    get,
    lit,
    sort_array,
    sqrt,
    struct,
    transform,
    zip_with,
)

from seriesmart.functions.robust import twice_median
from seriesmart.operators.timeseries import select_points
from seriesmart.sources.files import materialize

MONTHS_PER_YEAR = 12


def build_seasonal_profiles(silver: DataFrame) -> DataFrame:
    """Return each series' ``profile``: medians by calendar month, mean-centred and L2-normalized.

    Series with a missing calendar month or with all medians equal have no profile and are excluded.
    """
    # Centre the doubled medians as 12 * median - sum to keep the arithmetic exact. Normalization
    # cancels both factors.
    centred = transform(
        "months.median",
        lambda median: (median * MONTHS_PER_YEAR - col("total")).cast("double"),
    )
    return (
        select_points(silver)
        .repartition("series_id")
        .groupBy("series_id", F.month("ref_date").alias("month"))
        .agg(sort_array(collect_list("value_num")).alias("values"))
        .withColumn("median", twice_median("values"))
        .groupBy("series_id")
        .agg(
            sort_array(collect_list(struct("month", "median"))).alias("months"),
            F.sum("median").alias("total"),
            (
                (count("*") == MONTHS_PER_YEAR) & (F.min("median") < F.max("median"))
            ).alias("has_shape"),
        )
        .filter("has_shape")
        .withColumn("centred", centred)
        .withColumn("length", sqrt(_sum_of_squares("centred")))
        .select(
            "series_id",
            transform("centred", lambda x: x / col("length")).alias("profile"),
        )
    )


def cluster_profiles(
    profiles: DataFrame, clusters: int = 6, seed: int = 1
) -> DataFrame:
    """Assign each series to a k-means cluster, identified by the cluster's smallest series id.

    ``distance`` is the squared Euclidean distance to the centroid of the cluster's final members.
    """
    profiles = materialize(profiles)
    if profiles.isEmpty():
        assignments = profiles.withColumn("cluster", lit(0))
    else:
        vectors = profiles.withColumn("features", array_to_vector("profile"))
        # The block solver fails when there are fewer distinct profiles than clusters.
        kmeans = KMeans(
            predictionCol="cluster", k=clusters, maxIter=100, seed=seed, solver="row"
        )
        assignments = kmeans.fit(vectors).transform(vectors)
    centroids = assignments.groupBy("cluster").agg(
        F.min("series_id").alias("cluster_id"),
        array(*(avg(get("profile", month)) for month in range(MONTHS_PER_YEAR))).alias(
            "mean"
        ),
    )
    distance = _sum_of_squares(
        zip_with("profile", "mean", lambda value, mean: value - mean)
    )
    # Safe to broadcast: there is one centroid per cluster, regardless of the number of series.
    with_centroids = assignments.join(broadcast(centroids), "cluster")
    return with_centroids.select("series_id", "cluster_id", distance.alias("distance"))


def _sum_of_squares(values: Column | str) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x * x)
