"""Detection of reissued series: the same indicator published under multiple ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_size,
    coalesce,
    col,
    collect_list,
    count,
    max_by,
    sha2,
    sort_array,
    struct,
    unhex,
    when,
    year,
)

from seriesmart.operators.audits import coverage
from seriesmart.sources.files import materialize

# Minimum distinct values for a year to count as a match; near-constant years can match by chance.
MIN_DISTINCT_VALUES = 10


def find_reissue_groups(
    silver: DataFrame, min_distinct_values: int = MIN_DISTINCT_VALUES
) -> DataFrame:
    """Assign each series to the group of series transitively linked by identical years of data.

    ``group_id`` is the group's smallest series id. Each row includes the group size and date range.
    """
    members = (
        coverage(silver)
        .join(
            find_connected_components(
                find_shared_year_edges(silver, min_distinct_values)
            ),
            "series_id",
            "left",
        )
        .withColumn("group_id", coalesce("group_id", "series_id"))
    )
    groups = members.groupBy("group_id").agg(
        count("*").alias("group_size"),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
    )
    with_group_stats = members.select("series_id", "group_id").join(groups, "group_id")
    return with_group_stats.select("series_id", *groups.columns)


def splice(
    silver: DataFrame, min_distinct_values: int = MIN_DISTINCT_VALUES
) -> DataFrame:
    """Merge each multi-series group into one history, keeping the highest series id for each date.

    ``issues`` counts the series that have the date, and ``disputed`` flags conflicting values.
    """
    non_roots = find_connected_components(
        find_shared_year_edges(silver, min_distinct_values)
    )
    roots = non_roots.select(col("group_id").alias("series_id"), "group_id").distinct()
    return (
        silver.join(non_roots.unionByName(roots), "series_id")
        .groupBy("group_id", "ref_date")
        .agg(
            F.max("series_id").alias("series_id"),
            max_by("value_num", "series_id").alias("value_num"),
            count("*").alias("issues"),
            (F.min("value_num") != F.max("value_num")).alias("disputed"),
        )
    )


def find_shared_year_edges(silver: DataFrame, min_distinct_values: int) -> DataFrame:
    """Return ``(high, low)`` edges between series with identical rows in some calendar year.

    Each series-year (at most 366 rows) is hashed with SHA-256. A series is linked only to the
    smallest id with the same digest, so the edge count is linear in the duplicates, not quadratic.
    """
    year_digests = (
        silver.groupBy("series_id", year("ref_date"))
        .agg(sort_array(collect_list(struct("ref_date", "value_num"))).alias("rows"))
        .filter(array_size(array_distinct("rows.value_num")) >= min_distinct_values)
        .select(
            "series_id", unhex(sha2(col("rows").cast("string"), 256)).alias("digest")
        )
    )
    year_digests = materialize(year_digests)
    min_ids = year_digests.groupBy("digest").agg(
        F.min("series_id").alias("low"), count("*").alias("n")
    )
    return (
        year_digests.join(min_ids.filter(col("n") > 1), "digest")
        .select(col("series_id").alias("high"), "low")
        .filter(col("high") != col("low"))
        .distinct()
    )


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root ``series_id`` to its component's root (smallest id) as ``group_id``.

    Alternates large-star and small-star steps (Kiveris et al., "Connected Components in MapReduce
    and Beyond", 2014) until the graph is a star forest. The edge count never grows, and a chain
    converges in a number of iterations logarithmic in its length.
    """
    edges = materialize(edges)
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges.select(col("high").alias("series_id"), col("low").alias("group_id"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    min_neighbours = edges.groupBy("high").agg(F.min("low")).toDF("low", "lowest")
    joined = edges.join(min_neighbours, "low", "left")
    return joined.select("high", coalesce("lowest", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("lowest"))
    source_node = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    return (
        edges.join(min_neighbours, "high")
        .select(source_node, "lowest")
        .toDF("high", "low")
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    symmetric_edges = edges.selectExpr(
        "stack(2, high, low, low, high) AS (node, other)"
    )
    node_stats = symmetric_edges.groupBy("node").agg(
        count("*").alias("n"), F.min("other").alias("least")
    )
    return node_stats.filter((col("n") > 1) & (col("least") < col("node"))).isEmpty()
