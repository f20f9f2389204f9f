"""Connected components of a graph whose nodes are codes.

The algorithm alternates large-star and small-star steps (Kiveris et al., "Connected Components in
MapReduce and Beyond", 2014). It needs only a polylogarithmic number of steps, never increases the
edge count, and never shuffles all of a hub's neighbours to one task.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    greatest,
    least,
    lit,
    map_from_arrays,
    pmod,
    spark_partition_id,
    when,
    xxhash64,
)

from examtally.folders import materialize
from examtally.operators.skew import get_shuffle_partitions

_NODE, _OTHER = "node", "other"

# Nodes with at most this many edges are not worth salting.
_MIN_HUB_DEGREE = 16


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.union(edges.select(_OTHER, _NODE))


def _compute_node_stats(edges: DataFrame) -> DataFrame:
    min_max_aggs = F.min(_OTHER).alias("lowest"), F.max(_OTHER).alias("highest")
    return (
        _symmetrize_edges(edges)
        .groupBy(_NODE)
        .agg(count("*").alias("degree"), *min_max_aggs)
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a lower neighbour has no other neighbour."""
    return (
        _compute_node_stats(edges)
        .filter(col("lowest") < least(_NODE, "highest"))
        .isEmpty()
    )


def _find_hubs(edges: DataFrame) -> dict:
    """Map each node whose edges would fill over half a shuffle partition to its minimum neighbour.

    This threshold bounds the number of hubs to twice the number of partitions.
    """
    degree_threshold = edges.count() / get_shuffle_partitions(edges)
    hubs = _compute_node_stats(edges).filter(
        col("degree") > max(degree_threshold, _MIN_HUB_DEGREE)
    )
    return dict(hubs.select(_NODE, "lowest").collect())


def _with_min_neighbour(directed_edges: DataFrame, hubs: dict) -> DataFrame:
    """Add ``lowest``, the minimum neighbour of each source node, precomputed for ``hubs``.

    Hub edges are salted across partitions, so only they may still contain duplicates.
    """
    node = col(_NODE)
    salt_hash = xxhash64(_OTHER, spark_partition_id())
    is_hub = node.isin(list(hubs))
    salt = when(is_hub, pmod(salt_hash, get_shuffle_partitions(directed_edges)))
    salted = (
        directed_edges.withColumn("piece", salt).repartition(_NODE, "piece").distinct()
    )
    min_neighbour = F.min(_OTHER).over(Window.partitionBy(_NODE, "piece"))
    if hubs:
        hub_min_neighbour = map_from_arrays(lit(list(hubs)), lit(list(hubs.values())))[
            node
        ]
        min_neighbour = when(is_hub, hub_min_neighbour).otherwise(min_neighbour)
    return salted.withColumn("lowest", min_neighbour)


def _flatten(edges: DataFrame) -> DataFrame:
    """Run one large-star and one small-star step. Edges point from the higher to the lower node."""
    node = col(_NODE)
    neighbour = col(_OTHER)
    min_neighbour = col("lowest")
    hubs = _find_hubs(edges)
    larger_neighbours = _with_min_neighbour(_symmetrize_edges(edges), hubs).filter(
        neighbour > node
    )
    large_star = larger_neighbours.select(
        neighbour.alias(_NODE), least(node, min_neighbour).alias(_OTHER)
    )
    if hubs:
        # Use each hub's global minimum: per-salt minimums would not connect neighbours across salts.
        hubs = dict(
            large_star.filter(node.isin(list(hubs)))
            .groupBy(_NODE)
            .agg(F.min(_OTHER))
            .collect()
        )
    new_source = when(neighbour == min_neighbour, node).otherwise(neighbour)
    return _with_min_neighbour(large_star, hubs).select(
        new_source.alias(_NODE), min_neighbour.alias(_OTHER)
    )


def connected_components(links: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Return each ``node`` linked to another, with its ``component``'s minimum node as the label."""
    oriented_edges = links.filter(col(src_col) != col(dst_col)).select(
        greatest(src_col, dst_col).alias(_NODE), least(src_col, dst_col).alias(_OTHER)
    )
    edges = materialize(oriented_edges.distinct(), "edges")
    while not _is_star_forest(edges):
        edges = materialize(_flatten(edges), "edges")
    roots = edges.select(col(_OTHER).alias(_NODE), _OTHER)
    return edges.union(roots).distinct().withColumnRenamed(_OTHER, "component")
