"""Distributed connected components for graphs of any size and topology."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlens.frames import shuffle_join
from flightlens.storage.staging import checkpoint


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Compute the connected components of a two-column edge list.

    Returns every ``doc_id`` that is connected to a smaller id, with the minimum reachable id as ``component_id``.

    Large-star and small-star steps alternate until the graph is a star forest, which takes a logarithmic number of
    iterations. Minimum neighbours come from checkpointed aggregates, so adaptive query execution can split the
    skewed partitions of high-degree nodes.
    """
    src, dst = edge_list.columns
    edges = checkpoint(
        _to_distinct_edges(edge_list.select(F.greatest(src, dst), F.least(src, dst)))
    )
    while not _is_star_forest(edges):
        parents = edges.groupBy(F.col("high").alias("low")).agg(
            F.min("low").alias("least")
        )
        edges_with_parent = shuffle_join(edges, checkpoint(parents), ["low"], "left")
        large_star_edges = checkpoint(
            _to_distinct_edges(
                edges_with_parent.select("high", F.least("low", "least"))
            )
        )
        min_neighbours = checkpoint(
            large_star_edges.groupBy("high").agg(F.min("low").alias("least"))
        )
        edges = checkpoint(
            _to_distinct_edges(
                shuffle_join(large_star_edges, min_neighbours, ["high"])
                .select("low", "least")
                .union(min_neighbours)
            )
        )
    return edges.toDF("doc_id", "component_id")


def propagate_labels(df: DataFrame, edges: DataFrame) -> DataFrame:
    """Update each row's ``component_id`` by following up to two edges towards smaller ids.

    This is a cheap approximation of connected components: rows with the same label are connected, but rows with
    different labels may be too.
    """
    src, dst = edges.columns
    parents = checkpoint(
        edges.groupBy(F.greatest(src, dst)).agg(F.min(F.least(src, dst)))
    )
    ancestors = shuffle_join(
        parents.toDF("component_id", "parent"),
        parents.toDF("parent", "further"),
        ["parent"],
        "left",
    )
    joined_df = shuffle_join(df, ancestors, ["component_id"], "left")
    return joined_df.withColumn(
        "component_id", F.coalesce("further", "parent", "component_id")
    ).select(*df.columns)


def _to_distinct_edges(pairs: DataFrame) -> DataFrame:
    return pairs.toDF("high", "low").where(F.col("high") != F.col("low")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.count("*").alias("links"), F.max("is_high").alias("is_high")
    )
    return degrees.where((F.col("links") > 1) & (F.col("is_high") == 1)).count() == 0
