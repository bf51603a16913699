"""Candidate pair generation from documents that share an LSH bucket.

A bucket is unresolved while its members span more than one connected component. Only pairs with at least one member
outside the bucket's largest component (flagged by ``is_stray``) can still change the result.

Aggregates are checkpointed before they are joined back. This leaves plain shuffle joins, so adaptive query execution
(AQE) can split the skewed partitions that occur when one bucket or document has very many rows.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightlens.frames import shuffle_join
from flightlens.llm.near_duplicates.signatures import MinHash
from flightlens.storage.staging import checkpoint


def prefix_filter_buckets(signatures: DataFrame, min_matching_bands: int) -> DataFrame:
    """Return prefix-filtered (``bucket``, ``doc_id``) rows.

    Any two documents that match in ``min_matching_bands`` bands still share a bucket. All documents rank their
    buckets in the same order, largest first, so the last bucket that such a pair shares has a rank of at least
    ``min_matching_bands`` for both. Lower ranks, where boilerplate makes unrelated documents collide, can be dropped.
    """
    members = signatures.select("doc_id", F.explode("buckets").alias("bucket"))
    bucket_sizes = checkpoint(
        members.groupBy("bucket").count().where(F.col("count") > 1)
    )
    size_rank = F.row_number().over(
        Window.partitionBy("doc_id").orderBy(F.desc("count"), "bucket")
    )
    ranked_df = shuffle_join(members, bucket_sizes, ["bucket"]).withColumn(
        "fullness", size_rank
    )
    return ranked_df.where(F.col("fullness") >= min_matching_bands).select(
        "bucket", "doc_id"
    )


def find_unresolved_buckets(members: DataFrame) -> DataFrame:
    """Return the ``members`` of buckets that span more than one component.

    Each row includes the bucket's ``size``, its largest component and that component's ``pivot`` document (``main``),
    and the number of members outside that component (``strays``).
    """
    component_stats = members.groupBy("bucket", "component_id").agg(
        F.count("*").alias("size"), F.min("doc_id").alias("pivot")
    )
    bucket_stats = component_stats.groupBy("bucket").agg(
        F.min_by(
            F.struct("component_id", "pivot"), F.struct(-F.col("size"), "pivot")
        ).alias("main"),
        F.sum("size").alias("size"),
        (F.sum("size") - F.max("size")).alias("strays"),
    )
    joined_df = shuffle_join(
        members, checkpoint(bucket_stats.where(F.col("strays") > 0)), ["bucket"]
    )
    is_outside_main = (F.col("component_id") != F.col("main.component_id")).alias(
        "is_stray"
    )
    return joined_df.select(
        "bucket", "doc_id", "component_id", is_outside_main, "main", "size", "strays"
    )


def build_pivot_pairs(
    unresolved_members: DataFrame, sketches: DataFrame, minhash: MinHash
) -> DataFrame:
    """Pair each ``is_stray`` document with the most frequent pivot across its buckets.

    Returns at most one pair per document, with both component ids. Pairs are filtered by sketch Hamming distance.
    """
    most_frequent_pivot = F.mode("main", deterministic=True).alias("main")
    pivots = (
        unresolved_members.where("is_stray")
        .groupBy("doc_id", "component_id")
        .agg(most_frequent_pivot)
    )
    pairs = pivots.select("doc_id", "component_id", "main.*").toDF(
        "doc_id", "own", "other", "partner"
    )
    pairs_with_sketches = join_pair_column(pairs, sketches, "sketch")
    xor_bit_counts = F.zip_with(
        "sketch",
        "partner_sketch",
        lambda left, right: F.bit_count(left.bitwiseXOR(right)),
    )
    hamming_distance = F.aggregate(xor_bit_counts, F.lit(0), lambda acc, x: acc + x)
    return pairs_with_sketches.where(
        hamming_distance <= minhash.most_differing_bits
    ).select(*pairs.columns)


def join_pair_column(pairs: DataFrame, source_df: DataFrame, column: str) -> DataFrame:
    """Join ``column`` from ``source_df`` onto each pair by ``doc_id``, and as ``partner_<column>`` by ``partner``."""
    lookup_df = source_df.select("doc_id", column)
    return shuffle_join(
        shuffle_join(pairs, lookup_df, ["doc_id"]),
        lookup_df.toDF("partner", f"partner_{column}"),
        ["partner"],
    )
