"""Document fingerprinting with closed syncmers, using only built-in Spark functions.

A k-mer (k consecutive UTF-8 bytes) is a closed syncmer if its first or last s-mer (s-byte substring) has the minimum
hash of all its s-mers. Selection depends only on the k-mer, so a passage yields the same anchors wherever it occurs.
About 2 in ``k - s + 1`` positions are anchors, and texts with a common substring of ``2k - s - 1`` bytes share at
least one anchor.
"""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightlens.frames import shuffle_join
from flightlens.llm.corpus import text_or_empty

K_MER_BYTES = 24
S_MER_BYTES = 4

_CHUNK_BYTES = 1024


def syncmer_anchors(
    documents: DataFrame,
    keys: Sequence[str] = ("doc_id",),
    k: int = K_MER_BYTES,
    s: int = S_MER_BYTES,
) -> DataFrame:
    """Return one row per closed syncmer with the ``keys``, its zero-based byte ``position`` and its hash ``anchor``.

    A text too short to guarantee a syncmer is also hashed whole as an anchor at position 0, so every input row has
    at least one anchor. Null text is treated as empty. Non-key columns are dropped.
    """
    if not 0 < s < k:
        raise ValueError(
            "The inner substring must be shorter than the k-mer, and not empty"
        )
    # Generate positions from short chunks so that row size and position arrays stay bounded for long texts.
    text_length = F.length("_bytes")
    chunk_start = F.col("_start")
    offset = F.col("_offset")
    chunks = (
        documents.select(*keys, text_or_empty().cast("binary").alias("_bytes"))
        .withColumn(
            "_start",
            F.explode(
                F.sequence(
                    F.lit(0), F.greatest(text_length - k, F.lit(0)), F.lit(_CHUNK_BYTES)
                )
            ),
        )
        .select(
            *keys,
            "_start",
            F.substring("_bytes", chunk_start + 1, _CHUNK_BYTES + k - 1).alias(
                "_chunk"
            ),
            (text_length >= 2 * k - s - 1).cast("int").alias("_first"),
        )
    )
    offsets = F.sequence("_first", F.greatest(F.length("_chunk") - k + 1, "_first"))
    smer_hashes = [
        F.hash(F.substring("_chunk", offset + shift, s)) for shift in range(k - s + 1)
    ]
    # Exploding a one-element array evaluates ``_edge`` once; the comparisons short-circuit at the first smaller hash.
    is_syncmer = reduce(
        and_,
        (F.col("_edge") <= smer_hash for smer_hash in smer_hashes[1:-1]),
        F.lit(True),
    )
    is_whole_text = offset == 0
    return (
        chunks.withColumn("_offset", F.explode(offsets))
        .withColumn(
            "_edge", F.explode(F.array(F.least(smer_hashes[0], smer_hashes[-1])))
        )
        .where(is_whole_text | is_syncmer)
        .select(
            *keys,
            F.greatest(chunk_start + offset - 1, F.lit(0)).alias("position"),
            F.xxhash64(
                F.substring("_chunk", offset, F.when(is_whole_text, 2 * k).otherwise(k))
            ).alias("anchor"),
        )
    )


def compute_fingerprints(
    documents: DataFrame,
    keys: Sequence[str] = ("doc_id",),
    k: int = K_MER_BYTES,
    s: int = S_MER_BYTES,
) -> DataFrame:
    """Return one row per distinct ``keys`` value with its ``fingerprint``: the sorted, distinct anchors of its text.

    Rows with equal keys, including null keys, are treated as one document, so duplicate rows have no effect.
    """
    anchors = syncmer_anchors(documents, keys, k, s)
    aggregated_df = anchors.groupBy(*keys).agg(
        F.collect_list("anchor").alias("fingerprint")
    )
    return aggregated_df.withColumn(
        "fingerprint", F.sort_array(F.array_distinct("fingerprint"))
    )


def jaccard_similarity(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity of two fingerprints, from 0 to 1."""
    intersection_size = F.size(F.array_intersect(left, right))
    return intersection_size / (F.size(left) + F.size(right) - intersection_size)


def align_document_pairs(
    documents: DataFrame, pairs: DataFrame, k: int = K_MER_BYTES, s: int = S_MER_BYTES
) -> DataFrame:
    """Find the matching regions of each (``left_id``, ``right_id``) document pair.

    Returns one row per pair and ``shift`` (right byte position minus left byte position), with the number of matching
    ``anchors`` and the range they span, ``left_start`` to ``left_end``. An anchor that repeats within a text is
    counted only at its first position.
    """
    first_positions = (
        syncmer_anchors(documents, k=k, s=s)
        .groupBy("doc_id", "anchor")
        .agg(F.min("position"))
    )
    distinct_pairs = pairs.select("left_id", "right_id").distinct()
    left_anchors = shuffle_join(
        distinct_pairs,
        first_positions.toDF("left_id", "anchor", "left_at"),
        ["left_id"],
    )
    matches = shuffle_join(
        left_anchors,
        first_positions.toDF("right_id", "anchor", "right_at"),
        ["right_id", "anchor"],
    )
    return matches.groupBy(
        "left_id", "right_id", (F.col("right_at") - F.col("left_at")).alias("shift")
    ).agg(
        F.count("*").alias("anchors"),
        F.min("left_at").alias("left_start"),
        (F.max("left_at") + k).alias("left_end"),
    )
