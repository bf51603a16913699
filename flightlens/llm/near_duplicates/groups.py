"""Near-duplicate grouping and deduplication.

Documents with identical shingle sets are linked up front, and only one representative is processed further. Cheap
pivot rounds then test one candidate per document, which merges large groups without enumerating their pairs. A final
exhaustive round covers every pair that shares a bucket but still spans two components, so no edge that could change
a group is missed.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlens.frames import all_columns, shuffle_join
from flightlens.llm.arrays import iter_batch_slices
from flightlens.llm.corpus import select_id_and_text, unique_column_name
from flightlens.llm.near_duplicates import candidates
from flightlens.llm.near_duplicates.components import (
    connected_components,
    propagate_labels,
)
from flightlens.llm.near_duplicates.remainder import find_remaining_links
from flightlens.llm.near_duplicates.signatures import (
    BATCH_BYTES,
    SIGNATURE_SCHEMA,
    MinHash,
)
from flightlens.primitives.lookup import Lookup
from flightlens.storage.staging import checkpoint, stage

# Approximate per-row cost of a pivot round, in sketch comparisons. Pivot rounds continue while they halve the
# remaining comparisons and the final round would cost more.
_COMPARISONS_PER_ROW = 200


def find_near_duplicate_groups(
    documents: DataFrame, minhash: MinHash = MinHash(), tile_size: int = 256
) -> DataFrame:
    """Group near duplicates, returning ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    ``component_id`` is the smallest id in the connected component, and the document with that id is kept. Text is
    split on ASCII whitespace and only A-Z is lowercased. Text that is null or has no words has an empty shingle set
    and no edges. Rows with a null id have no edges or component and are kept. Rows that share an id are treated as
    one document, which can match on any of their texts. Other columns are dropped.
    """

    @F.arrow_udf(SIGNATURE_SCHEMA)
    def signature_udf(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                minhash.sign(texts[row_slice])
                for row_slice in iter_batch_slices(texts, BATCH_BYTES)
            ]
        )

    texts = select_id_and_text(documents)
    signatures = stage(
        texts.select("doc_id", signature_udf("text").alias("signature")).select(
            "doc_id", "signature.*"
        )
    )
    valid_signatures = signatures.where(
        F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)
    )
    components = _compute_components(valid_signatures, texts, minhash, tile_size)
    joined_df = shuffle_join(
        signatures.select("doc_id", "n_shingles"), components, ["doc_id"], "left"
    )
    labeled_df = joined_df.withColumn(
        "component_id", F.coalesce("component_id", "doc_id")
    )
    return labeled_df.withColumn(
        "kept", F.col("doc_id").eqNullSafe(F.col("component_id"))
    )


def drop_near_duplicates(
    documents: DataFrame, minhash: MinHash = MinHash()
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group, with all its columns unchanged.

    If several rows share a kept id, one row with the smallest text is kept. All rows with a null id are kept.
    """
    groups = find_near_duplicate_groups(documents, minhash).where(
        F.col("doc_id").isNotNull()
    )
    duplicate_ids = (
        groups.groupBy("doc_id", "kept")
        .count()
        .where(~F.col("kept") | (F.col("count") > 1))
    )
    duplicate_lookup = Lookup.build(duplicate_ids.drop("count"), ["doc_id"])
    row_col = unique_column_name(documents, "row")
    repeated_id_groups = (
        duplicate_lookup.where(F.col("kept"))
        .attach(documents, "semi")
        .groupBy("doc_id")
    )
    deduplicated_df = repeated_id_groups.agg(
        F.min_by(F.struct(*all_columns(documents)), F.struct("text")).alias(row_col)
    ).select(f"{row_col}.*")
    return duplicate_lookup.attach(documents, "anti").unionByName(deduplicated_df)


def _compute_components(
    signatures: DataFrame, texts: DataFrame, minhash: MinHash, tile_size: int
) -> DataFrame:
    digest_id_ranges = signatures.groupBy("digest").agg(
        F.min("doc_id").alias("first"), F.max("doc_id").alias("last")
    )
    duplicate_digests = checkpoint(
        digest_id_ranges.where(F.col("first") < F.col("last"))
    )
    docs_with_first_id = shuffle_join(
        signatures.select("doc_id", "digest"), duplicate_digests, ["digest"]
    )
    exact_duplicates = checkpoint(
        docs_with_first_id.where(F.col("doc_id") > F.col("first"))
    )
    distinct_signatures = shuffle_join(
        signatures, exact_duplicates, ["doc_id", "digest"], "anti"
    )

    members = checkpoint(
        candidates.prefix_filter_buckets(distinct_signatures, minhash.agreeing_bands)
    )
    candidate_lookup = Lookup.build(members.select("doc_id").distinct(), ["doc_id"])
    sketches = stage(
        candidate_lookup.attach(
            signatures.select("doc_id", "n_shingles", "sketch"), "semi"
        )
    )
    texts = stage(candidate_lookup.attach(texts, "semi"))

    edges = exact_duplicates.select("doc_id", "first")
    members = members.withColumn("component_id", F.col("doc_id"))
    prev_comparisons = None
    while True:
        unresolved_members = checkpoint(candidates.find_unresolved_buckets(members))
        # Compute an upper bound on the number of comparisons that the final round would make.
        num_rows, comparisons = unresolved_members.agg(
            F.count("*"), F.sum(F.col("strays").cast("double"))
        ).first()
        if not num_rows:
            return connected_components(edges)
        if prev_comparisons and (
            comparisons <= _COMPARISONS_PER_ROW * num_rows
            or comparisons > prev_comparisons / 2
        ):
            return connected_components(
                edges.union(
                    find_remaining_links(
                        unresolved_members, sketches, texts, minhash, tile_size
                    )
                )
            )
        new_edges = checkpoint(
            _verify_candidate_pairs(
                candidates.build_pivot_pairs(unresolved_members, sketches, minhash),
                texts,
                minhash,
            )
        )
        edges = edges.union(new_edges)
        prev_comparisons = comparisons
        members = checkpoint(
            propagate_labels(
                unresolved_members.select("bucket", "doc_id", "component_id"), new_edges
            )
        )


def _verify_candidate_pairs(
    pairs: DataFrame, texts: DataFrame, minhash: MinHash
) -> DataFrame:
    """Return the two component ids of each pair whose full shingle sets meet the similarity threshold."""

    @F.arrow_udf("boolean")
    def is_near_duplicate(left: pa.Array, right: pa.Array) -> pa.Array:
        longer_texts = pc.if_else(
            pc.less(pc.binary_length(left), pc.binary_length(right)), right, left
        )
        row_slices = iter_batch_slices(longer_texts, BATCH_BYTES)
        return pa.array(
            np.concatenate(
                [
                    minhash.linked(left[row_slice], right[row_slice])
                    for row_slice in row_slices
                ]
            )
        )

    pairs_with_texts = candidates.join_pair_column(pairs, texts, "text")
    return pairs_with_texts.where(is_near_duplicate("text", "partner_text")).select(
        "own", "other"
    )
