"""Final exact pass that finds all remaining links between components that share a bucket.

Documents in different components can only share shingles that occur in multiple components. Counting those shingles
per document gives an upper bound on similarity and prunes documents that only have boilerplate in common. The rest
are compared in bounded-size tiles, so pairs are never materialized as DataFrame rows. The first pass finds each
document's candidate components within its buckets. The second verifies the document against the full shingle sets
of those components' members.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightlens.frames import shuffle_join
from flightlens.llm.arrays import (
    iter_batch_slices,
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
)
from flightlens.llm.near_duplicates.candidates import find_unresolved_buckets
from flightlens.llm.near_duplicates.signatures import BATCH_BYTES, MinHash
from flightlens.storage.staging import checkpoint


def find_remaining_links(
    unresolved: DataFrame,
    sketches: DataFrame,
    texts: DataFrame,
    minhash: MinHash,
    tile_size: int,
) -> DataFrame:
    """Return pairs of a ``doc_id`` and the id of another component that contains a near duplicate of it."""
    candidates = checkpoint(
        _filter_by_shingle_overlap(unresolved, sketches, texts, minhash)
    )
    metadata = candidates.drop("shingles")

    members = checkpoint(
        shuffle_join(
            unresolved.select("bucket", "doc_id", "component_id"),
            metadata,
            ["doc_id"],
            "semi",
        )
    )
    sides = F.when(F.col("is_stray"), F.lit([True, False])).otherwise(F.lit([False]))
    entries = find_unresolved_buckets(members).select(
        "doc_id", "bucket", F.explode(sides), "strays", "size"
    )
    entries = entries.toDF("doc_id", "table", "is_row", "rows", "columns")
    matches = _compare_in_tiles(
        entries,
        metadata,
        tile_size,
        lambda tile: _find_candidate_components(tile, minhash),
    )

    probes = checkpoint(matches).select(
        "doc_id", F.col("partner").alias("table"), F.lit(True).alias("is_row")
    )
    both_sides = checkpoint(
        probes.union(candidates.select("doc_id", "component_id", F.lit(False)))
    )
    is_row = F.col("is_row")
    sizes = both_sides.groupBy("table").agg(
        F.count_if(is_row).alias("rows"), F.count_if(~is_row).alias("columns")
    )
    entries = shuffle_join(
        both_sides, checkpoint(sizes.where(F.col("rows") > 0)), ["table"]
    )
    return _compare_in_tiles(
        entries,
        candidates,
        tile_size,
        lambda tile: _find_linked_components(tile, minhash),
    )


def _filter_by_shingle_overlap(
    unresolved: DataFrame, sketches: DataFrame, texts: DataFrame, minhash: MinHash
) -> DataFrame:
    """Return documents in unresolved buckets, with their ``shingles``, whose ``n_shareable`` can meet the threshold."""

    @F.arrow_udf("array<bigint>")
    def compute_shingles(batch: pa.Array) -> pa.Array:
        sets = (
            hashes
            for part in iter_batch_slices(batch, BATCH_BYTES)
            for hashes in minhash.shingle_sets(batch[part])
        )
        return pa.array(
            [hashes.view(np.int64) for hashes in sets], pa.list_(pa.int64())
        )

    documents = shuffle_join(
        unresolved.select("doc_id", "component_id").distinct(), texts, ["doc_id"]
    )
    sets = checkpoint(
        documents.select(
            "doc_id", "component_id", compute_shingles("text").alias("shingles")
        )
    )
    postings = sets.select(
        "doc_id", "component_id", F.explode("shingles").alias("shingle")
    )
    flagged = postings.groupBy("shingle").agg(
        (F.min("component_id") < F.max("component_id")).alias("is_common")
    )
    common = shuffle_join(
        postings, checkpoint(flagged.where("is_common")), ["shingle"], "semi"
    )
    with_counts = shuffle_join(sketches, common.groupBy("doc_id").count(), ["doc_id"])
    with_bounds = with_counts.withColumn(
        "n_shareable", F.least("count", "n_shingles")
    ).drop("count")
    eligible = with_bounds.where(
        100 * F.col("n_shareable") >= minhash.percent * F.col("n_shingles")
    )
    return shuffle_join(eligible, sets, ["doc_id"]).where(
        F.size("shingles") == F.col("n_shingles")
    )


def _compare_in_tiles(
    entries: DataFrame,
    documents: DataFrame,
    tile_size: int,
    compare: Callable[[pa.Table], np.ndarray],
) -> DataFrame:
    """Split each ``table``, a ``rows`` by ``columns`` comparison matrix, into tiles and return the distinct matches.

    ``is_row`` marks which side of the comparison an entry is on. Most tiles are tiny, so they are passed to
    ``compare`` in batches.
    """

    def compare_tiles(tiles: pa.Table) -> pa.Table:
        matches = np.unique(compare(tiles.sort_by("tile").combine_chunks()), axis=1)
        return pa.table({"doc_id": matches[0], "partner": matches[1]})

    def count_blocks(size_col: str) -> Column:
        return F.ceil(F.col(size_col) / tile_size)

    def assign_tiles(side: str, other_side: str) -> Column:
        block = F.pmod(F.xxhash64("doc_id"), count_blocks(side))
        return F.transform(
            F.sequence(F.lit(0), count_blocks(other_side) - 1),
            lambda other_block: F.xxhash64(
                "table",
                *((block, other_block) if side == "rows" else (other_block, block))
            ),
        )

    tiles = F.when(F.col("is_row"), assign_tiles("rows", "columns")).otherwise(
        assign_tiles("columns", "rows")
    )
    checkpointed = checkpoint(entries)
    n_batches = 1 + (checkpointed.agg(F.sum(F.size(tiles))).first()[0] or 0) // (
        2 * tile_size
    )
    tiled = shuffle_join(checkpointed, documents, ["doc_id"]).withColumn(
        "tile", F.explode(tiles)
    )
    grouped = tiled.groupBy(F.pmod("tile", F.lit(n_batches)))
    return grouped.applyInArrow(
        compare_tiles, "doc_id bigint, partner bigint"
    ).distinct()


def _find_candidate_components(tiles: pa.Table, minhash: MinHash) -> np.ndarray:
    """For each candidate pair, return the document with the higher component id, and the lower component id."""
    rows, columns = _find_candidate_pairs(tiles, minhash)
    doc_ids = tiles["doc_id"].to_numpy()
    components = tiles["component_id"].to_numpy()
    doc_idx = np.where(components[rows] > components[columns], rows, columns)
    lower_ids, component_idx = np.unique(
        np.minimum(components[rows], components[columns]), return_inverse=True
    )
    component_idx, doc_idx = np.divmod(
        np.unique(component_idx * len(doc_ids) + doc_idx), len(doc_ids)
    )
    return np.array([doc_ids[doc_idx], lower_ids[component_idx]])


def _find_linked_components(tiles: pa.Table, minhash: MinHash) -> np.ndarray:
    """Return each row-side document with a verified link to a column-side candidate, and that candidate's component."""
    rows, columns = _find_candidate_pairs(tiles, minhash)
    sets = tiles["shingles"].chunk(0)
    sizes = tiles["n_shingles"].to_numpy()
    is_linked = np.zeros(len(tiles), bool)
    run_starts = np.flatnonzero(run_start_mask(rows))
    for row, candidates in zip(rows[run_starts], np.split(columns, run_starts[1:])):
        is_shared = pc.is_in(
            sets.take(candidates).flatten(), sets[row].values
        ).to_numpy(zero_copy_only=False)
        n_shared = np.add.reduceat(
            is_shared, lengths_to_offsets(sizes[candidates])[:-1]
        )
        is_linked[row] = minhash.reaches(n_shared, sizes[row], sizes[candidates]).any()
    return np.array(
        [tiles["doc_id"].to_numpy()[is_linked], tiles["table"].to_numpy()[is_linked]]
    )


def _find_candidate_pairs(
    tiles: pa.Table, minhash: MinHash
) -> tuple[np.ndarray, np.ndarray]:
    """Return indices of same-tile, cross-component pairs that pass the overlap bound and the sketch distance check."""
    components, sizes, n_shareable, tile_ids, is_row = (
        tiles[name].to_numpy()
        for name in ("component_id", "n_shingles", "n_shareable", "tile", "is_row")
    )
    rows, columns = np.flatnonzero(is_row), np.flatnonzero(~is_row)
    starts, ends = (
        np.searchsorted(tile_ids[columns], tile_ids[rows], side)
        for side in ("left", "right")
    )
    rows, columns = (
        np.repeat(rows, ends - starts),
        columns[concat_ranges(starts, ends - starts)],
    )
    passes_bound = minhash.reaches(
        np.minimum(n_shareable[rows], n_shareable[columns]), sizes[rows], sizes[columns]
    )
    rows, columns = (
        indices[passes_bound & (components[rows] != components[columns])]
        for indices in (rows, columns)
    )
    sketch_words = (
        tiles["sketch"]
        .chunk(0)
        .flatten()
        .to_numpy()
        .view(np.uint64)
        .reshape(len(tiles), -1)
        .T.copy()
    )
    hamming_distance = sum(
        np.bitwise_count(word[rows] ^ word[columns]).astype(np.int32)
        for word in sketch_words
    )
    is_candidate = hamming_distance <= minhash.most_differing_bits
    return rows[is_candidate], columns[is_candidate]
