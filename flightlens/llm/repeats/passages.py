"""Exact substring deduplication: find every byte in a window that also occurs in a document with a smaller id.

Blocks of documents send two rounds of requests to the shards. The first round compares hashes only, to find the
anchors (minimizers) that occur in multiple documents. It is only a prefilter, so a hash collision just adds work.
The second round shuffles the segments with those anchors to the shard that owns the anchor. There, a suffix array
groups identical windows, and the one with the smallest document id is kept. The windows of a hot anchor are
partitioned individually, so frequently repeated passages do not skew shard sizes.
"""

from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from flightlens.frames import all_columns, require_columns
from flightlens.llm.arrays import (
    to_binary_array,
    to_list_array,
    flatten_bytes,
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
    find_true_runs,
)
from flightlens.llm.blocks import (
    MESSAGE_SCHEMA,
    partition_into_blocks,
    join_shard_responses,
    build_message_table,
    pack,
    rows_of,
    iter_shard_slices,
    unpack,
)
from flightlens.llm.corpus import (
    estimate_shard_count,
    text_or_empty,
    unique_column_name,
    with_text,
)
from flightlens.llm.repeats.segments import Segments
from flightlens.llm.repeats.suffix_array import KEY_BYTES, SuffixSorter

WINDOW_BYTES = 50

_RESULT_SCHEMA = "doc_id bigint, n_bytes bigint, spans array<struct<start: bigint, end: bigint>>, kept binary"
_ALONE, _SHARED, _CROWDED = range(3)
_NULL_ID_SENTINEL = np.iinfo(np.int64).max


def find_repeated_passages(
    documents: DataFrame,
    window: int = WINDOW_BYTES,
    block_bytes: int = 4 << 20,
    shard_bytes: int = 4 << 20,
    crowded_above: int = 20_000,
    whole_characters: bool = False,
    carry: str | None = None,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, the maximal repeated byte ``spans`` and the ``kept`` bytes for each input row.

    A byte is repeated if it is part of ``window`` consecutive UTF-8 bytes that also occur in a document with a
    smaller id. Null text is treated as empty, and texts shorter than the window are kept in full. Rows with the same
    id are not deduplicated against each other, and a null id sorts last. Other columns are dropped, except the
    passthrough column named by ``carry``. A text longer than ``block_bytes`` gets its own block, and there is one
    shard per ``shard_bytes`` of text. With ``whole_characters``, spans are extended to UTF-8 character boundaries.
    """
    if window < KEY_BYTES:
        raise ValueError(f"The window must have at least {KEY_BYTES} bytes")
    require_columns(documents, ["doc_id", "text"], "documents")
    passthrough_cols = [carry] if carry else []
    input_df = documents.select(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        text_or_empty().alias("text"),
        *passthrough_cols,
    )
    num_shards = max(
        estimate_shard_count(input_df, shard_bytes),
        2 * documents.sparkSession.sparkContext.defaultParallelism,
    )
    schema = StructType(
        [
            *StructType.fromDDL(_RESULT_SCHEMA),
            *input_df.select(*passthrough_cols).schema,
        ]
    )

    def build_anchor_requests(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block_id, payload in chain.from_iterable(map(rows_of, batches)):
            yield from build_message_table(
                (block_id, *request)
                for request in _BlockDeduplicator(payload, window).anchors(num_shards)
            ).to_batches()

    def build_segment_requests(
        block_id: int, payload: bytes, responses: list[bytes]
    ) -> pa.Table:
        return build_message_table(
            (block_id, *request)
            for request in _BlockDeduplicator(payload, window).shared_segments(
                responses, num_shards
            )
        )

    def deduplicate_block(_: int, payload: bytes, responses: list[bytes]) -> pa.Table:
        return _BlockDeduplicator(payload, window).cut(responses, whole_characters)

    blocks = partition_into_blocks(input_df, _serialize_rows, block_bytes)
    anchor_statuses = _process_shard_requests(
        blocks.mapInArrow(build_anchor_requests, MESSAGE_SCHEMA),
        lambda requests: _compute_anchor_statuses(requests, crowded_above),
    )
    duplicate_flags = _process_shard_requests(
        join_shard_responses(
            blocks, anchor_statuses, build_segment_requests, MESSAGE_SCHEMA
        ),
        lambda requests: _flag_duplicate_windows(requests, window),
    )
    return join_shard_responses(blocks, duplicate_flags, deduplicate_block, schema)


def remove_repeated_passages(
    documents: DataFrame, window: int = WINDOW_BYTES
) -> DataFrame:
    """Remove the passages found by ``find_repeated_passages`` from each document, preserving all columns.

    Partially matched characters are removed in full. A document is dropped if text was removed from it and only
    whitespace remains. Null and empty texts are left unchanged.
    """
    # Pass the other columns through in a struct, reusing its text field as a flag for null text.
    row = F.struct(*all_columns(documents)).withField("text", F.col("text").isNull())
    input_df = documents.select("doc_id", "text", row.alias("row"))
    passages_df = find_repeated_passages(
        input_df, window, whole_characters=True, carry="row"
    )
    kept_text_col = unique_column_name(documents, "left")
    unchanged_col = unique_column_name(documents, "untouched")
    deduplicated_df = passages_df.select(
        "row.*",
        F.col("kept").cast("string").alias(kept_text_col),
        (F.size("spans") == 0).alias(unchanged_col),
    )
    filtered_df = deduplicated_df.where(
        F.col(unchanged_col) | F.col(kept_text_col).rlike(r"\S")
    )
    return with_text(filtered_df, F.when(~F.col("text"), F.col(kept_text_col))).drop(
        kept_text_col, unchanged_col
    )


class _BlockDeduplicator:
    """Builds one block's requests for both rounds and removes its repeated spans based on the responses."""

    def __init__(self, payload: bytes, window: int):
        self._rows = pa.ipc.open_stream(payload).read_next_batch()
        self._window = window
        self._data, self._offsets = flatten_bytes(self._rows["text"])
        self._ids = self._rows["doc_id"].fill_null(_NULL_ID_SENTINEL).to_numpy()

    def anchors(self, num_shards: int) -> Iterator[tuple[int, bytes]]:
        """Yield each shard's distinct anchors, weighted by segment count, or by 1 if only one document has them."""
        segments, keys = self._by_anchor(num_shards)
        group_starts = np.flatnonzero(run_start_mask(keys))
        doc_ids = self._owner_at(segments.starts)
        in_multiple_docs = np.minimum.reduceat(
            doc_ids, group_starts
        ) < np.maximum.reduceat(doc_ids, group_starts)
        weights = np.where(
            in_multiple_docs, np.diff(group_starts, append=len(keys)), 1
        ).astype(np.int32)
        for shard, shard_slice in iter_shard_slices(keys[group_starts] >> 32):
            yield shard, pack(
                np.diff(
                    keys[group_starts[shard_slice]].astype(np.uint32),
                    prepend=np.uint32(0),
                ),
                weights[shard_slice],
            )

    def shared_segments(
        self, responses: list[bytes], num_shards: int
    ) -> Iterator[tuple[int, bytes]]:
        """Yield each shard's segments with shared anchors, plus a metadata message of their positions for this block.

        Identical segments are deduplicated locally: only the one with the smallest document id is sent.
        """
        segments, keys = self._by_anchor(num_shards)
        statuses = _concat_responses(responses, np.uint8)[
            np.cumsum(run_start_mask(keys)) - 1
        ]
        shared_idx = np.flatnonzero(statuses != _ALONE)
        shared_idx = shared_idx[
            np.argsort(self._owner_at(segments.starts[shared_idx]), kind="stable")
        ]
        segments = segments.take(shared_idx)
        is_hot = statuses[shared_idx] == _CROWDED
        content_ids = (
            segments.texts(self._data, self._window)
            .dictionary_encode()
            .indices.to_numpy()
        )
        original_idx = np.unique(content_ids, return_index=True)[1][content_ids]
        is_copy = original_idx != np.arange(len(content_ids))

        hot_windows = segments.take(~is_copy & is_hot).single_windows(
            self._data, self._window
        )
        outgoing = Segments.concatenate(
            [segments.take(~is_copy & ~is_hot), hot_windows]
        )
        outgoing = outgoing.take(
            np.lexsort(
                (outgoing.starts, _shard_for_anchors(outgoing.anchors, num_shards))
            )
        )
        copies = segments.take(is_copy)
        metadata = (
            outgoing.starts,
            outgoing.windows,
            copies.starts,
            copies.windows,
            segments.starts[original_idx[is_copy]],
        )
        yield -1 - int(self._ids[0]) % num_shards, pack(
            *(column.astype(np.int32) for column in metadata)
        )
        (data, offsets), doc_ids = flatten_bytes(
            outgoing.texts(self._data, self._window)
        ), self._owner_at(outgoing.starts)
        for shard, shard_slice in iter_shard_slices(
            _shard_for_anchors(outgoing.anchors, num_shards)
        ):
            text = data[offsets[shard_slice.start] : offsets[shard_slice.stop]]
            yield shard, pack(
                text,
                outgoing.windows[shard_slice].astype(np.int32),
                doc_ids[shard_slice],
            )

    def cut(self, responses: list[bytes], whole_characters: bool) -> pa.Table:
        """Build the block's result rows from its metadata message and the shards' per-window duplicate flags."""
        starts, window_counts, copy_starts, copy_window_counts, original_starts = (
            unpack(responses[0])
        )
        is_repeated = np.zeros(len(self._data), bool)
        is_repeated[concat_ranges(starts, window_counts)] = _concat_responses(
            responses[1:], bool
        )
        in_later_doc = np.repeat(
            self._owner_at(copy_starts) > self._owner_at(original_starts),
            copy_window_counts,
        )
        is_repeated[concat_ranges(copy_starts, copy_window_counts)] = (
            in_later_doc
            | is_repeated[concat_ranges(original_starts, copy_window_counts)]
        )

        starts, ends = find_true_runs(is_repeated)
        ends = ends + self._window - 1
        row_idx = np.searchsorted(self._offsets, starts, "right") - 1
        if whole_characters:
            is_continuation = np.append(self._data & 0xC0 == 0x80, False)
            is_continuation[self._offsets] = False
            while is_continuation[starts].any() or is_continuation[ends].any():
                starts = starts - is_continuation[starts]
                ends = ends + is_continuation[ends]
        is_span_start = run_start_mask(row_idx)
        is_span_start[1:] |= starts[1:] > ends[:-1]
        starts = starts[is_span_start]
        ends = ends[np.roll(is_span_start, -1)]
        row_idx = row_idx[is_span_start]
        run_lengths = np.diff(
            np.c_[starts, ends].ravel(), prepend=0, append=len(self._data)
        )
        kept_bytes = self._data[
            np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)
        ]
        span_offsets = np.searchsorted(row_idx, np.arange(len(self._offsets)))
        spans = pa.StructArray.from_arrays(
            [starts - self._offsets[row_idx], ends - self._offsets[row_idx]],
            ["start", "end"],
        )
        result = {
            "doc_id": self._rows["doc_id"],
            "n_bytes": np.diff(self._offsets),
            "spans": to_list_array(spans, span_offsets),
            "kept": to_binary_array(
                kept_bytes,
                self._offsets - lengths_to_offsets(ends - starts)[span_offsets],
            ).cast(pa.binary()),
        }
        return pa.table(
            result | dict(zip(self._rows.column_names[2:], self._rows.columns[2:]))
        )

    def _by_anchor(self, num_shards: int) -> tuple[Segments, np.ndarray]:
        """Return the segments and their keys, sorted by key: the anchor's shard, then the low 32 bits of its hash."""
        segments = Segments.find(self._data, self._offsets, self._window)
        keys = _shard_for_anchors(
            segments.anchors, num_shards
        ) << 32 | segments.anchors.astype(np.uint32)
        order = keys.argsort()
        return segments.take(order), keys[order]

    def _owner_at(self, positions: np.ndarray) -> np.ndarray:
        return self._ids[np.searchsorted(self._offsets, positions, "right") - 1]


def _compute_anchor_statuses(
    requests: list[list[np.ndarray]], crowded_above: int
) -> list[np.ndarray]:
    """Handle round one for a shard: classify each anchor as single-document, shared or hot."""
    keys = np.concatenate(
        [np.cumsum(deltas, dtype=np.uint32) for deltas, _ in requests]
    )
    anchor_ids = np.unique(keys, return_inverse=True)[1]
    totals = np.bincount(
        anchor_ids, np.concatenate([weights for _, weights in requests])
    )[anchor_ids]
    statuses = np.select(
        [totals <= 1, totals <= crowded_above], [_ALONE, _SHARED], _CROWDED
    ).astype(np.uint8)
    return np.split(statuses, np.cumsum([len(deltas) for deltas, _ in requests])[:-1])


def _flag_duplicate_windows(
    requests: list[list[np.ndarray]], window: int
) -> list[np.ndarray]:
    """Handle round two for a shard: flag each window that also occurs in a document with a smaller id."""
    text, window_counts, doc_ids = map(np.concatenate, zip(*requests))
    offsets = lengths_to_offsets(window_counts + window - 1)
    segment_idx = np.repeat(
        np.arange(len(window_counts), dtype=np.int32), np.diff(offsets)
    )
    starts = concat_ranges(offsets[:-1], window_counts)
    sorter = SuffixSorter(text)
    is_repeated = np.zeros(len(text), bool)
    for suffixes in sorter.sorted_buckets(starts):
        group_starts = np.flatnonzero(
            np.r_[True, ~sorter.same_prefix(suffixes[:-1], suffixes[1:], window)]
        )
        suffix_doc_ids = doc_ids[segment_idx[suffixes]]
        is_repeated[suffixes] = suffix_doc_ids > np.repeat(
            np.minimum.reduceat(suffix_doc_ids, group_starts),
            np.diff(group_starts, append=len(suffix_doc_ids)),
        )
    return np.split(
        is_repeated[starts], np.cumsum([counts.sum() for _, counts, _ in requests])[:-1]
    )


def _process_shard_requests(
    requests: DataFrame, handler: Callable[[list[list[np.ndarray]]], list[np.ndarray]]
) -> DataFrame:
    """Apply ``handler`` to each shard's requests. Metadata messages (negative shard ids) pass through unchanged."""

    def process_shard(shard_requests: pa.Table) -> pa.Table:
        if shard_requests["shard"][0].as_py() < 0:
            return shard_requests
        responses = handler(
            [unpack(payload.as_py()) for payload in shard_requests["payload"]]
        )
        return shard_requests.set_column(
            2, "payload", pa.array(map(pack, responses), pa.binary())
        )

    return requests.groupBy("shard").applyInArrow(process_shard, MESSAGE_SCHEMA)


def _serialize_rows(rows: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, rows.schema, options=options) as writer:
        writer.write_batch(rows)
    return sink.getvalue().to_pybytes()


def _concat_responses(responses: list[bytes], dtype: type) -> np.ndarray:
    return np.concatenate(
        [np.empty(0, dtype), *(unpack(response)[0] for response in responses)]
    )


def _shard_for_anchors(anchors: np.ndarray, num_shards: int) -> np.ndarray:
    return (anchors >> 32).astype(np.int64) % num_shards
