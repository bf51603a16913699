"""Byte-level BPE tokenization using a global shuffle of distinct words.

Texts are split into pre-tokens, called words here. Each block of documents records the position of every word and
sends only its distinct words to their shards. A shard encodes each word once, regardless of how many documents
contain it. The token ids are joined back to the blocks and reassembled in position order. Decoding looks up ids in
a broadcast table of token bytes.
"""

from __future__ import annotations

import base64
import heapq
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlens.llm.arrays import (
    iter_batch_slices,
    to_binary_array,
    to_list_array,
    flatten_bytes,
    hash_spans,
    lengths_to_offsets,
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
from flightlens.llm.corpus import select_id_and_text, estimate_shard_count

# Pre-tokenization regex used with the public 50k rank files.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_SPLIT_BATCH_BYTES = 1 << 18
_ID_BYTES = 4


@dataclass(frozen=True)
class ByteVocabulary:
    """A mapping from token bytes to merge ranks, which are also the token ids, plus the pre-tokenization regex."""

    ranks: dict[bytes, int]
    pattern: str = SPLIT_PATTERN

    @classmethod
    def load(cls, path: str, pattern: str = SPLIT_PATTERN) -> ByteVocabulary:
        """Load a rank file with one base64-encoded token and its rank per line."""
        with open(path, "rb") as lines:
            entries = filter(None, map(bytes.split, lines))
            return cls(
                {base64.b64decode(token): int(rank) for token, rank in entries}, pattern
            )

    def encode_word(self, word: bytes) -> list[int]:
        """Encode a word by merging adjacent pairs, lowest rank first and leftmost on ties.

        A word that is already in the vocabulary is returned as a single token.
        """
        get_rank, size = self.ranks.get, len(word)
        if (word_rank := get_rank(word)) is not None:
            return [word_rank]
        part_end = list(range(1, size + 2))
        prev_start = list(range(-1, size))
        merge_heap = [
            (rank, i, i + 2)
            for i in range(size - 1)
            if (rank := get_rank(word[i : i + 2])) is not None
        ]
        heapq.heapify(merge_heap)
        while merge_heap:
            _, start, end = heapq.heappop(merge_heap)
            middle = part_end[start]
            if not middle or part_end[middle] != end:
                continue
            part_end[start], part_end[middle], prev_start[end] = end, 0, start
            if start and (rank := get_rank(word[prev_start[start] : end])) is not None:
                heapq.heappush(merge_heap, (rank, prev_start[start], end))
            if (
                end < size
                and (rank := get_rank(word[start : part_end[end]])) is not None
            ):
                heapq.heappush(merge_heap, (rank, start, part_end[end]))
        return [
            self.ranks[word[start:end]]
            for start, end in enumerate(part_end[:size])
            if end
        ]

    def token_table(self) -> pa.Array:
        """Return the token bytes indexed by token id, with null for unused ids."""
        id_to_token = dict(zip(self.ranks.values(), self.ranks))
        return pa.array(
            [id_to_token.get(token_id) for token_id in range(max(id_to_token) + 1)],
            pa.binary(),
        )


def encode_documents(
    documents: DataFrame,
    vocabulary: ByteVocabulary,
    block_bytes: int = 4 << 20,
    shard_bytes: int = 16 << 20,
) -> DataFrame:
    """Tokenize documents, returning one row of ``doc_id`` and token ``ids`` per input row.

    Special tokens are treated as ordinary text, and null or empty text produces no ids. Null and duplicate ``doc_id``
    values are preserved; other columns are dropped. A text longer than ``block_bytes`` gets its own block. There is
    at least one shard per ``shard_bytes`` of text.
    """
    texts = select_id_and_text(documents)
    sc = documents.sparkSession.sparkContext
    num_shards = max(
        estimate_shard_count(texts, shard_bytes), 4 * sc.defaultParallelism
    )
    broadcast_ranks = sc.broadcast(vocabulary.ranks)
    split_regex = regex.compile(vocabulary.pattern)

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block_id, payload in chain.from_iterable(map(rows_of, batches)):
            yield from build_message_table(
                (block_id, *request) for request in _partition_words_by_shard(payload)
            ).to_batches()

    def encode_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = ByteVocabulary(broadcast_ranks.value)
        for shard_id, shard_requests in groupby(
            chain.from_iterable(map(rows_of, batches)), itemgetter(1)
        ):
            cache = _WordEncodingCache(encoder)
            for block_id, _, payload in shard_requests:
                yield from build_message_table(
                    [(block_id, shard_id, cache.answer(payload))]
                ).to_batches()

    blocks = partition_into_blocks(
        texts,
        lambda batch: _pretokenize_block(batch, split_regex, num_shards),
        block_bytes,
    )
    requests = (
        blocks.mapInArrow(build_requests, MESSAGE_SCHEMA)
        .repartition("shard")
        .sortWithinPartitions("shard")
    )
    return join_shard_responses(
        blocks,
        requests.mapInArrow(encode_requests, MESSAGE_SCHEMA),
        _reassemble_documents,
        "doc_id bigint, ids array<int>",
    )


def decode_documents(encoded_df: DataFrame, vocabulary: ByteVocabulary) -> DataFrame:
    """Decode ``ids`` into a binary ``decoded`` column, which is null if the list is null or contains an unknown id.

    The token table is only vocabulary-sized, so each task looks ids up in a broadcast copy, preserving their order.
    """
    broadcast_tokens = encoded_df.sparkSession.sparkContext.broadcast(
        vocabulary.token_table()
    )

    @F.arrow_udf("binary")
    def decode_udf(ids: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _decode_token_ids(ids[i : i + 256], broadcast_tokens.value)
                for i in range(0, len(ids), 256)
            ]
        )

    return encoded_df.withColumn("decoded", decode_udf("ids"))


class _WordEncodingCache(dict):
    """Per-shard cache from words to their token ids as little-endian bytes. Words are encoded on a cache miss."""

    def __init__(self, vocabulary: ByteVocabulary):
        self._encode = vocabulary.encode_word

    def __missing__(self, word: bytes) -> bytes:
        self[word] = ids = b"".join(
            [token_id.to_bytes(_ID_BYTES, "little") for token_id in self._encode(word)]
        )
        return ids

    def answer(self, request: bytes) -> bytes:
        data, lengths = unpack(request)
        words = to_binary_array(data, lengths_to_offsets(lengths)).to_numpy(
            zero_copy_only=False
        )
        ids, offsets = flatten_bytes(
            pa.array([self[word] for word in words], pa.large_binary())
        )
        return pack(ids.view("<i4"), (np.diff(offsets) // _ID_BYTES).astype(np.int32))


def _pretokenize_block(
    batch: pa.RecordBatch, split_regex: regex.Pattern, num_shards: int
) -> bytes:
    """Dictionary-encode a block and pack its distinct words, their shard ids and each document's word indices."""
    chunks, word_counts = [], []
    for row_slice in iter_batch_slices(batch["text"], _SPLIT_BATCH_BYTES):
        words_per_doc = [
            split_regex.findall(text) for text in batch["text"][row_slice].to_pylist()
        ]
        word_counts += map(len, words_per_doc)
        chunks.append(pa.array(list(chain.from_iterable(words_per_doc)), pa.string()))
    dict_array = pa.concat_arrays(chunks).dictionary_encode()
    data, offsets = flatten_bytes(dict_array.dictionary)
    shard_ids = (
        hash_spans(data, offsets[:-1], np.diff(offsets)) % np.uint64(num_shards)
    ).astype(np.int32)
    # Give frequent words small indices, which compress well.
    word_indices = dict_array.indices.to_numpy()
    frequency_order = np.argsort(-np.bincount(word_indices), kind="stable")
    frequency_ranks = np.empty(len(frequency_order), np.int32)
    frequency_ranks[frequency_order] = np.arange(len(frequency_order))
    data, offsets = flatten_bytes(dict_array.dictionary.take(frequency_order))
    return pack(
        data,
        np.diff(offsets).astype(np.int32),
        shard_ids[frequency_order],
        frequency_ranks[word_indices],
        np.array(word_counts, np.int32),
        batch["doc_id"].fill_null(0).to_numpy(),
        batch["doc_id"].is_null().to_numpy(zero_copy_only=False),
    )


def _partition_words_by_shard(payload: bytes) -> Iterator[tuple[int, bytes]]:
    data, lengths, shard_ids, *_ = unpack(payload)
    order = np.argsort(shard_ids, kind="stable")
    data, offsets = flatten_bytes(
        to_binary_array(data, lengths_to_offsets(lengths)).take(order)
    )
    for shard_id, word_slice in iter_shard_slices(shard_ids[order]):
        yield shard_id, pack(
            data[offsets[word_slice.start] : offsets[word_slice.stop]],
            lengths[order[word_slice]],
        )


def _reassemble_documents(_: int, payload: bytes, answers: list[bytes]) -> pa.Table:
    _, _, shard_ids, word_indices, word_counts, doc_ids, null_id_mask = unpack(payload)
    empty = np.empty(0, np.int32)
    ids, lengths = map(np.concatenate, zip((empty, empty), *map(unpack, answers)))
    response_indices = np.empty(len(shard_ids), np.int32)
    response_indices[np.argsort(shard_ids, kind="stable")] = np.arange(len(shard_ids))
    ids_per_word = to_list_array(ids, lengths_to_offsets(lengths)).take(
        response_indices[word_indices]
    )
    ids_per_doc = to_list_array(
        ids_per_word.values,
        ids_per_word.offsets.to_numpy()[lengths_to_offsets(word_counts)],
    )
    return pa.table(
        {"doc_id": pa.array(doc_ids, mask=null_id_mask), "ids": ids_per_doc}
    )


def _decode_token_ids(id_lists: pa.Array, token_table: pa.Array) -> pa.Array:
    ids = id_lists.flatten().fill_null(-1).to_numpy()
    token_bytes = token_table.take(
        pa.array(ids, mask=(ids < 0) | (ids >= len(token_table)))
    )
    row_offsets = lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
    unknown_positions = np.flatnonzero(
        token_bytes.is_null().to_numpy(zero_copy_only=False)
    )
    invalid_mask = id_lists.is_null().to_numpy(zero_copy_only=False) | (
        np.diff(np.searchsorted(unknown_positions, row_offsets)) > 0
    )
    data, offsets = flatten_bytes(token_bytes)
    return (
        to_binary_array(data, offsets[row_offsets])
        .take(pa.array(np.arange(len(id_lists)), mask=invalid_mask))
        .cast(pa.binary())
    )
