"""Block-based shuffle joins between the words or passages of documents and corpus-wide data.

Shuffling one row per word costs several times the size of the corpus. Instead, documents are grouped into blocks of
a few megabytes. Each block sends each shard one compressed request with its distinct keys for that shard, the shard
returns one response row, and a cogroup joins the responses back to the block. This limits skew: however frequent a
key is, its shard receives it at most once per block.
"""

import struct
from collections.abc import Callable, Iterable, Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from flightlens.llm.arrays import iter_batch_slices, run_start_mask

MESSAGE_SCHEMA = "block bigint, shard int, payload binary"

# Per-array header: dtype code and length.
_HEADER_FORMAT = "<cQ"


def pack(*arrays: np.ndarray) -> bytes:
    """Serialize and compress 1-D arrays. A byte shuffle groups bytes by significance so small values compress well."""
    array_headers = [
        struct.pack(_HEADER_FORMAT, array.dtype.char.encode(), len(array))
        for array in arrays
    ]
    header = bytes([len(arrays)]) + b"".join(array_headers)
    compressor = zstandard.ZstdCompressor().compressobj(
        len(header) + sum(array.nbytes for array in arrays)
    )
    chunks = [compressor.compress(header)]
    for array in arrays:
        byte_planes = (
            np.ascontiguousarray(array).view(np.uint8).reshape(-1, array.itemsize).T
        )
        chunks += [
            compressor.compress(byte_planes.tobytes()),
            compressor.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK),
        ]
    return b"".join([*chunks, compressor.flush()])


def unpack(payload: bytes) -> list[np.ndarray]:
    """Decompress and deserialize the arrays in a payload created by ``pack``."""
    raw = zstandard.decompress(payload)
    offset = 1 + raw[0] * struct.calcsize(_HEADER_FORMAT)
    arrays = []
    for type_code, length in struct.iter_unpack(_HEADER_FORMAT, raw[1:offset]):
        dtype = np.dtype(type_code.decode())
        byte_planes = np.frombuffer(
            raw, np.uint8, length * dtype.itemsize, offset
        ).reshape(dtype.itemsize, length)
        arrays.append(byte_planes.T.ravel().view(dtype))
        offset += byte_planes.size
    return arrays


def partition_into_blocks(
    documents: DataFrame,
    build_payload: Callable[[pa.RecordBatch], bytes],
    block_bytes: int,
) -> DataFrame:
    """Group documents into (``block``, ``payload``) rows, partitioned by block.

    ``build_payload`` serializes the rows of one block. ``documents`` must have ``doc_id`` and a non-null ``text``.
    Rows are sorted first, so a task retried after executor loss produces the same blocks. The block id is a hash of
    the partition id, the block's index within the partition and its payload.
    """

    def build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch[row_slice]
            for batch in batches
            for row_slice in iter_batch_slices(batch["text"], block_bytes)
        )
        for index, chunk in enumerate(chunks):
            payload = build_payload(chunk)
            block_hash = blake2b(
                payload,
                digest_size=8,
                salt=struct.pack("<qq", TaskContext.get().partitionId(), index),
            )
            block_id = pa.array(struct.unpack("<q", block_hash.digest()), pa.int64())
            yield pa.record_batch(
                {"block": block_id, "payload": pa.array([payload], pa.binary())}
            )

    sorted_df = documents.sortWithinPartitions("doc_id", "text")
    return sorted_df.mapInArrow(
        build_blocks, "block bigint, payload binary"
    ).repartition("block")


def iter_shard_slices(shard_ids: np.ndarray) -> Iterator[tuple[int, slice]]:
    """Iterate over (shard id, slice) for each run of equal values in a sorted array of shard ids."""
    bounds = [*np.flatnonzero(run_start_mask(shard_ids)).tolist(), len(shard_ids)]
    return (
        (int(shard_ids[start]), slice(start, stop))
        for start, stop in zip(bounds, bounds[1:])
    )


def build_message_table(rows: Iterable[tuple[int, int, bytes]]) -> pa.Table:
    """Build an Arrow table matching ``MESSAGE_SCHEMA`` from (block, shard, payload) tuples."""
    schema = pa.schema(
        {"block": pa.int64(), "shard": pa.int32(), "payload": pa.binary()}
    )
    return pa.table(list(zip(*rows)) or [[], [], []], schema=schema)


def rows_of(table: pa.Table | pa.RecordBatch) -> Iterator[tuple]:
    """Lazily convert block or message rows to Python tuples."""
    return (tuple(value.as_py() for value in row) for row in zip(*table.columns))


def join_shard_responses(
    blocks: DataFrame,
    responses: DataFrame,
    merge_fn: Callable[[int, bytes, list[bytes]], pa.Table],
    schema: StructType | str,
) -> DataFrame:
    """Cogroup blocks with responses and call ``merge_fn`` with each block's id, payload and responses in shard order."""

    def merge_block(block: pa.Table, block_responses: pa.Table) -> pa.Table:
        if len(block) != 1:
            raise RuntimeError(
                "The documents changed while they were read; store them before this step"
            )
        return merge_fn(
            *next(rows_of(block)),
            block_responses.sort_by("shard")["payload"].to_pylist()
        )

    # The responses share lineage with the blocks, so alias their columns to avoid ambiguous references.
    aliased_responses = responses.toDF("addressee", "shard", "payload")
    return (
        blocks.groupBy("block")
        .cogroup(aliased_responses.groupBy("addressee"))
        .applyInArrow(merge_block, schema)
    )
