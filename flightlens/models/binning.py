"""Prepare training data for tree models: bin every feature once and encode each row as one byte per feature."""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlens.models.matrices import as_matrix, to_double_array
from flightlens.primitives.medians import value_counts
from flightlens.primitives.ordered import OrderedWindow
from flightlens.storage.files import get_fs_and_path
from flightlens.storage.workspace import ensure_shared_folder

MAX_BINS = 256

_MAX_ROWS_PER_TASK = 2_000_000


def fit_bin_edges(
    train: DataFrame, features: Sequence[str], bins: int
) -> list[np.ndarray]:
    """Compute ascending edges that split each feature into at most ``bins`` right-inclusive bins.

    Low-cardinality features get one bin per distinct value. The others are split at exact quantiles over all rows.
    """
    if not 2 <= bins <= MAX_BINS:
        raise ValueError(f"A feature can have 2 to {MAX_BINS} bins, not {bins}")
    counts = value_counts(train, [], features).withColumn("one", F.lit(1))
    ranked = OrderedWindow(
        ["column_name"],
        ["value"],
        running={"upto": "weight"},
        totals={"flights": "weight", "values": "one"},
        following={"next_value": "value", "next_weight": "weight"},
    ).apply(counts)
    midranks = (
        F.col("upto") - F.col("weight") / 2,
        F.col("upto") + F.col("next_weight") / 2,
    )
    current_bin, next_bin = (
        F.floor(midrank * bins / F.col("flights")) for midrank in midranks
    )
    boundaries = ranked.where(
        F.col("next_value").isNotNull()
        & ((F.col("values") <= bins) | (next_bin > current_bin))
    )
    edge_rows = boundaries.select(
        "column_name", F.col("value") / 2 + F.col("next_value") / 2
    ).collect()
    return [
        np.sort(np.array([edge for name, edge in edge_rows if name == feature], float))
        for feature in features
    ]


def build_binned_blocks(
    train: DataFrame,
    features: Sequence[str],
    bin_edges: Sequence[np.ndarray],
    flag_columns: Sequence[str],
    num_partitions: int,
    block_size: int,
    sort_by: Sequence[str] = (),
) -> RDD:
    """Build an RDD of uint8 matrices, each holding up to ``block_size`` flights as columns.

    A matrix has one row of bin indices per feature, followed by one row per 0/1 column in ``flag_columns``.

    The order depends only on the data, so seeded resampling is reproducible across runs and after executor loss.
    With ``sort_by``, flights are clustered by those features, but partition boundaries may vary between runs.
    """
    width = len(features) + len(flag_columns)
    sort_indices = [list(features).index(name) for name in sort_by]

    def encode_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            flags = [
                batch[name].to_numpy(zero_copy_only=False) for name in flag_columns
            ]
            packed = pa.py_buffer(
                np.array(
                    [*bin_matrix(batch["values"], bin_edges), *flags], np.uint8
                ).T.tobytes()
            )
            records = pa.Array.from_buffers(
                pa.binary(width), len(batch), [None, packed]
            )
            yield pa.record_batch(
                {"ticket": batch["ticket"], "record": records.cast(pa.binary())}
            )

    def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packed = b"".join(
            b"".join(batch["record"].to_numpy(zero_copy_only=False))
            for batch in batches
        )
        flights = np.frombuffer(packed, np.uint8).reshape(-1, width)
        if sort_indices:
            flights = flights[np.lexsort(flights.T[sort_indices[::-1]])]
        for start in range(0, len(flights), block_size):
            yield pa.record_batch(
                {"block": [flights[start : start + block_size].T.copy().tobytes()]}
            )

    rows = train.select(
        F.xxhash64("flight_id").alias("ticket"),
        to_double_array(features).alias("values"),
        *flag_columns,
    )
    records = rows.mapInArrow(encode_rows, "ticket bigint, record binary")
    range_keys = [F.substring("record", index + 1, 1) for index in sort_indices]
    partitioned = (
        records.repartitionByRange(num_partitions, *range_keys, "ticket")
        if range_keys
        else records.repartition(num_partitions, "ticket")
    )
    blocks = partitioned.sortWithinPartitions("ticket", "record").mapInArrow(
        pack_blocks, "block binary"
    )
    return blocks.rdd.map(
        lambda row: np.frombuffer(row["block"], np.uint8).reshape(width, -1)
    )


def training_tasks(spark: SparkSession, num_rows: int, min_rows_per_task: int) -> int:
    """Return the number of tasks to split the training rows across.

    Every task sends its own statistics on each pass, so each gets roughly ``min_rows_per_task`` rows or more, even if
    that leaves cores idle.
    """
    parallelism = min(
        math.ceil(num_rows / min_rows_per_task), spark.sparkContext.defaultParallelism
    )
    return max(2, parallelism, math.ceil(num_rows / _MAX_ROWS_PER_TASK))


def persist_blocks(spark: SparkSession, blocks: RDD, durable: bool = True) -> RDD:
    """Lazily cache the blocks and, if ``durable``, checkpoint them to the shared folder."""
    blocks.persist(StorageLevel.MEMORY_AND_DISK_DESER)
    if durable:
        ensure_shared_folder(spark)
        blocks.checkpoint()
    return blocks


def unpersist_blocks(spark: SparkSession, blocks: RDD) -> None:
    """Unpersist the blocks and delete any checkpoint created by ``persist_blocks``."""
    blocks.unpersist()
    if checkpoint_path := blocks.getCheckpointFile():
        filesystem, fs_path = get_fs_and_path(spark, checkpoint_path)
        filesystem.delete(fs_path, True)


def bin_matrix(arrays: pa.Array, bin_edges: Sequence[np.ndarray]) -> np.ndarray:
    """Convert a batch of ``to_double_array`` values to a matrix with one row of bin indices per feature."""
    values = as_matrix(arrays)
    if np.isnan(values).any():
        raise ValueError("Trees need a value for every feature, but one is null or NaN")
    bins = [
        edges.searchsorted(feature_values)
        for edges, feature_values in zip(bin_edges, values)
    ]
    return np.array(bins, np.min_scalar_type(max(map(len, bin_edges))))
