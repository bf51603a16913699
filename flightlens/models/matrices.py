"""Conversion of numeric columns to NumPy matrices on executors. Matrices are transposed, with shape (columns, rows)."""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyarrow import parquet
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightlens.storage.workspace import create_scratch_path

# Each block is a large binary value, so Parquet must be able to close a page or row group after any row.
_BLOCK_WRITE_OPTIONS = {
    "parquet.block.size": 8 * 1024 * 1024,
    "parquet.page.size.row.check.min": 1,
    "parquet.enable.dictionary": False,
}


def to_double_array(columns: Sequence[str]) -> Column:
    """Pack the columns into an array of doubles, which Spark transfers to Python twice as fast as separate columns."""
    return F.array(*(F.col(name).cast("double") for name in columns))


def as_matrix(arrays: pa.Array) -> np.ndarray:
    """Convert a batch of ``to_double_array`` values to a matrix. Nulls become NaN."""
    return arrays.flatten().to_numpy(zero_copy_only=False).reshape(len(arrays), -1).T


def stage_blocks(df: DataFrame) -> DataFrame:
    """Write numeric columns to scratch storage as compressed blocks of rows, for use by multi-pass algorithms.

    Serializing individual values to Python costs several times as much as the computation in a pass. Staging incurs
    that cost only once.
    """

    def serialize_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for matrix in iter_matrices(batches):
            sink = pa.BufferOutputStream()
            columns = {str(index): values for index, values in enumerate(matrix.copy())}
            parquet.write_table(
                pa.table(columns), sink, compression="none", write_statistics=False
            )
            yield pa.record_batch({"block": [sink.getvalue().to_pybytes()]})

    scratch_path = create_scratch_path(df.sparkSession)
    blocks_df = as_arrays(df).mapInArrow(serialize_blocks, "block binary")
    blocks_df.write.options(**_BLOCK_WRITE_OPTIONS).parquet(scratch_path)
    return df.sparkSession.read.schema(blocks_df.schema).parquet(scratch_path)


def as_arrays(df: DataFrame) -> DataFrame:
    """Pack all columns into a single ``values`` array column."""
    return df.select(to_double_array(df.columns).alias("values"))


def iter_matrices(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Yield matrices from a partition's Arrow batches of ``as_arrays`` or ``stage_blocks`` output."""
    for batch in batches:
        if "values" in batch.schema.names:
            yield as_matrix(batch["values"])
            continue
        for block in batch["block"]:
            table = parquet.ParquetFile(pa.BufferReader(block.as_buffer())).read(
                use_threads=False
            )
            yield np.array([column.to_numpy() for column in table.columns])


def compute_scaling_stats(blocks_df: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Compute each column's mean and scale, as in ``scaling_aggregates``, by merging per-block statistics."""

    def summarize_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for matrix in iter_matrices(batches):
            counts = {
                "position": np.arange(len(matrix)),
                "n": np.full(len(matrix), matrix.shape[1]),
            }
            ranges = {"low": matrix.min(axis=1), "high": matrix.max(axis=1)}
            yield pa.record_batch(
                counts
                | ranges
                | {"mean": matrix.mean(axis=1), "variance": matrix.var(axis=1)}
            )

    def merge_stats(left: tuple, right: tuple) -> tuple:
        (n, low, high, mean, variance), (
            other_n,
            other_low,
            other_high,
            other_mean,
            other_variance,
        ) = (left, right)
        weight = other_n / (n + other_n)
        delta = other_mean - mean
        variance += weight * (other_variance - variance + (1 - weight) * delta * delta)
        return (
            n + other_n,
            min(low, other_low),
            max(high, other_high),
            mean + weight * delta,
            variance,
        )

    schema = "position bigint, n bigint, low double, high double, mean double, variance double"
    stats_rdd = blocks_df.mapInArrow(summarize_blocks, schema).rdd.map(
        lambda row: (row[0], row[1:])
    )
    _, low, high, mean, variance = np.array(
        [stats for _, stats in sorted(stats_rdd.reduceByKey(merge_stats).collect())]
    ).T
    return np.where(low == high, low, mean), np.where(
        low == high, 1.0, np.sqrt(variance)
    )
