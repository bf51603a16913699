"""Materialize intermediate results to shared storage so they are computed once and survive executor loss."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    NumericType,
    StringType,
    StructType,
)

from flightlens.storage.formats import write_parquet
from flightlens.storage.workspace import create_scratch_path, ensure_shared_folder

_WORD_BYTES = 8


@dataclass(frozen=True)
class SizedTable:
    """A checkpointed DataFrame with its row count and estimated uncompressed size in bytes."""

    frame: DataFrame
    rows: int
    size: int


def stage(df: DataFrame) -> DataFrame:
    """Stage a large DataFrame as scratch Parquet, so later reads benefit from column pruning."""
    return write_parquet(df, create_scratch_path(df.sparkSession))


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint a narrow or aggregated DataFrame to the shared directory, preserving partitioning and row order."""
    ensure_shared_folder(df.sparkSession)
    return df.checkpoint()


def checkpoint_and_measure(df: DataFrame) -> SizedTable:
    """Checkpoint a DataFrame and compute its row count and estimated size."""
    checkpointed_df = checkpoint(df)
    row_count, size_bytes = checkpointed_df.agg(
        F.count("*"), F.sum(_estimate_row_bytes(df.schema))
    ).collect()[0]
    return SizedTable(checkpointed_df, row_count, size_bytes or 0)


def _estimate_row_bytes(schema: StructType) -> Column:
    """Estimate a row's size in Spark's in-memory format: one word per field plus variable-length data."""
    size = F.lit(_WORD_BYTES * (len(schema) + 1)).cast("bigint")
    for field in schema:
        data_type = field.dataType
        if isinstance(data_type, ArrayType) and isinstance(
            data_type.elementType, NumericType
        ):
            size += F.coalesce((F.array_size(field.name) + 2) * _WORD_BYTES, F.lit(0))
        elif isinstance(
            data_type, (StringType, BinaryType, ArrayType, MapType, StructType)
        ):
            size += F.coalesce(
                F.octet_length(F.col(field.name).cast("string")) + _WORD_BYTES, F.lit(0)
            )
    return size
