"""CSV and Parquet readers and writers. All writers overwrite existing output."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from flightlens.frames import all_columns, quoted, require_columns
from flightlens.storage.files import require_path

# Quotes are escaped by doubling, backslashes are literal and whitespace is preserved.
CSV_DIALECT = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Escaping can triple the length of a partition value, and file names are limited to 255 bytes.
_MAX_KEY_BYTES = 60

# Multiline CSV files are not splittable, so cap the rows per file regardless of table size.
CSV_ROWS_PER_FILE = 250_000


def scan_csv(
    spark: SparkSession,
    path: str,
    columns: Sequence[str] | None = None,
    schema: StructType | str | None = None,
    multiline: bool = False,
) -> DataFrame:
    """Read a CSV with a header row, optionally selecting only ``columns``.

    All columns are strings unless ``schema`` is given, in which case the header must match it.

    ``multiline`` allows line breaks inside quoted fields. Each file is then read by a single task, so use it
    for datasets with many part files rather than one very large file.
    """
    frame = spark.read.options(**CSV_DIALECT).csv(
        require_path(spark, path),
        schema=schema,
        multiLine=multiline,
        enforceSchema=schema is None,
    )
    return _project(frame, columns, path)


def scan_parquet(
    spark: SparkSession, path: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """Read a Parquet table, optionally selecting only ``columns``."""
    return _project(spark.read.parquet(require_path(spark, path)), columns, path)


def write_csv(frame: DataFrame, path: str) -> None:
    """Write a CSV dataset with headers, capping the rows per file and writing nulls as empty fields."""
    writer = frame.write.options(**CSV_DIALECT, maxRecordsPerFile=CSV_ROWS_PER_FILE)
    # Quote single-column output: an unquoted empty field would be a blank line, which readers skip.
    writer.csv(path, mode="overwrite", quoteAll=len(frame.columns) == 1)


def write_parquet(frame: DataFrame, path: str) -> DataFrame:
    """Write a Parquet table and read it back, so downstream steps do not recompute it."""
    frame.write.parquet(path, mode="overwrite")
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def write_partitioned(
    frame: DataFrame, path: str, partition_by: str = "origin"
) -> DataFrame:
    """Write a Parquet table partitioned by a derived ``<partition_by>_key`` column and read it back.

    The partition key is the column's value, or its hash if the value is empty or too long for a file name.
    The original column is retained. Rebalancing writes a small partition as one file and splits a large one
    across tasks.
    """
    key_column = f"{partition_by}_key"
    value = F.col(partition_by).cast("string")
    key_value = F.when(
        F.octet_length(value).between(1, _MAX_KEY_BYTES), value
    ).otherwise(F.sha2(value, 256))
    writer = (
        frame.withColumn(key_column, key_value)
        .hint("rebalance", key_column)
        .write.option("partitionOverwriteMode", "static")
    )
    writer.parquet(path, mode="overwrite", partitionBy=key_column)
    stored_schema = StructType(list(frame.schema)).add(key_column, "string")
    return (
        frame.sparkSession.read.schema(stored_schema)
        .parquet(path)
        .select(*all_columns(frame))
    )


def create_small_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few in-memory rows, such as model coefficients."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def _project(frame: DataFrame, columns: Sequence[str] | None, path: str) -> DataFrame:
    if columns is None:
        return frame
    return require_columns(frame, columns, path).select(*map(quoted, columns))
