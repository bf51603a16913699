"""Corpus table readers and helpers shared by all text operators."""

import math
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlens.errors import MissingInputError
from flightlens.frames import require_columns
from flightlens.storage.files import get_fs_and_path
from flightlens.storage.formats import scan_parquet

# Vocabulary files that the jobs expect in the tokenizer directory.
SENTENCEPIECE_MODEL_FILE = "piece_bpe_32k.model"
BYTE_BPE_RANKS_FILE = "byte_bpe_50k.tiktoken"

_ROW_GROUP_BYTES = 128 << 20


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``data_dir``."""
    return repartition_small_table(scan_parquet(spark, f"{data_dir}/{name}.parquet"))


def repartition_small_table(df: DataFrame) -> DataFrame:
    """Repartition a table of a few small files across all cores, since a scan cannot split a Parquet row group."""
    spark, files = df.sparkSession, df.inputFiles()
    num_cores = spark.sparkContext.defaultParallelism
    if not files or 2 * len(files) > num_cores:
        return df
    file_sizes = [
        filesystem.getFileStatus(path).getLen()
        for filesystem, path in (get_fs_and_path(spark, file) for file in files)
    ]
    return df.repartition(num_cores) if max(file_sizes) <= _ROW_GROUP_BYTES else df


def text_or_empty(column: str = "text") -> Column:
    """Cast a column to string and replace nulls with the empty string."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def select_id_and_text(documents: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and a non-null ``text``, so other columns cannot collide with temporary columns."""
    require_columns(documents, ["doc_id", "text"], "documents")
    return documents.select(
        F.col("doc_id").cast("bigint").alias("doc_id"), text_or_empty().alias("text")
    )


def with_text(documents: DataFrame, text: Column) -> DataFrame:
    """Replace the ``text`` column and update ``n_chars`` if it is present."""
    updated_df = documents.withColumn("text", text)
    if "n_chars" not in documents.columns:
        return updated_df
    length = F.length("text").cast(documents.schema["n_chars"].dataType)
    return updated_df.withColumn("n_chars", F.coalesce(length, F.col("n_chars")))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def estimate_shard_count(documents: DataFrame, shard_bytes: int) -> int:
    """Return the number of shards needed for about ``shard_bytes`` of text per shard."""
    total_bytes = documents.agg(F.sum(F.octet_length(text_or_empty()))).first()[0]
    return max(1, math.ceil((total_bytes or 0) / shard_bytes))


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise MissingInputError(f"Set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(tokenizer_dir, name)
