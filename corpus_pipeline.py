"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but the last
preserve the input columns and keep ``n_chars`` in sync with the text. Handling of nulls, duplicate rows and empty
texts is documented on the operator that each stage calls; empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from flightlens.llm.corpus import (
    SENTENCEPIECE_MODEL_FILE,
    repartition_small_table,
    resolve_tokenizer_path,
)
from flightlens.llm.near_duplicates.groups import drop_near_duplicates
from flightlens.llm.packing import pack_documents
from flightlens.llm.pii.detection import bootstrap_tagger, mask_pii
from flightlens.llm.quality import filter_by_quality
from flightlens.llm.repeats.passages import remove_repeated_passages
from flightlens.llm.token_counts import count_tokens
from flightlens.storage.formats import scan_parquet, write_parquet
from flightlens.storage.workspace import resolve_output_dir, scratch_scope


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the base quality rules or the thresholds for their language and source."""
    return filter_by_quality(repartition_small_table(docs))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the first in each near-duplicate group."""
    return drop_near_duplicates(repartition_small_table(docs))


def repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages of 50 bytes or more that appear in an earlier document."""
    return remove_repeated_passages(repartition_small_table(docs))


def personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask PII: email addresses, IP addresses, card numbers and phone numbers."""
    return mask_pii(repartition_small_table(docs), bootstrap_tagger(docs))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Count the tokens in each document and pack the documents into training sequences."""
    return pack_documents(
        count_tokens(
            repartition_small_table(docs),
            resolve_tokenizer_path(SENTENCEPIECE_MODEL_FILE),
        )
    )


STAGES = [
    ("quality_rules", quality_rules),
    ("near_duplicates", near_duplicates),
    ("repeated_passages", repeated_passages),
    ("personal_data", personal_data),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table, writing each output to ``out_dir/<stage>`` and reading it back."""
    output_dir = resolve_output_dir(spark, out_dir, "corpus")
    docs = scan_parquet(spark, f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        with scratch_scope(spark):
            docs = write_parquet(stage(spark, docs, sf_dir), f"{output_dir}/{name}")
    return docs
