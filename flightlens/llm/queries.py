"""Queries that run the text operators on the tables in a data directory. Each takes ``(spark, data_dir)``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlens.llm.byte_bpe import ByteVocabulary, decode_documents, encode_documents
from flightlens.llm.corpus import (
    BYTE_BPE_RANKS_FILE,
    SENTENCEPIECE_MODEL_FILE,
    read_corpus_table,
    resolve_tokenizer_path,
)
from flightlens.llm.html_text import extract_main_text
from flightlens.llm.near_duplicates.groups import find_near_duplicate_groups
from flightlens.llm.packing import pack_documents
from flightlens.llm.pii.detection import bootstrap_tagger, detect_pii
from flightlens.llm.pii.patterns import PII_KINDS
from flightlens.llm.quality import assess_quality
from flightlens.llm.repeats.passages import find_repeated_passages
from flightlens.llm.token_counts import count_tokens


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    return extract_main_text(read_corpus_table(spark, data_dir, "pages")).select(
        "page_id", "url", "text", "n_chars"
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the unigram tokens in each document."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return count_tokens(
        documents, resolve_tokenizer_path(SENTENCEPIECE_MODEL_FILE, tokenizer_dir)
    ).select("doc_id", "n_tokens")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether it is the document to keep."""
    return find_near_duplicate_groups(read_corpus_table(spark, data_dir, "documents"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII pattern match counts by kind, their digest, and all pattern and tagger spans."""
    documents = read_corpus_table(spark, data_dir, "documents")
    pattern_spans = F.filter("spans", lambda span: span["by_pattern"])

    def count_matches(kind: str) -> Column:
        return (
            F.size(F.filter(pattern_spans, lambda span: span["kind"] == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    def format_spans(spans: Column) -> Column:
        return F.concat_ws(
            ",",
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
        )

    return detect_pii(documents, bootstrap_tagger(documents)).select(
        "doc_id",
        *map(count_matches, PII_KINDS),
        F.sha2(format_spans(pattern_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text counts and whether it passes the quality rules for its language and source."""
    return assess_quality(read_corpus_table(spark, data_dir, "documents"))


def byte_pair_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning the token count and digests of the token ids and decoded bytes."""
    vocabulary = ByteVocabulary.load(
        resolve_tokenizer_path(BYTE_BPE_RANKS_FILE, tokenizer_dir)
    )
    encoded_df = encode_documents(
        read_corpus_table(spark, data_dir, "documents"), vocabulary
    )
    return decode_documents(encoded_df, vocabulary).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document's tokens in packed training sequences of 512 to 8,192 tokens."""
    return pack_documents(token_counts(spark, data_dir, tokenizer_dir))


def removed_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how much of each document duplicates earlier documents, and a digest of the remaining bytes."""
    return find_repeated_passages(
        read_corpus_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
