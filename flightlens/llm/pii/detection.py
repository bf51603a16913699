"""Detect and mask personally identifiable information (PII) in a corpus."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from flightlens.llm.arrays import iter_batch_slices
from flightlens.llm.corpus import text_or_empty, with_text
from flightlens.llm.pii.examples import bootstrap_examples
from flightlens.llm.pii.network import Network
from flightlens.llm.pii.patterns import Span, sort_spans, find_pattern_spans
from flightlens.llm.pii.tagger import Example, Tagger, Training
from flightlens.storage.files import read_json, write_json

MAX_EXAMPLES = 4000

_SPANS_SCHEMA = (
    "array<struct<kind: string, start: bigint, end: bigint, by_pattern: boolean>>"
)
_BATCH_BYTES = 2 << 20
_MIN_SPAN_CHARS = 7
# Required non-letter characters and their minimum count per kind: digits, or the symbols that mark an email's "at".
_REQUIRED_CHARS_BY_KIND = {
    "email": ("@[(", 1),
    "ip": ("0123456789:", 4),
    "card": ("0123456789", 13),
    "phone": ("0123456789", 9),
}


def fit_tagger(
    labelled: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    example_chars: int = 2000,
    training: Training = Training(),
) -> Tagger:
    """Train a tagger on rows of ``text`` and ``spans`` (``kind``, ``start``, ``end``); null ``spans`` means no PII.

    Texts are split into examples of ``example_chars`` characters. Training uses a deterministic sample of at most
    ``max_examples``, prioritizing examples that contain spans.
    """
    text, offset = text_or_empty(), F.col("origin")
    offsets = F.sequence(F.lit(0), F.length(text), F.lit(example_chars))
    chunks = labelled.select("text", "spans", F.explode(offsets).alias("origin"))
    in_chunk = F.filter(
        "spans",
        lambda span: (span["end"] > offset) & (span["start"] < offset + example_chars),
    )
    examples = chunks.select(
        F.substring(text, offset + 1, example_chars).alias("text"),
        in_chunk.alias("spans"),
        offset,
    )
    sample = (
        examples.orderBy(F.get("spans", 0).isNull(), F.xxhash64("text", "spans"))
        .limit(max_examples)
        .collect()
    )

    def clip_spans(row: Row) -> list[Span]:
        shifted = (
            (span.kind, span.start - row.origin, span.end - row.origin)
            for span in row.spans or []
        )
        return [
            Span(kind, max(start, 0), min(end, len(row.text)))
            for kind, start, end in shifted
            if start < end
        ]

    return Tagger.train(
        [Example(row.text, clip_spans(row)) for row in sample], training
    )


def bootstrap_tagger(
    documents: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    training: Training = Training(),
) -> Tagger:
    """Train a tagger without labels by injecting synthetic PII into at most ``max_examples`` corpus passages."""
    return Tagger.train(
        bootstrap_examples(documents, max_examples, training.seed), training
    )


def save_tagger(spark: SparkSession, tagger: Tagger, path: str) -> None:
    """Save a tagger as a single JSON document."""
    weights = [array.tolist() for array in tagger.network]
    write_json(
        spark, path, {"network": weights, "core": tagger.core, "margin": tagger.margin}
    )


def load_tagger(spark: SparkSession, path: str) -> Tagger:
    """Load a tagger saved by ``save_tagger``."""
    payload = read_json(spark, path)
    return Tagger(
        Network(*(np.array(weights, np.float32) for weights in payload.pop("network"))),
        **payload,
    )


def detect_pii(documents: DataFrame, tagger: Tagger) -> DataFrame:
    """Add a ``spans`` column of all regex matches and any additional tagger detections, sorted by kind and start.

    Each span has a ``kind``, a ``start`` and exclusive ``end`` in code points, and a ``by_pattern`` flag. Null or empty
    texts have no spans. Each row is processed independently and without truncation. An existing ``spans`` column is
    replaced, and all other columns pass through.
    """
    fields = {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "by_pattern": pa.bool_(),
    }

    @F.arrow_udf(_SPANS_SCHEMA)
    def detect_batch(texts: pa.Array) -> pa.Array:
        results = [
            [(*span, span in matches) for span in spans]
            for _, spans, matches in _detect_spans(texts, tagger)
        ]
        return pa.array(results, pa.list_(pa.struct(fields)))

    return documents.withColumn("spans", detect_batch(text_or_empty()))


def mask_pii(documents: DataFrame, tagger: Tagger) -> DataFrame:
    """Replace each span found by ``detect_pii`` with a placeholder for its kind, such as ``[EMAIL]``.

    Overlapping spans are merged into one placeholder. All rows and columns are preserved, and texts that are null or
    contain no PII are unchanged.
    """

    @F.arrow_udf("string")
    def mask_batch(texts: pa.Array) -> pa.Array:
        masked_texts = [
            _mask_spans(text, spans) if spans else None
            for text, spans, _ in _detect_spans(texts, tagger)
        ]
        return pa.array(masked_texts, pa.string())

    return with_text(documents, F.coalesce(mask_batch(text_or_empty()), "text"))


def _detect_spans(
    texts: pa.Array, tagger: Tagger
) -> Iterator[tuple[str, list[Span], set[Span]]]:
    """Yield each text with all of its spans and the subset matched by a regex."""
    for batch_slice in iter_batch_slices(texts, _BATCH_BYTES):
        batch = texts[batch_slice].to_pylist()
        for text, tagged_spans in zip(batch, tagger.tag(batch)):
            matches = find_pattern_spans(text)
            yield text, sort_spans(
                matches + _filter_tagged_spans(text, tagged_spans, matches)
            ), set(matches)


def _filter_tagged_spans(
    text: str, tagged_spans: list[Span], pattern_spans: list[Span]
) -> list[Span]:
    """Return the tagged spans that pass the length and required-character checks once regex matches are blanked out."""
    if not tagged_spans:
        return []
    chars, valid_spans = list(text), []
    for _, start, end in pattern_spans:
        chars[start:end] = " " * (end - start)
    for span in tagged_spans:
        required, min_count = _REQUIRED_CHARS_BY_KIND[span.kind]
        if (
            span.end - span.start >= _MIN_SPAN_CHARS
            and sum(map(chars[span.start : span.end].count, required)) >= min_count
        ):
            valid_spans.append(span)
    return valid_spans


def _mask_spans(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for kind, start, end in sorted(spans, key=lambda span: (span.start, -span.end)):
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
