"""Small corpora and helpers for the text operator tests. All text is synthetic."""

import hashlib
import random
import re

from flightlens.storage.formats import create_small_table

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
# Names that collide with the operators' intermediate columns.
CONFLICTING_COLUMNS = (
    "count",
    "bucket",
    "block",
    "shard",
    "row",
    "group",
    "quality",
    "kept",
    "left",
    "digest",
    "a.b",
    "_bytes",
)


def generate_random_text(num_words: int, seed: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("abcdefghiklmnoprstué", k=rng.randint(2, 8)))
        for _ in range(num_words)
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\x0b\x0c ",
    "word",
    "It's   5 o'clock,\n\n\tisn't it?  ",
    "naïve 東京 \U0001f600\U0001f600     \x1c \x00 \u0085 ▁ <|endoftext|>",
    "a" * 3000,
    "ha " * 2000,
    generate_random_text(30_000, 0),
]


def create_documents_df(spark, texts, ids=None, clashing=False):
    """Create a documents DataFrame with three partitions. IDs default to a sequence starting at 0."""
    ids = range(len(texts)) if ids is None else ids
    rows = [
        (doc_id, text, "en", "web", text and len(text) or 0)
        for doc_id, text in zip(ids, texts)
    ]
    df = create_small_table(spark, rows, DOCUMENTS_SCHEMA).repartition(3)
    return (
        df.selectExpr("*", *(f"7 AS `{name}`" for name in CONFLICTING_COLUMNS))
        if clashing
        else df
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sha256(content: str | bytes) -> str:
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()


def by_id(frame, column="doc_id") -> dict:
    return {row[column]: row for row in frame.collect()}


def uses_python_udf(frame) -> bool:
    return bool(
        re.search(
            "Python|Pandas|InArrow",
            frame._jdf.queryExecution().executedPlan().toString(),
        )
    )
