import random
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from flightlens.llm import queries
from flightlens.llm.quality import (
    QualityRules,
    assess_quality,
    filter_by_quality,
    build_signal_sketches,
    compute_sketch_quartiles,
)
from flightlens.storage.formats import create_small_table
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    by_id,
    create_documents_df,
    generate_random_text,
    uses_python_udf,
    split_words,
)


def base_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[pos : pos + 5]) for pos in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    num_repeated_words = len(
        {
            pos + offset
            for pos, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(5)
        }
    )
    num_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 10 or 100 * num_repeated_words > 20 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        num_repeated_words,
        failed,
    )


def test_counts_match_brute_force(spark):
    rng = random.Random(0)
    noisy_texts = [
        "".join(rng.choices(["a ", "b ", "\n", "\r", "#|"], [5, 5, 3, 1, 1], k=n))
        for n in range(90)
    ]
    boundary_texts = [
        f"a b c d e {generate_random_text(size, 1)} a b c d e" for size in (39, 40)
    ] + [generate_random_text(9, 1), generate_random_text(10, 1)]
    texts = EDGE_CASE_TEXTS + noisy_texts + boundary_texts
    result = assess_quality(create_documents_df(spark, texts, clashing=True))
    rows = by_id(result)
    assert [rows[doc_id][1:7] for doc_id in range(len(texts))] == list(
        map(base_counts, texts)
    )
    assert not any(
        row.kept and row.base_failed for row in rows.values()
    ) and not uses_python_udf(result)


def test_thresholds_adapt_per_source_and_small_sources_fall_back_to_language(spark):
    def generate_markup_text(seed):
        return generate_random_text(200, seed).replace(" ", " * ", 100)

    rows = [
        (seed, generate_random_text(200, seed), "en", "news", 0) for seed in range(150)
    ]
    rows += [
        (seed, generate_markup_text(seed), None, None, 0) for seed in range(200, 260)
    ]
    rows += [
        (300, generate_markup_text(1), "en", "news", 0),
        (301, generate_markup_text(2), "en", "new", 0),
    ]
    rows += [(302, generate_markup_text(3), None, "new", 0)]
    rows += [
        (303, generate_markup_text(4), "xx", "new", 0),
        (304, generate_random_text(200, 5).upper(), "en", "news", 0),
    ]
    assessments = assess_quality(
        create_small_table(spark, rows, DOCUMENTS_SCHEMA)
    ).collect()
    rejected = {row.doc_id: row.failed_signals for row in assessments if not row.kept}
    assert rejected == dict.fromkeys([300, 301, 303], "symbols_per_word") | {
        304: "capital_share"
    }


def test_merged_sketches_estimate_quartiles_within_one_percent(
    spark, sample_dir, sample_texts
):
    documents = spark.read.parquet(f"{sample_dir}/documents.parquet")
    quartiles = by_id(
        compute_sketch_quartiles(
            build_signal_sketches(documents, QualityRules().signals), []
        ),
        "signal",
    )
    doc_counts = [
        counts for counts in map(base_counts, sample_texts.values()) if counts[0] >= 10
    ]
    exact_quartiles = np.quantile(
        [num_chars / num_words for num_words, num_chars, *_ in doc_counts],
        [0.25, 0.5, 0.75],
        method="inverted_cdf",
    )
    assert quartiles["mean_word_length"][1:] == pytest.approx(
        (len(doc_counts), *exact_quartiles), rel=0.0101
    )


def test_sample_corpus_keeps_high_quality_and_drops_low_quality_documents(
    spark, sample_dir, sample_texts
):
    rows = by_id(queries.quality_verdicts(spark, sample_dir))
    assert [rows[doc_id][1:7] for doc_id in sample_texts] == list(
        map(base_counts, sample_texts.values())
    )
    labels = pq.read_table(f"{sample_dir}/labels.parquet").to_pylist()
    labeled_rows = [(label["quality"], rows[label["doc_id"]]) for label in labels]
    outcomes = [
        (is_high_quality, row.kept)
        for is_high_quality, row in labeled_rows
        if not row.base_failed
    ]
    assert (
        np.mean([is_kept for is_high_quality, is_kept in outcomes if is_high_quality])
        > 0.97
    )
    assert (
        np.mean(
            [is_kept for is_high_quality, is_kept in outcomes if not is_high_quality]
        )
        < 0.1
    )


def test_filter_returns_passing_rows_unchanged(spark):
    documents = create_documents_df(
        spark,
        [
            generate_random_text(99, 1),
            generate_random_text(99, 1),
            generate_random_text(99, 2),
            None,
        ],
        [1, 1, None, 2],
        clashing=True,
    )
    expected = Counter(documents.where("text IS NOT NULL").collect())
    assert Counter(filter_by_quality(documents).collect()) == expected
    assert filter_by_quality(documents.limit(0)).count() == 0
