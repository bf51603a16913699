"""Tests for PII detection and masking. All addresses and numbers are synthetic."""

import itertools
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from flightlens.llm import queries
from flightlens.llm.pii.detection import (
    detect_pii,
    fit_tagger,
    load_tagger,
    mask_pii,
    save_tagger,
)
from flightlens.llm.pii.examples import generate_synthetic_examples
from flightlens.llm.pii.network import Network, crf_loss, viterbi
from flightlens.llm.pii.patterns import PII_KINDS, find_pattern_spans
from flightlens.llm.pii.tagger import Tagger
from flightlens.storage.formats import create_small_table
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    by_id,
    create_documents_df,
    generate_random_text,
    sha256,
)


def find_reference_matches(text):
    def extract_digits(candidate):
        return [int(digit) for digit in re.findall("[0-9]", candidate)]

    def passes_luhn(candidate):
        return (
            sum(
                sum(map(int, str(digit << i % 2)))
                for i, digit in enumerate(extract_digits(candidate)[::-1])
            )
            % 10
            == 0
        )

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda candidate: max(map(int, candidate.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([\x20-]?[0-9])+",
            lambda candidate: 13 <= len(extract_digits(candidate)) <= 19
            and passes_luhn(candidate),
        ),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda candidate: 9 <= len(extract_digits(candidate)) <= 15,
        ),
    }
    return [
        (kind, *m.span())
        for kind, (pattern, is_valid) in rules.items()
        for m in re.finditer(pattern, text)
        if is_valid(m[0])
    ]


@pytest.fixture(scope="module")
def tagger(spark):
    examples = generate_synthetic_examples(
        [generate_random_text(25, seed) for seed in range(500)], 4000
    )
    schema = (
        "text string, spans array<struct<kind: string, start: bigint, end: bigint>>"
    )
    return fit_tagger(create_small_table(spark, [*examples, (None, None)], schema))


TEXT_FRAGMENTS = [
    "a",
    "_",
    ".",
    "@",
    "b.c",
    "-",
    " ",
    "+",
    "(",
    ")",
    "0",
    "1",
    "256",
    "1.2",
    "4242 ",
    "4242",
    "555-",
    "é",
    "٣",
]


@settings(max_examples=1500, deadline=None, database=None)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join))
def test_patterns_match_reference_regexes(text):
    assert find_pattern_spans(text) == find_reference_matches(text)


def test_patterns_avoid_excessive_backtracking_on_long_runs():
    assert find_pattern_spans("a" * 10**6 + " " + "1" * 10**6 + ".1.1.1 @") == []


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    initial_network = Network.initial(5, 3, 2, 3, rng)
    network = Network(
        *(weights + rng.normal(0, 0.3, weights.shape) for weights in initial_network)
    )
    symbols = rng.integers(5, size=(6, 4))
    tags = rng.integers(3, size=(6, 4))
    loss, gradients = network.loss_and_gradient(symbols, tags)
    for weights, gradient in zip(network, gradients):
        for index in np.ndindex(weights.shape):
            weights[index] += 1e-6
            numerical_gradient = (
                network.loss_and_gradient(symbols, tags)[0] - loss
            ) / 1e-6
            assert numerical_gradient == pytest.approx(gradient[index], abs=1e-4)
            weights[index] -= 1e-6
    float32_network = Network(*(weights.astype(np.float32) for weights in network))
    assert crf_loss(
        float32_network.emissions(symbols), float32_network.transitions, tags
    )[0] == pytest.approx(loss, rel=1e-4)


def test_viterbi_finds_best_path():
    rng = np.random.default_rng(1)
    for _ in range(20):
        emissions, transitions = rng.normal(size=(5, 3)), rng.normal(size=(3, 3))
        paths = itertools.product(range(3), repeat=5)
        best_path = max(
            paths,
            key=lambda path: emissions[range(5), path].sum()
            + transitions[(0, *path), (*path, 0)].sum(),
        )
        assert tuple(viterbi(emissions[:, :, None], transitions)[:, 0]) == best_path


def test_tagger_recall_and_precision_on_held_out_examples(tagger):
    examples = generate_synthetic_examples(
        [generate_random_text(25, -seed) for seed in range(1, 500)], 1000, seed=7
    )
    predictions = tagger.tag([example.text for example in examples])
    true_positives = sum(
        len(set(spans) & set(example.spans))
        for spans, example in zip(predictions, examples)
    )
    assert (
        true_positives / len(examples) > 0.9
        and true_positives / sum(map(len, predictions)) > 0.9
    )


def test_detects_spans_across_window_boundaries(tagger):
    texts = [
        f"{generate_random_text(200, 3)[:size]} (415) 555-0134 {generate_random_text(60, 4)}"
        for size in range(260, 300)
    ]
    assert tagger.tag(texts) == [
        [("phone", size + 1, size + 15)] for size in range(260, 300)
    ]
    assert tagger.tag(texts) == Tagger(tagger.network, core=1000).tag(texts)


def test_masking_changes_only_pii(spark, tagger, tmp_path):
    pii_text = "é mail ann@example.org or call (415) 555-0134 on 2021-03-04 from 10.0.0.1 with 1234567812345678 today"
    masked_text = (
        "é mail [EMAIL] or call [PHONE] on 2021-03-04 from [IP] with [CARD] today"
    )
    documents = create_documents_df(
        spark,
        [*EDGE_CASE_TEXTS, pii_text],
        [*range(len(EDGE_CASE_TEXTS)), None],
        clashing=True,
    )
    save_tagger(spark, tagger, str(tmp_path / "tagger.json"))
    result = mask_pii(
        documents.union(documents), load_tagger(spark, str(tmp_path / "tagger.json"))
    )
    rows = by_id(result)
    assert result.dtypes == documents.dtypes and result.count() == 2 * len(rows)
    assert {doc_id: row.text for doc_id, row in rows.items()} == dict(
        enumerate(EDGE_CASE_TEXTS)
    ) | {None: masked_text}
    assert rows[None].n_chars == len(masked_text)
    assert detect_pii(documents.limit(0), tagger).count() == 0


def test_sample_corpus_includes_all_regex_matches_without_flagging_prose(
    spark, sample_dir, sample_texts
):
    rows = by_id(queries.personal_data(spark, sample_dir))
    for doc_id, text in sample_texts.items():
        matches, row = find_reference_matches(text), rows[doc_id]
        expected_spans = [f"{kind}:{start}:{end}" for kind, start, end in matches]
        assert row.base_sha256 == sha256(",".join(expected_spans)) and set(
            expected_spans
        ) <= set(row.spans.split(","))
        assert [row[f"n_{kind}"] for kind in PII_KINDS] == [
            sum(match[0] == kind for match in matches) for kind in PII_KINDS
        ]
        assert bool(row.spans) == bool(
            matches or re.search(r"\b[0-9]{16}\b|\+1 \(", text)
        )
