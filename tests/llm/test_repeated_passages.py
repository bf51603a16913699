import random
from collections import Counter
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from flightlens.llm import queries
from flightlens.llm.repeats.passages import (
    remove_repeated_passages,
    find_repeated_passages,
)
from flightlens.llm.repeats.suffix_array import (
    DIFFERENCE_COVER,
    COVER_PERIOD,
    SuffixSorter,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    by_id,
    create_documents_df,
    generate_random_text,
    sha256,
)


def brute_force_repeated_passages(rows, window=50):
    """Yield each row's ID, byte length, removed spans and retained bytes, using an index of every byte window."""
    encoded = [
        (float("inf") if doc_id is None else doc_id, (text or "").encode())
        for doc_id, text in rows
    ]
    min_rank_by_window = {}
    for rank, data in sorted(encoded, reverse=True):
        min_rank_by_window.update(
            (data[pos : pos + window], rank) for pos in range(len(data) - window + 1)
        )
    for (doc_id, _), (rank, data) in zip(rows, encoded):
        removal_mask = bytearray(len(data))
        for pos in range(len(data) - window + 1):
            if min_rank_by_window[data[pos : pos + window]] < rank:
                removal_mask[pos : pos + window] = b"\1" * window
        removed_runs = [
            list(run)
            for removed, run in groupby(range(len(data)), removal_mask.__getitem__)
            if removed
        ]
        retained_bytes = bytes(
            byte for byte, removed in zip(data, removal_mask) if not removed
        )
        yield doc_id, len(data), tuple(
            (run[0], run[-1] + 1) for run in removed_runs
        ), retained_bytes


def collect_results(df):
    return Counter(
        (row.doc_id, row.n_bytes, tuple(map(tuple, row.spans)), bytes(row.kept))
        for row in df.collect()
    )


def test_difference_cover_generates_all_residues():
    assert {
        (a - b) % COVER_PERIOD for a in DIFFERENCE_COVER for b in DIFFERENCE_COVER
    } == set(range(COVER_PERIOD))


@settings(max_examples=150, deadline=None, database=None)
@given(
    st.lists(st.tuples(st.binary(max_size=40), st.integers(1, 70)), max_size=4),
    st.sampled_from([4, 100, 9999]),
)
def test_sorted_buckets_concatenate_to_suffix_array(parts, bucket_size):
    text = b"".join(part * repeats for part, repeats in parts + parts[:1])
    buckets = SuffixSorter(np.frombuffer(text, np.uint8)).sorted_buckets(
        np.arange(len(text)), bucket_size
    )
    assert [pos for bucket in buckets for pos in bucket] == sorted(
        range(len(text)), key=lambda pos: text[pos:]
    )


@pytest.mark.parametrize(
    "options",
    [
        {},
        {"block_bytes": 3000, "shard_bytes": 9000, "crowded_above": 3},
        {"window": 9, "block_bytes": 9000},
    ],
)
def test_removal_matches_brute_force(spark, options):
    rng = random.Random(1)
    shared_text = generate_random_text(80, 1)
    overlapping_texts = [
        generate_random_text(9, n)
        + shared_text[rng.randrange(99) : rng.randrange(99, 400)]
        + generate_random_text(9, -n)
        for n in range(60)
    ]
    boundary_texts = ["x" + shared_text[:size] for size in (47, 48, 49, 50)] + [
        shared_text[:25],
        shared_text[25:60],
        "ha " * 30 + shared_text,
    ]
    texts = EDGE_CASE_TEXTS + overlapping_texts + boundary_texts + EDGE_CASE_TEXTS
    doc_ids = rng.sample(range(-50, 500), len(texts))
    rows = [
        *zip(doc_ids, texts),
        (None, shared_text),
        (None, generate_random_text(20, 77)),
        (None, generate_random_text(20, 77)),
        *[(900, generate_random_text(20, 78))] * 2,
    ]
    documents = create_documents_df(
        spark, [text for _, text in rows], [doc_id for doc_id, _ in rows], clashing=True
    )
    assert collect_results(find_repeated_passages(documents, **options)) == Counter(
        brute_force_repeated_passages(rows, options.get("window", 50))
    )


def test_sample_corpus_matches_brute_force(spark, sample_dir, sample_texts):
    expected = {
        (
            doc_id,
            num_bytes,
            num_bytes - len(retained_bytes),
            len(spans),
            sha256(retained_bytes),
        )
        for doc_id, num_bytes, spans, retained_bytes in brute_force_repeated_passages(
            list(sample_texts.items())
        )
    }
    assert (
        set(map(tuple, queries.removed_passages(spark, sample_dir).collect()))
        == expected
    )


def test_removal_preserves_schema_and_valid_utf8(spark):
    shared_text = "0123456789" * 6
    # The two accented characters share their first UTF-8 byte, so the repeated span ends mid-character.
    documents = create_documents_df(
        spark,
        [
            shared_text + "é",
            "own " + shared_text + "è end",
            " " + shared_text,
            None,
            "",
        ],
        clashing=True,
    )
    result = remove_repeated_passages(documents)
    assert result.dtypes == documents.dtypes
    actual = {
        doc_id: (row.text, row.n_chars, row["left"])
        for doc_id, row in by_id(result).items()
    }
    assert actual == {
        0: (shared_text + "é", 61, 7),
        1: ("own  end", 8, 7),
        3: (None, 0, 7),
        4: ("", 0, 7),
    }


def test_partial_utf8_sequences_do_not_merge_into_new_character(spark):
    # The characters before the repeated run share their last UTF-8 byte, and those after it share their first.
    documents = create_documents_df(
        spark, ["é" + "x" * 60 + "é", "a©" + "x" * 60 + "èb"]
    )
    assert by_id(remove_repeated_passages(documents))[1].text == "ab"


def test_handles_empty_input_and_null_text(spark):
    assert find_repeated_passages(create_documents_df(spark, [])).count() == 0
    assert collect_results(
        find_repeated_passages(create_documents_df(spark, [None]))
    ) == {(0, 0, (), b""): 1}
