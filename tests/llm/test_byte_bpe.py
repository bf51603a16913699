from collections import Counter

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from flightlens.llm import queries
from flightlens.llm.byte_bpe import ByteVocabulary, decode_documents, encode_documents
from flightlens.llm.corpus import BYTE_BPE_RANKS_FILE, resolve_tokenizer_path
from flightlens.storage.formats import create_small_table
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_random_text,
    sha256,
)


@pytest.fixture(scope="module")
def vocabulary():
    return ByteVocabulary.load(resolve_tokenizer_path(BYTE_BPE_RANKS_FILE))


@pytest.fixture(scope="module")
def library(vocabulary):
    return tiktoken.Encoding(
        "own",
        pat_str=vocabulary.pattern,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    )


@settings(max_examples=400, deadline=None, database=None)
@given(st.text("aeinrsté東", min_size=1, max_size=60))
def test_encode_word_matches_tiktoken(vocabulary, library, word):
    assert vocabulary.encode_word(word.encode()) == library.encode_ordinary(word)


@pytest.mark.parametrize("options", [{}, {"block_bytes": 500, "shard_bytes": 4000}])
def test_edge_cases_match_tiktoken_and_round_trip(spark, vocabulary, library, options):
    texts = (
        EDGE_CASE_TEXTS
        + [generate_random_text(50, seed) for seed in range(20)]
        + ["twice", "twice", "no id"]
    )
    doc_ids = [*range(len(texts) - 3), -1, -1, None]
    encoded_df = encode_documents(
        create_documents_df(spark, texts, doc_ids, clashing=True), vocabulary, **options
    )
    rows = decode_documents(encoded_df, vocabulary).collect()
    expected = [
        (doc_id, tuple(library.encode_ordinary(text or "")), text or "")
        for doc_id, text in zip(doc_ids, texts)
    ]
    assert Counter(
        (row.doc_id, tuple(row.ids), row.decoded.decode()) for row in rows
    ) == Counter(expected)


def test_sample_corpus_matches_tiktoken(spark, sample_dir, sample_texts, library):
    ids_by_doc = {
        doc_id: library.encode_ordinary(text) for doc_id, text in sample_texts.items()
    }
    expected = {
        (
            doc_id,
            len(ids),
            sha256(" ".join(map(str, ids))),
            sha256(sample_texts[doc_id]),
        )
        for doc_id, ids in ids_by_doc.items()
    }
    assert (
        set(map(tuple, queries.byte_pair_round_trip(spark, sample_dir).collect()))
        == expected
    )


def test_unknown_ids_decode_to_null(spark, vocabulary):
    token_id_lists = [[64, 65], [], None, [64, None], [-1], [64, 99_999]]
    decoded_df = decode_documents(
        create_small_table(
            spark, enumerate(token_id_lists), "doc_id int, ids array<int>"
        ),
        vocabulary,
    )
    assert [row.decoded for row in sorted(decoded_df.collect())] == [
        b"ab",
        b"",
        None,
        None,
        None,
        None,
    ]


def test_handles_empty_input_and_null_text(spark, vocabulary):
    assert encode_documents(create_documents_df(spark, []), vocabulary).count() == 0
    assert encode_documents(
        create_documents_df(spark, [None]), vocabulary
    ).collect() == [(0, [])]
