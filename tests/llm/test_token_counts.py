import struct
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers.models import Unigram

from flightlens.llm import queries
from flightlens.llm.corpus import SENTENCEPIECE_MODEL_FILE, resolve_tokenizer_path
from flightlens.llm.token_counts import UnigramCounter, count_tokens
from tests.llm.corpora import EDGE_CASE_TEXTS, create_documents_df


def build_sentencepiece_model(scores: dict[str, float]) -> bytes:
    """Serialize a SentencePiece unigram model with the given piece scores as a protocol buffer."""

    def serialize_piece(text, score, type_field):
        body = (
            b"\x0a"
            + bytes([len(text.encode())])
            + text.encode()
            + b"\x15"
            + struct.pack("<f", score)
            + type_field
        )
        return b"\x0a" + bytes([len(body)]) + body

    return serialize_piece("<unk>", 0, b"\x18\x02") + b"".join(
        serialize_piece(text, score, b"") for text, score in scores.items()
    )


@pytest.fixture(scope="module")
def library_count():
    processor = SentencePieceProcessor(
        model_file=resolve_tokenizer_path(SENTENCEPIECE_MODEL_FILE)
    )
    model = Unigram(
        [
            (processor.id_to_piece(i), processor.get_score(i))
            for i in range(len(processor))
        ],
        0,
        True,
    )
    return lambda text: len(model.tokenize(processor.normalize(text or "")))


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.dictionaries(
        st.from_regex(r"▁?[abc]{1,4}|▁", fullmatch=True),
        st.integers(-4, -1),
        min_size=1,
        max_size=25,
    ),
    st.lists(st.text("abcé ", max_size=25), min_size=1, max_size=5),
)
def test_ties_and_unknown_characters_match_sentencepiece(scores, texts):
    model = build_sentencepiece_model(scores)
    expected = [
        len(ids)
        for ids in SentencePieceProcessor(model_proto=model).encode(
            texts, num_threads=1
        )
    ]
    assert UnigramCounter(model).count(pa.array(texts)).tolist() == expected


def test_edge_case_counts_match_reference_tokenizer(spark, library_count):
    documents = create_documents_df(
        spark, EDGE_CASE_TEXTS * 2, [None] * 2 * len(EDGE_CASE_TEXTS), clashing=True
    )
    rows = count_tokens(
        documents, resolve_tokenizer_path(SENTENCEPIECE_MODEL_FILE)
    ).collect()
    assert len(rows) == 2 * len(EDGE_CASE_TEXTS) and all(
        row.n_tokens == library_count(row.text) for row in rows
    )
    assert (
        count_tokens(
            documents.limit(0), resolve_tokenizer_path(SENTENCEPIECE_MODEL_FILE)
        ).count()
        == 0
    )
    assert UnigramCounter(
        Path(resolve_tokenizer_path(SENTENCEPIECE_MODEL_FILE)).read_bytes()
    ).count(pa.array([""])).tolist() == [0]


def test_sample_corpus_counts_match_reference_tokenizer(
    spark, sample_dir, sample_texts, library_count
):
    expected = {doc_id: library_count(text) for doc_id, text in sample_texts.items()}
    assert dict(queries.token_counts(spark, sample_dir).collect()) == expected


def test_piece_can_span_word_boundaries():
    counter = UnigramCounter(
        build_sentencepiece_model({"▁": -1, "▁a": -1, "▁b": -1, "▁a▁b": -1})
    )
    assert counter.count(pa.array(["a b", "b a"])).tolist() == [1, 2]
