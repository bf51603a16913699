"""Count tokens under a unigram vocabulary without materializing the tokens.

Pieces normally do not cross word boundaries, so each word can be segmented independently, and each distinct word in
a batch is segmented only once. An Aho-Corasick automaton finds the pieces that occur in the words. A Viterbi pass
then tracks the best score and its piece count at every position, so no backpointers are needed.
"""

import sys
from collections.abc import Iterator
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from flightlens.llm.arrays import (
    iter_batch_slices,
    to_code_points,
    to_binary_array,
    flatten_bytes,
    lengths_to_offsets,
)
from flightlens.llm.corpus import text_or_empty

# SentencePiece's whitespace marker, and its penalty for unknown characters relative to the lowest piece score.
_SPACE_MARKER = "▁"
_UNKNOWN_PENALTY = 10.0
# The first code points that take two, three and four bytes in UTF-8.
_UTF8_LENGTH_BOUNDARIES = (0x80, 0x800, 0x10000)

_BATCH_BYTES = 16 << 20
_LATTICE_BYTES = 1 << 18


def count_tokens(documents: DataFrame, model_path: str) -> DataFrame:
    """Add an ``n_tokens`` column with each text's token count, using a SentencePiece model's pieces and scores.

    Null or empty text counts as 0. Each row is counted independently and without truncation. Other columns pass
    through, except that an existing ``n_tokens`` is replaced.
    """
    with open(model_path, "rb") as file:
        model = documents.sparkSession.sparkContext.broadcast(file.read())

    @F.arrow_udf("bigint")
    def token_counts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = UnigramCounter(model.value)
        for texts in batches:
            yield pa.array(
                np.concatenate(
                    [
                        counter.count(texts[chunk])
                        for chunk in iter_batch_slices(texts, _BATCH_BYTES)
                    ]
                )
            )

    return documents.withColumn("n_tokens", token_counts(text_or_empty()))


class UnigramCounter:
    """Counts the pieces in the highest-scoring segmentation, following unigram tokenizer rules.

    Ties go to the path whose last piece starts earliest. An out-of-vocabulary character scores below every piece.
    With byte fallback it counts as one token per UTF-8 byte; otherwise consecutive unknown characters count as one.
    """

    def __init__(self, model: bytes):
        self._processor = processor = SentencePieceProcessor(model_proto=model)
        ids = list(range(len(processor)))
        special_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
            processor.is_byte,
        )
        regular_ids = np.flatnonzero(
            ~np.any([check(ids) for check in special_checks], axis=0)
        ).tolist()
        pieces = [
            piece.replace(_SPACE_MARKER, " ")
            for piece in processor.id_to_piece(regular_ids)
        ]
        # If a piece or a run of unknown characters could span two words, treat each text as a single word.
        self._by_word = " " in pieces and not any(
            " " in piece.lstrip(" ") for piece in pieces
        )
        self._byte_fallback = any(processor.is_byte(ids))
        self._scores = np.array(processor.get_score(regular_ids))
        self._lengths = np.array([len(piece) for piece in pieces])
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        # Nearly every character is a piece. A separate lookup table keeps the automaton's linearly scanned root small.
        self._character_scores = np.full(sys.maxunicode + 1, -np.inf)
        for index, piece in enumerate(pieces):
            if len(piece) == 1:
                self._character_scores[ord(piece)] = self._scores[index]
            else:
                self._automaton.add_word(piece, index)
        self._automaton.make_automaton()

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the number of pieces in each text."""
        normalized = (
            self._processor.normalize(text.as_py()).replace(_SPACE_MARKER, " ")
            for text in texts
        )
        data, offsets = flatten_bytes(
            pa.array(normalized, pa.large_string(), size=len(texts))
        )
        is_space = data == ord(" ")
        is_word_start = np.zeros(len(data) + 1, bool)
        if self._by_word:
            np.greater(is_space[1:], is_space[:-1], out=is_word_start[1:-1])
        is_word_start[offsets] = True
        word_offsets = np.flatnonzero(is_word_start)
        encoded = to_binary_array(data, word_offsets).dictionary_encode()
        words = encoded.dictionary.cast(pa.large_string())
        counts = np.zeros(len(words), np.int64)
        for chunk in iter_batch_slices(words, _LATTICE_BYTES):
            counts[chunk] = self._viterbi(words[chunk])
        return np.diff(
            lengths_to_offsets(counts[encoded.indices.to_numpy()])[
                np.searchsorted(word_offsets, offsets)
            ]
        )

    def _viterbi(self, words: pa.Array) -> np.ndarray:
        """Return each word's piece count, vectorized across words and advancing one character per iteration."""
        lengths = pc.utf8_length(words).to_numpy()
        # The space marker was replaced in every piece, so it can serve as the separator and each word's start state.
        text = _SPACE_MARKER + _SPACE_MARKER.join(words.to_numpy(zero_copy_only=False))
        word_starts = lengths_to_offsets(lengths + 1)[:-1]
        scores, is_unknown = self._lattice(text)
        utf8_lengths = (
            np.searchsorted(_UTF8_LENGTH_BOUNDARIES, to_code_points(text), "right") + 1
            if self._byte_fallback
            else None
        )
        best_scores = np.zeros(len(text))
        piece_counts = np.zeros(len(text), np.int64)
        ends_in_unknown = np.zeros(len(text), bool)
        ends = word_starts
        word_ends = word_starts + lengths
        for prefix_length in range(1, lengths.max() + 1):
            is_active = ends < word_ends
            ends = ends[is_active] + 1
            word_ends = word_ends[is_active]
            lookback = min(prefix_length, scores.shape[1])
            candidates = (
                best_scores[ends[:, None] - np.arange(lookback, 0, -1)]
                + scores[ends, -lookback:]
            )
            best_index = candidates.argmax(axis=1)
            starts = ends - lookback + best_index
            best_scores[ends] = candidates[np.arange(len(ends)), best_index]
            ends_in_unknown[ends] = is_fallback = is_unknown[ends] & (
                best_index == lookback - 1
            )
            fallback_counts = (
                utf8_lengths[ends] if self._byte_fallback else ~ends_in_unknown[starts]
            )
            piece_counts[ends] = piece_counts[starts] + np.where(
                is_fallback, fallback_counts, 1
            )
        return piece_counts[word_starts + lengths]

    def _lattice(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return the scores of the pieces ending at each character, longest first, and an unknown-character mask."""
        matches = self._automaton.iter(text) if len(self._automaton) else ()
        ends, piece_indices = (
            np.fromiter(chain.from_iterable(matches), np.int64).reshape(-1, 2).T
        )
        scores = np.full(
            (len(text), self._lengths[piece_indices].max(initial=1)), -np.inf
        )
        scores[ends, -self._lengths[piece_indices]] = self._scores[piece_indices]
        scores[:, -1] = self._character_scores[to_code_points(text)]
        is_unknown = np.isinf(scores[:, -1])
        scores[is_unknown, -1] = self._scores.min() - _UNKNOWN_PENALTY
        return scores, is_unknown
