"""Vectorized computation of shingle sets, MinHash LSH bands and odd sketches."""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from flightlens.llm.arrays import (
    GOLDEN_GAMMA,
    to_list_array,
    flatten_bytes,
    hash_spans,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
    find_true_runs,
)

SIGNATURE_SCHEMA = (
    "n_shingles bigint, digest binary, buckets array<bigint>, sketch array<bigint>"
)
# Bytes of text per batch, small enough for the batch's shingles to fit in the CPU cache.
BATCH_BYTES = 1 << 19

_ERROR_MARGIN = 5
_MAX_FALSE_NEGATIVE_RATE = 0.01


@dataclass(frozen=True)
class MinHash:
    """Similarity threshold and signature parameters for near-duplicate detection.

    Two documents are linked if their sets of ``shingle_words``-word shingles have a Jaccard similarity of at least
    ``percent``. Every pair that matches in at least ``agreeing_bands`` of the ``bands`` is a candidate. With the
    defaults, a pair at the threshold matches in about 20 of the 64 bands, and the probability that it matches in
    fewer than four is below one in a million.
    """

    shingle_words: int = 5
    percent: int = 75
    bands: int = 64
    band_samples: int = 4
    sketch_bits: int = 1024
    agreeing_bands: int = 4

    def __post_init__(self) -> None:
        if not (
            self.shingle_words > 0
            and 0 < self.percent <= 100
            and 0 < self.agreeing_bands <= self.bands
        ):
            raise ValueError(
                "Shingles need a word, the limit is 1 to 100 percent, and one to all bands must agree"
            )
        if self.sketch_bits < 64 or self.sketch_bits % 64:
            raise ValueError("A sketch is made of whole 64-bit words")
        if self.miss_chance > _MAX_FALSE_NEGATIVE_RATE:
            raise ValueError(
                f"These bands would miss {self.miss_chance:.1%} of the pairs at the limit; use more or shorter ones"
            )

    @property
    def miss_chance(self) -> float:
        """The probability that a pair at the threshold matches in too few bands to be a guaranteed candidate."""
        p_match = (self.percent / 100) ** self.band_samples
        match_counts = range(self.agreeing_bands)
        return sum(
            math.comb(self.bands, n) * p_match**n * (1 - p_match) ** (self.bands - n)
            for n in match_counts
        )

    @property
    def samples(self) -> int:
        return self.bands * self.band_samples

    @property
    def most_differing_bits(self) -> int:
        """The expected Hamming distance between sketches at the threshold, plus five standard deviations."""
        similarity = self.percent / 100
        n_bits = self.sketch_bits
        n_unshared = 2 * self.samples * (1 - similarity)
        parity_bias = math.exp(-2 * n_unshared / n_bits)
        sampling_var = 4 * self.samples * similarity * (1 - similarity) * parity_bias**2
        collision_var = max(
            n_bits / 4 * (1 - parity_bias**2) - n_unshared * parity_bias**2, 0
        )
        return math.ceil(
            n_bits / 2 * (1 - parity_bias)
            + _ERROR_MARGIN * math.sqrt(sampling_var + collision_var)
        )

    def estimate(self, hamming_distance: int) -> float:
        """Estimate the Jaccard similarity from the Hamming distance between two sketches."""
        parity_bias = 1 - 2 * hamming_distance / self.sketch_bits
        return (
            max(1 + self.sketch_bits / (4 * self.samples) * math.log(parity_bias), 0.0)
            if parity_bias > 0
            else 0.0
        )

    def reaches(
        self, n_shared: np.ndarray, left_size: np.ndarray, right_size: np.ndarray
    ) -> np.ndarray:
        """Return whether sets of the given sizes with ``n_shared`` common elements meet the Jaccard threshold."""
        return (n_shared > 0) & (
            100 * n_shared >= self.percent * (left_size + right_size - n_shared)
        )

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's distinct shingles as sorted 64-bit hashes.

        A text with at least one word but fewer than ``shingle_words`` yields a single shingle.
        """
        data, offsets = flatten_bytes(
            pc.binary_join_element_wise(
                pc.ascii_lower(texts.cast(pa.string())), "", " "
            )
        )
        starts, ends = find_true_runs(
            (data != ord(" ")) & ((data < ord("\t")) | (data > ord("\r")))
        )
        word_counts = np.diff(np.searchsorted(starts, offsets))
        # Zero-pad each text so that a short text's shingle does not overlap the next text.
        word_offsets = lengths_to_offsets(word_counts + self.shingle_words)
        word_hashes = np.zeros(word_offsets[-1] + self.shingle_words, np.uint64)
        word_hashes[concat_ranges(word_offsets[:-1], word_counts)] = hash_spans(
            data, starts, ends - starts
        )
        shingles = np.zeros(word_offsets[-1], np.uint64)
        for shift in range(self.shingle_words):
            shingles = mix64(shingles + word_hashes[shift : shift + len(shingles)])
        sizes = np.maximum(word_counts - self.shingle_words + 1, word_counts > 0)
        sorted_shingles = (
            np.sort(shingles[offset : offset + size])
            for offset, size in zip(word_offsets, sizes)
        )
        return [hashes[run_start_mask(hashes)] for hashes in sorted_shingles]

    def sign(self, texts: pa.Array) -> pa.StructArray:
        """Return a ``SIGNATURE_SCHEMA`` struct per text: shingle count, set digest, bucket per band and odd sketch."""
        sets = self.shingle_sets(texts)
        sizes = np.array([len(hashes) for hashes in sets], np.int64)
        values = np.concatenate(sets).astype(np.uint32)
        starts = lengths_to_offsets(sizes)[:-1][sizes > 0]
        seeds = mix64(np.arange(1, self.samples + 1, dtype=np.uint64) * GOLDEN_GAMMA)
        minima = np.zeros((len(sets), self.samples), np.uint64)
        minima[sizes > 0] = np.transpose(
            [
                np.minimum.reduceat(values * coef, starts)
                for coef in np.uint32(seeds) | 1
            ]
        )
        samples = mix64(minima + seeds)

        buckets = samples.reshape(len(sets), self.bands, self.band_samples).sum(
            axis=2, dtype=np.uint64
        )
        bit_indices = np.arange(len(sets))[:, None] * self.sketch_bits + (
            samples % self.sketch_bits
        ).astype(np.int64)
        parities = np.zeros(len(sets) * self.sketch_bits, np.uint8)
        np.bitwise_xor.at(parities, bit_indices.ravel(), 1)
        row_offsets = np.arange(len(sets) + 1)
        columns = {
            "n_shingles": pa.array(sizes),
            "digest": pa.array(
                [xxhash.xxh3_128_digest(hashes) for hashes in sets], pa.binary()
            ),
            "buckets": to_list_array(
                buckets.ravel().view(np.int64), row_offsets * self.bands
            ),
            "sketch": to_list_array(
                np.packbits(parities).view(np.int64),
                row_offsets * (self.sketch_bits // 64),
            ),
        }
        return pa.StructArray.from_arrays(columns.values(), list(columns))

    def linked(self, left: pa.Array, right: pa.Array) -> np.ndarray:
        """Return whether the exact Jaccard similarity of each pair of texts meets the threshold."""
        encoded = pa.concat_arrays([left, right]).dictionary_encode()
        sets = self.shingle_sets(encoded.dictionary)
        is_linked = np.zeros(len(left), bool)
        for pair_idx, (left_idx, right_idx) in enumerate(
            encoded.indices.to_numpy().reshape(2, -1).T
        ):
            n_shared = len(
                np.intersect1d(sets[left_idx], sets[right_idx], assume_unique=True)
            )
            is_linked[pair_idx] = self.reaches(
                n_shared, len(sets[left_idx]), len(sets[right_idx])
            )
        return is_linked
