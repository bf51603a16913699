"""Blockwise suffix sorting with a difference cover.

Only a sample of the suffixes is fully ranked: those whose position modulo the period is in the cover. For any two
positions, some shift smaller than the period moves both into the sample. Suffixes are then sorted by prefix, one
bucket at a time. Two suffixes that match for a full period are ordered by a single comparison of sample ranks,
regardless of the length of their common prefix. Only the text, the sample ranks and one bucket are held in memory.
"""

from collections.abc import Iterator

import numpy as np

from flightlens.llm.arrays import sliding_uint64_view, run_start_mask

# A perfect difference cover: every residue modulo the period is the difference of two of its members.
COVER_PERIOD = 31
DIFFERENCE_COVER = (0, 1, 3, 8, 12, 18)

KEY_BYTES = 8

_COVER_INDEX = np.array(
    [
        DIFFERENCE_COVER.index(residue) if residue in DIFFERENCE_COVER else -1
        for residue in range(COVER_PERIOD)
    ]
)
_IN_COVER_AFTER_SHIFT = (
    _COVER_INDEX[
        np.add.outer(np.arange(COVER_PERIOD), np.arange(COVER_PERIOD)) % COVER_PERIOD
    ]
    >= 0
)
_COVER_SHIFT_TABLE = (
    _IN_COVER_AFTER_SHIFT[:, None] & _IN_COVER_AFTER_SHIFT[None, :]
).argmax(axis=2)
_SPLITTER_SAMPLES = 64


class SuffixSorter:
    """Sorts selected suffixes of a byte array."""

    def __init__(self, text: np.ndarray):
        self._size = len(text)
        self._keys = sliding_uint64_view(text, COVER_PERIOD + KEY_BYTES, order=">")
        self._ranks = self._rank_sample()

    def sorted_buckets(
        self, positions: np.ndarray, bucket_size: int = 1 << 16
    ) -> Iterator[np.ndarray]:
        """Yield the suffix array of ``positions`` in buckets. Suffixes with the same 8-byte prefix share a bucket."""
        step = max(1, bucket_size // _SPLITTER_SAMPLES)
        splitters = np.unique(
            np.sort(self._key(positions[::step]))[
                bucket_size // step :: bucket_size // step
            ]
        )
        bucket_ids = np.searchsorted(splitters, self._key(positions)).astype(
            np.min_scalar_type(len(splitters))
        )
        for bucket_id in range(len(splitters) + 1):
            if len(suffixes := positions[bucket_ids == bucket_id]):
                yield self._resolve_ties(*self._sort_by_period(suffixes))

    def same_prefix(
        self, left: np.ndarray, right: np.ndarray, length: int
    ) -> np.ndarray:
        """Return whether the first ``length`` bytes of each pair of suffixes are equal.

        ``length`` must be at least 8, and every suffix must have at least ``length`` bytes.
        """
        is_equal = np.ones(len(left), bool)
        for depth in (*range(0, length - KEY_BYTES, KEY_BYTES), length - KEY_BYTES):
            is_equal &= self._keys[left + depth] == self._keys[right + depth]
        return is_equal

    def _key(self, positions: np.ndarray) -> np.ndarray:
        return self._keys[positions].astype(np.uint64)

    def _sort_by_period(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions sorted by a prefix of at least one period, and a mask of where each tie group starts."""
        keys = self._key(positions)
        order = keys.argsort()
        positions = positions[order]
        is_group_start = run_start_mask(keys[order])
        # Each key packs the group id into the high bits, followed by as many further text bytes as fit.
        step = (64 - max(len(positions), 1).bit_length()) // 8
        for depth in range(KEY_BYTES, COVER_PERIOD, step):
            group_ids = np.cumsum(is_group_start, dtype=np.uint64)
            keys = group_ids << np.uint64(8 * step) | self._key(
                positions + depth
            ) >> np.uint64(64 - 8 * step)
            is_unsorted = np.zeros(len(positions) + 1, bool)
            is_unsorted[group_ids[1:][keys[1:] < keys[:-1]]] = True
            indices = np.flatnonzero(is_unsorted[group_ids])
            order = indices[keys[indices].argsort()]
            positions[indices], keys[indices] = positions[order], keys[order]
            is_group_start = run_start_mask(keys)
        return positions, is_group_start

    def _rank_sample(self) -> np.ndarray:
        """Rank the sample suffixes by prefix doubling. Shifting a sample position by whole periods keeps it sampled."""
        positions = np.add.outer(
            np.arange(0, self._size + 2 * COVER_PERIOD, COVER_PERIOD), DIFFERENCE_COVER
        ).ravel()
        # Ranks decrease past the end of the text, so a suffix sorts before any longer suffix that it is a prefix of.
        ranks = -1 - np.arange(len(positions))
        sorted_positions, is_group_start = self._sort_by_period(
            positions[positions < self._size]
        )
        sample_idx = _sample_index(sorted_positions)
        indices = np.arange(len(sorted_positions))
        stride = len(DIFFERENCE_COVER)
        while len(sample_idx):
            ranks[sample_idx] = np.maximum.accumulate(
                np.where(is_group_start, indices, 0)
            )
            is_tied = _tie_mask(is_group_start)
            sample_idx = sample_idx[is_tied]
            indices = indices[is_tied]
            next_idx = sample_idx + stride
            next_ranks = np.where(
                next_idx < len(ranks), ranks.take(next_idx, mode="clip"), -1 - next_idx
            )
            keys = ranks[sample_idx] * (8 * len(ranks)) + next_ranks
            order = keys.argsort()
            sample_idx = sample_idx[order]
            is_group_start = run_start_mask(keys[order])
            stride = 2 * stride
        return ranks

    def _resolve_ties(
        self, positions: np.ndarray, is_group_start: np.ndarray
    ) -> np.ndarray:
        """Quicksort all tie groups at once, comparing each suffix with its group's pivot by sample rank."""
        indices = np.arange(len(positions))
        while (is_tied := _tie_mask(is_group_start)).any():
            indices = indices[is_tied]
            group_starts = np.flatnonzero(is_group_start[is_tied])
            suffixes = positions[indices]
            group_sizes = np.diff(group_starts, append=len(indices))
            pivots = np.repeat(suffixes[group_starts + group_sizes // 2], group_sizes)
            shift = _COVER_SHIFT_TABLE[suffixes % COVER_PERIOD, pivots % COVER_PERIOD]
            comparisons = np.sign(
                self._ranks[_sample_index(suffixes + shift)]
                - self._ranks[_sample_index(pivots + shift)]
            )
            keys = np.repeat(3 * group_starts, group_sizes) + comparisons
            order = keys.argsort(kind="stable")
            positions[indices], is_group_start = suffixes[order], run_start_mask(
                keys[order]
            )
        return positions


def _sample_index(positions: np.ndarray) -> np.ndarray:
    periods = positions // COVER_PERIOD
    return (
        periods * len(DIFFERENCE_COVER)
        + _COVER_INDEX[positions - periods * COVER_PERIOD]
    )


def _tie_mask(is_group_start: np.ndarray) -> np.ndarray:
    """Return a mask of the elements that belong to a group of two or more."""
    is_tied = ~is_group_start
    is_tied[:-1] |= ~is_group_start[1:]
    return is_tied
