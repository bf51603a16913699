"""Split texts into minimizer-based segments to co-locate identical windows without shuffling every window.

A window's anchor is its minimizer: the substring with the smallest hash, which depends only on the window's content.
A segment is a run of consecutive windows with the same anchor. Identical windows therefore belong to segments with
the same anchor, and a window whose anchor is unique to one document is also unique to that document.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from flightlens.llm.arrays import (
    GOLDEN_GAMMA,
    to_binary_array,
    sliding_uint64_view,
    hash_spans,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
)

_CHUNK_WINDOWS = 1 << 15
_POSITION_BITS = 32


class Segments(NamedTuple):
    """Parallel arrays holding each segment's start offset, window count and anchor hash."""

    starts: np.ndarray
    windows: np.ndarray
    anchors: np.ndarray

    @classmethod
    def find(cls, data: np.ndarray, offsets: np.ndarray, window: int) -> Segments:
        """Split concatenated texts into segments. Windows never cross text boundaries."""
        window_counts = np.maximum(np.diff(offsets) - window + 1, 0)
        is_window_start = np.repeat(
            np.tile([True, False], len(window_counts)),
            np.c_[window_counts, np.diff(offsets) - window_counts].ravel(),
        )
        parts = [
            cls(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint64))
        ]
        for start in range(0, len(data) - window + 1, _CHUNK_WINDOWS):
            hashes, minimizer_idx = _compute_minimizers(
                data[start : start + _CHUNK_WINDOWS + window - 1], window
            )
            minimizer_idx[~is_window_start[start : start + len(minimizer_idx)]] = -1
            run_starts = np.flatnonzero(run_start_mask(minimizer_idx))
            runs = cls(
                start + run_starts,
                np.diff(run_starts, append=len(minimizer_idx)),
                mix64(hashes[minimizer_idx[run_starts]]),
            )
            parts.append(runs.take(minimizer_idx[run_starts] >= 0))
        return cls.concatenate(parts)

    @classmethod
    def concatenate(cls, parts: list[Segments]) -> Segments:
        return cls(*map(np.concatenate, zip(*parts)))

    def take(self, indexer: np.ndarray) -> Segments:
        return Segments(*(column[indexer] for column in self))

    def texts(self, data: np.ndarray, window: int) -> pa.Array:
        """Return the bytes covered by each segment."""
        lengths = self.windows + window - 1
        max_length = lengths.max(initial=1)
        rows = np.lib.stride_tricks.sliding_window_view(
            np.pad(data, (0, max_length)), max_length
        )[self.starts]
        return to_binary_array(
            rows[np.arange(max_length) < lengths[:, None]], lengths_to_offsets(lengths)
        )

    def single_windows(self, data: np.ndarray, window: int) -> Segments:
        """Explode into one segment per window, using the hash of the whole window as its anchor."""
        starts = concat_ranges(self.starts, self.windows)
        return Segments(
            starts,
            np.ones_like(starts),
            hash_spans(data, starts, np.full(len(starts), window)),
        )


def _compute_minimizers(data: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of every k-gram and the position of each window's minimizer, taking the leftmost on ties."""
    kgram_length = max(8, window * 2 // 3 // 8 * 8)
    num_kgrams = len(data) - kgram_length + 1
    kgrams_per_window = window - kgram_length + 1
    words = mix64(sliding_uint64_view(data).copy())
    hashes = np.zeros(num_kgrams, np.uint64)
    for offset in range(0, kgram_length, 8):
        hashes = (hashes + words[offset : offset + num_kgrams]) * GOLDEN_GAMMA
    min_keys = (hashes >> _POSITION_BITS << _POSITION_BITS).view(np.int64) + np.arange(
        num_kgrams
    )
    width = 1
    while width < kgrams_per_window:
        step = min(width, kgrams_per_window - width)
        min_keys = np.minimum(min_keys[:-step], min_keys[step:])
        width = width + step
    return hashes, min_keys & (1 << _POSITION_BITS) - 1
