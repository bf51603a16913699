"""Vectorized tree traversal that routes a block of rows to their leaves.

The upper levels have few nodes, so each of their splits is evaluated for all rows at once as a bitmap. The lower levels
are traversed by tracking each row's current node.
"""

from collections.abc import Sequence

import numpy as np

# A row's path through this many levels fits in one byte, at one bit per level.
_UPPER_LEVELS = 8


def take_unchecked(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Gather values along the last axis. Indices must be in range; bounds checking would double the cost."""
    return values.take(indices, axis=-1, mode="wrap")


class BinnedFlights:
    """A contiguous (C- or Fortran-order) matrix of bin indices with shape (features, flights).

    If ``num_thresholds`` is given for each feature, bitmaps for all possible splits are precomputed, which pays off
    when the block is reused for many trees.
    """

    def __init__(self, bins: np.ndarray, num_thresholds: Sequence[int] = ()) -> None:
        self.bins, self.flights = bins, bins.shape[1]
        self._firsts = np.cumsum([0, *num_thresholds])
        self._answers = np.empty(
            (sum(num_thresholds), (self.flights + 7) // 8), np.uint8
        )
        for feature_bins, offset, count in zip(bins, self._firsts, num_thresholds):
            is_above = (
                np.ascontiguousarray(feature_bins)
                > np.arange(count, dtype=feature_bins.dtype)[:, None]
            )
            self._answers[offset : offset + count] = np.packbits(is_above, axis=1)

    def above(self, features: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
        """For each (feature, threshold) split, return a bitmap of the flights whose bin exceeds the threshold."""
        if self._answers.size:
            return self._answers.take(self._firsts[features] + thresholds, axis=0)
        bitmaps = np.empty((len(features), self._answers.shape[1]), np.uint8)
        for bitmap, feature, threshold in zip(bitmaps, features, thresholds.tolist()):
            bitmap[:] = np.packbits(self.bins[feature] > threshold)
        return bitmaps


class TreeRouter:
    """Routes rows to the leaves of a tree whose thresholds are bin indices."""

    def __init__(self, tree: np.ndarray) -> None:
        is_internal = tree["left"] != tree["right"]
        self._features, self._thresholds = (
            (tree[name] * is_internal).astype(np.intp)
            for name in ("feature", "threshold")
        )
        children = np.column_stack([tree["left"], tree["right"]]).astype(np.intp)
        self._children = children.ravel()

        # Bit n of a node's index within its level is set if its path goes right at level n. A leaf is repeated as both
        # of its own children.
        upper_nodes = np.zeros(0, np.intp)
        frontier = np.zeros(1, np.intp)
        self._upper_levels = 0
        while self._upper_levels < _UPPER_LEVELS and is_internal[frontier].any():
            upper_nodes = np.append(upper_nodes, frontier)
            frontier = children[frontier].T.ravel()
            self._upper_levels += 1
        self._tests = (self._features[upper_nodes], self._thresholds[upper_nodes])
        self._exits = frontier
        self._lower_levels = 0
        while (frontier := children[frontier[is_internal[frontier]]].ravel()).size:
            self._lower_levels += 1

    def look_up(
        self,
        node_values: np.ndarray,
        block: BinnedFlights,
        row_indices: np.ndarray | None = None,
    ) -> np.ndarray:
        """Return the ``node_values`` entry for each row's leaf, optionally restricted to ``row_indices``."""
        paths = self._upper_turns(block)
        if row_indices is not None:
            paths = take_unchecked(paths, row_indices)
        if not self._lower_levels:
            return take_unchecked(take_unchecked(node_values, self._exits), paths)
        feature_stride, row_stride = (
            stride // block.bins.itemsize for stride in block.bins.strides
        )
        row_offsets = (
            np.arange(block.flights) if row_indices is None else row_indices
        ) * row_stride
        feature_offsets = self._features * feature_stride
        thresholds = self._thresholds.astype(block.bins.dtype)
        flat_bins = block.bins.ravel("K")
        nodes = take_unchecked(self._exits, paths)
        for _ in range(self._lower_levels):
            flat_indices = take_unchecked(feature_offsets, nodes)
            flat_indices += row_offsets
            goes_right = take_unchecked(flat_bins, flat_indices) > take_unchecked(
                thresholds, nodes
            )
            nodes += nodes
            nodes += goes_right
            nodes = take_unchecked(self._children, nodes)
        return take_unchecked(node_values, nodes)

    def _upper_turns(self, block: BinnedFlights) -> np.ndarray:
        """Return each row's path through the upper levels, as an index into the nodes immediately below them."""
        split_bitmaps = block.above(*self._tests)
        node_bitmaps = np.empty((len(self._exits), split_bitmaps.shape[1]), np.uint8)
        right_bitmaps = np.empty((self._upper_levels, split_bitmaps.shape[1]), np.uint8)
        node_bitmaps[0] = 0xFF
        for level, bitmap in enumerate(right_bitmaps):
            num_nodes = 1 << level
            left = node_bitmaps[:num_nodes]
            right = node_bitmaps[num_nodes : 2 * num_nodes]
            np.bitwise_and(
                left, split_bitmaps[num_nodes - 1 : 2 * num_nodes - 1], out=right
            )
            left ^= right
            np.bitwise_or.reduce(right, out=bitmap)
        # Unpack to one byte per row and level, then view as uint64 to shift eight rows at once.
        words = np.unpackbits(right_bitmaps, axis=1).view(np.uint64)
        words <<= np.arange(len(words), dtype=np.uint64)[:, None]
        return np.bitwise_or.reduce(words).view(np.uint8)[: block.flights]
