"""Dictionary encoding for groups of correlated binned features.

Flights from the same airport and day share weather features, and flights on the same route share route statistics.
Storing each distinct combination once lets a pass read, test and aggregate a few codes per row instead of one bin per
feature. Groups are inferred separately for each block, and there is no penalty when no features are correlated.
"""

from collections.abc import Sequence

import numpy as np

from flightlens.models.binning import MAX_BINS
from flightlens.models.routing import take_unchecked

# (feature indices, bin table of shape (features, combinations), combination code for each flight)
FeatureGroup = tuple[list[int], np.ndarray, np.ndarray]

_LEAVES_PER_WORD = 64


def group_features(matrix: np.ndarray) -> tuple[np.ndarray, list[FeatureGroup]]:
    """Split a bin matrix into ungrouped feature rows and dictionary-encoded feature groups.

    Features are assigned greedily in descending order of cardinality. Each is added to the group whose table grows
    the least, provided that takes fewer entries than storing the feature as its own row.
    """
    groups: list[FeatureGroup] = []
    cardinalities = np.array(
        [np.count_nonzero(np.bincount(feature_bins)) for feature_bins in matrix]
    )
    for feature in np.argsort(-cardinalities, kind="stable").tolist():
        feature_bins = matrix[feature]
        added_entries = [_count_added_entries(group, feature_bins) for group in groups]
        if added_entries and min(added_entries) < len(feature_bins):
            features, table, codes = groups.pop(int(np.argmin(added_entries)))
        else:
            features, table, codes = (
                [],
                np.empty((0, 1), np.uint8),
                np.zeros(len(feature_bins), np.uint8),
            )
        pairs, codes = np.unique(
            _encode_bin_pairs(codes, feature_bins), return_inverse=True
        )
        table = np.vstack(
            [
                take_unchecked(table, pairs // MAX_BINS),
                (pairs % MAX_BINS).astype(np.uint8),
            ]
        )
        groups.append(
            (
                [*features, feature],
                table,
                codes.astype(np.min_scalar_type(len(pairs) - 1)),
            )
        )
    ungrouped = sorted(features[0] for features, _, _ in groups if len(features) == 1)
    return matrix[ungrouped], [group for group in groups if len(group[0]) > 1]


def to_feature_groups(
    ungrouped_bins: np.ndarray, groups: Sequence[FeatureGroup]
) -> list[FeatureGroup]:
    """Convert the output of ``group_features`` to one list, wrapping each ungrouped feature in its own group."""
    grouped = {feature for features, _, _ in groups for feature in features}
    ungrouped = (
        feature
        for feature in range(len(ungrouped_bins) + len(grouped))
        if feature not in grouped
    )
    identity_table = np.arange(MAX_BINS, dtype=np.uint8)[None]
    return [
        *groups,
        *(
            ([feature], identity_table, bins)
            for feature, bins in zip(ungrouped, ungrouped_bins)
        ),
    ]


class LeafFinder:
    """Finds the rows that reach selected leaves of a tree whose thresholds are bin indices.

    Each bin of a split feature has a bitmask of the leaves that remain reachable. ANDing the masks for a row's bins
    leaves only the bit of the leaf that the row reaches.
    """

    def __init__(self, tree: np.ndarray, leaves: Sequence[int]) -> None:
        offsets = range(0, len(leaves), _LEAVES_PER_WORD)
        self._words = [
            (
                offset,
                _reachable_leaf_masks(tree, leaves[offset : offset + _LEAVES_PER_WORD]),
            )
            for offset in offsets
        ]

    def find(
        self, groups: Sequence[FeatureGroup], row_mask: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of rows in ``row_mask`` that reach a selected leaf, and each leaf's index in ``leaves``."""
        matches = []
        for offset, feature_masks in self._words:
            leaf_bits = None
            for features, table, codes in groups:
                if masks := [
                    take_unchecked(feature_masks[f], bins)
                    for f, bins in zip(features, table)
                    if f in feature_masks
                ]:
                    reachable = take_unchecked(np.bitwise_and.reduce(masks), codes)
                    leaf_bits = (
                        reachable
                        if leaf_bits is None
                        else np.bitwise_and(leaf_bits, reachable, out=leaf_bits)
                    )
            leaf_bits = row_mask if leaf_bits is None else leaf_bits
            row_indices = np.flatnonzero(row_mask & (leaf_bits != 0))
            # Exactly one bit is set, so its index can be read from the float64 exponent.
            exponents = (
                take_unchecked(leaf_bits, row_indices).astype(np.float64).view(np.int64)
                >> 52
            )
            matches.append((row_indices, exponents + (offset - 1023)))
        return (
            matches[0]
            if len(matches) == 1
            else tuple(map(np.concatenate, zip(*matches)))
        )


def _reachable_leaf_masks(
    tree: np.ndarray, leaves: Sequence[int]
) -> dict[int, np.ndarray]:
    """For each split feature and bin, return a bitmask of the leaves not excluded by any split on that feature."""
    internal_nodes = np.flatnonzero(tree["left"] != tree["right"])
    features, thresholds, lefts, rights = (
        tree[name][internal_nodes] for name in ("feature", "threshold", "left", "right")
    )
    subtree_masks = [0] * len(tree)
    for bit_index, leaf in enumerate(leaves):
        subtree_masks[leaf] = 1 << bit_index
    for node, left, right in reversed(
        np.column_stack([internal_nodes, lefts, rights]).tolist()
    ):
        subtree_masks[node] = subtree_masks[left] | subtree_masks[right]
    subtree_masks = np.array(subtree_masks, np.min_scalar_type(subtree_masks[0]))

    split_features, feature_rows = np.unique(features, return_inverse=True)
    excluded_from, excluded_up_to = np.zeros(
        (2, len(split_features), MAX_BINS), subtree_masks.dtype
    )
    np.bitwise_or.at(
        excluded_from, (feature_rows, thresholds.astype(int) + 1), subtree_masks[lefts]
    )
    np.bitwise_or.at(
        excluded_up_to, (feature_rows, thresholds.astype(int)), subtree_masks[rights]
    )
    excluded = (
        np.bitwise_or.accumulate(excluded_from, 1)
        | np.bitwise_or.accumulate(excluded_up_to[:, ::-1], 1)[:, ::-1]
    )
    return dict(zip(split_features.tolist(), excluded ^ subtree_masks[0]))


def _encode_bin_pairs(codes: np.ndarray, bins: np.ndarray) -> np.ndarray:
    return codes.astype(np.uint32) * MAX_BINS + bins


def _count_added_entries(group: FeatureGroup, bins: np.ndarray) -> int:
    """Return the number of entries that a feature with these bins would add to the group's table."""
    features, table, codes = group
    return (len(features) + 1) * (
        np.count_nonzero(np.diff(np.sort(_encode_bin_pairs(codes, bins)))) + 1
    ) - table.size
