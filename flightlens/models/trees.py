"""Shared utilities for random forests and boosting: histogram-based split finding, ensemble scoring and persistence."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from flightlens.models.binning import bin_matrix
from flightlens.models.matrices import to_double_array
from flightlens.models.routing import BinnedFlights, TreeRouter
from flightlens.storage.formats import scan_parquet, create_small_table, write_parquet

# A tree is an array of nodes with the root at index 0. A leaf's ``left`` and ``right`` point to itself. During
# training, thresholds are bin indices.
_ROUTING_FIELDS = [
    ("feature", "i4"),
    ("threshold", "f8"),
    ("left", "i4"),
    ("right", "i4"),
]
NODE_DTYPE = np.dtype(
    [*_ROUTING_FIELDS, ("value", "f8"), ("weight", "f8"), ("gain", "f8")]
)

# Differences between means within this tolerance are treated as floating-point error.
_EPSILON = 1e-12

# Saved nodes use the same field names as MLlib's tree models, so MLlib model files can also be loaded.
_FLAT_NODE_SCHEMA = "feature int, threshold double, left int, right int, value double, weight double, gain double, id int, treeID int"
_SAVE_NODE_EXPR = """struct(
    id, value AS prediction, array(weight, weight * value) AS impurityStats, gain,
    if(`left` = id, -1, `left`) AS leftChild, if(`right` = id, -1, `right`) AS rightChild,
    struct(if(`left` = id, -1, feature) AS featureIndex, array(threshold) AS leftCategoriesOrThreshold) AS split
) AS nodeData"""
_LOAD_NODE_EXPRS = (
    "greatest(split.featureIndex, 0) AS feature",
    "coalesce(get(split.leftCategoriesOrThreshold, 0), 0) AS threshold",
    "if(leftChild < 0, id, leftChild) AS `left`",
    "if(rightChild < 0, id, rightChild) AS `right`",
    "prediction AS value",
    "impurityStats[0] AS weight",
    "greatest(gain, 0) AS gain",
)


@dataclass(frozen=True, eq=False)
class TreeEnsemble:
    """An additive tree ensemble whose prediction is the sum of its tree outputs scaled by ``rate``."""

    members: Sequence[np.ndarray]
    rate: float = 1.0

    @classmethod
    def from_bins(
        cls,
        trees: Sequence[np.ndarray],
        bin_edges: Sequence[np.ndarray],
        rate: float = 1.0,
    ) -> TreeEnsemble:
        """Build an ensemble from trees trained on binned data, converting bin indices to raw feature thresholds."""
        edges = np.concatenate(bin_edges)
        offsets = np.cumsum([0, *map(len, bin_edges)])
        members = [tree.copy() for tree in trees]
        for tree in members:
            is_split = tree["left"] != tree["right"]
            tree["threshold"][is_split] = edges[
                offsets[tree["feature"][is_split]]
                + tree["threshold"][is_split].astype(int)
            ]
        return cls(members, rate)

    @classmethod
    def load(cls, spark: SparkSession, path: str, rate: float = 1.0) -> TreeEnsemble:
        nodes_df = scan_parquet(spark, f"{path}/data").select("treeID", "nodeData.*")
        table = nodes_df.selectExpr("treeID", "id", *_LOAD_NODE_EXPRS).toArrow()
        table = table.sort_by([("treeID", "ascending"), ("id", "ascending")])
        nodes = np.empty(len(table), NODE_DTYPE)
        for name in NODE_DTYPE.names:
            nodes[name] = table[name].to_numpy()
        return cls(
            np.split(nodes, np.flatnonzero(table["id"].to_numpy() == 0)[1:]), rate
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the ensemble to Parquet with one row per node."""

        def explode_nodes(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for row in (row for batch in batches for row in batch.to_pylist()):
                tree = np.frombuffer(row["nodes"], NODE_DTYPE)
                ids = {
                    "id": np.arange(len(tree), dtype="i4"),
                    "treeID": np.full(len(tree), row["treeID"], "i4"),
                }
                yield pa.record_batch(
                    {name: tree[name].copy() for name in NODE_DTYPE.names} | ids
                )

        trees_df = create_small_table(
            spark,
            enumerate(tree.tobytes() for tree in self.members),
            "treeID int, nodes binary",
        )
        write_parquet(
            trees_df.mapInArrow(explode_nodes, _FLAT_NODE_SCHEMA).selectExpr(
                "treeID", _SAVE_NODE_EXPR
            ),
            f"{path}/data",
        )

    @property
    def treeWeights(self) -> list[float]:
        """The weight of each tree. Named to match MLlib's ensemble API."""
        return [self.rate] * len(self.members)

    def prediction(self, spark: SparkSession, features: Sequence[str]) -> Column:
        """Broadcast the trees and return a column that scores each row from its ``features``."""
        broadcast_model = self._broadcast(spark, len(features))

        @F.arrow_udf("double")
        def predict_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            bin_edges, trees = broadcast_model.value
            predict = _make_predictor(bin_edges, trees)
            for batch in batches:
                yield pa.array(predict(bin_matrix(batch, bin_edges)))

        return predict_udf(to_double_array(features)) * self.rate

    def swapped_predictions(
        self, spark: SparkSession, features: Sequence[str], swap_cols: Sequence[str]
    ) -> Column:
        """Return an array of predictions, one per feature, each with only that feature read from ``swap_cols``."""
        broadcast_model = self._broadcast(spark, len(features))
        rate = self.rate

        @F.arrow_udf("array<double>")
        def predict_swapped_udf(
            batches: Iterator[tuple[pa.Array, pa.Array]],
        ) -> Iterator[pa.Array]:
            bin_edges, trees = broadcast_model.value
            predict = _make_predictor(bin_edges, trees)
            masks = np.eye(len(bin_edges), dtype=bool)[:, :, None]
            for batch_pair in batches:
                base_bins, swap_bins = (
                    bin_matrix(batch, bin_edges) for batch in batch_pair
                )
                scores = (
                    np.column_stack(
                        [
                            predict(np.where(mask, swap_bins, base_bins))
                            for mask in masks
                        ]
                    ).ravel()
                    * rate
                )
                yield pa.ListArray.from_arrays(
                    np.arange(0, len(scores) + 1, len(bin_edges), np.int32), scores
                )

        return predict_swapped_udf(
            to_double_array(features), to_double_array(swap_cols)
        )

    def _broadcast(self, spark: SparkSession, num_features: int) -> Broadcast:
        """Broadcast each feature's sorted thresholds as bin edges, with each tree's values and binned routing nodes."""
        trees = [select_routing_fields(tree) for tree in self.members]
        nodes = np.concatenate(trees)
        is_split = nodes["left"] != nodes["right"]
        bin_edges = []
        for feature in range(num_features):
            node_idx = np.flatnonzero(is_split & (nodes["feature"] == feature))
            edges, nodes["threshold"][node_idx] = np.unique(
                nodes["threshold"][node_idx], return_inverse=True
            )
            bin_edges.append(edges)
        binned_trees = np.split(
            nodes, np.cumsum([len(tree) for tree in trees[:-1]], dtype=int)
        )
        values = [tree["value"].copy() for tree in self.members]
        return spark.sparkContext.broadcast(
            (bin_edges, list(zip(values, binned_trees)))
        )


def _make_predictor(
    bin_edges: Sequence[np.ndarray], trees: Sequence[tuple[np.ndarray, np.ndarray]]
) -> Callable[[np.ndarray], np.ndarray]:
    """Return a function that takes a ``bin_matrix`` and sums each flight's leaf values across all trees."""
    routers = [(values, TreeRouter(tree)) for values, tree in trees]

    def predict(bins: np.ndarray) -> np.ndarray:
        block = BinnedFlights(bins, [len(edges) for edges in bin_edges])
        return sum(router.look_up(values, block) for values, router in routers)

    return predict


def init_tree() -> np.ndarray:
    """Create a tree with a single leaf."""
    return np.zeros(1, NODE_DTYPE)


def select_routing_fields(tree: np.ndarray) -> np.ndarray:
    """Return the tree with only the node fields that ``TreeRouter`` needs."""
    return tree[[name for name, _ in _ROUTING_FIELDS]].astype(_ROUTING_FIELDS)


def find_best_splits(
    histograms: np.ndarray, candidate_features: np.ndarray, least_rows: int
) -> np.ndarray:
    """Find the split that most reduces each leaf's weighted variance, as three nodes: parent, left and right child.

    ``histograms`` holds the row count, weight sum and weighted target sum, each by leaf, candidate feature and bin.
    A leaf that no split improves has a ``gain`` of 0.
    """
    left = histograms.cumsum(axis=-1)
    right = left[..., -1:] - left
    with np.errstate(divide="ignore", invalid="ignore"):
        squared_diff = (left[2] / left[1] - right[2] / right[1]) ** 2
        is_valid = (
            (left[0] >= least_rows)
            & (right[0] >= least_rows)
            & (squared_diff > _EPSILON**2)
        )
        scores = np.where(is_valid, squared_diff * left[1] * right[1], 0)
        leaves = np.arange(len(scores))
        best_candidate, best_bin = np.divmod(
            scores.reshape(len(scores), -1).argmax(axis=1), scores.shape[-1]
        )
        left_stats, right_stats = (
            side[:, leaves, best_candidate, best_bin] for side in (left, right)
        )
        _, weight, target_sum = np.stack(
            [left_stats + right_stats, left_stats, right_stats], axis=-1
        )
        splits = np.zeros((len(leaves), 3), NODE_DTYPE)
        splits["weight"], splits["value"] = weight, np.nan_to_num(target_sum / weight)
        splits["gain"][:, 0] = np.nan_to_num(
            scores[leaves, best_candidate, best_bin] / weight[:, 0] ** 2
        )
    splits["feature"][:, 0], splits["threshold"][:, 0] = (
        candidate_features[leaves, best_candidate],
        best_bin,
    )
    return splits


def apply_splits(tree: np.ndarray, splits: np.ndarray) -> tuple[np.ndarray, int]:
    """Apply ``find_best_splits`` output to the trailing leaves. Return the new tree and the number of leaves appended."""
    has_gain = splits["gain"][:, 0] > 0
    first_leaf = len(tree) - len(splits)
    new_tree = np.concatenate(
        [tree[:first_leaf], splits[:, 0], splits[has_gain, 1:].ravel()]
    )
    new_tree["left"][first_leaf:] = new_tree["right"][first_leaf:] = np.arange(
        first_leaf, len(new_tree)
    )
    parents = first_leaf + np.flatnonzero(has_gain)
    left_children = np.arange(len(tree), len(new_tree), 2)
    new_tree["left"][parents], new_tree["right"][parents] = (
        left_children,
        left_children + 1,
    )
    return new_tree, len(new_tree) - len(tree)
