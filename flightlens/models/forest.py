"""A class-balanced random forest."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark import RDD
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlens.columns import LABEL_COLUMN
from flightlens.frames import all_columns
from flightlens.models.binning import (
    build_binned_blocks,
    fit_bin_edges,
    persist_blocks,
    unpersist_blocks,
    training_tasks,
)
from flightlens.models.routing import BinnedFlights, TreeRouter, take_unchecked
from flightlens.models.trees import (
    TreeEnsemble,
    find_best_splits,
    apply_splits,
    select_routing_fields,
    init_tree,
)
from flightlens.operators.sampling import SEED
from flightlens.operators.scaling import LabelCounts
from flightlens.session import run_concurrently
from flightlens.storage.files import read_json, write_json
from flightlens.storage.formats import create_small_table

BASELINE_TREES = 300
WEATHER_TREES = 400
DEPTH = 12

_MAX_BINS = 32
_TREES_PER_GROUP = 100
_MIN_ROWS_PER_TASK = 600_000
_ROWS_PER_BLOCK = 40_000

# Lookup table for a row's bootstrap count: 65,536 evenly spaced quantiles of the Poisson distribution with mean 1.
_POISSON_CDF = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(9)])
_BOOTSTRAP_COUNTS = _POISSON_CDF.searchsorted(
    (np.arange(1 << 16) + 0.5) / (1 << 16)
).astype(np.uint8)
_FIRST_NONZERO_INDEX = int(_BOOTSTRAP_COUNTS.searchsorted(1))

# Histograms are sparse at deep levels, so they are shuffled as (bitmap of nonzero entries, nonzero counts).
Histogram = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class Forest:
    """A random forest trained in concurrent tree groups. Each pass over the binned data adds a level to a whole group.

    For a binary label, variance is half the Gini impurity and a leaf's mean is its fraction of delayed flights, so
    these regression trees are equivalent to standard classification trees.
    """

    features: Sequence[str]
    groves: Sequence[TreeEnsemble]

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        features: Sequence[str],
        trees: int = WEATHER_TREES,
        depth: int = DEPTH,
        seed: int = SEED,
    ) -> Forest:
        """Train each tree on its own bootstrap sample of all rows, considering sqrt(number of features) per split."""
        spark = train_df.sparkSession
        counts = LabelCounts.of(train_df).require_both()
        weights = [
            counts.flights / (2 * class_count)
            for class_count in (counts.flights - counts.delayed, counts.delayed)
        ]
        bin_edges = fit_bin_edges(train_df, features, _MAX_BINS)
        num_tasks = training_tasks(spark, counts.flights, _MIN_ROWS_PER_TASK)
        blocks = persist_blocks(
            spark,
            build_binned_blocks(
                train_df,
                features,
                bin_edges,
                [LABEL_COLUMN],
                num_tasks,
                _ROWS_PER_BLOCK,
            ),
        )
        train_group = partial(
            _train_tree_group, blocks, bin_edges, weights, depth, seed % (1 << 64)
        )
        tree_groups = [
            range(trees)[start : start + _TREES_PER_GROUP]
            for start in range(0, trees, _TREES_PER_GROUP)
        ]
        try:
            blocks.count()
            return cls(
                list(features),
                run_concurrently(
                    spark, [partial(train_group, tree_ids) for tree_ids in tree_groups]
                ),
            )
        finally:
            unpersist_blocks(spark, blocks)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Forest:
        metadata = read_json(spark, f"{path}/model.json")
        loaders = [
            partial(TreeEnsemble.load, spark, f"{path}/grove-{n}")
            for n in range(metadata["groves"])
        ]
        return cls(metadata["features"], run_concurrently(spark, loaders))

    def save(self, spark: SparkSession, path: str) -> None:
        run_concurrently(
            spark,
            [
                partial(group.save, spark, f"{path}/grove-{n}")
                for n, group in enumerate(self.groves)
            ],
        )
        write_json(
            spark,
            f"{path}/model.json",
            {"features": self.features, "groves": len(self.groves)},
        )

    @property
    def members(self) -> list[np.ndarray]:
        return [tree for group in self.groves for tree in group.members]

    @property
    def trees(self) -> int:
        return len(self.members)

    def score(self, df: DataFrame) -> DataFrame:
        spark = df.sparkSession
        # Repartition first: traversing hundreds of deep trees costs far more than a shuffle, and a test period often
        # spans only a few files.
        num_partitions = max(
            spark.sparkContext.defaultParallelism,
            int(spark.conf.get("spark.sql.shuffle.partitions")),
        )
        prediction_sum = TreeEnsemble(self.members).prediction(spark, self.features)
        # Clamp to [0, 1]: leaf means are computed by subtraction, so rounding errors can push them out of range.
        score = F.greatest(F.lit(0.0), F.least(prediction_sum / self.trees, F.lit(1.0)))
        return df.repartition(num_partitions).select(
            *all_columns(df), score.alias("score")
        )

    def feature_importance(self, spark: SparkSession) -> DataFrame:
        """Return each feature's share of the total impurity decrease, ranked by ``place`` from least to most important."""
        num_features = len(self.features)
        gains = sum(
            np.bincount(tree["feature"], tree["gain"] * tree["weight"], num_features)
            for tree in self.members
        )
        ranked = sorted(zip((gains / (gains.sum() or 1)).tolist(), self.features))
        rows = [
            (feature, importance, rank)
            for rank, (importance, feature) in enumerate(ranked, 1)
        ]
        return create_small_table(
            spark, rows, "feature string, importance double, place int"
        )


def _train_tree_group(
    blocks: RDD,
    cuts: Sequence[np.ndarray],
    weights: Sequence[float],
    depth: int,
    seed: int,
    numbers: range,
) -> TreeEnsemble:
    """Train the trees with IDs in ``numbers``, grouping per-partition histograms by tree to choose the splits."""
    trees = {tree_id: init_tree() for tree_id in numbers}
    new_leaf_counts = dict.fromkeys(numbers, 1)
    for level in range(depth):
        candidates = {
            tree_id: _sample_features([seed, tree_id, 0, level], n, len(cuts))
            for tree_id, n in new_leaf_counts.items()
            if n
        }
        if not candidates:
            break
        active_trees = {
            tree_id: select_routing_fields(trees[tree_id]) for tree_id in candidates
        }
        histograms = blocks.mapPartitionsWithIndex(
            partial(_build_histograms, active_trees, candidates, seed)
        )
        histograms_by_tree = histograms.groupByKey(blocks.getNumPartitions())
        for tree_id, splits in histograms_by_tree.map(
            partial(_choose_splits, candidates, weights)
        ).collect():
            trees[tree_id], new_leaf_counts[tree_id] = apply_splits(
                trees[tree_id], splits
            )
    return TreeEnsemble.from_bins(list(trees.values()), cuts)


def _sample_features(
    seed: Sequence[int], num_leaves: int, num_features: int
) -> np.ndarray:
    """Sample an independent subset of candidate features for each leaf."""
    permutations = (
        np.random.default_rng(seed).random((num_leaves, num_features)).argsort(axis=1)
    )
    return permutations[:, : math.ceil(math.sqrt(num_features))].astype(
        np.min_scalar_type(num_features)
    )


def _build_histograms(
    trees: Mapping[int, np.ndarray],
    tried: Mapping[int, np.ndarray],
    seed: int,
    task: int,
    blocks: Iterable[np.ndarray],
) -> Iterator[tuple[int, Histogram]]:
    """For each tree, count the partition's bootstrapped rows by candidate feature, new leaf, label and bin."""
    blocks = [_prepare_block(block) for block in blocks]
    if not blocks:
        return
    for tree_id, tree in trees.items():
        rng = np.random.PCG64([seed, tree_id, 1, task])
        router = TreeRouter(tree)
        num_leaves = len(tried[tree_id])
        # Leaves from earlier levels are final. Their rows all map to slot 0, which is dropped after counting.
        node_slots = np.maximum(np.arange(len(tree)) - (len(tree) - num_leaves - 1), 0)
        candidates = np.pad(tried[tree_id].T, [(0, 0), (1, 0)]).astype(
            np.intp, order="C"
        )
        counts = np.zeros((len(candidates), (num_leaves + 1) * 2 * _MAX_BINS), np.int32)
        for block, labeled_bins in blocks:
            draws = rng.random_raw(math.ceil(block.flights / 4)).view(np.uint16)[
                : block.flights
            ]
            sampled_rows = np.flatnonzero(draws >= _FIRST_NONZERO_INDEX)
            bootstrap_counts = take_unchecked(
                _BOOTSTRAP_COUNTS, take_unchecked(draws, sampled_rows)
            ).astype(np.int32)
            row_slots = router.look_up(node_slots, block, sampled_rows)
            row_offsets = sampled_rows * len(block.bins)
            slot_offsets = row_slots * (2 * _MAX_BINS)
            for histogram, slot_features in zip(counts, candidates):
                indices = take_unchecked(slot_features, row_slots)
                indices += row_offsets
                np.add.at(
                    histogram,
                    np.add(
                        slot_offsets, take_unchecked(labeled_bins, indices), out=indices
                    ),
                    bootstrap_counts,
                )
        counts = counts[:, 2 * _MAX_BINS :].ravel()
        nonzero = counts > 0
        yield tree_id, (
            np.packbits(nonzero),
            counts.compress(nonzero).astype(np.min_scalar_type(int(counts.max()))),
        )


def _prepare_block(block: np.ndarray) -> tuple[BinnedFlights, np.ndarray]:
    """Return the block with precomputed splits, and its bins flattened by flight and offset by ``_MAX_BINS`` if delayed."""
    bins, labels = block[:-1], block[-1]
    return BinnedFlights(np.asfortranarray(bins), [_MAX_BINS - 1] * len(bins)), (
        bins + labels * _MAX_BINS
    ).ravel("F")


def _choose_splits(
    tried: Mapping[int, np.ndarray],
    weights: Sequence[float],
    tallies: tuple[int, Iterable[Histogram]],
) -> tuple[int, np.ndarray]:
    """Merge one tree's partition histograms, apply the on-time and delayed class weights, and find its best splits."""
    tree_id, histograms = tallies
    counts = np.zeros(tried[tree_id].size * 2 * _MAX_BINS)
    for bitmap, values in histograms:
        counts[np.flatnonzero(np.unpackbits(bitmap).view(bool))] += values
    on_time, delayed = counts.reshape(-1, len(tried[tree_id]), 2, _MAX_BINS).transpose(
        2, 1, 0, 3
    )
    sums = np.array(
        [
            on_time + delayed,
            weights[0] * on_time + weights[1] * delayed,
            weights[1] * delayed,
        ]
    )
    return tree_id, find_best_splits(sums, tried[tree_id], least_rows=1)
