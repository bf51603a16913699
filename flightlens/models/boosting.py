"""Gradient-boosted trees for log loss, without class weights."""

from __future__ import annotations

import gc
import math
import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import asdict, dataclass
from functools import cache, partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import RDD, cloudpickle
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
from flightlens.models.combinations import (
    FeatureGroup,
    LeafFinder,
    to_feature_groups,
    group_features,
)
from flightlens.models.logistic import probability
from flightlens.models.routing import take_unchecked
from flightlens.models.trees import (
    TreeEnsemble,
    find_best_splits,
    apply_splits,
    select_routing_fields,
    init_tree,
)
from flightlens.operators.sampling import stratified_sample_condition
from flightlens.operators.scaling import LabelCounts
from flightlens.storage.files import read_json, write_json
from flightlens.storage.formats import create_small_table

MAX_TREES = 300

# Early stopping: the fraction of training rows held out, the minimum loss improvement, and the patience in rounds.
HOLDOUT_FRACTION = 0.1
MIN_GAIN = 1e-7
EARLY_STOPPING_PATIENCE = 10

_MIN_ROWS_PER_TASK = 100_000
_MIN_HESSIAN = 1e-6
_TREES_PER_CHECKPOINT = 20
_SUMS_PER_REDUCER = 32
_MAX_TASK_OBJECTS = 10_000

# Both limits keep the arrays in the CPU cache. A task can also process one block while Spark streams it the next.
_ROWS_PER_BLOCK = 2**15
_LEAVES_PER_SEARCH = 4

# Sorting by these features limits each block to a few days, and so to few distinct weather and traffic combinations.
_CALENDAR = ("month", "day_of_week")

# Residuals and Hessians are quantized to this step, so their sums are exact in any order and can be subtracted.
_QUANTIZATION_STEP = 2.0**-24

# One complex accumulator packs a bin's residual (imaginary part) with its Hessian and row count (real part). Each row
# adds a count unit larger than the total of all Hessians, at most 1/4 each, between flushes. Flushes are frequent
# enough for a double to hold both the count and the Hessian sum exactly.
_ROWS_PER_FLUSH = 2**15
_ROW_COUNT_UNIT = _ROWS_PER_FLUSH / 2

# A binned feature matrix whose last two rows are the label and holdout flag, then the current log odds, then feature
# groups for the features that are not in the matrix.
Block = tuple[np.ndarray | FeatureGroup, ...]

# Computes a partition's three sums per histogram cell from its first block and an iterable of the remaining blocks.
BlockAggregator = Callable[[Block, Iterable[Block]], np.ndarray]

# Serialized histogram sums: a bitmap of the non-empty cells, and the compressed sums of those cells.
PackedSums = tuple[np.ndarray, bytes]


@dataclass(frozen=True)
class BoostingSettings:
    """Hyperparameters for tree shape, learning rate and the maximum number of trees."""

    max_trees: int = MAX_TREES
    max_depth: int = 7
    learning_rate: float = 0.08
    leaf_flights: int = 20
    bins: int = 255


@dataclass(frozen=True)
class BoostedTrees:
    """A tree ensemble added to the ``prior`` log odds, with the training and holdout log loss after each round."""

    features: Sequence[str]
    settings: BoostingSettings
    prior: float
    losses: Sequence[Sequence[float]]
    trees: TreeEnsemble

    @classmethod
    def fit(
        cls, train: DataFrame, features: Sequence[str], **settings: float
    ) -> BoostedTrees:
        """Train by Newton boosting, stopping early after ten consecutive rounds without a lower holdout loss.

        Features are binned once, and each tree then takes one pass per level. The log odds are cached after each tree
        and checkpointed periodically to truncate the lineage, so neither a boosting round nor recovery from executor
        loss gets slower as trees are added.
        """
        spark = train.sparkSession
        params = BoostingSettings(**settings)
        counts = LabelCounts.of(train).require_both()
        prior = math.log(counts.delayed / (counts.flights - counts.delayed))
        with_holdout = train.withColumn(
            "holdout", stratified_sample_condition(train, HOLDOUT_FRACTION, "holdout")
        )
        bin_edges = fit_bin_edges(train, features, params.bins)
        bins = [len(edges) + 1 for edges in bin_edges]
        num_tasks = training_tasks(spark, counts.flights, _MIN_ROWS_PER_TASK)
        sort_by = [name for name in _CALENDAR if name in features]
        binned = build_binned_blocks(
            with_holdout,
            features,
            bin_edges,
            [LABEL_COLUMN, "holdout"],
            num_tasks,
            _ROWS_PER_BLOCK,
            sort_by,
        )
        checkpointed = previous = blocks = persist_blocks(
            spark, binned.map(partial(_init_block, prior))
        )
        trees, losses = [], []
        try:
            root_histogram, _ = _compute_root_histogram_and_losses(blocks, bins)
            while len(trees) < min(
                earliest_stopping_round([holdout_loss for _, holdout_loss in losses]),
                params.max_trees,
            ):
                trees.append(_grow_newton_tree(blocks, bins, root_histogram, params))
                steps = params.learning_rate * trees[-1]["value"]
                updated = blocks.mapPartitionsWithIndex(
                    partial(
                        _pre_pickle(_update_log_odds),
                        select_routing_fields(trees[-1]),
                        steps,
                    )
                )
                previous, blocks = blocks, persist_blocks(
                    spark, updated, durable=len(trees) % _TREES_PER_CHECKPOINT == 0
                )
                root_histogram, round_losses = _compute_root_histogram_and_losses(
                    blocks, bins
                )
                losses.append(round_losses)
                previous.unpersist()
                if blocks.isCheckpointed():
                    unpersist_blocks(spark, checkpointed)
                    checkpointed = blocks
        finally:
            for rdd in {checkpointed, previous, blocks}:
                unpersist_blocks(spark, rdd)
        return cls(
            list(features),
            params,
            prior,
            losses,
            TreeEnsemble.from_bins(trees, bin_edges, params.learning_rate),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> BoostedTrees:
        metadata = read_json(spark, f"{path}/model.json")
        settings = BoostingSettings(**metadata.pop("settings"))
        return cls(
            settings=settings,
            trees=TreeEnsemble.load(spark, f"{path}/trees", settings.learning_rate),
            **metadata,
        )

    def save(self, spark: SparkSession, path: str) -> None:
        self.trees.save(spark, f"{path}/trees")
        metadata = {
            "features": self.features,
            "prior": self.prior,
            "losses": self.losses,
        }
        write_json(
            spark, f"{path}/model.json", metadata | {"settings": asdict(self.settings)}
        )

    def score(self, frame: DataFrame) -> DataFrame:
        log_odds = self.trees.prediction(frame.sparkSession, self.features) + self.prior
        return frame.select(*all_columns(frame), probability(log_odds).alias("score"))

    def score_swaps(self, pairs: DataFrame) -> DataFrame:
        """Score each row's ``own`` struct once per feature, replacing that feature with its value from ``donor``.

        Returns one row per input row and feature, with the feature index in ``changed`` and the result in ``score``.
        """
        own_columns, donor_columns = (
            [f"{struct_name}.{name}" for name in self.features]
            for struct_name in ("own", "donor")
        )
        raw_scores = F.posexplode(
            self.trees.swapped_predictions(
                pairs.sparkSession, own_columns, donor_columns
            )
        ).alias("changed", "score")
        return pairs.select(*all_columns(pairs), raw_scores).withColumn(
            "score", probability(F.col("score") + self.prior)
        )

    def learning_curve(self, spark: SparkSession) -> DataFrame:
        """Return the training and holdout loss after each round.

        The last row corresponds to this model, and ``is_best`` marks the round with the lowest holdout loss.
        """
        best_index = min(
            range(len(self.losses)), key=lambda index: self.losses[index][1]
        )
        rows = [
            (index + 1, *round_losses, index == best_index)
            for index, round_losses in enumerate(self.losses)
        ]
        return create_small_table(
            spark,
            rows,
            "round_no int, train_loss double, holdout_loss double, is_best boolean",
        )


def earliest_stopping_round(
    losses: Sequence[float], patience: int = EARLY_STOPPING_PATIENCE
) -> int:
    """Return the earliest round at which early stopping has triggered, or still could, given the losses so far.

    It triggers once ``patience`` consecutive rounds fail to improve on the preceding loss by more than ``MIN_GAIN``.
    """
    for round_no, loss in enumerate(losses, 1):
        if all(
            loss - later_loss <= MIN_GAIN
            for later_loss in losses[round_no : round_no + patience]
        ):
            return round_no + patience
    return 1 + patience


def _init_block(prior: float, matrix: np.ndarray) -> Block:
    ungrouped, groups = group_features(matrix[:-2])
    return np.vstack([ungrouped, matrix[-2:]]), np.full(matrix.shape[1], prior), *groups


def _grow_newton_tree(
    blocks: RDD, bins: Sequence[int], sums: np.ndarray, settings: BoostingSettings
) -> np.ndarray:
    """Grow a tree level by level from its root histogram. A leaf's value is its residual sum over its Hessian sum.

    Uses histogram subtraction: only the sibling with the smaller weight is aggregated, and the other's histogram is
    derived by subtracting it from the parent's.
    """
    tree = init_tree()
    for level in range(1, settings.max_depth + 1):
        splits = _find_best_splits(bins, sums, settings.leaf_flights)
        tree, num_leaves = apply_splits(tree, splits)
        if not num_leaves or level == settings.max_depth:
            break
        first_leaf = len(tree) - num_leaves
        smaller_siblings = np.arange(0, num_leaves, 2) + tree["weight"][
            first_leaf:
        ].reshape(-1, 2).argmin(axis=1)
        aggregator = partial(
            _pre_pickle(_compute_histograms),
            bins,
            select_routing_fields(tree),
            first_leaf + smaller_siblings,
        )
        smaller_sums = _aggregate_histograms(
            blocks, aggregator, len(smaller_siblings) * sum(bins)
        ).reshape(3, len(smaller_siblings), -1)
        sums = (sums[:, splits["gain"][:, 0] > 0] - smaller_sums).repeat(2, axis=1)
        sums[:, smaller_siblings] = smaller_sums
    return tree


def _find_best_splits(
    bins: Sequence[int], sums: np.ndarray, least_rows: int
) -> np.ndarray:
    """Run ``find_best_splits`` on leaf histograms that concatenate the bins of all features.

    The bins are searched as a single feature, adjusted so that the cumulative sums reset at each feature boundary.
    """
    bin_offsets = np.cumsum([0, *bins[:-1]])
    split_batches = []
    for start in range(0, sums.shape[1], _LEAVES_PER_SEARCH):
        histograms = sums[:, start : start + _LEAVES_PER_SEARCH, None].copy()
        histograms[..., bin_offsets[1:]] -= histograms[..., : bins[0]].sum(
            axis=-1, keepdims=True
        )
        split_batches.append(
            find_best_splits(
                histograms, np.zeros(histograms.shape[1:3], int), least_rows
            )
        )
    splits = np.concatenate(split_batches)
    features = bin_offsets.searchsorted(splits["threshold"][:, 0], "right") - 1
    splits["feature"][:, 0] = features
    splits["threshold"][:, 0] -= bin_offsets[features]
    return splits


def _compute_root_histogram_and_losses(
    blocks: RDD, bins: Sequence[int]
) -> tuple[np.ndarray, list[float]]:
    """Compute the next tree's root histogram and the mean training and holdout log loss in a single pass.

    If the holdout set is empty, the training loss is used for both.
    """
    sums = _aggregate_histograms(
        blocks, partial(_pre_pickle(_compute_root_stats), bins), sum(bins) + 2
    )
    row_counts, losses, _ = sums[:, -2:]
    return sums[:, None, :-2], [
        float(losses[subset] / row_counts[subset])
        for subset in (0, 1 if row_counts[1] else 0)
    ]


def _compute_root_stats(
    bins: Sequence[int], first: Block, later: Iterable[Block]
) -> np.ndarray:
    """Return the root histogram, followed by the row count and total loss of the training and holdout sets."""
    loss_stats = np.zeros((3, 2))

    def accumulate_loss(block: Block) -> Block:
        (label, holdout), log_odds = block[0][-2:], block[1]
        negative_margin = (1 - 2.0 * label) * log_odds
        losses = np.maximum(negative_margin, 0) + np.log1p(
            np.exp(-np.abs(negative_margin))
        )
        holdout_count = np.count_nonzero(holdout)
        loss_stats[0] += len(losses) - holdout_count, holdout_count
        loss_stats[1] += (losses * (1 - holdout)).sum(), (losses * holdout).sum()
        return block

    root_histogram = _compute_histograms(
        bins, init_tree(), [0], accumulate_loss(first), map(accumulate_loss, later)
    )
    return np.hstack([root_histogram, loss_stats])


def _compute_histograms(
    bins: Sequence[int],
    tree: np.ndarray,
    leaves: Sequence[int],
    first: Block,
    later: Iterable[Block] = (),
) -> np.ndarray:
    """Compute the row count, Hessian sum and residual sum per given leaf and feature bin, excluding holdout rows."""
    finder = LeafFinder(tree, leaves)
    total_bins = sum(bins)
    bin_offsets = np.cumsum([0, *bins[:-1]]).tolist()
    sums = np.zeros((3, len(leaves) * total_bins))
    accumulator = np.zeros(len(leaves) * total_bins, complex)
    pending_rows = 0
    for matrix, log_odds, *stored_groups in chain([first], later):
        groups = to_feature_groups(matrix[:-2], stored_groups)
        assignments = finder.find(groups, matrix[-1] == 0)
        for start in range(0, len(assignments[0]), _ROWS_PER_FLUSH):
            row_indices, slots = (
                values[start : start + _ROWS_PER_FLUSH] for values in assignments
            )
            if (pending_rows := pending_rows + len(row_indices)) > _ROWS_PER_FLUSH:
                _flush_accumulator(accumulator, sums)
                pending_rows = len(row_indices)
            row_stats = _encode_gradient_stats(
                take_unchecked(matrix[-2], row_indices),
                take_unchecked(log_odds, row_indices),
            )
            leaf_offsets = slots * total_bins
            for features, table, codes in groups:
                columns = take_unchecked(codes, row_indices).astype(np.intp)
                offsets = leaf_offsets
                stats = row_stats
                if len(features) > 1 and len(leaves) * table.shape[1] < 2 * len(
                    row_indices
                ):
                    aggregated_slots, columns, stats = _sum_by_leaf_and_combination(
                        (len(leaves), table.shape[1]), slots, columns, row_stats
                    )
                    offsets = aggregated_slots * total_bins
                for feature, feature_bins in zip(features, table):
                    np.add.at(
                        accumulator[bin_offsets[feature] :],
                        offsets + take_unchecked(feature_bins, columns),
                        stats,
                    )
    _flush_accumulator(accumulator, sums)
    return sums


def _sum_by_leaf_and_combination(
    shape: tuple[int, int], slots: np.ndarray, codes: np.ndarray, stats: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Sum ``stats`` by leaf slot and combination code, and return the slot, code and sum of each non-empty group."""
    totals = np.zeros(shape[0] * shape[1], complex)
    np.add.at(totals, slots * shape[1] + codes, stats)
    nonempty_indices = np.flatnonzero(totals.real > 0)
    slots = nonempty_indices // shape[1]
    return (
        slots,
        nonempty_indices - slots * shape[1],
        take_unchecked(totals, nonempty_indices),
    )


def _encode_gradient_stats(labels: np.ndarray, log_odds: np.ndarray) -> np.ndarray:
    """Encode each row's quantized Hessian plus count unit (real) and residual (imaginary) as a complex number."""
    probs = 1 / (1 + np.exp(-log_odds))
    stats = np.empty(len(labels), complex)
    stats.real = (
        np.rint(
            np.maximum(probs * (1 - probs), _MIN_HESSIAN) * (1 / _QUANTIZATION_STEP)
        )
        * _QUANTIZATION_STEP
        + _ROW_COUNT_UNIT
    )
    stats.imag = (
        np.rint((labels - probs) * (1 / _QUANTIZATION_STEP)) * _QUANTIZATION_STEP
    )
    return stats


def _flush_accumulator(accumulator: np.ndarray, sums: np.ndarray) -> None:
    """Decode the accumulator into row counts, Hessians and residuals, add them to ``sums``, and reset it."""
    row_counts = np.floor(accumulator.real / _ROW_COUNT_UNIT)
    for totals, increments in zip(
        sums,
        (row_counts, accumulator.real - row_counts * _ROW_COUNT_UNIT, accumulator.imag),
    ):
        totals += increments
    accumulator.fill(0)


def _update_log_odds(
    tree: np.ndarray, steps: np.ndarray, _: int, blocks: Iterable[Block]
) -> Iterator[Block]:
    """Yield the blocks with each row's log odds incremented by the step of its leaf."""
    _freeze_gc_once()
    leaves = np.flatnonzero(tree["left"] == tree["right"])
    finder = LeafFinder(tree, leaves)
    steps = steps[leaves]
    for matrix, log_odds, *stored_groups in blocks:
        row_indices, slots = finder.find(
            to_feature_groups(matrix[:-2], stored_groups), np.ones(len(log_odds), bool)
        )
        updated_log_odds = log_odds.copy()
        updated_log_odds[row_indices] += take_unchecked(steps, slots)
        yield matrix, updated_log_odds, *stored_groups


def _aggregate_histograms(
    blocks: RDD, sum_up: BlockAggregator, num_cells: int
) -> np.ndarray:
    """Aggregate the three sums per cell, row count first, over all blocks.

    With many partitions, partial results are tree-reduced on the executors before being collected to the driver.
    """
    packed = blocks.mapPartitionsWithIndex(
        partial(_pre_pickle(_aggregate_partition), sum_up)
    )
    while (num_partitions := packed.getNumPartitions()) > _SUMS_PER_REDUCER:
        keyed = packed.mapPartitionsWithIndex(
            lambda index, partials: (
                (index // _SUMS_PER_REDUCER, part) for part in partials
            )
        )
        shuffled = keyed.partitionBy(
            math.ceil(num_partitions / _SUMS_PER_REDUCER), int
        ).values()
        packed = shuffled.mapPartitions(
            lambda partials: [_pack_sums(_unpack_and_sum(partials, num_cells))]
        )
    return _unpack_and_sum(packed.collect(), num_cells)


def _aggregate_partition(
    sum_up: BlockAggregator, _: int, blocks: Iterable[Block]
) -> Iterator[PackedSums]:
    _freeze_gc_once()
    remaining = iter(blocks)
    if first := next(remaining, None):
        yield _pack_sums(sum_up(first, remaining))


def _freeze_gc_once() -> None:
    """Exclude a worker's loaded objects from the garbage collection after each task, unless they are already frozen.

    Traversing the NumPy, pandas and Arrow objects each time takes about as long as one of these short tasks.
    """
    if len(gc.get_objects()) > _MAX_TASK_OBJECTS:
        gc.freeze()


@dataclass(frozen=True)
class _PickledFunction:
    """A function wrapper that serializes as a precomputed pickle."""

    function: Callable
    pickled: bytes

    def __call__(self, *args: object) -> object:
        return self.function(*args)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self.pickled,)


@cache
def _pre_pickle(function: Callable) -> Callable:
    """Pickle a function once. Task code is pickled by value, which is too slow to repeat for thousands of short jobs."""
    return _PickledFunction(function, cloudpickle.dumps(function))


def _pack_sums(sums: np.ndarray) -> PackedSums:
    """Compress the non-empty cells, byte-shuffling them first because bytes at the same position are mostly alike."""
    nonempty_mask = sums[0] > 0
    values = take_unchecked(sums, np.flatnonzero(nonempty_mask))
    return np.packbits(nonempty_mask), pa.compress(
        values.view(np.uint8).reshape(-1, 8).T.copy().ravel(), "zstd", asbytes=True
    )


def _unpack_and_sum(partials: Iterable[PackedSums], num_cells: int) -> np.ndarray:
    """Decompress packed partial sums and return their total."""
    sums = np.zeros((3, num_cells))
    for bitmap, compressed in partials:
        cell_indices = np.flatnonzero(np.unpackbits(bitmap).view(bool))
        byte_planes = np.frombuffer(
            pa.decompress(compressed, 3 * 8 * len(cell_indices), "zstd"), np.uint8
        ).reshape(8, -1)
        for totals, increments in zip(
            sums, np.stack(byte_planes, axis=1).view(float).reshape(3, -1)
        ):
            np.add.at(totals, cell_indices, increments)
    return sums
