"""Tests for boosting on dictionary-encoded feature groups, using synthetic flights."""

import pickle
import subprocess
import sys

import numpy as np
import pandas as pd
import pytest
from pyspark import cloudpickle

from flightlens.models import boosting
from flightlens.models.binning import build_binned_blocks
from flightlens.models.combinations import LeafFinder, to_feature_groups, group_features
from flightlens.models.routing import BinnedFlights, TreeRouter
from tests.test_tree_routing import generate_random_tree

NUM_BINS = 256


def generate_flights_with_shared_weather(rng, num_flights):
    """Generate bins for six origin-day, six destination-day and one per-flight feature, then label and holdout flags."""
    origin, dest = (
        rng.integers(NUM_BINS, size=(6, 300))[:, rng.integers(300, size=num_flights)]
        for _ in range(2)
    )
    flight_feature = rng.integers(NUM_BINS, size=num_flights)
    flags = rng.integers(2, size=(2, num_flights))
    return np.vstack([origin[0], flight_feature, dest, origin[1:], flags]).astype(
        np.uint8
    )


@pytest.mark.parametrize("flights", [1, 2, 500, 30_000])
def test_feature_grouping_is_lossless(flights):
    matrix = generate_flights_with_shared_weather(np.random.default_rng(1), flights)[
        :-2
    ]
    groups = to_feature_groups(*group_features(matrix))
    decoded = [
        (feature, bins[codes].tolist())
        for features, dictionary, codes in groups
        for feature, bins in zip(features, dictionary)
    ]
    assert sorted(decoded) == list(enumerate(matrix.tolist()))


def test_correlated_features_are_grouped_and_compressed():
    matrix = generate_flights_with_shared_weather(np.random.default_rng(2), 30_000)[:-2]
    ungrouped, groups = group_features(matrix)
    assert ungrouped.tolist() == [matrix[1].tolist()]
    assert sorted(sorted(features) for features, _, _ in groups) == [
        [0, *range(8, 13)],
        [*range(2, 8)],
    ]
    assert len(pickle.dumps((ungrouped, groups))) < matrix.nbytes / 2


@pytest.mark.parametrize("depth", [0, 1, 4, 7, 11])
@pytest.mark.parametrize("every", [1, 3])
def test_leaf_finder_matches_tree_router_for_selected_leaves(depth, every):
    rng = np.random.default_rng(depth)
    tree = generate_random_tree(rng, depth, np.arange(NUM_BINS - 1))
    matrix = generate_flights_with_shared_weather(rng, 5000)
    leaves = np.flatnonzero(tree["left"] == tree["right"])[::every]
    row_mask = matrix[-1] == 0
    row_indices, leaf_indices = LeafFinder(tree, leaves).find(
        to_feature_groups(*group_features(matrix[:-2])), row_mask
    )
    routed_leaves = TreeRouter(tree).look_up(
        np.arange(len(tree)), BinnedFlights(matrix)
    )
    expected = np.flatnonzero(row_mask & np.isin(routed_leaves, leaves))
    assert sorted(zip(row_indices, leaves[leaf_indices])) == list(
        zip(expected, routed_leaves[expected])
    )


@pytest.mark.parametrize("depth", [0, 2, 9])
def test_grouped_histograms_equal_ungrouped_histograms(depth):
    rng = np.random.default_rng(depth)
    bins_per_feature = [NUM_BINS] * 13
    tree = generate_random_tree(rng, depth, np.arange(NUM_BINS - 1))
    matrix = generate_flights_with_shared_weather(rng, 70_000)
    leaves = np.flatnonzero(tree["left"] == tree["right"])
    log_odds = rng.normal(size=matrix.shape[1])
    ungrouped, _, *groups = boosting._init_block(0.0, matrix)
    actual = boosting._compute_histograms(
        bins_per_feature, tree, leaves, (ungrouped, log_odds, *groups)
    )
    assert np.array_equal(
        actual,
        boosting._compute_histograms(
            bins_per_feature, tree, leaves, (matrix, log_odds)
        ),
    )


def test_packing_sums_is_lossless_and_halves_serialized_size():
    rng = np.random.default_rng(3)
    block = generate_flights_with_shared_weather(rng, 30_000), rng.normal(size=30_000)
    sums = boosting._compute_root_stats([NUM_BINS] * 13, block, [])
    packed = boosting._pack_sums(sums)
    packed_zeros = boosting._pack_sums(np.zeros_like(sums))
    assert np.array_equal(
        boosting._unpack_and_sum([packed, packed_zeros, packed], sums.shape[1]),
        2 * sums,
    )
    assert len(pickle.dumps(packed)) < sums[:, sums[0] > 0].nbytes / 2


def test_sorted_blocks_cluster_by_month_and_split_skewed_month(spark):
    train_df = spark.range(8000).selectExpr(
        "id AS flight_id", "least(id % 20, 4) AS month", "id % 2 AS delayed"
    )
    partitions = (
        build_binned_blocks(
            train_df, ["month"], [np.arange(4) + 0.5], ["delayed"], 4, 500, ["month"]
        )
        .glom()
        .collect()
    )
    months_by_partition = [np.hstack(blocks)[0] for blocks in partitions]
    assert (
        np.concatenate(months_by_partition).tolist()
        == np.repeat(range(5), [400] * 4 + [6400]).tolist()
    )
    assert max(map(len, months_by_partition)) < 3000


def test_model_is_independent_of_calendar_sort_order(spark, monkeypatch):
    features = ["month", "day_of_week", *(f"reading_{i}" for i in range(11))]
    matrix = generate_flights_with_shared_weather(np.random.default_rng(4), 3000)
    flights_pdf = pd.DataFrame(
        matrix[:-1].T.astype(int), columns=[*features, "delayed"]
    )
    train_df = spark.createDataFrame(flights_pdf.assign(flight_id=flights_pdf.index))
    sorted_model = boosting.BoostedTrees.fit(
        train_df, features, max_trees=2, max_depth=3
    )
    monkeypatch.setattr(boosting, "_CALENDAR", ())
    unsorted_model = boosting.BoostedTrees.fit(
        train_df, features, max_trees=2, max_depth=3
    )
    assert [tree.tolist() for tree in sorted_model.trees.members] == [
        tree.tolist() for tree in unsorted_model.trees.members
    ]
    assert np.allclose(sorted_model.losses, unsorted_model.losses, rtol=0, atol=1e-12)


def test_executor_functions_unpickle_without_package_installed():
    functions = (
        boosting._aggregate_partition,
        boosting._compute_root_stats,
        boosting._compute_histograms,
        boosting._update_log_odds,
    )
    serialized = cloudpickle.dumps(
        [boosting._init_block, *map(boosting._pre_pickle, functions)]
    )
    load_script = "import pickle, sys; sys.modules['flightlens'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run([sys.executable, "-c", load_script], input=serialized, check=True)
