"""Tests for random forest training passes and bootstrap sampling, using synthetic flights."""

import numpy as np
import pytest

from flightlens.models import forest
from flightlens.models.forest import Forest
from flightlens.models.trees import init_tree

FEATURES = [f"feature_{i}" for i in range(4)]


def test_all_tree_levels_use_same_full_size_bootstrap_sample(spark):
    feature_exprs = [f"pmod(xxhash64(id, '{name}'), 50) AS {name}" for name in FEATURES]
    train_df = spark.range(100_000).selectExpr(
        "id AS flight_id", "int(id % 5 = 0) AS delayed", *feature_exprs
    )
    trees = Forest.fit(train_df, FEATURES, trees=4, depth=8).members
    sample_sizes = {tree["weight"][0] for tree in trees}
    assert list(sample_sizes) == pytest.approx([100_000] * 4, rel=0.02)
    for tree in trees:
        parents = tree[tree["left"] != tree["right"]]
        left, right = tree[parents["left"]], tree[parents["right"]]
        assert np.allclose(parents["weight"], left["weight"] + right["weight"])
        parent_impurity, *child_impurities = (
            nodes["weight"] * nodes["value"] * (1 - nodes["value"])
            for nodes in (parents, left, right)
        )
        assert np.allclose(
            parents["gain"] * parents["weight"], parent_impurity - sum(child_impurities)
        )


def test_histograms_match_seeded_bootstrap_regardless_of_block_boundaries():
    matrix = (
        np.random.default_rng(2)
        .integers([[32], [32], [2]], size=(3, 1001))
        .astype(np.uint8)
    )
    bootstrap_counts = forest._BOOTSTRAP_COUNTS[
        np.random.default_rng([42, 7, 1, 0]).integers(
            1 << 16, size=1001, dtype=np.uint16
        )
    ]
    expected = np.bincount(matrix[1] + 32 * matrix[2], bootstrap_counts, 64)
    for blocks in ([matrix], np.split(matrix, [400, 1000], axis=1)):
        ((_, (nonzero_bitmap, counts)),) = forest._build_histograms(
            {7: init_tree()}, {7: np.array([[1]])}, 42, 0, blocks
        )
        assert np.unpackbits(nonzero_bitmap).tolist() == (expected > 0).tolist()
        assert counts.tolist() == expected[expected > 0].tolist()
