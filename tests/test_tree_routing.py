"""Test tree routing and scoring against a node-by-node reference traversal of random trees."""

import numpy as np
import pandas as pd
import pytest

from flightlens.models.routing import BinnedFlights, TreeRouter
from flightlens.models.trees import NODE_DTYPE, TreeEnsemble, apply_splits, init_tree
from tests.support import collect_column_by_id

FEATURES = ["dep_hour", "prcp", "te_route"]


def generate_random_tree(rng, depth, thresholds):
    """Generate a random tree with leaves at varying depths."""
    tree, num_leaves = init_tree(), 1
    for _ in range(depth):
        splits = np.zeros((num_leaves, 3), NODE_DTYPE)
        splits["gain"][:, 0] = [True, *(rng.random(num_leaves - 1) < 0.8)]
        splits["feature"][:, 0] = rng.integers(len(FEATURES), size=num_leaves)
        splits["threshold"][:, 0] = rng.choice(thresholds, num_leaves)
        tree, num_leaves = apply_splits(tree, splits)
    tree["value"] = rng.random(len(tree))
    return tree


def traverse_tree(tree, flight):
    node = tree[0]
    while node["left"] != node["right"]:
        node = tree[
            node["right" if flight[node["feature"]] > node["threshold"] else "left"]
        ]
    return node["value"]


@pytest.mark.parametrize("depth", [0, 1, 8, 9, 12])
@pytest.mark.parametrize("bounds", [(), (31, 31, 31)])
@pytest.mark.parametrize("order", ["C", "F"])
@pytest.mark.parametrize("flights", [1, 203])
def test_routing_matches_reference_traversal(depth, bounds, order, flights):
    rng = np.random.default_rng(depth)
    tree = generate_random_tree(rng, depth, np.arange(31))
    bins = rng.integers(32, size=(len(FEATURES), flights)).astype(np.uint8, order=order)
    block = BinnedFlights(bins, bounds)
    expected = [traverse_tree(tree, flight) for flight in bins.T]
    assert TreeRouter(tree).look_up(tree["value"], block).tolist() == expected
    assert (
        TreeRouter(tree)
        .look_up(tree["value"], block, np.arange(0, flights, 3))
        .tolist()
        == expected[::3]
    )


def test_scores_are_exact_at_thresholds_when_threshold_count_exceeds_uint8(spark):
    rng = np.random.default_rng(1)
    values = np.arange(-400, 400) / 8
    trees = [generate_random_tree(rng, depth, values) for depth in (0, 3, 12, 12, 12)]
    flights_pdf = pd.DataFrame(
        rng.choice(values, (300, len(FEATURES))), columns=FEATURES
    )
    scored_df = spark.createDataFrame(flights_pdf.assign(flight_id=flights_pdf.index))
    scored_df = scored_df.withColumn(
        "score", TreeEnsemble(trees).prediction(spark, FEATURES)
    )
    assert collect_column_by_id(scored_df, "score") == [
        sum(traverse_tree(tree, flight) for tree in trees)
        for flight in flights_pdf.to_numpy()
    ]
