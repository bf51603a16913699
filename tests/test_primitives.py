"""Lookups, ordered windows and medians give the same rows under the small-data and the large-data plan."""

import random
import statistics
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from flightlens.frames import keep_latest, union_by_name
from flightlens.primitives.lookup import Lookup
from flightlens.primitives.medians import value_counts, weighted_medians
from flightlens.primitives.ordered import OrderedWindow
from flightlens.session import BROADCAST_BYTES_KEY, GROUP_ROWS_KEY, overridden
from flightlens.storage.formats import create_small_table
from flightlens.storage.staging import checkpoint_and_measure
from tests.support import get_physical_plan, rows

NO_AQE_OR_BROADCAST_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "false",
}


def max_partition_fraction(df) -> float:
    counts = [
        count for _, count in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(counts) / sum(counts)


def test_ordered_window_matches_sequential_reference(spark, either_plan):
    rng = random.Random(1)
    sizes = {"crowded": 60, None: 9, "pair": 2, "single": 1}
    groups = {
        key: [rng.choice([None, 1, 2, 30]) for _ in range(size)]
        for key, size in sizes.items()
    }
    expected = []
    for key, values in groups.items():
        amounts = [value or 0 for value in values]
        columns = zip(
            values, amounts, accumulate(amounts), [None, *values], [*values[1:], None]
        )
        expected += [
            (key, step, *fields, sum(amounts)) for step, fields in enumerate(columns)
        ]
    shuffled = rng.sample([row[:4] for row in expected], len(expected))
    df = create_small_table(
        spark, shuffled, "key string, step int, value int, amount int"
    )
    window = OrderedWindow(
        ["key"],
        ["step"],
        running={"so_far": "amount"},
        totals={"total": "amount"},
        previous={"before": "value"},
        following={"after": "value"},
    )
    actual = rows(window.apply(df), *df.columns, "so_far", "before", "after", "total")
    assert actual == sorted(expected, key=lambda row: (row[0] or "", row[1]))


def test_ordered_window_splits_skewed_group_across_partitions(spark):
    df = spark.range(20_000).withColumn("key", F.lit("only"))
    with overridden(spark, {GROUP_ROWS_KEY: "500", **NO_AQE_OR_BROADCAST_CONF}):
        cumulative_df = OrderedWindow(["key"], ["id"], running={"so_far": "id"}).apply(
            df
        )
        correct_df = cumulative_df.where(
            F.col("so_far") == F.col("id") * (F.col("id") + 1) / 2
        )
        assert correct_df.count() == 20_000
        assert max_partition_fraction(correct_df) < 0.3


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_lookup_matches_plain_join(spark, either_plan, how):
    keys = ["hot"] * 20 + ["cold", "twice", "unmatched", None]
    df = create_small_table(spark, enumerate(keys), "id int, key string")
    lookup_rows = [
        ("hot", 1),
        ("cold", None),
        ("twice", 2),
        ("twice", 3),
        ("unused", 4),
        (None, 5),
    ]
    lookup_df = create_small_table(spark, lookup_rows, "key string, value int")
    joined_df = Lookup.build(lookup_df, ["key"]).attach(df, how)
    assert joined_df.columns == (
        ["id", "key", "value"] if how in ("left", "inner") else ["id", "key"]
    )
    assert rows(joined_df) == rows(df.join(lookup_df, "key", how), *joined_df.columns)


def test_lookup_is_broadcast_within_threshold_and_salted_above_it(spark):
    df = spark.range(20_000).withColumn(
        "key", F.when(F.col("id") % 10 > 0, 0).otherwise(F.col("id"))
    )
    lookup = Lookup.build(
        spark.range(1000).select(
            F.col("id").alias("key"), F.lit("x" * 100).alias("text")
        ),
        ["key"],
    )
    with overridden(
        spark, {BROADCAST_BYTES_KEY: str(lookup.size), **NO_AQE_OR_BROADCAST_CONF}
    ):
        assert "SortMergeJoin" not in get_physical_plan(lookup.attach(df))
    with overridden(
        spark,
        {
            BROADCAST_BYTES_KEY: str(lookup.size - 1),
            GROUP_ROWS_KEY: "200",
            **NO_AQE_OR_BROADCAST_CONF,
        },
    ):
        joined_df = lookup.attach(df)
        assert "SortMergeJoin" in get_physical_plan(joined_df)
        assert max_partition_fraction(joined_df) < 0.3


def test_measured_size_includes_strings_and_arrays(spark):
    table = checkpoint_and_measure(
        spark.range(10).select(
            F.lit("é" * 500).alias("text"), F.array_repeat("id", 100).alias("ids")
        )
    )
    assert table.rows == 10
    assert 18_000 <= table.size < 19_000
    assert checkpoint_and_measure(spark.range(10).where("id < 0")).rows == 0


def test_weighted_medians_match_statistics_median(spark, either_plan):
    rng = random.Random(2)
    groups = {
        size: [rng.choice([None, -1.5, rng.random()]) for _ in range(size)]
        for size in range(1, 14)
    }
    groups |= {100: [None, None], 101: [1.0, 2.0, 3.0, 10.0], 102: [0.0, -0.0]}
    df = create_small_table(
        spark,
        [(key, x) for key, values in groups.items() for x in values],
        "key int, x double",
    )
    expected = []
    for key, values in groups.items():
        non_null = [value for value in values if value is not None]
        expected.append(
            (key, statistics.median(non_null) if non_null else None, values.count(None))
        )
    assert rows(weighted_medians(value_counts(df, ["key"], ["x"]), ["key"])) == expected


def test_keep_latest_returns_entire_latest_row_including_nulls(spark):
    df = create_small_table(
        spark,
        [("a", 2, None), ("a", 1, 3.0), ("b", 1, 4.0)],
        "key string, version int, x double",
    )
    assert rows(keep_latest(df, ["key"], "version", count_as="n")) == [
        ("a", 2, None, 2),
        ("b", 1, 4.0, 1),
    ]


def test_union_by_name_keeps_duplicates_and_fills_missing_columns(spark):
    first_df = create_small_table(spark, [(1, 2)], "a int, b int")
    second_df = create_small_table(spark, [(3, 4)], "c int, a int")
    assert rows(union_by_name([first_df, first_df, second_df])) == [
        (1, 2, None),
        (1, 2, None),
        (4, None, 3),
    ]
