"""Test physical plan properties that affect performance at scale but not query results."""

import re

import pytest

from flightlens.primitives.lookup import Lookup
from flightlens.queries import evaluation, exploration, features, weather
from flightlens.session import BROADCAST_BYTES_KEY, GROUP_ROWS_KEY, overridden
from flightlens.sources.tables import read_table
from tests.support import get_physical_plan


@pytest.fixture
def plan(spark, data_root):
    def explain_query(query) -> str:
        with overridden(spark, {"spark.sql.maxMetadataStringLength": "10000"}):
            return get_physical_plan(query(spark, str(data_root / "sf0.001")))

    return explain_query


def test_cleaning_prunes_columns_and_pushes_down_filters(plan):
    plan_text = plan(exploration.delay_rate_top_origins)
    columns = re.findall(r"(\w+):string", plan_text.partition("ReadSchema")[2])
    assert set(columns) == {
        "flight_date",
        "origin",
        "dest",
        "arr_delay_minutes",
        "cancelled",
        "diverted",
    }
    assert "IsNotNull(arr_delay_minutes)" in plan_text.partition("PushedFilters")[2]
    assert "partial_count" in plan_text and "TakeOrderedAndProject" in plan_text


@pytest.mark.parametrize(
    "query",
    [weather.join_flight_weather, features.baseline_features, features.te_route],
)
def test_small_lookups_are_joined_without_shuffling_flights(plan, query):
    assert not re.search(
        "Exchange (hash|range)partitioning|Python|NestedLoop|Cartesian", plan(query)
    )


def test_flights_and_scores_are_not_broadcast_even_when_small(plan):
    plan_text = plan(evaluation.classification_metrics)
    assert "SortMergeJoin" in plan_text and "Broadcast" not in plan_text


def test_deduplication_and_top_n_reduce_rows_before_shuffle(plan):
    assert "partial_max_by" in plan(weather.latest_station_days)
    assert re.search(r"WindowGroupLimit .*Partial", plan(exploration.top_airports))


def test_score_log_is_shuffled_once(plan):
    assert (
        len(
            re.findall(
                r"Exchange hashpartitioning\([^)]*flight_id",
                plan(evaluation.classification_metrics),
            )
        )
        == 2
    )


def test_salted_join_prunes_unused_columns(spark, data_root):
    raw_df = read_table(spark, str(data_root / "sf0.001"), "flights_raw")
    with overridden(spark, {BROADCAST_BYTES_KEY: "0", GROUP_ROWS_KEY: "50"}):
        plan_text = get_physical_plan(
            Lookup.build(raw_df.groupBy("origin").count(), ["origin"])
            .attach(raw_df)
            .select("dest", "count")
        )
    assert (
        "_salt" in plan_text
        and "ReadSchema: struct<flight_id:bigint,origin:string,dest:string>"
        in plan_text
    )
