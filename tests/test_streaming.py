"""Streaming tests for late, duplicate and out-of-order input, and for a crash between batch write and commit."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from flightlens.models.bundle import ModelBundle
from flightlens.operators.cleaning import clean_completed_flights
from flightlens.operators.weather import build_weather_lookup
from flightlens.plans.training import train_timetable_model
from flightlens.session import overridden
from flightlens.storage.files import read_json
from flightlens.streaming import flights, monitor, runner, scoring, stations
from flightlens.streaming.replay import replay
from tests.support import (
    DEFAULT_FLIGHT,
    collect_column_by_id,
    create_raw_flights,
    rows,
    table,
)

MONDAY = date(2020, 3, 2)


@pytest.fixture
def inbox(tmp_path):
    return str(tmp_path / "inbox")


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / "out")


@pytest.fixture
def crash_then_restart(monkeypatch):
    """Return a helper that crashes a job right after it writes its next batch, then restarts it."""

    def process_batches_and_crash(stream, folder, write_batch, **options):
        def write_batch_and_crash(batch_df, batch_id):
            write_batch(batch_df, batch_id)
            raise ConnectionError("made-up crash")

        runner.drain(stream, folder, write_batch_and_crash, **options)

    def run(job, *args):
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="made-up crash"
        ):
            patch.setattr(f"{job.__module__}.drain", process_batches_and_crash)
            job(*args)
        return job(*args)

    return run


def append_to_inbox(df, inbox):
    df.write.parquet(inbox, mode="append")


def test_cleaning_processes_rows_exactly_once(spark, inbox, folder, crash_then_restart):
    assert flights.clean_arrivals(spark, inbox, folder).isEmpty()
    append_to_inbox(create_raw_flights(spark, {}, {"cancelled": "1"}, {}), inbox)
    with overridden(spark, {runner.BATCH_BYTES_KEY: "1"}):
        crash_then_restart(flights.clean_arrivals, spark, inbox, folder)
    append_to_inbox(
        create_raw_flights(spark, {"flight_id": 4, "flight_date": "2019-01-01"}), inbox
    )
    assert rows(flights.clean_arrivals(spark, inbox, folder), "flight_id") == [
        (1,),
        (3,),
        (4,),
    ]
    report = read_json(spark, f"{folder}/report.json")
    assert (report["rows_read"], report["cancelled_or_diverted"], report["kept"]) == (
        4,
        1,
        3,
    )


def test_enrichment_uses_snapshot_medians(spark, inbox, folder, crash_then_restart):
    readings = [
        {
            "feed_id": n,
            "station": "AAA",
            "time": f"2020-03-0{n}",
            "tavg": str(n),
            "snow": "1",
        }
        for n in (2, 3)
    ]
    readings[0]["snow"] = None
    weather_df = build_weather_lookup(table(spark, "weather_feed", *readings))
    flights.save_weather_snapshot(
        clean_completed_flights(create_raw_flights(spark, {})), weather_df, folder
    )
    append_to_inbox(
        create_raw_flights(
            spark, *[{"flight_date": "2020-03-03"}] * 2, {"flight_date": "2020-03-09"}
        ),
        inbox,
    )
    enriched_df = crash_then_restart(flights.enrich_arrivals, spark, inbox, folder)
    assert rows(enriched_df, "flight_id", "tavg", "snow") == [
        (1, 3.0, None),
        (2, 3.0, None),
        (3, 2.0, None),
    ]


def test_late_records_update_daily_aggregates(spark, inbox, folder, crash_then_restart):
    append_to_inbox(create_raw_flights(spark, {}, {"flight_date": "2021-01-01"}), inbox)
    flights.track_origin_days(spark, inbox, folder)
    append_to_inbox(
        create_raw_flights(spark, {"flight_id": 3, "arr_delay_minutes": "90"}), inbox
    )
    daily_df = crash_then_restart(flights.track_origin_days, spark, inbox, folder)
    assert rows(daily_df) == [
        ("AAA", MONDAY, 2, 1, 0.5, 90.0),
        ("AAA", date(2021, 1, 1), 1, 0, 0.0, 0.0),
    ]


def test_upsert_ignores_stale_readings(spark, inbox, folder, crash_then_restart):
    def create_readings(*versions):
        records = (
            {"station_id": name, "time": MONDAY, "obs_id": n, "tavg": tavg}
            for name, n, tavg in versions
        )
        return table(spark, "station_daily", *records)

    append_to_inbox(create_readings(("kept", 5, 1.0), ("revised", 6, 2.0)), inbox)
    stations.upsert_readings(spark, inbox, folder)
    append_to_inbox(
        create_readings(
            ("kept", 4, 9.0),
            ("revised", 7, None),
            ("new", 8, float("nan")),
            (None, 9, 1.0),
        ),
        inbox,
    )
    latest_df = crash_then_restart(stations.upsert_readings, spark, inbox, folder)
    assert rows(latest_df, "station_id", "obs_id", "tavg") == [
        ("kept", 5, 1.0),
        ("new", 8, None),
        ("revised", 7, None),
    ]


def test_planned_flights_are_scored_once_across_batches_and_restarts(
    spark, inbox, folder, crash_then_restart
):
    def create_planned_flights(*plan_ids):
        return table(
            spark,
            "planned_flights",
            *(DEFAULT_FLIGHT | {"plan_id": plan_id} for plan_id in plan_ids),
        )

    train_df = clean_completed_flights(
        create_raw_flights(
            spark, {}, {"crs_dep_time": "2100", "arr_delay_minutes": "50"}
        )
    )
    bundle = ModelBundle.load(spark, train_timetable_model(train_df, folder))
    append_to_inbox(create_planned_flights(1, 1, 2), inbox)
    scoring.score_arrivals(spark, inbox, folder, bundle)
    append_to_inbox(create_planned_flights(2, 3), inbox)
    scores_df = crash_then_restart(scoring.score_arrivals, spark, inbox, folder, bundle)
    assert rows(scores_df, "plan_id", "predicted") == [(1, 0), (2, 0), (3, 0)]


def test_scores_join_outcomes_regardless_of_arrival_order(
    spark, inbox, folder, crash_then_restart
):
    def create_score_log(*entries):
        records = (
            {"flight_id": flight_id, "model": "m", "split": "test", "score": score}
            for flight_id, score in entries
        )
        return table(spark, "score_log", *records)

    inboxes = f"{inbox}/scores", f"{inbox}/flights"
    append_to_inbox(
        create_score_log((1, 0.9), (3, 0.9), (4, 0.9), (99, 0.9)), inboxes[0]
    )
    append_to_inbox(create_raw_flights(spark, {}, {}), inboxes[1])
    assert rows(monitor.monitor_models(spark, *inboxes, folder), "n", "fp") == [(1, 1)]
    append_to_inbox(create_score_log((1, 0.9), (2, 0.5), (5, -1.0)), inboxes[0])
    outcomes = (
        {"flight_id": 3, "arr_delay_minutes": "16"},
        {"flight_id": 4, "diverted": "1"},
        {"flight_id": 5},
    )
    append_to_inbox(create_raw_flights(spark, *outcomes), inboxes[1])
    daily_df = crash_then_restart(monitor.monitor_models, spark, *inboxes, folder)
    assert rows(daily_df, "flight_date", "n", "tn", "fp", "fn", "tp", "precision") == [
        (MONDAY, 3, 1, 1, 0, 1, 0.5)
    ]


def test_monitor_reads_only_ledger_partitions_affected_by_batch(spark, inbox, folder):
    inboxes = f"{inbox}/scores", f"{inbox}/flights"
    append_to_inbox(create_raw_flights(spark, {}, {"flight_id": 10**9}), inboxes[1])
    monitor.monitor_models(spark, *inboxes, folder)
    (first_partition_file,) = Path(folder).glob("ledger/*/part=0/*.parquet")
    first_partition_file.write_bytes(b"made unreadable for the test")
    append_to_inbox(
        table(
            spark,
            "score_log",
            {"flight_id": 10**9, "model": "m", "split": "test", "score": 0.9},
        ),
        inboxes[0],
    )
    assert rows(monitor.monitor_models(spark, *inboxes, folder), "n", "fp") == [(1, 1)]


def test_deduplicates_within_partitions_before_shuffle(spark):
    skewed_df = spark.range(0, 100_000, 1, 2).selectExpr(
        "if(id < 3, id, null) AS plan_id", "'AAA' AS origin"
    )
    deduplicated = rows(scoring.deduplicate_within_partitions(skewed_df))
    assert (
        set(deduplicated) == set(rows(skewed_df.distinct())) and len(deduplicated) < 20
    )


def test_replay_runs_multiple_batches_and_is_idempotent(spark, folder):
    raw_df = create_raw_flights(spark, *[{}] * 6).drop("loaded_at").coalesce(1)
    for _ in range(2):
        assert (
            collect_column_by_id(
                replay(flights.clean_arrivals, [raw_df], folder), "delayed"
            )
            == [0] * 6
        )
    assert rows(spark.read.parquet(f"{folder}/audit"), "batch_id", "kept") == [
        (0, 2),
        (1, 2),
        (2, 2),
    ]


def test_replay_distributes_rows_round_robin_without_sorting(spark, folder):
    status_store = spark._jsparkSession.sharedState().statusStore()
    inbox_path = replay(
        lambda _, inbox, __: inbox, [spark.range(30, numPartitions=1)], folder
    )
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    plan = status_store.executionsList().last().physicalPlanDescription()
    assert "WriteFiles" in plan and "Sort" not in plan
    for index in range(3):
        assert collect_column_by_id(
            spark.read.parquet(f"{inbox_path}/delivery-{index}"), "id", "id"
        ) == list(range(index, 30, 3))


def test_replay_does_not_change_shared_session_writer_config(
    spark, folder, monkeypatch
):
    key = "spark.sql.maxConcurrentOutputFileWriters"
    observed_values = []
    original_value = spark.conf.get(key)

    def delivery_spy(df, num_deliveries):
        observed_values.append(spark.conf.get(key))
        return df["id"] % num_deliveries

    monkeypatch.setitem(replay.__globals__, "_delivery", delivery_spy)
    result_df = replay(
        lambda _, inbox, __: spark.read.parquet(inbox, recursiveFileLookup=True),
        [spark.range(9)],
        folder,
    )
    assert (observed_values, result_df.count()) == ([original_value], 9)
