import random
from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from flightlens.columns import BASELINE_FEATURES, ENGINEERED_FEATURES
from flightlens.errors import FlightlensError, MissingColumnError
from flightlens.operators.cleaning import clean_completed_flights, clean_planned_flights
from flightlens.operators.encoding import (
    BaselineEncoder,
    encode_out_of_fold,
    fit_origin_day_volume,
    fit_target_encoding,
)
from flightlens.operators.features import FeatureBuilder
from flightlens.operators.imputation import TrainMedians
from flightlens.operators.sampling import time_split
from flightlens.operators.scaling import LabelCounts, Scaler
from flightlens.operators.sequences import clean_timed_flights
from flightlens.operators.waves import hub_waves
from flightlens.plans.incremental import RouteTotals
from flightlens.queries import inputs
from flightlens.storage.formats import create_small_table
from tests.support import (
    DEFAULT_FLIGHT,
    approx_rows,
    collect_column_by_id,
    create_raw_flights,
    rows,
    table,
)

DELAYED_FIELDS = {"arr_delay_minutes": "60"}


def create_clean_flights(spark, *overrides):
    return clean_completed_flights(create_raw_flights(spark, *overrides))


def test_fallback_volume_is_median_over_flights_not_days(spark):
    encoding = fit_origin_day_volume(
        create_clean_flights(spark, {"origin": "X"}, {"origin": "Y"}, *[{}] * 4)
    )
    assert collect_column_by_id(
        encoding.transform(
            create_clean_flights(spark, {"origin": "X"}, {"origin": "new"})
        ),
        encoding.name,
    ) == [1, 4]


def test_unseen_route_falls_back_to_global_training_rate(spark):
    encoding = fit_target_encoding(
        create_clean_flights(spark, DELAYED_FIELDS, {}, {"dest": "C"}, {"dest": "C"}),
        "te_route",
    )
    encoded_df = encoding.transform(
        create_clean_flights(spark, {}, {"origin": "BBB", "dest": "AAA"})
    )
    assert rows(encoded_df, "flight_id", "train_flights", "te_route") == [
        (1, 2, 0.5),
        (2, 0, 0.25),
    ]


def test_encoder_handles_unseen_categories_in_planned_flights(spark):
    encoder = BaselineEncoder.fit(
        create_clean_flights(
            spark, {}, {}, {"airline": "ZZ", "origin": "BBB", "dest": "AAA"}
        )
    )
    overrides = [
        {"airline": "ZZ"},
        {"airline": "N/A", "dest": "AAA"},
        {"airline": "QQ", "origin": "aaa"},
        {"dest": ""},
    ]
    planned_df = table(
        spark,
        "planned_flights",
        *(
            DEFAULT_FLIGHT | {"plan_id": i} | override
            for i, override in enumerate(overrides)
        ),
    )
    actual = rows(
        encoder.transform(clean_planned_flights(planned_df)),
        "plan_id",
        *BASELINE_FEATURES[:3],
        "route_freq",
    )
    assert actual == [(0, 1, 0, 1, 2), (1, 0, 0, 0, 0), (2, -1, -1, 1, 0)]


def test_imputation_nulls_out_column_without_training_values(spark):
    train_df = create_small_table(
        spark, [(x, None) for x in (1, 2, 3, 10, None)], "x int, y double"
    )
    test_df = create_small_table(spark, [(None, 5.0), (7, None)], "x int, y double")
    assert rows(TrainMedians.fit(train_df, ["x", "y"]).transform(test_df)) == [
        (2.5, None),
        (7.0, None),
    ]


def test_scaler_uses_population_stddev(spark):
    train_df = create_small_table(
        spark,
        [(1, 0.1, None), (3, 0.1, None)] * 3,
        "x int, constant double, empty double",
    )
    scaled_df = Scaler.fit(train_df, train_df.columns).transform(train_df)
    assert set(rows(scaled_df)) == {(-1.0, 0.0, None), (1.0, 0.0, None)}


def test_class_weights_balance_labels(spark):
    train_df = create_clean_flights(spark, {}, {}, {}, DELAYED_FIELDS)
    assert collect_column_by_id(
        train_df.withColumn("weight", LabelCounts.of(train_df).weight()), "weight"
    ) == [2 / 3] * 3 + [2]


def test_feature_builder_requires_label_column(spark):
    with pytest.raises(MissingColumnError, match="delayed"):
        FeatureBuilder.fit(time_split(create_clean_flights(spark, {})).drop("delayed"))


def test_features_do_not_leak_test_labels_and_match_after_reload(
    spark, data_root, tmp_path
):
    flights_df = time_split(
        inputs.load_enriched_flights(spark, str(data_root / "sf0.001"))
    )
    builder = FeatureBuilder.fit(flights_df)
    assert builder.dropped == ["tsun", "dest_tsun"]
    assert (*builder.kept[:8], *builder.kept[-3:]) == (
        *BASELINE_FEATURES,
        *ENGINEERED_FEATURES,
    )

    flipped_label = F.when(F.col("split") == "test", 1 - F.col("delayed")).otherwise(
        F.col("delayed")
    )
    FeatureBuilder.fit(flights_df.withColumn("delayed", flipped_label)).save(
        spark, str(tmp_path)
    )
    actual_df = FeatureBuilder.load(spark, str(tmp_path)).transform(
        flights_df.drop("delayed", "split")
    )
    assert rows(actual_df, "flight_id", *builder.kept) == rows(
        builder.transform(flights_df), "flight_id", *builder.kept
    )


def test_route_totals_are_idempotent_and_resume_after_restart(spark, tmp_path):
    march = {"loaded_at": datetime(2020, 3, 31, 23, 59)}
    april = {"loaded_at": datetime(2020, 4, 1)}
    raw_df = create_raw_flights(
        spark,
        march,
        march | {"dest": "C"},
        april | DELAYED_FIELDS,
        april | {"dest": "D"},
        april | {"dest": None},
    )
    RouteTotals(spark, str(tmp_path)).apply_loads(raw_df.where("flight_id <= 2"))
    totals = RouteTotals(spark, str(tmp_path))
    for batch_df in (raw_df.where("flight_id > 2"), raw_df):
        totals.apply_loads(batch_df)
        assert rows(
            totals.history(),
            "load_month",
            "dest",
            "added_flights",
            "flights",
            "delay_rate",
        ) == [
            (date(2020, 3, 1), "BBB", 1, 1, 0.0),
            (date(2020, 3, 1), "C", 1, 1, 0.0),
            (date(2020, 4, 1), "BBB", 1, 2, 0.5),
            (date(2020, 4, 1), "D", 1, 1, 0.0),
        ]
    assert rows(totals.current(), "dest", "flights") == [("BBB", 2), ("C", 1), ("D", 1)]


def test_route_totals_reprocess_partially_loaded_month(spark, tmp_path):
    raw_df = create_raw_flights(
        spark,
        *(
            {"loaded_at": datetime(2020, month, day)}
            for month, day in [(2, 9), (3, 9), (3, 20)]
        ),
    )
    totals = RouteTotals(spark, str(tmp_path))
    totals.apply_loads(raw_df.where("flight_id <= 2"))
    with pytest.raises(FlightlensError, match="2020-03"):
        totals.apply_loads(raw_df.where("flight_id = 3"))
    totals.apply_loads(raw_df)
    assert rows(totals.history(), "added_flights", "flights") == [(1, 1), (2, 3)]


def test_route_totals_recover_from_partial_commit_without_data_loss(
    spark, tmp_path, monkeypatch
):
    def failing_write_json(spark, path, content):
        Path(path).write_bytes(b"")
        raise ConnectionError

    raw_df = create_raw_flights(
        spark, *({"loaded_at": datetime(2020, month, 9)} for month in (1, 2, 3))
    )
    totals = RouteTotals(spark, str(tmp_path))
    totals.apply_loads(raw_df.where("flight_id <= 2"))
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr("flightlens.storage.commits.write_json", failing_write_json)
        totals.apply_loads(raw_df)
    totals.apply_loads(raw_df.where("flight_id = 3"))
    assert rows(totals.current(), "flights") == [(3,)]


def test_out_of_fold_encoding_excludes_own_fold_and_test_period(spark, either_plan):
    # The first five dates map to folds 3, 3, 4, 0 and 0; the last two are in the test period.
    dates = [
        "2020-03-02",
        "2020-03-07",
        "2020-03-03",
        "2020-03-04",
        "2020-04-03",
        "2021-03-01",
        "2020-11-01",
    ]
    overrides = [
        DELAYED_FIELDS,
        {},
        DELAYED_FIELDS,
        {"dest": "C"},
        DELAYED_FIELDS | {"dest": "C"},
        DELAYED_FIELDS,
        {"origin": "Z"},
    ]
    raw_df = create_raw_flights(
        spark,
        *(
            override | {"flight_date": flight_date}
            for flight_date, override in zip(dates, overrides)
        ),
    )
    encoded_df = encode_out_of_fold(time_split(clean_completed_flights(raw_df)))
    columns = (
        "flight_id",
        "fold",
        "route_flights",
        "te_route",
        "origin_month_flights",
        "te_origin_month",
    )
    assert rows(encoded_df, *columns) == approx_rows(
        (1, 3, 1, 1.0, 2, 0.5),
        (2, 3, 1, 1.0, 2, 0.5),
        (3, 4, 2, 0.5, 3, 1 / 3),
        (4, 0, 0, 2 / 3, 3, 2 / 3),
        (5, 0, 0, 2 / 3, 0, 2 / 3),
        (6, None, 3, 2 / 3, 4, 0.5),
        (7, None, 0, 0.6, 0, 0.6),
    )
    single_fold_df = encode_out_of_fold(
        time_split(clean_completed_flights(raw_df.where("flight_id <= 2")))
    )
    assert rows(single_fold_df, "route_flights", "te_route") == [(0, None)] * 2


def test_hub_waves_match_brute_force_reference(spark, either_plan):
    rng, flights = random.Random(3), []
    for _ in range(150):
        hhmm, day = rng.choice(
            [0, 30, 100, 200, 230, 275, 2230, 2330, 2400, None]
        ), rng.choice([1, 2])
        scheduled = None if hhmm is None else day * 1440 + hhmm // 100 * 60 + hhmm % 100
        flights.append(
            (
                rng.choice("AB"),
                day,
                hhmm,
                scheduled,
                rng.choice([0, 15, 16, 30, -0.5, -120, -121, -1e15]),
            )
        )
    records = (
        {
            "origin": origin,
            "flight_date": f"3/{day}/2020",
            "crs_dep_time": str(hhmm),
            "dep_delay_minutes": str(delay),
        }
        for origin, day, hhmm, _, delay in flights
    )
    expected = []
    for i, (origin, _, _, scheduled, _) in enumerate(flights):
        other_flights = [
            flight for j, flight in enumerate(flights) if j != i and flight[0] == origin
        ]
        delays = [
            delay
            for *_, other_scheduled, delay in other_flights
            if scheduled
            and other_scheduled
            and scheduled - 120 <= other_scheduled + delay < scheduled
        ]
        wave_stats = (
            len(delays),
            sum(delay > 15 for delay in delays),
            sum(delays) / len(delays) if delays else None,
        )
        expected.append((i + 1, 0, *(wave_stats if scheduled else [None] * 3)))
    assert rows(
        hub_waves(clean_timed_flights(create_raw_flights(spark, *records)))
    ) == approx_rows(*expected)
