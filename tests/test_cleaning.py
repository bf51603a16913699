from datetime import date

import pytest

from flightlens.errors import MissingColumnError
from flightlens.operators.cleaning import (
    cleaning_audit,
    clean_completed_flights,
    parse_flights,
)
from flightlens.operators.encoding import CategoryDictionaries, encode_airline
from tests.support import collect_column_by_id, create_raw_flights, rows


def test_audit_counts_dropped_records_under_first_failed_rule(spark):
    raw_df = create_raw_flights(
        spark,
        {"origin": "NA", "cancelled": "1", "flight_date": "soon"},
        {"arr_delay_minutes": None},
        {"diverted": "1.00", "flight_date": "soon"},
        {"flight_date": "2020-02-30"},
        {"arr_delay_minutes": "oops", "airline": "null"},
        {
            "arr_delay_minutes": "16",
            "cancelled": "0.9",
            "diverted": "?",
            "crs_dep_time": "TBD",
        },
    )
    assert rows(
        clean_completed_flights(raw_df), "flight_id", "arr_delay_minutes", "delayed"
    ) == [(5, 0, 0), (6, 16, 1)]
    assert cleaning_audit(raw_df).first().asDict() == {
        "rows_read": 6,
        "missing_critical": 2,
        "cancelled_or_diverted": 1,
        "bad_date": 1,
        "kept": 2,
        "arrival_delay_zeroed": 1,
        "airline_missing": 1,
        "dep_hour_missing": 1,
    }


def test_tinyint_fields_are_truncated_or_default_to_zero(spark):
    raw_values = ["3.9", "-3.9", "127.9", "128", "-128.9", "-129", "1e30", "?", None]
    parsed_df = parse_flights(
        create_raw_flights(spark, *({"quarter": value} for value in raw_values))
    )
    assert collect_column_by_id(parsed_df, "quarter") == [
        3,
        -3,
        127,
        0,
        -128,
        0,
        0,
        0,
        0,
    ]


def test_month_and_weekday_are_derived_from_flight_date(spark):
    raw_df = create_raw_flights(
        spark,
        {
            "flight_date": "11/1/2020",
            "month": "4",
            "day_of_week": "2",
            "day_of_month": "9",
        },
    )
    actual = rows(
        clean_completed_flights(raw_df),
        "flight_date",
        "month",
        "day_of_week",
        "day_of_month",
    )
    assert actual == [(date(2020, 11, 1), 11, 7, 9)]


def test_missing_required_column_raises_with_column_name(spark):
    with pytest.raises(MissingColumnError, match="arr_delay_minutes"):
        clean_completed_flights(create_raw_flights(spark).drop("arr_delay_minutes"))


def test_cancelled_flights_are_kept_unless_both_flag_columns_exist(spark):
    assert (
        clean_completed_flights(
            create_raw_flights(spark, {"cancelled": "1"}).drop("diverted")
        ).count()
        == 1
    )


def test_category_codes_follow_code_point_order(spark, either_plan):
    airlines = ["DL", "AA", None, "WN", "aa", "AA ", "\U0001f6eb", "Ａ"]
    flights_df = clean_completed_flights(
        create_raw_flights(spark, *({"airline": airline} for airline in airlines))
    )
    assert collect_column_by_id(encode_airline(flights_df), "airline_code") == [
        2,
        0,
        0,
        3,
        4,
        1,
        6,
        5,
    ]
    assert (
        collect_column_by_id(
            CategoryDictionaries.fit(flights_df).encode(
                flights_df, "airline", null_code=-1
            ),
            "airline_code",
        )[2]
        == -1
    )
