"""Tests for field parsing and derived column expressions."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from flightlens.functions.flights import (
    calendar_parts,
    delay_label,
    dep_hour,
    is_weekend,
    route_key,
)
from flightlens.functions.statistics import (
    apply_threshold,
    correlation,
    predicted_class,
)
from flightlens.functions.text import (
    MISSING_TOKENS,
    null_if_missing,
    parse_date,
    parse_number,
)
from flightlens.storage.formats import create_small_table


def apply_column_function(spark, function, values, data_type="string") -> dict:
    df = create_small_table(spark, [[value] for value in values], f"value {data_type}")
    return dict(df.select("value", function(F.col("value"))).collect())


def test_null_if_missing_matches_only_exact_tokens(spark):
    non_missing = ["na", " NA", "NA ", " ", "none", "0"]
    expected = dict.fromkeys([None, *MISSING_TOKENS]) | dict(
        zip(non_missing, non_missing)
    )
    assert apply_column_function(spark, null_if_missing, expected) == expected


def test_parse_number_accepts_only_finite_decimals(spark):
    valid = {
        "16.00": 16,
        "+16": 16,
        "1.2e2": 120,
        " -0.5 ": -0.5,
        ".5": 0.5,
        "5.": 5,
        "1E-2": 0.01,
    }
    invalid = [
        None,
        "",
        " ",
        "12d",
        "12f",
        "0x1p3",
        "Infinity",
        "-inf",
        "NaN",
        "1e999",
        "1,204.00",
        "7..5",
        "--",
    ]
    expected = valid | dict.fromkeys(
        [*invalid, "1 2", "\t5", "5\n", "e5", "1e", "١٢", "１２"]
    )
    assert apply_column_function(spark, parse_number, expected) == expected


def test_parse_date_requires_valid_date_before_first_space(spark):
    valid = [
        "2020-03-07",
        "2020-03-07 00:00:00",
        "3/7/2020",
        "03/07/2020 12:00:00 AM",
        "3/7/2020 \nx",
    ]
    malformed = [
        None,
        "",
        " 2020-03-07",
        "2020-3-7",
        "2020-03-07T10:00",
        "2020-03-07\n",
        "2020-03",
        "2020",
        "3/7/20",
    ]
    out_of_range = [
        "2021-02-29",
        "2020-13-01",
        "2/30/2020",
        "13/1/2020",
        "0000-01-01",
        "12020-03-07",
    ]
    expected = dict.fromkeys(valid, date(2020, 3, 7)) | dict.fromkeys(
        malformed + out_of_range
    )
    expected["2/29/2020"] = date(2020, 2, 29)
    assert apply_column_function(spark, parse_date, expected) == expected


def test_dep_hour_extracts_hour_from_hhmm(spark):
    expected = {"5": 0, "0530": 5, "530.0": 5, "2359": 23, "2400": 24} | dict.fromkeys(
        ["2401", "-1", "7:45", None]
    )
    assert apply_column_function(spark, dep_hour, expected) == expected


@pytest.mark.parametrize(
    "inclusive, labels", [(False, [0, 0, 0, 0, 1, 1]), (True, [0, 0, 0, 1, 1, 1])]
)
def test_inclusive_and_exclusive_delay_labels_differ_at_fifteen_minutes(
    spark, inclusive, labels
):
    minutes = [-5, 0, 10, 15, 20, 30]
    actual = apply_column_function(
        spark, lambda delay: delay_label(delay, inclusive=inclusive), minutes, "int"
    )
    assert actual == dict(zip(minutes, labels))


def test_weeks_start_on_monday(spark):
    def weekday_and_weekend(date_col):
        weekday = calendar_parts(date_col)["day_of_week"]
        return F.array(weekday, is_weekend(weekday))

    expected = {
        date(2020, 10, 30): [5, 0],
        date(2020, 10, 31): [6, 1],
        date(2020, 11, 1): [7, 1],
    }
    assert (
        apply_column_function(spark, weekday_and_weekend, expected, "date") == expected
    )


def test_route_key_uses_placeholder_for_null_airport(spark):
    expected = {"AAA": "AAA_BBB", None: "NA_BBB"}
    assert (
        apply_column_function(
            spark, lambda origin: route_key(origin, F.lit("BBB")), expected
        )
        == expected
    )


def test_apply_threshold_is_inclusive_and_predicted_class_is_exclusive(spark):
    assert apply_column_function(spark, apply_threshold, [0.49, 0.5], "double") == {
        0.49: False,
        0.5: True,
    }
    assert apply_column_function(spark, predicted_class, [0.5, 0.51], "double") == {
        0.5: 0,
        0.51: 1,
    }


def test_correlation_with_constant_is_null(spark):
    id_col = F.col("id")
    actual = (
        spark.range(0, 1000, 1, 7)
        .agg(correlation(id_col, F.lit(0.1)), correlation(id_col, -3 * id_col))
        .first()
    )
    assert actual[0] is None
    assert -1 <= actual[1] == pytest.approx(-1)
