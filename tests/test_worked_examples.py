"""Test queries on small synthetic flight datasets against hand-computed results."""

from datetime import date

import pytest

from flightlens.queries import evaluation, exploration, features, sampling, weather
from tests.support import approx_rows, create_data_dir, create_raw_flights, rows, table

MARCH_2 = date(2020, 3, 2)


def flight(origin="AAA", dest="BBB", minutes=0, day=2, **fields) -> dict:
    return {
        "origin": origin,
        "dest": dest,
        "arr_delay_minutes": str(minutes),
        "flight_date": f"3/{day}/2020",
    } | fields


@pytest.fixture
def run(spark, tmp_path):
    """Return a query runner taking flights, readings (airport, day, measures) and scores (flight ID, model, score)."""

    def run_query(query, flights, readings=(), scores=()):
        weather_records = [
            {
                "feed_id": feed_id,
                "station": airport,
                "time": f"3/{day}/2020",
                **measures,
            }
            for feed_id, (airport, day, measures) in enumerate(readings)
        ]
        score_records = [
            {"flight_id": n, "model": model, "split": "test", "score": score}
            for n, model, score in scores
        ]
        data_dir = create_data_dir(
            tmp_path,
            flights_raw=create_raw_flights(spark, *flights),
            weather_feed=table(spark, "weather_feed", *weather_records),
            score_log=table(spark, "score_log", *score_records),
        )
        return rows(query(spark, data_dir))

    return run_query


class TestProfiles:
    # Origin "z" has the most flights. The other ten tie, and "a" sorts last among them.
    HUBS = [
        flight("z", minutes=16),
        flight("z", minutes=15),
        *map(flight, "aABCDEFGHI"),
        flight("a", cancelled="1"),
    ]

    def test_top_origins_break_ties_by_code(self, run):
        expected = [(code, 1, 0, 0.0) for code in "ABCDEFGHI"] + [("z", 2, 1, 0.5)]
        assert run(exploration.delay_rate_top_origins, self.HUBS) == expected

    def test_filters_flights_to_busiest_origins(self, run):
        result = run(exploration.busiest_origin_flights, self.HUBS)
        assert [row[0] for row in result] == [1, 2, *range(4, 13)] and result[0] == (
            1,
            MARCH_2,
            "z",
            "BBB",
            "AA",
            16.0,
            1,
        )

    def test_origins_are_case_and_whitespace_sensitive(self, run):
        flights = map(flight, ["A", "A", "a", "A ", "NA", None])
        assert run(exploration.distinct_origins, flights) == [
            ("A", 2),
            ("A ", 1),
            ("a", 1),
        ]

    def test_cutoff_date_is_in_test_split(self, run):
        delay_by_date = {"2020-01-01": 20, "2020-10-31": 0, "2020-11-01": 20}
        flights = [
            flight(minutes=delay, flight_date=day)
            for day, delay in delay_by_date.items()
        ]
        assert run(sampling.time_split_summary, flights) == [
            ("test", 1, 1, 1.0, date(2020, 11, 1), date(2020, 11, 1)),
            ("train", 2, 1, 0.5, date(2020, 1, 1), date(2020, 10, 31)),
        ]

    def test_label_rules_differ_at_exactly_fifteen_minutes(self, run):
        flights = [
            *(flight(minutes=minutes) for minutes in (14.9, 15, 15, 15.1)),
            flight(minutes=15, airline="NA"),
        ]
        assert run(exploration.label_rule_comparison, flights) == [
            (None, 1, 0, 1, 0, 1),
            ("AA", 4, 1, 3, 0.25, 0.75),
        ]

    def test_schedule_groups_midnight_and_null_hours_separately(self, run):
        cases = [
            (2, "0", 20),
            (2, "2400", 0),
            (7, "2400", 20),
            (8, "2400", 0),
            (6, None, 0),
        ]
        flights = [
            flight(minutes=minutes, day=day, crs_dep_time=dep_time)
            for day, dep_time, minutes in cases
        ]
        assert run(
            exploration.delay_rate_by_schedule, [*flights, flight("B")]
        ) == approx_rows(
            ("AAA", 0, None, 1, 0, 0.0, 0.0),
            ("AAA", 0, 0, 1, 1, 1.0, 2.5),
            ("AAA", 0, 24, 1, 0, 0.0, 0.0),
            ("AAA", 1, 24, 2, 1, 0.5, 1.25),
            ("B", 0, 9, 1, 0, 0.0, None),
        )

    def test_day_is_busy_only_above_median_flight_count(self, run):
        day_delays = [(1, 0), (2, 20), (3, 0), (3, 20), (4, 20), (4, 20), (4, 20)]
        flights = [
            *(flight(minutes=minutes, day=day) for day, minutes in day_delays),
            flight("B", minutes=20),
        ]
        expected = approx_rows(
            ("AAA", 1.5, 5, 2, 0.8, 0.5), ("B", 1.0, 0, 1, None, 1.0)
        )
        assert run(exploration.delay_rate_by_congestion, flights) == expected

    def test_route_profile_includes_reverse_route_delay_rate(self, run):
        outbound = [
            flight("A", "B", 20),
            flight("A", "B", 31, airline="ZZ"),
            flight("A", "B", 15, airline=None),
        ]
        flights = [*outbound, flight("B", "A"), flight("C", "C", 40), flight("C", "A")]
        assert run(exploration.route_delay_profile, flights) == approx_rows(
            ("A", "B", 3, 2, 2 / 3, 25.5, 0.0),
            ("B", "A", 1, 1, 0.0, None, 2 / 3),
            ("C", "A", 1, 1, 0.0, None, None),
            ("C", "C", 1, 1, 1.0, 40.0, 1.0),
        )

    def test_delay_causes_count_only_delayed_flights(self, run):
        flights = [
            flight(minutes=40, carrier_delay="10", weather_delay="30"),
            flight(minutes=20, carrier_delay="10", nas_delay="many"),
            flight(minutes=15, security_delay="15"),
            flight(minutes=20, airline=None),
        ]
        causes = ("carrier", "late_aircraft", "nas", "security", "weather")
        expected_by_cause = {"carrier": (2, 20.0, 0.4), "weather": (1, 30.0, 0.6)}
        assert run(exploration.airline_delay_causes, flights) == approx_rows(
            *((None, cause, 0, 0.0, None) for cause in causes),
            *(
                ("AA", cause, *expected_by_cause.get(cause, (0, 0.0, 0.0)))
                for cause in causes
            ),
        )


class TestSequences:
    LEGS = [
        flight("D", "A", 121, tail_number="N1", crs_dep_time="2400"),
        flight("A", "B", 16, tail_number="N1", crs_dep_time="900"),
        flight("B", "C", 30, tail_number="N1", crs_dep_time="1000"),
        flight("C", "A", 31, tail_number="N1", crs_dep_time="1000"),
        flight("X", "D", 120, tail_number="N1", crs_dep_time="1500"),
        flight("A", "B", 50, day=3, tail_number="N1", crs_dep_time="100"),
        flight("B", "A", 15, day=3, tail_number="N1", crs_dep_time="300"),
        flight("A", "B", 60, tail_number="N1", crs_dep_time="soon"),
        flight("A", "B", 0, tail_number="NA", crs_dep_time="900"),
    ]

    def test_legs_are_ordered_by_time_and_id_within_a_day(self, run):
        assert run(exploration.previous_leg_delay, self.LEGS) == [
            (1, 1, 5, 5, 120.0, True),
            (2, 1, 1, None, None, None),
            (3, 1, 2, 2, 16.0, True),
            (4, 1, 3, 3, 30.0, True),
            (5, 1, 4, 4, 31.0, False),
            (6, 1, 1, None, None, None),
            (7, 0, 2, 6, 50.0, True),
            (8, 1, None, None, None, None),
            (9, 0, None, None, None, None),
        ]

    def test_delay_chain_ends_at_route_gap_on_time_leg_or_day_boundary(self, run):
        expected = [
            (2, 4, "N1", MARCH_2, "A", "A", 3, 77.0),
            (5, 1, "N1", MARCH_2, "X", "A", 2, 241.0),
        ]
        assert run(exploration.delay_chains, self.LEGS) == expected

    def test_delay_buckets_include_upper_bound(self, run):
        assert run(exploration.delay_carryover, self.LEGS) == [
            ("16_to_30", "16_to_30", 1, 0.5),
            ("16_to_30", "31_to_60", 1, 0.5),
            ("31_to_60", "on_time", 1, 1.0),
            ("61_to_120", "over_120", 1, 1.0),
        ]

    def test_route_history_excludes_current_day(self, run):
        history = [
            row[4:]
            for row in run(
                exploration.route_history_features,
                [*self.LEGS, flight("A", "B", day=9)],
            )
        ]
        assert history == approx_rows(
            *[(0, None, None)] * 5,
            (3, 2 / 3, 0.0),
            *[(0, None, None)] * 3,
            (4, 0.75, 50.0),
        )


class TestWeather:
    FLIGHTS = [
        flight("A", "B", 30),
        flight("A", "B", 10),
        flight("A", "C", day=3),
        flight("B", "A"),
        flight("C", "D"),
    ]
    READINGS = [
        ("A", 2, {"tavg": "10", "prcp": "2", "snow": "0"}),
        ("B", 2, {"tavg": "40", "snow": "1"}),
        ("C", 3, {}),
    ]

    def test_column_is_retained_with_one_non_null_value(self, run):
        actual = {
            row[0]: row[1:]
            for row in run(weather.weather_column_coverage, self.FLIGHTS, self.READINGS)
        }
        non_null_counts = {
            "tavg": 3,
            "prcp": 2,
            "snow": 3,
            "dest_tavg": 3,
            "dest_prcp": 1,
            "dest_snow": 3,
        }
        assert len(actual) == 20
        assert actual == dict.fromkeys(actual, (5, 0, 0.0, False)) | {
            c: (5, n, n / 5, True) for c, n in non_null_counts.items()
        }

    def test_reading_with_all_null_measures_still_joins(self, run):
        expected = [
            ("A", 3, 2, 3, 2, 2, 1),
            ("B", 1, 1, 1, 1, 1, 0),
            ("C", 1, 0, 0, 0, 1, 1),
        ]
        assert (
            run(weather.origin_weather_coverage, self.FLIGHTS, self.READINGS)
            == expected
        )

    def test_origin_without_weather_is_filled_only_by_global_imputation(self, run):
        flights = [*self.FLIGHTS, flight("B", "A")]
        actual = {
            row[0]: row[1:]
            for row in run(weather.imputation_mode_comparison, flights, self.READINGS)
        }
        assert (actual["tavg"], actual["prcp"], actual["tsun"]) == (
            (2, 2, 1, 15.0),
            (4, 4, 1, 0.0),
            (6, 0, 0, None),
        )

    def test_snow_takes_precedence_over_rain_and_missing_reading_is_unknown(self, run):
        assert run(
            weather.delay_rate_by_weather,
            self.FLIGHTS,
            [*self.READINGS, ("D", 2, {"prcp": "0"})],
        ) == [
            ("snow", "wet", 1, 0, 0.0, 0.0),
            ("unknown", "dry", 1, 0, 0.0, 0.0),
            ("unknown", "unknown", 1, 0, 0.0, 0.0),
            ("wet", "snow", 2, 1, 0.5, 20.0),
        ]

    def test_correlations_use_imputed_values_and_are_null_for_constants(self, run):
        train = [
            flight(minutes=delay, crs_dep_time=dep_time)
            for delay, dep_time in [(0, "100"), (0, None), (20, "300")]
        ]
        test = [
            flight(minutes=20, crs_dep_time="1", flight_date="2020-11-01"),
            flight(flight_date="2020-11-01"),
        ]
        actual = {
            row[0]: row[1:]
            for row in run(features.feature_label_correlation, train + test)
        }
        assert actual.pop("dep_hour") == pytest.approx((3**0.5 / 2, -1))
        assert len(actual) == 10 and set(actual.values()) == {(None, None)}


class TestEvaluation:
    def test_labels_only_valid_deduplicated_scores_of_clean_flights(self, run):
        flights = [flight(minutes=16, airline="ZZ"), flight(), flight(cancelled="1")]
        invalid_scores = [
            (1, "nan", float("nan")),
            (1, "null", None),
            (1, "low", -1.0),
            (3, "m", 0.5),
            (99, "m", 0.5),
        ]
        scores = [(1, "m", 1.0), (1, "m", 1.0), (2, "M", 0.0), *invalid_scores]
        assert run(evaluation.label_scores, flights, scores=scores) == [
            (1, "m", "test", 1.0, 1, MARCH_2, "AAA", 1),
            (2, "M", "test", 0.0, 0, MARCH_2, "AAA", 0),
        ]

    def test_calibration_bins_include_lower_bound_and_last_bin_includes_one(self, run):
        flights = [flight(minutes=minutes) for minutes in (0, 0, 20, 0)]
        scores = [
            (flight_id, "m", score)
            for flight_id, score in enumerate([0.0, 0.5, 0.9, 1.0], 1)
        ]
        assert [
            row[2:] for row in run(evaluation.score_calibration, flights, scores=scores)
        ] == approx_rows(
            (0, 1, 0.0, 0.0, 0.0), (5, 1, 0.5, 0.0, 0.5), (9, 2, 0.95, 0.5, 0.45)
        )

    def test_per_group_threshold_requires_at_least_200_rows(self, run):
        # The best global threshold is 0.3. Origins A and B both do better at 0.9, but B is one row below the minimum.
        groups = [
            ("A", 20, 0.9, 100),
            ("A", 0, 0.6, 100),
            ("B", 20, 0.9, 99),
            ("B", 0, 0.6, 100),
            ("C", 20, 0.3, 200),
        ]
        records = [group[:3] for group in groups for _ in range(group[3])]
        flights = [flight(origin, minutes=minutes) for origin, minutes, _ in records]
        scores = [
            (flight_id, "m", score) for flight_id, (*_, score) in enumerate(records, 1)
        ]
        assert [
            row[2:]
            for row in run(evaluation.per_group_thresholds, flights, scores=scores)
        ] == approx_rows(
            ("Airline_code=0", 599, 0.3, 798 / 998, 798 / 998),
            ("Origin=A", 200, 0.9, 1.0, 200 / 300),
            ("Origin=B", 199, 0.3, 198 / 298, 198 / 298),
            ("Origin=C", 200, 0.3, 1.0, 1.0),
        )

    def test_monthly_metrics_use_run_threshold_and_group_by_year_and_month(self, run):
        flights = [
            *(flight(minutes=minutes) for minutes in (20, 0, 20, 0)),
            flight(flight_date="2021-03-31"),
        ]
        scores = [
            (flight_id, "m", score)
            for flight_id, score in enumerate([0.9, 0.4, 0.4, 0.1, 0.2], 1)
        ]
        assert [
            row[2:]
            for row in run(evaluation.monthly_model_metrics, flights, scores=scores)
        ] == approx_rows(
            (date(2020, 3, 1), 4, 0.5, 0.45, 2 / 3, 1.0, 0.8, 0.875, 5 / 6),
            (date(2021, 3, 1), 1, 0.0, 0.2, 0.0, 0.0, 0.0, None, 0.0),
        )
