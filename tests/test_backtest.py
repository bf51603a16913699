"""Tests for what a backtest materializes, using synthetic flights."""

from datetime import date

from flightlens.plans import training
from flightlens.plans.comparisons import rolling_backtest
from tests.support import approx_rows, rows


def test_backtest_does_not_stage_feature_table(spark, monkeypatch):
    flights_df = spark.range(610, numPartitions=2).selectExpr(
        "id AS flight_id",
        "date_add(date'2020-08-01', int(id / 10)) AS flight_date",
        "'AA' AS airline",
        "'ORD' AS origin",
        "'DEN' AS dest",
        "month(flight_date) AS month",
        "1 AS day_of_week",
        "id % 10 AS dep_hour",
        "int(id % 10 > 6) AS delayed",
    )
    staged_dfs = []
    monkeypatch.setattr(training, "stage", lambda df: staged_dfs.append(df) or df)
    actual_df = rolling_backtest(flights_df, [date(2020, 9, 1)])
    assert rows(actual_df.drop("cutoff")) == approx_rows((310, 300, 90, 1, 1))
    assert not staged_dfs
