"""Test that logistic regression converges in a few passes over synthetic flights, without caching the rows."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from flightlens.errors import TrainingDataError
from flightlens.models import grouped
from flightlens.models.logistic import LogisticModel
from flightlens.operators.scaling import Scaler
from flightlens.storage.staging import checkpoint, stage
from tests.support import ReferenceLogisticRegression, collect_column_by_id

FEATURES = ["tavg", "tmin", "tmax", "prcp"]


@pytest.fixture(scope="module")
def correlated(spark):
    """Return flights with highly correlated temperature features, which slow down first-order solvers."""
    rng = np.random.default_rng(3)
    flights = pd.DataFrame(
        rng.normal(size=(20_000, 1))
        + rng.normal(size=(20_000, 4)) * [0.02, 0.1, 0.3, 9]
    )
    flights = flights.set_axis(FEATURES, axis="columns").assign(
        flight_id=flights.index, airline=flights.index % 2
    )
    flights["delayed"] = (
        rng.logistic(size=len(flights)) < flights["tmax"] - flights["tmin"] - 1
    ).astype(int)
    return stage(spark.createDataFrame(flights)), flights


def test_fit_converges_in_few_spark_jobs(spark, correlated):
    train, flights = correlated
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", "logistic fit")
    model = LogisticModel.fit(train, FEATURES)
    sc.setLocalProperty("spark.jobGroup.id", None)
    assert 0 < len(sc.statusTracker().getJobIdsForGroup("logistic fit")) <= 14
    assert collect_column_by_id(model.score(train), "score") == pytest.approx(
        list(ReferenceLogisticRegression(flights, FEATURES).score(flights))
    )


def test_fit_rejects_nan_features(correlated):
    train = correlated[0].selectExpr(
        "delayed", "if(flight_id = 7, double('nan'), tavg) AS tavg"
    )
    with pytest.raises(TrainingDataError, match="finite features"):
        LogisticModel.fit(train, ["tavg"])


def test_grouped_fit_does_not_checkpoint_training_rows(correlated, monkeypatch):
    train, flights = correlated
    checkpoints = []
    monkeypatch.setattr(
        grouped,
        "checkpoint",
        lambda df: checkpoints.append(checkpoint(df)) or checkpoints[-1],
    )
    model = grouped.GroupedLogistic.fit(train, FEATURES, "airline")
    assert sum(df.toArrow().nbytes for df in checkpoints) < len(flights)
    for airline, airline_flights in flights.groupby("airline"):
        scores = collect_column_by_id(
            model.score(train.where(f"airline = {airline}")), "score"
        )
        assert scores == pytest.approx(
            list(
                ReferenceLogisticRegression(airline_flights, FEATURES).score(
                    airline_flights
                )
            ),
            abs=1e-5,
        )


def test_fit_evaluates_features_once_and_matches_scaler_statistics(spark, correlated):
    train, flights = correlated
    call_count = spark.sparkContext.accumulator(0)
    counting_udf = F.udf(lambda value: call_count.add(1) or value + 1e6, "double")
    train = train.withColumns({"tavg": counting_udf("tavg"), "snow": F.lit(0.1)})
    features = [*FEATURES, "snow"]
    scaler = LogisticModel.fit(train, features).scaler
    assert call_count.value == len(flights)
    expected = Scaler.fit(train, features)
    assert scaler.means == pytest.approx(expected.means, rel=1e-9)
    assert scaler.deviations == pytest.approx(expected.deviations, rel=1e-9)


def test_grouped_fit_scans_input_once_for_statistics_and_once_for_training(
    spark, correlated
):
    train, flights = correlated
    call_count = spark.sparkContext.accumulator(0)
    counting_udf = F.udf(lambda value: call_count.add(1) or value, "double")
    grouped.GroupedLogistic.fit(
        train.withColumn("tavg", counting_udf("tavg")), FEATURES, "airline"
    )
    assert call_count.value == 2 * len(flights)
