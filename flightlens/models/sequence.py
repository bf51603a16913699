"""Prediction of a leg's delay from the same aircraft's earlier legs that day."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlens.columns import LABEL_COLUMN
from flightlens.frames import require_columns
from flightlens.functions.flights import minute_of_day
from flightlens.models.layout import with_feature_vector
from flightlens.models.logistic import LogisticModel
from flightlens.operators.sequences import ROTATION_KEYS, rotation_legs
from flightlens.storage.files import read_json, write_json
from flightlens.storage.staging import stage

# Knots, in minutes, for the piecewise-linear effect of inbound delay.
_KNOTS = (0, 15, 45, 120)

# Minimum ground time between legs; any additional time absorbs inbound delay.
_MIN_TURNAROUND_MINUTES = 30

SEQUENCE_FEATURES = (
    *(f"inbound_over_{knot}" for knot in _KNOTS),
    "unabsorbed_delay",
    "earlier_mean_delay",
    "connects",
    "leg_no",
    "dep_hour",
)


def leg_transitions(flights_df: DataFrame) -> DataFrame:
    """Return each leg after the first in its rotation, with features known before departure, from the timed flights."""
    columns = (
        "flight_id",
        *ROTATION_KEYS,
        "departs",
        "arrives",
        "dep_hour",
        "origin",
        "dest",
        "arr_delay_minutes",
        LABEL_COLUMN,
    )
    legs_df = rotation_legs(
        stage(
            require_columns(flights_df, columns, "the timed flights").select(*columns)
        )
    )
    inbound_delay = F.col("previous_arr_delay")
    zero = F.lit(0.0)
    turnaround = minute_of_day(F.col("departs")) - minute_of_day(
        F.col("previous_arrives")
    )
    slack = F.greatest(turnaround - _MIN_TURNAROUND_MINUTES, zero)
    features = {
        **{
            f"inbound_over_{knot}": F.greatest(inbound_delay - knot, zero)
            for knot in _KNOTS
        },
        "unabsorbed_delay": F.when(
            F.col("connects"), F.greatest(inbound_delay - slack, zero)
        ).otherwise(zero),
        "earlier_mean_delay": (F.col("minutes_so_far") - F.col("arr_delay_minutes"))
        / (F.col("leg_no") - 1),
        "connects": F.col("connects").cast("double"),
    }
    return (
        legs_df.where(F.col("leg_no") > 1)
        .withColumns(features)
        .select(
            "flight_id",
            *ROTATION_KEYS,
            "previous_arr_delay",
            *SEQUENCE_FEATURES,
            "arr_delay_minutes",
            LABEL_COLUMN,
        )
    )


@dataclass(frozen=True)
class SequenceModel:
    """A piecewise-linear autoregression for the next leg's delay minutes and a logistic model for its delay probability."""

    carryover: dict[str, float]
    base_minutes: float
    lateness: LogisticModel

    @classmethod
    def fit(cls, transitions_df: DataFrame) -> SequenceModel:
        classifier = LogisticModel.fit(
            transitions_df, SEQUENCE_FEATURES, balanced=False
        )
        # The normal equation solver needs one pass; slight regularization keeps it solvable with collinear features.
        regression = LinearRegression(
            labelCol="arr_delay_minutes", solver="normal", regParam=1e-6
        )
        linear_model = regression.fit(
            with_feature_vector(transitions_df, SEQUENCE_FEATURES)
        )
        return cls(
            dict(zip(SEQUENCE_FEATURES, linear_model.coefficients.toArray().tolist())),
            linear_model.intercept,
            classifier,
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> SequenceModel:
        return cls(
            **read_json(spark, f"{path}/minutes.json"),
            lateness=LogisticModel.load(spark, path),
        )

    def save(self, spark: SparkSession, path: str) -> None:
        self.lateness.save(spark, path)
        write_json(
            spark,
            f"{path}/minutes.json",
            {"carryover": self.carryover, "base_minutes": self.base_minutes},
        )

    def score(self, transitions_df: DataFrame) -> DataFrame:
        """Add the expected delay in minutes as ``predicted_arr_delay`` and the probability of delay as ``score``."""
        predicted_delay = sum(
            (F.col(name) * slope for name, slope in self.carryover.items()),
            F.lit(self.base_minutes),
        )
        return self.lateness.score(
            transitions_df.withColumn("predicted_arr_delay", predicted_delay)
        )
