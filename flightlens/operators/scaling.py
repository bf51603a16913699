"""Feature standardization and class weights, both fitted on the training set."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlens.columns import LABEL_COLUMN
from flightlens.errors import TrainingDataError
from flightlens.frames import require_columns, unpivot_columns
from flightlens.storage.files import read_json, write_json


def scaling_aggregates(feature: str) -> tuple[Column, Column]:
    """Return aggregates for a feature's mean and population standard deviation, or its value and 1 if constant."""
    is_constant = F.min(feature) == F.max(feature)
    mean = F.when(is_constant, F.min(feature)).otherwise(F.avg(feature))
    return mean, F.when(is_constant, 1.0).otherwise(F.stddev_pop(feature))


def balanced_weight(total_count: Column, delayed_count: Column) -> Column:
    """Return a row weight such that the weights of each class sum to half the total row count."""
    return F.try_divide(
        total_count,
        2
        * F.when(F.col(LABEL_COLUMN) == 1, delayed_count).otherwise(
            total_count - delayed_count
        ),
    )


@dataclass(frozen=True)
class Scaler:
    """Standard scaler holding each feature's training mean and standard deviation (None if all values are null)."""

    means: dict[str, float | None]
    deviations: dict[str, float | None]

    @classmethod
    def fit(cls, train_df: DataFrame, features: Sequence[str]) -> Scaler:
        means = dict.fromkeys(features)
        deviations = dict.fromkeys(features)
        stats_df = (
            train_df.select(unpivot_columns(features))
            .groupBy("position")
            .agg(*scaling_aggregates("value"))
        )
        for position, mean, stddev in stats_df.collect():
            means[features[position]], deviations[features[position]] = mean, stddev
        return cls(means, deviations)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Scaler:
        return cls(**read_json(spark, path))

    def save(self, spark: SparkSession, path: str) -> None:
        write_json(spark, path, asdict(self))

    def scaled(self, feature: str) -> Column:
        """Return the z-score expression for a feature."""
        return (F.col(feature).cast("double") - self.means[feature]) / self.deviations[
            feature
        ]

    def transform(self, df: DataFrame) -> DataFrame:
        """Replace each feature with its z-score."""
        return df.withColumns({feature: self.scaled(feature) for feature in self.means})


@dataclass(frozen=True)
class LabelCounts:
    """Total and delayed flight counts in the training set."""

    flights: int
    delayed: int

    @classmethod
    def of(cls, train_df: DataFrame) -> LabelCounts:
        require_columns(train_df, [LABEL_COLUMN], "the training flights")
        return cls(
            *train_df.agg(F.count("*"), F.count_if(F.col(LABEL_COLUMN) == 1)).first()
        )

    @property
    def has_both(self) -> bool:
        return 0 < self.delayed < self.flights

    def require_both(self) -> LabelCounts:
        """Return ``self``, or raise ``TrainingDataError`` if either class is missing."""
        if not self.has_both:
            raise TrainingDataError(
                "Training needs both delayed and on-time flights, "
                f"but {self.delayed} of the {self.flights} training flights are delayed"
            )
        return self

    def weight(self) -> Column:
        """Return the balanced class weight expression for training rows."""
        return balanced_weight(F.lit(float(self.flights)), F.lit(float(self.delayed)))
