"""Class-balanced logistic regression on standardized features."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlens.columns import LABEL_COLUMN
from flightlens.models.matrices import compute_scaling_stats, stage_blocks
from flightlens.models.newton import minimize_log_loss
from flightlens.operators.scaling import LabelCounts, Scaler
from flightlens.storage.files import read_json, write_json
from flightlens.storage.formats import create_small_table
from flightlens.storage.workspace import scratch_scope

MAX_ITERATIONS = 1000


def probability(log_odds: Column) -> Column:
    """Convert log-odds to a probability with the logistic function."""
    return 1 / (1 + F.exp(-log_odds))


@dataclass(frozen=True)
class LogisticModel:
    """Logistic regression on standardized features. Scoring is one column expression, so it supports streaming."""

    scaler: Scaler
    coefficients: dict[str, float]
    intercept: float

    @classmethod
    def fit(
        cls, train_df: DataFrame, features: Sequence[str], balanced: bool = True
    ) -> LogisticModel:
        """Minimize the weighted sum of log losses plus an L2 penalty of half the sum of squared coefficients."""
        counts = LabelCounts.of(train_df).require_both()
        weight = counts.weight() if balanced else F.lit(1.0)
        feature_columns = [
            F.col(name).alias(f"feature_{index}") for index, name in enumerate(features)
        ]
        with scratch_scope(train_df.sparkSession):
            blocks_df = stage_blocks(
                train_df.select(
                    F.lit(0).alias("slot"),
                    LABEL_COLUMN,
                    weight.alias("weight"),
                    *feature_columns,
                )
            )
            means, stddevs = (
                stats[None, 3:] for stats in compute_scaling_stats(blocks_df)
            )
            (solution,) = minimize_log_loss(blocks_df, means, stddevs, MAX_ITERATIONS)
        scaler = Scaler(
            *(dict(zip(features, stats[0].tolist())) for stats in (means, stddevs))
        )
        *coefficients, intercept = solution.tolist()
        return cls(scaler, dict(zip(features, coefficients)), intercept)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LogisticModel:
        params = read_json(spark, f"{path}/model.json")
        return cls(
            Scaler(**params["scaler"]), params["coefficients"], params["intercept"]
        )

    def save(self, spark: SparkSession, path: str) -> None:
        write_json(spark, f"{path}/model.json", asdict(self))

    def score(self, df: DataFrame) -> DataFrame:
        """Add a ``score`` column. Scaling is folded into the coefficients, so each feature needs one multiplication."""
        slopes = {
            name: value / self.scaler.deviations[name]
            for name, value in self.coefficients.items()
        }
        offset = self.intercept - sum(
            slope * self.scaler.means[name] for name, slope in slopes.items()
        )
        log_odds = sum(
            (F.col(name) * slope for name, slope in slopes.items()), F.lit(offset)
        )
        return df.withColumn("score", probability(log_odds))

    def odds_ratios(self, spark: SparkSession) -> DataFrame:
        """Return the coefficient and odds ratio for each feature and the intercept."""
        terms = {**self.coefficients, "intercept": self.intercept}
        rows = [(name, value, math.exp(value)) for name, value in terms.items()]
        return create_small_table(
            spark, rows, "feature string, coefficient double, odds_ratio double"
        )

    def explain(self, df: DataFrame, id_column: str) -> DataFrame:
        """Rank each row's features by their odds multiplier relative to the training mean, largest first.

        Ranking sorts a short array within each row, which avoids a shuffle.
        """
        factors = [
            F.struct(
                (-F.exp(self.scaler.scaled(name) * coefficient)).alias("negated"),
                F.lit(name).alias("feature"),
            )
            for name, coefficient in self.coefficients.items()
        ]
        ranked_df = df.select(
            id_column,
            F.posexplode(F.sort_array(F.array(*factors))).alias("index", "factor"),
        )
        return ranked_df.select(
            id_column,
            "factor.feature",
            (-F.col("factor.negated")).alias("odds_factor"),
            (F.col("index") + 1).alias("place"),
        )
