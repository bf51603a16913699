"""Training pipeline: build a feature table from split flights, train and save models, and score flights."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlens.columns import ALL_FEATURES, ENDPOINT_PREFIXES, LABEL_COLUMN
from flightlens.frames import available_columns
from flightlens.functions.statistics import predicted_class
from flightlens.models.bundle import Classifier, ModelBundle, score_with_classifiers
from flightlens.models.logistic import LogisticModel
from flightlens.operators.encoding import BaselineEncoder
from flightlens.operators.features import FeatureBuilder
from flightlens.operators.imputation import FilledWeather
from flightlens.operators.sampling import filter_split, time_split
from flightlens.operators.weather import attach_weather
from flightlens.primitives.lookup import Lookup
from flightlens.session import run_concurrently
from flightlens.storage.formats import write_parquet
from flightlens.storage.staging import stage

Trainer = Callable[[DataFrame, Sequence[str]], Classifier]


@dataclass(frozen=True)
class FeatureTable:
    """The split, origin, features and label of each flight, with the fitted builder that produced the features."""

    rows: DataFrame
    builder: FeatureBuilder

    @classmethod
    def build(
        cls,
        flights: DataFrame,
        baseline_only: bool = False,
        encoder: BaselineEncoder | None = None,
        path: str | None = None,
        weather: FilledWeather | None = None,
        staged: bool = True,
    ) -> FeatureTable:
        """Build the table from materialized flights with a ``split`` column and write it to ``path`` or to staging.

        If given, ``weather`` is joined in the same pass that writes the features, which avoids an intermediate table.
        Set ``staged=False`` for a table that is read only once or twice; without ``path``, each read recomputes it.
        """
        builder = FeatureBuilder.fit(flights, baseline_only, encoder, weather)
        feature_cols = [
            name for name in ALL_FEATURES if name in (*builder.kept, *builder.dropped)
        ]
        features_df = builder.transform(flights, weather).select(
            "flight_id", "split", "origin", *feature_cols, LABEL_COLUMN
        )
        if path:
            return cls(write_parquet(features_df, path), builder)
        return cls(stage(features_df) if staged else features_df, builder)

    @property
    def train(self) -> DataFrame:
        return filter_split(self.rows, "train")

    @property
    def test(self) -> DataFrame:
        return filter_split(self.rows, "test")


def train_and_save(
    table: FeatureTable, trainers: Mapping[str, Trainer], out_dir: str
) -> ModelBundle:
    """Train the classifiers concurrently on the selected features and save the bundle to ``<out_dir>/models``."""
    spark = table.rows.sparkSession
    classifiers = run_concurrently(
        spark,
        [
            partial(trainer, table.train, table.builder.kept)
            for trainer in trainers.values()
        ],
    )
    bundle = ModelBundle(table.builder, dict(zip(trainers, classifiers)))
    bundle.save(spark, f"{out_dir}/models")
    return bundle


def score_rows(
    features_df: DataFrame, classifiers: Mapping[str, Classifier]
) -> DataFrame:
    """Score feature table rows with each classifier, using the schema that the evaluation functions expect."""
    passthrough_cols = available_columns(
        features_df, ["flight_id", "split", "origin", "airline_code", LABEL_COLUMN]
    )
    scores_df = score_with_classifiers(
        features_df, classifiers, passthrough_cols
    ).withColumnRenamed(LABEL_COLUMN, "label")
    return scores_df.withColumns(
        {
            name: F.col(name).cast("int")
            for name in available_columns(features_df, ["airline_code"])
        }
    )


def train_timetable_model(flights: DataFrame, out_dir: str) -> str:
    """Train a logistic model on historical flights using only timetable features, and return the bundle path."""
    table = FeatureTable.build(time_split(flights), baseline_only=True)
    train_and_save(table, {"logreg": LogisticModel.fit}, out_dir)
    return f"{out_dir}/models"


def score_plans(
    bundle: ModelBundle, plans_df: DataFrame, model: str = "logreg"
) -> DataFrame:
    """Return the ``score`` and ``predicted`` class of each upcoming flight."""
    return bundle.score(plans_df, model).select(
        "plan_id", "score", predicted_class(F.col("score")).alias("predicted")
    )


def score_plans_with_forecast(
    bundle: ModelBundle, plans_df: DataFrame, forecasts: Lookup
) -> DataFrame:
    """Score upcoming flights with every classifier (``<model>_score``) and flag which endpoints had a forecast.

    Weather values missing from the forecast are imputed with the bundle's training medians.
    """
    joined_df = attach_weather(plans_df, forecasts)
    missing_cols = [
        name for name in bundle.builder.medians.medians if name not in joined_df.columns
    ]
    df = bundle.builder.transform(
        joined_df.withColumns(dict.fromkeys(missing_cols, F.lit(None).cast("double")))
    )
    for name, classifier in bundle.classifiers.items():
        df = classifier.score(df).withColumnRenamed("score", f"{name}_score")
    return df.select(
        "plan_id",
        *(
            F.col(f"{prefix}forecast").isNotNull().alias(f"{endpoint}_forecast")
            for endpoint, prefix in ENDPOINT_PREFIXES.items()
        ),
        *(f"{name}_score" for name in bundle.classifiers),
    )
