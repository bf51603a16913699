"""Feature pipeline that fits, applies and saves all learned feature steps as one unit."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlens.columns import (
    ALL_FEATURES,
    BASELINE_FEATURES,
    ENDPOINT_PREFIXES,
    LABEL_COLUMN,
    WEATHER_MEASURES,
    WEATHER_COLUMNS,
)
from flightlens.frames import (
    available_columns,
    column_name_at_position,
    require_columns,
    union_by_name,
    unpivot_columns,
)
from flightlens.functions.statistics import correlation
from flightlens.operators.encoding import (
    CATEGORY_COLUMNS,
    TARGET_ENCODINGS,
    BaselineEncoder,
    KeyedFeature,
    fit_origin_day_volume,
    fit_target_encoding,
)
from flightlens.operators.imputation import FilledWeather, TrainMedians
from flightlens.operators.sampling import filter_split
from flightlens.primitives.medians import value_counts
from flightlens.session import run_concurrently
from flightlens.storage.files import read_json, write_json


@dataclass(frozen=True)
class FeatureBuilder:
    """Transforms flights into model features.

    Category codes and route counts are fitted on all flights. Steps that use the label or impute nulls are
    fitted on the training split only. ``kept`` lists the features that models use, in order; ``dropped``
    lists those with no training values, which are output as null in every row.
    """

    encoder: BaselineEncoder
    keyed: Sequence[KeyedFeature]
    medians: TrainMedians
    kept: Sequence[str]
    dropped: Sequence[str]

    @classmethod
    def fit(
        cls,
        flights: DataFrame,
        baseline_only: bool = False,
        encoder: BaselineEncoder | None = None,
        weather: FilledWeather | None = None,
    ) -> FeatureBuilder:
        """Fit on materialized flights with a ``split`` column. Different splits of a table can share an ``encoder``.

        For flights that do not have weather columns yet, pass ``weather`` to fit as if it had been joined.
        """
        train = filter_split(
            require_columns(flights, [LABEL_COLUMN, "split"], "the flights"), "train"
        )
        impute_cols = available_columns(
            flights, ["dep_hour", *([] if baseline_only else WEATHER_COLUMNS)]
        )
        tasks = [
            lambda: encoder or BaselineEncoder.fit(flights),
            partial(_fit_medians, train, impute_cols, weather),
            train.isEmpty,
        ]
        if not baseline_only:
            tasks.append(partial(fit_origin_day_volume, train))
            tasks.extend(
                partial(fit_target_encoding, train, name) for name in TARGET_ENCODINGS
            )
        encoder, medians, is_train_empty, *keyed = run_concurrently(
            flights.sparkSession, tasks
        )

        available = {
            "month",
            "day_of_week",
            "is_weekend",
            "route_freq",
            *medians.medians,
            *(step.name for step in keyed),
        }
        available.update(
            f"{column}_code" for column in available_columns(flights, CATEGORY_COLUMNS)
        )
        feature_names = [
            name
            for name in (BASELINE_FEATURES if baseline_only else ALL_FEATURES)
            if name in available
        ]
        dropped = feature_names if is_train_empty else medians.empty_columns
        return cls(
            encoder,
            keyed,
            medians,
            [name for name in feature_names if name not in dropped],
            dropped,
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> FeatureBuilder:
        metadata = read_json(spark, f"{path}/features.json")
        keyed = [
            KeyedFeature.load(spark, f"{path}/{name}") for name in metadata["keyed"]
        ]
        medians = TrainMedians.load(spark, f"{path}/medians.json")
        return cls(
            BaselineEncoder.load(spark, path),
            keyed,
            medians,
            metadata["kept"],
            metadata["dropped"],
        )

    def save(self, spark: SparkSession, path: str) -> None:
        save_tasks = [partial(step.save, f"{path}/{step.name}") for step in self.keyed]
        run_concurrently(spark, [partial(self.encoder.save, path), *save_tasks])
        self.medians.save(spark, f"{path}/medians.json")
        metadata = {
            "kept": self.kept,
            "dropped": self.dropped,
            "keyed": [step.name for step in self.keyed],
        }
        write_json(spark, f"{path}/features.json", metadata)

    def transform(
        self, flights: DataFrame, weather: FilledWeather | None = None
    ) -> DataFrame:
        """Add all features as doubles, joining ``weather`` if provided. Features in ``kept`` are never null."""
        encoded_df = self.encoder.transform(flights)
        features_df = self.medians.transform(
            weather.attach(encoded_df, like=flights) if weather else encoded_df
        )
        for step in self.keyed:
            features_df = step.transform(features_df, like=flights).drop(
                "train_flights"
            )
        feature_exprs = {name: F.col(name) for name in self.kept} | {
            name: F.lit(None) for name in self.dropped
        }
        return features_df.withColumns(
            {name: expr.cast("double") for name, expr in feature_exprs.items()}
        )


def label_correlations(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute each feature's correlation with the label, separately for the train and test splits."""
    split_correlations = (
        df.select("split", LABEL_COLUMN, unpivot_columns(features))
        .groupBy("position", "split")
        .agg(correlation(F.col("value"), F.col(LABEL_COLUMN)).alias("correlation"))
    )
    return split_correlations.groupBy(
        column_name_at_position(features).alias("feature")
    ).agg(
        *(
            F.max(F.when(F.col("split") == split, F.col("correlation"))).alias(
                f"{split}_correlation"
            )
            for split in ("train", "test")
        )
    )


def _fit_medians(
    train: DataFrame, columns: Sequence[str], weather: FilledWeather | None
) -> TrainMedians:
    """Fit training medians, pre-aggregating before the unpivot because weather is constant per airport and day."""
    endpoint_cols = (
        [prefix + measure for measure in WEATHER_MEASURES]
        for prefix in ENDPOINT_PREFIXES.values()
    )
    column_groups = filter(
        None,
        (
            [name for name in group if name in columns]
            for group in (["dep_hour"], *endpoint_cols)
        ),
    )
    counts = [
        value_counts(train.groupBy(*group).count(), [], group, F.col("count"))
        for group in column_groups
    ]
    if weather and weather.columns:
        counts, columns = [*counts, weather.value_counts(train)], [
            *columns,
            *weather.columns,
        ]
    return (
        TrainMedians.from_counts(union_by_name(counts), columns)
        if counts
        else TrainMedians({})
    )
