"""Missing value imputation using exact medians."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlens.frames import all_columns, shuffle_join
from flightlens.operators.weather import (
    attach_weather,
    attached_columns,
    weather_value_counts,
)
from flightlens.primitives.lookup import Lookup
from flightlens.primitives.medians import value_counts, weighted_medians
from flightlens.storage.files import read_json, write_json
from flightlens.storage.staging import SizedTable, checkpoint, checkpoint_and_measure


def compute_monthly_fills(counts: SizedTable, within: Sequence[str] = ()) -> DataFrame:
    """Compute the null count (``gaps``) and imputed value (``fill``) per column and month from monthly value counts.

    The fill value is the monthly median. A month with only nulls falls back to the column's overall median,
    computed after imputing the other months. If ``within`` is given, both medians are computed per group.
    """
    keys = [*within, "column_name"]
    monthly_medians = checkpoint(weighted_medians(counts, [*keys, "month"]))
    imputed_counts = monthly_medians.select(
        *keys, F.col("median").alias("value"), F.col("gaps").alias("weight")
    )
    overall_medians = weighted_medians(
        counts.frame.select(*imputed_counts.columns).union(imputed_counts), keys
    )
    overall_medians = overall_medians.select(*keys, F.col("median").alias("overall"))
    fill_value = F.coalesce("median", "overall")
    return shuffle_join(monthly_medians, overall_medians, keys).select(
        *keys, "month", "gaps", fill_value.alias("fill")
    )


def impute_month_median(
    df: DataFrame, columns: Sequence[str], within: Sequence[str] = ()
) -> DataFrame:
    """Impute nulls using ``compute_monthly_fills``. Without a ``month`` column, all rows are treated as one month."""
    if "month" not in df.columns:
        return impute_month_median(
            df.withColumn("month", F.lit(0)), columns, within
        ).drop("month")
    fills = compute_monthly_fills(
        checkpoint_and_measure(value_counts(df, [*within, "month"], columns)), within
    )
    return _apply_fills(df, fills, columns, within)


def enrich_with_weather(
    flights: DataFrame, weather: Lookup, within: Sequence[str] = ()
) -> DataFrame:
    """Join origin and destination weather and impute nulls using ``compute_monthly_fills``, weighted by flight count.

    Equivalent to ``attach_weather`` followed by ``impute_month_median``, but computes the medians from flight
    counts per airport and day instead of from the wide joined table.
    """
    return FilledWeather.fit(flights, weather, within).attach(flights)


@dataclass(frozen=True)
class FilledWeather:
    """An airport weather lookup with monthly fill values fitted on a set of flights by ``compute_monthly_fills``."""

    weather: Lookup
    fills: DataFrame
    within: Sequence[str] = ()

    @classmethod
    def fit(
        cls, flights: DataFrame, weather: Lookup, within: Sequence[str] = ()
    ) -> FilledWeather:
        counts = checkpoint_and_measure(
            weather_value_counts(flights, weather, [*within, "month"])
        )
        return cls(weather, compute_monthly_fills(counts, within), within)

    @property
    def columns(self) -> list[str]:
        return attached_columns(self.weather)

    def attach(self, flights: DataFrame, like: DataFrame | None = None) -> DataFrame:
        """Join imputed origin and destination weather. See ``Lookup.attach`` for ``like``."""
        return _apply_fills(
            attach_weather(flights, self.weather, like),
            self.fills,
            self.columns,
            self.within,
        )

    def value_counts(self, flights: DataFrame) -> DataFrame:
        """Return ``value_counts`` of the imputed weather for a subset of the fitted flights, without the full join."""
        keys = [*self.within, "month"]
        counts = shuffle_join(
            weather_value_counts(flights, self.weather, keys),
            self.fills,
            [*keys, "column_name"],
        )
        return counts.select(
            "column_name", F.coalesce("value", "fill").alias("value"), "weight"
        )


@dataclass(frozen=True)
class TrainMedians:
    """Median imputer holding each column's training median, or None if the column has no training values."""

    medians: dict[str, float | None]

    @classmethod
    def fit(cls, train: DataFrame, columns: Sequence[str]) -> TrainMedians:
        return cls.from_counts(value_counts(train, [], columns), columns)

    @classmethod
    def from_counts(cls, counts: DataFrame, columns: Sequence[str]) -> TrainMedians:
        """Fit from ``value_counts`` of the training rows. Collects one row per column to the driver."""
        medians = dict(
            weighted_medians(counts, ["column_name"])
            .select("column_name", "median")
            .collect()
        )
        return cls({name: medians.get(name) for name in columns})

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> TrainMedians:
        return cls(read_json(spark, path))

    def save(self, spark: SparkSession, path: str) -> None:
        write_json(spark, path, self.medians)

    @property
    def empty_columns(self) -> list[str]:
        """Columns that are entirely null in the training data and so cannot be used by any model."""
        return [name for name, median in self.medians.items() if median is None]

    def transform(self, df: DataFrame) -> DataFrame:
        """Impute nulls with the training medians. A column without a median is set to null in every row."""
        null_double = F.lit(None).cast("double")
        return df.withColumns(
            {
                name: null_double if median is None else F.coalesce(name, F.lit(median))
                for name, median in self.medians.items()
            }
        )


def _apply_fills(
    df: DataFrame, fills: DataFrame, columns: Sequence[str], within: Sequence[str]
) -> DataFrame:
    if not columns:
        return df
    keys = [*within, "month"]
    fill_cols = {name: f"_fill_{name}" for name in columns}
    pivoted_fills = (
        fills.groupBy(*keys)
        .pivot("column_name", list(columns))
        .max("fill")
        .withColumnsRenamed(fill_cols)
    )
    joined_df = Lookup.build(pivoted_fills, keys).attach(df)
    imputed_df = joined_df.withColumns(
        {name: F.coalesce(name, fill_col) for name, fill_col in fill_cols.items()}
    )
    return imputed_df.select(*all_columns(df))
