"""Lookup-based features fitted on flights: category codes, traffic counts and target encodings."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flightlens.columns import LABEL_COLUMN
from flightlens.frames import all_columns, available_columns
from flightlens.functions.flights import is_weekend, route_key
from flightlens.operators.imputation import TrainMedians
from flightlens.primitives.lookup import Lookup
from flightlens.primitives.medians import value_counts
from flightlens.primitives.ordered import add_row_number
from flightlens.storage.files import read_json, write_json
from flightlens.storage.staging import checkpoint

CATEGORY_COLUMNS = ("airline", "origin", "dest")
UNSEEN_CODE = -1

# Grouping keys for each target encoding.
TARGET_ENCODINGS = {
    "te_origin_month": ("origin", "month"),
    "te_route": ("origin", "dest"),
}
FOLDS = 5

_DICTIONARY_KEYS = ("column_name", "category")


@dataclass(frozen=True)
class CategoryDictionaries:
    """Ordinal encoding of each categorical column: values indexed from 0 in code point order, with flight counts."""

    entries: Lookup

    @classmethod
    def fit(
        cls, flights: DataFrame, columns: Sequence[str] = CATEGORY_COLUMNS
    ) -> CategoryDictionaries:
        return cls.from_counts(
            flights.groupBy(*available_columns(flights, columns)).count()
        )

    @classmethod
    def from_counts(cls, counts: DataFrame) -> CategoryDictionaries:
        """Fit from a pre-aggregated ``count`` of flights per combination of categories."""
        columns = counts.drop("count").columns
        unpivoted = F.explode(
            F.map_from_arrays(F.lit(columns), F.array(*columns))
        ).alias(*_DICTIONARY_KEYS)
        totals = (
            counts.select("count", unpivoted)
            .dropna()
            .groupBy(*_DICTIONARY_KEYS)
            .agg(F.sum("count").alias("flights"))
        )
        indexed_df = add_row_number(totals, ["column_name"], ["category"], "code")
        return cls(
            Lookup.build(
                indexed_df.select(
                    *_DICTIONARY_KEYS, F.col("code").cast("int"), "flights"
                ),
                _DICTIONARY_KEYS,
            )
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> CategoryDictionaries:
        return cls(Lookup.load(spark, path, _DICTIONARY_KEYS))

    def save(self, path: str) -> None:
        self.entries.save(path)

    def encode(self, flights: DataFrame, column: str, null_code: int = 0) -> DataFrame:
        """Add ``<column>_code``, using -1 for unseen values and ``null_code`` for nulls."""
        code_col = f"{column}_code"
        code_lookup = self.entries.where(F.col("column_name") == column).view(
            {column: "category"}, {code_col: "code"}
        )
        fallback = F.when(F.col(column).isNull(), null_code).otherwise(UNSEEN_CODE)
        return code_lookup.attach(flights).select(
            *all_columns(flights), F.coalesce(code_col, fallback).alias(code_col)
        )


def encode_airline(flights: DataFrame) -> DataFrame:
    """Add ``airline_code``, fitted on the input flights. A null airline shares code 0 with the first airline."""
    if "airline" not in flights.columns:
        return flights
    return CategoryDictionaries.fit(flights, ["airline"]).encode(flights, "airline")


@dataclass(frozen=True)
class BaselineEncoder:
    """Category dictionaries and route counts for the eight schedule features. Does not use the label."""

    dictionaries: CategoryDictionaries
    routes: Lookup

    @classmethod
    def fit(cls, flights: DataFrame) -> BaselineEncoder:
        """Fit the three category dictionaries and the route counts in a single pass over the flights."""
        counts = checkpoint(
            flights.groupBy(*available_columns(flights, CATEGORY_COLUMNS)).count()
        )
        route_counts = (
            _with_route(counts).groupBy("route").agg(F.sum("count").alias("route_freq"))
        )
        return cls(
            CategoryDictionaries.from_counts(counts),
            Lookup.build(route_counts, ["route"]),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> BaselineEncoder:
        dictionaries = CategoryDictionaries.load(spark, f"{path}/dictionaries")
        return cls(dictionaries, Lookup.load(spark, f"{path}/route_counts", ["route"]))

    def save(self, path: str) -> None:
        self.dictionaries.save(f"{path}/dictionaries")
        self.routes.save(f"{path}/route_counts")

    def transform(self, flights: DataFrame) -> DataFrame:
        """Add the three category codes, ``is_weekend`` and ``route_freq`` (0 for unseen routes)."""
        encoded_df = base_df = _with_route(flights.drop("route_freq"))
        for column in available_columns(flights, CATEGORY_COLUMNS):
            encoded_df = self.dictionaries.encode(
                encoded_df.drop(f"{column}_code"), column
            )
        derived_cols = {
            "is_weekend": is_weekend(F.col("day_of_week")),
            "route_freq": F.coalesce("route_freq", F.lit(0)),
        }
        return (
            self.routes.attach(encoded_df, like=base_df)
            .withColumns(derived_cols)
            .drop("route")
        )


@dataclass(frozen=True)
class KeyedFeature:
    """A per-key aggregate of the training flights, with a fallback value for unseen keys."""

    name: str
    table: Lookup
    fallback: float | None

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> KeyedFeature:
        metadata = read_json(spark, f"{path}/feature.json")
        return cls(
            metadata["name"],
            Lookup.load(spark, f"{path}/table", metadata["keys"]),
            metadata["fallback"],
        )

    def save(self, path: str) -> None:
        self.table.save(f"{path}/table")
        metadata = {
            "name": self.name,
            "keys": self.table.keys,
            "fallback": self.fallback,
        }
        write_json(self.table.frame.sparkSession, f"{path}/feature.json", metadata)

    def transform(self, flights: DataFrame, like: DataFrame | None = None) -> DataFrame:
        """Add the feature and ``train_flights``, the number of training flights it was computed from."""
        return self.table.attach(flights, like=like).withColumns(
            {
                "train_flights": F.coalesce("train_flights", F.lit(0)),
                self.name: F.coalesce(self.name, F.lit(self.fallback)),
            }
        )


def fit_origin_day_volume(train: DataFrame) -> KeyedFeature:
    """Fit congestion as the training flight count per origin and day. The fallback is the flight-weighted median."""
    name = "origin_day_volume"
    keys = ["origin", "flight_date"]
    counts = train.groupBy(*keys).agg(F.count("*").alias("train_flights"))
    volume_lookup = Lookup.build(
        counts.withColumn(name, F.col("train_flights").cast("double")), keys
    )
    volume_counts = value_counts(
        volume_lookup.frame, [], [name], weight=F.col("train_flights")
    )
    return KeyedFeature(
        name,
        volume_lookup,
        TrainMedians.from_counts(volume_counts, [name]).medians[name],
    )


def fit_target_encoding(
    train: DataFrame, name: str, keys: Sequence[str] | None = None
) -> KeyedFeature:
    """Fit an unsmoothed target encoding (delay rate per key). The fallback is the global training delay rate."""
    keys = keys or TARGET_ENCODINGS[name]
    counts = checkpoint(
        train.groupBy(*keys).agg(
            F.count("*").alias("train_flights"), F.sum(LABEL_COLUMN).alias("late")
        )
    )
    rates = counts.select(
        *keys, "train_flights", (F.col("late") / F.col("train_flights")).alias(name)
    )
    global_rate = counts.agg(F.sum("late") / F.sum("train_flights")).first()[0]
    return KeyedFeature(name, Lookup.build(rates, keys), global_rate)


def encode_out_of_fold(flights: DataFrame, num_folds: int = FOLDS) -> DataFrame:
    """Add ``fold``, both out-of-fold target encodings and their sample counts to flights with a ``split`` column.

    Folds are assigned by date, so duplicate records share a fold. Training rows are encoded from the other folds and
    test rows from all folds. A key with no rows in those folds falls back to their global delay rate.
    """
    fold = F.when(
        F.col("split") == "train", F.pmod(F.unix_date("flight_date"), F.lit(num_folds))
    ).otherwise(num_folds)
    encoded_df = base_df = flights.withColumn("fold", fold)
    train_label = F.when(F.col("fold") < num_folds, F.col(LABEL_COLUMN))
    all_keys = dict.fromkeys(key for keys in TARGET_ENCODINGS.values() for key in keys)
    grouped = base_df.groupBy(*all_keys, "fold")
    counts = checkpoint(
        grouped.agg(
            F.count(train_label).alias("n"), F.count_if(train_label == 1).alias("late")
        )
    )

    def sum_by_fold(*keys: str) -> DataFrame:
        return counts.groupBy(*keys, "fold").agg(
            F.sum("n").alias("n"), F.sum("late").alias("late")
        )

    fold_totals = sum_by_fold().collect()
    oof_totals = [
        [row for row in fold_totals if row["fold"] != fold_id]
        for fold_id in range(num_folds + 1)
    ]
    global_rates = [
        F.try_divide(*(F.lit(sum(row[name] for row in rows)) for name in ("late", "n")))
        for rows in oof_totals
    ]
    for name, keys in TARGET_ENCODINGS.items():
        oof_count, oof_late = (
            F.sum(column).over(Window.partitionBy(*keys)) - F.col(column)
            for column in ("n", "late")
        )
        rate = F.coalesce(
            F.try_divide(oof_late, oof_count), F.array(*global_rates)[F.col("fold")]
        )
        rates = sum_by_fold(*keys).select(
            *keys,
            "fold",
            oof_count.alias(f"{name.removeprefix('te_')}_flights"),
            rate.alias(name),
        )
        encoded_df = Lookup.build(rates, [*keys, "fold"]).attach(
            encoded_df, like=base_df
        )
    return encoded_df.withColumn("fold", F.nullif(F.col("fold"), F.lit(num_folds)))


def _with_route(flights: DataFrame) -> DataFrame:
    return flights.withColumn("route", route_key(F.col("origin"), F.col("dest")))
