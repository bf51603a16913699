"""Feature engineering queries. Unless stated otherwise, the training set is the flights before the cutoff date."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlens.columns import BASELINE_FEATURES, LABEL_COLUMN
from flightlens.frames import select_available
from flightlens.functions.flights import route_key
from flightlens.operators.encoding import (
    TARGET_ENCODINGS,
    BaselineEncoder,
    CategoryDictionaries,
    encode_out_of_fold,
    fit_origin_day_volume,
    fit_target_encoding,
)
from flightlens.operators.features import FeatureBuilder, label_correlations
from flightlens.operators.imputation import TrainMedians
from flightlens.operators.sampling import filter_split, time_split
from flightlens.operators.scaling import LabelCounts, Scaler
from flightlens.operators.waves import hub_waves
from flightlens.operators.weather import (
    attach_weather,
    attached_columns,
    weather_value_counts,
)
from flightlens.plans.incremental import RouteTotals
from flightlens.primitives.medians import value_counts
from flightlens.queries import inputs
from flightlens.sources.tables import read_table
from flightlens.storage.workspace import resolve_output_dir


def category_dictionaries(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit and save alphabetically ordered integer encodings for airline, origin and destination."""
    dictionaries = CategoryDictionaries.fit(inputs.flights(spark, data_dir))
    dictionaries.save(f"{resolve_output_dir(spark, out_dir, 'codes')}/dictionaries")
    return dictionaries.entries.frame


def baseline_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the label and the eight pre-departure features for each cleaned flight."""
    flights = inputs.flights(spark, data_dir)
    return select_available(
        BaselineEncoder.fit(flights).transform(flights),
        ["flight_id", *BASELINE_FEATURES, LABEL_COLUMN],
    )


def planned_flight_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Encode planned flights with saved dictionaries and route counts, handling unseen airlines and routes."""
    output_path = resolve_output_dir(spark, out_dir, "encoder")
    BaselineEncoder.fit(inputs.flights(spark, data_dir)).save(output_path)
    encoded_df = BaselineEncoder.load(spark, output_path).transform(
        inputs.load_planned_flights(spark, data_dir)
    )
    return select_available(encoded_df, ["plan_id", *BASELINE_FEATURES])


def origin_day_volume(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Add the training set's departure count for each flight's origin and date, as a congestion proxy."""
    flights = time_split(inputs.flights(spark, data_dir))
    volume = fit_origin_day_volume(filter_split(flights, "train"))
    volume.save(resolve_output_dir(spark, out_dir, volume.name))
    return volume.transform(flights).select(
        "flight_id", "flight_date", "origin", "split", volume.name
    )


def te_origin_month(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Target-encode each flight's origin and month with the training set's delay rate."""
    flights = _apply_target_encoding(spark, data_dir, out_dir, "te_origin_month")
    return flights.select(
        "flight_id", "origin", "month", "split", "train_flights", "te_origin_month"
    )


def te_route(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Target-encode each flight's route with the training set's delay rate."""
    flights = _apply_target_encoding(spark, data_dir, out_dir, "te_route")
    route = route_key(F.col("origin"), F.col("dest")).alias("route")
    return flights.select("flight_id", route, "split", "train_flights", "te_route")


def out_of_fold_target_encoding(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Target-encode each training flight's route and origin-month out of fold to prevent label leakage."""
    flights = time_split(inputs.stage_flights(spark, data_dir))
    output_path = resolve_output_dir(spark, out_dir, "encodings")
    for name in TARGET_ENCODINGS:
        fit_target_encoding(filter_split(flights, "train"), name).save(
            f"{output_path}/{name}"
        )
    return encode_out_of_fold(flights).select(
        "flight_id",
        "split",
        "fold",
        "route_flights",
        "te_route",
        "origin_month_flights",
        "te_origin_month",
    )


def hub_wave_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and delay of departures from each flight's origin in the preceding two hours."""
    return hub_waves(inputs.load_timed_flights(spark, data_dir))


def impute_train_median(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Impute missing departure hour and weather values with training medians to prevent test set leakage."""
    flights = time_split(inputs.flights(spark, data_dir))
    weather = inputs.load_weather_lookup(spark, data_dir)
    train_df = filter_split(flights, "train")
    columns = ["dep_hour", *attached_columns(weather)]
    counts = value_counts(train_df, [], ["dep_hour"]).unionByName(
        weather_value_counts(train_df, weather)
    )
    medians = TrainMedians.from_counts(counts, columns)
    medians.save(spark, f"{resolve_output_dir(spark, out_dir, 'medians')}/medians.json")
    return medians.transform(attach_weather(flights, weather)).select(
        "flight_id", "split", *columns
    )


def weather_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the full feature table: timetable, origin and destination weather, congestion and target encodings."""
    output_path = resolve_output_dir(spark, out_dir, "features")
    feature_table = inputs.build_feature_table(spark, data_dir, f"{output_path}/table")
    feature_table.builder.save(spark, f"{output_path}/features")
    return feature_table.rows.drop("origin")


def standardize_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Standardize timetable features using training statistics and add balanced class weights to training rows."""
    flights = time_split(inputs.stage_flights(spark, data_dir))
    features = FeatureBuilder.fit(flights, baseline_only=True).transform(flights)
    scaler = Scaler.fit(filter_split(features, "train"), BASELINE_FEATURES)
    scaler.save(spark, f"{resolve_output_dir(spark, out_dir, 'scaler')}/scaler.json")
    weight = F.when(
        F.col("split") == "train",
        LabelCounts.of(filter_split(flights, "train")).weight(),
    )
    return scaler.transform(features).select(
        "flight_id", "split", *BASELINE_FEATURES, LABEL_COLUMN, weight.alias("weight")
    )


def feature_label_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's correlation with the delay label in the train and test splits."""
    feature_table = inputs.build_feature_table(spark, data_dir)
    return label_correlations(feature_table.rows, feature_table.builder.kept)


def incremental_encoding_update(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge each monthly load into the stored route counts and delay rates without rereading earlier flights."""
    totals = RouteTotals(spark, resolve_output_dir(spark, out_dir, "route-totals"))
    totals.apply_loads(read_table(spark, data_dir, "flights_raw"))
    return totals.history().drop("delayed_flights")


def _apply_target_encoding(
    spark: SparkSession, data_dir: str, out_dir: str | None, name: str
) -> DataFrame:
    flights = time_split(inputs.flights(spark, data_dir))
    encoding = fit_target_encoding(filter_split(flights, "train"), name)
    encoding.save(resolve_output_dir(spark, out_dir, name))
    return encoding.transform(flights)
