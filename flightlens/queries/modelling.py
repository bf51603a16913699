"""Queries for training, scoring and comparing delay models."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlens.columns import BASELINE_FEATURES, LABEL_COLUMN
from flightlens.evaluation.permutation import permutation_importance
from flightlens.frames import union_by_name
from flightlens.functions.flights import DEFAULT_LABEL_RULE, LabelRule
from flightlens.functions.statistics import predicted_class
from flightlens.models.boosting import BoostedTrees
from flightlens.models.bundle import ModelBundle
from flightlens.models.forest import BASELINE_TREES, WEATHER_TREES, Forest
from flightlens.models.logistic import LogisticModel
from flightlens.operators.stations import airport_forecasts, nearest_station
from flightlens.plans import comparisons, experiments
from flightlens.plans.propagation import propagation_experiment
from flightlens.plans.study import Study
from flightlens.plans.training import (
    Trainer,
    score_plans,
    score_plans_with_forecast,
    train_and_save,
)
from flightlens.plans.tuning import search_boosting
from flightlens.queries import inputs
from flightlens.session import run_concurrently
from flightlens.sources.tables import read_table
from flightlens.storage.staging import stage
from flightlens.storage.workspace import resolve_output_dir


def fit_logistic(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit and save a class-balanced logistic model and return each feature's odds ratio."""
    output_path = resolve_output_dir(spark, out_dir, "logreg")
    bundle = train_and_save(
        inputs.build_feature_table(spark, data_dir),
        {"logreg": LogisticModel.fit},
        output_path,
    )
    return bundle.classifiers["logreg"].odds_ratios(spark)


def forest_scores(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train and save a random forest, then predict the delay probability of each test flight."""
    return _train_and_score_test_set(spark, data_dir, out_dir, "forest", Forest.fit)


def boosted_scores(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train and save boosted trees on past flights, and give every future flight its probability of delay."""
    return _train_and_score_test_set(
        spark, data_dir, out_dir, "boosted", BoostedTrees.fit
    )


def forest_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank features by importance in the baseline and weather random forests."""
    feature_table = inputs.build_feature_table(spark, data_dir)
    feature_columns = feature_table.builder.kept
    forest_configs = {
        "baseline": (
            [name for name in feature_columns if name in BASELINE_FEATURES],
            BASELINE_TREES,
        ),
        "weather": (feature_columns, WEATHER_TREES),
    }
    models = run_concurrently(
        spark,
        [
            partial(Forest.fit, feature_table.train, *config)
            for config in forest_configs.values()
        ],
    )
    return union_by_name(
        forest.feature_importance(spark).select(F.lit(name).alias("feature_set"), "*")
        for name, forest in zip(forest_configs, models)
    )


def boosting_early_stopping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find how many boosted trees are worth growing, from the loss on held-out training flights after each."""
    feature_table = inputs.build_feature_table(spark, data_dir)
    return BoostedTrees.fit(
        feature_table.train, feature_table.builder.kept
    ).learning_curve(spark)


def boosted_model_search(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Tune the boosted model's depth and learning rate on a validation period, then retrain and test it once."""
    return search_boosting(
        inputs.load_enriched_flights(spark, data_dir),
        resolve_output_dir(spark, out_dir, "search"),
    )


def boosted_permutation_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the boosted model's permutation feature importance on the test set."""
    feature_table = inputs.build_feature_table(spark, data_dir)
    model = BoostedTrees.fit(feature_table.train, feature_table.builder.kept)
    return permutation_importance(
        feature_table.test, model.features, model.score, score_swaps=model.score_swaps
    )


def score_planned_flights(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Predict the delay probability of each planned flight with the saved timetable model."""
    bundle = inputs.build_timetable_model(
        spark, data_dir, resolve_output_dir(spark, out_dir, "timetable-model")
    )
    return score_plans(bundle, inputs.load_planned_flights(spark, data_dir))


def score_planned_with_weather(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Score planned flights with the three saved weather models, using the station archive as the forecast."""
    output_path = resolve_output_dir(spark, out_dir, "weather-models")
    trainers = {
        "logreg": LogisticModel.fit,
        "forest": Forest.fit,
        "boosted": BoostedTrees.fit,
    }
    train_and_save(inputs.build_feature_table(spark, data_dir), trainers, output_path)

    planned_flights = stage(inputs.load_planned_flights(spark, data_dir))
    airport_stations = nearest_station(
        read_table(spark, data_dir, "airports"), read_table(spark, data_dir, "stations")
    )
    date_range = planned_flights.agg(F.min("flight_date"), F.max("flight_date")).first()
    forecasts = airport_forecasts(
        read_table(spark, data_dir, "station_daily"), airport_stations, *date_range
    )
    return score_plans_with_forecast(
        ModelBundle.load(spark, f"{output_path}/models"), planned_flights, forecasts
    )


def prediction_drivers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Explain each planned flight's score as per-feature contributions to its odds of delay."""
    bundle = inputs.build_timetable_model(
        spark, data_dir, resolve_output_dir(spark, out_dir, "timetable-model")
    )
    return bundle.classifiers["logreg"].explain(
        bundle.builder.transform(inputs.load_planned_flights(spark, data_dir)),
        "plan_id",
    )


def feature_set_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the gain over the timetable baseline from origin weather, destination weather and engineered features."""
    return comparisons.feature_set_ablation(inputs.build_feature_table(spark, data_dir))


def rolling_time_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the logistic model at four cutoffs, training on earlier flights and testing on the next month."""
    flights, weather = inputs.load_flights_and_filled_weather(spark, data_dir)
    return comparisons.rolling_backtest(flights, weather=weather)


def label_rule_study(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compare model performance across three delay label definitions, running each from cleaning to evaluation."""
    raw_df = read_table(spark, data_dir, "flights_raw")
    output_path = resolve_output_dir(spark, out_dir, "label-rules")
    comparison_df = comparisons.compare_label_rules(
        raw_df, inputs.load_weather_lookup(spark, data_dir), output_path
    )
    return comparison_df.withColumn("late_minutes", F.col("late_minutes").cast("int"))


def per_airline_models(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train and save a logistic model per airline and compare it with the global model on that airline."""
    output_path = resolve_output_dir(spark, out_dir, "airline-models")
    comparison_df = comparisons.compare_group_models(
        inputs.build_feature_table(spark, data_dir), "airline_code", output_path
    )
    return comparison_df.withColumn("airline_code", F.col("airline_code").cast("int"))


def per_origin_models(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train and save a logistic model per origin and compare it with the global model on that origin."""
    output_path = resolve_output_dir(spark, out_dir, "origin-models")
    return comparisons.compare_group_models(
        inputs.build_feature_table(spark, data_dir), "origin", output_path
    )


def delay_sequence_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Model delay propagation between an aircraft's legs and predict each test leg from the preceding ones."""
    output_path = resolve_output_dir(spark, out_dir, "sequence-model")
    return propagation_experiment(
        inputs.load_timed_flights(spark, data_dir), output_path
    )


def baseline_experiment(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rule: LabelRule = DEFAULT_LABEL_RULE,
) -> DataFrame:
    """Train, evaluate and save logistic and random forest models on timetable features, using a stratified split."""
    output_path = resolve_output_dir(spark, out_dir, "baseline")
    return experiments.baseline_experiment(
        inputs.stage_flights(spark, data_dir, rule=rule), output_path
    )


def weather_experiment(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rule: LabelRule = DEFAULT_LABEL_RULE,
) -> DataFrame:
    """Train and save three classifiers on all features, and evaluate each at default and tuned thresholds."""
    output_path = resolve_output_dir(spark, out_dir, "weather-models")
    flights, weather = inputs.load_flights_and_filled_weather(spark, data_dir, rule)
    return experiments.weather_experiment(flights, output_path, weather=weather).drop(
        "split"
    )


def time_split_experiment(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rule: LabelRule = DEFAULT_LABEL_RULE,
) -> DataFrame:
    """Train and evaluate logistic and boosted models using a time-based train/test split."""
    output_path = resolve_output_dir(spark, out_dir, "time-split")
    flights, weather = inputs.load_flights_and_filled_weather(spark, data_dir, rule)
    return experiments.time_split_experiment(
        flights, output_path, weather=weather
    ).drop("split")


def per_group_experiment(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rule: LabelRule = DEFAULT_LABEL_RULE,
) -> DataFrame:
    """Train one boosted model and report metrics for the busiest origins and airlines at a shared threshold."""
    output_path = resolve_output_dir(spark, out_dir, "per-group")
    flights, weather = inputs.load_flights_and_filled_weather(spark, data_dir, rule)
    return experiments.per_group_experiment(flights, output_path, weather=weather)


def full_study_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rule: LabelRule = DEFAULT_LABEL_RULE,
) -> DataFrame:
    """Run every unfinished stage of the study: clean, build weather, enrich, then the four experiments."""
    return Study(
        spark, data_dir, resolve_output_dir(spark, out_dir, "study"), rule=rule
    ).run()


def _train_and_score_test_set(
    spark: SparkSession, data_dir: str, out_dir: str | None, name: str, fit: Trainer
) -> DataFrame:
    feature_table = inputs.build_feature_table(spark, data_dir)
    model = train_and_save(
        feature_table, {name: fit}, resolve_output_dir(spark, out_dir, name)
    ).classifiers[name]
    predicted = predicted_class(F.col("score")).alias("predicted")
    return model.score(feature_table.test).select(
        "flight_id", LABEL_COLUMN, "score", predicted
    )
