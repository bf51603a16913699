"""Experiments that compare logistic regression models across feature sets, cutoffs, label rules and groups."""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlens.columns import (
    ALL_FEATURES,
    BASELINE_FEATURES,
    DELAY_COLUMNS,
    LABEL_COLUMN,
    WEATHER_MEASURES,
    WEATHER_COLUMNS,
)
from flightlens.evaluation.curves import ranking_metrics
from flightlens.evaluation.groups import MIN_GROUP_ROWS
from flightlens.frames import shuffle_join
from flightlens.functions.flights import DEFAULT_LABEL_RULE, LabelRule
from flightlens.models.bundle import ModelBundle, score_with_classifiers
from flightlens.models.grouped import GroupedLogistic
from flightlens.models.logistic import LogisticModel
from flightlens.operators.encoding import BaselineEncoder
from flightlens.operators.imputation import FilledWeather, enrich_with_weather
from flightlens.operators.sampling import time_split
from flightlens.operators.scaling import LabelCounts
from flightlens.plans.cleaning import store_clean_flights
from flightlens.plans.training import FeatureTable, train_and_save
from flightlens.primitives.lookup import Lookup
from flightlens.session import run_concurrently
from flightlens.storage.files import write_report
from flightlens.storage.formats import create_small_table
from flightlens.storage.staging import stage

FEATURE_SETS = {
    "baseline": BASELINE_FEATURES,
    "origin_weather": (*BASELINE_FEATURES, *WEATHER_MEASURES),
    "both_weather": (*BASELINE_FEATURES, *WEATHER_COLUMNS),
    "all": ALL_FEATURES,
}

BACKTEST_CUTOFFS = tuple(date(2020, month, 1) for month in (9, 10, 11, 12))
STUDIED_RULES = (
    DEFAULT_LABEL_RULE,
    LabelRule(15, inclusive=True),
    LabelRule(60, inclusive=True),
)

_METRICS_SCHEMA = "train_flights bigint, train_positives bigint, n bigint, positives bigint, auc double, ap double"


def feature_set_ablation(table: FeatureTable) -> DataFrame:
    """Fit a logistic model per feature set and return its retained feature count, test AUC and average precision."""
    feature_sets = {
        name: [f for f in features if f in table.builder.kept]
        for name, features in FEATURE_SETS.items()
    }
    fit_tasks = [
        partial(LogisticModel.fit, table.train, features)
        for features in feature_sets.values()
    ]
    models = dict(
        zip(feature_sets, run_concurrently(table.rows.sparkSession, fit_tasks))
    )
    scores_df = score_with_classifiers(
        table.test, models, [LABEL_COLUMN]
    ).withColumnRenamed(LABEL_COLUMN, "label")
    feature_counts = F.map_from_arrays(
        F.lit(list(feature_sets)),
        F.lit([len(features) for features in feature_sets.values()]),
    )
    return ranking_metrics(scores_df, ["model"]).select(
        F.col("model").alias("feature_set"),
        feature_counts[F.col("model")].alias("features"),
        "n",
        "positives",
        "auc",
        "ap",
    )


def rolling_backtest(
    flights_df: DataFrame,
    cutoffs: Sequence[date] = BACKTEST_CUTOFFS,
    weather: FilledWeather | None = None,
) -> DataFrame:
    """For each cutoff, train a logistic model on all earlier flights and evaluate it on the following month.

    Medians, congestion and target encodings are refitted at each cutoff. AUC and average precision are null when
    there is insufficient training or test data. Pass ``weather`` if the flights are not yet enriched with it.
    Features are computed directly into the model's training blocks, so no feature table is staged per cutoff.
    """
    spark = flights_df.sparkSession
    encoder = BaselineEncoder.fit(flights_df)

    def evaluate_cutoff(cutoff: date) -> tuple:
        fold_df = time_split(
            flights_df.where(F.col("flight_date") < F.add_months(F.lit(cutoff), 1)),
            cutoff,
        )
        return cutoff, *_train_and_evaluate_logistic(
            FeatureTable.build(fold_df, encoder=encoder, weather=weather, staged=False)
        )

    rows = run_concurrently(
        spark, [partial(evaluate_cutoff, cutoff) for cutoff in cutoffs]
    )
    return create_small_table(spark, rows, f"cutoff date, {_METRICS_SCHEMA}").drop(
        "train_positives"
    )


def compare_label_rules(
    raw_df: DataFrame,
    weather: Lookup,
    output_dir: str,
    rules: Sequence[LabelRule] = STUDIED_RULES,
) -> DataFrame:
    """For each label rule, clean the data, build features, and train and evaluate a logistic model on a time split.

    Each rule's ``flights`` and ``models`` are written to a subdirectory named after it, and its report records the rule.
    """
    spark = raw_df.sparkSession

    def evaluate_rule(rule: LabelRule) -> tuple:
        rule_dir = f"{output_dir}/{rule.name}"
        flights_df, audit = store_clean_flights(raw_df, rule_dir, rule)
        write_report(spark, rule_dir, **audit)
        enriched_df = stage(
            enrich_with_weather(flights_df.drop(*DELAY_COLUMNS), weather)
        )
        return (
            rule.late_minutes,
            rule.inclusive,
            *_train_and_evaluate_logistic(
                FeatureTable.build(time_split(enriched_df)), rule_dir
            ),
        )

    rows = run_concurrently(
        spark, [partial(evaluate_rule, rule) for rule in dict.fromkeys(rules)]
    )
    return create_small_table(
        spark, rows, f"late_minutes double, inclusive boolean, {_METRICS_SCHEMA}"
    )


def compare_group_models(
    table: FeatureTable, by: str, output_dir: str, min_rows: int = MIN_GROUP_ROWS
) -> DataFrame:
    """For each group, compare the test ROC AUC of a group-specific logistic model with that of the global model.

    A group needs at least ``min_rows`` flights and both classes in each split; otherwise both AUCs are null.
    """
    split_counts_df = table.rows.groupBy(by, "split").agg(
        F.count("*").alias("n"), F.sum(LABEL_COLUMN).alias("late")
    )
    has_enough_data = (F.col("n") >= min_rows) & F.col("late").between(
        1, F.col("n") - 1
    )
    split_sizes = [
        F.sum(F.when(F.col("split") == split, F.col("n")).otherwise(0)).alias(
            f"{split}_flights"
        )
        for split in ("train", "test")
    ]
    groups = Lookup.build(
        split_counts_df.groupBy(by).agg(
            *split_sizes, (F.count_if(has_enough_data) == 2).alias("eligible")
        ),
        [by],
    )
    eligible_groups = groups.where(F.col("eligible"))
    result_df = groups.frame.drop("eligible")
    if eligible_groups.frame.isEmpty():
        return result_df.withColumns(
            dict.fromkeys(["own_auc", "global_auc"], F.lit(None).cast("double"))
        )

    trainers = {
        "own": lambda train_df, features: GroupedLogistic.fit(
            eligible_groups.attach(train_df, "semi"), features, by
        ),
        "global": LogisticModel.fit,
    }
    models = train_and_save(table, trainers, output_dir).classifiers
    scores_df = score_with_classifiers(
        eligible_groups.attach(table.test, "semi"), models, [by, LABEL_COLUMN]
    )
    metrics_df = ranking_metrics(
        scores_df.withColumnRenamed(LABEL_COLUMN, "label"), [by, "model"]
    )
    metrics_df = (
        metrics_df.groupBy(by)
        .pivot("model", list(models))
        .max("auc")
        .toDF(by, "own_auc", "global_auc")
    )
    return shuffle_join(result_df, metrics_df, [by], "left")


def _train_and_evaluate_logistic(
    table: FeatureTable, output_dir: str | None = None
) -> tuple:
    """Fit a logistic model and return a row matching ``_METRICS_SCHEMA``. Save the model if ``output_dir`` is set."""
    train_counts = LabelCounts.of(table.train)
    test_counts = LabelCounts.of(table.test)
    metrics = (None, None)
    if train_counts.has_both:
        model = LogisticModel.fit(table.train, table.builder.kept)
        if output_dir:
            ModelBundle(table.builder, {"logreg": model}).save(
                table.rows.sparkSession, f"{output_dir}/models"
            )
        scores_df = model.score(table.test).withColumnRenamed(LABEL_COLUMN, "label")
        metrics = (
            ranking_metrics(scores_df, ["split"]).select("auc", "ap").first() or metrics
        )
    return (
        train_counts.flights,
        train_counts.delayed,
        test_counts.flights,
        test_counts.delayed,
        *metrics,
    )
