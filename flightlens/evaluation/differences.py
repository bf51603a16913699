"""DeLong's test for comparing the ROC AUC of two models on the same flights."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlens.evaluation.curves import build_threshold_table
from flightlens.primitives.lookup import Lookup
from flightlens.storage.staging import stage

CRITICAL_VALUE = 1.96

_PAIR_KEYS = ("split", "model_a", "model_b")
_PAIR_SIDES = ("a", "b")


def auc_differences(scored_df: DataFrame) -> DataFrame:
    """Compute both AUCs and the standard error of their difference per split and model pair, on shared flights.

    ``significant`` is true if the AUCs differ by more than 1.96 standard errors. Both it and ``std_error`` are
    null unless each class has at least two flights.
    """
    pairs_df = stage(_build_paired_scores(scored_df))
    unpivoted_df = pairs_df.unpivot(
        [*_PAIR_KEYS, "label"], list(_PAIR_SIDES), "side", "score"
    )
    # A flight's placement value is the fraction of opposite-class flights that it is ranked correctly against.
    placements_df = build_threshold_table(unpivoted_df, [*_PAIR_KEYS, "side"]).select(
        *_PAIR_KEYS,
        "side",
        "threshold",
        F.array(
            F.try_divide(F.col("tp") - F.col("pos") / 2, "positives"),
            F.try_divide(
                F.col("negatives") - F.col("fp") + F.col("neg") / 2, "negatives"
            ),
        ).alias("by_label"),
    )
    lookup = Lookup.build(placements_df, [*_PAIR_KEYS, "side", "threshold"])
    joined_df = pairs_df
    for side in _PAIR_SIDES:
        join_keys = {**dict(zip(_PAIR_KEYS, _PAIR_KEYS)), side: "threshold"}
        joined_df = (
            lookup.where(F.col("side") == side)
            .view(join_keys, {f"of_{side}": "by_label"})
            .attach(joined_df, like=pairs_df)
        )

    placement_a, placement_b = (
        F.col(f"of_{side}")[F.col("label")] for side in _PAIR_SIDES
    )
    label_stats_df = joined_df.groupBy(*_PAIR_KEYS, "label").agg(
        F.count("*").alias("n"),
        F.avg(placement_a).alias("auc_a"),
        F.avg(placement_b).alias("auc_b"),
        (F.var_samp(placement_a - placement_b) / F.count("*")).alias("variance"),
    )
    pair_stats_df = label_stats_df.groupBy(*_PAIR_KEYS).agg(
        F.sum("n").alias("n"),
        F.sum(F.col("n") * F.col("label")).alias("positives"),
        F.max_by("auc_a", "label").alias("auc_a"),
        F.max_by("auc_b", "label").alias("auc_b"),
        F.when(F.count("variance") == 2, F.sqrt(F.sum("variance"))).alias("std_error"),
    )
    difference = F.abs(F.col("auc_a") - F.col("auc_b"))
    return pair_stats_df.withColumn(
        "significant", difference > CRITICAL_VALUE * F.col("std_error")
    )


def _build_paired_scores(scored_df: DataFrame) -> DataFrame:
    """Return one row per flight and model pair, with scores ``a`` and ``b``. Assumes few models per flight."""
    model_scores = F.sort_array(F.collect_list(F.struct("model", "score"))).alias(
        "entries"
    )
    flights_df = scored_df.groupBy("flight_id", "split", "label").agg(model_scores)
    model_a_df = flights_df.select(
        "split", "label", "entries", F.inline("entries").alias("model_a", "a")
    )
    pairs_df = model_a_df.select(
        "split", "label", "model_a", "a", F.inline("entries").alias("model_b", "b")
    )
    return pairs_df.where(F.col("model_a") < F.col("model_b"))
