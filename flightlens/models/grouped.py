"""Per-group logistic regression models, fitted together in a few passes over the data.

MLlib fits one model at a time, which would scan the data once per group and iteration. Assigning each group to a
single task would bottleneck on the largest groups. Instead, each pass computes a Newton step for all groups at once.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlens.columns import LABEL_COLUMN
from flightlens.frames import all_columns, shuffle_join, union_by_name, unpivot_columns
from flightlens.models.logistic import probability
from flightlens.models.matrices import stage_blocks
from flightlens.models.newton import minimize_log_loss
from flightlens.operators.scaling import balanced_weight, scaling_aggregates
from flightlens.primitives.lookup import Lookup
from flightlens.primitives.ordered import add_row_number
from flightlens.storage.files import read_json, write_json
from flightlens.storage.formats import create_small_table
from flightlens.storage.staging import checkpoint
from flightlens.storage.workspace import scratch_scope

# Solving groups in batches limits the data collected to the driver to a few megabytes per pass.
GROUPS_PER_BATCH = 1000

_MAX_PASSES = 100
_SOLUTION_SCHEMA = "slot bigint, coefficients array<double>, intercept double, slopes array<double>, offset double"


@dataclass(frozen=True)
class GroupedLogistic:
    """A lookup table with one logistic regression model per group.

    ``coefficients`` and ``intercept`` apply to features standardized with the group's ``means`` and ``deviations``;
    ``slopes`` and ``offset`` are the equivalent parameters for unscaled features.
    """

    features: Sequence[str]
    models: Lookup

    @classmethod
    def fit(
        cls, train_df: DataFrame, features: Sequence[str], by: str
    ) -> GroupedLogistic:
        """Fit one model per group with the ``LogisticModel`` objective. Each group must contain both classes."""
        groups = Lookup.build(
            add_row_number(_group_statistics(train_df, features, by), [], [by], "slot"),
            [by],
        )
        solution_dfs = [create_small_table(train_df.sparkSession, [], _SOLUTION_SCHEMA)]
        for start_slot in range(0, groups.frame.count(), GROUPS_PER_BATCH):
            solution_dfs.append(
                checkpoint(_solve_batch(train_df, features, groups, start_slot))
            )
        models_df = shuffle_join(
            groups.frame, union_by_name(solution_dfs), ["slot"]
        ).drop("slot")
        return cls(list(features), Lookup.build(models_df, [by]))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> GroupedLogistic:
        metadata = read_json(spark, f"{path}/model.json")
        return cls(
            metadata["features"], Lookup.load(spark, f"{path}/groups", metadata["keys"])
        )

    def save(self, spark: SparkSession, path: str) -> None:
        self.models.save(f"{path}/groups")
        write_json(
            spark,
            f"{path}/model.json",
            {"features": self.features, "keys": self.models.keys},
        )

    def score(self, frame: DataFrame) -> DataFrame:
        """Add a ``score`` column using each row's group model, or null if the group has no model."""
        terms = (
            F.col(name) * F.get("slopes", index)
            for index, name in enumerate(self.features)
        )
        score = probability(sum(terms, F.col("offset")))
        return self.models.attach(frame).select(
            *all_columns(frame), score.alias("score")
        )


def _group_statistics(
    train_df: DataFrame, features: Sequence[str], by: str
) -> DataFrame:
    """Compute total and delayed flight counts, and each feature's mean and standard deviation, per group."""
    mean, stddev = scaling_aggregates("value")
    feature_stats_df = (
        train_df.select(by, LABEL_COLUMN, unpivot_columns(features))
        .groupBy(by, "position")
        .agg(
            F.count("*").alias("flights"),
            F.sum(LABEL_COLUMN).alias("late"),
            F.struct("position", mean.alias("centre"), stddev.alias("scale")).alias(
                "moments"
            ),
        )
    )
    moments = F.sort_array(F.collect_list("moments"))
    return feature_stats_df.groupBy(by).agg(
        F.max("flights").alias("group_flights"),
        F.max("late").alias("group_delayed"),
        moments["centre"].alias("means"),
        moments["scale"].alias("deviations"),
    )


def _solve_batch(
    train_df: DataFrame, features: Sequence[str], groups: Lookup, start_slot: int
) -> DataFrame:
    """Fit the models for the batch of groups starting at ``start_slot``."""
    batch = groups.where(
        F.col("slot").between(start_slot, start_slot + GROUPS_PER_BATCH - 1)
    )
    _, means, stddevs = map(
        np.array,
        zip(*sorted(batch.frame.select("slot", "means", "deviations").collect())),
    )
    weight = balanced_weight(F.col("group_flights"), F.col("group_delayed"))
    flights_df = batch.attach(train_df, "inner").withColumns(
        {"slot": F.col("slot") - start_slot, "weight": weight}
    )
    feature_columns = [
        F.col(name).alias(f"feature_{index}") for index, name in enumerate(features)
    ]
    with scratch_scope(train_df.sparkSession):
        blocks_df = stage_blocks(
            flights_df.select("slot", LABEL_COLUMN, "weight", *feature_columns)
        )
        solution = minimize_log_loss(blocks_df, means, stddevs, _MAX_PASSES)
    coefficients = solution[:, :-1]
    intercepts = solution[:, -1]
    slopes = coefficients / stddevs
    offsets = intercepts - (slopes * means).sum(axis=1)
    columns = (
        start_slot + np.arange(len(means)),
        coefficients,
        intercepts,
        slopes,
        offsets,
    )
    return create_small_table(
        train_df.sparkSession,
        zip(*(column.tolist() for column in columns)),
        _SOLUTION_SCHEMA,
    )
