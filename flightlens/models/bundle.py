"""Classifiers bundled with their fitted feature pipeline, providing everything needed for scoring."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from flightlens.models.boosting import BoostedTrees
from flightlens.models.forest import Forest
from flightlens.models.grouped import GroupedLogistic
from flightlens.models.logistic import LogisticModel
from flightlens.operators.features import FeatureBuilder
from flightlens.session import run_concurrently
from flightlens.storage.files import read_json, write_json

Classifier = LogisticModel | Forest | BoostedTrees | GroupedLogistic

_CLASSIFIER_TYPES = {
    classifier_type.__name__: classifier_type for classifier_type in Classifier.__args__
}


def score_with_classifiers(
    df: DataFrame, classifiers: Mapping[str, Classifier], id_columns: Sequence[str]
) -> DataFrame:
    """Score in one pass, returning ``id_columns``, ``model`` and ``score`` for each input row and classifier."""
    for name, classifier in classifiers.items():
        df = classifier.score(df).withColumnRenamed("score", name)
    return df.unpivot(list(id_columns), list(classifiers), "model", "score")


@dataclass(frozen=True)
class ModelBundle:
    """Named classifiers and their fitted feature builder (dictionaries, lookup tables and medians)."""

    builder: FeatureBuilder
    classifiers: Mapping[str, Classifier]

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ModelBundle:
        type_names = read_json(spark, f"{path}/classifiers.json")
        classifiers = {
            name: _CLASSIFIER_TYPES[type_name].load(spark, f"{path}/{name}")
            for name, type_name in type_names.items()
        }
        return cls(FeatureBuilder.load(spark, f"{path}/features"), classifiers)

    def save(self, spark: SparkSession, path: str) -> None:
        components = {"features": self.builder, **self.classifiers}
        run_concurrently(
            spark,
            [
                partial(component.save, spark, f"{path}/{name}")
                for name, component in components.items()
            ],
        )
        type_names = {
            name: type(classifier).__name__
            for name, classifier in self.classifiers.items()
        }
        write_json(spark, f"{path}/classifiers.json", type_names)

    def score(self, flights_df: DataFrame, model_name: str) -> DataFrame:
        """Build features for the flights and add a ``score`` column from the named classifier."""
        return self.classifiers[model_name].score(self.builder.transform(flights_df))
