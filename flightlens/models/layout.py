"""Feature vector assembly for MLlib."""

from collections.abc import Sequence

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame

VECTOR_COLUMN = "features"


def with_feature_vector(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Assemble the features into a single vector column of numeric values."""
    return VectorAssembler(inputCols=list(features), outputCol=VECTOR_COLUMN).transform(
        df
    )
