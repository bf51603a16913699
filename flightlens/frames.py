"""DataFrame utilities shared by the flight and weather operators."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flightlens.errors import MissingColumnError


def quoted(name: str) -> str:
    """Quote a column name so that Spark treats it literally, even if it contains dots or backticks."""
    return "`" + name.replace("`", "``") + "`"


def all_columns(df: DataFrame) -> list[str]:
    """Return the quoted column names of ``df``, for reselecting them after a join."""
    return [quoted(name) for name in df.columns]


def unpivot_columns(columns: Sequence[str]) -> Column:
    """Return a generator expression that emits one (``position``, ``value``) row per numeric column."""
    return F.posexplode(F.array(*columns).cast("array<double>")).alias(
        "position", "value"
    )


def column_name_at_position(columns: Sequence[str]) -> Column:
    """Map ``position`` back to its column name. Grouping by position first is cheaper than grouping by name."""
    return F.lit(list(columns)).cast("array<string>")[F.col("position")]


def require_columns(df: DataFrame, names: Iterable[str], table_name: str) -> DataFrame:
    """Return ``df`` unchanged, or raise ``MissingColumnError`` listing the required columns that are missing."""
    missing = [name for name in names if name not in df.columns]
    if missing:
        raise MissingColumnError(
            f"Required column missing from {table_name}: {', '.join(missing)}"
        )
    return df


def available_columns(df: DataFrame, names: Iterable[str]) -> list[str]:
    """Return the column names that exist in ``df``, in the order given."""
    existing = set(df.columns)
    return [name for name in names if name in existing]


def select_available(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Select the named columns, skipping any that are missing."""
    return df.select(*available_columns(df, names))


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicate rows and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def shuffle_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Sort-merge join two tables that both scale with the data and have no skewed join keys.

    Without the hint, Spark picks a strategy based on compressed size and may broadcast millions of rows.
    """
    return left.join(right.hint("merge"), list(keys), how)


def keep_latest(
    df: DataFrame, keys: Sequence[str], version_column: str, count_as: str | None = None
) -> DataFrame:
    """Deduplicate by key, keeping the row with the highest ``version_column``.

    If given, ``count_as`` names an extra column with the number of input rows per key. Uses an aggregate instead
    of a window so that keys with many versions are partially aggregated before the shuffle.
    """
    value_columns = [name for name in df.columns if name not in keys]
    latest_df = df.groupBy(*keys).agg(
        F.max_by(F.struct(*value_columns), version_column).alias("_row"),
        F.count("*").alias("_n"),
    )
    return latest_df.select(
        *keys, "_row.*", *([F.col("_n").alias(count_as)] if count_as else [])
    )


def top_k_per_group(
    df: DataFrame, by: Sequence[str], order: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group, with the row number in the ``place`` column.

    Spark pushes the limit down to each map task, so at most ``k`` rows per group and task are shuffled.
    """
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    return df.withColumn("place", row_number).where(F.col("place") <= k)
