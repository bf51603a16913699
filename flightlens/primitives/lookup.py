"""Join a lookup table of any size to a large table, handling skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlens.frames import all_columns, shuffle_join
from flightlens.session import get_broadcast_threshold, get_skew_threshold
from flightlens.storage.formats import scan_parquet, write_parquet
from flightlens.storage.staging import checkpoint_and_measure

# Hot keys are identified by a hash of this many bits, which caps the hot key table at 24 MB. A key whose hash
# collides with a hot key is salted unnecessarily, but the join result is still correct.
_HOT_KEY_HASH_BITS = 20


@dataclass(frozen=True)
class Lookup:
    """A lookup table of known size. Uses a broadcast join if it fits the threshold, else a salted shuffle join."""

    frame: DataFrame
    keys: tuple[str, ...]
    size: int

    @classmethod
    def build(cls, df: DataFrame, keys: Sequence[str]) -> Lookup:
        """Checkpoint the DataFrame and measure its size."""
        table = checkpoint_and_measure(df)
        return cls(table.frame, tuple(keys), table.size)

    @classmethod
    def load(cls, spark: SparkSession, path: str, keys: Sequence[str]) -> Lookup:
        return cls.build(scan_parquet(spark, path), keys)

    def save(self, path: str) -> None:
        write_parquet(self.frame, path)

    @property
    def is_empty(self) -> bool:
        return self.size == 0

    def where(self, condition: Column) -> Lookup:
        """Filter the rows, keeping the original size as an upper bound."""
        return Lookup(self.frame.where(condition), self.keys, self.size)

    def view(
        self, key_aliases: dict[str, str], value_aliases: dict[str, str]
    ) -> Lookup:
        """Select and rename key and value columns. Both arguments map new names to existing names."""
        columns = [
            F.col(old).alias(new) for new, old in (key_aliases | value_aliases).items()
        ]
        return Lookup(self.frame.select(*columns), tuple(key_aliases), self.size)

    def attach(
        self, df: DataFrame, how: str = "left", like: DataFrame | None = None
    ) -> DataFrame:
        """Join the lookup table to ``df`` on its keys. ``how`` is left, inner, semi or anti. Null keys never match.

        A shuffle join first counts rows per key to detect skew. If ``df`` is expensive to compute, for example after
        other lookups, pass a cheaper DataFrame with the same keys as ``like`` to count instead.
        """
        if self.size <= get_broadcast_threshold(df.sparkSession):
            joined_df = df.join(F.broadcast(self.frame), list(self.keys), how)
        else:
            joined_df = _salted_join(
                df, self.frame, list(self.keys), how, df if like is None else like
            )
        return joined_df.select(
            *dict.fromkeys(all_columns(df) + all_columns(joined_df))
        )


def _salted_join(
    left_df: DataFrame,
    lookup_df: DataFrame,
    keys: list[str],
    how: str,
    key_source_df: DataFrame,
) -> DataFrame:
    """Shuffle join that salts hot keys across tasks and replicates their lookup rows once per salt."""
    key_hash = F.pmod(
        F.xxhash64(*(F.col(key).cast("string") for key in keys)),
        F.lit(1 << _HOT_KEY_HASH_BITS),
    )
    hot_keys = checkpoint_and_measure(
        key_source_df.groupBy(*keys)
        .agg(
            F.ceil(F.count("*") / get_skew_threshold(left_df.sparkSession)).alias(
                "_salts"
            )
        )
        .where(F.col("_salts") > 1)
        .groupBy(key_hash.alias("_crowd"))
        .agg(F.max("_salts").alias("_salts"))
    )
    if not hot_keys.rows:
        return shuffle_join(left_df, lookup_df, keys, how)

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        tagged_df = df.join(
            F.broadcast(hot_keys.frame), key_hash == F.col("_crowd"), "left"
        )
        return tagged_df.withColumn("_salt", salt).drop("_crowd", "_salts")

    # Salt on the first column, which is the row ID if there is one, and on the partition ID to spread identical rows.
    num_salts = F.coalesce(F.col("_salts"), F.lit(1))
    salted_df = add_salt(
        left_df,
        F.pmod(F.xxhash64(all_columns(left_df)[0], F.spark_partition_id()), num_salts),
    )
    replicated_df = add_salt(lookup_df, F.explode(F.sequence(F.lit(0), num_salts - 1)))
    return shuffle_join(salted_df, replicated_df, [*keys, "_salt"], how).drop("_salt")
