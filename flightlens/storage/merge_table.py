"""Copy-on-write upserts for partitioned Parquet tables."""

import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from flightlens.frames import shuffle_join
from flightlens.storage.commits import CommitLog
from flightlens.storage.files import list_folder
from flightlens.storage.formats import create_small_table
from flightlens.storage.staging import checkpoint

MergeFunction = Callable[[DataFrame, DataFrame], DataFrame]

_PARTITION_COLUMN = "part"


def period_partition(
    date_column: str, period: str = "day", key: str | None = None, buckets: int = 1
) -> Column:
    """Build a ``day``, ``week`` or ``month`` partition expression, hashed into ``buckets`` by ``key`` if given."""
    period_start = F.date_trunc(period, date_column).cast("date")
    return (
        F.concat_ws("_", period_start, F.pmod(F.xxhash64(key), F.lit(buckets)))
        if key
        else period_start
    )


@dataclass(frozen=True, eq=False)
class MergeTable:
    """A table with unique ``keys``, partitioned by ``partition``: a date, a number or a ``period_partition`` result.

    A merge reads only the affected partitions and rewrites them once, to a new version directory. A commit then
    points those partitions at the new version, so merges are atomic for readers. Files are never modified or
    deleted; those outside ``live_folders`` can be expired. Concurrent writers are not supported.
    """

    spark: SparkSession
    path: str
    schema: StructType
    keys: Sequence[str]
    partition: Column

    def read(self, partitions: Sequence[str] | None = None) -> DataFrame:
        """Read the table, optionally limited to the given partitions."""
        if folders := self.live_folders(partitions):
            return self.spark.read.schema(self.schema).parquet(
                *folders, recursiveFileLookup=True
            )
        return create_small_table(self.spark, [], self.schema.toDDL())

    def live_folders(self, partitions: Sequence[str] | None = None) -> list[str]:
        """Return the directories in the current snapshot, optionally limited to the given partitions."""
        versions = self._commits.state()
        selected_partitions = (
            versions.keys() if partitions is None else versions.keys() & partitions
        )
        return [
            f"{self.path}/{versions[name]}/{_PARTITION_COLUMN}={name}"
            for name in sorted(selected_partitions)
        ]

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Return the distinct partition values of the rows in ``df``."""
        return [row[0] for row in df.select(self._name()).distinct().collect()]

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the entire table."""
        self._commits.commit(self._write(df))

    def merge(
        self, changes: DataFrame, merge_fn: MergeFunction | None = None
    ) -> list[str]:
        """Upsert ``changes`` by key, or compute the new rows with ``merge_fn(stored, changes)`` if given.

        Returns the partitions that were rewritten.
        """
        changes = checkpoint(changes.select(*self.schema.names))
        if affected_partitions := self.partitions_of(changes):
            new_versions = self._write(
                (merge_fn or self._replace_by_key)(
                    self.read(affected_partitions), changes
                )
            )
            versions = self._commits.state()
            self._commits.commit(
                {name: versions[name] for name in versions.keys() - affected_partitions}
                | new_versions
            )
        return affected_partitions

    @property
    def _commits(self) -> CommitLog:
        return CommitLog(self.spark, f"{self.path}/commits")

    def _name(self) -> Column:
        return F.coalesce(self.partition.cast("string"), F.lit("none")).alias(
            _PARTITION_COLUMN
        )

    def _write(self, df: DataFrame) -> dict[str, str]:
        """Write ``df`` as a new version and return a mapping from each written partition to that version."""
        version = f"version-{uuid.uuid4().hex}"
        rebalanced_df = df.select(*self.schema.names, self._name()).hint(
            "rebalance", _PARTITION_COLUMN
        )
        rebalanced_df.write.parquet(
            f"{self.path}/{version}", partitionBy=_PARTITION_COLUMN
        )
        names = list_folder(self.spark, f"{self.path}/{version}")
        return {
            name.removeprefix(f"{_PARTITION_COLUMN}="): version
            for name in names
            if name.startswith(f"{_PARTITION_COLUMN}=")
        }

    def _replace_by_key(self, stored: DataFrame, changes: DataFrame) -> DataFrame:
        return shuffle_join(stored, changes, self.keys, "anti").unionByName(changes)
