"""Helpers for reading an inbox directory as a stream and processing all available data."""

from collections.abc import Callable
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from flightlens.session import overridden
from flightlens.sources.tables import SCHEMAS
from flightlens.storage.files import make_folder
from flightlens.storage.formats import write_parquet

BATCH_BYTES_KEY = "spark.flightlens.batchBytes"
STATE_PARTITIONS_KEY = "spark.flightlens.statePartitions"

# State is never evicted, so use RocksDB to keep it on disk rather than on the executor heap.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

_query_start_lock = Lock()


def read_input_stream(spark: SparkSession, inbox: str, table_name: str) -> DataFrame:
    """Stream Parquet files from the inbox in size-limited micro-batches, using the table's declared schema."""
    batch_bytes = spark.conf.get(BATCH_BYTES_KEY, str(8 * 1024**3))
    reader = spark.readStream.schema(SCHEMAS[table_name]).option(
        "maxBytesPerTrigger", batch_bytes
    )
    return reader.parquet(make_folder(spark, inbox), recursiveFileLookup=True)


def drain(
    stream: DataFrame,
    folder: str,
    process_batch: Callable[[DataFrame, int], None],
    mode: str = "append",
    state: bool = False,
) -> None:
    """Pass each unprocessed micro-batch to ``process_batch``, which must be idempotent as batches can be retried.

    Set ``state`` if the query is stateful, i.e. it aggregates or deduplicates across batches.
    """
    spark = stream.sparkSession
    writer = (
        stream.writeStream.outputMode(mode)
        .foreachBatch(process_batch)
        .trigger(availableNow=True)
    )
    # A query copies the session config when it starts, so the overrides are only needed until then.
    with _query_start_lock, overridden(
        spark, _get_state_store_config(spark) if state else {}
    ):
        query = writer.start(checkpointLocation=f"{folder}/progress")
    try:
        query.awaitTermination()
    finally:
        query.stop()


def append_batch(rows: DataFrame, path: str, batch_id: int) -> None:
    """Write a micro-batch to its own partition, which is overwritten if the batch is retried."""
    write_parquet(rows, f"{path}/batch_id={batch_id}")


def read_appended_batches(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read all appended batches, returning an empty DataFrame if there are none."""
    return spark.read.schema(schema).parquet(make_folder(spark, path)).drop("batch_id")


def _get_state_store_config(spark: SparkSession) -> dict[str, str]:
    """Return the state store config, defaulting to RocksDB with one state partition per core."""
    num_partitions = spark.conf.get(
        STATE_PARTITIONS_KEY, str(spark.sparkContext.defaultParallelism)
    )
    store_config = {
        key: spark.conf.get(key, value) for key, value in _STATE_STORE_DEFAULTS.items()
    }
    return {**store_config, "spark.sql.shuffle.partitions": num_partitions}
