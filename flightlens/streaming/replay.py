"""Replay stored tables through a streaming job to backfill its output or test it on historical data."""

import uuid
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightlens.frames import available_columns
from flightlens.session import run_concurrently, create_isolated_session
from flightlens.storage.files import (
    exists,
    make_folder,
    move,
    read_progress,
    write_json,
)

_ARRIVAL_TIME_COLUMNS = ("loaded_at", "scored_at")

# Small row groups let all cores read a batch in parallel even if it has only a few files.
_ROW_GROUP_BYTES = 4 * 1024 * 1024


def replay(
    job: Callable[..., DataFrame],
    tables: Sequence[DataFrame],
    folder: str,
    deliveries: int = 3,
) -> DataFrame:
    """Replay the tables in ``deliveries`` batches, running ``job(spark, *inboxes, folder)`` after each one.

    Batches are ordered by arrival time if the table has such a column. The inboxes are inside the job's directory,
    so a rerun resumes where it stopped, and live files can be ingested after the replayed ones.
    """
    spark = tables[0].sparkSession
    staging_paths = [f"{folder}/replay/table-{index}" for index in range(len(tables))]
    inboxes = [
        make_folder(spark, f"{folder}/inbox-{index}") for index in range(len(tables))
    ]
    progress = read_progress(spark, f"{folder}/replay/packed.json")
    if not progress:
        run_concurrently(
            spark,
            [
                partial(_write_replay_batches, table, path, deliveries)
                for table, path in zip(tables, staging_paths)
            ],
        )
        write_json(spark, f"{folder}/replay/packed.json", {"deliveries": deliveries})

    for batch_index in range(progress.get("deliveries", deliveries)):
        for path, inbox in zip(staging_paths, inboxes):
            if exists(spark, f"{path}/delivery={batch_index}"):
                move(
                    spark,
                    f"{path}/delivery={batch_index}",
                    f"{inbox}/delivery-{batch_index}",
                )
        result = job(spark, *inboxes, folder)
    return result


def _write_replay_batches(table: DataFrame, path: str, deliveries: int) -> None:
    # With more concurrent writers than batches, each task keeps one file open per batch instead of sorting its rows.
    spark = create_isolated_session(
        table.sparkSession,
        {"spark.sql.maxConcurrentOutputFileWriters": str(deliveries + 1)},
    )
    view_name = f"deliveries_{uuid.uuid4().hex}"
    table.withColumn("delivery", _delivery(table, deliveries)).createGlobalTempView(
        view_name
    )
    try:
        batched_df = spark.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
        writer = batched_df.write.option("parquet.block.size", _ROW_GROUP_BYTES)
        writer.parquet(path, mode="overwrite", partitionBy="delivery")
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def _delivery(table: DataFrame, deliveries: int) -> Column:
    """Assign rows to batches by equal-width arrival date ranges, or round-robin if there is no arrival time."""
    time_columns = available_columns(table, _ARRIVAL_TIME_COLUMNS)
    if not time_columns:
        return F.monotonically_increasing_id() % deliveries
    day = F.unix_date(F.col(time_columns[0]).cast("date"))
    min_day, max_day = (
        bound or 0 for bound in table.agg(F.min(day), F.max(day)).first()
    )
    return F.coalesce(
        F.floor((day - min_day) * deliveries / (max_day - min_day + 1)), F.lit(0)
    )
