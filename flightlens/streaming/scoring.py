"""Streaming job that scores planned flights as they are published."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from flightlens.models.bundle import ModelBundle
from flightlens.operators.cleaning import clean_planned_flights
from flightlens.plans.training import score_plans
from flightlens.storage.staging import checkpoint
from flightlens.streaming.runner import (
    append_batch,
    drain,
    read_appended_batches,
    read_input_stream,
)


def score_arrivals(
    spark: SparkSession, inbox: str, folder: str, bundle: ModelBundle
) -> DataFrame:
    """Score new planned flights and append them to ``scores``, deduplicating on ``plan_id`` via the state store."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        append_batch(
            score_plans(bundle, checkpoint(batch_df)), f"{folder}/scores", batch_id
        )

    plans_stream = deduplicate_within_partitions(
        clean_planned_flights(read_input_stream(spark, inbox, "planned_flights"))
    )
    drain(plans_stream.dropDuplicates(["plan_id"]), folder, process_batch, state=True)
    return read_appended_batches(
        spark, f"{folder}/scores", "plan_id bigint, score double, predicted tinyint"
    )


def deduplicate_within_partitions(stream: DataFrame) -> DataFrame:
    """Drop duplicate rows within each Arrow batch of a partition, without a shuffle.

    Streaming deduplication shuffles all rows with the same key to one task. Running this first limits skew:
    a row duplicated millions of times reaches that task only once per Arrow batch.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.schema.names, use_threads=False
            ).aggregate([]).to_batches()

    return stream.mapInArrow(deduplicate_batches, stream.schema)
