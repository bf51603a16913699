"""Monitor model performance by joining streamed scores to flight outcomes.

A score can arrive any time before or after its flight, so state can never be evicted. A stream-stream join would
keep every flight in the executors' state store. Instead, the few required columns of each event are merged into a
ledger table partitioned by flight ID range. IDs are assigned at load time, so a micro-batch affects only a few
partitions; it reads only those, and compacts them as it adds its own rows.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from flightlens.columns import LABEL_COLUMN, RUN_KEYS
from flightlens.evaluation.scores import (
    CONFUSION_COLUMNS,
    confusion_matrix,
    filter_valid_scores,
)
from flightlens.frames import shuffle_join, union_by_name
from flightlens.functions.flights import DEFAULT_LABEL_RULE, LabelRule
from flightlens.functions.statistics import classification_rates
from flightlens.storage.merge_table import MergeTable, period_partition
from flightlens.streaming.flights import read_clean_flight_stream
from flightlens.streaming.runner import drain, read_input_stream

_DAILY_KEY_COLUMNS = [*RUN_KEYS, "flight_date"]
_DAILY_METRICS_SCHEMA = (
    "model string, split string, flight_date date, n bigint, tn bigint, fp bigint, fn bigint, tp bigint, "
    "accuracy double, precision double, recall double, f1 double, last_batch bigint"
)
_BLOCK_BITS = 20


def monitor_models(
    spark: SparkSession,
    score_inbox: str,
    flight_inbox: str,
    folder: str,
    rule: LabelRule = DEFAULT_LABEL_RULE,
) -> DataFrame:
    """Update ``daily_metrics`` with the confusion matrix and classification metrics per run and flight date."""
    flights = read_clean_flight_stream(spark, flight_inbox, folder, rule)
    outcomes = flights.select(
        "flight_id", "flight_date", F.col(LABEL_COLUMN).alias("label")
    )
    events = union_by_name(
        [
            outcomes,
            filter_valid_scores(read_input_stream(spark, score_inbox, "score_log")),
        ]
    )
    ledger_schema = StructType(list(events.schema)).add("first_batch", "long")
    ledger = MergeTable(
        spark,
        f"{folder}/ledger",
        ledger_schema,
        events.columns,
        F.shiftright("flight_id", _BLOCK_BITS),
    )
    metrics_schema = StructType.fromDDL(_DAILY_METRICS_SCHEMA)
    metrics_table = MergeTable(
        spark,
        f"{folder}/daily_metrics",
        metrics_schema,
        _DAILY_KEY_COLUMNS,
        period_partition("flight_date", "month"),
    )

    def keep_earliest_batch(stored: DataFrame, changes: DataFrame) -> DataFrame:
        return (
            stored.unionByName(changes)
            .groupBy(*ledger.keys)
            .agg(F.min("first_batch").alias("first_batch"))
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_id_col = F.lit(batch_id).cast("bigint")
        affected_partitions = ledger.merge(
            batch_df.withColumn("first_batch", batch_id_col), keep_earliest_batch
        )
        counts = confusion_matrix(
            _get_new_labelled_scores(batch_id, ledger.read(affected_partitions)),
            _DAILY_KEY_COLUMNS,
        )
        metrics_table.merge(
            counts.withColumns(classification_rates()).withColumn(
                "last_batch", batch_id_col
            ),
            _merge_daily_counts,
        )

    drain(events, folder, process_batch)
    return metrics_table.read().drop("last_batch")


def _get_new_labelled_scores(batch_id: int, ledger_df: DataFrame) -> DataFrame:
    """Join scores to outcomes, keeping the pairs whose later event first arrived in this batch."""
    is_score = F.col("score").isNotNull()
    scores = ledger_df.where(is_score).select(
        "flight_id", *RUN_KEYS, "score", F.col("first_batch").alias("first_logged")
    )
    outcomes = ledger_df.where(~is_score).select(
        "flight_id", "flight_date", "label", "first_batch"
    )
    return shuffle_join(scores, outcomes, ["flight_id"]).where(
        F.greatest("first_logged", "first_batch") == batch_id
    )


def _merge_daily_counts(stored: DataFrame, counts: DataFrame) -> DataFrame:
    """Add a batch's counts to the daily totals, skipping rows that already include it so retries are idempotent."""
    new_counts = shuffle_join(
        counts, stored, [*_DAILY_KEY_COLUMNS, "last_batch"], "anti"
    )
    sums = [F.sum(name).alias(name) for name in ("n", *CONFUSION_COLUMNS)]
    daily_totals = (
        stored.unionByName(new_counts)
        .groupBy(*_DAILY_KEY_COLUMNS)
        .agg(*sums, F.max("last_batch").alias("last_batch"))
    )
    return daily_totals.withColumns(classification_rates())
