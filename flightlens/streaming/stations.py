"""Streaming upsert of weather station readings."""

from pyspark.sql import DataFrame, SparkSession

from flightlens.frames import keep_latest
from flightlens.operators.stations import STATION_DAY, station_readings
from flightlens.storage.commits import pin_settings
from flightlens.storage.merge_table import MergeTable, period_partition
from flightlens.streaming.runner import drain, read_input_stream


def upsert_readings(
    spark: SparkSession, inbox: str, folder: str, period: str = "day", buckets: int = 1
) -> DataFrame:
    """Upsert the latest reading per station and day into ``station_days``.

    The stream is stateless: rows are compared with the stored ``obs_id``, so stale versions and replays are no-ops.
    A batch rewrites only the days it updates. For large daily partitions, set ``buckets`` to bucket them by station.
    """

    def merge_latest(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        return keep_latest(existing_df.unionByName(updates_df), STATION_DAY, "obs_id")

    readings = station_readings(read_input_stream(spark, inbox, "station_daily"))
    pin_settings(spark, folder, period=period, buckets=buckets)
    partition = period_partition("weather_date", period, "station_id", buckets)
    table = MergeTable(
        spark, f"{folder}/station_days", readings.schema, STATION_DAY, partition
    )
    drain(readings, folder, lambda batch_df, _: table.merge(batch_df, merge_latest))
    return table.read()
