"""Jobs that update stored tables incrementally, without a full rebuild."""

import uuid
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from flightlens.columns import ENDPOINT_PREFIXES, WEATHER_MEASURES
from flightlens.errors import FlightlensError
from flightlens.frames import (
    available_columns,
    keep_latest,
    shuffle_join,
    union_by_name,
)
from flightlens.functions.flights import DEFAULT_LABEL_RULE, LabelRule
from flightlens.operators.cleaning import clean_completed_flights
from flightlens.operators.profiling import delay_aggregates
from flightlens.operators.weather import (
    AIRPORT_DAY_KEYS,
    attach_weather,
    parse_weather_feed,
)
from flightlens.primitives.lookup import Lookup
from flightlens.session import run_concurrently
from flightlens.storage.commits import CommitLog, pin_settings
from flightlens.storage.files import read_json, write_json
from flightlens.storage.formats import create_small_table
from flightlens.storage.merge_table import MergeTable, period_partition
from flightlens.storage.staging import checkpoint, stage

_ROUTE_TOTALS_SCHEMA = (
    "load_month date, origin string, dest string, added_flights bigint, flights bigint, "
    "delayed_flights bigint, delay_rate double"
)


class RouteTotals:
    """Flight count and delay rate per route, updated incrementally from monthly loads.

    Each load writes a new snapshot from the previous snapshot plus its own flights, and is applied only once that is
    committed. The latest month may be incomplete: reloading it with more flights replaces its previous snapshot.
    """

    def __init__(
        self, spark: SparkSession, base_dir: str, rule: LabelRule = DEFAULT_LABEL_RULE
    ):
        pin_settings(spark, base_dir, label_rule=rule.name)
        self._spark = spark
        self._folder = base_dir
        self._rule = rule
        self._commits = CommitLog(spark, f"{base_dir}/commits")

    def applied_loads(self) -> list[date]:
        """Return the first day of each loaded month, in chronological order."""
        return [date.fromisoformat(load["month"]) for load in self._loads()]

    def current(self) -> DataFrame:
        """Return the latest snapshot of the route totals."""
        return self._snapshots(self._loads()[-1:])

    def history(self) -> DataFrame:
        """Return the cumulative totals after each load for the routes it added flights to."""
        return self._snapshots(self._loads()).where(F.col("added_flights") > 0)

    def apply_loads(self, raw_df: DataFrame) -> None:
        """Apply the monthly loads in the raw records in order, starting from the last applied month.

        Earlier months are final and are skipped. The last applied month must be supplied in full or omitted.
        """
        loads = self._loads()
        if loads:
            raw_df = raw_df.where(
                F.col("loaded_at") >= date.fromisoformat(loads[-1]["month"])
            )
        increments_df = stage(
            clean_completed_flights(raw_df, rule=self._rule)
            .groupBy(
                F.trunc("loaded_at", "month").alias("load_month"), "origin", "dest"
            )
            .agg(*delay_aggregates(), F.min("loaded_at").alias("since"))
            .sortWithinPartitions("load_month")
        )
        monthly_df = increments_df.groupBy("load_month").agg(
            F.sum("flights"), F.min("since").cast("string")
        )
        for month, flight_count, min_loaded_at in sorted(monthly_df.collect()):
            if loads and loads[-1]["month"] == month.isoformat():
                if (
                    flight_count < loads[-1]["flights"]
                    or min_loaded_at > loads[-1]["since"]
                ):
                    raise FlightlensError(
                        f"Part of the load of {month:%Y-%m} is applied already; give all of it"
                    )
                if flight_count == loads[-1]["flights"]:
                    continue
                loads.pop()
            snapshot_name = self._add(
                self._snapshots(loads[-1:]),
                month,
                increments_df.where(F.col("load_month") == month),
            )
            loads.append(
                {
                    "month": month.isoformat(),
                    "flights": flight_count,
                    "since": min_loaded_at,
                    "snapshot": snapshot_name,
                }
            )
            self._commits.commit({"loads": loads})

    def _loads(self) -> list[dict]:
        return self._commits.state().get("loads", [])

    def _add(self, previous_df: DataFrame, month: date, increment_df: DataFrame) -> str:
        """Add a load to the previous totals, write the result as a new snapshot and return its name."""
        flight_count = F.sum("flights")
        delayed_count = F.sum("delayed_flights")
        totals_df = (
            union_by_name([previous_df, increment_df])
            .groupBy("origin", "dest")
            .agg(
                F.lit(month).alias("load_month"),
                F.sum(
                    F.when(F.col("load_month") == month, F.col("flights")).otherwise(0)
                ).alias("added_flights"),
                flight_count.alias("flights"),
                delayed_count.alias("delayed_flights"),
                (delayed_count / flight_count).alias("delay_rate"),
            )
        )
        snapshot_name = f"after-{month.isoformat()}-{uuid.uuid4().hex}"
        totals_df.write.parquet(f"{self._folder}/{snapshot_name}")
        return snapshot_name

    def _snapshots(self, loads: list[dict]) -> DataFrame:
        if not loads:
            return create_small_table(self._spark, [], _ROUTE_TOTALS_SCHEMA)
        return self._spark.read.schema(_ROUTE_TOTALS_SCHEMA).parquet(
            *(f"{self._folder}/{load['snapshot']}" for load in loads)
        )


class JoinedFlights:
    """Stored flights joined with observed weather, updated from late-arriving and revised weather feed rows."""

    def __init__(self, spark: SparkSession, base_dir: str):
        layout = read_json(spark, f"{base_dir}/layout.json")
        flights_schema, weather_schema = (
            StructType.fromJson(layout[name]) for name in ("flights", "weather")
        )
        flights_partition = period_partition("flight_date", layout["period"])
        weather_partition = period_partition("weather_date", "month")
        self.flights = MergeTable(
            spark,
            f"{base_dir}/flights",
            flights_schema,
            ["flight_id"],
            flights_partition,
        )
        self.weather = MergeTable(
            spark,
            f"{base_dir}/weather",
            weather_schema,
            AIRPORT_DAY_KEYS,
            weather_partition,
        )

    @classmethod
    def create(
        cls,
        flights_df: DataFrame,
        feed_df: DataFrame,
        base_dir: str,
        period: str = "day",
    ) -> "JoinedFlights":
        """Write the initial joined table, partitioned by ``period``, and its source weather table."""
        spark = flights_df.sparkSession
        weather_df = checkpoint(_deduplicate_weather(parse_weather_feed(feed_df)))
        joined_df = attach_weather(
            flights_df, Lookup.build(weather_df.drop("feed_id"), AIRPORT_DAY_KEYS)
        )
        layout = {
            "flights": joined_df.schema.jsonValue(),
            "weather": weather_df.schema.jsonValue(),
            "period": period,
        }
        write_json(spark, f"{base_dir}/layout.json", layout)
        store = cls(spark, base_dir)
        run_concurrently(
            spark,
            [
                lambda: store.flights.overwrite(joined_df),
                lambda: store.weather.overwrite(weather_df),
            ],
        )
        return store

    def refresh(self, feed_df: DataFrame) -> DataFrame:
        """Upsert new feed rows and return the flights whose weather changed, with the updated values.

        Only flight partitions with changed weather are read. The weather table is written last, so an
        interrupted refresh detects the same changes when it is retried.
        """
        incoming_df = checkpoint(_deduplicate_weather(parse_weather_feed(feed_df)))
        existing_df = self.weather.read(self.weather.partitions_of(incoming_df))
        measures = available_columns(existing_df, WEATHER_MEASURES)
        previous_df = existing_df.select(
            *AIRPORT_DAY_KEYS, F.struct("feed_id", *measures).alias("before")
        )
        is_newer = F.col("before").isNull() | (
            F.col("feed_id") > F.col("before.feed_id")
        )
        upserts_df = checkpoint(
            shuffle_join(incoming_df, previous_df, AIRPORT_DAY_KEYS, "left").where(
                is_newer
            )
        )
        revisions = upserts_df.where(
            _any_column_differs(measures, [f"before.{name}" for name in measures])
        )
        revisions = Lookup.build(revisions.drop("before"), AIRPORT_DAY_KEYS)

        revised_dates_df = revisions.frame.select(
            F.col("weather_date").alias("flight_date")
        )
        flights_df = self.flights.read(self.flights.partitions_of(revised_dates_df))
        for endpoint in ENDPOINT_PREFIXES:
            flights_df = _apply_weather_revisions(
                flights_df, revisions, endpoint, measures
            )
        changed_df = stage(
            flights_df.where(F.col("origin_changed") | F.col("dest_changed"))
        )
        self.flights.merge(changed_df)
        self.weather.merge(upserts_df)
        return changed_df


def _deduplicate_weather(weather_df: DataFrame) -> DataFrame:
    return keep_latest(weather_df, AIRPORT_DAY_KEYS, "feed_id")


def _any_column_differs(left_columns: list[str], right_columns: list[str]) -> Column:
    """Return a condition that is true if any pair of columns differs, using null-safe comparison."""
    return F.array(*left_columns) != F.array(*right_columns)


def _apply_weather_revisions(
    flights_df: DataFrame, revisions: Lookup, endpoint: str, measures: list[str]
) -> DataFrame:
    """Update one endpoint's weather columns with the revised values and flag changed rows in ``<endpoint>_changed``."""
    temp_names = {
        ENDPOINT_PREFIXES[endpoint] + name: f"_new_{name}" for name in measures
    }
    endpoint_revisions = revisions.view(
        {endpoint: "origin", "flight_date": "weather_date"},
        {"_revision": "feed_id", **dict(zip(temp_names.values(), measures))},
    )
    has_revision = F.col("_revision").isNotNull()
    updates = {
        name: F.when(has_revision, F.col(temp_name)).otherwise(F.col(name))
        for name, temp_name in temp_names.items()
    }
    updates[f"{endpoint}_changed"] = has_revision & _any_column_differs(
        list(temp_names), list(temp_names.values())
    )
    return (
        endpoint_revisions.attach(flights_df)
        .withColumns(updates)
        .drop("_revision", *temp_names.values())
    )
