from concurrent.futures import ThreadPoolExecutor
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest

from flightlens.errors import FlightlensError, MissingColumnError, MissingInputError
from flightlens.queries.weather import join_flight_weather
from flightlens.session import run_concurrently
from flightlens.sources.tables import read_table
from flightlens.storage.formats import (
    scan_csv,
    scan_parquet,
    create_small_table,
    write_csv,
    write_partitioned,
)
from flightlens.storage.merge_table import MergeTable, period_partition
from flightlens.storage.staging import stage
from flightlens.storage.workspace import scratch_scope, ensure_shared_folder
from tests.support import collect_column_by_id, rows

# Synthetic edge-case strings for the round-trip tests.
EDGE_CASE_STRINGS = [
    " padded ",
    'say "hi"',
    "a,b",
    "back\\slash\\",
    "two\nlines",
    "cr\rlf\r\n",
    "#hash",
    "é✈",
    '"',
    None,
]
EDGE_CASE_STRINGS += ["nul\x00inside", "\ufeffmark", "\t", "ends\r", "\n"]


def test_csv_round_trip_preserves_strings(spark, tmp_path):
    records = [(text, f"{i:02}") for i, text in enumerate(EDGE_CASE_STRINGS)]
    write_csv(
        create_small_table(spark, records, "text string, id string"), str(tmp_path)
    )
    assert (
        collect_column_by_id(
            scan_csv(spark, str(tmp_path), ["id", "text"], multiline=True), "text", "id"
        )
        == EDGE_CASE_STRINGS
    )
    with pytest.raises(MissingColumnError, match="absent"):
        scan_csv(spark, str(tmp_path), ["absent"])


def test_write_csv_splits_large_partition_into_multiple_files(spark, tmp_path):
    write_csv(spark.range(600_000, numPartitions=1), str(tmp_path))
    grouped_by_file = (
        scan_csv(spark, str(tmp_path), multiline=True)
        .selectExpr("input_file_name() AS part")
        .groupBy("part")
    )
    assert sorted(row["count"] for row in grouped_by_file.count().collect()) == [
        100_000,
        250_000,
        250_000,
    ]


def test_write_partitioned_preserves_partition_values_and_overwrites(spark, tmp_path):
    codes = [
        "AAA",
        "aaa",
        "AAA ",
        " ",
        "007",
        "7",
        "a/b=c%20",
        "é",
        "2020-01-01",
        "..",
        "",
        "é" * 300,
        "é" * 301,
        None,
    ]
    write_partitioned(
        create_small_table(spark, [(99, "stale")], "flight_id int, origin string"),
        str(tmp_path),
    )
    written_df = write_partitioned(
        create_small_table(spark, enumerate(codes), "flight_id int, origin string"),
        str(tmp_path),
    )
    assert collect_column_by_id(written_df, "origin") == codes
    assert len(list(tmp_path.glob("origin_key=*"))) == len(codes)


def test_missing_input_error_includes_input_name(spark, tmp_path):
    with pytest.raises(MissingInputError, match="weather_feed"):
        read_table(spark, str(tmp_path), "weather_feed")
    with pytest.raises(MissingInputError, match="nowhere"):
        scan_parquet(spark, f"{tmp_path}/nowhere")


def test_reads_plain_csv_files_as_input_tables(spark, tmp_path):
    record = "2020-01-05,AAA,BBB,20\n"
    (tmp_path / "flights_raw.csv").write_text(
        "FlightDate,Origin,Dest,ArrDelayMinutes\n" + record * 2
    )
    (tmp_path / "weather_feed.csv").write_text(
        "date,tavg,Origin\n2020-01-05,9,BBB\n2020-01-05,2,BBB\n"
    )
    joined_df = join_flight_weather(spark, str(tmp_path))
    assert rows(joined_df, "flight_id", "delayed", "tavg", "dest_tavg") == [
        (0, 1, None, 2.0),
        (1, 1, None, 2.0),
    ]


def test_cluster_requires_checkpoint_dir():
    sc = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(FlightlensError, match="spark.checkpoint.dir"):
        ensure_shared_folder(SimpleNamespace(sparkContext=sc, conf={}))


def test_scratch_scope_removes_only_its_own_tables(spark):
    def create_scratch_file():
        return Path(stage(spark.range(1)).inputFiles()[0].removeprefix("file://"))

    existing_file = create_scratch_file()
    with scratch_scope(spark), ThreadPoolExecutor() as other_job_pool:
        scoped_files = [
            create_scratch_file(),
            *run_concurrently(spark, [create_scratch_file]),
        ]
        other_job_file = other_job_pool.submit(create_scratch_file).result()
        assert all(
            path.exists()
            and path.is_relative_to(ensure_shared_folder(spark).removeprefix("file:"))
            for path in scoped_files
        )
    assert existing_file.exists() and other_job_file.exists()
    assert not any(path.exists() for path in scoped_files)


class TestMergeTable:
    MONDAY, TUESDAY = date(2020, 1, 6), date(2020, 1, 7)

    @pytest.fixture
    def stored(self, spark, tmp_path):
        initial_df = self.frame(
            spark,
            (1, self.MONDAY, "old"),
            (2, self.TUESDAY, "old"),
            (3, self.TUESDAY, "old"),
        )
        table = MergeTable(
            spark,
            f"{tmp_path}/table",
            initial_df.schema,
            ["id"],
            period_partition("day"),
        )
        table.merge(initial_df)
        return table

    @staticmethod
    def frame(spark, *records):
        return create_small_table(spark, records, "id int, day date, value string")

    def test_merge_rewrites_only_affected_partitions_once(
        self, spark, stored, tmp_path
    ):
        mtimes_before = {
            path: path.stat().st_mtime_ns for path in tmp_path.rglob("*.parquet")
        }
        stored.merge(
            self.frame(
                spark,
                (2, self.TUESDAY, None),
                (4, self.TUESDAY, "new"),
                (5, None, "undated"),
            )
        )
        assert collect_column_by_id(stored.read(), "value", "id") == [
            "old",
            None,
            "old",
            "new",
            "undated",
        ]
        assert all(
            path.stat().st_mtime_ns == mtime for path, mtime in mtimes_before.items()
        )
        new_files = map(str, set(tmp_path.rglob("*.parquet")) - mtimes_before.keys())
        assert rows(spark.read.parquet(*new_files), "id") == [(2,), (3,), (4,), (5,)]

    def test_bucketing_splits_daily_partition(self, spark, tmp_path):
        day_df = self.frame(spark, *((i, self.MONDAY, "old") for i in range(100)))
        table = MergeTable(
            spark,
            str(tmp_path),
            day_df.schema,
            ["id"],
            period_partition("day", key="id", buckets=10),
        )
        table.overwrite(day_df)
        assert (
            table.read(table.merge(self.frame(spark, (7, self.MONDAY, "new")))).count()
            < 25
        )
        assert rows(table.read().groupBy("value").count()) == [("new", 1), ("old", 99)]

    def test_failed_commit_leaves_table_unchanged(self, spark, stored, monkeypatch):
        def failing_write_json(spark, path, content):
            Path(path).write_bytes(b"")
            raise ConnectionError

        updates_df = self.frame(spark, (2, self.TUESDAY, "new"))
        with monkeypatch.context() as patch, pytest.raises(ConnectionError):
            patch.setattr("flightlens.storage.commits.write_json", failing_write_json)
            stored.merge(updates_df)
        assert collect_column_by_id(stored.read(), "value", "id") == [
            "old",
            "old",
            "old",
        ]
        stored.merge(updates_df)
        assert collect_column_by_id(stored.read(), "value", "id") == [
            "old",
            "new",
            "old",
        ]
