"""Tests for reading and writing WARC archives. The corrupt archives are synthetic."""

import struct
from collections import Counter

import pytest
import zstandard
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from flightlens.llm.warc.reader import list_archives, read_archives
from flightlens.llm.warc.records import (
    DICTIONARY_FRAME_MAGIC,
    InvalidRecordError,
    parse_record,
)
from flightlens.llm.warc.writer import extract_page_id, write_archives
from flightlens.storage.formats import create_small_table
from tests.llm.corpora import EDGE_CASE_TEXTS, generate_random_text

PAGES_SCHEMA = "page_id bigint, url string, html string"
SAMPLE_WARC_RECORD = (
    b"WARC/1.0\r\nwarc-type: resource\r\nWARC-Record-ID: <urn:x:1>\r\nWARC-Date: 2020-01-01T00:00:00Z\r\n"
    b"WARC-Block-Digest:\r\n sha1:VL2MMHO4YXUKFWV63YHTWSBM3GXKSQ2N\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n"
)


@pytest.mark.parametrize(
    "old, new, problem",
    [
        (b"WARC/1.0", b"HTTP/1.0", "version"),
        (b"WARC-Date", b"Date", "warc-date"),
        (b"warc-type:", b"warc-type", "without a name"),
        (b"Length: 5", b"Length: 4", "Content-Length"),
        (b"Length: 5", b"Length: -5", "Content-Length"),
        (b"hello\r\n\r\n", b"hello....", "Content-Length"),
        (b"hello", b"jello", "digest"),
    ],
)
def test_parse_record_rejects_invalid_records(old, new, problem):
    assert parse_record(SAMPLE_WARC_RECORD).payload == b"hello"
    with pytest.raises(InvalidRecordError, match=problem):
        parse_record(SAMPLE_WARC_RECORD.replace(old, new))


def test_pages_round_trip_through_dictionary_compressed_archives(spark, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS[1:],
        SAMPLE_WARC_RECORD.decode(),
        *(generate_random_text(600, seed) for seed in range(1, 900)),
    ]
    pages_df = create_small_table(
        spark,
        [(n, f"http://example.org/{n} \r\n", text) for n, text in enumerate(texts)],
        PAGES_SCHEMA,
    )
    archives_df = write_archives(
        pages_df.coalesce(1).withColumn("payload", F.lit(1)),
        str(tmp_path / "a %20b"),
        0,
        500_000,
    )
    files = list((tmp_path / "a %20b").glob("*.warc.zst"))
    assert len(files) > 2 and all(
        file.read_bytes()[:4] == struct.pack("<I", DICTIONARY_FRAME_MAGIC)
        for file in files
    )
    for paths_df in (archives_df, list_archives(spark, str(tmp_path))):
        rows = (
            read_archives(paths_df)
            .select(extract_page_id(F.col("record_id")), "url", "payload")
            .collect()
        )
        assert sorted(rows) == [
            (n, f"http://example.org/{n}%20%0D%0A", text.encode())
            for n, text in enumerate(texts)
        ]


@pytest.mark.parametrize("least, of_empty", [(0, 5), (1, None)])
def test_duplicate_payloads_refer_to_max_page_id(
    spark, tmp_path, least, of_empty, either_plan
):
    rows = [
        (1, "u", "é"),
        (1, "u", "é"),
        (3, None, "é"),
        (None, "u", "é"),
        (4, "u", None),
        (5, "u", ""),
        (6, "u", "b"),
    ]
    records_df = read_archives(
        write_archives(
            create_small_table(spark, rows, PAGES_SCHEMA), str(tmp_path), least
        )
    )
    actual_df = records_df.select(
        extract_page_id(F.col("record_id")),
        extract_page_id(F.col("refers_to")),
        "payload_bytes",
    )
    expected = [
        (1, 3, 2),
        (1, 3, 2),
        (3, None, 2),
        (None, None, 2),
        (4, of_empty, 0),
        (5, None, 0),
        (6, None, 1),
    ]
    assert Counter(map(tuple, actual_df.collect())) == Counter(expected)


def test_reader_recovers_from_corrupt_frames_unless_strict(spark, tmp_path):
    dictionary = zstandard.ZstdCompressionDict(SAMPLE_WARC_RECORD * 2)
    frame = zstandard.ZstdCompressor(
        dict_data=dictionary, write_checksum=True
    ).compress(SAMPLE_WARC_RECORD)
    dictionary_frame = (
        struct.pack("<II", DICTIONARY_FRAME_MAGIC, 2 * len(SAMPLE_WARC_RECORD))
        + SAMPLE_WARC_RECORD * 2
    )
    skippable_frame = struct.pack("<II", 0x184D2A50, 3) + b"abc"
    corrupt_frame = frame[:-1] + bytes([frame[-1] ^ 1])
    (tmp_path / "a.warc.zst").write_bytes(
        dictionary_frame + frame + skippable_frame + corrupt_frame + frame + frame[:-6]
    )
    (tmp_path / "bomb.warc.zst").write_bytes(zstandard.compress(bytes(10**7)))
    (tmp_path / "empty.warc.zst").write_bytes(b"")
    paths_df = create_small_table(
        spark,
        [(str(file),) for file in tmp_path.iterdir()] * 2 + [(None,)],
        "path string",
    )
    rows = sorted(
        read_archives(paths_df, strict=False, max_record_bytes=10**6).collect()
    )
    assert [(row.payload, row.error is None) for row in rows] == [
        (b"hello", True),
        (None, False),
    ] * 2 + [(None, False)]
    assert rows[1].offset == len(dictionary_frame + frame + skippable_frame)
    with pytest.raises(PythonException, match="offset"):
        read_archives(paths_df).collect()


def test_empty_input_produces_no_records(spark, tmp_path):
    assert (
        read_archives(
            write_archives(create_small_table(spark, [], PAGES_SCHEMA), str(tmp_path))
        ).count()
        == 0
    )
