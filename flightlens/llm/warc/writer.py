"""Write pages to Zstandard-compressed WARC files, deduplicating identical payloads with revisit records."""

import struct
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from itertools import chain
from string import punctuation
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightlens.llm.blocks import rows_of
from flightlens.llm.corpus import text_or_empty
from flightlens.llm.warc.reader import resolve_filesystem
from flightlens.llm.warc.records import (
    DICTIONARY_FRAME_MAGIC,
    build_record,
    format_sha1_digest,
)
from flightlens.primitives.lookup import Lookup
from flightlens.storage.files import make_folder, qualify_path
from flightlens.storage.formats import write_parquet

# Standard WARC profile for a revisit record whose payload is identical to an earlier record's.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_DICTIONARY_BYTES = 32 << 10
_TRAINING_BYTES = 1 << 20


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    archive_bytes: int = 128 << 20,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write one record per (``page_id``, ``url``, ``html``) row and return a manifest of ``path`` and ``records``.

    Among pages with identical payloads of at least ``min_revisit_bytes``, the one with the largest ID is written as a
    response and the others as revisit records that refer to it. Null HTML becomes an empty payload, and a null URL
    becomes ``about:blank``. A page without an ID is always a response, duplicate rows are each written, and other
    columns are ignored.

    The manifest is saved to ``folder/manifest``. It lists only archives from this run's successful task attempts, so
    read from the manifest instead of listing the folder.
    """
    spark = pages.sparkSession
    output_dir = qualify_path(spark, make_folder(spark, folder))
    date = (
        (captured_at or datetime.now())
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (
            _build_page_record(*row, date)
            for batch in batches
            for row in rows_of(batch)
        )
        while sample := _take_bytes(records, _TRAINING_BYTES):
            path = f"{output_dir}/{uuid.uuid4().hex}.warc.zst"
            yield pa.record_batch(
                {
                    "path": [path],
                    "records": [_write_archive(path, sample, records, archive_bytes)],
                }
            )

    manifest = _with_revisit_targets(pages, min_revisit_bytes).mapInArrow(
        write_partition, "path string, records bigint"
    )
    return write_parquet(manifest, f"{folder}/manifest")


def extract_page_id(record_id: Column) -> Column:
    """Extract the page ID from a record ID generated by ``write_archives``, or return null if it has none."""
    return F.regexp_extract(record_id, r"^<urn:page:(-?\d+)>$", 1).try_cast("bigint")


def _with_revisit_targets(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Add the ID and URL of the original response to each duplicate page; both are null for other pages."""
    payloads = pages.select(
        "page_id", "url", text_or_empty("html").cast("binary").alias("payload")
    )
    hashed = payloads.withColumn("content", F.unhex(F.sha2("payload", 256)))
    duplicates = (
        hashed.where((F.length("payload") >= min_bytes) & F.col("page_id").isNotNull())
        .groupBy("content")
        .agg(
            F.max(F.struct("page_id", "url")).alias("original"),
            F.count("*").alias("copies"),
        )
        .where(F.col("copies") > 1)
    )
    joined = Lookup.build(duplicates.drop("copies"), ["content"]).attach(hashed)
    original = F.when(F.col("original.page_id") != F.col("page_id"), F.col("original"))
    return joined.select(
        *payloads.columns,
        original["page_id"].alias("original_id"),
        original["url"].alias("original_url"),
    )


def _build_page_record(
    page_id: int | None,
    url: str | None,
    payload: bytes,
    original_id: int | None,
    original_url: str | None,
    date: str,
) -> bytes:
    http_head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": (
            f"<{uuid.uuid4().urn}>" if page_id is None else f"<urn:page:{page_id}>"
        ),
        "WARC-Date": date,
        "WARC-Target-URI": _escape_uri(url),
        "WARC-Payload-Digest": format_sha1_digest(payload),
        "Content-Type": "application/http; msgtype=response",
    }
    if original_id is None:
        return build_record(headers, http_head.encode() + payload)
    revisit_headers = {
        "WARC-Type": "revisit",
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": f"<urn:page:{original_id}>",
        "WARC-Refers-To-Target-URI": _escape_uri(original_url),
        "WARC-Refers-To-Date": date,
    }
    return build_record(headers | revisit_headers, http_head.encode())


def _escape_uri(url: str | None) -> str:
    """Percent-encode whitespace, control and non-ASCII characters so that the URL cannot break a header."""
    return quote(url or "about:blank", safe=punctuation)


def _take_bytes(records: Iterator[bytes], byte_budget: int) -> list[bytes]:
    batch = []
    while byte_budget > 0 and (record := next(records, None)):
        batch.append(record)
        byte_budget -= len(record)
    return batch


def _write_archive(
    path: str, sample: list[bytes], remaining_records: Iterator[bytes], byte_budget: int
) -> int:
    """Write one archive and return its record count.

    The archive holds a dictionary trained on ``sample``, the whole sample, and then records from
    ``remaining_records`` until ``byte_budget`` is used up.
    """
    try:
        dictionary = zstandard.train_dictionary(_DICTIONARY_BYTES, sample, k=256, d=8)
    except zstandard.ZstdError:
        # Too few records to train on. The format allows an archive without a dictionary.
        dictionary = None
    compressor = zstandard.ZstdCompressor(dict_data=dictionary, write_checksum=True)
    count = 0
    filesystem, fs_path = resolve_filesystem(path)
    with filesystem.open_output_stream(
        fs_path, compression=None, buffer_size=1 << 20
    ) as file:
        if dictionary:
            compressed_dict = zstandard.compress(dictionary.as_bytes())
            byte_budget -= file.write(
                struct.pack("<II", DICTIONARY_FRAME_MAGIC, len(compressed_dict))
                + compressed_dict
            )
        for count, record in enumerate(chain(sample, remaining_records), 1):
            byte_budget -= file.write(compressor.compress(record))
            if byte_budget <= 0 and count >= len(sample):
                break
    return count
