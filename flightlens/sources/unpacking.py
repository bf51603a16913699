"""Unpack a table of archived file lines into its original directory tree."""

import hashlib
import re
from collections.abc import Callable, Iterator
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlens.primitives.lookup import Lookup
from flightlens.session import get_skew_threshold
from flightlens.sources.extracts import has_visible_text, is_csv_line
from flightlens.storage.files import to_arrow_uri, make_folder
from flightlens.storage.workspace import create_scratch_path

_UNSAFE_CHARACTERS = r"[\x00-\x1f%:\\*?\[\]{}]"
_MAX_NAME_LENGTH = 240

Batches = Iterator[pa.RecordBatch]


def unpack_archive(
    archive_df: DataFrame, max_part_bytes: int = 128 * 1024 * 1024
) -> str:
    """Write the archived lines to their original paths under a new scratch directory, and return that directory.

    Each file becomes a directory of the same name, with part files of up to roughly ``max_part_bytes`` that each
    start with the header. The executors stream the lines to storage. Names are sanitized only if they could allow
    path traversal, be hidden from Spark, be parsed as a glob pattern or exceed the length limit.
    """
    spark = archive_df.sparkSession
    root = make_folder(spark, create_scratch_path(spark))
    csv_line_no = F.when(is_csv_line(), F.col("line_no"))
    headers_df = archive_df.groupBy("file_path").agg(
        F.min(csv_line_no).alias("header_line"),
        F.min_by("line_text", csv_line_no).alias("header_text"),
    )

    # Spark's CSV reader skips tab-only lines as blank, so quote them to preserve them as single-field records.
    text = F.col("line_text")
    escaped_text = F.when(
        is_csv_line() & ~has_visible_text(), F.format_string('"%s"', text)
    ).otherwise(text)
    chunk_id = F.floor(F.col("line_no") / get_skew_threshold(spark))
    lines_df = archive_df.select(
        "file_path",
        chunk_id.alias("stretch"),
        "line_no",
        escaped_text.alias("line_text"),
    )
    partitioned_df = (
        Lookup.build(headers_df, ["file_path"])
        .attach(lines_df)
        .repartition("file_path", "stretch")
    )
    writer = _make_file_writer(to_arrow_uri(spark, root), max_part_bytes)
    paths_df = partitioned_df.sortWithinPartitions("file_path", "line_no").mapInArrow(
        writer, "path string"
    )
    paths_df.write.format("noop").mode("append").save()
    return root


def _make_file_writer(
    root_uri: str, max_part_bytes: int
) -> Callable[[Batches], Batches]:
    """Build the function that writes a partition's sorted lines. Executors can run it without this package."""

    def sanitize_name(name: str) -> str:
        escaped = re.sub(
            _UNSAFE_CHARACTERS, lambda match: f"%{ord(match[0]):02X}", name
        )
        if len(escaped.encode()) > _MAX_NAME_LENGTH:
            escaped = f"{escaped[:24]}%-{hashlib.sha256(name.encode()).hexdigest()}{escaped[-16:]}"
        return f"%{escaped}" if escaped[:1] in ("", ".", "_") else escaped

    def write_part(first_line: dict, remaining_lines: Iterator[dict]) -> str:
        filesystem, base_path = FileSystem.from_uri(root_uri)
        folder = "/".join(
            [base_path, *map(sanitize_name, first_line["file_path"].split("/"))]
        )
        path = f"{folder}/part-{first_line['line_no']:012}{'.csv' if first_line['file_path'].endswith('.csv') else ''}"
        filesystem.create_dir(folder)
        # Write to a temporary name that readers ignore, so a failed task never exposes a partial file.
        temp_path = f"{folder}/attempt-{TaskContext.get().taskAttemptId()}"
        bytes_written = 0
        with filesystem.open_output_stream(temp_path, buffer_size=1 << 20) as stream:
            if (
                first_line["header_text"] is not None
                and first_line["line_no"] > first_line["header_line"]
            ):
                stream.write(f"{first_line['header_text']}\n".encode())
            for line in chain([first_line], remaining_lines):
                bytes_written += stream.write(f"{line['line_text']}\n".encode())
                if bytes_written >= max_part_bytes:
                    break
        filesystem.move(temp_path, path)
        return path

    def write_partition(batches: Batches) -> Batches:
        slices = (
            batch[start : start + 1000]
            for batch in batches
            for start in range(0, len(batch), 1000)
        )
        lines = chain.from_iterable(rows.to_pylist() for rows in slices)
        for _, chunk in groupby(lines, itemgetter("file_path", "stretch")):
            yield pa.record_batch(
                {"path": [write_part(first_line, chunk) for first_line in chunk]}
            )

    return write_partition
