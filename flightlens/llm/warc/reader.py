"""Read Zstandard-compressed WARC files. Each task streams whole archives and buffers a bounded batch of records."""

import struct
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from flightlens.llm.warc.records import (
    DICTIONARY_FRAME_MAGIC,
    InvalidRecordError,
    parse_record,
)
from flightlens.storage.files import require_path

RECORD_SCHEMA = (
    "archive string, offset bigint, record_id string, record_type string, date string, url string, "
    "refers_to string, payload_digest string, payload_bytes bigint, payload binary, error string"
)

_SKIPPABLE_FRAME_MAGIC_RANGE = range(0x184D2A50, 0x184D2A60)
_SKIPPABLE_HEADER_BYTES = 8
_READ_BYTES = 1 << 20
# Four compressed bytes can expand to 128 KiB, so decompress in small chunks to guard against decompression bombs.
_STEP_BYTES = 1 << 10
_BATCH_BYTES = 8 << 20
_ROW_OVERHEAD_BYTES = 1 << 10
_MAX_TASKS = 100_000


def list_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list the ``path`` of every ``.warc.zst`` file under a folder."""
    files = spark.read.format("binaryFile").options(
        recursiveFileLookup=True, pathGlobFilter="*.warc.zst"
    )
    return files.load(require_path(spark, folder)).select("path")


def read_archives(
    archives: DataFrame,
    strict: bool = True,
    payloads: bool = True,
    max_record_bytes: int = 1 << 30,
) -> DataFrame:
    """Read the archives in the ``path`` column into one ``RECORD_SCHEMA`` row per record.

    ``offset`` is the byte offset of the record's frame. A corrupt or oversized frame or an invalid record fails the
    job with the archive path and offset. With ``strict=False`` it instead yields a row with only its location and
    ``error``, and reading resumes at the next frame. With ``payloads=False`` payloads are validated but not returned.
    Empty archives and null paths yield no rows, paths are deduplicated, and other columns are ignored.
    """
    schema = to_arrow_schema(StructType.fromDDL(RECORD_SCHEMA))

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for path in (path for batch in batches for path in batch["path"].to_pylist()):
            for row in _iter_archive_rows(path, max_record_bytes):
                if strict and "error" in row:
                    raise InvalidRecordError(
                        f"{path}, offset {row['offset']}: {row['error']}"
                    )
                rows.append(row if payloads else row | {"payload": None})
                buffered_bytes += _ROW_OVERHEAD_BYTES + len(
                    rows[-1].get("payload") or b""
                )
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    paths = archives.select("path").dropna().distinct()
    return paths.repartition(min(max(paths.count(), 1), _MAX_TASKS)).mapInArrow(
        read_partition, RECORD_SCHEMA
    )


def resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    """Resolve a Spark-style path, which is not percent-encoded, to an Arrow filesystem and the path within it."""
    scheme, separator, rest = path.partition(":/")
    if not separator or scheme == "file":
        return FileSystem.from_uri("/" + (rest if separator else path).lstrip("/"))
    host, _, relative_path = rest.removeprefix("/").partition("/")
    filesystem, root = FileSystem.from_uri(f"{scheme.replace('s3a', 's3')}://{host}/")
    return filesystem, f"{root.rstrip('/')}/{relative_path}"


def _iter_archive_rows(path: str, max_record_bytes: int) -> Iterator[dict]:
    filesystem, fs_path = resolve_filesystem(path)
    with filesystem.open_input_file(fs_path) as file:
        reader = _FrameReader(file, max_record_bytes)
        while reader.peek(1):
            location = {"archive": path, "offset": reader.offset}
            try:
                if (content := reader.next()) is not None:
                    yield location | parse_record(content)._asdict()
            except InvalidRecordError as error:
                yield location | {"error": str(error)}


class _FrameReader:
    """A buffered cursor over an archive's Zstandard frames."""

    def __init__(self, file: BinaryIO, max_frame_bytes: int):
        self.offset = 0
        self._file, self._limit = file, max_frame_bytes
        self._buffer, self._buffer_start = b"", 0
        self._decompressor = zstandard.ZstdDecompressor()

    def peek(self, size: int) -> bytes:
        """Return up to ``size`` bytes without advancing the cursor."""
        start = self.offset - self._buffer_start
        if start < 0 or start + size > len(self._buffer):
            self._file.seek(self.offset)
            self._buffer, self._buffer_start, start = (
                self._file.read(max(size, _READ_BYTES)),
                self.offset,
                0,
            )
        return self._buffer[start : start + size]

    def next(self) -> bytes | None:
        """Return the next frame's content, or None if it is skippable. On error, seek to the next frame and raise."""
        start = self.offset
        try:
            magic, size = struct.unpack("<II", self.peek(_SKIPPABLE_HEADER_BYTES))
            if magic not in _SKIPPABLE_FRAME_MAGIC_RANGE:
                return self._decompress()
            self.offset += _SKIPPABLE_HEADER_BYTES
            if size > self._limit or len(self.peek(size)) < size:
                raise InvalidRecordError("skippable frame is cut off")
            if magic == DICTIONARY_FRAME_MAGIC:
                self._load_dictionary(size)
            self.offset = start + _SKIPPABLE_HEADER_BYTES + size
            return None
        except (InvalidRecordError, zstandard.ZstdError, struct.error) as error:
            self._find_frame(start + 1)
            raise InvalidRecordError(f"damaged frame: {error}") from error

    def _load_dictionary(self, size: int) -> None:
        self._decompressor = zstandard.ZstdDecompressor()
        content = self.peek(size)
        if content.startswith(zstandard.FRAME_HEADER):
            content = self._decompress()
        self._decompressor = zstandard.ZstdDecompressor(
            zstandard.ZstdCompressionDict(content)
        )

    def _decompress(self) -> bytes:
        frame = self._decompressor.decompressobj()
        content = bytearray()
        while not frame.eof:
            if not (chunk := self.peek(_STEP_BYTES)):
                raise InvalidRecordError("the archive ends inside it")
            content += frame.decompress(chunk)
            self.offset += len(chunk) - len(frame.unused_data)
            if len(content) > self._limit:
                raise InvalidRecordError(f"it holds more than {self._limit} bytes")
        return bytes(content)

    def _find_frame(self, offset: int) -> None:
        self.offset = offset
        while (
            index := (lookahead := self.peek(_READ_BYTES)).find(zstandard.FRAME_HEADER)
        ) < 0:
            if len(lookahead) < _READ_BYTES:
                index = len(lookahead)
                break
            self.offset += _READ_BYTES - len(zstandard.FRAME_HEADER)
        self.offset += index
