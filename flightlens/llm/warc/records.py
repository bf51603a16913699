"""Serialize, parse and validate individual WARC records."""

import base64
import hashlib
from collections.abc import Mapping
from typing import NamedTuple

# Magic number of the skippable frame that holds an archive's compression dictionary.
DICTIONARY_FRAME_MAGIC = 0x184D2A5D

_SUPPORTED_VERSIONS = (b"WARC/1.0", b"WARC/1.1")
_MANDATORY_HEADERS = ("warc-type", "warc-record-id", "warc-date", "content-length")
_DIGEST_ALGORITHMS = ("sha1", "sha256", "sha512", "md5")
_BLANK_LINE = b"\r\n\r\n"


class InvalidRecordError(ValueError):
    """Raised for a malformed frame or WARC record."""


class WarcRecord(NamedTuple):
    """A parsed WARC record. A revisit record has no ``payload``; its size and digest describe the original payload."""

    record_id: str
    record_type: str
    date: str
    url: str | None
    refers_to: str | None
    payload_digest: str | None
    payload_bytes: int | None
    payload: bytes | None


def format_sha1_digest(payload: bytes) -> str:
    """Return the payload's SHA-1 digest in WARC header format (``sha1:<base32>``)."""
    return "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()


def build_record(headers: Mapping[str, str], block: bytes) -> bytes:
    """Serialize a record from its headers and content block, adding ``Content-Length``."""
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in headers.items()),
        f"Content-Length: {len(block)}",
    ]
    return "\r\n".join(lines).encode() + _BLANK_LINE + block + _BLANK_LINE


def parse_record(raw: bytes) -> WarcRecord:
    """Parse exactly one record, validating its version, mandatory headers, length, terminator and digests."""
    head, _, body = raw.partition(_BLANK_LINE)
    version, *lines = head.split(b"\r\n")
    if version not in _SUPPORTED_VERSIONS:
        raise InvalidRecordError(f"unknown version {version[:20]!r}")
    if any(b":" not in line and not line.startswith((b" ", b"\t")) for line in lines):
        raise InvalidRecordError("header line without a name")
    headers = _parse_headers(lines)
    if missing := [name for name in _MANDATORY_HEADERS if not headers.get(name)]:
        raise InvalidRecordError(f"missing header {', '.join(missing)}")
    if _parse_content_length(headers) != len(body) - len(
        _BLANK_LINE
    ) or not body.endswith(_BLANK_LINE):
        raise InvalidRecordError(
            f"Content-Length {headers['content-length'][:20]} does not match the frame"
        )
    payload = block = body[: -len(_BLANK_LINE)]
    http_headers: dict[str, str] = {}
    if headers.get("content-type", "").startswith("application/http"):
        http_head, _, payload = block.partition(_BLANK_LINE)
        http_headers = _parse_headers(http_head.split(b"\r\n")[1:])
    is_revisit = headers["warc-type"] == "revisit"
    digest = headers.get("warc-payload-digest")
    _check_digest(headers.get("warc-block-digest"), block)
    if not is_revisit and "warc-truncated" not in headers:
        _check_digest(digest, payload)
    return WarcRecord(
        headers["warc-record-id"],
        headers["warc-type"],
        headers["warc-date"],
        headers.get("warc-target-uri"),
        headers.get("warc-refers-to"),
        digest,
        _parse_content_length(http_headers) if is_revisit else len(payload),
        None if is_revisit else payload,
    )


def _parse_headers(lines: list[bytes]) -> dict[str, str]:
    """Parse header lines into a dict keyed by lowercase name, unfolding indented continuation lines."""
    headers, name = {}, ""
    for line in (line.decode(errors="replace") for line in lines):
        if line.startswith((" ", "\t")) and name:
            headers[name] = f"{headers[name]} {line.strip()}".strip()
        else:
            name, _, value = line.partition(":")
            headers[name := name.strip().lower()] = value.strip()
    return headers


def _parse_content_length(headers: Mapping[str, str]) -> int | None:
    value = headers.get("content-length", "")
    return (
        int(value) if value.isascii() and value.isdigit() and len(value) < 19 else None
    )


def _check_digest(digest_header: str | None, content: bytes) -> None:
    algorithm, _, expected = (digest_header or "").lower().partition(":")
    if algorithm in _DIGEST_ALGORITHMS:
        actual = hashlib.new(algorithm, content).digest()
        if expected.rstrip("=") not in (
            actual.hex(),
            base64.b32encode(actual).decode().lower().rstrip("="),
        ):
            raise InvalidRecordError(f"{algorithm} digest does not match")
