"""Serialize WARC 1.1 records (ISO 28500) and recover valid records from corrupt archives."""

import base64
import gzip
import hashlib
import re
import zlib
from collections.abc import Iterator, Mapping
from typing import NamedTuple

# Padding that any gzip reader skips. This parser treats it as part of the preceding member.
EMPTY_GZIP_MEMBER = gzip.compress(b"", mtime=0)

_BLANK_LINE = b"\r\n\r\n"
_GZIP_MAGIC = b"\x1f\x8b\x08"
_VERSION_LINE = re.compile(rb"WARC/1\.[01]\r\n")
_RESYNC_PATTERN = re.compile(re.escape(_GZIP_MAGIC) + b"|" + _VERSION_LINE.pattern)
_FIELD = re.compile(r"([\w!#$%&'*+.^`|~-]+):(.*)", re.ASCII)
_REQUIRED_FIELDS = {"warc-type", "warc-record-id", "warc-date", "content-length"}
_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")
_INFLATE_CHUNK_SIZE = 1 << 14


class Record(NamedTuple):
    """A valid WARC record. Field names are lowercase, and `payload` is the content block without HTTP headers."""

    fields: dict[str, str]
    http_head: bytes
    payload: bytes


class Span(NamedTuple):
    """A byte range in an archive, with either its parsed `record` or the `problem` that made it unreadable."""

    offset: int
    length: int
    record: Record | None = None
    problem: str | None = None


class CorruptRecordError(Exception):
    """Raised when a record fails validation. The argument identifies the failed check."""


def sha1_base32(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def format_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record, adding the length and digest of its block. Fields set to None are omitted."""
    fields = {
        **fields,
        "WARC-Block-Digest": f"sha1:{sha1_base32(block)}",
        "Content-Length": len(block),
    }
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    return b"".join(["\r\n".join(lines).encode(), _BLANK_LINE, block, _BLANK_LINE])


def to_gzip_member(data: bytes) -> bytes:
    """Compress `data` into a single deterministic gzip member."""
    return gzip.compress(data, compresslevel=6, mtime=0)


def salvage(archive: bytes) -> Iterator[Span]:
    """Yield spans covering the whole archive in order: valid records and the corrupt ranges between them.

    After an error, parsing resumes at the next gzip member or version line that passes validation. The search
    starts one byte into the corrupt record, since its declared length may be wrong. As a result, a complete record
    embedded in a corrupt record's payload is also recovered. Each corrupt range reports its first error.
    Spans inside a gzip member use that member's offset and length.
    """
    position, corrupt_span = 0, None
    while position < len(archive):
        try:
            spans = _read_spans_at(archive, position)
        except CorruptRecordError as error:
            corrupt_span = corrupt_span or Span(position, 0, problem=str(error))
            resync_match = _RESYNC_PATTERN.search(archive, position + 1)
            position = resync_match.start() if resync_match else len(archive)
            continue
        if corrupt_span:
            yield corrupt_span._replace(length=position - corrupt_span.offset)
        yield from spans
        position = position + spans[0].length
        corrupt_span = None
    if corrupt_span:
        yield corrupt_span._replace(length=position - corrupt_span.offset)


def _read_spans_at(archive: bytes, start: int) -> list[Span]:
    if not archive.startswith(_GZIP_MAGIC, start):
        record, end = _parse_record(archive, start)
        return [Span(start, end - start, record)]
    content, end = _inflate(archive, start)
    if not _VERSION_LINE.match(content):
        raise CorruptRecordError("no_version_line")
    if archive.startswith(EMPTY_GZIP_MEMBER, end):
        end += len(EMPTY_GZIP_MEMBER)
    return [
        span._replace(offset=start, length=end - start) for span in salvage(content)
    ]


def _inflate(archive: bytes, start: int) -> tuple[bytes, int]:
    """Decompress one gzip member and return its content and end offset. zlib verifies the CRC and length."""
    decompressor = zlib.decompressobj(wbits=31)
    parts = []
    position = start
    while not decompressor.eof:
        chunk = archive[position : position + _INFLATE_CHUNK_SIZE]
        if not chunk:
            raise CorruptRecordError("truncated")
        try:
            parts.append(decompressor.decompress(chunk))
        except zlib.error:
            raise CorruptRecordError("bad_member") from None
        position += len(chunk)
    return b"".join(parts), position - len(decompressor.unused_data)


def _parse_record(data: bytes, start: int) -> tuple[Record, int]:
    version_match = _VERSION_LINE.match(data, start)
    if not version_match:
        raise CorruptRecordError("no_version_line")
    header_end = data.find(_BLANK_LINE, start)
    if header_end < 0:
        raise CorruptRecordError("truncated")
    fields = _parse_fields(data[version_match.end() : header_end])
    block_start = header_end + len(_BLANK_LINE)
    block_end = block_start + int(fields["content-length"])
    if not data.startswith(_BLANK_LINE, block_end):
        raise CorruptRecordError(
            "truncated" if block_end + len(_BLANK_LINE) > len(data) else "bad_length"
        )
    http_headers = b""
    payload = data[block_start:block_end]
    _check_digest(fields.get("warc-block-digest", ""), payload)
    if fields.get("content-type", "").startswith("application/http"):
        http_headers, _, payload = payload.partition(_BLANK_LINE)
    if fields["warc-type"] != "revisit" and "warc-truncated" not in fields:
        _check_digest(fields.get("warc-payload-digest", ""), payload)
    return Record(fields, http_headers, payload), block_end + len(_BLANK_LINE)


def _parse_fields(header: bytes) -> dict[str, str]:
    unfolded = re.sub(r"\r\n[ \t]+", " ", header.decode(errors="replace"))
    matches = [_FIELD.fullmatch(line) for line in unfolded.split("\r\n")]
    fields = {match[1].lower(): match[2].strip(" \t") for match in matches if match}
    # A truncated header runs into the next record's header, which shows up as duplicate required fields.
    required_matches = [
        match for match in matches if match and match[1].lower() in _REQUIRED_FIELDS
    ]
    is_valid = (
        all(matches)
        and _REQUIRED_FIELDS <= fields.keys()
        and len(required_matches) == len(_REQUIRED_FIELDS)
    )
    if not is_valid or not re.fullmatch("[0-9]{1,18}", fields["content-length"]):
        raise CorruptRecordError("bad_header")
    return fields


def _check_digest(expected_digest: str, data: bytes) -> None:
    """Verify a base32 or hex digest, skipping the check if it is missing or uses an unknown algorithm."""
    algorithm, _, value = expected_digest.lower().partition(":")
    if algorithm in _DIGEST_ALGORITHMS:
        digest = hashlib.new(algorithm, data).digest()
        if value.rstrip("=") not in (
            digest.hex(),
            base64.b32encode(digest).decode().lower().rstrip("="),
        ):
            raise CorruptRecordError("bad_digest")
