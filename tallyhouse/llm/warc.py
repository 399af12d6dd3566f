"""Write pages to WARC archives and read archives back, tolerating corruption.

I/O uses Spark's built-in data sources, so any file system that Spark supports will work, and a failed task
leaves no partial archive behind. Each task holds one archive in memory at a time.
"""

import base64
import logging
import re
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import any_value, col, count, make_valid_utf8, sha2
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.llm.batches import CHUNK_SIZE, limit_arrow_batch_size, sanitize_text
from tallyhouse.llm.warc_records import (
    EMPTY_GZIP_MEMBER,
    to_gzip_member,
    format_record,
    salvage,
)
from tallyhouse.operators.scale.skew import find_hot_keys, salted_join
from tallyhouse.runtime import spool
from tallyhouse.sources.files import FileSystem
from tallyhouse.sources.store import Store

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_INVALID_URI_CHARS = re.compile(r"[\x00-\x20\x7f]")
# Hadoop would otherwise reject a corrupt local file based on its sidecar checksum, before any records are recovered.
_WITHOUT_LOCAL_CHECKSUMS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}
_SPAN_SCHEMA = (
    "archive string, offset long, length long, problem string, fields map<string, string>, http_head string, "
    "payload binary"
)


def plan_records(pages: DataFrame, min_revisit_bytes: int = 0) -> DataFrame:
    """Plan payload deduplication, returning `page_id`, `url`, `payload`, its `sha1` and `refers_to`.

    Among pages with identical payloads of at least `min_revisit_bytes`, rows with the largest `page_id` are stored
    in full and the rest refer to that id. Null ids sort lowest.
    """
    payloads_df = pages.select(
        "page_id",
        make_valid_utf8("url").alias("url"),
        sanitize_text("html").cast("binary").alias("payload"),
    )
    # Deduplicate on SHA-256, because SHA-1 collisions can be crafted.
    hashed_df = payloads_df.withColumn("content", sha2("payload", 256))
    duplicates = hashed_df.where(F.length("payload") >= min_revisit_bytes).groupBy(
        "content"
    )
    duplicates = duplicates.agg(
        F.max("page_id").alias("stored"), count("*").alias("pages")
    )
    duplicates = spool(duplicates.where("pages > 1"), "shared-payloads")
    hot_keys = find_hot_keys(duplicates, ["content"], col("pages"))
    return salted_join(hashed_df, duplicates, ["content"], "left", hot_keys).selectExpr(
        "page_id",
        "url",
        "payload",
        "sha1(payload) AS sha1",
        "if(page_id <=> stored, NULL, stored) AS refers_to",
    )


def write_archives(
    pages: DataFrame,
    output_dir: str,
    captured_at: datetime,
    min_revisit_bytes: int = 0,
    records_per_archive: int = 10_000,
) -> None:
    """Write one record per page to `.warc.gz` files in a new directory, with one gzip member per record.

    The payload is `html` encoded as UTF-8, or empty if null. Pages that `plan_records` marks as duplicates become
    `revisit` records and the rest `response` records. The header field for a null id or URL is omitted, and
    whitespace and control characters in URLs are percent-encoded.
    """
    warc_date = captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def serialize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lines = [
                _strip_trailing_null_byte(
                    to_gzip_member(_format_page_record(warc_date, **page))
                )
                for page in batch.to_pylist()
            ]
            yield pa.record_batch({"line": pa.array(lines, pa.binary())})

    limit_arrow_batch_size(pages.sparkSession)
    serialized_df = plan_records(pages, min_revisit_bytes).mapInArrow(
        serialize_batches, "line binary"
    )
    writer = serialized_df.selectExpr("string(line)").write.option(
        "maxRecordsPerFile", records_per_archive
    )
    writer.text(output_dir, compression="none", lineSep="\0")
    FileSystem(pages.sparkSession, output_dir).change_suffix(
        output_dir, ".txt", ".warc.gz"
    )


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read the plain or gzipped archives at `path`, returning one row per valid record or corrupt byte range.

    `archive`, `offset` and `length` locate a row's bytes. A corrupt range has `problem` set and all later columns
    null, and is also logged on the executor. A revisit has an empty `payload`; its `payload_bytes` and
    `payload_digest` describe the referenced payload. Empty files and directories produce no rows.
    """
    schema = StructType.fromDDL(_SPAN_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive_path, content in zip(batch["path"], batch["content"]):
                for rows in _iter_salvaged_rows(archive_path.as_py(), content.as_py()):
                    yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    limit_arrow_batch_size(spark)
    files_df = spark.read.load(path, "binaryFile", **_WITHOUT_LOCAL_CHECKSUMS).select(
        "path", "content"
    )
    content_length_expr = r"try_cast(regexp_extract(http_head, '(?im)^content-length: *([0-9]+)') AS long)"
    return files_df.mapInArrow(parse_batches, schema).selectExpr(
        "archive",
        "offset",
        "length",
        "problem",
        "fields['warc-type'] AS record_type",
        "fields['warc-record-id'] AS record_id",
        "fields['warc-refers-to'] AS refers_to_record",
        "try_cast(fields['page-id'] AS long) AS page_id",
        "try_cast(fields['refers-to-page-id'] AS long) AS refers_to",
        "fields['warc-target-uri'] AS url",
        "try_cast(fields['warc-date'] AS timestamp) AS captured_at",
        f"if(fields['warc-type'] = 'revisit', {content_length_expr}, length(payload)) AS payload_bytes",
        "substring_index(fields['warc-payload-digest'], ':', -1) AS payload_digest",
        "fields",
        "http_head",
        "payload",
    )


def salvage_archives(spark: SparkSession, path: str, output_dir: str) -> Store:
    """Read archives once and write valid rows to `records` and corrupt ranges to `quarantine` in a single commit."""
    spans_df = spool(read_archives(spark, path), "archive-spans")
    corrupt_df = spans_df.where("problem IS NOT NULL").select(
        "archive", "offset", "length", "problem"
    )
    store = Store(spark, output_dir)
    store.commit(
        {
            "records": spans_df.where("problem IS NULL").drop("problem"),
            "quarantine": corrupt_df,
        }
    )
    return store


def restore_pages(records: DataFrame) -> DataFrame:
    """Rebuild `page_id`, `url` and `html` from responses and revisits. `html` is null if the response is missing."""
    responses_df = records.where("record_type = 'response'")
    revisits_df = records.where("record_type = 'revisit'").select(
        "page_id", "url", "payload_digest"
    )
    payloads_df = responses_df.groupBy("payload_digest").agg(
        any_value("payload").alias("payload")
    )
    pages = responses_df.unionByName(
        salted_join(revisits_df, payloads_df, ["payload_digest"], "left"), True
    )
    return pages.selectExpr(
        "page_id", "url", "make_valid_utf8(string(payload)) AS html"
    )


def _format_page_record(
    warc_date: str,
    page_id: int | None,
    url: str | None,
    payload: bytes,
    sha1: str,
    refers_to: int | None,
) -> bytes:
    def make_record_id(record_page_id: int | None) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{warc_date}/{record_page_id}/{sha1}').urn}>"

    http_headers = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(payload)
    )
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": make_record_id(page_id),
        "WARC-Date": warc_date,
        "WARC-Target-URI": url
        and _INVALID_URI_CHARS.sub(lambda match: quote(match[0]), url),
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(bytes.fromhex(sha1)).decode()}",
        "Page-ID": page_id,
        "Content-Type": "application/http;msgtype=response",
    }
    if refers_to is None:
        return format_record(fields, http_headers + payload)
    revisit_fields = {
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": make_record_id(refers_to),
        "Refers-To-Page-ID": refers_to,
    }
    return format_record(fields | revisit_fields, http_headers)


def _strip_trailing_null_byte(member: bytes) -> bytes:
    """Strip the trailing null byte, which Spark's text writer adds back as the line separator.

    A gzip member ends with the most significant byte of its uncompressed size. That byte is nonzero from 16 MiB
    up, in which case an empty member is appended as padding first.
    """
    return (member + EMPTY_GZIP_MEMBER if member[-1] else member)[:-1]


def _iter_salvaged_rows(archive_path: str, content: bytes) -> Iterator[list[dict]]:
    """Yield an archive's rows in batches of roughly `CHUNK_SIZE` bytes."""
    rows, batch_bytes = [], 0
    for offset, length, record, problem in salvage(content):
        row = {
            "archive": archive_path,
            "offset": offset,
            "length": length,
            "problem": problem,
        }
        if record:
            row.update(
                fields=record.fields,
                http_head=record.http_head.decode("latin-1"),
                payload=record.payload,
            )
            batch_bytes += len(record.payload)
        else:
            logging.getLogger(__name__).warning(
                "Quarantined %d bytes at %d of %s: %s",
                length,
                offset,
                archive_path,
                problem,
            )
        rows.append(row)
        batch_bytes += length
        if batch_bytes >= CHUNK_SIZE:
            yield rows
            rows, batch_bytes = [], 0
    yield rows
