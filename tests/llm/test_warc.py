"""Tests for WARC round trips and recovery of intact records from corrupted archives. All corruption is synthetic."""

import gzip
from random import Random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tallyhouse.llm import warc
from tallyhouse.llm.warc_records import (
    to_gzip_member,
    format_record,
    salvage,
    sha1_base32,
)
from tests.helpers import at, to_sorted_tuples
from tests.llm.corpus import table

PAGES_SCHEMA = "page_id long, url string, html string"


def record(record_id: int, block: bytes | None = None) -> bytes:
    fields = {
        "WARC-Type": "resource",
        "WARC-Record-ID": record_id,
        "WARC-Date": "2025-03-01T00:00:00Z",
    }
    return format_record(
        fields, Random(record_id).randbytes(90) if block is None else block
    )


def summarize_archive(archive: bytes) -> list[int | str]:
    """Return the record ID or error code of each span, asserting that the spans cover the whole archive."""
    spans = list(salvage(archive))
    byte_ranges = sorted({(span.offset, span.offset + span.length) for span in spans})
    assert [start for start, _ in byte_ranges] + [len(archive)] == [0] + [
        end for _, end in byte_ranges
    ]
    return [span.problem or int(span.record.fields["warc-record-id"]) for span in spans]


def test_pages_round_trip_and_payloads_are_deduplicated(spark, tmp_path, either_plan):
    nested_record = record(1, b"inside").decode()
    pages = [
        (1, "http://a.example/", "é😀"),
        (7, "http://a.example/x y\r\nWARC-Type: z", "é😀"),
        (None, None, "é😀"),
        (2, None, None),
        (3, "", ""),
        (3, "", ""),
        (4, "http://b.example/", nested_record),
        *((page_id, None, "copy") for page_id in range(10, 40)),
    ]
    archive_dir = str(tmp_path / "archives")
    pages_df = table(spark, PAGES_SCHEMA, pages).selectExpr(
        "*", "1 AS payload", "2 AS content"
    )
    warc.write_archives(pages_df, archive_dir, at(0), records_per_archive=4)
    records_df = warc.read_archives(spark, archive_dir)
    assert to_sorted_tuples(
        records_df,
        "page_id",
        "record_type",
        "refers_to",
        "payload_bytes",
        "payload_digest",
    ) == [
        (None, "revisit", 7, 6, sha1_base32("é😀".encode())),
        (1, "revisit", 7, 6, sha1_base32("é😀".encode())),
        (2, "revisit", 3, 0, "3I42H3S6NNFQ2MSVX7XZKYAYSCX5QBYJ"),
        *[(3, "response", None, 0, "3I42H3S6NNFQ2MSVX7XZKYAYSCX5QBYJ")] * 2,
        (4, "response", None, len(nested_record), sha1_base32(nested_record.encode())),
        (7, "response", None, 6, sha1_base32("é😀".encode())),
        *(
            (page_id, "revisit", 39, 4, sha1_base32(b"copy"))
            for page_id in range(10, 39)
        ),
        (39, "response", None, 4, sha1_base32(b"copy")),
    ]
    assert to_sorted_tuples(records_df.filter("page_id = 7"), "url", "captured_at") == [
        ("http://a.example/x%20y%0D%0AWARC-Type:%20z", at(0))
    ]
    assert set(to_sorted_tuples(records_df, "refers_to_record")) - {(None,)} < set(
        to_sorted_tuples(records_df, "record_id")
    )
    expected = sorted(
        ((page_id, html or "") for page_id, _, html in pages),
        key=lambda page: page[0] or 0,
    )
    assert (
        to_sorted_tuples(warc.restore_pages(records_df), "page_id", "html") == expected
    )
    decompressed = [
        gzip.decompress(path.read_bytes())
        for path in (tmp_path / "archives").glob("*.warc.gz")
    ]
    assert max(archive.count(b"application/http") for archive in decompressed) <= 4
    assert sum(archive.count(b"application/http") for archive in decompressed) == len(
        pages
    )


def test_payloads_below_minimum_size_are_not_deduplicated(spark):
    pages_df = table(
        spark,
        PAGES_SCHEMA,
        [(1, None, "ab"), (2, None, "ab"), (3, None, "abc"), (4, None, "abc")],
    )
    assert to_sorted_tuples(warc.plan_records(pages_df, 3), "page_id", "refers_to") == [
        (1, None),
        (2, None),
        (3, 4),
        (4, None),
    ]


@pytest.mark.parametrize(
    "sizes", [[], [1, 17_000_000, 2]], ids=["no pages", "a huge page"]
)
def test_empty_input_and_large_pages_round_trip_without_errors(spark, tmp_path, sizes):
    pages_df = table(spark, "page_id long, url string", zip(sizes)).selectExpr(
        "*", "repeat('a', int(page_id)) AS html"
    )
    warc.write_archives(pages_df.coalesce(1), str(tmp_path / "archives"), at(0))
    records_df = warc.read_archives(spark, str(tmp_path / "archives"))
    assert to_sorted_tuples(records_df, "payload_bytes", "problem") == [
        (size, None) for size in sorted(sizes)
    ]


@pytest.mark.parametrize(
    ("damaged", "problem"),
    [
        (b"stray bytes WARC/1.1\r\n\x1f\x8b\x08", "no_version_line"),
        (record(2)[:-30], "bad_length"),
        (record(2)[:40], "bad_header"),
        (record(2).replace(b"Length: 90", b"Length: 99999"), "truncated"),
        (record(2).replace(b"Length: 90", b"Length: -1"), "bad_header"),
        (record(2, b"honest").replace(b"honest", b"forged"), "bad_digest"),
        (to_gzip_member(record(2))[:-6] + b"\xff" * 6, "bad_member"),
        (to_gzip_member(b"not a record"), "no_version_line"),
        (to_gzip_member(record(2)[:-9]), "truncated"),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_validation_failure_quarantines_only_corrupted_bytes(damaged, problem):
    archive = (
        to_gzip_member(record(1)) + damaged + record(3) + to_gzip_member(record(4))
    )
    assert summarize_archive(archive) == [1, problem, 3, 4]
    assert list(salvage(archive))[1][:2] == (
        len(to_gzip_member(record(1))),
        len(damaged),
    )


@given(st.booleans(), st.integers(0, 1500), st.integers(1, 400), st.binary(max_size=20))
def test_recovers_all_intact_records_after_arbitrary_corruption(
    is_compressed, start, num_removed, inserted_bytes
):
    records = [
        to_gzip_member(record(record_id)) if is_compressed else record(record_id)
        for record_id in range(6)
    ]
    archive = b"".join(records)
    corrupted = archive[:start] + inserted_bytes + archive[start + num_removed :]
    recovered = {
        corrupted[span.offset : span.offset + span.length]
        for span in salvage(corrupted)
        if span.record
    }
    assert {
        record_bytes for record_bytes in records if record_bytes in corrupted
    } <= recovered


def test_reads_warc_1_0_records_folded_headers_and_whole_file_gzip():
    legacy_record = (
        record(2)
        .replace(b"WARC/1.1", b"WARC/1.0")
        .replace(b"WARC-Type: ", b"warc-type:\r\n\t")
    )
    assert summarize_archive(
        to_gzip_member(record(1) + legacy_record + b"?" + record(3))
    ) == [1, 2, "no_version_line", 3]
    assert summarize_archive(b"") == []


def test_salvage_job_writes_records_and_quarantine_tables(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "cut.warc.gz").write_bytes(
        b"???" + to_gzip_member(record(1)) + to_gzip_member(record(2))[:50]
    )
    store = warc.salvage_archives(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    assert to_sorted_tuples(store.read("records"), "record_id", "payload") == [
        ("1", Random(1).randbytes(90))
    ]
    assert to_sorted_tuples(
        store.read("quarantine"), "offset", "length", "problem"
    ) == [
        (0, 3, "no_version_line"),
        (3 + len(to_gzip_member(record(1))), 50, "truncated"),
    ]


def test_archive_corrupted_after_write_loses_only_one_page(spark, tmp_path):
    pages_df = table(
        spark,
        PAGES_SCHEMA,
        [(page_id, None, f"page {page_id}") for page_id in range(5)],
    ).coalesce(1)
    warc.write_archives(pages_df, str(tmp_path / "archives"), at(0))
    archive_path = max(
        (tmp_path / "archives").glob("*.warc.gz"), key=lambda path: path.stat().st_size
    )
    archive_path.write_bytes(
        archive_path.read_bytes()[:60] + b"overwritten" + archive_path.read_bytes()[71:]
    )
    problems = to_sorted_tuples(
        warc.read_archives(spark, str(tmp_path / "archives")), "problem"
    )
    assert problems == [(None,)] * 4 + [("bad_member",)]
