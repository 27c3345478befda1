"""WARC read and write tests. All pages and archives are synthetic, some deliberately corrupt."""

import base64
import gzip
import hashlib
import io
import random
import tracemalloc
from datetime import UTC, datetime

import pytest
from pyspark.sql import functions as F

from lastro.llm import queries, warc
from lastro.llm.warc_format import MAX_HEADER_BYTES, read_records
from lastro.sources.files import list_files
from tests.llm.corpus import sorted_rows, run_sql

CAPTURED_AT = datetime(2025, 1, 2, 3, 4, 5, tzinfo=UTC)


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def make_warc_record(
    name: str, block: bytes, record_type: str = "resource", more: str = ""
) -> bytes:
    header = f"WARC/1.0\r\nwarc-type: {record_type}\r\nWARC-Record-ID: <urn:{name}>\r\n{more}"
    return (
        f"{header}Content-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n"
    )


def write_test_archives(spark, rows, folder, **options):
    pages_df = spark.createDataFrame(rows, "id long, url string, payload binary")
    pages_df = pages_df.withColumns(
        {name: F.lit("extra") for name in ("record_id", "size", "content")}
    )
    return warc.write_archives(
        *warc.chunk_pages(pages_df, CAPTURED_AT, **options), str(folder)
    )


def test_job_round_trips_every_page(spark, sample_folder):
    pages = run_sql("SELECT page_id, encode(html) FROM pages", sample_folder)
    assert len({html for _, html in pages}) == len(pages)
    assert sorted_rows(queries.archive_round_trip(spark, sample_folder)) == sorted_rows(
        (page_id, len(html), digest(html), "response", None, None)
        for page_id, html in pages
    )


def test_job_deduplicates_identical_pages(spark, tmp_path):
    pages = [
        (1, "http://example.org/a", "é"),
        (3, None, "é"),
        (2, "", None),
        (4, "", ""),
    ]
    schema = "page_id long, url string, html string"
    spark.createDataFrame(pages, schema).write.parquet(str(tmp_path / "pages.parquet"))
    records_df = queries.archive_round_trip(spark, str(tmp_path))
    assert sorted_rows(
        records_df.select("page_id", "payload_bytes", "record_type", "refers_to")
    ) == [
        (1, 2, "revisit", 3),
        (2, 0, "revisit", 4),
        (3, 2, "response", None),
        (4, 0, "response", None),
    ]


def test_payloads_round_trip_in_chunks_with_running_digests(
    spark, tmp_path, many_partitions
):
    payloads = [
        b"",
        b"x" * 70,
        "é😀".encode() * 99,
        make_warc_record("inner", b"a"),
        random.randbytes(50_000),
    ]
    rows = [
        (n, f"http://example.org/ç {n}\r\nX: y", payload)
        for n, payload in enumerate(payloads)
    ]
    files = write_test_archives(spark, rows, tmp_path / "a b", chunk_bytes=33)
    chunks = warc.read_chunks(files, chunk_bytes=70).collect()
    last_chunks = {
        int(row.headers["warc-source-id"]): row for row in chunks if row.last
    }
    assert (
        last_chunks[1].headers["warc-target-uri"]
        == "http://example.org/%C3%A7%201%0D%0AX:%20y"
    )
    assert last_chunks[1].headers["warc-date"] == "2025-01-02T03:04:05Z"
    assert last_chunks[1].http.first_line == "HTTP/1.1 200 OK"
    assert last_chunks[1].http.headers["content-length"] == "70"
    for page_id, payload in enumerate(payloads):
        record_chunks = [
            row for row in chunks if row.record_id == last_chunks[page_id].record_id
        ]
        assert [row.chunk_no for row in record_chunks] == list(
            range(max(1, -(-len(payload) // 70)))
        )
        assert b"".join(row.data for row in record_chunks) == payload
        assert all(
            row.digest_so_far == digest(payload[: row.bytes_so_far])
            for row in record_chunks
        )


@pytest.mark.parametrize("least", [0, 4, 5])
def test_duplicate_payloads_become_revisits_of_max_id(spark, tmp_path, least):
    duplicate_rows = [(n, "http://example.org", b"same") for n in (1, 2, 2, None, 30)]
    empty_rows = [(4, None, None), (5, "", b"")]
    files = write_test_archives(
        spark, duplicate_rows + empty_rows, tmp_path, revisit_from_bytes=least
    )
    records_df = warc.describe_records(warc.read_chunks(files))
    expected = [
        (
            n,
            *(
                ("revisit", max_id)
                if n != max_id and len(payload) >= least
                else ("response", None)
            ),
        )
        + (len(payload), digest(payload), None)
        for payload, max_id, ids in ((b"same", 30, (1, 2, None, 30)), (b"", 5, (4, 5)))
        for n in ids
    ]
    columns = (
        "id",
        "record_type",
        "refers_to",
        "payload_bytes",
        "payload_digest",
        "problem",
    )
    assert sorted_rows(records_df.select(*columns)) == sorted_rows(expected)
    stored_bytes = b"".join(
        gzip.decompress(file.read_bytes()) for file in tmp_path.iterdir()
    )
    assert stored_bytes.count(b"same") == (1 if least <= 4 else 4)


def test_reports_corruption_without_affecting_valid_records(spark, tmp_path):
    valid = make_warc_record("sound", b"abc", more="X-Folded: a\r\n b\r\n")
    bad_digest = make_warc_record(
        "wrong", b"abc", more=f"WARC-Payload-Digest: sha1:{digest(b'other')}\r\n"
    )
    orphan = make_warc_record(
        "orphan", b"", "revisit", "WARC-Refers-To: <urn:gone>\r\n"
    )
    (tmp_path / "plain.warc").write_bytes(
        valid + bad_digest + orphan + make_warc_record("cut", b"abcdef")[:-7]
    )
    compressed = gzip.compress(make_warc_record("zip", random.randbytes(99_999)))
    (tmp_path / "cut.warc.gz").write_bytes(compressed[:-99])
    (tmp_path / "junk.warc").write_bytes(b"no archive at all")
    records_df = warc.describe_records(
        warc.read_chunks(list_files(spark, str(tmp_path)))
    )
    problems = dict(records_df.select("record_id", "problem").collect())
    assert "ended" in problems.pop("<urn:zip>")
    assert problems == {
        "<urn:sound>": None,
        "<urn:wrong>": "the digest differs",
        "<urn:orphan>": "the revisited record is missing",
        "<urn:cut>": "the archive ends within a record",
        None: "a record does not begin with a WARC version",
    }


@pytest.mark.parametrize("place", ["WARC", "HTTP", "first line"])
def test_oversized_header_is_reported_and_not_read_as_payload(place):
    long_header = f"X-Long: {'a' * MAX_HEADER_BYTES}\r\n"
    content_type = "Content-Type: application/http\r\n"
    http_headers = {
        "WARC": "",
        "HTTP": f"HTTP/1.1 200 OK\r\n{long_header}",
        "first line": long_header,
    }[place]
    record = make_warc_record(
        "big",
        f"{http_headers}\r\nbody".encode(),
        more=content_type if http_headers else long_header,
    )
    [row] = read_records(io.BytesIO(record), warc.CHUNK_BYTES)
    assert "header is longer" in row["problem"] and "data" not in row


def test_streams_large_record_with_bounded_memory():
    compressed = io.BytesIO(gzip.compress(make_warc_record("huge", bytes(64 << 20)), 1))
    tracemalloc.start()
    try:
        size = sum(
            len(row["data"]) for row in read_records(compressed, warc.CHUNK_BYTES)
        )
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert size == 64 << 20 and peak < 4 << 20


def test_empty_input_writes_no_archives_and_non_empty_folder_is_rejected(
    spark, tmp_path
):
    assert (
        warc.describe_records(
            warc.read_chunks(write_test_archives(spark, [], tmp_path))
        ).count()
        == 0
    )
    (tmp_path / "earlier").touch()
    with pytest.raises(FileExistsError):
        write_test_archives(spark, [], tmp_path)
