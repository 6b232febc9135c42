"""Test WARC archive round trips, file format compliance and indexed reads."""

import gzip
import hashlib
import io
import re
import shutil
from datetime import UTC, datetime

import duckdb
import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from barwright.llm import queries
from barwright.llm.queries_sql import ARCHIVED_PAYLOADS
from barwright.llm.warc import Location, WarcArchive, arrow_uri, coalesce_ranges
from barwright.llm.warc_format import scan
from tests.comparing import assert_same_rows
from tests.llm.corpus import to_multiset, prose

PAGES_SCHEMA = "page_id long, url string, html string"
FETCHED_AT = datetime(2024, 1, 30, 15, 30, tzinfo=UTC)
LARGE, SMALL = "é" * 500, "é" * 499 + "x"

# Synthetic markup and a URL containing WARC syntax, to test record and header injection.
INJECTION_HTML = "\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n"
INJECTION_URL = "http://a.example/ü b\r\nWARC-Type: revisit"
ESCAPED_URL = "http://a.example/%C3%BC%20b%0D%0AWARC-Type:%20revisit"

ROWS = [
    (1, "http://a.example/1", LARGE),
    (None, "http://a.example/none", LARGE),
    (3, "http://a.example/3", LARGE),
    (3, "http://a.example/3", LARGE),
    (4, "http://a.example/4", SMALL),
    (5, "http://a.example/5", SMALL),
    (6, None, None),
    (7, INJECTION_URL, INJECTION_HTML),
    (8, "http://a.example/8", prose(0, 500_000)),
]


@pytest.fixture
def archive(spark, tmp_path):
    warc_archive = WarcArchive(spark, str(tmp_path / "crawl #1 100%"))
    pages = spark.createDataFrame(ROWS, PAGES_SCHEMA)
    pages = pages.withColumns({"payload": F.lit(1), "content": F.lit(2)})
    warc_archive.write(pages.coalesce(1), FETCHED_AT, file_bytes=1500)
    return warc_archive


def test_write_read_round_trip(archive):
    assert to_multiset(
        archive.read_pages().withColumn("payload", F.col("payload").cast("string"))
    ) == to_multiset(
        [
            (1, "http://a.example/1", "revisit", 3, LARGE),
            (None, "http://a.example/none", "revisit", 3, LARGE),
            (6, "about:blank", "response", None, ""),
            (7, ESCAPED_URL, "response", None, INJECTION_HTML),
            *(
                (k, url, "response", None, html)
                for k, url, html in ROWS
                if k in (3, 4, 5, 8)
            ),
        ]
    )


def test_index_covers_all_bytes_and_points_to_valid_records(archive, tmp_path):
    index = archive.index().orderBy("file", "offset").collect()
    files = {path.name: path.read_bytes() for path in tmp_path.glob("*/records/*")}
    assert len(files) > 1 and set(files) == {row.file for row in index}
    assert sum(map(len, files.values())) == sum(row.length for row in index)
    for row in index:
        record = gzip.decompress(files[row.file][row.offset : row.offset + row.length])
        raw_headers, block = record.split(b"\r\n\r\n", 1)
        version, *lines = raw_headers.decode("ascii").split("\r\n")
        headers = dict(line.split(": ") for line in lines)
        assert (
            version == "WARC/1.1" and len(block) == int(headers["Content-Length"]) + 4
        )
        assert re.fullmatch(
            r"<urn:uuid:\w{8}(-\w{4}){3}-\w{12}>", headers["WARC-Record-ID"]
        )
        assert headers["WARC-Date"] == "2024-01-30T15:30:00Z"
        assert headers["WARC-Target-URI"] == row.url
        is_revisit = row.page_id in (1, None)
        assert (
            ("WARC-Refers-To" in headers) == ("WARC-Profile" in headers) == is_revisit
        )


def test_reads_only_selected_records_and_raises_on_corruption(archive, tmp_path):
    corrupt_entry = archive.index().filter("page_id = 8").first()
    (path,) = tmp_path.glob(f"*/records/{corrupt_entry.file}")
    path.write_bytes(
        path.read_bytes()[: corrupt_entry.offset + 100].ljust(
            path.stat().st_size, b"\0"
        )
    )
    path.with_name("left-by-a-lost-task.warc.gz").write_bytes(b"half a record")
    (revisit,) = archive.read_pages("page_id = 1").collect()
    assert (revisit.refers_to, revisit.payload) == (3, LARGE.encode())
    with pytest.raises(PythonException):
        archive.read_pages("page_id = 8").collect()


def test_rebuilt_index_matches_written_index(spark, archive, tmp_path):
    shutil.copytree(f"{archive.folder}/records", tmp_path / "copy" / "records")
    archive_copy = WarcArchive(spark, str(tmp_path / "copy"))
    archive_copy.build_index()
    assert to_multiset(archive_copy.index()) == to_multiset(archive.index())


def make_third_party_record(record_type, block, *extra_headers):
    """Build a synthetic WARC record formatted as a third-party tool might write it."""
    base_headers = [
        f"warc-type:{record_type}",
        f"WARC-Record-ID: <urn:{record_type}>",
        "WARC-Target-URI: dns:a.example",
    ]
    raw_headers = "\r\n".join(
        ["WARC/1.0", *base_headers, *extra_headers, f"Content-Length: {len(block)}"]
    )
    return f"{raw_headers}\r\n\r\n{block}\r\n\r\n".encode()


def test_reads_third_party_warc_files(spark, tmp_path):
    digest = hashlib.sha1(b"page").hexdigest()
    revisit_headers = [
        "WARC-Refers-To: <urn:response>",
        f"WARC-Payload-Digest: SHA1:{digest.upper()}",
    ]
    records = [
        make_third_party_record("warcinfo", "software: none"),
        make_third_party_record("request", "GET / HTTP/1.1\r\n\r\n"),
        make_third_party_record(
            "response", "HTTP/1.1 200 OK\r\n\r\npage", "Content-Type: application/http"
        ),
        make_third_party_record("revisit", "", *revisit_headers),
    ]
    (tmp_path / "records").mkdir()
    (tmp_path / "records" / "a.warc.gz").write_bytes(
        b"".join(map(gzip.compress, records))
    )
    (tmp_path / "records" / "empty.warc.gz").touch()
    crawl = WarcArchive(spark, str(tmp_path))
    crawl.build_index()
    payload_metadata = crawl.index().select("payload_bytes", "payload_digest")
    assert to_multiset(payload_metadata) == to_multiset([(4, digest), (None, digest)])
    assert to_multiset(crawl.read_pages()) == to_multiset(
        (None, "dns:a.example", record_type, None, b"page")
        for record_type in ("response", "revisit")
    )


def test_scan_rejects_multi_record_and_truncated_gzip_members():
    record = make_third_party_record("response", "page")
    with pytest.raises(ValueError, match="more than one record"):
        list(scan(io.BytesIO(gzip.compress(record * 2))))
    with pytest.raises(ValueError, match="ends inside"):
        list(scan(io.BytesIO(gzip.compress(record)[:-1])))


def test_coalesces_nearby_byte_ranges():
    byte_ranges = [(0, 10), (10, 10), (25, 10), (41, 10), (51, 95)]
    locations = [*(("a", *byte_range) for byte_range in byte_ranges), ("b", 146, 1)]
    groups = coalesce_ranges(
        (Location(*fields) for fields in locations), gap=5, most=100
    )
    assert [[location.offset for location in group] for group in groups] == [
        [0, 10, 25],
        [41],
        [51],
        [146],
    ]


def test_empty_archive_is_readable_and_cannot_be_overwritten(spark, tmp_path):
    empty_archive = WarcArchive(spark, str(tmp_path))
    empty_archive.write(spark.createDataFrame([], PAGES_SCHEMA), FETCHED_AT)
    assert empty_archive.read_pages().isEmpty()
    with pytest.raises(Exception, match="already exists"):
        empty_archive.write(spark.createDataFrame(ROWS[:1], PAGES_SCHEMA), FETCHED_AT)


def test_sample_pages_round_trip_matches_reference_sql(spark, sample_dir):
    with duckdb.connect() as connection:
        connection.execute(f"CREATE TABLE pages AS FROM '{sample_dir}/pages.parquet'")
        expected = connection.sql(ARCHIVED_PAYLOADS).to_arrow_table()
    assert_same_rows(queries.archive_round_trip(spark, sample_dir), expected)


def test_converts_hadoop_paths_to_arrow_uris():
    assert arrow_uri("s3a://bucket/a b/s3a:") == "s3://bucket/a%20b/s3a:"
    assert arrow_uri("hdfs://name:8020/100%") == "hdfs://name:8020/100%25"
