"""Tests for WARC ZIP packages: round trips and reading packages built with zipfile. All pages are synthetic."""

import gzip
import hashlib
import io
import json
import zipfile

import pyarrow as pa
import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from tests.llm.corpus import to_multiset, create_docs_df, generate_text
from trackrecord.llm.warc_reader import (
    find_packages,
    parse_records,
    read_records,
    resolve_revisits,
)
from trackrecord.llm.warc_writer import write_packages
from trackrecord.llm.zip_ranges import ArchiveError, list_members, stream_range

pytestmark = pytest.mark.usefixtures("overlapping")

COLUMNS = "page_id long, url string, html string"


def make_warc_record(page_id: int) -> bytes:
    block = b"HTTP/1.0 200 OK\nServer: x\n\nbody %d\r\n\r\nWARC/1.0\r\n" % page_id
    header = (
        b"WARC/1.0\r\nwarc-type:response\r\nWARC-Target-URI: http://a.example/%d\r\nNote: one\r\n\ttwo\r\n"
        % page_id
    )
    return (
        header
        + b"Content-Type: application/http\r\nContent-Length: %d\r\n\r\n%b\r\n\r\n"
        % (len(block), block)
    )


def index(filename: str, records: dict[int, bytes]) -> bytes:
    lines, offset = ["!meta 0 {}"], 0
    for page_id, data in records.items():
        fields = {
            "url": f"http://a.example/{page_id}",
            "filename": filename,
            "offset": offset,
            "length": len(data),
        }
        lines.append(f"example,a)/{page_id} 2020 {json.dumps(fields)}")
        offset += len(data)
    return "\n".join(lines).encode()


def make_external_package(
    comment: bytes = b"PK\x05\x06 is in this comment, which is longer than an end record",
) -> bytes:
    """Build a ZIP package mixing gzipped and plain, indexed and unindexed, and stored and deflated WARC files."""
    gzipped_records = {n: gzip.compress(make_warc_record(n)) for n in range(40)}
    plain_records = {n: make_warc_record(n) for n in (40, 41)}
    with zipfile.ZipFile(buffer := io.BytesIO(), "w") as package:
        package.comment = comment
        package.writestr("archive/å.warc.gz", b"".join(gzipped_records.values()))
        package.writestr("archive/b.warc", b"".join(plain_records.values()))
        package.writestr(
            "archive/unlisted.warc.gz",
            gzip.compress(make_warc_record(42) + make_warc_record(43)),
        )
        package.writestr("deflated.warc", make_warc_record(44), zipfile.ZIP_DEFLATED)
        package.writestr(
            "indexes/index.cdx.gz", gzip.compress(index("å.warc.gz", gzipped_records))
        )
        package.writestr(
            "indexes/b.cdxj", index("b.warc", plain_records), zipfile.ZIP_DEFLATED
        )
        package.writestr("indexes/again.cdxj", index("b.warc", plain_records))
    return buffer.getvalue()


def test_round_trip_preserves_pages(spark, tmp_path):
    shared_html = "é" * 500
    small_html = "é" * 499 + "x"
    pages = [(n, f"https://a.example/{n}", generate_text(300, n)) for n in range(30)]
    pages += [(n, "u", shared_html) for n in (31, None, 33, 33)] + [
        (34, "u", small_html),
        (35, "u", small_html),
    ]
    pages += [
        (36, None, None),
        (None, "", ""),
        (37, "u", "\r\n\r\nWARC/1.1\r\n\x00"),
        (38, "u", generate_text(400_000, 1)),
    ]
    manifest_df = write_packages(
        create_docs_df(spark, pages, COLUMNS), str(tmp_path / "a b")
    )
    records_df = read_records(manifest_df, split_bytes=5000).withColumn(
        "page_id", F.expr("bigint(headers['warc-page-id'])")
    )
    resolved_rows = resolve_revisits(
        records_df.checkpoint(), "page_id", "payload"
    ).collect()
    actual = [
        (row.page_id, row.url, row.original.payload.decode()) for row in resolved_rows
    ]
    assert to_multiset(actual) == to_multiset(
        (page_id, url, html or "") for page_id, url, html in pages
    )
    revisits = [
        (row.page_id, row.original.page_id, row.payload)
        for row in resolved_rows
        if row.record_type == "revisit"
    ]
    assert to_multiset(revisits) == to_multiset([(31, 33, b""), (None, 33, b"")])
    for path in (tmp_path / "a b").glob("*.wacz"):
        with zipfile.ZipFile(path) as package:
            for resource in json.loads(package.read("datapackage.json"))["resources"]:
                assert (
                    resource["hash"]
                    == f"sha256:{hashlib.sha256(package.read(resource['path'])).hexdigest()}"
                )


def test_prevents_url_header_injection_and_ignores_orphaned_files(spark, tmp_path):
    (tmp_path / "stray.wacz").write_bytes(b"left by a lost executor")
    manifest_df = write_packages(
        create_docs_df(spark, [(1, "a b\r\nWARC-Type: x", "")], COLUMNS), str(tmp_path)
    )
    assert to_multiset(read_records(manifest_df), "url", "record_type") == to_multiset(
        [("a%20b%0D%0AWARC-Type:%20x", "response")]
    )


def test_reads_external_packages_by_full_scan_or_index(spark, tmp_path):
    (tmp_path / "crawl.wacz").write_bytes(make_external_package())
    packages_df = find_packages(spark, str(tmp_path))
    expected = [
        (f"http://a.example/{n}", b"body %d\r\n\r\nWARC/1.0\r\n" % n, "one two")
        for n in range(45)
    ]
    assert to_multiset(
        read_records(packages_df.union(packages_df), split_bytes=900),
        "url",
        "payload",
        "headers.note",
    ) == to_multiset(expected)
    filtered_df = read_records(packages_df, where=F.col("url").endswith("1"))
    assert to_multiset(filtered_df, "url", "payload", "headers.note") == to_multiset(
        expected[1::10]
    )


def test_corrupt_package_error_includes_filename(spark, tmp_path):
    (tmp_path / "cut.zip").write_bytes(make_external_package()[:-200])
    with pytest.raises(PythonException, match="cut.zip: There is no end"):
        read_records(find_packages(spark, str(tmp_path)))


def test_handles_empty_input(spark, tmp_path):
    assert read_records(
        write_packages(create_docs_df(spark, [], COLUMNS), str(tmp_path))
    ).isEmpty()


@pytest.mark.parametrize("zip64", [False, True])
def test_central_directory_parsing_matches_zipfile(monkeypatch, zip64):
    if zip64:
        monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 300)
    data = make_external_package(b"plain")
    assert (b"PK\x06\x06" in data) == zip64
    file = pa.BufferReader(data)
    package = zipfile.ZipFile(io.BytesIO(data))
    actual = {
        name: stream_range(file, start, size, method).read()
        for name, method, start, size in list_members(file)
    }
    assert actual == {name: package.read(name) for name in package.namelist()}


@pytest.mark.parametrize(
    "data",
    [
        gzip.compress(make_warc_record(1))[:-12],
        gzip.compress(make_warc_record(1)[:-9]),
        gzip.compress(b"x"),
    ],
)
def test_rejects_corrupt_records(data):
    with pytest.raises(ArchiveError):
        list(
            parse_records(
                stream_range(pa.BufferReader(data), 0, len(data), gzipped=True)
            )
        )
