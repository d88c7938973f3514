"""Write web pages as WARC records to ZIP packages in the WACZ layout, one package per task.

Each package contains WARC archives, one CDXJ index per archive, and a ``datapackage.json`` that lists them. Records
are gzipped individually and archives are stored without ZIP compression, so each record supports range reads.
"""

import base64
import gzip
import hashlib
import json
import re
import uuid
import zipfile
from collections.abc import Iterator
from datetime import datetime, timezone
from functools import partial
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackrecord.llm.batches import Batches, split_batches, map_partitions
from trackrecord.llm.zip_ranges import resolve_uri
from trackrecord.operators.joins import join_lookup
from trackrecord.sources.files import HadoopFolder

PAGE_ID_HEADER = "WARC-Page-ID"

# Minimum payload size to deduplicate. Below this, a revisit record saves no space.
MIN_REVISIT_BYTES = 1000

# Target payload size of each archive in a package.
ARCHIVE_BYTES = 16 * 1024 * 1024

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def write_packages(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
) -> DataFrame:
    """Write one record per page (``page_id``, ``url``, ``html``) to a new ``folder`` and return its manifest.

    The payload is the UTF-8 encoded HTML, of any length, with null treated as empty. Identical payloads of at least
    ``min_revisit_bytes`` are deduplicated: the page with the largest id is written as a response and the others as
    revisits. Rows that tie for that id, such as duplicate rows, are all responses, and null ids sort lowest. The
    header for a null id or URL is omitted. Spaces and control characters in URLs are percent-encoded. Other columns
    are ignored, and empty input writes no packages. ``captured_at`` defaults to the current time.

    Each task attempt writes to a unique filename, and the manifest lists only committed attempts. A lost executor
    may therefore leave an orphaned file, but never a duplicate or corrupt record.
    """
    spark = pages.sparkSession
    html = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    records = pages.select(
        F.col("page_id").cast("long").alias("page_id"),
        F.col("url").cast("string").alias("url"),
        html.alias("text"),
        F.unhex(F.sha1(html)).alias("digest"),
    )
    digest_groups = records.filter(F.length("text") >= min_revisit_bytes).groupBy(
        "digest"
    )
    digest_groups = digest_groups.agg(
        F.max(F.struct("page_id", "url")).alias("original"),
        F.count("*").alias("copies"),
    )
    records = join_lookup(
        records, digest_groups.filter("copies > 1").drop("copies"), ["digest"], "left"
    )
    records = records.withColumn(
        "original", F.expr("if(page_id <=> original.page_id, NULL, original)")
    )

    captured_at_utc = (captured_at or datetime.now()).astimezone(timezone.utc)
    write_partition = partial(
        _write_package, folder=HadoopFolder(spark, folder).path, moment=captured_at_utc
    )
    map_partitions(
        records, write_partition, "package string, records long"
    ).write.parquet(f"{folder}/manifest")
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return each ``package`` that ``write_packages`` committed to ``folder``, with its ``records`` count."""
    return spark.read.schema("package string, records long").parquet(
        f"{folder}/manifest"
    )


def _write_package(batches: Batches, folder: str, moment: datetime) -> Iterator[tuple]:
    archive_batches = split_batches(batches, ARCHIVE_BYTES)
    if (first_batch := next(archive_batches, None)) is None:
        return
    package_uri = f"{folder}/{uuid.uuid4().hex}.wacz"
    resources = []
    num_records = 0
    filesystem, path = resolve_uri(package_uri)
    filesystem.create_dir(path.rpartition("/")[0])
    with filesystem.open_output_stream(path) as sink, zipfile.ZipFile(
        sink, "w"
    ) as package:
        for archive_number, pages in enumerate(chain([first_batch], archive_batches)):
            name = f"data-{archive_number:05}"
            archive, index = _build_archive(pages, f"{name}.warc.gz", moment)
            for member, content, method in (
                (f"archive/{name}.warc.gz", archive, zipfile.ZIP_STORED),
                (f"indexes/{name}.cdxj", index, zipfile.ZIP_DEFLATED),
            ):
                package.writestr(member, content, method)
                digest = f"sha256:{hashlib.sha256(content).hexdigest()}"
                resources.append(
                    {
                        "name": member.split("/")[1],
                        "path": member,
                        "hash": digest,
                        "bytes": len(content),
                    }
                )
            num_records += len(pages)
        descriptor = {
            "profile": "data-package",
            "wacz_version": "1.1.1",
            "resources": resources,
        }
        package.writestr(
            "datapackage.json", json.dumps(descriptor), zipfile.ZIP_DEFLATED
        )
    yield [package_uri], [num_records]


def _build_archive(
    pages: pa.RecordBatch, filename: str, moment: datetime
) -> tuple[bytes, bytes]:
    """Return the gzipped WARC records and sorted CDXJ index for a batch of pages."""
    records, index_lines, offset = [], [], 0
    warc_date = f"{moment:%Y-%m-%dT%H:%M:%SZ}"
    cdx_timestamp = f"{moment:%Y%m%d%H%M%S}"
    for page in pages.to_pylist():
        records.append(
            gzip.compress(_serialize_record(page, warc_date), compresslevel=3, mtime=0)
        )
        url = _escape_url(page["url"])
        capture = {
            "url": url,
            "mime": "warc/revisit" if page["original"] else "text/html",
            "status": "200",
            "digest": _format_digest(page["digest"]),
            "filename": filename,
            "offset": str(offset),
            "length": str(len(records[-1])),
        }
        index_lines.append(f"{_sort_key(url)} {cdx_timestamp} {json.dumps(capture)}\n")
        offset += len(records[-1])
    return b"".join(records), "".join(sorted(index_lines)).encode()


def _serialize_record(page: dict, warc_date: str) -> bytes:
    original, payload = page["original"], page["text"]
    block = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(payload)
    )
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(page, page["digest"], warc_date),
        "WARC-Date": warc_date,
        "WARC-Target-URI": _escape_url(page["url"]),
        "WARC-Payload-Digest": _format_digest(page["digest"]),
        PAGE_ID_HEADER: page["page_id"],
    }
    if original:
        headers["WARC-Profile"] = _REVISIT_PROFILE
        headers["WARC-Refers-To"] = _record_id(original, page["digest"], warc_date)
        headers["WARC-Refers-To-Target-URI"] = _escape_url(original["url"])
        headers["WARC-Refers-To-Date"] = warc_date
    else:
        block += payload
    headers |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    header_text = "".join(
        f"{name}: {value}\r\n" for name, value in headers.items() if value is not None
    )
    return b"WARC/1.1\r\n%b\r\n%b\r\n\r\n" % (header_text.encode(), block)


def _record_id(page: dict, digest: bytes, warc_date: str) -> str:
    """Derive a deterministic id from the capture, so a revisit can reference a record written by another task."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, json.dumps([page['page_id'], page['url'], digest.hex(), warc_date])).urn}>"


def _format_digest(digest: bytes) -> str:
    return f"sha1:{base64.b32encode(digest).decode()}"


def _escape_url(url: str | None) -> str | None:
    return url and re.sub(r"[\x00-\x20\x7f]", lambda match: quote(match[0]), url)


def _sort_key(url: str | None) -> str:
    """Return a SURT-style key (lowercase URL, host reversed), which keeps a site's captures together in the index."""
    host, _, rest = (url or "-").lower().split("://", 1)[-1].partition("/")
    return f"{','.join(reversed(host.split('.')))})/{rest}"
