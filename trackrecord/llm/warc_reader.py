"""Read WARC records directly from ZIP packages, such as WACZ files, without extracting them.

Tasks first parse each package's ZIP directories, then its CDXJ indexes. Indexed records are grouped into splits
by byte offset, so many tasks can read one large package in parallel, and adjacent records are merged into a single
range read. An archive that uses ZIP compression, or that is not indexed, has no known record boundaries and is
streamed by a single task.
"""

import io
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trackrecord.llm.arrays import merge_spans
from trackrecord.llm.batches import ROW_BYTES, Batches, map_partitions
from trackrecord.llm.zip_ranges import (
    STORED,
    ArchiveError,
    list_members,
    open_random_access,
    stream_range,
)
from trackrecord.operators.joins import Lookup, join_lookup
from trackrecord.session import get_shuffle_partitions
from trackrecord.sources.scratch import materialize

SPLIT_BYTES = 8 * 1024 * 1024

_OUTPUT_BYTES = 8 * 1024 * 1024
_CAPTURE_SCHEMA = "url string, mime string, status string, digest string, filename string, offset string, length string"


def find_packages(
    spark: SparkSession, folder: str, pattern: str = "*.{wacz,zip}"
) -> DataFrame:
    """Recursively list matching file paths under ``folder`` in a ``package`` column, without opening the files."""
    files = (
        spark.read.format("binaryFile")
        .options(pathGlobFilter=pattern, recursiveFileLookup="true")
        .load(folder)
    )
    return files.select(F.col("path").alias("package"))


def package_members(packages: DataFrame) -> DataFrame:
    """Return one row per ZIP member: ``package``, ``name``, compression ``method``, ``start`` offset and ``size``."""

    def iter_members(batches: Batches) -> Iterator[tuple]:
        for package in (
            package for batch in batches for package in batch["package"].to_pylist()
        ):
            with _open_package(package) as file:
                yield from ((package, *member) for member in list_members(file))

    distinct_packages = _repartition_for_reads(
        packages.select("package").dropna(), "package"
    ).distinct()
    schema = "package string, name string, method int, start long, size long"
    return map_partitions(
        distinct_packages,
        lambda batches: _to_column_batches(iter_members(batches)),
        schema,
    )


def read_records(
    packages: DataFrame, where: Column | None = None, split_bytes: int = SPLIT_BYTES
) -> DataFrame:
    """Read WARC records from the ZIP files in the ``package`` column. Indexed archives yield only indexed records.

    Returns ``package``, ``record_id``, ``record_type``, ``url``, ``refers_to``, all WARC ``headers`` keyed by
    lowercase name, and ``payload`` (the stored block without its HTTP headers). ``where`` is a predicate on the index
    fields ``url``, ``mime``, ``status`` and ``digest``. If set, only matching indexed records are fetched.

    Null and duplicate paths are skipped, other columns are ignored, and empty input produces an empty result. Record
    size is unlimited. A corrupt package raises an ``ArchiveError`` that includes its path.
    """
    members = materialize(package_members(packages))
    archives = members.filter(F.col("name").rlike(r"\.warc(\.gz)?$")).withColumns(
        {
            "filename": F.regexp_replace("name", "^archive/", ""),
            "gzipped": F.col("name").endswith(".gz"),
        }
    )
    captures = materialize(
        _parse_captures(members.filter(F.col("name").rlike(r"\.cdxj?(\.gz)?$")), where)
    )
    stored_archives = Lookup(archives.filter(F.col("method") == STORED))
    indexed_records = stored_archives.join(captures, ["package", "filename"])
    ranges = indexed_records.filter("wanted").selectExpr(
        "package",
        "method",
        "gzipped",
        "start + offset AS start",
        "start + offset + length AS end",
    )
    if where is None:
        unsplittable = archives.join(
            indexed_records.select("package", "name").distinct(),
            ["package", "name"],
            "left_anti",
        )
        ranges = ranges.union(
            unsplittable.selectExpr(
                "package", "method", "gzipped", "start", "start + size"
            )
        )

    keys = "package", "split", "method", "gzipped"
    splits = _repartition_for_reads(
        ranges.withColumn("split", F.floor(F.col("start") / split_bytes)), *keys
    ).groupBy(*keys)
    splits = splits.agg(
        F.collect_list("start").alias("starts"), F.collect_list("end").alias("ends")
    )
    schema = "package string, headers map<string, string>, payload binary"
    return map_partitions(
        splits, lambda batches: _to_column_batches(_fetch_records(batches)), schema
    ).selectExpr(
        "package",
        "headers['warc-record-id'] AS record_id",
        "headers['warc-type'] AS record_type",
        "headers['warc-target-uri'] AS url",
        "headers['warc-refers-to'] AS refers_to",
        "headers",
        "payload",
    )


def resolve_revisits(records: DataFrame, *columns: str) -> DataFrame:
    """Add an ``original`` struct of ``columns``, from the referenced record for revisits, else the record itself.

    The struct is null if the referenced record is missing from ``records``. The input is scanned three times.
    """
    is_revisit = F.col("record_type") == "revisit"
    referenced_ids = (
        records.filter(is_revisit)
        .select(F.col("refers_to").alias("record_id"))
        .distinct()
    )
    originals = join_lookup(
        records.filter(~is_revisit), referenced_ids, ["record_id"], "left_semi"
    ).groupBy("record_id")
    originals = originals.agg(F.first(F.struct(*columns))).toDF("refers_to", "original")
    joined = join_lookup(records.drop("original"), originals, ["refers_to"], "left")
    return joined.withColumn(
        "original", F.when(is_revisit, F.col("original")).otherwise(F.struct(*columns))
    )


def parse_records(stream: io.BufferedReader) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield the headers and payload of each record in an uncompressed WARC stream."""
    while version := stream.readline():
        if not version.strip():
            continue
        if not version.startswith(b"WARC/"):
            raise ArchiveError(f"A WARC record starts with {version[:20]!r}")
        headers, name = {}, ""
        while line := stream.readline().rstrip(b"\r\n").decode(errors="replace"):
            if name and line[0] in " \t":
                headers[name] += " " + line.strip(" \t")
            else:
                name, _, value = line.partition(":")
                headers[name := name.lower()] = value.strip(" \t")
        content_length = headers.get("content-length", "")
        if not content_length.isdecimal() or len(
            block := stream.read(int(content_length))
        ) < int(content_length):
            raise ArchiveError(
                f"The WARC record {headers.get('warc-record-id')} is cut off"
            )
        is_http = headers.get("content-type", "").startswith("application/http")
        yield headers, _http_body(block) if is_http else block


def _http_body(message: bytes) -> bytes:
    stream = io.BytesIO(message)
    while stream.readline().rstrip(b"\r\n"):
        pass
    return stream.read()


def _repartition_for_reads(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition across all shuffle partitions, since the rows are small but each triggers heavy I/O."""
    return df.repartition(get_shuffle_partitions(df.sparkSession), *keys)


@contextmanager
def _open_package(package: str) -> Iterator[pa.NativeFile]:
    with open_random_access(package) as file:
        try:
            yield file
        except ArchiveError as error:
            raise ArchiveError(f"{package}: {error}") from error


def _to_column_batches(rows: Iterator[tuple]) -> Iterator[list]:
    """Buffer rows into columnar batches, flushing when the estimated size reaches ``_OUTPUT_BYTES``."""
    batch, size = [], 0
    for row in rows:
        batch.append(row)
        size += sum(
            len(value) if isinstance(value, (str, bytes)) else 8 * ROW_BYTES
            for value in row
        )
        if size >= _OUTPUT_BYTES:
            yield list(map(list, zip(*batch)))
            batch, size = [], 0
    if batch:
        yield list(map(list, zip(*batch)))


def _parse_captures(indexes: DataFrame, where: Column | None) -> DataFrame:
    """Parse CDXJ lines into ``package``, ``filename``, ``offset``, ``length`` and ``wanted`` (the ``where`` result)."""

    def iter_lines(batches: Batches) -> Iterator[tuple[str, str]]:
        for index in (row for batch in batches for row in batch.to_pylist()):
            with _open_package(index["package"]) as file:
                stream = stream_range(
                    file,
                    index["start"],
                    index["size"],
                    index["method"],
                    index["name"].endswith(".gz"),
                )
                yield from (
                    (index["package"], line.decode(errors="replace")) for line in stream
                )

    indexes = _repartition_for_reads(indexes, "package", "name")
    index_lines = map_partitions(
        indexes,
        lambda batches: _to_column_batches(iter_lines(batches)),
        "package string, line string",
    )
    fields = F.from_json(F.get(F.split("line", " ", 3), 2), _CAPTURE_SCHEMA)
    captures = index_lines.select("package", fields.alias("fields")).select(
        "package", "fields.*"
    )
    return captures.select(
        "package",
        F.regexp_replace("filename", "^archive/", "").alias("filename"),
        F.col("offset").cast("long"),
        F.col("length").cast("long"),
        (F.lit(True) if where is None else where).alias("wanted"),
    )


def _fetch_records(batches: Batches) -> Iterator[tuple[str, dict[str, str], bytes]]:
    rows = (
        batch.slice(i, 1).to_pylist()[0] for batch in batches for i in range(len(batch))
    )
    for package, splits in groupby(rows, itemgetter("package")):
        with _open_package(package) as file:
            for split in splits:
                for start, end in zip(
                    *merge_spans(np.array(split["starts"]), np.array(split["ends"]))
                ):
                    stream = stream_range(
                        file, start, end - start, split["method"], split["gzipped"]
                    )
                    yield from ((package, *record) for record in parse_records(stream))
