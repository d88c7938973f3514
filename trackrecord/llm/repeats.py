"""Remove every passage that occurs more than once in a corpus by merging Burrows-Wheeler transforms (BWTs).

A *window* is a substring of the minimum repeat length. A single BWT of the whole corpus would need one shuffle per
byte of that length, so the suffixes are first partitioned by content such that equal windows are co-located:

1. A window's *anchor* (minimizer) is the smallest hash among its substrings of a given length. Adjacent windows with
   the same anchor form a *segment*. Equal windows have equal anchors, so an anchor that occurs once has no repeat.
2. Segments are deduplicated and counted. All windows of a duplicated segment are then known to repeat.
3. Distinct segments that share an anchor go to the same bucket if any of them is still unresolved. A task builds the
   BWTs of the bucket's shards and merges them with ``bwt``, which yields the intervals of repeated windows.
4. If an anchor's distinct segments exceed the bucket size, they are split again with longer anchors. At the last
   level an anchor covers the whole window, so all its segments are duplicates.

Duplicate segments are identified by anchor, size and a 64-bit digest. Everything else is compared byte by byte. A very
common passage is a hot key in every join on anchors or contents, so those joins use a ``Lookup`` to handle the skew.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackrecord.llm import bwt
from trackrecord.llm.arrays import (
    GOLDEN_GAMMA,
    merge_spans,
    mix64,
    group_offsets,
    group_indices,
    concat_ranges,
    run_start_mask,
)
from trackrecord.llm.batches import (
    Batches,
    to_list_array,
    split_batches,
    flat_bytes,
    map_groups,
    map_partitions,
    map_texts,
)
from trackrecord.llm.documents import row_key, select_texts
from trackrecord.operators.joins import Lookup, join_lookup
from trackrecord.sources.scratch import (
    materialize,
    materialize_with_metrics,
    materialize_as_parquet,
)

MIN_BYTES = 200

# Target bucket size. Anchors whose segments exceed it are split again, and no shard is much larger.
BUCKET_BYTES = 512 * 1024

# Number of candidate substrings for a window's anchor at each level, as a fraction of the window length.
_ANCHOR_CHOICES = (0.64, 0.06, 0.0)

_MAX_SEGMENT_WINDOWS = 512
_BLOCK_WINDOWS = 1024 * 1024
_CONTENT_KEYS = ["anchor", "digest", "size"]
_SPANS_TYPE = "array<struct<start: long, end: long>>"


def remove_repeats(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    bucket_bytes: int = BUCKET_BYTES,
    merge_copies: bool = False,
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_bytes`` bytes that also occurs at another position.

    Returns one row per input row: ``doc_id``, ``n_bytes``, the maximal ``removed`` spans as ``start`` and ``end`` UTF-8
    byte offsets, and the ``kept`` bytes. A span boundary may split a character. All occurrences are removed, including
    the first. Occurrences may overlap or be in the same document, but never cross a document boundary.

    Texts are never truncated. Null text is treated as empty, and text shorter than ``min_bytes`` is unchanged.
    Duplicate rows count as repeats of each other. Null ids pass through, other columns are ignored, and empty
    input returns an empty result.

    With ``merge_copies``, a segment's first and last copy also go through the BWT merge, so every repeated string is
    verified byte by byte. Only additional copies are matched by digest. The result is the same, at a much higher cost.
    """
    texts = select_texts(docs, row_key().alias("key")).withColumn(
        "text", F.col("text").cast("binary")
    )
    span_dfs = []
    chunks = texts.select("key", F.lit(0).alias("start"), "text")
    for fraction in _ANCHOR_CHOICES:
        segments = _shared_segments(
            chunks, min_bytes, max(1, int(fraction * min_bytes))
        )
        segment_lookup = _deduplicate_segments(segments, merge_copies)
        duplicates = segment_lookup.join(segments, _CONTENT_KEYS).filter("settled")
        span_dfs.append(duplicates.selectExpr("key", "start", "start + size AS end"))

        fits_bucket = F.col("bytes") <= bucket_bytes if fraction else F.lit(True)
        unresolved, bucketed_bytes, n_overflow = materialize_with_metrics(
            _unresolved_segments(segment_lookup.table).select(
                "key", "start", *_CONTENT_KEYS, fits_bucket.alias("fits")
            ),
            F.sum(F.when(F.col("fits"), F.col("size"))),
            F.count_if(~F.col("fits")),
        )
        if bucketed_bytes:
            bucket = F.pmod(
                F.xxhash64("anchor"), F.lit(bucketed_bytes // bucket_bytes + 1)
            )
            bucketed = _with_text(unresolved.filter("fits"), texts).withColumn(
                "bucket", bucket
            )
            find_repeats = partial(
                _find_repeats_in_bucket, length=min_bytes, shard_bytes=bucket_bytes
            )
            span_dfs.append(
                map_groups(
                    bucketed.drop("anchor"),
                    ["bucket"],
                    find_repeats,
                    "key binary, start int, end int",
                )
            )
        if not n_overflow:
            break
        chunks = _with_text(unresolved.filter("NOT fits"), texts)

    with_spans = join_lookup(
        texts, _maximal_runs(reduce(DataFrame.union, span_dfs)), ["key"], "left"
    )
    return map_texts(
        with_spans.drop("key"),
        _remove_spans,
        f"doc_id long, n_bytes long, removed {_SPANS_TYPE}, kept binary",
    )


def compute_anchors(
    data: np.ndarray, length: int, n_candidates: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each ``length``-byte window's minimum hash over its substrings of ``length - n_candidates + 1`` bytes.

    Also returns the indices of windows that start with their anchor but share it with the next, as in periodic text.
    """
    width = length - n_candidates + 1
    hashes, covered = mix64(np.arange(256))[data], 1
    while covered < width:
        step = min(covered, width - covered)
        hashes = (hashes[:-step] ^ hashes[:-step] >> 29) * GOLDEN_GAMMA + hashes[step:]
        covered = covered + step
    anchors = hashes
    while covered < length:
        step = min(covered - width + 1, length - covered)
        anchors = np.minimum(anchors[:-step], anchors[step:])
        covered = covered + step
    anchored_at_start = np.flatnonzero(anchors[:-1] == hashes[: len(anchors) - 1])
    return (
        anchors.view(np.int64),
        anchored_at_start[anchors[anchored_at_start] == anchors[anchored_at_start + 1]],
    )


def _shared_segments(chunks: DataFrame, length: int, n_candidates: int) -> DataFrame:
    """Split each ``text`` (at offset ``start`` in document ``key``) into segments. Drop those with a unique anchor."""

    def split_into_segments(batches: Batches) -> Iterator[tuple]:
        for batch in split_batches(batches, _BLOCK_WINDOWS // 16):
            data, sizes = flat_bytes(batch["text"])
            offsets = group_offsets(sizes)
            for block_start in range(0, len(data) - length + 1, _BLOCK_WINDOWS):
                block = data[block_start : block_start + _BLOCK_WINDOWS + length - 1]
                anchors, periodic_windows = compute_anchors(block, length, n_candidates)
                row_indices, starts, ends = _segment_bounds(
                    anchors, offsets - block_start, length
                )
                contents = map(
                    block.tobytes().__getitem__,
                    map(slice, starts.tolist(), ends.tolist()),
                )
                digests = np.fromiter(
                    map(xxhash.xxh3_64_intdigest, contents), np.uint64
                ).view(np.int64)
                doc_offsets = (
                    batch["start"].to_numpy()[row_indices]
                    + block_start
                    + starts
                    - offsets[row_indices]
                )
                is_periodic = np.searchsorted(
                    periodic_windows, starts
                ) < np.searchsorted(periodic_windows, ends - length)
                yield batch["key"].take(row_indices), doc_offsets, anchors[
                    starts
                ], digests, ends - starts, is_periodic

    schema = (
        "key binary, start int, anchor long, digest long, size int, periodic boolean"
    )
    segments = materialize_as_parquet(
        map_partitions(chunks, split_into_segments, schema)
    )
    anchor_counts = segments.groupBy("anchor").agg(
        F.expr("sum(if(periodic, 2, 1)) AS uses")
    )
    shared_anchors = Lookup(anchor_counts.filter("uses > 1"), rows_per_key="uses")
    return materialize(
        shared_anchors.join(segments.drop("periodic"), ["anchor"], "left_semi")
    )


def _deduplicate_segments(segments: DataFrame, merge_copies: bool) -> Lookup:
    """Deduplicate segments into a count (``copies``) and representative locations (``places``).

    A segment is ``settled`` (known to repeat) if it has more copies than representatives.
    """
    location = F.struct("key", "start")
    locations = (
        F.array_distinct(F.array(F.min(location), F.max(location)))
        if merge_copies
        else F.array(F.min(location))
    )
    distinct_segments = segments.groupBy(*_CONTENT_KEYS).agg(
        F.count("*").alias("copies"), locations.alias("places")
    )
    return Lookup(
        distinct_segments.withColumn("settled", F.col("copies") > F.size("places")),
        rows_per_key="copies",
    )


def _unresolved_segments(distinct_segments: DataFrame) -> DataFrame:
    """Return the representative segments and total ``bytes`` of each anchor that has an unresolved segment."""
    representatives = distinct_segments.select(
        *_CONTENT_KEYS, "settled", F.inline("places")
    )
    anchor_stats = representatives.groupBy("anchor").agg(
        F.count("*").alias("segments"),
        F.sum("size").alias("bytes"),
        F.every("settled").alias("all_settled"),
    )
    return Lookup(anchor_stats.filter("NOT all_settled"), rows_per_key="segments").join(
        representatives, ["anchor"]
    )


def _segment_bounds(
    anchors: np.ndarray, offsets: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, start and end of each run of windows sharing an anchor, given the text ``offsets``."""
    is_start = run_start_mask(anchors)
    start_limits = offsets[1:] - length + 1
    boundaries = np.concatenate([offsets, start_limits])
    is_start[boundaries[(boundaries >= 0) & (boundaries < len(is_start))]] = True
    starts = np.flatnonzero(is_start)
    # Cap the segment length, since periodic text can keep the same anchor indefinitely.
    n_splits = -(-np.diff(starts, append=len(is_start)) // _MAX_SEGMENT_WINDOWS)
    starts = (
        np.repeat(starts, n_splits) + concat_ranges(0, n_splits) * _MAX_SEGMENT_WINDOWS
    )
    ends = np.append(starts[1:], len(is_start)) + length - 1
    row_indices = np.searchsorted(offsets, starts, "right") - 1
    in_bounds = starts < start_limits[row_indices]
    return row_indices[in_bounds], starts[in_bounds], ends[in_bounds]


def _with_text(segments: DataFrame, texts: DataFrame) -> DataFrame:
    """Fetch each segment's bytes from its document, returning one row per segment even for duplicate documents."""
    segments_by_doc = segments.groupBy("key").agg(
        F.collect_list(F.struct("start", *_CONTENT_KEYS)).alias("segments")
    )
    extract_expr = "transform(segments, s -> struct(s.start, s.anchor, s.digest, substring(text, s.start + 1, s.size)))"
    segment_texts = join_lookup(texts, segments_by_doc, ["key"]).select(
        "key", F.inline(F.expr(extract_expr))
    )
    return segment_texts.toDF("key", "start", "anchor", "digest", "text").distinct()


def _find_repeats_in_bucket(segments: pa.Table, length: int, shard_bytes: int) -> tuple:
    """Return the ``key``, ``start`` and ``end`` of the repeated passages in one bucket."""
    (segments,) = segments.sort_by("digest").combine_chunks().to_batches()
    data, sizes = flat_bytes(segments["text"])
    offsets = group_offsets(sizes)
    repeat_starts = np.flatnonzero(
        bwt.repeat_start_mask(data, sizes, length, shard_bytes)
    )
    row_indices = np.searchsorted(offsets, repeat_starts, "right") - 1
    starts = (
        segments["start"].to_numpy()[row_indices] + repeat_starts - offsets[row_indices]
    )
    row_indices, starts, ends = _merge_spans_by_owner(
        row_indices, starts, starts + length
    )
    return segments["key"].take(row_indices), starts, ends


def _merge_spans_by_owner(
    row_indices: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Apply ``merge_spans`` to each row's spans independently."""
    starts, ends = merge_spans(row_indices << 32 | starts, row_indices << 32 | ends)
    return starts >> 32, starts & 0xFFFFFFFF, ends & 0xFFFFFFFF


def _maximal_runs(spans: DataFrame) -> DataFrame:
    """Merge the spans of each ``key`` into maximal spans, returned in the ``removed`` column."""

    def merge_batch(batch: pa.RecordBatch) -> tuple:
        starts, ends = (
            column.to_numpy() for column in batch["spans"].flatten().flatten()
        )
        row_indices, *bounds = _merge_spans_by_owner(
            group_indices(batch["spans"].value_lengths().to_numpy()), starts, ends
        )
        merged = pa.StructArray.from_arrays(bounds, ["start", "end"])
        return batch["key"], to_list_array(
            merged, np.bincount(row_indices, minlength=len(batch))
        )

    spans_by_doc = spans.groupBy("key").agg(
        F.collect_set(F.struct("start", "end")).alias("spans")
    )
    return map_partitions(
        spans_by_doc, partial(map, merge_batch), f"key binary, removed {_SPANS_TYPE}"
    )


def _remove_spans(batch: pa.RecordBatch) -> tuple:
    texts = batch["text"].to_pylist()
    removed = [spans or [] for spans in batch["removed"].to_pylist()]
    cleaned = []
    for text, spans in zip(texts, removed):
        bounds = [0, *(bound for span in spans for bound in span.values()), len(text)]
        cleaned.append(
            b"".join(text[start:end] for start, end in zip(bounds[::2], bounds[1::2]))
        )
    return batch["doc_id"], list(map(len, texts)), removed, cleaned
