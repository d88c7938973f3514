"""Detect near duplicates with SimHash and meet-in-the-middle Hamming ball hashing.

Two fingerprints differ in at most ``2r`` bits if and only if some variant is within ``r`` bits of both. Each distinct
fingerprint therefore emits all variants within half the maximum distance, and pairs that share one are verified.

There are 2,081 variants within two bits, so they are shuffled in bundles: one row represents all variants of a
fingerprint that have the same low bits, and the task for that bucket expands them. A bucket that is oversized,
because the corpus is large or skewed by near duplicates, is split on eight more bits until it fits.
"""

from functools import partial, reduce
from itertools import combinations, repeat
from math import comb

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackrecord.llm.arrays import (
    GOLDEN_GAMMA,
    group_sums,
    group_offsets,
    concat_ranges,
    run_start_mask,
    find_runs,
)
from trackrecord.llm.batches import flat_bytes, map_groups, map_texts
from trackrecord.llm.documents import (
    row_key,
    unique_column_name,
    select_texts,
    with_component_id,
)
from trackrecord.llm.words import shingle_counts, split_words
from trackrecord.operators.joins import Lookup
from trackrecord.session import get_shuffle_partitions
from trackrecord.sources.scratch import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42

# Maximum number of variants that a task expands at a time.
BUCKET_VARIANTS = 4_000_000

_SPLIT_BITS = 8


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's ``doc_id``, hex ``fingerprint`` and ``component_id`` (its connected component's smallest id).

    Texts are ASCII-lowercased and split on ASCII whitespace. Each fingerprint bit is a majority vote of the shingles'
    XXH64 hashes, with ties giving 0. Fingerprints are linked if their Hamming distance is at most ``max_distance``.

    A text with too few words is a single shingle. Null or blank text has fingerprint 0, which is linked like any other.
    Texts are never truncated. Duplicate rows are preserved. A row with a null id is linked normally but never
    supplies the ``component_id``. Other columns are ignored, and empty input returns an empty result.
    """
    clustered = _assign_components(docs, shingle_words, max_distance)
    return clustered.select(
        "doc_id",
        F.format_string("%016x", "fingerprint").alias("fingerprint"),
        "component_id",
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep only the row with the smallest id in each ``find_near_duplicates`` group, with all columns of ``docs``.

    Null ids sort last, and ties are broken by text digest. Among rows with equal id and text, an arbitrary one is kept.
    """
    key_col = unique_column_name(docs, "key")
    keep_col = unique_column_name(docs, "stays")
    clustered = _assign_components(docs, shingle_words, max_distance)
    canonical_key = F.min(F.struct(F.isnull("doc_id"), "doc_id", "key"))["key"]
    groups = (
        clustered.groupBy("root")
        .agg(canonical_key.alias("first"), F.count("*").alias("members"))
        .filter("members > 1")
    )
    members = Lookup(groups.drop("members")).join(clustered, ["root"])
    keep_flags = Lookup(
        members.select(
            F.col("key").alias(key_col), F.expr("key = first").alias(keep_col)
        ).distinct()
    )
    flagged = keep_flags.join(docs.withColumn(key_col, row_key()), [key_col], "left")
    return (
        flagged.filter(F.isnull(keep_col))
        .union(flagged.filter(F.col(keep_col)).dropDuplicates([key_col]))
        .drop(key_col, keep_col)
    )


def find_hamming_links(
    fingerprints: DataFrame, max_distance: int, bucket_variants: int = BUCKET_VARIANTS
) -> DataFrame:
    """Return ``fingerprint`` edges ``(a, b)`` with the same connected components as all pairs within ``max_distance``."""
    radius = -(-max_distance // 2)
    n_partitions = get_shuffle_partitions(fingerprints.sparkSession)
    distinct_fingerprints = materialize(
        fingerprints.select("fingerprint").distinct().repartition(n_partitions)
    )
    bundles = distinct_fingerprints.withColumn("flipped", F.lit(0).cast("long"))
    bucketed_dfs = []
    remaining_flips = radius - F.bit_count("flipped")
    for depth in range(_SPLIT_BITS, 65, _SPLIT_BITS):
        masks = F.array(
            *(
                F.lit(_flip_masks(depth - _SPLIT_BITS, depth, r))
                for r in range(radius + 1)
            )
        )[remaining_flips]
        bundles = bundles.select(
            "fingerprint", "flipped", F.explode(masks).alias("more")
        )
        bundles = bundles.selectExpr(
            "fingerprint", "flipped | more AS flipped"
        ).withColumn("bucket", _low_bits(depth))
        n_variants = F.lit(
            [sum(comb(64 - depth, k) for k in range(r + 1)) for r in range(radius + 1)]
        )[remaining_flips]
        bucket_sizes = bundles.groupBy("bucket").agg(
            F.sum(n_variants).alias("variants")
        )
        oversized = Lookup(
            bucket_sizes.filter(
                (F.col("variants") > bucket_variants) & F.lit(depth < 64)
            ).select("bucket")
        )
        within_limit = (
            oversized.join(bundles, ["bucket"], "left_anti")
            if oversized.count
            else bundles
        )
        bucketed_dfs.append(
            within_limit.select(F.lit(depth).alias("depth"), "bucket", "fingerprint")
        )
        if not oversized.count:
            break
        bundles = oversized.join(bundles, ["bucket"], "left_semi")
    find_edges = partial(_find_collisions, radius=radius, max_distance=max_distance)
    return map_groups(
        reduce(DataFrame.union, bucketed_dfs),
        ["depth", "bucket"],
        find_edges,
        "a long, b long",
    ).distinct()


def simhash(texts: pa.Array, shingle_words: int) -> np.ndarray:
    """Compute the SimHash fingerprint of each text as a signed 64-bit integer."""
    words, word_counts = split_words(pc.ascii_lower(texts))
    data, sizes = flat_bytes(
        pc.binary_join_element_wise(words.cast(pa.string()), "", " ")
    )
    n_shingles = shingle_counts(word_counts, shingle_words)
    word_offsets = group_offsets(word_counts)
    byte_offsets = group_offsets(sizes)
    starts = concat_ranges(word_offsets[:-1], n_shingles)
    ends = np.minimum(starts + shingle_words, np.repeat(word_offsets[1:], n_shingles))
    shingles = map(
        data.tobytes().__getitem__,
        map(slice, byte_offsets[starts].tolist(), (byte_offsets[ends] - 1).tolist()),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64, len(starts)
    )
    fingerprints = np.zeros(len(texts), np.int64)
    for bit in range(64):
        fingerprints |= (
            2 * group_sums(hashes >> bit & 1, n_shingles) > n_shingles
        ).astype(np.int64) << bit
    return fingerprints


def _assign_components(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's ``doc_id``, ``key`` and ``fingerprint``, with its component's ``root`` and ``component_id``."""
    fingerprints = map_texts(
        select_texts(docs, row_key().alias("key")),
        lambda batch: (
            batch["doc_id"],
            batch["key"],
            simhash(batch["text"], shingle_words),
        ),
        "doc_id long, key binary, fingerprint long",
    )
    fingerprints = materialize(fingerprints)
    return with_component_id(
        fingerprints, "fingerprint", find_hamming_links(fingerprints, max_distance)
    )


def _low_bits(depth: int) -> Column:
    return F.expr("fingerprint ^ flipped").bitwiseAND(F.lit(_low_mask(depth)))


def _low_mask(depth: int) -> int:
    return (1 << depth) - 1 if depth < 64 else -1


def _flip_masks(low: int, high: int, radius: int) -> np.ndarray:
    """Return every XOR mask that flips at most ``radius`` bits in positions ``[low, high)``."""
    bit_subsets = (
        bits
        for size in range(radius + 1)
        for bits in combinations([1 << b for b in range(low, high)], size)
    )
    return np.fromiter(map(sum, bit_subsets), np.uint64).view(np.int64)


def _find_collisions(
    bundles: pa.Table, radius: int, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Expand one bucket's variants and link the fingerprints that share a variant to the one nearest to it.

    Every close pair has a variant whose nearest fingerprint is close to both, so these star graphs keep it connected.
    """
    depth = bundles["depth"][0].as_py()
    bucket = bundles["bucket"][0].as_py()
    fingerprints = bundles["fingerprint"].to_numpy()
    remaining_flips = radius - np.bitwise_count(
        ((fingerprints ^ bucket) & _low_mask(depth)).view(np.uint64)
    )
    fingerprints, remaining_flips = fingerprints[
        np.argsort(remaining_flips, kind="stable")
    ], np.sort(remaining_flips)
    base_variants = fingerprints & ~_low_mask(depth) | bucket
    masks_by_radius = [
        _flip_masks(depth, 64, r) for r in range(remaining_flips[-1] + 1)
    ]
    variants = np.concatenate(
        [
            (base_variants[remaining_flips == r, None] ^ masks).ravel()
            for r, masks in enumerate(masks_by_radius)
        ]
    )

    candidates = _candidate_duplicate_indices(variants)
    bundle_ends = np.cumsum(
        np.array([len(masks) for masks in masks_by_radius])[remaining_flips]
    )
    source_fingerprints = fingerprints[
        np.searchsorted(bundle_ends, candidates, "right")
    ]
    variants = variants[candidates]
    order = np.lexsort(
        (
            source_fingerprints,
            _hamming_distance(source_fingerprints, variants),
            variants,
        )
    )
    starts, sizes = find_runs(variants[order])
    a = source_fingerprints[order]
    b = np.repeat(source_fingerprints[order][starts], sizes)
    is_match = (a != b) & (_hamming_distance(a, b) <= max_distance)
    return _spanning_stars(a[is_match], b[is_match])


def _hamming_distance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.bitwise_count((a ^ b).view(np.uint64))


def _candidate_duplicate_indices(values: np.ndarray) -> np.ndarray:
    """Return the indices of all duplicate values, plus a few false positives. Much faster than an ``argsort``."""
    index_bits = len(values).bit_length()
    packed = values.view(
        np.uint64
    ) * GOLDEN_GAMMA >> index_bits << index_bits | np.arange(
        len(values), dtype=np.uint64
    )
    packed.sort()
    is_run_start = run_start_mask(packed >> index_bits)
    return (
        packed[~(is_run_start & np.roll(is_run_start, -1))] & (1 << index_bits) - 1
    ).view(np.int64)


def _spanning_stars(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Reduce a bucket's edges to one from each fingerprint to the smallest in its connected component."""
    nodes, edges = np.unique(np.concatenate([a, b]), return_inverse=True)
    edges = edges.reshape(2, -1)
    roots = np.arange(len(nodes))
    while edges.size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(next_roots := roots[roots], roots):
            roots = next_roots
        edges = roots[edges]
        edges = edges[:, edges[0] != edges[1]]
    is_leaf = roots != np.arange(len(nodes))
    return nodes[is_leaf], nodes[roots[is_leaf]]
