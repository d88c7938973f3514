"""Exact self-join of documents on the Jaccard similarity of their word n-grams, using vertical partitioning.

The global n-gram order is split into fragments, as in Rong et al., "Fast and scalable distributed set similarity joins
for big data analytics" (2017). A pair is verified by computing its overlap per fragment and summing the results.
Candidate pairs come from three filters on finer fragments, none of which produces false negatives:

1. A text is a *candidate* only if another text shares one of its largest segments. For all other texts, only the
   signatures of those segments are shuffled.
2. Candidates are compared only if they share one of their rarest segments, which excludes common passages.
3. Their segment sizes must match in nearly all fragments. This check runs on tiles of bounded size.

N-grams are compared by 64-bit hashes. See ``fragments`` for terminology.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import cached_property, partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trackrecord.llm.arrays import (
    group_sums,
    group_offsets,
    group_indices,
    concat_ranges,
    run_start_mask,
    find_runs,
)
from trackrecord.llm.batches import Batches, to_list_array, map_partitions, map_texts
from trackrecord.llm.documents import select_texts
from trackrecord.llm.fragments import Sets
from trackrecord.operators.components import connected_components
from trackrecord.operators.joins import BUSY_KEYS, KeySet, Lookup, join_lookup
from trackrecord.session import run_concurrently, get_shuffle_partitions
from trackrecord.sources.scratch import materialize, materialize_as_parquet

# Overlaps are computed in 2 ** OVERLAP_LEVEL fragments.
OVERLAP_LEVEL = 2

# A tile compares two blocks of a large group. Approximate block size limits, in texts and in bytes of parity bitmaps.
BLOCK_TEXTS = 256
BLOCK_BYTES = 8 * 1024 * 1024

# Offsets from a pair's comparison level: one so the rarest segments are at most half of all, one for parity bitmaps.
_RARITY_LEVELS = 1
_PARITY_LEVELS = 5
_MIN_PARITY_LEVEL = 10

# Approximate number of edges each task merges locally before the distributed connected components step.
_LINKS_PER_TASK = 1_000_000

# To mitigate skew, a text that is the target of many pairs is replicated with one salt per this many pairs.
_PAIRS_PER_SALT = 64

# Pairs are filtered in chunks of this many bitmap words, first using bitmaps XOR-folded by this factor.
_WORDS_PER_STEP = 256 * 1024
_FOLDS = 4

_TILE_KEYS = ("level", "first", "seekers", "targets")

_MAX_RARE_FREQUENCY = 64
_QUOTA_BASE = 8
_SETS_PER_STEP = 64


class JaccardJoin:
    """Match texts whose sets of ``width``-word n-grams have a Jaccard similarity of at least ``threshold``.

    Texts are ASCII-lowercased and split on ASCII whitespace. A text with fewer than ``width`` words is one n-gram.
    Null, empty and blank texts have no n-grams and never match. The threshold is inclusive, and texts may have any
    length. Null ids and duplicate rows are preserved, other columns are ignored, and empty input gives empty results.
    """

    def __init__(
        self,
        docs: DataFrame,
        width: int = 5,
        threshold: float = 0.8,
        block_texts: int = BLOCK_TEXTS,
    ):
        if width < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "An n-gram needs a word, and the threshold must be above 0 and at most 1"
            )
        self._threshold = Fraction(threshold).limit_denominator(1_000_000)
        self._block_texts = block_texts
        texts = select_texts(docs).withColumn("digest", F.unhex(F.md5("text")))
        schema = "doc_id long, digest binary, n_shingles long, signatures array<long>"
        signatures = materialize_as_parquet(
            map_texts(
                texts, partial(_compute_signatures, width, self._threshold), schema
            )
        )
        candidates = KeySet(_find_candidate_tags(signatures), "tag").restrict(
            texts.select("*", _row_tag())
        )
        deduplicated = candidates.select("digest", "text").dropDuplicates(["digest"])
        sets = map_texts(
            deduplicated,
            partial(_build_segments, width),
            "digest binary, size long, segments array<array<long>>",
        )
        # The hash is a bijection on 64-bit integers, so node ids are unique and uniformly distributed.
        self._sets = sets = materialize_as_parquet(
            sets.withColumn("node", F.xxhash64(F.monotonically_increasing_id()))
        )
        self._rows, self._members = run_concurrently(
            docs.sparkSession,
            lambda: join_lookup(
                signatures.drop("signatures"),
                sets.select("digest", "node"),
                ["digest"],
                "left",
            ),
            lambda: materialize_as_parquet(
                _candidate_groups(sets, self._threshold)
            ).withColumn("settled", F.lit(False)),
        )

    def groups(self) -> DataFrame:
        """Return each row's ``doc_id``, ``n_shingles`` and ``component_id`` (its connected component's smallest id).

        ``component_id`` is null only if every id in the component is null. Pairs that are already connected are not
        verified, so the cost of a near-duplicate cluster scales with its size rather than its number of pairs.
        """
        return self._in_components(self._roots()).drop("node")

    def groups_with_links(self) -> DataFrame:
        """Return ``groups`` plus ``n_links``, the number of other rows each row matches, including exact duplicates.

        Exact duplicates are counted without being paired. As with ``pairs``, however, every match between distinct
        texts is needed, so the cost of a near-duplicate cluster scales with its number of pairs.
        """
        row_counts = Lookup(
            self._rows.dropna(subset="node")
            .groupBy("node")
            .agg(F.count("*").alias("copies"))
        )
        directed_edges = self._links.selectExpr(
            "stack(2, node, other, other, node) AS (node, partner)"
        )
        match_counts = row_counts.join(directed_edges, ["node"]).selectExpr(
            "partner AS node", "copies"
        )
        match_counts = match_counts.union(
            row_counts.table.selectExpr("node", "copies - 1")
        )
        df = self._in_components(
            Lookup(_compute_components(self._links.select("node", "other")))
        )
        result = join_lookup(
            df,
            match_counts.groupBy("node").agg(F.sum("copies").alias("n_links")),
            ["node"],
            "left",
        )
        return result.drop("node").fillna(0, "n_links")

    def pairs(self) -> DataFrame:
        """Return all matching pairs of distinct texts as ``doc_id``, ``other_id``, ``overlap`` and ``similarity``.

        Each text is represented by the smallest id among its exact duplicates, and ``doc_id`` is the pair's smaller id.
        """
        doc_ids = Lookup(
            self._rows.filter(F.col("node").isNotNull())
            .groupBy("node")
            .agg(F.min("doc_id").alias("id"))
        )
        edges = self._links
        joined = doc_ids.join(edges, ["node"]).selectExpr(
            "other AS node", "id AS first_id", "overlap", "similarity"
        )
        ids = F.sort_array(F.array("id", "first_id"))
        return doc_ids.join(joined, ["node"]).select(
            ids[0].alias("doc_id"), ids[1].alias("other_id"), *edges.columns[2:]
        )

    @cached_property
    def _links(self) -> DataFrame:
        """All edges of the similarity graph, one row per matching pair of nodes."""
        return materialize_as_parquet(
            self._verify(
                materialize_as_parquet(
                    self._candidates(self._members, None, None, False)
                )
            )
        )

    def _in_components(self, roots: Lookup | None) -> DataFrame:
        df = self._rooted(self._rows, roots)
        component_ids = (
            df.filter(F.col("root").isNotNull())
            .groupBy("root")
            .agg(F.min("doc_id").alias("component_id"))
        )
        joined = join_lookup(df, component_ids, ["root"], "left")
        return joined.select(
            "node",
            "doc_id",
            "n_shingles",
            F.coalesce("component_id", "doc_id").alias("component_id"),
        )

    def _roots(self) -> Lookup | None:
        """Map each ``node`` connected to a smaller node to its ``root``. Return None if there are no candidate pairs.

        The first iteration verifies one candidate per text. Later iterations raise the quota for texts outside their
        group's largest component, until no unverified cross-component candidates remain. A text is ``settled`` once
        all its candidates are verified, and pairs of settled texts need not be filtered again.
        """
        roots, members = None, self._members
        for iteration in count():
            quota = _QUOTA_BASE**iteration**2
            pairs = materialize_as_parquet(
                self._candidates(members, roots, quota, first_block_only=not iteration)
            )
            (max_rank,) = pairs.agg(F.max("turn")).first()
            if max_rank:
                edges = materialize_as_parquet(
                    self._verify(pairs).select("node", "other")
                )
                roots = Lookup(
                    _compute_components(
                        edges if roots is None else edges.union(roots.table)
                    )
                )
            if iteration and (max_rank or 0) < quota:
                return roots
            if iteration:
                nodes_at_quota = pairs.filter(F.col("turn") == quota).select(
                    "node", "turn"
                )
                flagged = join_lookup(self._members, nodes_at_quota, ["node"], "left")
                members = flagged.withColumn("settled", F.col("turn").isNull()).drop(
                    "turn"
                )

    def _candidates(
        self,
        members: DataFrame,
        roots: Lookup | None,
        quota: int | None,
        first_block_only: bool,
    ) -> DataFrame:
        """Return each ``node``'s nearest ``quota`` candidates (``other``) in other components, ranked by ``turn``."""
        tiles = _assign_tiles(
            self._rooted(members, roots), self._block_texts, first_block_only
        )
        # Tiles are compute-heavy for their size, so set the partition count to stop Spark from coalescing them.
        partitioned = tiles.repartition(
            get_shuffle_partitions(tiles.sparkSession), *_TILE_KEYS
        )
        sorted_tiles = partitioned.sortWithinPartitions(*_TILE_KEYS, "block", "node")
        filter_pairs = partial(_filter_candidate_pairs, self._threshold, quota)
        candidates = map_partitions(
            sorted_tiles, filter_pairs, "node long, other long, distance long"
        )
        pairs = (
            candidates.repartition("node")
            .groupBy("node", "other")
            .agg(F.min("distance").alias("distance"))
        )
        ranked = pairs.withColumn(
            "turn",
            F.row_number().over(
                Window.partitionBy("node").orderBy("distance", "other")
            ),
        )
        return ranked if quota is None else ranked.filter(F.col("turn") <= quota)

    def _verify(self, pairs: DataFrame) -> DataFrame:
        """Sum the per-fragment overlaps of ``pairs`` and keep the pairs that meet the similarity threshold."""
        keys = ["node", "other"]
        endpoints = pairs.selectExpr(
            "stack(2, node, true, other, false) AS (node, seeks)"
        ).groupBy("node")
        num_salts = F.ceil(F.count_if(~F.col("seeks")) / _PAIRS_PER_SALT)
        roles = Lookup(
            endpoints.agg(F.max("seeks").alias("seeks"), num_salts.alias("lanes"))
        )
        segments = roles.join(self._sets, ["node"]).select(
            "*", F.posexplode("segments").alias("fragment", "segment")
        )
        target_pairs = roles.join(
            pairs.selectExpr("other AS node", "struct(*) AS pair"), ["node"]
        )
        probes = segments.filter("seeks").selectExpr(
            "node", "fragment", "size AS own_size", "segment AS own_segment"
        )
        probes = probes.join(
            target_pairs.selectExpr("pair.*", "pmod(pair.node, lanes) AS lane").hint(
                "merge"
            ),
            "node",
        )
        targets = segments.filter("lanes > 0").selectExpr(
            "node AS other",
            "fragment",
            "size",
            "segment",
            "explode(sequence(0, lanes - 1)) AS lane",
        )
        joined = probes.join(targets.hint("merge"), ["other", "fragment", "lane"])
        partial_overlap = F.size(F.array_intersect("own_segment", "segment"))
        totals = joined.groupBy(*keys, F.expr("own_size + size AS sizes")).agg(
            F.sum(partial_overlap).alias("overlap")
        )
        overlap = F.col("overlap")
        union_size = F.col("sizes") - F.col("overlap")
        matches = totals.filter(
            overlap * self._threshold.denominator
            >= union_size * self._threshold.numerator
        )
        return matches.select(
            *keys, overlap, (overlap / union_size).alias("similarity")
        )

    @staticmethod
    def _rooted(df: DataFrame, roots: Lookup | None) -> DataFrame:
        if roots is None:
            return df.withColumn("root", F.col("node"))
        return roots.join(df, ["node"], "left").withColumn(
            "root", F.coalesce("root", "node")
        )


def _compute_signatures(
    width: int, threshold: Fraction, batch: pa.RecordBatch
) -> tuple:
    """Compute each text's n-gram count and the signatures of its ``slack + 1`` largest segments."""
    sets = Sets.of_texts(batch["text"], width)
    set_indices, levels, replicas = sets.filed(threshold)
    signatures, sizes = replicas.signatures(levels)
    size_order = np.argsort((group_indices(1 << levels) << 32) - sizes, stable=True)
    prefix_lengths = replicas.slack(threshold) + 1
    prefix_signatures = signatures[
        size_order[concat_ranges(group_offsets(1 << levels)[:-1], prefix_lengths)]
    ]
    counts = np.bincount(set_indices, prefix_lengths, len(batch)).astype(np.int64)
    return (
        batch["doc_id"],
        batch["digest"],
        sets.sizes,
        to_list_array(prefix_signatures, counts),
    )


def _row_tag() -> Column:
    """Return a row lookup key that avoids reading the text when possible. Rows sharing a key are selected together."""
    return F.coalesce("doc_id", F.xxhash64("digest")).alias("tag")


def _find_candidate_tags(doc_signatures: DataFrame) -> DataFrame:
    """Return the ``tag`` of each row that shares a signature with another. May include duplicates and false positives.

    Range partitioning and sorting make equal signatures adjacent and spread hot keys over many tasks. The first and
    last rows of a partition may have a match in a neighbouring partition, so they are always included.
    """

    def find_adjacent_duplicates(batches: Batches) -> Iterator[tuple]:
        last_row = None
        for batch in batches:
            rows = np.array([batch["signature"].to_numpy(), batch["tag"].to_numpy()])
            signatures, tags = np.hstack(
                [rows[:, :1] if last_row is None else last_row, rows]
            )
            match_indices = np.flatnonzero(signatures[1:] == signatures[:-1])
            last_row = rows[:, -1:]
            yield (np.union1d(tags[match_indices], tags[match_indices + 1]),)
        if last_row is not None:
            yield (last_row[1],)

    exploded = doc_signatures.select(
        F.explode("signatures").alias("signature"), _row_tag()
    )
    partitioned = exploded.repartitionByRange("signature", "tag").sortWithinPartitions(
        "signature"
    )
    return map_partitions(partitioned, find_adjacent_duplicates, "tag long")


def _build_segments(width: int, batch: pa.RecordBatch) -> tuple:
    """Vertically partition each text's n-gram set into one segment per fragment at ``OVERLAP_LEVEL``."""
    sets = Sets.of_texts(batch["text"], width)
    levels = np.full(len(batch), OVERLAP_LEVEL)
    segments = to_list_array(sets.hashes.view(np.int64), sets.segment_sizes(levels))
    return batch["digest"], sets.sizes, to_list_array(segments, 1 << levels)


def _iter_set_chunks(batches: Batches) -> Iterator[tuple[np.ndarray, Sets]]:
    """Yield nodes and their sets in small chunks, to limit memory use at the finest fragment level."""
    for batch in batches:
        for start in range(0, len(batch), _SETS_PER_STEP):
            chunk = batch.slice(start, _SETS_PER_STEP)
            hashes = chunk["segments"].flatten().flatten().to_numpy().view(np.uint64)
            yield chunk["node"].to_numpy(), Sets(hashes, chunk["size"].to_numpy())


def _candidate_groups(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Group nodes, with their ``size`` and ``parities``, so that every similar pair shares a ``group``.

    Near duplicates share many segments. To avoid comparing them once per segment, all segments with the same smallest
    node are merged into one group.
    """

    def compute_features(batches: Batches) -> Iterator[tuple]:
        for nodes, chunk in _iter_set_chunks(batches):
            set_indices, levels, replicas = chunk.filed(threshold)
            rarity_levels = levels + _RARITY_LEVELS
            parity_levels = np.maximum(levels + _PARITY_LEVELS, _MIN_PARITY_LEVEL)
            signatures = to_list_array(
                replicas.signatures(rarity_levels)[0], 1 << rarity_levels
            )
            parities = to_list_array(
                replicas.parities(parity_levels), 1 << parity_levels - 6
            )
            yield nodes[set_indices], levels, replicas.sizes, (
                1 << rarity_levels
            ) - replicas.slack(threshold) - 1, signatures, parities

    schema = "node long, level int, size long, spare long, signatures array<long>, parities array<long>"
    features = materialize_as_parquet(
        map_partitions(sets.drop("digest"), compute_features, schema)
    )
    exploded = features.select(
        "node", "level", "spare", F.explode("signatures").alias("signature")
    )
    frequency_window = Window.partitionBy("node", "level").orderBy(
        F.desc("holders"), "signature"
    )
    shared_signatures = _with_signature_frequency(exploded).filter("holders > 1")
    rarest = shared_signatures.withColumn(
        "place", F.row_number().over(frequency_window)
    ).filter("place > spare")
    members = (
        rarest.select("node", "level", "first")
        .distinct()
        .join(features.hint("merge"), ["node", "level"])
    )
    return members.select(
        F.struct("level", "first").alias("group"), "node", "size", "parities"
    )


def _with_signature_frequency(signatures: DataFrame) -> DataFrame:
    """Add each signature's frequency (``holders``) and smallest node (``first``). Broadcast hot keys to avoid skew."""
    aggregates = {"holders": F.count("*"), "first": F.min("node")}
    stats = signatures.groupBy("signature").agg(
        *(agg.alias(name) for name, agg in aggregates.items())
    )
    hot_keys = materialize(
        stats.filter(F.col("holders") > _MAX_RARE_FREQUENCY)
        .orderBy(F.desc("holders"))
        .limit(BUSY_KEYS)
    )
    joined = signatures.join(F.broadcast(hot_keys), "signature", "left")
    window = Window.partitionBy("signature")
    rare = joined.filter("holders IS NULL").withColumns(
        {name: agg.over(window) for name, agg in aggregates.items()}
    )
    return joined.filter("holders IS NOT NULL").unionByName(rare)


def _assign_tiles(
    members: DataFrame, block_texts: int, first_block_only: bool
) -> DataFrame:
    """Replicate group members to tiles, each pairing a probe block (``seekers``) with a target block (``targets``).

    A group's core is its largest component or its ``settled`` members, whichever is larger. The core fills the first
    blocks and never probes. Every other block probes itself and all earlier blocks, or only the first block if
    ``first_block_only`` is set.
    """
    # Settled members are also counted under a null root.
    cores = members.selectExpr(
        "group", "explode(if(settled, array(root, NULL), array(root))) AS root"
    )
    groups = (
        cores.groupBy("group", "root").agg(F.count("*").alias("size")).groupBy("group")
    )
    groups = groups.agg(
        F.expr("sum(if(root IS NULL, 0, size)) AS all"),
        F.expr("max(struct(size, root)) AS core"),
    )
    active_groups = groups.filter("core.size < all").selectExpr(
        "group", "all", "if(core.size > 1, core, NULL) AS core"
    )
    block_size = (
        f"greatest(1, least({block_texts}, {BLOCK_BYTES // 8} div size(parities)))"
    )
    with_block_counts = join_lookup(members, active_groups, ["group"]).selectExpr(
        *members.columns,
        "core IS NOT NULL AND coalesce(root = core.root, settled) AS in_core",
        f"ceil(coalesce(core.size, 0) / {block_size}) AS core_blocks",
        f"ceil((all - coalesce(core.size, 0)) / {block_size}) AS other_blocks",
    )
    # Assign blocks by node id range so that a pair has the same probe node in every group.
    position = "((node >> 32) + 2147483648)"
    block_id = f"if(in_core, ({position} * core_blocks) >> 32, core_blocks + (({position} * other_blocks) >> 32))"
    blocks = with_block_counts.selectExpr(
        "*", f"{block_id} AS block", "core_blocks + other_blocks - 1 AS last"
    )
    paired_blocks = f"sequence(if(in_core, core_blocks, 0), if({first_block_only} AND block > 0, 0, last))"
    replicas = blocks.selectExpr(
        "group.*",
        "node",
        "root",
        "size",
        "parities",
        "block",
        f"explode({paired_blocks}) AS met",
    )
    return replicas.selectExpr(
        "* EXCEPT (met)",
        "greatest(block, met) AS seekers",
        "least(block, met) AS targets",
    )


def _tile_starts(rows: pa.RecordBatch) -> np.ndarray:
    return np.flatnonzero(
        np.any([run_start_mask(rows[name].to_numpy()) for name in _TILE_KEYS], axis=0)
    )


def _rebatch_by_tile(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted rows so that each batch contains only complete tiles from a single level."""
    remainder = None
    for batch in batches:
        rows = (
            batch
            if remainder is None
            else pa.Table.from_batches([remainder, batch])
            .combine_chunks()
            .to_batches()[0]
        )
        last_start = _tile_starts(rows)[-1]
        yield from (
            rows.slice(start, size)
            for start, size in zip(*find_runs(rows["level"].to_numpy()[:last_start]))
        )
        remainder = rows.slice(last_start)
    if remainder is not None:
        yield remainder


def _tile_pairs(
    rows: pa.RecordBatch, chunk_size: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield row indices pairing each probe with earlier targets in its tile, about ``chunk_size`` pairs at a time."""
    starts = _tile_starts(rows)
    blocks = rows["block"].to_numpy()
    sizes = np.diff(starts, append=len(rows))
    target_counts = np.repeat(
        group_sums(blocks == rows["targets"].to_numpy(), sizes, np.int64), sizes
    )
    tile_offsets = np.repeat(starts, sizes)
    pair_counts = np.minimum(concat_ranges(0, sizes), target_counts) * (
        blocks == rows["seekers"].to_numpy()
    )
    for start, size in zip(*find_runs(group_offsets(pair_counts)[:-1] // chunk_size)):
        chunk = slice(start, start + size)
        yield start + group_indices(pair_counts[chunk]), concat_ranges(
            tile_offsets[chunk], pair_counts[chunk]
        )


def _filter_candidate_pairs(
    threshold: Fraction, quota: int | None, batches: Batches
) -> Iterator[tuple]:
    """Yield each probe's nearest ``quota`` earlier targets in other components that pass the size and parity filters.

    Most tiles contain only two or three texts, so pairs from many tiles are filtered together.
    """
    diff_numerator = threshold.denominator - threshold.numerator
    diff_denominator = threshold.denominator + threshold.numerator
    for rows in _rebatch_by_tile(batches):
        nodes, roots, sizes = (
            rows[name].to_numpy() for name in ("node", "root", "size")
        )
        parities = (
            rows["parities"].flatten().to_numpy().view(np.uint64).reshape(len(rows), -1)
        )
        folded = np.bitwise_xor.reduce(parities.reshape(len(rows), _FOLDS, -1), axis=1)
        for probes, targets in _tile_pairs(
            rows, _WORDS_PER_STEP // parities.shape[1] + 1
        ):
            for bits in folded, parities:
                distances = np.bitwise_count(
                    bits.take(probes, 0) ^ bits.take(targets, 0)
                ).sum(axis=1, dtype=np.int64)
                distances = np.maximum(
                    distances, np.abs(sizes[probes] - sizes[targets])
                )
                mask = (
                    distances * diff_denominator
                    <= (sizes[probes] + sizes[targets]) * diff_numerator
                ) & (roots[probes] != roots[targets])
                probes = probes[mask]
                targets = targets[mask]
                distances = distances[mask]
            indices = np.lexsort((distances, probes))
            indices = (
                indices
                if quota is None
                else indices[concat_ranges(0, find_runs(probes)[1]) < quota]
            )
            if len(indices):
                yield nodes[probes[indices]], nodes[targets[indices]], distances[
                    indices
                ]


def _compute_components(edges: DataFrame) -> DataFrame:
    """Compute connected components, first reducing each bounded-size partition of edges to star graphs."""

    def reduce_to_stars(batches: Batches) -> Iterator[tuple]:
        endpoints = np.hstack(
            [
                np.zeros((2, 0), np.int64),
                *(np.array(batch.columns) for batch in batches),
            ]
        )
        nodes, endpoints = np.unique(endpoints, return_inverse=True)
        roots = np.arange(len(nodes))
        while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
            np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
            while not np.array_equal(roots, roots[roots]):
                roots = roots[roots]
            endpoints = roots[endpoints]
        non_roots = np.flatnonzero(roots != np.arange(len(nodes)))
        yield nodes[non_roots], nodes[roots[non_roots]]

    num_partitions = edges.count() // _LINKS_PER_TASK + 1
    stars = map_partitions(
        edges.repartition(num_partitions), reduce_to_stars, "node long, root long"
    )
    return stars if num_partitions == 1 else connected_components(stars)
