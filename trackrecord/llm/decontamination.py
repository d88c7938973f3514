"""Detect benchmark contamination in documents using size-partitioned MinHash containment search.

Based on Zhu et al., "LSH Ensemble" (2016). MinHash estimates Jaccard similarity, which decreases for a contained
item as the document grows. Documents and items are therefore partitioned by shingle count, in powers of two, and
each pair of partitions uses a signature long enough to detect its least similar true match.

Signatures use one-permutation MinHash: the hash range is split into equal bins, and each bin keeps its minimum. This
costs one hash per shingle regardless of signature length. Each bin is an LSH band, so a document and an item that
collide in any bin form a candidate pair. A prompt shared by many items makes all of them candidates, so each
document's candidates are prefiltered in bulk on shingle hashes, and the remainder are verified on their words.

Item signatures are computed on the executors. Small benchmarks are broadcast, so the corpus is scanned once without
a shuffle. For larger ones, only a Bloom filter of item shingles is broadcast, and the document shingles that pass
it are joined to the items.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from math import ceil, expm1

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trackrecord.llm import bloom
from trackrecord.llm.arrays import (
    count_values,
    group_sums,
    mix64,
    group_offsets,
    group_indices,
    concat_ranges,
    find_runs,
)
from trackrecord.llm.batches import (
    BATCH_BYTES,
    ROW_BYTES,
    Batches,
    to_list_array,
    split_batches,
    map_groups,
    map_partitions,
)
from trackrecord.llm.documents import (
    row_key,
    unique_column_name,
    select_texts,
    text_or_empty,
)
from trackrecord.llm.words import (
    hash_shingles,
    hash_strings,
    shingle_counts,
    split_words,
)
from trackrecord.operators.joins import join_lookup, salted_join
from trackrecord.sources.scratch import (
    materialize,
    materialize_with_metrics,
    materialize_as_parquet,
)

_MATCHES_SCHEMA = (
    "key binary, doc_id long, item_id long, shared_shingles long, item_shingles long"
)
_ITEMS_SCHEMA = "item binary, item_id long, bytes int, width int, words array<string>, hashes array<long>, gaps array<long>"
_SIGNATURES_SCHEMA = (
    "key binary, width int, partition int, hashes array<long>, gaps array<long>"
)

# A shingle hash is packed into a 64-bit word together with its text's index in the batch.
_HASH_BITS = 64 - (BATCH_BYTES // ROW_BYTES).bit_length()
_NUM_SIZE_PARTITIONS = 33

# The Bloom filter is capped at 32 MB. Beyond that, more false positives reach the join.
_FILTER_BITS_PER_SHINGLE = 16
_MAX_FILTER_WORDS = 4 * 1024 * 1024
_SLICE_WORDS = 128 * 1024

# Shingles found in more items than this (e.g. from a shared prompt) are joined only if a match could depend on them.
_RARE_SHINGLE_THRESHOLD = 16

# Matches one character of a script written without spaces, plus its combining marks.
# U+30FC and U+FF70 are the kana prolonged sound marks.
_UNSPACED_SCRIPT_PATTERN = r"[\p{Han}\p{Hiragana}\p{Katakana}\x{30FC}\x{FF70}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}\p{Yi}]\p{M}*"


@dataclass(frozen=True)
class SearchConfig:
    """Match criteria and tuning parameters for contamination search.

    A document contains an item if it has at least a ``threshold`` fraction of the item's distinct shingles.
    ``miss_rate`` is the worst-case false negative probability for such a pair. ``block_bytes`` is the maximum size
    of benchmark text to broadcast.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    miss_rate: float = 1e-9
    block_bytes: int = 16 * 1024 * 1024


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, search: SearchConfig = SearchConfig()
) -> DataFrame:
    """Return one row per document and ``benchmark`` item (``item_id``, ``text``) that the document contains.

    The output columns are ``doc_id``, ``item_id``, ``shared_shingles``, ``item_shingles`` and their exact ratio,
    ``containment``. Text is tokenized into lowercase runs of letters and digits, ignoring punctuation and layout.
    In Chinese, Japanese, Thai, Lao, Khmer, Burmese and Yi, which have no spaces, each character counts as a word.

    Texts are never truncated. An item shorter than the shingle width becomes a single shingle, so it matches every
    document containing those words consecutively, even if it has only one word. Null texts and texts without words
    never match. The threshold is inclusive, and null ids are preserved. Duplicate documents each produce their own
    rows, while items are deduplicated. Other columns are ignored. The result is empty if either input is empty.
    """
    matches = _find_matches(docs, benchmark, search).drop("key")
    return matches.withColumn(
        "containment", F.col("shared_shingles") / F.col("item_shingles")
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, search: SearchConfig = SearchConfig()
) -> DataFrame:
    """Return the rows of ``docs`` with no ``find_leaks`` match, unchanged. Rows sharing an id are checked separately."""
    key_col = unique_column_name(docs, "key")
    contaminated_keys = (
        _find_matches(docs, benchmark, search)
        .select(F.col("key").alias(key_col))
        .distinct()
    )
    return join_lookup(
        docs.withColumn(key_col, row_key()), contaminated_keys, [key_col], "left_anti"
    ).drop(key_col)


def signature_bins(item_size: int, document_size: int, search: SearchConfig) -> int:
    """Return the power-of-two bin count needed to meet ``search.miss_rate`` for the given shingle counts.

    A shared shingle is missed if an unshared shingle in its bin has a smaller hash. With ``load`` unshared shingles
    per bin, this has probability ``1 - (1 - exp(-load)) / load``. A pair is missed only if all shared shingles are.
    """
    min_shared = max(1, ceil(search.threshold * item_size))
    for bits in range(_HASH_BITS):
        load = (document_size + 2 * item_size) / 2**bits
        if (1 + expm1(-load) / load) ** min_shared <= search.miss_rate:
            return 1 << bits
    return 1 << _HASH_BITS


class _ShingleSets:
    """The distinct shingles of a batch of texts, sorted by text index and hash.

    A shingle's ``gap`` is the XOR of its key with the previous key. The shingle is the minimum of its bin if the
    gap is at least the bin width, so a single sort yields signatures of every length.
    """

    def __init__(self, words: pa.ListArray, width: int):
        word_counts = words.value_lengths().to_numpy().astype(np.int64)
        offsets = group_offsets(word_counts + width - 1)
        padded_hashes = np.zeros(offsets[-1], np.uint64)
        padded_hashes[concat_ranges(offsets[:-1], word_counts)] = hash_strings(
            words.flatten()
        )
        num_shingles = shingle_counts(word_counts, width)
        hashes = (
            hash_shingles(padded_hashes, width)[
                concat_ranges(offsets[:-1], num_shingles)
            ]
            >> 64 - _HASH_BITS
        )
        keys, _ = count_values(
            np.repeat(
                np.arange(len(words), dtype=np.uint64) << _HASH_BITS, num_shingles
            )
            | hashes
        )
        self.words, self.width = words, width
        self.owners = (keys >> _HASH_BITS).view(np.int64)
        self.hashes = keys & (1 << _HASH_BITS) - 1
        self.sizes = np.bincount(self.owners, minlength=len(words))
        self.gaps = np.minimum(
            keys ^ np.concatenate([~keys[:1], keys[:-1]]), 1 << _HASH_BITS
        )
        # Partition p holds texts with a shingle count in [2 ** (p - 1), 2 ** p).
        self.partitions = np.frexp(self.sizes)[1][self.owners]

    def hash_lists(self) -> pa.ListArray:
        """Return the sorted shingle hashes of each text."""
        return to_list_array(self.hashes, self.sizes)

    def signatures(self, listed: np.ndarray | None = None) -> list[pa.ListArray]:
        """Return each text's hashes and gaps, optionally limited to shingles that pass the Bloom filter ``listed``."""
        mask = (
            np.ones(len(self.hashes), bool)
            if listed is None
            else bloom.contains(listed, mix64(self.hashes))
        )
        sizes = group_sums(mask, self.sizes, np.int64)
        return [
            to_list_array(values[mask].view(np.int64), sizes)
            for values in (self.hashes, self.gaps)
        ]


def _words(texts: pa.Array) -> pa.ListArray:
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\p{L}\p{M}\p{N} ]+", " "
    )
    return to_list_array(
        *split_words(
            pc.replace_substring_regex(normalized, _UNSPACED_SCRIPT_PATTERN, r" \0 ")
        )
    )


def _group_by_shingle_width(
    words: pa.ListArray, search: SearchConfig
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each shingle width, in words, with the indices of the items that use it."""
    widths = np.minimum(words.value_lengths().to_numpy(), search.shingle_words)
    return (
        (width, np.flatnonzero(widths == width))
        for width in np.unique(widths[widths > 0]).tolist()
    )


def _bin_widths(item_partition: int, search: SearchConfig) -> np.ndarray:
    """Return the bin width for comparing an item size partition with each document size partition."""
    bin_counts = (
        signature_bins(1 << item_partition - 1, 1 << bits, search)
        for bits in range(_NUM_SIZE_PARTITIONS)
    )
    return np.array(
        [(1 << _HASH_BITS) // num_bins for num_bins in bin_counts], np.uint64
    )


def _find_matches(
    docs: DataFrame, benchmark: DataFrame, search: SearchConfig
) -> DataFrame:
    texts = select_texts(docs, row_key().alias("key"))
    items = benchmark.select(
        F.col("item_id").cast("long").alias("doc_id"), text_or_empty()
    ).distinct()
    items = items.select(
        row_key().alias("item"), F.col("doc_id").alias("item_id"), "text"
    )
    items = map_partitions(
        items, partial(_compute_item_signatures, search=search), _ITEMS_SCHEMA
    )
    items, total_bytes = materialize_with_metrics(
        items, F.sum(F.col("bytes") + ROW_BYTES)
    )
    if (total_bytes or 0) > search.block_bytes:
        return materialize(_find_matches_by_join(texts, items, search))
    item_table = items.drop("item", "bytes").toArrow()
    widths = item_table["width"].unique().to_pylist()
    indexes = {
        width: _build_index(item_table.filter(pc.field("width") == width), search)
        for width in widths
    }
    indexes = docs.sparkSession.sparkContext.broadcast(indexes)
    matches = materialize(
        map_partitions(
            texts,
            partial(_scan_batches, indexes=indexes, search=search),
            _MATCHES_SCHEMA,
        )
    )
    indexes.unpersist()
    return matches


def _compute_item_signatures(batches: Batches, search: SearchConfig) -> Iterator[tuple]:
    for batch in split_batches(batches):
        words = _words(batch["text"])
        for width, rows in _group_by_shingle_width(words, search):
            items = batch.take(rows)
            shingles = _ShingleSets(words.take(rows), width)
            byte_lengths = pc.binary_length(items["text"])
            widths = np.full(len(rows), width, np.int32)
            yield items["item"], items[
                "item_id"
            ], byte_lengths, widths, shingles.words, *shingles.signatures()


def _find_matches_by_join(
    texts: DataFrame, items: DataFrame, search: SearchConfig
) -> DataFrame:
    """Find matches with a distributed join, which supports benchmarks of any size.

    A shared shingle produces a candidate pair if it is a bin minimum on both sides, at the bin width for their size
    partitions. The same join counts shared hashes, so texts are fetched only for candidates with enough overlap.
    """
    items = items.withColumn("partition", F.length(F.bin(F.size("hashes"))))
    stats = (
        items.groupBy("width", "partition")
        .agg(F.sum(F.size("hashes")).alias("shingles"))
        .collect()
    )
    bin_widths = np.zeros((_NUM_SIZE_PARTITIONS, _NUM_SIZE_PARTITIONS), np.int64)
    for row in stats:
        bin_widths[row.partition] = _bin_widths(row.partition, search)

    bloom_filter = texts.sparkSession.sparkContext.broadcast(
        _build_bloom_filter(items, sum(row.shingles for row in stats))
    )
    compute_signatures = partial(
        _compute_document_signatures,
        widths={row.width for row in stats},
        listed=bloom_filter,
    )
    signatures = materialize_as_parquet(
        map_partitions(texts, compute_signatures, _SIGNATURES_SCHEMA).filter(
            F.size("hashes") > 0
        )
    )
    bloom_filter.unpersist()

    shared = salted_join(
        _explode_shingles(signatures, "key"),
        _select_discriminative_shingles(items, search),
        ["width", "hash"],
    )
    bin_width = F.lit(bin_widths.ravel())[
        F.col("item_partition") * _NUM_SIZE_PARTITIONS + F.col("key_partition")
    ]
    is_candidate = F.col("shortened") | (F.least("key_gap", "item_gap") >= bin_width)
    pairs = shared.groupBy("key", "item").agg(
        (F.max(is_candidate) & (F.count("*") >= F.max("needed"))).alias("passes")
    )
    pairs = materialize_as_parquet(pairs.filter("passes").drop("passes"))
    candidate_docs = materialize_as_parquet(
        join_lookup(texts, pairs.select("key").distinct(), ["key"], "left_semi")
    )
    candidate_items = join_lookup(
        pairs, items.select("item", "item_id", "width", "words"), ["item"]
    )
    return map_partitions(
        salted_join(candidate_items, candidate_docs, ["key"]),
        partial(_verify, search=search),
        _MATCHES_SCHEMA,
    )


def _explode_shingles(signatures: DataFrame, key_col: str) -> DataFrame:
    exploded = signatures.select(
        key_col, "width", "partition", F.inline(F.arrays_zip("hashes", "gaps"))
    )
    return exploded.toDF(
        key_col, "width", f"{key_col}_partition", "hash", f"{key_col}_gap"
    )


def _select_discriminative_shingles(
    items: DataFrame, search: SearchConfig
) -> DataFrame:
    """Select each item's shingles to join on, with the minimum overlap for a match in ``needed``.

    Uses prefix filtering: an item requiring ``k`` shared shingles can drop up to ``k - 1`` of its most frequent
    ones, since any match must share another. This stops a shared prompt from pairing a document with every item
    that uses it. A pruned item (flagged ``shortened``) may have too few shingles left to rely on bin minima, so any
    of its remaining shingles produces a candidate.
    """
    shingles = _explode_shingles(items, "item")
    item_window = Window.partitionBy("item")
    frequent = (
        shingles.groupBy("width", "hash")
        .agg(F.count("*").alias("holders"))
        .filter(F.col("holders") > _RARE_SHINGLE_THRESHOLD)
    )
    # Round down so that floating-point error cannot inflate the required overlap.
    min_overlap = F.greatest(
        F.floor(search.threshold * F.count("*").over(item_window)), F.lit(1)
    )
    num_pruned = F.least(F.count("holders").over(item_window), min_overlap - 1)
    is_kept = (
        F.row_number().over(item_window.orderBy(F.desc_nulls_last("holders"), "hash"))
        > num_pruned
    )
    flagged = join_lookup(shingles, frequent, ["width", "hash"], "left").select(
        *shingles.columns,
        (min_overlap - num_pruned).alias("needed"),
        (num_pruned > 0).alias("shortened"),
        is_kept.alias("kept"),
    )
    return materialize_as_parquet(flagged.filter("kept").drop("kept"))


def _build_bloom_filter(items: DataFrame, num_shingles: int) -> np.ndarray:
    """Build a Bloom filter of all item hashes. Executors build it in slices, and only those slices are collected."""
    num_words = min(
        bloom.word_count(num_shingles, _FILTER_BITS_PER_SHINGLE), _MAX_FILTER_WORDS
    )

    def compute_slots(batch: pa.RecordBatch) -> tuple:
        word_indices, masks = bloom.slots(
            mix64(batch["hashes"].flatten().to_numpy()), num_words
        )
        return word_indices, masks.view(np.int64)

    def build_slice(entries: pa.Table) -> tuple:
        bits = np.zeros(min(num_words, _SLICE_WORDS), np.int64)
        bits[entries["place"].to_numpy() % _SLICE_WORDS] = entries["bits"].to_numpy()
        return [entries["slice"][0].as_py()], [bits.tobytes()]

    entries = map_partitions(
        items.select("hashes"), partial(map, compute_slots), "place int, bits long"
    ).groupBy("place")
    entries = entries.agg(F.bit_or("bits").alias("bits")).withColumn(
        "slice", F.expr(f"place DIV {_SLICE_WORDS}")
    )
    bloom_filter = np.zeros(
        (num_words // _SLICE_WORDS + 1, min(num_words, _SLICE_WORDS)), np.uint64
    )
    for slice_index, bits in map_groups(
        entries, ["slice"], build_slice, "slice long, bits binary"
    ).collect():
        bloom_filter[slice_index] = np.frombuffer(bits, np.uint64)
    return bloom_filter.ravel()[:num_words]


def _compute_document_signatures(
    batches: Batches, widths: set[int], listed: Broadcast
) -> Iterator[tuple]:
    for batch in split_batches(batches):
        words = _words(batch["text"])
        for width in widths:
            shingles = _ShingleSets(words, width)
            yield batch["key"], np.full(len(batch), width), np.frexp(shingles.sizes)[
                1
            ], *shingles.signatures(listed.value)


def _verify(batches: Batches, search: SearchConfig) -> Iterator[tuple]:
    """Filter document-item pairs by exact containment. Each document is shingled once per batch and width."""
    for batch in split_batches(batches):
        texts = batch["text"].dictionary_encode()
        shingle_cache = {}
        counts = []
        words = _words(texts.dictionary)
        for doc_index, width, item_words in zip(
            texts.indices.to_pylist(), batch["width"].to_pylist(), batch["words"]
        ):
            if (doc_index, width) not in shingle_cache:
                shingle_cache[doc_index, width] = _exact_shingles(
                    words[doc_index], width
                )
            item_shingles = _exact_shingles(item_words, width)
            counts.append(
                (
                    len(item_shingles & shingle_cache[doc_index, width]),
                    len(item_shingles),
                )
            )
        overlap, item_sizes = np.array(counts, np.int64).T
        rows = np.flatnonzero(overlap / item_sizes >= search.threshold)
        yield *batch.select(["key", "doc_id", "item_id"]).take(rows).columns, overlap[
            rows
        ], item_sizes[rows]


def _build_index(
    items: pa.Table, search: SearchConfig
) -> tuple[pa.Array, pa.Array, pa.Array, list[tuple]]:
    """Index item signatures, returning the ids, words, hashes and one lookup table per size partition.

    Each table holds the bin width for every document partition, followed by the hash, gap and item index of each
    shingle, sorted by hash.
    """
    ids, words, hashes, gaps = (
        items[name].combine_chunks() for name in ("item_id", "words", "hashes", "gaps")
    )
    sizes = hashes.value_lengths().to_numpy()
    hashes, gaps = (
        list_array.flatten().to_numpy().view(np.uint64) for list_array in (hashes, gaps)
    )
    item_indices = group_indices(sizes)
    partitions = np.frexp(sizes)[1][item_indices]
    order = np.lexsort((hashes, partitions))
    tables = []
    for start, size in zip(*find_runs(partitions[order])):
        rows = order[start : start + size]
        tables.append(
            (
                _bin_widths(int(partitions[rows[0]]), search),
                hashes[rows],
                gaps[rows],
                item_indices[rows],
            )
        )
    return ids, words, to_list_array(hashes, sizes), tables


def _scan_batches(
    batches: Batches, indexes: Broadcast, search: SearchConfig
) -> Iterator[tuple]:
    for batch in split_batches(batches):
        words = _words(batch["text"])
        for width, index in indexes.value.items():
            yield _search_index(batch, _ShingleSets(words, width), index, search)


def _search_index(
    batch: pa.RecordBatch, documents: _ShingleSets, index: tuple, search: SearchConfig
) -> tuple:
    item_ids, item_words, item_hashes, tables = index
    candidates, matches = {}, []
    for table in tables:
        for doc_index, items in _candidates(documents, *table):
            candidates.setdefault(doc_index, []).append(np.unique(items))
    doc_hashes = documents.hash_lists()
    for doc_index, items_per_partition in candidates.items():
        items = np.concatenate(items_per_partition)
        items = items[
            _containment_ratios(item_hashes.take(items), doc_hashes[doc_index])
            >= search.threshold
        ]
        if not len(items):
            continue
        doc_shingles = _exact_shingles(documents.words[doc_index], documents.width)
        for item_index in items.tolist():
            item_shingles = _exact_shingles(item_words[item_index], documents.width)
            if (overlap := len(item_shingles & doc_shingles)) / len(
                item_shingles
            ) >= search.threshold:
                matches.append((doc_index, item_index, overlap, len(item_shingles)))
    rows, items, overlap, item_sizes = np.array(matches, np.int64).reshape(-1, 4).T
    return (
        batch["key"].take(rows),
        batch["doc_id"].take(rows),
        item_ids.take(items),
        overlap,
        item_sizes,
    )


def _candidates(
    documents: _ShingleSets,
    widths: np.ndarray,
    hashes: np.ndarray,
    gaps: np.ndarray,
    item_indices: np.ndarray,
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield document indices with the items of one size partition whose signatures collide in at least one bin."""
    bin_minima = np.flatnonzero(documents.gaps >= widths[documents.partitions])
    hit_starts = np.searchsorted(hashes[:-1], documents.hashes[bin_minima])
    is_hit = hashes[hit_starts] == documents.hashes[bin_minima]
    bin_minima = bin_minima[is_hit]
    hit_starts = hit_starts[is_hit]
    hit_counts = np.searchsorted(hashes, hashes[hit_starts], "right") - hit_starts
    for start, size in zip(*find_runs(documents.owners[bin_minima])):
        rows = concat_ranges(
            hit_starts[start : start + size], hit_counts[start : start + size]
        )
        shingle = bin_minima[start]
        yield int(documents.owners[shingle]), item_indices[
            rows[gaps[rows] >= widths[documents.partitions[shingle]]]
        ]


def _containment_ratios(items: pa.ListArray, document: pa.ListScalar) -> np.ndarray:
    """Return the fraction of each item's hashes found in ``document``, whose hashes must be sorted."""
    item_hashes = items.flatten().to_numpy()
    sizes = items.value_lengths().to_numpy()
    doc_hashes = document.values.to_numpy()
    return (
        group_sums(
            doc_hashes[np.searchsorted(doc_hashes[:-1], item_hashes)] == item_hashes,
            sizes,
            np.int64,
        )
        / sizes
    )


def _exact_shingles(tokens: pa.ListScalar, width: int) -> set[tuple[str, ...]]:
    words = tokens.values.to_numpy(zero_copy_only=False).tolist()
    return set(zip(*(words[offset:] for offset in range(min(width, len(words))))))
