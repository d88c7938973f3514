"""Score texts with an n-gram language model whose counts are stored in a log-frequency Bloom filter.

Based on Talbot and Osborne, "Smoothed Bloom Filter Language Models" (2007). An n-gram that occurs ``c`` times is
inserted once for each level from 1 to ``1 + floor(log2 c)``. A lookup probes successive levels until the first miss.
False positives can only overestimate a count, so estimates are capped by the counts of the n-gram's prefix and
suffix. Rare n-grams are not pruned. Unigrams are counted exactly, keyed by a 64-bit hash.

A few percent of unseen n-grams are false positives at the first level. Summed over the vocabulary, they would far
outweigh a context's observed continuations. Each count is therefore weighted by the probability that it is a true
positive, using the lower-order model as the prior.

The model is hash-partitioned into shards, whose number grows with the corpus. The shards are broadcast if their
measured size is within the threshold. Otherwise the probes are shuffled to the shards, with identical results.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from math import isqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackrecord.llm import bloom
from trackrecord.llm.arrays import (
    count_values,
    group_sums,
    mix64,
    group_offsets,
    concat_ranges,
    find_runs,
)
from trackrecord.llm.batches import (
    Batches,
    arrow_schema,
    to_list_array,
    split_batches,
    map_partitions,
    map_texts,
)
from trackrecord.llm.documents import select_texts, text_or_empty
from trackrecord.llm.words import hash_shingles, hash_strings, split_words
from trackrecord.sources.scratch import materialize, materialize_with_metrics

# Bytes of training text per model shard.
SHARD_TEXT_BYTES = 8 * 1024 * 1024

# Each batch emits a row per shard. Above this many shards the rows get too small, so counts are pre-aggregated.
MAX_DIRECT_SHARDS = 4096

BROADCAST_BYTES = 256 * 1024 * 1024

# A context seen c times gives BACKOFF_SCALE * c ** BACKOFF_POWER pseudo-counts to the next lower order. This is
# Witten-Bell smoothing, using Heaps' law to estimate the number of distinct words that follow the context.
BACKOFF_SCALE = 10.0
BACKOFF_POWER = 0.75

SCORES_SCHEMA = (
    "doc_id long, n_tokens long, n_known long, base_score double, score double"
)

_COUNTS_SCHEMA = "part int, n int, keys binary, counts binary"
_COUNT_BATCH_BYTES = 8 * 1024 * 1024
_BLOCK_BYTES = 2560 * 1024

# Scoring uses about 50 bytes of memory per byte of text, in a worker that also holds the broadcast model.
_SCORE_BATCH_BYTES = 768 * 1024

_BOUNDARY_TOKEN = np.uint64(0)

# Estimated count by number of matched filter levels: the midpoint of the corresponding count range.
_LEVEL_COUNTS = np.append(0, (3 * 2.0 ** np.arange(63) - 1) / 2)

# A serialized shard: (word hashes, word counts, Bloom filter).
_Shard = tuple[bytes, bytes, bytes]
_EMPTY_SHARD = b"", b"", bytes(8)

# Takes an n-gram order and the lookup keys for each shard, and returns the results of ``_query_shards``.
_CountLookup = Callable[[int, dict[int, np.ndarray]], np.ndarray]


@dataclass(frozen=True)
class ModelShape:
    """Model metadata: n-gram order, shard count, training token count, vocabulary size and false positive rate."""

    order: int
    shards: int
    tokens: int
    vocabulary: int
    false_rate: float


@dataclass(frozen=True)
class NgramModel:
    """A fitted model. ``table`` has one row per ``shard``, with its ``words``, ``counts`` and Bloom ``filter``."""

    table: DataFrame
    shape: ModelShape
    size_in_bytes: int


def train(
    docs: DataFrame,
    order: int = 3,
    bits_per_level: int = 8,
    shard_text_bytes: int = SHARD_TEXT_BYTES,
    max_direct_shards: int = MAX_DIRECT_SHARDS,
) -> NgramModel:
    """Fit a model by counting all n-grams of up to ``order`` tokens in the ``text`` column of ``docs``.

    Texts are split on ASCII whitespace and ASCII-lowercased, and each row gets one end token. A null or blank text
    contributes only that token, and duplicate rows are counted each time. Empty input produces a model with an
    empty vocabulary. Texts are never truncated, and other columns are ignored.
    """
    texts_df = docs.select(text_or_empty())
    num_shards = (
        texts_df.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ) // shard_text_bytes + 1
    counts_df = _counts_by_shard(texts_df, order, num_shards, max_direct_shards)
    schema = "shard int, tokens long, words binary, counts binary, filter binary"
    shard_bytes = F.length("words") + F.length("counts") + F.length("filter")
    shards_df, num_tokens, word_bytes, size_in_bytes = materialize_with_metrics(
        map_partitions(
            counts_df,
            partial(_build_shard, order=order, bits_per_level=bits_per_level),
            schema,
        ),
        *(
            F.coalesce(F.sum(value), F.lit(0))
            for value in (F.col("tokens"), F.length("words"), shard_bytes)
        ),
    )
    shape = ModelShape(
        order, num_shards, num_tokens, word_bytes // 8, bloom.false_rate(bits_per_level)
    )
    return NgramModel(shards_df, shape, size_in_bytes)


def score(
    docs: DataFrame, model: NgramModel, broadcast_bytes: int = BROADCAST_BYTES
) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known`` (in-vocabulary tokens) and two log10 probabilities for each row.

    ``base_score`` uses unigrams with add-0.5 smoothing, and ``score`` interpolates all higher orders on top of it.
    Token probabilities never exceed 1, but counts are approximate, so they sum to only roughly 1 for a given context.

    Texts are never truncated. A null or blank text is scored as a single end token. Null ids and duplicate rows
    are preserved, other columns are ignored, and empty input produces an empty result.
    """
    texts_df, shape = select_texts(docs), model.shape
    if model.size_in_bytes > broadcast_bytes:
        return _score_by_shuffle(texts_df, model)
    broadcast = docs.sparkSession.sparkContext.broadcast
    broadcast_shards = {
        row.shard: broadcast((row.words, row.counts, row.filter))
        for row in model.table.toLocalIterator()
    }

    def lookup_counts(n: int, keys_by_shard: dict[int, np.ndarray]) -> np.ndarray:
        shards = [
            broadcast_shards[shard].value if shard in broadcast_shards else _EMPTY_SHARD
            for shard in keys_by_shard
        ]
        return _query_shards(n, list(keys_by_shard.values()), shards)

    return map_texts(
        texts_df,
        lambda batch: (
            batch["doc_id"],
            *_score_texts(batch["text"], shape, lookup_counts),
        ),
        SCORES_SCHEMA,
        _SCORE_BATCH_BYTES,
    )


def _tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated word hashes, with each text wrapped in boundary tokens, and the token count per text."""
    hashes, sizes = [], []
    for batch in split_batches([pa.record_batch({"text": texts})]):
        words, counts = split_words(pc.ascii_lower(batch["text"]))
        tokens = np.full(len(words) + 2 * len(counts), _BOUNDARY_TOKEN)
        tokens[concat_ranges(group_offsets(counts + 2)[:-1] + 1, counts)] = (
            hash_strings(words)
        )
        hashes.append(tokens)
        sizes.append(counts + 2)
    return np.concatenate(hashes), np.concatenate(sizes)


def _hash_ngrams(
    tokens: np.ndarray, sizes: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each n-gram's hash and the index of the token it predicts. Start tokens are never predicted."""
    num_skipped = max(1, n - 1)
    ends = concat_ranges(
        group_offsets(sizes)[:-1] + num_skipped, np.maximum(sizes - num_skipped, 0)
    )
    return hash_shingles(tokens, n)[ends - (n - 1)], ends


def _key_dtype(n: int) -> type:
    """Return the key dtype. Within a shard, 32-bit n-gram collisions are far rarer than filter false positives."""
    return np.uint64 if n == 1 else np.uint32


def _result_dtype(n: int) -> type:
    """Return the lookup result dtype: an exact count for unigrams, or a number of levels for higher orders."""
    return np.uint64 if n == 1 else np.uint8


def _shard_of(hashes: np.ndarray, num_shards: int) -> np.ndarray:
    return ((hashes >> 32) * np.uint64(num_shards) >> 32).astype(
        np.min_scalar_type(num_shards)
    )


def _counts_by_shard(
    texts_df: DataFrame, order: int, num_shards: int, max_direct_shards: int
) -> DataFrame:
    """Compute partial n-gram counts with one partition per shard, so that task size does not grow with the corpus.

    Above ``max_direct_shards``, counts are pre-aggregated in salted buckets, each covering a hash range and a subset
    of the batches. A shard then receives a frequent n-gram once per bucket instead of once per batch.
    """

    def repartition(
        df: DataFrame, num_partitions: int, partition_id: Column
    ) -> DataFrame:
        return df.repartitionById(num_partitions, partition_id.cast("int"))

    partition_by_shard = partial(
        _partition_counts, parts=num_shards, whole_hashes=False
    )
    pre_aggregate = num_shards > max_direct_shards
    fanout = isqrt(num_shards - 1) + 1
    partitioner = (
        partial(_partition_counts, parts=fanout, whole_hashes=True)
        if pre_aggregate
        else partition_by_shard
    )
    counts_df = map_partitions(
        texts_df, partial(_count_ngrams, order=order, file=partitioner), _COUNTS_SCHEMA
    )
    if pre_aggregate:
        salted_df = repartition(
            counts_df,
            fanout * fanout,
            F.col("part") * fanout
            + F.pmod(F.xxhash64("keys", "counts"), F.lit(fanout)),
        )
        counts_df = map_partitions(
            salted_df,
            partial(_merge_partial_counts, order=order, file=partition_by_shard),
            _COUNTS_SCHEMA,
        )
    return repartition(counts_df, num_shards, F.col("part"))


def _count_ngrams(batches: Batches, order: int, file: Callable) -> Iterator[tuple]:
    for batch in split_batches(batches, _COUNT_BATCH_BYTES):
        tokens, sizes = _tokenize(batch["text"])
        for n in range(1, order + 1):
            yield file(n, *count_values(_hash_ngrams(tokens, sizes, n)[0]))


def _merge_partial_counts(
    batches: Batches, order: int, file: Callable
) -> Iterator[tuple]:
    if batches := list(batches):
        for n in range(1, order + 1):
            yield file(
                n, *_sum_counts_by_key(pa.Table.from_batches(batches), n, np.uint64)
            )


def _partition_counts(
    n: int, hashes: np.ndarray, counts: np.ndarray, parts: int, whole_hashes: bool
) -> tuple:
    """Split sorted hashes and their counts into ``parts`` equal hash ranges, with one row per non-empty range."""
    partition_ids = _shard_of(hashes, parts)
    keys = hashes if whole_hashes else hashes.astype(_key_dtype(n))
    starts, lengths = find_runs(partition_ids)
    spans = list(map(slice, starts, starts + lengths))
    serialized = [keys[span].tobytes() for span in spans], [
        _downcast_counts(counts[span]).tobytes() for span in spans
    ]
    return partition_ids[starts], np.full(len(spans), n), *serialized


def _downcast_counts(counts: np.ndarray) -> np.ndarray:
    return counts.astype(np.min_scalar_type(counts.max(initial=0)))


def _build_shard(
    batches: Batches, order: int, bits_per_level: int
) -> Iterator[list[list]]:
    if not (batches := list(batches)):
        return
    partial_counts = pa.Table.from_batches(batches)
    (words, word_counts), bloom_keys = _sum_counts_by_key(
        partial_counts, 1, _key_dtype(1)
    ), [np.zeros(0, np.uint64)]
    for n in range(2, order + 1):
        (keys, counts), level = _sum_counts_by_key(partial_counts, n, _key_dtype(n)), 1
        while len(keys):
            bloom_keys.append(_filter_keys(keys, n, level))
            keys = keys[counts >> level > 0]
            counts = counts[counts >> level > 0]
            level = level + 1
    shard_data = (
        words,
        _downcast_counts(word_counts),
        bloom.build(np.concatenate(bloom_keys), bits_per_level),
    )
    yield [
        [partial_counts["part"][0].as_py()],
        [word_counts.sum()],
        *([values.tobytes()] for values in shard_data),
    ]


def _sum_counts_by_key(
    parts: pa.Table, n: int, key_dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct keys of order ``n`` and their counts summed over all rows."""
    keys = [np.zeros(0, key_dtype)]
    counts = [np.zeros(0, np.uint8)]
    for row in parts.filter(pc.equal(parts["n"], n)).to_pylist():
        keys.append(np.frombuffer(row["keys"], key_dtype))
        counts.append(
            np.frombuffer(row["counts"], f"u{len(row['counts']) // len(keys[-1])}")
        )
    keys = np.concatenate(keys)
    counts = np.concatenate(counts)
    sort_order = np.argsort(keys, kind="stable")
    starts, sizes = find_runs(keys[sort_order])
    return keys[sort_order[starts]], group_sums(counts[sort_order], sizes, np.int64)


def _filter_keys(keys: np.ndarray, n: int, level: int) -> np.ndarray:
    """Return the Bloom filter keys that mark n-grams as occurring at least ``2 ** (level - 1)`` times."""
    return mix64(keys, 64 * n + level)


def _query_shards(
    n: int, keys_by_shard: list[np.ndarray], shards: list[_Shard]
) -> np.ndarray:
    """Look up keys of order ``n`` and return their counts (unigrams) or levels, concatenated in shard order."""
    words, counts, filters = zip(*shards)
    if n == 1:
        return np.concatenate(list(map(_exact_counts, keys_by_shard, words, counts)))
    return _count_filter_levels(
        n, keys_by_shard, [np.frombuffer(bitset, np.uint64) for bitset in filters]
    )


def _exact_counts(keys: np.ndarray, words: bytes, counts: bytes) -> np.ndarray:
    if not words:
        return np.zeros(len(keys), np.uint64)
    vocabulary = np.frombuffer(words, np.uint64)
    indices = np.searchsorted(vocabulary[:-1], keys)
    candidate_counts = np.frombuffer(counts, f"u{len(counts) // len(vocabulary)}")[
        indices
    ]
    return np.where(vocabulary[indices] == keys, candidate_counts, 0).astype(np.uint64)


def _count_filter_levels(
    n: int, keys_by_shard: list[np.ndarray], filters: list[np.ndarray]
) -> np.ndarray:
    """Count the consecutive levels each key matches in its filter. All filters are probed together, level by level."""
    keys = np.concatenate(keys_by_shard)
    sizes = np.fromiter(map(len, keys_by_shard), np.int64)
    filter_sizes = np.repeat(np.fromiter(map(len, filters), np.uint64), sizes)
    offsets = group_offsets(sizes)
    levels = np.zeros(len(keys), np.uint8)
    active_indices = np.arange(len(keys))
    for level in range(1, 64):
        slots, masks = bloom.slots(
            _filter_keys(keys[active_indices], n, level), filter_sizes[active_indices]
        )
        shard_bounds = pairwise(np.searchsorted(active_indices, offsets).tolist())
        slot_bits = np.concatenate(
            [
                bitset.take(slots[start:end])
                for bitset, (start, end) in zip(filters, shard_bounds)
            ]
        )
        active_indices = active_indices[slot_bits & masks == masks]
        if not len(active_indices):
            break
        levels[active_indices] = level
    return levels


def _build_probes(
    hashes: np.ndarray, n: int, num_shards: int
) -> tuple[dict[int, np.ndarray], np.ndarray]:
    """Return the deduplicated lookup keys for each shard, and each hash's index in the concatenated results."""
    encoded = pa.array(hashes).dictionary_encode()
    distinct_hashes = encoded.dictionary.to_numpy()
    shard_ids = _shard_of(distinct_hashes, num_shards)
    sort_order = np.argsort(shard_ids, kind="stable")
    keys, shard_ids, inverse_order = (
        distinct_hashes[sort_order].astype(_key_dtype(n)),
        shard_ids[sort_order],
        np.empty_like(sort_order),
    )
    inverse_order[sort_order] = np.arange(len(sort_order))
    keys_by_shard = {
        int(shard_ids[start]): keys[start : start + size]
        for start, size in zip(*find_runs(shard_ids))
    }
    return keys_by_shard, inverse_order[encoded.indices.to_numpy()]


def _score_texts(
    texts: pa.Array, shape: ModelShape, lookup_counts: _CountLookup
) -> tuple[np.ndarray, ...]:
    tokens, sizes = _tokenize(texts)
    is_known, *probabilities = _token_probabilities(tokens, sizes, shape, lookup_counts)
    return (
        sizes - 1,
        group_sums(is_known, sizes, np.int64),
        *(group_sums(np.log10(probs), sizes) for probs in probabilities),
    )


def _token_probabilities(
    tokens: np.ndarray,
    sizes: np.ndarray,
    shape: ModelShape,
    lookup_counts: _CountLookup,
) -> tuple[np.ndarray, ...]:
    """Return each token's in-vocabulary flag, unigram probability, and probability given its context."""

    def lookup_ngrams(n: int) -> tuple[np.ndarray, np.ndarray]:
        hashes, ends = _hash_ngrams(tokens, sizes, n)
        keys_by_shard, indices = _build_probes(hashes, n, shape.shards)
        return (
            lookup_counts(n, keys_by_shard)[indices]
            if keys_by_shard
            else np.zeros(0, _result_dtype(n))
        ), ends

    ngram_counts = np.zeros(len(tokens))
    unigram_probs = np.ones(len(tokens))
    counts, ends = lookup_ngrams(1)
    ngram_counts[ends], unigram_probs[ends] = counts, (counts + 0.5) / (
        shape.tokens + 0.5 * (shape.vocabulary + 1)
    )
    is_known = ngram_counts > 0
    probs = unigram_probs.copy()
    # Start tokens reuse the end token's count, since every text has one of each.
    ngram_counts[group_offsets(sizes)[:-1]] = ngram_counts[-1]
    # Expected false positive count of an unseen n-gram, by number of matched levels. It is weighed against that
    # level's share of the true expected count, which is assumed to halve with each level.
    false_positive_counts = _LEVEL_COUNTS * (2 * shape.false_rate) ** np.arange(
        len(_LEVEL_COUNTS)
    )
    for n in range(2, shape.order + 1):
        levels, ends = lookup_ngrams(n)
        context_counts = ngram_counts[ends - 1]
        lower_order_probs = probs[ends]
        ngram_counts[ends] = counts = np.minimum(
            _LEVEL_COUNTS[levels], np.minimum(context_counts, ngram_counts[ends])
        )
        expected_counts = np.maximum(context_counts, 1) * lower_order_probs
        backoff = BACKOFF_SCALE * np.maximum(context_counts, 1) ** BACKOFF_POWER
        adjusted_counts = (
            counts * expected_counts / (expected_counts + false_positive_counts[levels])
        )
        probs[ends] = (adjusted_counts + backoff * lower_order_probs) / (
            context_counts + backoff
        )
    return is_known, unigram_probs, probs


def _score_by_shuffle(texts_df: DataFrame, model: NgramModel) -> DataFrame:
    """Score blocks of texts by shuffling their probes to the model shards and cogrouping the results by block."""
    shape = model.shape
    result_ddl = "block long, n int, shard int, counts binary"
    result_schema = arrow_schema(result_ddl)
    score_schema = arrow_schema(SCORES_SCHEMA)

    def build_block(batch: pa.RecordBatch) -> list[pa.Array]:
        return [
            to_list_array(batch[name], np.array([len(batch)]))
            for name in ("doc_id", "text")
        ]

    def generate_probes(batches: Batches) -> Iterator[tuple]:
        for block_id, block_texts in (
            row for batch in batches for row in zip(batch["block"], batch["texts"])
        ):
            tokens, sizes = _tokenize(block_texts.values)
            for n in range(1, shape.order + 1):
                keys_by_shard, _ = _build_probes(
                    _hash_ngrams(tokens, sizes, n)[0], n, shape.shards
                )
                yield [block_id] * len(keys_by_shard), [n] * len(keys_by_shard), list(
                    keys_by_shard
                ), [keys.tobytes() for keys in keys_by_shard.values()]

    def probe_shard(probes: pa.Table, shards: pa.Table) -> pa.Table:
        shard_columns = shards.select(["words", "counts", "filter"]).columns
        shard_data = (
            tuple(column[0].as_py() for column in shard_columns)
            if len(shards)
            else _EMPTY_SHARD
        )
        queries = zip(probes["n"].to_pylist(), probes["keys"].to_pylist())
        counts = [
            _query_shards(
                n, [np.frombuffer(keys, _key_dtype(n))], [shard_data]
            ).tobytes()
            for n, keys in queries
        ]
        return pa.table(
            [probes["block"], probes["n"], probes["shard"], counts],
            schema=result_schema,
        )

    def score_block(block: pa.Table, results: pa.Table) -> pa.Table:
        counts_by_probe = {
            (row["n"], row["shard"]): row["counts"] for row in results.to_pylist()
        }

        def lookup_counts(n: int, keys_by_shard: dict[int, np.ndarray]) -> np.ndarray:
            return np.frombuffer(
                b"".join(counts_by_probe[n, shard] for shard in keys_by_shard),
                _result_dtype(n),
            )

        scores = _score_texts(block["texts"][0].values, shape, lookup_counts)
        return pa.table([block["doc_ids"][0].values, *scores], schema=score_schema)

    blocks_df = map_texts(
        texts_df, build_block, "doc_ids array<long>, texts array<string>", _BLOCK_BYTES
    )
    blocks_df = materialize(blocks_df).withColumn(
        "block", F.monotonically_increasing_id()
    )
    # Salt the probes and replicate each shard per salt, so that each group gets about two blocks' worth of probes.
    num_salts = blocks_df.count() // (2 * shape.shards) + 1
    probes = map_partitions(
        blocks_df, generate_probes, "block long, n int, shard int, keys binary"
    )
    probes = probes.withColumn(
        "lane", F.pmod(F.hash("block"), F.lit(num_salts))
    ).groupBy("shard", "lane")
    shards = model.table.withColumn(
        "lane", F.explode(F.sequence(F.lit(0), F.lit(num_salts - 1)))
    ).groupBy("shard", "lane")
    results_df = probes.cogroup(shards).applyInArrow(probe_shard, result_ddl)
    return (
        blocks_df.groupBy("block")
        .cogroup(results_df.groupBy("block"))
        .applyInArrow(score_block, SCORES_SCHEMA)
    )
