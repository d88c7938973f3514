"""Align two tokenizations of the same texts, to transfer labels, losses or embeddings between tokenizers.

A *cut* is a shared token boundary: a byte offset where a token ends in both tokenizations. The tokens between two
cuts form a *group*, and the pair of tokens ending at a cut is a *link*.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import astuple, dataclass
from hashlib import sha256
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackrecord.llm.arrays import group_sums, group_offsets
from trackrecord.llm.batches import (
    Batches,
    to_list_array,
    split_batches,
    flat_bytes,
    map_partitions,
)
from trackrecord.llm.documents import select_texts
from trackrecord.llm.spelling import JointEncoder, TokenBatch, load_tokenizer

GROUP_COLUMNS = ("a_ids", "b_ids", "a_cuts", "b_cuts")

_BATCH_BYTES = 512 * 1024

# When fewer intervals than this remain, each probes several token boundaries per step.
_PROBES_PER_STEP = 1024


@dataclass(frozen=True)
class DerivedColumn:
    """A column computed by applying ``function`` to the ``GROUP_COLUMNS`` of a batch of aligned rows."""

    name: str
    data_type: str
    function: Callable[[pa.Array, pa.Array, pa.Array, pa.Array], pa.Array]

    def column(self) -> Column:
        """Return the column expression for rows that are already aligned."""
        return F.arrow_udf(self.function, self.data_type)(*GROUP_COLUMNS).alias(
            self.name
        )


def align(
    docs: DataFrame, a_path: str, b_path: str, derived: Sequence[DerivedColumn] = ()
) -> DataFrame:
    """Encode each text with two tokenizers and split the tokens into aligned groups.

    Each text is encoded in full, with a leading space and no special tokens. Each path points to a byte-level BPE
    JSON file or a SentencePiece model; executors need neither file. Returns one row per document: ``doc_id``,
    ``a_ids``, ``b_ids``, and each group's exclusive end index in ``a_cuts`` and ``b_cuts``. No shuffle is needed.

    The arrays are empty if a text is null, empty or invalid UTF-8, or if either tokenizer does not round-trip it byte
    for byte. Texts may have any length. Null ids and duplicate rows pass through, other columns are ignored, and
    empty input gives an empty result.

    Any ``derived`` columns replace the four arrays. They are computed per batch in the alignment worker, which
    avoids a second Python worker per task and an executor-side queue of all the tokens sent to it.
    """
    classes, states = zip(
        *(
            (type(tokenizer), astuple(tokenizer))
            for tokenizer in map(load_tokenizer, (a_path, b_path))
        )
    )
    broadcast_states = docs.sparkSession.sparkContext.broadcast(states)

    def align_partition(batches: Batches) -> Iterator[tuple]:
        encoder = None
        for batch in split_batches(batches, _BATCH_BYTES):
            encoder = encoder or JointEncoder(
                [cls(*state) for cls, state in zip(classes, broadcast_states.value)]
            )
            a, b = encoder.encode(batch["text"])
            a_cuts, b_cuts = find_shared_boundaries(a, b)
            group_counts = np.diff(
                np.searchsorted(a_cuts, group_offsets(a.counts), side="right")
            )
            a_cuts -= np.repeat(group_offsets(a.counts)[:-1], group_counts)
            b_cuts -= np.repeat(group_offsets(b.counts)[:-1], group_counts)
            flat_columns = (
                (a.ids, a.counts),
                (b.ids, b.counts),
                (a_cuts, group_counts),
                (b_cuts, group_counts),
            )
            arrays = [
                to_list_array(values.astype(np.int32, copy=False), sizes)
                for values, sizes in flat_columns
            ]
            yield batch["doc_id"], *(
                [column.function(*arrays) for column in derived] or arrays
            )

    prefixed_text = F.when(
        (F.col("text") != "") & F.is_valid_utf8("text"), F.concat(F.lit(" "), "text")
    ).otherwise("")
    fields = [f"{column.name} {column.data_type}" for column in derived]
    schema_ddl = ", ".join(
        ["doc_id long", *(fields or (f"{name} array<int>" for name in GROUP_COLUMNS))]
    )
    return map_partitions(
        select_texts(docs).withColumn("text", prefixed_text),
        align_partition,
        schema_ddl,
    )


def find_shared_boundaries(
    a: TokenBatch, b: TokenBatch
) -> tuple[np.ndarray, np.ndarray]:
    """Return the exclusive end index in ``a`` and in ``b`` of each group in a batch, in order.

    Uses divide and conquer, vectorised over all intervals at the same depth. Each interval starts as a whole text.
    Token boundaries in ``a`` are probed from the midpoint outwards and looked up in ``b`` by binary search. The
    interval is split at the first shared boundary; if there is none, it is a group.
    """
    a_bounds = group_offsets(a.counts)
    b_bounds = group_offsets(b.counts)
    text_intervals = [
        a_bounds[:-1],
        a_bounds[1:],
        b_bounds[:-1],
        b_bounds[1:],
        np.zeros_like(a_bounds[1:]),
    ]
    intervals = np.array(text_intervals, np.int32)[:, a.counts > 0]
    b_at_cut = np.zeros(len(a.ids) + 1, np.int32)
    b_at_cut[intervals[1]] = intervals[3]
    while intervals.size:
        a_low, a_high, b_low, b_high, probe_counts = intervals
        active = np.flatnonzero(
            (a_high - a_low > probe_counts + 1) & (b_high - b_low > 1)
        )
        a_low, a_high, b_low, b_high, probe_counts = intervals = intervals.take(
            active, axis=1
        )
        width = max(1, _PROBES_PER_STEP // max(len(active), 1))
        split_indices, a_cut, b_cut = _probe_shared_boundaries(
            a.ends, b.ends, a_low, a_high, probe_counts, width
        )
        b_at_cut[a_cut] = b_cut
        probe_counts += width
        probe_counts[split_indices] = 0
        upper = intervals.take(split_indices, axis=1)
        upper[0], upper[2], a_high[split_indices], b_high[split_indices] = (
            a_cut,
            b_cut,
            a_cut,
            b_cut,
        )
        intervals = np.concatenate([intervals, upper], axis=1)
    a_cuts = np.flatnonzero(b_at_cut)
    return a_cuts, b_at_cut[a_cuts]


def links() -> Column:
    """Return an aligned row's array of links, each packed as ``a_id * 2 ** 32 + b_id``."""
    return LINKS.column()


def link_counts(links_df: DataFrame) -> DataFrame:
    """Return the ``count`` of each (``a_id``, ``b_id``) pair across all ``links``, including duplicate rows.

    ``best`` marks the most frequent pairs for each ``b_id``, including ties. Those pairs map the second vocabulary to
    the first. One token of a link is always a suffix of the other, so the number of pairs is bounded by the
    vocabularies' sizes in bytes, regardless of corpus size.
    """
    counts = links_df.select(F.explode("links").alias("pair")).groupBy("pair").count()
    pairs = counts.selectExpr(
        "int(pair >> 32) AS a_id", "int(pair & 4294967295) AS b_id", "count"
    )
    return pairs.selectExpr("*", "count = max(count) OVER (PARTITION BY b_id) AS best")


def link_support(counts: DataFrame) -> Column:
    """Score a row's ``links`` against a ``link_counts`` result, which is collected eagerly and broadcast.

    Returns a struct of ``n_best``, the number of links marked ``best``, and ``count_sum``, the sum of all the
    links' counts. Unseen pairs contribute to neither, and a row without tokens gets zeros.
    """
    table = counts.selectExpr(
        "shiftleft(bigint(a_id), 32) | b_id AS pair", "best", "count"
    ).toArrow()
    broadcast_counts = counts.sparkSession.sparkContext.broadcast(
        [column.to_numpy() for column in table.columns]
    )

    @F.arrow_udf("n_best long, count_sum long")
    def support(link_lists: pa.Array) -> pa.Array:
        pairs, *metrics = broadcast_counts.value
        indices = (
            pc.index_in(link_lists.flatten(), pa.array(pairs))
            .fill_null(len(pairs))
            .to_numpy()
        )
        sizes = link_lists.value_lengths().to_numpy()
        sums = [
            group_sums(np.append(values, 0).take(indices), sizes, np.int64)
            for values in metrics
        ]
        return pa.StructArray.from_arrays(sums, ["n_best", "count_sum"])

    return support("links")


def groups_digest() -> Column:
    """Return the SHA-256 of an aligned row's groups serialised as ``a1,a2|b1;a3|b2,b3``, or '' if it has no tokens."""
    return GROUPS_DIGEST.column()


def _links(
    a_ids: pa.Array, b_ids: pa.Array, a_cuts: pa.Array, b_cuts: pa.Array
) -> pa.Array:
    a = a_ids.flatten().to_numpy().take(_last_token_indices(a_ids, a_cuts))
    b = b_ids.flatten().to_numpy().take(_last_token_indices(b_ids, b_cuts))
    return to_list_array(
        a.astype(np.int64) << 32 | b, a_cuts.value_lengths().to_numpy()
    )


def _groups_digest(
    a_ids: pa.Array, b_ids: pa.Array, a_cuts: pa.Array, b_cuts: pa.Array
) -> pa.Array:
    max_id = max(pc.max(ids.flatten()).as_py() or 0 for ids in (a_ids, b_ids))
    id_strings = pa.array(np.arange(max_id + 1)).cast(pa.string())
    delimited_ids = pa.concat_arrays(
        [pc.binary_join_element_wise(id_strings, delimiter, "") for delimiter in ",|;"]
    )
    last_indices = _last_token_indices(a_ids, a_cuts), _last_token_indices(
        b_ids, b_cuts
    )
    run_sizes = np.diff(np.column_stack(last_indices), axis=0, prepend=-1).ravel()
    sides = np.repeat(np.arange(len(run_sizes), dtype=np.int32) & 1, run_sizes)
    entries = np.empty(len(sides), np.int32)
    for side, (ids, last) in enumerate(zip((a_ids, b_ids), last_indices)):
        indices = np.flatnonzero(sides == side)
        entries[indices] = ids.flatten().to_numpy()
        entries[indices.take(last)] += (side + 1) * len(id_strings)
    counts = a_ids.value_lengths().to_numpy() + b_ids.value_lengths().to_numpy()
    data, sizes = flat_bytes(delimited_ids.take(entries))
    bounds = group_offsets(group_sums(sizes, counts)).tolist()
    digests = [
        sha256(data[start : end - 1]).hexdigest() if end > start else ""
        for start, end in pairwise(bounds)
    ]
    return pa.array(digests, pa.string())


# Derived columns for ``align``: the token count of each side, ``links`` and ``groups_digest``.
TOKEN_COUNTS = (
    DerivedColumn(
        "n_a",
        "long",
        lambda a_ids, b_ids, a_cuts, b_cuts: a_ids.value_lengths().cast(pa.int64()),
    ),
    DerivedColumn(
        "n_b",
        "long",
        lambda a_ids, b_ids, a_cuts, b_cuts: b_ids.value_lengths().cast(pa.int64()),
    ),
)
LINKS = DerivedColumn("links", "array<long>", _links)
GROUPS_DIGEST = DerivedColumn("groups_sha256", "string", _groups_digest)


def _last_token_indices(ids: pa.ListArray, cuts: pa.ListArray) -> np.ndarray:
    """Return the index of each group's last token in the flattened ``ids``."""
    starts = group_offsets(ids.value_lengths().to_numpy())[:-1]
    return cuts.flatten().to_numpy() + np.repeat(
        starts - 1, cuts.value_lengths().to_numpy()
    )


def _probe_shared_boundaries(
    a_ends: np.ndarray,
    b_ends: np.ndarray,
    low: np.ndarray,
    high: np.ndarray,
    probe_counts: np.ndarray,
    width: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the intervals whose next ``width`` probes hit a shared boundary, and the first hit's cut on each side."""
    attempts = probe_counts[:, None] + np.arange(width, dtype=np.int32)
    # Offsets from the midpoint follow a zigzag order: 0, 1, -1, 2, -2 and so on.
    probes = ((low + high) >> 1)[:, None] - ((attempts >> 1) ^ -(attempts & 1))
    probes = (
        probes if width == 1 else probes.clip(low[:, None] + 1, high[:, None] - 1)
    ).ravel()
    ends = a_ends.take(probes - 1)
    b_indices = np.searchsorted(b_ends, ends)
    hits = np.flatnonzero(b_ends.take(b_indices) == ends)
    if width > 1:
        hits = hits[np.diff(hits // width, prepend=-1) > 0]
    return hits // width, probes.take(hits), b_indices.take(hits) + 1
