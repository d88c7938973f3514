"""Build Burrows-Wheeler transforms (BWTs) of string collections and merge them by interleave refinement.

Suffixes are sorted only within shards. Two BWTs are merged following Holt and McMillan, "Merging of multi-string
BWTs with applications" (2014): using only the BWTs, step ``h`` refines the interleave of their rows from blocks
sharing a prefix of ``h`` symbols to blocks sharing ``h + 1``. The step at which a boundary appears between two rows
equals the length of their longest common prefix (LCP). Following Beller et al., "Computing the longest common prefix
array based on the Burrows-Wheeler transform" (2013), each step visits only blocks that end at a new boundary, since
no other block can produce one.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from trackrecord.llm.arrays import (
    group_offsets,
    concat_ranges,
    run_start_mask,
    find_runs,
)

# End-of-string marker. Each occurrence is a distinct symbol that sorts before later terminators and all bytes.
TERMINATOR = 0

# Shard size limit: two ranks and a position must fit in one 64-bit sort key.
MAX_SHARD_SYMBOLS = 1 << 20


class BurrowsWheelerTransform(NamedTuple):
    """The preceding symbol, text position and LCP length with the previous suffix, for each suffix in sorted order.

    ``common_prefixes`` (the LCP array) is populated only for merged transforms.
    """

    symbols: np.ndarray
    positions: np.ndarray
    common_prefixes: np.ndarray | None = None


def encode_with_terminators(data: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Encode concatenated byte strings by adding one to each byte and appending ``TERMINATOR`` to each string."""
    return np.insert(data.astype(np.uint16) + 1, np.cumsum(sizes), TERMINATOR)


def transform(
    text: np.ndarray, depth: int, position_offset: int = 0
) -> BurrowsWheelerTransform:
    """Compute the BWT of a shard of ``encode_with_terminators`` output, sorted by at least ``depth`` symbols.

    Uses prefix doubling: each pass sorts the remaining tied suffixes by their own rank and that of a later suffix.
    """
    size = len(text)
    bits = MAX_SHARD_SYMBOLS.bit_length()
    if size > MAX_SHARD_SYMBOLS:
        raise ValueError(f"A shard has at most {MAX_SHARD_SYMBOLS} symbols")
    suffix_array = np.argsort(text, kind="stable")
    ranks = np.zeros(size, np.int64)
    rows = np.arange(size)
    suffixes = suffix_array
    prefix_length = 1
    is_run_start = run_start_mask(text[suffix_array]) | (
        text[suffix_array] == TERMINATOR
    )
    while prefix_length < depth and not is_run_start.all():
        ranks[suffixes] = np.maximum.accumulate(rows * is_run_start)
        tied = np.flatnonzero(~(is_run_start & np.roll(is_run_start, -1)))
        rows, suffixes = rows[tied], suffixes[tied]
        sort_keys = np.sort(
            ranks[suffixes] << 2 * bits
            | ranks[suffixes + prefix_length] << bits
            | suffixes
        )
        suffix_array[rows] = suffixes = sort_keys & (1 << bits) - 1
        is_run_start = run_start_mask(sort_keys >> bits)
        prefix_length = 2 * prefix_length
    return BurrowsWheelerTransform(
        text[suffix_array - 1], suffix_array + position_offset
    )


def merge(
    left: BurrowsWheelerTransform, right: BurrowsWheelerTransform, depth: int
) -> BurrowsWheelerTransform:
    """Merge two BWTs, ordering suffixes by their first ``depth`` symbols and capping LCP lengths at ``depth``."""
    bwts = left.symbols, right.symbols
    size = len(left.symbols) + len(right.symbols)
    # For each boundary between merged rows, track the step that found it and the number of left rows before it.
    lcp = np.full(size + 1, depth, np.int32)
    left_offsets = np.zeros(size + 1, np.int64)
    lcp[0] = 0
    occurrences = [
        np.sort(symbols.astype(np.int64) << 32 | np.arange(len(symbols)))
        for symbols in bwts
    ]
    lengths = _initial_block_sizes(bwts)
    ends = [np.cumsum(side) for side in lengths]
    for step in range(depth):
        boundaries = ends[0] + ends[1]
        new_blocks = np.flatnonzero(lcp[boundaries] == depth)
        if not len(new_blocks):
            break
        ends, lengths = [side[new_blocks] for side in ends], [
            side[new_blocks] for side in lengths
        ]
        lcp[boundaries[new_blocks]], left_offsets[boundaries[new_blocks]] = (
            step,
            ends[0],
        )
        ends, lengths = _refine_blocks(bwts, occurrences, ends, lengths)

    boundaries = np.flatnonzero(lcp < depth)
    left_counts = np.diff(left_offsets[boundaries])
    interleave = np.ones(size, bool)
    interleave[concat_ranges(boundaries[:-1], left_counts)] = False
    source_rows = np.empty(size, np.int64)
    source_rows[np.argsort(interleave, kind="stable")] = np.arange(size)
    positions = np.concatenate([left.positions, right.positions])
    return BurrowsWheelerTransform(
        np.concatenate(bwts)[source_rows], positions[source_rows], lcp[:size]
    )


def merge_all(
    shards: Sequence[BurrowsWheelerTransform], depth: int
) -> BurrowsWheelerTransform:
    """Merge two or more BWTs in a balanced tree."""
    halves = shards[: len(shards) // 2], shards[len(shards) // 2 :]
    return merge(
        *(half[0] if len(half) == 1 else merge_all(half, depth) for half in halves),
        depth,
    )


def repeat_start_mask(
    data: np.ndarray, sizes: np.ndarray, length: int, shard_symbols: int
) -> np.ndarray:
    """Return a mask of byte positions that start a ``length``-byte substring also found elsewhere in the strings."""
    text = encode_with_terminators(data, sizes)
    offsets = group_offsets(sizes + 1)
    num_shards = max(2, -(-len(text) // shard_symbols))
    bounds = offsets[
        np.searchsorted(offsets, np.linspace(0, len(text), num_shards + 1))
    ]
    merged = merge_all(
        [
            transform(text[start:end], length, start)
            for start, end in zip(bounds, bounds[1:])
        ],
        length,
    )
    # A row with a full-length LCP and its predecessor both lie in the suffix array interval of a repeated substring.
    repeat_rows = np.flatnonzero(merged.common_prefixes == length)
    is_repeat = np.zeros(len(text), bool)
    is_repeat[merged.positions[repeat_rows]] = is_repeat[
        merged.positions[repeat_rows - 1]
    ] = True
    return is_repeat[text != TERMINATOR]


def _initial_block_sizes(bwts: Sequence[np.ndarray]) -> np.ndarray:
    """Count each BWT's rows in the single-symbol blocks: one block per terminator and one per distinct byte."""
    counts = np.stack([np.bincount(symbols, minlength=257) for symbols in bwts])
    lengths = np.hstack(
        [
            np.repeat(np.eye(2, dtype=np.int64), counts[:, TERMINATOR], axis=1),
            counts[:, TERMINATOR + 1 :],
        ]
    )
    return lengths[:, lengths.any(axis=0)]


def _refine_blocks(
    bwts: Sequence[np.ndarray],
    occurrences: list[np.ndarray],
    ends: list[np.ndarray],
    lengths: list[np.ndarray],
) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Partition each block's rows by preceding symbol to get the blocks for prefixes one symbol longer.

    A block is represented by its end offset and row count in each BWT. By the last-to-first (LF) mapping, a new
    block ends after all rows with a smaller symbol and all earlier rows with the same symbol.
    """
    bits = len(ends[0]).bit_length() + 1
    key_dtype = np.int32 if bits <= 22 else np.int64
    block_keys = np.arange(len(ends[0]), dtype=key_dtype) << 1
    sort_keys = [
        symbols[concat_ranges(end - length, length)].astype(key_dtype) << bits
        | np.repeat(block_keys | side, length)
        for side, (symbols, end, length) in enumerate(zip(bwts, ends, lengths))
    ]
    sort_keys = np.sort(np.concatenate(sort_keys))
    sort_keys = sort_keys[
        np.searchsorted(sort_keys, key_dtype(TERMINATOR + 1 << bits)) :
    ]
    starts, sizes = find_runs(sort_keys >> 1)
    right_counts = np.diff(
        group_offsets(sort_keys & 1)[np.append(starts, len(sort_keys))]
    )
    run_keys = sort_keys[starts].astype(np.int64)
    symbols = run_keys >> bits << 32
    parent_blocks = (run_keys & (1 << bits) - 1) >> 1
    ends = [
        np.searchsorted(side, symbols | end[parent_blocks])
        for side, end in zip(occurrences, ends)
    ]
    return ends, [sizes - right_counts, right_counts]
