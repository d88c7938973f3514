"""Word n-gram sets, partitioned into segments by hash range.

N-grams are globally ordered by a 64-bit hash. At *level* ``k``, the hash space is split into ``2 ** k`` equal
*fragments*. A set's n-grams within one fragment form a *segment*, which may be empty. Two sets that differ in ``d``
n-grams have identical segments in all but at most ``d`` fragments. This allows prefix filtering: under any consistent
ordering of segments, the first shared segment is among the first ``d + 1`` of both sets.
"""

from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from trackrecord.llm.arrays import (
    group_sums,
    mix64,
    group_offsets,
    group_indices,
    concat_ranges,
    run_start_mask,
)
from trackrecord.llm.words import (
    hash_shingles,
    hash_strings,
    shingle_counts,
    split_words,
)


@dataclass(frozen=True)
class Sets:
    """A batch of n-gram sets, stored as concatenated ``hashes`` (sorted within each set) and per-set ``sizes``."""

    hashes: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of_texts(cls, texts: pa.Array, width: int) -> "Sets":
        """Build each text's set of ASCII-lowercased ``width``-word n-grams. Shorter texts form a single n-gram."""
        words, word_counts = split_words(pc.ascii_lower(texts))
        starts = group_offsets(word_counts + width - 1)
        sizes = shingle_counts(word_counts, width)
        padded = np.zeros(starts[-1], np.uint64)
        padded[concat_ranges(starts[:-1], word_counts)] = hash_strings(words)
        hashes = hash_shingles(padded, width)[concat_ranges(starts[:-1], sizes)]
        offsets = group_offsets(sizes)
        for start, end in pairwise(offsets.tolist()):
            hashes[start:end].sort()
        distinct_mask = run_start_mask(hashes)
        distinct_mask[offsets[:-1][sizes > 0]] = True
        return cls(hashes[distinct_mask], group_sums(distinct_mask, sizes, np.int64))

    def slack(self, threshold: Fraction) -> np.ndarray:
        """Return the maximum symmetric difference between each set and any set that matches it at ``threshold``."""
        return _max_set_difference(self.sizes, threshold)

    def filed(self, threshold: Fraction) -> tuple[np.ndarray, np.ndarray, "Sets"]:
        """Replicate each non-empty set to every level where it may match. Return the set indices, levels and copies.

        A pair is compared at the lowest level whose fragment count exceeds the ``slack`` of the larger set.
        """
        min_levels, max_levels = (
            np.frexp(_max_set_difference(sizes, threshold))[1]
            for sizes in (self.sizes, self.sizes + self.slack(threshold))
        )
        level_counts = (max_levels - min_levels + 1) * (self.sizes > 0)
        set_indices = group_indices(level_counts)
        hashes = self.hashes[
            concat_ranges(
                group_offsets(self.sizes)[set_indices], self.sizes[set_indices]
            )
        ]
        return (
            set_indices,
            concat_ranges(min_levels, level_counts),
            Sets(hashes, self.sizes[set_indices]),
        )

    def segment_sizes(self, levels: np.ndarray) -> np.ndarray:
        """Return the segment sizes of each set at its level."""
        fragments = (
            self.hashes >> 1 >> np.repeat(63 - levels, self.sizes).astype(np.uint64)
        )
        offsets = group_offsets(1 << levels)
        return np.bincount(
            np.repeat(offsets[:-1], self.sizes) + fragments.view(np.int64),
            minlength=offsets[-1],
        )

    def signatures(self, levels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each segment's signature (a hash of its level, fragment and n-grams) and size."""
        sizes = self.segment_sizes(levels)
        fragment_ids = concat_ranges(1 << levels, 1 << levels)
        return (group_sums(self.hashes, sizes) + mix64(fragment_ids)).view(
            np.int64
        ), sizes

    def parities(self, levels: np.ndarray) -> np.ndarray:
        """Return a bitmap of segment size parities, packed into 64-bit words. Levels must be at least 6.

        The Hamming distance between two bitmaps is a lower bound on the size of the sets' symmetric difference.
        """
        return np.packbits(self.segment_sizes(levels) & 1).view(np.int64)


def _max_set_difference(sizes: np.ndarray, threshold: Fraction) -> np.ndarray:
    return sizes * (threshold.denominator - threshold.numerator) // threshold.numerator
