"""Split batches of texts into words, and hash words and shingles."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from trackrecord.llm.arrays import GOLDEN_GAMMA, group_sums, mix64, concat_ranges
from trackrecord.llm.batches import flat_bytes


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace, returning the flattened non-empty words and the word count of each text."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    non_empty = pc.binary_length(words).to_numpy() > 0
    return words.filter(non_empty), group_sums(
        non_empty, word_lists.value_lengths().to_numpy(), np.int64
    )


def hash_strings(strings: pa.Array, seed: int = 0) -> np.ndarray:
    """Return a 64-bit hash of each string by summing a pseudorandom value per (offset, byte) pair.

    Different seeds give independent hashes.
    """
    data, sizes = flat_bytes(strings)
    return mix64(
        group_sums(mix64(concat_ranges(0, sizes) << 8 | data, seed), sizes), seed
    )


def hash_shingles(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash the sliding window of ``width`` values starting at each index of ``hashes``, zero-padded past the end."""
    combined = hashes.copy()
    for offset in range(1, width):
        combined *= GOLDEN_GAMMA
        combined[:-offset] += hashes[offset:]
    return mix64(combined, width)


def shingle_counts(word_counts: np.ndarray, width: int) -> np.ndarray:
    """Return the number of shingles per text. A non-empty text with fewer than ``width`` words has one shingle."""
    return np.maximum(word_counts - width + 1, word_counts > 0)
