"""A blocked Bloom filter stored as 64-bit words. Each key maps to one word, so a lookup takes one memory read."""

import numpy as np

NUM_HASHES = 4

# Insert keys in chunks of this size to keep intermediate arrays small regardless of the filter size.
_KEYS_PER_CHUNK = 32 * 1024


def word_count(num_keys: int, bits_per_key: int) -> int:
    """Return the filter size in words. The false positive rate is about 3% at 8 bits per key and 0.5% at 16."""
    return num_keys * bits_per_key // 64 + 1


def false_rate(bits_per_key: int) -> float:
    """Estimate the false positive rate, modelling the number of keys per word as Poisson-distributed."""
    load = 64 / bits_per_key
    key_counts = np.arange(1, 256)
    probabilities = np.exp(-load) * np.cumprod(load / key_counts)
    return float(
        probabilities @ (1 - (63 / 64) ** (NUM_HASHES * key_counts)) ** NUM_HASHES
    )


def slots(hashes: np.ndarray, num_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the word index and bit mask of each uniform 64-bit hash in a filter of ``num_words`` words."""
    masks = np.zeros(len(hashes), np.uint64)
    for hash_index in range(NUM_HASHES):
        masks |= np.uint64(1) << (hashes >> 6 * hash_index & 63)
    return ((hashes >> 32) * np.uint64(num_words) >> 32).view(np.int64), masks


def build(hashes: np.ndarray, bits_per_key: int) -> np.ndarray:
    """Build a Bloom filter containing ``hashes``."""
    bloom = np.zeros(word_count(len(hashes), bits_per_key), np.uint64)
    for start in range(0, len(hashes), _KEYS_PER_CHUNK):
        np.bitwise_or.at(
            bloom, *slots(hashes[start : start + _KEYS_PER_CHUNK], len(bloom))
        )
    return bloom


def contains(bloom: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Test each hash for membership. False positives are possible, but false negatives are not."""
    word_indices, masks = slots(hashes, len(bloom))
    return bloom[word_indices] & masks == masks
