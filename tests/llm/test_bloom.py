"""Test Bloom filters built from batches of keys."""

import numpy as np

from trackrecord.llm import bloom
from trackrecord.llm.arrays import mix64


def test_batched_build_matches_unbatched_build():
    hashes = mix64(np.arange(200_000))
    expected = np.zeros(bloom.word_count(len(hashes), 8), np.uint64)
    np.bitwise_or.at(expected, *bloom.slots(hashes, len(expected)))
    assert np.array_equal(bloom.build(hashes, 8), expected)


def test_empty_filter_contains_no_keys():
    assert not bloom.contains(
        bloom.build(np.zeros(0, np.uint64), 8), mix64(np.arange(100))
    ).any()
