"""Test merged Burrows-Wheeler transforms against a full suffix sort."""

from os.path import commonprefix

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from trackrecord.llm import bwt

byte_strings = st.lists(
    st.lists(st.sampled_from([0, 97, 98, 255]), max_size=14), max_size=4
)


@settings(deadline=None)
@given(st.lists(byte_strings, min_size=2, max_size=5), st.integers(1, 16))
def test_merge_matches_full_suffix_sort(shards, depth):
    suffixes, transforms, offset = [], [], 0
    for shard in shards:
        text = bwt.encode_with_terminators(
            np.array(sum(shard, []), np.uint8),
            np.array(list(map(len, shard)), np.int64),
        )
        transforms.append(bwt.transform(text, depth, offset))
        for string in shard:
            terminated = [*string, offset - 1000]
            for start, prev_symbol in enumerate([-1, *string]):
                suffixes.append((terminated[start:], offset + start, prev_symbol + 1))
            offset += len(terminated)
    suffixes.sort()
    merged = bwt.merge_all(transforms, depth)
    suffix_by_position = {position: suffix for suffix, position, _ in suffixes}
    prefixes = [suffix[:depth] for suffix, _, _ in suffixes]
    assert [
        suffix_by_position[position][:depth] for position in merged.positions
    ] == prefixes
    assert merged.common_prefixes.tolist() == [
        len(commonprefix(pair)) for pair in zip([[], *prefixes], prefixes)
    ]
    assert dict(zip(merged.positions, merged.symbols)) == {
        position: symbol for _, position, symbol in suffixes
    }
