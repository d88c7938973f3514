"""Tests for SimHash near-duplicate grouping, checked against brute-force pairwise comparison."""

import random
import re

import pytest
import xxhash

from tests.llm.corpus import (
    to_multiset,
    create_docs_df,
    edge_case_rows,
    generate_text,
    reference_component_ids,
)
from trackrecord.llm.simhash import (
    find_hamming_links,
    drop_near_duplicates,
    find_near_duplicates,
)
from trackrecord.operators.components import connected_components
from trackrecord.session import create_literal_df

pytestmark = pytest.mark.usefixtures("overlapping")


def reference_simhash(text: str | None) -> int:
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    shingle_starts = range(max(1, len(words) - 3)) if words else []
    hashes = [
        xxhash.xxh64_intdigest(b" ".join(words[start : start + 4]), 42)
        for start in shingle_starts
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def generate_corpus() -> list[tuple]:
    near_duplicates = [
        (10 * base + n, generate_text(400, base) + " " + generate_text(2 * n, 99 + n))
        for base in range(8)
        for n in range(6)
    ]
    return [
        *near_duplicates,
        *edge_case_rows(),
        (800, "one two three four five"),
        (801, "ONE\ttwo  three\nfour five "),
    ]


def test_groups_match_pairwise_reference(spark):
    fingerprints = [
        (doc_id, reference_simhash(text)) for doc_id, text in generate_corpus()
    ]
    group_ids = reference_component_ids(
        fingerprints, lambda a, b: (a ^ b).bit_count() <= 4
    )
    assert len(set(group_ids)) < len({value for _, value in fingerprints}) - 10
    expected = [
        (doc_id, f"{value:016x}", group_id)
        for (doc_id, value), group_id in zip(fingerprints, group_ids)
    ]
    assert to_multiset(
        find_near_duplicates(create_docs_df(spark, generate_corpus()))
    ) == to_multiset(expected)


@pytest.mark.parametrize(
    "max_distance, bucket_variants", [(4, 10**7), (4, 20_000), (3, 10**7), (0, 10**7)]
)
def test_hamming_links_preserve_components_with_chains_and_skewed_buckets(
    spark, max_distance, bucket_variants
):
    rng, fingerprints = random.Random(1), [0, 2**64 - 1]
    for _ in range(300):
        fingerprints.append(
            rng.choice(fingerprints[-9:])
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 6)))
        )
    fingerprints += [
        sum(1 << bit for bit in rng.sample(range(40), 3)) for _ in range(100)
    ]
    signed_fingerprints = sorted(
        {value - (value >> 63 << 64) for value in fingerprints}
    )
    component_ids = reference_component_ids(
        [(v, v) for v in signed_fingerprints],
        lambda a, b: ((a ^ b) % 2**64).bit_count() <= max_distance,
    )
    links_df = find_hamming_links(
        create_literal_df(
            spark, [(v,) for v in signed_fingerprints], "fingerprint long"
        ),
        max_distance,
        bucket_variants,
    )
    assert to_multiset(connected_components(links_df)) == to_multiset(
        pair for pair in zip(signed_fingerprints, component_ids) if pair[0] != pair[1]
    )


def test_deduplication_keeps_one_row_per_group(spark):
    text = generate_text(80, 1)
    other_text = generate_text(80, 2)
    rows = [
        (5, text),
        (3, text),
        (3, text),
        (None, text),
        (3, other_text),
        (None, "a b"),
        (None, "a b"),
        (9, None),
        (8, ""),
    ]
    docs_df = create_docs_df(spark, rows)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert to_multiset(deduplicated_df, "doc_id", "text") == to_multiset(
        [(3, text), (3, other_text), (None, "a b"), (8, "")]
    )


def test_handles_empty_input(spark):
    assert find_near_duplicates(create_docs_df(spark, [])).isEmpty()
