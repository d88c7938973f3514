"""Test the edit distance embedding on injected edits, and its duplicate groups against a brute-force reference."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    to_multiset,
    create_docs_df,
    edge_case_rows,
    generate_text,
    reference_component_ids,
)
from trackrecord.llm import queries
from trackrecord.llm.arrays import mix64
from trackrecord.llm.edit_distance import edit_distance
from trackrecord.llm.edit_duplicates import edit_duplicates
from trackrecord.llm.edit_embedding import (
    DIGITS,
    SAMPLES_PER_WALK,
    WALKS,
    RandomWalks,
    edit_fingerprint,
    fingerprint_similarity,
)

pytestmark = pytest.mark.usefixtures("overlapping")


def apply_random_edits(text: str, num_edits: int, seed: int) -> str:
    rng = random.Random(seed)
    for _ in range(num_edits):
        position, (num_deleted, inserted) = rng.randrange(len(text)), rng.choice(
            [(0, "x"), (1, ""), (1, "😀")]
        )
        text = text[:position] + inserted + text[position + num_deleted :]
    return text


def reference_edit_distance(left: str, right: str) -> int:
    positions = np.arange(len(right) + 1)
    code_points = np.array(list(map(ord, right)))
    row = positions
    for i, char in enumerate(left, 1):
        row = np.append(
            i, np.minimum(row[1:] + 1, row[:-1] + (code_points != ord(char)))
        )
        row = np.minimum.accumulate(row - positions) + positions
    return row[-1]


def plain_fingerprint(text: str) -> str:
    """Compute a reference fingerprint step by step, advancing on a shared random bit keyed by step and character."""
    random_bits = (mix64(np.arange(1 << 16), 0) & 1).tolist()
    code_points = list(map(ord, text))
    char_hashes = mix64(np.array(code_points, np.int64), 3).tolist()
    digits = ""
    uniform_draws = (((mix64(np.arange(64 * DIGITS), 2) >> 11) + 1) / 2.0**53).tolist()
    for walk, walk_offset in enumerate(mix64(np.arange(WALKS), 1).tolist()):
        position, embedding = 0, []
        for step in range(max(2 * len(code_points), 1)):
            embedding.append(
                code_points[position] if position < len(code_points) else 0x110000
            )
            position += (
                position < len(code_points)
                and random_bits[
                    (walk_offset + step + char_hashes[position]) % len(random_bits)
                ]
            )
        for sample in range(walk * SAMPLES_PER_WALK, (walk + 1) * SAMPLES_PER_WALK):
            step = 0
            sample_draws = iter(uniform_draws[sample::DIGITS])
            while (next_step := int((step + 1) / next(sample_draws))) < len(embedding):
                step = next_step
            digits += (
                f"{mix64(np.array([embedding[step] * DIGITS + sample]), 0)[0] >> 60:x}"
            )
    return digits


def test_fingerprints_match_reference():
    texts = [
        generate_text(num_words, num_words) for num_words in (0, 1, 20, 21, 90, 91, 300)
    ] + ["😀\x00é"]
    assert list(RandomWalks(0).fingerprints(pa.array(texts))) == list(
        map(plain_fingerprint, texts)
    )


def test_fingerprint_is_independent_of_batch():
    texts = [
        generate_text(num_words, num_words)
        for num_words in (0, 1, 20, 21, 300, 700, 900, 7000)
    ] + ["😀\x00é"]
    walks = RandomWalks(0)
    batched = list(walks.fingerprints(pa.array(texts)))
    assert batched == [next(walks.fingerprints(pa.array([text]))) for text in texts]
    assert len(set(batched)) == len(texts) and {
        len(fingerprint) for fingerprint in batched
    } == {DIGITS}
    assert batched[4] != next(RandomWalks(1).fingerprints(pa.array(texts[4:5])))


def test_similarity_decreases_with_edit_distance(spark):
    texts = [generate_text(600, seed) for seed in range(30)]
    pairs = [
        (num_edits, text, apply_random_edits(text, num_edits, n))
        for num_edits in (0, 1, 8, 64)
        for n, text in enumerate(texts)
    ]
    pairs += [(1000, text, generate_text(600, 99)) for text in texts] + [(-1, None, "")]
    long_text = generate_text(60_000, 1)
    pairs += [
        (-2, long_text, long_text[: -len(long_text) // 4] + "z" * (len(long_text) // 4))
    ]
    similarity = fingerprint_similarity(
        edit_fingerprint(F.col("text")), edit_fingerprint(F.col("other"))
    )
    similarity_df = create_docs_df(
        spark, pairs, "edits int, text string, other string"
    ).select("edits", similarity.alias("alike"))
    means = dict(similarity_df.groupBy("edits").avg("alike").collect())
    assert (
        means[-1] == means[0] == 1 > means[1] > 0.9 > means[8] > means[64] + 0.2
        and means[64] > means[1000] < 0.15
    )
    assert means[-2] == pytest.approx(0.75, abs=0.1)


def test_finds_injected_near_duplicates(spark):
    rows = [
        (
            2 * n + is_copy,
            apply_random_edits(generate_text(300, n), is_copy * (1 + n % 8), n),
        )
        for n in range(80)
        for is_copy in (0, 1)
    ]
    component_ids = dict(
        edit_duplicates(create_docs_df(spark, rows))
        .select("doc_id", "component_id")
        .collect()
    )
    assert all(
        component_id in (doc_id, doc_id // 2 * 2)
        for doc_id, component_id in component_ids.items()
    )
    assert np.mean([component_ids[2 * n + 1] == 2 * n for n in range(80)]) >= 0.95


def test_edit_limit_scales_with_longer_text(spark):
    # Synthetic texts, corrupted for this test: exactly at the limit, just over it, and with scattered single edits.
    texts, expected = [], []
    for i, length in enumerate([100, 250, 1100, 4500, 20_000]):
        at_limit, over_limit, truncated, scattered = (
            generate_text(length, 4 * i + variant)[:length] for variant in range(4)
        )
        max_edits = length // 5
        for text, edited, is_linked in [
            (at_limit, "#" * max_edits + at_limit[max_edits:], True),
            (over_limit, "#" * (max_edits + 1) + over_limit[max_edits + 1 :], False),
            (truncated, truncated[max_edits:], True),
            (scattered, apply_random_edits(scattered, length // 40, i), True),
        ]:
            expected += [len(texts), len(texts) + (not is_linked)]
            texts += [text, edited]
    groups_df = edit_duplicates(create_docs_df(spark, enumerate(texts)))
    assert to_multiset(groups_df, "doc_id", "component_id") == to_multiset(
        enumerate(expected)
    )


def test_exhaustive_search_finds_duplicates_with_dense_edits(spark):
    texts = [generate_text(40 + 9 * n, n) for n in range(6)]
    rows = [
        (2 * n + is_copy, apply_random_edits(text, is_copy * len(text) // 6, n))
        for n, text in enumerate(texts)
        for is_copy in (0, 1)
    ]
    groups_df = edit_duplicates(create_docs_df(spark, rows), exhaustive=True)
    assert to_multiset(groups_df, "doc_id", "component_id") == to_multiset(
        (n, n // 2 * 2) for n in range(12)
    )


def test_sample_data_groups_match_brute_force(spark, data_root):
    def is_linked(left: str, right: str) -> bool:
        return edit_distance(left, right, max(len(left), len(right)) // 5) is not None

    sf_dir = str(data_root / "sf0.001")
    rows = [
        (row.doc_id, row.text or "")
        for row in queries.read_table(spark, sf_dir, "documents").collect()
    ]
    component_ids = reference_component_ids(rows, is_linked)
    assert len(set(component_ids)) < len({text for _, text in rows})
    expected = zip((doc_id for doc_id, _ in rows), component_ids)
    assert to_multiset(
        queries.edit_distance_groups(spark, sf_dir), "doc_id", "component_id"
    ) == to_multiset(expected)


def test_large_bucket_groups_match_brute_force(spark):
    rng = random.Random(0)
    prefix = generate_text(60, 0)
    suffixes = ["".join(rng.choices("abc", k=7)) for _ in range(24)]
    component_ids = reference_component_ids(
        list(enumerate(suffixes)), lambda a, b: reference_edit_distance(a, b) <= 2
    )
    assert 3 < len(set(component_ids)) < 20
    groups_df = edit_duplicates(
        create_docs_df(
            spark, [(n, prefix + suffix) for n, suffix in enumerate(suffixes)]
        ),
        max_edits=2,
        bands=8,
    )
    assert to_multiset(groups_df, "doc_id", "component_id") == to_multiset(
        enumerate(component_ids)
    )


def test_handles_edge_case_rows(spark):
    expected = [(doc_id, doc_id if text else 900) for doc_id, text in edge_case_rows()]
    assert to_multiset(
        edit_duplicates(create_docs_df(spark, edge_case_rows())),
        "doc_id",
        "component_id",
    ) == to_multiset(expected)


def test_handles_empty_input(spark):
    assert edit_duplicates(create_docs_df(spark, [])).isEmpty()
