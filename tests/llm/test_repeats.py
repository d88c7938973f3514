"""Tests for substring deduplication, checked against a brute-force count of every sliding window."""

import random
from collections import Counter
from itertools import groupby

import numpy as np
import pytest

from tests.llm.corpus import to_multiset, create_docs_df, edge_case_rows, generate_text
from trackrecord.llm import queries
from trackrecord.llm.repeats import BUCKET_BYTES, remove_repeats

pytestmark = pytest.mark.usefixtures("overlapping")


def reference_remove_repeats(rows: list[tuple], length: int) -> list[tuple]:
    texts = [(text or "").encode() for _, text in rows]
    hashes_by_doc = [
        [hash(text[start : start + length]) for start in range(len(text) - length + 1)]
        for text in texts
    ]
    counts = Counter(
        window_hash for doc_hashes in hashes_by_doc for window_hash in doc_hashes
    )
    results = []
    for (doc_id, _), text, doc_hashes in zip(rows, texts, hashes_by_doc):
        duplicate_mask = np.zeros(len(text), bool)
        for start in (
            start
            for start, window_hash in enumerate(doc_hashes)
            if counts[window_hash] > 1
        ):
            duplicate_mask[start : start + length] = True
        remaining_bytes = np.frombuffer(text, np.uint8)[~duplicate_mask].tobytes()
        results.append(
            (
                doc_id,
                len(text),
                sum(
                    is_duplicate for is_duplicate, _ in groupby(duplicate_mask.tolist())
                ),
                remaining_bytes,
            )
        )
    return results


def assert_removal_matches_reference(
    spark, rows: list[tuple], length: int, bucket_bytes: int = BUCKET_BYTES, **options
) -> None:
    result_df = remove_repeats(
        create_docs_df(spark, rows), length, bucket_bytes, **options
    )
    assert to_multiset(
        result_df.selectExpr("doc_id", "n_bytes", "size(removed)", "kept")
    ) == to_multiset(reference_remove_repeats(rows, length))


@pytest.mark.parametrize("merge_copies", [False, True])
def test_matches_reference_on_edge_cases(spark, merge_copies):
    passage = generate_text(90, 1)
    other_passage = generate_text(90, 2)
    split_text = generate_text(90, 3)[:300]
    long_text = generate_text(200_000, 4)
    rows = [
        (1, f"A{passage[:200]}B"),
        (2, f"C{passage[:200]}D"),
        (3, f"E{other_passage[:199]}F"),
        (4, f"G{other_passage[:199]}H"),
    ]
    rows += [
        (5, split_text),
        (6, split_text[:150]),
        (7, split_text[150:]),
        (8, "x" * 200),
        (9, "y" * 201),
        (10, "abc" * 900),
    ]
    rows += [
        (11, f"{generate_text(50, 5)} | {generate_text(50, 5)}"),
        (12, "é" + generate_text(50, 6) + "é"),
        (13, "©" + generate_text(50, 6) + "è"),
    ]
    rows += [
        (14, long_text),
        (15, long_text[1_048_000:1_049_000]),
        (16, long_text[-200:]),
    ]
    assert_removal_matches_reference(
        spark, rows + edge_case_rows(), 200, merge_copies=merge_copies
    )


@pytest.mark.parametrize("length, bucket_bytes", [(200, 3000), (12, 60), (1, 60)])
def test_matches_reference_with_skewed_anchors(spark, length, bucket_bytes):
    rng = random.Random(0)
    passage = "".join(rng.choices("ab", k=3 * length))

    def generate_padding() -> str:
        return "".join(rng.choices("ab", k=rng.randint(0, 9)))

    rows = [
        (
            n,
            generate_padding()
            + passage[n % (2 * length) :][: rng.randint(1, 2 * length)]
            + generate_padding(),
        )
        for n in range(300)
    ]
    assert_removal_matches_reference(spark, [*rows, (300, "q")], length, bucket_bytes)


def test_matches_reference_on_sample_data(spark, data_root):
    docs_df = queries.read_table(spark, str(data_root / "sf0.001"), "documents")
    assert_removal_matches_reference(
        spark, [row[:2] for row in docs_df.collect()], 200, 20_000
    )


def test_removes_common_passage_when_tables_exceed_broadcast_threshold(
    spark, monkeypatch
):
    monkeypatch.setattr("trackrecord.operators.joins.BROADCAST_BYTES", 1000)
    assert_removal_matches_reference(
        spark,
        [
            (
                n,
                f"{generate_text(50, n // 2)} {generate_text(120, 999)} {generate_text(9, n)}",
            )
            for n in range(150)
        ],
        200,
    )


def test_handles_empty_input(spark):
    assert_removal_matches_reference(spark, [], 200)
