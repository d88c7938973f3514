"""Test the Jaccard similarity join against a brute-force pairwise comparison of Python sets."""

import random
import re
from fractions import Fraction
from itertools import combinations

import duckdb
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
from tests.support import assert_same_rows
from trackrecord.llm import queries
from trackrecord.llm.jaccard import JaccardJoin

pytestmark = pytest.mark.usefixtures("overlapping")


def reference_shingles(text: str | None, width: int) -> frozenset:
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return frozenset(
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    )


def jaccard_similarity(a: frozenset, b: frozenset) -> Fraction:
    return Fraction(len(a & b), len(a) + len(b) - len(a & b) or 1)


def apply_random_edits(text: str, num_edits: int, seed: int) -> str:
    rng, words = random.Random(seed), text.split()
    for _ in range(num_edits):
        position = rng.randrange(len(words))
        words[position : position + rng.randint(0, 1)] = [
            f"new{rng.random()}"
        ] * rng.randint(0, 1)
    return " ".join(words)


def generate_near_threshold_rows() -> list[tuple]:
    """Generate near-duplicates of many lengths on both sides of any threshold, a chain and a shared passage."""
    texts = [
        apply_random_edits(
            generate_text(num_words, num_words), round(num_words * edit_rate), seed
        )
        for num_words in (4, 9, 12, 20, 37, 70, 140, 150, 290, 600)
        for seed, edit_rate in enumerate(
            [0, 0.01, 0.02, 0.02, 0.03, 0.04, 0.06, 0.1, 0.2]
        )
    ]
    base_words = generate_text(400, 1).split()
    texts += [" ".join(base_words[start : start + 200]) for start in range(0, 100, 9)]
    texts += [" ".join(base_words[:length]) for length in range(1, 160, 3)]
    texts += [
        f"{generate_text(100, 2)} {generate_text(suffix_length, 100 + suffix_length)}"
        for suffix_length in range(1, 60, 2)
    ]
    texts += ["A b", "a  B\n", "a b c", "É b", "é b"]
    random.Random(0).shuffle(texts)
    return [
        *enumerate(texts, 1000),
        *edge_case_rows(),
        (7, apply_random_edits(edge_case_rows()[-1][1], 300, 1)),
    ]


def expected_groups(rows: list[tuple], width: int, threshold: Fraction):
    shingle_sets = [(doc_id, reference_shingles(text, width)) for doc_id, text in rows]
    component_ids = reference_component_ids(
        shingle_sets, lambda a, b: jaccard_similarity(a, b) >= threshold
    )
    return to_multiset(
        (doc_id, len(shingles), component_id)
        for (doc_id, shingles), component_id in zip(shingle_sets, component_ids)
    )


@pytest.mark.parametrize(
    "width, threshold, block_texts",
    [(3, "0.9", 256), (5, "0.8", 3), (1, "0.4", 8), (2, "1", 2)],
)
def test_groups_and_pairs_match_brute_force(spark, width, threshold, block_texts):
    rows, threshold = generate_near_threshold_rows(), Fraction(threshold)
    docs = create_docs_df(spark, rows).withColumns(
        {name: F.lit("extra") for name in ("tag", "node", "n_shingles")}
    )
    join = JaccardJoin(docs, width, float(threshold), block_texts)
    assert to_multiset(join.groups()) == expected_groups(rows, width, threshold)

    min_id_by_text = {
        text: doc_id for doc_id, text in sorted(rows, key=lambda row: -(row[0] or 0))
    }
    shingle_sets = sorted(
        (doc_id, reference_shingles(text, width))
        for text, doc_id in min_id_by_text.items()
        if doc_id is not None
    )
    pairs = [
        (a, b, len(x & y), float(jaccard_similarity(x, y)))
        for (a, x), (b, y) in combinations(shingle_sets, 2)
    ]
    assert to_multiset(join.pairs().dropna()) == to_multiset(
        pair for pair in pairs if pair[3] >= float(threshold)
    )


def test_link_counts_include_exact_and_near_duplicates(spark):
    rows, threshold = generate_near_threshold_rows(), Fraction("0.8")
    rows += [(doc_id + 1000, text) for doc_id, text in rows[:60]]
    shingle_sets = [reference_shingles(text, 5) for _, text in rows]
    link_counts = [
        sum(
            jaccard_similarity(shingles, other) >= threshold
            for other in shingle_sets
            if other is not shingles
        )
        for shingles in shingle_sets
    ]
    actual = (
        JaccardJoin(create_docs_df(spark, rows), block_texts=4)
        .groups_with_links()
        .collect()
    )
    assert to_multiset(row[:3] for row in actual) == expected_groups(rows, 5, threshold)
    assert to_multiset((row.doc_id, row.n_links) for row in actual) == to_multiset(
        zip((doc_id for doc_id, _ in rows), link_counts)
    )


def test_similarity_threshold_is_inclusive(spark):
    words = [f"w{i}" for i in range(102)]
    rows = [(1, " ".join(words)), (2, " ".join(words[:92])), (3, " ".join(words[11:]))]
    assert to_multiset(
        JaccardJoin(create_docs_df(spark, rows), 3, 0.9).groups()
    ) == to_multiset([(1, 100, 1), (2, 90, 1), (3, 89, 3)])


def test_large_near_duplicate_group_verifies_few_pairs(spark):
    class PairCountingJoin(JaccardJoin):
        counted = 0

        def _verify(self, pairs):
            self.counted += pairs.count()
            return super()._verify(pairs)

    near_duplicates = [
        (doc_id, f"{generate_text(200, 1)} serial{doc_id}") for doc_id in range(2000)
    ]
    shared_prefix_rows = [
        (doc_id, f"{generate_text(150, 2)} {generate_text(80, doc_id)}")
        for doc_id in range(2000, 4000)
    ]
    join = PairCountingJoin(
        create_docs_df(spark, near_duplicates + shared_prefix_rows), 3, 0.9
    )
    assert to_multiset(join.groups(), "doc_id", "component_id") == to_multiset(
        (n, n if n >= 2000 else 0) for n in range(4000)
    )
    assert join.counted < 2 * len(near_duplicates)


def test_sparsely_connected_groups_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr("trackrecord.llm.jaccard._LINKS_PER_TASK", 10)
    rows = [
        (seed, apply_random_edits(generate_text(160, 3), 3 + seed % 3, seed))
        for seed in range(400)
    ]
    assert to_multiset(
        JaccardJoin(create_docs_df(spark, rows), 3, 0.9, 32).groups()
    ) == expected_groups(rows, 3, Fraction("0.9"))


@pytest.mark.parametrize(
    "rows", [[], [(1, None), (2, ""), (3, ""), (None, " ")]], ids=["empty", "no words"]
)
def test_texts_without_words_have_no_matches(spark, rows):
    join = JaccardJoin(create_docs_df(spark, rows))
    assert to_multiset(join.groups()) == to_multiset(
        (doc_id, 0, doc_id) for doc_id, _ in rows
    )
    assert join.pairs().collect() == []
    assert to_multiset(join.groups_with_links()) == to_multiset(
        (doc_id, 0, doc_id, 0) for doc_id, _ in rows
    )


def test_jaccard_groups_query_matches_reference_sql(spark, data_root):
    sf_dir = data_root / "sf0.01"
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS SELECT * FROM read_parquet('{sf_dir / 'documents.parquet'}')"
        )
        expected = pa.table(connection.sql(queries.JACCARD_GROUPS_SQL))
    assert_same_rows(queries.jaccard_groups(spark, str(sf_dir)), expected)


def test_skips_texts_with_exhausted_candidates(spark):
    class NoMatchJoin(JaccardJoin):
        counted = ()

        def _verify(self, pairs):
            self.counted += (pairs.count(),)
            return super()._verify(pairs).limit(0)

    paired_texts = [
        f"{generate_text(200, seed)} {suffix}"
        for seed in range(1, 301)
        for suffix in "ab"
    ]
    large_group_texts = [f"{generate_text(200, 0)} serial{i}" for i in range(12)]
    join = NoMatchJoin(
        create_docs_df(spark, enumerate(paired_texts + large_group_texts)), 3, 0.9
    )
    join.groups()
    assert join.counted[1] > 300 and 0 < join.counted[2] <= 12 * 11 / 2


def test_groups_match_brute_force_when_tiles_span_arrow_batches(spark):
    session = spark.newSession()
    rows = generate_near_threshold_rows()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 3)
    assert to_multiset(
        JaccardJoin(create_docs_df(session, rows), 3, 0.9, 8).groups()
    ) == expected_groups(rows, 3, Fraction("0.9"))
