"""Tests for sequence packing, checked against tokenizer output and the lower bound on sequence count."""

import zlib
from collections import Counter, defaultdict
from math import ceil

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import to_multiset, create_docs_df, edge_case_rows, generate_text
from trackrecord.llm import patterns, tokens
from trackrecord.llm.packing import assemble_sequences, pack_documents, pack_pieces


def assert_contiguous_packing(pieces: list, capacity: int) -> int:
    """Assert that each sequence's pieces are contiguous and within capacity, and return the sequence count."""
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_packed_pieces_match_tokenizer_output(spark, name):
    rows = [*((n, generate_text(3 + n % 41, n)) for n in range(300)), *edge_case_rows()]
    path = tokens.tokenizer_file(name)
    rows += [(700, "a " * 255), (701, "a " * 256)]
    tokenizer = Tokenizer.from_file(path)
    expected = []
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        chunks = np.split(ids, range(256, len(ids), 256))
        expected += [
            (doc_id, i, 256 * i, len(chunk), zlib.crc32(chunk))
            for i, chunk in enumerate(chunks)
        ]
    packed_df = pack_documents(create_docs_df(spark, rows), path, max_tokens=256)
    pieces = packed_df.collect()
    assert to_multiset(piece[:5] for piece in pieces) == to_multiset(expected)
    assert (
        assert_contiguous_packing(pieces, 256)
        <= ceil(sum(piece.length for piece in pieces) / 256) + 1
    )
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    assert all(
        sequences[p.sequence_id][p.offset : p.offset + p.length] == p.ids
        for p in pieces
    )


def test_packs_input_dominated_by_duplicate_rows(spark):
    pieces_df = create_docs_df(
        spark, [(1, "")] * 3000 + [(2, "xyzw")] * 1000
    ).selectExpr("3 + length(text) AS length", "`a.b`")
    assert assert_contiguous_packing(pack_pieces(pieces_df, 16).collect(), 16) == 1000


def test_rejects_out_of_range_piece_lengths(spark):
    with pytest.raises(ValueError, match="2 pieces"):
        pack_pieces(spark.range(10).toDF("length"), 8)


def test_handles_empty_input(spark):
    assert pack_documents(
        create_docs_df(spark, []), tokens.tokenizer_file("word_bpe_49k.json")
    ).isEmpty()


def test_word_cache_eviction_does_not_change_encoding(monkeypatch):
    monkeypatch.setattr(tokens, "CACHED_WORDS", 30)
    tokenizer = Tokenizer.from_file(tokens.tokenizer_file("word_bpe_49k.json"))
    encoder = tokens.Encoder(tokenizer.to_str())
    for text in (generate_text(20, seed) for seed in range(6)):
        assert (
            encoder.encode(pa.array([text]))[0].tolist()
            == tokenizer.encode(text, add_special_tokens=False).ids
        )


def test_per_word_encoding_matches_full_text_encoding():
    tokenizer = Tokenizer.from_file(tokens.tokenizer_file("word_bpe_49k.json"))
    fragments = [
        *" \n\x01\x85.,!'aestIJKΣé7\u030c\u0307",
        "ll",
        "<|endoftext|>",
        "<|Endoftext|>",
    ]
    rng = np.random.default_rng(0)
    texts = ["".join(rng.choice(fragments, size % 30)) for size in range(3000)] + [
        "2 ^ x^"
    ]
    ids, sizes = tokens.Encoder(tokenizer.to_str()).encode(pa.array(texts))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [
        token_ids.tolist() for token_ids in np.split(ids, np.cumsum(sizes)[:-1])
    ] == expected


@settings(deadline=None, max_examples=60)
@given(
    st.lists(
        st.one_of(st.integers(0, 4), st.integers(0, 10**10)), min_size=1, max_size=40
    )
)
def test_plan_assigns_each_piece_exactly_once(counts):
    assigned_counts = Counter()
    for pattern, num_sequences in patterns.plan_sequences(np.array([0, *counts])):
        assert num_sequences > 0 and sum(
            length * count for length, count in pattern
        ) <= len(counts)
        for length, count in pattern:
            assigned_counts[length] += count * num_sequences
    assert assigned_counts == Counter(dict(enumerate(counts, 1)))


def test_pattern_packing_outperforms_best_fit_decreasing_on_its_worst_case():
    histogram = np.zeros(101, np.int64)
    histogram[[51, 27, 26, 23]] = 600, 600, 600, 1200
    assert (
        sum(
            num_sequences
            for _, num_sequences in patterns.best_fit_decreasing(histogram)
        )
        == 1100
    )
    assert (
        sum(num_sequences for _, num_sequences in patterns.plan_sequences(histogram))
        <= 902
    )


def test_fitted_patterns_cover_most_sequences_in_large_corpus():
    lengths = np.random.default_rng(0).lognormal(5, 1, 500_000).astype(int) % 1024 + 1
    histogram = np.bincount(lengths, minlength=1025)
    candidates = patterns.enumerate_patterns(histogram)
    fitted_plan, _ = patterns.round_repeats(
        *candidates, patterns.fit_repeats(*candidates, histogram), histogram
    )
    total_sequences = sum(
        num_sequences for _, num_sequences in patterns.plan_sequences(histogram)
    )
    assert (
        sum(num_sequences for _, num_sequences in fitted_plan) > 0.8 * total_sequences
    )
    assert total_sequences < 1.002 * lengths.sum() / 1024
