"""Test token alignment against a reference that tokenizes whole texts with both libraries and compares end offsets."""

import random
import re
from collections import Counter
from functools import cache
from hashlib import sha256
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.llm.corpus import to_multiset, create_docs_df, edge_case_rows
from tests.support import plan_text
from trackrecord.llm.alignment import (
    GROUPS_DIGEST,
    LINKS,
    align,
    groups_digest,
    link_counts,
    link_support,
    links,
    find_shared_boundaries,
)
from trackrecord.llm.queries import ALIGNED_TOKENIZERS, token_alignments
from trackrecord.llm.spelling import JointEncoder, TokenBatch, load_tokenizer
from trackrecord.llm.tokens import tokenizer_file

pytestmark = pytest.mark.usefixtures("overlapping")

TEXT_FRAGMENTS = [
    *"a The word 12 7 é à 漢字 😀 's 'll ' . , ... ! ? ( ) - _ \"".split(),
    *"<s> </s> <unk> <0x41> <|endoftext|> http://a.b/c".split(),
    *[
        " ",
        " ",
        " ",
        "  ",
        "    ",
        "\n",
        "\n\n",
        "\t",
        "\r\n",
        "\u00a0",
        "\u2003",
        "\u3000",
        "\x85",
        "\x1c",
        "\x00",
    ],
]


def paths() -> list[str]:
    return [tokenizer_file(name) for name in ALIGNED_TOKENIZERS]


@cache
def libraries() -> tuple[Tokenizer, SentencePieceProcessor]:
    hf_tokenizer = Tokenizer.from_file(paths()[0])
    hf_tokenizer.encode_special_tokens = True
    return hf_tokenizer, SentencePieceProcessor(model_file=paths()[1])


def reference_token_groups(text: str | None) -> list[tuple[list[int], list[int]]]:
    if not text or "▁" in text:
        return []
    hf_tokenizer, sp_tokenizer = libraries()
    a, b = hf_tokenizer.encode(
        " " + text, add_special_tokens=False
    ), sp_tokenizer.encode(text)
    pieces = [sp_tokenizer.id_to_piece(token_id).replace("▁", " ") for token_id in b]
    a_ends = {end: i for i, end in enumerate(accumulate(map(len, a.tokens), initial=0))}
    byte_lengths = [
        1 if re.fullmatch("<0x..>", piece) else len(piece.encode()) for piece in pieces
    ]
    b_ends = {end: i for i, end in enumerate(accumulate(byte_lengths, initial=0))}
    assert max(a_ends) == max(b_ends) == 1 + len(text.encode())
    boundaries, a = sorted(a_ends.keys() & b_ends.keys()), a.ids
    return [
        (a[a_ends[start] : a_ends[end]], b[b_ends[start] : b_ends[end]])
        for start, end in pairwise(boundaries)
    ]


def generate_random_texts(count: int) -> list[str]:
    rng = random.Random(0)
    return [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(1, 25))) for _ in range(count)
    ]


@pytest.mark.parametrize("cached_bytes", [0, 2**26], ids=["forgetful", "remembering"])
def test_segmented_encoding_matches_whole_text_encoding(cached_bytes):
    encoder = JointEncoder([load_tokenizer(path) for path in paths()], cached_bytes)
    texts = [*generate_random_texts(3000), "a▁b c"]
    for start in range(0, len(texts), 700):
        batch = texts[start : start + 700]
        for side, tokens in enumerate(
            encoder.encode(pa.array([f" {text}" for text in batch]))
        ):
            expected = [
                [
                    token_id
                    for group in reference_token_groups(text)
                    for token_id in group[side]
                ]
                for text in batch
            ]
            assert [
                ids.tolist()
                for ids in np.split(tokens.ids, np.cumsum(tokens.counts)[:-1])
            ] == expected


@pytest.mark.parametrize("density", [0.02, 0.3, 0.9])
def test_shared_boundaries_match_intersection_of_end_offsets(density):
    rng = np.random.default_rng(1)
    text_ends = np.array([1, 1, 3, 40, 40, 9000, 30_000])

    def generate_token_batch() -> TokenBatch:
        ends = np.union1d(np.flatnonzero(rng.random(30_000) < density) + 1, text_ends)
        return TokenBatch(
            ends,
            np.diff(np.searchsorted(ends, text_ends, side="right"), prepend=0),
            ends,
        )

    a = generate_token_batch()
    b = generate_token_batch()
    a_cuts, b_cuts = find_shared_boundaries(a, b)
    assert (
        a.ends[a_cuts - 1].tolist()
        == b.ends[b_cuts - 1].tolist()
        == np.intersect1d(a.ends, b.ends).tolist()
    )


def test_long_text_without_shared_inner_boundaries_forms_one_group():
    even_ends = np.arange(2, 400_001, 2)
    odd_ends = np.append(np.arange(1, 400_000, 2), 400_000)
    a_cuts, b_cuts = find_shared_boundaries(
        *(
            TokenBatch(ends, np.array([len(ends)]), ends)
            for ends in (even_ends, odd_ends)
        )
    )
    assert (a_cuts.tolist(), b_cuts.tolist()) == ([len(even_ends)], [len(odd_ends)])


def test_token_alignments_query_matches_reference(spark, data_root, tmp_path):
    sample_texts = pq.read_table(data_root / "sf0.001" / "documents.parquet")[
        "text"
    ].to_pylist()
    rows = [
        *enumerate(
            [*sample_texts, *generate_random_texts(300), "a▁b", " ", "x" * 50_000], 1000
        ),
        *edge_case_rows(),
    ]
    docs = create_docs_df(spark, rows).withColumns(
        {name: F.lit("extra") for name in ("a_ids", "pair", "support")}
    )
    docs.write.parquet(f"{tmp_path}/documents.parquet")

    aligned = [(doc_id, reference_token_groups(text)) for doc_id, text in rows]
    counts = Counter((a[-1], b[-1]) for _, groups in aligned for a, b in groups)
    max_counts = Counter()
    for (_, b), count in counts.items():
        max_counts[b] = max(max_counts[b], count)

    def build_expected_row(doc_id, groups):
        links = [(a[-1], b[-1]) for a, b in groups]
        serialized = ";".join(
            "|".join(",".join(map(str, ids)) for ids in group) for group in groups
        )
        token_counts = [sum(len(group[side]) for group in groups) for side in (0, 1)]
        support = sum(counts[link] == max_counts[link[1]] for link in links), sum(
            counts[link] for link in links
        )
        return (
            doc_id,
            *token_counts,
            len(groups),
            len(links),
            *support,
            serialized and sha256(serialized.encode()).hexdigest(),
        )

    result_df = token_alignments(spark, str(tmp_path))
    assert (
        result_df.columns
        == "doc_id n_a n_b n_groups n_links n_best count_sum groups_sha256".split()
    )
    assert [dtype for _, dtype in result_df.dtypes] == ["bigint"] * 7 + ["string"]
    assert to_multiset(result_df) == to_multiset(
        build_expected_row(*row) for row in aligned
    )


def test_derived_columns_need_no_extra_python_udf(spark):
    docs = create_docs_df(spark, enumerate([*generate_random_texts(50), None, ""]))
    fused_df = align(docs, *paths(), [LINKS, GROUPS_DIGEST])
    unfused_df = align(docs, *paths()).select("doc_id", links(), groups_digest())
    assert "EvalPython" not in plan_text(fused_df)
    assert fused_df.dtypes == unfused_df.dtypes and sorted(
        fused_df.collect()
    ) == sorted(unfused_df.collect())


def test_tied_pairs_all_rank_best_and_unseen_pairs_add_no_support(spark):
    schema = "a_ids array<int>, b_ids array<int>, a_cuts array<int>, b_cuts array<int>"
    corpus_df = create_docs_df(
        spark,
        [([1, 1, 2, 2, 8, 3], [5, 5, 5, 5, 5], [1, 2, 3, 4, 6], [1, 2, 3, 4, 5])],
        schema,
    )
    counts = link_counts(corpus_df.select(links()))
    assert to_multiset(counts) == to_multiset(
        [(1, 5, 2, True), (2, 5, 2, True), (3, 5, 1, False)]
    )
    held_out_df = create_docs_df(
        spark, [([2, 3, 4], [5, 5, 5], [1, 2, 3], [1, 2, 3])], schema
    )
    assert tuple(
        held_out_df.select(links()).select(link_support(counts)).first()[0]
    ) == (1, 3)


def test_invalid_utf8_yields_no_tokens(spark):
    # Synthetic text, deliberately corrupted for this test.
    docs = create_docs_df(spark, [(1, b"ab\xff\xfe")], "doc_id long, text binary")
    assert tuple(align(docs, *paths()).first()) == (1, [], [], [], [])


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]], ids=["empty", "no text"])
def test_handles_input_without_tokens(spark, tmp_path, rows):
    create_docs_df(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    assert to_multiset(token_alignments(spark, str(tmp_path))) == to_multiset(
        (doc_id, 0, 0, 0, 0, 0, 0, "") for doc_id, _ in rows
    )
