"""Test bounded edit distance against a full dynamic programming reference."""

from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import to_multiset, create_docs_df, generate_text
from trackrecord.llm.edit_distance import edit_distance, within_edits
from trackrecord.llm.edit_duplicates import edit_duplicates

TEXTS = st.text("ab😀", max_size=14)


def reference_edit_distance(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for left_char in left:
        prev_row, row = row, [row[0] + 1]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_char != right_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


@settings(max_examples=1000, deadline=None, database=None)
@given(TEXTS, TEXTS, st.integers(0, 9))
def test_distances_within_limit_are_exact(left, right, limit):
    distance = reference_edit_distance(left, right)
    assert edit_distance(left, right, limit) == (
        distance if distance <= limit else None
    )
    assert within_edits(left, right, limit) == (distance <= limit)


@settings(max_examples=200, deadline=None, database=None)
@given(*[st.text("ab😀", min_size=40, max_size=150)] * 2, st.integers(-2, 2))
def test_large_distances_are_exact_near_limit(left, right, margin):
    distance = reference_edit_distance(left, right)
    assert edit_distance(left, right, distance + margin) == (
        distance if margin >= 0 else None
    )
    assert within_edits(left, right, distance + margin) == (margin >= 0)


def test_counts_widely_spaced_edits_in_long_text():
    text = generate_text(2000, 1) * 200
    edited = f"!{text[:1_000_000]}{text[1_000_001:-1]}?"
    assert [edit_distance(text, edited, limit) for limit in (2, 3, 8)] == [None, 3, 3]


def test_groups_very_long_near_duplicates(spark):
    text = generate_text(80_000, 1)
    groups_df = edit_duplicates(
        create_docs_df(
            spark,
            [(1, text), (2, f"{text[:-9]}é{text[-8:]}"), (3, generate_text(50, 3))],
        )
    )
    assert to_multiset(groups_df, "doc_id", "component_id") == to_multiset(
        [(1, 1), (2, 1), (3, 3)]
    )
