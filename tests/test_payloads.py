"""Test that payload parsing matches a strict JSON parser."""

import json
import math

from hypothesis import given, settings
from hypothesis import strategies as st

from tests.awkward import EDGE_CASE_PAYLOADS
from trackrecord.functions.payloads import payload_entries, payload_members
from trackrecord.session import create_literal_df

# Synthetic payloads that are deliberately malformed or easy to misparse.
TRICKY = [
    '{"a": 1}]',
    '{"a": 1},{"end":0}]',
    '{"a": 1},{"\\u0065nd":0}] rest',
    '{"a": 1}}',
    '[{"a": 1}',
    '[{"a": 1}]',
    "null}",
    "null {}",
    '"" }',
    "{'a': 1}",
    '{"a": 01}',
    '{"a": +1}',
    '{"a": Infinity}',
    '{"a": "NaN", "b": "Infinity", "c": "", "d": 1}',
    '{"a": 1, "b": "x", "c": 3}',
    '{"a": 1, "\\u0061": 2}',
    '{"a": {"x": 1, "x": 2}, "b": 1}',
    '{"": 1, "#": 2, "end": 3, "}": 4, "\\"": 5, "\\\\": 6, "$1": 7}',
    '{"a": 123456789012345678901234567890, "b": 1e-400, "c": 0.1234567890123456789}',
    '\n{"a"\t:\r\n1}\n',
    '{"line\nbreak": 1}',
    json.dumps(
        {"long": '\\"' * 20000, **{f"s{index}": index for index in range(2000)}}
    ),
]


def parse_strict_json_object(text: str | None) -> dict | None:
    def reject_constant(constant: str):
        raise ValueError(constant)

    try:
        value = json.loads(text, parse_constant=reject_constant, parse_int=float)
    except (TypeError, ValueError):
        return None
    return {} if value is None else value if isinstance(value, dict) else None


def assert_matches_strict_parser(spark, texts: list[str | None]) -> None:
    df = create_literal_df(spark, [(text,) for text in texts], "text string")
    for text, members, entries in df.select(
        "text", payload_members("text"), payload_entries("text")
    ).collect():
        expected = parse_strict_json_object(text)
        assert (members is None) == (expected is None), text
        assert set(members or {}) == set(expected or {}), text
        numbers = {
            key: value
            for key, value in (expected or {}).items()
            if isinstance(value, float)
        }
        assert entries == {
            key: value for key, value in numbers.items() if math.isfinite(value)
        }, text


def test_edge_case_payloads(spark):
    assert_matches_strict_parser(spark, EDGE_CASE_PAYLOADS + TRICKY)


JSON_KEYS = st.text('ab"\\{}[],:# é', max_size=3)
JSON_VALUES = st.recursive(
    st.none()
    | st.booleans()
    | st.floats()
    | st.integers()
    | JSON_KEYS
    | st.floats().map(str),
    lambda children: st.lists(children, max_size=2)
    | st.dictionaries(JSON_KEYS, children, max_size=2),
    max_leaves=3,
)


@st.composite
def payloads(draw) -> str:
    """Generate a JSON object that may have duplicate keys or be corrupted by inserting or deleting text."""
    members = draw(
        st.lists(st.tuples(JSON_KEYS, st.floats(-2, 2) | JSON_VALUES), max_size=4)
    )
    text = (
        "{"
        + ", ".join(f"{json.dumps(key)}: {json.dumps(value)}" for key, value in members)
        + "}"
    )
    if draw(st.booleans()):
        return text
    splice_index = draw(st.integers(0, len(text)))
    return (
        text[:splice_index]
        + draw(JSON_KEYS)
        + text[draw(st.integers(splice_index, len(text))) :]
    )


@settings(max_examples=15, deadline=None, derandomize=True, database=None)
@given(st.lists(payloads(), min_size=25, max_size=25))
def test_generated_payloads(spark, texts):
    assert_matches_strict_parser(spark, texts)
