"""Strict reading of submitted JSON payloads with built-in functions.

A payload is a JSON object from a name to a number. Its *entries* are the top-level members whose value
is a finite number; other members are dropped one by one, and of a repeated name the last member counts.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from trackrecord.functions.numbers import finite_or_null

_JSON_STRING = r'"((?:[^"\\]++|\\.)*+)"'
_MARKED_STRING = '"#$1"'
_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def payload_entries(text: Column | str) -> Column:
    """The entries of a payload, as a ``map<string,double>``. Null and unreadable payloads have none."""
    return numeric_entries(payload_members(text))


def payload_members(text: Column | str) -> Column:
    """All of a payload's members, as a map in which values that are not numbers are null.

    JSON ``null`` has no members. Null text, and text that is anything else but one object, gives null.
    """
    return F.coalesce(_parse_members_fast(text), _parse_members_fallback(text))


def numeric_entries(members: Column | str) -> Column:
    """Those of ``payload_members`` that are finite numbers, as a map that is never null."""
    return F.map_filter(
        F.coalesce(members, F.create_map()),
        lambda _, value: finite_or_null(value).isNotNull(),
    )


def _parse_members_fast(text: Column | str) -> Column:
    """The quick way for the usual payload, of nothing but numbers under distinct names. Null for any other."""
    closes_at_end = F.instr(text, "}") == F.length(text)
    members = F.when(
        closes_at_end, F.from_json(text, "map<string,double>", _STRICT_JSON)
    )
    return _evaluate_once(members, lambda found: F.when(_has_unique_keys(found), found))


def _parse_members_fallback(text: Column | str) -> Column:
    """The general way, which reads the values as text so that a bad one does not spoil the rest.

    Read like that, the string ``"0.5"`` would pass for a number, so every string is first given a leading
    mark. And ``from_json`` ignores whatever follows the first value, so the text is parsed as the first of
    two array elements. The second has an unmarked name and so cannot come from the payload: finding it in
    place proves that the payload was exactly one value.
    """
    marked = F.regexp_replace(text, _JSON_STRING, _MARKED_STRING)
    wrapped = F.concat(F.lit("["), marked, F.lit(',{"end":0}]'))

    def members_if_whole(values: Column) -> Column:
        unmarked = F.transform(
            _deduplicate_keys(F.coalesce(F.get(values, 0), F.create_map())),
            lambda member: F.struct(
                F.substr(member["key"], F.lit(2)), member["value"].try_cast("double")
            ),
        )
        return F.when(
            (F.size(values) == 2) & F.get(values, 1)["end"].isNotNull(),
            F.map_from_entries(unmarked),
        )

    return _evaluate_once(
        F.from_json(wrapped, "array<map<string,string>>", _STRICT_JSON),
        members_if_whole,
    )


def _has_unique_keys(members: Column) -> Column:
    return F.size(F.array_distinct(F.map_keys(members))) == F.size(members)


def _deduplicate_keys(members: Column) -> Column:
    """The members as an array. ``from_json`` keeps every member of a repeated name; this keeps the last."""
    listed = F.map_entries(members)
    names = F.map_keys(members)
    last = F.filter(
        listed,
        lambda member, at: ~F.array_contains(
            F.slice(names, at + 2, F.size(names)), member["key"]
        ),
    )
    return F.when(_has_unique_keys(members), listed).otherwise(last)


def _evaluate_once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` bound to a variable so that each mention does not compute it again."""
    return F.transform(F.array(value), use)[0]
