"""Helpers for building small document DataFrames in tests. All texts are synthetic."""

import random
from collections import Counter
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackrecord.session import create_literal_df

# Column names that the operators use internally, included to catch name collisions.
CONFLICTING_COLUMNS = [
    *"key KEY_ stays found findings before score fingerprint".split(),
    *"root length offset bucket blob host digest a.b".split(),
]


def generate_text(
    num_words: int, seed: int, syllables: str = "ta ne ri so ku ma le vi do pa che bru"
) -> str:
    """Generate a text of random words, deterministic for a given seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return nulls, blank and very long texts, duplicate rows and ids, and characters libraries handle differently."""
    return [
        (900, None),
        (901, ""),
        (902, " \t\r\n\v\f"),
        (None, generate_text(60, 903)),
        (None, None),
        (904, generate_text(70, 904)),
        (904, generate_text(70, 904)),
        (905, generate_text(50, 905)),
        (905, generate_text(50, 906)),
        (-7, "  One"),
        (
            2**62,
            "İ ÉCOLE ΟΔΟΣ e\u0301 a\u00a0b\u2003c\x1cd\x85e \x00 😀𝒳 <|endoftext|> it's\n",
        ),
        (907, "12345 !?"),
        (908, generate_text(60_000, 908)),
    ]


def create_docs_df(
    spark: SparkSession, rows: Iterable[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    """Create a multi-partition DataFrame with an extra column for each name in ``CONFLICTING_COLUMNS``."""
    return (
        create_literal_df(spark, rows, schema)
        .repartition(3)
        .withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMNS})
    )


def to_multiset(rows: DataFrame | Iterable[Sequence], *columns: str) -> Counter:
    """Convert rows to a multiset for order-independent comparison."""
    if isinstance(rows, DataFrame):
        rows = (rows.select(*columns) if columns else rows).collect()
    return Counter(map(tuple, rows))


def reference_component_ids(rows: Sequence[tuple], is_linked) -> list[int | None]:
    """Return the smallest id in each ``(id, value)`` row's connected component under ``is_linked``, by brute force."""
    components = []
    for i, (_, value) in enumerate(rows):
        adjacent = [
            component
            for component in components
            if any(is_linked(value, rows[j][1]) for j in component)
        ]
        components = [
            component for component in components if component not in adjacent
        ] + [{i}.union(*adjacent)]
    member_ids = {
        i: [rows[member][0] for member in component]
        for component in components
        for i in component
    }
    return [
        min((doc_id for doc_id in member_ids[i] if doc_id is not None), default=None)
        for i in range(len(rows))
    ]
