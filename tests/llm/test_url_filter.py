"""Tests for URL verdicts against brute-force rule matching, and for filter cascade membership. All URLs are synthetic."""

import random

import pyarrow as pa
import pytest

from tests.llm.corpus import to_multiset, create_docs_df
from trackrecord.llm.queries import URL_RULES
from trackrecord.llm.url_filter import build_cascade, in_cascade, classify_urls
from trackrecord.session import create_literal_df

pytestmark = pytest.mark.usefixtures("overlapping")

PAGE_COLUMNS = "page_id long, url string"
RULE_COLUMNS = "verdict string, host string, path string"

EXPECTED_VERDICTS = {
    "https://a.example.com/en/1?x=/y#z": (
        "a.example.com",
        "/en/1",
        "example.com/en/",
        "block",
    ),
    "HTTP://M.WWW.Example.COM/en/": (
        "m.www.example.com",
        "/en/",
        "www.example.com/en/",
        "allow",
    ),
    "http://myexample.com/en/": ("myexample.com", "/en/", "com/", "allow"),
    "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
    "http://example.com?/en/": ("example.com", "", None, "allow"),
    "x://net/es/\n://b": ("net", "/es/\n://b", "net/es/", "block"),
    "http://É.net:80/fr/": ("É.net:80", "/fr/", None, "allow"),
    "example.net/fr/": ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
    f"://{'a.' * 50_000}net/fr{'/' * 50_000}": (
        f"{'a.' * 50_000}net",
        f"/fr{'/' * 50_000}",
        "net/fr/",
        "block",
    ),
}


def test_classifies_known_and_edge_case_urls_without_join(spark):
    pages = [
        *enumerate(EXPECTED_VERDICTS),
        *((None, url) for url in [*EXPECTED_VERDICTS, *EXPECTED_VERDICTS]),
    ]
    classified_df = classify_urls(
        create_docs_df(spark, pages, PAGE_COLUMNS),
        create_literal_df(spark, URL_RULES, RULE_COLUMNS),
    )
    assert to_multiset(classified_df) == to_multiset(
        (page_id, *EXPECTED_VERDICTS[url]) for page_id, url in pages
    )
    assert "Join" not in classified_df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("cascade_keys", [10_000, 150])
def test_large_rule_set_matches_brute_force_reference(spark, cascade_keys):
    rng = random.Random(0)

    def generate_host_and_path(
        max_labels: int, max_path_length: int
    ) -> tuple[str, str]:
        path = ("/" + "".join(rng.choices("xy/", k=max_path_length)))[
            : rng.randint(0, max_path_length)
        ]
        return ".".join(rng.choices("abcdef", k=rng.randint(2, max_labels))), path

    rules = [
        (rng.choice(["allow", "block"]), *generate_host_and_path(4, 5))
        for _ in range(300)
    ]
    url_parts = [generate_host_and_path(5, 7) for _ in range(2000)]
    expected = []
    for page_id, (host, path) in enumerate(url_parts):
        matching_rules = [
            (
                len(host_suffix + path_prefix),
                len(host_suffix),
                verdict,
                host_suffix + path_prefix,
            )
            for verdict, host_suffix, path_prefix in rules
            if f".{host}".endswith(f".{host_suffix}") and path.startswith(path_prefix)
        ]
        *_, verdict, rule = max(matching_rules, default=("block", None))
        expected.append((page_id, host, path, rule, verdict))
    pages_df = create_docs_df(
        spark,
        [(n, f"http://{host}{path}") for n, (host, path) in enumerate(url_parts)],
        PAGE_COLUMNS,
    )
    rules_df = create_literal_df(
        spark,
        [*rules, (None, "a", ""), ("allow", None, "/"), ("allow", "a", ".b")],
        RULE_COLUMNS,
    )
    assert to_multiset(
        classify_urls(pages_df, rules_df, "block", cascade_keys)
    ) == to_multiset(expected)


def test_cascade_is_exact_with_undersized_filters(spark):
    universe_df = spark.range(20_000).selectExpr("string(id)")
    levels = build_cascade(
        universe_df.filter("id % 10 = 0"),
        universe_df.union(universe_df),
        bits_per_key=5,
    )
    assert len(levels) >= 4
    assert in_cascade(levels, pa.array(map(str, range(20_000)))).tolist() == [
        n % 10 == 0 for n in range(20_000)
    ]


def test_handles_empty_inputs_and_rejects_unknown_verdicts(spark):
    pages_df = create_docs_df(spark, [(1, "a://b/c")], PAGE_COLUMNS)
    assert classify_urls(
        pages_df.limit(0), create_literal_df(spark, URL_RULES, RULE_COLUMNS)
    ).isEmpty()
    assert to_multiset(
        classify_urls(pages_df, create_literal_df(spark, [], RULE_COLUMNS))
    ) == to_multiset([(1, "b", "/c", None, "allow")])
    with pytest.raises(ValueError, match="deny"):
        classify_urls(
            pages_df, create_literal_df(spark, [("deny", "b", None)], RULE_COLUMNS)
        )
