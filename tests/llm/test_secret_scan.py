"""Tests for secret scanning and the scan ledger. All credentials in this file are fake."""

import hashlib
import random
import re
import time

import pytest

from tests.llm.corpus import to_multiset, create_docs_df, edge_case_rows, generate_text
from trackrecord.llm import queries
from trackrecord.llm.secret_scan import RULES, ScanLedger, Rule

pytestmark = pytest.mark.usefixtures("overlapping")

HEX = "0123456789abcdef01234567"
ACCESS = "AKIA" + "X" * 16

EXPECTED_FINDINGS = {
    f"😀 Token = '{HEX}'": "assign:2:35,hex:11:35",
    f"API_KEY:{ACCESS} {ACCESS[:-1]} {HEX[:-1]}": "assign:0:28,access:8:28",
    'passwd=short, "secret" : longer': "assign:15:31",
    "token=token: abcdefg, ſecret=abcdefg, token\t=abcdefg": "",
    "ftp://someone:made-up@a.example/": "url_password:14:21",
    "-----BEGIN RSA PRIVATE KEY-----\nmade-up\n-----END RSA PRIVATE KEY-----": "private_key:0:69",
    "ghp_"
    + "x" * 36
    + " eyJxxxxxxxx.eyJxxxxxxxx.xxxxxxxx": "service_token:0:40,jwt:41:73",
    "z" * 2_000_000 + HEX: "hex:2000000:2000024",
}


def test_findings_match_expected_for_known_and_edge_case_rows(spark, tmp_path):
    rows = [
        *enumerate(EXPECTED_FINDINGS),
        *edge_case_rows(),
        *[(None, next(iter(EXPECTED_FINDINGS)))] * 2,
    ]
    create_docs_df(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    expected = []
    for doc_id, text in rows:
        spans = EXPECTED_FINDINGS.get(text, "")
        counts = [spans.count(kind) for kind in ("assign", "access", "hex")]
        expected.append(
            (
                doc_id,
                *counts,
                hashlib.sha256(spans.encode() * any(counts)).hexdigest(),
                spans,
            )
        )
    assert to_multiset(queries.secret_findings(spark, str(tmp_path))) == to_multiset(
        expected
    )


def test_assignment_rule_checks_value_length_and_reports_full_span(spark, tmp_path):
    create_docs_df(
        spark, [(1, "password = abcde"), (2, "é password = abcdef")]
    ).write.parquet(f"{tmp_path}/documents.parquet")
    findings_df = queries.secret_findings(spark, str(tmp_path))
    assert to_multiset(findings_df, "doc_id", "n_assign", "spans") == to_multiset(
        [(1, 0, ""), (2, 1, "assign:2:19")]
    )


def test_scans_only_new_blob_and_rule_pairs(spark, tmp_path):
    schema = "path string, revision int, text string"
    key_columns = ["path", "revision"]
    ledger_dir = str(tmp_path / "ledger")
    history = [
        ("a", 1, f"pin 1234 {HEX}"),
        ("a", 2, "clean"),
        ("copy", 2, f"pin 1234 {HEX}"),
        ("b", 2, "clean"),
    ]
    ledger = ScanLedger(spark, ledger_dir)
    versions_df = create_docs_df(spark, history, schema)
    assert [
        ledger.update(versions_df, key_columns),
        ledger.update(versions_df, key_columns),
    ] == [2, 0]
    versions_df = create_docs_df(
        spark, [*history, ("b", 3, ACCESS), ("c", 3, "clean")], schema
    )
    assert ledger.update(versions_df, key_columns) == 1
    assert ledger.entries().count() == 3 * len(RULES)

    revised_ledger = ScanLedger(
        spark,
        ledger_dir,
        [Rule("hex", r"\b\d{4}\b") if rule.kind == "hex" else rule for rule in RULES],
    )
    findings_df = revised_ledger.scan(versions_df, key_columns).selectExpr(
        "path", "revision", "inline(findings)"
    )
    assert to_multiset(findings_df) == to_multiset(
        [("a", 1, "hex", 4, 8), ("copy", 2, "hex", 4, 8), ("b", 3, "access", 0, 20)]
    )
    assert revised_ledger.entries().count() == 3 * len(RULES) + 3


def test_mostly_new_batch_skips_duplicates_and_scanned_blobs(spark, tmp_path):
    ledger = ScanLedger(spark, str(tmp_path / "ledger"))
    ledger.update(create_docs_df(spark, [(0, HEX)]))
    docs_df = create_docs_df(
        spark,
        enumerate([HEX, *[ACCESS] * 6, *(generate_text(5, seed) for seed in range(9))]),
    )
    assert ledger.update(docs_df) == 10
    assert ledger.entries().count() == 11 * len(RULES)
    assert to_multiset(
        ledger.scan(docs_df).filter("size(findings) = 1"), "doc_id"
    ) == to_multiset(zip(range(7)))


def test_scan_resumes_from_partial_ledger_with_duplicate_entries(spark, tmp_path):
    docs_df = create_docs_df(spark, [(1, f"{HEX} {ACCESS}")])
    complete_ledger = ScanLedger(spark, str(tmp_path / "whole"))
    expected = complete_ledger.scan(docs_df).first().findings
    partial_df = complete_ledger.entries().filter("rule_version LIKE 'hex@%'")
    partial_df.union(partial_df).write.parquet(str(tmp_path / "stopped"))
    assert (
        ScanLedger(spark, str(tmp_path / "stopped")).scan(docs_df).first().findings
        == expected
    )


def test_redaction_replaces_only_secrets(spark, tmp_path):
    clean_rows = [(2, None), (3, ""), (4, generate_text(50, 4))]
    docs_df = create_docs_df(
        spark, [*clean_rows, (1, f"é token={HEX}xy and {HEX}{ACCESS}"), (None, HEX)]
    )
    redacted_df = ScanLedger(spark, str(tmp_path / "ledger")).redact(
        docs_df, placeholder="#"
    )
    assert redacted_df.dtypes == docs_df.dtypes
    assert to_multiset(redacted_df, "doc_id", "text") == to_multiset(
        [*clean_rows, (1, "é token=# and ##"), (None, "#")]
    )


def test_redacts_long_text_with_many_secrets(spark, tmp_path):
    docs_df = create_docs_df(spark, [(1, f"é {HEX}\n" * 100_000)])
    assert (
        ScanLedger(spark, str(tmp_path / "ledger"))
        .redact(docs_df, placeholder="#")
        .first()
        .text
        == "é #\n" * 100_000
    )


def test_handles_empty_input(spark, tmp_path):
    assert (
        ScanLedger(spark, str(tmp_path / "ledger"))
        .scan(create_docs_df(spark, []))
        .isEmpty()
    )


def test_base_findings_match_reference_regexes_with_min_lengths(
    spark, data_root, tmp_path
):
    patterns = {
        "assign": (
            r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            6,
        ),
        "access": ("(AKIA[A-Z0-9]+)", 20),
        "hex": ("([0-9a-f]+)", 24),
    }
    rng = random.Random(0)
    fragments = ["AKIA", "XXXXXXXX", "0123456789ab", "Token", "api_key", *"f=: 'é"]
    texts = [
        row.text
        for row in queries.read_table(
            spark, str(data_root / "sf0.001"), "documents"
        ).collect()
    ]
    texts += ["".join(rng.choices(fragments, k=40)) for _ in range(500)]
    create_docs_df(spark, enumerate(texts)).write.parquet(
        str(tmp_path / "documents.parquet")
    )

    def build_expected_row(doc_id: int, text: str) -> tuple:
        spans = [
            (kind, *match.span())
            for kind, (pattern, min_length) in patterns.items()
            for match in re.finditer(pattern, text or "")
            if len(match[1]) >= min_length
        ]
        formatted_spans = ",".join(
            ":".join(map(str, span)) for span in sorted(spans, key=lambda span: span[1])
        )
        counts = [sum(span[0] == kind for span in spans) for kind in patterns]
        return doc_id, *counts, hashlib.sha256(formatted_spans.encode()).hexdigest()

    findings_df = queries.secret_findings(spark, str(tmp_path)).drop("spans")
    assert to_multiset(findings_df) == to_multiset(
        build_expected_row(*row) for row in enumerate(texts)
    )


@pytest.mark.parametrize(
    "unit",
    [
        "eyJ-",
        "eyJaaaaaaaa.",
        "xoxb-",
        "://a:",
        "token ",
        "AKIA",
        "a" * 23 + " ",
        "-----BEGIN PRIVATE KEY-----a",
    ],
)
def test_rules_run_in_linear_time_on_adversarial_input(unit):
    text = unit * (2_000_000 // len(unit)) + " ".join(list(EXPECTED_FINDINGS)[:-1])
    start_time = time.thread_time()
    assert all(rule.spans(text) for rule in RULES)
    assert time.thread_time() - start_time < 20
