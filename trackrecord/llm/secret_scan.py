"""Scan file or document versions for secrets, using a ledger to make later scans incremental.

Each text is keyed by its SHA-256 (``blob``) and each rule by a digest of its definition (``rule_version``). The ledger
is a Parquet table with the findings for every (blob, rule) pair scanned so far, including pairs with none. A run
scans only the pairs missing from the ledger, then joins the findings back to every row with that blob.
Duplicate and unchanged files are therefore not rescanned, and changing a rule reruns only that rule.

The ledger stores offsets, never secret values. Its rows are independent, so it remains valid after interrupted
or concurrent runs.
"""

import hashlib
import re
from collections.abc import Iterator, Sequence
from dataclasses import astuple, dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trackrecord.llm.batches import map_texts
from trackrecord.llm.documents import unique_column_name, text_or_empty
from trackrecord.operators.joins import join_lookup
from trackrecord.sources.files import HadoopFolder
from trackrecord.sources.scratch import materialize_with_metrics

PLACEHOLDER = "[REDACTED]"

_LEDGER_SCHEMA = (
    "blob binary, rule_version string, spans array<struct<start: int, end: int>>"
)
_FINDINGS_TYPE = "array<struct<kind: string, start: int, end: int>>"
_BATCH_BYTES = 8 * 1024 * 1024


@dataclass(frozen=True)
class Rule:
    """A regex rule that detects one kind of secret.

    Reports capture ``group`` of each leftmost, non-overlapping match if it has at least ``min_length`` characters.
    ``pattern`` must be valid in both Python and RE2, which is used as a prefilter to skip texts with no match.
    Python backtracks, so a pattern that can fail after a long run of characters must not be able to start inside it.
    With ``whole_match``, a finding covers the entire match, such as a credential together with its name.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    whole_match: bool = False

    @property
    def version(self) -> str:
        """An identifier that changes whenever the rule definition changes."""
        return f"{self.kind}@{hashlib.sha256(repr(astuple(self)).encode()).hexdigest()[:16]}"

    def spans(self, text: str) -> list[tuple[int, int]]:
        """Return the ``(start, end)`` code point offsets of each secret. The end is exclusive."""
        matches = re.finditer(self.pattern, text, re.ASCII)
        span_group = 0 if self.whole_match else self.group
        return [
            match.span(span_group)
            for match in matches
            if len(match[self.group] or "") >= self.min_length
        ]


# Credential assignments, cloud access key ids and long hexadecimal strings.
BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
    ),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)

# Well-known key and token formats, and passwords embedded in URLs.
FORMAT_RULES = (
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----(?:[^-]|-[^-])*-----END [A-Z ]*PRIVATE KEY-----",
    ),
    Rule(
        "jwt",
        r"(?:^|[^A-Za-z0-9_-])(eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,})",
        1,
    ),
    Rule(
        "service_token",
        r"\b(?:gh[pousr]_[A-Za-z0-9]{36,}|xox[abprs]-[A-Za-z0-9-]{10,}|sk_live_[A-Za-z0-9]{16,})",
    ),
    Rule("url_password", r"://[^\s:/@]+:([A-Za-z0-9%!$&*+,;=._~-]+)@", 1),
)

RULES = BASE_RULES + FORMAT_RULES

# Reports use the full match of each base rule, whereas redaction leaves the credential's name in the text.
REPORT_RULES = (
    *(replace(rule, whole_match=True) for rule in BASE_RULES),
    *FORMAT_RULES,
)


class ScanLedger:
    """A ledger of scan results stored in ``folder``, which need not exist yet.

    Its methods take ``versions``: a DataFrame with one row per file or document version, with the content in ``text``
    and the key columns listed in ``id_columns``, such as a path and a revision. Texts are never truncated, and null
    text is treated as empty. Null ids, duplicate rows and other columns pass through, and empty input returns
    an empty result.
    """

    def __init__(self, spark: SparkSession, folder: str, rules: Sequence[Rule] = RULES):
        self._spark = spark
        self._folder = HadoopFolder(spark, folder)
        self._rules = tuple(dict.fromkeys(rules))

    def entries(self) -> DataFrame:
        """Return a row per scanned ``blob`` and ``rule_version``, with the ``spans`` that were found."""
        if not self._folder.exists():
            return self._spark.createDataFrame([], _LEDGER_SCHEMA).limit(0)
        return self._spark.read.schema(_LEDGER_SCHEMA).parquet(self._folder.path)

    def update(
        self, versions: DataFrame, id_columns: Sequence[str] = ("doc_id",)
    ) -> int:
        """Scan and append the (blob, rule) pairs missing from the ledger. Return the number of blobs scanned."""
        hashed = versions.select(
            _content_hash().alias("blob"),
            F.xxhash64(*id_columns).alias("holder"),
            text_or_empty(),
        )
        blob_stats = hashed.groupBy("blob").agg(
            F.min("holder").alias("holder"), F.count("*").alias("copies")
        )
        completed_rules = (
            self._current().groupBy("blob").agg(F.collect_set("rule").alias("done"))
        )
        is_pending = F.expr(f"done IS NULL OR size(done) < {len(self._rules)}")
        is_seen = F.expr("done IS NOT NULL OR copies > 1")
        blobs, n_pending, n_seen = materialize_with_metrics(
            blob_stats.join(completed_rules, "blob", "left"),
            F.count_if(is_pending),
            F.count_if(is_seen),
        )
        if not n_pending:
            return 0
        # Read each blob's text from one representative row. Join on the smaller of two lookups so it can be broadcast:
        # usually the pending blobs, but on an initial load the few that are duplicated or already in the ledger.
        if n_pending <= n_seen:
            to_scan = join_lookup(hashed, blobs.filter(is_pending), ["blob", "holder"])
        else:
            joined = join_lookup(
                hashed,
                blobs.filter(is_seen).withColumnRenamed("holder", "chosen"),
                ["blob"],
                "left",
            )
            to_scan = joined.filter(
                is_pending & F.expr("chosen IS NULL OR chosen = holder")
            )
        scan = partial(_scan_batch, rules=self._rules)
        new_entries = map_texts(
            to_scan.select("blob", "done", "text"), scan, _LEDGER_SCHEMA, _BATCH_BYTES
        )
        new_entries.write.mode("append").parquet(self._folder.path)
        return n_pending

    def scan(
        self,
        versions: DataFrame,
        id_columns: Sequence[str] = ("doc_id",),
        output_col: str = "findings",
    ) -> DataFrame:
        """Run ``update``, then add each row's findings as ``output_col``, replacing any column of that name.

        Findings are an array of ``kind``, ``start`` and ``end`` (in code points), sorted by start and then by rule.
        """
        self.update(versions, id_columns)
        blob_col = unique_column_name(versions, f"{output_col}_blob")
        spans_col = unique_column_name(versions, f"{output_col}_found")
        spans = self._current().select("blob", "rule", F.inline("spans"))
        spans_by_blob = spans.groupBy("blob").agg(
            F.sort_array(F.collect_set(F.struct("start", "rule", "end")))
        )
        joined = join_lookup(
            versions.withColumn(blob_col, _content_hash()),
            spans_by_blob.toDF(blob_col, spans_col),
            [blob_col],
            "left",
        )
        kinds = F.array(*(F.lit(rule.kind) for rule in self._rules))
        findings = F.transform(
            spans_col,
            lambda span: F.struct(kinds[span["rule"]], span["start"], span["end"]),
        )
        return joined.withColumn(
            output_col, F.coalesce(findings.cast(_FINDINGS_TYPE), F.array())
        ).drop(blob_col, spans_col)

    def redact(
        self,
        versions: DataFrame,
        id_columns: Sequence[str] = ("doc_id",),
        placeholder: str = PLACEHOLDER,
    ) -> DataFrame:
        """Replace each secret in ``text`` with ``placeholder``. Overlapping findings share one placeholder.

        Texts without findings, including nulls, are unchanged.
        """
        findings_col = unique_column_name(versions, "findings")

        @F.arrow_udf("string")
        def redact_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
            rows = zip(texts.to_pylist(), spans.to_pylist())
            return pa.array(
                [
                    text and placeholder.join(_text_outside_spans(text, row_spans))
                    for text, row_spans in rows
                ],
                pa.string(),
            )

        # Only the texts with findings are sent to Python.
        redacted = F.coalesce(
            redact_spans(F.when(F.size(findings_col) > 0, F.col("text")), findings_col),
            "text",
        )
        return (
            self.scan(versions, id_columns, findings_col)
            .withColumn("text", redacted)
            .drop(findings_col)
        )

    def _current(self) -> DataFrame:
        """Return the ledger entries for the active rules, with each rule's index in the ``rule`` column."""
        rule_versions = [rule.version for rule in self._rules]
        rule_index = (
            F.array_position(F.lit(rule_versions), F.col("rule_version")).cast("int")
            - 1
        )
        return (
            self.entries()
            .filter(F.col("rule_version").isin(rule_versions))
            .withColumn("rule", rule_index)
        )


def _content_hash() -> Column:
    return F.unhex(F.sha2(text_or_empty(), 256))


def _text_outside_spans(text: str, spans: Sequence[dict]) -> Iterator[str]:
    """Yield the text before, between and after ``spans``, which must be sorted by start and may overlap."""
    end = 0
    for span in spans:
        if span["start"] >= end:
            yield text[end : span["start"]]
        end = max(end, span["end"])
    yield text[end:]


def _scan_batch(batch: pa.RecordBatch, rules: Sequence[Rule]) -> tuple:
    """Scan each distinct blob in a batch with the rules not in its ``done`` list and return the ledger entries."""
    batch = batch.take(pc.index_in(batch["blob"].unique(), batch["blob"]))
    is_pending = np.ones((len(batch), len(rules)), bool)
    is_pending[
        batch["done"].value_parent_indices().to_numpy(),
        batch["done"].flatten().to_numpy(),
    ] = False
    spans_by_pair = {}
    for rule_index, rule in enumerate(rules):
        row_indices = np.flatnonzero(is_pending[:, rule_index])
        has_match = pc.match_substring_regex(
            batch["text"].take(row_indices), rule.pattern
        ).to_numpy(zero_copy_only=False)
        spans_by_pair |= {
            (row, rule_index): rule.spans(batch["text"][row].as_py())
            for row in row_indices[has_match].tolist()
        }
    row_indices, rule_indices = np.nonzero(is_pending)
    spans = [
        spans_by_pair.get(pair, [])
        for pair in zip(row_indices.tolist(), rule_indices.tolist())
    ]
    return (
        batch["blob"].take(row_indices),
        pa.array([rule.version for rule in rules], pa.string()).take(rule_indices),
        spans,
    )
