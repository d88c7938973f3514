"""Queries that each run one operator over a full table, as functions of ``(spark, data_dir)``.

The data directory contains the ``documents``, ``pages``, ``benchmark`` and ``embeddings`` Parquet tables. Large
outputs are reported as digests.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trackrecord.llm import alignment, language, ngram_model, whitening
from trackrecord.llm.decontamination import find_leaks
from trackrecord.llm.edit_duplicates import edit_duplicates
from trackrecord.llm.jaccard import JaccardJoin
from trackrecord.llm.packing import pack_documents
from trackrecord.llm.repeats import remove_repeats
from trackrecord.llm.secret_scan import BASE_RULES, REPORT_RULES, ScanLedger
from trackrecord.llm.simhash import find_near_duplicates
from trackrecord.llm.tokens import tokenizer_file
from trackrecord.llm.url_filter import classify_urls
from trackrecord.llm.warc_reader import read_records, resolve_revisits
from trackrecord.llm.warc_writer import PAGE_ID_HEADER, write_packages
from trackrecord.session import run_concurrently, create_literal_df
from trackrecord.sources.scratch import (
    materialize,
    new_scratch_path,
    materialize_as_parquet,
)

TOKENIZER = "word_bpe_49k.json"
ALIGNED_TOKENIZERS = "byte_bpe_50k.json", "piece_bpe_32k.model"

# Scale and zero point for quantizing embedding values to fixed point.
FIXED_POINT_SCALE = 1024
FIXED_POINT_ZERO = 100_000

# URL rules as (verdict, host, path).
URL_RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 4,096-token sequences and return the position of each document chunk."""
    return pack_documents(
        read_table(spark, data_dir, "documents"),
        tokenizer_file(TOKENIZER),
        with_ids=False,
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    return find_near_duplicates(read_table(spark, data_dir, "documents"))


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(2, of=4)
    predictions = language.identify_language(
        docs, language.train(docs.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's probability under a trigram model, holding out a fifth of the documents from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(1, of=5)
    model = ngram_model.train(docs.filter(~held_out))
    train_tokens = F.lit(model.shape.tokens).cast("long").alias("train_tokens")
    return ngram_model.score(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document that contains a benchmark item, along with the matching item."""
    return find_leaks(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC packages, then summarize each record using only the data read back."""
    packages = write_packages(
        read_table(spark, data_dir, "pages"), new_scratch_path(spark, "archives")
    )
    records = read_records(packages).select(
        F.col("headers")[PAGE_ID_HEADER.lower()].cast("long").alias("page_id"),
        F.length("payload").cast("long").alias("payload_bytes"),
        F.sha1("payload").alias("payload_digest"),
        "record_id",
        "record_type",
        "refers_to",
    )
    return resolve_revisits(
        materialize(records), "page_id", "payload_bytes", "payload_digest"
    ).selectExpr(
        "page_id",
        "original.payload_bytes",
        "original.payload_digest",
        "record_type",
        "if(record_type = 'revisit', original.page_id, NULL) AS refers_to",
    )


ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha1(coalesce(html, '')) AS payload_digest FROM pages
), marked AS (
    SELECT *, max(page_id) OVER (PARTITION BY payload_digest) AS largest,
        payload_bytes >= 1000 AND page_id IS DISTINCT FROM largest AS revisit
    FROM payloads
)
SELECT page_id, payload_bytes, payload_digest, if(revisit, 'revisit', 'response') AS record_type,
    if(revisit, largest, NULL) AS refers_to
FROM marked
"""


def edit_distance_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's edit fingerprint and near-duplicate group. Linked pairs have edit similarity >= 0.8.

    Detects duplicates that differ by whole passages, or by single-character edits to up to 1/30 of their characters.
    """
    return edit_duplicates(read_table(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all repeated passages of at least 200 bytes and report how much was removed from each document."""
    return remove_repeats(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan each document for secrets with a new ledger. Return counts and a digest for base rules, plus all spans."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    base_kinds = [rule.kind for rule in BASE_RULES]

    def filter_findings(*kinds: str) -> Column:
        return F.filter("findings", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    return (
        ScanLedger(spark, new_scratch_path(spark, "ledger"), REPORT_RULES)
        .scan(docs)
        .select(
            "doc_id",
            *(
                F.size(filter_findings(kind)).cast("long").alias(f"n_{kind}")
                for kind in base_kinds
            ),
            F.sha2(format_spans(filter_findings(*base_kinds)), 256).alias(
                "base_sha256"
            ),
            format_spans(F.col("findings")).alias("spans"),
        )
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page against ``URL_RULES``. URLs that match no rule are allowed."""
    rules = create_literal_df(
        spark, URL_RULES, "verdict string, host string, path string"
    )
    return classify_urls(read_table(spark, data_dir, "pages"), rules)


URL_VERDICTS_SQL = f"""
WITH rules (verdict, host, path) AS (VALUES {", ".join(map(str, URL_RULES))}),
located AS (
    SELECT page_id, regexp_extract(coalesce(url, ''), '://([^/?#]*)([^?#]*)', 2) AS path,
        translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host
    FROM pages
)
SELECT page_id, p.host, p.path, rule, coalesce(verdict, 'allow') AS verdict
FROM located p LEFT JOIN LATERAL (
    SELECT r.host || r.path AS rule, verdict FROM rules r
    WHERE ends_with('.' || p.host, '.' || r.host) AND starts_with(p.path, r.path)
    ORDER BY length(rule) DESC LIMIT 1
) ON true
"""


def whitened_embeddings(
    spark: SparkSession, data_dir: str, components: int = 8
) -> DataFrame:
    """Return each fixed-point embedding's whitened coordinate on each of the top principal components.

    ``deviation`` is the exact squared distance between ``n`` times the vector and the sum of all vectors, or null on
    64-bit overflow. Vectors that ``whitening.fit`` excludes, including those that overflow fixed point, are dropped.
    """
    quantized = F.transform(
        F.col("embedding").cast("array<double>"),
        lambda value: F.when(
            F.abs(value) < 2**42, F.floor(value * FIXED_POINT_SCALE) + FIXED_POINT_ZERO
        ),
    )
    vectors = materialize_as_parquet(
        read_table(spark, data_dir, "embeddings").select(
            "vec_id", quantized.alias("embedding")
        )
    )
    model = whitening.fit(vectors, components=components)
    whitened = whitening.whiten(
        vectors.filter(model.accepts(F.col("embedding"))), model
    )
    exploded = whitened.select(F.posexplode("embedding").alias("place", "entry"))
    dimension_sums = exploded.groupBy("place").agg(F.try_sum("entry"))
    sums, error = run_concurrently(
        spark, dimension_sums.collect, lambda: whitening.identity_error(whitened, model)
    )

    n, sums = F.lit(model.count).cast("long"), F.lit(
        [total for _, total in sorted(sums)]
    ).cast("array<long>")
    deltas = F.zip_with(
        "embedding",
        sums,
        lambda value, total: F.try_subtract(F.try_multiply(n, value), total),
    )
    deviation = F.aggregate(
        deltas, n - n, lambda acc, x: F.try_add(acc, F.try_multiply(x, x))
    )
    with_deviation = whitened.select("vec_id", deviation.alias("deviation"), "whitened")
    return with_deviation.select(
        "vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened")
    ).select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        n.alias("n"),
        "deviation",
        "whitened",
        F.lit(model.explained)[F.col("place")].alias("explained"),
        F.lit(error).alias("identity_error"),
    )


def jaccard_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents into connected components by Jaccard similarity >= 0.9 over three-word shingles."""
    return JaccardJoin(
        read_table(spark, data_dir, "documents"), width=3, threshold=0.9
    ).groups()


JACCARD_GROUPS_SQL = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), runs AS (
    SELECT doc_id, place, count(*) OVER (PARTITION BY doc_id) AS length,
        concat_ws(' ', word, lead(word, 1) OVER in_order, lead(word, 2) OVER in_order) AS shingle
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM worded)
    WINDOW in_order AS (PARTITION BY doc_id ORDER BY place)
), shingles AS (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS size
    FROM (SELECT DISTINCT doc_id, shingle FROM runs WHERE place <= greatest(length - 2, 1))
), links AS MATERIALIZED (
    SELECT a.doc_id, b.doc_id AS other FROM shingles a JOIN shingles b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size HAVING 100 * count(*) >= 90 * (a.size + b.size - count(*))
), reached (doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT reached.doc_id, links.other FROM reached JOIN links ON links.doc_id = reached.other
)
SELECT doc_id, (SELECT count(*) FROM shingles WHERE doc_id = reached.doc_id) AS n_shingles, min(other) AS component_id
FROM reached GROUP BY doc_id
"""


def token_alignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align each document's tokens across two tokenizers and report its groups and corpus-wide link support."""
    docs = read_table(spark, data_dir, "documents")
    tokenizers = map(tokenizer_file, ALIGNED_TOKENIZERS)
    derived_columns = *alignment.TOKEN_COUNTS, alignment.LINKS, alignment.GROUPS_DIGEST
    aligned = materialize_as_parquet(
        alignment.align(docs, *tokenizers, derived_columns)
    )
    n_groups = F.size("links").cast("long")
    support = alignment.link_support(alignment.link_counts(aligned))
    with_stats = aligned.withColumns(
        {"n_groups": n_groups, "n_links": n_groups, "support": support}
    )
    return with_stats.select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "support.*", "groups_sha256"
    )


def _in_fold(fold: int, of: int) -> Column:
    """Return whether ``doc_id`` hashes to ``fold``, given ``of`` folds in total. A null id belongs to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)
