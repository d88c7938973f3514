"""Corpus pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. Its result is written
as Parquet to the cluster's shared directory. All stages but the last preserve their input columns, including extra
ones. Every stage handles nulls in any column, texts of any length, duplicate rows and empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackrecord.llm import language
from trackrecord.llm.decontamination import drop_contaminated
from trackrecord.llm.documents import unique_column_name
from trackrecord.llm.packing import pack_documents
from trackrecord.llm.queries import TOKENIZER, read_table
from trackrecord.llm.secret_scan import ScanLedger
from trackrecord.llm.simhash import drop_near_duplicates
from trackrecord.llm.tokens import tokenizer_file
from trackrecord.sources.scratch import new_scratch_path, materialize_as_parquet


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language classifier on the labelled rows and drop texts where no language reaches probability 0.5.

    Null texts and texts without letters are dropped. Unlabelled rows are filtered the same way as labelled ones;
    if no row has a label, every text containing a letter is kept.
    """
    return language.filter_by_language(docs, language.train(docs))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash group, keeping the row with the smallest id. Null and blank texts form one group."""
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table in ``sf_dir``. Null and empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a placeholder and recompute ``n_chars`` for changed texts. No rows are dropped."""
    original_text_col = unique_column_name(docs, "before")
    redacted = ScanLedger(spark, new_scratch_path(spark, "ledger")).redact(
        docs.withColumn(original_text_col, F.col("text"))
    )
    n_chars = F.when(
        F.col("text") != F.col(original_text_col), F.length("text")
    ).otherwise(F.col("n_chars"))
    return redacted.withColumn("n_chars", n_chars).drop(original_text_col)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ``ids`` and position. A null text yields only an end token."""
    return pack_documents(docs, tokenizer_file(TOKENIZER))


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("secrets", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_as_parquet(stage(spark, docs, sf_dir))
    return docs
