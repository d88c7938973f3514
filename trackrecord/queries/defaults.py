"""Default parameters and shared inputs for the named queries."""

from collections.abc import Callable
from datetime import datetime, timezone
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackrecord.markets import MARKETS, STOCK
from trackrecord.operators import books, submissions
from trackrecord.operators.keyed import union_all
from trackrecord.operators.sessions import carry_forward_snapshots
from trackrecord.session import run_concurrently
from trackrecord.sources.scratch import materialize
from trackrecord.sources.tables import Tables

AS_OF = datetime(2024, 3, 20, 12, tzinfo=timezone.utc)

RANGE_START = datetime(2024, 3, 14, tzinfo=timezone.utc)
RANGE_END = datetime(2024, 3, 19, 12, tzinfo=timezone.utc)


def union_across_markets(
    spark: SparkSession, data_dir: str, query: Callable[[Tables], DataFrame]
) -> DataFrame:
    """Run ``query`` on each market's tables and union the results, with a leading ``market`` column."""
    results = run_concurrently(
        spark,
        *[
            partial(query, Tables(spark, data_dir, market))
            for market in MARKETS.values()
        ]
    )
    return union_all(
        df.select(F.lit(name).alias("market"), "*")
        for name, df in zip(MARKETS, results)
    )


def stock_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stock submissions from a data directory."""
    return Tables(spark, data_dir, STOCK).submissions().drop("delay")


def build_stock_books(spark: SparkSession, data_dir: str) -> books.Books:
    """Build position books from the submitted and carried-forward stock snapshots."""
    raw = stock_submissions(spark, data_dir)
    parsed = submissions.parse_payloads(submissions.repartition_for_parsing(raw))
    return books.Books.of(
        materialize(carry_forward_snapshots(parsed, count=raw.count()))
    )
