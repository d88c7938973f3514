"""Data quality checks for the crypto stores and prices, and position history archiving."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackrecord.functions.times import from_micros
from trackrecord.learning import anomalies
from trackrecord.markets import CRYPTO
from trackrecord.operators.bars import deduplicate_bars, coin_returns
from trackrecord.plans.archive import PositionArchive
from trackrecord.queries import sql_terms as sql
from trackrecord.reports import reconciliation
from trackrecord.sources.scratch import (
    materialize,
    new_scratch_path,
    materialize_as_parquet,
)
from trackrecord.sources.tables import Tables

log = logging.getLogger(__name__)


def reconcile_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile stored crypto returns against positions and prices, flagging missing data and mismatches."""
    tables = Tables(spark, data_dir, CRYPTO)
    market_returns = coin_returns(tables.bars(), CRYPTO.quote)
    return reconciliation.reconcile_stores(
        tables.positions(), tables.returns(), market_returns
    )


RECONCILE_STORES_SQL = f"""
WITH books AS (
    SELECT model_id, ts, coalesce(sum(pos * ret) FILTER (kind = 'position'), 0) AS implied,
           bool_or(kind = 'position' AND pos <> 0 AND ret IS NULL) AS unpriced
    FROM {sql.CRYPTO_POSITIONS} LEFT JOIN {sql.COIN_RETURNS} USING (symbol, ts) GROUP BY ALL),
judged AS (
    SELECT *, CASE WHEN implied IS NULL THEN 'no_positions' WHEN ret IS NULL THEN 'no_return'
                   WHEN unpriced THEN 'unpriced' WHEN abs(ret - implied) > 1e-9 THEN 'mismatch' ELSE 'ok' END AS status
    FROM books FULL JOIN {sql.CRYPTO_RETURNS} USING (model_id, ts))
SELECT model_id, CAST(ts AS DATE) AS trade_date, status, count(*) AS periods, min(ts) AS first_ts,
       sum(ret) AS stored_ret, sum(implied) FILTER (status IN ('mismatch', 'ok')) AS implied_ret
FROM judged GROUP BY ALL
"""


def archive_position_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the crypto position store in three overlapping batches and return the archived intervals."""
    tables = Tables(spark, data_dir, CRYPTO)
    archive = PositionArchive(spark, new_scratch_path(spark, "archive"))
    min_us, max_us = (
        tables.positions()
        .agg(F.unix_micros(F.min("ts")), F.unix_micros(F.max("ts")))
        .first()
    )
    boundaries = (
        []
        if min_us is None
        else [from_micros(min_us + (max_us - min_us) * i // 4) for i in range(5)]
    )
    for start, end in zip(boundaries, boundaries[2:]):
        archive.add(tables.positions(start, end))
    return archive.store.read()


ARCHIVE_POSITION_HISTORY_SQL = f"""
WITH marked AS (
    SELECT *, ts = lag(ts) OVER series + INTERVAL 5 MINUTE AND pos = lag(pos) OVER series AND pos_diff = 0 AS continues
    FROM {sql.CRYPTO_POSITIONS} WINDOW series AS (PARTITION BY model_id, kind, symbol ORDER BY ts)),
numbered AS (
    SELECT *, sum(if(continues, 0, 1)) OVER (PARTITION BY model_id, kind, symbol ORDER BY ts) AS run FROM marked)
SELECT model_id, kind, symbol, min(ts) AS from_ts, max(ts) AS through_ts, count(*) AS periods,
       arg_min(pos, ts) AS pos, arg_min(pos_diff, ts) AS pos_diff
FROM numbered GROUP BY model_id, kind, symbol, run
"""


def bad_tick_backtest(
    spark: SparkSession, data_dir: str, report: str | None = None
) -> DataFrame:
    """Backtest the bad tick detector, returning each 5-minute bar with its prediction and ex-post label.

    Counts, precision and recall are written to a new table at ``report``, by default in the shared scratch directory.
    """
    labeled_bars = materialize(
        anomalies.backtest(
            materialize(deduplicate_bars(Tables(spark, data_dir, CRYPTO).bars()))
        )
    )
    report = report or new_scratch_path(spark, "bad-tick-report")
    metrics = materialize_as_parquet(anomalies.screen_quality(labeled_bars), report)
    log.info(
        "The screen for bad ticks, as written to %s: %s",
        report,
        metrics.first().asDict(),
    )
    return labeled_bars
