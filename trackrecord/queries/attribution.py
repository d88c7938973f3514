"""Return attribution, execution delay and signal decay queries."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from trackrecord.markets import CRYPTO, STOCK
from trackrecord.operators.bars import coin_returns
from trackrecord.queries import sql_terms as sql
from trackrecord.queries.defaults import AS_OF
from trackrecord.queries.market import crypto_market_returns
from trackrecord.reports import attribution, signals
from trackrecord.sources.inputs import select_bars
from trackrecord.sources.tables import Tables

MAIN_COINS = ("ZORVA", "QUELT", "MYRNO")


def symbol_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each crypto model's return by coin and by long and short side."""
    submissions = Tables(spark, data_dir, CRYPTO).submissions()
    return attribution.symbol_attribution(
        submissions, crypto_market_returns(spark, data_dir), CRYPTO.inactive_after
    )


SYMBOL_ATTRIBUTION_SQL = f"""
WITH snapshots AS {sql.snapshots("crypto")},
market AS {sql.COIN_RETURNS},
cells AS (SELECT * FROM (SELECT DISTINCT model_id FROM snapshots), (SELECT DISTINCT ts FROM market))
SELECT cells.model_id, held.symbol, count(*) AS periods,
       sum(greatest(pos, 0) * ret) AS long_ret, sum(least(pos, 0) * ret) AS short_ret
FROM cells ASOF JOIN snapshots USING (model_id, ts) JOIN {sql.explode_nonzero_entries("snapshots")} held USING (seq)
JOIN market ON market.symbol = held.symbol AND market.ts = cells.ts
WHERE snapshots.ts >= cells.ts - INTERVAL 1 DAY GROUP BY ALL
"""


def child_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each crypto portfolio's return to its child models."""
    tables = Tables(spark, data_dir, CRYPTO)
    return attribution.child_attribution(tables.positions(), tables.returns())


CHILD_ATTRIBUTION_SQL = """
SELECT link.model_id, symbol AS child_id, count(*) AS periods, count(ret) AS matched, avg(pos) AS mean_weight,
       coalesce(sum(pos * ret), 0) AS contribution
FROM crypto_position_store link LEFT JOIN crypto_return_store child ON child.model_id = symbol AND child.ts = link.ts
WHERE kind = 'weight' GROUP BY ALL
"""


def market_betas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress each crypto model's returns on the three main coins to separate market exposure from alpha."""
    tables = Tables(spark, data_dir, CRYPTO)
    bars = select_bars(
        tables.bars(), symbols=[coin + CRYPTO.quote for coin in MAIN_COINS]
    )
    return attribution.market_betas(
        tables.returns(), coin_returns(bars, CRYPTO.quote), MAIN_COINS
    )


def delayed_execution_returns(
    spark: SparkSession, data_dir: str, clock: datetime = AS_OF
) -> DataFrame:
    """Compare each crypto model's return with and without its reporting delay and a four-minute execution lag."""
    submissions = Tables(spark, data_dir, CRYPTO).submissions()
    return signals.delayed_execution_returns(
        submissions, crypto_market_returns(spark, data_dir), clock
    )


DELAYED_EXECUTION_RETURNS_SQL = f"""
WITH timed AS (SELECT *, {sql.EXECUTABLE_TIME} AS exec_ts FROM {sql.submissions("crypto")}),
models AS (SELECT DISTINCT model_id FROM timed),
cells AS (SELECT * FROM models, {sql.grid(sql.ceil_to_grid("(SELECT min(ts) FROM timed)"))}),
books AS (
    SELECT cells.*, prompt_seq, delayed_seq FROM cells
    ASOF JOIN (SELECT model_id, ts, max(seq) AS prompt_seq FROM timed GROUP BY ALL) USING (model_id, ts)
    ASOF LEFT JOIN (SELECT model_id, exec_ts AS ts, max(seq) AS delayed_seq FROM timed GROUP BY ALL)
        USING (model_id, ts)),
held AS (SELECT seq, symbol, pos FROM {sql.explode_nonzero_entries("timed")}),
market AS {sql.COIN_RETURNS}
SELECT model_id, coalesce(prompt, 0) AS prompt_ret, coalesce(delayed, 0) AS delayed_ret,
       coalesce(stale, 0) AS stale_periods
FROM models
LEFT JOIN (SELECT model_id, sum(pos * ret) AS prompt
           FROM books JOIN held ON seq = prompt_seq JOIN market USING (symbol, ts) GROUP BY ALL) USING (model_id)
LEFT JOIN (SELECT model_id, sum(pos * ret) AS delayed
           FROM books JOIN held ON seq = delayed_seq JOIN market USING (symbol, ts) GROUP BY ALL) USING (model_id)
LEFT JOIN (SELECT model_id, count(*) AS stale
           FROM books WHERE prompt_seq IS DISTINCT FROM delayed_seq GROUP BY ALL) USING (model_id)
"""


def signal_decay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each crypto model's signal decay at execution lags from five minutes to four hours."""
    return signals.signal_decay(
        Tables(spark, data_dir, CRYPTO).submissions(),
        crypto_market_returns(spark, data_dir),
    )


SIGNAL_DECAY_SQL = f"""
SELECT model_id, lag_steps, count(*) AS pairs, sum(pos * ret) / sum(abs(pos)) AS payoff
FROM (SELECT model_id, symbol, pos, lag_steps, {sql.ceil_to_grid("ts")} + to_minutes(5 * lag_steps) AS ts
      FROM {sql.explode_nonzero_entries(sql.snapshots("crypto"))}, (VALUES (0), (1), (2), (6), (12), (48)) lags(lag_steps))
JOIN {sql.COIN_RETURNS} USING (symbol, ts) GROUP BY ALL
"""


def rank_information_coefficient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stock model's rank IC: the Spearman correlation of opening positions with same-day returns."""
    tables = Tables(spark, data_dir, STOCK)
    return signals.rank_information_coefficient(tables.submissions(), tables.bars())


RANK_INFORMATION_COEFFICIENT_SQL = f"""
WITH numbered AS (
    SELECT model_id, ts, pos, cl / op - 1 AS ret,
           row_number() OVER (PARTITION BY model_id, ts ORDER BY pos) AS by_pos,
           row_number() OVER (PARTITION BY model_id, ts ORDER BY cl / op - 1) AS by_ret
    FROM {sql.explode_nonzero_entries(sql.snapshots("stock"))} JOIN {sql.bars("stock")} USING (symbol, ts) WHERE complete AND op <> 0),
scores AS (
    SELECT model_id, ts, {sql.correlation("x", "y")} AS score
    FROM (SELECT model_id, ts, avg(by_pos) OVER (PARTITION BY model_id, ts, pos) AS x,
                 avg(by_ret) OVER (PARTITION BY model_id, ts, ret) AS y FROM numbered)
    GROUP BY ALL HAVING count(*) >= 3)
SELECT model_id, count(*) AS scored_days, avg(score) AS mean_ic, stddev_samp(score) AS std_ic
FROM scores WHERE score IS NOT NULL GROUP BY ALL
"""
