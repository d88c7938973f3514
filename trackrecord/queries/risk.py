"""Drawdowns, volatility and tail losses."""

from pyspark.sql import DataFrame, SparkSession

from trackrecord.markets import CRYPTO, STOCK
from trackrecord.queries import sql_terms as sql
from trackrecord.reports import risk
from trackrecord.sources.tables import Tables


def drawdown_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each crypto model's drawdowns of at least 1% from peak equity, with trough and recovery times."""
    return risk.drawdown_episodes(Tables(spark, data_dir, CRYPTO).returns())


DRAWDOWN_EPISODES_SQL = f"""
WITH under_water AS (
    SELECT *, lead(ts) OVER history AS next_ts, count(*) FILTER (drawdown <= 1e-9) OVER history AS episode
    FROM {sql.equity_curves(sql.CRYPTO_RETURNS)}
    WINDOW history AS (PARTITION BY model_id ORDER BY ts) QUALIFY drawdown > 1e-9)
SELECT model_id, min(ts) AS start_ts, min(ts) FILTER (drawdown >= depth - 1e-12) AS trough_ts,
       last(next_ts ORDER BY ts) AS recovery_ts, count(*) AS periods, depth
FROM (SELECT *, max(drawdown) OVER (PARTITION BY model_id, episode) AS depth FROM under_water)
WHERE depth >= 0.01 GROUP BY model_id, episode, depth
"""


def rolling_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the trailing 24-hour mean, volatility and worst return per crypto model and timestamp."""
    return risk.rolling_risk(Tables(spark, data_dir, CRYPTO).returns())


ROLLING_RISK_SQL = f"""
SELECT model_id, ts, count(*) OVER recent AS periods, avg(ret) OVER recent AS mean_ret,
       {sql.sample_std("ret", "OVER recent")} AS volatility, min(ret) OVER recent AS worst_ret
FROM {sql.CRYPTO_RETURNS}
WINDOW recent AS (PARTITION BY model_id ORDER BY epoch_us(ts) RANGE BETWEEN 86399999999 PRECEDING AND CURRENT ROW)
"""


def ewma_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each crypto model's exponentially weighted volatility and its volatility-targeting leverage."""
    return risk.ewma_volatility(Tables(spark, data_dir, CRYPTO).returns())


EWMA_VOLATILITY_SQL = f"""
WITH RECURSIVE numbered AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY model_id ORDER BY ts) AS n FROM {sql.CRYPTO_RETURNS}),
smoothed AS (
    SELECT model_id, n, ts, ret * ret AS variance, CAST(NULL AS DOUBLE) AS earlier FROM numbered WHERE n = 1
    UNION ALL
    SELECT later.model_id, later.n, later.ts, 0.94 * variance + 0.06 * ret * ret, variance
    FROM smoothed JOIN numbered later ON later.model_id = smoothed.model_id AND later.n = smoothed.n + 1)
SELECT model_id, ts, sqrt(variance) AS volatility,
       CASE WHEN earlier = 0 THEN 3 WHEN earlier > 0 THEN least(0.001 / sqrt(earlier), 3) END AS leverage
FROM smoothed
"""


def return_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate tail and median return quantiles per crypto model and across all models."""
    return risk.return_quantiles(Tables(spark, data_dir, CRYPTO).returns())


def historical_value_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute value at risk by revaluing each stock model's latest positions under every past day's price moves."""
    tables = Tables(spark, data_dir, STOCK)
    return risk.historical_value_at_risk(tables.positions(), tables.bars())


HISTORICAL_VALUE_AT_RISK_SQL = f"""
WITH moves AS (
    SELECT symbol, ts AS scenario, cl / (previous * factor) - 1 AS move
    FROM (SELECT *, coalesce(adj_factor, 1) AS factor, lag(cl) OVER (PARTITION BY symbol ORDER BY ts) AS previous
          FROM {sql.bars("stock")})
    WHERE cl > 0 AND previous > 0 AND factor > 0),
books AS (
    SELECT * FROM {sql.STOCK_POSITIONS} WHERE kind = 'position' QUALIFY ts = max(ts) OVER (PARTITION BY model_id)),
outcomes AS (
    SELECT model_id, ts, scenario, coalesce(sum(pos * move), 0) AS outcome
    FROM (SELECT * FROM books, (SELECT DISTINCT scenario FROM moves)) LEFT JOIN moves USING (symbol, scenario)
    GROUP BY ALL)
SELECT model_id, ts AS book_ts, scenarios, tail[1] AS worst_ret, tail[-1] AS var_ret, list_avg(tail) AS shortfall_ret
FROM (SELECT model_id, ts, count(*) AS scenarios, list(outcome ORDER BY outcome)[1:(count(*) + 19) // 20] AS tail
      FROM outcomes GROUP BY ALL)
"""
