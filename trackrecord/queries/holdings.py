"""Leverage, crowding, holding period and co-holding queries."""

from pyspark.sql import DataFrame, SparkSession

from trackrecord.markets import CRYPTO, STOCK
from trackrecord.queries import sql_terms as sql
from trackrecord.reports import holdings
from trackrecord.sources.tables import Tables


def exposure_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each crypto model's daily gross exposure, net exposure and concentration."""
    return holdings.exposure_profile(Tables(spark, data_dir, CRYPTO).positions())


EXPOSURE_PROFILE_SQL = f"""
SELECT model_id, CAST(ts AS DATE) AS trade_date, count(*) AS periods, avg(gross) AS mean_gross,
       max(gross) AS max_gross, avg(net) AS mean_net, avg(held) AS mean_held,
       avg(squares / gross ^ 2) FILTER (gross > 0) AS mean_concentration
FROM (SELECT model_id, ts, sum(abs(pos)) AS gross, sum(pos) AS net, count(*) FILTER (pos <> 0) AS held,
             sum(pos ^ 2) AS squares
      FROM {sql.CRYPTO_POSITIONS} WHERE kind = 'position' GROUP BY ALL)
GROUP BY ALL
"""


def symbol_crowding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure long/short crowding across models and the share of trading that nets out, per coin and timestamp."""
    return holdings.symbol_crowding(Tables(spark, data_dir, CRYPTO).positions())


SYMBOL_CROWDING_SQL = f"""
SELECT symbol, ts, count(*) FILTER (pos > 0) AS longs, count(*) FILTER (pos < 0) AS shorts,
       sum(pos) AS net_pos, sum(abs(pos)) AS gross_pos, sum(pos_diff) AS net_trade, sum(abs(pos_diff)) AS gross_trade,
       1 - abs(net_trade) / nullif(gross_trade, 0) AS netted_share
FROM (SELECT * FROM {sql.CRYPTO_POSITIONS} QUALIFY NOT bool_or(kind = 'weight') OVER (PARTITION BY model_id))
WHERE kind = 'position' GROUP BY symbol, ts
"""


def holding_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the holding period of each long or short crypto position, from open to close."""
    return holdings.holding_spells(Tables(spark, data_dir, CRYPTO).positions())


HOLDING_SPELLS_SQL = f"""
SELECT model_id, symbol, min(ts) AS open_ts, last(next_ts ORDER BY ts) AS close_ts, side, count(*) AS periods,
       max(abs(pos)) AS peak_size
FROM (SELECT *, CASE WHEN pos > 0 THEN 'long' WHEN pos < 0 THEN 'short' END AS side, lead(ts) OVER series AS next_ts,
             row_number() OVER series
                 - row_number() OVER (PARTITION BY model_id, symbol, sign(pos) ORDER BY ts) AS spell
      FROM {sql.CRYPTO_POSITIONS} WHERE kind = 'position' WINDOW series AS (PARTITION BY model_id, symbol ORDER BY ts))
WHERE side IS NOT NULL GROUP BY model_id, symbol, side, spell
"""


def distinct_holders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate distinct count of models holding each stock per day, week and month."""
    return holdings.distinct_holders(Tables(spark, data_dir, STOCK).submissions())


def frequent_symbol_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of stocks held together in at least 0.5% of all snapshots."""
    return holdings.frequent_symbol_pairs(Tables(spark, data_dir, STOCK).submissions())


FREQUENT_SYMBOL_PAIRS_SQL = f"""
WITH held AS {sql.explode_nonzero_entries(sql.snapshots("stock"))}
SELECT a.symbol AS symbol_a, b.symbol AS symbol_b, count(*) AS snapshots
FROM held a JOIN held b ON a.seq = b.seq AND a.symbol < b.symbol
GROUP BY ALL HAVING count(*) >= 0.005 * (SELECT count(*) FROM {sql.snapshots("stock")})
"""
