"""Queries that read market bars, compute returns and audit data quality."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackrecord.functions.symbols import base_symbol, pair_name
from trackrecord.markets import CRYPTO, STOCK
from trackrecord.operators import bars
from trackrecord.operators.keyed import union_all
from trackrecord.operators.submissions import repartition_for_parsing, universe
from trackrecord.queries import sql_terms as sql
from trackrecord.queries.defaults import AS_OF
from trackrecord.reports import audits
from trackrecord.sources.inputs import BarSource, scan_bar_sources, select_bars
from trackrecord.sources.scratch import materialize
from trackrecord.sources.tables import Tables


def _read_crypto_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return Tables(spark, data_dir, CRYPTO).bars()


def _clean_stock_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return bars.deduplicate_bars(Tables(spark, data_dir, STOCK).bars())


def _union_source_closes(source_dfs: list[DataFrame]) -> DataFrame:
    return union_all(
        bars.cast_bars(df).select(
            F.lit(source_no).alias("source_no"), "seq", "symbol", "ts", "cl"
        )
        for source_no, df in enumerate(source_dfs)
    )


def scan_market_sources(
    spark: SparkSession, data_dir: str, clock: datetime = AS_OF
) -> DataFrame:
    """Read recent bars for held coins and all stock bars; the stock source ignores the shared time bound."""
    crypto = Tables(spark, data_dir, CRYPTO)
    stock = Tables(spark, data_dir, STOCK)
    pairs = universe(repartition_for_parsing(crypto.submissions())).select(
        pair_name("symbol", CRYPTO.quote).alias("symbol")
    )
    sources = [
        BarSource(crypto.source("bars"), CRYPTO.bar_schema, symbols=pairs),
        BarSource(stock.source("bars"), STOCK.bar_schema, ignore_time_bound=True),
    ]
    return _union_source_closes(
        scan_bar_sources(spark, sources, CRYPTO.window(clock).read_from)
    )


_SCANNED = f"seq, symbol, {sql.from_epoch_seconds('epoch_s')} AS ts, {sql.finite_or_null('cl')} AS cl"

SCAN_MARKET_SOURCES_SQL = f"""
SELECT 0 AS source_no, {_SCANNED} FROM crypto_bars
WHERE epoch_s >= epoch({sql.T} - INTERVAL 8 DAY)
  AND symbol IN (SELECT symbol || 'USDT' FROM {sql.explode_nonzero_entries(sql.submissions("crypto"))})
UNION ALL SELECT 1, {_SCANNED} FROM stock_bars
"""


def scan_sources(
    spark: SparkSession, data_dir: str, clock: datetime = AS_OF
) -> DataFrame:
    """Read close prices for all symbols in both markets, from the start of the crypto job's read window."""
    sources = [
        BarSource(Tables(spark, data_dir, market).source("bars"), market.bar_schema)
        for market in (CRYPTO, STOCK)
    ]
    return _union_source_closes(
        scan_bar_sources(spark, sources, CRYPTO.window(clock).read_from)
    )


SCAN_SOURCES_SQL = f"""
SELECT * FROM (SELECT 0 AS source_no, {_SCANNED} FROM crypto_bars UNION ALL SELECT 1, {_SCANNED} FROM stock_bars)
WHERE ts >= {sql.T} - INTERVAL 8 DAY
"""


def scan_bars(spark: SparkSession, data_dir: str, clock: datetime = AS_OF) -> DataFrame:
    """Read raw daily close prices for submitted symbols, from the start of the stock job's read window."""
    tables = Tables(spark, data_dir, STOCK)
    since = STOCK.window(clock).read_from
    raw_bars = select_bars(
        tables.bars(),
        since,
        universe(repartition_for_parsing(tables.submissions(since))),
    )
    return bars.cast_bars(raw_bars).select("seq", "symbol", "ts", "cl")


SCAN_BARS_SQL = f"""
SELECT {_SCANNED} FROM stock_bars
WHERE epoch_s >= epoch({sql.T} - INTERVAL 57 DAY)
  AND symbol IN (SELECT symbol FROM {sql.explode_nonzero_entries(sql.submissions("stock"))} WHERE ts >= {sql.T} - INTERVAL 57 DAY)
"""


def epoch_to_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw 5-minute bar's close price, with epoch seconds converted to a UTC timestamp."""
    return bars.cast_bars(_read_crypto_bars(spark, data_dir)).select(
        "seq", "symbol", "ts", "cl"
    )


EPOCH_TO_TIMESTAMP_SQL = f"SELECT {_SCANNED} FROM crypto_bars"


def pair_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each listed pair to its base symbol, or to null if it has a different quote currency."""
    pairs = (
        _read_crypto_bars(spark, data_dir)
        .select(F.col("symbol").alias("pair"))
        .dropna()
        .distinct()
    )
    return pairs.withColumn("symbol", base_symbol("pair", CRYPTO.quote))


PAIR_SYMBOLS_SQL = """
SELECT DISTINCT symbol AS pair, CASE WHEN symbol LIKE '%USDT' THEN regexp_replace(symbol, 'USDT$', '') END AS symbol
FROM crypto_bars WHERE crypto_bars.symbol IS NOT NULL
"""


def dedupe_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate daily bars, keeping the last version received per symbol and day."""
    return _clean_stock_bars(spark, data_dir)


DEDUPE_BARS_SQL = f"SELECT * EXCLUDE (complete) FROM {sql.bars('stock')}"


def drop_incomplete_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 5-minute bars and drop those whose latest version has missing values."""
    return bars.drop_incomplete_bars(
        bars.deduplicate_bars(_read_crypto_bars(spark, data_dir))
    )


DROP_INCOMPLETE_BARS_SQL = (
    f"SELECT * EXCLUDE (complete) FROM {sql.bars('crypto')} WHERE complete"
)


def forward_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each pair's return from one complete 5-minute bar to the next, for all quote currencies."""
    raw_bars = _read_crypto_bars(spark, data_dir)
    return bars.forward_returns(
        bars.deduplicate_bars(raw_bars), bars.sample_bar_cuts(raw_bars)
    )


FORWARD_RETURNS_SQL = f"SELECT * FROM {sql.PAIR_RETURNS}"


def crypto_market_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute forward returns per coin over the full history."""
    return bars.coin_returns(_read_crypto_bars(spark, data_dir), CRYPTO.quote)


CRYPTO_MARKET_RETURNS_SQL = f"SELECT * FROM {sql.COIN_RETURNS}"


def align_market_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align all coin returns to a common time index, filling gaps with null."""
    returns = materialize(crypto_market_returns(spark, data_dir))
    return bars.align_returns(returns, returns.select("symbol").distinct())


ALIGN_MARKET_RETURNS_SQL = f"""
WITH returns AS {sql.COIN_RETURNS}
SELECT symbol, ts, ret, ret IS NULL AS filled
FROM (SELECT * FROM (SELECT DISTINCT symbol FROM returns), (SELECT DISTINCT ts FROM returns))
LEFT JOIN returns USING (symbol, ts)
"""


def adjusted_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Back-adjust each stock's open and close prices for splits."""
    return bars.adjusted_prices(_clean_stock_bars(spark, data_dir))


ADJUSTED_PRICES_SQL = (
    f"SELECT symbol, ts, factor, adj_op, adj_cl FROM {sql.ADJUSTED_BARS}"
)


def morning_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute stock returns from the open to the lunch break."""
    return bars.session_returns(_clean_stock_bars(spark, data_dir), ["morning"]).drop(
        "leg"
    )


MORNING_RETURNS_SQL = (
    f"SELECT symbol, ts, ret FROM {sql.LEG_RETURNS} WHERE leg = 'morning'"
)


def lunch_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute stock returns across the lunch break."""
    return bars.session_returns(_clean_stock_bars(spark, data_dir), ["lunch"]).drop(
        "leg"
    )


LUNCH_RETURNS_SQL = f"SELECT symbol, ts, ret FROM {sql.LEG_RETURNS} WHERE leg = 'lunch'"


def afternoon_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute stock returns from the end of the lunch break to the close."""
    return bars.session_returns(_clean_stock_bars(spark, data_dir), ["afternoon"]).drop(
        "leg"
    )


AFTERNOON_RETURNS_SQL = (
    f"SELECT symbol, ts, ret FROM {sql.LEG_RETURNS} WHERE leg = 'afternoon'"
)


def overnight_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute split-adjusted stock returns from the close to the next open."""
    return bars.session_returns(_clean_stock_bars(spark, data_dir), ["overnight"]).drop(
        "leg"
    )


OVERNIGHT_RETURNS_SQL = (
    f"SELECT symbol, ts, ret FROM {sql.LEG_RETURNS} WHERE leg = 'overnight'"
)


def session_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute stock returns for all four daily session legs as one series per symbol."""
    return bars.session_returns(_clean_stock_bars(spark, data_dir))


SESSION_RETURNS_SQL = f"SELECT symbol, ts, leg, ret FROM {sql.LEG_RETURNS}"


def stock_market_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align all stock returns for the four session legs to a common time index, filling gaps with 0."""
    daily_bars = _clean_stock_bars(spark, data_dir)
    return bars.align_returns(
        materialize(bars.session_returns(daily_bars)),
        daily_bars.select("symbol").distinct(),
        0.0,
    )


STOCK_MARKET_RETURNS_SQL = f"""
WITH returns AS {sql.LEG_RETURNS}
SELECT symbol, ts, leg, coalesce(ret, 0) AS ret, returns.ret IS NULL AS filled
FROM (SELECT * FROM (SELECT DISTINCT symbol FROM {sql.bars("stock")}), (SELECT DISTINCT ts, leg FROM returns))
LEFT JOIN returns USING (symbol, ts, leg)
"""


def bar_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """The holes in each pair's 5-minute bars, across which forward returns stretch."""
    return audits.bar_gaps(_read_crypto_bars(spark, data_dir))


BAR_GAPS_SQL = f"""
SELECT symbol, ts AS last_ts, lead(ts) OVER (PARTITION BY symbol ORDER BY ts) AS next_ts,
       CAST(ceil(epoch(next_ts) / 300) - floor(epoch(ts) / 300) - 1 AS BIGINT) AS missing_bars
FROM {sql.bars("crypto")} QUALIFY missing_bars > 0
"""


def suspect_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find overnight price jumps that the reported split factor does not explain."""
    return audits.suspect_splits(Tables(spark, data_dir, STOCK).bars())


SUSPECT_SPLITS_SQL = f"""
SELECT symbol, ts, factor, op / (previous * factor) AS jump,
       CASE WHEN factor = 1 THEN 'unreported' ELSE 'mismatch' END AS cause
FROM (SELECT *, coalesce(adj_factor, 1) AS factor, lag(cl) OVER (PARTITION BY symbol ORDER BY ts) AS previous
      FROM {sql.bars("stock")})
WHERE op > 0 AND previous > 0 AND factor > 0 AND (jump < 0.6 OR jump > 1.6)
"""


def dropped_return_times(
    spark: SparkSession, data_dir: str, clock: datetime = AS_OF
) -> DataFrame:
    """List the timestamps that the crypto job drops for all models, and the symbols whose missing data causes it."""
    tables = Tables(spark, data_dir, CRYPTO)
    return audits.dropped_return_times(
        tables.submissions(), tables.bars(), clock, CRYPTO
    )


DROPPED_RETURN_TIMES_SQL = f"""
WITH cells AS (
    SELECT * FROM {sql.grid(f"{sql.T} - INTERVAL 7 DAY")},
        (SELECT DISTINCT symbol FROM {sql.explode_nonzero_entries(sql.submissions("crypto"))} WHERE ts >= {sql.T} - INTERVAL 8 DAY))
SELECT cells.ts, count(*) - count(bar.seq) AS without_bar, count(bar.seq) AS without_return,
       min(cells.symbol) AS first_symbol
FROM cells ANTI JOIN {sql.COIN_RETURNS} USING (symbol, ts)
LEFT JOIN {sql.bars("crypto")} bar ON bar.symbol = cells.symbol || 'USDT' AND bar.ts = cells.ts
GROUP BY ALL
"""
