"""Queries that run the streaming jobs to completion over the crypto tables."""

from pyspark.sql import DataFrame, SparkSession

from trackrecord.markets import CRYPTO
from trackrecord.queries import sql_terms as sql
from trackrecord.sources.scratch import new_scratch_path
from trackrecord.sources.tables import Tables
from trackrecord.streaming.activity import ActivitySessions, SubmissionRates
from trackrecord.streaming.alerts import DrawdownAlerts
from trackrecord.streaming.bars import ForwardReturns, HourlyBars, PricedPositions
from trackrecord.streaming.job import StreamJob
from trackrecord.streaming.targets import LatestBook, TradeLog

_SUBMISSIONS = sql.submissions("crypto")


def _run_stream_to_completion(
    spark: SparkSession, data_dir: str, job: type[StreamJob], *inputs: str
) -> DataFrame:
    sources = map(Tables(spark, data_dir, CRYPTO).stream_source, inputs)
    return job(spark, new_scratch_path(spark, "stream")).drain(*sources)


def stream_latest_book(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each model's current target positions and weights from the submission stream."""
    return _run_stream_to_completion(spark, data_dir, LatestBook, "submissions")


STREAM_LATEST_BOOK_SQL = f"""
WITH latest AS (
    SELECT * FROM {_SUBMISSIONS} QUALIFY row_number() OVER (PARTITION BY model_id ORDER BY ts DESC, seq DESC) = 1)
SELECT model_id, coalesce(kind, 'empty') AS kind, coalesce(symbol, '') AS symbol, coalesce(pos, 0) AS pos, ts, seq
FROM latest LEFT JOIN (SELECT * FROM {sql.explode_all_entries("latest")} WHERE pos <> 0) USING (model_id, ts, seq)
"""


def stream_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a trade log from the submission stream, restating it when late or corrected snapshots arrive."""
    return _run_stream_to_completion(spark, data_dir, TradeLog, "submissions")


STREAM_TRADES_SQL = f"""
WITH snapshots AS (
    SELECT *, lead(ts) OVER (PARTITION BY model_id ORDER BY ts) AS next_ts FROM {sql.snapshots("crypto")}),
held AS {sql.explode_nonzero_entries("snapshots")}
SELECT model_id, ts, symbol, coalesce(new.pos, 0) AS pos, coalesce(new.pos, 0) - coalesce(old.pos, 0) AS pos_diff
FROM held new
FULL JOIN (SELECT model_id, next_ts AS ts, symbol, pos FROM held WHERE next_ts IS NOT NULL) old
    USING (model_id, ts, symbol)
WHERE new.pos IS DISTINCT FROM old.pos
"""


def stream_forward_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit each bar's forward return when the next bar arrives, and restate it on corrections."""
    return _run_stream_to_completion(spark, data_dir, ForwardReturns, "bars")


STREAM_FORWARD_RETURNS_SQL = f"SELECT * FROM {sql.PAIR_RETURNS}"


def stream_hourly_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the stream of 5-minute bars into hourly bars, applying corrections."""
    return _run_stream_to_completion(spark, data_dir, HourlyBars, "bars")


STREAM_HOURLY_BARS_SQL = f"""
SELECT symbol, date_trunc('hour', ts) AS hour_ts, first(op ORDER BY ts) AS op, max(hi) AS hi, min(lo) AS lo,
       last(cl ORDER BY ts) AS cl, sum(volume) AS volume, count(*) AS bars
FROM {sql.bars("crypto")} WHERE complete GROUP BY ALL
"""


def stream_submission_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's submission rate and delay metrics over sliding six-hour windows."""
    return _run_stream_to_completion(spark, data_dir, SubmissionRates, "submissions")


STREAM_SUBMISSION_RATES_SQL = f"""
SELECT model_id, time_bucket(INTERVAL 3 HOUR, ts) - to_hours(back) AS window_start, count(*) AS submissions,
       count(*) FILTER (known > 300) AS late, avg(known) AS mean_delay, max(known) AS max_delay
FROM (SELECT *, {sql.finite_or_null("delay")} AS known FROM {_SUBMISSIONS}), (VALUES (0), (3)) slides(back) GROUP BY ALL
"""


def stream_activity_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each model's submissions using the crypto job's one-day inactivity threshold."""
    return _run_stream_to_completion(spark, data_dir, ActivitySessions, "submissions")


STREAM_ACTIVITY_SESSIONS_SQL = f"""
WITH marked AS (
    SELECT *, ts > lag(ts) OVER (PARTITION BY model_id ORDER BY ts) + INTERVAL 24 HOUR AS resumed FROM {_SUBMISSIONS})
SELECT model_id, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS submissions,
       max(ts) < (SELECT max(ts) FROM marked) - INTERVAL 24 HOUR AS lapsed
FROM (SELECT *, count(*) FILTER (resumed) OVER (PARTITION BY model_id ORDER BY ts) AS number FROM marked)
GROUP BY model_id, number
"""


def stream_priced_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the submission and bar streams to price each position at the close of its 5-minute bar."""
    return _run_stream_to_completion(
        spark, data_dir, PricedPositions, "submissions", "bars"
    )


STREAM_PRICED_POSITIONS_SQL = f"""
SELECT held.seq, held.symbol, model_id, held.ts, pos, time_bucket(INTERVAL 5 MINUTE, held.ts) AS bar_ts, cl
FROM {sql.explode_nonzero_entries(_SUBMISSIONS)} held LEFT JOIN {sql.bars("crypto")} bar
ON bar.symbol = held.symbol || 'USDT' AND bar.ts = time_bucket(INTERVAL 5 MINUTE, held.ts)
"""


def stream_drawdown_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each model's current equity and the time its drawdown first reached 5%."""
    return _run_stream_to_completion(spark, data_dir, DrawdownAlerts, "return_store")


STREAM_DRAWDOWN_ALERTS_SQL = f"""
SELECT model_id, count(*) AS periods, max(ts) AS last_ts, last(equity ORDER BY ts) AS equity,
       last(peak ORDER BY ts) AS peak, min(ts) FILTER (drawdown >= 0.05) AS alert_ts
FROM {sql.equity_curves(sql.CRYPTO_RETURNS)} GROUP BY ALL
"""
