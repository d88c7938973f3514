"""Queries that read, clean and audit submissions."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackrecord.functions.payloads import numeric_entries, payload_members
from trackrecord.functions.times import timestamp_lit
from trackrecord.markets import CRYPTO
from trackrecord.operators import submissions
from trackrecord.queries import sql_terms as sql
from trackrecord.queries.defaults import AS_OF, union_across_markets
from trackrecord.reports import audits, signals
from trackrecord.schemas import POSITION
from trackrecord.sources.scratch import materialize
from trackrecord.sources.tables import Tables

_CRYPTO = sql.submissions("crypto")


def _read_keyed_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    return submissions.drop_null_key_submissions(
        Tables(spark, data_dir, CRYPTO).submissions()
    ).drop("delay")


def scan_submissions(
    spark: SparkSession, data_dir: str, clock: datetime = AS_OF
) -> DataFrame:
    """Read raw crypto submissions from the run's lower bound onward, including future-dated ones."""
    return (
        Tables(spark, data_dir, CRYPTO)
        .submissions(CRYPTO.window(clock).read_from)
        .drop("delay")
    )


SCAN_SUBMISSIONS_SQL = f"""
SELECT * EXCLUDE (delay) FROM {sql.table("crypto_submissions")} WHERE ts >= {sql.T} - INTERVAL 8 DAY
"""


def run_window(
    spark: SparkSession, data_dir: str, clock: datetime = AS_OF
) -> DataFrame:
    """Count each model's submissions before, within each segment of, and after the run window."""

    def count_by_segment(tables: Tables) -> DataFrame:
        window = tables.market.window(clock)
        ts = F.col("ts")
        segment = (
            F.when(ts < timestamp_lit(window.read_from), "unread")
            .when(ts < timestamp_lit(window.update_from), "warm_up")
            .when(ts <= timestamp_lit(window.as_of), "restated")
            .otherwise("future")
        )
        grouped = submissions.drop_null_key_submissions(tables.submissions()).groupBy(
            "model_id", segment.alias("part")
        )
        return grouped.agg(F.count("*").alias("submissions"))

    return union_across_markets(spark, data_dir, count_by_segment)


RUN_WINDOW_SQL = " UNION ALL ".join(
    f"""
    SELECT '{market}' AS market, model_id,
           CASE WHEN ts > {sql.T} THEN 'future' WHEN ts >= {sql.T} - INTERVAL {days} DAY THEN 'restated'
                WHEN ts >= {sql.T} - INTERVAL {days + 1} DAY THEN 'warm_up' ELSE 'unread' END AS part,
           count(*) AS submissions
    FROM {sql.submissions(market)} GROUP BY ALL"""
    for market, days in (("crypto", 7), ("stock", 56))
)


def flatten_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each crypto submission's positions and weights to long format, dropping non-numeric values."""
    return submissions.flatten(
        submissions.repartition_for_parsing(_read_keyed_submissions(spark, data_dir))
    )


FLATTEN_SUBMISSIONS_SQL = f"""
SELECT seq, model_id, ts, coalesce(kind, 'empty') AS kind, coalesce(symbol, '') AS symbol, pos
FROM {_CRYPTO} LEFT JOIN {sql.explode_all_entries(_CRYPTO)} USING (seq, model_id, ts)
"""


def flatten_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per crypto submission and symbol, or one row with a null ``pos`` if it has no positions."""
    return submissions.flatten(
        submissions.repartition_for_parsing(_read_keyed_submissions(spark, data_dir)),
        [POSITION],
    ).drop("kind")


FLATTEN_POSITIONS_SQL = f"""
SELECT seq, model_id, ts, coalesce(symbol, '') AS symbol, pos
FROM {_CRYPTO} LEFT JOIN {sql.entries(_CRYPTO)} USING (seq, model_id, ts)
"""


def flatten_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each crypto submission's weights into portfolio-to-child-model edges."""
    return submissions.explode_weights(
        submissions.repartition_for_parsing(_read_keyed_submissions(spark, data_dir))
    )


FLATTEN_WEIGHTS_SQL = f"""
SELECT seq, model_id, ts, symbol AS child_id, pos AS weight FROM {sql.explode_nonzero_entries(_CRYPTO, "weights")}
"""


def numeric_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the numeric and dropped members of each crypto model's position payloads."""
    parsed = submissions.repartition_for_parsing(
        _read_keyed_submissions(spark, data_dir)
    ).withColumn("members", payload_members("positions"))
    numeric_count = F.size(numeric_entries("members"))
    return parsed.groupBy("model_id").agg(
        F.sum(numeric_count).alias("entries"),
        F.sum(
            F.coalesce(F.array_size(F.map_keys("members")), F.lit(0)) - numeric_count
        ).alias("dropped_members"),
    )


NUMERIC_PAYLOAD_SQL = f"""
SELECT model_id, count(pos) AS entries, count(symbol) - count(pos) AS dropped_members
FROM {_CRYPTO} LEFT JOIN {sql.explode_payload(_CRYPTO, "positions")} USING (seq, model_id) GROUP BY ALL
"""


def drop_zero_instruments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return crypto entries, excluding symbols and child models that no model ever holds."""
    return submissions.drop_zero_instruments(
        materialize(flatten_submissions(spark, data_dir))
    )


DROP_ZERO_INSTRUMENTS_SQL = f"""
SELECT seq, model_id, ts, kind, symbol, pos FROM {sql.explode_all_entries(_CRYPTO)}
QUALIFY sum(abs(pos)) OVER (PARTITION BY kind, symbol) > 0
"""


def exclude_model_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter out crypto submissions from legacy ``portfolio:`` models."""
    return submissions.exclude_model_prefix(
        _read_keyed_submissions(spark, data_dir), CRYPTO.excluded_prefix
    )


EXCLUDE_MODEL_PREFIX_SQL = (
    f"SELECT * EXCLUDE (delay) FROM {_CRYPTO} WHERE model_id NOT LIKE 'portfolio:%'"
)


def dedupe_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate crypto submissions into snapshots, keeping the last arrival per model and timestamp."""
    return submissions.snapshots(_read_keyed_submissions(spark, data_dir))


DEDUPE_SUBMISSIONS_SQL = f"SELECT * EXCLUDE (delay) FROM {sql.snapshots('crypto')}"


def last_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest submission timestamp for each model in both markets."""
    return union_across_markets(
        spark,
        data_dir,
        lambda tables: submissions.activity(tables.submissions()).drop("first_ts"),
    )


LAST_ACTIVITY_SQL = " UNION ALL ".join(
    f"SELECT '{market}' AS market, model_id, max(ts) AS last_ts FROM {sql.submissions(market)} GROUP BY ALL"
    for market in ("crypto", "stock")
)


def active_models(
    spark: SparkSession, data_dir: str, clock: datetime = AS_OF
) -> DataFrame:
    """Summarise each model's activity in both markets and label it active, inactive or excluded."""
    return union_across_markets(
        spark,
        data_dir,
        lambda tables: audits.model_activity(
            tables.submissions(), clock, tables.market
        ),
    )


ACTIVE_MODELS_SQL = " UNION ALL ".join(
    f"""
    SELECT '{market}' AS market, model_id, count(*) AS submissions, count(DISTINCT ts) AS snapshots,
           min(ts) AS first_ts, max(ts) AS last_ts,
           CASE WHEN starts_with(model_id, 'portfolio:') THEN 'excluded'
                WHEN max(ts) >= {sql.T} - INTERVAL {days} DAY THEN 'active' ELSE 'inactive' END AS status
    FROM {sql.submissions(market)} GROUP BY model_id"""
    for market, days in (("crypto", 1), ("stock", 7))
)


def symbol_universe(
    spark: SparkSession, data_dir: str, clock: datetime = AS_OF
) -> DataFrame:
    """Report which submitted symbols need prices and whether the market tables cover them."""
    return union_across_markets(
        spark,
        data_dir,
        lambda tables: audits.symbol_coverage(
            tables.submissions(), tables.bars(), clock, tables.market
        ),
    )


SYMBOL_UNIVERSE_SQL = " UNION ALL ".join(
    f"""
    SELECT '{market}' AS market, symbol, sum(abs(pos)) AS abs_pos, count(DISTINCT model_id) FILTER (pos <> 0) AS models,
           bool_or(pos <> 0 AND ts >= {sql.T} - INTERVAL {days} DAY) AS in_universe,
           (SELECT count(DISTINCT epoch_s) FROM {market}_bars bar
            WHERE bar.symbol = entry.symbol || '{quote}'
              AND epoch_s >= epoch({sql.T} - INTERVAL {days} DAY)) AS bar_times
    FROM {sql.entries(sql.submissions(market))} entry GROUP BY symbol"""
    for market, days, quote in (("crypto", 8, "USDT"), ("stock", 57, ""))
)


def submission_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the crypto targets that a model revised after first submitting them."""
    return audits.submission_revisions(Tables(spark, data_dir, CRYPTO).submissions())


SUBMISSION_REVISIONS_SQL = f"""
WITH targets AS (
    SELECT model_id, ts, count(*) AS versions, min(seq) AS first_seq, max(seq) AS last_seq,
           last({sql.finite_or_null("delay")} ORDER BY seq) AS last_delay
    FROM {_CRYPTO} GROUP BY ALL HAVING count(*) > 1),
changes AS (
    SELECT model_id, ts, symbol, abs(sum(CASE seq WHEN last_seq THEN pos WHEN first_seq THEN -pos END)) AS change
    FROM targets JOIN {sql.entries(_CRYPTO)} USING (model_id, ts) GROUP BY ALL)
SELECT model_id, ts, versions, first_seq, last_seq, count(*) AS changed_symbols, sum(change) AS abs_change, last_delay
FROM targets JOIN changes USING (model_id, ts) WHERE change > 0 GROUP BY ALL
"""


def executable_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the earliest time at which each crypto submission could have been traded."""
    return signals.executable_times(Tables(spark, data_dir, CRYPTO).submissions())


EXECUTABLE_TIME_SQL = f"""
SELECT *, row_number() OVER (PARTITION BY model_id, grid_ts ORDER BY exec_ts DESC, seq DESC) = 1 AS traded
FROM (SELECT seq, model_id, ts, {sql.EXECUTABLE_TIME} AS exec_ts, {sql.ceil_to_grid("exec_ts")} AS grid_ts
      FROM {_CRYPTO})
"""


def delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate daily percentiles of submission delay in both markets."""
    return union_across_markets(
        spark, data_dir, lambda tables: audits.delay_percentiles(tables.submissions())
    )
