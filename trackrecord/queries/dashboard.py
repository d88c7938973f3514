"""Dashboard panel queries with preset models and ranges. Use ``Dashboard`` for any market or unbounded ranges."""

from datetime import datetime, timezone
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from trackrecord.markets import CRYPTO, STOCK
from trackrecord.plans.upkeep import lay_out
from trackrecord.queries import sql_terms as sql
from trackrecord.queries.defaults import RANGE_END, RANGE_START
from trackrecord.reports import dashboard
from trackrecord.session import run_concurrently
from trackrecord.sources.tables import STORE_FACTORIES, Tables

PORTFOLIO = "pf-house"
MODEL = "pulse-main"
STOCK_RANGE_START = datetime(2024, 1, 24, tzinfo=timezone.utc)

_IN_RANGE = (
    f"ts BETWEEN TIMESTAMP '{RANGE_START:%F %T}' AND TIMESTAMP '{RANGE_END:%F %T}'"
)


def cumulative_returns(
    spark: SparkSession,
    data_dir: str,
    start: datetime = RANGE_START,
    end: datetime = RANGE_END,
) -> DataFrame:
    """Compute the equity curve of every model and portfolio over a time range."""
    return dashboard.cumulative_returns(
        Tables(spark, data_dir, CRYPTO).returns(start, end), start, end
    )


CUMULATIVE_RETURNS_SQL = f"""
SELECT ts, model_id, product(1 + ret) OVER (PARTITION BY model_id ORDER BY ts) AS cum_ret
FROM {sql.CRYPTO_RETURNS} WHERE {_IN_RANGE} ORDER BY ts
"""


def model_turnover(
    spark: SparkSession,
    data_dir: str,
    start: datetime = RANGE_START,
    end: datetime = RANGE_END,
) -> DataFrame:
    """Compute each model's cumulative turnover over a time range."""
    return dashboard.model_turnover(
        Tables(spark, data_dir, CRYPTO).positions(start, end), start, end
    )


MODEL_TURNOVER_SQL = f"""
SELECT ts, model_id, kind, symbol, sum(abs(pos_diff)) OVER (PARTITION BY model_id ORDER BY ts) AS cum_vol
FROM {sql.CRYPTO_POSITIONS} WHERE {_IN_RANGE} ORDER BY ts
"""


def model_positions(
    spark: SparkSession,
    data_dir: str,
    model_id: str = PORTFOLIO,
    start: datetime = RANGE_START,
    end: datetime = RANGE_END,
) -> DataFrame:
    """Return one model's positions and weights over a time range."""
    return dashboard.model_positions(
        Tables(spark, data_dir, CRYPTO).positions(start, end), model_id, start, end
    )


MODEL_POSITIONS_SQL = f"""
SELECT ts, kind, symbol, pos
FROM {sql.CRYPTO_POSITIONS} WHERE model_id = '{PORTFOLIO}' AND {_IN_RANGE} ORDER BY ts
"""


def symbol_turnover(
    spark: SparkSession,
    data_dir: str,
    model_id: str = PORTFOLIO,
    start: datetime = RANGE_START,
    end: datetime = RANGE_END,
) -> DataFrame:
    """Compute one model's cumulative turnover per symbol."""
    return dashboard.symbol_turnover(
        Tables(spark, data_dir, CRYPTO).positions(start, end), model_id, start, end
    )


SYMBOL_TURNOVER_SQL = f"""
SELECT ts, kind, symbol, sum(abs(pos_diff)) OVER (PARTITION BY symbol ORDER BY ts) AS cum_vol
FROM {sql.CRYPTO_POSITIONS} WHERE model_id = '{PORTFOLIO}' AND {_IN_RANGE} ORDER BY ts
"""


def raw_submissions(
    spark: SparkSession, data_dir: str, model_id: str = MODEL
) -> DataFrame:
    """Return all of one model's submissions, exactly as received."""
    return dashboard.raw_submissions(
        Tables(spark, data_dir, CRYPTO).submissions(), model_id
    )


RAW_SUBMISSIONS_SQL = f"""
SELECT seq, ts, positions FROM {sql.table("crypto_submissions")} WHERE model_id = '{MODEL}' ORDER BY ts NULLS LAST
"""


def list_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sorted IDs of all models in the position store, for the model picker."""
    return dashboard.list_models(Tables(spark, data_dir, CRYPTO).positions())


LIST_MODELS_SQL = (
    "SELECT DISTINCT model_id FROM crypto_position_store ORDER BY model_id"
)


def stock_dashboard(
    spark: SparkSession,
    data_dir: str,
    model_id: str | None = None,
    start: datetime | None = STOCK_RANGE_START,
    end: datetime | None = None,
) -> DataFrame:
    """Build all six stock panels, reading through partitioned views of the stores as a SQL client would."""
    tables = Tables(spark, data_dir, STOCK)

    def build_partitioned_view(table: str) -> DataFrame:
        store, view = tables.copy_with_view(table, "dashboard")
        lay_out(store)
        return spark.table(view)

    views = run_concurrently(
        spark, *(partial(build_partitioned_view, table) for table in STORE_FACTORIES)
    )
    return dashboard.Dashboard(
        *views, tables.submissions(), model_id, start, end
    ).all_panels()


STOCK_DASHBOARD_SQL = f"""
WITH held AS (SELECT * FROM {sql.STOCK_POSITIONS} WHERE ts >= TIMESTAMP '{STOCK_RANGE_START:%F %T}'),
chosen AS (SELECT min(model_id) AS model_id FROM stock_position_store),
panels AS (
    SELECT DISTINCT 'models' AS panel, model_id FROM stock_position_store
    UNION ALL BY NAME SELECT 'returns' AS panel, *, product(1 + ret) OVER (PARTITION BY model_id ORDER BY ts) AS value
    FROM {sql.STOCK_RETURNS} WHERE ts >= TIMESTAMP '{STOCK_RANGE_START:%F %T}'
    UNION ALL BY NAME SELECT 'volumes' AS panel, *, sum(abs(pos_diff)) OVER (PARTITION BY model_id ORDER BY ts) AS value
    FROM held
    UNION ALL BY NAME SELECT 'positions' AS panel, *, pos AS value FROM held JOIN chosen USING (model_id)
    UNION ALL BY NAME
    SELECT 'symbol_volumes' AS panel, *, sum(abs(pos_diff)) OVER (PARTITION BY symbol ORDER BY ts) AS value
    FROM held JOIN chosen USING (model_id)
    UNION ALL BY NAME SELECT 'raw' AS panel, * FROM {sql.table("stock_submissions")} JOIN chosen USING (model_id))
SELECT panel, model_id, ts, kind, symbol, seq, value, positions FROM panels
"""
