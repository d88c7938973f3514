"""Ingestion, overwrite, maintenance and export queries for stored tables."""

import logging
from dataclasses import astuple
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackrecord.functions.times import timestamp_lit
from trackrecord.markets import CRYPTO, STOCK, Market
from trackrecord.operators.books import count_position_rows, build_position_rows
from trackrecord.operators.keyed import union_all
from trackrecord.plans import ingest, retention, upkeep
from trackrecord.plans.export import ReturnSheets, export_returns
from trackrecord.queries import sql_terms as sql
from trackrecord.queries.defaults import AS_OF, union_across_markets, build_stock_books
from trackrecord.queries.positions import (
    MODEL_RETURNS_SQL,
    POSITION_ROWS_SQL,
    model_returns,
)
from trackrecord.session import run_concurrently, create_literal_df
from trackrecord.sources.replay import arrival_loads
from trackrecord.sources.scratch import new_scratch_path, materialize_as_parquet
from trackrecord.sources.store import Store, position_store, return_store
from trackrecord.sources.tables import Tables

log = logging.getLogger(__name__)

LOADS = 3

# Stores that retain their full history. The crypto job retains only a week of positions.
GROWING_STORES = (
    (CRYPTO, "return_store"),
    (STOCK, "return_store"),
    (STOCK, "position_store"),
)

_COMMON_COLUMNS = {
    "position_store": "kind, symbol, ts, periods, pos AS value, pos_diff, traded",
    "return_store": (
        "'return' AS kind, '' AS symbol, ts, periods, ret AS value, double(NULL) AS pos_diff, double(NULL) AS traded"
    ),
}


def ingest_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate both markets' submissions, store deduplicated, typed snapshots, and quarantine invalid rows."""
    output_dir = new_scratch_path(spark, "ingest")

    def ingest_market(tables: Tables) -> DataFrame:
        snapshot_store = ingest.snapshot_store(
            spark, f"{output_dir}/{tables.market.name}/snapshots", tables.market
        )
        quarantine_store = ingest.quarantine_store(
            spark, f"{output_dir}/{tables.market.name}/quarantine"
        )
        return ingest.ingest_submissions(
            tables.submissions(), snapshot_store, quarantine_store
        )

    return union_across_markets(spark, data_dir, ingest_market)


def _ingestion_status_sql(market: str) -> str:
    table_name = f"{market}_submissions"
    invalid_payload_flags = [
        f"CAST({column} IS NOT NULL AND coalesce({sql.json_type(column)}, '') NOT IN ('OBJECT', 'NULL') AS INTEGER)"
        for column in ("positions", "weights")
    ]
    return f"""
    SELECT '{market}' AS market, seq,
           CASE WHEN model_id IS NULL OR ts IS NULL THEN 'keyless'
                WHEN seq < max(seq) OVER (PARTITION BY model_id, ts) THEN 'superseded' ELSE 'accepted' END AS status,
           CAST(coalesce(numbers, 0) AS INTEGER) AS entries, CAST(coalesce(others, 0) AS INTEGER) AS dropped_members,
           {" + ".join(invalid_payload_flags)} AS bad_payloads
    FROM {table_name} LEFT JOIN (
        SELECT seq, count(pos) AS numbers, count(*) - count(pos) AS others
        FROM ({sql.explode_payload(table_name, "positions")} UNION ALL {sql.explode_payload(table_name, "weights")}) GROUP BY seq) USING (seq)"""


INGEST_SUBMISSIONS_SQL = (
    f"{_ingestion_status_sql('crypto')} UNION ALL {_ingestion_status_sql('stock')}"
)


def merge_bar_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the raw 5-minute bars into a clean table in batches, keeping the latest version of each bar."""
    store = ingest.bar_store(spark, new_scratch_path(spark, "bars"), CRYPTO)
    for batch_df in arrival_loads(Tables(spark, data_dir, CRYPTO).bars(), LOADS):
        ingest.merge_bars(store, batch_df)
    return store.read()


MERGE_BAR_CORRECTIONS_SQL = f"SELECT * EXCLUDE (complete) FROM {sql.bars('crypto')}"


def _append_in_batches(store: Store, rows: DataFrame) -> None:
    for batch_index in range(LOADS):
        batch_df = rows.filter(
            F.pmod(F.xxhash64("model_id", "ts"), F.lit(LOADS)) == batch_index
        )
        store.append(batch_df.repartition("model_id", "ts"))


def compact_position_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the crypto positions in batches, compact the small files, and report totals per date."""
    store = position_store(spark, new_scratch_path(spark, "positions"), CRYPTO)
    _append_in_batches(store, Tables(spark, data_dir, CRYPTO).positions())
    file_stats_df = upkeep.compact(store)
    report_df = (
        upkeep.position_totals(store)
        .join(file_stats_df, "partition")
        .withColumnRenamed("partition", "trade_date")
    )
    return report_df.withColumn("trade_date", F.to_date("trade_date"))


def compact_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the stock positions in batches, compact the small files, and read the rows back."""
    store = position_store(spark, new_scratch_path(spark, "positions"), STOCK)
    _append_in_batches(store, Tables(spark, data_dir, STOCK).positions())
    upkeep.compact(store)
    return store.read()


COMPACT_TABLE_SQL = f"SELECT * FROM {sql.STOCK_POSITIONS}"


def cluster_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the crypto returns partitioned by date, clustered by model and sorted by time, then read them back."""
    store = return_store(spark, new_scratch_path(spark, "returns"), CRYPTO)
    store.overwrite(
        Tables(spark, data_dir, CRYPTO).returns().withColumn("run_ts", F.lit(None))
    )
    return store.read().drop("run_ts")


CLUSTER_TABLE_SQL = f"SELECT * FROM {sql.CRYPTO_RETURNS}"


def overwrite_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the entire stock position store with rows rebuilt from all submissions."""
    store = position_store(spark, new_scratch_path(spark, "positions"), STOCK)
    store.append(Tables(spark, data_dir, STOCK).positions())
    stock_books = build_stock_books(spark, data_dir)
    store.overwrite(
        build_position_rows(stock_books), size=count_position_rows(stock_books)
    )
    return store.read()


OVERWRITE_TABLE_SQL = POSITION_ROWS_SQL


def replace_time_range(
    spark: SparkSession, data_dir: str, clock: datetime = AS_OF
) -> DataFrame:
    """Replace the stock return store's trailing window with the returns of all models, active or not."""
    store = return_store(spark, new_scratch_path(spark, "returns"), STOCK)
    store.append(
        Tables(spark, data_dir, STOCK).returns().withColumn("run_ts", F.lit(None))
    )
    window = STOCK.window(clock)
    store.replace_from(
        window.update_from,
        model_returns(spark, data_dir).withColumn(
            "run_ts", timestamp_lit(window.as_of)
        ),
    )
    return store.read()


REPLACE_TIME_RANGE_SQL = f"""
SELECT *, CAST(NULL AS TIMESTAMP) AS run_ts FROM {sql.STOCK_RETURNS} WHERE ts < {sql.T} - INTERVAL 56 DAY
UNION ALL SELECT *, {sql.T} FROM ({MODEL_RETURNS_SQL}) WHERE ts >= {sql.T} - INTERVAL 56 DAY
"""


def store_retention(
    spark: SparkSession, data_dir: str, clock: datetime = AS_OF
) -> DataFrame:
    """Copy the growing stores, downsample their finalized history to daily rows, and read them through their views.

    Each store's row and byte counts before and after are written to a table in the shared directory. Its path is logged.
    """

    def downsample_copy(market: Market, table: str) -> tuple[tuple, DataFrame]:
        (store, view), store_name = (
            Tables(spark, data_dir, market).copy_with_view(table, "thinned"),
            f"{market.name}_{table}",
        )
        size_stats = astuple(retention.downsample_store(store, market, clock))[1:]
        return (store_name, *size_stats), spark.sql(
            f"SELECT '{store_name}' AS store, model_id, {_COMMON_COLUMNS[table]} FROM {view}"
        )

    size_stats, downsampled_dfs = zip(
        *run_concurrently(
            spark,
            *(partial(downsample_copy, *store_spec) for store_spec in GROWING_STORES),
        )
    )
    report_schema = "store string, rows_before long, rows_after long, bytes_before long, bytes_after long"
    report_path = new_scratch_path(spark, "retention-report")
    materialize_as_parquet(
        create_literal_df(spark, size_stats, report_schema), report_path
    )
    log.info(
        "The stores' sizes before and after thinning are in %s: %s",
        report_path,
        size_stats,
    )
    return union_all(downsampled_dfs)


def _downsampled_sql(market: Market, table: str) -> str:
    is_finalized = f"CAST(ts AS DATE) + INTERVAL 1 DAY <= {sql.T} - INTERVAL {market.restated.days} DAY"
    series_columns = "kind, symbol"
    aggregates = "arg_max(pos, ts), sum(pos_diff), sum(abs(pos_diff))"
    if table == "return_store":
        series_columns = "'return' AS kind, '' AS symbol"
        aggregates = "product(1 + ret) - 1, NULL::DOUBLE, NULL::DOUBLE"
    return f"""
    SELECT '{market.name}_{table}', model_id, {series_columns}, max(ts), count(*), {aggregates}
    FROM {sql.table(f"{market.name}_{table}")}
    GROUP BY model_id, kind, symbol, if({is_finalized}, date_trunc('day', ts), ts)"""


STORE_RETENTION_SQL = f"""
SELECT * FROM ({" UNION ALL ".join(_downsampled_sql(*store_spec) for store_spec in GROWING_STORES)})
    AS thinned(store, model_id, kind, symbol, ts, periods, value, pos_diff, traded)
"""


def _export_return_sheets(spark: SparkSession, data_dir: str) -> ReturnSheets:
    return export_returns(
        Tables(spark, data_dir, STOCK).returns(), new_scratch_path(spark, "sheets")
    )


def return_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the stock returns as time-by-model sheets of 100 models each, validated by unpivoting them."""
    return _export_return_sheets(spark, data_dir).filled()


RETURN_MATRIX_SQL = f"""
WITH returns AS {sql.STOCK_RETURNS},
models AS (
    SELECT model_id, CAST((row_number() OVER (ORDER BY model_id) - 1) // 100 AS INTEGER) AS sheet
    FROM (SELECT DISTINCT model_id FROM returns))
SELECT sheet, ts, min(model_id) AS first_model, max(model_id) AS last_model,
       CAST(count(ret) AS INTEGER) AS present, list(coalesce(ret, 0) ORDER BY model_id) AS rets
FROM (SELECT * FROM models, (SELECT DISTINCT ts FROM returns)) LEFT JOIN returns USING (model_id, ts) GROUP BY ALL
"""


def return_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the stock returns as sheets, then unpivot the written sheets back to long format."""
    return _export_return_sheets(spark, data_dir).melt()


RETURN_ROWS_SQL = f"SELECT * FROM {sql.STOCK_RETURNS}"
