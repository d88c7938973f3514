"""Step-by-step queries that derive positions, trades and returns from snapshots, for all models and the full history."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackrecord.functions.times import CLOCK_GRID
from trackrecord.markets import CRYPTO, STOCK
from trackrecord.operators import books, portfolios, resample, submissions
from trackrecord.operators.sessions import SESSION_CARRIES, carry_forward_snapshots
from trackrecord.plans.pricing import BucketedPricingTables
from trackrecord.queries import sql_terms as sql
from trackrecord.queries.defaults import AS_OF, build_stock_books, stock_submissions
from trackrecord.queries.market import session_returns
from trackrecord.sources.scratch import materialize
from trackrecord.sources.tables import Tables

_CARRIED_COLUMNS = ("model_id", "ts", "source_ts", "seq", "positions")

_STOCK_BOOKS = f"""
carried AS {sql.sessions(sql.snapshots("stock"))},
held AS (SELECT model_id, ts, kind, symbol, pos FROM {sql.explode_all_entries("carried")} WHERE pos <> 0),
legs AS (SELECT symbol, ts, ret, 'position' AS kind FROM {sql.LEG_RETURNS})"""


def resample_positions(
    spark: SparkSession, data_dir: str, clock: datetime = AS_OF
) -> DataFrame:
    """Forward-fill all crypto models' snapshots onto a clock-aligned 5-minute grid."""
    return resample.resample_positions(
        Tables(spark, data_dir, CRYPTO).submissions(), CLOCK_GRID, clock
    )


RESAMPLE_POSITIONS_SQL = f"""
WITH snapshots AS {sql.snapshots("crypto")},
cells AS (
    SELECT * FROM (SELECT DISTINCT model_id FROM snapshots),
                  {sql.grid(sql.ceil_to_grid("(SELECT min(ts) FROM snapshots)"))})
SELECT cells.model_id, cells.ts, symbol, pos, snapshots.ts AS source_ts
FROM cells ASOF JOIN snapshots USING (model_id, ts) JOIN {sql.explode_nonzero_entries("snapshots")} USING (seq)
"""


def carry_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Carry stock snapshots forward one step, from the open to the lunch break."""
    return carry_forward_snapshots(
        stock_submissions(spark, data_dir), SESSION_CARRIES[:1]
    ).select(*_CARRIED_COLUMNS)


CARRY_SNAPSHOT_SQL = f"""
WITH submitted AS (SELECT *, ts AS source_ts FROM {sql.snapshots("stock")})
SELECT {", ".join(_CARRIED_COLUMNS)} FROM {sql.carry_forward("submitted", 0, 150)}
"""


def session_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Carry stock snapshots forward from the open across the lunch break, unless the model submitted a new one."""
    return carry_forward_snapshots(stock_submissions(spark, data_dir)).select(
        *_CARRIED_COLUMNS
    )


SESSION_POSITIONS_SQL = (
    f"SELECT {', '.join(_CARRIED_COLUMNS)} FROM {sql.sessions(sql.snapshots('stock'))}"
)


def _get_benchmark_constituents(spark: SparkSession, data_dir: str) -> DataFrame:
    eligible_df = submissions.exclude_model_prefix(
        stock_submissions(spark, data_dir), STOCK.excluded_prefix
    )
    constituents_df = submissions.repartition_for_parsing(
        eligible_df.filter(F.col("model_id") != STOCK.benchmark)
    )
    return carry_forward_snapshots(submissions.parse_payloads(constituents_df))


_BENCHMARK_MEMBERS = f"""(
    SELECT * FROM {sql.sessions(sql.snapshots("stock"))}
    WHERE model_id <> 'pf-equal' AND model_id NOT LIKE 'portfolio:%')"""


def equal_weight_portfolio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the equal-weight stock benchmark over the full history, including models that later became inactive."""
    return portfolios.equal_weight_positions(
        _get_benchmark_constituents(spark, data_dir)
    )


EQUAL_WEIGHT_PORTFOLIO_SQL = f"""
WITH pool AS (SELECT *, count(*) OVER (PARTITION BY ts) AS models FROM {_BENCHMARK_MEMBERS})
SELECT ts, symbol, sum(pos) / models AS pos, count(*) AS holders, models
FROM {sql.explode_nonzero_entries("pool")} GROUP BY ts, symbol, models
"""


def append_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the non-zero entries of all stock models, with the benchmark appended as an additional model."""
    return books.Books.with_benchmark(
        materialize(_get_benchmark_constituents(spark, data_dir)), STOCK.benchmark
    ).entries


APPEND_BENCHMARK_SQL = f"""
SELECT model_id, ts, kind, symbol, pos FROM {sql.explode_all_entries(_BENCHMARK_MEMBERS)} WHERE pos <> 0
UNION ALL SELECT 'pf-equal', ts, 'position', symbol, pos FROM ({EQUAL_WEIGHT_PORTFOLIO_SQL}) WHERE pos <> 0
"""


def _materialize_stock_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(
        books.Books.of(
            submissions.snapshots(stock_submissions(spark, data_dir))
        ).entries
    )


def stock_portfolio_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stock portfolio's own positions and those inherited from its children (one-level look-through)."""
    return portfolios.split_own_and_inherited(
        _materialize_stock_entries(spark, data_dir)
    )


STOCK_PORTFOLIO_POSITIONS_SQL = f"""
WITH snapshots AS {sql.snapshots("stock")},
links AS {sql.explode_nonzero_entries("snapshots", "weights")},
held AS {sql.explode_nonzero_entries("snapshots")},
passed AS (
    SELECT links.model_id, links.ts, held.symbol, sum(links.pos * held.pos) AS pos
    FROM links JOIN held ON held.model_id = links.symbol AND held.ts = links.ts GROUP BY ALL)
SELECT model_id, ts, symbol, coalesce(direct.pos, 0) AS own, coalesce(passed.pos, 0) AS inherited,
       own + inherited AS pos
FROM (SELECT * FROM held SEMI JOIN links USING (model_id, ts)) direct FULL JOIN passed USING (model_id, ts, symbol)
"""


def portfolio_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stock snapshot's weights and positions, resolving nested portfolios up to five levels deep."""
    return portfolios.look_through(
        _materialize_stock_entries(spark, data_dir), CRYPTO.depth
    ).select(*books.ENTRY_COLUMNS)


PORTFOLIO_POSITIONS_SQL = f"""
WITH points AS (SELECT model_id, ts, kind, symbol, pos FROM {sql.explode_all_entries(sql.snapshots("stock"))} WHERE pos <> 0),
{sql.looked_through("points")}
SELECT * FROM points WHERE kind = 'weight' UNION ALL BY NAME SELECT *, 'position' AS kind FROM holdings
"""


def zero_fill_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stock model's series at all of its session times, filling entries missing from a snapshot with 0."""
    return books.zero_fill(build_stock_books(spark, data_dir))


ZERO_FILL_POSITIONS_SQL = f"""
WITH {_STOCK_BOOKS}
SELECT model_id, ts, kind, symbol, coalesce(pos, 0) AS pos
FROM carried JOIN (SELECT DISTINCT model_id, kind, symbol FROM held) USING (model_id)
LEFT JOIN held USING (model_id, ts, kind, symbol)
"""


def position_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build position store rows, including trades, for the full history of every stock model."""
    return books.build_position_rows(build_stock_books(spark, data_dir))


_CHANGE = "coalesce(pos - lag(pos) OVER (PARTITION BY model_id, kind, symbol ORDER BY ts), 0) AS pos_diff"

POSITION_ROWS_SQL = f"SELECT *, {_CHANGE} FROM ({ZERO_FILL_POSITIONS_SQL})"


def position_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored stock positions, with trades recomputed from the rows still in the store."""
    return books.with_position_diff(
        Tables(spark, data_dir, STOCK).positions().drop("pos_diff")
    )


POSITION_DIFF_SQL = f"SELECT * EXCLUDE (pos_diff), {_CHANGE} FROM {sql.STOCK_POSITIONS}"


def trim_warmup(
    spark: SparkSession, data_dir: str, clock: datetime = AS_OF
) -> DataFrame:
    """Return the stock trades in a run's window. Filtering after differencing keeps the first trade correct."""
    positions_df = Tables(spark, data_dir, STOCK).positions().drop("pos_diff")
    return books.trades_since(positions_df, STOCK.window(clock).update_from)


TRIM_WARMUP_SQL = f"{POSITION_DIFF_SQL} QUALIFY ts >= {sql.T} - INTERVAL 56 DAY"


def model_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the return of each stock snapshot whose timestamp has market returns, using 0 for flat snapshots."""
    stock_books = build_stock_books(spark, data_dir)
    pricing_tables = BucketedPricingTables(spark).store(
        positions=stock_books.entries, prices=session_returns(spark, data_dir)
    )
    return pricing_tables.model_returns(stock_books.times)


MODEL_RETURNS_SQL = f"""
WITH {_STOCK_BOOKS}
SELECT model_id, ts, coalesce(sum(pos * ret), 0) AS ret
FROM carried LEFT JOIN held USING (model_id, ts) LEFT JOIN legs USING (kind, symbol, ts)
WHERE ts IN (SELECT ts FROM legs) GROUP BY ALL
"""


def complete_model_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Densify stock model returns to every combination of model and observed timestamp, filling gaps with 0."""
    returns_df = materialize(model_returns(spark, data_dir))
    return books.fill_missing_returns(returns_df, returns_df, returns_df)


COMPLETE_MODEL_RETURNS_SQL = f"""
WITH returns AS ({MODEL_RETURNS_SQL})
SELECT model_id, ts, coalesce(ret, 0) AS ret
FROM (SELECT * FROM (SELECT DISTINCT model_id FROM returns), (SELECT DISTINCT ts FROM returns))
LEFT JOIN returns USING (model_id, ts)
"""
