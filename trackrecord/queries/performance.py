"""Performance metrics, rankings and comparisons of stored returns."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackrecord.learning import overfitting
from trackrecord.markets import CRYPTO, STOCK
from trackrecord.operators.bars import deduplicate_bars
from trackrecord.queries import sql_terms as sql
from trackrecord.queries.defaults import union_across_markets
from trackrecord.reports import capacity, performance, pooling
from trackrecord.sources.tables import Tables


def _ranked_growth_sql(period: str) -> str:
    return f"""(
    SELECT *, row_number() OVER (PARTITION BY start ORDER BY round(growth, 12) DESC, model_id) AS place,
           count(*) OVER (PARTITION BY start) AS field
    FROM (SELECT model_id, CAST(date_trunc('{period}', ts) AS DATE) AS start, product(1 + ret) AS growth
          FROM {sql.STOCK_RETURNS} GROUP BY ALL))"""


def period_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compound each stock model's returns by day, week and month."""
    return performance.period_returns(Tables(spark, data_dir, STOCK).returns())


PERIOD_RETURNS_SQL = f"""
SELECT model_id, period_kind, CAST(date_trunc(period_kind, ts) AS DATE) AS period_start,
       count(*) AS periods, product(1 + ret) AS growth
FROM {sql.STOCK_RETURNS}, (VALUES ('day'), ('week'), ('month')) kinds(period_kind) GROUP BY ALL
"""


def performance_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute growth, volatility, Sharpe ratio, hit rate and maximum drawdown per model in both markets."""
    return union_across_markets(
        spark,
        data_dir,
        lambda tables: performance.performance_summary(
            tables.returns(), tables.market.periods_per_year
        ),
    )


PERFORMANCE_SUMMARY_SQL = " UNION ALL ".join(
    f"""
    SELECT '{market}' AS market, model_id, count(*) AS periods, product(1 + ret) AS growth, avg(ret) AS mean_ret,
           {sql.sample_std("ret")} AS volatility, mean_ret / nullif(volatility, 0) * sqrt({periods}) AS sharpe,
           avg(CAST(ret > 0 AS DOUBLE)) FILTER (ret <> 0) AS hit_rate, max(drawdown) AS max_drawdown
    FROM {sql.equity_curves(returns)} GROUP BY model_id"""
    for market, returns, periods in (
        ("crypto", sql.CRYPTO_RETURNS, 105120),
        ("stock", sql.STOCK_RETURNS, 1000),
    )
)


def weekly_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each week's top ten stock models with their rank in the previous week."""
    return performance.weekly_leaderboard(Tables(spark, data_dir, STOCK).returns())


WEEKLY_LEADERBOARD_SQL = f"""
WITH weeks AS {_ranked_growth_sql("week")}
SELECT this.start AS week_start, CAST(this.place AS INTEGER) AS place, this.model_id, this.growth,
       CAST(earlier.place AS INTEGER) AS previous_place
FROM weeks this LEFT JOIN weeks earlier ON earlier.model_id = this.model_id AND earlier.start = this.start - 7
WHERE this.place <= 10
"""


def performance_persistence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stock models' month-to-month transitions between performance quintiles."""
    return performance.performance_persistence(Tables(spark, data_dir, STOCK).returns())


PERFORMANCE_PERSISTENCE_SQL = f"""
WITH months AS (SELECT *, CAST(1 + 5 * (place - 1) // field AS INTEGER) AS fifth FROM {_ranked_growth_sql("month")})
SELECT this.start AS month_start, this.fifth AS from_fifth, coalesce(later.fifth, 0) AS to_fifth,
       count(*) AS models, avg(later.growth) AS next_growth
FROM months this
LEFT JOIN months later ON later.model_id = this.model_id AND later.start = this.start + INTERVAL 1 MONTH
WHERE this.start < (SELECT max(start) FROM months) GROUP BY ALL
"""


def benchmark_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stock model's alpha, beta, correlation and tracking error against the equal-weight benchmark."""
    return performance.benchmark_comparison(
        Tables(spark, data_dir, STOCK).returns(), STOCK.benchmark
    )


BENCHMARK_COMPARISON_SQL = f"""
SELECT model_id, count(*) AS periods,
       CASE WHEN min(market) < max(market) THEN regr_intercept(ret, market) END AS alpha,
       CASE WHEN min(market) < max(market) THEN regr_slope(ret, market) END AS beta,
       {sql.correlation("ret", "market")} AS correlation,
       avg(ret - market) AS mean_excess, {sql.sample_std("ret - market")} AS tracking_error
FROM stock_return_store JOIN (SELECT ts, ret AS market FROM stock_return_store WHERE model_id = 'pf-equal') USING (ts)
WHERE model_id <> 'pf-equal' GROUP BY model_id
"""


def leader_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations among the top 50 stock models, for building a diversified portfolio."""
    return performance.leader_correlations(Tables(spark, data_dir, STOCK).returns())


LEADER_CORRELATIONS_SQL = f"""
WITH leaders AS MATERIALIZED (
    SELECT model_id FROM stock_return_store GROUP BY model_id HAVING count(*) >= 30 AND min(ret) < max(ret)
    ORDER BY round(avg(ret) / stddev_samp(ret), 12) DESC, model_id LIMIT 50),
led AS (SELECT * FROM stock_return_store SEMI JOIN leaders USING (model_id))
SELECT model_a, model_b, count(x) AS periods, {sql.correlation("x", "y")} AS correlation
FROM (SELECT a.model_id AS model_a, b.model_id AS model_b FROM leaders a JOIN leaders b ON a.model_id < b.model_id)
LEFT JOIN (SELECT a.model_id AS model_a, b.model_id AS model_b, a.ret AS x, b.ret AS y FROM led a JOIN led b USING (ts))
USING (model_a, model_b) GROUP BY ALL
"""


def session_leg_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each stock model's returns by session leg: morning, lunch break, afternoon and overnight."""
    return performance.session_leg_returns(Tables(spark, data_dir, STOCK).returns())


SESSION_LEG_RETURNS_SQL = f"""
SELECT model_id,
       CASE CAST(ts AS TIME) WHEN TIME '00:00:00' THEN 'morning' WHEN TIME '02:30:00' THEN 'lunch'
            WHEN TIME '03:30:00' THEN 'afternoon' WHEN TIME '06:00:00' THEN 'overnight' ELSE 'other' END AS leg,
       count(*) AS periods, count(*) FILTER (ret <> 0) AS exposed, avg(ret) AS mean_ret, product(1 + ret) AS growth
FROM {sql.STOCK_RETURNS} GROUP BY ALL
"""


def net_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily crypto model returns net of trading costs, and each day's break-even fee."""
    tables = Tables(spark, data_dir, CRYPTO)
    return performance.net_returns(tables.positions(), tables.returns())


NET_RETURNS_SQL = f"""
WITH held AS (SELECT *, CAST(ts AS DATE) AS trade_date FROM {sql.CRYPTO_POSITIONS} WHERE kind = 'position')
SELECT model_id, trade_date, turnover, coalesce(earned, 0) AS gross_ret, gross_ret - 0.0005 * turnover AS net_ret,
       gross_ret / nullif(turnover, 0) AS breakeven_fee
FROM (SELECT model_id, trade_date, sum(abs(pos_diff)) AS turnover FROM held GROUP BY ALL)
LEFT JOIN (SELECT model_id, CAST(ts AS DATE) AS trade_date, sum(ret) AS earned
           FROM {sql.CRYPTO_RETURNS} SEMI JOIN held USING (model_id, ts) GROUP BY ALL) USING (model_id, trade_date)
"""


def capacity_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each crypto model at three capital levels, with fills capped at 10% of each bar's volume."""
    tables = Tables(spark, data_dir, CRYPTO)
    return capacity.capacity_backtest(
        tables.positions(), deduplicate_bars(tables.bars()), CRYPTO.quote
    )


_HOLDING = "greatest(least(step[1], state[1] + step[2]), state[1] - step[2])"

CAPACITY_BACKTEST_SQL = f"""
WITH paths AS (
    SELECT model_id, capital,
           list([pos, coalesce(0.1 * cl * volume / capital, 0), coalesce(ret, 0)] ORDER BY ts) AS path
    FROM (SELECT * REPLACE (symbol || 'USDT' AS symbol) FROM {sql.CRYPTO_POSITIONS} WHERE kind = 'position')
    LEFT JOIN (SELECT * FROM {sql.bars("crypto")} WHERE complete AND cl > 0 AND volume > 0) USING (symbol, ts)
    LEFT JOIN {sql.PAIR_RETURNS} USING (symbol, ts), (SELECT unnest({list(capacity.CAPITAL_LEVELS)})::BIGINT AS capital)
    GROUP BY model_id, symbol, capital),
replayed AS (
    SELECT model_id, capital, list_reduce(list_prepend([0, 0, 0, 0, 0]::DOUBLE[], path), lambda state, step: [
        {_HOLDING}, state[2] + step[1] * step[3], state[3] + {_HOLDING} * step[3],
        state[4] + abs({_HOLDING} - state[1]), state[5] + abs(step[1] - {_HOLDING})]) AS sums
    FROM paths)
SELECT model_id, capital, sum(sums[2]) AS target_ret, sum(sums[3]) AS filled_ret, sum(sums[4]) AS traded,
       sum(sums[5]) AS unfilled
FROM replayed GROUP BY ALL
"""


def _read_stock_model_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        Tables(spark, data_dir, STOCK)
        .returns()
        .filter(F.col("model_id") != STOCK.benchmark)
    )


_STOCK_MODELS = f"""
returns AS (SELECT * FROM {sql.STOCK_RETURNS} WHERE model_id <> 'pf-equal'),
cells AS (
    SELECT * FROM (SELECT * FROM (SELECT DISTINCT model_id FROM returns), (SELECT DISTINCT ts FROM returns))
    LEFT JOIN returns USING (model_id, ts))"""


def marginal_contribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the equal-weight pool's Sharpe ratio with and without each stock model, and the return it adds."""
    return pooling.marginal_contribution(_read_stock_model_returns(spark, data_dir))


MARGINAL_CONTRIBUTION_SQL = f"""
WITH {_STOCK_MODELS},
series AS (
    SELECT *, avg(ret) OVER (PARTITION BY ts) AS pooled, coalesce(avg(ret) OVER (
        PARTITION BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW), 0) AS rest
    FROM cells)
SELECT model_id, count(ret) AS periods, avg(pooled) / nullif({sql.sample_std("pooled")}, 0) AS pool_sharpe,
       avg(rest) / nullif({sql.sample_std("rest")}, 0) AS sharpe_without, sum(pooled - rest) AS ret_added
FROM series GROUP BY ALL
"""


def selection_overfitting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best in-sample stock model and its out-of-sample rank for every 50/50 split of 12 time blocks."""
    return overfitting.selection_overfitting(_read_stock_model_returns(spark, data_dir))


SELECTION_OVERFITTING_SQL = f"""
WITH {_STOCK_MODELS},
blocks AS (
    SELECT ts, 12 * (row_number() OVER (ORDER BY ts) - 1) // count(*) OVER () AS block
    FROM (SELECT DISTINCT ts FROM returns) QUALIFY count(*) OVER () >= 12),
halves AS (
    SELECT split_id::INTEGER AS split_id, ts FROM range(4096) splits(split_id), blocks
    WHERE bit_count(split_id) = 6 AND (split_id >> block) & 1 = 1),
scores AS MATERIALIZED (
    SELECT split_id, model_id,
           coalesce(avg(coalesce(ret, 0)) / nullif({sql.sample_std("coalesce(ret, 0)")}, 0), 0) AS score
    FROM cells JOIN halves USING (ts) GROUP BY ALL),
both_halves AS (
    SELECT train.split_id, train.model_id, train.score AS train_sharpe, test.score AS test_sharpe
    FROM scores train JOIN scores test ON test.split_id = 4095 - train.split_id AND test.model_id = train.model_id),
winners AS (
    SELECT * FROM (FROM both_halves QUALIFY train_sharpe >= max(train_sharpe) OVER (PARTITION BY split_id) - 1e-9)
    QUALIFY model_id = min(model_id) OVER (PARTITION BY split_id))
SELECT winners.*, 1 + count(*) FILTER (other.test_sharpe > winners.test_sharpe + 1e-9) AS test_rank,
       avg((test_rank > (count(*) + 1) / 2)::DOUBLE) OVER () AS overfit_share
FROM winners JOIN both_halves other USING (split_id)
GROUP BY winners.split_id, winners.model_id, winners.train_sharpe, winners.test_sharpe
"""
