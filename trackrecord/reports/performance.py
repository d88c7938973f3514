"""Model performance reports: summary metrics, rankings and comparisons of stored returns."""

import math
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackrecord.functions.numbers import (
    correlation,
    compound_growth,
    sample_std,
    sum_or_zero,
    is_non_constant,
)
from trackrecord.functions.times import (
    explode_calendar_periods,
    to_micros,
    period_start,
    time_of_day,
    utc_date,
)
from trackrecord.operators.bars import LEG_STARTS
from trackrecord.operators.equity import RETURN_BUCKET, with_equity
from trackrecord.operators.joins import join_lookup
from trackrecord.operators.keyed import with_rank
from trackrecord.operators.series import paired_returns, select_top_models
from trackrecord.operators.timeline import build_adaptive_buckets
from trackrecord.schemas import POSITION
from trackrecord.session import create_literal_df
from trackrecord.sources.scratch import materialize


def period_returns(returns: DataFrame) -> DataFrame:
    """Compute each model's growth per UTC day, week and month. Weeks and months compound the daily values."""
    daily = returns.groupBy("model_id", utc_date("ts").alias("day"))
    daily = daily.agg(F.count("*").alias("periods"), compound_growth().alias("growth"))
    by_period = daily.select("*", explode_calendar_periods("day")).groupBy(
        "model_id", "period_kind", "period_start"
    )
    return by_period.agg(
        F.sum("periods").alias("periods"), F.product("growth").alias("growth")
    )


def performance_summary(returns: DataFrame, periods_per_year: int) -> DataFrame:
    """Summarise each model's growth, volatility, annualised Sharpe ratio, hit rate and maximum drawdown."""
    ret = F.col("ret")
    return (
        with_equity(
            returns, bucket=build_adaptive_buckets(returns, ["model_id"], RETURN_BUCKET)
        )
        .groupBy("model_id")
        .agg(
            F.count("*").alias("periods"),
            F.max_by("equity", "ts").alias("growth"),
            F.avg(ret).alias("mean_ret"),
            sample_std(ret).alias("volatility"),
            (
                F.try_divide(F.avg(ret), sample_std(ret)) * math.sqrt(periods_per_year)
            ).alias("sharpe"),
            F.try_divide(F.count_if(ret > 0), F.count_if(ret != 0)).alias("hit_rate"),
            F.max("drawdown").alias("max_drawdown"),
        )
    )


def weekly_leaderboard(returns: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each week's ``top_n`` models by growth, with their rank among all models in the previous week."""
    ranked = _rank_by_growth(returns, "week").select(
        F.col("start").alias("week_start"),
        (F.col("rank") + 1).cast("int").alias("place"),
        "model_id",
        "growth",
    )
    previous_ranks = ranked.selectExpr(
        "date_add(week_start, 7) AS week_start", "model_id", "place AS previous_place"
    )
    top_models = ranked.filter(F.col("place") <= top_n).join(
        previous_ranks, ["week_start", "model_id"], "left"
    )
    return top_models.select(*ranked.columns, "previous_place")


def performance_persistence(returns: DataFrame) -> DataFrame:
    """Count month-over-month transitions between growth quintiles. Quintile 1 is the best; 0 means absent."""
    quintile = (1 + F.expr("5 * rank DIV group_size")).cast("int")
    monthly = _rank_by_growth(returns, "month").select(
        "model_id", "start", "growth", quintile.alias("fifth")
    )
    (last_month,) = monthly.agg(F.max("start")).first()
    current_month = monthly.filter(F.col("start") < F.lit(last_month)).selectExpr(
        "model_id", "start AS month_start", "fifth AS from_fifth"
    )
    next_month = monthly.selectExpr(
        "model_id",
        "add_months(start, -1) AS month_start",
        "fifth AS to_fifth",
        "growth",
    )
    transitions = current_month.join(
        next_month, ["model_id", "month_start"], "left"
    ).fillna(0, "to_fifth")
    return transitions.groupBy("month_start", "from_fifth", "to_fifth").agg(
        F.count("*").alias("models"), F.avg("growth").alias("next_growth")
    )


def benchmark_comparison(returns: DataFrame, benchmark: str) -> DataFrame:
    """Compute alpha, beta, correlation and tracking error against the ``benchmark`` model over shared timestamps."""
    is_benchmark = F.col("model_id") == benchmark
    ret, benchmark_ret = F.col("ret"), F.col("market")
    benchmark_returns = returns.filter(is_benchmark).select("ts", ret.alias("market"))
    paired = join_lookup(returns.filter(~is_benchmark), benchmark_returns, ["ts"])
    beta = F.when(
        is_non_constant(benchmark_ret),
        F.try_divide(F.covar_pop(ret, benchmark_ret), F.var_pop(benchmark_ret)),
    )
    return paired.groupBy("model_id").agg(
        F.count("*").alias("periods"),
        (F.avg(ret) - beta * F.avg(benchmark_ret)).alias("alpha"),
        beta.alias("beta"),
        correlation(ret, benchmark_ret).alias("correlation"),
        F.avg(ret - benchmark_ret).alias("mean_excess"),
        sample_std(ret - benchmark_ret).alias("tracking_error"),
    )


def leader_correlations(
    returns: DataFrame, top_n: int = 50, min_periods: int = 30
) -> DataFrame:
    """Compute pairwise correlations of the ``top_n`` models by Sharpe ratio, over each pair's shared timestamps."""
    moments = returns.groupBy("model_id").agg(
        F.count("*").alias("periods"),
        F.avg("ret").alias("mean"),
        sample_std("ret").alias("std"),
    )
    models = sorted(select_top_models(moments, top_n, min_periods))
    by_pair = paired_returns(returns, models).groupBy("a", "b")
    correlations = by_pair.agg(
        F.count("*").alias("periods"), correlation("x", "y").alias("correlation")
    )
    pairs = create_literal_df(
        returns.sparkSession,
        [(a, b, models[a], models[b]) for a, b in combinations(range(len(models)), 2)],
        "a long, b long, model_a string, model_b string",
    )
    return (
        pairs.join(correlations, ["a", "b"], "left").fillna(0, "periods").drop("a", "b")
    )


def session_leg_returns(returns: DataFrame) -> DataFrame:
    """Aggregate each stock model's returns by trading session leg."""
    return returns.groupBy("model_id", _get_session_leg("ts").alias("leg")).agg(
        F.count("*").alias("periods"),
        F.count_if(F.col("ret") != 0).alias("exposed"),
        F.avg("ret").alias("mean_ret"),
        compound_growth().alias("growth"),
    )


def net_returns(
    positions: DataFrame, returns: DataFrame, fee: float = 0.0005
) -> DataFrame:
    """Compute daily returns net of a ``fee`` per unit traded, and each day's break-even fee."""
    trades = positions.filter(F.col("kind") == POSITION).groupBy("model_id", "ts")
    trades_with_returns = trades.agg(F.sum(F.abs("pos_diff")).alias("traded")).join(
        returns, ["model_id", "ts"], "left"
    )
    turnover = F.sum("traded")
    gross_ret = sum_or_zero("ret")
    return trades_with_returns.groupBy(
        "model_id", utc_date("ts").alias("trade_date")
    ).agg(
        turnover.alias("turnover"),
        gross_ret.alias("gross_ret"),
        (gross_ret - fee * turnover).alias("net_ret"),
        F.try_divide(gross_ret, turnover).alias("breakeven_fee"),
    )


def _rank_by_growth(returns: DataFrame, period: str) -> DataFrame:
    """Rank models by growth per period, comparing at 12 decimals to ignore floating-point noise. Ties break by ID."""
    start = period_start(utc_date("ts"), period).alias("start")
    period_growth = returns.groupBy("model_id", start).agg(
        compound_growth().alias("growth")
    )
    return materialize(
        with_rank(period_growth, ["start"], [F.desc(F.round("growth", 12)), "model_id"])
    )


def _get_session_leg(ts_col: str) -> Column:
    leg_labels = [
        F.when(time_of_day(ts_col) == to_micros(start), leg)
        for leg, start in LEG_STARTS.items()
    ]
    return F.coalesce(*leg_labels, F.lit("other"))
