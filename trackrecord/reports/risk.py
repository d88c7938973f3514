"""Model risk metrics: drawdowns, volatility and tail risk."""

import math
from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from trackrecord.functions.numbers import floor_div, simple_return, sum_or_zero
from trackrecord.functions.times import (
    DAY,
    MICROSECOND,
    time_bucket,
    to_micros,
    shift_timestamp,
)
from trackrecord.operators.bars import DAILY_BUCKET, deduplicate_bars, split_factor
from trackrecord.operators.cuts import UNSPLIT_BUCKET, Cuts
from trackrecord.operators.equity import RETURN_BUCKET, with_equity
from trackrecord.operators.joins import join_lookup, salted_join
from trackrecord.operators.series import approximate_percentiles, count_times
from trackrecord.operators.timeline import (
    repartition_by_bucket,
    range_join,
    build_adaptive_buckets,
    find_state_runs,
    with_lag_lead,
)
from trackrecord.schemas import POSITION
from trackrecord.sources.scratch import materialize

# Floating-point tolerances: smaller drawdowns are ignored, and smaller depth differences tie with the trough.
DRAWDOWN_TOLERANCE = 1e-9
DEPTH_TIE_TOLERANCE = 1e-12

# Natural logs of two scale factors: one safely within the range of a double, and one that always underflows.
_SAFE_LOG_SCALE = 200
_UNDERFLOW_LOG_SCALE = 1500


def drawdown_episodes(returns: DataFrame, min_depth: float = 0.01) -> DataFrame:
    """Return each model's drawdown episodes of at least ``min_depth``, with their trough and recovery times."""
    bucket = build_adaptive_buckets(returns, ["model_id"], RETURN_BUCKET)
    drawdowns = materialize(
        with_equity(returns, bucket=bucket).select("model_id", "ts", "drawdown")
    )
    state_runs = find_state_runs(
        drawdowns,
        ["model_id"],
        bucket,
        F.col("drawdown") > DRAWDOWN_TOLERANCE,
        F.col("drawdown"),
    )
    episodes = state_runs.filter(
        F.col("state") & (F.col("peak") >= min_depth)
    ).withColumns(
        {
            "from_ts": F.col("start_ts"),
            "until_ts": shift_timestamp("last_ts", MICROSECOND),
        }
    )
    trough_candidates = drawdowns.filter(
        F.col("drawdown") >= min_depth - DEPTH_TIE_TOLERANCE
    )
    troughs = range_join(episodes, trough_candidates, ["model_id"], bucket)
    troughs = troughs.filter(F.col("drawdown") >= F.col("peak") - DEPTH_TIE_TOLERANCE)
    earliest_troughs = troughs.groupBy(
        "model_id", "start_ts", "next_ts", "periods", "peak"
    ).agg(F.min("ts").alias("ts"))
    return earliest_troughs.selectExpr(
        "model_id",
        "start_ts",
        "ts AS trough_ts",
        "next_ts AS recovery_ts",
        "periods",
        "peak AS depth",
    )


def rolling_risk(returns: DataFrame, width: timedelta = DAY) -> DataFrame:
    """Compute the mean, volatility and worst return over a trailing time window of ``width`` for each row.

    Time is bucketed by ``width``, so each window is the head of the current bucket plus the tail of the
    previous one. Both are running aggregates, so the cost per row is independent of the window's row count.
    Skewed buckets are split at sampled quantiles, and each split is joined to the moments of those before and after it.
    """
    exploded = returns.select(
        "model_id", "ts", "ret", F.explode(F.array(F.lit(0), F.lit(1))).alias("_behind")
    )
    exploded = exploded.withColumns(
        {
            "_bucket": time_bucket("ts", width) + F.col("_behind"),
            "_offset": F.timestamp_micros(
                F.pmod(F.unix_micros("ts"), F.lit(to_micros(width)))
            ),
        }
    )
    is_current = F.col("_behind") == 0
    bucket_keys = ["model_id", "_bucket"]
    head_ret = F.when(is_current, F.col("ret"))
    tail_ret = F.when(~is_current, F.col("ret"))
    cuts = Cuts.sampled(exploded, bucket_keys, "_offset")
    exploded = cuts.number(exploded, "_piece", "_offset")
    split_keys = [*bucket_keys, "_piece"]
    running_window = Window.partitionBy(*split_keys).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    running_moments = {
        "head": _moments(head_ret, running_window.orderBy("_offset")),
        "tail": _moments(
            tail_ret, running_window.orderBy(F.desc("_offset"), "_behind")
        ),
    }
    df, partials = exploded.withColumns(running_moments).filter(is_current), [
        F.col("head"),
        F.col("tail"),
    ]
    if cuts.most:
        splits = exploded.filter(F.col("_piece") != UNSPLIT_BUCKET).groupBy(*split_keys)
        splits = splits.agg(
            _moments(head_ret).alias("earlier"), _moments(tail_ret).alias("later")
        )
        splits = _merge_preceding_moments(
            _merge_preceding_moments(splits, "earlier", bucket_keys, F.asc("_piece")),
            "later",
            bucket_keys,
            F.desc("_piece"),
        )
        # Small enough to broadcast: there are at most three splits per cut point.
        df, partials = df.join(F.broadcast(splits), split_keys, "left"), [
            *partials,
            F.col("earlier"),
            F.col("later"),
        ]

    def weighted_sum(term: Callable[[Column], Column | int]) -> Column:
        return sum(
            F.coalesce(partial["n"] * term(partial), F.lit(0)) for partial in partials
        )

    periods = F.col("periods")
    mean = F.col("mean_ret")
    df = df.withColumn("periods", weighted_sum(lambda _: 1))
    df = df.withColumn(
        "mean_ret", weighted_sum(lambda partial: partial["mean"]) / periods
    )
    variance = F.try_divide(
        weighted_sum(lambda partial: partial["var"] + (partial["mean"] - mean) ** 2),
        periods - 1,
    )
    min_ret = F.least(*(partial["min"] for partial in partials))
    max_ret = F.greatest(*(partial["max"] for partial in partials))
    return df.select(
        "model_id",
        "ts",
        periods,
        mean,
        F.when(min_ret < max_ret, F.sqrt(variance))
        .when(periods > 1, 0.0)
        .alias("volatility"),
        min_ret.alias("worst_ret"),
    )


def ewma_volatility(
    returns: DataFrame,
    decay: float = 0.94,
    target: float = 0.001,
    max_leverage: float = 3.0,
) -> DataFrame:
    """Compute EWMA volatility and the leverage that scales the previous row's volatility to ``target``.

    The recurrence is linear, so within a block of rows it reduces to a running sum of rescaled squared returns.
    Each block's initial variance is the decayed sum of the contributions from earlier blocks.
    """
    decay_rate = -math.log(decay)
    rows_per_block = int(_SAFE_LOG_SCALE / decay_rate)
    block_keys = ["model_id", "_bucket", "_block"]
    row_index = (
        F.row_number().over(Window.partitionBy("model_id", "_bucket").orderBy("ts")) - 1
    )
    scaled_returns = (
        repartition_by_bucket(
            returns,
            ["model_id"],
            build_adaptive_buckets(returns, ["model_id"], RETURN_BUCKET),
        )
        .withColumn("_row", row_index)
        .withColumns(
            {
                "_block": floor_div("_row", rows_per_block),
                "_row": F.pmod("_row", F.lit(rows_per_block)) + 1,
            }
        )
        .withColumn(
            "_scaled", (1 - decay) * F.col("ret") ** 2 * F.pow(decay, -F.col("_row"))
        )
    )

    blocks = scaled_returns.groupBy(*block_keys).agg(
        F.count("*").alias("rows"),
        F.sum("_scaled").alias("added"),
        (F.min_by("ret", "ts") ** 2).alias("seed"),
    )
    block_window = Window.partitionBy("model_id").orderBy("_bucket", "_block")
    blocks = blocks.withColumn(
        "before", F.sum("rows").over(block_window) - F.col("rows")
    )
    blocks = blocks.withColumn(
        "seed", F.when(F.col("before") == 0, F.col("seed")).otherwise(0.0)
    )
    # Limit the lookback, since contributions from older blocks underflow to exactly 0.
    lookback_window = (
        Window.partitionBy("model_id")
        .orderBy("before")
        .rangeBetween(-int(_UNDERFLOW_LOG_SCALE / decay_rate), -1)
    )
    earlier_blocks = F.collect_list(
        F.struct("before", (F.col("seed") + F.col("added")).alias("added"))
    ).over(lookback_window)
    initial_variance = F.aggregate(
        "earlier",
        F.col("seed"),
        lambda acc, block: acc
        + block["added"] * F.pow(decay, F.col("before") - block["before"]),
    )
    # Aggregate to one row per bucket so that the join does not reshuffle the returns.
    bucket_states = blocks.withColumn("earlier", earlier_blocks).groupBy(
        "model_id", "_bucket"
    )
    bucket_states = bucket_states.agg(
        F.sort_array(
            F.collect_list(F.struct("before", initial_variance.alias("variance")))
        ).alias("blocks")
    )
    block_state = F.col("blocks")[F.col("_block").cast("int")]

    preceding_window = (
        Window.partitionBy(*block_keys)
        .orderBy("ts")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    running_sums = scaled_returns.join(
        bucket_states, ["model_id", "_bucket"]
    ).withColumn(
        "_sum",
        block_state["variance"]
        + F.coalesce(F.sum("_scaled").over(preceding_window), F.lit(0.0)),
    )
    volatility = F.sqrt((F.col("_sum") + F.col("_scaled")) * F.pow(decay, "_row"))
    previous_volatility = F.sqrt(F.col("_sum") * F.pow(decay, F.col("_row") - 1))
    leverage = F.least(
        F.try_divide(F.lit(target), previous_volatility), F.lit(max_leverage)
    )
    has_previous = block_state["before"] + F.col("_row") > 1
    return running_sums.select(
        "model_id",
        "ts",
        volatility.alias("volatility"),
        F.when(has_previous, leverage).alias("leverage"),
    )


def return_quantiles(
    returns: DataFrame, percentiles: Sequence[int] = (1, 5, 50, 95, 99)
) -> DataFrame:
    """Compute approximate return percentiles for each ``model`` and for the whole ``pool``."""
    model_returns = returns.selectExpr("'model' AS scope", "model_id", "ret")
    pooled_returns = returns.selectExpr("'pool' AS scope", "'' AS model_id", "ret")
    return approximate_percentiles(
        model_returns.union(pooled_returns),
        ["scope", "model_id"],
        "ret",
        percentiles,
        "periods",
    )


def historical_value_at_risk(
    positions: DataFrame, raw_bars: DataFrame, tail_divisor: int = 20
) -> DataFrame:
    """Compute historical VaR by revaluing each model's latest book on every past day's split-adjusted returns.

    The tail is the worst ``1 / tail_divisor`` of the outcomes: ``var_ret`` is its maximum, ``worst_ret`` its
    minimum and ``shortfall_ret`` its mean. Each model has one outcome per trading day, regardless of its holdings.
    """
    daily_returns = materialize(_compute_daily_returns(raw_bars))
    scenario_count = count_times(daily_returns)
    tail_count = math.ceil(scenario_count / tail_divisor)

    holdings = positions.filter(F.col("kind") == POSITION).withColumnRenamed(
        "ts", "book_ts"
    )
    book_keys = ["model_id", "book_ts"]
    book_times = materialize(
        holdings.groupBy("model_id").agg(F.max("book_ts").alias("book_ts"))
    )
    latest_holdings = join_lookup(
        holdings.filter(F.col("pos") != 0), book_times, book_keys
    ).select(*book_keys, "symbol", "pos")
    by_scenario = salted_join(
        materialize(latest_holdings), daily_returns, ["symbol"]
    ).groupBy(*book_keys, "ts")
    outcomes = by_scenario.agg(F.sum(F.col("pos") * F.col("move")).alias("outcome"))

    # Add one row per model with a null timestamp to represent all scenarios in which no held symbol has a return.
    outcomes = outcomes.unionByName(
        book_times.withColumn("outcome", F.lit(0.0)), allowMissingColumns=True
    )
    model_window = Window.partitionBy(*book_keys)
    weight = F.when(
        F.col("ts").isNull(), scenario_count - F.count("ts").over(model_window)
    ).otherwise(1)
    preceding_weight = F.sum("weight").over(
        model_window.orderBy("outcome", "ts")
    ) - F.col("weight")
    tail_weight = F.greatest(F.least("weight", tail_count - preceding_weight), F.lit(0))
    tail_outcome = F.when(F.col("in_tail") > 0, F.col("outcome"))
    return (
        outcomes.withColumn("weight", weight)
        .withColumn("in_tail", tail_weight)
        .groupBy(*book_keys)
        .agg(
            F.lit(scenario_count).cast("long").alias("scenarios"),
            F.min(tail_outcome).alias("worst_ret"),
            F.max(tail_outcome).alias("var_ret"),
            F.try_divide(
                sum_or_zero(F.col("outcome") * F.col("in_tail")), F.lit(tail_count)
            ).alias("shortfall_ret"),
        )
    )


def _compute_daily_returns(raw_bars: DataFrame) -> DataFrame:
    closes = deduplicate_bars(raw_bars).select(
        "symbol", "ts", "cl", split_factor().alias("factor")
    )
    lagged_closes = with_lag_lead(closes, ["symbol"], DAILY_BUCKET, previous=["cl"])
    daily_return = simple_return(F.col("prev_cl") * F.col("factor"), "cl")
    return (
        lagged_closes.filter("cl > 0 AND prev_cl > 0 AND factor > 0")
        .select("symbol", "ts", daily_return.alias("move"))
        .dropna()
    )


def _moments(value: Column, window: WindowSpec | None = None) -> Column:
    """Return the count, mean, variance, min and max of non-null values over ``window``, or per group if omitted."""

    def apply_aggregate(aggregate: Callable[[Column], Column]) -> Column:
        return aggregate(value) if window is None else aggregate(value).over(window)

    return F.struct(
        apply_aggregate(F.count).alias("n"),
        F.coalesce(apply_aggregate(F.avg), F.lit(0.0)).alias("mean"),
        F.coalesce(apply_aggregate(F.var_pop), F.lit(0.0)).alias("var"),
        apply_aggregate(F.min).alias("min"),
        apply_aggregate(F.max).alias("max"),
    )


def _merge_preceding_moments(
    splits: DataFrame, column: str, keys: Sequence[str], order: Column
) -> DataFrame:
    """Replace each split's ``_moments`` in ``column`` with the merged moments of all preceding splits in ``order``."""
    moments = F.col(column)
    window = Window.partitionBy(*keys).orderBy(order)
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    # Center on the first mean to avoid losing precision when the variance is small relative to the mean.
    with_baseline = splits.withColumn(
        "_base",
        F.first(F.when(moments["n"] > 0, moments["mean"]), ignorenulls=True).over(
            window
        ),
    )
    n = F.sum(moments["n"]).over(preceding_window)
    delta = moments["mean"] - F.col("_base")
    terms = delta, moments["var"] + delta**2
    mean, mean_square = (
        F.try_divide(F.sum(moments["n"] * term).over(preceding_window), n)
        for term in terms
    )
    merged_moments = F.struct(
        n.alias("n"),
        (F.col("_base") + mean).alias("mean"),
        F.greatest(mean_square - mean**2, F.lit(0.0)).alias("var"),
        F.min(moments["min"]).over(preceding_window).alias("min"),
        F.max(moments["max"]).over(preceding_window).alias("max"),
    )
    return with_baseline.withColumn(column, merged_moments).drop("_base")
