"""Forecast each trading pair's volatility one hour ahead."""

from datetime import datetime

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trackrecord.functions.numbers import clip, simple_return
from trackrecord.functions.times import (
    FIVE_MINUTES,
    HOURS,
    timestamp_lit,
    shift_timestamp,
)
from trackrecord.operators.bars import deduplicate_bars
from trackrecord.operators.joins import join_lookup
from trackrecord.sources.scratch import materialize

# Trailing window sizes, in hours, for the mean log-volatility features.
LOOKBACK_HOURS = (1, 2, 4, 8, 24, 48)

# Log volatility is clipped to this distance from the pair's mean, so a bad tick cannot distort the fit.
_LEVEL_LIMIT = 2.0
_RIDGE_PENALTY = 1e-4


def hourly_volatility(raw_bars: DataFrame, min_returns: int = 10) -> DataFrame:
    """Compute ``realized``, the RMS of 5-minute returns, for each pair and hour with at least ``min_returns``."""
    closes = (
        deduplicate_bars(raw_bars).filter(F.col("cl") > 0).select("symbol", "ts", "cl")
    )
    # Measure each return from the close exactly five minutes earlier, ignoring off-grid bars in between.
    prev_closes = closes.select(
        "symbol",
        shift_timestamp("ts", FIVE_MINUTES).alias("ts"),
        F.col("cl").alias("start"),
    )
    ret = simple_return("start", "cl")
    by_hour = closes.join(prev_closes.hint("merge"), ["symbol", "ts"]).groupBy(
        "symbol", HOURS.slot("ts").alias("hour")
    )
    return by_hour.agg(
        F.when(F.count(ret) >= min_returns, F.sqrt(F.avg(ret * ret))).alias("realized")
    ).dropna()


def volatility_forecast(raw_bars: DataFrame, test_from: datetime) -> DataFrame:
    """Compute a ``forecast`` for each observed hour from ``test_from`` onwards, using earlier bars only.

    Fits a heterogeneous autoregression (Corsi, 2009) on log volatility centred on each pair's training mean,
    pooled over all pairs and trained on the hours before ``test_from``. Exponentiating the prediction gives a
    median, which suits absolute error metrics. ``baseline``, the pair's mean training volatility, is the
    naive forecast to compare against.
    """
    hourly = materialize(hourly_volatility(raw_bars))
    is_training = F.col("hour") < HOURS.slot(timestamp_lit(test_from))
    symbol_stats = hourly.filter(is_training).groupBy("symbol")
    symbol_stats = symbol_stats.agg(
        F.avg("realized").alias("baseline"), F.avg(F.log("realized")).alias("usual")
    )
    levels = join_lookup(hourly, symbol_stats, ["symbol"]).withColumn(
        "level", _clip_level(F.log("realized") - F.col("usual"))
    )

    window = Window.partitionBy("symbol").orderBy("hour")
    features = {
        f"past{span}": F.avg("level").over(window.rangeBetween(-span, -1))
        for span in LOOKBACK_HOURS
    }
    market = levels.groupBy((F.col("hour") + 1).alias("hour")).agg(
        F.avg("level").alias("market")
    )
    feature_cols = [*features, "market"]
    dataset = (
        levels.withColumns(features)
        .join(market, "hour", "left")
        .fillna(0.0, feature_cols)
    )
    dataset = materialize(
        VectorAssembler(inputCols=feature_cols, outputCol="features").transform(dataset)
    )

    train_df = dataset.filter(is_training & F.col("level").isNotNull())
    test_df = dataset.filter(HOURS.time("hour") >= timestamp_lit(test_from))
    if train_df.isEmpty():
        test_df = test_df.withColumn("prediction", F.lit(0.0))
    else:
        test_df = (
            LinearRegression(labelCol="level", solver="normal", regParam=_RIDGE_PENALTY)
            .fit(train_df)
            .transform(test_df)
        )
    forecast = F.coalesce(
        F.exp(F.col("usual") + _clip_level(F.col("prediction"))), F.lit(0.0)
    ).alias("forecast")
    return test_df.select(
        "symbol", HOURS.time("hour").alias("hour_ts"), "realized", "baseline", forecast
    )


def _clip_level(level: Column) -> Column:
    return clip(level, -_LEVEL_LIMIT, _LEVEL_LIMIT)
