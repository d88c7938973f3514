"""Equity curves and their drawdowns."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trackrecord.functions.numbers import compound_growth
from trackrecord.functions.times import DAY
from trackrecord.operators.timeline import (
    Buckets,
    repartition_bucket_summaries,
    repartition_by_bucket,
)

# The time span of a model's return history in one window partition.
RETURN_BUCKET = DAY


def with_equity(
    returns: DataFrame,
    opening: DataFrame | None = None,
    bucket: Buckets = RETURN_BUCKET,
) -> DataFrame:
    """Add each model's ``equity``, its running maximum as ``peak``, and the ``drawdown`` from that peak.

    Equity and peak start at 1, or at the model's values in ``opening``. Each ``bucket``, by default a day,
    is compounded independently; only its close, high and low are needed to carry state across buckets.
    Equity may turn negative, in which case a bucket's low determines the peak.
    """
    keys = ["model_id", "_bucket"]
    bucket_window = (
        Window.partitionBy(*keys)
        .orderBy("ts")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    bucketed = repartition_by_bucket(returns, ["model_id"], bucket).withColumn(
        "_growth", compound_growth().over(bucket_window)
    )
    summaries = bucketed.groupBy(*keys).agg(
        F.max_by("_growth", "ts").alias("close"),
        F.max("_growth").alias("high"),
        F.min("_growth").alias("low"),
    )
    summaries = repartition_bucket_summaries(summaries, ["model_id"], bucket)
    if opening is None:
        summaries = summaries.withColumns({"equity": F.lit(1.0), "peak": F.lit(1.0)})
    else:
        summaries = summaries.join(
            opening.select("model_id", "equity", "peak"), "model_id", "left"
        )
        summaries = summaries.fillna(1.0, ["equity", "peak"])

    prior_window = (
        Window.partitionBy("model_id")
        .orderBy("_bucket")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    summaries = summaries.withColumn(
        "_open",
        F.col("equity") * F.coalesce(F.product("close").over(prior_window), F.lit(1.0)),
    )
    bucket_peak = F.greatest(
        F.col("_open") * F.col("high"), F.col("_open") * F.col("low")
    )
    opening_state = summaries.select(
        *keys,
        "_open",
        F.greatest("peak", F.max(bucket_peak).over(prior_window)).alias("_peak")
    )

    curve = bucketed.join(opening_state, keys).withColumn(
        "equity", F.col("_open") * F.col("_growth")
    )
    curve = curve.withColumn(
        "peak", F.greatest("_peak", F.max("equity").over(bucket_window))
    )
    return curve.select(
        *returns.columns,
        "equity",
        "peak",
        (1 - F.col("equity") / F.col("peak")).alias("drawdown")
    )
