"""Reconciliation of a market's position and return stores against each other and against market prices."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackrecord.functions.times import utc_date
from trackrecord.schemas import POSITION


def reconcile_stores(
    positions: DataFrame,
    returns: DataFrame,
    market_returns: DataFrame,
    tolerance: float = 1e-9,
) -> DataFrame:
    """Report the period count, first timestamp, and stored and implied returns per model, date and ``status``.

    Each timestamp gets the first matching status: ``no_positions``, ``no_return``, ``unpriced`` (a held symbol has no
    market return), ``mismatch`` (the stored return differs from the one implied by the positions) or ``ok``.
    """
    keys = ["model_id", "ts"]
    open_positions = positions.filter((F.col("kind") == POSITION) & (F.col("pos") != 0))
    position_returns = open_positions.join(
        market_returns.hint("merge"), ["symbol", "ts"], "left"
    )
    combined = (
        positions.selectExpr(*keys, "true AS positioned")
        .unionByName(
            position_returns.selectExpr(
                *keys, "pos * ret AS term", "ret IS NULL AS unpriced"
            ),
            allowMissingColumns=True,
        )
        .unionByName(returns, allowMissingColumns=True)
    )
    periods = combined.groupBy(*keys).agg(
        *(F.max(name).alias(name) for name in ("positioned", "unpriced", "ret")),
        F.expr("coalesce(sum(term), 0) AS implied"),
    )
    status = (
        F.when(F.isnull("positioned"), "no_positions")
        .when(F.isnull("ret"), "no_return")
        .when(F.col("unpriced"), "unpriced")
        .when(F.abs(F.col("ret") - F.col("implied")) > tolerance, "mismatch")
        .otherwise("ok")
    )
    return (
        periods.withColumn("status", status)
        .groupBy("model_id", utc_date("ts").alias("trade_date"), "status")
        .agg(
            F.count("*").alias("periods"),
            F.min("ts").alias("first_ts"),
            F.sum("ret").alias("stored_ret"),
            F.expr(
                "sum(implied) FILTER (WHERE status IN ('mismatch', 'ok')) AS implied_ret"
            ),
        )
    )
