"""Each model's marginal contribution to an equal-weighted pool of all models."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackrecord.operators.joins import join_lookup
from trackrecord.sources.scratch import materialize_with_metrics

# Relative floating-point error of a sum over many terms. A variance below it is treated as zero.
_ROUNDING_TOLERANCE = 1e-13


def marginal_contribution(returns: DataFrame) -> DataFrame:
    """Compute the pool's Sharpe ratio with and without each model, and the total return that model adds.

    The pool's return is the mean of the model returns at each timestamp, or 0 if no model remains. Ratios are not
    annualised and are null for a constant series. Excluding a model affects only its own timestamps, so the
    leave-one-out series is never materialized: the pool's sums are adjusted by one term per row of that model.
    """
    pool = returns.groupBy("ts").agg(
        F.count("*").alias("models"), F.sum("ret").alias("total")
    )
    pool_ret = F.col("total") / F.col("models")
    pool, n_periods, mean, variance = materialize_with_metrics(
        pool, F.count("*"), F.avg(pool_ret), F.var_pop(pool_ret)
    )
    mean = F.lit(mean or 0.0)
    sum_sq = F.lit((variance or 0.0) * n_periods)

    ret_without = F.coalesce(
        F.try_divide(F.col("total") - F.col("ret"), F.col("models") - 1), F.lit(0.0)
    )
    ret_added = F.sum(pool_ret - ret_without)
    sq_added = F.sum((ret_without - mean) ** 2)
    sq_removed = F.sum((pool_ret - mean) ** 2)
    mean_shift = F.try_divide(ret_added, F.lit(n_periods))
    return (
        join_lookup(returns, pool, ["ts"])
        .groupBy("model_id")
        .agg(
            F.count("*").alias("periods"),
            _sharpe_ratio(mean, sum_sq, sum_sq, n_periods).alias("pool_sharpe"),
            _sharpe_ratio(
                mean - mean_shift,
                sum_sq + sq_added - sq_removed - ret_added * mean_shift,
                sum_sq + sq_added,
                n_periods,
            ).alias("sharpe_without"),
            ret_added.alias("ret_added"),
        )
    )


def _sharpe_ratio(
    mean: Column, sum_sq: Column, scale: Column, n_periods: int
) -> Column:
    """Compute the Sharpe ratio from the mean and the sum of squared deviations.

    ``scale`` is the magnitude of the terms used to compute ``sum_sq``, and scales the rounding tolerance.
    """
    has_variance = (
        sum_sq
        > _ROUNDING_TOLERANCE * scale + n_periods * (_ROUNDING_TOLERANCE * mean) ** 2
    )
    return F.when(
        has_variance,
        F.try_divide(mean, F.sqrt(F.try_divide(sum_sq, F.lit(n_periods - 1)))),
    )
