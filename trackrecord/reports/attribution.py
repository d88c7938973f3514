"""Return attribution by symbol, child model and market factor."""

from collections.abc import Sequence
from datetime import timedelta
from itertools import combinations_with_replacement

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackrecord.functions.numbers import sum_or_zero, is_non_constant
from trackrecord.functions.times import HOUR, MICROSECOND, shift_timestamp
from trackrecord.operators.cuts import Cuts
from trackrecord.operators.joins import join_lookup
from trackrecord.operators.submissions import explode_positions, snapshots
from trackrecord.operators.timeline import range_partial_sums, with_lag_lead
from trackrecord.schemas import WEIGHT

# A factor is collinear if the other factors leave less than this fraction of its variance unexplained.
_COLLINEARITY_TOLERANCE = 1e-12


def symbol_attribution(
    submissions: DataFrame, market_returns: DataFrame, max_age: timedelta
) -> DataFrame:
    """Attribute each model's returns to its direct long and short positions in each symbol.

    A snapshot is valid until the next one, for at most ``max_age``.
    """
    targets = snapshots(submissions).select("model_id", "ts", "positions")
    intervals = with_lag_lead(
        targets, ["model_id"], Cuts.sampled(submissions, ["model_id"]), following=["ts"]
    ).select(
        "model_id",
        F.col("ts").alias("from_ts"),
        F.least("next_ts", shift_timestamp("ts", max_age + MICROSECOND)).alias(
            "until_ts"
        ),
        "positions",
    )
    pos = F.col("pos")
    contribution = F.col("pos") * F.col("ret")
    interval_returns = range_partial_sums(
        explode_positions(intervals), market_returns, ["symbol"], HOUR, "ret"
    )
    return interval_returns.groupBy("model_id", "symbol").agg(
        F.sum("events").alias("periods"),
        sum_or_zero(F.when(pos > 0, contribution)).alias("long_ret"),
        sum_or_zero(F.when(pos < 0, contribution)).alias("short_ret"),
    )


def child_attribution(positions: DataFrame, returns: DataFrame) -> DataFrame:
    """Attribute each portfolio's returns to its child models, as weight times the child's stored return."""
    weights = positions.filter(F.col("kind") == WEIGHT).selectExpr(
        "model_id", "symbol AS child_id", "ts", "pos"
    )
    child_returns = weights.join(
        returns.withColumnRenamed("model_id", "child_id"), ["child_id", "ts"], "left"
    )
    return child_returns.groupBy("model_id", "child_id").agg(
        F.count("*").alias("periods"),
        F.count("ret").alias("matched"),
        F.avg("pos").alias("mean_weight"),
        sum_or_zero(F.col("pos") * F.col("ret")).alias("contribution"),
    )


def market_betas(
    returns: DataFrame,
    market_returns: DataFrame,
    factors: Sequence[str],
    min_periods: int = 30,
) -> DataFrame:
    """Regress each model on the symbols in ``factors``, returning OLS ``alpha``, ``beta_<symbol>`` and ``r2``.

    Only timestamps where every factor has a return above -1 are used. Each model is aggregated to one row of
    covariances, from which the normal equations are solved. All estimates are null if the factors are collinear.
    """
    n_factors = len(factors)
    names = [f"x{index}" for index in range(n_factors)] + ["ret"]
    factor_returns = market_returns.filter(
        F.col("symbol").isin(list(factors)) & (F.col("ret") > -1)
    )
    pivot_cols = [
        F.max(F.when(F.col("symbol") == symbol, F.col("ret"))).alias(x)
        for symbol, x in zip(factors, names)
    ]
    observations = join_lookup(
        returns, factor_returns.groupBy("ts").agg(*pivot_cols).dropna(), ["ts"]
    )
    moments = observations.groupBy("model_id").agg(
        F.count("*").alias("periods"),
        *[F.avg(name).alias(f"mean{i}") for i, name in enumerate(names)],
        *[
            F.when(is_non_constant(name), F.covar_pop(name, name)).alias(f"variance{i}")
            for i, name in enumerate(names)
        ],
        *[
            F.covar_pop(names[i], names[j]).alias(f"c{i}_{j}")
            for i, j in combinations_with_replacement(range(n_factors + 1), 2)
        ],
    )
    solved = _solve_normal_equations(
        moments.filter(F.col("periods") >= min_periods), n_factors
    )

    is_full_rank = F.expr(
        " AND ".join(
            f"c{i}_{i} > {_COLLINEARITY_TOLERANCE} * variance{i}"
            for i in range(n_factors)
        )
    )
    results = {
        "alpha": F.col(f"mean{n_factors}")
        - sum(F.col(f"beta{i}") * F.col(f"mean{i}") for i in range(n_factors)),
        **{
            f"beta_{symbol.lower()}": F.col(f"beta{i}")
            for i, symbol in enumerate(factors)
        },
        "r2": 1 - F.try_divide(f"c{n_factors}_{n_factors}", f"variance{n_factors}"),
    }
    return solved.select(
        "model_id",
        "periods",
        *[F.when(is_full_rank, col).alias(name) for name, col in results.items()],
    )


def _solve_normal_equations(moments: DataFrame, n_factors: int) -> DataFrame:
    """Run Gaussian elimination on the covariances ``c<i>_<j>``, where index ``n_factors`` is the response.

    Adds ``beta<i>`` and replaces each diagonal entry with the residual variance given the preceding variables.
    """
    for pivot in range(n_factors):
        moments = moments.withColumns(
            {
                f"c{i}_{j}": F.expr(
                    f"c{i}_{j} - try_divide(c{pivot}_{i} * c{pivot}_{j}, c{pivot}_{pivot})"
                )
                for i, j in combinations_with_replacement(
                    range(pivot + 1, n_factors + 1), 2
                )
            }
        )
    for i in reversed(range(n_factors)):
        solved_terms = "".join(
            f" - c{i}_{j} * beta{j}" for j in range(i + 1, n_factors)
        )
        moments = moments.withColumn(
            f"beta{i}", F.expr(f"try_divide(c{i}_{n_factors}{solved_terms}, c{i}_{i})")
        )
    return moments
