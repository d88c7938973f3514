"""Statistics on return series, shared by several reports and fitted models."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackrecord.functions.numbers import is_non_constant

# A quantile sketch has a relative rank error of at most 1 / SKETCH_ACCURACY within its group.
SKETCH_ACCURACY = 2000


def count_times(df: DataFrame) -> int:
    """Count the distinct timestamps."""
    return df.select("ts").distinct().count()


def zero_padded_moments(returns: DataFrame, total_periods: int) -> DataFrame:
    """Compute the ``mean`` and ``std`` of each model's returns over ``total_periods``, treating missing rows as 0.

    ``periods`` is the model's row count. Zeros are included analytically, not as rows. Constant series are excluded.
    """
    periods = F.count("*")
    sum_sq_deviations = periods * (
        F.var_pop("ret")
        + F.avg("ret") ** 2 * (1 - F.try_divide(periods, F.lit(total_periods)))
    )
    moments = returns.groupBy("model_id").agg(
        periods.alias("periods"),
        F.try_divide(F.sum("ret"), F.lit(total_periods)).alias("mean"),
        F.sqrt(F.try_divide(sum_sq_deviations, F.lit(total_periods - 1))).alias("std"),
        (
            is_non_constant("ret") | ((periods < total_periods) & (F.max("ret") != 0))
        ).alias("varies"),
    )
    return moments.filter("varies").drop("varies")


def select_top_models(moments: DataFrame, top_n: int, min_periods: int) -> list[str]:
    """Return the ``top_n`` models by ``mean`` / ``std``, in descending order.

    Ratios equal to 12 decimal places, such as those of a model and its scaled copy, are ordered by ``model_id``.
    """
    eligible = moments.filter((F.col("periods") >= min_periods) & (F.col("std") > 0))
    ranked = eligible.orderBy(
        F.desc(F.round(F.col("mean") / F.col("std"), 12)), "model_id"
    ).select("model_id")
    return [model_id for (model_id,) in ranked.take(top_n)]


def paired_returns(returns: DataFrame, models: Sequence[str]) -> DataFrame:
    """Pair the returns ``x`` and ``y`` of the ``models`` at indices ``a`` < ``b``, at each shared timestamp.

    ``models`` (see ``select_top_models``) bounds the rows per timestamp, regardless of the total number of models.
    """
    model_index = (
        F.array_position(F.lit(list(models)).cast("array<string>"), F.col("model_id"))
        - 1
    )
    selected = returns.filter(F.col("model_id").isin(list(models)))
    returns_by_ts = selected.groupBy("ts").agg(
        F.sort_array(F.collect_list(F.struct(model_index.alias("n"), "ret"))).alias(
            "row"
        )
    )
    exploded = returns_by_ts.select("row", F.posexplode("row").alias("index", "first"))
    pairs = exploded.select(
        "first",
        F.explode(F.slice("row", F.col("index") + 2, len(models))).alias("second"),
    )
    return pairs.selectExpr(
        "first.n AS a", "second.n AS b", "first.ret AS x", "second.ret AS y"
    )


def approximate_percentiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    percents: Sequence[int],
    count_col: str,
) -> DataFrame:
    """Return one row per group and ``percent``, with the exact row count and a percentile from a mergeable sketch."""
    aggregated = df.groupBy(*group_cols).agg(
        F.count("*").alias(count_col),
        F.percentile_approx(
            value_col, [percent / 100 for percent in percents], SKETCH_ACCURACY
        ).alias(value_col),
    )
    exploded = F.explode(F.map_from_arrays(F.lit(list(percents)), value_col)).alias(
        "percent", value_col
    )
    return aggregated.select(*group_cols, count_col, exploded).select(
        *group_cols, "percent", count_col, value_col
    )
