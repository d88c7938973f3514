"""Bootstrap confidence intervals and significance tests for Sharpe ratios."""

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackrecord.functions.numbers import sample_std
from trackrecord.functions.times import WEEK, to_micros
from trackrecord.operators.joins import Lookup
from trackrecord.sources.scratch import materialize


def sharpe_confidence(
    returns: DataFrame,
    periods_per_year: int,
    confidence: float = 0.95,
    replicates: int = 999,
) -> DataFrame:
    """Estimate each model's annualised ``sharpe`` ratio, its standard error and two confidence intervals.

    ``low`` and ``high`` bound the per-model interval. ``joint_low`` and ``joint_high`` bound the wider interval
    with simultaneous coverage of all models; a model is ``skilled`` only if that interval lies above 0.
    ``joint_p_value`` is the probability under the null that the most extreme model is at least this far from 0.

    Uses a wild bootstrap of t statistics (Cameron, Gelbach and Miller, 2008) over calendar blocks. The block length
    is one week scaled by a power of two, so that a model with ``n`` returns spans about ``sqrt(n)`` blocks or more.
    Resampling by block preserves serial dependence. Models with the same blocks share draws, so near-duplicates
    do not count as independent tests. Intervals are null only for models without a Sharpe ratio.
    """
    span_weeks = (F.unix_micros(F.max("ts")) - F.unix_micros(F.min("ts"))) / to_micros(
        WEEK
    )
    model_stats = returns.groupBy("model_id").agg(
        F.count("*").alias("periods"),
        F.avg("ret").alias("mean"),
        sample_std("ret").alias("std"),
        F.pow(2, F.floor(F.log2(span_weeks / F.sqrt(F.count("*"))))).alias(
            "block_weeks"
        ),
    )
    model_stats = Lookup(model_stats)
    blocks = materialize(_block_influence(model_stats.join(returns, ["model_id"])))
    errors = blocks.groupBy("model_id").agg(
        F.count("*").alias("blocks"), F.expr("sum(pow(influence, 2)) AS squares")
    )
    is_testable = (F.col("blocks") > 1) & (F.col("squares") > 0)
    t_stats = materialize(
        _bootstrap_t_statistics(
            blocks.join(errors.where(is_testable), "model_id"), replicates
        )
    )

    # Compare models by z-score; otherwise those with few blocks would dominate the maxima.
    by_replicate = t_stats.select(
        "blocks", F.posexplode("t").alias("replicate", "t")
    ).groupBy("replicate")
    max_z_scores = sorted(
        max_z for _, max_z in by_replicate.agg(F.max(_t_to_z(F.col("t")))).collect()
    )
    quantile_index = math.ceil(confidence * replicates) - 1
    joint_critical_z = max_z_scores[quantile_index] if max_z_scores else None
    critical_values = t_stats.select(
        "model_id", F.sort_array("t")[quantile_index].alias("critical")
    )

    scale = math.sqrt(periods_per_year)
    estimates = (
        model_stats.table.join(errors, "model_id")
        .join(critical_values, "model_id", "left")
        .withColumns(
            {
                "sharpe": scale * F.try_divide("mean", "std"),
                "std_error": F.when(
                    is_testable, scale * F.expr("sqrt(squares * blocks / (blocks - 1))")
                ),
            }
        )
    )
    sharpe = F.col("sharpe")
    error = F.col("std_error")
    margin = F.col("critical") * error
    joint_margin = F.when(is_testable, _z_to_t(F.lit(joint_critical_z)) * error)
    num_exceedances = F.size(
        F.filter(F.lit(np.array(max_z_scores)), lambda z: z >= _t_to_z(sharpe / error))
    )
    return estimates.select(
        "model_id",
        "periods",
        "blocks",
        "sharpe",
        "std_error",
        (sharpe - margin).alias("low"),
        (sharpe + margin).alias("high"),
        (sharpe - joint_margin).alias("joint_low"),
        (sharpe + joint_margin).alias("joint_high"),
        F.when(is_testable, (1 + num_exceedances) / (1 + replicates)).alias(
            "joint_p_value"
        ),
        F.coalesce(sharpe > joint_margin, F.lit(False)).alias("skilled"),
    )


def _t_to_z(t: Column) -> Column:
    """Convert a t statistic with ``blocks - 1`` degrees of freedom to an absolute z-score (Wallace, 1959)."""
    dof = F.col("blocks") - 1
    return (8 * dof + 1) / (8 * dof + 3) * F.sqrt(dof * F.log1p(t * t / dof))


def _z_to_t(z: Column) -> Column:
    dof = F.col("blocks") - 1
    return F.sqrt(dof * F.expm1(F.pow(z * (8 * dof + 3) / (8 * dof + 1), 2) / dof))


def _block_influence(returns_with_stats: DataFrame) -> DataFrame:
    """Compute each block's first-order influence on its model's Sharpe ratio, through the mean and variance."""
    z_score = F.try_divide(F.col("ret") - F.col("mean"), "std")
    influence = (
        z_score - F.try_divide("mean", "std") * (z_score * z_score - 1) / 2
    ) / F.col("periods")
    # The epoch was a Thursday, so shift by three days to align weeks to Monday.
    block = F.floor(
        (F.unix_micros("ts") + to_micros(3 * WEEK / 7))
        / to_micros(WEEK)
        / F.col("block_weeks")
    )
    return returns_with_stats.groupBy("model_id", block.alias("block")).agg(
        F.sum(influence).alias("influence")
    )


def _bootstrap_t_statistics(blocks: DataFrame, replicates: int) -> DataFrame:
    """Compute ``t``, each model's absolute t statistic per replicate, by scaling each block by a normal draw.

    Draws are seeded only by the block ID, so they are identical across models and task retries.
    """

    def resample(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        @lru_cache(10_000)
        def draw_multipliers(block_id: int) -> np.ndarray:
            return np.random.default_rng(int(block_id) % 2**64).standard_normal(
                replicates
            )

        def compute_t_stats(block_ids: np.ndarray, influence: np.ndarray) -> np.ndarray:
            terms = influence[:, None] * np.array(
                [draw_multipliers(block_id) for block_id in block_ids]
            )
            return np.abs(terms.sum(axis=0)) / np.sqrt(
                len(terms) * terms.var(axis=0, ddof=1)
            )

        for batch in batches:
            yield batch[["model_id", "blocks"]].assign(
                t=list(map(compute_t_stats, batch["block"], batch["influence"]))
            )

    histories = blocks.groupBy("model_id").agg(
        F.collect_list(F.struct("block", "influence")).alias("history")
    )
    histories = histories.select(
        "model_id",
        F.size("history").alias("blocks"),
        "history.block",
        "history.influence",
    )
    return histories.mapInPandas(
        resample, "model_id string, blocks long, t array<double>"
    )
