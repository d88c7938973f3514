"""Estimation of how often the best in-sample model ranks below the median out of sample.

This is the probability of backtest overfitting of Bailey, Borwein, López de Prado and Zhu (2017). Returns are
pre-aggregated per model and time block, so every split can be scored without rescanning them.
"""

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackrecord.operators.joins import Lookup
from trackrecord.operators.keyed import with_rank
from trackrecord.session import get_shuffle_partitions
from trackrecord.sources.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)

# Scores within this tolerance are treated as tied.
TIE_TOLERANCE = 1e-9


def selection_overfitting(returns: DataFrame, blocks: int = 12) -> DataFrame:
    """Return the best in-sample model and its test rank for every 50/50 train/test split of the ``blocks``.

    ``split_id`` is a bitmask of the training blocks. Scores are Sharpe ratios with missing returns filled with 0, and
    a constant series scores 0. Ties are broken by the lowest model ID. ``overfit_share`` is the fraction of splits
    whose winner ranks below the median. The result is empty if there are fewer timestamps than blocks.
    """
    ranked = with_rank(
        returns.select(F.lit(0).alias("all"), "ts").distinct(), ["all"], ["ts"]
    )
    ts_lookup = Lookup(
        ranked.selectExpr("ts", f"{blocks} * rank div group_size AS block")
    )
    sizes = [
        -block * ts_lookup.count // blocks - -(block + 1) * ts_lookup.count // blocks
        for block in range(blocks)
    ]
    has_enough_data = F.lit(ts_lookup.count >= blocks)
    moments, num_models = materialize_with_count(
        _block_moments(ts_lookup.join(returns.filter(has_enough_data), ["ts"]), sizes)
    )

    split_ids = [
        sum(1 << block for block in train_blocks)
        for train_blocks in combinations(range(blocks), blocks // 2)
    ]
    repartitioned = moments.repartition(
        get_shuffle_partitions(returns.sparkSession), "model_id"
    )
    scores = repartitioned.withColumn("split_id", F.explode(F.lit(split_ids))).select(
        "split_id",
        "model_id",
        _score_split(sizes, 1).alias("train_sharpe"),
        _score_split(sizes, 0).alias("test_sharpe"),
    )
    # These aggregates have one row per split, so they are small enough to broadcast.
    best_scores = F.broadcast(
        scores.groupBy("split_id").agg(F.max("train_sharpe").alias("best"))
    )
    candidates = (
        scores.join(best_scores, "split_id")
        .filter(F.col("train_sharpe") >= F.col("best") - TIE_TOLERANCE)
        .groupBy("split_id")
    )
    winners = materialize(
        candidates.agg(
            F.min(F.struct("model_id", "train_sharpe", "test_sharpe")).alias("winner")
        )
    )
    num_better = F.count_if(
        F.col("test_sharpe") > F.col("winner.test_sharpe") + TIE_TOLERANCE
    )
    ranks = (
        scores.join(F.broadcast(winners), "split_id")
        .groupBy("split_id")
        .agg((num_better + 1).alias("test_rank"))
    )
    overfit_metric = F.avg((F.col("test_rank") > (num_models + 1) / 2).cast("double"))
    results, overfit_share = materialize_with_metrics(
        winners.join(ranks, "split_id"), overfit_metric
    )
    return results.select(
        "split_id",
        "winner.*",
        "test_rank",
        F.lit(overfit_share).cast("double").alias("overfit_share"),
    )


def _block_moments(returns: DataFrame, sizes: list[int]) -> DataFrame:
    """Compute each model's ``sum<b>``, ``squares<b>``, ``low<b>`` and ``high<b>`` for every block ``b``."""
    agg_exprs = []
    for block, size in enumerate(sizes):
        block_ret = f"if(block = {block}, ret, NULL)"
        zero_if_missing = f"if(count({block_ret}) < {size}, 0, NULL)"
        agg_exprs += [
            f"coalesce(sum({block_ret}), 0) AS sum{block}",
            f"coalesce(sum({block_ret} * ret), 0) AS squares{block}",
            f"least(min({block_ret}), {zero_if_missing}) AS low{block}",
            f"greatest(max({block_ret}), {zero_if_missing}) AS high{block}",
        ]
    return returns.groupBy("model_id").agg(*map(F.expr, agg_exprs))


def _score_split(sizes: list[int], bit: int) -> Column:
    """Compute the Sharpe ratio over the blocks whose bit in ``split_id`` equals ``bit`` (1 for train, 0 for test)."""

    def mask_blocks(values: list, default: str) -> list[str]:
        return [
            f"if(getbit(split_id, {block}) = {bit}, {value}, {default})"
            for block, value in enumerate(values)
        ]

    def get_columns(moment: str) -> list[str]:
        return [f"{moment}{block}" for block in range(len(sizes))]

    count, total, sum_sq = (
        F.expr(" + ".join(mask_blocks(terms, "0D")))
        for terms in (sizes, get_columns("sum"), get_columns("squares"))
    )
    low, high = (
        ", ".join(mask_blocks(get_columns(moment), "NULL"))
        for moment in ("low", "high")
    )
    std = F.sqrt(
        F.greatest(F.try_divide(sum_sq - total * total / count, count - 1), F.lit(0.0))
    )
    sharpe = F.when(
        F.expr(f"least({low}) < greatest({high})"), F.try_divide(total / count, std)
    )
    return F.coalesce(sharpe, F.lit(0.0))
