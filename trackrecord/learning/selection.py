"""Walk-forward model selection, retrained weekly on earlier weeks only to avoid look-ahead bias."""

from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trackrecord.functions.numbers import clip, compound_growth
from trackrecord.functions.times import DAYS, period_start, utc_date
from trackrecord.operators.joins import join_lookup
from trackrecord.reports.holdings import book_exposures
from trackrecord.session import create_literal_df
from trackrecord.sources.scratch import materialize

FEATURES = (
    "last_week",
    "last_month",
    "last_quarter",
    "risk",
    "turnover",
    "gross",
    "net",
)

_VARIABLES = (*FEATURES, "outcome")
_WEEKS_IN_MONTH = 4
_WEEKS_IN_QUARTER = 13
_Z_SCORE_LIMIT = 3.0


def walk_forward_model_selection(
    returns: DataFrame,
    positions: DataFrame,
    benchmark: str,
    picks: int = 10,
    min_training_weeks: int = 4,
    ridge_penalty: float = 50.0,
) -> DataFrame:
    """Select the top ``picks`` models for each week, with their ``score`` and portfolio ``weight``.

    Candidates are the models with a non-zero return in the previous week. The ranker is a ridge regression
    of weekly risk-adjusted return on past returns, risk, turnover and exposure, refitted on all completed
    weeks. Weights are inversely proportional to volatility and sum to 1. ``week_ret`` is the selected
    model's realised return; it is null for the upcoming week, whose picks are the ones to trade.
    """
    not_benchmark = F.col("model_id") != benchmark
    features = materialize(
        _standardise(
            materialize(
                _build_weekly_features(
                    returns.filter(not_benchmark), positions.filter(not_benchmark)
                )
            )
        )
    )
    scored = join_lookup(
        features,
        _fit_weekly_rankers(features, min_training_weeks, ridge_penalty),
        ["week_start"],
    ).withColumn(
        "score",
        sum(
            F.col(name) * F.col("slopes")[index] for index, name in enumerate(FEATURES)
        ),
    )
    week_window = Window.partitionBy("week_start")
    ranked = scored.withColumn(
        "place", F.row_number().over(week_window.orderBy(F.desc("score"), "model_id"))
    )
    inverse_vol = 1 / F.col("volatility")
    return ranked.filter(F.col("place") <= picks).select(
        "week_start",
        "place",
        "model_id",
        "score",
        (inverse_vol / F.sum(inverse_vol).over(week_window)).alias("weight"),
        "week_ret",
    )


def as_submissions(picks: DataFrame, model_id: str, first_seq: int = 0) -> DataFrame:
    """Convert picks to weekly portfolio submissions that the jobs can analyse like any other model's.

    ``seq`` is offset by ``first_seq`` and increases each week. To append to a table, pass its maximum ``seq``.
    """
    weights = F.map_from_entries(
        F.sort_array(F.collect_list(F.struct("model_id", "weight")))
    )
    day = F.unix_date("week_start").cast("long")
    return (
        picks.groupBy("week_start")
        .agg(F.to_json(weights).alias("weights"))
        .select(
            (first_seq + day).alias("seq"),
            F.lit(model_id).alias("model_id"),
            DAYS.time(day).alias("ts"),
            F.lit(0.0).alias("delay"),
            F.lit("{}").alias("positions"),
            "weights",
        )
    )


def _build_weekly_features(returns: DataFrame, positions: DataFrame) -> DataFrame:
    """Build point-in-time features and the ``outcome`` label for each candidate and ``week_start``."""
    day = F.unix_date(period_start(utc_date("ts"), "week")).alias("day")
    weekly_returns = returns.groupBy("model_id", day).agg(
        F.count("*").alias("periods"),
        F.sum("ret").alias("earned"),
        F.expr("sum(ret * ret) AS squares"),
        (compound_growth() - 1).alias("ret"),
    )
    exposures = book_exposures(positions).groupBy("model_id", day)
    exposures = exposures.agg(
        F.avg("traded").alias("turnover"),
        F.avg("gross").alias("gross"),
        F.avg("net").alias("net"),
    )

    model_window = Window.partitionBy("model_id").orderBy("day")
    week, month, quarter = (
        model_window.rangeBetween(7 - 7 * n, 0)
        for n in (1, _WEEKS_IN_MONTH, _WEEKS_IN_QUARTER)
    )
    next_week = model_window.rangeBetween(7, 7)
    risk_adjusted = {
        name: F.try_divide(
            F.sum("earned").over(frame), F.sqrt(F.sum("squares").over(frame))
        ).alias(name)
        for name, frame in {
            "last_week": week,
            "last_month": month,
            "last_quarter": quarter,
            "outcome": next_week,
        }.items()
    }
    volatility = F.sqrt(F.sum("squares").over(quarter) / F.sum("periods").over(quarter))
    features = weekly_returns.join(exposures, ["model_id", "day"], "left").select(
        "model_id",
        F.date_from_unix_date(F.col("day") + 7).alias("week_start"),
        *risk_adjusted.values(),
        volatility.alias("volatility"),
        F.log(volatility).alias("risk"),
        *[F.avg(name).over(month).alias(name) for name in ("turnover", "gross", "net")],
        F.sum("ret").over(next_week).alias("week_ret"),
    )
    return features.filter(F.col("last_week").isNotNull())


def _standardise(features: DataFrame) -> DataFrame:
    """Convert each variable to a clipped z-score within its week, filling missing values with 0 (the mean)."""
    weekly_stats = features.groupBy("week_start").agg(
        *[F.avg(name).alias(f"{name}_mean") for name in _VARIABLES],
        *[F.stddev_pop(name).alias(f"{name}_std") for name in _VARIABLES],
    )
    z_scores = {
        name: clip(
            F.expr(f"try_divide({name} - {name}_mean, {name}_std)"),
            -_Z_SCORE_LIMIT,
            _Z_SCORE_LIMIT,
        )
        for name in _VARIABLES
    }
    standardised = join_lookup(features, weekly_stats, ["week_start"]).withColumns(
        z_scores
    )
    return standardised.select(features.columns).fillna(0.0, list(_VARIABLES))


def _fit_weekly_rankers(
    features: DataFrame, min_training_weeks: int, ridge_penalty: float
) -> DataFrame:
    """Fit each week's ridge ``slopes`` by accumulating earlier weeks' Gram matrices, all computed in one pass."""
    pairs = list(combinations_with_replacement(_VARIABLES, 2))
    weekly_sums = features.groupBy("week_start").agg(
        F.expr(f"array({', '.join(f'sum({a} * {b})' for a, b in pairs)})")
    )
    gram_upper = np.zeros((len(_VARIABLES), len(_VARIABLES)))
    rankers = []
    for completed_weeks, (week_start, products) in enumerate(
        sorted(weekly_sums.collect())
    ):
        if completed_weeks >= min_training_weeks:
            gram = (
                gram_upper
                + np.triu(gram_upper, 1).T
                + ridge_penalty * np.eye(len(gram_upper))
            )
            rankers.append(
                (week_start, np.linalg.solve(gram[:-1, :-1], gram[:-1, -1]).tolist())
            )
        gram_upper[np.triu_indices(len(gram_upper))] += products
    return create_literal_df(
        features.sparkSession, rankers, "week_start date, slopes array<double>"
    )
