"""Tests that forecasts cover exactly the expected cases, beat a naive baseline on held-out data and avoid look-ahead."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    create_crypto_bars_df,
    create_submissions_df,
    to_pandas,
    utc,
)
from trackrecord.functions.times import timestamp_lit
from trackrecord.learning.dropout import model_dropout_forecast
from trackrecord.learning.volatility import volatility_forecast
from trackrecord.markets import CRYPTO
from trackrecord.queries import sql_terms as sql
from trackrecord.sources.tables import Tables

pytestmark = pytest.mark.usefixtures("overlapping")


def relative_mae(forecast_df: DataFrame) -> float:
    """Return the mean absolute error of a volatility forecast divided by that of its baseline."""
    forecast_pdf = to_pandas(forecast_df)
    assert (forecast_pdf["forecast"] >= 0).all()
    mae = (
        forecast_pdf[["forecast", "baseline"]]
        .sub(forecast_pdf["realized"], axis=0)
        .abs()
        .mean()
    )
    return mae["forecast"] / mae["baseline"]


def roc_auc(forecast_df: DataFrame) -> float:
    """Return the ROC AUC: the probability that a model that dropped out has a higher risk than a retained one."""
    forecast_pdf = to_pandas(forecast_df)
    assert forecast_pdf["risk"].between(0, 1).all()
    dropped_risks = forecast_pdf["risk"][forecast_pdf["dropped"]].to_numpy()
    retained_risks = forecast_pdf["risk"][~forecast_pdf["dropped"]].to_numpy()
    return (np.sign(dropped_risks[:, None] - retained_risks).mean() + 1) / 2


def test_volatility_forecast_beats_baseline_despite_bad_ticks_and_stale_prices(spark):
    rng = np.random.default_rng(0)
    times = pd.date_range("2024-01-01", periods=4 * 288, freq="5min").astype(str)
    bars = [("FROZEN", time, 1.0) for time in times]
    for pair_index in range(5):
        volatility = 0.002 * np.exp(np.sin(np.arange(len(times)) / 40 + pair_index))
        closes = np.exp(np.cumsum(rng.normal(0, volatility)))
        closes[rng.choice(len(times) // 2, 3)] *= [0, np.nan, 1.05]
        bars += [
            (f"P{pair_index}", time, close)
            for time, close in zip(times, closes.tolist())
        ]
    assert (
        relative_mae(
            volatility_forecast(create_crypto_bars_df(spark, bars), utc("2024-01-04"))
        )
        < 0.7
    )


def test_erratic_delays_predict_dropout_at_cutoff(spark):
    rng = np.random.default_rng(0)
    hours = pd.date_range("2024-01-01", periods=8 * 24, freq="h").astype(str)
    submissions = [(None, hours[0], None), ("m0", None, None)]
    for model_index in range(60):
        dropout_hour = len(hours) + 24 if model_index % 2 else 12 * rng.integers(3, 14)
        for hour, time in enumerate(hours[:dropout_hour]):
            delay = (
                rng.exponential(100 if hour >= dropout_hour - 24 else 5)
                if rng.random() > 0.05
                else np.nan
            )
            submissions.append((f"m{model_index}", time, None, None, delay))
    forecast_df = model_dropout_forecast(
        create_submissions_df(spark, submissions), utc("2024-01-06"), utc("2024-01-08")
    )
    assert roc_auc(forecast_df) > 0.95


def test_dropout_risk_ignores_submissions_after_cutoff(spark, awkward_dir):
    submissions_df = Tables(spark, awkward_dir, CRYPTO).submissions()
    cutoff = utc("2024-03-18")
    before_cutoff_df = submissions_df.where(F.col("ts") < timestamp_lit(cutoff))
    assert_same_rows(
        *[
            model_dropout_forecast(df, cutoff, cutoff).drop("dropped")
            for df in (submissions_df, before_cutoff_df)
        ]
    )


def test_overdue_model_has_higher_risk_without_dropout_history(spark):
    hours_by_model = {"regular": range(24), "silent": range(14)}
    submissions_df = create_submissions_df(
        spark,
        [
            (model, f"2024-01-01 {hour:02}:00", None)
            for model in hours_by_model
            for hour in hours_by_model[model]
        ],
    )
    cutoff = utc("2024-01-02")
    risks = dict(
        model_dropout_forecast(submissions_df, cutoff, cutoff)
        .select("model_id", "risk")
        .collect()
    )
    assert 0 <= risks["regular"] < risks["silent"] <= 1
