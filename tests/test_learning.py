"""Tests for fitted models against brute-force results, synthetic ground truth and held-out data."""

import json

import numpy as np
import pandas as pd
import pytest

from tests.support import (
    assert_same_rows,
    parametrize_datasets,
    create_returns_df,
    run_sql,
    to_pandas,
)
from trackrecord.learning import allocation, confidence, factors, selection, similarity
from trackrecord.markets import STOCK
from trackrecord.operators.submissions import snapshots
from trackrecord.queries import sql_terms as sql
from trackrecord.queries.assurance import bad_tick_backtest
from trackrecord.schemas import SUBMISSIONS_SCHEMA
from trackrecord.sources.tables import Tables

pytestmark = pytest.mark.usefixtures("overlapping")


def load_stock_returns(data_dir: str) -> pd.DataFrame:
    returns_pdf = to_pandas(run_sql(data_dir, "SELECT * FROM stock_return_store"))
    return returns_pdf.pivot(index="ts", columns="model_id", values="ret")


def shrunk_covariance(returns_pdf: pd.DataFrame) -> np.ndarray:
    covariance = returns_pdf.cov().to_numpy()
    return 0.9 * covariance + 0.1 * np.diag(np.diag(covariance))


def generate_random_returns(
    num_models: int, num_periods: int, seed: int = 0, freq: str = "6h"
) -> pd.DataFrame:
    values = np.random.default_rng(seed).normal(0, 0.01, (num_periods, num_models))
    times = pd.date_range("2024-01-01", periods=num_periods, freq=freq)
    return pd.DataFrame(values, times, [f"m{index:03}" for index in range(num_models)])


def assert_risk_parity(weights_pdf: pd.DataFrame, data_dir: str) -> None:
    returns_pdf = load_stock_returns(data_dir).fillna(0)
    edges = run_sql(
        data_dir,
        "SELECT DISTINCT model_id, symbol FROM stock_position_store WHERE kind = 'weight'",
    )
    non_constant_models = returns_pdf.columns[returns_pdf.nunique() > 1]
    expected = [
        edge
        for edge in to_pandas(edges).itertuples(index=False)
        if edge.symbol in non_constant_models
    ]
    assert sorted(zip(weights_pdf["model_id"], weights_pdf["child_id"])) == sorted(
        expected
    )
    for _, portfolio_pdf in weights_pdf.groupby("model_id"):
        weights = portfolio_pdf["weight"].to_numpy()
        risk_contributions = weights * (
            shrunk_covariance(returns_pdf[portfolio_pdf["child_id"]]) @ weights
        )
        assert weights.min() > 0 and weights.sum() == pytest.approx(1)
        np.testing.assert_allclose(
            risk_contributions, risk_contributions.mean(), rtol=1e-8
        )
        np.testing.assert_allclose(
            portfolio_pdf["volatility"], np.sqrt(risk_contributions.sum()), rtol=1e-8
        )


def test_risk_parity_holds_for_portfolio_too_large_for_one_task(spark, awkward_dir):
    tables = Tables(spark, awkward_dir, STOCK)
    weights_df = allocation.risk_parity_weights(
        tables.positions(), tables.returns(), task_cells=500
    )
    assert_risk_parity(to_pandas(weights_df), awkward_dir)


@pytest.mark.parametrize("subspace", [factors.SUBSPACE_DIM, 30])
@parametrize_datasets
def test_market_factors_match_svd(spark, folders, folder, subspace):
    data_dir = folders[folder]
    daily_returns_sql = f"SELECT symbol, ts, cl / op - 1 AS ret FROM {sql.bars('stock')} WHERE op > 0 AND cl > 0"
    returns_pdf = (
        to_pandas(run_sql(data_dir, daily_returns_sql))
        .pivot(index="ts", columns="symbol", values="ret")
        .fillna(0)
    )
    _, singular_values, components = np.linalg.svd(
        returns_pdf - returns_pdf.mean(), full_matrices=False
    )
    factors_pdf = to_pandas(
        factors.market_factors(Tables(spark, data_dir, STOCK).bars(), subspace=subspace)
    )
    loadings_pdf = factors_pdf.pivot(
        index="component", columns="symbol", values="loading"
    )
    np.testing.assert_allclose(
        loadings_pdf,
        components[:3] * np.sign(components[:3].sum(1, keepdims=True)),
        atol=1e-7,
    )
    variance_shares = factors_pdf.groupby("component")["variance_share"].first()
    np.testing.assert_allclose(
        variance_shares, singular_values[:3] ** 2 / (singular_values**2).sum()
    )


def test_correlation_search_handles_near_threshold_pairs_and_many_scaled_copies(spark):
    originals_pdf = generate_random_returns(100, 120)
    noisy_copies_pdf = (
        originals_pdf + 0.44 * generate_random_returns(100, 120, seed=1) + 0.05
    ).add_suffix(" twin")
    scaled_copies_pdf = pd.concat(
        {f"copy{index}": (index + 1) * originals_pdf["m000"] for index in range(100)},
        axis=1,
    )
    returns_pdf = pd.concat(
        [originals_pdf, noisy_copies_pdf, scaled_copies_pdf], axis=1
    )
    exact_correlations = returns_pdf.corr().stack()
    expected_pairs = {
        (a, b)
        for (a, b), correlation in exact_correlations.items()
        if a < b and correlation >= 0.9
    }

    pairs_pdf = to_pandas(
        similarity.find_correlated_models(create_returns_df(spark, returns_pdf))
    ).set_index(["model_a", "model_b"])
    assert pairs_pdf.index.is_unique and set(pairs_pdf.index) <= expected_pairs
    assert (
        len([pair for pair in expected_pairs if exact_correlations[pair] < 0.92]) > 30
    )
    assert len(expected_pairs - set(pairs_pdf.index)) <= 1
    np.testing.assert_allclose(
        pairs_pdf["correlation"], exact_correlations[pairs_pdf.index]
    )


def test_sharpe_intervals_cover_zero_for_autocorrelated_noise_and_detect_skill(spark):
    # Each shock persists for four periods; this autocorrelation doubles the true standard error.
    returns_pdf = generate_random_returns(200, 1200).rolling(4).sum().dropna()
    skilled_returns = returns_pdf.pop("m000") + 0.008
    short_histories = {
        "brief": skilled_returns.head(30),
        "six weeks": returns_pdf["m001"].head(168),
        "two rows": returns_pdf["m001"].head(2),
    }
    returns_pdf = returns_pdf.join(
        pd.DataFrame({"gifted": skilled_returns, "flat": 0.0, **short_histories})
    )
    intervals_pdf = to_pandas(
        confidence.sharpe_confidence(create_returns_df(spark, returns_pdf), 1000)
    ).set_index("model_id")

    unskilled_pdf = intervals_pdf.drop(["gifted", "flat", *short_histories])
    np.testing.assert_allclose(
        unskilled_pdf["sharpe"],
        (returns_pdf.mean() / returns_pdf.std() * 1000**0.5)[unskilled_pdf.index],
    )
    assert (
        0.9 <= ((unskilled_pdf["low"] < 0) & (unskilled_pdf["high"] > 0)).mean() <= 0.99
    )
    assert (unskilled_pdf["joint_low"] < unskilled_pdf["low"]).all() and (
        unskilled_pdf["joint_p_value"] > 0.05
    ).all()
    assert list(intervals_pdf.index[intervals_pdf["skilled"]]) == ["gifted"]
    assert (
        intervals_pdf.loc["flat", ["low", "joint_high", "joint_p_value"]].isna().all()
    )
    widths = (intervals_pdf["high"] - intervals_pdf["low"])[
        ["gifted", "six weeks", "two rows"]
    ]
    assert widths.is_monotonic_increasing and intervals_pdf.drop("flat").notna().all(
        axis=None
    )


def test_correlation_is_numerically_stable_for_nearly_constant_series(spark):
    returns_pdf = 0.01 + 1e-9 * generate_random_returns(3, 120)
    returns_pdf["twin"] = (
        returns_pdf["m000"] + 1e-10 * generate_random_returns(1, 120, seed=1)["m000"]
    )
    [pair] = similarity.find_correlated_models(
        create_returns_df(spark, returns_pdf)
    ).collect()
    assert pair == (
        "m000",
        "twin",
        pytest.approx(returns_pdf["m000"].corr(returns_pdf["twin"]), abs=1e-6),
    )


def test_correlation_search_handles_shape_hash_collisions(spark, monkeypatch):
    monkeypatch.setattr(
        similarity,
        "_with_shape",
        lambda cells, axes, df: df.selectExpr("*", "0L AS shape"),
    )
    returns_pdf = generate_random_returns(3, 120)
    returns_pdf["twin"] = 2 * returns_pdf["m000"]
    assert similarity.find_correlated_models(
        create_returns_df(spark, returns_pdf)
    ).collect() == [("m000", "twin", pytest.approx(1))]


def test_walk_forward_selects_skilled_models_without_look_ahead(spark, awkward_dir):
    returns_pdf = generate_random_returns(40, 14 * 28)
    skilled_models = returns_pdf.columns[:5]
    returns_pdf[skilled_models] += 0.005
    positions_df = Tables(spark, awkward_dir, STOCK).positions()
    selected_df = selection.walk_forward_model_selection(
        create_returns_df(spark, returns_pdf), positions_df, "pf-equal", picks=5
    )
    selected_pdf = to_pandas(selected_df)
    assert (
        selected_pdf["model_id"].isin(skilled_models).mean() > 0.9
        and selected_pdf["week_ret"].mean() > 0.1
    )
    np.testing.assert_allclose(selected_pdf.groupby("week_start")["weight"].sum(), 1)

    returns_pdf[returns_pdf.index >= "2024-03-04"] *= -1
    reselected_df = selection.walk_forward_model_selection(
        create_returns_df(spark, returns_pdf), positions_df, "pf-equal", picks=5
    )
    assert_same_rows(
        *[
            df.where("week_start <= DATE '2024-03-04'").drop("week_ret")
            for df in (selected_df, reselected_df)
        ]
    )

    first_submission = (
        to_pandas(selection.as_submissions(selected_df, "pf-picked"))
        .sort_values("ts")
        .iloc[0]
    )
    first_week_pdf = selected_pdf[
        selected_pdf["week_start"] == first_submission["ts"].date()
    ]
    assert json.loads(first_submission["weights"]) == pytest.approx(
        dict(zip(first_week_pdf["model_id"], first_week_pdf["weight"]))
    )
