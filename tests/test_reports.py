"""Test report properties that the reference SQL comparisons do not cover."""

import numpy as np
import pandas as pd
import pytest

from tests.support import parametrize_datasets, create_returns_df, run_sql, to_pandas
from trackrecord.functions.times import MINUTE
from trackrecord.queries import sql_terms as sql
from trackrecord.queries.attribution import MAIN_COINS
from trackrecord.queries.catalog import QUERIES
from trackrecord.reports import attribution, risk

pytestmark = pytest.mark.usefixtures("overlapping")


@pytest.mark.parametrize(
    "name",
    [
        "cumulative_returns",
        "model_turnover",
        "model_positions",
        "symbol_turnover",
        "raw_submissions",
    ],
)
def test_panels_are_sorted_by_timestamp_with_nulls_last(spark, awkward_dir, name):
    timestamps = to_pandas(QUERIES[name](spark, awkward_dir))["ts"]
    assert timestamps.fillna(pd.Timestamp("2100-01-01")).is_monotonic_increasing


def test_models_are_listed_in_byte_order(spark, awkward_dir):
    names = [name for (name,) in QUERIES["list_models"](spark, awkward_dir).collect()]
    assert names == sorted(names, key=str.encode)


def test_model_filter_is_safe_from_sql_injection(spark, awkward_dir):
    assert QUERIES["model_positions"](spark, awkward_dir, "' OR '' = '").isEmpty()
    assert not QUERIES["model_positions"](spark, awkward_dir, 'it\'s "q"\\').isEmpty()


def test_ewma_matches_pandas_on_high_frequency_data(spark):
    timestamps = pd.date_range("2024-01-01 18:00", periods=40_000, freq="s")
    returns_pdf = pd.DataFrame(
        {"fast": np.random.default_rng(0).normal(0, 0.001, len(timestamps))}, timestamps
    )
    returns_pdf.iloc[:3] = 0.0
    actual = to_pandas(
        risk.ewma_volatility(create_returns_df(spark, returns_pdf))
    ).sort_values("ts")
    expected = np.sqrt((returns_pdf["fast"] ** 2).ewm(alpha=0.06, adjust=False).mean())
    np.testing.assert_allclose(actual["volatility"], expected, rtol=1e-10)
    np.testing.assert_allclose(
        actual["leverage"], (0.001 / expected.shift()).clip(upper=3), rtol=1e-10
    )


def test_rolling_risk_supports_arbitrary_window_size(spark):
    rng = np.random.default_rng(0)
    timestamps = pd.to_datetime(np.sort(rng.choice(2000, 600, replace=False)), unit="m")
    returns_pdf = pd.DataFrame({"m": rng.normal(size=len(timestamps))}, timestamps)
    actual = to_pandas(
        risk.rolling_risk(create_returns_df(spark, returns_pdf), 17 * MINUTE)
    ).sort_values("ts")
    expected = returns_pdf["m"].rolling("17min").agg(["count", "mean", "std", "min"])
    np.testing.assert_allclose(
        actual[["periods", "mean_ret", "volatility", "worst_ret"]], expected, rtol=1e-8
    )


def assert_percentiles(
    actual: pd.DataFrame,
    data: pd.DataFrame,
    by: list[str],
    value_col: str,
    count_col: str,
) -> None:
    sorted_values = {key: np.sort(group[value_col]) for key, group in data.groupby(by)}
    assert actual.groupby(by).ngroups == len(sorted_values)
    for key, group in actual.sort_values("percent").groupby(by):
        size = len(sorted_values[key])
        assert (
            group[value_col].is_monotonic_increasing
            and (group[count_col] == size).all()
        )
        for percent, estimate in zip(group["percent"], group[value_col]):
            ranks = np.flatnonzero(sorted_values[key] == estimate) + 1
            assert np.abs(ranks - size * percent / 100).min() <= 0.002 * size + 1


@parametrize_datasets
def test_return_quantiles_are_within_rank_tolerance(spark, folders, folder):
    data_dir = folders[folder]
    source = """SELECT 'model' AS scope, model_id, ret FROM crypto_return_store
                UNION ALL SELECT 'pool', '', ret FROM crypto_return_store"""
    actual = to_pandas(QUERIES["return_quantiles"](spark, data_dir))
    assert_percentiles(
        actual,
        to_pandas(run_sql(data_dir, source)),
        ["scope", "model_id"],
        "ret",
        "periods",
    )


@parametrize_datasets
def test_delay_percentiles_are_within_rank_tolerance(spark, folders, folder):
    data_dir = folders[folder]
    source = " UNION ALL ".join(
        f"""SELECT '{market}' AS market, CAST(ts AS DATE) AS trade_date, delay
            FROM {sql.submissions(market)} WHERE isfinite(delay)"""
        for market in ("crypto", "stock")
    )
    actual = to_pandas(QUERIES["delay_percentiles"](spark, data_dir))
    assert_percentiles(
        actual,
        to_pandas(run_sql(data_dir, source)),
        ["market", "trade_date"],
        "delay",
        "submissions",
    )


@parametrize_datasets
def test_distinct_holders_are_close_to_exact_counts(spark, folders, folder):
    data_dir = folders[folder]
    query = f"""
        SELECT symbol, period_kind, CAST(date_trunc(period_kind, ts) AS DATE) AS period_start,
               count(DISTINCT model_id) AS exact
        FROM {sql.explode_nonzero_entries(sql.snapshots("stock"))}, (VALUES ('day'), ('week'), ('month')) kinds(period_kind)
        GROUP BY ALL"""
    pdf = to_pandas(QUERIES["distinct_holders"](spark, data_dir)).merge(
        to_pandas(run_sql(data_dir, query)), "outer"
    )
    np.testing.assert_allclose(pdf["holders"], pdf["exact"], rtol=0.05)


@parametrize_datasets
def test_market_betas_match_least_squares(spark, folders, folder):
    data_dir = folders[folder]
    coin_returns = to_pandas(
        run_sql(data_dir, f"SELECT * FROM {sql.COIN_RETURNS} WHERE ret > -1")
    )
    factors = coin_returns.pivot(index="ts", columns="symbol", values="ret")[
        list(MAIN_COINS)
    ].dropna()
    observations = to_pandas(
        run_sql(data_dir, "SELECT * FROM crypto_return_store")
    ).join(factors, "ts", "inner")
    expected = {}
    for model, group in observations.groupby("model_id"):
        if len(group) >= 30:
            coefs, [ss_res], *_ = np.linalg.lstsq(
                np.c_[np.ones(len(group)), group[list(MAIN_COINS)]], group["ret"]
            )
            r2 = (
                1 - ss_res / (len(group) * group["ret"].var(ddof=0))
                if group["ret"].nunique() > 1
                else np.nan
            )
            expected[model] = [len(group), *coefs, r2]
    actual = to_pandas(QUERIES["market_betas"](spark, data_dir)).set_index("model_id")
    assert sorted(actual.index) == sorted(expected)
    np.testing.assert_allclose(
        actual.loc[list(expected)], list(expected.values()), rtol=1e-8, atol=1e-12
    )


@pytest.mark.parametrize("third", ["0.3 * x - 1.7 * y + 0.001", "0 * x + 0.001"])
def test_market_betas_are_null_for_collinear_factors(spark, third):
    timestamps = pd.date_range("2024-01-01", periods=50, freq="h")
    pdf = pd.DataFrame(
        np.random.default_rng(0).normal(0, 0.01, (50, 3)),
        timestamps,
        ["x", "y", "model"],
    )
    factors_df = create_returns_df(
        spark, pdf.assign(z=pdf.eval(third))
    ).withColumnRenamed("model_id", "symbol")
    betas_df = attribution.market_betas(
        create_returns_df(spark, pdf[["model"]]), factors_df, ["x", "y", "z"]
    )
    assert betas_df.collect() == [("model", 50, *[None] * 5)]
