"""Tests for capacity, marginal contribution and overfitting against hand-calculated examples."""

import numpy as np
import pandas as pd
import pytest

from tests.support import (
    create_crypto_bars_df,
    iter_plan_nodes,
    create_returns_df,
    to_pandas,
    utc,
)
from trackrecord import schemas
from trackrecord.functions.times import DAY, MINUTE
from trackrecord.learning.overfitting import selection_overfitting
from trackrecord.operators.bars import deduplicate_bars
from trackrecord.reports.capacity import capacity_backtest
from trackrecord.reports.pooling import marginal_contribution
from trackrecord.session import create_literal_df
from trackrecord.sources.scratch import materialize_step

pytestmark = pytest.mark.usefixtures("overlapping")


def create_daily_returns_df(spark, **series):
    pdf = pd.DataFrame(series, dtype=float)
    return create_returns_df(
        spark, pdf.set_axis(pd.date_range("2024-01-01", periods=len(pdf)))
    )


@pytest.mark.parametrize("chunk", [DAY, 10 * MINUTE], ids=["at once", "in chunks"])
def test_capacity_backtest_limits_fills_by_volume(spark, chunk):
    times = [f"2024-01-10 00:{minute:02}" for minute in (0, 5, 10, 15)]
    bars_df = create_crypto_bars_df(
        spark,
        [("XUSDT", times[0], 4.0), ("XUSDT", times[1], 5.0), ("XUSDT", times[3], 10.0)],
    )
    rows = [
        ("a", utc(time), "position", "X", pos, 0.0)
        for time, pos in zip(times, [1.0, 1.0, 0.0, 0.5])
    ]
    positions_df = create_literal_df(
        spark,
        [*rows, ("pf", utc(times[0]), "weight", "X", 1.0, 0.0)],
        schemas.POSITIONS_SCHEMA,
    )
    # Expected holdings: 0.4, 0.9, 0.9 (unchanged because the bar is missing) and 0.5.
    (row,) = capacity_backtest(
        positions_df, deduplicate_bars(bars_df), "USDT", [1], chunk=chunk
    ).collect()
    assert row[:2] == ("a", 1) and row[2:] == pytest.approx(
        (0.25 + 1, 0.1 + 0.9, 0.4 + 0.5 + 0.4, 0.6 + 0.1 + 0.9)
    )


def test_pool_sharpe_is_undefined_when_only_varying_model_is_excluded(spark):
    report_pdf = to_pandas(
        marginal_contribution(
            create_daily_returns_df(
                spark, steady=[0.1, 0.1, 0.1], lively=[0.3, np.nan, -0.1]
            )
        )
    )
    report_pdf = report_pdf.set_index("model_id")
    assert report_pdf.loc["lively"].tolist() == pytest.approx(
        [2, 1, np.nan, 0], nan_ok=True
    )
    assert report_pdf.loc["steady"].tolist() == pytest.approx(
        [3, 1, 0.2 / 3 / np.std([0.3, 0, -0.1], ddof=1), 0.1]
    )


def test_overfitting_flags_reversing_returns_but_not_consistent_returns(spark):
    reversing_returns = {"early": [3, 5, -3, -5], "late": [-3, -5, 3, 5]}
    result_pdf = to_pandas(
        selection_overfitting(
            create_daily_returns_df(spark, **reversing_returns, flat=[1] * 4), blocks=2
        )
    ).sort_values("split_id")
    assert result_pdf[
        ["split_id", "model_id", "test_rank", "overfit_share"]
    ].values.tolist() == [
        [1, "early", 3, 1],
        [2, "late", 3, 1],
    ]
    result_pdf = to_pandas(
        selection_overfitting(
            create_daily_returns_df(
                spark, **reversing_returns, twin=[8, 9] * 2, skilled=[8, 9] * 2
            ),
            blocks=2,
        )
    )
    assert (
        result_pdf[["model_id", "test_rank", "overfit_share"]].values.tolist()
        == [["skilled", 1, 0]] * 2
    )
    assert selection_overfitting(
        create_daily_returns_df(spark, **reversing_returns), blocks=6
    ).isEmpty()


def test_capacity_backtest_avoids_shuffling_paths_and_carries_idle_holdings_forward(
    spark, monkeypatch
):
    exchange_schemas = []

    def materialize_spy(df, step):
        nodes = iter_plan_nodes(df._jdf.queryExecution().executedPlan())
        exchange_schemas.extend(
            node.schema().simpleString()
            for node in nodes
            if "Exchange" in node.nodeName()
        )
        return materialize_step(df, step)

    monkeypatch.setattr(
        "trackrecord.reports.capacity.materialize_step", materialize_spy
    )
    days = ["2024-01-10", "2024-01-11", "2024-01-12"]
    bars_df = deduplicate_bars(
        create_crypto_bars_df(spark, [("XUSDT", day, 4.0) for day in days])
    )
    rows = [
        (model, utc(day), "position", "X", 1.0, 0.0) for model, day in zip("aba", days)
    ]
    actual = capacity_backtest(
        create_literal_df(spark, rows, schemas.POSITIONS_SCHEMA),
        bars_df,
        "USDT",
        [1, 2],
        chunk=DAY,
    ).collect()
    expected_unfilled = {
        ("a", 1): 0.6 + 0.2,
        ("a", 2): 0.8 + 0.6,
        ("b", 1): 0.6,
        ("b", 2): 0.8,
    }
    assert {row[:2]: row.unfilled for row in actual} == pytest.approx(expected_unfilled)
    assert not any("path" in schema for schema in exchange_schemas)
