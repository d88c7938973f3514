"""Tests for the stock job against hand-calculated results."""

import math

import pytest

from tests.support import collect_series_by_key, create_submissions_df, to_pandas, utc
from trackrecord import schemas
from trackrecord.markets import STOCK
from trackrecord.operators.bars import (
    adjusted_prices,
    align_returns,
    deduplicate_bars,
    session_returns,
)
from trackrecord.operators.sessions import carry_forward_snapshots
from trackrecord.plans.analysis import MissingBarsError, StockAnalysis
from trackrecord.session import create_literal_df

pytestmark = pytest.mark.usefixtures("overlapping")

CLOCK = utc("2024-01-10 07:00")
SUBMISSIONS = [
    ("a", "2024-01-09 00:00", {"AAA": 1}),
    ("a", "2024-01-09 06:00", {"AAA": 0.5}),
    ("b", "2024-01-09 00:00", {"BBB": 1}),
    ("b", "2024-01-09 02:30", {"AAA": -1}),
    ("b", "2024-01-10 00:00", {"BBB": 1}),
    ("pf-equal", "2024-01-09 00:00", {"AAA": 100}),
]
DAILY_BARS = [
    ("AAA", "2024-01-09", 100.0, 125.0, 100.0, 110.0, 1.0),
    ("AAA", "2024-01-10", 66.0, 66.0, 66.0, 72.6, 0.5),
    ("AAA", "2024-01-10", 66.0, 66.0, 66.0, 72.6, 0.5),
    ("BBB", "2024-01-09", 50.0, None, 50.0, 40.0, 1.0),
    ("BBB", "2024-01-10", 50.0, 55.0, 55.0, 44.0, 1.0),
]


@pytest.fixture(scope="module")
def bars(spark):
    rows = [
        (
            seq,
            symbol,
            int(utc(day).timestamp()),
            op,
            200.0,
            1.0,
            mo_cl,
            af_op,
            cl,
            1.0,
            factor,
        )
        for seq, (symbol, day, op, mo_cl, af_op, cl, factor) in enumerate(DAILY_BARS)
    ]
    return create_literal_df(spark, rows, schemas.STOCK_BARS_SCHEMA)


@pytest.fixture(scope="module")
def analysis(spark):
    return StockAnalysis(create_submissions_df(spark, SUBMISSIONS), CLOCK, STOCK)


def test_returns_are_split_adjusted_and_missing_price_zeroes_all_four_legs(bars):
    aligned_df = align_returns(
        session_returns(deduplicate_bars(bars)), bars.select("symbol").distinct(), 0.0
    )
    assert collect_series_by_key(aligned_df, "symbol", "ret") == {
        "AAA": [0.25, -0.2, 0.1, 0.2, 0, 0, 0.1],
        "BBB": [0, 0, 0, 0, 0.1, 0, -0.2],
    }


def test_daily_legs_compound_to_adjusted_open_to_open_return(bars):
    adjusted_opens = collect_series_by_key(
        adjusted_prices(deduplicate_bars(bars)), "symbol", "adj_op"
    )["AAA"]
    leg_returns = collect_series_by_key(
        session_returns(deduplicate_bars(bars)), "symbol", "ret"
    )["AAA"]
    assert adjusted_opens == [50, 66]
    assert math.prod(1 + ret for ret in leg_returns[:4]) == pytest.approx(66 / 50)


def test_benchmark_averages_only_models_present(analysis):
    positions = collect_series_by_key(
        analysis.positions(), ["model_id", "symbol"], "pos"
    )
    assert positions["pf-equal", "AAA"] == [0.5, 0, 0, 0.5, 0, 0, 0]
    assert positions["pf-equal", "BBB"] == [0.5, 0, 0, 0, 1, 1, 1]


def test_pos_diff_ignores_initial_position_but_records_close(analysis):
    assert collect_series_by_key(
        analysis.positions(), ["model_id", "symbol"], "pos_diff"
    )["b", "BBB"] == [0, -1, 0, 1, 0, 0]


def test_returns(analysis, bars):
    assert collect_series_by_key(analysis.returns(bars), "model_id", "ret") == {
        "a": [0.25, -0.2, 0.1, 0.1, 0, 0, 0],
        "b": [0, 0.2, -0.1, 0, 0.1, 0, -0.2],
        "pf-equal": [0.125, 0, 0, 0.1, 0.1, 0, -0.2],
    }


def test_missing_bars_error_includes_symbol(analysis, bars):
    with pytest.raises(MissingBarsError, match="'BBB'"):
        analysis.returns(bars.where("symbol = 'AAA'"))


def test_portfolio_counts_as_flat_in_benchmark_returns(spark, bars):
    rows = [
        ("a", "2024-01-09 06:00", {"AAA": 1}),
        ("pf", "2024-01-09 06:00", None, {"a": 1}),
    ]
    returns_df = StockAnalysis(
        create_submissions_df(spark, rows), CLOCK, STOCK
    ).returns(bars)
    assert collect_series_by_key(returns_df, "model_id", "ret") == {
        "a": [0.2],
        "pf": [0],
        "pf-equal": [0.1],
    }


def test_carry_forward_matches_on_hour_only_and_never_overwrites(spark):
    rows = [
        ("late", "2024-01-09 00:45", {"AAA": 1}),
        ("emptied", "2024-01-09 02:30", None),
        ("emptied", "2024-01-09 00:00", {"AAA": 1}),
    ]
    snapshots_pdf = to_pandas(
        carry_forward_snapshots(create_submissions_df(spark, rows))
    )
    assert sorted(
        zip(snapshots_pdf["ts"].dt.strftime("%H:%M"), snapshots_pdf["seq"])
    ) == [
        ("00:00", 3),
        ("00:45", 1),
        ("02:30", 2),
        ("03:15", 1),
        ("03:30", 2),
    ]
