"""Tests for the crypto job against a hand-calculated example."""

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from tests.support import (
    create_crypto_bars_df,
    collect_series_by_key,
    create_submissions_df,
    to_pandas,
    utc,
)
from trackrecord.functions.times import MINUTE
from trackrecord.markets import CRYPTO
from trackrecord.plans.analysis import CryptoAnalysis, MissingBarsError

pytestmark = pytest.mark.usefixtures("overlapping")

CLOCK = utc("2024-01-10 00:15")
SUBMISSIONS = [
    ("a", "2024-01-10 00:00", {"BTC": 1}),
    ("a", "2024-01-10 00:10", {"BTC": 9}),
    ("a", "2024-01-10 00:10", {"ETH": -0.5}),
    ("b", "2024-01-10 00:02", {"BTC": 0.5, "ETH": 0.5, "XRP": 0}),
    ("pf", "2024-01-10 00:00", None, {"a": 0.5, "b": 0.5, "ghost": 1}),
    ("portfolio:x", "2024-01-10 00:00", {"BTC": 1}),
    ("old", "2024-01-08 00:01", {"BTC": 1}),
]
CLOSES = {"BTCUSDT": [100.0, 110.0, 99.0, 99.0], "ETHUSDT": [10.0, 10.0, 12.0, 9.0]}
BARS = [
    (pair, f"2024-01-10 00:{5 * step:02}", CLOSES[pair][step])
    for pair in CLOSES
    for step in range(4)
]
EXPECTED_RETURNS = {
    "a": [0.1, -0.1, 0.125],
    "b": [0, 0.05, -0.125],
    "pf": [0.05, -0.025, 0],
}
BARS_WITH_GAP = [bar for bar in BARS if bar[:2] != ("ETHUSDT", "2024-01-10 00:05")]


def create_analysis(spark, submissions=SUBMISSIONS, **overrides) -> CryptoAnalysis:
    return CryptoAnalysis(
        create_submissions_df(spark, submissions), CLOCK, replace(CRYPTO, **overrides)
    )


def returns_by_model(spark, analysis, bars=BARS) -> dict:
    return collect_series_by_key(
        analysis.returns(create_crypto_bars_df(spark, bars)), "model_id", "ret"
    )


def test_missing_return_drops_timestamp_for_all_models(spark):
    assert returns_by_model(spark, create_analysis(spark), BARS_WITH_GAP) == {
        "a": [0.1, 0.125],
        "b": [0, -0.125],
        "pf": [0.05, 0],
    }


def test_missing_returns_count_as_zero_when_incomplete_timestamps_are_allowed(spark):
    assert returns_by_model(
        spark, create_analysis(spark, complete_times_only=False), BARS_WITH_GAP
    )["b"] == [0, -0.05, -0.125]


def test_all_series_stores_every_active_symbol_for_every_model(spark):
    assert create_analysis(spark, all_series=True).positions().count() == 3 * 5 * 5


def test_offset_grid_matches_no_bars_unless_clock_aligned(spark):
    submissions = [SUBMISSIONS[3]]
    assert returns_by_model(spark, create_analysis(spark, submissions)) == {}
    assert returns_by_model(
        spark, create_analysis(spark, submissions, clock_aligned=True)
    ) == {"b": EXPECTED_RETURNS["b"]}


def test_execution_delay_postpones_targets(spark):
    submissions = [
        ("a", "2024-01-10 00:00", {"BTC": 1}, None, 60.0),
        ("b", "2024-01-10 00:00", {"BTC": 1}, None, 61.0),
    ]
    positions_df = create_analysis(
        spark, submissions, execution_delay=4 * MINUTE
    ).positions()
    assert collect_series_by_key(positions_df, "model_id", "pos") == {
        "a": [0, 1, 1, 1],
        "b": [0, 0, 1, 1],
    }


def test_delayed_grid_starts_one_step_before_first_executable_time(spark):
    start = utc("2024-01-10 09:00")
    bars = [
        ("BTCUSDT", f"{start + 5 * step * MINUTE:%F %T}", 100.0 + step)
        for step in range(40)
    ]
    submissions_df = create_submissions_df(
        spark, [("a", "2024-01-10 10:00", {"BTC": 1}, None, 3600.0)]
    )
    analysis = CryptoAnalysis(
        submissions_df,
        utc("2024-01-10 12:00"),
        replace(CRYPTO, execution_delay=4 * MINUTE),
    )
    times = to_pandas(analysis.returns(create_crypto_bars_df(spark, bars)))["ts"]
    assert (len(times), f"{times.min():%H:%M}") == (14, "10:55")


def test_output_is_empty_when_all_targets_are_in_the_future(spark):
    analysis = create_analysis(spark, [("a", "2024-01-11 00:00", {"BTC": 1})])
    assert analysis.positions().isEmpty() and returns_by_model(spark, analysis) == {}


@pytest.mark.parametrize(
    ("depth", "expected"),
    [
        (1, {"leaf": 1, "mid": 0.5, "loop": 1.5}),
        (3, {"leaf": 1, "mid": 0.5, "top": 0.25, "loop": 1.875}),
    ],
)
def test_nested_and_cyclic_portfolios_resolve_to_configured_depth(
    spark, depth, expected
):
    submissions = [
        ("leaf", "2024-01-10 00:15", {"BTC": 1}),
        ("mid", "2024-01-10 00:15", None, {"leaf": 0.5}),
        ("top", "2024-01-10 00:15", None, {"mid": 0.5}),
        ("loop", "2024-01-10 00:15", {"BTC": 1}, {"loop": 0.5}),
    ]
    positions_df = (
        create_analysis(spark, submissions, depth=depth)
        .positions()
        .where(F.col("kind") == "position")
    )
    assert collect_series_by_key(positions_df, "model_id", "pos") == {
        model: [0, pos] for model, pos in expected.items()
    }


def test_every_symbol_without_bars_is_reported(spark):
    symbols = [f"S{index:03}" for index in range(150)]
    with pytest.raises(MissingBarsError, match="150 symbol") as exc_info:
        returns_by_model(
            spark,
            create_analysis(
                spark, [("a", "2024-01-10 00:00", dict.fromkeys([*symbols, "BTC"], 1))]
            ),
        )
    assert (
        sorted(
            symbol for (symbol,) in spark.read.parquet(exc_info.value.folder).collect()
        )
        == symbols
    )


def test_zero_net_position_does_not_propagate_to_parent(spark):
    submissions = [
        ("leaf", "2024-01-10 00:15", {"X": -0.75}),
        ("mid", "2024-01-10 00:15", {"X": 0.125}, {"leaf": 1}),
        ("hedged", "2024-01-10 00:15", {"X": 0.625}, {"mid": 1}),
        ("top", "2024-01-10 00:15", None, {"hedged": 0.1}),
    ]
    positions_df = create_analysis(spark, submissions).positions().where("symbol = 'X'")
    assert collect_series_by_key(positions_df, "model_id", "pos") == {
        "leaf": [0, -0.75],
        "mid": [0, -0.625],
    }


def test_targets_start_from_zero_and_are_priced_only_at_complete_timestamps(spark):
    analysis = create_analysis(spark, SUBMISSIONS[:3])
    assert collect_series_by_key(analysis.targets(), "symbol", "pos") == {
        "BTC": [0, 1, 1, 0, 0],
        "ETH": [0, 0, 0, -0.5, -0.5],
    }
    priced_df = analysis.priced_positions(create_crypto_bars_df(spark, BARS_WITH_GAP))
    assert collect_series_by_key(priced_df, "symbol", "ret") == {
        "BTC": [0.1],
        "ETH": [-0.25],
    }
