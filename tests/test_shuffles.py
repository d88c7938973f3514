"""Test that batch and streaming jobs minimize shuffles and rewrites without changing results."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    create_crypto_bars_df,
    iter_plan_nodes,
    plan_text,
    create_submissions_df,
    utc,
)
from trackrecord.functions.times import HOUR, from_micros
from trackrecord.markets import CRYPTO
from trackrecord.operators import bars, books, portfolios
from trackrecord.operators.keyed import NUM_KEY_BUCKETS
from trackrecord.plans.analysis import create_analysis
from trackrecord.session import create_literal_df


def test_coin_returns_shuffle_only_close_price(spark):
    plan = plan_text(
        bars.coin_returns(
            create_crypto_bars_df(spark, [("BTCUSDT", "2024-01-10", 1.0)]), "USDT"
        )
    )
    assert "max_by(cl" in plan and "max_by(op" not in plan


@pytest.mark.parametrize("column, value", [("op", "NULL"), ("volume", "double('NaN')")])
def test_coin_returns_exclude_incomplete_bars(spark, column, value):
    raw_df = create_crypto_bars_df(
        spark, [("BTCUSDT", f"2024-01-10 0{hour}:00", hour + 1.0) for hour in range(3)]
    )
    raw_df = raw_df.withColumn(column, F.expr(f"if(seq = 1, {value}, {column})"))
    assert [row.ret for row in bars.coin_returns(raw_df, "USDT").collect()] == [0.5]


def test_grid_returns_are_partitioned_by_key_bucket(spark):
    df = create_submissions_df(
        spark,
        [(f"m{index}", "2024-01-10", {"BTC": 2, "ETH": -1}) for index in range(200)],
    )
    closes = [
        (f"{coin}USDT", f"2024-01-10 0{hour}:00", 2.0**hour)
        for coin in ("BTC", "ETH")
        for hour in range(8)
    ]
    returns = create_analysis(df, utc("2024-01-10 07:00"), CRYPTO).returns(
        create_crypto_bars_df(spark, closes)
    )
    actual = returns.select(
        "ret",
        F.spark_partition_id(),
        F.pmod(F.xxhash64("model_id"), F.lit(NUM_KEY_BUCKETS)),
    ).collect()
    assert [row.ret for row in actual] == [1.0] * 200 * 7
    assert (
        len({partition for _, partition, _ in actual}) == NUM_KEY_BUCKETS
        and len(set(actual)) < 2 * NUM_KEY_BUCKETS
    )


def test_portfolio_is_computed_once_unless_reachable_from_cycle(spark):
    edges = [
        ("top", "mid"),
        ("mid", "leaf"),
        ("loop", "loop"),
        ("loop", "held"),
        ("held", "mid"),
    ]
    passes_df = portfolios.portfolio_passes(
        create_literal_df(spark, edges, "model_id string, symbol string"), 4
    )
    actual = {
        row.model_id: [pass_num for pass_num in row.computed if pass_num]
        for row in passes_df.collect()
    }
    assert actual == {
        "leaf": [],
        "mid": [1],
        "top": [2],
        "held": [1, 2],
        "loop": [1, 2, 3, 4],
    }


@pytest.mark.parametrize("depth", [1, 2, 5])
def test_skipping_passes_preserves_holdings_for_chains_and_cycles(spark, depth):
    edges = [(n, n + 1) for n in range(8)] + [
        (0, 5),
        (9, 10),
        (10, 9),
        (10, 4),
        (11, 11),
        (12, 7),
        (12, 8),
        (13, 9),
    ]
    direct_positions = np.arange(1.0, 16)
    weights = np.zeros((15, 15))
    weights[tuple(zip(*edges))] = np.linspace(-1, 2.1, len(edges))
    rows = [
        (str(parent), "weight", str(child), weights[parent, child], 0)
        for parent, child in edges
    ]
    rows += [
        (str(model), "position", "BTC", pos, 0)
        for model, pos in enumerate(direct_positions)
    ]
    entries_df = create_literal_df(
        spark, rows, "model_id string, kind string, symbol string, pos double, ts int"
    )
    expected = direct_positions
    for _ in range(depth):
        expected = direct_positions + weights @ expected
    actual = (
        portfolios.look_through(entries_df, depth)
        .filter("kind = 'position'")
        .selectExpr("int(model_id)", "pos")
    )
    np.testing.assert_allclose([pos for _, pos in sorted(actual.collect())], expected)


def test_zero_fill_and_position_diff_avoid_shuffling_dense_rows(spark, monkeypatch):
    lengths = {"long": 3000, "short": 1} | {
        f"m{length}": length for length in range(15, 35)
    }
    rows = [
        (
            model,
            from_micros(0) + hour * HOUR,
            "position",
            f"S{hour // 3 % 40}",
            hour + 1.0,
        )
        for model, length in lengths.items()
        for hour in range(length)
    ]
    entries_df = create_literal_df(
        spark,
        rows,
        "model_id string, ts timestamp, kind string, symbol string, pos double",
    )
    sparse_books = books.Books(
        entries_df.select("model_id", "ts"), entries_df.filter("pos % 7 != 0")
    )
    expected = books.with_position_diff(books.zero_fill(sparse_books)).toArrow()
    steps = []
    materialize = books.materialize
    monkeypatch.setattr(
        books, "materialize", lambda df: steps.append(df) or materialize(df)
    )
    actual = books.build_position_rows(sparse_books)
    assert_same_rows(actual, expected)
    nodes = [
        node
        for df in (*steps, actual)
        for node in iter_plan_nodes(df._jdf.queryExecution().executedPlan())
    ]
    shuffle_counts = [
        node.metrics().apply("shuffleRecordsWritten").value()
        for node in nodes
        if node.nodeName() == "Exchange"
    ]
    assert max(shuffle_counts) < expected.num_rows / 5
