"""Tests that stages buffering rows in memory scale their task count with row count without changing results."""

import re

import pytest
from pyspark import SparkContext
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    create_crypto_bars_df,
    plan_text,
    create_submissions_df,
    utc,
)
from trackrecord import session
from trackrecord.markets import CRYPTO, STOCK
from trackrecord.operators import books
from trackrecord.operators.sessions import carry_forward_snapshots
from trackrecord.plans.analysis import create_analysis
from trackrecord.queries.defaults import build_stock_books
from trackrecord.reports import holdings, performance, risk
from trackrecord.sources.inputs import Source
from trackrecord.sources.store import position_store, return_store
from trackrecord.streaming.alerts import DrawdownAlerts

START = utc("2024-01-10 00:00")
END = utc("2024-01-10 03:00")


@pytest.fixture(autouse=True)
def one_core(spark, monkeypatch):
    monkeypatch.setattr(SparkContext, "defaultParallelism", 1)


def assert_balanced_and_unchanged(monkeypatch, build_df) -> None:
    """Assert that a low per-task row limit gives the same rows without partition skew."""
    expected = build_df().toArrow()
    monkeypatch.setattr(session, "HELD_ROWS", 60)
    actual = build_df().withColumn("task", F.spark_partition_id()).toArrow()
    assert_same_rows(actual.drop_columns("task"), expected)
    assert actual["task"].to_pandas().value_counts(normalize=True).max() < 0.25


def create_crypto_inputs(spark):
    """Create submissions and bars for models holding a priced and an unpriced coin, under two portfolio levels."""
    rows = [
        (f"m{number}", "2024-01-10 00:00", {"BTC": number + 1, "ETH": 1})
        for number in range(30)
    ]
    rows += [
        ("inner", "2024-01-10 00:30", None, {"m1": 0.5}),
        ("outer", "2024-01-10 01:00", {"BTC": 1}, {"inner": 2}),
    ]
    bars = [("BTCUSDT", f"2024-01-10 0{hour}:00", 10.0 + hour) for hour in range(5)]
    bars += [("ETHUSDT", f"2024-01-10 0{hour}:00", 5.0 - hour) for hour in range(3)]
    return create_submissions_df(spark, rows), create_crypto_bars_df(spark, bars)


def create_large_returns_df(spark):
    """Create 20 days of returns for 100 models."""
    key_exprs = (
        "'m' || id % 100 AS model_id",
        "timestamp_seconds(id div 100 * 86400) AS ts",
    )
    return spark.range(0, 2000, 1, 2).selectExpr(*key_exprs, "sin(id * id) / 9 AS ret")


def test_position_rows_partitions_are_balanced(spark, monkeypatch):
    rows = [
        (f"m{model}", f"2024-01-{day:02}", {f"S{day % 5}": day})
        for model in range(20)
        for day in range(1, 11)
    ]
    assert_balanced_and_unchanged(
        monkeypatch,
        lambda: books.build_position_rows(
            books.Books.of(create_submissions_df(spark, rows))
        ),
    )


def test_ewma_volatility_partitions_are_balanced(spark, monkeypatch):
    assert_balanced_and_unchanged(
        monkeypatch, lambda: risk.ewma_volatility(create_large_returns_df(spark))
    )


def assert_sorted_in_twenty_tasks(monkeypatch, build_df) -> None:
    """Assert that a report on ``create_large_returns_df`` is unchanged when split into 20 partitions."""
    expected = build_df().toArrow()
    monkeypatch.setattr(session, "HELD_ROWS", 100)
    actual_df = build_df()
    assert ", 20), REPARTITION_BY_NUM" in plan_text(actual_df)
    assert_same_rows(actual_df, expected)


def test_performance_summary_tasks_scale_with_row_count(spark, monkeypatch):
    assert_sorted_in_twenty_tasks(
        monkeypatch,
        lambda: performance.performance_summary(create_large_returns_df(spark), 365),
    )


def test_drawdown_alerts_return_files_scale_with_row_count(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(session, "HELD_ROWS", 100)
    create_large_returns_df(spark).withColumn(
        "ts", F.expr("timestamp_micros(unix_seconds(ts))")
    ).write.parquet(f"{tmp_path}/in")
    alerts = DrawdownAlerts(spark, f"{tmp_path}/job")
    assert [
        row.periods for row in alerts.drain(Source(f"{tmp_path}/in")).collect()
    ] == [20] * 100
    assert len(alerts.returns.read().inputFiles()) == 20


def test_drawdown_episodes_tasks_scale_with_row_count(spark, monkeypatch):
    assert_sorted_in_twenty_tasks(
        monkeypatch, lambda: risk.drawdown_episodes(create_large_returns_df(spark))
    )


def test_holding_periods_tasks_scale_with_row_count(spark, monkeypatch):
    positions_df = create_large_returns_df(spark).selectExpr(
        "model_id", "ts", "'position' AS kind", "'X' AS symbol", "ret AS pos"
    )
    assert_sorted_in_twenty_tasks(
        monkeypatch, lambda: holdings.holding_spells(positions_df)
    )


def test_grid_positions_are_stored_and_priced_in_packed_form(spark, monkeypatch):
    submissions_df, bars_df = create_crypto_inputs(spark)
    priced_df = create_analysis(submissions_df, END, CRYPTO).priced_positions(bars_df)
    stored_df = spark.read.parquet(
        *(path for path in priced_df.inputFiles() if "/positions-" in path)
    )
    assert stored_df.where("model_id = 'm0' AND symbol = 'BTC'").count() == 4
    btc_rows = (
        priced_df.where("model_id = 'm2' AND symbol = 'BTC'").orderBy("ts").collect()
    )
    assert [(row.pos, row.ret) for row in btc_rows] == [
        (3, 11 / 10 - 1),
        (3, 12 / 11 - 1),
    ]
    monkeypatch.setattr(session, "HELD_ROWS", 60)
    assert_same_rows(
        create_analysis(submissions_df, END, CRYPTO).priced_positions(bars_df),
        priced_df,
    )


def test_grid_position_unpacking_tasks_scale_with_row_count(spark, monkeypatch):
    analysis = create_analysis(create_crypto_inputs(spark)[0], END, CRYPTO)
    expected = analysis.positions().toArrow()
    monkeypatch.setattr(session, "HELD_ROWS", 30)
    actual = analysis.positions().withColumn("task", F.spark_partition_id()).toArrow()
    assert_same_rows(actual.drop_columns("task"), expected)
    assert len(actual["task"].unique()) > 20


def test_task_count_accounts_for_rewritten_earlier_rows(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(session, "HELD_ROWS", 100)
    create_large_returns_df(spark).withColumn(
        "ts", F.expr("timestamp_micros(unix_seconds(ts))")
    ).write.parquet(f"{tmp_path}/in")
    store = return_store(spark, f"{tmp_path}/store", CRYPTO)
    store.adopt(f"{tmp_path}/in")
    store.replace_from(START, store.read())
    assert store.read().count() == 2000 and len(store.read().inputFiles()) == 20


def test_sparse_return_compounding_tasks_scale_with_row_count(spark, monkeypatch):
    monkeypatch.setattr(session, "HELD_ROWS", 100)
    plan = plan_text(
        performance.performance_summary(create_large_returns_df(spark), 365)
    )
    assert (
        17
        <= int(
            re.search(
                r"hashpartitioning\(model_id#\d+, (\d+)\), REPARTITION_BY_NUM", plan
            )[1]
        )
        <= 23
    )


def test_sparse_holding_period_merge_tasks_scale_with_row_count(spark, monkeypatch):
    monkeypatch.setattr(session, "HELD_ROWS", 200)
    positions_df = create_large_returns_df(spark).selectExpr(
        "*", "'position' AS kind", "upper(model_id) AS symbol", "ret AS pos"
    )
    plan = plan_text(holdings.holding_spells(positions_df))
    assert (
        17
        <= int(
            re.search(r"\(model_id#\d+, symbol#\d+, (\d+)\), REPARTITION_BY_NUM", plan)[
                1
            ]
        )
        <= 23
    )


def test_store_overwrite_tasks_scale_with_row_count(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(session, "HELD_ROWS", 50)
    rows = [
        (f"m{model}", f"2024-01-{day:02}", {f"S{day % 5}": day})
        for model in range(20)
        for day in range(1, 11)
    ]
    model_books = books.Books.of(create_submissions_df(spark, rows))
    store = position_store(spark, str(tmp_path), STOCK)
    store.overwrite(
        books.build_position_rows(model_books),
        size=books.count_position_rows(model_books),
    )
    assert store.read().count() == 1000 and len(store.read().inputFiles()) == 20


def stock_submissions(spark, days=range(1, 6)):
    """Create submissions for ten models that hold one of two stocks at each day's close."""
    rows = [
        (f"m{model}", f"2024-01-{day:02} 06:00", {f"S{day % 2}": day})
        for day in days
        for model in range(10)
    ]
    return create_submissions_df(spark, rows)


def stock_bars(spark):
    """Create seven days of bars for both stocks."""
    open_times = [
        (day, int(utc(f"2024-01-{day:02}").timestamp())) for day in range(1, 8)
    ]
    bars = [
        (2 * day + n, f"S{n}", epoch_s, *[10.0 + day] * 7, 1.0)
        for day, epoch_s in open_times
        for n in range(2)
    ]
    return session.create_literal_df(spark, bars, STOCK.bar_schema)


def test_stock_pricing_tasks_scale_with_row_count(spark, monkeypatch):
    analysis = create_analysis(stock_submissions(spark), END, STOCK)
    market_returns = analysis.market_returns(stock_bars(spark))
    expected = analysis.earned(market_returns).toArrow()
    monkeypatch.setattr(session, "HELD_ROWS", 5)
    assert ", 11), REPARTITION_BY_NUM" in plan_text(
        books.model_returns(analysis.holdings, market_returns)
    )
    actual_df = analysis.earned(market_returns)
    assert re.search(
        r"\(model_id#\d+, ts#\d+, \d\d\), REPARTITION_BY_NUM", plan_text(actual_df)
    )
    assert_same_rows(actual_df, expected)


def test_snapshot_carry_forward_tasks_scale_with_row_count(
    spark, tmp_path, monkeypatch
):
    rows = [
        (f"m{model}", f"2024-01-{day:02}", {"S": day})
        for model in range(20)
        for day in range(1, 11)
    ]
    create_submissions_df(spark, rows).write.parquet(
        f"{tmp_path}/stock_submissions.parquet"
    )
    assert_balanced_and_unchanged(
        monkeypatch, lambda: build_stock_books(spark, str(tmp_path)).entries
    )


def test_snapshot_versions_are_deduplicated_before_shuffle(spark, monkeypatch):
    monkeypatch.setattr(session, "HELD_ROWS", 60)
    snapshots_df = carry_forward_snapshots(
        create_submissions_df(
            spark, [("m", "2024-01-10", {"S": n}) for n in range(200)]
        ),
        count=200,
    )
    assert "REPARTITION_BY_NUM" not in plan_text(snapshots_df)
    assert [row.seq for row in snapshots_df.collect()] == [200] * 3
