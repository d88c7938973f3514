"""Tests for time arithmetic, trading pair parsing and undefined numeric results."""

import math
from datetime import date, datetime

from pyspark.sql import functions as F

from tests.support import utc
from trackrecord.functions import numbers, times
from trackrecord.functions.symbols import base_symbol
from trackrecord.markets import CRYPTO, STOCK, RunWindow


def evaluate(spark, *columns) -> list:
    return list(spark.range(1).select(*columns).first())


def evaluate_times(spark, *columns) -> list[datetime]:
    return [
        times.from_micros(value)
        for value in evaluate(spark, *map(F.unix_micros, columns))
    ]


def test_run_windows_floor_clock_time():
    assert CRYPTO.window(utc("2024-03-20 12:04:59")) == RunWindow(
        utc("2024-03-20 12:00"),
        utc("2024-03-19 12:00"),
        utc("2024-03-13 12:00"),
        utc("2024-03-12 12:00"),
    )
    assert STOCK.window(datetime.fromisoformat("2024-03-20T21:00+09:00")) == RunWindow(
        utc("2024-03-20 12:00"),
        utc("2024-03-13 12:00"),
        utc("2024-01-24 12:00"),
        utc("2024-01-23 12:00"),
    )


def test_grid_rounding_is_exact_on_both_sides_of_origin(spark):
    grid = times.Grid(origin=utc("2024-01-01 00:00:07"))
    at_origin, after_origin, before_origin = (
        times.timestamp_lit(grid.origin + offset * times.MICROSECOND)
        for offset in (0, 1, -1)
    )
    assert evaluate_times(
        spark, grid.ceil(at_origin), grid.ceil(after_origin), grid.floor(before_origin)
    ) == [
        utc("2024-01-01 00:00:07"),
        utc("2024-01-01 00:05:07"),
        utc("2023-12-31 23:55:07"),
    ]
    assert grid.slots(utc("2023-12-31 23:55"), utc("2024-01-01 00:10")) == range(-1, 2)


def test_calendar_is_utc_and_weeks_start_on_monday(spark):
    sunday = times.utc_date(times.timestamp_lit(utc("2024-03-03 00:30")))
    before_epoch = times.timestamp_lit(utc("1969-12-31 23:59"))
    assert evaluate(
        spark,
        sunday,
        times.period_start(sunday, "week"),
        times.utc_date(before_epoch),
        times.utc_hour(before_epoch),
    ) == [date(2024, 3, 3), date(2024, 2, 26), date(1969, 12, 31), 23]


def test_executable_time_never_precedes_submission_and_handles_extreme_delays(spark):
    ts = utc("2024-01-01 00:00")
    delays = [
        10.0000006,
        -100.0,
        -1e300,
        math.nan,
        math.inf,
        None,
        4e10,
        9e10 + 0.5,
        1e13,
        1e300,
    ]
    delays = [F.lit(delay).cast("double") for delay in delays]
    executable_times = [
        times.executable_time(times.timestamp_lit(ts), delay, 4 * times.MINUTE)
        for delay in delays
    ]
    wait_seconds = evaluate(
        spark,
        *[
            (F.unix_micros(time) - times.to_micros(ts)) / 1e6
            for time in executable_times
        ]
    )
    assert wait_seconds == [
        250.000001,
        140,
        0,
        240,
        240,
        240,
        4e10 + 240,
        9e10 + 240.5,
        None,
        None,
    ]


def test_base_symbol_strips_only_one_quote_currency_suffix(spark):
    pairs = ["BTCUSDT", "USDTXUSDT", "XUSDTUSDT", "btcusdt", "USDTBTC"]
    assert evaluate(spark, *[base_symbol(F.lit(pair), "USDT") for pair in pairs]) == [
        "BTC",
        "USDTX",
        "XUSDT",
        None,
        None,
    ]


def test_simple_return_from_zero_price_is_null(spark):
    zero, one = F.lit(0.0), F.lit(1.0)
    assert evaluate(
        spark, numbers.simple_return(zero, one), numbers.simple_return(one, zero)
    ) == [None, -1]
