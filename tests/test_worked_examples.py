"""Tests for reports on small synthetic datasets against hand-calculated results."""

from datetime import date, datetime
from math import sqrt

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.support import create_submissions_df, utc
from trackrecord.functions.times import FIVE_MINUTES, MINUTE
from trackrecord.queries.catalog import QUERIES
from trackrecord.reports.structure import PortfolioGraph

pytestmark = pytest.mark.usefixtures("overlapping")

SUNDAY = utc("2024-03-31")
MONDAY = utc("2024-04-01")
T0, T1, T2, T3 = (utc("2024-03-20 11:45") + step * FIVE_MINUTES for step in range(4))
TODAY = date(2024, 3, 20)


def returns(model_id: str, start: datetime, step, *values: float) -> list[tuple]:
    return [
        (model_id, start + index * step, value, None)
        for index, value in enumerate(values)
    ]


def make_submissions(*rows: tuple) -> list[tuple]:
    return [
        (seq, model_id, ts, delay, positions, None)
        for seq, (model_id, ts, delay, positions) in enumerate(rows, 1)
    ]


def make_crypto_bars(symbol: str, closes: dict) -> list[tuple]:
    return [
        (1, symbol, int(ts.timestamp()), 1, 1, 1, close, 1)
        for ts, close in closes.items()
    ]


def make_stock_bars(symbol: str, *daily_bars: tuple) -> list[tuple]:
    start_epoch_s = int(MONDAY.timestamp())
    return [
        (1, symbol, start_epoch_s + 86400 * n, op, 1, 1, 1, 1, cl, 1, split)
        for n, (op, cl, split) in enumerate(daily_bars)
    ]


# Returns of +10%, -50% and +100%.
X = make_crypto_bars("XUSDT", {T0: 100, T1: 110, T2: 55, T3: 110})
POSITION_ROWS = [
    ("a", T0, "position", "X", 3, 3),
    ("a", T0, "position", "Y", -1, -1),
    ("a", T1, "position", "X", 0, -3),
    ("b", T0, "position", "X", -1, -1),
    ("p", T0, "position", "X", 9, 0),
    ("p", T0, "weight", "a", 2, 2),
    ("p", T1, "weight", "a", 0, -2),
    ("p", T0, "weight", "ghost", 1, 1),
]
RETURN_ROWS = [("a", T0, -1.5, None), ("a", T2, 7, None)]


def test_reports_all_models_with_circular_references(spark, tmp_path):
    submissions_df = create_submissions_df(
        spark, [(f"m{number}", "2024-03-20", None, {"m0": 1}) for number in range(30)]
    )
    assert (
        PortfolioGraph(submissions_df, T0)
        .final_holdings(str(tmp_path / "circular"))
        .isEmpty()
    )
    assert spark.read.parquet(str(tmp_path / "circular")).distinct().count() == 30
