"""Small edge-case versions of all eight tables. All names, prices and malformed payloads are synthetic test data."""

import json
import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from trackrecord import schemas
from trackrecord.functions.times import (
    DAY,
    FIVE_MINUTES,
    HOUR,
    MICROSECOND,
    MINUTE,
    SECOND,
)
from trackrecord.queries.defaults import AS_OF

# The last two sort one way by UTF-8 bytes and the other way by UTF-16 code units.
EDGE_CASE_NAMES = [
    "",
    " a",
    "A",
    "a",
    'it\'s "q"\\',
    "café",
    "café",
    "new.v1",
    "～",
    "\U0001f4c8",
]
COINS = ["ZORVA", "QUELT", "MYRNO", "USDTX", "a}b"]
STOCKS = ["0001", "001", "0002", "p.3", "株", "X 6"]
MISSING_VALUES = [None, math.nan, math.inf, -math.inf]

# Payload templates in which $ is a placeholder for a name.
EDGE_CASE_PAYLOADS = [
    None,
    "",
    "null",
    "{}",
    "[0.5]",
    "0.5",
    '{"$": 0.5',
    '{"$": 0.5,}',
    '{"$": NaN}',
    '{"$": 0.5} trailing',
    '{"$": 0.5}{"$": 0.25}',
    '{"$": "0.5"}',
    '{"$": 1e999}',
    '{"$": 0.5, "$": -0.25}',
    '{"$": 0.5, "$": "gone"}',
    ' {"$": 2, "flag": true, "none": null, "meta": {"$": 9}, "list": [1]} ',
    '{"$": -0.0, "NEVER": 0}',
]

MIDNIGHT = AS_OF - 12 * HOUR


def write_edge_case_tables(folder: Path, seed: int = 7) -> None:
    """Write each table to ``folder`` as a Parquet file."""
    rng = random.Random(seed)
    grid = _boundary_timestamps()
    days = [
        day
        for days_ago in range(-1, 130)
        if (day := MIDNIGHT - days_ago * DAY).weekday() < 5
    ][::-1]
    leg_times = [
        day + minutes * MINUTE for day in days for minutes in (0, 150, 210, 360)
    ] + [days[5] + HOUR]
    model_returns_schema = StructType(schemas.RETURNS_SCHEMA[:3].fields)
    tables = {
        "crypto_submissions": (
            _generate_crypto_submissions(rng, grid),
            schemas.SUBMISSIONS_SCHEMA,
        ),
        "stock_submissions": (
            _generate_stock_submissions(rng, days[-48:]),
            schemas.SUBMISSIONS_SCHEMA,
        ),
        "crypto_bars": (_generate_crypto_bars(rng, grid), schemas.CRYPTO_BARS_SCHEMA),
        "stock_bars": (_generate_stock_bars(rng, days), schemas.STOCK_BARS_SCHEMA),
        "crypto_position_store": (
            _generate_positions(rng, grid[::3], COINS),
            schemas.POSITIONS_SCHEMA,
        ),
        "stock_position_store": (
            _generate_positions(rng, sorted(leg_times)[::3], STOCKS),
            schemas.POSITIONS_SCHEMA,
        ),
        "crypto_return_store": (_generate_returns(rng, grid), model_returns_schema),
        "stock_return_store": (
            _generate_returns(rng, sorted(leg_times)),
            model_returns_schema,
        ),
    }
    for name, (rows, schema) in tables.items():
        rng.shuffle(rows)
        records = [dict(zip(schema.names, row, strict=True)) for row in rows]
        pq.write_table(
            pa.Table.from_pylist(records, to_arrow_schema(schema)),
            folder / f"{name}.parquet",
        )


def _boundary_timestamps() -> list[datetime]:
    """Return grid timestamps around each noon and midnight (window and partition boundaries), with a two-day gap."""
    half_day_offsets = [
        offset for offset in range(19, -1, -1) if offset not in range(8, 12)
    ]
    return [
        AS_OF - offset * 12 * HOUR + step * FIVE_MINUTES
        for offset in half_day_offsets
        for step in range(-3, 14)
    ]


def _generate_payload(
    rng: random.Random, names: list[str], edge_case_rate: float = 0.2
) -> str | None:
    if rng.random() < edge_case_rate:
        template = rng.choice(EDGE_CASE_PAYLOADS)
        return template and template.replace('"$"', json.dumps(rng.choice(names)))
    sampled_names = rng.sample(names, rng.randint(1, len(names)))
    values = {
        name: rng.choice([0, 0.5, -0.5, rng.uniform(-1, 1), rng.uniform(-1, 1)])
        for name in sampled_names
    }
    return json.dumps(values, ensure_ascii=rng.random() < 0.5)


def _simulate_arrivals(
    rng: random.Random, targets: list[tuple], symbols: list[str]
) -> list[tuple]:
    """Add retries, corrections and null-key rows, then assign sequence numbers in random arrival order."""
    rows = list(targets)
    for model, ts, positions, weights in rng.sample(targets, len(targets) // 6):
        rows.append(
            (
                model,
                ts,
                rng.choice([positions, _generate_payload(rng, symbols)]),
                weights,
            )
        )
    rows += [
        (None, AS_OF, '{"KEYLESS": 1}', None),
        ("pulse-main", None, '{"KEYLESS": 1}', "{"),
    ]
    rng.shuffle(rows)
    delays = [
        *MISSING_VALUES,
        0.0,
        60.0,
        300.0,
        300.5,
        -240.0,
        -900.0,
        12.3456789,
        90000.0,
    ]
    return [
        (3 * seq, model, ts, rng.choice(delays), *payloads)
        for seq, (model, ts, *payloads) in enumerate(rows)
    ]


def _generate_crypto_submissions(
    rng: random.Random, grid: list[datetime]
) -> list[tuple]:
    offsets = [timedelta(0), timedelta(0), MICROSECOND, -MICROSECOND, 37 * SECOND]
    targets = [
        (
            model,
            ts + rng.choice(offsets),
            _generate_payload(rng, COINS),
            rng.choice([None, "{}"]),
        )
        for model in [*EDGE_CASE_NAMES, "portfolio:old", "Portfolio:kept"]
        for ts in rng.sample(grid, 14)
    ]
    targets += [
        (
            "pulse-main",
            ts + rng.randrange(300) * SECOND,
            _generate_payload(rng, COINS),
            None,
        )
        for ts in grid + grid[::4]
    ]
    targets += [
        (
            f"pf-{i}",
            ts,
            _generate_payload(rng, COINS, 0.7),
            _generate_payload(rng, [*EDGE_CASE_NAMES[:6], f"pf-{i + 1}", "ghost"]),
        )
        for i in range(3)
        for ts in rng.sample(grid, 10)
    ]
    children_by_model = {
        f"chain-{level}": [f"chain-{level + 1}", "a"] for level in range(7)
    } | {
        "chain-7": ["pulse-main", "just-lapsed", "portfolio:old"],
        "selfish": ["selfish"],
        "loop-1": ["loop-2", "A"],
        "loop-2": ["loop-1", "between"],
        "between": ["selfish", "ghost"],
        "above": ["loop-1"],
    }
    targets += [
        (
            model,
            AS_OF - 12 * HOUR,
            '{"QUELT": 0.25}',
            json.dumps(dict.fromkeys(children, 0.75)),
        )
        for model, children in children_by_model.items()
    ]
    targets += [
        ("a", AS_OF - 9 * DAY, '{"ZORVA": 1}', None),
        ("a", AS_OF - 8 * DAY - 12 * HOUR, '{"ZORVA": 2}', None),
        ("a", AS_OF - 8 * DAY, '{"ZORVA": 3}', None),
        ("a", AS_OF - DAY, '{"ZORVA": 4}', None),
        ("a", AS_OF, '{"MYRNO": 1}', None),
    ] * 4
    targets += [
        ("ancient", AS_OF - 30 * DAY, '{"DELISTED": 1, "ZORVA": 1}', None),
        ("just-active", AS_OF - DAY, '{"ZORVA": 1}', None),
        ("just-lapsed", AS_OF - DAY - MICROSECOND, '{"ZORVA": 1}', None),
        ("future", AS_OF + HOUR, '{"QUELT": 1}', None),
        ("flat", AS_OF - HOUR, None, None),
        ("flat", AS_OF - HOUR - DAY, None, None),
        ("flat", AS_OF - HOUR - 2 * DAY - MICROSECOND, None, None),
        ("hedged", AS_OF - HOUR, '{"ZORVA": 1}', '{"just-active": -1}'),
    ]
    return _simulate_arrivals(rng, targets, COINS)


def _generate_stock_submissions(
    rng: random.Random, days: list[datetime]
) -> list[tuple]:
    minutes = [0, 0, 0, 0, 15, 45, 135, 150, 165, 210, 360]
    models = [*EDGE_CASE_NAMES, "pf-equal", "portfolio:old"]
    targets = [
        (
            model,
            day + minute * MINUTE,
            _generate_payload(rng, STOCKS),
            _generate_payload(rng, models) if model in ("A", "a") else None,
        )
        for model in models
        for day in rng.sample(days, 14)
        for minute in rng.sample(minutes, 2)
    ]
    for day in days[::2]:
        positions = {symbol: rng.uniform(-1, 1) for symbol in STOCKS}
        targets += [
            (
                model,
                day,
                json.dumps({symbol: scale * pos for symbol, pos in positions.items()}),
                None,
            )
            for model, scale in (
                ("original", 1),
                ("copy", 1),
                ("levered copy", 3),
                ("opposite", -1),
            )
        ] * 8
    targets += [
        ("lapsed", days[8], '{"0001": 1}', None),
        ("warm-up only", MIDNIGHT - 56 * DAY, '{"0001": 1}', None),
        ("warm-up only", AS_OF - 7 * DAY, '{"0002": 1}', None),
        ("never matched", AS_OF, '{"0002": 1}', None),
        ("cancels it", AS_OF, '{"0002": -1}', None),
    ]
    return _simulate_arrivals(rng, targets, STOCKS)


def _generate_bar_versions(rng: random.Random, bars: list[tuple]) -> list[tuple]:
    """Return bars with sequence numbers, adding extra versions, missing values, zeros, null keys and duplicates."""
    rows = [list(bar) for bar in bars]
    rows += [
        [*bar[:2], *(1.001 * value for value in bar[2:])]
        for bar in rng.sample(bars, len(bars) // 8)
    ]
    for row in rng.sample(rows, len(rows) // 15):
        row[rng.randrange(2, len(row))] = rng.choice(MISSING_VALUES)
    for row in rng.sample(rows, len(rows) // 40):
        row[rng.randrange(2, len(row) - 1)] = 0.0
    rows += [[None, *bars[0][1:]], [bars[0][0], None, *bars[0][2:]]]
    rng.shuffle(rows)
    sequenced_rows = [(2 * seq, *row) for seq, row in enumerate(rows)]
    return sequenced_rows + rng.sample(sequenced_rows, len(sequenced_rows) // 20)


def _generate_crypto_bars(rng: random.Random, grid: list[datetime]) -> list[tuple]:
    bars = []
    for pair in [*(f"{coin}USDT" for coin in COINS), "ZORVABTC", " zorvausdt", "USDT"]:
        close = rng.uniform(1, 100)
        for ts in sorted(grid + [ts + 7 * SECOND for ts in rng.sample(grid, 4)]):
            open_price = close
            close = close * math.exp(rng.gauss(0, 0.01))
            if rng.random() > 0.02:
                bars.append(
                    (
                        pair,
                        int(ts.timestamp()),
                        open_price,
                        max(open_price, close),
                        min(open_price, close),
                        close,
                        5.0,
                    )
                )
    return _generate_bar_versions(rng, bars)


def _generate_stock_bars(rng: random.Random, days: list[datetime]) -> list[tuple]:
    bars = [("one bad bar", int(days[3].timestamp()), *[math.nan] * 8)]
    for symbol in STOCKS:
        close = rng.uniform(100, 1000)
        for day in days:
            split = rng.choice([0.5, 2.0]) if rng.random() < 0.06 else 1.0
            open_price, morning_close, afternoon_open, close = (
                split * close * math.exp(rng.gauss(0, 0.01)) for _ in range(4)
            )
            reported_split = rng.choice([split, split, 1.0, 1 / split])
            if rng.random() > 0.04:
                bars.append(
                    (
                        symbol,
                        int(day.timestamp()),
                        open_price,
                        2 * open_price,
                        open_price / 2,
                        morning_close,
                        afternoon_open,
                        close,
                        100.0,
                        reported_split,
                    )
                )
    return _generate_bar_versions(rng, bars)


def _generate_positions(
    rng: random.Random, times: list[datetime], symbols: list[str]
) -> list[tuple]:
    models = [*EDGE_CASE_NAMES, "pf-house", "pf-equal"]
    series_keys = [
        (model, "position", symbol)
        for model in models
        for symbol in rng.sample(symbols, 2)
    ]
    series_keys += [
        ("pf-house", "weight", child)
        for child in ["a", "A", "", "ghost", "zero", "steady", *symbols]
    ]
    series_keys += [
        ("weights only", "weight", "a"),
        ("unpriced", "position", "NO BARS"),
    ]
    rows = [("flat", ts, "position", symbols[0], 0.0, 0.0) for ts in times[-5:]]
    for model, kind, symbol in series_keys:
        pos = 0.0
        for ts in times[: rng.randint(len(times) // 2, len(times))]:
            prev_pos = pos
            pos = rng.choice(
                [pos] * 8 + [0.0, -0.0, rng.uniform(-1, 1), rng.uniform(-1, 1)]
            )
            if rng.random() > 0.05:
                rows.append((model, ts, kind, symbol, pos, pos - prev_pos))
    return rows


def _generate_returns(rng: random.Random, times: list[datetime]) -> list[tuple]:
    returns_by_model = {
        model: {
            ts: rng.choice([0.0, rng.gauss(0.001, 0.01), rng.gauss(0, 0.01)])
            for ts in times
            if rng.random() > 0.1
        }
        for model in [*EDGE_CASE_NAMES, "pf-equal", "ruined", "negative"]
    }
    returns_by_model["ruined"][times[100]] = -1.0
    returns_by_model["negative"] |= {times[90]: -1.5, times[140]: -9.0}
    returns_by_model["twin of a"] = {
        ts: 2 * ret + rng.gauss(0, 0.002) for ts, ret in returns_by_model["a"].items()
    }
    returns_by_model["zero"] = dict.fromkeys(times, 0.0)
    returns_by_model["steady"] = dict.fromkeys(times, 0.001)
    returns_by_model["steady, early"] = dict.fromkeys(times[:120], 0.001)
    returns_by_model["steady, late"] = dict.fromkeys(times[120:], -0.001)
    returns_by_model["early"] = {ts: rng.gauss(0.002, 0.01) for ts in times[:40]}
    returns_by_model["late"] = {ts: rng.gauss(0.002, 0.01) for ts in times[-40:]}
    returns_by_model["single"] = {times[-50]: -0.06}
    return [
        (model, ts, ret)
        for model, returns in returns_by_model.items()
        for ts, ret in returns.items()
    ]
