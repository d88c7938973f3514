"""Dashboard panel queries in plain Spark SQL over a job's views, for tools that do not use this library.

Statements take the named parameters ``:start``, ``:end`` and, for single-model panels, ``:model_id``. They filter
on the views' partition column as well as on ``ts`` to enable partition pruning.
"""

from trackrecord.markets import Market
from trackrecord.sources.catalog import PERIOD_COLUMNS

# Spark SQL has no product aggregate, and summing logarithms alone would skip a -100% return because ln(0) is null.
_RETURNS_SQL = """
SELECT ts, model_id,
       CASE WHEN bool_or(ret = -1) OVER so_far THEN 0
            ELSE pow(-1, count_if(ret < -1) OVER so_far) * exp(sum(ln(abs(1 + ret))) OVER so_far) END AS cum_ret
FROM {views}_returns WHERE {in_range}
WINDOW so_far AS (PARTITION BY model_id ORDER BY ts) ORDER BY ts, model_id"""

_VOLUMES_SQL = """
SELECT ts, model_id, kind, symbol, sum(traded) OVER (PARTITION BY model_id ORDER BY ts) AS cum_vol
FROM {views}_positions WHERE {in_range} ORDER BY ts, model_id"""

_POSITIONS_SQL = """
SELECT ts, kind, symbol, pos
FROM {views}_positions WHERE model_id = :model_id AND {in_range} ORDER BY ts, kind, symbol"""

_SYMBOL_VOLUMES_SQL = """
SELECT ts, kind, symbol, sum(traded) OVER (PARTITION BY symbol ORDER BY ts) AS cum_vol
FROM {views}_positions WHERE model_id = :model_id AND {in_range} ORDER BY ts, kind, symbol"""

STATEMENTS = {
    "models": "SELECT DISTINCT model_id FROM {views}_positions ORDER BY model_id",
    "returns": _RETURNS_SQL,
    "volumes": _VOLUMES_SQL,
    "positions": _POSITIONS_SQL,
    "symbol_volumes": _SYMBOL_VOLUMES_SQL,
}


def build_panel_statement(panel: str, market: Market, view_prefix: str) -> str:
    """Render one of the ``STATEMENTS`` for a market's ``<view_prefix>_positions`` and ``<view_prefix>_returns``."""
    start_date, end_date = (
        f"date(convert_timezone('UTC', timestamp(:{bound})))"
        for bound in ("start", "end")
    )
    start_date = (
        start_date
        if market.store_period == "day"
        else f"trunc({start_date}, '{market.store_period}')"
    )
    range_predicate = f"ts BETWEEN :start AND :end\n  AND {PERIOD_COLUMNS[market.store_period]} BETWEEN {start_date} AND {end_date}"
    return STATEMENTS[panel].format(views=view_prefix, in_range=range_predicate).strip()
