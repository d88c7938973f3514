"""DuckDB SQL fragments shared by the queries' SQL statements. All timestamps are naive UTC."""

T = "TIMESTAMP '2024-03-20 12:00:00'"

_BAR_NUMERIC_COLUMNS = {
    "crypto": ("op", "hi", "lo", "cl", "volume"),
    "stock": ("op", "hi", "lo", "mo_cl", "af_op", "cl", "volume", "adj_factor"),
}


def finite_or_null(value: str) -> str:
    """Replace NaN and infinite values with null."""
    return f"CASE WHEN isfinite({value}) THEN {value} END"


def from_epoch_seconds(seconds: str) -> str:
    """Convert epoch seconds to a timestamp."""
    return f"make_timestamp(CAST({seconds} AS BIGINT) * 1000000)"


def ceil_to_grid(ts: str) -> str:
    """Round ``ts`` up to the first 5-minute boundary at or after it."""
    return f"time_bucket(INTERVAL 5 MINUTE, {ts} + INTERVAL 5 MINUTE - INTERVAL 1 MICROSECOND)"


def grid(start: str, end: str = T) -> str:
    """Generate a ``ts`` column at 5-minute intervals from ``start`` to ``end``, inclusive."""
    return f"(SELECT unnest(generate_series({start}, {end}, INTERVAL 5 MINUTE)) AS ts)"


def table(name: str) -> str:
    """Select from a table, converting ``ts`` to naive UTC."""
    return f"(SELECT * REPLACE (make_timestamp(epoch_us(ts)) AS ts) FROM {name})"


def submissions(market: str) -> str:
    """Select the submissions with a non-null ``model_id`` and ``ts``."""
    return f"(SELECT * FROM {table(f'{market}_submissions')} WHERE model_id IS NOT NULL AND ts IS NOT NULL)"


def snapshots(market: str) -> str:
    """Deduplicate submissions, keeping the latest per model and timestamp."""
    return f"(SELECT * FROM {submissions(market)} QUALIFY seq = max(seq) OVER (PARTITION BY model_id, ts))"


def json_type(payload: str) -> str:
    """Get a payload's JSON type, or null if it is not strict JSON. DuckDB's parser accepts NaN and trailing commas."""
    without_strings = rf"""regexp_replace({payload}, '"([^"\\]|\\.)*"', '""', 'g')"""
    has_nonstandard_syntax = (
        rf"regexp_matches({without_strings}, '(?i)nan|inf|,\s*[\]}}]')"
    )
    return f"CASE WHEN json_valid({payload}) AND NOT {has_nonstandard_syntax} THEN json_type({payload}) END"


def explode_payload(relation: str, payload: str) -> str:
    """Explode a payload into one row per distinct key (``symbol``). ``pos`` is null unless it is a finite number."""
    pos_expr = finite_or_null("try_cast(CAST(member.value AS VARCHAR) AS DOUBLE)")
    return f"""(
        SELECT source.*, member.key AS symbol, {pos_expr} AS pos
        FROM {relation} source,
             json_each(CASE WHEN {json_type(payload)} = 'OBJECT' THEN {payload} ELSE '{{}}' END) member
        QUALIFY member.id = max(member.id) OVER (PARTITION BY source.seq, source.ts, member.key))"""


def entries(relation: str, payload: str = "positions") -> str:
    """Explode a payload's numeric entries into ``symbol`` and ``pos`` rows, including zeros."""
    return f"(SELECT * FROM {explode_payload(relation, payload)} WHERE pos IS NOT NULL)"


def explode_nonzero_entries(relation: str, payload: str = "positions") -> str:
    """Explode a payload's non-zero entries into ``symbol`` and ``pos`` rows."""
    return f"(SELECT * FROM {explode_payload(relation, payload)} WHERE pos <> 0)"


def explode_all_entries(relation: str) -> str:
    """Explode the positions and weights payloads into ``kind``, ``symbol`` and ``pos`` rows, including zeros."""
    return f"""(SELECT *, 'position' AS kind FROM {entries(relation, "positions")}
                UNION ALL SELECT *, 'weight' FROM {entries(relation, "weights")})"""


def carry_forward(relation_name: str, source_hour: int, offset_minutes: int) -> str:
    """Add copies of the rows in ``source_hour``, shifted by ``offset_minutes``, where the model has no row yet."""
    return f"""(
        SELECT * FROM {relation_name}
        UNION ALL
        SELECT * FROM (SELECT * REPLACE (ts + INTERVAL {offset_minutes} MINUTE AS ts) FROM {relation_name} WHERE hour(ts) = {source_hour})
        ANTI JOIN {relation_name} USING (model_id, ts))"""


def sessions(relation: str) -> str:
    """Carry snapshots forward across the lunch break, keeping the original timestamp as ``source_ts``."""
    return f"""(WITH submitted AS (SELECT *, ts AS source_ts FROM {relation}), at_lunch AS {carry_forward("submitted", 0, 150)}
                SELECT * FROM {carry_forward("at_lunch", 2, 60)})"""


def looked_through(relation: str) -> str:
    """Build CTEs, ending in ``holdings``, that resolve nested portfolios five levels deep at each timestamp."""
    ctes = [
        f"pass0 AS (SELECT model_id, ts, symbol, pos FROM {relation} WHERE kind = 'position')"
    ]
    ctes += [f"""pass{level + 1} AS (
            SELECT model_id, ts, symbol, sum(pos) AS pos
            FROM (SELECT * FROM pass0
                  UNION ALL
                  SELECT link.model_id, link.ts, child.symbol, link.pos * child.pos
                  FROM {relation} link JOIN pass{level} child ON child.model_id = link.symbol AND child.ts = link.ts
                  WHERE link.kind = 'weight')
            GROUP BY ALL)""" for level in range(5)]
    return ", ".join([*ctes, "holdings AS (SELECT * FROM pass5)"])


def bars(market: str) -> str:
    """Select the latest version of each bar, with non-finite values set to null and a ``complete`` flag."""
    numeric_columns = _BAR_NUMERIC_COLUMNS[market]
    return f"""(
        SELECT symbol, {from_epoch_seconds("epoch_s")} AS ts, seq, {", ".join(f"{finite_or_null(column)} AS {column}" for column in numeric_columns)},
               coalesce({" AND ".join(f"isfinite(raw.{column})" for column in numeric_columns)}, false) AS complete
        FROM {market}_bars raw
        WHERE symbol IS NOT NULL AND epoch_s IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY symbol, epoch_s ORDER BY seq DESC) = 1)"""


def equity_curves(returns: str) -> str:
    """Add each model's running ``equity``, ``peak`` and ``drawdown`` to ``returns``."""
    return f"""(
        SELECT *, greatest(1, max(equity) OVER (PARTITION BY model_id ORDER BY ts)) AS peak,
               1 - equity / peak AS drawdown
        FROM (SELECT *, product(1 + ret) OVER (PARTITION BY model_id ORDER BY ts) AS equity FROM {returns}))"""


def sample_std(value: str, over_clause: str = "") -> str:
    """Compute the sample standard deviation, yielding exactly 0 when all values are equal."""
    return f"""CASE WHEN min({value}) {over_clause} < max({value}) {over_clause} THEN stddev_samp({value}) {over_clause}
                    WHEN count({value}) {over_clause} > 1 THEN 0 END"""


def correlation(x: str, y: str) -> str:
    """Compute the Pearson correlation, or null if either input is constant."""
    return (
        f"CASE WHEN min({x}) < max({x}) AND min({y}) < max({y}) THEN corr({x}, {y}) END"
    )


CRYPTO_POSITIONS = table("crypto_position_store")
CRYPTO_RETURNS = table("crypto_return_store")
STOCK_POSITIONS = table("stock_position_store")
STOCK_RETURNS = table("stock_return_store")

PAIR_RETURNS = f"""(
    SELECT symbol, ts, lead(ts) OVER history AS next_ts, lead(cl) OVER history / nullif(cl, 0) - 1 AS ret
    FROM {bars("crypto")}
    WINDOW history AS (PARTITION BY symbol ORDER BY ts)
    QUALIFY complete AND ret IS NOT NULL)"""

COIN_RETURNS = f"""(
    SELECT regexp_replace(symbol, 'USDT$', '') AS symbol, ts, ret
    FROM {PAIR_RETURNS} pair WHERE ends_with(pair.symbol, 'USDT'))"""

ADJUSTED_BARS = f"""(
    SELECT *, cl * factor AS adj_cl, op * cl * factor / nullif(cl, 0) AS adj_op
    FROM (SELECT *, coalesce(product(coalesce(adj_factor, 1)) OVER (
                        PARTITION BY symbol ORDER BY ts ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING), 1) AS factor
          FROM {bars("stock")}))"""

# The overnight leg uses the unsimplified formula, based on fully adjusted prices.
LEG_RETURNS = f"""(
    SELECT symbol, ts AS bar_ts, ts + to_minutes(minutes) AS ts, leg,
           CASE leg WHEN 'morning' THEN mo_cl / nullif(op, 0)
                    WHEN 'lunch' THEN af_op / nullif(mo_cl, 0)
                    WHEN 'afternoon' THEN cl / nullif(af_op, 0)
                    ELSE next_adj_op / nullif(adj_cl, 0) END - 1 AS ret
    FROM (SELECT *, lead(adj_op) OVER (PARTITION BY symbol ORDER BY ts) AS next_adj_op FROM {ADJUSTED_BARS}),
         (VALUES ('morning', 0), ('lunch', 150), ('afternoon', 210), ('overnight', 360)) legs(leg, minutes)
    WHERE complete AND ret IS NOT NULL)"""

EXECUTABLE_TIME = f"ts + to_microseconds(CAST(greatest(coalesce({finite_or_null('delay')}, 0) + 240, 0) * 1e6 AS BIGINT))"
