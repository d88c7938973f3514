"""From raw market bars to forward returns.

Returns look forward: the value at a time is earned by the position held at that time.
"""

from collections.abc import Sequence
from datetime import timedelta
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackrecord.functions.numbers import finite_or_null, simple_return
from trackrecord.functions.symbols import base_symbol
from trackrecord.functions.times import DAY, MINUTE, WEEK, shift_timestamp
from trackrecord.operators.cuts import Cuts
from trackrecord.operators.joins import cross_join_times
from trackrecord.operators.keyed import get_latest_records
from trackrecord.operators.timeline import with_suffix_product, with_lag_lead

# The time span of a symbol's history in one window partition.
INTRADAY_BUCKET = DAY
DAILY_BUCKET = 2 * WEEK

# The start of each leg of a trading day, as an offset from the bar's timestamp (the morning open).
LEG_STARTS = {
    "morning": timedelta(0),
    "lunch": 150 * MINUTE,
    "afternoon": 210 * MINUTE,
    "overnight": 360 * MINUTE,
}


def cast_bars(raw_bars: DataFrame) -> DataFrame:
    """Convert ``epoch_s`` to the timestamp ``ts``, and replace NaN and infinities with null."""
    numeric_cols = [
        finite_or_null(name).alias(name)
        for name, data_type in raw_bars.dtypes
        if data_type == "double"
    ]
    return raw_bars.select(
        "symbol", F.timestamp_seconds("epoch_s").alias("ts"), "seq", *numeric_cols
    )


def drop_null_key_bars(raw_bars: DataFrame) -> DataFrame:
    """Drop raw bars with a null symbol or timestamp."""
    return raw_bars.filter(F.col("symbol").isNotNull() & F.col("epoch_s").isNotNull())


def deduplicate_bars(raw_bars: DataFrame) -> DataFrame:
    """Return the last-arriving record, in full, for each symbol and timestamp. Rows with a null key are dropped."""
    return cast_bars(
        get_latest_records(drop_null_key_bars(raw_bars), ["symbol", "epoch_s"])
    )


def drop_incomplete_bars(
    bars: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Drop cleaned bars with a null in any of ``columns``, which defaults to all columns."""
    return bars.na.drop("any", subset=columns)


def sample_bar_cuts(raw_bars: DataFrame) -> Cuts:
    """Sample range boundaries for skewed symbols. Uses the raw bars so that they are cleaned only once."""
    return Cuts.sampled(cast_bars(raw_bars), ["symbol"])


def forward_returns(bars: DataFrame, cuts: Cuts | None = None) -> DataFrame:
    """Compute each complete bar's close-to-close forward return, as ``symbol``, ``ts``, ``next_ts`` and ``ret``.

    The next bar may follow a gap and need not be complete, so incomplete bars are dropped only after the lead.
    """
    closes = bars.select("symbol", "ts", "cl", _is_complete(bars).alias("complete"))
    cuts = cuts or Cuts.sampled(bars, ["symbol"])
    with_next = with_lag_lead(closes, ["symbol"], cuts, following=["ts", "cl"]).filter(
        "complete"
    )
    returns = with_next.select(
        "symbol", "ts", "next_ts", simple_return("cl", "next_cl").alias("ret")
    )
    return returns.filter(F.col("ret").isNotNull())


def coin_returns(raw_bars: DataFrame, quote: str) -> DataFrame:
    """The forward returns of all pairs quoted in ``quote``, under the names that models submit."""
    quoted_bars = raw_bars.filter(F.col("symbol").endswith(quote))
    # The other numeric columns only feed the completeness check, so collapse them into one to reduce shuffle size.
    finite_checks = [
        finite_or_null(name).isNotNull()
        for name, data_type in quoted_bars.dtypes
        if data_type == "double"
    ]
    closes = quoted_bars.select(
        "seq",
        "symbol",
        "epoch_s",
        "cl",
        F.when(reduce(and_, finite_checks), 0.0).alias("others"),
    )
    returns = forward_returns(deduplicate_bars(closes), sample_bar_cuts(quoted_bars))
    return returns.select(base_symbol("symbol", quote).alias("symbol"), "ts", "ret")


def split_factor(column: str = "adj_factor") -> Column:
    """Return a bar's split factor, defaulting to 1 if it is null."""
    return F.coalesce(column, F.lit(1.0))


def adjusted_prices(bars: DataFrame) -> DataFrame:
    """Compute split-adjusted daily opens and closes by multiplying by the cumulative ``factor`` of all later splits."""
    with_factor = with_suffix_product(
        bars, ["symbol"], DAILY_BUCKET, "factor", split_factor()
    )
    adj_close = finite_or_null(F.col("cl") * F.col("factor"))
    adj_open = finite_or_null(F.try_divide(F.col("op") * adj_close, "cl"))
    return with_factor.select(
        "symbol",
        "ts",
        finite_or_null("factor").alias("factor"),
        adj_open.alias("adj_op"),
        adj_close.alias("adj_cl"),
    )


def session_returns(
    bars: DataFrame, legs: Sequence[str] = tuple(LEG_STARTS)
) -> DataFrame:
    """Compute the non-null leg returns of each complete daily bar, as ``symbol``, ``ts``, ``leg`` and ``ret``.

    All later splits except the next bar's cancel out of the overnight return, so the history
    need not be adjusted. An open can only be adjusted on a bar with a non-zero close.
    """
    daily_bars = bars.withColumn("complete", _is_complete(bars))
    if "overnight" in legs:
        daily_bars = with_lag_lead(
            daily_bars, ["symbol"], DAILY_BUCKET, following=["op", "cl", "adj_factor"]
        )
    overnight = simple_return(F.col("cl") * split_factor("next_adj_factor"), "next_op")
    returns = {
        "morning": simple_return("op", "mo_cl"),
        "lunch": simple_return("mo_cl", "af_op"),
        "afternoon": simple_return("af_op", "cl"),
        "overnight": F.when(F.col("next_cl") != 0, overnight),
    }
    leg_structs = [
        F.struct(
            shift_timestamp("ts", LEG_STARTS[leg]).alias("ts"),
            F.lit(leg).alias("leg"),
            returns[leg].alias("ret"),
        )
        for leg in legs
    ]
    return (
        daily_bars.filter("complete")
        .select("symbol", F.inline(F.array(*leg_structs)))
        .filter(F.col("ret").isNotNull())
    )


def align_returns(
    returns: DataFrame, symbols: DataFrame, fill_value: float | None = None
) -> DataFrame:
    """Densify returns so that every symbol has a row wherever any symbol has a return.

    Missing returns are set to ``fill_value`` and flagged as ``filled``.
    """
    time_cols = [name for name in returns.columns if name not in ("symbol", "ret")]
    grid = cross_join_times(symbols, returns.select(*time_cols).distinct())
    return grid.join(returns, ["symbol", *time_cols], "left").select(
        "symbol",
        *time_cols,
        F.coalesce("ret", F.lit(fill_value)).alias("ret"),
        F.col("ret").isNull().alias("filled"),
    )


def _is_complete(bars: DataFrame) -> Column:
    return F.expr(" AND ".join(f"`{name}` IS NOT NULL" for name in bars.columns))
