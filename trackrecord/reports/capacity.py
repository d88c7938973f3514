"""Capacity analysis: how much capital a model can deploy before market volume limits its fills."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackrecord.functions.symbols import pair_name
from trackrecord.functions.times import WEEK, time_bucket
from trackrecord.operators.bars import drop_incomplete_bars, forward_returns
from trackrecord.operators.joins import join_lookup
from trackrecord.schemas import POSITION
from trackrecord.session import create_literal_df
from trackrecord.sources.scratch import materialize, materialize_step, new_scratch_path

CAPITAL_LEVELS = (100, 10_000, 1_000_000)

_SERIES_KEYS = ["model_id", "symbol"]
_SUM_COLUMNS = ("target_ret", "filled_ret", "traded", "unfilled")
_STATE_SCHEMA = f"struct<holding: double, {': double, '.join(_SUM_COLUMNS)}: double>"


def capacity_backtest(
    positions: DataFrame,
    bars: DataFrame,
    quote: str,
    capital_levels: Sequence[int] = CAPITAL_LEVELS,
    participation_rate: float = 0.1,
    chunk: timedelta = 4 * WEEK,
) -> DataFrame:
    """Backtest stored targets on cleaned ``bars``, trading at most ``participation_rate`` of each bar's turnover.

    For each model and capital level, sums the returns of the target and filled positions, the amount ``traded`` and
    the amount left ``unfilled``. Trades require a complete bar, and models do not compete for volume.

    Holdings are path-dependent, so history is replayed one ``chunk`` at a time, with all series in parallel.
    No task holds more than one chunk of a series.
    """
    spark = positions.sparkSession
    scratch_path = new_scratch_path(positions.sparkSession, "replay")
    steps = _steps(positions, materialize(bars), quote, participation_rate).withColumn(
        "chunk", time_bucket("ts", chunk)
    )
    chunks = steps.groupBy("model_id", "symbol", "chunk").agg(
        F.sort_array(F.collect_list("step")).alias("path")
    )
    chunks.write.partitionBy("chunk").parquet(scratch_path)
    chunks = spark.read.schema(chunks.schema).parquet(scratch_path)

    zero_state = F.struct(
        *(F.lit(0.0).alias(name) for name in ("holding", *_SUM_COLUMNS))
    )
    capital_array = F.lit(list(capital_levels)).cast("array<long>")

    def replay_chunk(capital: Column, index: Column) -> Column:
        initial_state = F.coalesce(F.get("states", index), zero_state).cast(
            _STATE_SCHEMA
        )
        return F.aggregate(
            "path",
            initial_state,
            lambda state, step: _apply_trade(state, step, capital),
        )

    # One row per series holds the states for all capital levels. It is the lookup side, as step arrays are far larger.
    states = create_literal_df(
        spark, [], f"model_id string, symbol string, states array<{_STATE_SCHEMA}>"
    )
    for iteration, (chunk_id,) in enumerate(
        sorted(chunks.select("chunk").distinct().collect())
    ):
        batch = chunks.filter(F.col("chunk") == chunk_id)
        updated = join_lookup(batch, states, _SERIES_KEYS, "left").withColumn(
            "states", F.transform(capital_array, replay_chunk)
        )
        unchanged = states.join(batch.select(_SERIES_KEYS), _SERIES_KEYS, "left_anti")
        states = materialize_step(
            updated.select(states.columns).unionByName(unchanged), iteration
        )
    final_states = states.select(
        "model_id", F.inline(F.arrays_zip(capital_array.alias("capital"), "states"))
    )
    return final_states.groupBy("model_id", "capital").agg(
        *(F.sum(f"states.{name}").alias(name) for name in _SUM_COLUMNS)
    )


def _steps(
    positions: DataFrame, bars: DataFrame, quote: str, participation_rate: float
) -> DataFrame:
    """Build a ``step`` struct per target, with its bar's tradable notional (``room``) and forward return."""
    tradable_bars = drop_incomplete_bars(bars).filter("cl > 0 AND volume > 0")
    liquidity = tradable_bars.select(
        "symbol",
        "ts",
        (participation_rate * F.col("cl") * F.col("volume")).alias("room"),
    )
    market_data = liquidity.join(
        forward_returns(bars).drop("next_ts"), ["symbol", "ts"], "full"
    )
    targets = positions.filter(F.col("kind") == POSITION).withColumn(
        "symbol", pair_name("symbol", quote)
    )
    enriched = targets.join(market_data.hint("merge"), ["symbol", "ts"], "left").fillna(
        0.0, ["room", "ret"]
    )
    return enriched.select(
        "model_id", "symbol", "ts", F.struct("ts", "pos", "room", "ret").alias("step")
    )


def _apply_trade(state: Column, step: Column, capital: Column) -> Column:
    max_trade = step["room"] / capital
    holding = F.greatest(
        F.least(step["pos"], state["holding"] + max_trade), state["holding"] - max_trade
    )
    signed_terms = (
        step["pos"] * step["ret"],
        holding * step["ret"],
        holding - state["holding"],
        step["pos"] - holding,
    )
    terms = *signed_terms[:2], *map(F.abs, signed_terms[2:])
    return F.struct(
        holding.alias("holding"),
        *((state[name] + term).alias(name) for name, term in zip(_SUM_COLUMNS, terms)),
    )
