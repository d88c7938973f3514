"""Position books: model holdings at irregular snapshot times, and the trades and returns derived from them."""

from dataclasses import dataclass
from datetime import datetime
from itertools import pairwise

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trackrecord.functions.numbers import floor_div
from trackrecord.functions.times import timestamp_lit
from trackrecord.operators.cuts import Cuts
from trackrecord.operators.joins import cross_join_times, join_lookup, salted_join
from trackrecord.operators.keyed import get_latest_records
from trackrecord.operators.portfolios import equal_weight_positions
from trackrecord.operators.submissions import explode_entries
from trackrecord.operators.timeline import repartition_by_bucket, with_lag_lead
from trackrecord.schemas import PAYLOAD_COLUMNS, POSITION, SERIES_KEYS
from trackrecord.session import repartition_by_keys
from trackrecord.sources.scratch import materialize

ENTRY_COLUMNS = ("model_id", "ts", "kind", "symbol", "pos")

# The join keys between positions and market returns.
PRICE_KEYS = ["symbol", "ts"]

# The number of consecutive timestamps of a series packed into one row while zero-filling and computing trades.
BLOCK_TIMES = 16


@dataclass(frozen=True)
class Books:
    """Sparse holdings.

    ``entries`` has only non-zero values. ``times`` has every ``model_id`` and ``ts`` with a snapshot,
    which preserves flat models and closing trades. ``size`` is the row count of ``entries``, if known, and
    scales the number of partitions used to join them to market returns.
    """

    times: DataFrame
    entries: DataFrame
    size: int = 0

    @classmethod
    def of(cls, snapshots: DataFrame) -> "Books":
        """Build books from deduplicated snapshots."""
        return cls(
            snapshots.select("model_id", "ts"),
            explode_entries(snapshots).select(*ENTRY_COLUMNS),
        )

    @classmethod
    def with_benchmark(cls, snapshots: DataFrame, name: str) -> "Books":
        """Build books from ``snapshots``, adding a benchmark model that holds their mean positions."""
        books = cls.of(snapshots)
        times = snapshots.select("ts").distinct().withColumn("model_id", F.lit(name))
        mean_positions = equal_weight_positions(snapshots).filter(F.col("pos") != 0)
        entries = mean_positions.withColumns(
            {"model_id": F.lit(name), "kind": F.lit(POSITION)}
        ).select(*ENTRY_COLUMNS)
        return cls(books.times.unionByName(times), books.entries.unionByName(entries))


def stored_series(held: DataFrame, models: DataFrame, all_series: bool) -> DataFrame:
    """Return the series to store: those in ``held``, or with ``all_series`` each of them for all ``models``."""
    if all_series:
        kinds = (
            models.select("model_id")
            .distinct()
            .withColumn("kind", F.explode(F.lit(list(PAYLOAD_COLUMNS))))
        )
        return salted_join(
            kinds, held.select("kind", "symbol").distinct(), ["kind"]
        ).select(*SERIES_KEYS)
    return held.select(*SERIES_KEYS).distinct()


def zero_fill(books: Books, all_series: bool = False) -> DataFrame:
    """Return a ``pos`` for every series at each of its model's snapshot times, filling missing positions with 0."""
    grid = salted_join(
        books.times, stored_series(books.entries, books.times, all_series), ["model_id"]
    )
    filled = grid.join(
        books.entries.hint("merge"), [*SERIES_KEYS, "ts"], "left"
    ).fillna(0.0, "pos")
    return filled.select(*ENTRY_COLUMNS)


def with_position_diff(positions: DataFrame) -> DataFrame:
    """Add ``pos_diff`` to zero-filled rows: the change since the series' previous row, or 0 for its first row."""
    lagged = with_lag_lead(
        positions, SERIES_KEYS, Cuts.sampled(positions, SERIES_KEYS), previous=["pos"]
    )
    pos_diff = F.coalesce(F.col("pos") - F.col("prev_pos"), F.lit(0.0))
    return lagged.select(*positions.columns, pos_diff.alias("pos_diff"))


def build_position_rows(
    books: Books, all_series: bool = False, series: DataFrame | None = None
) -> DataFrame:
    """Compute ``with_position_diff(zero_fill(books))`` without shuffling or sorting the dense rows.

    Only the snapshot times are sorted, then split into blocks. Each series gets one row per block of its model, holding
    the position before the block and at each timestamp in it. These rows are materialized eagerly and exploded last.
    If ``books`` is only a subset of the data, pass ``series`` to specify which series get rows.
    """
    blocks = materialize(_time_blocks(books.times))
    keys = [*SERIES_KEYS, "block"]
    series = materialize(
        stored_series(books.entries, blocks, all_series) if series is None else series
    )
    grid = salted_join(series, blocks.drop("next_block"), ["model_id"])
    size = count_dense_rows(blocks, series) * BLOCK_TIMES
    offsets = blocks.selectExpr("*", "posexplode(times) AS (place, ts)").selectExpr(
        "model_id",
        "ts",
        "block",
        "place",
        "if(place = size(times) - 1, next_block, NULL) AS next_block",
    )
    indexed = (
        repartition_by_keys(books.entries, size, "model_id", "ts")
        .join(offsets.hint("merge"), ["model_id", "ts"])
        .selectExpr(
            *SERIES_KEYS,
            "pos",
            "stack(2, block, place + 1, next_block, 0) AS (block, place)",
        )
    )
    pos_array = F.array(
        *[
            F.expr(f"sum(if(place = {offset}, pos, 0))")
            for offset in range(BLOCK_TIMES + 1)
        ]
    )
    packed = (
        repartition_by_keys(indexed.dropna(subset="block"), size, *keys)
        .groupBy(*keys)
        .agg(pos_array.alias("held"))
    )
    dense = materialize(
        repartition_by_keys(grid, size, *keys).join(packed.hint("merge"), keys, "left")
    )
    exploded = dense.selectExpr(
        *SERIES_KEYS, "opens", "held", "posexplode(times) AS (place, ts)"
    )
    pos = F.expr("coalesce(held[place + 1], 0)")
    prev_pos = F.expr("coalesce(held[place], 0)")
    pos_diff = F.when(F.expr("opens AND place = 0"), 0.0).otherwise(pos - prev_pos)
    return exploded.withColumn("pos", pos).select(
        *ENTRY_COLUMNS, pos_diff.alias("pos_diff")
    )


def _time_blocks(times: DataFrame) -> DataFrame:
    """Group each model's ``times`` into blocks of up to ``BLOCK_TIMES``, keyed by their first timestamp.

    ``opens`` flags each model's first block.
    """
    cuts = Cuts.sampled(times, ["model_id"])
    window = Window.partitionBy("model_id", "_bucket").orderBy("ts")
    block_index = floor_div(F.col("_number") - 1, BLOCK_TIMES)
    numbered = repartition_by_bucket(times, ["model_id"], cuts).withColumn(
        "_number", F.row_number().over(window)
    )
    grouped = numbered.groupBy("model_id", "_bucket", block_index).agg(
        F.sort_array(F.collect_list("ts")).alias("times")
    )
    blocks = grouped.selectExpr("model_id", "times", "times[0] AS ts")
    linked = with_lag_lead(
        blocks, ["model_id"], cuts, previous=["ts"], following=["ts"]
    )
    return linked.selectExpr(
        "model_id",
        "times",
        "ts AS block",
        "next_ts AS next_block",
        "prev_ts IS NULL AS opens",
    )


def count_position_rows(books: Books, all_series: bool = False) -> int:
    """Count the rows that ``build_position_rows`` would return, without building them."""
    return count_dense_rows(
        books.times, stored_series(books.entries, books.times, all_series)
    )


def count_dense_rows(times: DataFrame, series: DataFrame) -> int:
    """Count the rows in the cross product of each model's ``series`` and ``times``, summed over all models."""
    tagged = times.selectExpr("model_id", "true AS timed").union(
        series.selectExpr("model_id", "false")
    )
    model_counts = tagged.groupBy("model_id").agg(
        F.expr("count_if(timed) * count_if(NOT timed) AS cells")
    )
    return model_counts.agg(F.sum("cells")).first()[0] or 0


def trades_since(positions: DataFrame, since: datetime) -> DataFrame:
    """Compute ``with_position_diff`` from ``since`` on. Of the earlier rows, only the latest per series is shuffled."""
    is_recent = F.col("ts") >= timestamp_lit(since)
    opening_positions = get_latest_records(
        positions.filter(~is_recent), SERIES_KEYS, ["ts"]
    )
    return trim_warm_up(
        with_position_diff(positions.filter(is_recent).unionByName(opening_positions)),
        since,
    )


def trim_warm_up(rows: DataFrame, update_from: datetime) -> DataFrame:
    """Keep rows at or after ``update_from``. Apply this after differencing so that the first trade is correct."""
    return rows.filter(F.col("ts") >= timestamp_lit(update_from))


def priced_times(market_returns: DataFrame, min_symbols: int = 1) -> DataFrame:
    """Return the timestamps at which at least ``min_symbols`` symbols have a return."""
    return (
        market_returns.groupBy("ts")
        .count()
        .filter(F.col("count") >= min_symbols)
        .select("ts")
    )


def priced_positions(
    entries: DataFrame, market_returns: DataFrame, size: int = 0
) -> DataFrame:
    """Inner join positions to market returns on symbol and exact timestamp, adding ``ret``."""
    positions = repartition_by_keys(
        entries.filter(F.col("kind") == POSITION), size, *PRICE_KEYS
    )
    returns = repartition_by_keys(
        market_returns.select(*PRICE_KEYS, "ret"), size, *PRICE_KEYS
    )
    joined = positions.join(returns.hint("merge"), PRICE_KEYS)
    return joined.select("model_id", "ts", "symbol", "pos", "ret")


def positions_with_returns(
    positions: DataFrame, market_returns: DataFrame, min_symbols: int = 1
) -> DataFrame:
    """Left join the positions at the ``priced_times`` to market returns, filling a missing ``ret`` with 0."""
    joined = positions.join(
        market_returns.select(*PRICE_KEYS, "ret").hint("merge"), PRICE_KEYS, "left"
    )
    filtered = join_lookup(joined, priced_times(market_returns, min_symbols), ["ts"])
    return filtered.fillna(0.0, "ret").select("model_id", "ts", "symbol", "pos", "ret")


def model_returns(books: Books, market_returns: DataFrame) -> DataFrame:
    """Sum ``pos * ret`` for each snapshot whose timestamp has any market return. Flat snapshots get 0."""
    zero_returns = join_lookup(
        books.times, priced_times(market_returns), ["ts"]
    ).withColumn("ret", F.lit(0.0))
    contributions = priced_positions(
        books.entries, market_returns, books.size
    ).selectExpr("model_id", "ts", "pos * ret AS ret")
    # Partial aggregation runs in the join's partitions, so the rows of one wide book are not all shuffled to one task.
    return (
        contributions.unionByName(zero_returns)
        .groupBy("model_id", "ts")
        .agg(F.sum("ret").alias("ret"))
    )


def fill_missing_returns(
    returns: DataFrame, models: DataFrame, times: DataFrame, size: int = 0
) -> DataFrame:
    """Return exactly one row for each of ``models`` at each of ``times``, filling missing returns with 0."""
    grid = cross_join_times(
        models.select("model_id").distinct(), times.select("ts").distinct()
    )
    observed = repartition_by_keys(
        returns.select("model_id", "ts", "ret"), size, "model_id", "ts"
    ).hint("merge")
    return (
        repartition_by_keys(grid, size, "model_id", "ts")
        .join(observed, ["model_id", "ts"], "left")
        .fillna(0.0, "ret")
    )
