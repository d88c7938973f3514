"""Holdings reports: leverage, crowding, holding periods and co-holdings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackrecord.functions.times import DAY, explode_calendar_periods, utc_date
from trackrecord.operators.baskets import frequent_pairs
from trackrecord.operators.joins import join_lookup
from trackrecord.operators.submissions import explode_positions, snapshots
from trackrecord.operators.timeline import build_adaptive_buckets, find_state_runs
from trackrecord.schemas import POSITION, WEIGHT
from trackrecord.sources.scratch import materialize

# Log2 of the number of HyperLogLog registers, chosen for a standard error below one percent.
_HLL_LG_CONFIG_K = 14


def book_exposures(positions: DataFrame) -> DataFrame:
    """Compute gross and net exposure, symbols held, concentration and turnover per model and timestamp."""
    pos = F.col("pos")
    gross = F.sum(F.abs(pos))
    return (
        positions.filter(F.col("kind") == POSITION)
        .groupBy("model_id", "ts")
        .agg(
            gross.alias("gross"),
            F.sum(pos).alias("net"),
            F.count_if(pos != 0).alias("held"),
            F.try_divide(F.sum(pos * pos), gross * gross).alias("concentration"),
            F.sum(F.abs("pos_diff")).alias("traded"),
        )
    )


def exposure_profile(positions: DataFrame) -> DataFrame:
    """Summarise each model's leverage, net exposure and concentration per UTC date."""
    return (
        book_exposures(positions)
        .groupBy("model_id", utc_date("ts").alias("trade_date"))
        .agg(
            F.count("*").alias("periods"),
            F.avg("gross").alias("mean_gross"),
            F.max("gross").alias("max_gross"),
            F.avg("net").alias("mean_net"),
            F.avg("held").alias("mean_held"),
            F.avg("concentration").alias("mean_concentration"),
        )
    )


def symbol_crowding(positions: DataFrame) -> DataFrame:
    """Measure the long/short imbalance and the share of trading that would net out, per symbol and timestamp.

    Portfolios are excluded because their look-through holdings would double-count their child models.
    """
    portfolios = positions.filter(F.col("kind") == WEIGHT).select("model_id").distinct()
    direct_positions = join_lookup(
        positions.filter(F.col("kind") == POSITION),
        portfolios,
        ["model_id"],
        "left_anti",
    )
    symbol_totals = direct_positions.groupBy("symbol", "ts").agg(
        F.count_if(F.col("pos") > 0).alias("longs"),
        F.count_if(F.col("pos") < 0).alias("shorts"),
        F.sum("pos").alias("net_pos"),
        F.sum(F.abs("pos")).alias("gross_pos"),
        F.sum("pos_diff").alias("net_trade"),
        F.sum(F.abs("pos_diff")).alias("gross_trade"),
    )
    return symbol_totals.withColumn(
        "netted_share", 1 - F.try_divide(F.abs("net_trade"), "gross_trade")
    )


def holding_spells(positions: DataFrame) -> DataFrame:
    """Find the periods in which a model stays long or short in a symbol. Time gaps do not end a period."""
    holdings = positions.filter(F.col("kind") == POSITION)
    keys = ["model_id", "symbol"]
    runs = find_state_runs(
        holdings,
        keys,
        build_adaptive_buckets(holdings, keys, DAY),
        F.signum("pos").cast("int"),
        F.abs("pos"),
    )
    return runs.filter(F.col("state") != 0).selectExpr(
        "model_id",
        "symbol",
        "start_ts AS open_ts",
        "next_ts AS close_ts",
        "if(state > 0, 'long', 'short') AS side",
        "periods",
        "peak AS peak_size",
    )


def distinct_holders(submissions: DataFrame) -> DataFrame:
    """Estimate the distinct models holding each symbol per UTC day, week and month by merging daily HLL sketches."""
    by_day = explode_positions(snapshots(submissions)).groupBy(
        "symbol", utc_date("ts").alias("day")
    )
    sketches = by_day.agg(
        F.hll_sketch_agg(F.xxhash64("model_id"), _HLL_LG_CONFIG_K).alias("sketch")
    )
    by_period = sketches.select("*", explode_calendar_periods("day")).groupBy(
        "symbol", "period_kind", "period_start"
    )
    return by_period.agg(
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("holders")
    )


def frequent_symbol_pairs(
    submissions: DataFrame, min_support: float = 0.005
) -> DataFrame:
    """Find symbol pairs held together in at least a ``min_support`` fraction of all snapshots, with exact counts."""
    targets = snapshots(submissions)
    basket_items = materialize(
        explode_positions(targets).selectExpr("seq AS basket", "symbol")
    )
    return frequent_pairs(
        basket_items, round(min_support * targets.count(), 6)
    ).withColumnRenamed("count", "snapshots")
