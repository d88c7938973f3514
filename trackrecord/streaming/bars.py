"""Streaming jobs that process 5-minute bars and their corrections."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackrecord import schemas
from trackrecord.functions.symbols import base_symbol
from trackrecord.functions.times import CLOCK_GRID, HOURS
from trackrecord.markets import CRYPTO
from trackrecord.operators.bars import drop_incomplete_bars, forward_returns
from trackrecord.operators.submissions import (
    explode_positions,
    drop_null_key_submissions,
    repartition_for_parsing,
)
from trackrecord.plans.ingest import bar_store, merge_bars
from trackrecord.schemas import DOUBLE, LONG, STRING, TIMESTAMP, build_schema
from trackrecord.sources.store import TimePartitioning, Layout
from trackrecord.streaming.job import StreamJob, split
from trackrecord.streaming.neighbours import DayIndex

FORWARD_RETURNS_SCHEMA = build_schema(
    symbol=STRING, ts=TIMESTAMP, next_ts=TIMESTAMP, ret=DOUBLE
)
HOURLY_BARS_SCHEMA = build_schema(
    symbol=STRING,
    hour_ts=TIMESTAMP,
    op=DOUBLE,
    hi=DOUBLE,
    lo=DOUBLE,
    cl=DOUBLE,
    volume=DOUBLE,
    bars=LONG,
)
MARKS_SCHEMA = build_schema(
    seq=LONG,
    symbol=STRING,
    model_id=STRING,
    ts=TIMESTAMP,
    pos=DOUBLE,
    bar_ts=TIMESTAMP,
    cl=DOUBLE,
)


class ForwardReturns(StreamJob):
    """Writes a bar's forward return once the next bar arrives, and recomputes it after corrections and backfills."""

    inputs = (schemas.CRYPTO_BARS_SCHEMA,)

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.bars = bar_store(spark, f"{folder}/bars", CRYPTO)
        self.days = DayIndex(spark, f"{folder}/days", "symbol")
        self.returns = self.store(
            "returns", Layout(FORWARD_RETURNS_SCHEMA, order=("symbol", "ts"))
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.days.restate(
            merge_bars(self.bars, batch_df),
            self.bars,
            self.returns,
            forward_returns,
            reach=1,
        )

    def read(self) -> DataFrame:
        return self.returns.read()


class HourlyBars(StreamJob):
    """Aggregates complete bars by hour. A correction can update an hour, or delete it if no complete bars remain."""

    inputs = (schemas.CRYPTO_BARS_SCHEMA,)

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.bars = bar_store(spark, f"{folder}/bars", CRYPTO)
        self.hours = self.store(
            "hours",
            Layout(
                HOURLY_BARS_SCHEMA, TimePartitioning("hour_ts"), ("symbol", "hour_ts")
            ),
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        keys = ["symbol", "hour_ts"]
        hour_start = HOURS.floor("ts")
        changed_df = merge_bars(self.bars, batch_df).withColumn("hour_ts", hour_start)
        bars_df = drop_incomplete_bars(
            self.bars.read(self.bars.partitions_of(changed_df))
        ).withColumn("hour_ts", hour_start)
        hourly_df = (
            bars_df.join(changed_df.select(*keys).distinct(), keys, "left_semi")
            .groupBy(*keys)
            .agg(
                F.min_by("op", "ts").alias("op"),
                F.max("hi").alias("hi"),
                F.min("lo").alias("lo"),
                F.max_by("cl", "ts").alias("cl"),
                F.sum("volume").alias("volume"),
                F.count("*").alias("bars"),
            )
        )
        self.hours.upsert(hourly_df, keys, changed_df)

    def read(self) -> DataFrame:
        return self.hours.read()


class PricedPositions(StreamJob):
    """Marks each submitted position to the close of its 5-minute bar, regardless of which arrives first.

    A stream-stream join cannot retract a mark when its bar is corrected, so both sides are persisted
    and the days affected by each micro-batch are repriced.
    """

    inputs = (schemas.SUBMISSIONS_SCHEMA, schemas.CRYPTO_BARS_SCHEMA)

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.bars = bar_store(spark, f"{folder}/bars", CRYPTO)
        self.marks = self.store("marks", Layout(MARKS_SCHEMA, order=("ts", "seq")))

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        submissions_df, bars_df = split(batch_df)
        submissions_df = drop_null_key_submissions(submissions_df)
        affected_days = self.marks.partitions_of(
            merge_bars(self.bars, bars_df)
            .select("ts")
            .union(submissions_df.select("ts"))
        )
        if not affected_days:
            return
        new_df = explode_positions(
            repartition_for_parsing(submissions_df.drop("delay"))
        ).withColumn("bar_ts", CLOCK_GRID.floor("ts"))
        existing_df = (
            self.marks.read(affected_days)
            .drop("cl")
            .join(submissions_df.select("seq"), "seq", "left_anti")
        )
        closes_df = self.bars.read(affected_days).select(
            base_symbol("symbol", CRYPTO.quote).alias("symbol"),
            F.col("ts").alias("bar_ts"),
            "cl",
        )
        self.marks.replace(
            affected_days,
            existing_df.unionByName(new_df).join(
                closes_df, ["symbol", "bar_ts"], "left"
            ),
        )

    def read(self) -> DataFrame:
        return self.marks.read()
