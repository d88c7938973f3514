"""A lossless, run-length encoded archive of grid positions: one row per interval in which a series is constant.

The crypto job retains only a week of positions. Periodically adding its store to the archive preserves the full history.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trackrecord.functions.times import (
    DAY,
    FIVE_MINUTES,
    time_bucket,
    from_micros,
    to_micros,
    shift_timestamp,
    in_time_range,
)
from trackrecord.operators.resample import split_spans
from trackrecord.schemas import (
    DOUBLE,
    LONG,
    POSITIONS_SCHEMA,
    SERIES_KEYS,
    STRING,
    TIMESTAMP,
    build_schema,
)
from trackrecord.sources.scratch import materialize, materialize_with_metrics
from trackrecord.sources.store import TimePartitioning, Layout, Store

INTERVALS_SCHEMA = build_schema(
    **dict.fromkeys(SERIES_KEYS, STRING),
    from_ts=TIMESTAMP,
    through_ts=TIMESTAMP,
    periods=LONG,
    pos=DOUBLE,
    pos_diff=DOUBLE,
)


class PositionArchive:
    """A store of position intervals, partitioned by the month in which they end."""

    def __init__(self, spark: SparkSession, path: str):
        self.store = Store(
            spark,
            path,
            Layout(
                INTERVALS_SCHEMA,
                TimePartitioning("through_ts", "month"),
                (*SERIES_KEYS, "from_ts"),
            ),
        )

    def add(self, positions_df: DataFrame) -> None:
        """Atomically upsert a time range of a position store. Batches may overlap, repeat and arrive out of order.

        Runs restate their positions, so a batch overwrites each series from its first through its last row in the batch.
        """
        points_df = positions_df.selectExpr(
            *SERIES_KEYS, "ts AS from_ts", "ts AS through_ts", "pos", "pos_diff"
        )
        daily_df, min_micros = materialize_with_metrics(
            _merge_adjacent_intervals(points_df, time_bucket("from_ts", DAY)),
            F.min(F.unix_micros("from_ts")),
        )
        if min_micros is not None:
            # The batch can't extend intervals that ended before the cutoff, so skip reading them.
            cutoff = from_micros(min_micros) - FIVE_MINUTES
            merged_df = _merge_adjacent_intervals(
                _intervals_outside_load(
                    self.store.read_range(cutoff), daily_df
                ).unionByName(daily_df.drop("periods")),
                F.lit(0),
            )
            self.store.replace_from(cutoff, materialize(merged_df))

    def restore(
        self, start: datetime | None = None, end: datetime | None = None
    ) -> DataFrame:
        """Reconstruct the position store rows from ``start`` through ``end``."""
        intervals_df = self.store.read_range(start).filter(
            in_time_range("from_ts", None, end)
        )
        chunks_df = split_spans(
            intervals_df.selectExpr(
                "*", "0L AS first_slot", "periods - 1 AS last_slot"
            ),
            "from_ts",
        )
        points_df = chunks_df.withColumn(
            "slot", F.explode(F.sequence("first_slot", "last_slot"))
        )
        ts = F.timestamp_micros(
            F.unix_micros("from_ts") + F.col("slot") * to_micros(FIVE_MINUTES)
        )
        positions_df = points_df.withColumns(
            {"ts": ts, "pos_diff": F.expr("if(slot = 0, pos_diff, 0)")}
        )
        return positions_df.filter(in_time_range("ts", start, end)).select(
            POSITIONS_SCHEMA.names
        )


def _intervals_outside_load(stored_df: DataFrame, batch_df: DataFrame) -> DataFrame:
    """Clip the stored intervals to the parts before and after their series' time range in ``batch_df``."""
    batch_bounds_df = batch_df.groupBy(*SERIES_KEYS).agg(
        F.min("from_ts").alias("first"), F.max("through_ts").alias("last")
    )
    start, end, batch_start, batch_end = map(
        F.unix_micros, ("from_ts", "through_ts", "first", "last")
    )
    step = F.lit(to_micros(FIVE_MINUTES))
    last_before = batch_start - 1 - F.pmod(batch_start - 1 - start, step)
    first_after = batch_end + 1 + F.pmod(start - batch_end - 1, step)

    def build_interval(lower: Column, upper: Column) -> Column:
        bounds = F.timestamp_micros(lower).alias("from_ts"), F.timestamp_micros(
            upper
        ).alias("through_ts")
        return F.struct(
            *bounds,
            F.when(lower == start, F.col("pos_diff")).otherwise(0.0).alias("pos_diff"),
        )

    before = build_interval(start, F.least(end, last_before))
    after = build_interval(
        F.when(batch_end.isNotNull(), F.greatest(start, first_after)), end
    )
    clipped_df = stored_df.join(batch_bounds_df, list(SERIES_KEYS), "left").select(
        *SERIES_KEYS, "pos", F.inline(F.array(before, after))
    )
    return clipped_df.filter("from_ts <= through_ts")


def _merge_adjacent_intervals(intervals_df: DataFrame, scope: Column) -> DataFrame:
    """Merge contiguous intervals with an unchanged position, within each series and ``scope``."""
    series_window = Window.partitionBy(*SERIES_KEYS, "scope").orderBy(
        "from_ts", "through_ts"
    )
    is_adjacent = F.col("from_ts") == shift_timestamp(
        F.lag("through_ts").over(series_window), FIVE_MINUTES
    )
    is_unchanged = (F.col("pos") == F.lag("pos").over(series_window)) & (
        F.col("pos_diff") == 0
    )
    flagged_df = intervals_df.withColumn("scope", scope).withColumn(
        "starts", ~(is_adjacent & is_unchanged)
    )
    merged_df = (
        flagged_df.withColumn("run", F.count_if("starts").over(series_window))
        .groupBy(*SERIES_KEYS, "scope", "run")
        .agg(
            F.min("from_ts").alias("from_ts"),
            F.max("through_ts").alias("through_ts"),
            *(
                F.min_by(col_name, "from_ts").alias(col_name)
                for col_name in ("pos", "pos_diff")
            ),
        )
    )
    periods = F.expr(
        f"(unix_micros(through_ts) - unix_micros(from_ts)) div {to_micros(FIVE_MINUTES)} + 1"
    )
    return merged_df.withColumn("periods", periods).select(INTERVALS_SCHEMA.names)
