"""Incrementally recompute results that depend on the previous or next row, regardless of the time gap to it."""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trackrecord.functions.times import (
    DAYS,
    MICROSECOND,
    WEEK,
    from_micros,
    timestamp_lit,
)
from trackrecord.operators.joins import KeySet, Lookup, join_lookup
from trackrecord.operators.keyed import get_latest_records
from trackrecord.schemas import STRING, TIMESTAMP, build_schema
from trackrecord.session import run_concurrently
from trackrecord.sources.scratch import materialize, materialize_with_metrics
from trackrecord.sources.store import TimePartitioning, Layout, Store

# For most keys, the previous row falls within this lookback period.
RECENT_LOOKBACK = WEEK


def get_latest_before(
    store: Store, key: str, bounds: Lookup, min_bound: datetime
) -> DataFrame:
    """Return each key's latest stored row before its ``bound``. All bounds must be at or after ``min_bound``.

    Recent partitions are scanned for all keys. Older partitions are searched only for keys with no recent match.
    """
    time_column = store.layout.partitioning.column
    lookback_start = min_bound - RECENT_LOOKBACK
    recent_df = (
        bounds.join(store.read_range(lookback_start), [key])
        .filter(F.col(time_column) < F.col("bound"))
        .drop("bound")
    )
    latest_df = materialize(get_latest_records(recent_df, [key], [time_column]))
    if all(
        partition > store.layout.partitioning.of_time(lookback_start)
        for partition in store.version().partitions
    ):
        return latest_df
    unmatched_keys = KeySet(bounds.table.join(latest_df, key, "left_anti"), key)
    return latest_df.unionByName(
        get_latest_records(
            unmatched_keys.restrict(
                store.read_range(None, lookback_start - MICROSECOND)
            ),
            [key],
            [time_column],
        )
    )


class DayIndex:
    """An index of the days on which each key has rows.

    Used to find the days before and after a change without scanning the key's full history.
    """

    def __init__(self, spark: SparkSession, path: str, key: str):
        self.key = key
        schema = build_schema(**{key: STRING}, ts=TIMESTAMP)
        self.store = Store(
            spark, path, Layout(schema, TimePartitioning(period="month"), (key, "ts"))
        )

    def restate(
        self,
        changed_df: DataFrame,
        source: Store,
        target: Store,
        transform: Callable[[DataFrame], DataFrame],
        reach: int,
    ) -> None:
        """Recompute the part of ``target = transform(source)`` affected by the source rows in ``changed_df``.

        ``reach`` is 1 if an output row depends on the next source row, and -1 if it depends on the previous one.
        """
        changed_days_df = changed_df.select(
            self.key, DAYS.floor("ts").alias("ts")
        ).distinct()
        changed_days_df, earliest_micros = materialize_with_metrics(
            changed_days_df, F.unix_micros(F.min("ts"))
        )
        if earliest_micros is None:
            return
        input_days_df = materialize(
            self._days_around(changed_days_df, from_micros(earliest_micros), reach)
        )
        affected_days_df = input_days_df.filter("affected")

        def recompute_affected_days() -> DataFrame:
            input_df = self._on_days(
                source.read(source.partitions_of(input_days_df)),
                input_days_df,
                "left_semi",
            )
            return materialize(
                self._on_days(transform(input_df), affected_days_df, "left_semi")
            )

        recomputed_df, affected_partitions, _ = run_concurrently(
            self.store.spark,
            recompute_affected_days,
            lambda: target.partitions_of(affected_days_df),
            lambda: self.store.upsert(changed_days_df, [self.key, "ts"]),
        )
        target.replace(
            affected_partitions,
            self._on_days(
                target.read(affected_partitions), affected_days_df, "left_anti"
            ).unionByName(recomputed_df),
        )

    def _days_around(
        self, changed_days_df: DataFrame, earliest_day: datetime, reach: int
    ) -> DataFrame:
        """Return each key's changed and adjacent indexed days. ``affected`` flags those whose results can change."""
        bounds = Lookup(
            changed_days_df.select(
                self.key, timestamp_lit(earliest_day).alias("bound")
            ).distinct()
        )
        recent_days_df = bounds.join(
            self.store.read_range(earliest_day), [self.key], "left_semi"
        )
        indexed_days_df = recent_days_df.unionByName(
            get_latest_before(self.store, self.key, bounds, earliest_day)
        ).withColumn("changed", F.lit(False))
        daily_groups = indexed_days_df.unionByName(
            changed_days_df.withColumn("changed", F.lit(True))
        ).groupBy(self.key, "ts")
        key_window = Window.partitionBy(self.key).orderBy("ts")
        is_affected = F.col("changed") | F.lead("changed", reach, False).over(
            key_window
        )
        flags = {
            "affected": is_affected,
            "needed": is_affected | F.lag("changed", reach, False).over(key_window),
        }
        return (
            daily_groups.agg(F.max("changed").alias("changed"))
            .withColumns(flags)
            .filter("needed")
        )

    def _on_days(self, df: DataFrame, days_df: DataFrame, how: str) -> DataFrame:
        join_keys_df = days_df.select(self.key, F.col("ts").alias("_day"))
        return join_lookup(
            df.withColumn("_day", DAYS.floor("ts")),
            join_keys_df,
            [self.key, "_day"],
            how,
        ).drop("_day")
