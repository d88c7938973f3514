"""Limit store growth by downsampling history that no run will restate to one row per series and UTC date.

A downsampled row has the last timestamp of its date and the number of ``periods`` that it aggregates. Returns are
compounded. Positions keep their last ``pos``, their net ``pos_diff`` and the gross amount ``traded``. This preserves
the end-of-day values of equity curves and cumulative volumes.
"""

from dataclasses import dataclass
from datetime import datetime
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackrecord.functions.numbers import compound_growth
from trackrecord.functions.times import (
    DAY,
    MICROSECOND,
    as_utc,
    floor_time,
    utc_date,
    in_time_range,
)
from trackrecord.markets import Market
from trackrecord.plans.upkeep import PARTITIONS_PER_STEP, lay_out
from trackrecord.schemas import SERIES_KEYS
from trackrecord.sources.store import DOWNSAMPLED_BEFORE, Store


@dataclass(frozen=True)
class DownsampleResult:
    """The result of ``downsample_store``: the rewritten ``partitions`` and the store's size before and after."""

    partitions: list[str]
    rows_before: int
    rows_after: int
    bytes_before: int
    bytes_after: int


def downsample_store(
    store: Store,
    market: Market,
    clock: datetime,
    partitions_per_step: int = PARTITIONS_PER_STEP,
) -> DownsampleResult:
    """Downsample a position or return store's dates that end before the restatement window of a run at ``clock``.

    Only partitions with such dates that are not yet downsampled are rewritten. Each batch commits its rows together
    with a watermark, so an interruption loses nothing and a rerun resumes from there. The store's views are refreshed
    after every batch. Reopen the store to read its new columns. Later runs must not use a clock whose window overlaps
    downsampled dates.
    """
    store = store.with_summaries()
    rows_before, bytes_before = _get_store_size(store)
    lay_out(store)

    version = store.version()
    partitioning = store.layout.partitioning
    watermark = (
        datetime.fromisoformat(version.notes[DOWNSAMPLED_BEFORE])
        if DOWNSAMPLED_BEFORE in version.notes
        else None
    )
    cutoff = floor_time(market.window(clock).update_from, DAY)
    first = partitioning.of_time(watermark) if watermark else ""
    last = partitioning.of_time(cutoff - MICROSECOND)
    pending = (
        []
        if watermark and watermark >= cutoff
        else [
            partition
            for partition in sorted(version.partitions)
            if first <= partition <= last
        ]
    )

    batches = list(batched(pending, partitions_per_step))
    is_eligible = in_time_range("ts", watermark, cutoff - MICROSECOND)
    batch_watermarks = [
        *(as_utc(datetime.fromisoformat(batch[0])) for batch in batches[1:]),
        cutoff,
    ]
    for batch, batch_watermark in zip(batches, batch_watermarks):
        batch_df = store.read(batch)
        downsampled_df = aggregate_daily(batch_df.filter(is_eligible)).unionByName(
            batch_df.filter(~is_eligible)
        )
        store.replace(
            batch, downsampled_df, **{DOWNSAMPLED_BEFORE: batch_watermark.isoformat()}
        )
    rows_after, bytes_after = _get_store_size(store)
    return DownsampleResult(pending, rows_before, rows_after, bytes_before, bytes_after)


def aggregate_daily(df: DataFrame) -> DataFrame:
    """Aggregate store rows to one row per series and UTC date. The input may already contain aggregated rows."""
    if "ret" in df.columns:
        compounded_return = F.when(F.count("*") == 1, F.max("ret")).otherwise(
            compound_growth() - 1
        )
        aggregations = {"ret": compounded_return, "run_ts": F.max("run_ts")}
    else:
        aggregations = {
            "pos": F.max_by("pos", "ts"),
            "pos_diff": F.sum("pos_diff"),
            "traded": F.sum("traded"),
        }
    aggregations |= {"ts": F.max("ts"), "periods": F.sum("periods")}
    daily_groups = df.groupBy(
        *(col_name for col_name in SERIES_KEYS if col_name in df.columns),
        utc_date("ts")
    )
    return daily_groups.agg(
        *(expr.alias(col_name) for col_name, expr in aggregations.items())
    ).select(df.columns)


def _get_store_size(store: Store) -> tuple[int, int]:
    return store.read().count(), sum(map(sum, store.file_sizes().values()))
