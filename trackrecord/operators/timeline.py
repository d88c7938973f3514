"""Ordered operations over each key's time series that avoid sending a whole key to one task.

A window partitioned only by model or symbol would send all rows of the hottest key to one task. These operators
run in two stages instead: first within time buckets, then across one or two rows per bucket. Results match the
plain window for any bucketing, which only controls partition size. Buckets come from sampled ``Cuts``, from a
fixed width, which requires no scan of the data, or from ``AdaptiveBuckets``, which combines both. Keys and
timestamps must not be null.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import timedelta
from operator import add, mul

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trackrecord.functions.times import MICROSECOND, time_bucket, shift_timestamp
from trackrecord.operators.cuts import UNSPLIT_BUCKET, Cuts
from trackrecord.session import repartition_by_keys, get_shuffle_partitions


@dataclass(frozen=True)
class AdaptiveBuckets:
    """Buckets of a fixed ``width``, split further at ``cuts`` to limit both duration and row count.

    ``count`` is the approximate number of non-empty buckets across all keys.
    """

    width: timedelta
    cuts: Cuts
    count: int = 0

    @property
    def size(self) -> int:
        """The number of rows that the split points were sampled from."""
        return self.cuts.size


Buckets = Cuts | AdaptiveBuckets | timedelta


def build_adaptive_buckets(
    df: DataFrame, keys: Sequence[str], width: timedelta
) -> AdaptiveBuckets:
    """Build buckets of at most ``width``, eagerly sampling ``df`` to narrow them where a key is hot."""
    row_count, bucket_count = df.agg(
        F.count("ts"),
        F.approx_count_distinct(F.xxhash64(*keys, time_bucket("ts", width))),
    ).first()
    return AdaptiveBuckets(width, Cuts.sampled(df, keys, count=row_count), bucket_count)


def repartition_by_bucket(
    df: DataFrame, keys: Sequence[str], buckets: Buckets, time: str = "ts"
) -> DataFrame:
    """Add a ``_bucket`` column from each row's timestamp, and repartition by key and bucket.

    Without an explicit repartition, Spark would not shuffle data that is already partitioned by key alone.
    Sampled buckets carry a row count, which is used to choose the number of partitions.
    """
    # A downstream join on the bucket would push this filter into only one of its sides, which would
    # prevent exchange reuse.
    partitioned_df = (
        _with_bucket(df, buckets, time)
        .filter(F.col("_bucket").isNotNull())
        .repartition(*keys, "_bucket")
    )
    return (
        partitioned_df
        if isinstance(buckets, timedelta)
        else repartition_by_keys(partitioned_df, buckets.size, *keys, "_bucket")
    )


def repartition_bucket_summaries(
    df: DataFrame, keys: Sequence[str], buckets: Buckets, each: int = 1
) -> DataFrame:
    """Repartition bucket summary rows by key, given at most ``each`` rows per bucket.

    Sparse series have nearly as many buckets as rows, so for ``AdaptiveBuckets`` the partition count scales with the
    bucket count. For other bucket types, ``df`` is returned unchanged.
    """
    return (
        repartition_by_keys(df, each * buckets.count, *keys)
        if isinstance(buckets, AdaptiveBuckets)
        else df
    )


def with_lag_lead(
    df: DataFrame,
    keys: Sequence[str],
    buckets: Buckets,
    *,
    previous: Sequence[str] = (),
    following: Sequence[str] = (),
    time: str = "ts",
) -> DataFrame:
    """Add ``prev_<column>`` and ``next_<column>`` from the key's adjacent rows, regardless of time gaps.

    Timestamps must be unique within a key. Only the first and last row of a bucket are shuffled twice.
    """
    bucket_window = Window.partitionBy(*keys, "_bucket").orderBy(time)
    key_window = Window.partitionBy(*keys).orderBy(time)
    flagged_df = repartition_by_bucket(df, keys, buckets, time).select(
        *df.columns,
        *[
            F.lag(col_name).over(bucket_window).alias(f"prev_{col_name}")
            for col_name in previous
        ],
        *[
            F.lead(col_name).over(bucket_window).alias(f"next_{col_name}")
            for col_name in following
        ],
        F.lag(time).over(bucket_window).isNull().alias("_opens"),
        F.lead(time).over(bucket_window).isNull().alias("_closes"),
    )
    if isinstance(buckets, Cuts) and not buckets.most:
        return flagged_df.drop("_opens", "_closes")
    is_first = F.col("_opens")
    is_last = F.col("_closes")
    boundary_cols = {
        f"prev_{col_name}": F.when(
            is_first, F.lag(col_name).over(key_window)
        ).otherwise(F.col(f"prev_{col_name}"))
        for col_name in previous
    } | {
        f"next_{col_name}": F.when(
            is_last, F.lead(col_name).over(key_window)
        ).otherwise(F.col(f"next_{col_name}"))
        for col_name in following
    }
    boundary_df = flagged_df.filter(is_first | is_last).withColumns(boundary_cols)
    return (
        flagged_df.filter(~(is_first | is_last))
        .unionByName(boundary_df)
        .drop("_opens", "_closes")
    )


def with_running_sum(
    df: DataFrame, keys: Sequence[str], buckets: Buckets, output_col: str, value: Column
) -> DataFrame:
    """Add the running sum of ``value`` per key, including all rows with the current ``ts``."""
    return _with_running_aggregate(
        df, keys, buckets, output_col, value, F.sum, add, 0.0
    )


def with_running_product(
    df: DataFrame, keys: Sequence[str], buckets: Buckets, output_col: str, value: Column
) -> DataFrame:
    """Add the running product of ``value`` per key, including all rows with the current ``ts``."""
    return _with_running_aggregate(
        df, keys, buckets, output_col, value, F.product, mul, 1.0
    )


def with_suffix_product(
    df: DataFrame, keys: Sequence[str], buckets: Buckets, output_col: str, value: Column
) -> DataFrame:
    """Add the product of ``value`` over the key's subsequent rows, or 1 for the last row."""
    return _with_running_aggregate(
        df, keys, buckets, output_col, value, F.product, mul, 1.0, later=True
    )


def _with_running_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    buckets: Buckets,
    output_col: str,
    value: Column,
    aggregate: Callable[[Column], Column],
    combine: Callable[[Column, Column], Column],
    identity: float,
    later: bool = False,
) -> DataFrame:
    sort_order = F.desc if later else F.asc
    bucketed_df = _with_bucket(df, buckets)
    bucket_keys = [*keys, "_bucket"]
    is_sampled = isinstance(buckets, Cuts)
    split_df = (
        bucketed_df.filter(F.col("_bucket") != UNSPLIT_BUCKET)
        if is_sampled
        else bucketed_df
    )
    key_window = Window.partitionBy(*keys).orderBy(sort_order("_bucket"))
    offsets_df = (
        split_df.groupBy(*bucket_keys)
        .agg(aggregate(value).alias("_total"))
        .select(
            *bucket_keys,
            aggregate(F.col("_total"))
            .over(key_window.rowsBetween(Window.unboundedPreceding, -1))
            .alias("_before"),
            aggregate(F.col("_total")).over(key_window).alias("_through"),
        )
    )
    # Sampled offsets are small enough to broadcast: there are at most three buckets per split point.
    joined_df = bucketed_df.join(
        F.broadcast(offsets_df) if is_sampled else offsets_df, bucket_keys, "left"
    )

    # Rows at a split point share a timestamp and therefore a total, so any number of them can be salted across tasks.
    is_tied = F.col("_bucket") % 2 == 1 if is_sampled and not later else F.lit(False)
    salt = F.when(
        is_tied,
        F.pmod(
            F.xxhash64(*df.columns), F.lit(get_shuffle_partitions(df.sparkSession) ** 2)
        ),
    )
    bucket_window = Window.partitionBy(*bucket_keys, salt).orderBy(sort_order("ts"))
    if later:
        bucket_window = bucket_window.rowsBetween(Window.unboundedPreceding, -1)
    terms = [
        F.coalesce(term, F.lit(identity))
        for term in (F.col("_before"), aggregate(value).over(bucket_window))
    ]
    return joined_df.select(
        *df.columns,
        F.when(is_tied, F.col("_through")).otherwise(combine(*terms)).alias(output_col),
    )


def _with_bucket(
    df: DataFrame,
    buckets: Buckets,
    time: Column | str = "ts",
    output_col: str = "_bucket",
) -> DataFrame:
    match buckets:
        case Cuts():
            return buckets.number(df, output_col, time)
        case AdaptiveBuckets(width, cuts) if not cuts.most:
            return _with_bucket(df, width, time, output_col)
        case AdaptiveBuckets(width, cuts):
            # Both bucket IDs are non-decreasing in time, so their sum changes whenever either does.
            return cuts.number(df, output_col, time).withColumn(
                output_col, F.col(output_col) + time_bucket(time, width)
            )
    return df.withColumn(output_col, time_bucket(time, buckets))


def find_state_runs(
    df: DataFrame,
    keys: Sequence[str],
    buckets: Buckets,
    state: Column,
    magnitude: Column,
) -> DataFrame:
    """Find each key's maximal runs of consecutive rows with the same non-null ``state`` (gaps and islands).

    Returns the keys, ``state``, ``start_ts``, ``last_ts``, ``next_ts`` (of the row after the run, if any),
    ``periods`` and ``peak``, the run's maximum ``magnitude``.
    """
    bucket_window = Window.partitionBy(*keys, "_bucket").orderBy("ts")
    state_changed = ~F.col("state").eqNullSafe(F.lag("state").over(bucket_window))
    partial_runs_df = (
        repartition_by_bucket(
            df.select(*keys, "ts", state.alias("state"), magnitude.alias("peak")),
            keys,
            buckets,
        )
        .withColumns(
            {"_changed": state_changed, "next_ts": F.lead("ts").over(bucket_window)}
        )
        .withColumn("_piece", F.count_if("_changed").over(bucket_window))
        .groupBy(*keys, "_bucket", "_piece", "state")
        .agg(
            F.min("ts").alias("start_ts"),
            F.max("ts").alias("last_ts"),
            F.max_by("next_ts", "ts").alias("next_ts"),
            F.count("*").alias("periods"),
            F.max("peak").alias("peak"),
        )
    )

    # Only a bucket's first and last partial run can be part of a longer run.
    is_first = F.col("_piece") == 1
    is_boundary = is_first | F.col("next_ts").isNull()
    key_window = Window.partitionBy(*keys).orderBy("start_ts")
    continues_run = is_first & F.col("state").eqNullSafe(
        F.lag("state").over(key_window)
    )
    merged_runs_df = (
        repartition_bucket_summaries(
            partial_runs_df.filter(is_boundary), keys, buckets, each=2
        )
        .withColumns(
            {
                "_changed": ~continues_run,
                "next_ts": F.coalesce("next_ts", F.lead("start_ts").over(key_window)),
            }
        )
        .withColumn("_run", F.count_if("_changed").over(key_window))
        .groupBy(*keys, "_run", "state")
        .agg(
            F.min("start_ts").alias("start_ts"),
            F.max("last_ts").alias("last_ts"),
            F.max_by("next_ts", "last_ts").alias("next_ts"),
            F.sum("periods").alias("periods"),
            F.max("peak").alias("peak"),
        )
    )
    return (
        partial_runs_df.filter(~is_boundary)
        .drop("_bucket", "_piece")
        .unionByName(merged_runs_df.drop("_run"))
    )


def range_join(
    spans_df: DataFrame, events_df: DataFrame, keys: Sequence[str], buckets: Buckets
) -> DataFrame:
    """Join each span to the events with the same key and ``from_ts <= ts < until_ts``.

    Each span is exploded to every bucket that it overlaps, which turns the range join into an equi-join and
    spreads a hot key across time buckets.
    """
    row_count = 0 if isinstance(buckets, timedelta) else buckets.size
    bucketed_df = repartition_by_keys(
        _with_bucket(events_df, buckets), row_count, *keys, "_bucket"
    ).hint("merge")
    return (
        _explode_to_buckets(spans_df, buckets)
        .join(bucketed_df, [*keys, "_bucket"])
        .filter(_is_within_span(F.col("ts")))
        .drop("_bucket")
    )


def range_partial_sums(
    spans_df: DataFrame,
    events_df: DataFrame,
    keys: Sequence[str],
    width: timedelta,
    value_col: str,
) -> DataFrame:
    """Return partial sums over each span's events: rows with an ``events`` count and the sum of ``value_col``.

    Each bucket's events are packed into one row, which makes that side of the join many times smaller. A span
    that covers all of them gets a single pre-aggregated row. Event timestamps must be unique within a key, so
    that the bucket width bounds the size of the packed row.
    """
    packed_df = events_df.groupBy(*keys, time_bucket("ts", width).alias("_bucket")).agg(
        F.expr(f"collect_list(struct(ts, 1L AS events, {value_col})) AS _each"),
        F.expr(
            f"struct(min(ts) AS ts, count(*) AS events, sum({value_col}) AS {value_col}) AS _all"
        ),
        F.max("ts").alias("_last"),
    )
    partial_sums = F.when(
        _is_within_span(F.col("_all.ts")) & _is_within_span(F.col("_last")),
        F.array("_all"),
    ).otherwise(F.col("_each"))
    joined_df = _explode_to_buckets(spans_df, width).join(
        packed_df, [*keys, "_bucket"], "left"
    )
    return (
        joined_df.select(*spans_df.columns, F.inline(partial_sums))
        .filter(_is_within_span(F.col("ts")))
        .drop("ts")
    )


def _explode_to_buckets(spans_df: DataFrame, buckets: Buckets) -> DataFrame:
    with_start_df = _with_bucket(
        spans_df.filter(F.col("from_ts") < F.col("until_ts")),
        buckets,
        "from_ts",
        "_from",
    )
    with_bounds_df = _with_bucket(
        with_start_df, buckets, shift_timestamp("until_ts", -MICROSECOND), "_through"
    )
    return with_bounds_df.select(
        *spans_df.columns, F.explode(F.sequence("_from", "_through")).alias("_bucket")
    )


def _is_within_span(ts: Column) -> Column:
    return (ts >= F.col("from_ts")) & (ts < F.col("until_ts"))
