"""Deduplication, ranking and file layout that stay parallel under key skew."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trackrecord.session import get_shuffle_partitions, estimate_partition_count
from trackrecord.sources.scratch import materialize

# With N buckets, a single-key lookup scans about 1/N of a small table, and a smaller fraction of a large one.
NUM_KEY_BUCKETS = 8


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union all DataFrames by column name."""
    return reduce(DataFrame.unionByName, dfs)


def get_latest_records(
    df: DataFrame, keys: Sequence[str], order: Sequence[str] = ("seq",)
) -> DataFrame:
    """Return the latest record for each key by ``order``. Rows tied on ``order`` must be exact duplicates.

    Uses an aggregation, so each task deduplicates its rows map-side before the shuffle.
    """
    sort_key = F.col(order[0]) if len(order) == 1 else F.struct(*order)
    latest_values = [
        F.max_by(name, sort_key).alias(name) for name in df.columns if name not in keys
    ]
    return df.groupBy(*keys).agg(*latest_values).select(df.columns)


def repartition_for_write(
    df: DataFrame, key: str, period: str, *order: str, size: int = 0
) -> DataFrame:
    """Repartition so that each task has only a small share of the keys in any ``period``, to write as one file.

    Keys are hashed into buckets (``_shelf``), and rows are range-partitioned by bucket, period, key and ``order``. A
    partition of a small table holds one bucket across all periods. A partition of a large table holds a few keys of
    one period, or part of a hot key. If the ``size`` of ``df`` is given, the partition count scales with it; see
    ``repartition_by_keys``.
    """
    num_partitions = max(
        NUM_KEY_BUCKETS,
        get_shuffle_partitions(df.sparkSession),
        estimate_partition_count(df.sparkSession, size),
    )
    df = df.withColumn("_shelf", F.pmod(F.xxhash64(key), F.lit(NUM_KEY_BUCKETS)))
    return df.repartitionByRange(
        num_partitions, *dict.fromkeys(["_shelf", period, key, *order])
    )


def with_rank(
    df: DataFrame, group_cols: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Add ``rank``, the zero-based row number within each group, and ``group_size``.

    ``order`` must not produce ties. Rows are range-partitioned, numbered within each partition and
    offset by the group's row count in earlier partitions, so no task has to sort a whole group.
    """
    # Checkpoint, because recomputation could produce different range boundaries.
    partitioned = materialize(
        df.repartitionByRange(*group_cols, *order).withColumn(
            "_range", F.spark_partition_id()
        )
    )
    group_window = Window.partitionBy(*group_cols)
    offsets = partitioned.groupBy(*group_cols, "_range").agg(
        F.count("*").alias("_size")
    )
    offsets = offsets.select(
        *group_cols,
        "_range",
        (F.sum("_size").over(group_window.orderBy("_range")) - F.col("_size")).alias(
            "_offset"
        ),
        F.sum("_size").over(group_window).alias("group_size"),
    )
    local_rank = F.row_number().over(
        Window.partitionBy(*group_cols, "_range").orderBy(*order)
    )
    ranked = partitioned.join(offsets, [*group_cols, "_range"], "left").withColumn(
        "rank", F.col("_offset") + local_rank - 1
    )
    return ranked.drop("_range", "_offset")
