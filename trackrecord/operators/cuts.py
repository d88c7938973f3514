"""Time range boundaries that split skewed keys into buckets, each holding a small fraction of all rows.

Fixed time intervals fail on bursty data: one key may have a third of a table's rows in one hour. Sample quantiles adapt
to the data distribution. They only affect partitioning, so no result depends on the sample.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackrecord.session import get_shuffle_partitions, create_literal_df

# The bucket ID for all rows of a key that is not split.
UNSPLIT_BUCKET = -2

# Buckets are hash-partitioned, so each task needs several to even out collisions.
_RANGES_PER_TASK = 4
_SAMPLES_PER_RANGE = 32


@dataclass(frozen=True)
class Cuts:
    """Range boundaries for skewed keys.

    ``table`` has one row per split key, with its sorted boundaries in ``_cuts`` as epoch microseconds. ``most`` is the
    maximum number of boundaries per key, and ``size`` is the row count of the input that was sampled.
    """

    keys: tuple[str, ...]
    table: DataFrame
    most: int
    size: int = 0

    @classmethod
    def sampled(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        time_col: str = "ts",
        num_ranges: int | None = None,
        count: int = 0,
    ) -> "Cuts":
        """Sample boundaries that split ``df`` into about ``num_ranges`` equal-sized ranges.

        Defaults to a few ranges per shuffle partition. There are never more boundaries than ranges, however large the
        table is. Eagerly scans the keys and timestamps twice; passing a known row ``count`` skips the first scan.
        The boundaries suit any similarly distributed data, so sample a raw table instead of one that is costly to derive.
        """
        spark = df.sparkSession
        times = df.select(*keys, F.unix_micros(time_col).alias("_time")).dropna()
        num_ranges = num_ranges or _RANGES_PER_TASK * get_shuffle_partitions(spark)
        count = count or times.count()
        # The expected sample size depends only on the number of tasks, not on the table size.
        sample = times.sample(
            min(num_ranges * _SAMPLES_PER_RANGE / max(count, 1), 1.0), seed=0
        ).collect()
        stride = max(math.ceil(len(sample) / num_ranges), 2)
        bounds_by_key = {}
        for key, key_samples in groupby(sorted(sample), lambda row: row[:-1]):
            if quantiles := list(key_samples)[stride - 1 :: stride]:
                bounds_by_key[key] = {row[-1] for row in quantiles}
        schema = times.select(*keys, F.array("_time").alias("_cuts")).schema
        table = create_literal_df(
            spark,
            [(*key, sorted(bounds)) for key, bounds in bounds_by_key.items()],
            schema,
        )
        return cls(
            tuple(keys), table, max(map(len, bounds_by_key.values()), default=0), count
        )

    def number(
        self, df: DataFrame, bucket_col: str, time_col: Column | str = "ts"
    ) -> DataFrame:
        """Add each row's bucket ID as ``bucket_col``, using ``UNSPLIT_BUCKET`` for keys that are not split.

        IDs increase with time: rows exactly on a boundary get odd IDs, and rows between boundaries get even IDs.
        """
        micros = F.unix_micros(time_col)
        index = F.col(bucket_col)
        joined = df.join(F.broadcast(self.table), list(self.keys), "left").withColumn(
            bucket_col, F.lit(0)
        )
        # Binary search for the number of boundaries before the row's timestamp.
        for step in (1 << bit for bit in reversed(range(self.most.bit_length()))):
            is_before = F.get("_cuts", index + step - 1) < micros
            joined = joined.withColumn(
                bucket_col, index + F.when(is_before, step).otherwise(0)
            )
        bucket = 2 * index + F.get("_cuts", index).eqNullSafe(micros).cast("int")
        return joined.select(
            *df.columns,
            F.when(F.col("_cuts").isNull(), UNSPLIT_BUCKET)
            .otherwise(bucket)
            .alias(bucket_col),
        )
