"""Joins that stay parallel under key skew."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from trackrecord.functions.times import WEEK, time_bucket
from trackrecord.session import get_shuffle_partitions
from trackrecord.sources.scratch import materialize, materialize_with_metrics

BROADCAST_BYTES = 64 * 1024 * 1024

# Maximum number of hot keys. Once the top N keys are excluded, no remaining key has more than 1/N of the rows.
BUSY_KEYS = 10_000

# Maximum number of keys to push down to a scan as a filter. Larger key sets are joined.
PUSHED_KEYS = 1_000

# Approximate limit on the output rows per task for a single key in a many-to-many join.
ROWS_PER_TASK = 200_000

# Salt buckets are hash-partitioned, so each task needs several to even out collisions.
_LANES_PER_TASK = 4

_ROW_OVERHEAD_BYTES = 64

# Rows per salt bucket for keys with a known row count.
_ROWS_PER_LANE = 1_000

# Bloom filter sizing: keys per 64-bit word, an 8 MB cap, and the bits set per key within a single word.
# The false positive rate is about 0.5% until the filter reaches capacity.
_KEYS_PER_WORD = 4
_MAX_FILTER_WORDS = 1024 * 1024
_BITS_PER_KEY = 5


class Lookup:
    """A lookup table with one row per key, materialized and measured once, for joining to large DataFrames.

    A plain join would shuffle all rows of a hot key to one task, and a downstream aggregation or window
    would inherit that skew. A small table is therefore broadcast. For a larger one, only the rows for
    the hottest keys are broadcast, and the remaining, evenly distributed keys are shuffled.

    A table with a ``rows_per_key`` column grows with the input and is shuffled regardless of size. Its row counts are
    used to salt the hottest keys, so the input is scanned only once.

    Optional ``metrics`` are aggregates computed along with the table's size. Their values are stored in ``measured``.
    """

    def __init__(
        self, table: DataFrame, *metrics: Column, rows_per_key: str | None = None
    ):
        row_bytes = sum(
            (
                _estimate_bytes(table[field.name], field.dataType)
                for field in table.schema
            ),
            F.lit(_ROW_OVERHEAD_BYTES),
        )
        self.table, self.count, total_bytes, max_row_bytes, *self.measured = (
            materialize_with_metrics(
                table, F.count("*"), F.sum(row_bytes), F.max(row_bytes), *metrics
            )
        )
        self.small = (total_bytes or 0) <= BROADCAST_BYTES
        self._rows_per_key = rows_per_key
        self._busy_keys = min(
            BUSY_KEYS, max(1, BROADCAST_BYTES // (max_row_bytes or 1))
        )

    def join(self, rows: DataFrame, on: Sequence[str], how: str = "inner") -> DataFrame:
        """Join ``rows`` to the lookup table. ``how`` must be ``inner`` or one of the ``left`` join types."""
        on, table = list(on), self.table
        if self._rows_per_key:
            return self._join_in_lanes(rows, on, how)
        if self.small:
            return rows.join(F.broadcast(table), on, how)
        key_counts = rows.groupBy(*on).agg(F.count("*").alias("_rows"))
        hot_keys = F.broadcast(
            materialize(
                key_counts.orderBy(F.desc("_rows")).limit(self._busy_keys).select(*on)
            )
        )
        hot_joined = rows.join(hot_keys, on, "left_semi").join(
            F.broadcast(table.join(hot_keys, on, "left_semi")), on, how
        )
        return hot_joined.unionByName(
            rows.join(hot_keys, on, "left_anti").join(table.hint("merge"), on, how)
        )

    def _join_in_lanes(self, rows: DataFrame, on: list[str], how: str) -> DataFrame:
        row_count = F.col(self._rows_per_key)
        max_salts = _LANES_PER_TASK * get_shuffle_partitions(rows.sparkSession)
        hot_keys = (
            self.table.filter(row_count > _ROWS_PER_LANE)
            .orderBy(row_count.desc())
            .limit(self._busy_keys)
        )
        hot_keys = hot_keys.select(
            *on,
            F.least(F.ceil(row_count / _ROWS_PER_LANE), F.lit(max_salts)).alias(
                "_lanes"
            ),
        )
        hot_keys = F.broadcast(materialize(hot_keys))
        num_salts = F.coalesce("_lanes", F.lit(1))
        salted = rows.join(hot_keys, on, "left").withColumn(
            "_lane", F.pmod(F.xxhash64(*rows.columns), num_salts)
        )
        replicated = self.table.join(hot_keys, on, "left").withColumn(
            "_lane", F.explode(F.sequence(F.lit(0), num_salts - 1))
        )
        return (
            salted.drop("_lanes")
            .join(replicated.drop("_lanes").hint("merge"), [*on, "_lane"], how)
            .drop("_lane")
        )


class KeySet:
    """The distinct values of one column, or the keys of a ``Lookup``, used to filter tables.

    Up to ``pushdown_limit`` keys are pushed down to the scan as an IN list. Larger sets use a Bloom filter built when
    the query starts. It drops most non-matching rows during the scan, and prunes partitions if the table is
    partitioned by the key column.
    """

    def __init__(
        self, rows: DataFrame | Lookup, key: str, pushdown_limit: int | None = None
    ):
        self._key = key
        self._keys = (
            rows if isinstance(rows, Lookup) else Lookup(rows.select(key).distinct())
        )
        self.count = self._keys.count
        use_in_list = self._keys.small and self.count <= (
            PUSHED_KEYS if pushdown_limit is None else pushdown_limit
        )
        self._values = (
            [value for (value,) in self._keys.table.select(key).collect()]
            if use_in_list
            else None
        )

    def restrict(self, table: DataFrame) -> DataFrame:
        """Filter ``table`` to the rows whose key is in the set."""
        if self._values is None:
            return self._keys.join(
                table.filter(self.may_have()), [self._key], "left_semi"
            ).select(table.columns)
        return table.filter(F.col(self._key).isin(self._values))

    def may_have(self) -> Column:
        """Return a Bloom filter predicate on the key column. It allows false positives but no false negatives."""
        num_words = min(self.count // _KEYS_PER_WORD + 1, _MAX_FILTER_WORDS)
        key_hash = f"xxhash64(`{self._key}`)"
        word_index = F.expr(f"int(pmod({key_hash} >> 32, {num_words}))")
        mask = F.expr(
            " | ".join(
                f"(1L << int(({key_hash} >> {6 * bit}) & 63))"
                for bit in range(_BITS_PER_KEY)
            )
        )
        zero_words = self._keys.table.sparkSession.range(num_words).selectExpr(
            "int(id) AS word", "0L AS bits"
        )
        words = (
            zero_words.union(self._keys.table.select(word_index, mask))
            .groupBy("word")
            .agg(F.bit_or("bits").alias("bits"))
        )
        bloom = words.agg(
            F.sort_array(F.collect_list(F.struct("word", "bits")))["bits"].alias(
                "bloom_filter"
            )
        )
        return F.get(bloom.scalar(), word_index).bitwiseAND(mask) == mask


def join_lookup(
    rows: DataFrame, table: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to a ``table`` with one row per key, using a ``Lookup``. Eagerly materializes the table."""
    return Lookup(table).join(rows, on, how)


def salted_join(rows: DataFrame, small_side: DataFrame, on: Sequence[str]) -> DataFrame:
    """Perform a many-to-many inner join that spreads each key's output over as many tasks as it needs.

    Spark's built-in skew handling looks at a join's input size, so it misses keys with few rows but a high
    fan-out. Here both sides are counted first, and keys with a large output are salted: their ``rows`` are
    assigned a salt by hash, and their rows in ``small_side`` are replicated for every salt.
    """
    on = list(on)
    num_partitions = get_shuffle_partitions(rows.sparkSession)
    tagged_keys = rows.select(*on, F.lit(True).alias("_left")).union(
        small_side.select(*on, F.lit(False))
    )
    key_counts = tagged_keys.groupBy(*on).agg(
        F.count_if("_left").alias("_n"), F.count_if(~F.col("_left")).alias("_m")
    )
    num_tasks = F.least(
        F.ceil(F.col("_n") / ROWS_PER_TASK * F.col("_m")), "_n", F.lit(num_partitions)
    )
    hot_keys = Lookup(
        key_counts.filter(num_tasks > 1).select(
            *on, (_LANES_PER_TASK * num_tasks).alias("_lanes")
        )
    )
    if hot_keys.count:
        num_salts = F.coalesce("_lanes", F.lit(1))
        salt = F.pmod(F.xxhash64(*rows.columns), num_salts)
        all_salts = F.explode(F.sequence(F.lit(0), num_salts - 1))
        rows = hot_keys.join(rows, on, "left").withColumn("_lane", salt).drop("_lanes")
        small_side = (
            hot_keys.join(small_side, on, "left")
            .withColumn("_lane", all_salts)
            .drop("_lanes")
        )
        on.append("_lane")
    return (
        rows.repartition(num_partitions, *on)
        .join(small_side.repartition(num_partitions, *on).hint("merge"), on)
        .drop("_lane")
    )


def cross_join_times(entities: DataFrame, times: DataFrame) -> DataFrame:
    """Cross join entities and times for an inherently dense result, such as a return for every symbol at every ``ts``.

    Each entity is replicated for every week present in ``times`` and then joined on the week. This partitions the
    work along both sides and produces no rows that are not part of the result.
    """
    bucketed_times, weeks = materialize_with_metrics(
        times.withColumn("_week", time_bucket("ts", WEEK)), F.collect_set("_week")
    )
    weeks = np.array(sorted(weeks), np.int64)
    entity_weeks = materialize(entities).withColumn("_week", F.explode(F.lit(weeks)))
    return salted_join(entity_weeks, bucketed_times, ["_week"]).drop("_week")


def _estimate_bytes(value: Column, data_type: DataType) -> Column:
    """Estimate the in-memory size of a value within a row, in bytes."""
    word_bytes = F.lit(8).cast("long")
    match data_type:
        case StringType() | BinaryType():
            data_bytes = F.octet_length(value)
        case ArrayType(elementType=element_type):
            data_bytes = F.aggregate(
                value, word_bytes, lambda acc, x: acc + _estimate_bytes(x, element_type)
            )
        case MapType(keyType=key_type, valueType=value_type):
            data_bytes = _estimate_bytes(
                F.map_keys(value), ArrayType(key_type)
            ) + _estimate_bytes(F.map_values(value), ArrayType(value_type))
        case StructType():
            data_bytes = sum(
                (
                    _estimate_bytes(value[field.name], field.dataType)
                    for field in data_type
                ),
                word_bytes,
            )
        case _:
            return word_bytes
    return word_bytes + F.coalesce(data_bytes, F.lit(0))
