"""Store positions once and reprice them many times, using corrected bars, screened bars or another vendor's data.

Joining positions to market returns normally shuffles both, and positions are by far the larger side. Bucketing both
tables identically by symbol and time avoids that shuffle, and prices can be replaced without rewriting the positions.
"""

import uuid
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from trackrecord.functions.times import Grid
from trackrecord.operators import books, strips
from trackrecord.operators.joins import join_lookup
from trackrecord.session import (
    run_concurrently,
    get_shuffle_partitions,
    estimate_partition_count,
)
from trackrecord.sources.catalog import write_bucketed
from trackrecord.sources.scratch import new_scratch_path


class _BucketedTables:
    """Bucketed ``positions`` and ``prices`` tables. The bucket key includes time to spread hot symbols across buckets.

    If ``name`` is given, they are registered in the catalog as ``<name>_positions`` and ``<name>_prices``, for use from
    SQL or a later ``BucketedPricingTables`` with the same name. Keep the number of ``buckets`` consistent between
    writes. It defaults to the session's shuffle partition count.
    """

    keys: list[str]

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        name: str | None = None,
        buckets: int | None = None,
    ):
        self.spark, self.name = spark, name
        self.folder = folder or new_scratch_path(spark, "pricing")
        self.buckets = buckets or get_shuffle_partitions(spark)
        self._tables: dict[str, DataFrame] = {}

    def store(
        self, *, positions: DataFrame | None = None, prices: DataFrame | None = None
    ) -> Self:
        """Overwrite ``positions`` (the non-zero book entries), ``prices`` (the market returns) or both."""

        def write_table(table: str, df: DataFrame | None) -> None:
            if df is not None:
                path = f"{self.folder}/{table}-{uuid.uuid4().hex}"
                catalog_table = self.name and f"{self.name}_{table}"
                self._tables[table] = write_bucketed(
                    df, self.keys, self.buckets, path, catalog_table
                )

        run_concurrently(
            self.spark,
            lambda: write_table("positions", positions),
            lambda: write_table("prices", prices),
        )
        return self

    def _table(self, table: str) -> DataFrame:
        return (
            self._tables[table]
            if table in self._tables
            else self.spark.table(f"{self.name}_{table}")
        )


class BucketedPricingTables(_BucketedTables):
    """Bucketed positions and prices with a row per timestamp, registered in the catalog if ``name`` is given."""

    keys = books.PRICE_KEYS

    def positions_with_returns(self, min_symbols: int = 1) -> DataFrame:
        """Join positions to their market returns, at timestamps where at least ``min_symbols`` symbols have a return."""
        return books.positions_with_returns(
            self._table("positions"), self._table("prices"), min_symbols
        )

    def model_returns(self, times_df: DataFrame) -> DataFrame:
        """Compute the snapshot return for each ``model_id`` and ``ts`` in ``times_df`` that has any price."""
        return books.model_returns(
            books.Books(times_df, self._table("positions")), self._table("prices")
        )


class PackedPricingTables(_BucketedTables):
    """Like ``BucketedPricingTables``, for grid positions. Both tables hold strips that are unpacked only after the join.

    The number of buckets scales with ``count``, the number of position strips.
    """

    keys = strips.PRICE_KEYS

    def __init__(self, spark: SparkSession, count: int = 0):
        super().__init__(
            spark,
            buckets=max(
                get_shuffle_partitions(spark),
                estimate_partition_count(spark, count * strips.ROWS_PER_STRIP),
            ),
        )

    def positions_with_returns(
        self, grid: Grid, slots: range, times_df: DataFrame
    ) -> DataFrame:
        """Join non-zero positions to their market returns, for the ``slots`` whose ``ts`` is in ``times_df``."""
        joined_df = self._table("positions").join(
            self._table("prices").hint("merge"), self.keys, "left"
        )
        points_df = join_lookup(
            strips.held_points(joined_df, grid, slots), times_df, ["ts"]
        )
        return points_df.select("model_id", "ts", "symbol", "pos", "ret")
