"""Access to each market's four tables, stored under their standard names in a data directory."""

import zlib
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from trackrecord import schemas
from trackrecord.functions.times import in_time_range
from trackrecord.markets import Market
from trackrecord.sources.inputs import Source, scan_submissions
from trackrecord.sources.scratch import new_scratch_path
from trackrecord.sources.store import (
    DOWNSAMPLED_BEFORE,
    Store,
    position_store,
    return_store,
)

STORE_FACTORIES = {"position_store": position_store, "return_store": return_store}


@dataclass(frozen=True)
class Tables:
    """One market's ``<market>_<table>.parquet`` files or folders in ``data_dir``.

    The tables are ``submissions``, ``bars``, ``position_store`` and ``return_store``. The last two may
    be plain Parquet or stores that the jobs maintain.
    """

    spark: SparkSession
    data_dir: str
    market: Market

    def source(self, table_name: str) -> Source:
        """Return the source that points to a table's location."""
        return Source(f"{self.data_dir}/{self.market.name}_{table_name}.parquet")

    def stream_source(self, table_name: str) -> Source:
        """Return the source for reading a table as a stream."""
        store = self._store(table_name)
        return (
            Source.of_table(self.source(table_name).location)
            if store is None
            else store.source()
        )

    def submissions(self, since: datetime | None = None) -> DataFrame:
        """Read raw submissions."""
        return scan_submissions(self.spark, self.source("submissions"), since)

    def bars(self) -> DataFrame:
        """Read raw bars."""
        return self.source("bars").read(self.spark, self.market.bar_schema)

    def positions(
        self, start: datetime | None = None, end: datetime | None = None
    ) -> DataFrame:
        """Read stored positions from ``start`` to ``end`` inclusive."""
        return self._stored("position_store", schemas.POSITIONS_SCHEMA, start, end)

    def returns(
        self, start: datetime | None = None, end: datetime | None = None
    ) -> DataFrame:
        """Read stored returns from ``start`` to ``end`` inclusive."""
        return self._stored("return_store", schemas.RETURNS_SCHEMA, start, end).drop(
            "run_ts"
        )

    def clone(self, table_name: str, target_store: Store) -> None:
        """Initialize a new ``target_store`` with the rows of ``position_store`` or ``return_store``."""
        source_store = self._store(table_name)
        if source_store is None:
            target_store.adopt(self.source(table_name).location)
        else:
            downsampling_notes = {
                key: value
                for key, value in source_store.version().notes.items()
                if key == DOWNSAMPLED_BEFORE
            }
            (
                target_store.with_summaries() if downsampling_notes else target_store
            ).overwrite(source_store.read(), **downsampling_notes)

    def copy_with_view(self, table_name: str, view_prefix: str) -> tuple[Store, str]:
        """Clone a table into the shared folder and return the new store and the deterministic name of its view."""
        folder = new_scratch_path(self.spark, table_name)
        self.clone(
            table_name, STORE_FACTORIES[table_name](self.spark, folder, self.market)
        )
        store = STORE_FACTORIES[table_name](self.spark, folder, self.market)
        view_name = f"{view_prefix}_{self.market.name}_{table_name}_{zlib.crc32(self.data_dir.encode()):08x}"
        store.create_view(view_name)
        return store, view_name

    def _stored(
        self,
        table_name: str,
        schema: StructType,
        start: datetime | None,
        end: datetime | None,
    ) -> DataFrame:
        store = self._store(table_name)
        if store is None:
            return (
                self.source(table_name)
                .read(self.spark, schema)
                .filter(in_time_range("ts", start, end))
            )
        return store.read_range(start, end)

    def _store(self, table_name: str) -> Store | None:
        """Open the table as a store, or return ``None`` if it is plain Parquet."""
        if table_name not in STORE_FACTORIES:
            return None
        store = STORE_FACTORIES[table_name](
            self.spark, self.source(table_name).location, self.market
        )
        return store if store.version().number else None
