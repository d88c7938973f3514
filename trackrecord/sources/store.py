"""Partitioned Parquet tables with atomic updates.

Overwriting partitions in place loses rows if a job fails midway, and exposes partial updates to readers.
Instead, each update is a regular Spark write to a new folder, committed by a small manifest that lists the
folders in the new version of the table::

    <store>/data/<write>/part=2024-03-13/*.parquet
    <store>/versions/7.json

An update only reads and writes the affected partitions. A store supports one writer at a time.
It never deletes anything: ``obsolete_folders`` tells a retention job what is safe to remove.
"""

import bisect
import json
import uuid
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from trackrecord import schemas
from trackrecord.functions.times import (
    as_utc,
    timestamp_lit,
    period_start,
    utc_date,
    in_time_range,
)
from trackrecord.markets import Market
from trackrecord.operators.keyed import repartition_for_write
from trackrecord.session import repartition_by_range
from trackrecord.sources.catalog import PartitionedView
from trackrecord.sources.files import HadoopFolder
from trackrecord.sources.inputs import Source
from trackrecord.sources.scratch import get_parquet_codec

# The single partition of an adopted table. It may contain any timestamp, and its name sorts after every date.
ADOPTED = "adopted"

# Metadata key for the downsampling cutoff: before this time, the store has one row per series and date.
DOWNSAMPLED_BEFORE = "thinned_before"

_PARTITION_COLUMN = "part"
_MAX_ROWS_PER_FILE = 50_000_000

# Lookup values may be unique within a summary file, in which case Parquet writes no dictionary for them. Use an
# adaptive Bloom filter, which picks the smallest sufficient size from 1 KB to 1 MB.
_BLOOM_FILTER_OPTIONS = {"enabled": True, "candidates.number": 11}


@dataclass(frozen=True)
class TimePartitioning:
    """Partitioning by UTC ``day`` or ``month``. Each partition is named after its start date."""

    column: str = "ts"
    period: str = "day"

    def of_rows(self) -> Column:
        """Return an expression for each row's partition value."""
        return period_start(utc_date(self.column), self.period)

    def of_time(self, moment: datetime) -> str:
        """Return the partition value for a timestamp."""
        day = as_utc(moment).date()
        return str(day if self.period == "day" else day.replace(day=1))


@dataclass(frozen=True)
class HashPartitioning:
    """Hash partitioning into a fixed number of buckets, for tables that hold current state rather than history."""

    column: str = "model_id"
    buckets: int = 8

    def of_rows(self) -> Column:
        """Return an expression for each row's partition value."""
        return F.pmod(F.xxhash64(self.column), F.lit(self.buckets))


@dataclass(frozen=True)
class ValuePartitioning:
    """Partitioning by a low-cardinality column of path-safe strings."""

    column: str

    def of_rows(self) -> Column:
        """Return an expression for each row's partition value."""
        return F.col(self.column)


@dataclass(frozen=True)
class Layout:
    """A store's schema, partitioning, and sort order within each file.

    If ``lookup`` is set, each partition's files are clustered by that column, so a point lookup can skip files
    using statistics, dictionaries or Bloom filters. ``defaults`` maps optional columns to the SQL expressions
    that fill them in when they are missing.
    """

    schema: StructType
    partitioning: TimePartitioning | HashPartitioning | ValuePartitioning = (
        TimePartitioning()
    )
    order: tuple[str, ...] = ("ts", "model_id")
    lookup: str | None = None
    defaults: Mapping[str, str] = field(default_factory=dict)

    def with_summaries(self) -> "Layout":
        """Return this positions or returns layout with added columns for rows that summarize multiple ``periods``."""
        column_types = {column.name: column.dataType for column in self.schema}
        defaults = {"periods": "1L"}
        column_types["periods"] = schemas.LONG
        if "pos_diff" in column_types:
            column_types["traded"], defaults["traded"] = schemas.DOUBLE, "abs(pos_diff)"
        return replace(
            self, schema=schemas.build_schema(**column_types), defaults=defaults
        )


@dataclass(frozen=True)
class StoreVersion:
    """The manifest of one store version: each partition's folders, and writer-supplied metadata in ``notes``."""

    number: int = 0
    partitions: dict[str, list[str]] = field(default_factory=dict)
    notes: dict[str, str] = field(default_factory=dict)


class Store:
    """A versioned Parquet table. It reads as empty until the first write creates it."""

    def __init__(self, spark: SparkSession, path: str, layout: Layout):
        self.spark = spark
        self.layout = layout
        self._folder = HadoopFolder(spark, path)

    def with_summaries(self) -> "Store":
        """Return a store at the same path that reads and writes using ``Layout.with_summaries``."""
        return Store(self.spark, self._folder.path, self.layout.with_summaries())

    def version(self, version_number: int | None = None) -> StoreVersion:
        """Load a version, by default the latest. Numbers are consecutive, so finding it needs no directory listing."""
        if version_number is not None:
            return self._load(version_number)

        def is_missing(candidate: int) -> bool:
            return not self._folder.exists(_version_file(candidate))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return self._load(
            bisect.bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )

    def read(
        self,
        partitions: Iterable[str] | None = None,
        version: StoreVersion | None = None,
    ) -> DataFrame:
        """Read a snapshot of the given partitions, by default all. Later updates do not affect the result."""
        partition_folders = (version or self.version()).partitions
        selected_partitions = (
            partition_folders if partitions is None else set(partitions)
        )
        paths = [
            folder if partition == ADOPTED else self._folder.locate(folder)
            for partition in sorted(selected_partitions)
            for folder in partition_folders.get(partition, [])
        ]
        if paths:
            fill_exprs = {
                name: F.coalesce(name, F.expr(default))
                for name, default in self.layout.defaults.items()
            }
            df = self.spark.read.schema(self.layout.schema).parquet(*paths)
            return df.withColumns(fill_exprs).select(self.layout.schema.names)
        null_columns = [
            F.lit(None).cast(column.dataType).alias(column.name)
            for column in self.layout.schema
        ]
        return self.spark.range(1).select(*null_columns).limit(0)

    def read_range(
        self, start: datetime | None = None, end: datetime | None = None
    ) -> DataFrame:
        """Read rows from ``start`` to ``end`` inclusive, pruning partitions outside that range."""
        partitioning = self.layout.partitioning
        overlapping_partitions = [
            partition
            for partition in self.version().partitions
            if (start is None or partition >= partitioning.of_time(start))
            and (end is None or partition <= partitioning.of_time(end))
        ]
        return self.read([*overlapping_partitions, ADOPTED]).filter(
            in_time_range(partitioning.column, start, end)
        )

    def source(self) -> Source:
        """Return a source over the current version's files, for a stream to replay."""
        partition_folders = self.version().partitions
        if ADOPTED in partition_folders:
            return Source.of_table(partition_folders[ADOPTED][0])
        return Source(
            self._folder.locate(
                "{"
                + ",".join(
                    folder
                    for folders in partition_folders.values()
                    for folder in folders
                )
                + "}"
            )
        )

    def create_view(self, name: str) -> None:
        """Expose positions or returns to SQL as a ``PartitionedView`` that is refreshed on every write."""
        if not self._folder.exists(f"views/{name}"):
            self._check_unused()
            self._folder.publish_text(
                f"views/{name}", "", draft=f"views/_{uuid.uuid4().hex}"
            )
        self._show(name, self.version())

    def partitions_of(self, rows: DataFrame) -> list[str]:
        """Return the sorted, distinct partition values of ``rows``."""
        partitions_df = rows.select(
            self.layout.partitioning.of_rows().alias(_PARTITION_COLUMN)
        ).distinct()
        return sorted(
            value
            for (value,) in partitions_df.select(
                F.col(_PARTITION_COLUMN).cast("string")
            ).collect()
        )

    def adopt(self, table_path: str) -> None:
        """Initialize a new store from a plain Parquet table, without copying or ever modifying its files.

        The first ``overwrite`` or ``replace_from`` rewrites the retained rows in the store's own layout.
        """
        source_folder = HadoopFolder(self.spark, table_path)
        if not source_folder.exists():
            raise FileNotFoundError(source_folder.path)
        self._check_unused()
        self._publish(StoreVersion(1, {ADOPTED: [source_folder.path]}))

    def append(self, rows: DataFrame) -> None:
        """Append rows without a shuffle. Frequent appends produce many small files."""
        self.replace([], rows, cluster=False)

    def overwrite(
        self, rows: DataFrame, *, cluster: bool = True, size: int = 0, **notes: str
    ) -> None:
        """Replace all rows. The optional row count ``size`` scales the number of clustering tasks."""
        self.replace(
            self.version().partitions, rows, cluster=cluster, size=size, **notes
        )

    def replace_from(
        self,
        cutoff: datetime,
        rows: DataFrame,
        *,
        cluster: bool = True,
        size: int = 0,
        **notes: str,
    ) -> None:
        """Replace all stored rows at or after ``cutoff`` with the ``rows`` in that same range.

        The number of tasks scales with ``size``, the row count of ``rows``, plus the number of earlier rows that
        must be rewritten. Those earlier rows are clustered even if ``cluster`` is false.
        """
        partitioning = self.layout.partitioning
        cutoff_partition = partitioning.of_time(cutoff)
        is_replaced = F.col(partitioning.column) >= timestamp_lit(cutoff)
        retained_df = self.read([cutoff_partition, ADOPTED]).filter(~is_replaced)
        retained_count = retained_df.count()
        if not cluster:
            retained_df = self._clustered(
                retained_df.withColumn(_PARTITION_COLUMN, partitioning.of_rows()),
                retained_count,
            ).drop(_PARTITION_COLUMN)
        merged_df = retained_df.unionByName(self._complete(rows).filter(is_replaced))
        affected_partitions = [
            partition
            for partition in self.version().partitions
            if partition >= cutoff_partition
        ]
        self.replace(
            affected_partitions,
            merged_df,
            cluster=cluster,
            size=size + retained_count,
            **notes,
        )

    def upsert(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        changed_df: DataFrame | None = None,
        size: int = 0,
    ) -> None:
        """Replace the stored rows for every key in ``changed_df`` with ``rows``.

        ``changed_df`` defaults to ``rows``; pass it explicitly to also delete keys that no longer have rows. It is
        read twice, and the keys must determine the partition. If given, ``size`` is the row count of ``rows`` and
        scales the number of write tasks.
        """
        changed_df = rows if changed_df is None else changed_df
        affected_partitions = self.partitions_of(changed_df)
        if affected_partitions:
            retained_df = self.read(affected_partitions).join(
                changed_df.select(*keys).distinct(), list(keys), "left_anti"
            )
            self.replace(
                affected_partitions,
                retained_df.unionByName(rows),
                size=size and size + self.read(affected_partitions).count(),
            )

    def replace(
        self,
        partitions: Iterable[str],
        rows: DataFrame,
        *,
        cluster: bool = True,
        size: int = 0,
        **notes: str,
    ) -> None:
        """Atomically drop ``partitions`` and add ``rows``.

        Clustering distributes rows across files by the layout's lookup column, or else by ranges of its sort order,
        so that a large partition is written in parallel. ``notes`` are committed as metadata together with the rows.
        """
        current_version = self.version()
        dropped_partitions = set(partitions)
        partition_folders = {
            partition: folders
            for partition, folders in current_version.partitions.items()
            if partition not in dropped_partitions
        }
        if ADOPTED in partition_folders:
            raise ValueError(
                "An adopted table has no partitions to update yet; compact the store first"
            )
        if not current_version.number:
            self._check_unused()
        version_number = current_version.number + 1
        write_folder = f"data/{version_number}-{uuid.uuid4().hex}"
        self._write(rows, write_folder, cluster, size)
        for subfolder in self._folder.sizes(write_folder):
            partition = subfolder.removeprefix(f"{_PARTITION_COLUMN}=")
            partition_folders[partition] = [
                *partition_folders.get(partition, []),
                f"{write_folder}/{subfolder}",
            ]
        self._publish(
            StoreVersion(
                version_number, partition_folders, current_version.notes | notes
            )
        )

    def file_sizes(self) -> dict[str, list[int]]:
        """Return the size in bytes of every data file, grouped by partition."""
        partition_folders = self.version().partitions
        if ADOPTED in partition_folders:
            return {
                ADOPTED: list(
                    HadoopFolder(self.spark, partition_folders[ADOPTED][0])
                    .sizes()
                    .values()
                )
            }
        return {
            partition: [
                size
                for folder in folders
                for size in self._folder.sizes(folder).values()
            ]
            for partition, folders in partition_folders.items()
        }

    def obsolete_folders(self, keep_versions: int = 2) -> list[str]:
        """List the data folders not used by the last ``keep_versions`` versions or by an in-progress write."""
        if keep_versions < 1:
            raise ValueError("The current version must be kept")
        latest_number = self.version().number
        if not self._folder.exists("data"):
            return []
        retained_versions = [
            self._load(number)
            for number in range(
                max(latest_number - keep_versions, 0) + 1, latest_number + 1
            )
        ]
        referenced_folders = {
            folder
            for version in retained_versions
            for folders in version.partitions.values()
            for folder in folders
        }
        finished_writes = [
            write
            for write in self._folder.sizes("data")
            if int(write.split("-")[0]) <= latest_number
        ]
        candidate_folders = [
            f"data/{write}/{subfolder}"
            for write in finished_writes
            for subfolder in self._folder.sizes(f"data/{write}")
        ]
        return sorted(
            self._folder.locate(folder)
            for folder in candidate_folders
            if folder not in referenced_folders
        )

    def _check_unused(self) -> None:
        if self._folder.exists() and self._folder.sizes().keys() - {
            "data",
            "versions",
            "views",
        }:
            raise FileExistsError(
                f"{self._folder.path} is not a store; start one in a new folder and adopt this table"
            )

    def _complete(self, rows: DataFrame) -> DataFrame:
        missing_columns = self.layout.defaults.keys() - set(rows.columns)
        return rows.withColumns(
            {name: F.expr(self.layout.defaults[name]) for name in missing_columns}
        )

    def _write(self, rows: DataFrame, folder: str, cluster: bool, size: int) -> None:
        columns = [
            F.col(column.name).cast(column.dataType) for column in self.layout.schema
        ]
        rows = self._complete(rows).select(
            *columns, self.layout.partitioning.of_rows().alias(_PARTITION_COLUMN)
        )
        sort_columns = [_PARTITION_COLUMN, *self.layout.order]
        lookup_column = self.layout.lookup
        options = {
            "maxRecordsPerFile": _MAX_ROWS_PER_FILE,
            "compression": get_parquet_codec(self.spark),
        }
        if lookup_column and self.layout.defaults:
            options["parquet.bloom.filter.adaptive.enabled"] = True
            options |= {
                f"parquet.bloom.filter.{setting}#{lookup_column}": value
                for setting, value in _BLOOM_FILTER_OPTIONS.items()
            }
        if cluster:
            rows = self._clustered(rows, size)
        rows.sortWithinPartitions(*sort_columns).write.options(**options).partitionBy(
            _PARTITION_COLUMN
        ).parquet(self._folder.locate(folder))

    def _clustered(self, rows: DataFrame, size: int) -> DataFrame:
        sort_columns = [_PARTITION_COLUMN, *self.layout.order]
        lookup_column = self.layout.lookup
        return (
            repartition_for_write(rows, lookup_column, *sort_columns, size=size).drop(
                "_shelf"
            )
            if lookup_column
            else repartition_by_range(rows, size, *sort_columns)
        )

    def _publish(self, version: StoreVersion) -> None:
        manifest = json.dumps(asdict(version), sort_keys=True)
        self._folder.publish_text(
            _version_file(version.number),
            manifest,
            draft=f"versions/_{uuid.uuid4().hex}",
        )
        for view_name in (
            self._folder.sizes("views") if self._folder.exists("views") else ()
        ):
            self._show(view_name, version)

    def _show(self, view_name: str, version: StoreVersion) -> None:
        layout = self.layout.with_summaries()
        version_id = f"{self._folder.path}@{version.number}"
        view = PartitionedView(
            self.spark,
            view_name,
            layout.schema,
            layout.defaults,
            layout.partitioning.period,
        )
        if ADOPTED in version.partitions:
            view.show_plain_table(
                version.partitions[ADOPTED][0], layout.partitioning.column, version_id
            )
        else:
            partition_paths = {
                partition: list(map(self._folder.locate, folders))
                for partition, folders in version.partitions.items()
            }
            view.show_folders(self._folder.locate("data"), partition_paths, version_id)

    def _load(self, version_number: int) -> StoreVersion:
        return (
            StoreVersion(
                **json.loads(self._folder.read_text(_version_file(version_number)))
            )
            if version_number
            else StoreVersion()
        )


def position_store(spark: SparkSession, path: str, market: Market) -> Store:
    """Open a market's store of positions and trades."""
    return _open_market_store(spark, path, market, schemas.POSITIONS_SCHEMA)


def return_store(spark: SparkSession, path: str, market: Market) -> Store:
    """Open a market's store of model returns."""
    return _open_market_store(spark, path, market, schemas.RETURNS_SCHEMA)


def _open_market_store(
    spark: SparkSession, path: str, market: Market, schema: StructType
) -> Store:
    store = Store(
        spark,
        path,
        Layout(schema, TimePartitioning(period=market.store_period), lookup="model_id"),
    )
    return (
        store.with_summaries() if DOWNSAMPLED_BEFORE in store.version().notes else store
    )


def _version_file(version_number: int) -> str:
    return f"versions/{version_number}.json"
