"""Spark catalog tables: partitioned views for plain SQL, and bucketed tables for shuffle-free joins.

All tables here are external, so replacing one never deletes data files.
"""

import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from trackrecord.functions.times import (
    timestamp_lit,
    period_start,
    utc_date,
    in_time_range,
)

# A view's partition column for each partition period. It holds the partition's UTC start date.
PERIOD_COLUMNS = {"day": "trade_date", "month": "trade_month"}

_VIEW_STATE_PROPERTY = "trackrecord.shown"


@dataclass(frozen=True)
class PartitionedView:
    """A view with a stable ``name`` over a changing set of Parquet folders.

    It is backed by a partitioned table ``<name>_files_<n>``, so filters on its ``PERIOD_COLUMNS`` entry prune
    partitions. Each update creates a new table and repoints the view atomically, so queries never see duplicate
    rows. The previous table is kept for in-flight queries. ``defaults`` maps columns to SQL that replaces nulls.
    """

    spark: SparkSession
    name: str
    schema: StructType
    defaults: Mapping[str, str]
    period: str

    def show_folders(
        self, root: str, folders: Mapping[str, Sequence[str]], state: str
    ) -> None:
        """Point the view at ``folders``, keyed by partition start date. No-op if it is already in ``state``."""
        if self._shows(state):
            return
        versions = self._table_numbers()
        partition_column = PERIOD_COLUMNS[self.period]
        table = f"{self.name}_files_{max(versions, default=0) + 1}"
        self.spark.sql(
            f"CREATE TABLE {table} ({self.schema.toDDL()}, {partition_column} DATE, folder INT) USING parquet "
            f"PARTITIONED BY ({partition_column}, folder) LOCATION {_quote_sql_string(root)}"
        )
        partitions = [
            f"PARTITION ({partition_column} = '{start_date}', folder = {index}) LOCATION {_quote_sql_string(path)}"
            for start_date, paths in folders.items()
            for index, path in enumerate(paths)
        ]
        if partitions:
            self.spark.sql(f"ALTER TABLE {table} ADD {' '.join(partitions)}")
        self._turn_to(table, self.schema.names, partition_column, state)
        for version in versions[:-1]:
            drop_external_table(self.spark, f"{self.name}_files_{version}")

    def show_plain_table(self, path: str, time_column: str, state: str) -> None:
        """Point the view at a table that is not yet partitioned. It has the same columns but no partition pruning."""
        if not self._shows(state):
            date_expr = f"date_from_unix_date(int(floor(unix_seconds(timestamp({time_column})) / 86400)))"
            partition_expr = (
                date_expr
                if self.period == "day"
                else f"trunc({date_expr}, '{self.period}')"
            )
            stored_columns = self.spark.read.parquet(path).columns
            self._turn_to(
                f"parquet.`{path.replace('`', '``')}`",
                stored_columns,
                partition_expr,
                state,
            )

    def _turn_to(
        self, table: str, stored_columns: Sequence[str], partition_expr: str, state: str
    ) -> None:
        columns = [
            f"CAST(coalesce({name if name in stored_columns else 'NULL'}, {self.defaults.get(name, 'NULL')}) "
            f"AS {self.schema[name].dataType.simpleString()}) AS {name}"
            for name in self.schema.names
        ]
        query = f"SELECT {', '.join(columns)}, {partition_expr} AS {PERIOD_COLUMNS[self.period]} FROM {table}"
        ddl_command = "ALTER" if self.spark.catalog.tableExists(self.name) else "CREATE"
        self.spark.sql(f"{ddl_command} VIEW {self.name} AS {query}")
        self.spark.sql(
            f"ALTER VIEW {self.name} SET TBLPROPERTIES ('{_VIEW_STATE_PROPERTY}' = {_quote_sql_string(state)})"
        )

    def _shows(self, state: str) -> bool:
        if not self.spark.catalog.tableExists(self.name):
            return False
        return (_VIEW_STATE_PROPERTY, state) in self.spark.sql(
            f"SHOW TBLPROPERTIES {self.name}"
        ).collect()

    def _table_numbers(self) -> list[int]:
        database, _, view = self.name.lower().rpartition(".")
        tables = self.spark.sql(
            f"SHOW TABLES {database and f'IN {database}'} LIKE '{view}_files_*'"
        ).collect()
        suffixes = [row.tableName.removeprefix(f"{view}_files_") for row in tables]
        return sorted(int(suffix) for suffix in suffixes if suffix.isdigit())


def filter_time_range(
    df: DataFrame, start: datetime | None, end: datetime | None
) -> DataFrame:
    """Filter to rows between ``start`` and ``end`` inclusive, with partition pruning on a ``PartitionedView``."""
    for period, column in PERIOD_COLUMNS.items():
        if column in df.columns and start is not None:
            df = df.filter(
                F.col(column) >= period_start(utc_date(timestamp_lit(start)), period)
            )
        if column in df.columns and end is not None:
            df = df.filter(F.col(column) <= utc_date(timestamp_lit(end)))
    return df.filter(in_time_range("ts", start, end))


def write_bucketed(
    df: DataFrame, keys: Sequence[str], num_buckets: int, folder: str, name: str | None
) -> DataFrame:
    """Write ``df`` to a new ``folder``, bucketed by ``keys`` with one sorted file per bucket, and read it back.

    Tables with the same keys and bucket count join without a shuffle. The table stays registered in the catalog
    only if ``name`` is given, in which case it replaces any existing table of that name.
    """
    spark = df.sparkSession
    table = name or f"bucketed_{uuid.uuid4().hex}"
    drop_external_table(spark, table)
    writer = (
        df.repartition(num_buckets, *keys)
        .write.bucketBy(num_buckets, *keys)
        .sortBy(*keys)
    )
    writer.saveAsTable(table, "parquet", path=folder)
    bucketed = spark.table(table)
    if name is None:
        drop_external_table(spark, table)
    return bucketed


def drop_external_table(spark: SparkSession, name: str) -> None:
    """Drop an external table if it exists. Raises for a managed table, since dropping it would delete its files."""
    if spark.catalog.tableExists(name):
        if spark.catalog.getTable(name).tableType != "EXTERNAL":
            raise ValueError(
                f"{name} is in the catalog already, and is not an external table"
            )
        spark.sql(f"DROP TABLE {name}")


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
