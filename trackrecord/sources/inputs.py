"""Readers for submissions and market bars."""

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import MapType, NumericType, StructField, StructType

from trackrecord import schemas
from trackrecord.functions.payloads import numeric_entries
from trackrecord.functions.times import as_utc, ceil_epoch_seconds, in_time_range
from trackrecord.operators.joins import KeySet
from trackrecord.sources.jdbc import read_jdbc_partitioned

FILE_KINDS = ("parquet", "orc", "json", "csv")
SOURCE_KINDS = (*FILE_KINDS, "table", "jdbc")

# A source may omit these columns without declaring them absent. They are then read as null.
OPTIONAL_COLUMNS = ("positions", "weights", "delay", "run_ts")

# Maximum number of symbols pushed down to a bar source as an IN list. Larger sets use a Bloom filter.
MAX_PUSHDOWN_SYMBOLS = 10_000


class MissingColumnsError(ValueError):
    """A source lacks required columns. Reading them as null would overwrite stored results with empty output."""


@dataclass(frozen=True)
class Source:
    """An input table. ``location`` is a path for file formats, a catalog name for ``table`` or a URL for ``jdbc``.

    ``options`` are passed to Spark's reader, for example ``header``, ``dbtable`` or ``maxFilesPerTrigger``.
    ``columns`` maps schema names to source names where they differ, for example ``{"seq": "id", "ts": "timestamp"}``.

    ``absent`` declares columns that the source does not have. Without ``seq`` there is no arrival order: exact
    duplicates count once, and a content hash resolves conflicting versions of a row. Without ``adj_factor``, no splits
    are applied. Other absent columns are omitted, which suits bar columns not used for returns, such as ``volume``.
    """

    location: str
    kind: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)
    columns: Mapping[str, str] = field(default_factory=dict)
    absent: Collection[str] = ()

    def __post_init__(self) -> None:
        if self.kind not in SOURCE_KINDS:
            raise ValueError(
                f"Unknown kind of source {self.kind!r}; use one of {', '.join(SOURCE_KINDS)}"
            )

    @classmethod
    def of_table(cls, path: str) -> "Source":
        """Create a source for a Parquet file or folder, using a glob because streams reject single-file paths."""
        folder, separator, name = path.rstrip("/").rpartition("/")
        return cls(f"{folder}{separator}{{{name}}}")

    def read(
        self,
        spark: SparkSession,
        schema: StructType,
        *,
        keep_maps: bool = False,
        span: tuple[datetime, datetime] | None = None,
    ) -> DataFrame:
        """Read the table and conform it to ``schema``. Raises ``MissingColumnsError`` if a required column is missing.

        Map payloads are serialized to JSON, or returned as maps of numeric entries if ``keep_maps`` is set.
        ``span`` is the time range covering most rows of interest. It parallelizes JDBC reads and filters no rows.
        """
        reader = spark.read.options(**self.options)
        if self.kind in FILE_KINDS:
            df = (
                reader.schema(self._file_schema(spark, schema))
                .format(self.kind)
                .load(self.location)
            )
        elif self.kind == "table":
            df = reader.table(self.location)
        else:
            time_column = "ts" if "ts" in schema.names else "epoch_s"
            df = read_jdbc_partitioned(
                spark,
                self.location,
                self.options,
                self._own(time_column),
                span,
                time_column == "epoch_s",
            )
        return self._as_declared(df, schema, keep_maps)

    def stream(self, spark: SparkSession, schema: StructType) -> DataFrame:
        """Stream existing and new rows from a folder or catalog table. Validates the columns of the existing data."""
        reader = spark.readStream.options(**self.options)
        if self.kind in FILE_KINDS:
            df = (
                reader.schema(self._file_schema(spark, schema))
                .format(self.kind)
                .load(self.location)
            )
        elif self.kind == "table":
            df = reader.table(self.location)
        else:
            raise ValueError(
                f"A source of kind {self.kind!r} cannot be read as a stream"
            )
        return self._as_declared(df, schema, keep_maps=False)

    def _own(self, name: str) -> str:
        return self.columns.get(name, name)

    def _needed(self, schema: StructType) -> list[str]:
        return [
            self._own(name)
            for name in schema.names
            if name not in (*OPTIONAL_COLUMNS, *self.absent)
        ]

    def _file_schema(self, spark: SparkSession, schema: StructType) -> StructType:
        """Build the read schema from the columns present in the files, using declared types except for map columns."""
        declared_types = {
            self._own(column.name): column.dataType
            for column in schema
            if column.name not in self.absent
        }
        reader = spark.read.options(**self.options).format(self.kind)
        if (
            self.kind in ("parquet", "orc")
            or str(self.options.get("header")).lower() == "true"
        ):
            try:
                source_types = {
                    column.name: column.dataType
                    for column in reader.load(self.location).schema
                }
            except AnalysisException as error:
                if error.getCondition() not in (
                    "UNABLE_TO_INFER_SCHEMA",
                    "PATH_NOT_FOUND",
                ):
                    raise
                return schemas.build_schema(**declared_types)
            non_map_columns = [
                name
                for name in declared_types
                if name in source_types and not isinstance(source_types[name], MapType)
            ]
            return schemas.build_schema(
                **source_types
                | {name: declared_types[name] for name in non_map_columns}
            )
        # With no schema or header, a column exists if it has a non-null value. One complete row confirms them all.
        df = reader.schema(schemas.build_schema(**declared_types)).load(self.location)
        required_columns = self._needed(schema)
        if df.dropna(subset=required_columns).isEmpty() and not df.isEmpty():
            all_null_columns = [
                name
                for name, count in zip(
                    required_columns, df.agg(*map(F.count, required_columns)).first()
                )
                if not count
            ]
            declared_types = {
                name: data_type
                for name, data_type in declared_types.items()
                if name not in all_null_columns
            }
        return schemas.build_schema(**declared_types)

    def _as_declared(
        self, df: DataFrame, schema: StructType, keep_maps: bool
    ) -> DataFrame:
        source_types = {column.name: column.dataType for column in df.schema}
        if missing := [
            name for name in self._needed(schema) if name not in source_types
        ]:
            source_label = "The JDBC source" if self.kind == "jdbc" else self.location
            raise MissingColumnsError(
                f"{source_label} has no column {', '.join(missing)}; map it or declare it absent"
            )

        def conform_column(column: StructField) -> Column:
            source_name = self._own(column.name)
            if isinstance(source_types.get(source_name), MapType):
                if keep_maps and isinstance(
                    source_types[source_name].valueType, NumericType
                ):
                    return numeric_entries(df[source_name].cast(schemas.ENTRIES_TYPE))
                return F.to_json(df[source_name])
            return (
                df[source_name] if source_name in source_types else F.lit(None)
            ).cast(column.dataType)

        column_exprs = {
            column.name: conform_column(column)
            for column in schema
            if column.name not in self.absent
        }
        if "seq" in self.absent:
            column_exprs["seq"] = F.xxhash64(
                F.struct(*column_exprs.values()).cast("string")
            )
        if "adj_factor" in self.absent:
            column_exprs["adj_factor"] = F.lit(1.0)
        # Leave matching columns untouched: even a no-op alias prevents scan reuse across branches of the plan.
        matching_columns = [
            c.name
            for c in schema
            if self._own(c.name) == c.name and source_types.get(c.name) == c.dataType
        ]
        changed_columns = {
            name: column
            for name, column in column_exprs.items()
            if name not in matching_columns or name in self.absent
        }
        return df.withColumns(changed_columns).select(
            *(name for name in schema.names if name in column_exprs)
        )


@dataclass(frozen=True)
class BarSource:
    """One market table in a multi-table scan.

    ``symbols`` is a short list of symbols, a DataFrame with a ``symbol`` column, or ``None`` for all symbols.
    """

    source: Source
    schema: StructType
    symbols: Collection[str] | DataFrame | None = None
    ignore_time_bound: bool = False


def scan_submissions(
    spark: SparkSession,
    source: Source,
    since: datetime | None = None,
    current_time: datetime | None = None,
) -> DataFrame:
    """Read raw submissions from ``since`` on, even future-dated ones. JDBC reads are partitioned up to ``current_time`` or now."""
    span = since and (as_utc(since), as_utc(current_time or datetime.now(timezone.utc)))
    return source.read(spark, schemas.SUBMISSIONS_SCHEMA, span=span).filter(
        in_time_range("ts", since, None)
    )


def select_bars(
    raw_bars: DataFrame,
    since: datetime | None = None,
    symbols: Collection[str] | DataFrame | None = None,
) -> DataFrame:
    """Filter raw bars to the given symbols and to times at or after ``since``.

    The time filter uses the stored epoch seconds directly to allow predicate pushdown.
    """
    if since is not None:
        raw_bars = raw_bars.filter(F.col("epoch_s") >= ceil_epoch_seconds(since))
    if isinstance(symbols, DataFrame):
        return KeySet(symbols, "symbol", MAX_PUSHDOWN_SYMBOLS).restrict(raw_bars)
    return (
        raw_bars
        if symbols is None
        else raw_bars.filter(F.col("symbol").isin(list(symbols)))
    )


def scan_bar_sources(
    spark: SparkSession, sources: Sequence[BarSource], since: datetime | None = None
) -> list[DataFrame]:
    """Return one DataFrame of raw bars per source, in order, filtered by a shared time bound."""
    return [
        select_bars(
            bar_source.source.read(spark, bar_source.schema),
            None if bar_source.ignore_time_bound else since,
            bar_source.symbols,
        )
        for bar_source in sources
    ]
