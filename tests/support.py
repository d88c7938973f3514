"""Shared test helpers for building small input DataFrames and comparing results."""

import json
from collections.abc import Iterator, Sequence
from datetime import datetime, timezone
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql import DataFrame, SparkSession

from trackrecord import schemas
from trackrecord.markets import MARKETS
from trackrecord.session import create_literal_df

TABLE_KINDS = ("submissions", "bars", "position_store", "return_store")

parametrize_datasets = pytest.mark.parametrize("folder", ["awkward", "sample"])


class Stopped(Exception):
    """Raised to simulate a killed process."""


def utc(text: str) -> datetime:
    """Parse an ISO date and time as a UTC datetime."""
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def create_submissions_df(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    """Create submissions from ``(model_id, time, positions[, weights[, delay]])``, with ``seq`` in input order."""

    def build_row(seq, model_id, time, positions, weights=None, delay=0.0):
        payloads = [
            json.dumps(payload) if isinstance(payload, dict) else payload
            for payload in (positions, weights)
        ]
        return seq, model_id, time and utc(time), delay, *payloads

    return create_literal_df(
        spark,
        [build_row(seq, *values) for seq, values in enumerate(rows, 1)],
        schemas.SUBMISSIONS_SCHEMA,
    )


def create_crypto_bars_df(
    spark: SparkSession, rows: Sequence[tuple[str, str, float | None]]
) -> DataFrame:
    """Create 5-minute bars from ``(symbol, time, close)``, with ``seq`` in input order."""
    bars = [
        (seq, symbol, int(utc(time).timestamp()), 1.0, 1.0, 1.0, close, 1.0)
        for seq, (symbol, time, close) in enumerate(rows, 1)
    ]
    return create_literal_df(spark, bars, schemas.CRYPTO_BARS_SCHEMA)


def create_returns_df(spark: SparkSession, wide_pdf: pd.DataFrame) -> DataFrame:
    """Unpivot a pandas DataFrame (one column per model, indexed by UTC time) into return rows, dropping NaNs."""
    long_pdf = (
        wide_pdf.rename_axis("ts")
        .reset_index()
        .melt("ts", var_name="model_id", value_name="ret")
        .dropna()
    )
    return from_pandas(spark, long_pdf[["model_id", "ts", "ret"]])


def from_pandas(spark: SparkSession, rows: pd.DataFrame) -> DataFrame:
    """Convert a pandas DataFrame to Spark, treating naive timestamps as UTC."""
    utc_columns = {
        name: rows[name].dt.tz_localize("UTC").dt.as_unit("us")
        for name in rows.select_dtypes("datetime")
    }
    return spark.createDataFrame(
        pa.Table.from_pandas(rows.assign(**utc_columns), preserve_index=False)
    )


def collect_series_by_key(
    rows: DataFrame, key_cols: str | list[str], value_col: str
) -> dict:
    """Collect ``value_col`` for each key in timestamp order, rounded to 10 decimals."""
    pdf = to_pandas(rows).sort_values("ts")
    return {
        key: group[value_col].round(10).tolist() for key, group in pdf.groupby(key_cols)
    }


def to_pandas(rows: DataFrame | pa.Table) -> pd.DataFrame:
    """Convert a Spark DataFrame or Arrow table to pandas, with naive UTC timestamps."""
    return _normalise_table(rows).to_pandas()


def run_sql(data_dir: str | Path, statement: str) -> pa.Table:
    """Run a DuckDB statement against the tables in ``data_dir`` and return the result."""
    with duckdb.connect() as connection:
        for name in (f"{market}_{kind}" for market in MARKETS for kind in TABLE_KINDS):
            path = Path(data_dir, f"{name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
            )
        return pa.table(connection.sql(statement))


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that schemas and rows match, ignoring row order and allowing for floating-point error."""
    actual = _sort_table(_normalise_table(actual))
    expected = _sort_table(_normalise_table(expected))
    assert (
        actual.schema == expected.schema
    ), f"{actual.schema}\nis not\n{expected.schema}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    for name in actual.column_names:
        left, right = actual[name], expected[name]
        if pa.types.is_list(left.type):
            assert pc.list_value_length(left).equals(
                pc.list_value_length(right)
            ), f"lengths of {name} differ"
            left = pc.list_flatten(left)
            right = pc.list_flatten(right)
        assert left.is_null().equals(right.is_null()), f"nulls of {name} differ"
        if pa.types.is_floating(left.type):
            np.testing.assert_allclose(
                left.to_numpy(), right.to_numpy(), rtol=1e-9, atol=1e-12, err_msg=name
            )
        else:
            assert left.equals(right), f"values of {name} differ"


def plan_text(rows: DataFrame) -> str:
    """Return the output of ``explain("formatted")`` as a string."""
    return rows.sparkSession._jvm.PythonSQLUtils.explainString(
        rows._jdf.queryExecution(), "formatted"
    )


def iter_plan_nodes(node) -> Iterator:
    """Yield a physical plan node and all of its descendants."""
    yield node
    if node.nodeName() == "AdaptiveSparkPlan":
        yield from iter_plan_nodes(node.executedPlan())
    elif node.nodeName().endswith("QueryStage"):
        yield from iter_plan_nodes(node.plan())
    for index in range(node.children().size()):
        yield from iter_plan_nodes(node.children().apply(index))


def count_scanned_rows(rows: DataFrame) -> int:
    """Execute the query and sum the ``numOutputRows`` metrics of its Parquet scans."""
    rows.collect()
    scans = [
        node
        for node in iter_plan_nodes(rows._jdf.queryExecution().executedPlan())
        if "parquet" in node.nodeName()
    ]
    return sum(scan.metrics().apply("numOutputRows").value() for scan in scans)


def _normalise_table(rows: DataFrame | pa.Table) -> pa.Table:
    table = rows.toArrow() if isinstance(rows, DataFrame) else rows

    def normalise_type(data_type: pa.DataType) -> pa.DataType:
        if pa.types.is_list(data_type):
            return pa.list_(data_type.value_type)
        return pa.timestamp("us") if pa.types.is_timestamp(data_type) else data_type

    return table.cast(
        pa.schema(
            [(column.name, normalise_type(column.type)) for column in table.schema]
        )
    )


def _sort_table(table: pa.Table) -> pa.Table:
    sortable_columns = [
        column for column in table.schema if not pa.types.is_nested(column.type)
    ]
    sort_columns = sorted(
        sortable_columns, key=lambda column: pa.types.is_floating(column.type)
    )
    return table.sort_by([(column.name, "ascending") for column in sort_columns])
