"""Test that named queries match their reference SQL and handle edge cases and empty tables."""

from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from tests.support import assert_same_rows, parametrize_datasets, run_sql
from trackrecord.queries.catalog import QUERIES, get_query_sql

pytestmark = pytest.mark.usefixtures("overlapping")


@pytest.mark.parametrize("name", [name for name in QUERIES if get_query_sql(name)])
@parametrize_datasets
def test_query_matches_reference_sql(spark, folders, folder, name):
    expected = run_sql(folders[folder], get_query_sql(name))
    assert expected.num_rows > 0
    assert_same_rows(QUERIES[name](spark, folders[folder]), expected)


@pytest.mark.parametrize("name", [name for name in QUERIES if not get_query_sql(name)])
def test_query_without_sql_returns_finite_values_on_edge_cases(
    spark, awkward_dir, name
):
    result = QUERIES[name](spark, awkward_dir).toArrow()
    assert result.num_rows > 0
    for column in result.columns:
        assert (
            not pa.types.is_floating(column.type)
            or pc.all(pc.is_finite(column), min_count=0).as_py()
        )


@pytest.fixture(scope="module")
def empty_dir(awkward_dir, tmp_path_factory) -> str:
    output_dir = tmp_path_factory.mktemp("empty")
    for table_path in Path(awkward_dir).iterdir():
        pq.write_table(
            pq.read_schema(table_path).empty_table(), output_dir / table_path.name
        )
    return str(output_dir)


@pytest.mark.parametrize("name", QUERIES)
def test_query_returns_no_rows_on_empty_tables(spark, empty_dir, name):
    assert QUERIES[name](spark, empty_dir).collect() == []
