"""Tests that page queries match their reference SQL and that executors can load broadcasts without the package."""

import io
import pickle

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark import SparkContext

from tests.support import assert_same_rows
from trackrecord.llm import queries

pytestmark = pytest.mark.usefixtures("overlapping")


@pytest.mark.parametrize(
    "query, statement",
    [
        (queries.archived_pages, queries.ARCHIVED_PAGES_SQL),
        (queries.url_verdicts, queries.URL_VERDICTS_SQL),
    ],
    ids=["archived_pages", "url_verdicts"],
)
def test_query_matches_reference_sql(spark, data_root, tmp_path, query, statement):
    sample = pq.read_table(data_root / "sf0.01" / "pages.parquet")
    duplicates = [
        {**page, "page_id": 10_000 - 2 * page["page_id"] ** 2}
        for page in sample.to_pylist()[::5]
    ]
    pages = pa.concat_tables(
        [sample, pa.Table.from_pylist([*duplicates, duplicates[0], {}], sample.schema)]
    )
    pq.write_table(pages, tmp_path / "pages.parquet")
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW pages AS SELECT * FROM read_parquet('{tmp_path / 'pages.parquet'}')"
        )
        assert_same_rows(
            query(spark, str(tmp_path)), pa.table(connection.sql(statement))
        )


@pytest.mark.parametrize(
    "query",
    [
        queries.predicted_languages,
        queries.whitened_embeddings,
        queries.token_alignments,
    ],
)
def test_broadcasts_unpickle_without_importing_package(
    spark, data_root, monkeypatch, query
):
    class RestrictedUnpickler(pickle.Unpickler):
        def find_class(self, module: str, name: str):
            assert not module.startswith("trackrecord")
            return super().find_class(module, name)

    broadcast_values = []
    original_broadcast = SparkContext.broadcast
    monkeypatch.setattr(
        SparkContext,
        "broadcast",
        lambda *args: broadcast_values.append(args[1]) or original_broadcast(*args),
    )
    assert query(spark, str(data_root / "sf0.001")).collect()
    assert RestrictedUnpickler(io.BytesIO(pickle.dumps(broadcast_values))).load()
