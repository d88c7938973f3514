"""Tests that ingestion, backfill and export can be batched, interrupted and rerun."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, run_sql, to_pandas, utc
from trackrecord.functions.times import DAY
from trackrecord.markets import CRYPTO, STOCK
from trackrecord.plans.archive import PositionArchive
from trackrecord.plans.export import export_returns
from trackrecord.queries.catalog import get_query_sql
from trackrecord.queries.defaults import AS_OF
from trackrecord.schemas import POSITIONS_SCHEMA
from trackrecord.session import create_literal_df
from trackrecord.sources.tables import Tables

pytestmark = pytest.mark.usefixtures("overlapping")


def test_export_splits_models_into_sheets_in_byte_order_and_round_trips(
    spark, awkward_dir, tmp_path
):
    returns_df = Tables(spark, awkward_dir, STOCK).returns()
    sheets = export_returns(returns_df, str(tmp_path), sheet_models=4)
    model_ids = sorted(set(to_pandas(returns_df)["model_id"]), key=str.encode)
    assert sorted(sheets.headers.collect()) == [
        (offset // 4, model_ids[offset : offset + 4])
        for offset in range(0, len(model_ids), 4)
    ]
    assert sheets.filled().agg(F.sum("present")).first()[0] == returns_df.count()
    assert_same_rows(sheets.melt(), returns_df)


def test_archive_accepts_out_of_order_batches_and_restores_time_range(
    spark, awkward_dir, tmp_path
):
    tables = Tables(spark, awkward_dir, CRYPTO)
    archive = PositionArchive(spark, str(tmp_path / "archive"))
    start, end = AS_OF - 5 * DAY, AS_OF - 2 * DAY
    for bounds in (end, None), (None, start), (start, end), (None, start):
        archive.add(tables.positions(*bounds))
    assert_same_rows(
        archive.store.read(),
        run_sql(awkward_dir, get_query_sql("archive_position_history")),
    )
    assert_same_rows(archive.restore(start, end), tables.positions(start, end))


def test_archive_upserts_restated_batch_and_preserves_other_rows(spark, tmp_path):
    archive = PositionArchive(spark, str(tmp_path / "archive"))

    def add_and_restore(
        start_step: int, positions: list[int], pos_diffs: list[int]
    ) -> list[list[float]]:
        times = [
            utc(f"2024-01-10 00:{5 * step:02}")
            for step in range(start_step, start_step + len(positions))
        ]
        rows = [
            ("a", ts, "position", "X", float(pos), float(pos_diff))
            for ts, pos, pos_diff in zip(times, positions, pos_diffs)
        ]
        archive.add(create_literal_df(spark, rows, POSITIONS_SCHEMA))
        return (
            to_pandas(archive.restore())
            .sort_values("ts")[["pos", "pos_diff"]]
            .T.values.tolist()
        )

    add_and_restore(0, [1, 1, 1, 1], [1, 0, 0, 0])
    assert add_and_restore(0, [1, 1, 2, 2, 2, 2], [1, 0, 1, 0, 0, 0]) == [
        [1, 1, 2, 2, 2, 2],
        [1, 0, 1, 0, 0, 0],
    ]
    assert add_and_restore(3, [5, 2], [3, -3]) == [
        [1, 1, 2, 5, 2, 2],
        [1, 0, 1, 3, -3, 0],
    ]
    assert archive.store.read().count() == 4
