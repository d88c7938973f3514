"""Tests that streams match their batch queries regardless of batching, arrival order and restarts."""

import shutil
from operator import attrgetter
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    Stopped,
    assert_same_rows,
    create_crypto_bars_df,
    run_sql,
    collect_series_by_key,
    create_submissions_df,
    utc,
)
from tests.test_crypto_job import EXPECTED_RETURNS, SUBMISSIONS
from trackrecord.functions.times import SECOND
from trackrecord.queries.catalog import get_query_sql
from trackrecord.session import create_literal_df
from trackrecord.sources.inputs import Source
from trackrecord.streaming.activity import ActivitySessions, SubmissionRates
from trackrecord.streaming.alerts import MODEL_RETURNS_SCHEMA, DrawdownAlerts
from trackrecord.streaming.bars import ForwardReturns, HourlyBars, PricedPositions
from trackrecord.streaming.targets import LatestBook, TradeLog

pytestmark = pytest.mark.usefixtures("overlapping")

# Query name -> (job class, last store written, input tables).
STREAMS = {
    "stream_latest_book": (LatestBook, "book", ["crypto_submissions"]),
    "stream_trades": (TradeLog, "trades", ["crypto_submissions"]),
    "stream_forward_returns": (ForwardReturns, "returns", ["crypto_bars"]),
    "stream_hourly_bars": (HourlyBars, "hours", ["crypto_bars"]),
    "stream_submission_rates": (SubmissionRates, "rates", ["crypto_submissions"]),
    "stream_activity_sessions": (ActivitySessions, "sessions", ["crypto_submissions"]),
    "stream_priced_positions": (
        PricedPositions,
        "marks",
        ["crypto_submissions", "crypto_bars"],
    ),
    "stream_drawdown_alerts": (DrawdownAlerts, "status", ["crypto_return_store"]),
}


def split_into_micro_batches(table: pa.Table) -> list[pa.Table]:
    """Split a table into three batches: most of the history, recent rows, and a few late-arriving rows."""
    late_rows = table.slice(0, 12)
    on_time_rows = table.slice(12)
    on_time_rows = on_time_rows.take(
        pc.sort_indices(
            on_time_rows["ts" if "ts" in on_time_rows.column_names else "epoch_s"]
        )
    )
    split_index = 3 * len(on_time_rows) // 4
    return [
        on_time_rows.slice(0, split_index),
        on_time_rows.slice(split_index),
        late_rows,
    ]


def stop(*_, **__):
    raise Stopped


@pytest.mark.parametrize("name", STREAMS)
def test_stream_matches_sql_after_each_batch_and_recovers_from_failure(
    spark, awkward_dir, tmp_path, name
):
    stream_cls, last_store, tables = STREAMS[name]
    stream_dir = str(tmp_path / "stream")
    input_dir = tmp_path / "received"
    files = [f"{table}.parquet" for table in tables]
    shutil.copytree(awkward_dir, input_dir, ignore=shutil.ignore_patterns(*files))
    sources = [Source(str(input_dir / file)) for file in files]
    for batch_id in range(3):
        for file in files:
            (input_dir / file).mkdir(exist_ok=True)
            batch = split_into_micro_batches(pq.read_table(Path(awkward_dir, file)))[
                batch_id
            ]
            pq.write_table(batch, input_dir / file / f"{batch_id}.parquet")
        if batch_id == 1:
            failing_stream = stream_cls(spark, stream_dir)
            attrgetter(last_store)(failing_stream).replace = stop
            with pytest.raises(StreamingQueryException, match="Stopped"):
                failing_stream.drain(*sources)
        assert_same_rows(
            stream_cls(spark, stream_dir).drain(*sources),
            run_sql(input_dir, get_query_sql(name)),
        )


def write_micro_batch(df, input_dir: Path) -> Source:
    df.coalesce(1).write.mode("append").parquet(str(input_dir))
    return Source(str(input_dir))


def test_late_bar_splits_multi_week_return_and_correction_retracts_both(
    spark, tmp_path
):
    stream = ForwardReturns(spark, str(tmp_path / "stream"))

    def ingest_and_get_returns(*bars) -> list[float]:
        bars_df = create_crypto_bars_df(
            spark, [("X", f"2024-{day}", close) for day, close in bars]
        )
        return collect_series_by_key(
            stream.drain(write_micro_batch(bars_df, tmp_path / "inbox")),
            "symbol",
            "ret",
        )["X"]

    assert ingest_and_get_returns(("01-01", 1.0), ("01-02", 2.0), ("03-01", 8.0)) == [
        1,
        3,
    ]
    original_files = stream.returns.read(["2024-01-01"]).inputFiles()
    assert ingest_and_get_returns(("02-01", 4.0)) == [1, 1, 1]
    assert ingest_and_get_returns(("02-01", 4.0), ("02-01", None)) == [1]
    assert stream.returns.read(["2024-01-01"]).inputFiles() == original_files


def test_trade_moves_from_next_snapshot_to_late_arriving_snapshot(spark, tmp_path):
    stream = TradeLog(spark, str(tmp_path / "stream"))
    targets = {"2024-01-01": 1, "2024-03-01": 3, "2024-02-01": 3}
    df = create_submissions_df(
        spark, [("a", day, {"X": pos}) for day, pos in targets.items()]
    )
    stream.drain(write_micro_batch(df.filter("seq < 3"), tmp_path / "inbox"))
    assert collect_series_by_key(
        stream.drain(write_micro_batch(df, tmp_path / "inbox")), "symbol", "pos_diff"
    ) == {"X": [1, 2]}
    assert list(stream.trades.version().partitions) == ["2024-01-01", "2024-02-01"]


def test_running_stream_merges_sessions_when_late_row_fills_gap(spark, tmp_path):
    stream = ActivitySessions(spark, str(tmp_path / "stream"))
    df = create_submissions_df(
        spark, [("a", f"2024-01-0{day}", None) for day in (1, 3, 2)]
    )
    query = stream.start(
        write_micro_batch(df.filter("seq < 3"), tmp_path / "inbox"), every=SECOND / 10
    )
    try:
        query.processAllAvailable()
        assert sorted(stream.read().select("submissions", "lapsed").collect()) == [
            (1, False),
            (1, True),
        ]
        write_micro_batch(df.filter("seq = 3"), tmp_path / "inbox")
        query.processAllAvailable()
        assert stream.read().select("submissions", "lapsed").collect() == [(3, False)]
    finally:
        query.stop()


def test_sessions_include_late_rows_and_batch_replay_is_idempotent(spark, tmp_path):
    class FailAfterWriteSessions(ActivitySessions):
        def apply(self, batch, batch_id):
            super().apply(batch, batch_id)
            stop()

    def write_submissions(*days: int) -> Source:
        return write_micro_batch(
            create_submissions_df(
                spark, [("a", f"2024-01-0{day}", None) for day in days]
            ),
            tmp_path / "inbox",
        )

    stream = ActivitySessions(spark, str(tmp_path / "stream"))
    stream.drain(write_submissions(1, 2, 3, 4, 5, 9))
    with pytest.raises(StreamingQueryException, match="Stopped"):
        FailAfterWriteSessions(spark, stream.folder).drain(
            write_submissions(1, 4, 6, 9)
        )
    sessions_df = stream.drain(Source(str(tmp_path / "inbox")))
    assert sorted(sessions_df.select("submissions", "lapsed").collect()) == [
        (2, False),
        (8, True),
    ]


def test_equity_compounds_across_months_and_late_return_does_not_rewrite_earlier_days(
    spark, tmp_path
):
    stream = DrawdownAlerts(spark, str(tmp_path / "stream"))

    def ingest_and_get_status(day: str, ret: float) -> tuple:
        returns_df = create_literal_df(
            spark, [("a", utc(f"2024-{day}"), ret)], MODEL_RETURNS_SCHEMA
        )
        return tuple(
            stream.drain(write_micro_batch(returns_df, tmp_path / "inbox"))
            .select("periods", "equity", "peak")
            .first()
        )

    assert ingest_and_get_status("01-01", 1.0) == (1, 2, 2)
    original_files = stream.closes.read(["2024-01-01"]).inputFiles()
    assert ingest_and_get_status("03-01", -0.5) == (2, 1, 2)
    assert ingest_and_get_status("01-20", 2.0) == (3, 3, 6)
    assert stream.closes.read(["2024-01-01"]).inputFiles() == original_files
