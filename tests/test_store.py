"""Tests that store writes are atomic and that maintenance preserves the data."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support import Stopped, assert_same_rows, run_sql, to_pandas, utc
from trackrecord.markets import CRYPTO
from trackrecord.queries import sql_terms
from trackrecord.queries.storage import compact_position_store
from trackrecord.schemas import STRING, TIMESTAMP, build_schema
from trackrecord.session import create_literal_df
from trackrecord.sources.files import HadoopFolder
from trackrecord.sources.store import Layout, Store, position_store
from trackrecord.sources.tables import Tables

LAYOUT = Layout(build_schema(model_id=STRING, ts=TIMESTAMP))
HISTORY = ["01-09 12:00", "01-10 06:00", "01-10 12:00", "01-11 06:00"]
CUTOFF = utc("2024-01-10 12:00")


def create_df_at_times(spark, *times: str):
    return create_literal_df(
        spark, [("a", utc(f"2024-{time}")) for time in times], LAYOUT.schema
    )


def collect_timestamps(df) -> list[str]:
    return sorted(to_pandas(df)["ts"].dt.strftime("%m-%d %H:%M"))


def stop(*_, **__):
    raise Stopped


@pytest.fixture
def store(spark, tmp_path) -> Store:
    store = Store(spark, str(tmp_path / "store"), LAYOUT)
    store.overwrite(create_df_at_times(spark, *HISTORY))
    return store


def test_missing_store_reads_empty_and_is_created_on_write(spark, tmp_path):
    store = Store(spark, str(tmp_path / "new"), LAYOUT)
    assert store.read().collect() == [] and store.obsolete_folders() == []
    store.replace_from(CUTOFF, create_df_at_times(spark, "01-10 18:00"))
    assert collect_timestamps(store.read()) == ["01-10 18:00"]


def test_replace_from_keeps_rows_before_cutoff_and_drops_later_partitions(spark, store):
    original_files = store.read(["2024-01-09"]).inputFiles()
    for _ in range(2):
        store.replace_from(CUTOFF, create_df_at_times(spark, "01-10 18:00"))
        assert collect_timestamps(store.read()) == [
            "01-09 12:00",
            "01-10 06:00",
            "01-10 18:00",
        ]
    assert store.read(["2024-01-09"]).inputFiles() == original_files


def test_overwrite_replaces_all_rows_with_snapshot_isolation(spark, store):
    snapshot_df = store.read()
    store.overwrite(create_df_at_times(spark))
    assert store.read().isEmpty() and collect_timestamps(snapshot_df) == HISTORY


def test_failed_write_leaves_store_unchanged(spark, store, monkeypatch):
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(HadoopFolder, "publish_text", stop)
        store.replace_from(
            CUTOFF, create_df_at_times(spark, "01-10 18:00"), note="lost"
        )
    assert collect_timestamps(store.read()) == HISTORY and store.version().notes == {}


def test_concurrent_write_from_stale_version_fails(spark, store, monkeypatch):
    stale_version = store.version()
    store.append(create_df_at_times(spark, "01-12 00:00"))
    monkeypatch.setattr(store, "version", lambda: stale_version)
    with pytest.raises(FileExistsError):
        store.append(create_df_at_times(spark, "01-13 00:00"))


def test_finds_latest_version_for_any_version_count(store, tmp_path):
    for number in range(2, 20):
        (tmp_path / "store" / "versions" / f"{number}.json").write_text(
            f'{{"number": {number}}}'
        )
        assert store.version().number == number


def test_read_range_prunes_partitions(store):
    df = store.read_range(CUTOFF, utc("2024-01-10 23:00"))
    assert collect_timestamps(df) == ["01-10 12:00"]
    assert all("2024-01-10" in path for path in df.inputFiles())


def test_adopted_table_is_read_in_place_and_never_modified(spark, tmp_path):
    create_df_at_times(spark, *HISTORY).write.parquet(str(tmp_path / "plain"))
    store = Store(spark, str(tmp_path / "store"), LAYOUT)
    store.adopt(str(tmp_path / "plain"))
    assert collect_timestamps(store.read_range(None, CUTOFF)) == HISTORY[:3]
    with pytest.raises(ValueError, match="adopted"):
        store.upsert(create_df_at_times(spark, "01-10 06:00"), ["model_id", "ts"])
    store.replace_from(CUTOFF, create_df_at_times(spark, "01-10 18:00"))
    assert collect_timestamps(store.read()) == [
        "01-09 12:00",
        "01-10 06:00",
        "01-10 18:00",
    ]
    assert list(store.version().partitions) == ["2024-01-09", "2024-01-10"]
    assert collect_timestamps(spark.read.parquet(str(tmp_path / "plain"))) == HISTORY


def test_creating_store_inside_plain_table_raises(spark, tmp_path):
    create_df_at_times(spark, *HISTORY).write.parquet(str(tmp_path / "plain"))
    with pytest.raises(FileExistsError, match="not a store"):
        Store(spark, str(tmp_path / "plain"), LAYOUT).overwrite(
            create_df_at_times(spark)
        )


def test_folders_unreferenced_by_retained_versions_are_obsolete(spark, store):
    store.replace_from(CUTOFF, create_df_at_times(spark))
    assert store.obsolete_folders(keep_versions=2) == []
    obsolete = store.obsolete_folders(keep_versions=1)
    assert [Path(folder).name for folder in obsolete] == [
        "part=2024-01-10",
        "part=2024-01-11",
    ]
    assert not any(
        folder in path for folder in obsolete for path in store.read().inputFiles()
    )


@pytest.fixture
def fragmented(spark, awkward_dir, tmp_path) -> Store:
    store = position_store(spark, str(tmp_path / "positions"), CRYPTO)
    store.append(Tables(spark, awkward_dir, CRYPTO).positions().repartition(6))
    return store


def test_compaction_report_matches_source_totals(spark, awkward_dir):
    report_df = compact_position_store(spark, awkward_dir)
    totals_sql = f"""
        SELECT CAST(ts AS DATE) AS trade_date, count(*) AS row_count, count(DISTINCT model_id) AS models,
               min(ts) AS first_ts, max(ts) AS last_ts, sum(abs(pos)) AS abs_pos, sum(abs(pos_diff)) AS abs_diff
        FROM {sql_terms.CRYPTO_POSITIONS} GROUP BY ALL"""
    assert_same_rows(
        report_df.drop("files_before", "files_after"), run_sql(awkward_dir, totals_sql)
    )
    assert report_df.where("files_after != 1 OR files_before < 2").isEmpty()
