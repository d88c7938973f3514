"""Test partition-pruned store reads through the library and Spark SQL, and reads after downsampling."""

import re
import shutil
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.support import Stopped, assert_same_rows, plan_text, utc
from trackrecord.functions.times import DAY, utc_date
from trackrecord.markets import CRYPTO, STOCK
from trackrecord.plans.retention import downsample_store
from trackrecord.queries.defaults import AS_OF
from trackrecord.reports import dashboard
from trackrecord.reports.statements import STATEMENTS, build_panel_statement
from trackrecord.sources.catalog import drop_external_table
from trackrecord.sources.files import HadoopFolder
from trackrecord.sources.store import position_store, return_store
from trackrecord.sources.tables import STORE_FACTORIES, Tables

pytestmark = pytest.mark.usefixtures("overlapping")

ROW_COUNT = 120_000


def create_large_returns_df(spark):
    """Create three days of returns for 400 models."""
    key_exprs = (
        "'m' || id % 400 AS model_id",
        "timestamp_seconds(id div 400 * 864) AS ts",
    )
    return spark.range(ROW_COUNT).selectExpr(
        *key_exprs, "sin(id) / 99 AS ret", "NULL AS run_ts"
    )


def publish_stores(spark, data_dir, folder, market, view_prefix):
    """Write and return a market's position and return stores, registering their views with ``view_prefix``."""
    tables = Tables(spark, data_dir, market)
    stores = []
    dfs = tables.positions(), tables.returns().withColumn("run_ts", F.lit(None))
    for (table, open_store), name, df in zip(
        STORE_FACTORIES.items(), ["positions", "returns"], dfs
    ):
        stores.append(open_store(spark, f"{folder}/{table}", market))
        stores[-1].create_view(f"{view_prefix}_{name}")
        stores[-1].overwrite(df)
    return stores


def remove_obsolete(store) -> None:
    for folder in store.obsolete_folders(keep_versions=1):
        shutil.rmtree(urlparse(folder).path)


def test_drop_external_table_rejects_managed_table(spark):
    spark.range(1).write.saveAsTable("managed_by_spark")
    with pytest.raises(ValueError, match="not an external table"):
        drop_external_table(spark, "managed_by_spark")
    assert spark.table("managed_by_spark").count() == 1


@pytest.mark.parametrize("market", [CRYPTO, STOCK], ids=lambda market: market.name)
def test_panel_sql_matches_dashboard_and_prunes_partitions(
    spark, awkward_dir, tmp_path, market
):
    tables = Tables(spark, awkward_dir, market)
    prefix = f"panels_{market.name}"
    publish_stores(spark, awkward_dir, tmp_path, market, prefix)
    start, end = (
        (utc("2024-03-13"), AS_OF - 2 * DAY)
        if market is CRYPTO
        else (utc("2023-12-01"), utc("2024-01-10"))
    )
    reference = dashboard.Dashboard(
        tables.positions(),
        tables.returns(),
        tables.submissions(),
        "pf-house",
        start,
        end,
    )
    view_dfs = [spark.table(f"{prefix}_{name}") for name in ("positions", "returns")]
    view_dashboard = dashboard.Dashboard(
        *view_dfs, tables.submissions(), "pf-house", start, end
    )
    for panel in STATEMENTS:
        df = spark.sql(
            build_panel_statement(panel, market, prefix),
            {"start": start, "end": end, "model_id": "pf-house"},
        )
        assert_same_rows(df, reference.panel(panel))
        for plan in (
            map(plan_text, [df, view_dashboard.panel(panel)])
            if panel != "models"
            else ()
        ):
            assert re.search(
                r"PartitionFilters: .*trade_\w+#\d+ >= 202.*trade_\w+#\d+ <= 202", plan
            )


def test_downsampling_preserves_end_of_day_equity_and_turnover(
    spark, awkward_dir, tmp_path
):
    tables = Tables(spark, awkward_dir, STOCK)
    for store in publish_stores(spark, awkward_dir, tmp_path, STOCK, "kept"):
        report = downsample_store(store, STOCK, AS_OF)
        assert report.rows_after == store.read().count() < report.rows_before
        assert 0 < report.bytes_after and report.partitions == [
            "2023-11-01",
            "2023-12-01",
            "2024-01-01",
        ]
        remove_obsolete(store)

    def get_eod_values(curves_df):
        return curves_df.groupBy("model_id", utc_date("ts").alias("day")).agg(
            F.max_by(curves_df.columns[-1], "ts")
        )

    reopened_store = position_store(spark, f"{tmp_path}/position_store", STOCK)
    # A later run rewrites the month that contains the downsampling cutoff.
    reopened_store.replace_from(STOCK.window(AS_OF).update_from, tables.positions())
    for downsampled_df in spark.table("kept_positions"), reopened_store.read():
        assert_same_rows(
            *(
                get_eod_values(dashboard.model_turnover(df))
                for df in (downsampled_df, tables.positions())
            )
        )
    returns_dfs = spark.table("kept_returns"), tables.returns()
    assert_same_rows(
        *(get_eod_values(dashboard.cumulative_returns(df)) for df in returns_dfs)
    )


def test_downsampling_rewrites_only_newly_finalized_dates_and_resumes_after_failure(
    spark, tmp_path, monkeypatch
):
    def open_store(name: str):
        return return_store(spark, str(tmp_path / name), CRYPTO)

    df = create_large_returns_df(spark).filter("model_id < 'm11'")
    as_of = utc("1970-01-11 06:00")
    for name in "at once", "in steps":
        open_store(name).overwrite(df)
    report = downsample_store(open_store("at once"), CRYPTO, as_of)
    assert report.rows_after == 3 * 13 and report.bytes_after < report.bytes_before
    assert downsample_store(
        open_store("in steps"), CRYPTO, as_of - 2 * DAY
    ).partitions == ["1970-01-01"]
    downsampled_files = open_store("in steps").read(["1970-01-01"]).inputFiles()

    original_publish = HadoopFolder.publish_text

    def fail_on_second_step(folder, name, *args, **kwargs):
        if Path(name).stem == "4":
            raise Stopped
        original_publish(folder, name, *args, **kwargs)

    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(HadoopFolder, "publish_text", fail_on_second_step)
        downsample_store(open_store("in steps"), CRYPTO, as_of, partitions_per_step=1)
    assert open_store("in steps").read().agg(F.sum("periods")).first()[0] == df.count()
    assert downsample_store(open_store("in steps"), CRYPTO, as_of).partitions == [
        "1970-01-03"
    ]
    for rerun_as_of in as_of, as_of - DAY:
        assert (
            downsample_store(open_store("in steps"), CRYPTO, rerun_as_of).partitions
            == []
        )
    assert open_store("in steps").read(["1970-01-01"]).inputFiles() == downsampled_files
    assert_same_rows(open_store("in steps").read(), open_store("at once").read())
