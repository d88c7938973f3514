"""Test query plans for predicate pushdown, column pruning, scan reuse and skew handling."""

import re

import pytest
from pyspark.sql import functions as F

from trackrecord.functions.times import DAY
from trackrecord.markets import CRYPTO, STOCK
from trackrecord.operators import graph, joins, timeline
from trackrecord.operators.equity import with_equity
from trackrecord.plans.analysis import create_analysis
from trackrecord.queries.catalog import QUERIES
from trackrecord.queries.defaults import AS_OF
from trackrecord.reports import risk
from trackrecord.sources.tables import Tables

SLOW_OPERATOR_PATTERN = re.compile(
    "CartesianProduct|NestedLoop|SinglePartition|EvalPython|InPandas"
)


def get_query_plan(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize(
    ("name", "pushed"),
    [
        ("scan_submissions", "GreaterThanOrEqual(ts,"),
        ("scan_sources", "GreaterThanOrEqual(epoch_s,"),
        ("cumulative_returns", "LessThanOrEqual(ts,"),
        ("model_turnover", "GreaterThanOrEqual(ts,"),
        ("symbol_turnover", "EqualTo(model_id,pf-house)"),
        ("crypto_market_returns", "StringEndsWith(symbol,USDT)"),
        ("resample_positions", "LessThanOrEqual(ts,"),
        ("holding_spells", "EqualTo(kind,position)"),
    ],
)
def test_filters_are_pushed_down_to_every_scan(
    spark, awkward_dir, capsys, name, pushed
):
    plan = get_query_plan(QUERIES[name](spark, awkward_dir), capsys)
    scans = re.findall("PushedFilters: .*", plan)
    assert scans and all(pushed in scan for scan in scans)
    assert not SLOW_OPERATOR_PATTERN.search(plan)


@pytest.mark.parametrize(
    ("name", "unused"),
    [
        ("bar_gaps", "cl"),
        ("list_models", "pos"),
        ("active_models", "positions"),
        ("flatten_weights", "positions"),
    ],
)
def test_unused_columns_are_pruned(spark, awkward_dir, capsys, name, unused):
    schemas = re.findall(
        "ReadSchema: .*", get_query_plan(QUERIES[name](spark, awkward_dir), capsys)
    )
    assert schemas and not any(f"{unused}:" in schema for schema in schemas)


@pytest.mark.parametrize(
    "name",
    ["flatten_submissions", "resample_positions", "distinct_holders", "signal_decay"],
)
def test_filters_do_not_reparse_payloads(spark, awkward_dir, capsys, name):
    assert not re.search(
        "Condition : .*from_json",
        get_query_plan(QUERIES[name](spark, awkward_dir), capsys),
    )


@pytest.mark.parametrize(
    ("name", "tables"),
    [
        ("resample_positions", 1),
        ("symbol_attribution", 2),
        ("holding_spells", 1),
        ("performance_summary", 2),
        ("ewma_volatility", 1),
    ],
)
def test_two_level_windows_scan_each_table_once(
    spark, awkward_dir, capsys, name, tables
):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    assert (
        get_query_plan(QUERIES[name](session, awkward_dir), capsys).count("ReadSchema")
        == tables
    )


@pytest.mark.parametrize("market", [CRYPTO, STOCK], ids=lambda market: market.name)
def test_job_output_plans_have_no_slow_operators(spark, awkward_dir, capsys, market):
    tables = Tables(spark, awkward_dir, market)
    analysis = create_analysis(tables.submissions(), AS_OF, market)
    for df in analysis.returns(tables.bars()), analysis.positions():
        assert not SLOW_OPERATOR_PATTERN.search(get_query_plan(df, capsys))


OPERATORS = {
    "neighbours": lambda df: timeline.with_lag_lead(
        df, ["model_id"], DAY, following=["ret"]
    ),
    "running sum": lambda df: timeline.with_running_sum(
        df, ["model_id"], DAY, "total", F.col("ret")
    ),
    "equity": with_equity,
    "rolling risk": risk.rolling_risk,
    "ewma": risk.ewma_volatility,
    "oversized lookup": lambda df: joins.join_lookup(
        df, df.groupBy("model_id").count(), ["model_id"]
    ),
    "salted join": lambda df: joins.salted_join(
        df, df.groupBy("model_id").count(), ["model_id"]
    ),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_hot_key_is_distributed_across_partitions(spark, monkeypatch, name):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(joins, "ROWS_PER_TASK", 1000)
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = session.range(30_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 'busy', string(id % 100)) AS model_id",
        "timestamp_seconds(300 * id) AS ts",
        "1e-5 AS ret",
    )
    result_pdf = (
        OPERATORS[name](df)
        .withColumn("task", F.spark_partition_id())
        .toArrow()
        .to_pandas()
    )
    assert (
        result_pdf[result_pdf["model_id"] == "busy"]["task"]
        .value_counts(normalize=True)
        .max()
        < 0.4
    )


def test_small_universe_is_pushed_down_to_bar_scan(
    spark, awkward_dir, capsys, monkeypatch
):
    tables = Tables(spark, awkward_dir, CRYPTO)
    monkeypatch.setattr("trackrecord.plans.analysis.materialize", lambda df: df)
    bars_df = create_analysis(tables.submissions(), AS_OF, CRYPTO).universe_bars(
        tables.bars()
    )
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(epoch_s.*In\(symbol",
        get_query_plan(bars_df, capsys),
    )


def test_paths_through_hub_node_are_distributed_across_partitions(spark, monkeypatch):
    joined = []
    monkeypatch.setattr(joins, "ROWS_PER_TASK", 1000)
    monkeypatch.setattr(
        graph,
        "salted_join",
        lambda *args: joined.append(joins.salted_join(*args)) or joined[-1],
    )
    edges_df = spark.range(300).selectExpr(
        "if(id % 3 = 0, 'hub', 'p' || id) AS model_id",
        "if(id % 3 = 1, 'hub', 'c' || id) AS child_id",
        "1D AS weight",
    )
    assert graph.aggregate_paths(edges_df).count() == 300 + 100 * 100
    assert (
        max(
            row_count
            for _, row_count in joined[0]
            .groupBy(F.spark_partition_id())
            .count()
            .collect()
        )
        < 4000
    )
