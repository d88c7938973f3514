"""Test skew handling, bucketed joins, scan pruning and partitioned reads."""

import re
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.support import assert_same_rows, plan_text, count_scanned_rows, utc
from trackrecord.functions.times import DAY, HOUR, MICROSECOND, SECOND
from trackrecord.operators import bars, books, portfolios, timeline
from trackrecord.operators.cuts import Cuts
from trackrecord.operators.joins import KeySet, Lookup
from trackrecord.plans.pricing import BucketedPricingTables
from trackrecord.queries.catalog import QUERIES
from trackrecord.reports import attribution, dashboard, risk
from trackrecord.session import create_literal_df
from trackrecord.sources.inputs import MAX_PUSHDOWN_SYMBOLS, select_bars
from trackrecord.sources.jdbc import build_time_predicates

pytestmark = pytest.mark.usefixtures("overlapping")


def create_skewed_df(spark, spacing_micros: int):
    """Create months of data for 100 keys, plus a hot key with a third of all rows within one second."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session.range(30_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 'busy', string(id % 100)) AS model_id",
        f"timestamp_micros(if(id % 3 = 0, id * {spacing_micros}, (id - 9000) * 300000000)) AS ts",
        "'position' AS kind",
        "model_id AS symbol",
        *[
            f"(2 + sin(id)) / 9999 AS {name}"
            for name in ("pos", "pos_diff", "ret", "cl")
        ],
    )


def history():
    return Window.partitionBy("model_id").orderBy("ts")


# Each entry pairs an operator with a reference window expression for its last output column.
WINDOW_OPERATORS = {
    "forward returns": (
        bars.forward_returns,
        lambda: F.lead("cl").over(history()) / F.col("cl") - 1,
    ),
    "trades": (
        lambda df: books.with_position_diff(df.drop("pos_diff")),
        lambda: F.coalesce(F.col("pos") - F.lag("pos").over(history()), F.lit(0.0)),
    ),
    "equity": (
        dashboard.cumulative_returns,
        lambda: F.product(1 + F.col("ret")).over(history()),
    ),
    "volumes": (dashboard.model_turnover, lambda: F.sum("pos_diff").over(history())),
    "symbol volumes": (
        lambda df: dashboard.symbol_turnover(
            df.withColumn("model_id", F.lit("one")), "one"
        ),
        lambda: F.sum("pos_diff").over(history()),
    ),
}


@pytest.mark.parametrize("name", WINDOW_OPERATORS)
def test_operator_matches_reference_window_on_skewed_data(spark, name):
    df, (operator, reference_expr) = create_skewed_df(spark, 1), WINDOW_OPERATORS[name]
    result = operator(df)
    columns = [
        "symbol" if "symbol" in result.columns else "model_id",
        "ts",
        result.columns[-1],
    ]
    assert_same_rows(
        result.select(columns),
        df.withColumn(columns[-1], reference_expr()).select(columns).dropna(),
    )
    assert "_cuts" in plan_text(result)


@pytest.mark.parametrize(
    "step, apart_micros", [("neighbours", 1), ("running sum", 1), ("running sum", 0)]
)
def test_hot_key_is_distributed_even_with_identical_timestamps(
    spark, step, apart_micros
):
    df = create_skewed_df(spark, apart_micros)
    boundaries = Cuts.sampled(df, ["model_id"])
    if step == "neighbours":
        result = timeline.with_lag_lead(df, ["model_id"], boundaries, following=["ret"])
    else:
        result = timeline.with_running_sum(
            df, ["model_id"], boundaries, "total", F.col("ret")
        )
        assert_same_rows(result, df.withColumn("total", F.sum("ret").over(history())))
    result_pdf = result.withColumn("task", F.spark_partition_id()).toArrow().to_pandas()
    assert (
        result_pdf[result_pdf["model_id"] == "busy"]["task"]
        .value_counts(normalize=True)
        .max()
        < 0.4
    )
    assert [key for key, _ in boundaries.table.collect()] == ["busy"]


def collect_hot_key_rows(df, time_col: str = "ts") -> pd.DataFrame:
    """Collect the hot key's rows in time order, with the Spark partition ID in ``task``."""
    pdf = df.withColumn("task", F.spark_partition_id()).toArrow().to_pandas()
    return pdf[pdf["model_id"] == "busy"].set_index(time_col).sort_index()


@pytest.mark.parametrize("width", [DAY, 7000 * MICROSECOND])
def test_rolling_risk_distributes_hot_key_and_matches_pandas(spark, width):
    df = create_skewed_df(spark, 1)
    actual = collect_hot_key_rows(risk.rolling_risk(df, width))
    window = collect_hot_key_rows(df)["ret"].rolling(width)
    expected = window.agg(["count", "mean", "std", "min"])
    np.testing.assert_allclose(
        actual[["periods", "mean_ret", "volatility", "worst_ret"]], expected, rtol=1e-9
    )
    assert actual["task"].value_counts(normalize=True).max() < 0.5


def test_ewma_volatility_distributes_hot_key_and_matches_pandas(spark):
    df = create_skewed_df(spark, 1)
    actual = collect_hot_key_rows(risk.ewma_volatility(df))
    squares = collect_hot_key_rows(df)["ret"] ** 2
    np.testing.assert_allclose(
        actual["volatility"] ** 2,
        squares.ewm(alpha=0.06, adjust=False).mean(),
        rtol=1e-9,
    )
    assert actual["task"].value_counts(normalize=True).max() < 0.5


def test_drawdowns_are_not_split_at_bucket_boundaries(spark):
    df = create_skewed_df(spark, 1).withColumn(
        "ret", F.expr("(sin(unix_micros(ts) / 999) + 0.1) / 9999")
    )
    equity = (1 + collect_hot_key_rows(df)["ret"]).cumprod()
    depth = 1 - equity / equity.cummax()
    expected = (
        depth[depth > 1e-9]
        .groupby((depth <= 1e-9).cumsum())
        .agg(["size", "max", "idxmax"])
        .query("max >= 0.01")
    )
    actual = collect_hot_key_rows(risk.drawdown_episodes(df), "start_ts")
    assert (
        len(expected) > 3
        and actual["trough_ts"].tolist() == expected["idxmax"].tolist()
    )
    np.testing.assert_allclose(
        actual[["periods", "depth"]], expected[["size", "max"]], rtol=1e-9
    )


def test_attribution_applies_each_target_until_next_across_bucket_boundaries(spark):
    df = create_skewed_df(spark, 1).where("model_id = 'busy' AND unix_micros(ts) < 900")
    submissions_df = df.selectExpr(
        "unix_micros(ts) AS seq",
        "model_id",
        "ts",
        "to_json(map(symbol, pos)) AS positions",
    )
    actual = attribution.symbol_attribution(
        submissions_df, df.select("symbol", "ts", "ret"), DAY
    )
    assert "_cuts" in plan_text(actual)
    assert actual.first()[2:] == pytest.approx(
        tuple(df.selectExpr("count(*)", "sum(pos * ret)", "0").first())
    )


def create_high_fan_in_positions(spark):
    """Create a snapshot of 600 portfolios that hold ``hub``, which has its own positions and holds ``leaf``."""
    rows = [(f"holder-{n}", "weight", "hub", n + 1.0) for n in range(600)] + [
        ("hub", "weight", "leaf", 0.5)
    ]
    rows += [
        (model, "position", str(n), n + 1.0)
        for model in ("hub", "leaf")
        for n in range(5)
    ]
    entries_df = create_literal_df(
        spark, rows, "model_id string, kind string, symbol string, pos double"
    )
    return entries_df.withColumn("ts", F.timestamp_seconds(F.lit(0)))


def test_high_fan_in_holders_are_distributed_across_partitions(spark):
    weights, positions = (
        create_high_fan_in_positions(spark).where(F.col("kind") == kind)
        for kind in ("weight", "position")
    )
    result = portfolios.inherited_positions(
        weights, positions, portfolios.ModelRoles(weights, holders_per_lane=20)
    )
    partition_ids = (
        result.select(F.spark_partition_id().alias("task"))
        .toArrow()
        .to_pandas()["task"]
    )
    assert (
        len(partition_ids) == 601 * 5
        and partition_ids.value_counts(normalize=True).max() < 0.35
    )


@pytest.mark.parametrize("holders_per_lane", [20, portfolios.HOLDERS_PER_SALT])
def test_salting_does_not_change_portfolio_holdings(spark, holders_per_lane):
    df = portfolios.look_through(
        create_high_fan_in_positions(spark), 3, holders_per_lane=holders_per_lane
    )
    actual = (
        df.where("kind = 'position' AND model_id LIKE 'holder%'")
        .select("model_id", "symbol", "pos")
        .collect()
    )
    expected = [
        (f"holder-{n}", str(symbol), (n + 1) * (symbol + 1) * 1.5)
        for n in range(600)
        for symbol in range(5)
    ]
    assert sorted(actual) == sorted(expected)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_detects_hot_keys_from_precomputed_counts(spark, how):
    df = create_skewed_df(spark, 1).select("model_id", "ts")
    counts_df = df.groupBy("model_id").count().where("model_id != '7'")
    joined_df = Lookup(counts_df, rows_per_key="count").join(df, ["model_id"], how)
    assert_same_rows(joined_df, df.join(counts_df, "model_id", how))
    assert (
        collect_hot_key_rows(joined_df)["task"].value_counts(normalize=True) < 0.5
    ).all()


def test_updating_prices_does_not_rewrite_positions(spark, tmp_path):
    positions = create_skewed_df(spark, 1).select(*books.ENTRY_COLUMNS)
    BucketedPricingTables(spark, str(tmp_path), "repriced", 4).store(
        positions=positions, prices=create_skewed_df(spark, 1)
    )
    original_files = spark.table("repriced_positions").inputFiles()
    doubled_df = create_skewed_df(spark, 1).selectExpr("symbol", "ts", "2 * ret AS ret")
    pricing = BucketedPricingTables(spark, str(tmp_path), "repriced", 4).store(
        prices=doubled_df
    )
    expected = positions.selectExpr("model_id", "ts", "2 * pos * pos AS ret")
    assert_same_rows(
        pricing.model_returns(positions.select("model_id", "ts")), expected
    )
    assert (
        spark.table("repriced_positions").inputFiles() == original_files
        and len(original_files) == 4
    )


@pytest.mark.parametrize("pushed", [True, False])
def test_key_set_is_pushed_down_when_small_and_joined_when_large(
    spark, tmp_path, pushed
):
    create_literal_df(
        spark, zip("abc", [1, 2, 3]), "model_id string, value long"
    ).write.parquet(f"{tmp_path}/rows")
    keys = KeySet(
        create_literal_df(spark, zip("aac"), "model_id string"),
        "model_id",
        2 if pushed else 1,
    )
    filtered_df = keys.restrict(spark.read.parquet(f"{tmp_path}/rows"))
    assert sorted(filtered_df.collect()) == [("a", 1), ("c", 3)]
    assert ("PushedFilters: [In(model_id" in plan_text(filtered_df)) == pushed


def test_large_universe_is_applied_to_bar_scan_as_bloom_filter(spark, tmp_path):
    spark.range(100_000).selectExpr(
        "'S' || id AS symbol", "id AS epoch_s"
    ).write.parquet(f"{tmp_path}/bars")
    bars_df = spark.read.parquet(f"{tmp_path}/bars")
    universe_df = spark.range(MAX_PUSHDOWN_SYMBOLS + 1).selectExpr(
        "'S' || 3 * id AS symbol"
    )
    result = select_bars(bars_df, symbols=universe_df)
    assert re.search(
        r"Filter \(2\)\n.*Scan parquet +\(1\)[\s\S]*Condition : .*Subquery.*xxhash64",
        plan_text(result),
    )
    assert_same_rows(result.select("symbol"), universe_df)
    assert (
        bars_df.where(KeySet(universe_df, "symbol").may_have()).count()
        < MAX_PUSHDOWN_SYMBOLS + 1000
    )


def test_bloom_filter_prunes_symbol_partitions(spark, tmp_path):
    bars_df = spark.range(0, 2000, 1, 1).selectExpr(
        "'S' || id % 20 AS symbol", "id AS epoch_s"
    )
    bars_df.write.partitionBy("symbol").parquet(f"{tmp_path}/bars")
    universe_df = spark.range(18, MAX_PUSHDOWN_SYMBOLS + 100).selectExpr(
        "'S' || id AS symbol"
    )
    result = select_bars(spark.read.parquet(f"{tmp_path}/bars"), symbols=universe_df)
    assert re.search("PartitionFilters: .*Subquery", plan_text(result))
    assert result.count() == 200 <= count_scanned_rows(result) <= 300


@pytest.mark.parametrize("in_seconds", [False, True])
@pytest.mark.parametrize(
    "length, count",
    [(8 * DAY, 16), (57 * DAY, 7), (3 * HOUR, 16), (timedelta(0), 4), (DAY, 1)],
)
def test_jdbc_predicates_match_each_timestamp_exactly_once(
    spark, length, count, in_seconds
):
    # The session time zone has a DST transition on this date.
    start = utc("2024-03-10 04:05")
    hours = [
        start.replace(minute=0) + hour * HOUR
        for hour in range(-30, length // HOUR + 30)
    ]
    times = [
        hour + offset
        for hour in hours
        for offset in (-SECOND, -MICROSECOND, timedelta(0), MICROSECOND)
    ]
    df = create_literal_df(
        spark,
        [(ts,) for ts in [*times, utc("1960-01-01"), utc("2200-01-01"), None]],
        "t timestamp",
    )
    predicates = build_time_predicates(
        "unix_seconds(t)" if in_seconds else "t",
        start,
        start + length,
        count,
        in_seconds,
    )
    matches = df.select(
        F.array(*(F.expr(f"int(({predicate}) IS TRUE)") for predicate in predicates))
    ).collect()
    assert {sum(row[0]) for row in matches} == {1}
    assert (
        len(predicates) == count if length >= count * HOUR else len(predicates) < count
    )
    assert all(
        any(row[0][index] for row in matches) for index in range(len(predicates))
    )
