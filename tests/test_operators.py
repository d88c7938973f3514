"""Test that skew-resistant operators match their naive, single-task equivalents."""

from collections import Counter
from itertools import combinations, groupby

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.awkward import EDGE_CASE_NAMES
from tests.support import (
    assert_same_rows,
    create_crypto_bars_df,
    from_pandas,
    to_pandas,
)
from trackrecord.functions.times import DAY, HOUR, MINUTE
from trackrecord.operators import baskets, joins, keyed, timeline
from trackrecord.operators.bars import deduplicate_bars, drop_incomplete_bars
from trackrecord.operators.equity import with_equity

pytestmark = pytest.mark.usefixtures("overlapping")

BUCKET_WIDTHS = [MINUTE, 5 * HOUR, 1000 * DAY]


@pytest.fixture(scope="module")
def rows(spark):
    """Return a DataFrame with a hot key, a sparse key and a single-row key, before and after the Unix epoch."""
    rng = np.random.default_rng(1)
    minutes = {
        "busy": rng.choice(9000, 900, replace=False),
        "sparse": rng.choice(9000, 9, replace=False),
        "one": [5],
    }
    pdf = pd.DataFrame(
        [(key, minute) for key in minutes for minute in minutes[key]],
        columns=["model_id", "ts"],
    )
    pdf["ts"] = pd.to_datetime(pdf["ts"] - 4000, unit="m")
    pdf["ret"] = rng.choice(
        [0.0, 0.01, 0.02, -0.03, -2.0], len(pdf), p=[0.2, 0.3, 0.3, 0.19, 0.01]
    )
    pdf["note"] = rng.choice([None, "x", "y"], len(pdf))
    return from_pandas(spark, pdf)


def history():
    return Window.partitionBy("model_id").orderBy("ts")


@pytest.mark.parametrize("bucket", BUCKET_WIDTHS)
def test_lag_lead_matches_window(rows, bucket):
    assert_same_rows(
        timeline.with_lag_lead(
            rows, ["model_id"], bucket, previous=["note"], following=["note", "ts"]
        ),
        rows.withColumns(
            {
                "prev_note": F.lag("note").over(history()),
                "next_note": F.lead("note").over(history()),
                "next_ts": F.lead("ts").over(history()),
            }
        ),
    )


@pytest.mark.parametrize("bucket", BUCKET_WIDTHS)
def test_running_totals(rows, bucket):
    duplicated_df = rows.union(rows)
    factor = 1 + F.col("ret")
    following_window = history().rowsBetween(1, Window.unboundedFollowing)
    assert_same_rows(
        timeline.with_running_sum(duplicated_df, ["model_id"], bucket, "total", factor),
        duplicated_df.withColumn("total", F.sum(factor).over(history())),
    )
    assert_same_rows(
        timeline.with_running_product(rows, ["model_id"], bucket, "total", factor),
        rows.withColumn("total", F.product(factor).over(history())),
    )
    assert_same_rows(
        timeline.with_suffix_product(rows, ["model_id"], bucket, "total", factor),
        rows.withColumn(
            "total", F.coalesce(F.product(factor).over(following_window), F.lit(1.0))
        ),
    )


@pytest.mark.parametrize("bucket", BUCKET_WIDTHS)
def test_find_state_runs(rows, bucket):
    expected = []
    for model, series in to_pandas(rows).sort_values("ts").groupby("model_id"):
        runs = [
            list(run)
            for _, run in groupby(series.itertuples(), lambda row: row.ret >= 0)
        ]
        for run, next_start_ts in zip(runs, [*(run[0].ts for run in runs[1:]), pd.NaT]):
            peak = max(row.ret for row in run)
            expected.append(
                (
                    model,
                    run[0].ret >= 0,
                    run[0].ts,
                    run[-1].ts,
                    next_start_ts,
                    len(run),
                    peak,
                )
            )
    actual = to_pandas(
        timeline.find_state_runs(
            rows, ["model_id"], bucket, F.col("ret") >= 0, F.col("ret")
        )
    )
    assert (
        list(
            actual.sort_values(["model_id", "start_ts"]).itertuples(
                index=False, name=None
            )
        )
        == expected
    )


@pytest.mark.parametrize("bucket", BUCKET_WIDTHS)
def test_range_join_and_partial_sums(rows, bucket):
    ranges_df = rows.select(
        "model_id",
        F.col("ts").alias("from_ts"),
        F.lead("ts", 3).over(history()).alias("until_ts"),
    )
    matched_df = ranges_df.join(rows, "model_id").where(
        "ts >= from_ts AND ts < until_ts"
    )
    assert_same_rows(
        timeline.range_join(ranges_df, rows, ["model_id"], bucket), matched_df
    )
    partial_sums_df = timeline.range_partial_sums(
        ranges_df, rows, ["model_id"], bucket, "ret"
    )
    assert_same_rows(
        partial_sums_df.groupBy(ranges_df.columns).agg(
            F.sum("events").alias("events"), F.sum("ret")
        ),
        matched_df.groupBy(ranges_df.columns).agg(
            F.count("*").alias("events"), F.sum("ret")
        ),
    )


def test_equity_handles_sign_changes(rows):
    curve_df = rows.withColumn("equity", F.product(1 + F.col("ret")).over(history()))
    curve_df = curve_df.withColumn(
        "peak", F.greatest(F.max("equity").over(history()), F.lit(1.0))
    )
    assert_same_rows(
        with_equity(rows),
        curve_df.withColumn("drawdown", 1 - F.col("equity") / F.col("peak")),
    )


def test_get_latest_records_preserves_nulls(spark):
    df = spark.createDataFrame(
        [("k", 2, None), ("k", 1, 5.0), ("k", 2, None)],
        "key string, seq int, cl double",
    )
    assert keyed.get_latest_records(df, ["key"]).collect() == [("k", 2, None)]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("broadcast_bytes", [0, joins.BROADCAST_BYTES])
def test_join_lookup_below_and_above_broadcast_threshold(
    rows, monkeypatch, how, broadcast_bytes
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    monkeypatch.setattr(joins, "BUSY_KEYS", 3)
    lookup_df = rows.where("note = 'x'").groupBy("model_id", "note").count()
    join_keys = ["model_id", "note"]
    assert_same_rows(
        joins.join_lookup(rows, lookup_df, join_keys, how),
        rows.join(lookup_df, join_keys, how),
    )


@pytest.mark.parametrize("rows_per_task", [100, joins.ROWS_PER_TASK])
def test_salted_join(rows, monkeypatch, rows_per_task):
    monkeypatch.setattr(joins, "ROWS_PER_TASK", rows_per_task)
    notes_df = rows.select("model_id", F.col("note").alias("other")).distinct()
    assert_same_rows(
        joins.salted_join(rows, notes_df, ["model_id"]), rows.join(notes_df, "model_id")
    )


def test_rank_across_range_partitions(spark, rows):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rows = session.createDataFrame(rows.toArrow())
    order_by = [F.desc("ret"), "ts"]
    window = Window.partitionBy("model_id")
    assert_same_rows(
        keyed.with_rank(rows, ["model_id"], order_by),
        rows.withColumns(
            {
                "group_size": F.count("*").over(window),
                "rank": F.row_number().over(window.orderBy(*order_by)).cast("long") - 1,
            }
        ),
    )


def test_frequent_pairs_counts_are_exact_for_large_baskets(spark, monkeypatch):
    for name, size in {"NARROW": 6, "TILE_SYMBOLS": 10, "TILE_BASKETS": 20}.items():
        monkeypatch.setattr(baskets, name, size)
    rng = np.random.default_rng(0)
    symbols = [*EDGE_CASE_NAMES, *map(str, range(25))]
    itemsets = [
        rng.choice(symbols, rng.choice([1, 2, 6, 7, 30]), replace=False).tolist()
        for _ in range(150)
    ]
    itemsets += [["1", "2"]] * 30 + [["1", "rare"]]
    items_pdf = pd.DataFrame(
        {"basket": range(len(itemsets)), "symbol": itemsets}
    ).explode("symbol")
    pair_counts = Counter(
        pair for basket in itemsets for pair in combinations(sorted(basket), 2)
    )
    expected = sorted(
        (*pair, count) for pair, count in pair_counts.items() if count >= 27
    )
    assert 0 < len(expected) < len(pair_counts) - 1
    assert (
        sorted(baskets.frequent_pairs(from_pandas(spark, items_pdf), 27).collect())
        == expected
    )


def test_drop_incomplete_bars_accepts_column_subset(spark):
    df = deduplicate_bars(
        create_crypto_bars_df(
            spark, [("A", "2024-01-01", 1.0), ("B", "2024-01-01", float("nan"))]
        )
    )
    assert [row.symbol for row in drop_incomplete_bars(df).collect()] == ["A"]
    assert drop_incomplete_bars(df, ["op", "volume"]).count() == 2
