"""End-to-end CLI tests, from raw input files to reports on the resulting stores."""

import pytest

from tests.support import (
    create_crypto_bars_df,
    collect_series_by_key,
    create_submissions_df,
    utc,
)
from tests.test_crypto_job import BARS, CLOCK, EXPECTED_RETURNS, SUBMISSIONS
from trackrecord.cli import main
from trackrecord.markets import CRYPTO
from trackrecord.operators.submissions import parse_payloads, snapshots
from trackrecord.sources.store import return_store

pytestmark = pytest.mark.usefixtures("overlapping")

INPUT_ARGS = (
    f"--kind json --submissions ./submissions --bars ./bars --clock {CLOCK.isoformat()}"
)
STORE_ARGS = "--positions ./crypto_position_store.parquet --returns ./crypto_return_store.parquet"


def make_cli_runner(spark, tmp_path):
    """Write raw inputs to ``tmp_path`` and return a CLI runner that expands ``./`` to that directory."""
    create_submissions_df(spark, SUBMISSIONS).write.json(str(tmp_path / "submissions"))
    create_crypto_bars_df(spark, BARS).write.json(str(tmp_path / "bars"))
    return lambda command: main(command.replace("./", f"{tmp_path}/").split(), spark)


def test_run_compact_and_query(spark, tmp_path):
    run_cli = make_cli_runner(spark, tmp_path)
    run_cli(f"run crypto {INPUT_ARGS} {STORE_ARGS}")
    run_cli("compact crypto position_store ./crypto_position_store.parquet")
    run_cli(
        "query model_positions ./ --model-id b --start 2024-01-10T00:00 --end 2024-01-10T00:05 --output ./panel"
    )
    panel_df = spark.read.parquet(str(tmp_path / "panel"))
    assert collect_series_by_key(panel_df, "symbol", "pos") == {
        "BTC": [0, 0.5],
        "ETH": [0, 0.5],
    }


def test_refresh_and_drawdown_alerts_include_adopted_history(spark, tmp_path):
    run_cli = make_cli_runner(spark, tmp_path)
    history_df = spark.sql(
        "SELECT 'retired' AS model_id, timestamp_seconds(0) AS ts, -0.5D AS ret"
    )
    history_df.write.parquet(str(tmp_path / "history"))
    run_cli("adopt crypto return_store ./crypto_return_store.parquet ./history")
    run_cli(f"refresh crypto {INPUT_ARGS} {STORE_ARGS} --folder ./stream")
    returns_df = return_store(
        spark, str(tmp_path / "crypto_return_store.parquet"), CRYPTO
    ).read()
    assert collect_series_by_key(returns_df, "model_id", "ret") == EXPECTED_RETURNS | {
        "retired": [-0.5]
    }

    run_cli("query stream_drawdown_alerts ./ --output ./alerts")
    periods_df = spark.read.parquet(str(tmp_path / "alerts")).select(
        "model_id", "periods"
    )
    assert dict(periods_df.collect()) == {"a": 3, "b": 3, "pf": 3, "retired": 1}


def test_obsolete_lists_only_directories_older_than_last_two_versions(
    spark, tmp_path, capsys
):
    store = return_store(spark, str(tmp_path / "returns"), CRYPTO)
    for _ in range(3):
        store.overwrite(
            spark.sql(
                "SELECT 'a' AS model_id, timestamp_seconds(0) AS ts, 0D AS ret, NULL AS run_ts"
            )
        )
    main(["obsolete", "crypto", "return_store", str(tmp_path / "returns")], spark)
    [obsolete_dir] = capsys.readouterr().out.splitlines()
    assert "/returns/data/1-" in obsolete_dir


def test_query_rejects_unsupported_parameter(spark, tmp_path):
    run_cli = make_cli_runner(spark, tmp_path)
    with pytest.raises(SystemExit, match="list_models takes no model_id"):
        run_cli("query list_models ./ --model-id a")


def test_builds_views_and_panels_from_inputs_with_upstream_schemas(spark, tmp_path):
    run_cli = make_cli_runner(spark, tmp_path)
    parsed_df = parse_payloads(snapshots(create_submissions_df(spark, SUBMISSIONS)))
    parsed_df.write.parquet(str(tmp_path / "crypto_submissions.parquet"))
    parsed_df.drop("seq").withColumnRenamed("ts", "timestamp").write.parquet(
        str(tmp_path / "maps")
    )
    bars_df = create_crypto_bars_df(spark, BARS).selectExpr(
        "cl", "'unused' AS note", "epoch_s AS timestamp", "symbol"
    )
    bars_df.write.csv(str(tmp_path / "closes"), header=True)
    for _ in range(2):
        run_cli(
            f"run crypto {STORE_ARGS} --clock {CLOCK.isoformat()} --views upstream"
            " --submissions ./maps --submissions-column ts=timestamp --submissions-absent seq"
            " --bars ./closes --bars-kind csv --bars-option header=true --bars-column epoch_s=timestamp"
            " --bars-absent seq op hi lo volume"
        )
    assert (
        collect_series_by_key(
            spark.sql("SELECT * FROM upstream_returns"), "model_id", "ret"
        )
        == EXPECTED_RETURNS
    )
    run_cli(
        "dashboard crypto symbol_volumes ./ --start 2024-01-10T00:10 --output ./panel"
    )
    panel_df = spark.read.parquet(str(tmp_path / "panel"))
    assert collect_series_by_key(panel_df, "symbol", "cum_vol") == {
        "BTC": [1, 1],
        "ETH": [0.5, 0.5],
    }


def test_restate_thin_and_statement_commands(spark, tmp_path, capsys):
    run_cli = make_cli_runner(spark, tmp_path)
    submissions_df = create_submissions_df(spark, SUBMISSIONS)
    for name, batch_df in {
        "early": submissions_df.filter("seq != 3"),
        "late": submissions_df.filter("seq = 3"),
    }.items():
        batch_df.write.json(str(tmp_path / name))
        run_cli(
            f"restate crypto {INPUT_ARGS} {STORE_ARGS} --submissions ./{name} --folder ./loads --output ./after-{name}"
        )
    recomputed_df = spark.read.parquet(str(tmp_path / "after-late"))
    assert sorted(recomputed_df.select("model_id", "reason").distinct().collect()) == [
        ("a", "series"),
        ("a", "submitted"),
        ("pf", "portfolio"),
    ]
    run_cli("view crypto return_store ./crypto_return_store.parquet desk_returns")
    run_cli("thin crypto return_store ./crypto_return_store.parquet --clock 2024-02-01")
    assert "rows_before=9, rows_after=3" in capsys.readouterr().out
    run_cli("statement crypto returns desk")
    cumulative_returns_df = spark.sql(
        capsys.readouterr().out, {"start": utc("2024-01-01"), "end": CLOCK}
    )
    assert collect_series_by_key(cumulative_returns_df, "model_id", "cum_ret") == {
        "a": [1.11375],
        "b": [0.91875],
        "pf": [1.02375],
    }
