"""Tests for reading each source kind and resolving the shared folder."""

from types import SimpleNamespace

import pytest

from tests.support import (
    assert_same_rows,
    create_crypto_bars_df,
    create_submissions_df,
    utc,
)
from trackrecord import schemas
from trackrecord.operators.submissions import flatten
from trackrecord.sources import scratch
from trackrecord.sources.inputs import (
    FILE_KINDS,
    BarSource,
    Source,
    scan_bar_sources,
    scan_submissions,
)

pytestmark = pytest.mark.usefixtures("overlapping")

SUBMISSIONS = [
    ("a", "2024-01-01 23:59:59", {"X": 1}),
    ("a", "2024-01-02", {"X": 2}),
    ("b", "2030-01-01", {"X": 3}),
]


@pytest.mark.parametrize("kind", FILE_KINDS)
def test_scan_submissions_applies_inclusive_lower_bound(spark, tmp_path, kind):
    df = create_submissions_df(spark, SUBMISSIONS)
    df.write.format(kind).save(str(tmp_path / "rows"))
    scanned_df = scan_submissions(
        spark, Source(str(tmp_path / "rows"), kind), utc("2024-01-02")
    )
    assert_same_rows(scanned_df, df.filter("seq > 1"))


def test_missing_payload_column_reads_as_null(spark, tmp_path):
    df = create_submissions_df(spark, SUBMISSIONS)
    df.drop("weights").write.parquet(str(tmp_path / "rows"))
    df.drop("weights").createOrReplaceTempView("without_weights")
    for source in Source(str(tmp_path / "rows")), Source("without_weights", "table"):
        assert_same_rows(scan_submissions(spark, source), df)


def test_source_applies_column_mapping(spark, tmp_path):
    df = create_submissions_df(spark, SUBMISSIONS)
    column_mapping = {"seq": "id", "ts": "timestamp"}
    df.withColumnsRenamed(column_mapping).write.partitionBy("model_id").parquet(
        str(tmp_path / "rows")
    )
    assert_same_rows(
        scan_submissions(spark, Source(str(tmp_path / "rows"), columns=column_mapping)),
        df,
    )


def test_unknown_source_kind_is_named_in_error():
    with pytest.raises(ValueError, match="'ticker-tape'"):
        Source("somewhere", "ticker-tape")


def test_symbol_filter_and_time_bound_apply_per_bar_source(spark, tmp_path):
    bars_df = create_crypto_bars_df(
        spark,
        [
            ("it's", "2024-01-01", 1.0),
            ("it's", "2024-01-02", 1.0),
            ("B", "2024-01-03", 1.0),
        ],
    )
    bars_df.write.parquet(str(tmp_path / "bars"))
    source_args = Source(str(tmp_path / "bars")), schemas.CRYPTO_BARS_SCHEMA
    sources = [
        BarSource(*source_args),
        BarSource(*source_args, symbols=["it's"], ignore_time_bound=True),
        BarSource(*source_args, symbols=bars_df.filter("seq = 3")),
        BarSource(*source_args, symbols=[]),
    ]
    scans = scan_bar_sources(spark, sources, utc("2024-01-02"))
    assert [sorted(row.seq for row in scan.collect()) for scan in scans] == [
        [2, 3],
        [1, 2],
        [3],
        [],
    ]


def test_scratch_path_is_under_shared_folder(spark):
    assert scratch.new_scratch_path(spark, "test").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_cluster_without_shared_folder_raises():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(cluster_session)


@pytest.mark.parametrize("keep_maps", [False, True])
def test_map_and_json_payloads_flatten_to_same_rows(spark, tmp_path, keep_maps):
    json_df = create_submissions_df(spark, SUBMISSIONS)
    view_name = f"map_payloads_{keep_maps}"
    map_exprs = (
        "map('X', double(seq), 'Y', double('NaN'), 'Z', NULL) AS positions",
        "CAST(NULL AS map<string, int>) weights",
    )
    map_df = json_df.selectExpr("seq", "model_id", "ts", "delay", *map_exprs)
    map_df.write.parquet(str(tmp_path / "rows"))
    map_df.createOrReplaceTempView(view_name)
    for source in Source(str(tmp_path / "rows")), Source(view_name, "table"):
        assert_same_rows(
            flatten(
                source.read(spark, schemas.SUBMISSIONS_SCHEMA, keep_maps=keep_maps)
            ),
            flatten(json_df),
        )
