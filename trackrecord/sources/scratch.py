"""Materialize intermediate results in the cluster's shared folder so that they survive executor loss."""

import json
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_STEPS_PER_TABLE = 3


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named in ``spark.checkpoint.dir``.

    Only a local session, whose executors share one disk, may leave it unset and get a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
            )
        folder = tempfile.mkdtemp(prefix="trackrecord-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a new, unique path in the shared folder."""
    return f"{get_shared_folder(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def get_parquet_codec(spark: SparkSession) -> str:
    """Return the session's Parquet codec, defaulting to zstd, which suits long repeats in positions and payloads."""
    return spark.conf.get("spark.sql.parquet.compression.codec", "zstd")


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup after each query, unless the session configures it explicitly.

    Without it, shuffle files are only removed on garbage collection and can accumulate across runs.
    """
    was_unset = spark.conf.get(SHUFFLE_CLEANUP_SETTING, None) is None
    if was_unset:
        spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        if was_unset:
            spark.conf.unset(SHUFFLE_CLEANUP_SETTING)


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows``, truncating the lineage. Use this for results that are read more than once."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize_with_metrics(rows: DataFrame, *metrics: Column) -> tuple:
    """Return the materialized DataFrame followed by the values of ``metrics``, aggregated in the same pass."""
    observed_df = rows.observe(
        "measures", *(metric.alias(f"m{i}") for i, metric in enumerate(metrics))
    )
    materialized_df = materialize(observed_df)
    # Read from the executed plan. An Observation would make the session unserializable, which breaks MLlib models.
    metric_values = json.loads(
        observed_df._jdf.queryExecution().observedMetrics().apply("measures").json()
    )
    return materialized_df, *metric_values.values()


def materialize_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Return the materialized DataFrame and its row count."""
    return materialize_with_metrics(rows, F.count("*"))


def materialize_step(rows: DataFrame, step: int) -> DataFrame:
    """Materialize the state of an iterative self-join.

    A checkpoint inherits its plan's size estimate, which a self-join squares on every iteration until
    query planning stalls. Periodically writing to Parquet resets the estimate to the actual size.
    """
    return (
        materialize(rows)
        if (step + 1) % _STEPS_PER_TABLE
        else materialize_as_parquet(rows)
    )


def materialize_as_parquet(rows: DataFrame, folder: str | None = None) -> DataFrame:
    """Materialize ``rows`` as Parquet, which is more compact than a checkpoint and supports column pruning."""
    folder = folder or new_scratch_path(rows.sparkSession, "table")
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)
