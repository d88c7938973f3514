"""Spark session configuration for these jobs, plus general session helpers. The library works with any session."""

import math
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # Let Spark clean up unreferenced checkpoints, since jobs can run for weeks.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A run has more stages than the default codegen cache holds, so every run would recompile all of them.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Per-session class loaders would make a local session compile each stage twice.
    "spark.sql.artifact.isolation.enabled": "false",
    # Capturing the Python call site of every expression dominates the time spent building a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Applied only when not already set by the cluster or the caller.
DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Let stages that differ only by ID, such as loop iterations, share compiled code.
    "spark.sql.codegen.useIdInClassName": "false",
    # Stores compress to about one byte per row, so file size is a poor estimate of memory use. Broadcast
    # joins based on runtime statistics only, and read files in small partitions.
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "32m",
    "spark.sql.files.maxPartitionBytes": "32m",
    "spark.sql.files.openCostInBytes": "128k",
    # Unlike the default INT96, this type has statistics, so timestamp filters can skip row groups and pages.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Streams accept arbitrarily late data, so their state is unbounded. Keep it off-heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Approximate maximum number of narrow rows that a single task should sort or aggregate.
HELD_ROWS = 500_000


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. ``master`` defaults to the value passed to ``spark-submit``."""
    settings = {**STARTUP_SETTINGS, **(settings or {})}
    builder = SparkSession.builder.appName("trackrecord").config(map=settings)
    spark = (builder.master(master) if master else builder).getOrCreate()
    spark_conf = spark.sparkContext.getConf()
    for key, value in DEFAULT_SETTINGS.items():
        if key not in settings and not spark_conf.contains(key):
            spark.conf.set(key, value)
    return spark


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions.

    Steps that fan out rows repartition to this number explicitly. Otherwise Spark would coalesce
    their small input into a few tasks, which would then have to produce the entire output.
    """
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_partition_count(spark: SparkSession, size: int) -> int:
    """Return the partitions needed for ``size`` rows at ``HELD_ROWS`` each, or 0 if default parallelism is enough."""
    num_partitions = math.ceil(size / HELD_ROWS)
    return (
        num_partitions if num_partitions > spark.sparkContext.defaultParallelism else 0
    )


def repartition_by_keys(rows: DataFrame, size: int, *keys: str) -> DataFrame:
    """Hash-partition by ``keys`` for a sort, join or aggregation of about ``size`` rows in total.

    Spark sizes shuffle partitions by compressed bytes and never exceeds the configured count. These rows are many
    times larger in memory, so memory per task would grow with the table. Small inputs are returned unchanged.
    """
    num_partitions = estimate_partition_count(rows.sparkSession, size)
    return rows.repartition(num_partitions, *keys) if num_partitions else rows


def repartition_by_range(rows: DataFrame, size: int, *order: str) -> DataFrame:
    """Range-partition by ``order``, with enough partitions to sort about ``size`` rows in total."""
    num_partitions = estimate_partition_count(rows.sparkSession, size)
    return (
        rows.repartitionByRange(num_partitions, *order)
        if num_partitions
        else rows.repartitionByRange(*order)
    )


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently, overlapping their planning and straggler tasks, and return their results.

    If a step fails, the others still finish before its error is raised.
    """
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]


def create_literal_df(
    spark: SparkSession, rows: Iterable[tuple], columns: StructType | str
) -> DataFrame:
    """Create a small DataFrame as a local relation. Unlike one built from a plain list, it needs no Python worker."""
    schema = StructType.fromDDL(columns) if isinstance(columns, str) else columns
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
