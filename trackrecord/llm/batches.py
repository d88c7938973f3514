"""Run vectorised functions over a DataFrame in Arrow batches of bounded size."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from trackrecord.llm.arrays import group_offsets, find_runs
from trackrecord.session import get_shuffle_partitions

# Intermediate arrays use tens of bytes per byte of text. This batch size keeps them close to CPU cache size.
BATCH_BYTES = 256 * 1024

# Per-row overhead added to the text size, which also bounds the number of rows in a batch.
ROW_BYTES = 64

# Size limit for the batches Spark sends to a task. The default is ten times larger, and both the JVM and Python
# hold a copy of each batch.
TRANSFER_BYTES = 6 * 1024 * 1024

_MAX_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

Batches = Iterable[pa.RecordBatch]


def map_partitions(
    df: DataFrame, func: Callable[[Batches], Iterable[Sequence]], schema_ddl: str
) -> DataFrame:
    """Apply ``func`` to each partition's batches. It must yield sequences of columns matching ``schema_ddl``."""
    schema = arrow_schema(schema_ddl)

    def process_partition(batches: Batches) -> Batches:
        _release_memory()
        yield from (
            pa.record_batch(list(columns), schema=schema) for columns in func(batches)
        )
        _release_memory()

    _set_arrow_batch_limit(df.sparkSession)
    return df.mapInArrow(process_partition, schema_ddl)


def map_texts(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Sequence],
    schema_ddl: str,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Apply ``func`` to batches of about ``batch_bytes`` of ``text``. It must return the columns of ``schema_ddl``."""
    return map_partitions(
        df, lambda batches: map(func, split_batches(batches, batch_bytes)), schema_ddl
    )


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table], Sequence],
    schema_ddl: str,
) -> DataFrame:
    """Apply ``func`` to each group. It must return the columns of ``schema_ddl``.

    The caller must keep groups small. They are compute-heavy for their size, so an explicit repartition stops
    Spark from coalescing them into a few tasks.
    """
    schema = arrow_schema(schema_ddl)
    groups = df.repartition(get_shuffle_partitions(df.sparkSession), *keys).groupBy(
        *keys
    )
    return groups.applyInArrow(
        lambda group: pa.table(list(func(group)), schema=schema), schema_ddl
    )


def arrow_schema(schema_ddl: str) -> pa.Schema:
    """Convert a Spark DDL schema string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(schema_ddl))


def split_batches(
    batches: Batches, batch_bytes: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches evenly on row boundaries so each has under ``batch_bytes`` of ``text``, excluding its last row."""
    for batch in batches:
        offsets = group_offsets(pc.binary_length(batch["text"]).to_numpy() + ROW_BYTES)
        num_slices = offsets[-1] // batch_bytes + 1
        for start, num_rows in zip(
            *find_runs(offsets[:-1] * num_slices // offsets[-1])
        ):
            yield batch.slice(start, num_rows)


def flat_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the strings' bytes and the byte length of each. Strings must not be null."""
    if not len(strings):
        return np.zeros(0, np.uint8), np.zeros(0, np.int64)
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
    return np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]], np.diff(
        offsets
    )


def to_list_array(values: np.ndarray | pa.Array, sizes: np.ndarray) -> pa.ListArray:
    """Convert a flat array to a list array with one list per group."""
    return pa.ListArray.from_arrays(group_offsets(sizes).astype(np.int32), values)


def _set_arrow_batch_limit(spark: SparkSession) -> None:
    """Set the Arrow batch size limit to ``TRANSFER_BYTES`` unless the session already configures one."""
    if spark.conf.get(_MAX_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_MAX_BATCH_BYTES_CONF, TRANSFER_BYTES)


def _release_memory() -> None:
    """Release unused allocator memory. Workers are reused across tasks and would otherwise stay at peak usage."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()
