"""Parallel JDBC reads, partitioned by time range with one connection per partition."""

from collections.abc import Mapping
from datetime import datetime
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession

from trackrecord.functions.times import HOUR, ceil_epoch_seconds, floor_time

# Maximum number of connections per read, unless overridden by the ``numPartitions`` option.
MAX_CONNECTIONS = 16

# Databases that quote identifiers with backticks instead of double quotes.
_BACKTICK_URL_PREFIXES = (
    "jdbc:mysql:",
    "jdbc:mariadb:",
    "jdbc:bigquery:",
    "jdbc:hive2:",
)


def read_jdbc_partitioned(
    spark: SparkSession,
    url: str,
    options: Mapping[str, str],
    column: str,
    span: tuple[datetime, datetime] | None,
    is_epoch_seconds: bool,
) -> DataFrame:
    """Read the whole table, partitioned over the time range ``span`` that covers most rows of interest.

    Filters are still pushed down to the database. If there is no span, or ``options`` sets a ``partitionColumn``,
    Spark partitions the read using only the options.
    """
    normalized_options = {key.lower(): value for key, value in options.items()}
    table = normalized_options.get("dbtable") or (
        "query" in normalized_options
        and f"({normalized_options['query']}) source_query"
    )
    if span is None or "partitioncolumn" in normalized_options or not table:
        return spark.read.format("jdbc").options(**options).option("url", url).load()
    quote = "`" if url.startswith(_BACKTICK_URL_PREFIXES) else '"'
    quoted_column = quote + column.replace(quote, 2 * quote) + quote
    predicates = build_time_predicates(
        quoted_column,
        *span,
        int(normalized_options.get("numpartitions", MAX_CONNECTIONS)),
        is_epoch_seconds,
    )
    properties = {
        key: value
        for key, value in options.items()
        if key.lower() not in ("dbtable", "query")
    }
    return spark.read.jdbc(url, table, predicates=predicates, properties=properties)


def build_time_predicates(
    column: str,
    start: datetime,
    end: datetime,
    max_partitions: int,
    is_epoch_seconds: bool = False,
) -> list[str]:
    """Build up to ``max_partitions`` SQL predicates on a timestamp or epoch seconds. Each row matches exactly one.

    The first predicate also covers earlier and null times, and the last covers all later times. Boundaries are
    aligned to whole hours, so they stay ordered regardless of the time zone in which the database interprets them.
    """
    boundary_times = sorted(
        {
            floor_time(start + (end - start) * index / max_partitions, HOUR)
            for index in range(1, max_partitions)
        }
    )
    boundaries = [
        (
            ceil_epoch_seconds(time)
            if is_epoch_seconds
            else f"TIMESTAMP '{time:%Y-%m-%d %H:%M:%S}'"
        )
        for time in boundary_times
    ]
    if not boundaries:
        return ["1 = 1"]
    bounded_predicates = [
        f"{column} >= {lower} AND {column} < {upper}"
        for lower, upper in pairwise(boundaries)
    ]
    return [
        f"({column} < {boundaries[0]} OR {column} IS NULL)",
        *bounded_predicates,
        f"{column} >= {boundaries[-1]}",
    ]
