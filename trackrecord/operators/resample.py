"""Resampling of irregular submissions onto a regular grid, with backward as-of semantics but no join.

Each submission is assigned the range of grid slots during which it is the model's target. This keeps one
row per submission, however long it is held, until a caller needs a row per grid point.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackrecord.functions.numbers import floor_div
from trackrecord.functions.times import Grid, timestamp_lit, shift_timestamp
from trackrecord.operators.keyed import get_latest_records
from trackrecord.operators.submissions import (
    explode_positions,
    drop_null_key_submissions,
)
from trackrecord.operators.timeline import with_lag_lead
from trackrecord.session import get_shuffle_partitions

# A model's history is processed in chunks of this many grid points.
SLOTS_PER_CHUNK = 288


def held_spans(
    submissions: DataFrame,
    grid: Grid,
    through: datetime,
    *,
    since: datetime | None = None,
    effective: str = "ts",
    max_age: timedelta | None = None,
) -> DataFrame:
    """Return the submissions in effect at one or more grid points, with their ``first_slot`` and ``last_slot``.

    Each point from ``since`` to ``through``, inclusive, uses the model's submission with the latest ``effective``
    time at or before it, unless that is older than ``max_age``. Ties are broken by latest arrival.
    """
    eligible = drop_null_key_submissions(submissions).filter(
        F.col(effective) <= timestamp_lit(through)
    )
    # Deduplicate to at most one row per model and grid point, however often the model submits.
    latest = get_latest_records(
        eligible.withColumn("grid_ts", grid.ceil(effective)),
        ["model_id", "grid_ts"],
        [effective, "seq"],
    )
    with_next = with_lag_lead(
        latest,
        ["model_id"],
        SLOTS_PER_CHUNK * grid.step,
        following=["grid_ts"],
        time="grid_ts",
    )
    start = (
        F.col("grid_ts")
        if since is None
        else F.greatest("grid_ts", grid.ceil(timestamp_lit(since)))
    )
    end_bounds = [shift_timestamp("next_grid_ts", -grid.step), timestamp_lit(through)]
    if max_age is not None:
        end_bounds.append(shift_timestamp(effective, max_age))
    spans = with_next.select(
        *submissions.columns,
        grid.slot(start).alias("first_slot"),
        grid.slot(F.least(*end_bounds)).alias("last_slot"),
    )
    return spans.filter(F.col("first_slot") <= F.col("last_slot"))


def split_spans(spans: DataFrame, key: str = "model_id") -> DataFrame:
    """Split each ``key``'s spans into short chunks and repartition them across all tasks, ready to be exploded."""
    chunk_ids = F.sequence(
        floor_div("first_slot", SLOTS_PER_CHUNK),
        floor_div("last_slot", SLOTS_PER_CHUNK),
    )
    chunk_start = F.col("_piece") * SLOTS_PER_CHUNK
    bounds = {
        "first_slot": F.greatest("first_slot", chunk_start),
        "last_slot": F.least("last_slot", chunk_start + (SLOTS_PER_CHUNK - 1)),
    }
    chunks = (
        spans.withColumn("_piece", F.explode(chunk_ids))
        .withColumns(bounds)
        .drop("_piece")
    )
    return chunks.repartition(
        get_shuffle_partitions(spans.sparkSession), key, "first_slot"
    )


def explode_to_grid(spans: DataFrame, grid: Grid) -> DataFrame:
    """Explode each short span into one row per grid timestamp ``ts`` that it covers."""
    points = spans.withColumn("_slot", F.explode(F.sequence("first_slot", "last_slot")))
    return points.withColumn("ts", grid.time("_slot")).drop(
        "_slot", "first_slot", "last_slot"
    )


def span_length() -> Column:
    """Return the number of grid points in a span."""
    return F.col("last_slot") - F.col("first_slot") + 1


def resample_positions(
    submissions: DataFrame, grid: Grid, through: datetime
) -> DataFrame:
    """Return every model's non-zero positions at each grid timestamp, with the ``source_ts`` of their snapshot."""
    spans = held_spans(
        submissions.select("seq", "model_id", "ts", "positions"), grid, through
    )
    entries = explode_positions(split_spans(spans.withColumnRenamed("ts", "source_ts")))
    return explode_to_grid(entries, grid).select(
        "model_id", "ts", "symbol", "pos", "source_ts"
    )
