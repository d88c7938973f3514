"""Carry stock targets forward across the trading sessions of an exchange day."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackrecord.functions.times import MINUTE, shift_timestamp, utc_hour
from trackrecord.operators.cuts import Cuts
from trackrecord.operators.keyed import get_latest_records
from trackrecord.operators.submissions import drop_null_key_submissions
from trackrecord.session import repartition_by_keys, estimate_partition_count

# Carry-forward rules as (UTC hour, offset): from the open to the lunch break, then to the afternoon session.
# Nothing is carried to the close, so holding overnight requires a separate submission.
SESSION_CARRIES = ((0, 150 * MINUTE), (2, 60 * MINUTE))

# Approximate memory footprint of a submission, including its payloads and copies, measured in plain rows.
ROWS_PER_SUBMISSION = 10


def carry_forward_snapshots(
    submissions: DataFrame,
    carry_rules: Sequence[tuple[int, timedelta]] = SESSION_CARRIES,
    count: int = 0,
) -> DataFrame:
    """Return snapshots and their carried-forward copies, each with its original timestamp as ``source_ts``.

    Rules apply in order. Each copies the rows in its hour, including earlier copies, forward by its offset,
    unless the model already has a row there. All rules and the deduplication share one shuffle: every
    submission is exploded to its candidate timestamps, and the highest-priority candidate for each is kept.

    If the submission ``count`` is given, the number of partitions that sort the candidates scales with it. If a sample
    shows skew on a single model and timestamp, the candidates are deduplicated map-side instead.
    """
    # Each rule applied lowers a candidate's priority, and later rules lower it more.
    targets = [(F.col("ts"), 0)]
    for index, (hour, offset) in enumerate(carry_rules):
        targets += [
            (
                F.when(utc_hour(ts) == hour, shift_timestamp(ts, offset)),
                priority - 2**index,
            )
            for ts, priority in targets
        ]
    target_array = F.array(
        *[
            F.struct(ts.alias("ts"), F.lit(priority).alias("priority"))
            for ts, priority in targets
        ]
    )
    other_cols = [name for name in submissions.columns if name != "ts"]
    candidates = drop_null_key_submissions(
        drop_null_key_submissions(submissions).select(
            *other_cols, F.col("ts").alias("source_ts"), F.inline(target_array)
        )
    )
    size = count * ROWS_PER_SUBMISSION
    if estimate_partition_count(
        submissions.sparkSession, size
    ) and not _has_skewed_snapshot(submissions, count):
        candidates = repartition_by_keys(candidates, size, "model_id", "ts")
    return get_latest_records(candidates, ["model_id", "ts"], ["priority", "seq"]).drop(
        "priority"
    )


def _has_skewed_snapshot(submissions: DataFrame, count: int) -> bool:
    versions = drop_null_key_submissions(submissions).select(
        F.xxhash64("model_id", "ts").alias("snapshot"), "ts"
    )
    return Cuts.sampled(versions, ["snapshot"], count=count).most > 0
