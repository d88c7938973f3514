"""Cleaning, filtering and flattening of submissions.

A submission is a model's complete target at one timestamp, not a delta: anything it omits is zero.
Whole submissions are therefore deduplicated and carried forward before being exploded into entries.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackrecord.functions.payloads import payload_entries
from trackrecord.functions.times import HOUR, timestamp_lit
from trackrecord.operators.joins import join_lookup
from trackrecord.operators.keyed import get_latest_records
from trackrecord.operators.timeline import with_lag_lead
from trackrecord.schemas import PAYLOAD_COLUMNS, POSITION, WEIGHT

EMPTY = "empty"

# Time span of a model's snapshots per window partition. Models may submit many times per second.
SUBMISSION_BUCKET = HOUR


def drop_null_key_submissions(submissions: DataFrame) -> DataFrame:
    """Drop submissions with a null ``model_id`` or ``ts``."""
    return submissions.filter(F.col("model_id").isNotNull() & F.col("ts").isNotNull())


def repartition_for_parsing(submissions: DataFrame) -> DataFrame:
    """Repartition submissions across all cores before parsing if they come from a few small files."""
    parallelism = submissions.sparkSession.sparkContext.defaultParallelism
    if (
        len(submissions.inputFiles()) < parallelism
        and submissions.rdd.getNumPartitions() < 2 * parallelism
    ):
        return submissions.repartition(parallelism, "seq")
    return submissions


def snapshots(submissions: DataFrame) -> DataFrame:
    """Deduplicate submissions by model and timestamp, keeping the latest arrival."""
    return get_latest_records(
        drop_null_key_submissions(submissions), ["model_id", "ts"]
    )


def get_latest_snapshots(submissions: DataFrame) -> DataFrame:
    """Return the latest snapshot for each model."""
    return get_latest_records(
        drop_null_key_submissions(submissions), ["model_id"], ["ts", "seq"]
    )


def parse_payloads(submissions: DataFrame) -> DataFrame:
    """Parse any payload columns that are still JSON strings into maps."""
    dtypes = dict(submissions.dtypes)
    unparsed_cols = [
        name for name in PAYLOAD_COLUMNS.values() if dtypes.get(name) == "string"
    ]
    return submissions.withColumns(
        {name: payload_entries(name) for name in unparsed_cols}
    )


def flatten(
    submissions: DataFrame, kinds: Sequence[str] = (POSITION, WEIGHT)
) -> DataFrame:
    """Explode raw or parsed payloads into one ``kind``, ``symbol`` and ``pos`` row per entry.

    Zeros are kept. A submission without entries produces one row of kind ``empty`` with a null ``pos``.
    """
    other_cols = [
        name for name in submissions.columns if name not in PAYLOAD_COLUMNS.values()
    ]
    parsed = parse_payloads(
        submissions.select(*other_cols, *[PAYLOAD_COLUMNS[kind] for kind in kinds])
    )
    entries = F.concat(*[F.map_entries(PAYLOAD_COLUMNS[kind]) for kind in kinds])
    with_entries = parsed.select(
        *other_cols,
        F.size(PAYLOAD_COLUMNS[kinds[0]]).alias("_leading"),
        entries.alias("_entries"),
    )
    exploded = with_entries.select(
        *other_cols,
        "_leading",
        F.posexplode_outer("_entries").alias("_index", "_entry"),
    )
    kind = F.when(F.col("_index") < F.col("_leading"), kinds[0]).when(
        F.col("_index").isNotNull(), kinds[-1]
    )
    return exploded.select(
        *other_cols,
        kind.otherwise(EMPTY).alias("kind"),
        F.coalesce("_entry.key", F.lit("")).alias("symbol"),
        F.col("_entry.value").alias("pos"),
    )


def explode_entries(submissions: DataFrame) -> DataFrame:
    """Return one ``kind``, ``symbol`` and ``pos`` row per non-zero position or weight."""
    return flatten(submissions).filter(F.col("pos") != 0)


def explode_positions(submissions: DataFrame) -> DataFrame:
    """Return one ``symbol`` and ``pos`` row per non-zero position."""
    return flatten(submissions, [POSITION]).filter(F.col("pos") != 0).drop("kind")


def explode_weights(submissions: DataFrame) -> DataFrame:
    """Return one ``child_id`` and ``weight`` row per non-zero weight."""
    weights = flatten(submissions, [WEIGHT]).filter(F.col("pos") != 0).drop("kind")
    return weights.withColumnsRenamed({"symbol": "child_id", "pos": "weight"})


def trades(parsed_snapshots: DataFrame) -> DataFrame:
    """Return the positions that changed since the model's previous snapshot, as ``pos`` and ``pos_diff``.

    A model is flat before its first snapshot, and a symbol omitted from a snapshot goes to 0.
    """

    def build_trade(_: Column, current: Column, previous: Column) -> Column:
        pos = F.coalesce(current, F.lit(0.0))
        return F.struct(
            pos.alias("pos"), (pos - F.coalesce(previous, F.lit(0.0))).alias("pos_diff")
        )

    targets = parsed_snapshots.select("model_id", "ts", "positions")
    with_previous = with_lag_lead(
        targets, ["model_id"], SUBMISSION_BUCKET, previous=["positions"]
    )
    changes = F.map_zip_with(
        "positions", F.coalesce("prev_positions", F.create_map()), build_trade
    )
    exploded = with_previous.select(
        "model_id", "ts", F.explode(changes).alias("symbol", "trade")
    )
    return exploded.select("model_id", "ts", "symbol", "trade.*").filter(
        F.col("pos_diff") != 0
    )


def universe(submissions: DataFrame) -> DataFrame:
    """Return the symbols that need prices: those with a non-zero position in any submission."""
    return (
        explode_positions(drop_null_key_submissions(submissions))
        .select("symbol")
        .distinct()
    )


def symbol_activity(submissions: DataFrame) -> DataFrame:
    """Return the ``universe``, with the timestamp of each symbol's latest non-zero position as ``last_ts``."""
    return (
        explode_positions(drop_null_key_submissions(submissions))
        .groupBy("symbol")
        .agg(F.max("ts").alias("last_ts"))
    )


def drop_zero_instruments(entries: DataFrame) -> DataFrame:
    """Drop the rows of symbols and children that are zero for all models at all timestamps."""
    nonzero_instruments = (
        entries.filter(F.col("pos") != 0).select("kind", "symbol").distinct()
    )
    return join_lookup(entries, nonzero_instruments, ["kind", "symbol"]).select(
        entries.columns
    )


def exclude_model_prefix(df: DataFrame, prefix: str) -> DataFrame:
    """Filter out rows whose ``model_id`` starts with ``prefix``."""
    return df.filter(~F.col("model_id").startswith(prefix))


def activity(submissions: DataFrame, effective: Column | str = "ts") -> DataFrame:
    """Return each model's earliest ``effective`` time as ``first_ts`` and latest submitted time as ``last_ts``."""
    by_model = drop_null_key_submissions(submissions).groupBy("model_id")
    return by_model.agg(
        F.min(effective).alias("first_ts"), F.max("ts").alias("last_ts")
    )


def active_models(model_activity: DataFrame, since: datetime) -> DataFrame:
    """Filter the output of ``activity`` to models with a submission at or after ``since``. Future timestamps count."""
    return model_activity.filter(F.col("last_ts") >= timestamp_lit(since))
