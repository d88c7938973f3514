"""Track each model's equity and drawdown from a stream of returns."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trackrecord.functions.times import DAYS, from_micros
from trackrecord.operators.equity import RETURN_BUCKET, with_equity
from trackrecord.operators.joins import Lookup
from trackrecord.operators.keyed import get_latest_records
from trackrecord.operators.submissions import drop_null_key_submissions
from trackrecord.operators.timeline import build_adaptive_buckets
from trackrecord.schemas import DOUBLE, LONG, STRING, TIMESTAMP, build_schema
from trackrecord.session import repartition_by_keys, get_shuffle_partitions
from trackrecord.sources.scratch import materialize, materialize_with_metrics
from trackrecord.sources.store import TimePartitioning, Layout
from trackrecord.streaming.job import StreamJob
from trackrecord.streaming.neighbours import get_latest_before

MODEL_RETURNS_SCHEMA = build_schema(model_id=STRING, ts=TIMESTAMP, ret=DOUBLE)
STATUS_SCHEMA = build_schema(
    model_id=STRING,
    periods=LONG,
    last_ts=TIMESTAMP,
    equity=DOUBLE,
    peak=DOUBLE,
    alert_ts=TIMESTAMP,
)
DAILY_STATUS_SCHEMA = build_schema(
    day=TIMESTAMP, **{column.name: column.dataType for column in STATUS_SCHEMA}
)

# A micro-batch's row count is unknown until it is aggregated by day, and a file has too many returns to sort in one task.
_AGGREGATION_TASKS_PER_CORE = 8


class DrawdownAlerts(StreamJob):
    """Tracks each model's equity, peak and ``alert_ts``, the first time its drawdown reached ``threshold``.

    Streaming state holds the distinct returns per model and day, and each micro-batch contains the days that changed.
    End-of-day status is persisted too, so a new or late return only requires recomputing from its own day onward.
    """

    inputs = (MODEL_RETURNS_SCHEMA,)

    def __init__(self, spark: SparkSession, folder: str, threshold: float = 0.05):
        super().__init__(spark, folder)
        self.threshold = threshold
        self.returns = self.store("returns", Layout(MODEL_RETURNS_SCHEMA))
        self.closes = self.store(
            "closes",
            Layout(DAILY_STATUS_SCHEMA, TimePartitioning("day"), ("model_id", "day")),
        )
        self.status = self.current("status", STATUS_SCHEMA)

    def changes(self, *streams: DataFrame) -> DataFrame:
        num_cores = self.spark.sparkContext.defaultParallelism
        keys = ["model_id", "day"]
        num_partitions = max(
            get_shuffle_partitions(self.spark), _AGGREGATION_TASKS_PER_CORE * num_cores
        )
        daily_groups = (
            drop_null_key_submissions(streams[0])
            .withColumn("day", DAYS.floor("ts"))
            .repartition(num_partitions, *keys)
            .groupBy(*keys)
        )
        return daily_groups.agg(F.collect_set(F.struct("ts", "ret")).alias("returns"))

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_df, earliest_day, return_count = materialize_with_metrics(
            batch_df, F.unix_micros(F.min("day")), F.sum(F.size("returns"))
        )
        if earliest_day is None:
            return
        exploded_df = repartition_by_keys(
            batch_df, return_count, "model_id", "day"
        ).select("model_id", "day", F.inline("returns"))
        returns_df = get_latest_records(
            exploded_df, ["model_id", "day", "ts"], ["ret"]
        ).drop("day")
        self.returns.upsert(
            materialize(returns_df), ["model_id", "ts"], size=return_count
        )

        start_days = Lookup(
            batch_df.groupBy("model_id").agg(F.min("day").alias("bound"))
        )
        earliest_day = from_micros(earliest_day)
        pending_df = (
            start_days.join(self.returns.read_range(earliest_day), ["model_id"])
            .filter("ts >= bound")
            .drop("bound")
        )
        closes_df = materialize(
            self._daily_closes(
                pending_df,
                get_latest_before(self.closes, "model_id", start_days, earliest_day),
            )
        )
        self.closes.upsert(closes_df, ["model_id", "day"])
        self.status.upsert(
            get_latest_records(
                closes_df.select(STATUS_SCHEMA.names), ["model_id"], ["last_ts"]
            ),
            ["model_id"],
            batch_df,
        )

    def read(self) -> DataFrame:
        return self.status.read()

    def _daily_closes(self, returns_df: DataFrame, opening_df: DataFrame) -> DataFrame:
        """Compute each model's end-of-day status from ``returns_df``, starting from its status in ``opening_df``."""
        equity_df = with_equity(
            returns_df,
            opening_df,
            build_adaptive_buckets(returns_df, ["model_id"], RETURN_BUCKET),
        )
        daily_df = equity_df.groupBy("model_id", DAYS.floor("ts").alias("day")).agg(
            F.count("*").alias("rows"),
            F.max("ts").alias("last_ts"),
            F.max_by("equity", "ts").alias("equity"),
            F.max("peak").alias("peak"),
            F.min(F.when(F.col("drawdown") >= self.threshold, F.col("ts"))).alias(
                "breach_ts"
            ),
        )
        cumulative_window = Window.partitionBy("model_id").orderBy("day")
        return daily_df.join(
            opening_df.select("model_id", "periods", "alert_ts"), "model_id", "left"
        ).select(
            "day",
            "model_id",
            (
                F.coalesce("periods", F.lit(0)) + F.sum("rows").over(cumulative_window)
            ).alias("periods"),
            "last_ts",
            "equity",
            "peak",
            F.least("alert_ts", F.min("breach_ts").over(cumulative_window)).alias(
                "alert_ts"
            ),
        )
