"""Streaming jobs that monitor how regularly models submit. Retries and superseded rows are counted too."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trackrecord import schemas
from trackrecord.functions.numbers import finite_or_null
from trackrecord.functions.times import FIVE_MINUTES, Grid, shift_timestamp
from trackrecord.markets import CRYPTO
from trackrecord.operators.joins import KeySet
from trackrecord.operators.submissions import drop_null_key_submissions
from trackrecord.schemas import DOUBLE, LONG, STRING, TIMESTAMP, build_schema
from trackrecord.sources.scratch import materialize
from trackrecord.sources.store import TimePartitioning, Layout
from trackrecord.streaming.job import StreamJob

RATES_SCHEMA = build_schema(
    model_id=STRING,
    window_start=TIMESTAMP,
    submissions=LONG,
    late=LONG,
    mean_delay=DOUBLE,
    max_delay=DOUBLE,
)
SESSIONS_SCHEMA = build_schema(
    model_id=STRING, first_ts=TIMESTAMP, last_ts=TIMESTAMP, submissions=LONG
)
SESSION_SEGMENTS_SCHEMA = build_schema(
    start=TIMESTAMP, **{column.name: column.dataType for column in SESSIONS_SCHEMA}
)


class SubmissionRates(StreamJob):
    """Computes each model's submission counts and delay statistics over sliding windows."""

    inputs = (schemas.SUBMISSIONS_SCHEMA,)

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        length: str = "6 hours",
        slide: str = "3 hours",
        late_after: timedelta = FIVE_MINUTES,
    ):
        super().__init__(spark, folder)
        self.window = F.window("ts", length, slide)
        self.late_after = late_after
        self.rates = self.store(
            "rates",
            Layout(
                RATES_SCHEMA,
                TimePartitioning("window_start"),
                ("window_start", "model_id"),
            ),
        )

    def changes(self, *streams: DataFrame) -> DataFrame:
        delay = finite_or_null("delay")
        rates_df = (
            drop_null_key_submissions(streams[0])
            .groupBy("model_id", self.window)
            .agg(
                F.count("*").alias("submissions"),
                F.count_if(delay > self.late_after.total_seconds()).alias("late"),
                F.avg(delay).alias("mean_delay"),
                F.max(delay).alias("max_delay"),
            )
        )
        return rates_df.withColumn("window_start", F.col("window.start")).drop("window")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.rates.upsert(materialize(batch_df), ["model_id", "window_start"])

    def read(self) -> DataFrame:
        return self.rates.read()


class ActivitySessions(StreamJob):
    """Sessionizes each model's submissions, starting a new session after more than ``gap`` of inactivity.

    Spark's session windows only emit a session once it has closed. This job instead aggregates rows into segments:
    tumbling windows of length ``gap``, which cannot span two sessions. That also pre-aggregates a high-volume model's
    rows before the shuffle. The segments of each model in a micro-batch are then merged into sessions.
    """

    inputs = (schemas.SUBMISSIONS_SCHEMA,)

    def __init__(
        self, spark: SparkSession, folder: str, gap: timedelta = CRYPTO.inactive_after
    ):
        super().__init__(spark, folder)
        self.gap = gap
        self.stretches = self.store(
            "stretches",
            Layout(
                SESSION_SEGMENTS_SCHEMA,
                TimePartitioning("start"),
                ("model_id", "start"),
            ),
        )
        self.sessions = self.current("sessions", SESSIONS_SCHEMA)

    def changes(self, *streams: DataFrame) -> DataFrame:
        return (
            drop_null_key_submissions(streams[0])
            .groupBy(Grid(self.gap).floor("ts").alias("start"), "model_id")
            .agg(
                F.min("ts").alias("first_ts"),
                F.max("ts").alias("last_ts"),
                F.count("*").alias("submissions"),
            )
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_df = materialize(batch_df)
        self.stretches.upsert(batch_df, ["model_id", "start"])
        segments_df = KeySet(batch_df, "model_id").restrict(self.stretches.read())
        self.sessions.upsert(self._merged(segments_df), ["model_id"], batch_df)

    def read(self) -> DataFrame:
        """Read all sessions, flagging as ``lapsed`` those that ended more than ``gap`` before the latest submission."""
        sessions_df = self.sessions.read()
        (latest_micros,) = sessions_df.agg(F.unix_micros(F.max("last_ts"))).first()
        return sessions_df.withColumn(
            "lapsed",
            F.unix_micros(shift_timestamp("last_ts", self.gap)) < F.lit(latest_micros),
        )

    def _merged(self, segments_df: DataFrame) -> DataFrame:
        """Merge each model's segments into sessions where they overlap or are at most ``gap`` apart."""
        model_window = Window.partitionBy("model_id").orderBy("first_ts")
        previous_end = F.max("last_ts").over(
            model_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        sessionized_df = segments_df.withColumn(
            "resumed", F.col("first_ts") > shift_timestamp(previous_end, self.gap)
        )
        sessionized_df = sessionized_df.withColumn(
            "session", F.count_if("resumed").over(model_window)
        )
        sessions_df = sessionized_df.groupBy("model_id", "session").agg(
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
            F.sum("submissions").alias("submissions"),
        )
        return sessions_df.drop("session")
