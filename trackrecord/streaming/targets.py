"""Streaming jobs that track each model's target positions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackrecord import schemas
from trackrecord.operators.submissions import (
    get_latest_snapshots,
    flatten,
    parse_payloads,
    snapshots,
    trades,
)
from trackrecord.plans.ingest import merge_latest
from trackrecord.schemas import (
    DOUBLE,
    ENTRIES_TYPE,
    LONG,
    PAYLOAD_COLUMNS,
    STRING,
    TIMESTAMP,
    build_schema,
)
from trackrecord.sources.scratch import materialize
from trackrecord.sources.store import Layout
from trackrecord.streaming.job import StreamJob
from trackrecord.streaming.neighbours import DayIndex

BOOK_SCHEMA = build_schema(
    model_id=STRING, kind=STRING, symbol=STRING, pos=DOUBLE, ts=TIMESTAMP, seq=LONG
)
TARGETS_SCHEMA = build_schema(
    seq=LONG, model_id=STRING, ts=TIMESTAMP, positions=ENTRIES_TYPE
)
TRADES_SCHEMA = build_schema(
    model_id=STRING, ts=TIMESTAMP, symbol=STRING, pos=DOUBLE, pos_diff=DOUBLE
)


class LatestBook(StreamJob):
    """Maintains each model's current non-zero entries. A model with none gets a single row of kind ``empty``.

    Streaming state holds only the latest submission per model, so superseded ones are dropped before parsing.
    """

    inputs = (schemas.SUBMISSIONS_SCHEMA,)

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.book = self.current("book", BOOK_SCHEMA)

    def changes(self, *streams: DataFrame) -> DataFrame:
        return get_latest_snapshots(streams[0].drop("delay"))

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_df = materialize(batch_df)
        non_zero_maps = {
            name: F.map_filter(name, lambda _, pos: pos != 0)
            for name in PAYLOAD_COLUMNS.values()
        }
        entries_df = flatten(
            parse_payloads(batch_df).withColumns(non_zero_maps)
        ).fillna(0.0, "pos")
        self.book.upsert(entries_df, ["model_id"], batch_df)

    def read(self) -> DataFrame:
        return self.book.read()


class TradeLog(StreamJob):
    """Logs the trades between consecutive snapshots. A late or corrected snapshot also updates the next one's trades."""

    inputs = (schemas.SUBMISSIONS_SCHEMA,)

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.targets = self.store("targets", Layout(TARGETS_SCHEMA))
        self.days = DayIndex(spark, f"{folder}/days", "model_id")
        self.trades = self.store("trades", Layout(TRADES_SCHEMA))

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        changed_df = materialize(
            parse_payloads(snapshots(batch_df.select(TARGETS_SCHEMA.names)))
        )
        merge_latest(self.targets, changed_df, ["model_id", "ts"])
        self.days.restate(changed_df, self.targets, self.trades, trades, reach=-1)

    def read(self) -> DataFrame:
        return self.trades.read()
