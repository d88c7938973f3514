"""Explicit schemas for the inputs and stores. No schema is inferred from data."""

from pyspark.sql.types import (
    DataType,
    DoubleType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

DOUBLE = DoubleType()
LONG = LongType()
STRING = StringType()
TIMESTAMP = TimestampType()
ENTRIES_TYPE = MapType(STRING, DOUBLE)

# The two kinds of model series, and the submission payload column for each.
POSITION = "position"
WEIGHT = "weight"
PAYLOAD_COLUMNS = {POSITION: "positions", WEIGHT: "weights"}

# Key columns that identify a series in the position store.
SERIES_KEYS = ("model_id", "kind", "symbol")


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


SUBMISSIONS_SCHEMA = build_schema(
    seq=LONG,
    model_id=STRING,
    ts=TIMESTAMP,
    delay=DOUBLE,
    positions=STRING,
    weights=STRING,
)

CRYPTO_BARS_SCHEMA = build_schema(
    seq=LONG,
    symbol=STRING,
    epoch_s=LONG,
    op=DOUBLE,
    hi=DOUBLE,
    lo=DOUBLE,
    cl=DOUBLE,
    volume=DOUBLE,
)

STOCK_BARS_SCHEMA = build_schema(
    seq=LONG,
    symbol=STRING,
    epoch_s=LONG,
    op=DOUBLE,
    hi=DOUBLE,
    lo=DOUBLE,
    mo_cl=DOUBLE,
    af_op=DOUBLE,
    cl=DOUBLE,
    volume=DOUBLE,
    adj_factor=DOUBLE,
)

POSITIONS_SCHEMA = build_schema(
    model_id=STRING,
    ts=TIMESTAMP,
    kind=STRING,
    symbol=STRING,
    pos=DOUBLE,
    pos_diff=DOUBLE,
)

# run_ts is the timestamp of the run that wrote the row, or null for imported history.
RETURNS_SCHEMA = build_schema(
    model_id=STRING, ts=TIMESTAMP, ret=DOUBLE, run_ts=TIMESTAMP
)
