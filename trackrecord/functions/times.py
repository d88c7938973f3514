"""UTC time arithmetic.

Everything is computed from microseconds since the epoch, so results are independent of the session
and system time zones. A naive ``datetime`` is treated as UTC.
"""

from dataclasses import dataclass
from datetime import date, datetime, time, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from trackrecord.functions.numbers import as_column, finite_or_null, floor_div

EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)
MICROSECOND = timedelta(microseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
FIVE_MINUTES = timedelta(minutes=5)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
WEEK = timedelta(weeks=1)

PERIOD_KINDS = ("day", "week", "month")


def as_utc(moment: datetime) -> datetime:
    """Convert a datetime to UTC."""
    return (
        moment.astimezone(timezone.utc)
        if moment.tzinfo
        else moment.replace(tzinfo=timezone.utc)
    )


def midnight(day: date) -> datetime:
    """Return midnight UTC at the start of ``day``."""
    return datetime.combine(day, time(), timezone.utc)


def to_micros(value: datetime | timedelta) -> int:
    """Convert a timedelta to microseconds, or a datetime to epoch microseconds."""
    duration = as_utc(value) - EPOCH if isinstance(value, datetime) else value
    return duration // MICROSECOND


def from_micros(value: int) -> datetime:
    """Convert epoch microseconds to a UTC datetime."""
    return EPOCH + value * MICROSECOND


def floor_time(moment: datetime, step: timedelta) -> datetime:
    """Round ``moment`` down to a multiple of ``step`` since the epoch."""
    return EPOCH + (as_utc(moment) - EPOCH) // step * step


def ceil_epoch_seconds(moment: datetime) -> int:
    """Convert ``moment`` to epoch seconds, rounding up."""
    return -((EPOCH - as_utc(moment)) // SECOND)


def timestamp_lit(moment: datetime) -> Column:
    """Create a timestamp literal. Spark constant-folds it, which allows predicate pushdown."""
    return F.timestamp_micros(F.lit(to_micros(moment)))


def shift_timestamp(ts: Column | str, offset: timedelta) -> Column:
    """Shift ``ts`` by a fixed duration."""
    return F.timestamp_micros(F.unix_micros(ts) + to_micros(offset))


def in_time_range(
    ts: Column | str, start: datetime | None, end: datetime | None
) -> Column:
    """Return whether ``ts`` is between ``start`` and ``end``, inclusive. ``None`` means unbounded."""
    after_start = (
        F.lit(True) if start is None else as_column(ts) >= timestamp_lit(start)
    )
    return (
        after_start
        if end is None
        else after_start & (as_column(ts) <= timestamp_lit(end))
    )


def time_bucket(ts: Column | str, width: timedelta) -> Column:
    """Return the index of the fixed-width time bucket containing ``ts``, counted from the epoch."""
    return floor_div(F.unix_micros(ts), to_micros(width))


def time_of_day(ts: Column | str) -> Column:
    """Return the number of microseconds since UTC midnight."""
    return F.pmod(F.unix_micros(ts), F.lit(to_micros(DAY)))


def utc_hour(ts: Column | str) -> Column:
    """Return the UTC hour, from 0 to 23."""
    return F.pmod(time_bucket(ts, HOUR), F.lit(24))


def utc_date(ts: Column | str) -> Column:
    """Return the UTC calendar date."""
    return F.date_from_unix_date(time_bucket(ts, DAY).cast("int"))


def period_start(day: Column | str, kind: str) -> Column:
    """Truncate the date ``day`` to the start of its day, week (Monday) or month."""
    return as_column(day) if kind == "day" else F.trunc(day, kind)


def explode_calendar_periods(day: Column | str) -> Column:
    """Explode a date into one (``period_kind``, ``period_start``) row each for its day, week and month."""
    periods = [
        F.struct(
            F.lit(kind).alias("period_kind"),
            period_start(day, kind).alias("period_start"),
        )
        for kind in PERIOD_KINDS
    ]
    return F.inline(F.array(*periods))


def arrival_time(ts: Column | str, delay: Column | str) -> Column:
    """Return ``ts`` plus ``delay`` seconds, rounded to the nearest microsecond, or null on overflow.

    A missing delay is treated as 0.
    """
    seconds = F.coalesce(finite_or_null(delay), F.lit(0.0))
    whole_seconds = F.floor(seconds)
    micros = F.floor((seconds - F.floor(seconds)) * to_micros(SECOND) + 0.5)
    delay_micros = F.try_add(
        F.try_multiply(whole_seconds, F.lit(to_micros(SECOND))), micros
    )
    return F.timestamp_micros(F.try_add(F.unix_micros(ts), delay_micros))


def executable_time(
    ts: Column | str, delay: Column | str, execution_delay: timedelta
) -> Column:
    """Return the earliest time a target can be traded: arrival plus ``execution_delay``, but never before ``ts``.

    The result is null on timestamp overflow.
    """
    clamped = F.greatest(
        F.coalesce(finite_or_null(delay), F.lit(0.0)),
        F.lit(-execution_delay.total_seconds()),
    )
    return F.timestamp_micros(
        F.try_add(
            F.unix_micros(arrival_time(ts, clamped)), F.lit(to_micros(execution_delay))
        )
    )


@dataclass(frozen=True)
class Grid:
    """A grid of evenly spaced timestamps. A grid point's *slot* is its index relative to ``origin``."""

    step: timedelta = FIVE_MINUTES
    origin: datetime = EPOCH

    def slots(self, start: datetime, end: datetime) -> range:
        """Return the slots between ``start`` and ``end``, inclusive."""
        first_slot = -((self.origin - as_utc(start)) // self.step)
        return range(first_slot, (as_utc(end) - self.origin) // self.step + 1)

    def slot(self, ts: Column | str) -> Column:
        """Return the slot of the last grid point at or before ``ts``."""
        return floor_div(
            F.unix_micros(ts) - to_micros(self.origin), to_micros(self.step)
        )

    def time(self, slot: Column | str) -> Column:
        """Return the timestamp of a slot."""
        return F.timestamp_micros(
            as_column(slot).cast("long") * to_micros(self.step) + to_micros(self.origin)
        )

    def floor(self, ts: Column | str) -> Column:
        """Round ``ts`` down to a grid point."""
        return self.time(self.slot(ts))

    def ceil(self, ts: Column | str) -> Column:
        """Round ``ts`` up to a grid point."""
        return self.floor(shift_timestamp(ts, self.step - MICROSECOND))

    def contains(self, ts: Column | str) -> Column:
        """Return whether ``ts`` is aligned to the grid."""
        return self.floor(ts) == as_column(ts)


CLOCK_GRID = Grid(FIVE_MINUTES)
HOURS = Grid(HOUR)
DAYS = Grid(DAY)
