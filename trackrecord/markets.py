"""Analysis settings for each market. Derive variants with ``dataclasses.replace``."""

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql.types import StructType

from trackrecord import schemas
from trackrecord.functions.times import DAY, FIVE_MINUTES, floor_time


@dataclass(frozen=True)
class RunWindow:
    """The time bounds of one run. All bounds are inclusive."""

    as_of: datetime
    active_from: datetime
    update_from: datetime
    read_from: datetime


@dataclass(frozen=True, kw_only=True)
class Market:
    """Settings shared by both markets.

    Attributes:
        restated: How far back a run rewrites the stores. Older results are final.
        inactive_after: How long a model may go without submitting before runs exclude it.
        periods_per_year: The number of return periods in a year, for annualising.
        store_period: The calendar period, ``day`` or ``month``, that one store partition covers.
        quote: The quote currency suffix that maps a submitted symbol to its symbol in the bar data.
        warm_up: Lookback read before the rewritten range, so that its first trades are computed correctly.
            Targets submitted before the warm-up are ignored.
        step: The interval to which the run time is floored, and the spacing of the position grid.
        excluded_prefix: Models whose name starts with this prefix are never analysed.
        all_series: Store every active symbol for every model, not only those the model holds at some time.
    """

    name: str
    bar_schema: StructType
    restated: timedelta
    inactive_after: timedelta
    periods_per_year: int
    store_period: str
    quote: str = ""
    warm_up: timedelta = DAY
    step: timedelta = FIVE_MINUTES
    excluded_prefix: str = "portfolio:"
    all_series: bool = False

    def window(self, run_time: datetime) -> RunWindow:
        """Return the time bounds of a run that starts at ``run_time``."""
        as_of = floor_time(run_time, self.step)
        update_from = as_of - self.restated
        return RunWindow(
            as_of, as_of - self.inactive_after, update_from, update_from - self.warm_up
        )


@dataclass(frozen=True, kw_only=True)
class CryptoMarket(Market):
    """A market that trades 24/7 and is analysed on a regular time grid.

    Attributes:
        depth: The maximum look-through depth for nested portfolios.
        clock_aligned: Align the grid to multiples of ``step`` instead of to the earliest snapshot.
        complete_times_only: Drop a timestamp for all models if any symbol has no return at it.
            Otherwise a missing return counts as 0.
        execution_delay: If set, a target takes effect after its reporting delay plus this delay,
            and the grid is aligned to the clock.
    """

    depth: int = 5
    clock_aligned: bool = False
    complete_times_only: bool = True
    execution_delay: timedelta | None = None


@dataclass(frozen=True, kw_only=True)
class StockMarket(Market):
    """An exchange with a morning and an afternoon session, and an equal-weight benchmark model."""

    benchmark: str = "pf-equal"


CRYPTO = CryptoMarket(
    name="crypto",
    bar_schema=schemas.CRYPTO_BARS_SCHEMA,
    restated=7 * DAY,
    inactive_after=DAY,
    periods_per_year=365 * 288,
    store_period="day",
    quote="USDT",
)

STOCK = StockMarket(
    name="stock",
    bar_schema=schemas.STOCK_BARS_SCHEMA,
    restated=56 * DAY,
    inactive_after=7 * DAY,
    periods_per_year=250 * 4,
    store_period="month",
)

MARKETS = {market.name: market for market in (CRYPTO, STOCK)}
