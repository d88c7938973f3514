"""A single analysis run for a market: transforms raw submissions and bars into position and return rows."""

from abc import ABC, abstractmethod
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackrecord.functions.symbols import base_symbol, pair_name
from trackrecord.functions.times import (
    Grid,
    executable_time,
    floor_time,
    from_micros,
    in_time_range,
)
from trackrecord.markets import CryptoMarket, Market, StockMarket
from trackrecord.operators import books, strips, submissions
from trackrecord.operators.bars import deduplicate_bars, coin_returns, session_returns
from trackrecord.operators.joins import Lookup, join_lookup
from trackrecord.operators.resample import held_spans
from trackrecord.operators.sessions import carry_forward_snapshots
from trackrecord.plans.pricing import BucketedPricingTables, PackedPricingTables
from trackrecord.schemas import POSITION, SERIES_KEYS
from trackrecord.session import run_concurrently
from trackrecord.sources.inputs import MAX_PUSHDOWN_SYMBOLS, select_bars
from trackrecord.sources.scratch import (
    materialize,
    materialize_with_count,
    new_scratch_path,
    materialize_as_parquet,
)


class MissingBarsError(RuntimeError):
    """Raised when submitted symbols have no bars and would be silently omitted from returns.

    ``symbols`` lists all of them and is written to ``folder``. The message includes that path and a few examples.
    """

    def __init__(self, missing_df: DataFrame):
        self.folder = new_scratch_path(missing_df.sparkSession, "symbols-without-bars")
        self.symbols = materialize_as_parquet(missing_df, self.folder)
        examples = ", ".join(
            repr(symbol) for (symbol,) in self.symbols.orderBy("symbol").take(10)
        )
        count = self.symbols.count()
        super().__init__(
            f"No bars were read for the {count} symbol(s) listed in {self.folder}, such as {examples}"
        )


@dataclass(frozen=True)
class Roster:
    """The metadata that determines a run's scope: per-model ``activity`` and the submitted ``symbols``.

    A model's ``first_ts`` is when its earliest target takes effect. In both tables, ``last_ts`` is the latest
    submission timestamp.
    """

    activity: DataFrame
    symbols: DataFrame

    def merged(self, other: "Roster") -> "Roster":
        """Return the combined roster of both sets of submissions."""
        by_model = self.activity.unionByName(other.activity).groupBy("model_id")
        activity_df = by_model.agg(
            F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts")
        )
        symbols_df = (
            self.symbols.unionByName(other.symbols)
            .groupBy("symbol")
            .agg(F.max("last_ts").alias("last_ts"))
        )
        return Roster(activity_df, symbols_df)


class Analysis(ABC):
    """Base class with the steps common to both markets. Steps shared by several outputs are computed once.

    Pass ``known_roster`` to avoid scanning the submissions to compute the roster.
    """

    def __init__(
        self,
        raw_submissions_df: DataFrame,
        clock: datetime,
        market: Market,
        known_roster: Roster | None = None,
    ):
        self._known = known_roster
        self.spark = raw_submissions_df.sparkSession
        self.market = market
        self.window = market.window(clock)
        self._raw = submissions.drop_null_key_submissions(raw_submissions_df).filter(
            in_time_range("ts", self.window.read_from, None)
        )

    @property
    def received(self) -> DataFrame:
        """All parsed submissions in the read range."""
        return self._received_counted[0]

    @cached_property
    def universe(self) -> Lookup:
        """The symbols that need prices, including those that appear only in superseded rows or excluded models."""
        return Lookup(
            self._known.symbols
            if self._known
            else submissions.symbol_activity(self.received)
        )

    @cached_property
    def models(self) -> Lookup:
        """The active models that this run analyses, each with its ``first_ts``."""
        return Lookup(
            submissions.active_models(self.activity(), self.window.active_from)
        )

    @cached_property
    def kept(self) -> DataFrame:
        """The submissions of the active models."""
        return self.models.join(self.received, ["model_id"], "left_semi")

    @cached_property
    def first_ts(self) -> datetime | None:
        """The earliest effective time of the active models' submissions, or ``None`` if there is none."""
        (min_micros,) = self.models.table.agg(F.unix_micros(F.min("first_ts"))).first()
        return None if min_micros is None else from_micros(min_micros)

    def activity(self) -> DataFrame:
        """Return the roster's ``activity`` without reading any payloads."""
        if self._known:
            return self._known.activity
        return submissions.activity(self._eligible(self._raw), self._takes_effect())

    def roster(self) -> Roster:
        """Return the roster of the submissions in the read range."""
        return Roster(self.activity(), self.universe.table)

    def basis(self) -> dict[str, str]:
        """Return fingerprints of the shared inputs that every model's rows depend on."""
        return {"universe": self._universe_digest}

    def moved_from(self, previous_basis: Mapping[str, str]) -> list[str]:
        """Return the keys that changed since ``previous_basis``, taken from a run at the same or an earlier clock."""
        return (
            [] if previous_basis["universe"] == self._universe_digest else ["universe"]
        )

    def stored_models(self) -> DataFrame:
        """Return the ``model_id`` of every model that the run may store."""
        return self.models.table.select("model_id")

    def has_work(self) -> bool:
        """Return whether there is at least one model and one symbol to process."""
        first_ts, universe = run_concurrently(
            self.spark, lambda: self.first_ts, lambda: self.universe
        )
        return first_ts is not None and universe.count > 0

    def universe_bars(self, raw_bars_df: DataFrame) -> DataFrame:
        """Return the universe's raw bars in the read range. Raises ``MissingBarsError`` if a symbol has none."""
        quote, universe = self.market.quote, self.universe
        pairs_df = universe.table.select(pair_name("symbol", quote).alias("symbol"))
        symbol_filter = (
            [pair for (pair,) in pairs_df.collect()]
            if universe.small and universe.count <= MAX_PUSHDOWN_SYMBOLS
            else pairs_df
        )
        bars_df = materialize(
            select_bars(raw_bars_df, self.window.read_from, symbol_filter)
        )
        available_df = bars_df.select("symbol").distinct()
        if available_df.count() < universe.count:
            missing_df = pairs_df.join(available_df, "symbol", "left_anti")
            raise MissingBarsError(
                missing_df.select(base_symbol("symbol", quote).alias("symbol"))
            )
        return bars_df

    @abstractmethod
    def priced_positions(self, raw_bars_df: DataFrame) -> DataFrame:
        """Join non-zero positions to their market returns, at the timestamps for which the run produces returns."""

    @abstractmethod
    def positions(self) -> DataFrame:
        """Return the run's rows for the position store."""

    def returns(self, raw_bars_df: DataFrame) -> DataFrame:
        """Compute the run's ``model_id``, ``ts`` and ``ret`` rows. Raises ``MissingBarsError`` if a symbol has no bars."""
        return self.earned(self.market_returns(raw_bars_df))

    def market_returns(self, raw_bars_df: DataFrame) -> DataFrame:
        """Compute the universe's returns concurrently with ``holdings``. May raise ``MissingBarsError``."""
        # Both computations need the parsed submissions, and would otherwise race and parse them twice.
        run_concurrently(self.spark, lambda: self.first_ts, lambda: self.universe)
        return run_concurrently(
            self.spark, lambda: self.holdings, lambda: self.prices(raw_bars_df)
        )[1]

    @abstractmethod
    def earned(self, market_returns_df: DataFrame) -> DataFrame:
        """Compute the model ``returns`` from precomputed ``market_returns``."""

    def most_earned(self, market_returns_df: DataFrame) -> int:
        """Return the maximum row count of ``earned``: one per priced timestamp for each model and a benchmark."""
        return (self.models.count + 1) * books.priced_times(market_returns_df).count()

    @abstractmethod
    def prices(self, raw_bars_df: DataFrame) -> DataFrame:
        """Compute ``market_returns`` without also computing ``holdings``."""

    @abstractmethod
    def return_axes(self, market_returns_df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the models and timestamps whose cross product gives the keys of ``earned``. Reads no payloads."""

    @abstractmethod
    def held_times(self) -> DataFrame:
        """Return each series with a timestamp for every day in the read range when it is non-zero or, on a grid, closed."""

    @cached_property
    def _received_counted(self) -> tuple[DataFrame, int]:
        return materialize_with_count(
            submissions.parse_payloads(submissions.repartition_for_parsing(self._raw))
        )

    @cached_property
    def _universe_digest(self) -> str:
        (digest,) = self.universe.table.agg(F.bit_xor(F.xxhash64("symbol"))).first()
        return f"{self.universe.count}:{digest}"

    def _takes_effect(self) -> Column:
        return F.col("ts")

    def _eligible(self, df: DataFrame) -> DataFrame:
        return submissions.exclude_model_prefix(df, self.market.excluded_prefix)


class CryptoAnalysis(Analysis):
    """Forward-fills targets on a regular time grid and resolves portfolios into look-through positions."""

    market: CryptoMarket

    @cached_property
    def grid(self) -> Grid:
        """The time grid. Starts one step before the first target takes effect, so opening a position counts as a trade."""
        start = self.first_ts or self.window.as_of
        if self.market.clock_aligned or self.market.execution_delay is not None:
            start = floor_time(start, self.market.step)
        return Grid(self.market.step, start - self.market.step)

    def basis(self) -> dict[str, str]:
        return super().basis() | {"grid": self._first_point(self.grid).isoformat()}

    def moved_from(self, previous_basis: Mapping[str, str]) -> list[str]:
        expected_start = self._first_point(
            Grid(self.market.step, datetime.fromisoformat(previous_basis["grid"]))
        )
        return super().moved_from(previous_basis) + (
            [] if expected_start == self._first_point(self.grid) else ["grid"]
        )

    def output_range(self) -> tuple[datetime, datetime]:
        """Return the inclusive time range that may contain output rows."""
        return max(self.window.update_from, self.grid.origin), self.window.as_of

    def spans_of(self, targets_df: DataFrame) -> DataFrame:
        """Return the given submissions that are in effect at some grid point, with their first and last slot."""
        if self.market.execution_delay is not None:
            # Wrap the large expression in a generator so it is evaluated once, not inlined into every downstream filter.
            targets_df = targets_df.withColumn(
                "ts", F.explode(F.array(self._takes_effect()))
            )
        return held_spans(targets_df, self.grid, self.window.as_of)

    @property
    def own(self) -> DataFrame:
        """All weights and positions as submitted, packed into strips."""
        return self._own_counted[0]

    @property
    def holdings(self) -> DataFrame:
        """All weights and look-through positions, packed into strips, excluding all-zero strips."""
        return self._holdings_counted[0]

    def most_returns(self) -> int:
        """Return the maximum row count of ``returns``, reached when every grid point has prices."""
        return self.models.count * len(self.grid.slots(*self.output_range()))

    def targets(self) -> DataFrame:
        """Return each active model's submitted series at every grid point, including the leading zeros."""
        return self._unpacked(self.own, self.grid.origin, self.window.as_of).drop(
            "pos_diff"
        )

    def positions(self) -> DataFrame:
        return self._unpacked(self.holdings, *self.output_range())

    def priced_positions(self, raw_bars_df: DataFrame) -> DataFrame:
        market_returns_df = self.market_returns(raw_bars_df)
        slots = self.grid.slots(*self.output_range())
        (holdings_df, strip_count), packed_returns_df = (
            self._holdings_counted,
            strips.pack_returns(market_returns_df, self.grid),
        )
        positions_df = strips.touching(
            holdings_df.filter(F.col("kind") == POSITION), slots
        )
        pricing_tables = PackedPricingTables(self.spark, strip_count).store(
            positions=positions_df, prices=packed_returns_df
        )
        return pricing_tables.positions_with_returns(
            self.grid,
            slots,
            books.priced_times(market_returns_df, self._symbols_needed()),
        )

    def earned(self, market_returns_df: DataFrame) -> DataFrame:
        slots = self.grid.slots(*self.output_range())
        min_symbols = self._symbols_needed()
        model_returns_df = strips.strip_returns(
            self.holdings,
            market_returns_df,
            self.models.table,
            self.grid,
            slots,
            self.universe.count,
        )
        # Small enough to broadcast: at most one timestamp per grid point in the window.
        times_df = F.broadcast(books.priced_times(market_returns_df, min_symbols))
        return model_returns_df.join(times_df, "ts", "left_semi").select(
            "model_id", "ts", "ret"
        )

    def return_axes(self, market_returns_df: DataFrame) -> tuple[DataFrame, DataFrame]:
        return self.stored_models(), books.priced_times(
            market_returns_df, self._symbols_needed()
        )

    def held_times(self) -> DataFrame:
        return self.held_times_of(self.holdings)

    def held_times_of(self, strips_df: DataFrame) -> DataFrame:
        """Compute ``held_times`` for the given strips."""
        return strips.held_or_traded(
            strips_df, self.grid, self.grid.slots(self.grid.origin, self.window.as_of)
        )

    @cached_property
    def _own_counted(self) -> tuple[DataFrame, int]:
        return materialize_with_count(
            strips.pack_spans(self.spans_of(self.kept), self._received_counted[1])
        )

    @cached_property
    def _holdings_counted(self) -> tuple[DataFrame, int]:
        holdings_df = strips.looked_through(*self._own_counted, self.market.depth)
        return materialize_with_count(holdings_df.filter(strips.any_point_held()))

    def _unpacked(
        self, strips_df: DataFrame, start: datetime, end: datetime
    ) -> DataFrame:
        series_df = materialize(
            books.stored_series(strips_df, self.models.table, self.market.all_series)
        )
        return strips.unpack_positions(
            strips_df, series_df, self.grid, self.grid.slots(start, end)
        )

    def prices(self, raw_bars_df: DataFrame) -> DataFrame:
        coin_returns_df = coin_returns(
            self.universe_bars(raw_bars_df), self.market.quote
        )
        return materialize(
            coin_returns_df.filter(
                in_time_range("ts", *self.output_range()) & self.grid.contains("ts")
            )
        )

    def _first_point(self, grid: Grid) -> datetime:
        return (
            grid.origin
            + max(grid.slots(self.window.update_from, self.window.as_of).start, 0)
            * grid.step
        )

    def _symbols_needed(self) -> int:
        return self.universe.count if self.market.complete_times_only else 1

    def _takes_effect(self) -> Column:
        delay = self.market.execution_delay
        return F.col("ts") if delay is None else executable_time("ts", "delay", delay)


class StockAnalysis(Analysis):
    """Applies a target only at its own timestamp and the session times it is carried forward to, and adds a benchmark."""

    market: StockMarket

    @cached_property
    def holdings(self) -> books.Books:
        """The holdings of all active models and the benchmark."""
        snapshots_df = materialize(
            carry_forward_snapshots(
                self.kept.drop("delay"), count=self._received_counted[1]
            )
        )
        all_books = books.Books.with_benchmark(snapshots_df, self.market.benchmark)
        return books.Books(all_books.times, *materialize_with_count(all_books.entries))

    def positions(self) -> DataFrame:
        return books.trim_warm_up(
            books.build_position_rows(self.holdings, series=self._series),
            self.window.update_from,
        )

    def most_positions(self) -> int:
        """Return the row count of ``positions`` before the warm-up period is trimmed."""
        return books.count_dense_rows(self.holdings.times, self._series)

    def priced_positions(self, raw_bars_df: DataFrame) -> DataFrame:
        positions_df = books.trim_warm_up(
            self.holdings.entries.filter(F.col("kind") == POSITION),
            self.window.update_from,
        )
        return (
            BucketedPricingTables(self.spark)
            .store(positions=positions_df, prices=self.prices(raw_bars_df))
            .positions_with_returns()
        )

    def earned(self, market_returns_df: DataFrame) -> DataFrame:
        model_returns_df = materialize(
            books.model_returns(self.holdings, market_returns_df)
        )
        times_df = books.trim_warm_up(model_returns_df, self.window.update_from)
        return books.fill_missing_returns(
            model_returns_df,
            model_returns_df,
            times_df,
            self.most_earned(market_returns_df),
        )

    def stored_models(self) -> DataFrame:
        return (
            super()
            .stored_models()
            .union(self.spark.range(1).select(F.lit(self.market.benchmark)))
        )

    def return_axes(self, market_returns_df: DataFrame) -> tuple[DataFrame, DataFrame]:
        active_df = self.models.join(
            self._raw.select("seq", "model_id", "ts"), ["model_id"], "left_semi"
        )
        matched_df = materialize(
            join_lookup(
                carry_forward_snapshots(active_df),
                books.priced_times(market_returns_df),
                ["ts"],
            )
        )
        models_df = matched_df.select(
            F.explode(F.array("model_id", F.lit(self.market.benchmark))).alias(
                "model_id"
            )
        )
        return (
            models_df.distinct(),
            books.trim_warm_up(matched_df, self.window.update_from)
            .select("ts")
            .distinct(),
        )

    def held_times(self) -> DataFrame:
        return self.holdings.entries.select(*SERIES_KEYS, "ts")

    def prices(self, raw_bars_df: DataFrame) -> DataFrame:
        return materialize(
            session_returns(deduplicate_bars(self.universe_bars(raw_bars_df)))
        )

    @cached_property
    def _series(self) -> DataFrame:
        return materialize(
            books.stored_series(
                self.holdings.entries, self.holdings.times, self.market.all_series
            )
        )

    def _eligible(self, df: DataFrame) -> DataFrame:
        return super()._eligible(df).filter(F.col("model_id") != self.market.benchmark)


def create_analysis(
    raw_submissions_df: DataFrame,
    clock: datetime,
    market: Market,
    known_roster: Roster | None = None,
) -> Analysis:
    """Create the appropriate ``Analysis`` for the market."""
    analysis_cls = CryptoAnalysis if isinstance(market, CryptoMarket) else StockAnalysis
    return analysis_cls(raw_submissions_df, clock, market, known_roster)
