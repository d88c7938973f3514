"""Dashboard panels. Time ranges are inclusive, and running totals reset at the start of the range."""

from dataclasses import dataclass
from datetime import datetime
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackrecord.operators.cuts import Cuts
from trackrecord.operators.timeline import with_running_product, with_running_sum
from trackrecord.session import create_literal_df
from trackrecord.sources.catalog import filter_time_range

PANELS = ("models", "returns", "volumes", "positions", "symbol_volumes", "raw")

# Lower or upper bound of a time range. None means unbounded.
TimeBound = datetime | None


def cumulative_returns(
    returns: DataFrame, start: TimeBound = None, end: TimeBound = None
) -> DataFrame:
    """Compute each model's equity curve as the growth factor ``cum_ret``, ordered by timestamp."""
    filtered = filter_time_range(returns, start, end)
    curves = with_running_product(
        filtered,
        ["model_id"],
        Cuts.sampled(filtered, ["model_id"]),
        "cum_ret",
        1 + F.col("ret"),
    )
    return curves.select("ts", "model_id", "cum_ret").orderBy("ts", "model_id")


def model_turnover(
    positions: DataFrame, start: TimeBound = None, end: TimeBound = None
) -> DataFrame:
    """Compute cumulative turnover per model, including weights. A model's rows at one timestamp share a total."""
    filtered = filter_time_range(positions, start, end)
    turnover = with_running_sum(
        filtered,
        ["model_id"],
        Cuts.sampled(filtered, ["model_id"]),
        "cum_vol",
        _traded_amount(filtered),
    )
    return turnover.select("ts", "model_id", "kind", "symbol", "cum_vol").orderBy(
        "ts", "model_id"
    )


def model_positions(
    positions: DataFrame, model_id: str, start: TimeBound = None, end: TimeBound = None
) -> DataFrame:
    """Return one model's positions and weights, ordered by timestamp."""
    filtered = filter_time_range(positions, start, end).filter(
        F.col("model_id") == model_id
    )
    return filtered.select("ts", "kind", "symbol", "pos").orderBy(
        "ts", "kind", "symbol"
    )


def symbol_turnover(
    positions: DataFrame, model_id: str, start: TimeBound = None, end: TimeBound = None
) -> DataFrame:
    """Compute one model's cumulative turnover per symbol, ordered by timestamp."""
    filtered = filter_time_range(positions, start, end).filter(
        F.col("model_id") == model_id
    )
    turnover = with_running_sum(
        filtered,
        ["symbol"],
        Cuts.sampled(filtered, ["symbol"]),
        "cum_vol",
        _traded_amount(filtered),
    )
    return turnover.select("ts", "kind", "symbol", "cum_vol").orderBy(
        "ts", "kind", "symbol"
    )


def raw_submissions(submissions: DataFrame, model_id: str) -> DataFrame:
    """Return all of one model's position payloads exactly as received, ordered by timestamp."""
    filtered = submissions.filter(F.col("model_id") == model_id)
    return filtered.select("seq", "ts", "positions").orderBy(
        F.asc_nulls_last("ts"), "seq"
    )


def list_models(positions: DataFrame) -> DataFrame:
    """Return the sorted IDs of all models with stored positions."""
    return positions.select("model_id").distinct().orderBy("model_id")


def _traded_amount(positions: DataFrame) -> Column:
    """Return the amount traded per row. Downsampled rows store it separately from their net position change."""
    return F.col("traded") if "traded" in positions.columns else F.abs("pos_diff")


@dataclass
class Dashboard:
    """Builds all ``PANELS`` from one market's tables. Selects the first stored model if ``model_id`` is omitted."""

    positions: DataFrame
    returns: DataFrame
    submissions: DataFrame
    model_id: str | None = None
    start: TimeBound = None
    end: TimeBound = None

    @cached_property
    def chosen(self) -> str | None:
        """The ID of the model shown in the ``positions``, ``symbol_volumes`` and ``raw`` panels."""
        return (
            self.positions.agg(F.min("model_id")).first()[0]
            if self.model_id is None
            else self.model_id
        )

    def panel(self, name: str) -> DataFrame:
        """Return the sorted rows of the named panel."""
        bounds = self.start, self.end
        return {
            "models": lambda: list_models(self.positions),
            "returns": lambda: cumulative_returns(self.returns, *bounds),
            "volumes": lambda: model_turnover(self.positions, *bounds),
            "positions": lambda: model_positions(self.positions, self.chosen, *bounds),
            "symbol_volumes": lambda: symbol_turnover(
                self.positions, self.chosen, *bounds
            ),
            "raw": lambda: raw_submissions(self.submissions, self.chosen),
        }[name]()

    def all_panels(self) -> DataFrame:
        """Union all panels into one DataFrame, with each panel's name in ``panel`` and its metric in ``value``."""
        schema = (
            "panel string, model_id string, ts timestamp, kind string, symbol string, seq long, value double, "
            "positions string"
        )
        combined = create_literal_df(self.positions.sparkSession, [], schema)
        for name in PANELS:
            panel = self.panel(name).withColumnsRenamed(
                dict.fromkeys(["cum_ret", "cum_vol", "pos"], "value")
            )
            panel = (
                panel
                if "model_id" in panel.columns
                else panel.withColumn("model_id", F.lit(self.chosen))
            )
            combined = combined.unionByName(
                panel.withColumn("panel", F.lit(name)), allowMissingColumns=True
            )
        return combined
