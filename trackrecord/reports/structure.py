"""Portfolio graph reports: nesting depth, cycles, connected components and transitive dependencies."""

import logging
from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackrecord.functions.times import in_time_range
from trackrecord.markets import Market
from trackrecord.operators import graph, submissions
from trackrecord.operators.joins import join_lookup
from trackrecord.sources.scratch import (
    materialize,
    new_scratch_path,
    materialize_as_parquet,
)

log = logging.getLogger(__name__)


class PortfolioGraph:
    """Dependency graph of each model's latest snapshot at ``as_of``, regardless of age. Non-zero weights are edges."""

    def __init__(self, raw_submissions: DataFrame, as_of: datetime):
        self.as_of = as_of
        latest_snapshots = submissions.get_latest_snapshots(
            raw_submissions.filter(in_time_range("ts", None, as_of))
        )
        self.snapshots = materialize(
            submissions.parse_payloads(latest_snapshots.drop("seq", "delay"))
        )
        self.links = materialize(submissions.explode_weights(self.snapshots).drop("ts"))

    @cached_property
    def heights(self) -> DataFrame:
        """The nesting ``height`` of each model with an edge, or null if its edges lead to a cycle."""
        return materialize(graph.heights(self.links))

    def circular_models(self) -> DataFrame:
        """Return the models that cannot be resolved because their edges lead to a cycle."""
        return self.heights.filter(F.col("height").isNull()).select("model_id")

    def nesting_levels(self) -> DataFrame:
        """Return each node's ``children`` count and ``height``, with its ``known`` and ``on_cycle`` flags."""
        references = (
            self.snapshots.selectExpr("model_id", "true AS known", "0L AS children")
            .union(self.links.selectExpr("model_id", "true", "1L"))
            .union(self.links.selectExpr("child_id", "false", "0L"))
        )
        nodes = references.groupBy("model_id").agg(
            F.max("known").alias("known"), F.sum("children").alias("children")
        )
        circular_ids = self.circular_models().withColumnRenamed("model_id", "child_id")
        cycle_members = graph.find_cycle_members(
            self.links.join(circular_ids, "child_id", "left_semi")
        )
        return (
            nodes.join(
                cycle_members.withColumn("on_cycle", F.lit(True)), "model_id", "left"
            )
            .join(self.heights, "model_id", "left")
            .fillna(False, "on_cycle")
            .withColumn(
                "height", F.when(F.col("children") == 0, 0).otherwise(F.col("height"))
            )
        )

    def final_holdings(self, report_folder: str | None = None) -> DataFrame:
        """Return each portfolio's direct (``own``) and fully resolved position per symbol.

        All ``circular_models`` are excluded and written to a new ``report_folder``, whose path is logged.
        """
        direct_positions = materialize(
            submissions.explode_positions(self.snapshots).drop("ts")
        )
        holdings, circular_ids = graph.resolve_positions(self.links, direct_positions)
        report_folder = report_folder or new_scratch_path(
            direct_positions.sparkSession, "circular-models"
        )
        circular_ids = materialize_as_parquet(circular_ids, report_folder)
        if count := circular_ids.count():
            log.warning(
                "Left out %d models whose weights lead to a cycle; they are listed in %s",
                count,
                report_folder,
            )
        portfolios = (
            self.links.select("model_id")
            .distinct()
            .join(circular_ids, "model_id", "left_anti")
        )
        resolved = join_lookup(holdings, portfolios, ["model_id"])
        resolved = resolved.join(
            direct_positions.withColumnRenamed("pos", "own"),
            ["model_id", "symbol"],
            "left",
        )
        return resolved.fillna(0.0, "own").select("model_id", "symbol", "own", "pos")

    def effective_weights(self) -> DataFrame:
        """Return each portfolio member's weight summed over all paths, excluding circular portfolios."""
        return graph.aggregate_paths(
            materialize(
                self.links.join(self.circular_models(), "model_id", "left_anti")
            )
        )

    def stale_members(self, market: Market) -> DataFrame:
        """Return active portfolios that depend, through active models, on members that the job treats as flat."""
        recent_snapshots = self.snapshots.filter(
            in_time_range("ts", self.as_of - market.inactive_after, None)
        )
        active_models = submissions.exclude_model_prefix(
            recent_snapshots, market.excluded_prefix
        ).select("model_id")
        active_children = active_models.selectExpr(
            "model_id AS child_id", "true AS live"
        )
        edges = materialize(
            self.links.join(active_models, "model_id", "left_semi").join(
                active_children, "child_id", "left"
            )
        )
        distances = graph.shortest_distances(
            edges.filter("live"), edges.filter("live IS NULL")
        )
        return distances.groupBy("model_id").agg(
            F.count("*").alias("dead_members"),
            F.min("distance").alias("distance"),
            F.min_by("target_id", F.struct("distance", "target_id")).alias(
                "nearest_id"
            ),
        )


def portfolio_families(raw_submissions: DataFrame) -> DataFrame:
    """Group models into connected components over all historical weights. Each can be recomputed independently."""
    weights = submissions.explode_weights(submissions.snapshots(raw_submissions))
    edges = materialize(weights.select("model_id", "child_id").distinct())
    nodes = (
        submissions.drop_null_key_submissions(raw_submissions)
        .select("model_id")
        .union(edges.select("child_id"))
    )
    candidate_labels = nodes.withColumn("family_id", F.col("model_id")).unionByName(
        graph.assign_families(edges)
    )
    assignments = materialize(
        candidate_labels.distinct()
        .groupBy("model_id")
        .agg(F.min("family_id").alias("family_id"))
    )
    family_sizes = assignments.groupBy("family_id").agg(F.count("*").alias("members"))
    return join_lookup(assignments, family_sizes, ["family_id"]).select(
        "model_id", "family_id", "members"
    )
