"""Operators for portfolios, which are models that hold other models by weight."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackrecord.operators.joins import Lookup
from trackrecord.operators.keyed import union_all
from trackrecord.operators.submissions import explode_positions
from trackrecord.schemas import POSITION, SERIES_KEYS, WEIGHT
from trackrecord.session import repartition_by_keys, get_shuffle_partitions
from trackrecord.sources.scratch import (
    materialize,
    materialize_with_metrics,
    materialize_as_parquet,
)

HOLDERS_PER_SALT = 1_000


class ModelRoles(Lookup):
    """An eagerly materialized lookup of whether each model in ``weights`` is a ``portfolio``, a ``child`` or both.

    A plain join would send all portfolios that hold the same child at the same time to one task. Each child therefore
    gets a salt count, ``lanes``, that scales with its number of holders. Holders are assigned a salt by hash, and the
    child's positions are replicated for every salt.
    """

    def __init__(self, weights: DataFrame, holders_per_lane: int = HOLDERS_PER_SALT):
        model_refs = weights.selectExpr(
            "stack(2, model_id, NULL, symbol, model_id) AS (model_id, holder)"
        )
        holder = F.col("holder")
        holder_count = F.approx_count_distinct("holder", rsd=0.2)
        roles = model_refs.groupBy("model_id").agg(
            F.max(holder.isNull()).alias("portfolio"),
            F.max(holder.isNotNull()).alias("child"),
            (F.floor(holder_count / holders_per_lane) + 1).alias("lanes"),
        )
        super().__init__(
            roles,
            F.count_if(F.col("lanes") > 1),
            F.count_if(F.col("portfolio") & F.col("child")),
        )
        self.crowded, self.nested = self.measured

    def meet(
        self, edges: DataFrame, positions: DataFrame, time_cols: Sequence[str]
    ) -> DataFrame:
        """Join each edge from a ``holder`` to the positions of its child, ``model_id``, at the same time."""
        join_keys = ["model_id", *time_cols]
        if self.crowded:
            num_partitions = get_shuffle_partitions(edges.sparkSession)

            def salt_and_repartition(df: DataFrame, salt_expr: str) -> DataFrame:
                salted = self.join(df, ["model_id"]).select(
                    *df.columns, F.expr(salt_expr).alias("lane")
                )
                return salted.repartition(num_partitions, *join_keys)

            join_keys.append("lane")
            edges = salt_and_repartition(edges, "pmod(xxhash64(holder), lanes)")
            positions = salt_and_repartition(
                positions, "explode(sequence(0, lanes - 1))"
            )
        # Never broadcast entries: they are many times larger than Spark's file-based size estimate.
        return edges.join(positions.hint("merge"), join_keys)


def inherited_positions(
    weights: DataFrame,
    positions: DataFrame,
    roles: ModelRoles,
    time_cols: Sequence[str] = ("ts",),
    value_cols: Sequence[str] = ("pos",),
) -> DataFrame:
    """Return the positions that portfolios inherit from direct children, as unaggregated weight * position terms.

    Both inputs and the result use the entry schema: ``model_id``, ``kind``, ``symbol``, the ``time_cols`` to
    join on, and the ``value_cols``. A weight's ``symbol`` identifies the child. A missing child contributes
    nothing, and weights are not normalised. ``roles`` must be built from these weights or a superset.
    """
    edges = weights.selectExpr(
        "model_id AS holder",
        "symbol AS model_id",
        *time_cols,
        *[f"{name} AS weight_{name}" for name in value_cols],
    )
    terms = [f"weight_{name} * {name} AS {name}" for name in value_cols]
    return roles.meet(edges, positions, time_cols).selectExpr(
        "holder AS model_id", "kind", "symbol", *time_cols, *terms
    )


def portfolio_passes(edges: DataFrame, depth: int) -> DataFrame:
    """Plan in which of ``depth`` passes each model is computed and read.

    ``edges`` go from a ``model_id`` to a child ``symbol``. A model's ``height`` is the length of the longest path below
    it, capped at ``depth``. Its result does not change after the pass with that number, so it is ``computed`` only in
    that pass, unless it lies below a cycle or a path longer than ``depth``, which also need its intermediate results.
    It is ``read`` in every pass that computes one of its holders.
    """
    edges = edges.selectExpr("model_id AS holder", "symbol AS model_id")
    model_refs = edges.selectExpr(
        "stack(2, holder, model_id, NULL, holder) AS (holder, model_id)"
    ).distinct()
    heights = edges.selectExpr("holder AS model_id", "1 AS height").distinct()
    for _ in range(depth - 1):
        child_heights = edges.join(heights, "model_id", "left").groupBy(
            F.col("holder").alias("model_id")
        )
        heights = child_heights.agg(F.expr("max(coalesce(height, 0)) + 1 AS height"))
    model_refs, max_height = materialize_with_metrics(
        model_refs.join(heights, "model_id", "left").fillna(0), F.max("height")
    )
    passes = model_refs.filter("holder IS NULL").selectExpr(
        "model_id", "array(height) AS computed"
    )
    for _ in range(max_height):
        holder_passes = model_refs.join(
            passes.selectExpr("model_id AS holder", "computed"), "holder", "left"
        )
        read_passes = holder_passes.groupBy("model_id", "height").agg(
            F.expr("array_distinct(flatten(collect_set(computed))) AS read")
        )
        required_passes = F.transform(
            "read", lambda pass_number: F.least("height", pass_number - 1)
        )
        passes = read_passes.withColumn(
            "computed", F.sort_array(F.array_union(F.array("height"), required_passes))
        )
    return passes


def look_through(
    entries: DataFrame,
    depth: int,
    time_cols: Sequence[str] = ("ts",),
    value_cols: Sequence[str] = ("pos",),
    holders_per_lane: int = HOLDERS_PER_SALT,
    size: int = 0,
) -> DataFrame:
    """Add the weighted positions of each portfolio's descendants to its own positions.

    Starting from own positions, ``holdings = own + sum of weight * child's previous holdings`` is applied ``depth``
    times, including along cycles. A child's holdings are summed before weighting, so one that nets to exactly 0
    contributes exactly 0. Models without weights never change and are not shuffled unless they are children, and a
    portfolio is computed only in the passes whose result is used; see ``portfolio_passes``. ``entries`` is read several
    times; its weight rows are returned unchanged. Its ``size``, if known, determines the partition count; see
    ``repartition_by_keys``.
    """
    entries, sums = entries.select(*SERIES_KEYS, *time_cols, *value_cols), [
        F.expr(f"sum({name}) AS {name}") for name in value_cols
    ]
    is_weight = F.col("kind") == WEIGHT
    weights = materialize(entries.filter(is_weight))
    edges = materialize(weights.select("model_id", "symbol").distinct())
    roles = ModelRoles(edges, holders_per_lane)
    if not roles.count or not depth:
        return entries
    # A checkpoint would propagate the size estimate of this plan's many joins to every pass; see ``materialize_step``.
    passes = Lookup(
        materialize_as_parquet(portfolio_passes(edges, depth if roles.nested else 1)),
        F.max("height"),
    )
    weights = passes.join(weights, ["model_id"])
    annotated = passes.join(entries, ["model_id"], "left")
    # Element i holds the positions of the models computed in pass i. Element 0 holds every model's own positions.
    pass_results = [annotated.filter(~is_weight)]

    def get_positions_after(last_pass: Column, condition: Column) -> DataFrame:
        return union_all(
            df.filter(condition & (last_pass == i)).select(entries.columns)
            for i, df in enumerate(pass_results)
        )

    for pass_number in range(1, passes.measured[0] + 1):
        is_scheduled = F.array_contains("computed", pass_number)
        children = get_positions_after(
            F.least("height", F.lit(pass_number - 1)),
            F.array_contains("read", pass_number),
        )
        children = repartition_by_keys(children, size, "model_id", *time_cols)
        inherited = inherited_positions(
            weights.filter(is_scheduled), children, roles, time_cols, value_cols
        )
        terms = repartition_by_keys(
            pass_results[0]
            .filter(is_scheduled)
            .select(entries.columns)
            .unionByName(inherited),
            size,
            *SERIES_KEYS,
            *time_cols,
        )
        pass_results.append(
            passes.join(
                materialize(terms.groupBy(*SERIES_KEYS, *time_cols).agg(*sums)),
                ["model_id"],
            )
        )
    is_portfolio = (F.col("height") > 0).eqNullSafe(True)
    unchanged = annotated.filter(is_weight | ~is_portfolio).select(entries.columns)
    return unchanged.unionByName(get_positions_after(F.col("height"), is_portfolio))


def split_own_and_inherited(entries: DataFrame) -> DataFrame:
    """Split each portfolio's positions into its ``own`` and those ``inherited`` from direct children.

    A child contributes only its own positions, matched on the portfolio's exact timestamp.
    """
    weights = entries.filter(F.col("kind") == WEIGHT)
    positions = entries.filter(F.col("kind") == POSITION)
    own = positions.join(
        weights.select("model_id", "ts").distinct(), ["model_id", "ts"], "left_semi"
    )
    keys = ["model_id", "ts", "symbol"]
    contributions = own.selectExpr(*keys, "pos AS own", "0D AS inherited").unionByName(
        inherited_positions(weights, positions, ModelRoles(weights)).selectExpr(
            *keys, "0D AS own", "pos AS inherited"
        )
    )
    totals = contributions.groupBy(*keys).agg(
        F.sum("own").alias("own"), F.sum("inherited").alias("inherited")
    )
    return totals.withColumn("pos", F.col("own") + F.col("inherited"))


def equal_weight_positions(snapshots: DataFrame) -> DataFrame:
    """Return the mean position per timestamp and symbol across the ``models`` with a snapshot at that timestamp.

    Flat and weight-only snapshots count as zeros, which an average over entries alone would miss.
    """
    model_counts = snapshots.groupBy("ts").agg(F.count("*").alias("models"))
    totals = explode_positions(snapshots).groupBy("ts", "symbol")
    totals = totals.agg(F.sum("pos").alias("pos"), F.count("*").alias("holders"))
    return totals.join(model_counts, "ts", "left").withColumn(
        "pos", F.col("pos") / F.col("models")
    )
