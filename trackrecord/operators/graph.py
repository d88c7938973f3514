"""Graph algorithms on the portfolio hierarchy.

``edges`` has one row per ``model_id`` and ``child_id``. Every loop checkpoints its state to the shared directory
and runs until convergence, so there is no limit on depth. Except where the result itself lists pairs,
the state is never larger than the graph.
"""

from collections.abc import Callable
from functools import partial
from itertools import count
from operator import add, mul

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackrecord.operators.components import connected_components
from trackrecord.operators.joins import Lookup, join_lookup, salted_join
from trackrecord.session import run_concurrently
from trackrecord.sources.scratch import materialize, materialize_step


def heights(edges: DataFrame) -> DataFrame:
    """Return the nesting ``height`` of each model with an outgoing edge, or null if it reaches a cycle.

    Every edge tracks the longest path found through it. In each iteration, an edge is resolved once its child
    is, and an edge whose child has a single unresolved successor jumps to it (pointer jumping), which halves
    each chain. Edges that are never resolved lead to a cycle.
    """
    state = edges.selectExpr("model_id", "child_id", "1D AS length", "1D AS height")
    is_resolved = F.col("child_id").isNull()
    unresolved_count = state.count()
    for step in count():
        children = state.groupBy("model_id").agg(
            F.max("height").alias("child_height"),
            F.min("child_id").alias("onward"),
            (F.min("child_id") < F.max("child_id")).alias("forks"),
            F.max("length").alias("onward_length"),
        )
        children = children.withColumnRenamed("model_id", "child_id")
        advanced = join_lookup(
            state.filter(~is_resolved), children, ["child_id"], "left"
        ).selectExpr(
            "model_id",
            "if(forks, child_id, onward) AS child_id",
            "if(forks, length, length + onward_length) AS length",
            "greatest(height, length + child_height) AS height",
        )
        state = materialize_step(
            advanced.unionByName(state.filter(is_resolved)).hint("rebalance"), step
        )
        unresolved_count, previous_count = (
            state.filter(~is_resolved).count(),
            unresolved_count,
        )
        if unresolved_count in (0, previous_count):
            break
    height = F.when(F.count("child_id") == 0, F.max("height"))
    return state.groupBy("model_id").agg(height.cast("int").alias("height"))


def resolve_positions(
    edges: DataFrame, positions: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return each model's ``pos`` per ``symbol``, resolved over all weighted edges, and the models that reach a cycle.

    Positions of models that reach a cycle are undefined. In each iteration, a portfolio inherits the positions and
    the edge of every child with at most one edge left. This halves each chain and never increases the edge count.
    """
    edge_count = edges.count()
    for step in count():
        annotated = _with_onward_link(edges)
        child_positions = positions.withColumnRenamed("model_id", "child_id")
        inherited = salted_join(
            annotated.filter("NOT forks"), child_positions, ["child_id"]
        )
        combined = positions.unionByName(
            inherited.selectExpr("model_id", "symbol", "weight * pos AS pos")
        )
        positions, edges = run_concurrently(
            edges.sparkSession,
            partial(
                materialize_step,
                combined.groupBy("model_id", "symbol").agg(F.sum("pos").alias("pos")),
                step,
            ),
            partial(materialize_step, _contract_chains(annotated, mul, F.sum), step),
        )
        edge_count, previous_count = edges.count(), edge_count
        if edge_count in (0, previous_count):
            break
    return positions, edges.select("model_id").distinct()


def find_cycle_members(edges: DataFrame) -> DataFrame:
    """Return the models that are part of a cycle.

    Models on the same cycle share their descendants and their ancestors, so an edge whose endpoints differ in the
    minimum label of either set is not on a cycle. Once all such edges are pruned, every remaining edge is on one.
    """
    remaining = materialize(edges.select("model_id", "child_id"))
    edge_count = remaining.count()
    for step in count():
        bidirectional = remaining.selectExpr(
            "true AS downward", "model_id AS name", "child_id AS other"
        ).union(remaining.selectExpr("false", "child_id", "model_id"))
        label_pairs = (
            _min_reachable_labels(bidirectional)
            .groupBy("name")
            .agg(
                F.struct(
                    F.max_by("label", "downward"), F.min_by("label", "downward")
                ).alias("mark")
            )
        )
        parents = Lookup(label_pairs.withColumnRenamed("name", "model_id"))
        labeled = parents.join(remaining, ["model_id"])
        matching = join_lookup(
            labeled,
            parents.table.toDF("child_id", "mark"),
            ["child_id", "mark"],
            "left_semi",
        )
        remaining = materialize_step(matching.drop("mark"), step)
        edge_count, previous_count = remaining.count(), edge_count
        if edge_count in (0, previous_count):
            break
    return remaining.select("model_id").distinct()


def _min_reachable_labels(edges: DataFrame) -> DataFrame:
    """Return the ``label`` per ``downward`` flag and ``name``: the minimum reachable vertex, including itself.

    Vertices are ordered by hash, so a chain is split in few iterations regardless of how it is named. Each vertex
    also checks its label's label (pointer jumping), which shortens long paths.
    """
    vertices = edges.select(
        "downward", F.explode(F.array("name", "other")).alias("name")
    ).distinct()
    labels = vertices.withColumn("label", F.col("name"))
    for step in count():
        sources = edges.unionByName(
            labels.selectExpr("downward", "name", "label AS other")
        )
        messages = join_lookup(
            sources, labels.withColumnRenamed("name", "other"), ["downward", "other"]
        ).drop("other")
        candidates = labels.withColumn("held", F.col("label")).unionByName(
            messages, allowMissingColumns=True
        )
        min_label = F.min_by("label", F.struct(F.xxhash64("label"), "label"))
        state = candidates.groupBy("downward", "name").agg(
            min_label.alias("label"), F.max("held").alias("held")
        )
        state = materialize_step(state, step)
        labels = state.drop("held")
        if state.filter(F.col("label") != F.col("held")).isEmpty():
            break
    return labels


def aggregate_paths(edges: DataFrame) -> DataFrame:
    """Aggregate all paths from each model to each ``member_id``. ``edges`` must be weighted and acyclic.

    Returns the total ``weight``, the number of ``paths``, and their ``min_depth`` and ``max_depth``. Each iteration
    doubles the path length covered. A path count that overflows 64 bits is null.
    """
    totals = edges.selectExpr(
        "model_id",
        "child_id AS member_id",
        "true AS longest",
        "weight",
        "1L AS paths",
        "1 AS min_depth",
        "1 AS max_depth",
    )
    aggregates = [
        F.sum("weight").alias("weight"),
        F.when(F.count("paths") == F.count("*"), F.try_sum("paths")).alias("paths"),
        F.min("min_depth").alias("min_depth"),
        F.max("max_depth").alias("max_depth"),
    ]
    for step in count():
        frontier = totals.filter("longest")
        if frontier.isEmpty():
            break
        heads = frontier.selectExpr("member_id AS via", "struct(*) AS head")
        joined = salted_join(
            heads, totals.selectExpr("model_id AS via", "struct(*) AS tail"), ["via"]
        )
        extended = joined.selectExpr(
            "head.model_id",
            "tail.member_id",
            "tail.longest",
            "head.weight * tail.weight AS weight",
            "try_multiply(head.paths, tail.paths) AS paths",
            "head.min_depth + tail.min_depth AS min_depth",
            "head.max_depth + tail.max_depth AS max_depth",
        )
        paths = totals.withColumn("longest", F.lit(False)).unionByName(extended)
        totals = materialize_step(
            paths.groupBy("model_id", "member_id", "longest").agg(*aggregates), step
        )
    return totals.groupBy("model_id", "member_id").agg(*aggregates)


def shortest_distances(edges: DataFrame, terminal_edges: DataFrame) -> DataFrame:
    """Return the minimum hop count, as ``distance``, from each model to each reachable ``target_id``.

    A path is any number of ``edges`` followed by one of ``terminal_edges``, whose children are the targets. Each
    iteration propagates distances from children to their parents and contracts chains.
    """
    distances = materialize(
        terminal_edges.selectExpr("model_id", "child_id AS target_id", "1D AS distance")
    )
    edges = edges.selectExpr("model_id", "child_id", "1D AS weight")
    for step in count():
        messages = salted_join(
            edges, distances.withColumnRenamed("model_id", "child_id"), ["child_id"]
        )
        candidates = distances.withColumn("known", F.col("distance")).unionByName(
            messages.selectExpr(
                "model_id", "target_id", "weight + distance AS distance"
            ),
            allowMissingColumns=True,
        )
        shortest = candidates.groupBy("model_id", "target_id").agg(
            F.min("distance").alias("distance"), F.min("known").alias("known")
        )
        state = materialize_step(shortest, step)
        distances = state.drop("known")
        if state.filter("known IS NULL OR distance < known").isEmpty():
            break
        edges = materialize_step(
            _contract_chains(_with_onward_link(edges), add, F.min), step
        )
    return distances.withColumn("distance", F.col("distance").cast("int"))


def _with_onward_link(edges: DataFrame) -> DataFrame:
    """Add ``forks``, whether each edge's child has several outgoing edges, and one of them, if any, as ``onward``."""
    children = edges.groupBy("model_id").agg(
        (F.count("*") > 1).alias("forks"),
        F.max("child_id").alias("onward"),
        F.max("weight").alias("onward_weight"),
    )
    annotated = join_lookup(
        edges, children.withColumnRenamed("model_id", "child_id"), ["child_id"], "left"
    )
    return annotated.fillna(False, "forks")


def _contract_chains(
    edges: DataFrame,
    combine_serial: Callable[[Column, Column], Column],
    merge_parallel: Callable[[Column], Column],
) -> DataFrame:
    """Drop edges to leaves, and redirect edges whose child has a single outgoing edge to that child's successor."""
    child = F.when(F.col("forks"), F.col("child_id")).otherwise(F.col("onward"))
    weight = F.when(F.col("forks"), F.col("weight")).otherwise(
        combine_serial(F.col("weight"), F.col("onward_weight"))
    )
    remaining = edges.filter(F.col("onward").isNotNull()).groupBy(
        "model_id", child.alias("child_id")
    )
    return remaining.agg(merge_parallel(weight).alias("weight"))


def assign_families(edges: DataFrame) -> DataFrame:
    """Return each model's ``family_id``, the smallest ID in its connected component. That model itself is omitted."""
    return connected_components(edges.select("model_id", "child_id")).toDF(
        "model_id", "family_id"
    )
