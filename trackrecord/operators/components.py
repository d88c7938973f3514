"""Distributed connected components for graphs of any size."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackrecord.operators.joins import Lookup, join_lookup
from trackrecord.sources.scratch import (
    materialize,
    materialize_with_metrics,
    materialize_step,
)


def connected_components(pairs: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its connected component.

    ``pairs`` is a two-column edge list. Alternates the large-star and small-star steps of
    Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Each neighbourhood is reduced by an
    aggregation, so a high-degree node needs no dedicated task. Edges always point from the larger node to the smaller.
    """
    edges = pairs.toDF("a", "b").selectExpr(
        "greatest(a, b) AS node", "least(a, b) AS other"
    )
    edges = materialize(edges.filter("node != other"))
    for iteration in count():
        min_neighbours = Lookup(
            edges.groupBy("node").agg(F.min("other")).toDF("other", "root")
        )
        # Large star: redirect each edge from its smaller endpoint to that endpoint's smallest neighbour.
        redirected = min_neighbours.join(edges, ["other"], "left").groupBy(
            "node", F.coalesce("root", "other").alias("other")
        )
        edges, num_edges, num_redirected = materialize_with_metrics(
            redirected.agg(F.count("root").alias("moves")), F.count("*"), F.sum("moves")
        )
        if not num_redirected and num_edges == min_neighbours.count:
            return edges.selectExpr("node", "other AS root")
        # Small star: connect each node and all its smaller neighbours to the smallest of them.
        with_root = join_lookup(
            edges, edges.groupBy("node").agg(F.min("other").alias("root")), ["node"]
        )
        edges = materialize_step(
            with_root.selectExpr(
                "if(other = root, node, other) AS node", "root AS other"
            ),
            iteration,
        )
