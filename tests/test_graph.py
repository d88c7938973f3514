"""Tests for the graph algorithms against pure-Python reference implementations."""

import random
from collections import Counter, defaultdict
from functools import cache

import pytest
from pyspark.sql import functions as F

from trackrecord.operators import graph
from trackrecord.session import create_literal_df

pytestmark = pytest.mark.usefixtures("overlapping")


def random_edges(seed: int, num_nodes: int, max_edges: int) -> set[tuple[str, str]]:
    rng = random.Random(seed)
    return {
        (f"m{rng.randrange(num_nodes)}", f"m{rng.randrange(num_nodes)}")
        for _ in range(max_edges)
    }


def chain_edges(length: int) -> set[tuple[str, str]]:
    return {(f"c{index}", f"c{index + 1}") for index in range(length)}


GRAPHS = {
    "empty": set(),
    "sparse": random_edges(1, 60, 55),
    "tangled": random_edges(2, 40, 64),
    "deep": chain_edges(35),
    "ring": chain_edges(12) | {("c12", "c0")},
    "path between loops": chain_edges(8) | {("c0", "c0"), ("c8", "c8")},
    "hub": {
        edge
        for index in range(200)
        for edge in [(f"parent{index}", "hub"), ("hub", f"child{index}")]
    },
}


def create_edges_df(spark, edges):
    return create_literal_df(spark, edges, "model_id string, child_id string")


def shortest_path_lengths(start: str, edges) -> dict[str, int]:
    distances, frontier, distance = {}, {start}, 0
    while frontier:
        distance += 1
        frontier = {
            child for parent, child in edges if parent in frontier
        } - distances.keys()
        distances |= dict.fromkeys(frontier, distance)
    return distances


@pytest.mark.parametrize("name", GRAPHS)
def test_heights(spark, name):
    edges = GRAPHS[name]

    def compute_height(model: str) -> int | None:
        if any(
            descendant in shortest_path_lengths(descendant, edges)
            for descendant in shortest_path_lengths(model, edges)
        ):
            return None
        frontier, height = {model}, 0
        while frontier := {child for parent, child in edges if parent in frontier}:
            height += 1
        return height

    actual = graph.heights(create_edges_df(spark, GRAPHS[name])).collect()
    assert dict(actual) == {
        parent: compute_height(parent) for parent in {parent for parent, _ in edges}
    }


@pytest.mark.parametrize("name", GRAPHS)
def test_find_cycle_members(spark, name):
    actual = graph.find_cycle_members(create_edges_df(spark, GRAPHS[name])).collect()
    expected = {
        parent
        for parent, _ in GRAPHS[name]
        if parent in shortest_path_lengths(parent, GRAPHS[name])
    }
    assert sorted(model for (model,) in actual) == sorted(expected)


@pytest.mark.parametrize("name", GRAPHS)
def test_assign_families(spark, name):
    undirected_edges = GRAPHS[name] | {
        (child, parent) for parent, child in GRAPHS[name]
    }
    component_ids = {
        model: min(shortest_path_lengths(model, undirected_edges))
        for model in dict(undirected_edges)
    }
    actual = graph.assign_families(create_edges_df(spark, GRAPHS[name])).collect()
    assert sorted(actual) == sorted(
        (model, component_id)
        for model, component_id in component_ids.items()
        if model != component_id
    )


@pytest.mark.parametrize("name", GRAPHS)
def test_shortest_distances(spark, name):
    actual = graph.shortest_distances(
        *[create_edges_df(spark, GRAPHS[name])] * 2
    ).collect()
    expected = [
        (model, *node_and_distance)
        for model in dict(GRAPHS[name])
        for node_and_distance in shortest_path_lengths(model, GRAPHS[name]).items()
    ]
    assert sorted(actual) == sorted(expected)


@pytest.mark.parametrize("name", GRAPHS)
def test_resolve_positions(spark, name):
    edges = GRAPHS[name]
    models = sorted({model for edge in GRAPHS[name] for model in edge})
    direct_positions = [
        (model, f"s{index % 5}", float(index + 1))
        for index, model in enumerate(models)
        if index % 4
    ]
    cycle_members = {
        model for model in models if model in shortest_path_lengths(model, edges)
    }
    unresolvable_models = {
        model
        for model in models
        if cycle_members & shortest_path_lengths(model, edges).keys()
    }

    @cache
    def resolve_holdings(model: str) -> Counter:
        holdings = Counter(
            {symbol: pos for holder, symbol, pos in direct_positions if holder == model}
        )
        for child in (child for parent, child in edges if parent == model):
            holdings.update(
                {symbol: -0.75 * pos for symbol, pos in resolve_holdings(child).items()}
            )
        return holdings

    positions_df, unresolved_df = graph.resolve_positions(
        create_edges_df(spark, edges).withColumn("weight", F.lit(-0.75)),
        create_literal_df(
            spark, direct_positions, "model_id string, symbol string, pos double"
        ),
    )
    assert {model for (model,) in unresolved_df.collect()} == unresolvable_models
    actual = {
        (model, symbol): pos
        for model, symbol, pos in positions_df.collect()
        if model not in unresolvable_models
    }
    resolvable_models = set(models) - unresolvable_models
    assert actual == pytest.approx(
        {
            (model, symbol): pos
            for model in resolvable_models
            for symbol, pos in resolve_holdings(model).items()
        }
    )


def test_aggregate_paths_matches_brute_force_enumeration(spark):
    edges = {
        (parent, child) for parent, child in random_edges(3, 14, 90) if parent < child
    } | chain_edges(20)
    depths_by_endpoints = defaultdict(list)
    paths = [(*edge, 1) for edge in edges]
    for start, end, depth in paths:
        depths_by_endpoints[start, end].append(depth)
        paths += [(start, child, depth + 1) for parent, child in edges if parent == end]
    expected = [
        (
            *endpoints,
            sum((-0.5) ** depth for depth in depths),
            len(depths),
            min(depths),
            max(depths),
        )
        for endpoints, depths in depths_by_endpoints.items()
    ]
    totals_df = graph.aggregate_paths(
        create_edges_df(spark, edges).withColumn("weight", F.lit(-0.5))
    )
    assert sorted(totals_df.collect()) == sorted(expected)


def test_aggregate_paths_counts_without_enumerating(spark):
    layered_edges = [
        (f"{src_side}{layer}", f"{dst_side}{layer + 1}")
        for layer in range(70)
        for src_side in "lr"
        for dst_side in "lr"
    ]
    totals_df = graph.aggregate_paths(
        create_edges_df(spark, layered_edges).withColumn("weight", F.lit(0.5))
    )
    totals_by_member = {
        row.member_id: (row.paths, row.weight)
        for row in totals_df.filter("model_id = 'l0'").collect()
    }
    assert totals_by_member["r60"] == (2**59, 0.5)
    assert totals_by_member["r70"] == (None, 0.5)
