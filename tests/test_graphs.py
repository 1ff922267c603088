"""Tests for graph operators against sequential reference implementations."""

import random

from quotelake.operators.graphs import connected_components, resolve_terminal_nodes
from tests.support import create_df, sort_rows, collect_sorted_rows


def traverse_successors(successors: dict, node: int) -> tuple:
    current, hops = node, 0
    while current in successors:
        current, hops = successors[current], hops + 1
        if hops > len(successors):
            return node, None, None
    return node, current, hops


def test_resolve_terminal_nodes_handles_long_chains_merges_and_cycles(spark):
    rng = random.Random(0)
    chain = {n: n + 1 for n in range(130)}
    cycles = {200: 201, 201: 200, 202: 203, 203: 204, 204: 202, 205: 202}
    random_edges = {n: rng.randrange(420) for n in range(300, 400)}
    successors = {**chain, **cycles, **random_edges}
    paths_df = resolve_terminal_nodes(
        create_df(spark, "node int, successor int", list(successors.items()))
    )
    assert collect_sorted_rows(paths_df) == sort_rows(
        traverse_successors(successors, node) for node in successors
    )


def test_resolve_terminal_nodes_terminates_on_cycle_only_graph(spark):
    paths_df = resolve_terminal_nodes(
        create_df(spark, "node int, successor int", [(1, 2), (2, 1)])
    )
    assert collect_sorted_rows(paths_df) == [(1, None, None), (2, None, None)]


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(0)
    chain = rng.sample(range(100), 100)
    edges = [*zip(chain, chain[1:]), *((199, n) for n in range(150, 200)), (150, 199)]
    edges += [(rng.randrange(300, 500), rng.randrange(300, 500)) for _ in range(120)]
    components = {node: {node} for edge in edges for node in edge}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    expected = [
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    ]
    assert collect_sorted_rows(
        connected_components(create_df(spark, "a int, b int", edges))
    ) == sort_rows(expected)
