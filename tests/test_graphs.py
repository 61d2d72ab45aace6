"""Tests for graph operators, using pure-Python graph traversal as a reference."""

import random
from itertools import pairwise

from marksdue.operators.graphs import connected_components, resolve_chains
from marksdue.runtime import create_small_df
from tests.support import collect_tuples


def follow_links(links, node):
    visited = []
    while links.get(node, node) != node:
        if node in visited:
            return None
        visited.append(node)
        node = links[node]
    return node, len(visited)


def test_resolves_long_chains_and_detects_cycles(spark):
    rng = random.Random(1)
    links = {node: rng.randrange(110) for node in range(100)}
    links |= dict(pairwise(range(1000, 1300)))
    links |= dict(pairwise([*range(2000, 2070), 2038]))
    links |= {3000: 3001, 3001: 3001}
    actual = collect_tuples(
        resolve_chains(create_small_df(spark, links.items(), "node int, target int"))
    )
    assert len(actual) == len(links)
    assert {
        node: (end_node, hops) if is_resolved else None
        for node, end_node, hops, is_resolved in actual
    } == {node: follow_links(links, node) for node in links}


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(2)
    edges = [(rng.randrange(200), rng.randrange(200)) for _ in range(130)]
    edges += pairwise(rng.sample(range(1000, 1100), 100))
    edges += [(2500, leaf) for leaf in range(2000, 3000)] * 2
    components = {node: {node} for edge in edges for node in edge}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components[src].update(components[dst])
            components.update(dict.fromkeys(components[dst], components[src]))
    expected = [
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    ]
    components_df = connected_components(
        create_small_df(spark, edges, "one int, other int")
    )
    assert sorted(collect_tuples(components_df)) == sorted(expected)
