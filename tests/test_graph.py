"""Test the graph operators against pure-Python reference implementations."""

import random
from collections import defaultdict

import pytest

from ringledger.operators.graph import connected_components, resolve_chains
from tests.support import to_multiset, make_df


def path(prefix: str, length: int) -> list[tuple[str, str]]:
    return [(f"{prefix}{n:03}", f"{prefix}{n + 1:03}") for n in range(length)]


def walk(links: dict[str, str], node: str) -> tuple[str | None, int | None]:
    for hops in range(len(links) + 1):
        if node not in links:
            return node, hops
        node = links[node]
    return None, None


def find_connected_components(edges: list[tuple[str, str]]) -> set[frozenset[str]]:
    components = {node: frozenset([node]) for edge in edges for node in edge}
    for a, b in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    return set(components.values())


@pytest.mark.parametrize("longest", [0, 3, 4, 5, 16, 150])
def test_resolve_chains_finds_terminal_nodes(spark, longest):
    links = dict(path("chain", longest) + path("loop", 8) + path("tail", 20))
    links |= {"loop008": "loop000", "tail020": "loop003", "self": "self"}
    links |= {f"fan{n}": "chain000" for n in range(30 * bool(longest))}

    resolved_df = resolve_chains(
        make_df(spark, "node string, target string", links.items())
    )

    assert to_multiset(resolved_df) == to_multiset(
        (node, target, *walk(links, node)) for node, target in links.items()
    )


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(3)
    edges = (
        path("line", 120)
        + [("hub", f"spoke{n}") for n in range(200)]
        + [("alone", "alone")]
    )
    edges += [
        (f"r{rng.randrange(150)}", f"r{rng.randrange(150)}") for _ in range(110)
    ] * 2

    labels = connected_components(make_df(spark, "a string, b string", edges)).collect()

    members = defaultdict(set)
    for node, component in labels:
        members[component].add(node)
    assert set(map(frozenset, members.values())) == find_connected_components(edges)
    assert all(component == min(nodes) for component, nodes in members.items())
    assert len(labels) == len({node for edge in edges for node in edge})
