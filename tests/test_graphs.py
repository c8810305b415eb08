"""Compare the graph algorithms with pure Python reference implementations."""

import itertools
import random
from collections import Counter

import pytest

from chattermill.operators.graphs import (
    connected_components,
    build_cooccurrence_edges,
    page_rank,
    find_roots,
)
from tests.builders import make_df
from tests.comparing import collect_sorted_rows


def find_connected_components(edges) -> list[tuple]:
    """Return sorted (node, smallest node in its component) pairs, excluding self-pairs."""
    components = {}
    for a, b in edges:
        merged = components.get(a, {a}) | components.get(b, {b})
        components.update(dict.fromkeys(merged, merged))
    return sorted(
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    )


def test_find_roots_resolves_deep_chains_and_returns_null_for_cycles(spark):
    chain = [(node, node - 1) for node in range(1, 3001)]
    cycles = [
        (-1, -1),
        (-2, -3),
        (-3, -4),
        (-4, -2),
        *((node, node + 1) for node in range(-90, -4)),
    ]
    roots_df = find_roots(make_df(spark, "node bigint, target bigint", chain + cycles))
    expected = [(node, None, None) for node, _ in sorted(cycles)] + [
        (node, 0, node) for node, _ in chain
    ]
    assert collect_sorted_rows(roots_df, "node", "target", "steps") == expected


def test_connected_components_on_chain_star_and_random_edges(spark):
    rng = random.Random(3)
    edges = list(itertools.pairwise(rng.sample(range(400), 400)))
    edges += [(700, node) for node in range(500, 900)]
    edges += [(rng.randint(1000, 1400), rng.randint(1000, 1400)) for _ in range(250)]
    assert collect_sorted_rows(
        connected_components(make_df(spark, "a int, b int", edges))
    ) == find_connected_components(edges)


@pytest.mark.parametrize("flooded", [0, 100])
@pytest.mark.parametrize("seed", range(2))
def test_cooccurrence_edges_yield_same_components_as_all_pairs(spark, seed, flooded):
    rng = random.Random(seed)
    sizes = rng.choices([1, 2, 3, 4, 25], [10, 10, 10, 10, 1], k=200)
    baskets = [
        sorted({*rng.sample(range(400), size), *rng.choice([[0], []])})
        for size in sizes
    ]
    baskets += [
        sorted({*rng.sample(range(500, 560), 50), rng.randrange(2000)})
        for _ in range(flooded)
    ]
    pair_counts = Counter(
        pair for items in baskets for pair in itertools.combinations(items, 2)
    )
    edges_df = build_cooccurrence_edges(
        make_df(spark, "basket int, items array<int>", list(enumerate(baskets)))
    )
    assert find_connected_components(
        collect_sorted_rows(edges_df)
    ) == find_connected_components(pair for pair, n in pair_counts.items() if n > 1)


def test_large_baskets_avoid_quadratic_edge_count(spark):
    baskets = [(1, list(range(20_000))), (2, list(range(1, 20_001)))]
    assert (
        build_cooccurrence_edges(
            make_df(spark, "basket int, items array<int>", baskets)
        ).count()
        == 19_998
    )


def test_many_overlapping_baskets_avoid_quadratic_edge_count(spark):
    baskets = [(basket_id, [*range(100), 1000 + basket_id]) for basket_id in range(200)]
    assert (
        build_cooccurrence_edges(
            make_df(spark, "basket int, items array<int>", baskets)
        ).count()
        == 99
    )


@pytest.mark.parametrize("iterations", [0, 1, 7])
def test_page_rank_matches_reference_power_iteration(spark, iterations):
    rng = random.Random(5)
    weights = Counter(
        (rng.randrange(20), rng.choice([0, rng.randrange(30)])) for _ in range(150)
    )
    nodes = {node for edge in weights for node in edge}
    out_weights = Counter(source for source, _ in weights.elements())
    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(iterations):
        dangling_mass = sum(scores[node] for node in nodes if not out_weights[node])
        contributions = dict.fromkeys(nodes, dangling_mass / len(nodes))
        for (source, target), weight in weights.items():
            contributions[target] += scores[source] * weight / out_weights[source]
        scores = {
            node: 0.15 / len(nodes) + 0.85 * contributions[node] for node in nodes
        }

    edges_df = make_df(
        spark,
        "source int, target int, weight bigint",
        [(*edge, n) for edge, n in weights.items()],
    )
    assert dict(
        collect_sorted_rows(page_rank(edges_df, iterations, 0.85), "node", "score")
    ) == pytest.approx(scores, rel=1e-9)
