"""Test the distributed graph traversals against sequential reference implementations."""

import random
from collections import Counter, defaultdict, deque
from itertools import pairwise

import pytest

from gradetrail.operators import graphs
from tests.support import create_df, tuples

EDGE_SCHEMA = "source bigint, target bigint"


def compute_hop_distances(start, edges):
    adjacency = defaultdict(list)
    for source, target in edges:
        adjacency[source].append(target)
    hops, queue = {start: 0}, deque([start])
    while queue:
        node = queue.popleft()
        for target in adjacency[node]:
            if target not in hops:
                hops[target] = hops[node] + 1
                queue.append(target)
    return hops


def generate_random_edges(seed):
    """Generate random edges with self-loops, duplicates, a hub and a long path of shuffled IDs."""
    rng = random.Random(seed)
    edges = [(rng.randrange(120), rng.randrange(120)) for _ in range(130)]
    hub_edges = [(500, 400 + n) for n in range(30)] + [
        (450 + n, 500) for n in range(30)
    ]
    return (
        edges
        + edges[:5]
        + [(7, 7)]
        + hub_edges
        + list(pairwise(rng.sample(range(-300, 0), 300)))
    )


@pytest.fixture
def tables_written(monkeypatch):
    """Record the row count of each table materialized by the graph traversals."""
    row_counts = []
    materialize = graphs.materialize

    def materialize_and_count(df):
        materialized_df = materialize(df)
        row_counts.append(materialized_df.count())
        return materialized_df

    monkeypatch.setattr(graphs, "materialize", materialize_and_count)
    return row_counts


def test_distinguishes_chains_from_cycles_of_any_length(spark, tables_written):
    nodes = iter(random.Random(0).sample(range(-5000, 5000), 10000))
    chains = [
        [next(nodes) for _ in range(size)] for size in (2, 5, 6, 7, 25, 26, 27, 3000)
    ]
    cycles = [[next(nodes) for _ in range(size)] for size in (1, 2, 3, 5, 25, 26, 700)]
    paths = chains + [[*cycle, cycle[0]] for cycle in cycles]
    edges = [edge for path in paths for edge in pairwise(path)]

    terminals_df = graphs.find_terminal_nodes(create_df(spark, EDGE_SCHEMA, edges))

    assert tuples(terminals_df.filter("NOT on_ring"), "node", "end", "hops") == Counter(
        (node, chain[-1], len(chain) - position)
        for chain in chains
        for position, node in enumerate(chain[:-1], start=1)
    )
    assert tuples(terminals_df.filter("on_ring"), "node", "least") == Counter(
        (node, min(cycle)) for cycle in cycles for node in cycle
    )
    assert len(tables_written) == 5


@pytest.mark.parametrize("seed", [1, 2])
def test_connected_components_match_bfs(spark, seed):
    edges = generate_random_edges(seed)
    undirected_edges = edges + [edge[::-1] for edge in edges]
    root_by_node = {
        node: min(compute_hop_distances(node, undirected_edges))
        for node, _ in undirected_edges
    }

    components_df = graphs.connected_components(create_df(spark, EDGE_SCHEMA, edges))

    assert tuples(components_df, "node", "component") == Counter(
        (node, root) for node, root in root_by_node.items() if node != root
    )


@pytest.mark.parametrize("every", [1, 7])
def test_distances_match_bfs(spark, every):
    edges = generate_random_edges(3)
    targets = {*range(0, 120, 9), *range(400, 420), edges[-1][1], edges[-200][1], 9999}
    sources = {source for source, _ in edges if source % every == 0}

    distances_df = graphs.distances(
        create_df(spark, EDGE_SCHEMA, edges),
        *(
            create_df(spark, "node bigint", [(node,) for node in nodes])
            for nodes in (sources, targets)
        ),
    )

    assert tuples(distances_df) == Counter(
        (source, target, hops)
        for source in sources
        for target, hops in compute_hop_distances(source, edges).items()
        if target in targets and hops
    )


def test_intermediate_tables_scale_linearly_for_source_and_target_chains(
    spark, tables_written
):
    chain_length = 2000
    target_chain_df = spark.range(chain_length).selectExpr(
        "id AS source", "id + 1 AS target"
    )
    source_chain_df = spark.range(1, chain_length + 1).selectExpr(
        "-id - 1 AS source", "-id AS target"
    )
    nodes_df = spark.range(-chain_length - 1, chain_length + 1)

    distances_df = graphs.distances(
        target_chain_df.union(source_chain_df),
        starts=nodes_df.filter("id = 0 OR id < -1"),
        goals=nodes_df.filter("id = -1 OR id > 0"),
    )

    lengths = range(1, chain_length + 1)
    expected = [(0, hops, hops) for hops in lengths] + [
        (-hops - 1, -1, hops) for hops in lengths
    ]
    assert tuples(distances_df) == Counter(expected)
    assert max(tables_written) <= 2 * chain_length
