"""Check shortest paths against BFS, and leftover link traces against hand-computed results."""

import random
from collections import Counter, defaultdict
from itertools import pairwise, permutations

import pytest

from gradetrail.jobs.lineage.traces import leftover_link_trace
from gradetrail.operators import graphs, routes
from tests.support import (
    create_df,
    make_inspection,
    link_lines,
    school,
    tuples,
    write_tables,
)

EDGES = "source bigint, target bigint, mark int"
PAIRS = "source bigint, target bigint"


def breadth_first_search(marks, source):
    """Return the hop count and first non-null mark on the shortest path to each reachable node.

    Neighbours are visited in sorted order, so ties go to the lexicographically smallest path.
    """
    adjacency = defaultdict(list)
    for src, dst in sorted(marks):
        adjacency[src].append(dst)
    visited, queue = {source: (0, None)}, [source]
    for node in queue:
        hops, mark = visited[node]
        for dst in adjacency[node]:
            if dst not in visited:
                visited[dst] = hops + 1, mark or marks[node, dst]
                queue.append(dst)
    return visited


@pytest.mark.parametrize("hub_pairs", [10_000, 3], ids=["without hubs", "with hubs"])
def test_shortest_routes_match_breadth_first_search(spark, monkeypatch, hub_pairs):
    rng = random.Random(hub_pairs)
    nodes = rng.sample(range(-20, 20), 40)
    layered_edges = [
        (a, b) for n, a in enumerate(nodes[:20]) for b in nodes[n // 2 * 2 + 2 :][:2]
    ]
    edges = {
        *rng.sample(layered_edges, 32),
        *pairwise(nodes[20:]),
        (nodes[33], nodes[3]),
        (5, 5),
    }
    marks = {
        edge: rng.choice([None, number]) for number, edge in enumerate(edges, start=1)
    }
    pairs = rng.sample(list(permutations(nodes, 2)), 400)
    monkeypatch.setattr(routes, "_HUB_PAIRS", hub_pairs)

    edges_df = create_df(spark, EDGES, [(*edge, mark) for edge, mark in marks.items()])
    routes_df = routes.shortest_routes(edges_df, create_df(spark, PAIRS, pairs))

    searches = (
        (source, target, breadth_first_search(marks, source))
        for source, target in pairs
    )
    assert tuples(routes_df) == Counter(
        (s, t, *paths[t]) for s, t, paths in searches if t in paths
    )


def test_shortest_routes_avoid_row_explosion_at_hub(spark, monkeypatch):
    spokes = range(1, 3001)
    row_counts = []
    original_materialize = graphs.materialize

    def spy_materialize(df):
        row_counts.append((materialized_df := original_materialize(df)).count())
        return materialized_df

    for module in (graphs, routes):
        monkeypatch.setattr(module, "materialize", spy_materialize)
    edges_df = create_df(
        spark, EDGES, [edge for n in spokes for edge in [(-n, 0), (0, n, n)]]
    )
    routes_df = routes.shortest_routes(
        edges_df, create_df(spark, PAIRS, [(-n, n) for n in spokes])
    )

    assert tuples(routes_df) == Counter((-n, n, 2, n) for n in spokes)
    assert max(row_counts) < 4 * len(spokes)


def test_leftover_link_trace_reports_each_cause(spark, tmp_path):
    # Each inspection is listed by two schools, of which the first has closed.
    listings = {"a": (1, 5), "b": (10, 12), "c": (20, 22), "d": (30, 31), "e": (40, 41)}
    links = [
        (1, 2),
        (2, 4, "Successor - merged"),
        (2, 3),
        (3, 5, "Successor - split"),
        (4, 5),
    ]
    links += [(10, 11), (11, 12), (12, 10), (22, 21), (21, 20), (30, 32), (31, 32)]
    rows = [(urn, number) for number, urns in listings.items() for urn in urns] + [
        (None, "a")
    ]
    close_dates = {closed_urn: "01-01-2012" for closed_urn, _ in listings.values()}
    input_dir = write_tables(
        tmp_path,
        establishments=[
            school(urn, close_date=close_dates.get(urn)) for urn in range(42)
        ],
        establishment_links=link_lines(*links),
        historical_rows=[
            make_inspection(row_no, *row) for row_no, row in enumerate(rows)
        ],
    )
    assert set(tuples(leftover_link_trace(spark, input_dir))) == {
        (5, "ITSa", 1, "rejected_link", 3, 3, 5, 3),
        (12, "ITSb", 10, "ring", 2, None, None, None),
        (22, "ITSc", 20, "reversed", None, None, None, None),
        (31, "ITSd", 30, "same_family", None, None, None, None),
        (41, "ITSe", 40, "unlinked", None, None, None, None),
    }
