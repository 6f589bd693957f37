"""Shortest routes for many node pairs, with the first marked edge on each route.

Routes from the same node can diverge only at a fork (a node with several outgoing edges), so a
route is identified by the branches it takes at forks. Only those branches (`turns`) and the first
non-null `mark` are tracked, in the `way` struct.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, struct

from gradetrail.operators.checks import strict_union
from gradetrail.operators.graphs import distances, concat_path_sql
from gradetrail.operators.joins import semi_join, salted_join, salted_lookup, anti_join
from gradetrail.sources.scratch import materialize, tidy

ENDPOINT_COLUMNS = ["source", "target"]

# A node is a hub if its in-degree times its out-degree exceeds this threshold.
_HUB_PAIRS = 10_000


def _find_junctions(edges: DataFrame) -> DataFrame:
    """Return the nodes that are forks or hubs."""
    endpoints = edges.selectExpr(
        "stack(2, source, 1, 0, target, 0, 1) AS (node, leaves, enters)"
    )
    return (
        endpoints.groupBy("node")
        .agg(
            expr("sum(leaves) > 1 AS is_fork"),
            expr(f"double(sum(leaves)) * sum(enters) > {_HUB_PAIRS} AS is_hub"),
        )
        .filter("is_fork OR is_hub")
    )


def _build_legs(
    edges: DataFrame, junctions: DataFrame, starts: DataFrame, goals: DataFrame
) -> DataFrame:
    """Find the shortest routes with no intermediate hub by splitting hubs into in and out nodes."""
    forks = junctions.selectExpr("node AS source", "is_fork")
    hubs = junctions.selectExpr("node AS target", "is_hub")
    source_sql = "(source AS node, false AS is_cut) AS source"
    target_sql = "(target AS node, is_hub <=> true AS is_cut) AS target"
    path_sql = "(if(is_fork, array(target), array()) AS turns, mark) AS way"
    flagged_edges = salted_lookup(
        salted_lookup(edges, forks, ["source"]), hubs, ["target"], like=edges
    )
    legs = distances(
        materialize(flagged_edges.selectExpr(source_sql, target_sql, path_sql)),
        starts.selectExpr(source_sql),
        goals.distinct().join(hubs, "target", "left").selectExpr(target_sql),
    )
    return legs.selectExpr(
        "source.node AS source", "target.node AS target", "hops", "way"
    )


def _best(*routes: DataFrame) -> DataFrame:
    shortest = F.min(struct("hops", "way")).alias("best")
    candidates = strict_union(*routes).filter("source != target")
    return (
        candidates.groupBy(*ENDPOINT_COLUMNS)
        .agg(shortest)
        .select(*ENDPOINT_COLUMNS, "best.*")
    )


def _append_leg(routes: DataFrame) -> DataFrame:
    return routes.selectExpr(
        "source", "leg.target", "hops + leg.hops AS hops", concat_path_sql("leg")
    )


def _route_through_hubs(
    legs: DataFrame, hubs: DataFrame, pairs: DataFrame
) -> DataFrame:
    """For each pair and hub reachable from its source, find the route whose last leg starts there.

    Each pair joins only to the leg it needs, avoiding a cross product of a hub's inbound and
    outbound legs.
    """
    inbound_legs = materialize(semi_join(legs, hubs.toDF("target"), ["target"]))
    inter_hub_legs = semi_join(inbound_legs, hubs.toDF("source"), ["source"])
    next_legs = inter_hub_legs.selectExpr(
        "source AS target", "struct(target, hops, way) AS leg"
    )
    hub_routes = frontier = semi_join(inbound_legs, pairs, ["source"])
    while not frontier.isEmpty():
        extended = _append_leg(
            salted_join(frontier, next_legs, ["target"], spread_by="source")
        )
        previous_routes = hub_routes
        hub_routes = materialize(_best(hub_routes, extended))
        frontier = materialize(
            anti_join(hub_routes, previous_routes, hub_routes.columns)
        )

    partial_routes = salted_join(
        pairs, hub_routes.withColumnRenamed("target", "hub"), ["source"], "target"
    )
    last_legs = legs.selectExpr(
        "source AS hub", "target", "struct(target, hops, way) AS leg"
    )
    return _append_leg(partial_routes.join(last_legs, ["hub", "target"]))


@tidy
def shortest_routes(edges: DataFrame, pairs: DataFrame) -> DataFrame:
    """Return the shortest route's `hops` and `mark` for each distinct, reachable (source, target).

    Edges must be unique on (source, target) and have a `mark` column. The route with the fewest
    edges is chosen, with ties broken by the smaller node where routes first diverge. The result's
    `mark` is the first non-null mark on the route. The number of iterations is logarithmic in the
    route's length, plus one for each hub on it.
    """
    edges = materialize(edges.filter("source != target"))
    junctions = materialize(_find_junctions(edges))
    hubs = junctions.filter("is_hub").select("node")
    legs = _build_legs(
        edges,
        junctions,
        *(pairs.select(endpoint).union(hubs) for endpoint in ENDPOINT_COLUMNS),
    )
    routes = [semi_join(legs, pairs, ENDPOINT_COLUMNS)]
    if not hubs.isEmpty():
        routes.append(_route_through_hubs(legs, hubs, pairs))
    return materialize(_best(*routes).select(*ENDPOINT_COLUMNS, "hops", "way.mark"))
