"""Graph traversals as iterative joins, with an iteration count logarithmic in path length.

Each iteration is materialized, so query plans stay small and a lost executor costs one iteration.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr

from gradetrail.operators.checks import strict_union
from gradetrail.operators.joins import (
    is_broadcastable,
    semi_join,
    salted_join,
    salted_lookup,
    anti_join,
)
from gradetrail.session import run_concurrently
from gradetrail.sources.scratch import materialize, tidy

# An iteration with n jumps multiplies the distance covered by n + 1. A jump that shuffles gets its
# own iteration, because hot nodes can only be detected once the walks are materialized.
_JUMPS_WITHOUT_SHUFFLE = 4


def find_terminal_nodes(edges: DataFrame) -> DataFrame:
    """Find the terminal node for each `source` in a graph with at most one `target` per node.

    Returns `node`, `on_ring`, and either `end` and `hops` (the terminal node and the number of
    edges to it) or, for a walk that enters a cycle, `least` (the smallest node on the walk).

    Uses pointer jumping: each walk is extended by the current walk of the node it has reached. A
    cycle is detected when two segments of a walk have the same smallest node, so no iteration
    limit is needed. Only unfinished walks are extended and materialized again.
    """
    unfinished = edges.selectExpr(
        "source AS node",
        "target AS end",
        "1L AS hops",
        "source AS least",
        "false AS stopped",
        "false AS on_ring",
    )
    finished = []
    while True:
        next_walks = strict_union(unfinished, *finished).selectExpr(
            "node AS end", "struct(*) AS onward"
        )
        for _ in range(_JUMPS_WITHOUT_SHUFFLE if is_broadcastable(next_walks) else 1):
            unfinished = _extend_walks(unfinished, next_walks)
        walks = materialize(unfinished)
        finished.append(walks.filter("stopped OR on_ring"))
        unfinished = walks.filter("NOT (stopped OR on_ring)")
        if unfinished.isEmpty():
            return strict_union(*finished).drop("stopped")


def _extend_walks(walks: DataFrame, next_walks: DataFrame) -> DataFrame:
    return salted_lookup(walks, next_walks, ["end"], spread_by=["node"]).selectExpr(
        "node",
        "coalesce(onward.end, end) AS end",
        "hops + coalesce(onward.hops, 0) AS hops",
        "least(least, onward.least) AS least",
        "coalesce(onward.stopped, true) AS stopped",
        "on_ring OR coalesce(onward.on_ring OR onward.least = least, false) AS on_ring",
    )


@tidy
def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node to `component`, the smallest node connected to it by (source, target) edges.

    Edges are treated as undirected. The smallest node represents its component and has no row.

    Each iteration links every node to its smallest neighbour, if smaller than itself, and contracts
    the resulting trees to their roots. The number of connected nodes at least halves every two
    iterations. A hub's edges are salted in every join, so no task receives all of its neighbours.
    """
    root_mappings = []
    edges = materialize(_canonicalise_edges(edges))
    while True:
        parent_edges = edges.groupBy("source").agg(F.min("target").alias("target"))
        roots = find_terminal_nodes(parent_edges).selectExpr("node", "end AS component")
        root_mappings.append(roots)
        edges = materialize(
            _canonicalise_edges(_relabel(edges, roots, "source", "target"))
        )
        if edges.isEmpty():
            break
    components = root_mappings.pop()
    for roots in reversed(root_mappings):
        components = materialize(
            strict_union(components, _relabel(roots, components, "component"))
        )
    return components


def _canonicalise_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter("source != target")
        .selectExpr(
            "greatest(source, target) AS source", "least(source, target) AS target"
        )
        .distinct()
    )


def _relabel(rows: DataFrame, components: DataFrame, *columns: str) -> DataFrame:
    relabelled = rows
    for column in columns:
        labels = components.selectExpr(f"node AS {column}", "component AS _label")
        labelled = salted_lookup(relabelled, labels, [column], like=rows)
        relabelled = labelled.withColumn(column, coalesce("_label", column)).drop(
            "_label"
        )
    return relabelled


@tidy
def distances(edges: DataFrame, starts: DataFrame, goals: DataFrame) -> DataFrame:
    """Return the minimum `hops` from each start (source) to every other reachable goal (target).

    `starts` and `goals` each have a single column of nodes. If the edges have a `way` column, the
    result includes the smallest `way` among the shortest routes, as built by `concat_path_sql`.

    Uses binary lifting: jump tables spanning exactly 1, 2, 4 ... edges are built first, then
    applied to the starts from longest to shortest. A route is pruned unless a goal is reachable
    with its remaining jumps, so every retained route leads to a result row, however many starts or
    goals a chain has.
    """
    starts = starts.toDF("source")
    goals = goals.toDF("target")
    edges = edges.filter("source != target")
    # Prune edges that no requested route can enter or leave; they would only fan out at hubs.
    enterable_edges = semi_join(
        edges, strict_union(starts, edges.selectExpr("target AS source")), ["source"]
    )
    usable_edges = semi_join(
        enterable_edges,
        strict_union(goals, edges.selectExpr("source AS target")),
        ["target"],
    )

    single_hops = usable_edges.selectExpr(
        "source", "target", "source AS least", *_if_tracking_paths(edges, "way")
    )
    jumps, near_goal_nodes = _materialize_concurrently(
        single_hops.distinct(), goals.distinct()
    )
    levels, stride = [(1, jumps, near_goal_nodes)], 1
    # A shortest route of 2 * stride edges can exist only if there are more than `stride` jumps.
    while jumps.count() > stride:
        inbound_jumps = salted_lookup(jumps, near_goal_nodes, ["target"], "left_semi")
        sources = inbound_jumps.selectExpr("source AS target").distinct()
        jumps, new_nodes = _materialize_concurrently(
            _double_jumps(jumps), anti_join(sources, near_goal_nodes, ["target"])
        )
        stride = 2 * stride
        near_goal_nodes = strict_union(near_goal_nodes, new_nodes)
        levels.append((stride, jumps, near_goal_nodes))

    routes = semi_join(starts, levels[0][1], ["source"]).selectExpr(
        "source", "source AS target", "0 AS hops"
    )
    if "way" in edges.columns:
        empty_path = expr("(array(), NULL)").cast(edges.schema["way"].dataType)
        routes = routes.withColumn("way", empty_path)
    for stride, jumps, near_goal_nodes in reversed(levels):
        extended = _extend_routes(routes, jumps).selectExpr(
            "source",
            "jump.target",
            f"hops + {stride} AS hops",
            *_if_tracking_paths(edges, concat_path_sql("jump")),
        )
        candidates = semi_join(
            strict_union(routes, extended), near_goal_nodes, ["target"]
        ).groupBy("source", "target")
        best_path = _if_tracking_paths(edges, expr("min((hops, way)).way AS way"))
        routes = materialize(candidates.agg(F.min("hops").alias("hops"), *best_path))
    return routes.filter("source != target")


def concat_path_sql(next_segment: str) -> str:
    """Return SQL that appends the `way` of the `next_segment` struct to a row's `way`.

    The `turns` arrays are concatenated and the first non-null `mark` is kept.
    """
    turns = f"way.turns || {next_segment}.way.turns"
    mark = f"coalesce(way.mark, {next_segment}.way.mark)"
    return f"({turns} AS turns, {mark} AS mark) AS way"


def _if_tracking_paths[T: (str, Column)](rows: DataFrame, column: T) -> list[T]:
    return [column] if "way" in rows.columns else []


def _materialize_concurrently(*tables: DataFrame) -> list[DataFrame]:
    return run_concurrently(
        tables[0].sparkSession, *(partial(materialize, df) for df in tables)
    )


def _extend_routes(routes: DataFrame, jumps: DataFrame) -> DataFrame:
    """Join each route to every `jump` that starts at its target."""
    next_jumps = jumps.selectExpr(
        "source AS target", "struct(* EXCEPT (source)) AS jump"
    )
    if is_broadcastable(next_jumps):
        return routes.join(next_jumps, "target")
    return salted_join(routes, next_jumps, ["target"], spread_by="source")


def _double_jumps(jumps: DataFrame) -> DataFrame:
    """Combine pairs of jumps into jumps of twice the stride.

    Pairs that share their smallest node are dropped, as they cannot form a shortest route.
    """
    return (
        _extend_routes(jumps, jumps)
        .filter("least != jump.least AND source != jump.target")
        .selectExpr(
            "source",
            "jump.target",
            "least(least, jump.least) AS least",
            *_if_tracking_paths(jumps, concat_path_sql("jump")),
        )
        .groupBy("source", "target")
        .agg(
            *(
                F.min(name).alias(name)
                for name in ("least", *_if_tracking_paths(jumps, "way"))
            )
        )
    )
