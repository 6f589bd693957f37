"""Aggregate the links found by each task into per-item link counts and connected components.

Tasks return one summary row per linked item instead of one row per pair, so a block of a thousand
near-duplicates produces a thousand rows rather than half a million.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr

from gradetrail.operators.graphs import connected_components
from gradetrail.operators.joins import salted_lookup_by_count, salted_lookup
from gradetrail.sources.scratch import materialize

LINK_SUMMARY_SCHEMA = "node bigint, n_links bigint, root bigint"


def summarise_links(
    nodes: np.ndarray, copies: np.ndarray, left: np.ndarray, right: np.ndarray
) -> pa.Table:
    """Count the rows linked to each node, given links as pairs of indexes into `nodes`.

    Each node represents `copies` rows. Nodes in the same connected component share a `root`.
    """
    src = np.concatenate([left, right])
    dst = np.concatenate([right, left])
    counts = np.bincount(src, copies[dst], len(nodes)).astype(np.int64)
    roots = np.arange(len(nodes))
    while (unmerged := roots[src] != roots[dst]).any():
        src, dst = src[unmerged], dst[unmerged]
        np.minimum.at(roots, roots[src], roots[dst])
        while (roots != roots[roots]).any():
            roots = roots[roots]
    has_links = counts > 0
    return pa.table(
        {
            "node": nodes[has_links],
            "n_links": counts[has_links],
            "root": nodes[roots[has_links]],
        }
    )


def summarise_cliques(members: DataFrame) -> DataFrame:
    """Return link summaries, weighted by `copies`, for nodes fully connected within a `clique`."""
    aggregates = map(
        expr, ("count(*) AS count", "sum(copies) AS total", "min(node) AS root")
    )
    cliques = members.groupBy("clique").agg(*aggregates)
    return salted_lookup_by_count(
        members, cliques, ["clique"], "inner", spread_by=["node"]
    ).selectExpr("node", "total - copies AS n_links", "root")


def with_components(items: DataFrame, summaries: DataFrame) -> DataFrame:
    """Add n_links and component_id to items that have `node`, `copies` and `first_id` columns.

    Exact duplicates count as linked to each other. component_id is the minimum first_id in the
    connected component.
    """
    components = connected_components(
        summaries.selectExpr("node AS source", "root AS target")
    )
    linked = materialize(
        summaries.groupBy("node")
        .agg(F.sum("n_links").alias("n_links"))
        .join(items.select("node", "first_id"), "node")
        .join(components, "node", "left")
        .withColumn("component", coalesce("component", "node"))
    )
    component_ids = linked.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    labelled = salted_lookup(linked, component_ids, ["component"], spread_by=["node"])
    return items.join(
        labelled.select("node", "n_links", "component_id"), "node", "left"
    ).withColumns(
        {
            "n_links": expr("coalesce(n_links, 0) + copies - 1"),
            "component_id": coalesce("component_id", "first_id"),
        }
    )
