"""Explain why lineage does not propagate an inspection to the school the publisher lists it for."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, isnotnull, lit

from gradetrail.functions.logic import first_matching_label
from gradetrail.operators.checks import strict_union
from gradetrail.operators.graphs import connected_components
from gradetrail.operators.joins import flag_matches, semi_join, salted_lookup, anti_join
from gradetrail.operators.routes import ENDPOINT_COLUMNS, shortest_routes
from gradetrail.plans.stages import Stages
from gradetrail.session import run_concurrently
from gradetrail.sources.scratch import materialize


def _reverse_edges(pairs: DataFrame) -> DataFrame:
    return pairs.selectExpr("target AS source", "source AS target")


def explain_pairs(pairs: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Return the cause, hop count and first rejected link (`mark`) for each pair of schools.

    Pairs must be distinct, with different source and target. Most are directly linked, so the
    shortest-path search runs only for the rest, in both directions.
    """
    rejected_link_expr = (
        "if(admitted, NULL, struct(urn, link_urn, failed_rule)) AS mark"
    )
    edges = verdicts.selectExpr(
        "urn AS source", "link_urn AS target", rejected_link_expr
    )
    unmatched_pairs = materialize(anti_join(pairs, edges, ENDPOINT_COLUMNS))
    shortest_paths, components = run_concurrently(
        pairs.sparkSession,
        partial(
            shortest_routes,
            edges,
            strict_union(unmatched_pairs, _reverse_edges(unmatched_pairs)).distinct(),
        ),
        partial(connected_components, edges),
    )
    paths = strict_union(
        shortest_paths,
        semi_join(edges, pairs, ENDPOINT_COLUMNS).withColumn("hops", lit(1)),
    )

    enriched = flag_matches(
        pairs.join(paths, ENDPOINT_COLUMNS, "left"),
        _reverse_edges(shortest_paths),
        ENDPOINT_COLUMNS,
        "leads_back",
    )
    for endpoint in ENDPOINT_COLUMNS:
        labels = components.selectExpr(
            f"node AS {endpoint}", f"component AS {endpoint}_family"
        )
        enriched = salted_lookup(
            enriched, labels, [endpoint], spread_by=ENDPOINT_COLUMNS, like=pairs
        )
    cause = first_matching_label(
        {
            "rejected_link": isnotnull("mark"),
            "ring": isnotnull("hops"),
            "reversed": col("leads_back"),
            "same_family": expr(
                "nvl(source_family, source) = nvl(target_family, target)"
            ),
            "unlinked": lit(True),
        }
    )
    return enriched.select(*ENDPOINT_COLUMNS, cause.alias("cause"), "hops", "mark")


def leftover_link_trace(spark: SparkSession, input_dir: str) -> DataFrame:
    """Trace each leftover inspection to the link and rule that block its propagation.

    Uses the shortest path over all candidate links from the inspected school to the school that
    lists the inspection. The cause is 'rejected_link' if the path has one (the link is reported);
    'ring' (a cycle) if all its links are admitted; 'reversed' if only a reverse path exists;
    'same_family' if the schools are otherwise connected; or else 'unlinked'.
    """
    stages = Stages(spark, input_dir, values=())

    def find_leftovers() -> DataFrame:
        leftovers = stages.entries.filter("hops IS NULL")
        keys = leftovers.selectExpr(
            "inspection_urn AS source", "urn AS target", "inspection_id"
        )
        return materialize(keys.dropna())

    leftovers, verdicts = run_concurrently(
        spark, find_leftovers, lambda: materialize(stages.verdicts)
    )
    return leftovers.join(
        explain_pairs(leftovers.select(*ENDPOINT_COLUMNS).distinct(), verdicts),
        ENDPOINT_COLUMNS,
    ).selectExpr(
        "target AS urn",
        "inspection_id",
        "source AS inspection_urn",
        "cause",
        "hops",
        "mark.urn AS blocked_urn",
        "mark.link_urn AS blocked_link_urn",
        "mark.failed_rule",
    )
