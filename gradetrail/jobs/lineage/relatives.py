"""Chains, cycles, families (connected components) and descendants in the school lineage graph."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, count, count_if, expr, max_by

from gradetrail.operators.graphs import connected_components, distances
from gradetrail.operators.joins import salted_lookup
from gradetrail.plans.lineage import chain_members
from gradetrail.plans.register import is_closed, is_open
from gradetrail.plans.stages import Stages
from gradetrail.sources.scratch import materialize
from gradetrail.sources.store import Store


def lineage_cycles(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine schools that have no current URN because their admitted links form a cycle."""
    return Store(spark, output_dir).publish(
        "ring_quarantine", Stages(spark, input_dir).cycles
    )


def build_chains(
    walks: DataFrame, admitted_links: DataFrame, register: DataFrame
) -> DataFrame:
    """Return one row per chain, with its URNs ordered from first to latest.

    Names are compared per link before aggregating, so only URNs and their positions are collected.
    """
    successor_names = admitted_links.join(
        register.selectExpr("urn AS link_urn", "establishment_name AS next_name"),
        "link_urn",
    )
    members = (
        chain_members(walks)
        .join(
            register.selectExpr("urn", "establishment_name AS name", "open_date"),
            "urn",
            "left",
        )
        .join(successor_names, "urn", "left")
        .withColumn("renamed", expr("link_urn IS NOT NULL AND NOT name <=> next_name"))
    )
    return (
        members.groupBy("current_urn")
        .agg(
            expr(
                "sort_array(collect_list(struct(number_of_links, urn)), false).urn AS urns"
            ),
            max_by("open_date", "number_of_links").alias("first_open_date"),
            count_if("renamed").cast("int").alias("name_changes"),
        )
        .selectExpr(
            "current_urn",
            "urns[0] AS first_urn",
            "array_size(urns) AS chain_length",
            "urns",
            "first_open_date",
            "name_changes",
        )
    )


def lineage_chains(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each school's sequence of URNs and its number of name changes."""
    stages = Stages(spark, input_dir)
    return build_chains(stages.walks, stages.admitted, stages.register)


def _to_edges(candidates: DataFrame) -> DataFrame:
    return candidates.selectExpr("urn AS source", "link_urn AS target")


def find_families(candidates: DataFrame, register: DataFrame) -> DataFrame:
    """Return each registered or linked school with its family's lowest URN, size and open count."""
    edges = _to_edges(candidates)
    linked_schools = edges.selectExpr(
        "explode(array(source, target)) AS urn", "false AS is_open"
    )
    schools = (
        register.select("urn", is_open().alias("is_open"))
        .unionByName(linked_schools)
        .groupBy("urn")
        .agg(bool_or("is_open").alias("is_open"))
    )
    components = connected_components(edges).withColumnRenamed("node", "urn")
    members = materialize(
        schools.join(components, "urn", "left").selectExpr(
            "urn", "coalesce(component, urn) AS family_id", "is_open"
        )
    )
    family_sizes = members.groupBy("family_id").agg(
        count("*").alias("family_size"), count_if("is_open").alias("open_schools")
    )
    return salted_lookup(
        members.drop("is_open"), family_sizes, ["family_id"], "inner", spread_by=["urn"]
    )


def school_families(spark: SparkSession, input_dir: str) -> DataFrame:
    """Group schools connected by any succession link, including mergers and splits."""
    stages = Stages(spark, input_dir)
    return find_families(stages.candidates, stages.register)


def find_open_descendants(candidates: DataFrame, register: DataFrame) -> DataFrame:
    """Return the open schools reachable from each closed school, with the minimum hop count."""
    closed_schools, open_schools = (
        register.filter(predicate).select("urn")
        for predicate in (is_closed(), is_open())
    )
    return distances(_to_edges(candidates), closed_schools, open_schools).toDF(
        "urn", "open_urn", "hops"
    )


def open_descendants(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find the open descendants of each closed school, including through mergers and splits."""
    stages = Stages(spark, input_dir)
    return find_open_descendants(stages.candidates, stages.register)
