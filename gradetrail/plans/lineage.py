"""Traverse the admitted links, which form disjoint chains and, where the data is wrong, cycles.

One traversal finds each school's latest successor and its distance. All tables here derive from it.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, expr

from gradetrail.operators.graphs import find_terminal_nodes
from gradetrail.operators.joins import lookup_join, semi_join, repartition_evenly
from gradetrail.plans.register import PLANNED


def walk(admitted: DataFrame) -> DataFrame:
    """Find the terminal node or cycle of each school with an admitted successor. Runs Spark jobs."""
    return find_terminal_nodes(
        admitted.selectExpr("urn AS source", "link_urn AS target")
    ).selectExpr(
        "node AS urn",
        "end AS current_urn",
        "try_cast(hops AS int) AS number_of_links",
        "if(on_ring, least, NULL) AS cycle_id",
    )


def cycles(walks: DataFrame, admitted: DataFrame) -> DataFrame:
    """Return schools in cycles with their direct successor, cycle id (minimum urn) and length."""
    members = walks.filter("cycle_id IS NOT NULL").select("urn", "cycle_id")
    lengths = members.groupBy("cycle_id").agg(
        count("*").cast("int").alias("cycle_length")
    )
    return lookup_join(members.join(admitted, "urn"), lengths, ["cycle_id"]).selectExpr(
        "urn", "link_urn AS next_urn", "cycle_id", "cycle_length"
    )


def chain_members(walks: DataFrame) -> DataFrame:
    """Return every chain member with its distance to the terminal school, which is included."""
    non_terminal = walks.filter("cycle_id IS NULL").drop("cycle_id")
    terminal = non_terminal.filter("number_of_links = 1").selectExpr(
        "current_urn AS urn", "current_urn", "0 AS number_of_links"
    )
    return non_terminal.unionByName(terminal)


def level() -> Column:
    """Return ceil(log2(hops)) + 1, for `hops` of 1 or more."""
    return expr("length(bin(2L * hops - 1))")


def predecessors(walks: DataFrame, among: DataFrame | None = None) -> DataFrame:
    """Pair each school (urn) with every predecessor in its chain (link_urn), `hops` links back.

    If `among` is given, only predecessors whose urn appears in it are included.

    Each school is exploded into the later positions in its chain, then joined to the school at each
    one. This costs one lookup per output row and spreads a long chain over one join key per school.
    Spark cannot estimate the exploded row count, so a merge hint prevents a broadcast join.
    """
    chain_positions = chain_members(walks).withColumnRenamed("number_of_links", "place")
    non_terminal = walks.filter("cycle_id IS NULL")
    if among is not None:
        non_terminal = semi_join(non_terminal, among, ["urn"])
    successor_positions = repartition_evenly(non_terminal, "urn").selectExpr(
        "urn AS link_urn",
        "current_urn",
        "number_of_links",
        "explode(sequence(0, number_of_links - 1)) AS place",
    )
    return (
        successor_positions.join(
            chain_positions.hint("merge"), ["current_urn", "place"]
        )
        .withColumn("hops", expr("number_of_links - place"))
        .select("urn", "link_urn", level().alias("level"), "hops")
    )


def resolve_current_schools(register: DataFrame, walks: DataFrame) -> DataFrame:
    """Map each school to its latest successor, excluding planned schools and those in cycles."""
    return (
        register.filter(col("establishment_status") != PLANNED)
        .select("urn")
        .join(walks, "urn", "left")
        .filter("cycle_id IS NULL")
        .selectExpr(
            "urn",
            "coalesce(current_urn, urn) AS current_urn",
            "coalesce(number_of_links, 0) AS number_of_links",
        )
    )
