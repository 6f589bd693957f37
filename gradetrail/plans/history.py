"""Attribute each inspection to the inspected school and propagate it to that school's successors.

`within` names additional grouping columns, so that several histories can be processed at once.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    desc_nulls_last,
    expr,
    row_number,
)

from gradetrail.columns import INSPECTION_KEY
from gradetrail.operators.joins import salted_lookup
from gradetrail.operators.ranking import first_per_group
from gradetrail.plans import lineage


def with_close_date(inspections: DataFrame, register: DataFrame) -> DataFrame:
    """Add each school's `close_date` from the register."""
    return inspections.join(register.select("urn", "close_date"), "urn", "left")


def resolve_inspected_schools(
    inspections: DataFrame, register: DataFrame, within: Sequence[str] = ()
) -> DataFrame:
    """Return the `listings` count and the inspected school (`inspection_urn`) per inspection_id.

    Among the schools that list an inspection, pick the one with the earliest close date, or null
    if there is a tie. If none has closed, pick the first in source order.
    """
    closed_filter = "FILTER (WHERE close_date IS NOT NULL)"
    candidates = (
        with_close_date(inspections, register)
        .groupBy("inspection_id", *within)
        .agg(
            expr(
                f"min_by(urn, (close_date, urn)) {closed_filter} AS least_closed_first"
            ),
            expr(
                f"min_by(urn, (close_date, ~urn)) {closed_filter} AS greatest_closed_first"
            ),
            expr("min_by(urn, source_order) AS listed_first"),
            expr("count(*) AS listings"),
        )
    )
    return candidates.selectExpr(
        "inspection_id",
        *within,
        "listings",
        """CASE WHEN least_closed_first IS NULL THEN listed_first
                WHEN least_closed_first = greatest_closed_first THEN least_closed_first
           END AS inspection_urn""",
    )


def attribute_inspections(
    inspections: DataFrame, register: DataFrame, within: Sequence[str] = ()
) -> DataFrame:
    """Add `inspection_urn` and an `is_own` flag that marks the inspected school's row."""
    # Most inspections are listed by only one school and need no lookup.
    shared_inspections = resolve_inspected_schools(
        inspections, register, within
    ).filter("listings > 1")
    return (
        salted_lookup(
            inspections,
            shared_inspections,
            ["inspection_id", *within],
            spread_by=["urn"],
        )
        .withColumn("inspection_urn", expr("if(listings > 1, inspection_urn, urn)"))
        .withColumn("is_own", expr("coalesce(urn = inspection_urn, false)"))
        .drop("listings")
    )


def propagate_to_successors(
    attributed: DataFrame, predecessors: DataFrame, within: Sequence[str] = ()
) -> DataFrame:
    """Build the unranked history: one row per school and inspection that applies to it.

    `hops` is 0 for a school's own inspection and the distance to the predecessor for an inherited
    one. It is null for an unmatched row, which the extracts list but lineage does not explain.
    """
    # Map each school with successors to itself too, exactly once, so one join does the full fan-out.
    successor_struct = "(urn AS heir, hops)"
    self_struct = "(link_urn AS heir, 0 AS hops)"
    successors = predecessors.selectExpr(
        "link_urn AS inspected",
        f"inline(if(hops = 1, array({successor_struct}, {self_struct}), array({successor_struct})))",
    )
    propagated = (
        attributed.join(successors, expr("urn = inspected AND is_own"), "left")
        .withColumns(
            {
                "urn": coalesce("heir", "urn"),
                "hops": expr("if(is_own, nvl(hops, 0), NULL)"),
            }
        )
        .drop("inspected", "heir", "is_own", "rating_sum")
    )
    # Shuffle by school once. This deduplication, the ranking and the per-school reports reuse it.
    partitioned = propagated.repartition("urn")
    return first_per_group(
        partitioned, [*INSPECTION_KEY, *within], [asc_nulls_last("hops")]
    )


def with_status(
    entries: DataFrame, register: DataFrame, *extra_exprs: str
) -> DataFrame:
    """Add each school's status code and any `extra_exprs` evaluated on its register entry."""
    statuses = register.selectExpr("urn", "establishment_status_code", *extra_exprs)
    return entries.join(statuses, "urn", "left")


def number(entries: DataFrame, register: DataFrame, *extra_exprs: str) -> DataFrame:
    """Add the `with_status` columns and `history_order`, which is 1 for a school's latest row.

    Window partitions stay small: at most one row per calendar day for each school in the chain.
    """
    recency_window = Window.partitionBy("urn").orderBy(
        desc_nulls_last("publication_date"), asc_nulls_last("hops"), "source_order"
    )
    return with_status(entries, register, *extra_exprs).withColumn(
        "history_order", row_number().over(recency_window)
    )


def build_history_entries(
    inspections: DataFrame, register: DataFrame, walks: DataFrame
) -> DataFrame:
    """Attribute and propagate canonical inspections. Reads `inspections` several times."""
    return propagate_to_successors(
        attribute_inspections(inspections, register),
        lineage.predecessors(walks, inspections),
    )
