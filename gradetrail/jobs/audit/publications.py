"""Audits of changes between monthly publications."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lag,
    lit,
)

from gradetrail.columns import INSPECTION_KEY
from gradetrail.operators.joins import salted_lookup
from gradetrail.operators.ordered import OrderedGroups
from gradetrail.plans.extracts import deduplicate_deliveries
from gradetrail.plans.stages import Stages
from gradetrail.plans.tabs import join_tabs
from gradetrail.sources.scratch import materialize
from gradetrail.sources.store import Store

REVISED_FIELDS = ("inspection_date", "overall_effectiveness")

# 2**14 buckets: a sketch of at most 16 kB, with a standard error of 0.8%.
SKETCH_BITS = 14

# Minimum share of a period's rows for a URN to be reported. With this many counters the error
# is under 0.1% of the rows, so a URN with 2% is always reported and one under 1% never is.
FREQUENT_MIN_SUPPORT = 0.015
FREQUENT_COUNTERS = 4096


def _with_period(stages: Stages) -> DataFrame:
    periods = stages.data_sheets.select("sheet_id", "period_end")
    return join_tabs(stages.table("monthly_rows").drop("cells"), periods)


def find_revisions(repaired: DataFrame) -> DataFrame:
    """Return one row per change to an inspection's date or grade between consecutive listings.

    An aggregation first finds the few inspections that were ever revised, so only their listings
    need sorting.
    """
    order_by = ("period_end", "landed_at", "sheet_id", "row_no")
    listings = materialize(
        repaired.filter("urn IS NOT NULL").select(
            *INSPECTION_KEY, *order_by, *REVISED_FIELDS
        )
    )
    changed = " OR ".join(f"min({field}) != max({field})" for field in REVISED_FIELDS)
    revised = (
        listings.groupBy(*INSPECTION_KEY)
        .agg(expr(changed).alias("varies"))
        .filter("varies")
    )
    candidates = salted_lookup(
        listings, revised, INSPECTION_KEY, "left_semi", spread_by=order_by
    )
    lagged = OrderedGroups.of(
        candidates.distinct(), INSPECTION_KEY, order_by
    ).with_previous(**{f"last_{field}": field for field in REVISED_FIELDS})

    change_structs = ", ".join(
        f"('{field}' AS field, string(last_{field}) AS old_value, string({field}) AS new_value)"
        for field in REVISED_FIELDS
    )
    return (
        lagged.rows.selectExpr("*", f"inline(array({change_structs}))")
        .filter("old_value != new_value")
        .select(
            "sheet_id",
            "row_no",
            "field",
            *INSPECTION_KEY,
            "period_end",
            "old_value",
            "new_value",
        )
    )


def inspection_revisions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Track changes to each inspection's date or overall grade across publications."""
    return find_revisions(Stages(spark, input_dir).repaired(*REVISED_FIELDS))


def compute_churn(listings: DataFrame, sheets: DataFrame) -> DataFrame:
    """Count listed, new and returning schools per period, and those dropped since the previous one.

    Both windows run over distinct periods: one per school, the other over the summary.
    """
    last_listed = lag("period_end").over(
        Window.partitionBy("urn").orderBy("period_end")
    )
    school_counts = (
        listings.filter("urn IS NOT NULL")
        .select("urn", "period_end")
        .distinct()
        .withColumn("last_listed", last_listed)
        .groupBy("period_end", "last_listed")
        .count()
    )
    period_window = Window.orderBy("period_end")
    periods = sheets.select("period_end").distinct()
    return (
        periods.withColumn("previous", lag("period_end").over(period_window))
        .join(school_counts, "period_end", "left")
        .fillna({"count": 0})
        .groupBy("period_end")
        .agg(
            expr("sum(count) AS listed"),
            expr("sum(if(last_listed IS NULL, count, 0)) AS first_seen"),
            expr("sum(if(last_listed < previous, count, 0)) AS returned"),
        )
        .withColumn(
            "dropped",
            lag("listed", default=0).over(period_window)
            - expr("listed - first_seen - returned"),
        )
    )


def extract_churn(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count the schools entering and leaving the extracts, to detect missing workbooks."""
    stages = Stages(spark, input_dir)
    return compute_churn(_with_period(stages), stages.data_sheets)


def frequent_urns(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find the heavy-hitter URNs in each publication using a fixed-size sketch.

    Many sites sharing one URN break the assumption of one inspection per school per day.
    """
    df = _with_period(Stages(spark, input_dir)).filter("urn IS NOT NULL")
    top_k = int(1 / FREQUENT_MIN_SUPPORT) + 1
    return (
        deduplicate_deliveries(df, "period_end", "urn")
        .groupBy("period_end")
        .agg(
            expr(f"approx_top_k(urn, {top_k}, {FREQUENT_COUNTERS}) AS leaders"),
            count("*").alias("period_rows"),
        )
        .select(
            "period_end",
            inline("leaders").alias("urn", "estimated_rows"),
            "period_rows",
        )
        .filter(col("estimated_rows") >= col("period_rows") * FREQUENT_MIN_SUPPORT)
    )


def period_summaries(repaired: DataFrame) -> DataFrame:
    """Compute each period's exact row count and HyperLogLog sketches of inspection ids and URNs."""
    return (
        deduplicate_deliveries(repaired, "period_end", *INSPECTION_KEY)
        .groupBy("period_end")
        .agg(
            count("*").alias("row_count"),
            hll_sketch_agg("inspection_id", SKETCH_BITS).alias("inspections"),
            hll_sketch_agg("urn", SKETCH_BITS).alias("schools"),
        )
    )


def roll_up_estimates(summaries: DataFrame) -> DataFrame:
    """Roll up `period_summaries` to a row per period, a row per calendar year and a grand total."""
    agg_exprs = [
        expr("coalesce(sum(row_count), 0) AS row_count"),
        hll_sketch_estimate(hll_union_agg("inspections")).alias("inspections"),
        hll_sketch_estimate(hll_union_agg("schools")).alias("schools"),
    ]
    spans = expr("explode(array(string(period_end), left(string(period_end), 4)))")
    overall = summaries.agg(lit("all").alias("span"), *agg_exprs)
    return (
        summaries.withColumn("span", spans)
        .groupBy("span")
        .agg(*agg_exprs)
        .unionByName(overall)
    )


def approx_distinct_inspections(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate distinct inspections and schools over time from stored per-period sketches."""
    summaries = period_summaries(Stages(spark, input_dir).repaired())
    return roll_up_estimates(
        Store(spark, output_dir).publish("period_summaries", summaries)
    )
