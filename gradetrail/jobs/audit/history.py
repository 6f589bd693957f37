"""Checks on the final history table, and the run log of row counts per stage."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    expr,
    isnull,
    lit,
    min_by,
)

from gradetrail.columns import EXTRACT_COLUMNS
from gradetrail.functions.logic import first_matching_label
from gradetrail.operators.checks import strict_union
from gradetrail.plans import canonical, extracts, ratings
from gradetrail.plans.stages import DEFAULT_RUN_DATE, Stages
from gradetrail.plans.tabs import join_tabs
from gradetrail.session import run_concurrently
from gradetrail.sources.scratch import materialize
from gradetrail.sources.store import Store

RUN_LOG = "run_log"


def history_key_violations(spark: SparkSession, input_dir: str) -> DataFrame:
    """List null or duplicate values of the history's intended key, (urn, publication_date)."""
    null_key = "urn IS NULL OR publication_date IS NULL"
    return (
        Stages(spark, input_dir)
        .history.groupBy("urn", "publication_date")
        .agg(
            expr(f"if({null_key}, 'null_key', 'repeated_key') AS problem"),
            count("*").alias("row_count"),
            count_distinct("overall_effectiveness").cast("int").alias("grade_count"),
            min_by("inspection_id", "history_order").alias("leading_inspection_id"),
        )
        .filter(f"row_count > 1 OR {null_key}")
    )


def _distinct_listings(repaired: DataFrame) -> DataFrame:
    return extracts.deduplicate_deliveries(
        repaired.filter("urn IS NOT NULL"),
        "urn",
        "period_end",
        col("inspection_id").alias("listed_id"),
        col("overall_effectiveness").alias("listed_grade"),
    ).drop("sheet_id", "row_no")


def snapshot_reconciliation(spark: SparkSession, input_dir: str) -> DataFrame:
    """Reconcile each publication's inspections with the history as of its period end."""
    stages = Stages(spark, input_dir)
    repaired = stages.repaired("overall_effectiveness")
    listings, history = run_concurrently(
        spark, lambda: materialize(_distinct_listings(repaired)), lambda: stages.history
    )
    outcomes = {
        "no_rating": isnull("inspection_id"),
        "same_inspection": expr("inspection_id = listed_id"),
        "same_grade": expr("overall_effectiveness = listed_grade"),
        "different": lit(True),
    }
    return (
        ratings.with_rating(listings, history, "period_end")
        .withColumn("outcome", first_matching_label(outcomes))
        .groupBy("period_end")
        .agg(
            count("*").alias("listed_rows"),
            *(count_if(col("outcome") == name).alias(name) for name in outcomes),
        )
    )


def count_stage_sizes(stages: Mapping[str, DataFrame]) -> DataFrame:
    """Count rows, distinct schools and null URNs for each stage in a single aggregation."""
    spark = next(iter(stages.values())).sparkSession
    urns = strict_union(
        *(df.selectExpr(f"'{name}' AS stage", "urn") for name, df in stages.items())
    )
    counts = urns.groupBy("stage").agg(
        count("*").alias("row_count"),
        count_distinct("urn").alias("school_count"),
        count_if(isnull("urn")).alias("null_urn_rows"),
    )
    stage_names = spark.tvf.posexplode(lit(list(stages)))
    steps = stage_names.selectExpr("col AS stage", "pos + 1 AS step_no")
    return steps.join(counts, "stage", "left").fillna(0)


def _build_stages_to_count(base: Stages) -> dict[str, DataFrame]:
    def build_inspections() -> tuple[DataFrame, DataFrame]:
        listings = extracts.deduplicate_listings(base.repaired(*EXTRACT_COLUMNS))
        clean = materialize(canonical.versions(listings, values=()))
        all_versions = strict_union(
            clean, canonical.versions(base.historical(), values=())
        )
        return clean, materialize(canonical.select_canonical(all_versions))

    (clean, inspections), walks = run_concurrently(
        base.spark, build_inspections, lambda: base.walks
    )
    stages = base.replacing(inspections=inspections, walks=walks)
    entries = materialize(stages.entries.select("urn", "hops"))
    loaded = join_tabs(stages.table("monthly_rows"), stages.data_sheets)
    return {
        "monthly_extract_load": extracts.deduplicate_deliveries(loaded, "urn"),
        "monthly_clean": clean,
        "historical_extract_load": stages.historical(()),
        "canonical_inspections": inspections,
        "register_load": stages.register,
        "link_load": stages.links,
        "link_resolution": base.candidates,
        "predecessor_table": stages.predecessors,
        "current_urn_map": stages.current,
        "inherited_inspections": entries.filter("hops > 0"),
        "leftover_inspections": entries.filter("hops IS NULL"),
        "inspection_history": entries,
    }


def run_step_counts(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Log row counts for each stage of the daily job by run date, to reveal sudden data loss.

    A rerun overwrites only that date's entries.
    """
    counts = count_stage_sizes(_build_stages_to_count(Stages(spark, input_dir)))
    entries = counts.withColumn("run_date", lit(run_date))
    is_current_run = col("run_date") == run_date
    with Store(spark, output_dir).commit() as txn:
        if RUN_LOG in txn:
            entries = txn.read(RUN_LOG).filter(~is_current_run).unionByName(entries)
        return txn.write(RUN_LOG, entries).filter(is_current_run).drop("run_date")
