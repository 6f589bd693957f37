"""Audits of inspection deduplication and school attribution."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    desc,
    expr,
    isnull,
    lit,
    struct,
    xxhash64,
    year,
)

from gradetrail.columns import EXTRACT_COLUMNS, INSPECTION_KEY
from gradetrail.functions.logic import first_matching_label
from gradetrail.operators.checks import strict_union
from gradetrail.operators.joins import lookup_join, salted_lookup
from gradetrail.operators.ordered import OrderedGroups
from gradetrail.operators.ranking import first_per_group
from gradetrail.plans import canonical, extracts, history
from gradetrail.plans.stages import Stages
from gradetrail.sources.scratch import materialize

STATED_URN = "urn_at_time_of_latest_full_inspection"


def find_dropped_versions(versions: DataFrame) -> DataFrame:
    """Return each non-canonical version, the step that dropped it and the row kept at that step."""
    versions = materialize(versions)
    per_inspection = materialize(canonical.best_per_inspection(versions))

    def find_dropped(
        step: int, df: DataFrame, deduplicated: DataFrame, keys: list[str]
    ) -> DataFrame:
        retained = deduplicated.selectExpr(
            *keys, "source_order AS kept", "inspection_id AS kept_id"
        )
        return (
            salted_lookup(df, retained, keys, "inner", spread_by=["source_order"])
            .filter("source_order != kept")
            .selectExpr(
                "if(source_order.is_historical, 'historical', 'monthly') AS source",
                "source_order.sheet_id",
                "source_order.row_no",
                *INSPECTION_KEY,
                "rating_sum",
                f"{step} AS dropped_at",
                "kept.sheet_id AS kept_sheet_id",
                "kept.row_no AS kept_row_no",
                "kept_id AS kept_inspection_id",
            )
        )

    per_day = canonical.best_per_day(per_inspection)
    return strict_union(
        find_dropped(1, versions, per_inspection, ["urn", "inspection_id"]),
        find_dropped(2, per_inspection, per_day, ["urn", "inspection_date"]),
    )


def duplicate_audit(spark: SparkSession, input_dir: str) -> DataFrame:
    """List every inspection version dropped by deduplication, with the row kept instead."""
    stages = Stages(spark, input_dir)
    monthly = extracts.deduplicate_listings(stages.repaired(*EXTRACT_COLUMNS))
    return find_dropped_versions(
        canonical.versions(monthly, stages.historical(), values=())
    )


def overlap(monthly: DataFrame, historical: DataFrame) -> DataFrame:
    """Count inspections in one or both sources, and conflicts between first listings, per year."""
    values = struct("inspection_date", "overall_effectiveness").alias("told")
    listings = strict_union(
        *(
            df.select(*INSPECTION_KEY, values, "source_order")
            for df in (monthly, historical)
        )
    )
    first_listing = "min_by(told, source_order)"
    return (
        listings.filter("urn IS NOT NULL")
        .groupBy(*INSPECTION_KEY)
        .agg(
            expr(f"{first_listing} FILTER (WHERE source_order.is_historical) AS old"),
            expr(
                f"{first_listing} FILTER (WHERE NOT source_order.is_historical) AS new"
            ),
        )
        .groupBy(
            expr(
                "year(nvl(old.inspection_date, new.inspection_date)) AS inspection_year"
            )
        )
        .agg(
            expr("count_if(new IS NULL) AS historical_only"),
            expr("count_if(old IS NULL) AS monthly_only"),
            expr("count(old, new) AS in_both"),
            expr(
                "count_if(old.inspection_date != new.inspection_date) AS date_conflicts"
            ),
            expr(
                "count_if(old.overall_effectiveness != new.overall_effectiveness)"
            ).alias("grade_conflicts"),
        )
    )


def source_overlap(spark: SparkSession, input_dir: str) -> DataFrame:
    """Reconcile the historical extract with the monthly extracts."""
    stages = Stages(spark, input_dir)
    columns = ("inspection_id", "inspection_date", "overall_effectiveness")
    return overlap(stages.repaired(*columns), stages.historical(columns))


def inspection_register_mismatches(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find inspections attributed to a school that is unregistered or was not open at the time."""
    stages = Stages(spark, input_dir, values=())
    schools = stages.register.selectExpr(
        "urn", "open_date", "close_date", "true AS registered"
    )
    problem = first_matching_label(
        {
            "not_registered": isnull("registered"),
            "before_opening": expr("inspection_date < open_date"),
            "after_closing": expr("inspection_date > close_date"),
        }
    )
    return (
        stages.own.join(schools, "urn", "left")
        .withColumn("problem", problem)
        .filter("problem IS NOT NULL")
        .select(
            "inspection_id",
            "urn",
            "inspection_date",
            "open_date",
            "close_date",
            "problem",
        )
    )


def compare_attribution(inspected: DataFrame, repaired: DataFrame) -> DataFrame:
    """Compare each inspection's derived URN with the URN stated most often in its listings."""
    urn_counts = (
        extracts.deduplicate_deliveries(
            repaired, "inspection_id", col(STATED_URN).alias("stated_urn")
        )
        .filter("stated_urn IS NOT NULL")
        .groupBy("inspection_id", "stated_urn")
        .agg(count("*").alias("stated_rows"))
    )
    stated = first_per_group(
        urn_counts, ["inspection_id"], [desc("stated_rows"), "stated_urn"]
    )
    return inspected.join(stated, "inspection_id", "left").selectExpr(
        "inspection_id",
        "inspection_urn",
        "stated_urn",
        "coalesce(stated_rows, 0) AS stated_rows",
        """CASE WHEN stated_urn IS NULL THEN 'not_stated'
                WHEN inspection_urn IS NULL THEN 'not_derived'
                WHEN inspection_urn = stated_urn THEN 'agrees'
                ELSE 'differs' END AS verdict""",
    )


def attribution_check(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compare each inspection's derived school with the one stated in newer extracts."""
    stages = Stages(spark, input_dir, values=())
    inspected = history.resolve_inspected_schools(stages.inspections, stages.register)
    return compare_attribution(inspected, stages.repaired(STATED_URN))


def stratified_sample(inspections: DataFrame, one_in: int, seed: int) -> DataFrame:
    """Sample exactly ceil(stratum_size / `one_in`) inspections from each year and grade.

    Rows with the lowest key hashes are selected, so the sample depends only on the keys and
    the seed.
    """
    strata_cols = ["inspection_year", "overall_effectiveness"]
    hashed = inspections.select(
        *INSPECTION_KEY,
        year("inspection_date").alias("inspection_year"),
        "overall_effectiveness",
        xxhash64(lit(seed), *INSPECTION_KEY).alias("lot"),
    )
    sizes = hashed.groupBy(*strata_cols).agg(count("*").alias("stratum_size"))
    ranked = (
        OrderedGroups.of(hashed, strata_cols, ["lot", *INSPECTION_KEY])
        .numbered("place")
        .rows
    )
    return (
        lookup_join(ranked, sizes, strata_cols, "inner")
        .filter(f"(place - 1) * {one_in} < stratum_size")
        .select(*INSPECTION_KEY, *strata_cols, "stratum_size")
    )


def audit_sample(
    spark: SparkSession, input_dir: str, one_in: int = 20, seed: int = 0
) -> DataFrame:
    """Draw a reproducible sample, stratified by year and grade, to check against the reports."""
    return stratified_sample(Stages(spark, input_dir).inspections, one_in, seed)
