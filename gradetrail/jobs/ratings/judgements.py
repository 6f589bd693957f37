"""Inspection-level statistics. Each inspection is counted once, under the inspected school."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    expr,
    isnotnull,
    max_by,
    min_by,
    percentile_approx,
    struct,
)

from gradetrail.columns import MEASURES
from gradetrail.functions.dates import school_year
from gradetrail.functions.grades import grade_counts, grade_or_null, is_graded
from gradetrail.plans.stages import Stages
from gradetrail.session import run_concurrently

LAG_QUANTILES = {"p50_days": 0.5, "p90_days": 0.9, "p99_days": 0.99}

# Accuracy for percentile_approx: the relative rank error is at most 1 / LAG_ACCURACY.
LAG_ACCURACY = 1000


def compare_grades_across_links(
    inspections: DataFrame, links: DataFrame, register: DataFrame
) -> DataFrame:
    """Compare predecessors' last grades with successors' first grades per pair of school types."""
    sort_key = struct("inspection_date", "inspection_id")
    grades = (
        inspections.filter(
            is_graded("overall_effectiveness") & isnotnull("inspection_date")
        )
        .groupBy("urn")
        .agg(
            min_by("overall_effectiveness", sort_key).alias("first_grade"),
            max_by("overall_effectiveness", sort_key).alias("last_grade"),
        )
    )
    # Unpivot each link into its two endpoints and regroup, so the grades are scanned only once.
    endpoints = links.selectExpr(
        "urn AS link_id", "stack(2, urn, false, link_urn, true) AS (urn, later)"
    )
    successions = (
        endpoints.join(
            register.select("urn", "establishment_type_group"), "urn", "left"
        )
        .join(grades, "urn", "left")
        .groupBy("link_id")
        .agg(
            expr("max(if(later, NULL, establishment_type_group)) AS from_group"),
            expr("max(if(later, establishment_type_group, NULL)) AS to_group"),
            expr("max(if(later, NULL, last_grade)) AS grade_before"),
            expr("max(if(later, first_grade, NULL)) AS grade_after"),
        )
        .withColumn("change", expr("grade_after - grade_before"))
    )
    return successions.groupBy("from_group", "to_group").agg(
        expr("count(*) AS links"),
        expr("count(change) AS compared"),
        expr("count_if(change < 0) AS improved"),
        expr("count_if(change = 0) AS unchanged"),
        expr("count_if(change > 0) AS declined"),
        expr("avg(change) AS mean_change"),
    )


def conversion_before_after(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compare a school's last grade before a succession with its successor's first."""
    stages = Stages(spark, input_dir)
    inspections, links = run_concurrently(
        spark, lambda: stages.own, lambda: stages.admitted
    )
    return compare_grades_across_links(inspections, links, stages.register)


def summarise_measure_grades(inspections: DataFrame) -> DataFrame:
    """Compute grade counts and agreement with the overall grade per school year and measure."""
    return (
        inspections.filter("inspection_date IS NOT NULL")
        .select(
            school_year("inspection_date").alias("school_year"),
            grade_or_null("overall_effectiveness").alias("overall"),
            *MEASURES,
        )
        .unpivot(["school_year", "overall"], list(MEASURES), "measure", "grade")
        .filter(is_graded("grade"))
        .groupBy("school_year", "measure")
        .agg(*grade_counts("grade"), expr("avg(int(grade = overall)) AS agreement"))
    )


def measure_grades_by_year(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the grade distribution for each of the nine measures by school year."""
    return summarise_measure_grades(
        Stages(spark, input_dir, ("overall_effectiveness", *MEASURES)).own
    )


def estimate_publication_lags(inspections: DataFrame) -> DataFrame:
    """Estimate quantiles of the days from inspection to publication per school year and grade.

    Zero lags are excluded because 0 is the default for source tabs without publication dates.
    """
    lag = datediff("publication_date", "inspection_date")
    quantiles = percentile_approx(lag, list(LAG_QUANTILES.values()), LAG_ACCURACY)
    return (
        inspections.filter(is_graded("overall_effectiveness") & (lag > 0))
        .groupBy(
            school_year("inspection_date").alias("school_year"),
            col("overall_effectiveness").alias("grade"),
        )
        .agg(
            count("*").alias("inspections"),
            *(quantiles[i].alias(name) for i, name in enumerate(LAG_QUANTILES)),
        )
    )


def approx_publication_lag(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate report publication lag by school year and grade."""
    return estimate_publication_lags(Stages(spark, input_dir).own)
