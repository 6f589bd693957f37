"""Current ratings of open schools."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, datediff, expr, lit

from gradetrail.columns import GRADES
from gradetrail.functions.grades import grade_counts
from gradetrail.operators.ranking import top_n_per_group
from gradetrail.plans.ratings import latest_ratings
from gradetrail.plans.stages import DEFAULT_RUN_DATE, Stages
from gradetrail.sources.scratch import materialize


def current_ratings(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each open school's latest and previous ratings, including inherited ones."""
    stages = Stages(spark, input_dir)
    return latest_ratings(stages.history, stages.register)


def roll_up_ratings(schools: DataFrame) -> DataFrame:
    """Count current ratings by authority, by region and nationally.

    The national row is returned even if the input is empty.
    """
    grade_columns = [f"grade_{grade}" for grade in GRADES]
    authority_counts = materialize(
        schools.groupBy("region_name", "la_name").agg(
            count("*").alias("schools"), *grade_counts("overall_effectiveness")
        )
    )
    sum_exprs = [
        expr(f"coalesce(sum({name}), 0) AS {name}")
        for name in ("schools", *grade_columns)
    ]
    region_counts = authority_counts.groupBy("region_name").agg(
        lit("region").alias("level"), *sum_exprs
    )
    national_counts = authority_counts.agg(lit("national").alias("level"), *sum_exprs)
    rated_count_sql = f"({' + '.join(grade_columns)})"
    return (
        authority_counts.selectExpr("'authority' AS level", "*")
        .unionByName(region_counts, allowMissingColumns=True)
        .unionByName(national_counts, allowMissingColumns=True)
        .selectExpr(
            "*",
            f"schools - {rated_count_sql} AS unrated",
            f"try_divide(grade_1 + grade_2, {rated_count_sql}) AS good_share",
        )
    )


def rating_rollup(spark: SparkSession, input_dir: str) -> DataFrame:
    """Summarise the current ratings of open schools by authority, by region and nationally."""
    return roll_up_ratings(current_ratings(spark, input_dir))


def longest_uninspected(
    spark: SparkSession,
    input_dir: str,
    run_date: date = DEFAULT_RUN_DATE,
    per_authority: int = 10,
) -> DataFrame:
    """List the open schools in each authority whose ratings come from the oldest inspections."""
    inspected = current_ratings(spark, input_dir).filter("inspection_date IS NOT NULL")
    oldest_first = ["inspection_date", "urn"]
    return top_n_per_group(
        inspected, ["la_name"], oldest_first, per_authority, "wait_rank"
    ).select(
        "la_name",
        "wait_rank",
        "urn",
        "inspection_date",
        datediff(lit(run_date), "inspection_date").alias("days_waiting"),
        "overall_effectiveness",
    )
