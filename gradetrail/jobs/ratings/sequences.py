"""Analyses of each school's grade sequence, tracked across URN changes."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    datediff,
    desc,
    explode,
    expr,
    greatest,
    lead,
    least,
    lit,
    max_by,
    median,
    min_by,
    product,
    when,
)

from gradetrail.functions.dates import school_year
from gradetrail.operators.runs import group_runs
from gradetrail.plans import ratings
from gradetrail.plans.stages import Stages
from gradetrail.sources.scratch import materialize

WEAK_GRADES = (3, 4)
MIN_STREAK = 3

# Special measures and serious weaknesses.
CONCERN_CATEGORIES = ("SM", "SWK")

HORIZON_DAYS = tuple(365 * years for years in range(1, 11))


def inspection_sequence(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each school's graded inspections with the previous and next grades and day gaps."""
    return Stages(spark, input_dir).sequence.select(
        "urn",
        "seq_no",
        "inspection_id",
        "inspection_date",
        "grade",
        "previous_grade",
        "days_since_previous",
        "next_grade",
        "days_to_next",
    )


def compute_grade_transitions(sequence: DataFrame) -> DataFrame:
    """Compute the count, share and median gap of each grade transition per school year.

    Spark's exact median stores a count per distinct gap, so the date range bounds its memory use.
    """
    previous_grade_window = Window.partitionBy("school_year", "previous_grade")
    return (
        sequence.filter("previous_grade IS NOT NULL")
        .groupBy(
            school_year("inspection_date").alias("school_year"),
            "previous_grade",
            "grade",
        )
        .agg(
            count("*").alias("inspections"),
            median("days_since_previous").alias("median_gap_days"),
        )
        .withColumn(
            "share",
            col("inspections") / F.sum("inspections").over(previous_grade_window),
        )
        .select(
            "school_year",
            "previous_grade",
            "grade",
            "inspections",
            "share",
            "median_gap_days",
        )
    )


def rating_transitions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return grade transitions between consecutive inspections by school year."""
    return compute_grade_transitions(Stages(spark, input_dir).sequence)


def estimate_survival(sequence: DataFrame, register: DataFrame) -> DataFrame:
    """Compute the Kaplan-Meier estimate of the share not yet reinspected, by grade and horizon.

    Durations with no next inspection are right-censored when the data ends or the school closes.
    They are pre-aggregated by length, so the curve is computed from one row per grade and duration.
    """
    observations = materialize(
        sequence.join(register, "urn", "left").select(
            "grade", "inspection_date", "days_to_next", "close_date"
        )
    )
    censor_date = least(
        observations.agg(F.max("inspection_date")).scalar(), "close_date"
    )
    censored_days = greatest(datediff(censor_date, "inspection_date"), lit(0))
    at_risk_window = Window.partitionBy("grade").orderBy(desc("days"))
    in_horizon = col("days") <= col("horizon_days")
    return (
        observations.withColumn("days", coalesce("days_to_next", censored_days))
        .groupBy("grade", "days")
        .agg(count("*").alias("waits"), count("days_to_next").alias("ended"))
        .withColumn("hazard", col("ended") / F.sum("waits").over(at_risk_window))
        .withColumn("horizon_days", explode(lit(list(HORIZON_DAYS))))
        .groupBy("grade", "horizon_days")
        .agg(
            expr("sum(if(days >= horizon_days, waits, 0)) AS at_risk"),
            F.sum(when(in_horizon, col("ended")).otherwise(0)).alias("events"),
            product(when(in_horizon, 1 - col("hazard")).otherwise(1.0)).alias(
                "still_waiting"
            ),
        )
    )


def reinspection_survival(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate time to the next inspection, accounting for right-censoring."""
    stages = Stages(spark, input_dir)
    return estimate_survival(stages.sequence, stages.register)


def find_weak_streaks(sequence: DataFrame) -> DataFrame:
    """Find each school's runs of at least three consecutive weak grades."""
    return (
        group_runs(sequence, "urn", "seq_no", col("grade").isin(*WEAK_GRADES))
        .agg(
            F.min("seq_no").alias("first_seq_no"),
            expr("int(count(*)) AS inspections"),
            expr("int(count_if(grade = 4)) AS grade_4_count"),
            F.min("inspection_date").alias("first_date"),
            F.max("inspection_date").alias("last_date"),
            expr("bool_or(next_grade IS NULL) AS ongoing"),
        )
        .filter(col("inspections") >= MIN_STREAK)
        .drop("run_no")
    )


def weak_rating_streaks(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find schools graded 3 or 4 at three or more consecutive inspections."""
    return find_weak_streaks(Stages(spark, input_dir).sequence)


def find_concern_spells(periods: DataFrame) -> DataFrame:
    """Merge each school's consecutive periods in a category of concern and add the exit grade."""
    urn_window = Window.partitionBy("urn").orderBy("valid_from")
    next_grade = lead("overall_effectiveness").over(urn_window)
    is_concern = col("category").isin(*CONCERN_CATEGORIES)
    entered_on = F.min("valid_from")
    left_on = max_by("valid_to", "valid_from")
    return (
        group_runs(
            periods.withColumn("next_grade", next_grade),
            "urn",
            "valid_from",
            is_concern,
        )
        .agg(
            entered_on.alias("entered_on"),
            min_by("category", "valid_from").alias("entry_category"),
            left_on.alias("left_on"),
            datediff(left_on, entered_on).alias("spell_days"),
            count("*").cast("int").alias("periods"),
            max_by("next_grade", "valid_from").alias("exit_grade"),
        )
        .drop("run_no")
    )


def concern_spells(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the duration and exit grade of each school's spells in a category of concern."""
    stages = Stages(spark, input_dir, ("overall_effectiveness", "category"))
    return find_concern_spells(
        ratings.periods(ratings.filter_latest_schools(stages.history, stages.current))
    )
