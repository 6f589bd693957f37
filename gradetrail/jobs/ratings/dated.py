"""Point-in-time ratings: a school's rating as of a date comes from its latest published report."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    datediff,
    expr,
    greatest,
    lead,
    least,
    lit,
    try_divide,
)

from gradetrail.functions.dates import month_end, months_since_epoch
from gradetrail.functions.grades import is_graded
from gradetrail.plans import ratings
from gradetrail.plans.stages import Stages
from gradetrail.sources.scratch import materialize
from gradetrail.sources.store import Store


def rating_at_date(spark: SparkSession, input_dir: str) -> DataFrame:
    """Enrich each census return with the school's rating and rating age as of the census date."""
    stages = Stages(spark, input_dir)
    returns = stages.table("census_returns").select("return_id", "urn", "census_date")
    rated = ratings.with_rating(returns, stages.history, "census_date")
    return rated.withColumn(
        "rating_age_days", datediff("census_date", "publication_date")
    )


def rating_intervals(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the rating history as validity intervals for point-in-time lookups."""
    stages = Stages(spark, input_dir, ("overall_effectiveness", "category"))
    intervals = ratings.periods(stages.history).select(
        "urn",
        "valid_from",
        "valid_to",
        "inspection_id",
        "inspection_urn",
        "overall_effectiveness",
        "category",
    )
    return Store(spark, output_dir).publish("rating_intervals", intervals)


def compute_pupil_shares(
    returns: DataFrame, history: DataFrame, register: DataFrame
) -> DataFrame:
    """Count pupils in all, rated and good schools per local authority and census date."""
    pupil_counts = (
        returns.filter("census_date IS NOT NULL AND pupils > 0")
        .groupBy("urn", "census_date")
        .agg(F.sum("pupils").alias("on_roll"))
    )
    return (
        ratings.with_rating(pupil_counts, history, "census_date")
        .join(register.select("urn", "la_name"), "urn", "left")
        .groupBy("la_name", "census_date")
        .agg(
            expr("sum(on_roll) AS pupils"),
            expr(
                "sum(if(overall_effectiveness BETWEEN 1 AND 4, on_roll, 0)) AS rated_pupils"
            ),
            expr(
                "sum(if(overall_effectiveness BETWEEN 1 AND 2, on_roll, 0)) AS good_pupils"
            ),
        )
        .withColumn("good_share", try_divide("good_pupils", "rated_pupils"))
    )


def pupil_weighted_ratings(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the share of pupils in schools rated 1 or 2 per local authority and census date."""
    stages = Stages(spark, input_dir)
    return compute_pupil_shares(
        stages.table("census_returns"), stages.history, stages.register
    )


def compute_monthly_grade_distribution(
    history: DataFrame, register: DataFrame
) -> DataFrame:
    """Count operating schools by phase and grade at each month end in the publication date range.

    To avoid cross joining schools with months, each opening, closure and grade change becomes a
    count delta. Deltas are summed per month, and a running total produces the time series.
    """
    history = materialize(
        history.select(
            "urn", "publication_date", "overall_effectiveness", "history_order"
        )
    )
    publication_month = months_since_epoch("publication_date")
    min_month, max_month = history.agg(
        F.min(publication_month), F.max(publication_month)
    ).first()
    start, stop = (0, 0) if min_month is None else (min_month, max_month + 1)

    # Each interval covers the month ends in the half-open range [start, stop).
    operating = register.select(
        "urn",
        "phase_of_education",
        greatest(months_since_epoch("open_date"), lit(start)).alias("start"),
        least(months_since_epoch(date_add("close_date", 1)), lit(stop)).alias("stop"),
    )
    graded = (
        ratings.periods(history)
        .filter(is_graded("overall_effectiveness"))
        .join(operating, "urn")
        .withColumns(
            {
                "start": greatest(months_since_epoch("valid_from"), "start"),
                "stop": least(months_since_epoch("valid_to"), "stop"),
            }
        )
    )
    # Operating schools count as ungraded by default; each graded interval offsets that with -1.
    grade_weights_expr = (
        "stack(2, overall_effectiveness, 1, NULL, -1) AS (grade, weight)"
    )
    intervals = operating.selectExpr(
        "*", "int(NULL) AS grade", "1 AS weight"
    ).unionByName(graded.selectExpr(*operating.columns, grade_weights_expr))
    deltas = intervals.filter("start < stop").selectExpr(
        "*", "stack(2, start, weight, stop, -weight) AS (month, change)"
    )

    series_window = Window.partitionBy("phase_of_education", "grade").orderBy("month")
    month_phase_window = Window.partitionBy("month_end", "phase_of_education")
    return (
        deltas.groupBy("phase_of_education", "grade", "month")
        .agg(F.sum("change").alias("change"))
        .withColumn("schools", F.sum("change").over(series_window))
        .withColumn("stop", lead("month").over(series_window))
        .filter("schools > 0")
        .withColumn("month", expr("explode(sequence(month, stop - 1))"))
        .select(
            month_end("month").alias("month_end"),
            "phase_of_education",
            "grade",
            "schools",
        )
        .withColumn("share", col("schools") / F.sum("schools").over(month_phase_window))
    )


def month_end_rating_mix(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the monthly time series of operating schools by rating and phase."""
    stages = Stages(spark, input_dir)
    return compute_monthly_grade_distribution(stages.history, stages.register)
