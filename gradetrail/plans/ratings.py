"""Views of the inspection history shared by the rating reports and models.

Windows are partitioned by school, so their size is bounded by the number of calendar days (see
`canonical`), and they reuse the history's existing partitioning.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import datediff, expr, isnotnull, lag, lead, row_number

from gradetrail.functions.grades import is_graded
from gradetrail.operators.asof import as_of_join
from gradetrail.operators.ranking import first_per_group
from gradetrail.plans.register import is_open


def _deduplicate_by_publication_date(history: DataFrame) -> DataFrame:
    published = history.filter("urn IS NOT NULL AND publication_date IS NOT NULL")
    return first_per_group(published, ["urn", "publication_date"], ["history_order"])


def periods(history: DataFrame) -> DataFrame:
    """Return history rows that took effect, with their validity interval [valid_from, valid_to)."""
    school_window = Window.partitionBy("urn").orderBy("valid_from")
    return (
        _deduplicate_by_publication_date(history)
        .withColumnRenamed("publication_date", "valid_from")
        .withColumn("valid_to", lead("valid_from").over(school_window))
    )


def with_rating(df: DataFrame, history: DataFrame, day: str) -> DataFrame:
    """As-of join each school record to the inspection whose rating was in effect on its `day`."""
    ratings = _deduplicate_by_publication_date(history).select(
        "urn",
        "inspection_id",
        "inspection_urn",
        "publication_date",
        "overall_effectiveness",
    )
    return as_of_join(df, ratings, "urn", day, since="publication_date")


def filter_latest_schools(df: DataFrame, current_schools: DataFrame) -> DataFrame:
    """Keep rows for schools without a successor, so that each chain is counted once."""
    return df.join(current_schools.filter("number_of_links = 0").select("urn"), "urn")


def build_graded_sequence(history: DataFrame, current_schools: DataFrame) -> DataFrame:
    """Sequence each chain's dated, graded inspections, adding adjacent grades and gaps in days."""
    graded = history.filter(
        is_graded("overall_effectiveness") & isnotnull("inspection_date")
    )
    school_window = Window.partitionBy("urn").orderBy(
        "inspection_date", "inspection_id"
    )
    previous_date = lag("inspection_date").over(school_window)
    next_date = lead("inspection_date").over(school_window)
    return (
        filter_latest_schools(graded, current_schools)
        .withColumnRenamed("overall_effectiveness", "grade")
        .withColumns(
            {
                "seq_no": row_number().over(school_window),
                "previous_grade": lag("grade").over(school_window),
                "days_since_previous": datediff("inspection_date", previous_date),
                "next_grade": lead("grade").over(school_window),
                "days_to_next": datediff(next_date, "inspection_date"),
            }
        )
    )


def latest_ratings(history: DataFrame, register: DataFrame) -> DataFrame:
    """Return each open school's latest inspection and previous grade, or nulls if it has none."""

    def get_at_rank(rank: int, name: str):
        return expr(f"max({name}) FILTER (WHERE history_order = {rank})")

    latest_columns = ("inspection_id", "inspection_date", "overall_effectiveness")
    summary = (
        history.filter("history_order <= 2")
        .groupBy("urn")
        .agg(
            *(
                get_at_rank(1, name).alias(name)
                for name in (*latest_columns, "inspection_urn")
            ),
            get_at_rank(2, "overall_effectiveness").alias("previous_grade"),
        )
    )
    return (
        register.filter(is_open())
        .join(summary, "urn", "left")
        .selectExpr(
            "urn",
            "region_name",
            "la_name",
            "phase_of_education",
            *latest_columns,
            "previous_grade",
            "coalesce(inspection_urn != urn, false) AS from_other_school",
        )
    )
