"""Determine whether the latest month in the data needs a new release."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    concat,
    date_add,
    date_format,
    lit,
    lower,
    trunc,
    year,
)

from gradetrail.operators.joins import flag_matches
from gradetrail.operators.ranking import first_per_group

TAG_PREFIX = "inspections_up_to_"


def tag_name(day: Column | str) -> Column:
    """Build a tag like inspections_up_to_march_2019. Spark uses English months in any locale."""
    # Formatting casts the date to a timestamp. Use mid-month so no time zone can shift the month.
    mid_month = date_add(trunc(day, "month"), 14)
    month = lower(date_format(mid_month, "MMMM"))
    return concat(lit(TAG_PREFIX), month, lit("_"), year(day).cast("string"))


def decide_release(inspections: DataFrame, tags: DataFrame) -> DataFrame:
    """Return one row with the latest inspection date, its tag and whether that tag is new."""
    latest = inspections.agg(F.max("inspection_date").alias("max_inspection_date"))
    tagged = latest.withColumn("tag_name", tag_name("max_inspection_date"))
    return flag_matches(tagged, tags, ["tag_name"], "known").selectExpr(
        "max_inspection_date",
        "tag_name",
        "tag_name IS NOT NULL AND NOT known AS is_new",
    )


def add_tag_if_missing(
    tags: DataFrame, decision: DataFrame, run_date: date
) -> DataFrame:
    """Deduplicate `tags` and append the tag from `decision`, dated `run_date`, if it is missing."""
    new_tag = decision.filter("is_new").select(
        "tag_name", lit(run_date).cast("timestamp_ntz").alias("created_at")
    )
    existing_tags = first_per_group(tags, ["tag_name"], [asc_nulls_last("created_at")])
    return existing_tags.unionByName(new_tag.join(tags, "tag_name", "left_anti"))
