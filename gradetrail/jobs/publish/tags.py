"""Tag a release when the data reaches a new month."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lag, to_date

from gradetrail.operators.joins import flag_matches
from gradetrail.plans import release
from gradetrail.plans.stages import DEFAULT_RUN_DATE, Stages
from gradetrail.sources.store import Draft, Store

TAGS = "release_tags"


def record_release(
    draft: Draft, inspections: DataFrame, input_tags: DataFrame, run_date: date
) -> DataFrame:
    """Write the release decision based on `input_tags`, and store its tag if it is missing."""
    decision = draft.write(
        "release_decision", release.decide_release(inspections, input_tags)
    )
    existing_tags = (
        input_tags.unionByName(draft.read(TAGS)) if TAGS in draft else input_tags
    )
    draft.write(TAGS, release.add_tag_if_missing(existing_tags, decision, run_date))
    return decision


def release_decision(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Check whether the data reaches a new month and, if so, record the release tag."""
    stages = Stages(spark, input_dir, values=())
    with Store(spark, output_dir).commit() as draft:
        return record_release(
            draft, stages.choose_inspections(), stages.table(TAGS), run_date
        )


def replay_release_tags(
    sheets: DataFrame, repaired: DataFrame, historical: DataFrame, tags: DataFrame
) -> DataFrame:
    """Compute the release tag as of each date on which a data tab landed.

    Rows are aggregated by day first, so the window sorts only one row per day.
    """
    landed_on = to_date("landed_at").alias("landed_on")
    daily_max_dates = (
        repaired.select(landed_on, "inspection_date")
        .unionByName(sheets.select(landed_on), allowMissingColumns=True)
        .groupBy("landed_on")
        .agg(F.max("inspection_date").alias("latest_of_day"))
    )
    by_day = Window.orderBy("landed_on")
    historical_max_date = historical.agg(F.max("inspection_date")).scalar()
    daily_tags = (
        daily_max_dates.withColumn("latest_landed", F.max("latest_of_day").over(by_day))
        .withColumn(
            "max_inspection_date", greatest("latest_landed", historical_max_date)
        )
        .withColumn("tag_name", release.tag_name("max_inspection_date"))
        .withColumn(
            "release_due", ~col("tag_name").eqNullSafe(lag("tag_name").over(by_day))
        )
    )
    return flag_matches(daily_tags, tags, ["tag_name"], "tagged").selectExpr(
        "landed_on",
        "max_inspection_date",
        "tag_name",
        "release_due",
        "release_due AND NOT tagged AS missed",
    )


def release_replay(spark: SparkSession, input_dir: str) -> DataFrame:
    """Replay the release check over all landing dates to find releases that were never tagged."""
    stages = Stages(spark, input_dir)
    return replay_release_tags(
        stages.data_sheets,
        stages.repaired("inspection_date"),
        stages.historical(["inspection_date"]),
        stages.table(TAGS),
    )
