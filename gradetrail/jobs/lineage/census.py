"""Re-key dated school records between the URNs in a school's lineage."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lag, min_by

from gradetrail.operators.joins import lookup_join, salted_join, salted_lookup
from gradetrail.plans.stages import Stages
from gradetrail.sources.scratch import materialize


def build_pupil_series(census_returns: DataFrame, current_urns: DataFrame) -> DataFrame:
    """Return pupil totals per current URN and date, with the change since its previous date.

    Returns are pre-aggregated so that the join and window process one row per school and date.
    """
    daily_totals = (
        census_returns.dropna(subset=["urn", "census_date"])
        .groupBy("urn", "census_date")
        .agg(count("*").alias("return_count"), F.sum("pupils").alias("pupils"))
    )
    school_window = Window.partitionBy("current_urn").orderBy("census_date")
    return (
        daily_totals.join(current_urns, "urn", "left")
        .groupBy(coalesce("current_urn", "urn").alias("current_urn"), "census_date")
        .agg(
            F.sum("return_count").alias("return_count"),
            count("*").cast("int").alias("source_urns"),
            F.sum("pupils").alias("pupils"),
        )
        .withColumn("pupil_change", col("pupils") - lag("pupils").over(school_window))
    )


def census_by_current_urn(spark: SparkSession, input_dir: str) -> DataFrame:
    """Re-key the census to current URNs so that time series continue across conversions."""
    stages = Stages(spark, input_dir)
    return build_pupil_series(stages.table("census_returns"), stages.current)


def with_urn_as_of(
    df: DataFrame, day: str, current_urns: DataFrame, register: DataFrame
) -> DataFrame:
    """Add `urn_then`, the URN in the row's chain that was active on `day`, and a `moved` flag.

    Prefer the row's own URN, then the latest one active on that date. A chain is searched only
    for dates on which a row's own URN was inactive, and only once per date.
    """
    is_active = expr(
        f"coalesce(open_date <= {day}, true) AND coalesce({day} <= close_date, true)"
    )
    schools = materialize(
        current_urns.join(register.select("urn", "open_date", "close_date"), "urn")
    )
    lookup_keys = materialize(
        df.select("urn", day)
        .dropna()
        .distinct()
        .join(schools, "urn")
        .select("urn", day, "current_urn", is_active.alias("own_fits"))
    )
    fallback_keys = (
        lookup_keys.filter("NOT own_fits").select("current_urn", day).distinct()
    )
    fallback_urns = (
        salted_join(schools, fallback_keys, ["current_urn"], spread_by="urn")
        .filter(is_active)
        .groupBy("current_urn", day)
        .agg(min_by("urn", "number_of_links").alias("other_urn"))
    )
    resolved_urns = lookup_join(
        lookup_keys, fallback_urns, ["current_urn", day]
    ).selectExpr("urn", day, "if(own_fits, urn, other_urn) AS urn_then")
    urn_changed = expr("coalesce(urn_then != urn, false)")
    return salted_lookup(df, resolved_urns, ["urn", day]).withColumn(
        "moved", urn_changed
    )


def urn_at_date(spark: SparkSession, input_dir: str) -> DataFrame:
    """Resolve each school's URN as of each census date."""
    stages = Stages(spark, input_dir)
    census_returns = stages.table("census_returns").select(
        "return_id", "urn", "census_date"
    )
    return with_urn_as_of(
        census_returns, "census_date", stages.current, stages.register
    )
