"""Suggest links that may be missing from the register."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, struct

from gradetrail.functions.names import trigrams
from gradetrail.operators.joins import (
    date_bucket,
    semi_join,
    adjacent_date_buckets,
    anti_join,
)
from gradetrail.operators.similarity import find_similar_pairs
from gradetrail.plans.register import is_closed
from gradetrail.plans.stages import Stages
from gradetrail.sources.scratch import materialize

MAX_GAP_DAYS = 365
MIN_SIMILARITY = 0.5


def match_successors_by_name(register: DataFrame, candidates: DataFrame) -> DataFrame:
    """Fuzzy-match closed schools with no successor to schools that opened near their close date.

    Comparisons are blocked by local authority and date bucket, then prefix-filtered on the rarest
    trigrams of each name. No qualifying pair is missed.
    """
    schools_with_la = register.filter("la_name != ''")
    unmatched_closures = materialize(
        anti_join(schools_with_la.filter(is_closed()), candidates, ["urn"]).select(
            "urn",
            "establishment_name",
            "la_name",
            "close_date",
            explode(adjacent_date_buckets("close_date", MAX_GAP_DAYS)).alias("band"),
        )
    )
    openings = schools_with_la.withColumn(
        "band", date_bucket("open_date", MAX_GAP_DAYS)
    )

    def tokenize_names(schools: DataFrame, date_col: str) -> DataFrame:
        return schools.select(
            struct("urn", col(date_col).alias("day")).alias("id"),
            struct("la_name", "band").alias("block"),
            trigrams("establishment_name").alias("tokens"),
        )

    closed_tokens = tokenize_names(unmatched_closures, "close_date")
    opened_tokens = tokenize_names(
        semi_join(openings, unmatched_closures, ["la_name", "band"]), "open_date"
    )
    gap_expr = "datediff(right_id.day, left_id.day)"
    pair_filter = f"left_id.urn != right_id.urn AND abs({gap_expr}) <= {MAX_GAP_DAYS}"
    return find_similar_pairs(
        closed_tokens, opened_tokens, MIN_SIMILARITY, only=pair_filter
    ).selectExpr(
        "left_id.urn AS urn",
        "right_id.urn AS candidate_urn",
        "similarity",
        f"{gap_expr} AS gap_days",
    )


def similar_name_successors(spark: SparkSession, input_dir: str) -> DataFrame:
    """Suggest missing links based on name similarity, local authority and date proximity."""
    stages = Stages(spark, input_dir)
    return match_successors_by_name(stages.register, stages.candidates)
