"""Data quality reports on the register and its link file, for their maintainers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, bool_or, col, explode, expr, isnotnull, isnull

from gradetrail.functions.logic import all_matching_labels, is_true
from gradetrail.operators.joins import salted_lookup
from gradetrail.plans.links import PAIR_KEYS, is_predecessor_link, is_successor_link
from gradetrail.plans.register import OPEN, is_closed, parse_register
from gradetrail.plans.stages import Stages
from gradetrail.sources.csv_files import REGISTER_NULL
from gradetrail.sources.tables import read_table


def find_link_errors(links: DataFrame, register: DataFrame) -> DataFrame:
    """Return one row per failed check for each line of the parsed link file."""
    complete = links.dropna(subset=PAIR_KEYS)
    link_keys = [*PAIR_KEYS, "link_type"]
    first_lines = complete.groupBy(*link_keys).agg(F.min("line_no").alias("first_line"))
    reverse_links = complete.groupBy(
        col("link_urn").alias("urn"), col("urn").alias("link_urn")
    ).agg(
        bool_or(is_successor_link()).alias("named_as_successor"),
        bool_or(is_predecessor_link()).alias("named_as_predecessor"),
    )
    urn_lookups = (
        ([key], register.selectExpr(f"urn AS {key}", f"true AS {key}_known"))
        for key in PAIR_KEYS
    )
    joined = complete
    for keys, lookup in [
        (link_keys, first_lines),
        (PAIR_KEYS, reverse_links),
        *urn_lookups,
    ]:
        joined = salted_lookup(
            joined, lookup, keys, spread_by=["line_no"], like=complete
        )

    problems = all_matching_labels(
        {
            "self_link": expr("urn = link_urn"),
            "unknown_school": expr("urn_known IS NULL OR link_urn_known IS NULL"),
            "repeated": expr("line_no > first_line"),
            "one_sided": (is_successor_link() & ~is_true(col("named_as_predecessor")))
            | (is_predecessor_link() & ~is_true(col("named_as_successor"))),
        }
    )
    incomplete = links.filter("urn IS NULL OR link_urn IS NULL")
    return joined.select(
        "line_no", explode(problems).alias("problem"), *PAIR_KEYS
    ).unionByName(
        incomplete.selectExpr("line_no", "'missing_end' AS problem", *PAIR_KEYS)
    )


def link_integrity(spark: SparkSession, input_dir: str) -> DataFrame:
    """List links with missing or unknown URNs, self-links, duplicates and non-reciprocal links."""
    stages = Stages(spark, input_dir)
    return find_link_errors(stages.links, stages.register)


def find_register_errors(establishments: DataFrame) -> DataFrame:
    """Return one row per failed check for each raw register entry."""
    date_cols = ("open_date", "close_date")
    dates_present = (~col(name).isin("", REGISTER_NULL) for name in date_cols)
    register = parse_register(establishments, array(*dates_present).alias("given"))
    status = col("establishment_status")
    problems = all_matching_labels(
        {
            "no_status": ~is_true(status != ""),
            "closed_without_date": is_closed() & isnull("close_date"),
            "open_with_close_date": (status == OPEN) & isnotnull("close_date"),
            "closed_before_opened": expr("close_date < open_date"),
            "ages_reversed": expr("statutory_low_age > statutory_high_age"),
            "unreadable_date": expr(
                "given[0] AND open_date IS NULL OR given[1] AND close_date IS NULL"
            ),
        }
    )
    return register.select("urn", explode(problems).alias("problem"))


def register_checks(spark: SparkSession, input_dir: str) -> DataFrame:
    """List register entries whose status, dates or ages would cause incorrect link resolution."""
    return find_register_errors(read_table(spark, input_dir, "establishments"))
