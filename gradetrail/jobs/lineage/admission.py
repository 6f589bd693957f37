"""Audit outputs for each step from the link file to the admitted succession links."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, count_if, inline, lit, struct

from gradetrail.plans import links
from gradetrail.plans.stages import Stages
from gradetrail.sources.store import Store


def link_resolution(spark: SparkSession, input_dir: str) -> DataFrame:
    """Combine successor and predecessor records into one candidate link per pair of schools."""
    return links.resolve_candidates(Stages(spark, input_dir).links)


def link_enrichment(spark: SparkSession, input_dir: str) -> DataFrame:
    """Enrich each candidate link with the register attributes of both schools."""
    return Stages(spark, input_dir).enriched.drop(*links.REGISTERED_FLAGS)


def primary_conversion_flags(spark: SparkSession, input_dir: str) -> DataFrame:
    """Flag links where an infant or junior school became a full primary school."""
    flags = links.conversion_flags()
    return (
        link_enrichment(spark, input_dir)
        .withColumns(flags)
        .select(*links.PAIR_KEYS, *flags)
    )


def build_rule_funnel(verdicts: DataFrame) -> DataFrame:
    """Return one row per link rule with the counts of rejected and remaining candidates."""
    failed_rule = col("failed_rule")
    steps = [
        struct(
            lit(rule_no).alias("rule_no"),
            lit(reason).alias("reason"),
            count_if(failed_rule == rule_no).alias("rejected"),
            count_if(col("admitted") | (failed_rule > rule_no)).alias("rows_left"),
        )
        for rule_no, reason in links.RULES.items()
    ]
    return verdicts.agg(array(*steps).alias("steps")).select(inline("steps"))


def link_verdicts(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Admit only one-to-one successions, and record the failed rule for each rejected candidate.

    The admitted links and the row counts after each rule are written to separate tables.
    """
    with Store(spark, output_dir).commit() as txn:
        verdicts = txn.write("link_verdicts", Stages(spark, input_dir).verdicts)
        txn.write(
            "admitted_links", verdicts.filter("admitted").select(*links.PAIR_KEYS)
        )
        txn.write("link_rule_funnel", build_rule_funnel(verdicts))
    return verdicts


def link_rule_funnel(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count rejections per link rule to expose changes in how the register records links."""
    return build_rule_funnel(Stages(spark, input_dir).verdicts)
