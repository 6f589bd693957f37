"""Attribute inspections to schools and list own, inherited and leftover inspections."""

from pyspark.sql import DataFrame, SparkSession

from gradetrail.columns import HISTORY_VALUES, INSPECTION_KEY
from gradetrail.plans.history import with_close_date
from gradetrail.plans.stages import Stages

_KEYS = ("urn", "inspection_id", "inspection_urn")
_VALUES = ("inspection_date", "publication_date", "overall_effectiveness")


def inspected_school(spark: SparkSession, input_dir: str) -> DataFrame:
    """Resolve which school was inspected when several list the same inspection."""
    stages = Stages(spark, input_dir, values=())
    return with_close_date(stages.attributed, stages.register).select(
        "urn", "inspection_id", "close_date", "inspection_urn", "is_own"
    )


def own_inspections(spark: SparkSession, input_dir: str) -> DataFrame:
    """List each inspection once, under the inspected school. Use this for inspection counts."""
    return Stages(spark, input_dir, HISTORY_VALUES).own.select(
        *INSPECTION_KEY, *HISTORY_VALUES
    )


def inherited_inspections(spark: SparkSession, input_dir: str) -> DataFrame:
    """Propagate each school's own inspections to all its successors."""
    stages = Stages(spark, input_dir)
    predecessors = stages.inspected_predecessors
    inherited = predecessors.join(
        stages.own.withColumnRenamed("urn", "link_urn"), "link_urn"
    )
    return inherited.select(*_KEYS, "hops", *_VALUES)


def leftover_inspections(spark: SparkSession, input_dir: str) -> DataFrame:
    """List inspections attributed to a school by the publisher but not by its lineage."""
    reason = (
        "if(inspection_urn IS NULL, 'no_inspected_school', 'outside_lineage') AS reason"
    )
    unmatched = Stages(spark, input_dir).entries.filter("hops IS NULL")
    return unmatched.selectExpr(*_KEYS, *_VALUES, reason)
