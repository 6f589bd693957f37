"""Helpers for building compact, deterministic training sets that cover every class."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from gradetrail.sources.scratch import materialize

LABEL = "label"
WEIGHT = "weight"

_PATTERNS_PER_TASK = 100_000


def to_weighted_patterns(df: DataFrame) -> DataFrame:
    """Aggregate a table of low-cardinality columns into distinct rows weighted by their counts.

    Partitioning and sort order depend only on the values, so floating-point sums and random
    choices during fitting are independent of the input's physical layout.
    """
    weight = count("*").cast("double").alias(WEIGHT)
    patterns = materialize(df.groupBy(*df.columns).agg(weight))
    num_partitions = patterns.count() // _PATTERNS_PER_TASK + 1
    return patterns.repartition(num_partitions, *df.columns).sortWithinPartitions(
        *df.columns
    )


def add_smoothing_rows(df: DataFrame, num_classes: int) -> DataFrame:
    """Add one row with null features per class (add-one smoothing), so every class is present."""
    smoothing_rows = df.sparkSession.range(0, num_classes, numPartitions=1).selectExpr(
        f"int(id) AS {LABEL}"
    )
    return df.unionByName(smoothing_rows, allowMissingColumns=True)
