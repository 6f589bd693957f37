"""Split a backlog into batches."""

from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, percentile_approx


def split_by_time(df: DataFrame, time_column: str, count: int) -> list[DataFrame]:
    """Split rows into `count` batches of roughly equal size by a non-null timestamp_ntz column.

    Every row is in exactly one batch. Batches use plain range predicates, so they are pushed down
    to the file scan.
    """
    if count < 2:
        return [df]
    fractions = [i / count for i in range(1, count)]
    quantiles = df.select(
        percentile_approx(time_column, fractions).cast("array<string>")
    ).first()[0]
    if quantiles is None:
        return [df]
    bounds = [lit(quantile).cast("timestamp_ntz") for quantile in quantiles]
    ts = col(time_column)
    inner_ranges = [(ts > start) & (ts <= end) for start, end in pairwise(bounds)]
    return [
        df.filter(predicate)
        for predicate in (ts <= bounds[0], *inner_ranges, ts > bounds[-1])
    ]
