"""Per-group row selection that reduces each group on the map side before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

_RANK = "_rank"


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    limit: int,
    rank_column: str,
) -> DataFrame:
    """Return the first `limit` rows of each group, numbered from 1 in `rank_column`.

    Spark plans this as a window group limit on both sides of the shuffle. Each map task emits at
    most `limit` rows per group, so a skewed group is never sent to one task in full.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn(rank_column, row_number).filter(col(rank_column) <= limit)


def first_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the first row of each group with all its columns. Null keys also form groups."""
    return top_n_per_group(df, keys, order, 1, _RANK).drop(_RANK)


def filter_singleton_keys(df: DataFrame, key: str) -> DataFrame:
    """Return the rows whose key appears exactly once, using partial aggregation."""
    value_aggs = [F.max(name).alias(name) for name in df.columns if name != key]
    aggregated = df.groupBy(key).agg(count("*").alias("_rows"), *value_aggs)
    return aggregated.filter("_rows = 1").select(*df.columns)
