"""Schema and data quality checks that fail a job with a descriptive error."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame

from gradetrail.errors import DataCheckError, SchemaError

_MAX_EXAMPLES = 20


def require_columns(
    actual: Iterable[str], expected: Iterable[str], source: str
) -> None:
    """Raise `SchemaError` if the source is missing an expected column."""
    missing = sorted(set(expected) - set(actual))
    if missing:
        raise SchemaError(f"{source} lacks the expected columns: {', '.join(missing)}")


def require_empty(invalid_df: DataFrame, message: str) -> None:
    """Raise `DataCheckError` with example rows if `invalid_df` is not empty."""
    examples = invalid_df.take(_MAX_EXAMPLES)
    if examples:
        raise DataCheckError(f"{message}, such as {[row.asDict() for row in examples]}")


def require_unique(df: DataFrame, keys: Sequence[str]) -> None:
    """Raise `DataCheckError` if there are duplicate keys, treating nulls as equal."""
    duplicates = df.groupBy(*keys).count().filter("count > 1")
    require_empty(duplicates, f"({', '.join(keys)}) is not unique")


def strict_union(*dfs: DataFrame) -> DataFrame:
    """Union by name, raising `SchemaError` on a mismatch so Spark cannot silently widen types."""
    expected = set(dfs[0].dtypes)
    for df in dfs[1:]:
        mismatched = sorted(expected ^ set(df.dtypes))
        if mismatched:
            raise SchemaError(f"cannot stack tables whose columns differ: {mismatched}")
    return reduce(DataFrame.unionByName, dfs)
