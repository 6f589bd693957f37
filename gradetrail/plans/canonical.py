"""Deduplicate the extracts to one canonical version of each inspection.

The version with the most complete judgements is kept, first per school and inspection id, then per
school and inspection date, which catches inspections that were renumbered.

After the second step a school has at most one row per calendar day, however many sites report
under its URN. Downstream per-school windows rely on that bound.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from gradetrail.columns import (
    CORE_MEASURES,
    EXTRACT_COLUMNS,
    INSPECTION_KEY,
    MEASURES,
    NOT_JUDGED,
)
from gradetrail.operators.checks import strict_union
from gradetrail.operators.ranking import first_per_group

# Columns included in every version, regardless of which value columns a job requests.
IDENTITY_COLUMNS = ("inspection_id", "inspection_date", "publication_date")

SCHOOL_DAY_KEYS = ("urn", "inspection_date")


def columns_to_read(values: Sequence[str]) -> list[str]:
    """Return the canonical columns required for deduplication, plus those in `values`."""
    required = {*IDENTITY_COLUMNS, *CORE_MEASURES, *values}
    return [name for name in EXTRACT_COLUMNS if name in required]


def versions(*sources: DataFrame, values: Sequence[str] = EXTRACT_COLUMNS) -> DataFrame:
    """Union aligned sources, normalise the 'not judged' code and add `rating_sum`.

    The result includes the keys, dates, source order and the columns named in `values`.
    """
    output_columns = list(
        dict.fromkeys(["urn", *IDENTITY_COLUMNS, *values, "source_order"])
    )
    columns = list(dict.fromkeys([*output_columns, *CORE_MEASURES]))
    unioned = strict_union(*(source.selectExpr(*columns) for source in sources))
    recoded = unioned.replace(
        0, NOT_JUDGED, [name for name in columns if name in MEASURES]
    )
    rating_sum = " + ".join(f"bigint({name})" for name in CORE_MEASURES)
    return recoded.selectExpr(*output_columns, f"{rating_sum} AS rating_sum")


def version_sort_keys(date_column: str = "inspection_date") -> list[Column]:
    """Return ascending sort keys: lowest rating sum, latest date, then source order; nulls last."""
    return [
        expr("rating_sum IS NULL"),
        col("rating_sum"),
        expr(f"{date_column} IS NULL"),
        expr(f"-unix_date({date_column})"),
        col("source_order"),
    ]


def best_per_inspection(rows: DataFrame) -> DataFrame:
    """Deduplicate to one version per school and inspection id."""
    return first_per_group(rows, INSPECTION_KEY, version_sort_keys())


def best_per_day(rows: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Deduplicate the output of `best_per_inspection` to one row per school and inspection date.

    `within` names additional grouping columns.
    """
    return first_per_group(
        rows, [*SCHOOL_DAY_KEYS, *within], version_sort_keys("publication_date")
    )


def select_canonical(rows: DataFrame) -> DataFrame:
    """Apply both deduplication steps to select the canonical inspections."""
    return best_per_day(best_per_inspection(rows))
