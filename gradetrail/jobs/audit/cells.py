"""Row- and cell-level data quality checks for the monthly extracts."""

from functools import partial
from itertools import groupby

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    array_size,
    concat,
    explode,
    expr,
    get,
    isnotnull,
    isnull,
    lit,
    posexplode,
    transform,
    when,
)

from gradetrail.columns import EXTRACT_COLUMNS, EXTRACT_TYPES
from gradetrail.errors import DataCheckError
from gradetrail.functions.grades import is_graded
from gradetrail.functions.logic import all_matching_labels, is_true
from gradetrail.functions.text import parse_cell, text_or_null
from gradetrail.plans.extracts import MONTHLY_NULLS, index_array, deduplicate_deliveries
from gradetrail.plans.stages import Stages
from gradetrail.plans.tabs import TabIndex, join_tabs
from gradetrail.session import run_concurrently
from gradetrail.sources.store import Store

# Maps each cell state code to the name of its count column.
_CELL_STATES = {
    "a": "absent_count",
    "e": "empty_count",
    "x": "unreadable_count",
    "u": "usable_count",
}


def with_suspect_reasons(aligned: DataFrame) -> DataFrame:
    """Return deduplicated rows with failed checks in `reasons`, and raw cells for invalid rows."""
    has_inspection = isnotnull("inspection_id")
    reasons = all_matching_labels(
        {
            "ragged": expr("coalesce(array_size(cells), 0) != header_count"),
            "no_urn": isnull("urn"),
            "no_inspection_id": ~has_inspection,
            "no_inspection_date": has_inspection & isnull("inspection_date"),
            "published_too_early": has_inspection
            & expr("publication_date < inspection_date"),
            "bad_grade": has_inspection & ~is_true(is_graded("overall_effectiveness")),
        }
    )
    cells_if_invalid = expr("if(array_size(reasons) > 0, cells, NULL) AS cells")
    checked = aligned.withColumn("reasons", reasons)
    return deduplicate_deliveries(
        checked, "urn", *EXTRACT_COLUMNS, "reasons", cells_if_invalid
    )


def extract_row_quarantine(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write invalid and valid monthly rows to separate tables, and list each quarantine reason."""
    stages = Stages(spark, input_dir)
    tables = ("row_quarantine", "sound_rows")
    with Store(spark, output_dir).commit() as txn:
        txn.write_apart(
            with_suspect_reasons(stages.monthly()), array_size("reasons") > 0, *tables
        )
        quarantined, valid = map(txn.read, tables)
        source = deduplicate_deliveries(
            join_tabs(stages.table("monthly_rows"), stages.data_sheets)
        )
        loaded, *written = run_concurrently(
            spark, source.count, quarantined.count, valid.count
        )
        if sum(written) != loaded:
            raise DataCheckError(
                f"{loaded} rows were loaded, but {sum(written)} written"
            )
    return quarantined.select(
        "sheet_id", "row_no", explode("reasons").alias("reason"), "urn"
    )


def _state(kind: str, index: Column) -> Column:
    cell = get("cells", index)
    return (
        when(index.isNull(), "a")
        .when(parse_cell(cell, kind, *MONTHLY_NULLS).isNotNull(), "u")
        .when(text_or_null(cell, *MONTHLY_NULLS).isNull(), "e")
        .otherwise("x")
    )


def count_cell_states(raw_df: DataFrame, indexes: DataFrame) -> DataFrame:
    """Count absent, empty, unreadable and usable cells per period and canonical column.

    Each row is encoded as one state code per column before any shuffle, and the columns are
    unpivoted only after identical patterns have been counted.
    """
    col_names = sorted(EXTRACT_COLUMNS, key=EXTRACT_TYPES.get)
    state_codes = (
        array_join(transform(index_array(list(type_cols)), partial(_state, dtype)), "")
        for dtype, type_cols in groupby(col_names, EXTRACT_TYPES.get)
    )
    totals = (
        expr(f"sum(if(substr(pattern, index + 1, 1) = '{code}', count, 0)) AS {name}")
        for code, name in _CELL_STATES.items()
    )
    pattern = concat(*state_codes)
    encoded = TabIndex(indexes).read(
        raw_df, lambda df: df.withColumn("pattern", pattern)
    )
    return (
        deduplicate_deliveries(encoded, "period_end", "pattern")
        .groupBy("period_end", "pattern")
        .count()
        .select("*", posexplode(lit(col_names)).alias("index", "canonical_name"))
        .groupBy("period_end", "canonical_name")
        .agg(*totals)
    )


def cell_quality_profile(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count usable values, and unusable ones by reason, per publication and canonical column."""
    stages = Stages(spark, input_dir)
    return count_cell_states(stages.table("monthly_rows"), stages.cell_indexes)
