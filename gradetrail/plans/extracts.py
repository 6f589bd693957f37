"""Align the monthly and historical extracts to the canonical schema."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, expr, get, lit, struct, transform, when

from gradetrail.columns import CORE_MEASURES, EXTRACT_COLUMNS, EXTRACT_TYPES, NOT_JUDGED
from gradetrail.functions.text import parse_cell, whole_number
from gradetrail.operators.ranking import first_per_group
from gradetrail.plans.tabs import TabIndex

ID_PREFIX = "ITS"

# Null markers used in the monthly workbooks, in addition to blank cells.
MONTHLY_NULLS = ("NA", "NULL")

# Inspection types that are published both with and without a trailing full stop.
UNFINISHED_TYPES = (
    "Exempt School Inspection following a request from provider for inspection",
    "Non Exempt School Inspection following a request from provider for inspection",
)

# Judgements that default to NOT_JUDGED when a source has no column for them.
NOT_JUDGED_IF_ABSENT = (*CORE_MEASURES, "is_safeguarding_effective")

# Maps canonical column names to their source columns in the historical extract, where present.
HISTORICAL_COLUMN_MAP = {
    "laestab": "laestab",
    "inspection_id": "inspection_number",
    "inspection_type": "inspection_type",
    "inspection_date": "inspection_end_date",
    "publication_date": "first_published_date",
    "overall_effectiveness": "overall_effectiveness",
    "category": "category",
    "x16_to_19_study_programmes_where_applicable": "sixth_form_provision",
    "early_years_provision_where_applicable": "early_years_provision",
    "outcomes_for_children_and_learners": "how_well_do_pupils_achieve",
    "quality_of_teaching_learning_and_assessment": "quality_of_teaching",
    "personal_development_behaviour_and_welfare": "behaviour_and_safety_of_pupils",
    "effectiveness_of_leadership_and_management": "leadership_and_management",
}

# `source_order` records a row's provenance and is the final tie-breaker: monthly rows sort first.
_MONTHLY_ORDER = "struct(false AS is_historical, file_name, sheet_no, sheet_id, row_no)"
_HISTORICAL_ORDER = """struct(true AS is_historical, string(NULL) AS file_name,
    int(NULL) AS sheet_no, bigint(NULL) AS sheet_id, row_no)"""


def _default_value(name: str) -> Column:
    return lit(NOT_JUDGED if name in NOT_JUDGED_IF_ABSENT else None).cast(
        EXTRACT_TYPES[name]
    )


def index_array(columns: Sequence[str]) -> Column:
    """Return an array of each column's cell index in an aligned row; null for absent columns."""
    return expr(
        f"CAST(array({', '.join(f'cell_index.{c}' for c in columns)}) AS array<int>)"
    )


def _with_typed_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    # Parse numeric columns in one array transform. A separate expression per column generates a
    # method too large for the JVM to compile, which doubles the scan time.
    numeric_columns = [
        name for name in columns if EXTRACT_TYPES[name] in ("int", "bigint")
    ]
    numeric_values = transform(
        index_array(numeric_columns),
        lambda index: whole_number(get("cells", index), "bigint"),
    )

    def parse_column(name: str) -> Column:
        data_type = EXTRACT_TYPES[name]
        if name in numeric_columns:
            return expr(
                f"try_cast(numbers[{numeric_columns.index(name)}] AS {data_type})"
            )
        return parse_cell(
            expr(f"get(cells, cell_index.{name})"), data_type, *MONTHLY_NULLS
        )

    def parse_or_default(name: str) -> Column:
        if name == "publication_date":
            fallback = parse_column("inspection_date")
        elif name in NOT_JUDGED_IF_ABSENT:
            fallback = _default_value(name)
        else:
            return parse_column(name)
        return when(expr(f"cell_index.{name} IS NULL"), fallback).otherwise(
            parse_column(name)
        )

    return df.withColumn("numbers", numeric_values).withColumns(
        {name: parse_or_default(name) for name in columns}
    )


def align_monthly(
    df: DataFrame, index: TabIndex, columns: Sequence[str] = EXTRACT_COLUMNS
) -> DataFrame:
    """Add the typed canonical `columns` and `source_order` to the raw rows of the indexed tabs.

    Cells are looked up through each tab's `cell_indexes`, so all layouts are read in a single scan.
    Defaults apply only to columns missing from a tab, never to empty cells. Redelivered rows are
    not deduplicated.
    """
    aligned = index.read(df, lambda indexed: _with_typed_values(indexed, columns))
    return aligned.withColumn("source_order", expr(_MONTHLY_ORDER))


def align_by_codes(df: DataFrame, index: TabIndex, columns: Sequence[str]) -> DataFrame:
    """Align rows like `align_monthly`, using a coded index to avoid any shuffle.

    The result omits the tab metadata, and its `source_order` is comparable only within the result.
    """
    aligned = _with_typed_values(index.with_codes(df), columns)
    return aligned.withColumn("source_order", struct("tab_code", "row_no"))


def decode_source_order(df: DataFrame, index: TabIndex) -> DataFrame:
    """Convert `source_order` from the `align_by_codes` format to the `align_monthly` format."""
    decoded = index.decoded(df.select("*", "source_order.*"))
    return decoded.withColumn("source_order", expr(_MONTHLY_ORDER)).select(*df.columns)


def deduplicate_deliveries(df: DataFrame, *columns: str | Column) -> DataFrame:
    """Select sheet_id, row_no and `columns` from monthly rows, dropping duplicate deliveries."""
    return df.select("sheet_id", "row_no", *columns).distinct()


def clean_monthly(aligned: DataFrame) -> DataFrame:
    """Drop monthly rows without an inspection id, and normalise inspection ids and types."""
    raw_id = col("inspection_id")
    prefixed_id = concat(lit(ID_PREFIX), raw_id)
    normalised = {
        "inspection_id": when(raw_id.contains(ID_PREFIX), raw_id).otherwise(prefixed_id)
    }
    if "inspection_type" in aligned.columns:
        raw_type = col("inspection_type")
        suffixed_type = concat(raw_type, lit("."))
        normalised["inspection_type"] = when(
            raw_type.isin(*UNFINISHED_TYPES), suffixed_type
        ).otherwise(raw_type)
    return aligned.filter(raw_id.isNotNull()).withColumns(normalised)


def deduplicate_listings(cleaned: DataFrame) -> DataFrame:
    """Deduplicate cleaned rows with identical values, keeping the first in source order."""
    dedup_keys = ["urn", *EXTRACT_COLUMNS]
    return first_per_group(
        cleaned.select(*dedup_keys, "source_order"), dedup_keys, ["source_order"]
    )


def has_inspection_number() -> Column:
    """Return whether a raw historical row has an inspection number to derive an id from."""
    return expr("coalesce(trim(inspection_number), '') != ''")


def align_historical(
    df: DataFrame, columns: Sequence[str] = EXTRACT_COLUMNS
) -> DataFrame:
    """Return row_no, urn, typed `columns` and `source_order` for rows with an inspection number.

    Only blank cells count as missing in this extract: 'NA' and 'NULL' are ordinary text.
    """

    def parse_or_default(name: str) -> Column:
        if name not in HISTORICAL_COLUMN_MAP:
            return _default_value(name)
        parsed = parse_cell(col(HISTORICAL_COLUMN_MAP[name]), EXTRACT_TYPES[name])
        return concat(lit(ID_PREFIX), parsed) if name == "inspection_id" else parsed

    return df.filter(has_inspection_number()).select(
        "row_no",
        "urn",
        *(parse_or_default(name).alias(name) for name in columns),
        expr(_HISTORICAL_ORDER).alias("source_order"),
    )
