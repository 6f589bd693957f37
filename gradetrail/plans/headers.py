"""Map the columns of each workbook tab to the canonical schema.

Thousands of tabs share the same list of headers, called a layout here. Column names and rules are
resolved once per layout and then joined back to the tabs.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    explode,
    expr,
    isnull,
    lit,
    posexplode,
    transform,
    when,
)

from gradetrail.columns import CORE_MEASURES, EXTRACT_COLUMNS
from gradetrail.functions.logic import first_matching_label, is_true
from gradetrail.functions.names import snake_case
from gradetrail.operators.joins import flag_matches, lookup_join

# Known names of the workbook tab that holds school-level data.
DATA_TAB_NAMES = (
    "School level data",
    "Most recent inspections",
    "Latest Inspections",
    "Most recent Inspections",
    "Latest inspections",
)

# Matches columns about previous, short or section 8 inspections, which are ignored without a rule.
OTHER_INSPECTIONS_REGEX = "previous|short|section_8"

# Canonical columns that a tab is allowed to omit.
OPTIONAL_COLUMNS = (
    "publication_date",
    "is_safeguarding_effective",
    "urn_at_time_of_latest_full_inspection",
    "laestab_at_time_of_latest_full_inspection",
    *CORE_MEASURES,
)


def is_data_tab() -> Column:
    """Return whether a tab holds school-level data."""
    return col("sheet_name").isin(*DATA_TAB_NAMES)


def _with_layout_id(sheets: DataFrame) -> DataFrame:
    return sheets.withColumn(
        "layout_id", expr("sha2(to_json(coalesce(headers, array())), 256)")
    )


def _distinct_layouts(sheets: DataFrame) -> DataFrame:
    return (
        _with_layout_id(sheets)
        .select("layout_id", "headers")
        .dropDuplicates(["layout_id"])
    )


def join_layouts_to_sheets(
    sheets: DataFrame, per_layout: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join per-layout metadata to the tabs on `layout_id`."""
    return lookup_join(_with_layout_id(sheets), per_layout, ["layout_id"], how)


def explode_headers(df: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Explode `headers` into one row per header, with its position, header and column_name.

    Duplicate names within a header list are suffixed _2, _3 and so on after the first occurrence.
    """
    names = transform("headers", lambda header, index: snake_case(header, index + 1))
    occurrence = expr(
        "index + 1 - array_size(array_remove(slice(names, 1, index), name))"
    )
    return (
        df.withColumn("names", names)
        .select("*", posexplode("headers").alias("index", "header"))
        .withColumn("name", expr("names[index]"))
        .withColumn("uses", occurrence)
        .selectExpr(
            *passthrough_columns,
            "index + 1 AS position",
            "header",
            "if(uses = 1, name, concat(name, '_', uses)) AS column_name",
        )
    )


def layout_columns(sheets: DataFrame) -> DataFrame:
    """Return one row per column of each distinct layout, with its normalised name."""
    return explode_headers(_distinct_layouts(sheets), "layout_id")


def apply_header_rules(sheets: DataFrame, rules: DataFrame) -> DataFrame:
    """Label each layout's columns as 'ignored', 'mapped', 'shadowed' or 'unknown' (no rule).

    If several columns map to one canonical name, the leftmost is mapped and the rest are shadowed.
    """
    columns = layout_columns(sheets).join(
        rules.withColumn("has_rule", lit(True)), "column_name", "left"
    )
    is_ignored = col("column_name").rlike(OTHER_INSPECTIONS_REGEX) | is_true(
        expr("has_rule AND canonical_name IS NULL")
    )
    flagged = columns.withColumns(
        {
            "ignored": is_ignored,
            "canonical_name": when(~is_ignored, col("canonical_name")),
        }
    )
    min_position = F.min("position").over(
        Window.partitionBy("layout_id", "canonical_name")
    )
    treatment = first_matching_label(
        {
            "ignored": col("ignored"),
            "unknown": isnull("has_rule"),
            "mapped": col("position") == min_position,
            "shadowed": col("has_rule"),
        }
    )
    return flagged.select(
        "layout_id",
        "position",
        "column_name",
        treatment.alias("treatment"),
        "canonical_name",
    )


def classify_columns(sheets: DataFrame, mappings: DataFrame) -> DataFrame:
    """Refine `apply_header_rules`: an unknown column in all tabs is 'common' and keeps its name."""
    layout_count = _distinct_layouts(sheets).agg(count("*")).scalar()
    common_columns = (
        mappings.filter("treatment = 'unknown'")
        .groupBy("column_name")
        .agg(count_distinct("layout_id").alias("layouts"))
        .filter(col("layouts") == layout_count)
    )
    return flag_matches(mappings, common_columns, ["column_name"], "common").selectExpr(
        "layout_id",
        "position",
        "column_name",
        "if(common, 'common', treatment) AS treatment",
        "if(common, column_name, canonical_name) AS canonical_name",
    )


def cell_indexes(sheets: DataFrame, rules: DataFrame) -> DataFrame:
    """Return one row per tab, with the cell index of each canonical column it contains."""
    index_exprs = ", ".join(
        f"max(position - 1) FILTER (WHERE canonical_name = '{name}') AS {name}"
        for name in EXTRACT_COLUMNS
    )
    per_layout = (
        apply_header_rules(sheets, rules)
        .filter("treatment = 'mapped'")
        .groupBy("layout_id")
        .agg(expr(f"struct({index_exprs})").alias("cell_index"))
    )
    return join_layouts_to_sheets(sheets, per_layout, "left").selectExpr(
        "sheet_id",
        "file_name",
        "sheet_no",
        "period_end",
        "landed_at",
        "coalesce(array_size(headers), 0) AS header_count",
        "cell_index",
    )


def detect_schema_drift(sheets: DataFrame, classified: DataFrame) -> DataFrame:
    """Report each tab's extra ('unknown', 'shadowed') and absent ('imputed', 'missing') columns."""
    extra_columns = (
        classified.filter("treatment IN ('unknown', 'shadowed')")
        .selectExpr("layout_id", "treatment AS finding", "column_name")
        .distinct()
    )
    mapped_columns = classified.filter("treatment = 'mapped'").selectExpr(
        "layout_id", "canonical_name AS column_name"
    )
    is_optional = col("column_name").isin(*OPTIONAL_COLUMNS)
    missing_columns = (
        _distinct_layouts(sheets)
        .select("layout_id", explode(lit(list(EXTRACT_COLUMNS))).alias("column_name"))
        .join(mapped_columns, ["layout_id", "column_name"], "left_anti")
        .withColumn("finding", when(is_optional, "imputed").otherwise("missing"))
    )
    return join_layouts_to_sheets(
        sheets, extra_columns.unionByName(missing_columns)
    ).select("sheet_id", "finding", "column_name", "file_name")
