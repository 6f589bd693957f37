"""Sheet and header reports for maintaining the column mapping rules."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, count_distinct, expr

from gradetrail.operators.checks import require_empty
from gradetrail.operators.ordered import OrderedGroups
from gradetrail.operators.similarity import nearest_by_edit_distance
from gradetrail.plans import headers
from gradetrail.plans.extracts import deduplicate_deliveries
from gradetrail.plans.stages import Stages
from gradetrail.sources.store import Store
from gradetrail.sources.tables import read_table


def data_sheet_catalogue(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """List school-level data sheets with their sizes, and publish how many workbooks have one."""
    stages = Stages(spark, input_dir)
    coverage = (
        stages.table("workbook_sheets")
        .groupBy("file_name")
        .agg(bool_or(headers.is_data_tab()).alias("has_data_tab"))
        .selectExpr("count(*) AS workbooks", "count_if(has_data_tab) AS with_data_tab")
    )
    Store(spark, output_dir).publish("data_tab_coverage", coverage)

    row_counts = (
        deduplicate_deliveries(stages.table("monthly_rows")).groupBy("sheet_id").count()
    )
    return stages.data_sheets.join(row_counts, "sheet_id", "left").selectExpr(
        "sheet_id",
        "file_name",
        "sheet_name",
        "period_end",
        "coalesce(array_size(headers), 0) AS header_count",
        "coalesce(count, 0) AS row_count",
    )


def header_normalisation(spark: SparkSession, input_dir: str) -> DataFrame:
    """Normalise the headers of every sheet to snake_case column names."""
    sheets = read_table(spark, input_dir, "workbook_sheets")
    sheet_columns = headers.join_layouts_to_sheets(
        sheets, headers.layout_columns(sheets)
    )
    return sheet_columns.select("sheet_id", "position", "header", "column_name")


def sheet_column_map(spark: SparkSession, input_dir: str) -> DataFrame:
    """Map each column of each data sheet to its treatment and canonical column."""
    stages = Stages(spark, input_dir)
    return headers.join_layouts_to_sheets(
        stages.data_sheets, stages.layout_columns
    ).select("sheet_id", "position", "column_name", "treatment", "canonical_name")


def column_presence_profile(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count the workbooks containing each non-ignored column, and rank the rarest first."""
    stages = Stages(spark, input_dir)
    relevant_columns = stages.layout_columns.filter("treatment != 'ignored'")
    profile = (
        headers.join_layouts_to_sheets(stages.data_sheets, relevant_columns)
        .groupBy("column_name", "canonical_name")
        .agg(
            count_distinct("file_name").alias("file_count"),
            F.min("period_end").alias("first_period"),
            F.max("period_end").alias("last_period"),
        )
    )
    ranked = OrderedGroups.of(profile, [], ["file_count", "column_name"]).numbered(
        "rank"
    )
    return ranked.rows.selectExpr(
        "column_name",
        "file_count",
        "first_period",
        "last_period",
        "canonical_name",
        "int(rank) AS rarity_rank",
    )


def schema_drift_report(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the unknown, duplicated, filled and missing columns of each data sheet."""
    return Store(spark, output_dir).publish(
        "schema_drift", Stages(spark, input_dir).drift
    )


def validate_workbook_schemas(sheets: DataFrame, drift: DataFrame) -> DataFrame:
    """Check that each workbook has exactly one data sheet and no unknown or missing columns."""
    sheet_flags = sheets.select("file_name", headers.is_data_tab().alias("is_data_tab"))
    violations = drift.filter("finding IN ('unknown', 'missing')")
    return (
        sheet_flags.unionByName(violations, allowMissingColumns=True)
        .groupBy("file_name")
        .agg(
            expr("int(count_if(is_data_tab)) AS data_sheets"),
            expr("int(count_if(finding = 'unknown')) AS unknown_columns"),
            expr("int(count_if(finding = 'missing')) AS missing_columns"),
            expr(
                "array_join(sort_array(collect_set(column_name)), ',') AS offending_columns"
            ),
        )
        .withColumn(
            "passed", expr("data_sheets = 1 AND unknown_columns + missing_columns = 0")
        )
    )


def require_all_passed(results: DataFrame) -> None:
    """Raise if any workbook failed validation, reporting the offending files and columns."""
    failed = results.filter("NOT passed").select(
        "file_name", "data_sheets", "offending_columns"
    )
    require_empty(
        failed.orderBy("file_name"), "workbooks do not follow the naming rules"
    )


def workbook_gate(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Validate each workbook so that schema drift cannot silently corrupt a release.

    Failed workbooks are listed in a separate table. In strict mode the job raises instead.
    """
    stages = Stages(spark, input_dir)
    with Store(spark, output_dir).commit() as txn:
        results = txn.write(
            "workbook_gate",
            validate_workbook_schemas(stages.table("workbook_sheets"), stages.drift),
        )
        if strict:
            require_all_passed(results)
        txn.write("held_workbooks", results.filter("NOT passed"))
    return results


def suggest_rules(stages: Stages) -> DataFrame:
    """Return each unknown header's nearest known name, edit distance and canonical column."""
    unknown_columns = (
        headers.join_layouts_to_sheets(
            stages.data_sheets, stages.layout_columns.filter("treatment = 'unknown'")
        )
        .groupBy("column_name")
        .agg(count_distinct("sheet_id").alias("sheet_count"))
    )
    rules = stages.table("column_rules").withColumnRenamed(
        "column_name", "nearest_name"
    )
    suggestions = nearest_by_edit_distance(
        unknown_columns, "column_name", rules, "nearest_name"
    )
    return suggestions.select(
        "column_name", "sheet_count", "nearest_name", "distance", "canonical_name"
    )


def header_rule_suggestions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Suggest the known name with the smallest edit distance for each unknown header."""
    return suggest_rules(Stages(spark, input_dir))
