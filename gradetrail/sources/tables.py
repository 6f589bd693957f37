"""The raw input tables and their declared schemas."""

from pyspark.sql import DataFrame, SparkSession

from gradetrail.operators.checks import require_columns

_REGISTER_ENTRY_COLUMNS = (
    "establishment_name",
    "establishment_status_code",
    "establishment_status_name",
    "open_date",
    "close_date",
    "reason_establishment_opened_code",
    "reason_establishment_closed_code",
    "type_of_establishment_name",
    "establishment_type_group_name",
    "phase_of_education_name",
    "statutory_low_age",
    "statutory_high_age",
    "la_name",
    "region_name",
    "postcode",
)

_HISTORICAL_COLUMNS = (
    "laestab",
    "inspection_number",
    "inspection_type",
    "inspection_end_date",
    "first_published_date",
    "overall_effectiveness",
    "category",
    "sixth_form_provision",
    "early_years_provision",
    "how_well_do_pupils_achieve",
    "quality_of_teaching",
    "behaviour_and_safety_of_pupils",
    "leadership_and_management",
)

SCHEMAS = {
    "publication_pages": {
        "page_id": "bigint",
        "url": "string",
        "fetched_at": "timestamp_ntz",
        "html": "string",
    },
    "workbook_sheets": {
        "sheet_id": "bigint",
        "file_name": "string",
        "sheet_no": "int",
        "sheet_name": "string",
        "period_end": "date",
        "landed_at": "timestamp_ntz",
        "title": "string",
        "headers": "array<string>",
    },
    "monthly_rows": {
        "sheet_id": "bigint",
        "row_no": "bigint",
        "urn": "bigint",
        "cells": "array<string>",
    },
    "historical_rows": {
        "row_no": "bigint",
        "urn": "bigint",
        **dict.fromkeys(_HISTORICAL_COLUMNS, "string"),
    },
    "column_rules": {"column_name": "string", "canonical_name": "string"},
    "establishments": {
        "urn": "bigint",
        **dict.fromkeys(_REGISTER_ENTRY_COLUMNS, "string"),
    },
    "establishment_links": {
        "line_no": "bigint",
        "urn": "bigint",
        "link_urn": "bigint",
        "link_type": "string",
        "link_established_date": "string",
    },
    "register_updates": {
        "update_id": "bigint",
        "urn": "bigint",
        "change_type": "string",
        "changed_at": "timestamp_ntz",
        "received_at": "timestamp_ntz",
        **dict.fromkeys(_REGISTER_ENTRY_COLUMNS, "string"),
    },
    "census_returns": {
        "return_id": "bigint",
        "urn": "bigint",
        "census_date": "date",
        "pupils": "int",
    },
    "release_tags": {"tag_name": "string", "created_at": "timestamp_ntz"},
}


def declared_schema(table: str) -> str:
    """Return the table's schema as a DDL string."""
    return ", ".join(
        f"{name} {data_type}" for name, data_type in SCHEMAS[table].items()
    )


def table_path(input_dir: str, table: str) -> str:
    """Return the path of a raw table, which may be a single Parquet file or a directory."""
    return f"{input_dir}/{table}.parquet"


def read_table(spark: SparkSession, input_dir: str, table: str) -> DataFrame:
    """Read a raw table with its declared schema.

    Raise an error if a declared column is missing, since it would otherwise be read as all nulls.
    """
    path = table_path(input_dir, table)
    require_columns(spark.read.parquet(path).columns, SCHEMAS[table], path)
    return spark.read.schema(declared_schema(table)).parquet(path)
