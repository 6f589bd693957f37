"""Parse the school register, its link file and its change feed into typed columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, nullif

from gradetrail.functions.text import day_first_date, whole_number
from gradetrail.sources.csv_files import REGISTER_NULL

# Establishment statuses used by the link rules and reports.
OPEN = "Open"
CLOSED = "Closed"
PLANNED = "Proposed to open"


def _parse_text(name: str) -> Column:
    return nullif(name, lit(REGISTER_NULL))


def _parse_number(name: str) -> Column:
    return whole_number(col(name))


def _parse_date(name: str) -> Column:
    return day_first_date(col(name))


# Maps each typed register column to its parser and raw source column.
_ENTRY_PARSERS = {
    "establishment_name": (_parse_text, "establishment_name"),
    "open_date": (_parse_date, "open_date"),
    "close_date": (_parse_date, "close_date"),
    "reason_establishment_closed": (_parse_number, "reason_establishment_closed_code"),
    "reason_establishment_opened": (_parse_number, "reason_establishment_opened_code"),
    "establishment_status": (_parse_text, "establishment_status_name"),
    "establishment_type_group": (_parse_text, "establishment_type_group_name"),
    "phase_of_education": (_parse_text, "phase_of_education_name"),
    "type_of_establishment_name": (_parse_text, "type_of_establishment_name"),
    "establishment_status_code": (_parse_number, "establishment_status_code"),
    "statutory_low_age": (_parse_number, "statutory_low_age"),
    "statutory_high_age": (_parse_number, "statutory_high_age"),
    "la_name": (_parse_text, "la_name"),
    "region_name": (_parse_text, "region_name"),
    "postcode": (_parse_text, "postcode"),
}
ENTRY_COLUMNS = tuple(_ENTRY_PARSERS)


def _parse_entry() -> list[Column]:
    return [
        parser(source).alias(name) for name, (parser, source) in _ENTRY_PARSERS.items()
    ]


def parse_register(establishments: DataFrame, *extra_exprs: Column) -> DataFrame:
    """Return one typed entry per school, plus any `extra_exprs` evaluated on the raw columns.

    Empty strings are preserved, and the link rules treat them differently from nulls.
    """
    return establishments.select("urn", *_parse_entry(), *extra_exprs)


def parse_updates(updates: DataFrame) -> DataFrame:
    """Parse the change feed, whose records hold the full new entry. Duplicates are retained."""
    is_delete = expr("change_type = 'delete' AS is_delete")
    return updates.select("urn", *_parse_entry(), "update_id", "changed_at", is_delete)


def as_updates(register: DataFrame) -> DataFrame:
    """Convert a typed register to the `parse_updates` schema. Its null timestamps sort first."""
    return register.selectExpr(
        "*",
        "bigint(NULL) AS update_id",
        "CAST(NULL AS timestamp_ntz) AS changed_at",
        "false AS is_delete",
    )


def parse_links(links: DataFrame) -> DataFrame:
    """Parse the link type and established date of every link record."""
    return links.withColumns(
        {
            "link_type": _parse_text("link_type"),
            "link_established_date": _parse_date("link_established_date"),
        }
    )


def is_open() -> Column:
    """Return whether a typed entry is an open school, including one proposed to close."""
    return col("establishment_status").startswith(OPEN)


def is_closed() -> Column:
    """Return whether a typed entry is a closed school."""
    return col("establishment_status") == CLOSED
