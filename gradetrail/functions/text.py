"""Lenient parsers for dirty text. Unparseable values become null, even in ANSI mode.

Each cast is guarded by a regex, because Spark's casts accept values that are invalid in the
extracts ('+2', '2019-9', tabs around a number).
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    expr,
    length,
    ltrim,
    substring,
    substring_index,
    trim,
    try_element_at,
    when,
)

_GRADE_CODES = "map('1', 1, '2', 2, '3', 3, '4', 4, '9', 9, '0', 0)"
_CHAR_AFTER_DIGITS = chr(ord("9") + 1)
_NUMBER_PATTERN = r"\A *-?[0-9]+(?:\.[0-9]+)? *\z"
_YEAR_FIRST_PATTERN = r"\A *(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_DAY_FIRST_PATTERN = r"\A[0-9]{1,2}-[0-9]{1,2}-(?!0000)[0-9]{4}"


def text_or_null(text: Column, *null_tokens: str) -> Column:
    """Trim spaces from the text, returning null if the result is empty or a null token."""
    trimmed = trim(text)
    return when(~trimmed.isin("", *null_tokens), trimmed)


def whole_number(text: Column, kind: str = "int") -> Column:
    """Parse an integer, allowing a minus sign and surrounding spaces.

    Decimals are truncated, and overflow returns null.
    """
    # Fast path: nearly every cell is a grade code or a word, and neither needs the regex.
    code = try_element_at(expr(_GRADE_CODES), text)
    is_number = (text < _CHAR_AFTER_DIGITS) & text.rlike(_NUMBER_PATTERN)
    return coalesce(code, when(is_number, substring_index(text, ".", 1).try_cast(kind)))


def year_first_date(text: Column) -> Column:
    """Parse a yyyy-MM-dd date at the start of the text, ignoring leading spaces."""
    return when(
        text.rlike(_YEAR_FIRST_PATTERN), substring(ltrim(text), 1, 10).try_cast("date")
    )


def day_first_date(text: Column) -> Column:
    """Parse a day-month-year date at the start of the text, with or without zero padding."""
    day_and_month = substring_index(text, "-", 2)
    day, month = (substring_index(day_and_month, "-", side) for side in (1, -1))
    reordered = concat_ws(
        "-", substring(text, length(day_and_month) + 2, 4), month, day
    )
    return when(text.rlike(_DAY_FIRST_PATTERN), reordered.try_cast("date"))


def parse_cell(text: Column, kind: str, *null_tokens: str) -> Column:
    """Parse an extract cell as 'string', 'date', 'int' or 'bigint'."""
    if kind == "string":
        return text_or_null(text, *null_tokens)
    if kind == "date":
        return year_first_date(text)
    return whole_number(text, kind)
