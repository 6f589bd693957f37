"""Normalisation of column headers and school names."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    lit,
    lower,
    nullif,
    regexp_extract_all,
    regexp_replace,
    translate,
    trim,
)


def normalise_text(text: Column | str) -> Column:
    """Collapse runs of anything but ASCII letters and digits to a space, trim and lowercase."""
    return lower(trim(regexp_replace(text, "[^A-Za-z0-9]+", " ")))


def snake_case(header: Column, position: Column) -> Column:
    """A header as a column name: '16-19 StudyPlan (all)' gives x16_19_study_plan_all.

    A header without letters or digits is named after its position.
    """
    camel_split = regexp_replace(translate(header, "'", ""), "(?<=[a-z])(?=[A-Z])", " ")
    name = translate(normalise_text(camel_split), " ", "_")
    name_or_position = coalesce(nullif(name, lit("")), position.cast("string"))
    return regexp_replace(name_or_position, r"\A(?=[0-9])", "x")


def trigrams(text: Column | str) -> Column:
    """Return the distinct character trigrams of the text after `normalise_text`."""
    return array_distinct(regexp_extract_all(normalise_text(text), lit("(?=(...))"), 1))
