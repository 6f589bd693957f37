"""Date expressions, independent of the session time zone and system locale."""

from pyspark.sql import Column
from pyspark.sql.functions import add_months, expr, last_day, month, year

_SCHOOL_YEAR_START_MONTH = 9


def school_year(day: Column | str) -> Column:
    """Return the start year of the school year containing `day`, which begins on 1 September."""
    return year(day) - (month(day) < _SCHOOL_YEAR_START_MONTH).cast("int")


def months_since_epoch(day: Column | str) -> Column:
    """Return the number of months since January 1970, so month ranges become integer ranges."""
    return (year(day) - 1970) * 12 + month(day) - 1


def month_end(epoch_month: Column | str) -> Column:
    """Return the last day of the month for a `months_since_epoch` value."""
    return last_day(add_months(expr("DATE '1970-01-01'"), epoch_month))
