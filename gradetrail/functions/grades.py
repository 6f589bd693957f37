"""Column expressions for grades, which range from 1 (best) to 4."""

from pyspark.sql import Column
from pyspark.sql.functions import col, count_if, when

from gradetrail.columns import GRADES


def is_graded(col_name: str) -> Column:
    """Return whether the column holds a valid grade rather than a 'not judged' code."""
    return col(col_name).between(GRADES[0], GRADES[-1])


def grade_or_null(col_name: str) -> Column:
    """Return the column's value if it is a valid grade, otherwise null."""
    return when(is_graded(col_name), col(col_name))


def grade_counts(col_name: str) -> list[Column]:
    """Return aggregates grade_1 to grade_4, which count the rows with each grade."""
    return [
        count_if(col(col_name) == grade).alias(f"grade_{grade}") for grade in GRADES
    ]
