"""Rows with validity intervals, so results for every point in time are computed in one pass."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    coalesce,
    col,
    collect_set,
    count_if,
    get,
    isnull,
    lag,
    max_by,
    posexplode,
    sort_array,
    struct,
)

from gradetrail.functions.logic import is_true
from gradetrail.operators.joins import salted_lookup
from gradetrail.operators.ranking import first_per_group
from gradetrail.sources.scratch import materialize


@dataclass(frozen=True)
class Spans:
    """The columns of a half-open validity interval [`start`, `end`); `end` is null if open-ended.

    Every window and array here has at most one entry per distinct point in time, however many rows
    share a key. It is intended for time values bounded by the calendar, such as publication dates.
    """

    start: str
    end: str

    def cover(self, as_of: Column) -> Column:
        """Return whether a row is valid at `as_of`."""
        return (col(self.start) <= as_of) & ~is_true(col(self.end) <= as_of)

    def reigns(
        self, df: DataFrame, keys: Sequence[str], order: Sequence[Column]
    ) -> DataFrame:
        """Return the rows that rank first for their key by `order` at some point in time.

        Each row remains a candidate from its `start` onwards. Its `end` is set to the earliest
        `start` of a higher-ranked row.
        """
        rank_window = Window.partitionBy(*keys).orderBy(*order)
        higher_ranked = rank_window.rowsBetween(Window.unboundedPreceding, -1)
        return (
            first_per_group(df, [*keys, self.start], order)
            .withColumn(self.end, F.min(self.start).over(higher_ranked))
            .filter(self.cover(col(self.start)))
        )

    def aligned(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Split intervals so that any two for a key are equal or disjoint. Reads `df` three times.

        Grouping by the keys and `start` then yields exactly the rows that are valid at the same
        time. A row is split only where another row with its key starts or ends inside its interval.
        """
        split_points = (
            df.groupBy(*keys)
            .agg(
                collect_set(self.start).alias("_starts"),
                collect_set(self.end).alias("_ends"),
                F.max(isnull(self.end)).alias("_open"),
            )
            .filter("size(_starts) > 1 OR size(_ends) + int(_open) > 1")
            .select(*keys, sort_array(array_union("_starts", "_ends")).alias("_cuts"))
        )
        starts = coalesce(
            F.filter("_cuts", lambda point: self.cover(point)), array(self.start)
        )
        end = coalesce(get("_starts", col("_index") + 1), self.end)
        return (
            salted_lookup(df, materialize(split_points), keys)
            .withColumn("_starts", starts)
            .select("*", posexplode("_starts").alias("_index", "_start"))
            .withColumns({self.start: col("_start"), self.end: end})
            .select(*df.columns)
        )

    def merged(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Merge a key's adjacent intervals where all other columns match, using null-safe equality.

        The intervals for each key must be disjoint.
        """
        value_columns = [
            name for name in df.columns if name not in (self.start, self.end)
        ]
        time_window = Window.partitionBy(*keys).orderBy(self.start)
        end_state = struct(*value_columns, col(self.end).alias("_moment"))
        start_state = struct(*value_columns, col(self.start).alias("_moment"))
        last_end = max_by(self.end, self.start)
        return (
            df.withColumn(
                "_is_new", ~lag(end_state).over(time_window).eqNullSafe(start_state)
            )
            .withColumn("_run", count_if("_is_new").over(time_window))
            .groupBy(*value_columns, "_run")
            .agg(F.min(self.start).alias(self.start), last_end.alias(self.end))
            .select(*df.columns)
        )
