"""Skew-aware running counts and previous/next values within groups of any size.

A window function sends an entire group to one task. To avoid that, rows are first range-partitioned
by (keys, order) into slices of roughly equal size, so a large group spans many slices. Windows run
within each slice, and one summary row per group and slice carries results across slice boundaries.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    count_if,
    desc,
    last,
    lit,
    max_by,
    min_by,
    spark_partition_id,
    struct,
    when,
)

from gradetrail.operators.joins import lookup_join
from gradetrail.sources.scratch import materialize

_SLICE = "_slice"


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by `keys` and sorted ascending by `order`, which is unique within a group."""

    sliced: DataFrame
    keys: tuple[str, ...]
    order: tuple[str, ...]

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> Self:
        """Range-partition rows into slices, materializing to keep the sampled boundaries stable."""
        partitioned = df.repartitionByRange(*keys, *order).withColumn(
            _SLICE, spark_partition_id()
        )
        return cls(materialize(partitioned), tuple(keys), tuple(order))

    @property
    def rows(self) -> DataFrame:
        """The rows with the columns added so far."""
        return self.sliced.drop(_SLICE)

    def filter(self, condition: Column) -> Self:
        """Filter rows by `condition`, preserving their slice assignments."""
        return replace(self, sliced=materialize(self.sliced.filter(condition)))

    def numbered(self, name: str, counted: Column | None = None) -> Self:
        """Add a running row count per group, counting only rows that match `counted` if given."""
        count = F.count("*") if counted is None else count_if(counted)
        summaries = self.sliced.groupBy(*self.keys, _SLICE).agg(count.alias(name))
        offsets = summaries.withColumn(
            name, F.sum(name).over(self._earlier_slices(asc))
        )
        running_window = self._in_slice(asc).rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return self._continue(
            offsets, {name: coalesce(name, lit(0)) + count.over(running_window)}
        )

    def with_previous(self, **sources: str) -> Self:
        """Add each source column's previous non-null value, given as `new_name=source_column`."""
        return self._with_nearest(sources, asc, max_by)

    def with_next(self, **sources: str) -> Self:
        """Add each source column's next non-null value, given as `new_name=source_column`."""
        return self._with_nearest(sources, desc, min_by)

    def _with_nearest(self, sources: dict[str, str], direction, boundary_agg) -> Self:
        sort_key = struct(*self.order)
        summaries = self.sliced.groupBy(*self.keys, _SLICE).agg(
            *(
                boundary_agg(source, when(col(source).isNotNull(), sort_key)).alias(
                    name
                )
                for name, source in sources.items()
            )
        )
        preceding_slices = self._earlier_slices(direction)
        carryover = summaries.withColumns(
            {
                name: last(name, ignorenulls=True).over(preceding_slices)
                for name in sources
            }
        )
        preceding_rows = self._in_slice(direction).rowsBetween(
            Window.unboundedPreceding, -1
        )
        nearest_values = {
            name: coalesce(last(source, ignorenulls=True).over(preceding_rows), name)
            for name, source in sources.items()
        }
        return self._continue(carryover, nearest_values)

    def _in_slice(self, direction) -> WindowSpec:
        return Window.partitionBy(*self.keys, _SLICE).orderBy(
            *map(direction, self.order)
        )

    def _earlier_slices(self, direction) -> WindowSpec:
        window = Window.partitionBy(*self.keys).orderBy(direction(_SLICE))
        return window.rowsBetween(Window.unboundedPreceding, -1)

    def _continue(self, carryover: DataFrame, columns: dict[str, Column]) -> Self:
        # Only one group can span each boundary, so this has at most one row per shuffle partition.
        boundary_df = broadcast(carryover.dropna(how="all", subset=list(columns)))
        joined = lookup_join(self.sliced, boundary_df, [*self.keys, _SLICE])
        return replace(self, sliced=joined.withColumns(columns))
