"""Join tab metadata to raw monthly rows without shuffling their cell data.

A small enough tab table is broadcast directly. A larger one is dictionary-encoded: each tab gets
a single integer code for both its layout and its rank in source order. The codes are broadcast in
packed pages, along with the small table of distinct layouts.
"""

from collections.abc import Callable
from contextvars import Context
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from gradetrail.operators.joins import (
    can_pack,
    is_broadcastable,
    packed_lookup,
    salted_lookup,
)
from gradetrail.operators.ordered import OrderedGroups
from gradetrail.sources.scratch import materialize

# The columns needed to parse a tab's cells, and the sort keys that define source order.
_LAYOUT_COLUMNS = ["header_count", "cell_index"]
TAB_ORDER = ("file_name", "sheet_no", "sheet_id")


def join_tabs(
    df: DataFrame, tabs_df: DataFrame, like: DataFrame | None = None
) -> DataFrame:
    """Inner join monthly rows to their tab metadata on sheet_id."""
    return salted_lookup(
        df, tabs_df, ["sheet_id"], "inner", spread_by=["row_no"], like=like
    )


class TabIndex:
    """A lookup index for joining the `cell_indexes` of a set of tabs to raw rows."""

    def __init__(self, tabs_df: DataFrame):
        self.tabs = tabs_df

    @cached_property
    def is_coded(self) -> bool:
        """Whether lookups are dictionary-encoded. Cells shuffle only if even the codes don't fit."""
        return not is_broadcastable(self.tabs) and can_pack(self.tabs)

    @cached_property
    def _dictionary(self) -> tuple[DataFrame, DataFrame, int]:
        """The tabs with their tab_code, the layouts with their layout_no, and the layout count."""

        def build_dictionary() -> tuple[DataFrame, DataFrame, int]:
            distinct_layouts = OrderedGroups.of(
                self.tabs.select(*_LAYOUT_COLUMNS).distinct(), [], _LAYOUT_COLUMNS
            )
            layouts_df = materialize(distinct_layouts.numbered("layout_no").rows)
            layout_count = max(layouts_df.count(), 1)
            tabs_df = salted_lookup(self.tabs, layouts_df, _LAYOUT_COLUMNS).select(
                *TAB_ORDER, "layout_no"
            )
            ranked_df = OrderedGroups.of(tabs_df, [], TAB_ORDER).numbered("rank").rows
            codes_df = ranked_df.selectExpr(
                *TAB_ORDER, f"rank * {layout_count} + layout_no - 1 AS tab_code"
            )
            return materialize(codes_df), layouts_df, layout_count

        # Use a fresh context: the tables must survive their first caller's scratch cleanup.
        return Context().run(build_dictionary)

    def with_codes(self, df: DataFrame) -> DataFrame:
        """Return these tabs' raw rows with their layout and a tab_code that preserves tab order."""
        codes_df, layouts_df, layout_count = self._dictionary
        encoded_df = packed_lookup(df, codes_df, "sheet_id", "tab_code")
        with_layout_no_df = encoded_df.withColumn(
            "layout_no", col("tab_code") % layout_count + 1
        )
        return salted_lookup(
            with_layout_no_df,
            layouts_df,
            ["layout_no"],
            spread_by=["sheet_id", "row_no"],
        )

    def decoded(self, df: DataFrame) -> DataFrame:
        """Add the TAB_ORDER columns by looking up each row's tab_code."""
        return salted_lookup(df, self._dictionary[0], ["tab_code"])

    def read(
        self, df: DataFrame, read_cells: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Parse raw rows by layout using `read_cells`, and add their tab metadata."""
        if not self.is_coded:
            return read_cells(join_tabs(df, self.tabs))
        return join_tabs(
            read_cells(self.with_codes(df)), self.tabs.drop(*_LAYOUT_COLUMNS), like=df
        )
