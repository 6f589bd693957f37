"""The stages of one run over an input folder."""

from collections.abc import Callable, Mapping, Sequence
from contextvars import Context
from datetime import date
from functools import wraps
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from gradetrail.columns import EXTRACT_COLUMNS
from gradetrail.operators.checks import strict_union
from gradetrail.operators.meter import Meter
from gradetrail.plans import (
    canonical,
    extracts,
    headers,
    history,
    lineage,
    links,
    ratings,
)
from gradetrail.plans.register import parse_links, parse_register
from gradetrail.plans.tabs import TabIndex
from gradetrail.session import run_concurrently
from gradetrail.sources.scratch import materialize
from gradetrail.sources.tables import SCHEMAS, read_table

# For a job that is called without a run date. Only the command line reads the clock.
DEFAULT_RUN_DATE = date(2021, 1, 4)


def _stage[T](build: Callable[["Stages"], T]) -> property:
    """A property that is built once, even if two branches of a job ask for it at the same time."""

    @wraps(build)
    def built(stages: "Stages") -> T:
        return stages._once(build.__name__, lambda: build(stages))

    return property(built)


class Stages:
    """Builds each stage when a job first asks for it, and only once.

    Stages that several later steps read are written to scratch tables; the rest stay lazy. Column
    pruning cannot see through a written table, so `values` names the canonical columns that the
    job needs from `inspections` and the stages after it, besides the id and the two dates.

    Whatever is `given` stands in for the raw table or the stage of that name. A `meter` counts
    the rows of each step, and those that a filter drops or a lookup leaves unmatched, while the
    stages are written. A metered run must write every stage that it asks for.
    """

    def __init__(
        self,
        spark: SparkSession,
        input_dir: str,
        values: Sequence[str] = ("overall_effectiveness",),
        given: Mapping[str, DataFrame] | None = None,
        meter: Meter | None = None,
    ):
        self.spark = spark
        self.input_dir = input_dir
        self.values = tuple(values)
        self._meter = meter
        self._built = dict(given or {})
        self._locks: dict[str, Lock] = {}

    def _once[T](self, name: str, build: Callable[[], T]) -> T:
        with self._locks.setdefault(name, Lock()):
            if name not in self._built:
                # A stage outlives the call that first asks for it, which must not tidy it away.
                self._built[name] = Context().run(build)
            return self._built[name]

    def _watched(self, rows: DataFrame, **conditions: str) -> DataFrame:
        return self._meter.watch(rows, **conditions) if self._meter else rows

    def _written(self, rows: DataFrame, step: str) -> DataFrame:
        return materialize(self._watched(rows, **{step: "true"}))

    def table(self, name: str) -> DataFrame:
        """A raw table, read with its declared schema."""
        return self._once(name, lambda: read_table(self.spark, self.input_dir, name))

    def replacing(self, **given: DataFrame) -> "Stages":
        """A run over the same raw tables, with these stages given and the rest built anew."""
        tables = {name: self._built[name] for name in SCHEMAS if name in self._built}
        return Stages(self.spark, self.input_dir, self.values, tables | given)

    @_stage
    def data_sheets(self) -> DataFrame:
        """The workbooks' tabs of school-level data."""
        return self.table("workbook_sheets").filter(headers.is_data_tab())

    @_stage
    def layout_columns(self) -> DataFrame:
        """How each column of each layout of data tab is treated."""
        ruled = materialize(
            headers.apply_header_rules(self.data_sheets, self.table("column_rules"))
        )
        return headers.classify_columns(self.data_sheets, ruled)

    @_stage
    def drift(self) -> DataFrame:
        """The columns that each data tab lacks or has in excess."""
        return headers.detect_schema_drift(self.data_sheets, self.layout_columns)

    @_stage
    def cell_indexes(self) -> DataFrame:
        """Where each data tab keeps each canonical column."""
        indexes = headers.cell_indexes(self.data_sheets, self.table("column_rules"))
        return self._written(indexes, "data_tabs")

    @_stage
    def tab_index(self) -> TabIndex:
        """The `cell_indexes` as raw rows look them up."""
        return TabIndex(self.cell_indexes)

    def monthly(self, columns: Sequence[str] = EXTRACT_COLUMNS) -> DataFrame:
        """The rows of the data tabs as delivered, with these columns typed."""
        return extracts.align_monthly(
            self.table("monthly_rows"), self.tab_index, columns
        )

    def repaired(self, *columns: str, rows: DataFrame | None = None) -> DataFrame:
        """The monthly rows (all, or the raw `rows`) that list an inspection, as delivered."""
        raw = self.table("monthly_rows") if rows is None else rows
        typed = list(dict.fromkeys(["inspection_id", *columns]))
        return extracts.clean_monthly(
            extracts.align_monthly(raw, self.tab_index, typed)
        )

    def historical(self, columns: Sequence[str] = EXTRACT_COLUMNS) -> DataFrame:
        """The numbered rows of the historical extract, with these columns typed."""
        return extracts.align_historical(self.table("historical_rows"), columns)

    def _versions(self, aligned: DataFrame, source: str = "monthly") -> DataFrame:
        versions = canonical.versions(aligned, values=self.values)
        return self._watched(versions, **{f"{source}_rows_with_inspection": "true"})

    def monthly_versions(
        self, columns: Sequence[str], rows: DataFrame | None = None
    ) -> DataFrame:
        """The versions in the monthly rows (all, or the raw `rows`).

        With a coded index, only those that can still be chosen.
        """
        raw = self.table("monthly_rows") if rows is None else rows
        if not self.tab_index.is_coded:
            return self._versions(self.repaired(*columns, rows=raw))
        aligned = extracts.align_by_codes(raw, self.tab_index, columns)
        best = canonical.best_per_inspection(
            self._versions(extracts.clean_monthly(aligned))
        )
        return extracts.decode_source_order(materialize(best), self.tab_index)

    def choose_inspections(self) -> DataFrame:
        """The plan for the canonical inspections, for a job that reads them only once."""
        columns = canonical.columns_to_read(self.values)
        sources = run_concurrently(
            self.spark,
            lambda: self.monthly_versions(columns),
            lambda: self._versions(self.historical(columns), "historical"),
        )
        return canonical.select_canonical(strict_union(*sources))

    @_stage
    def inspections(self) -> DataFrame:
        """The canonical inspections: one row per school and inspection."""
        return self._written(self.choose_inspections(), "canonical_inspections")

    @_stage
    def register(self) -> DataFrame:
        """The typed school register."""
        return parse_register(self.table("establishments"))

    @_stage
    def links(self) -> DataFrame:
        """The typed lines of the link file."""
        return parse_links(self.table("establishment_links"))

    @_stage
    def candidates(self) -> DataFrame:
        """One candidate link per pair of schools."""
        return self._written(links.resolve_candidates(self.links), "candidate_links")

    @_stage
    def enriched(self) -> DataFrame:
        """The candidates with the register's details of both schools."""
        return links.enrich_candidates(self.candidates, self.register)

    @_stage
    def verdicts(self) -> DataFrame:
        """The candidates with the rule that rejects each, if any."""
        return links.verdicts(materialize(links.screen(self.enriched)))

    @_stage
    def admitted(self) -> DataFrame:
        """The one-to-one successions."""
        earlier, later = links.REGISTERED_FLAGS
        screened = self._watched(
            links.screen(self.enriched, keep=[*links.PAIR_KEYS, earlier, later]),
            links_from_unregistered_school=f"{earlier} IS NULL",
            links_to_unregistered_school=f"{later} IS NULL",
            **{
                f"links_rejected_by_rule_{rule}": f"own_fault = {rule}"
                for rule in range(1, 5)
            },
        )
        return self._written(links.select_valid_links(screened), "admitted_links")

    @_stage
    def walks(self) -> DataFrame:
        """Where the admitted links lead from each school."""
        return lineage.walk(self.admitted)

    @_stage
    def cycles(self) -> DataFrame:
        """The schools whose admitted links run in a ring."""
        return lineage.cycles(self.walks, self.admitted)

    @_stage
    def predecessors(self) -> DataFrame:
        """Each school with each earlier school of its chain."""
        return lineage.predecessors(self.walks)

    @_stage
    def current(self) -> DataFrame:
        """Each school with its latest successor."""
        return lineage.resolve_current_schools(self.register, self.walks)

    @_stage
    def attributed(self) -> DataFrame:
        """The canonical inspections with the school that was inspected."""
        return history.attribute_inspections(self.inspections, self.register)

    @_stage
    def own(self) -> DataFrame:
        """The row of each inspection under the school that was inspected."""
        return self.attributed.filter("is_own")

    @_stage
    def inspected_predecessors(self) -> DataFrame:
        """Each school with those earlier schools of its chain that list an inspection."""
        walks, inspections = run_concurrently(
            self.spark, lambda: self.walks, lambda: self.inspections
        )
        return lineage.predecessors(walks, among=inspections)

    @_stage
    def entries(self) -> DataFrame:
        """The own, inherited and leftover rows of the history."""
        attributed, predecessors = run_concurrently(
            self.spark, lambda: self.attributed, lambda: self.inspected_predecessors
        )
        return history.propagate_to_successors(attributed, predecessors)

    @_stage
    def history(self) -> DataFrame:
        """The numbered history of every school."""
        return self._watched(
            history.number(self.entries, self.register, "true AS is_registered"),
            history_rows_own="hops = 0",
            history_rows_inherited="hops > 0",
            history_rows_left_over="hops IS NULL",
            inspections_without_inspected_school="inspection_urn IS NULL",
            inspections_of_unregistered_school="is_registered IS NULL",
        ).drop("is_registered")

    @_stage
    def sequence(self) -> DataFrame:
        """Each chain's graded inspections in order."""
        return ratings.build_graded_sequence(self.history, self.current)
