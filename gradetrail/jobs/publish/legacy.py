"""Reproduce the legacy single-machine job's history file for migration sign-off.

The legacy file differs from `outputs.inspection_history` in four ways, all reproduced here:

* Historical rows without an inspection number are kept under a single placeholder id.
* Ties between equally rated versions of an inspection are broken by source order, ignoring dates.
* An inspection inherited over five or more links is duplicated (see `legacy_routes`).
* A listed inspection whose own or inherited row has no overall grade is added again, with the
  listed values, once for each copy of that row.

The export has the same rows as the legacy file, including history_order, but in a different order.
Sort both files before comparing them.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    col,
    collect_list,
    desc_nulls_last,
    expr,
    isnull,
    lit,
    rank,
    row_number,
    sort_array,
    struct,
    when,
)

from gradetrail.columns import HISTORY_COLUMNS, HISTORY_VALUES, INSPECTION_KEY
from gradetrail.functions.logic import first_matching_label
from gradetrail.jobs.publish import legacy_routes
from gradetrail.operators.checks import require_empty, strict_union
from gradetrail.operators.joins import repartition_evenly
from gradetrail.operators.ranking import first_per_group
from gradetrail.plans import canonical, extracts, history, lineage
from gradetrail.plans.stages import Stages
from gradetrail.session import run_concurrently
from gradetrail.sources.scratch import materialize
from gradetrail.sources.store import Store

PLACEHOLDER_NUMBER = "NA"

_COPIES_PER_SHARE = 20_000
_COLUMNS_WITHOUT_ORDER = HISTORY_COLUMNS[:-1]


def with_copy_count(rows: DataFrame) -> DataFrame:
    """Add a `copies` count based on `hops` (2,078,786 at 33 hops), or null on bigint overflow."""
    copies_by_hops = legacy_routes.RouteCounts().copies()
    lookup = pa.table(
        {"hops": list(copies_by_hops), "copies": list(copies_by_hops.values())}
    )
    # Safe to broadcast for any input: only a few hundred distances have a count that fits a bigint.
    return rows.join(
        broadcast(rows.sparkSession.createDataFrame(lookup)), "hops", "left"
    )


def _legacy_inspections(stages: Stages) -> DataFrame:
    columns = canonical.columns_to_read(HISTORY_VALUES)
    inspection_number = when(extracts.has_inspection_number(), col("inspection_number"))
    historical = stages.table("historical_rows").withColumn(
        "inspection_number", inspection_number.otherwise(PLACEHOLDER_NUMBER)
    )
    rows = canonical.versions(
        stages.repaired(*columns),
        extracts.align_historical(historical, columns),
        values=HISTORY_VALUES,
    )
    for keys in (INSPECTION_KEY, ("urn", "inspection_date")):
        rows = first_per_group(
            rows, keys, [asc_nulls_last("rating_sum"), "source_order"]
        )
    return materialize(
        history.attribute_inspections(materialize(rows), stages.register)
    )


def _legacy_entries(stages: Stages) -> DataFrame:
    """Return the legacy rows with their `copies` counts, before expansion and numbering."""
    inspections, walks = run_concurrently(
        stages.spark, lambda: _legacy_inspections(stages), lambda: stages.walks
    )
    entries = materialize(
        history.propagate_to_successors(
            inspections, lineage.predecessors(walks, inspections)
        )
    )
    ungraded = entries.filter("hops IS NOT NULL AND overall_effectiveness IS NULL")
    duplicates = inspections.drop("is_own", "rating_sum").join(
        ungraded.select(*INSPECTION_KEY, "hops"), list(INSPECTION_KEY)
    )
    rows = strict_union(
        entries.withColumn("is_leftover", isnull("hops")).fillna({"hops": 0}),
        duplicates.withColumn("is_leftover", lit(True)),
    )
    return with_copy_count(rows)


def _assign_runs(entries: DataFrame) -> DataFrame:
    """Group entries into runs by school, publication date and level. A run's copies interleave.

    Adds `run_start` (the number of preceding copies), `run_copies`, `run_entries`, `is_mixed`
    (whether hop counts vary within the run) and `turn` (the entry's index in the run). The windows
    are evaluated before expansion, so they process each entry only once.
    """
    level = expr("CASE WHEN is_leftover THEN NULL WHEN hops = 0 THEN 0 ELSE level END")
    run_order = [
        desc_nulls_last("publication_date"),
        level.asc_nulls_last(),
        expr("if(is_leftover, source_order, NULL)"),
    ]
    school_window = Window.partitionBy("urn")
    cumulative_window = school_window.orderBy(*run_order)
    run_window = cumulative_window.rangeBetween(Window.currentRow, Window.currentRow)
    index_in_run = row_number().over(
        school_window.orderBy(*run_order, "hops", "source_order")
    ) - rank().over(cumulative_window)
    return entries.withColumn("level", lineage.level()).withColumns(
        {
            "run_start": F.sum("copies").over(cumulative_window)
            - F.sum("copies").over(run_window),
            "run_copies": F.sum("copies").over(run_window),
            "run_entries": F.count("*").over(run_window),
            "is_mixed": F.min("hops").over(run_window)
            != F.max("hops").over(run_window),
            "turn": index_in_run,
        }
    )


def _split_into_ranges(rows: DataFrame, count: str, *keys: str) -> DataFrame:
    """Split each row's [0, `count`) into inclusive ranges `first` to `last` and repartition."""
    starts_sql = f"explode(sequence(0, {count} - 1, {_COPIES_PER_SHARE})) AS first"
    ranges = repartition_evenly(
        rows.selectExpr("*", starts_sql), "urn", "run_start", *keys, "first"
    )
    return ranges.selectExpr(
        "*", f"least(first + {_COPIES_PER_SHARE}, {count}) - 1 AS last"
    )


def _expand_uniform_runs(entries: DataFrame) -> DataFrame:
    """Expand runs with one hop count. Order is round-robin, so a copy's index gives its position."""
    single_copy = entries.filter("copies = 1").selectExpr(
        "*", "0L AS first", "0L AS last"
    )
    ranges = strict_union(
        single_copy, _split_into_ranges(entries.filter("copies > 1"), "copies", "turn")
    )
    return ranges.selectExpr("*", "explode(sequence(first, last)) AS copy").selectExpr(
        *_COLUMNS_WITHOUT_ORDER,
        "run_start + copy * run_entries + turn + 1 AS history_order",
    )


def _expand_mixed_runs(entries: DataFrame) -> DataFrame:
    """Expand runs with mixed hop counts. Copies follow route order, so positions are unranked."""
    route_counts = legacy_routes.RouteCounts()
    # Pickle the module by value so that executors do not need this package installed.
    cloudpickle.register_pickle_by_value(legacy_routes)

    def add_entry_indexes(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for range_row in (
            batch[i : i + 1] for batch in batches for i in range(len(batch))
        ):
            positions = np.arange(
                range_row["first"][0].as_py(), range_row["last"][0].as_py() + 1
            )
            indexes = route_counts.owners(
                range_row["distances"][0].values.to_numpy(), positions
            )
            yield range_row.append_column(
                "owners", pa.array([indexes], pa.list_(pa.int32()))
            )

    entry = struct("turn", "hops", struct(*_COLUMNS_WITHOUT_ORDER).alias("row"))
    runs = (
        entries.groupBy("urn", "run_start", "run_copies")
        .agg(sort_array(collect_list(entry)).alias("entries"))
        .selectExpr(
            "* EXCEPT (entries)", "entries.hops AS distances", "entries.row AS rows"
        )
    )
    ranges = _split_into_ranges(runs, "run_copies")
    return (
        ranges.mapInArrow(
            add_entry_indexes, f"{ranges.schema.toDDL()}, owners array<int>"
        )
        .selectExpr(
            "rows",
            "run_start + first AS before",
            "posexplode(owners) AS (place, owner)",
        )
        .selectExpr("rows[owner] AS row", "before + place + 1 AS history_order")
        .select("row.*", "history_order")
    )


def expand_numbered_copies(entries: DataFrame, register: DataFrame) -> DataFrame:
    """Expand each entry into its copies and compute history_order without sorting the copies."""
    overflowed = entries.filter("copies IS NULL").select(*INSPECTION_KEY, "hops")
    require_empty(overflowed, "inspections have more copies than can be numbered")
    with_runs = materialize(_assign_runs(history.with_status(entries, register)))
    uniform = with_runs.filter("NOT is_mixed")
    mixed = with_runs.filter("is_mixed")
    return strict_union(_expand_uniform_runs(uniform), _expand_mixed_runs(mixed))


def legacy_parity_export(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the legacy history file, including its unintended duplicates and placeholder ids.

    Cost is linear in the number of rows written. Every duplicate is written, and their count
    squares each time the hop count doubles. If inspections are inherited over more than 32 links,
    check the row counts in `legacy_migration_diff` first.
    """
    stages = Stages(spark, input_dir, HISTORY_VALUES)
    rows = expand_numbered_copies(_legacy_entries(stages), stages.register)
    return Store(spark, output_dir).publish("legacy_history", rows, "csv")


def migration_differences(legacy: DataFrame, entries: DataFrame) -> DataFrame:
    """Return one row per school and inspection where the legacy file and the history differ.

    Each row of `legacy` represents `copies` rows of the file. legacy_rows is null on bigint
    overflow, which requires a chain of more than 128 links.
    """
    values = struct("inspection_urn", *HISTORY_VALUES).alias("values")
    combined = strict_union(
        legacy.select(*INSPECTION_KEY, values, "copies"),
        entries.select(*INSPECTION_KEY, values, expr("0L AS copies")),
    )
    comparison = combined.groupBy(*INSPECTION_KEY).agg(
        expr("if(count(copies) = count(*), try_sum(copies), NULL) AS legacy_rows"),
        expr("count_if(copies = 0) AS history_rows"),
        expr("min(values) != max(values) AS values_differ"),
    )
    is_placeholder = col("inspection_id") == extracts.ID_PREFIX + PLACEHOLDER_NUMBER
    cause = first_matching_label(
        {
            "placeholder_id": is_placeholder & expr("history_rows = 0"),
            "only_in_legacy": expr("history_rows = 0"),
            "only_in_history": expr("legacy_rows = 0"),
            "repeated": expr("NOT legacy_rows <=> 1"),
            "other_version": col("values_differ"),
        }
    )
    return comparison.select(
        *INSPECTION_KEY, cause.alias("cause"), "legacy_rows", "history_rows"
    ).filter("cause IS NOT NULL")


def legacy_migration_diff(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report which rows of the legacy history file change in the migration, and how."""
    stages = Stages(spark, input_dir, HISTORY_VALUES)
    entry_dfs = run_concurrently(
        spark, lambda: _legacy_entries(stages), lambda: stages.entries
    )
    return migration_differences(*entry_dfs)
