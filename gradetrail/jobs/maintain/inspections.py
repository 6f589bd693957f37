"""Upsert newly landed workbooks into the stored inspections table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, min_by, struct

from gradetrail.columns import HISTORY_VALUES, INSPECTION_KEY
from gradetrail.operators.batches import split_by_time
from gradetrail.operators.checks import strict_union
from gradetrail.plans import canonical, extracts
from gradetrail.plans.stages import Stages
from gradetrail.plans.tabs import TabIndex
from gradetrail.session import run_concurrently
from gradetrail.sources.keyed import KeyedTable
from gradetrail.sources.scratch import materialize, tidy
from gradetrail.sources.store import Store

INSPECTIONS = KeyedTable("inspections", INSPECTION_KEY)
MERGED_SHEETS = "merged_sheets"

_COLUMNS = canonical.columns_to_read(HISTORY_VALUES)
_LISTING_STATS_COLUMNS = ("times_listed", "last_period")


def _merge_versions(df: DataFrame) -> DataFrame:
    """Return the best version and listing stats per key. Merge order does not affect the result."""
    version = struct(
        *(
            name
            for name in df.columns
            if name not in INSPECTION_KEY + _LISTING_STATS_COLUMNS
        )
    )
    return (
        df.groupBy(*INSPECTION_KEY)
        .agg(
            min_by(version, struct(*canonical.version_sort_keys())).alias("best"),
            F.sum("times_listed").alias("times_listed"),
            F.max("last_period").alias("last_period"),
        )
        .select(*INSPECTION_KEY, "best.*", *_LISTING_STATS_COLUMNS)
    )


def _versions_with_stats(
    aligned: DataFrame, times_listed_expr: str, last_period_expr: str
) -> DataFrame:
    stats = {
        "times_listed": expr(times_listed_expr),
        "last_period": expr(last_period_expr),
    }
    return canonical.versions(
        aligned.withColumns(stats), values=HISTORY_VALUES + _LISTING_STATS_COLUMNS
    )


def create_table_if_missing(store: Store, historical_rows: DataFrame) -> None:
    """Create the inspections table from the historical extract if it does not exist."""
    if INSPECTIONS.name in store.snapshot():
        return
    aligned = extracts.align_historical(historical_rows, _COLUMNS)
    with store.commit() as txn:
        INSPECTIONS.create(
            txn, _merge_versions(_versions_with_stats(aligned, "0L", "date(NULL)"))
        )
        txn.declare(MERGED_SHEETS, aligned.select("source_order.sheet_id").schema)


@tidy
def merge_sheets(store: Store, monthly_rows: DataFrame, indexes: DataFrame) -> None:
    """Upsert rows from the sheets in `indexes` that have not been merged yet.

    Sheet IDs are recorded in the same commit as their rows, so each sheet is merged exactly once.
    """
    pending = indexes.join(store.read(MERGED_SHEETS), "sheet_id", "left_anti")
    min_sheet_id, max_sheet_id = pending.agg(
        F.min("sheet_id"), F.max("sheet_id")
    ).first()
    if min_sheet_id is None:
        return
    # The range filter lets the scan skip files from other loads; the join selects the exact sheets.
    landed_rows = monthly_rows.filter(
        col("sheet_id").between(min_sheet_id, max_sheet_id)
    )
    cleaned = extracts.clean_monthly(
        extracts.align_monthly(landed_rows, TabIndex(pending), _COLUMNS)
    )
    batch = materialize(
        _merge_versions(_versions_with_stats(cleaned, "1L", "period_end").distinct())
    )
    with store.commit() as txn:
        existing = INSPECTIONS.read(txn, among=batch.select(*INSPECTION_KEY))
        INSPECTIONS.upsert(txn, _merge_versions(strict_union(existing, batch)))
        txn.append(MERGED_SHEETS, pending.select("sheet_id"))


def inspection_upsert(
    spark: SparkSession, input_dir: str, output_dir: str | None = None, batches: int = 3
) -> DataFrame:
    """Upsert the landed workbooks into the inspections table and return it.

    The table holds the best version of each school's inspection, its listing count and the last
    period it was listed in. The backlog is merged in arrival order with one commit per batch, so
    an interrupted run resumes where it stopped.
    """
    stages = Stages(spark, input_dir)
    store = Store(spark, output_dir)
    cell_indexes, _ = run_concurrently(
        spark,
        lambda: stages.cell_indexes,
        lambda: create_table_if_missing(store, stages.table("historical_rows")),
    )
    for indexes in split_by_time(cell_indexes, "landed_at", batches):
        merge_sheets(store, stages.table("monthly_rows"), indexes)
    return INSPECTIONS.read(store.snapshot()).select(
        *INSPECTION_KEY, *HISTORY_VALUES, *_LISTING_STATS_COLUMNS
    )
