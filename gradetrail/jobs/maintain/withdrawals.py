"""Remove withdrawn workbooks from the stored history without reloading the others."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit, regexp_replace, struct

from gradetrail.columns import HISTORY_COLUMNS, HISTORY_VALUES, INSPECTION_KEY
from gradetrail.functions.logic import first_matching_label
from gradetrail.operators.changes import has_changes_in
from gradetrail.operators.checks import strict_union
from gradetrail.operators.joins import flag_matches, semi_join, salted_lookup, anti_join
from gradetrail.operators.sieve import bloom_semi_join
from gradetrail.plans import canonical
from gradetrail.plans.stages import Stages
from gradetrail.session import run_concurrently
from gradetrail.sources.keyed import KeyedTable
from gradetrail.sources.scratch import materialize, tidy
from gradetrail.sources.store import Draft, Snapshot, Store
from gradetrail.upkeep import history, lineage
from gradetrail.upkeep.history import BEST_VERSIONS

# All versions of every inspection, retained as fallbacks for when a file is withdrawn. They are
# stored unbucketed, as read, because one file's schools would span every bucket. Withdrawn
# versions are filtered out on read.
VERSIONS = "versions_by_file"
WITHDRAWN = KeyedTable("withdrawn_files", ("file_name",), rows_stay=True)
REPORT = "withdrawal_report"

_COMPARED_COLUMNS = [
    name for name in HISTORY_COLUMNS if name not in (*INSPECTION_KEY, "history_order")
]


def find_reissued_files(sheets: DataFrame) -> DataFrame:
    """Return the file_name of each workbook that has a '_revised.xlsx' counterpart."""
    file_names = sheets.select("file_name").distinct()
    originals = file_names.filter(col("file_name").endswith("_revised.xlsx")).select(
        regexp_replace("file_name", r"_revised(?=\.xlsx\z)", "").alias("file_name")
    )
    return semi_join(file_names, originals, ["file_name"])


def _versions(snapshot: Snapshot) -> DataFrame:
    return snapshot.read(VERSIONS).select(*history.CANONICAL.read(snapshot).columns)


def _select_best_active_versions(snapshot: Snapshot, versions: DataFrame) -> DataFrame:
    """Select the best version of each inspection, excluding versions from withdrawn files."""
    by_file = versions.select("*", "source_order.file_name")
    withdrawn = WITHDRAWN.read(snapshot)
    active = salted_lookup(
        by_file, withdrawn, ["file_name"], "left_anti", spread_by=["urn"]
    )
    return canonical.best_per_inspection(active.drop("file_name"))


@tidy
def start_history(draft: Draft, stages: Stages) -> None:
    """Load all extracts and write their inspection versions and the initial history."""

    def write_versions() -> DataFrame:
        columns = canonical.columns_to_read(stages.values)
        sources = stages.repaired(*columns), stages.historical(columns)
        versions = draft.write(
            VERSIONS, canonical.versions(*sources, values=stages.values)
        )
        return BEST_VERSIONS.create(draft, canonical.best_per_inspection(versions))

    best_versions, _ = run_concurrently(
        draft.spark,
        write_versions,
        lambda: lineage.create(draft, stages.register, stages.candidates),
    )
    WITHDRAWN.ensure(draft, best_versions.select("source_order.file_name"))
    history.create(draft, canonical.best_per_day(best_versions))


def _build_withdrawal_report(
    history_diff: DataFrame, old_history: DataFrame, files: DataFrame
) -> DataFrame:
    """Build a report with one row per key in the history diff, plus all other stored rows."""
    diff_with_file = history_diff.select("*", "old.source_order.file_name")
    outcome = first_matching_label(
        {
            "added": isnull("old"),
            "removed": isnull("new"),
            "changed": has_changes_in(_COMPARED_COLUMNS),
            "confirmed": col("was_withdrawn"),
            "untouched": lit(True),
        }
    )
    flagged_diff = flag_matches(diff_with_file, files, ["file_name"], "was_withdrawn")
    row = struct("source_order", "overall_effectiveness")
    unchanged = anti_join(old_history, history_diff, INSPECTION_KEY).withColumns(
        {"old": row, "new": row}
    )
    report_columns = (
        *INSPECTION_KEY,
        "outcome",
        "old.source_order.file_name AS old_file_name",
        "new.source_order.file_name AS new_file_name",
        "old.overall_effectiveness AS old_grade",
        "new.overall_effectiveness AS new_grade",
    )
    return strict_union(
        flagged_diff.withColumn("outcome", outcome).selectExpr(*report_columns),
        unchanged.withColumn("outcome", lit("untouched")).selectExpr(*report_columns),
    )


@tidy
def withdraw(draft: Draft, files: DataFrame) -> None:
    """Withdraw `files`, reselect the best versions that came from them and write the report."""
    if BEST_VERSIONS.name not in draft:
        # Backfill stores created before the best versions table existed.
        BEST_VERSIONS.create(
            draft, _select_best_active_versions(draft, _versions(draft))
        )
    old_snapshot = draft.frozen()
    files = WITHDRAWN.add_new(draft, files)
    sources = BEST_VERSIONS.read(draft).select(
        *INSPECTION_KEY, "source_order.file_name"
    )
    affected_keys = materialize(
        bloom_semi_join(sources, files, ["file_name"]).drop("file_name")
    )
    candidates = bloom_semi_join(_versions(draft), affected_keys, INSPECTION_KEY)
    previous_best, next_best = run_concurrently(
        draft.spark,
        lambda: materialize(
            BEST_VERSIONS.read(draft, among=affected_keys.select("urn"))
        ),
        lambda: materialize(_select_best_active_versions(draft, candidates)),
    )
    BEST_VERSIONS.upsert(
        draft, next_best, deleting=anti_join(affected_keys, next_best, INSPECTION_KEY)
    )
    history_diff = materialize(
        history.apply_version_changes(draft, previous_best, affected_keys, next_best)
    )
    run_concurrently(
        draft.spark,
        partial(
            draft.write,
            REPORT,
            _build_withdrawal_report(
                history_diff, history.HISTORY.read(old_snapshot), files
            ),
        ),
        partial(history.HISTORY.apply, draft, history_diff),
    )


def workbook_withdrawal(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    file_names: tuple[str, ...] = (),
) -> DataFrame:
    """Withdraw workbooks from the stored history, falling back to the next best versions.

    Without `file_names`, withdraws the workbooks that were reissued as '_revised'. Only the first
    run loads the extracts. The corrected history is published as CSV under `current`.

    Returns one row per school and inspection in the old or new history, with the source file and
    overall grade from each. The outcome is 'added', 'removed', 'changed' (ignoring history_order),
    'confirmed' (another file has the same values as the withdrawn one) or 'untouched'. If all the
    files were already withdrawn, nothing changes and the previous report is returned.
    """
    stages = Stages(spark, input_dir, HISTORY_VALUES)
    store = Store(spark, output_dir)
    if VERSIONS not in store.snapshot():
        with store.commit() as draft:
            start_history(draft, stages)

    if file_names:
        files = spark.tvf.explode(lit(list(file_names))).toDF("file_name")
    else:
        files = materialize(find_reissued_files(stages.table("workbook_sheets")))
    snapshot = store.snapshot()
    pending = anti_join(files, WITHDRAWN.read(snapshot), WITHDRAWN.keys)
    if REPORT not in snapshot or not pending.isEmpty():
        with store.commit() as draft:
            withdraw(draft, files)
    store.expose(
        history=history.HISTORY.read(store.snapshot()).select(*HISTORY_COLUMNS)
    )
    return store.read(REPORT)
