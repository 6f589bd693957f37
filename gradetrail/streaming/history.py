"""Incrementally update the published history as extract rows arrive, avoiding a full rebuild."""

from pyspark.sql import DataFrame, SparkSession

from gradetrail.columns import HISTORY_COLUMNS, HISTORY_VALUES, INSPECTION_KEY
from gradetrail.operators.checks import strict_union
from gradetrail.operators.ranking import first_per_group
from gradetrail.plans import canonical
from gradetrail.plans.stages import Stages
from gradetrail.session import run_concurrently
from gradetrail.sources.scratch import materialize, tidy
from gradetrail.sources.store import Draft, Store
from gradetrail.streaming.feeds import read_table_stream, stream_to_store
from gradetrail.upkeep import history, lineage
from gradetrail.upkeep.history import BEST_VERSIONS, HISTORY


def _start(txn: Draft, versions: DataFrame, stages: Stages) -> None:
    best_versions, _ = run_concurrently(
        txn.spark,
        lambda: BEST_VERSIONS.create(txn, canonical.best_per_inspection(versions)),
        lambda: lineage.create(txn, stages.register, stages.candidates),
    )
    history.create(txn, canonical.best_per_day(best_versions))


def refresh_history(txn: Draft, versions: DataFrame) -> None:
    """Apply new versions to the stored history, recomputing each step only where its input changed.

    A higher-ranked version triggers reselection of the canonical row for its old and new dates.
    A changed canonical row triggers recomputation of the inspected and inheriting schools for its
    inspection ID. Entries are then renumbered for the affected schools.
    """
    incoming = materialize(canonical.best_per_inspection(versions))
    existing = materialize(BEST_VERSIONS.read(txn, among=incoming.select("urn")))
    old = existing.selectExpr("*", "false AS is_new")
    new = incoming.selectExpr("*", "true AS is_new")
    best_versions = first_per_group(
        strict_union(old, new),
        INSPECTION_KEY,
        [*canonical.version_sort_keys(), "is_new"],
    )
    upserted = BEST_VERSIONS.upsert(txn, best_versions.filter("is_new").drop("is_new"))
    HISTORY.apply(txn, history.apply_version_changes(txn, existing, upserted, upserted))


@tidy
def _sync_register(store: Store, stages: Stages) -> None:
    """Apply and commit any register or link changes since the last run."""
    candidates = stages.candidates
    snapshot = store.snapshot()
    if lineage.SCHOOLS.name in snapshot:
        changes = lineage.detect_changes(snapshot, stages.register, candidates)
        if not changes.is_empty():
            with store.commit() as txn:
                lineage_updates = lineage.apply(txn, changes)
                HISTORY.apply(
                    txn, history.apply_register_changes(txn, changes, lineage_updates)
                )
    elif HISTORY.name in snapshot:
        # The register state used to build this history is unknown, so recompute its attribution.
        with store.commit() as txn:
            lineage.create(txn, stages.register, candidates)
            history.create(txn, history.CANONICAL.read(snapshot))


def stream_history_refresh(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    inbox_dir: str | None = None,
) -> DataFrame:
    """Update the stored history to match a full rebuild over the monthly rows seen so far.

    The historical extract is loaded with the first batch. Each later run first applies register
    and link changes, which can add or remove inherited inspections.
    """
    stages = Stages(spark, input_dir, HISTORY_VALUES)
    store = Store(spark, output_dir)
    columns = canonical.columns_to_read(HISTORY_VALUES)
    monthly_stream, _, _ = run_concurrently(
        spark,
        lambda: read_table_stream(store, "monthly_rows", input_dir, inbox_dir),
        lambda: _sync_register(store, stages),
        lambda: stages.cell_indexes,
    )

    def process_batch(txn: Draft, batch: DataFrame) -> None:
        monthly_versions = stages.monthly_versions(columns, rows=batch)
        if HISTORY.name in txn:
            refresh_history(txn, monthly_versions)
        else:
            historical_versions = canonical.versions(
                stages.historical(columns), values=HISTORY_VALUES
            )
            _start(txn, strict_union(monthly_versions, historical_versions), stages)

    stream_to_store(store, monthly_stream, process_batch)
    return HISTORY.read(store.snapshot()).select(*HISTORY_COLUMNS)
