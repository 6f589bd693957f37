"""Apply daily register updates to the stored register, its version history and the lineage."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    desc,
    desc_nulls_last,
    expr,
    isnotnull,
    struct,
    when,
)

from gradetrail.operators.batches import split_by_time
from gradetrail.operators.checks import require_empty, strict_union
from gradetrail.operators.joins import semi_join, anti_join
from gradetrail.operators.ordered import OrderedGroups
from gradetrail.operators.ranking import first_per_group
from gradetrail.plans.register import ENTRY_COLUMNS, as_updates, parse_updates
from gradetrail.plans.stages import Stages
from gradetrail.sources.keyed import KeyedTable
from gradetrail.sources.ledger import IdIndex
from gradetrail.sources.scratch import tidy
from gradetrail.sources.store import Store
from gradetrail.upkeep import lineage

# Deleted schools are kept as tombstones so that an older, late-arriving update cannot restore them.
REGISTER = KeyedTable("register", ("urn",))
APPLIED_UPDATES = IdIndex("applied_updates", "update_id")

VERSIONED_COLUMNS = ("establishment_name", "establishment_status", "close_date")


def _newest_first() -> list[Column]:
    return [desc_nulls_last("changed_at"), desc_nulls_last("update_id")]


def _entries(latest_updates: DataFrame) -> DataFrame:
    return latest_updates.filter("NOT is_delete").selectExpr(
        "urn", *ENTRY_COLUMNS, "update_id AS last_update_id"
    )


def apply_register_updates(
    register: DataFrame, updates: DataFrame, among: DataFrame | None = None
) -> DataFrame:
    """Return the parsed register with all parsed updates applied, regardless of arrival order.

    If `among` is given, only the entries for its URNs are computed.
    """
    versions = strict_union(as_updates(register), updates)
    if among is not None:
        versions = semi_join(versions, among, ["urn"])
    return _entries(first_per_group(versions, ["urn"], _newest_first()))


@tidy
def merge_updates(store: Store, raw_updates: DataFrame) -> None:
    """Merge a batch's unapplied updates and record their IDs in the same commit."""
    with store.commit() as txn:
        pending = APPLIED_UPDATES.add_new(txn, parse_updates(raw_updates))
        REGISTER.keep_best(txn, pending, _newest_first())


def register_upsert(
    spark: SparkSession, input_dir: str, output_dir: str | None = None, batches: int = 3
) -> DataFrame:
    """Upsert into the stored register and return it, handling deletes and late-arriving updates."""
    stages = Stages(spark, input_dir)
    store = Store(spark, output_dir)
    if REGISTER.name not in store.snapshot():
        with store.commit() as txn:
            REGISTER.create(txn, as_updates(stages.register))
    for batch in split_by_time(
        stages.table("register_updates"), "received_at", batches
    ):
        merge_updates(store, batch)
    return _entries(REGISTER.read(store.snapshot()))


def build_version_table(register: DataFrame, updates: DataFrame) -> DataFrame:
    """Build an SCD Type 2 table of each school's name, status and close date.

    The number of updates per school is unbounded, so they are sorted in slices. Most schools
    have no updates and skip this step.
    """
    deduplicated = first_per_group(updates, ["urn", "changed_at"], [desc("update_id")])
    details = when(~col("is_delete"), struct(*VERSIONED_COLUMNS)).alias("details")
    states = strict_union(
        as_updates(semi_join(register, updates, ["urn"])), deduplicated
    ).select("urn", "changed_at", struct(details).alias("state"))
    is_present = isnotnull("state.details")
    changed = (
        OrderedGroups.of(states, ["urn"], ["changed_at"])
        .with_previous(state_before="state")
        .filter(expr("NOT state <=> state_before"))
        .with_next(valid_to="changed_at")
        .numbered("version_no", counted=is_present)
        .rows.filter(is_present)
        .selectExpr(
            "urn",
            "int(version_no) AS version_no",
            "state.details.*",
            "changed_at AS valid_from",
            "valid_to",
        )
    )
    unchanged = anti_join(register, updates, ["urn"]).selectExpr(
        "urn", "1 AS version_no", *VERSIONED_COLUMNS
    )
    return changed.unionByName(unchanged, allowMissingColumns=True)


def require_no_overlap(versions: DataFrame) -> None:
    """Raise unless each version of a school ends at or before the start of the next."""
    next_versions = versions.selectExpr(
        "urn", "version_no - 1 AS version_no", "valid_from AS next_from"
    )
    overlapping = versions.join(next_versions, ["urn", "version_no"]).filter(
        "NOT coalesce(valid_to <= next_from, false)"
    )
    require_empty(
        overlapping.select("urn", "version_no"), "versions of a school overlap"
    )


def register_versions(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the versions of each school's name, status and close date, to explain past releases."""
    stages = Stages(spark, input_dir)
    version_rows = build_version_table(
        stages.register, parse_updates(stages.table("register_updates"))
    )
    with Store(spark, output_dir).commit() as txn:
        versions = txn.write("register_versions", version_rows)
        require_no_overlap(versions)
    return versions


@tidy
def lineage_refresh(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally refresh the current URN mapping after register updates and return the changes.

    The first run stores the lineage of the register snapshot, then checks only the schools with
    updates. Later runs may receive a different snapshot, so they compare the full register and
    link file with the stored copies. In both cases, only links near a change are revalidated and
    only chains that gain or lose a link are traversed. Rerunning on the same input changes nothing.
    """
    stages = Stages(spark, input_dir)
    store = Store(spark, output_dir)
    updates = parse_updates(stages.table("register_updates"))
    if lineage.SCHOOLS.name in store.snapshot():
        candidates = stages.candidates
        updated_urns = None
        relinked_urns = None
    else:
        with store.commit() as txn:
            lineage.create(txn, stages.register, stages.candidates)
        candidates = stages.candidates.limit(0)
        updated_urns = updates.select("urn")
        relinked_urns = candidates.select("urn")
    register = apply_register_updates(stages.register, updates, among=updated_urns)
    with store.commit() as txn:
        detected_changes = lineage.detect_changes(
            txn, register, candidates, updated_urns, relinked_urns
        )
        lineage_diff = lineage.apply(txn, detected_changes)
        changes = txn.write("lineage_changes", lineage_diff.current_urns)
    return changes.selectExpr(
        "urn",
        "change",
        "old.current_urn AS old_current_urn",
        "new.current_urn AS new_current_urn",
        "old.number_of_links AS old_number_of_links",
        "new.number_of_links AS new_number_of_links",
    )
