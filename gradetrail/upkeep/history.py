"""Incrementally update the numbered history when inspections, the register or its links change.

The stored lineage must be updated first. Changes are returned as a `diff_tables` diff against the
stored history, so the caller can report them before applying them with `HISTORY.apply`.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from gradetrail.columns import INSPECTION_KEY
from gradetrail.operators.changes import diff_tables
from gradetrail.operators.checks import strict_union
from gradetrail.operators.joins import flag_matches, anti_join
from gradetrail.operators.sieve import bloom_semi_join
from gradetrail.plans import canonical, history
from gradetrail.session import run_concurrently
from gradetrail.sources.keyed import KeyedTable
from gradetrail.sources.scratch import materialize
from gradetrail.sources.store import Draft
from gradetrail.upkeep import lineage
from gradetrail.upkeep.lineage import CHAIN_MEMBERS, SCHOOLS

# An inspection dropped by same-day deduplication is restored if the selected one later moves, so
# the best version of every inspection is stored separately from the canonical inspections.
BEST_VERSIONS = KeyedTable("best_versions", INSPECTION_KEY)
CANONICAL = KeyedTable("canonical_inspections", ("inspection_id", "urn"))
HISTORY = KeyedTable("history", INSPECTION_KEY)


def create(draft: Draft, inspections: DataFrame) -> None:
    """Create the canonical inspections table and build its history from the stored lineage."""
    register = SCHOOLS.read(draft)
    walks = lineage.members_to_walks(CHAIN_MEMBERS.read(draft))
    entries = history.build_history_entries(
        CANONICAL.create(draft, inspections), register, walks
    )
    HISTORY.create(draft, history.number(entries, register))


def _recompute_inspection_history(
    draft: Draft, affected_keys: DataFrame, *extra_urns_to_renumber: DataFrame
) -> DataFrame:
    """Recompute attribution and inheritance for the affected inspections and return the diff.

    `affected_keys` pairs each inspection_id with the urn of every school that may have lost it.
    Schools that share a chain with such a school, or with one that lists it, can be omitted.
    """
    ids = affected_keys.select("inspection_id")
    listings = materialize(CANONICAL.read(draft, among=ids))
    listing_urns = strict_union(listings.select("urn"), affected_keys.select("urn"))
    members = materialize(lineage.get_chain_members(draft, listing_urns))

    affected_urns = strict_union(
        listing_urns, members.select("urn"), *extra_urns_to_renumber
    )
    register, stored_history = (
        table.read(draft, among=affected_urns) for table in (SCHOOLS, HISTORY)
    )
    inputs = register, flag_matches(
        stored_history, ids, ["inspection_id"], "is_reopened"
    )
    register, before = run_concurrently(
        draft.spark, *(partial(materialize, df) for df in inputs)
    )

    # Rows of other inspections can only change in these two columns. Carry their previous values
    # along so that unchanged rows can be filtered out before the two histories are joined.
    numbering = struct("establishment_status_code", "history_order")
    entries = history.build_history_entries(
        listings, register, lineage.members_to_walks(members)
    )
    other_entries = before.filter("NOT is_reopened").select(
        *entries.columns, numbering.alias("former")
    )
    numbered = history.number(
        other_entries.unionByName(entries, allowMissingColumns=True), register
    )
    after = materialize(numbered.filter(~numbering.eqNullSafe(col("former"))))
    renumbered = after.filter("former IS NOT NULL").select(*entries.columns, "former.*")
    invalidated = before.filter("is_reopened").drop("is_reopened")
    return diff_tables(
        strict_union(invalidated, renumbered), after.drop("former"), HISTORY.keys
    )


def apply_listing_changes(draft: Draft, old: DataFrame, new: DataFrame) -> DataFrame:
    """Replace the stored canonical inspections `old` with `new` and return the history diff."""
    return _recompute_inspection_history(draft, CANONICAL.replace(draft, old, new))


def apply_version_changes(
    draft: Draft,
    old_versions: DataFrame,
    changed_keys: DataFrame,
    new_versions: DataFrame,
) -> DataFrame:
    """Apply the new best versions, if any, for `changed_keys` and return the history diff.

    `old_versions` holds the previous best versions for the affected schools. Same-day deduplication
    is rerun only for days that lose or gain a version. All three DataFrames should be materialized.
    """
    day_keys = canonical.SCHOOL_DAY_KEYS
    replaced = bloom_semi_join(old_versions, changed_keys, INSPECTION_KEY)
    affected_days = materialize(
        strict_union(replaced.select(*day_keys), new_versions.select(*day_keys))
    )
    old_candidates = materialize(bloom_semi_join(old_versions, affected_days, day_keys))
    new_candidates = strict_union(
        anti_join(old_candidates, changed_keys, INSPECTION_KEY), new_versions
    )
    return apply_listing_changes(
        draft, *map(canonical.best_per_day, (old_candidates, new_candidates))
    )


def apply_register_changes(
    draft: Draft, changes: lineage.RegisterChanges, chain_changes: lineage.ChainChanges
) -> DataFrame:
    """Return the history diff for register changes already applied to the lineage.

    For every inspection of the affected schools, a new close date invalidates attribution and a
    changed chain invalidates inheritance. A new status code only changes the school's own rows.
    """

    def get_changed_urns(column: str) -> DataFrame:
        return changes.schools.filter(f"NOT old.{column} <=> new.{column}").select(
            "urn"
        )

    chain_urns = (
        members.select("urn") for members in (chain_changes.before, chain_changes.after)
    )
    stored_history = HISTORY.read(
        draft, among=strict_union(get_changed_urns("close_date"), *chain_urns)
    )
    affected_keys = materialize(stored_history.select(*INSPECTION_KEY))
    return _recompute_inspection_history(
        draft, affected_keys, get_changed_urns("establishment_status_code")
    )
