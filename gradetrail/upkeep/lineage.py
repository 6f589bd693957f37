"""Incrementally update the valid links, their chains and the current URN mapping.

A changed school or link only affects nearby links: rules 1 to 5 are evaluated over one school's
outgoing links, and rule 6 over its incoming links. Only chains that gain or lose a link are
traversed.
"""

from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame

from gradetrail.operators.changes import diff_tables, get_upserts
from gradetrail.operators.checks import strict_union
from gradetrail.operators.joins import anti_join
from gradetrail.plans import lineage, links
from gradetrail.plans.links import PAIR_KEYS
from gradetrail.session import run_concurrently
from gradetrail.sources.keyed import KeyedTable
from gradetrail.sources.scratch import materialize
from gradetrail.sources.store import Draft, Snapshot

SCHOOLS = KeyedTable("schools", ("urn",))

# Screened candidates keyed by predecessor; all candidates, and those passing rule 5, by successor.
OUTGOING_LINKS = KeyedTable("outgoing_links", PAIR_KEYS)
INCOMING_LINKS = KeyedTable("incoming_links", PAIR_KEYS[::-1])
SOLE_LINKS = KeyedTable("sole_links", PAIR_KEYS[::-1])

# Schools at either end of a valid link, stored twice: keyed by school and keyed by chain.
CHAIN_POSITIONS = KeyedTable("places_in_chains", ("urn",))
CHAIN_MEMBERS = KeyedTable("chain_members", ("chain", "urn"))

CURRENT_URNS = KeyedTable("current_urn_map", ("urn",))

_SCHOOL_COLUMNS = ("urn", *links.RULE_INPUT_COLUMNS, "establishment_status_code")


class RegisterChanges(NamedTuple):
    """`diff_tables` results for school attributes and candidate links against the stored tables."""

    schools: DataFrame
    links: DataFrame

    def is_empty(self) -> bool:
        return self.schools.select("urn").union(self.links.select("urn")).isEmpty()


class ChainChanges(NamedTuple):
    """Members of the changed chains, before and after, and the diff of the current URN mapping."""

    before: DataFrame
    after: DataFrame
    current_urns: DataFrame


def _screen_candidates(candidates: DataFrame, schools: DataFrame) -> DataFrame:
    return links.screen(
        links.enrich_candidates(candidates, schools), keep=candidates.columns
    )


def _members(valid_links: DataFrame) -> DataFrame:
    """Return each linked school with its successor and number_of_links (null in a cycle).

    The `chain` column holds the URN of the chain's latest school, or the minimum URN of a cycle.
    """
    walks = lineage.walk(valid_links)
    cycle_members = walks.filter("cycle_id IS NOT NULL").selectExpr(
        "urn", "cycle_id AS chain"
    )
    chain_members = lineage.chain_members(walks).withColumnRenamed(
        "current_urn", "chain"
    )
    return chain_members.unionByName(cycle_members, allowMissingColumns=True).join(
        valid_links, "urn", "left"
    )


def members_to_walks(members: DataFrame) -> DataFrame:
    """Convert the members of complete chains to the output format of `plans.lineage.walk`."""
    return members.filter("link_urn IS NOT NULL").selectExpr(
        "urn",
        "chain AS current_urn",
        "number_of_links",
        "if(number_of_links IS NULL, chain, NULL) AS cycle_id",
    )


def get_chain_members(snapshot: Snapshot, urns: DataFrame) -> DataFrame:
    """Return all members of the stored chains and cycles that contain the given schools (urn)."""
    return CHAIN_MEMBERS.read(
        snapshot, among=CHAIN_POSITIONS.read(snapshot, among=urns).select("chain")
    )


def get_cycles(snapshot: Snapshot) -> DataFrame:
    """Return the stored schools whose links form a cycle, in `plans.lineage.cycles` format."""
    members = CHAIN_MEMBERS.read(snapshot).filter("number_of_links IS NULL")
    return lineage.cycles(members_to_walks(members), members.select(*PAIR_KEYS))


def create(draft: Draft, register: DataFrame, candidates: DataFrame) -> None:
    """Validate and traverse all candidate links, and store the state for incremental updates."""
    screened, _, _ = run_concurrently(
        draft.spark,
        lambda: OUTGOING_LINKS.create(draft, _screen_candidates(candidates, register)),
        partial(INCOMING_LINKS.create, draft, candidates.select(*PAIR_KEYS)),
        partial(SCHOOLS.create, draft, register.select(*_SCHOOL_COLUMNS)),
    )
    members, _ = run_concurrently(
        draft.spark,
        lambda: CHAIN_POSITIONS.create(
            draft, _members(materialize(links.select_valid_links(screened)))
        ),
        partial(SOLE_LINKS.create, draft, links.apply_rule_5(screened)),
    )
    run_concurrently(
        draft.spark,
        partial(CHAIN_MEMBERS.create, draft, members),
        partial(
            CURRENT_URNS.create,
            draft,
            lineage.resolve_current_schools(register, members_to_walks(members)),
        ),
    )


def detect_changes(
    snapshot: Snapshot,
    register: DataFrame,
    candidates: DataFrame,
    updated_urns: DataFrame | None = None,
    relinked_urns: DataFrame | None = None,
) -> RegisterChanges:
    """Diff a register and its candidate links against the snapshot, ignoring unused columns.

    If `updated_urns` (urn) is given, pass only those schools' register entries. If `relinked_urns`
    is given, pass only those schools' outgoing candidates. Stored rows for other schools are then
    left unchanged; otherwise, any row missing from the input is treated as deleted.
    """
    entries = register.select(*_SCHOOL_COLUMNS)
    school_diff = diff_tables(
        SCHOOLS.read(snapshot, among=updated_urns), entries, SCHOOLS.keys
    )
    link_diff = diff_tables(
        OUTGOING_LINKS.read(snapshot, among=relinked_urns), candidates, PAIR_KEYS
    )
    tasks = (partial(materialize, df) for df in (school_diff, link_diff))
    return RegisterChanges(*run_concurrently(snapshot.spark, *tasks))


def _revalidate_links(draft: Draft, changes: RegisterChanges) -> DataFrame:
    """Revalidate the links affected by the changes and return the diff of the valid links."""
    changed_urns = changes.schools.select("urn")
    incoming_links = INCOMING_LINKS.read(draft, among=changed_urns.toDF("link_urn"))
    affected_urns = strict_union(
        changed_urns, incoming_links.select("urn"), changes.links.select("urn")
    )
    upserts = get_upserts(changes.links)
    deletes = changes.links.filter("new IS NULL")
    before, _, _ = run_concurrently(
        draft.spark,
        lambda: materialize(OUTGOING_LINKS.read(draft, among=affected_urns)),
        partial(SCHOOLS.apply, draft, changes.schools),
        partial(
            INCOMING_LINKS.upsert, draft, upserts.select(*PAIR_KEYS), deleting=deletes
        ),
    )

    candidates = strict_union(
        anti_join(before.drop("own_fault"), changes.links, PAIR_KEYS), upserts
    )
    endpoint_urns = candidates.selectExpr("explode(array(urn, link_urn)) AS urn")
    after = materialize(
        _screen_candidates(candidates, SCHOOLS.read(draft, among=endpoint_urns))
    )

    previous_snapshot = draft.frozen()
    changed_keys, _ = run_concurrently(
        draft.spark,
        partial(
            SOLE_LINKS.replace,
            draft,
            links.apply_rule_5(before),
            links.apply_rule_5(after),
        ),
        partial(OUTGOING_LINKS.replace, draft, before, after),
    )
    rule_6_candidates = (
        SOLE_LINKS.read(state, among=changed_keys.select("link_urn"))
        for state in (previous_snapshot, draft)
    )
    return materialize(
        diff_tables(*map(links.admit_past_rule_5, rule_6_candidates), ["urn"])
    )


def apply(draft: Draft, changes: RegisterChanges) -> ChainChanges:
    """Apply the changes so that every stored table matches a full rebuild with `create`."""
    link_diff = _revalidate_links(draft, changes)

    endpoint_urns = link_diff.selectExpr(
        "explode(array_compact(array(urn, new.link_urn))) AS urn"
    )
    before = materialize(get_chain_members(draft, endpoint_urns))
    unchanged_links = anti_join(before.select(*PAIR_KEYS).dropna(), link_diff, ["urn"])
    after = materialize(
        _members(materialize(strict_union(unchanged_links, get_upserts(link_diff))))
    )

    def update_current_urns() -> DataFrame:
        affected_urns = strict_union(
            CHAIN_POSITIONS.replace(draft, before, after), changes.schools.select("urn")
        )
        schools, positions, old = (
            t.read(draft, among=affected_urns)
            for t in (SCHOOLS, CHAIN_POSITIONS, CURRENT_URNS)
        )
        new = lineage.resolve_current_schools(schools, members_to_walks(positions))
        mapping_diff = materialize(diff_tables(old, new, CURRENT_URNS.keys))
        CURRENT_URNS.apply(draft, mapping_diff)
        return mapping_diff

    mapping_diff, _ = run_concurrently(
        draft.spark,
        update_current_urns,
        partial(CHAIN_MEMBERS.replace, draft, before, after),
    )
    return ChainChanges(before, after, mapping_diff)
