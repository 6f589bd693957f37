"""Incrementally update the three published files when the register or its links change."""

from datetime import date
from functools import partial
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, to_date

from gradetrail.columns import HISTORY_COLUMNS, HISTORY_VALUES, INSPECTION_KEY
from gradetrail.jobs.maintain.register import apply_register_updates
from gradetrail.jobs.publish.outputs import with_published_header
from gradetrail.operators.changes import has_changes_in
from gradetrail.plans import links
from gradetrail.plans.lineage import predecessors
from gradetrail.plans.register import parse_updates
from gradetrail.plans.stages import DEFAULT_RUN_DATE, Stages
from gradetrail.session import run_concurrently
from gradetrail.sources.keyed import KeyedTable
from gradetrail.sources.scratch import materialize, tidy
from gradetrail.sources.store import Draft, Snapshot, Store
from gradetrail.upkeep import history, lineage

PREDECESSORS = KeyedTable("predecessors", links.PAIR_KEYS)
CHANGES = "history_changes"

CUT_OFFS = (DEFAULT_RUN_DATE, date(2021, 1, 31), date(2021, 2, 28))
_NO_CUT_OFF = date.max


def _inputs_as_of(stages: Stages, day: date) -> tuple[DataFrame, DataFrame]:
    """Return the raw updates received and the link records established on or before `day`."""
    updates = stages.table("register_updates").filter(to_date("received_at") <= day)
    established = col("link_established_date")
    return updates, stages.links.filter(established.isNull() | (established <= day))


def _register_and_links_as_of(stages: Stages, day: date) -> tuple[DataFrame, DataFrame]:
    """Return the full register and all candidate links as of `day`."""
    updates, link_rows = _inputs_as_of(stages, day)
    return apply_register_updates(
        stages.register, parse_updates(updates)
    ), links.resolve_candidates(link_rows)


def _detect_changes(
    snapshot: Snapshot, stages: Stages, since: date | None, day: date
) -> lineage.RegisterChanges:
    """Diff the register and links as of `day` against the stored snapshot.

    Pass `since` if the snapshot was built from the same inputs as of that date. Only schools with a
    later update or link record are then compared. Otherwise all schools are compared.
    """
    if since is None:
        return lineage.detect_changes(snapshot, *_register_and_links_as_of(stages, day))
    updates, link_rows = _inputs_as_of(stages, day)
    updated = updates.filter(to_date("received_at") > since).select("urn")
    relinked = links.get_affected_schools(
        link_rows.filter(col("link_established_date") > since)
    )
    register = apply_register_updates(
        stages.register, parse_updates(updates), among=updated
    )
    candidates = links.resolve_candidates(link_rows, among=relinked)
    return lineage.detect_changes(snapshot, register, candidates, updated, relinked)


def build_change_log(history_diff: DataFrame, state_no: int) -> DataFrame:
    """Build a log of changes to published columns, with the new row or, if removed, the old one."""
    value_columns = [name for name in HISTORY_COLUMNS if name not in INSPECTION_KEY]
    return (
        history_diff.filter(has_changes_in(value_columns))
        .withColumns({"state_no": lit(state_no), "row": coalesce("new", "old")})
        .select("state_no", "change", *INSPECTION_KEY, "row.*")
        .select("state_no", "change", *HISTORY_COLUMNS)
    )


def _write_initial_state(draft: Draft, stages: Stages, day: date) -> None:
    def write_lineage() -> None:
        tasks = (
            partial(materialize, df) for df in _register_and_links_as_of(stages, day)
        )
        lineage.create(draft, *run_concurrently(draft.spark, *tasks))
        PREDECESSORS.create(
            draft,
            predecessors(lineage.members_to_walks(lineage.CHAIN_MEMBERS.read(draft))),
        )

    inspections, _ = run_concurrently(
        draft.spark, lambda: stages.inspections, write_lineage
    )
    run_concurrently(
        draft.spark,
        partial(history.create, draft, inspections),
        partial(draft.write, "ring_quarantine", lineage.get_cycles(draft)),
    )


def _write_incremental_state(
    draft: Draft, changes: lineage.RegisterChanges, state_no: int
) -> None:
    chain_diff = lineage.apply(draft, changes)
    pairs = (
        predecessors(lineage.members_to_walks(members))
        for members in (chain_diff.before, chain_diff.after)
    )
    history_diff, _, _ = run_concurrently(
        draft.spark,
        lambda: materialize(history.apply_register_changes(draft, changes, chain_diff)),
        partial(PREDECESSORS.replace, draft, *pairs),
        partial(draft.write, "ring_quarantine", lineage.get_cycles(draft)),
    )
    run_concurrently(
        draft.spark,
        partial(history.HISTORY.apply, draft, history_diff),
        partial(draft.append, CHANGES, build_change_log(history_diff, state_no)),
    )


@tidy
def _advance_to_cut_off(
    store: Store, stages: Stages, since: date | None, day: date
) -> None:
    """Commit the state as of `day`, unless it is already stored and nothing has changed."""
    snapshot = store.snapshot()
    last_state = snapshot.notes.get(CHANGES)
    if last_state is None:
        state_no = 0
        write_state = partial(_write_initial_state, stages=stages, day=day)
    else:
        changes = _detect_changes(snapshot, stages, since, day)
        if last_state["cut_off"] == day.isoformat() and changes.is_empty():
            return
        state_no = last_state["state_no"] + 1
        write_state = partial(
            _write_incremental_state, changes=changes, state_no=state_no
        )
    with store.commit() as draft:
        write_state(draft)
        draft.notes[CHANGES] = {"state_no": state_no, "cut_off": day.isoformat()}


def _publish(store: Store) -> None:
    snapshot = store.snapshot()
    store.expose(
        history=history.HISTORY.read(snapshot).select(*HISTORY_COLUMNS),
        predecessors=with_published_header(PREDECESSORS.read(snapshot)),
        current_urn=lineage.CURRENT_URNS.read(snapshot),
    )


def register_change_republish(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    cut_offs: tuple[date, ...] = CUT_OFFS,
) -> DataFrame:
    """Republish the three files after register or link changes and return the history change log.

    Commits one state per cut-off date the store has not yet reached, using the updates received and
    links established by that date, then a final state with all inputs. Only state 0 loads the
    extracts. Later states re-evaluate the links near each change, then remove and add the affected
    inspections. Each state is a single commit, after which the files under `current` are replaced.
    Rerun the job when the register changes; with unchanged inputs, no new state is committed.

    Returns the change log for all states so far: every history row that was 'added', 'removed' or
    'changed', including changes to history_order. Applying a state's changes to the previous
    state's history reproduces that state's history.
    """
    if not cut_offs:
        raise ValueError("the first state needs a cut-off day")
    stages = Stages(spark, input_dir, HISTORY_VALUES)
    store = Store(spark, output_dir)
    watermark = store.snapshot().notes.get(CHANGES, {}).get("cut_off", "")
    pending_days = sorted(
        {*(day for day in cut_offs if day.isoformat() > watermark), _NO_CUT_OFF}
    )
    for since, day in pairwise([None, *pending_days]):
        _advance_to_cut_off(store, stages, since, day)
        _publish(store)
    return store.read(CHANGES)
