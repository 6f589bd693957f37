"""Stored lineage and history match a full rebuild after register, link or input file changes."""

import random
from datetime import date, datetime

import pytest

from gradetrail.jobs.maintain.register import lineage_refresh
from gradetrail.jobs.maintain.republish import register_change_republish
from gradetrail.plans import lineage, links
from gradetrail.sources.store import Store
from gradetrail.streaming.history import stream_history_refresh
from gradetrail.upkeep.lineage import SCHOOLS
from tests.support import (
    run_reference_sql,
    make_inspection,
    index_by_key,
    link_lines,
    read_csv,
    read_rows,
    school,
    tuples,
    write_tables,
)

KEY = ("urn", "inspection_id")
EMPTY_EXTRACTS = {"monthly_rows": [], "historical_rows": []}


def update(update_id, urn, day, **fields):
    timestamp = datetime(2021, 1, day)
    time_fields = {"changed_at": timestamp, "received_at": timestamp}
    return (
        {"update_id": update_id, "change_type": "upsert"}
        | time_fields
        | school(urn, **fields)
    )


def write_inputs_as_of(source_dir, day, folder):
    """Write an input directory with the register and links as of `day`, and return its path."""
    updates = [
        u
        for u in read_rows(source_dir, "register_updates")
        if u["received_at"].date() <= day
    ]
    updates.sort(key=lambda row: (row["changed_at"], row["update_id"]))
    latest = index_by_key(
        read_rows(source_dir, "establishments") + updates, "urn"
    ).values()
    link_dates = {
        row["line_no"]: row["link_established_date"]
        for row in run_reference_sql(source_dir, "link_load")
    }
    link_rows = read_rows(source_dir, "establishment_links")
    return write_tables(
        folder / str(day),
        like=source_dir,
        establishments=[row for row in latest if row.get("change_type") != "delete"],
        establishment_links=[
            row for row in link_rows if (link_dates[row["line_no"]] or day) <= day
        ],
    )


def test_link_cycle_removes_inherited_rows_until_broken(spark, tmp_path, output_dir):
    input_dir = write_tables(
        tmp_path,
        establishments=list(map(school, (1, 2, 3))),
        establishment_links=[
            *link_lines((1, 2), (2, 3)),
            (3, 3, 1, "Successor", "08-01-2021"),
        ],
        register_updates=[update(1, 2, 20, status="Open")],
        historical_rows=[make_inspection(1, 1, "a")],
    )
    cutoff_dates = (date(2021, 1, 4), date(2021, 1, 10))
    changes_df = register_change_republish(spark, input_dir, output_dir, cutoff_dates)
    assert set(tuples(changes_df, "state_no", "change", "urn", "inspection_urn")) == {
        (1, "removed", 2, 1),
        (1, "removed", 3, 1),
        (2, "added", 2, 1),
    }
    current = read_csv(f"{output_dir}/current/current_urn")
    assert {row["urn"]: row["number_of_links"] for row in current} == {
        "3": "2",
        "1": "1",
        "2": "0",
    }


def test_only_links_near_changed_school_are_revalidated(spark, tmp_path, monkeypatch):
    # Once school 5000 closes, its link conflicts with 11 -> 12, and rule 6 rejects both.
    chains = [(urn, urn + 1) for urn in range(2000) if urn % 5 < 4]
    input_dir = write_tables(
        tmp_path,
        establishments=[*map(school, range(2000)), school(5000, "Open")],
        establishment_links=link_lines(*chains, (5000, 12)),
        register_updates=[update(1, 5000, 9), update(2, 700, 9, postcode="QX1 1AA")],
    )
    row_counts = []

    def spy_on(func):
        return lambda df, **kwargs: row_counts.append(df.count()) or func(df, **kwargs)

    monkeypatch.setattr(links, "screen", spy_on(links.screen))
    monkeypatch.setattr(lineage, "walk", spy_on(lineage.walk))
    assert set(tuples(lineage_refresh(spark, input_dir))) == {
        (10, "changed", 14, 11, 4, 1),
        (11, "changed", 14, 11, 3, 0),
    }
    assert row_counts == [1601, 1600, 1, 3]


def test_history_is_reattributed_when_stored_lineage_is_missing(
    spark, tmp_path, output_dir
):
    tables = {
        "establishments": [school(1), school(2)],
        "historical_rows": [make_inspection(1, 1, "a")],
    }
    stream_history_refresh(spark, write_tables(tmp_path, **tables), output_dir)
    with Store(spark, output_dir).commit() as txn:
        del txn.tables[SCHOOLS.name]

    linked_dir = write_tables(
        tmp_path, **tables, establishment_links=link_lines((1, 2))
    )
    history_df = stream_history_refresh(spark, linked_dir, output_dir)
    assert tuples(history_df, "urn", "inspection_urn") == {(1, 1): 1, (2, 1): 1}
