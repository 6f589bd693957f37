"""Test the daily job's outputs after successful runs, failures and reruns."""

import re
from collections import Counter
from datetime import date

import pytest

from gradetrail import cli
from gradetrail.errors import DataCheckError
from gradetrail.jobs.audit.history import run_step_counts
from gradetrail.jobs.ingest.sheets import workbook_gate
from gradetrail.jobs.publish import daily
from gradetrail.jobs.publish.tags import release_decision
from gradetrail.plans.stages import Stages
from gradetrail.sources.csv_files import write_dated_csv
from gradetrail.sources.store import Store
from gradetrail.sources.tables import read_table
from tests.support import (
    run_reference_sql,
    make_inspection,
    link_lines,
    read_csv,
    school,
    tuples,
    write_tables,
)


def read_published_csv(store, name):
    (folder,) = store.snapshot().paths(name)
    return read_csv(folder)


def test_run_collects_row_counts_with_single_scan_of_cells(
    spark, awkward_dir, output_dir
):
    status_store = spark._jsparkSession.sharedState().statusStore()
    spark.range(1).collect()
    spark._jsc.sc().listenerBus().waitUntilEmpty()
    start_id = status_store.executionsList().last().executionId()

    match_log_df = daily.join_match_log(spark, awkward_dir, output_dir)
    join_stats = {row.join_name: row for row in match_log_df.collect()}

    spark._jsc.sc().listenerBus().waitUntilEmpty()
    executions = map(
        status_store.execution,
        range(start_id, status_store.executionsList().last().executionId() + 1),
    )
    plans = [
        query.get().physicalPlanDescription()
        for query in executions
        if query.isDefined()
    ]
    assert sum(bool(re.search("ReadSchema: .*cells", plan)) for plan in plans) == 1

    store = Store(spark, output_dir)
    row_counts = dict(store.read("step_counts").select("step", "row_count").collect())
    for step, query_name in {
        "historical_rows_with_inspection": "historical_extract_load",
        "canonical_inspections": "canonical_inspections",
        "candidate_links": "link_resolution",
    }.items():
        assert row_counts[step] == len(run_reference_sql(awkward_dir, query_name))
    assert (
        row_counts["monthly_rows_with_inspection"]
        == Stages(spark, awkward_dir).repaired().count()
    )
    rejection_counts = Counter(
        link["failed_rule"] for link in run_reference_sql(awkward_dir, "link_verdicts")
    )
    kind_counts = Counter(
        entry["kind"] for entry in run_reference_sql(awkward_dir, "history_entries")
    )
    assert dict(store.read("row_findings").collect()) == {
        **{
            f"links_rejected_by_rule_{rule}": rejection_counts[rule]
            for rule in (1, 2, 3, 4)
        },
        "links_from_unregistered_school": join_stats["earlier_school"].left_unmatched,
        "links_to_unregistered_school": join_stats["later_school"].left_unmatched,
        "inspections_of_unregistered_school": join_stats[
            "listed_school"
        ].left_unmatched,
        "inspections_without_inspected_school": join_stats[
            "attribution"
        ].left_unmatched,
        "history_rows_own": kind_counts["own"],
        "history_rows_inherited": kind_counts["inherited"],
        "history_rows_left_over": kind_counts["leftover"],
    }


def test_counts_are_preserved_when_downstream_step_is_empty(
    spark, tmp_path, output_dir
):
    folder = write_tables(
        tmp_path,
        establishments=[school(1, "Open"), school(5)],
        establishment_links=link_lines((1, 2), (1, 2), (3, 4), (9, 1, "Predecessor")),
        historical_rows=[
            make_inspection(1, 1, "a"),
            make_inspection(2, 2, "a"),
            make_inspection(3, None, "b"),
        ],
    )
    assert set(tuples(daily.join_match_log(spark, folder, output_dir))) == {
        ("link_lines", 3, 1, 1, 0, 2),
        ("earlier_school", 2, 2, 1, 1, 1),
        ("later_school", 2, 2, 2, 2, 0),
        ("listed_school", 3, 2, 2, 1, 1),
        ("attribution", 3, 1, 1, 0, 2),
        ("inheritance", 0, 1, 0, 1, 0),
        ("coverage", 3, 1, 2, 0, 1),
        ("status", 3, 2, 2, 1, 1),
    }
    findings = dict(Store(spark, output_dir).read("row_findings").collect())
    assert (
        findings["links_rejected_by_rule_1"]
        == findings["links_to_unregistered_school"]
        == 2
    )


@pytest.mark.parametrize("job", [workbook_gate, daily.daily_full_run])
def test_strict_mode_error_lists_files_and_columns(spark, awkward_dir, output_dir, job):
    with pytest.raises(DataCheckError, match=r"\.xlsx.*overal_grade"):
        job(spark, awkward_dir, output_dir, strict=True)
    assert not Store(spark, output_dir).snapshot().tables


def test_each_csv_snapshot_is_parsed_once(spark, tmp_path, output_dir, monkeypatch):
    register = {
        "establishments": [school(1), school(2)],
        "establishment_links": link_lines((1, 2)),
    }
    source_dir = write_tables(tmp_path / "source", **register)
    snapshots_dir = str(tmp_path / "cuts")
    stage_inputs = {}
    for name in register:
        write_dated_csv(
            read_table(spark, source_dir, name), snapshots_dir, name, date(2021, 1, 4)
        )

    def capture_stage_inputs(*args, **kwargs):
        stage_inputs.update(args[-1])
        return Stages(*args, **kwargs)

    monkeypatch.setattr(daily, "Stages", capture_stage_inputs)
    daily.daily_full_run(
        spark, write_tables(tmp_path / "rest"), output_dir, cuts_dir=snapshots_dir
    )

    assert tuples(Store(spark, output_dir).read("predecessors")) == {(2, 1, 1): 1}
    assert all(
        file.endswith(".parquet")
        for name in register
        for file in stage_inputs[name].inputFiles()
    )


def test_existing_release_tag_is_not_duplicated(spark, tmp_path, output_dir):
    tag = "inspections_up_to_january_2010"
    folder = write_tables(
        tmp_path, historical_rows=[make_inspection(1, 1, "a")], release_tags=[(tag,)]
    )
    decision_df = release_decision(spark, folder, output_dir)
    assert tuples(decision_df) == {(date(2010, 1, 1), tag, False): 1}
    assert tuples(Store(spark, output_dir).read("release_tags")) == {(tag, None): 1}


def test_run_log_keeps_one_set_of_counts_per_date(spark, empty_dir, output_dir):
    monday = date(2021, 1, 4)
    tuesday = date(2021, 1, 5)
    for run_date in (monday, tuesday, monday):
        run_step_counts(spark, empty_dir, output_dir, run_date)
    run_log_df = Store(spark, output_dir).read("run_log")
    assert tuples(run_log_df, "run_date") == {(monday,): 12, (tuesday,): 12}


def test_cli_publishes_report(spark, awkward_dir, output_dir, capsys):
    options = ["--run-date", "2022-02-02", "--per-authority", "1"]
    cli.main(["longest_uninspected", awkward_dir, output_dir, *options])

    report_df = Store(spark, output_dir).read("longest_uninspected")
    run_dates_df = report_df.selectExpr("wait_rank", "inspection_date + days_waiting")
    assert set(tuples(run_dates_df)) == {(1, date(2022, 2, 2))}
    assert f"longest_uninspected: {output_dir}/" in capsys.readouterr().out


def test_cli_reports_failure_reason(spark, awkward_dir, output_dir):
    with pytest.raises(
        SystemExit, match="workbook_gate stopped: workbooks do not follow"
    ):
        cli.main(["workbook_gate", awkward_dir, output_dir, "--strict"])
