"""Tests report output on two small synthetic datasets against hand-calculated rows."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime

import pytest

from gradetrail.catalogue import discover_jobs
from tests.support import (
    assert_same_rows,
    make_inspection,
    link_lines,
    school,
    sheet,
    write_tables,
)


def make_school_with_location(
    urn, name, status, phase, la_name="Ayr", region="North", **columns
):
    details = {
        "phase_of_education_name": phase,
        "la_name": la_name,
        "region_name": region,
    }
    return school(urn, status, establishment_name=name, **details, **columns)


def update(update_id, day, name, change_type="upsert"):
    ts = datetime(2021, 1, day)
    cdc_fields = {
        "update_id": update_id,
        "change_type": change_type,
        "changed_at": ts,
        "received_at": ts,
    }
    return school(3, "Open", establishment_name=name) | cdc_fields


def tab(sheet_id, month, last_day, headers=("Id", "Day", "Grade", "Was", "Web")):
    period_end = date(2019, month, last_day)
    landed_at = datetime(2019, month + 1, 5)
    return sheet(sheet_id, list(headers), period_end=period_end, landed_at=landed_at)


TYPE_GROUP_COLUMN = "establishment_type_group_name"
LAST_DAY = date(2011, 8, 31)
FIRST_DAY = date(2011, 9, 1)

# School 1 reopens as school 2 the next day. School 3 has two reports on one day, and 4 has none.
SCHOOL_TABLES = {
    "establishments": [
        make_school_with_location(
            1, "Oak", "Closed", "Primary", open_date="1-1-2000", close_date="31-8-2011"
        )
        | {TYPE_GROUP_COLUMN: "Local"},
        make_school_with_location(
            2, "Oak Academy", "Open", "Primary", open_date="1-9-2011"
        )
        | {TYPE_GROUP_COLUMN: "Academy"},
        make_school_with_location(3, "Elm", "Open", "Secondary"),
        make_school_with_location(4, "Ash", "Open, but proposed to close", None, None),
        make_school_with_location(
            5, "Yew", "Closed", "Primary", close_date="31-3-2011"
        ),
        make_school_with_location(6, "Fir", "Open", "Secondary", "", "South"),
    ],
    "establishment_links": link_lines((1, 2)),
    "historical_rows": [
        make_inspection(1, 1, "a", "2010-08-31", "4", category="SM"),
        make_inspection(2, 1, "b", "2010-09-01", "3", category="SWK"),
        make_inspection(3, 2, "c", "2011-09-01", "3", how_well_do_pupils_achieve="9"),
        make_inspection(4, 3, "d", "2010-09-01", "2"),
        make_inspection(
            5, 3, "e", "2011-08-01", "1", first_published_date="2011-09-30"
        ),
        make_inspection(
            6,
            3,
            "f",
            "2011-08-02",
            None,
            first_published_date="2011-09-30",
            category="SM",
        ),
        make_inspection(7, 5, "g", "2010-09-01", "3", category="SM"),
        make_inspection(8, 6, "h", "2010-08-30", "3"),
    ],
    "census_returns": [
        (1, 1, LAST_DAY, 100),
        (2, 2, LAST_DAY, 20),
        (3, 1, FIRST_DAY, 90),
        (4, 5, FIRST_DAY, None),
        (5, None, FIRST_DAY, 7),
        (6, 99, FIRST_DAY, 0),
        (7, 3, None, 5),
        (8, 3, FIRST_DAY, 30),
    ],
    "register_updates": [
        update(5, 8, "Elm High"),
        update(1, 5, "Elm"),
        update(3, 6, "Elm High"),
        update(2, 6, "Overruled"),
        update(3, 6, "Elm High"),
        update(4, 7, None, "delete"),
    ],
}

# Inspection a is regraded, b reappears with invalid values after a gap, and the last sheet is empty.
WORKBOOK_TABLES = {
    "column_rules": [
        ("id", "inspection_id"),
        ("number", "inspection_id"),
        ("day", "inspection_date"),
        ("grade", "overall_effectiveness"),
        ("was", "urn_at_time_of_latest_full_inspection"),
        ("notes", None),
    ],
    "workbook_sheets": [
        tab(1, 1, 31),
        tab(2, 2, 28),
        tab(3, 4, 30),
        tab(4, 5, 31, ["Number", "Id", "Notes", "Previous grade", "Web", "Odd"]),
        sheet(5, [], sheet_name="Cover"),
    ],
    "monthly_rows": [
        *[(1, 3, 1, ["a", "2018-12-01", "2", "1", ""])] * 2,
        (1, 4, 2, ["b", "2019-01-10", "3", "9", ""]),
        (1, 5, None, ["NA"]),
        (2, 3, 1, ["a", "2018-12-01", "1", "1", ""]),
        (3, 3, 2, ["b", "2019-02-30", "n/a", "9", ""]),
        (3, 4, 3, ["c", "2019-03-01", "4", None, ""]),
    ],
    "historical_rows": [make_inspection(1, 1, "a", "2018-12-02")],
    "establishments": [
        school(1, "Open", open_date="2-12-2018"),
        school(2, close_date="9-1-2019"),
        school(4, "", open_date="2-1-2000", close_date="1-1-2000"),
        school(5, close_date="31-02-2010"),
        school(
            6,
            "Open",
            close_date="1-1-2030",
            statutory_low_age="11",
            statutory_high_age="4",
        ),
    ],
    "establishment_links": link_lines(
        (1, 2), (2, 1, "Predecessor"), (1, 2), (1, None), (9, 9, "Other"), (4, 5)
    ),
    "release_tags": [("inspections_up_to_january_2019",)],
}

EXPECTED_SCHOOL_RESULTS = {
    "rating_intervals": [
        (1, "2010-08-31", "2010-09-01", "ITSa", 1, 4, "SM"),
        (1, "2010-09-01", None, "ITSb", 1, 3, "SWK"),
        (2, "2010-08-31", "2010-09-01", "ITSa", 1, 4, "SM"),
        (2, "2010-09-01", "2011-09-01", "ITSb", 1, 3, "SWK"),
        (2, "2011-09-01", None, "ITSc", 2, 3, None),
        (3, "2010-09-01", "2011-09-30", "ITSd", 3, 2, None),
        (3, "2011-09-30", None, "ITSe", 3, 1, None),
        (5, "2010-09-01", None, "ITSg", 5, 3, "SM"),
        (6, "2010-08-30", None, "ITSh", 6, 3, None),
    ],
    "concern_spells": [
        (2, "2010-08-31", "SM", "2011-09-01", 366, 2, 3),
        (5, "2010-09-01", "SM", None, None, 1, None),
    ],
    "month_end_rating_mix": [
        ("2010-08-31", "Primary", 4, 1, 0.5),
        ("2010-08-31", "Primary", None, 1, 0.5),
        ("2010-08-31", "Secondary", 3, 1, 0.5),
        ("2010-08-31", "Secondary", None, 1, 0.5),
        ("2010-08-31", None, None, 1, 1.0),
        ("2011-03-31", "Primary", 3, 2, 1.0),
        ("2011-04-30", "Primary", 3, 1, 1.0),
        ("2011-09-30", "Primary", 3, 1, 1.0),
        ("2011-09-30", "Secondary", 1, 1, 0.5),
        ("2011-09-30", "Secondary", 3, 1, 0.5),
        ("2011-09-30", None, None, 1, 1.0),
    ],
    "reinspection_survival": [
        (3, 365, 2, 1, 0.5),
        *((3, 365 * years, 0, 1, 0.5) for years in range(2, 11)),
        *((1, 365 * years, 0, 0, 1.0) for years in range(1, 11)),
        *(
            (grade, 365 * years, 0, 1, 0.0)
            for grade in (2, 4)
            for years in range(1, 11)
        ),
    ],
    "weak_rating_streaks": [(2, 1, 3, 1, "2010-08-31", "2011-09-01", True)],
    "rating_transitions": [
        (2010, 4, 3, 1, 1.0, 1.0),
        (2010, 2, 1, 1, 1.0, 334.0),
        (2011, 3, 3, 1, 1.0, 365.0),
    ],
    "current_ratings": [
        (2, "North", "Ayr", "Primary", "ITSc", "2011-09-01", 3, 3, False),
        (3, "North", "Ayr", "Secondary", "ITSe", "2011-08-01", 1, None, False),
        (4, "North", None, None, None, None, None, None, False),
        (6, "South", "", "Secondary", "ITSh", "2010-08-30", 3, None, False),
    ],
    "rating_rollup": [
        ("authority", "North", "Ayr", 2, 1, 0, 1, 0, 0, 0.5),
        ("authority", "North", None, 1, 0, 0, 0, 0, 1, None),
        ("authority", "South", "", 1, 0, 0, 1, 0, 0, 0.0),
        ("region", "North", None, 3, 1, 0, 1, 0, 1, 0.5),
        ("region", "South", None, 1, 0, 0, 1, 0, 0, 0.0),
        ("national", None, None, 4, 1, 0, 2, 0, 1, 1 / 3),
    ],
    "pupil_weighted_ratings": [
        ("Ayr", "2011-08-31", 120, 120, 0, 0.0),
        ("Ayr", "2011-09-01", 120, 120, 30, 0.25),
        (None, "2011-09-01", 7, 0, 0, None),
    ],
    "conversion_before_after": [("Local", "Academy", 1, 1, 0, 1, 0, 0.0)],
    "measure_grades_by_year": [
        (2009, "outcomes_for_children_and_learners", 0, 2, 0, 0, 0.0),
        (2010, "outcomes_for_children_and_learners", 0, 5, 0, 0, 0.25),
    ],
    "urn_at_date": [
        (1, 1, "2011-08-31", 1, False),
        (2, 2, "2011-08-31", 1, True),
        (3, 1, "2011-09-01", 2, True),
        (4, 5, "2011-09-01", None, False),
        (5, None, "2011-09-01", None, False),
        (6, 99, "2011-09-01", None, False),
        (7, 3, None, None, False),
        (8, 3, "2011-09-01", 3, False),
    ],
    "census_by_current_urn": [
        (2, "2011-08-31", 2, 2, 120, None),
        (2, "2011-09-01", 1, 1, 90, -30),
        (3, "2011-09-01", 1, 1, 30, None),
        (5, "2011-09-01", 1, 1, None, None),
        (99, "2011-09-01", 1, 1, 0, None),
    ],
    "lineage_chains": [(2, 1, 2, [1, 2], "2000-01-01", 1)],
    "register_versions": [
        (3, 1, "Elm", "Open", None, None, "2021-01-06 00:00:00"),
        (3, 2, "Elm High", "Open", None, "2021-01-06 00:00:00", "2021-01-07 00:00:00"),
        (3, 3, "Elm High", "Open", None, "2021-01-08 00:00:00", None),
        (5, 1, "Yew", "Closed", "2011-03-31", None, None),
    ],
    "history_key_violations": [(3, "2011-09-30", "repeated_key", 2, 1, "ITSe")],
}

EXPECTED_WORKBOOK_RESULTS = {
    "column_presence_profile": [
        ["number", 1, "2019-05-31", "2019-05-31", "inspection_id", 1],
        ["odd", 1, "2019-05-31", "2019-05-31", None, 2],
        ["day", 3, "2019-01-31", "2019-04-30", "inspection_date", 3],
        ["grade", 3, "2019-01-31", "2019-04-30", "overall_effectiveness", 4],
        [
            "was",
            3,
            "2019-01-31",
            "2019-04-30",
            "urn_at_time_of_latest_full_inspection",
            5,
        ],
        ["id", 4, "2019-01-31", "2019-05-31", "inspection_id", 6],
        ["web", 4, "2019-01-31", "2019-05-31", "web", 7],
    ],
    "extract_churn": [
        ("2019-01-31", 2, 2, 0, 0),
        ("2019-02-28", 1, 0, 0, 1),
        ("2019-04-30", 2, 1, 1, 1),
        ("2019-05-31", 0, 0, 0, 2),
    ],
    "release_replay": [
        ("2019-02-05", "2019-01-10", "inspections_up_to_january_2019", True, False),
        ("2019-03-05", "2019-01-10", "inspections_up_to_january_2019", False, False),
        ("2019-05-05", "2019-03-01", "inspections_up_to_march_2019", True, True),
        ("2019-06-05", "2019-03-01", "inspections_up_to_march_2019", False, False),
    ],
    "sheet_column_map": [
        (4, 1, "number", "mapped", "inspection_id"),
        (4, 2, "id", "shadowed", "inspection_id"),
        (4, 3, "notes", "ignored", None),
        (4, 4, "previous_grade", "ignored", None),
        (4, 5, "web", "common", "web"),
        (4, 6, "odd", "unknown", None),
    ],
    "extract_row_quarantine": [
        *((1, 5, reason, None) for reason in ("ragged", "no_urn", "no_inspection_id")),
        *((3, 3, reason, 2) for reason in ("no_inspection_date", "bad_grade")),
    ],
    "cell_quality_profile": [
        ("2019-04-30", "inspection_date", 0, 0, 1, 1),
        ("2019-04-30", "publication_date", 2, 0, 0, 0),
        ("2019-04-30", "urn_at_time_of_latest_full_inspection", 0, 1, 0, 1),
    ],
    "duplicate_audit": [
        ("monthly", 1, 3, 1, "ITSa", 54, 1, None, 1, "ITSa"),
        ("monthly", 2, 3, 1, "ITSa", 54, 1, None, 1, "ITSa"),
        ("monthly", 3, 3, 2, "ITSb", 54, 1, 1, 4, "ITSb"),
    ],
    "inspection_revisions": [
        (2, 3, "overall_effectiveness", 1, "ITSa", "2019-02-28", "2", "1")
    ],
    "source_overlap": [(2018, 0, 0, 1, 1, 0), (2019, 0, 2, 0, 0, 0)],
    "attribution_check": [
        ("ITSa", 1, 1, 2, "agrees"),
        ("ITSb", 2, 9, 2, "differs"),
        ("ITSc", 3, None, 0, "not_stated"),
    ],
    "inspection_register_mismatches": [
        ("ITSb", 2, "2019-01-10", None, "2019-01-09", "after_closing"),
        ("ITSc", 3, "2019-03-01", None, None, "not_registered"),
    ],
    "snapshot_reconciliation": [
        ("2019-01-31", 2, 0, 2, 0, 0),
        ("2019-02-28", 1, 0, 1, 0, 0),
        ("2019-04-30", 2, 0, 2, 0, 0),
    ],
    "link_integrity": [
        (3, "repeated", 1, 2),
        (4, "missing_end", 1, None),
        (5, "self_link", 9, 9),
        (5, "unknown_school", 9, 9),
        (6, "one_sided", 4, 5),
    ],
    "register_checks": [
        (4, "no_status"),
        (4, "closed_before_opened"),
        (5, "closed_without_date"),
        (5, "unreadable_date"),
        (6, "open_with_close_date"),
        (6, "ages_reversed"),
    ],
}

# Filters that restrict the larger reports to the rows with hand-calculated results.
RESULT_FILTERS = {
    "month_end_rating_mix": """month_end NOT BETWEEN '2010-09-01' AND '2011-08-31'
        OR (month(month_end) IN (3, 4) AND phase_of_education = 'Primary')""",
    "measure_grades_by_year": "measure LIKE 'outcomes%'",
    "register_versions": "urn IN (3, 5)",
    "sheet_column_map": "sheet_id >= 4",
    "cell_quality_profile": "period_end > '2019-03-01' AND canonical_name RLIKE 'date$|^urn'",
}


def plain(df):
    """Collect the rows as lists, converting dates and timestamps to strings."""
    return [[str(v) if isinstance(v, date) else v for v in row] for row in df.collect()]


@pytest.fixture(scope="module")
def workbooks_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("workbooks"), **WORKBOOK_TABLES)


@pytest.fixture(scope="module")
def reports(spark, workbooks_dir, tmp_path_factory):
    """Yield a future per report. Jobs run concurrently because they mostly wait on small tables."""
    schools_dir = write_tables(tmp_path_factory.mktemp("schools"), **SCHOOL_TABLES)
    jobs = discover_jobs()

    def run_report(name):
        input_dir = schools_dir if name in EXPECTED_SCHOOL_RESULTS else workbooks_dir
        return plain(
            jobs[name](spark, input_dir).filter(RESULT_FILTERS.get(name, "true"))
        )

    with ThreadPoolExecutor(6) as pool:
        yield {
            name: pool.submit(run_report, name)
            for name in EXPECTED_SCHOOL_RESULTS | EXPECTED_WORKBOOK_RESULTS
        }


@pytest.mark.parametrize("name", EXPECTED_SCHOOL_RESULTS | EXPECTED_WORKBOOK_RESULTS)
def test_report_matches_expected_rows(reports, name):
    actual_and_expected = (
        reports[name].result(),
        (EXPECTED_SCHOOL_RESULTS | EXPECTED_WORKBOOK_RESULTS)[name],
    )
    assert_same_rows(
        *([dict(enumerate(row)) for row in rows] for rows in actual_and_expected)
    )


def test_monthly_clean_keeps_first_occurrence_of_each_cleaned_row(spark, tmp_path):
    exempt = "Exempt School Inspection following a request from provider for inspection"
    headers = ["Id", "Type", "Taught"]
    measure = "quality_of_education"
    input_dir = write_tables(
        tmp_path,
        column_rules=[
            ("id", "inspection_id"),
            ("type", "inspection_type"),
            ("taught", measure),
        ],
        workbook_sheets=[
            sheet(1, headers, file_name="b"),
            sheet(2, headers, file_name="B"),
        ],
        monthly_rows=[
            (1, 3, 1, ["7", exempt, "9"]),
            (2, 8, 1, ["ITS7", f"{exempt}.", "9"]),
            (1, 4, 1, ["7", exempt, "0"]),
            (1, 5, None, ["8ITS", "Full"]),
            (1, 6, None, ["8ITS", "Full", "NA"]),
            (1, 7, 2, ["its9", f"Non {exempt}"]),
            (1, 8, 3, ["NULL", "Full", "1"]),
        ],
    )
    cleaned_df = discover_jobs()["monthly_clean"](spark, input_dir).orderBy(
        "sheet_id", "row_no"
    )
    columns = ("sheet_id", "row_no", "urn", "inspection_id", "inspection_type", measure)
    assert plain(cleaned_df.select(*columns)) == [
        [1, 4, 1, "ITS7", f"{exempt}.", 0],
        [1, 5, None, "8ITS", "Full", None],
        [1, 7, 2, "ITSits9", f"Non {exempt}.", None],
        [2, 8, 1, "ITS7", f"{exempt}.", 9],
    ]


def test_link_enrichment_adds_details_for_registered_schools_only(spark, tmp_path):
    details = {
        "open_date": "1-1-2000",
        "close_date": "31-08-2011",
        "reason_establishment_opened_code": "02",
        "reason_establishment_closed_code": "1.0",
        "statutory_low_age": "4",
        "statutory_high_age": "11",
    }
    input_dir = write_tables(
        tmp_path,
        establishments=[make_school_with_location(1, "Oak", "", "Primary", **details)],
        establishment_links=link_lines((1, 2), (1, 3, "Predecessor")),
    )
    predecessor_details = ["Oak", "", 1, "2011-08-31", "Primary", 4, 11]
    successor_details = ["Oak", "", 2, "2000-01-01", "2011-08-31", "Primary", 4, 11]
    assert plain(
        discover_jobs()["link_enrichment"](spark, input_dir).orderBy("urn")
    ) == [
        [1, 2, "Successor", None, *predecessor_details, *[None] * 8],
        [3, 1, None, "Predecessor", *[None] * 7, *successor_details],
    ]


def test_suggests_only_similar_names_opened_in_same_authority_within_a_year(
    spark, tmp_path
):
    input_dir = write_tables(
        tmp_path,
        establishments=[
            make_school_with_location(
                1,
                "Oak Hill",
                "Closed",
                None,
                close_date="1-1-2011",
                open_date="1-1-2011",
            ),
            make_school_with_location(
                2, "OAK - HILL!", "Open", None, open_date="1-1-2012"
            ),
            make_school_with_location(
                3, "Oak Hill Lower", "Open", None, open_date="31-12-2010"
            ),
            make_school_with_location(
                4, "Oak Hill Middle", "Open", None, open_date="1-1-2011"
            ),
            make_school_with_location(
                5, "Oak Hill", "Open", None, open_date="2-1-2012"
            ),
            make_school_with_location(
                6, "Oak Hill", "Open", None, "Fife", open_date="1-1-2011"
            ),
            make_school_with_location(
                7, "Oak Hill", "Closed", None, close_date="1-1-2011"
            ),
        ],
        establishment_links=link_lines((7, 6)),
    )
    suggestions_df = discover_jobs()["similar_name_successors"](spark, input_dir)
    assert sorted(plain(suggestions_df)) == [[1, 2, 1.0, 365], [1, 3, 6 / 12, -1]]
