"""Test the release archive against hand-computed validity intervals and per-release rebuilds."""

from collections import Counter
from datetime import date

from gradetrail.jobs.maintain.archive import release_archive
from tests.support import (
    make_inspection,
    link_lines,
    school,
    sheet,
    tuples,
    write_tables,
)


def compute_validity_intervals(releases):
    valid_from = {}
    for period, rows in [*releases.items(), (None, set())]:
        for row in valid_from.keys() - rows:
            yield *row, valid_from.pop(row), period
        valid_from = dict.fromkeys(rows, period) | valid_from


def test_reappearing_row_starts_new_validity_interval(spark, tmp_path):
    jan, mar, may, jul = periods = [date(2019, month, 31) for month in (1, 3, 5, 7)]
    rules = {
        "id": "inspection_id",
        "day": "inspection_date",
        "grade": "quality_of_education",
    }
    folder = write_tables(
        tmp_path,
        column_rules=rules.items(),
        workbook_sheets=[
            sheet(0, [], period_end=jan, sheet_name="Cover"),
            *(sheet(n, list(rules), period_end=periods[n]) for n in (1, 2, 3)),
        ],
        # b ranks as more complete and supersedes a on the same date, until b's date is corrected.
        monthly_rows=[
            (1, 3, 1, ["a", "2018-01-01", "3"]),
            (2, 3, 1, ["b", "2018-01-01", "2"]),
            (3, 3, 1, ["b", "2018-02-02", "2"]),
            *((n, 4, None, ["c", "2018-01-01", None]) for n in (1, 2, 3)),
        ],
        historical_rows=[make_inspection(1, 2, "old")],
        establishments=[school(1), school(2, "Open")],
        establishment_links=link_lines((1, 2)),
    )

    archive_df = release_archive(spark, folder)

    inherited = [
        ("ITSa", mar, may),
        ("ITSa", jul, None),
        ("ITSb", may, jul),
        ("ITSb", jul, None),
    ]
    assert tuples(
        archive_df, "urn", "inspection_id", "from_period", "to_period"
    ) == Counter(
        [(urn, *interval) for urn in (1, 2) for interval in inherited]
        + [(2, "ITSold", jan, None), (None, "ITSc", mar, None)]
    )


def test_archive_is_empty_without_workbooks(spark, tmp_path):
    folder = write_tables(tmp_path, historical_rows=[make_inspection(1, 1, "a")])
    assert release_archive(spark, folder).isEmpty()
