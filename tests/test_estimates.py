"""Check that sketches and samples stay within their stated error bounds."""

import math
from collections import Counter, defaultdict

import pytest

from gradetrail.jobs.audit.inspections import audit_sample
from gradetrail.jobs.audit.publications import (
    approx_distinct_inspections,
    frequent_urns,
)
from gradetrail.jobs.ratings.judgements import LAG_QUANTILES, approx_publication_lag
from tests.support import (
    run_reference_sql,
    read_rows,
    copy_with_reordered_rows,
    sheet,
    tuples,
    write_tables,
)


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_distinct_counts_are_within_five_percent(spark, folder):
    period_by_sheet = {
        sheet["sheet_id"]: sheet["period_end"]
        for sheet in read_rows(folder, "workbook_sheets")
    }
    rows_by_span = defaultdict(list, all=[])
    for row in run_reference_sql(folder, "repaired_rows"):
        period = period_by_sheet[row["sheet_id"]]
        for span in (str(period), str(period.year), "all"):
            rows_by_span[span].append(row)

    estimates = approx_distinct_inspections(spark, folder).collect()

    assert sorted(row.span for row in estimates) == sorted(rows_by_span)
    for span, row_count, *approx_counts in estimates:
        assert row_count == len(rows_by_span[span])
        for estimate, column in zip(
            approx_counts, ("inspection_id", "urn"), strict=True
        ):
            exact_count = len({row[column] for row in rows_by_span[span]} - {None})
            assert abs(estimate - exact_count) <= max(2, 0.05 * exact_count)


def test_lag_quantile_rank_error_is_within_one_percent(spark, folder):
    lags_by_group = defaultdict(list)
    for row in run_reference_sql(folder, "credited_versions"):
        inspected_on = row["inspection_date"]
        published_on = row["publication_date"]
        grade = row["overall_effectiveness"]
        if (
            row["is_own"]
            and grade in (1, 2, 3, 4)
            and inspected_on
            and published_on
            and published_on > inspected_on
        ):
            lags_by_group[inspected_on.year - (inspected_on.month < 9), grade].append(
                (published_on - inspected_on).days
            )

    estimates = approx_publication_lag(spark, folder).collect()

    assert sorted(row[:3] for row in estimates) == sorted(
        (*key, len(group)) for key, group in lags_by_group.items()
    )
    for row in estimates:
        lags = lags_by_group[row.school_year, row.grade]
        for name, quantile in LAG_QUANTILES.items():
            assert row[name] in lags
            assert sum(lag < row[name] for lag in lags) / len(lags) <= quantile + 0.01
            assert sum(lag <= row[name] for lag in lags) / len(lags) >= quantile - 0.01


def test_finds_frequent_urns_when_cardinality_exceeds_sketch_size(spark, tmp_path):
    urn_counts = {1: 15_000, 2: 1_000, 3: 499}
    urns = [
        *Counter(urn_counts).elements(),
        *range(100, 100 + 50_000 - sum(urn_counts.values())),
    ]
    rows = [(1, row_no, urn) for row_no, urn in enumerate([*urns, *[None] * 5_000])]
    duplicate_rows = [row for row in rows if row[2] == 3] * 9
    cover_sheet_rows = [(2, row_no, 4) for row_no in range(9_000)]
    folder = write_tables(
        tmp_path,
        workbook_sheets=[sheet(1, []), sheet(2, [], sheet_name="Cover")],
        monthly_rows=rows + duplicate_rows + cover_sheet_rows,
    )

    heavy_hitters = frequent_urns(spark, folder).orderBy("urn").collect()

    assert [(row.urn, row.period_rows) for row in heavy_hitters] == [
        (1, 50_000),
        (2, 50_000),
    ]
    assert all(
        abs(row.estimated_rows - urn_counts[row.urn]) <= 50 for row in heavy_hitters
    )


def test_sample_takes_five_percent_of_each_stratum(spark, folder):
    stratum_by_key = {
        (row["urn"], row["inspection_id"]): (
            row["inspection_date"] and row["inspection_date"].year,
            row["overall_effectiveness"],
        )
        for row in run_reference_sql(folder, "canonical_inspections")
    }
    stratum_sizes = Counter(stratum_by_key.values())

    sample = audit_sample(spark, folder).collect()

    assert len({row[:2] for row in sample}) == len(sample)
    assert all(stratum_by_key[row[:2]] == row[2:4] for row in sample)
    assert Counter(row[2:] for row in sample) == {
        (*stratum, size): math.ceil(size / 20)
        for stratum, size in stratum_sizes.items()
    }


def test_sample_is_deterministic_and_uniform(spark, sample_dir, tmp_path):
    sample = tuples(audit_sample(spark, sample_dir, one_in=2))
    assert sample == tuples(
        audit_sample(spark, copy_with_reordered_rows(sample_dir, tmp_path), one_in=2)
    )

    urns = sorted(
        row["urn"] or 0
        for row in run_reference_sql(sample_dir, "canonical_inspections")
    )
    below_median_count = sum((urn or 0) < urns[len(urns) // 2] for urn, *_ in sample)
    assert 0.45 < below_median_count / len(sample) < 0.55
