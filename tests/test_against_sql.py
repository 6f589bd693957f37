"""Check that every job with a reference SQL query returns the same rows as that query."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from gradetrail.catalogue import discover_jobs
from gradetrail.plain_sql import has_query
from tests.support import assert_same_rows, run_reference_sql, records

JOBS = {name: job for name, job in discover_jobs().items() if has_query(name)}


@pytest.fixture(scope="module")
def outcomes(request, spark):
    """Run the selected cases concurrently, since jobs on small tables spend most time waiting."""

    def run_job_and_reference(name, folder):
        return records(JOBS[name](spark, folder)), run_reference_sql(folder, name)

    selected_items = (
        item for item in request.session.items if item.module is request.module
    )
    cases = [item.callspec.params for item in selected_items]
    pool = ThreadPoolExecutor(6)
    yield {
        (case["name"], case["tables"]): pool.submit(
            run_job_and_reference,
            case["name"],
            request.getfixturevalue(f"{case['tables']}_dir"),
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])
@pytest.mark.parametrize("name", JOBS)
def test_job_matches_reference_sql(outcomes, name, tables):
    actual, expected = outcomes[name, tables].result()
    assert expected or tables == "empty"
    assert_same_rows(actual, expected)
