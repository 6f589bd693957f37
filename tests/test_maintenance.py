"""Incremental updates match a full rebuild regardless of batching, interruptions or reruns."""

from datetime import date
from pathlib import Path

import pytest

from gradetrail.jobs.maintain.inspections import inspection_upsert
from gradetrail.jobs.maintain.register import register_upsert, require_no_overlap
from gradetrail.jobs.maintain.releases import history_year_store
from gradetrail.sources.keyed import BUCKET_BYTES_SETTING
from gradetrail.sources.store import Draft, Store
from gradetrail.upkeep.lineage import CURRENT_URNS
from tests.support import (
    assert_same_rows,
    run_reference_sql,
    create_df,
    make_inspection,
    records,
    settings,
    sheet,
    stopping_at_commit,
    tuples,
    write_tables,
)


@pytest.mark.parametrize("job", [inspection_upsert, register_upsert])
def test_interrupted_upsert_resumes_with_different_batch_count(
    spark, awkward_dir, output_dir, job
):
    with stopping_at_commit(3), pytest.raises(InterruptedError):
        job(spark, awkward_dir, output_dir, batches=4)
    assert Store(spark, output_dir).snapshot().version == 2

    expected = run_reference_sql(awkward_dir, job.__name__)
    assert_same_rows(records(job(spark, awkward_dir, output_dir, batches=2)), expected)
    assert_same_rows(records(job(spark, awkward_dir, output_dir, batches=1)), expected)


def test_merging_one_sheet_reads_only_its_bucket(
    spark, tmp_path, output_dir, monkeypatch
):
    tables = {
        "column_rules": [("id", "inspection_id")],
        "historical_rows": [
            make_inspection(urn, urn, str(urn)) for urn in range(30_000)
        ],
    }
    with settings(spark, {BUCKET_BYTES_SETTING: "50000"}):
        inspection_upsert(
            spark, write_tables(tmp_path / "first", **tables), output_dir, batches=1
        )
    buckets = Store(spark, output_dir).snapshot().paths("inspections")
    loaded_paths, original_load = [], Draft._load

    def spy_load(txn, name, paths):
        loaded_paths.extend(paths)
        return original_load(txn, name, paths)

    monkeypatch.setattr(Draft, "_load", spy_load)
    tables |= {
        "workbook_sheets": [sheet(1, ["Id"])],
        "monthly_rows": [(1, 3, 7, ["7"])],
    }
    merged_df = inspection_upsert(
        spark, write_tables(tmp_path / "next", **tables), output_dir, 1
    )

    assert len(buckets) > 4 and len(set(loaded_paths) & set(buckets)) == 1
    assert tuples(merged_df.filter("urn = 7"), "times_listed") == {(1,): 1}
    assert merged_df.count() == 30_000


def test_open_ended_version_overlaps_next_version(spark):
    schema = "urn int, version_no int, valid_from timestamp_ntz, valid_to timestamp_ntz"
    with pytest.raises(ValueError, match="overlap"):
        require_no_overlap(create_df(spark, schema, [(1, 1), (1, 2)]))


def test_refresh_drops_empty_partitions_and_skips_unchanged_ones(
    spark, tmp_path, output_dir
):
    input_dir = write_tables(
        tmp_path,
        column_rules=[("id", "inspection_id"), ("day", "inspection_date")],
        workbook_sheets=[
            sheet(1, ["Id", "Day"], period_end=date(2018, 1, 31)),
            sheet(2, ["Id", "Day"], period_end=date(2019, 1, 31)),
        ],
        monthly_rows=[
            (1, 3, 1, ["moved", "2016-01-01"]),
            (2, 3, 1, ["moved", "2017-01-01"]),
        ],
        historical_rows=[
            make_inspection(1, 1, "kept"),
            make_inspection(2, None, "undated", None),
        ],
    )
    store = Store(spark, output_dir)

    def list_partition_files():
        dirs = map(Path, store.snapshot().paths("history_by_year"))
        return {
            d.name: {(file, file.stat().st_mtime_ns) for file in d.iterdir()}
            for d in dirs
        }

    with stopping_at_commit(2), pytest.raises(InterruptedError):
        history_year_store(spark, input_dir, output_dir)
    before = list_partition_files()

    assert set(tuples(history_year_store(spark, input_dir, output_dir))) == {
        (None, 1, 0, False),
        (2010, 1, 1, False),
        (2016, 0, 0, True),
        (2017, 1, 1, True),
    }
    after = list_partition_files()
    assert before.pop("publication_year=2016") and after.pop("publication_year=2017")
    assert before == after

    year_df = store.snapshot().read("history_by_year", [2010])
    assert {Path(file).parent.name for file in year_df.inputFiles()} == {
        "publication_year=2010"
    }
    assert tuples(year_df, "inspection_id") == {("ITSkept",): 1}
