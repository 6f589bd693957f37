"""Tests that a withdrawal re-ranks only inspections losing their best version (synthetic data)."""

import pytest

from gradetrail.jobs.maintain.withdrawals import VERSIONS, workbook_withdrawal
from gradetrail.operators.sieve import bloom_semi_join
from gradetrail.plans import canonical
from gradetrail.sources.keyed import KeyedTable
from gradetrail.sources.store import Store
from gradetrail.upkeep.history import BEST_VERSIONS
from tests.support import settings, sheet, count_shuffled_rows, tuples, write_tables


@pytest.fixture
def folder(tmp_path):
    """Write inputs for three workbooks that share 50 inspections, with one more in the last two."""
    listings = [
        (sheet_id, urn)
        for sheet_id in (1, 2, 3)
        for urn in range(50 if sheet_id == 1 else 51)
    ]
    return write_tables(
        tmp_path,
        column_rules=[("number", "inspection_id")],
        workbook_sheets=[sheet(sheet_id, ["Number"]) for sheet_id in (1, 2, 3)],
        monthly_rows=[
            (sheet_id, urn + 3, urn, [str(urn)]) for sheet_id, urn in listings
        ],
    )


def test_reranks_only_inspections_that_lose_best_version(
    spark, folder, output_dir, monkeypatch
):
    row_counts = []
    original_rank = canonical.best_per_inspection
    monkeypatch.setattr(
        canonical,
        "best_per_inspection",
        lambda df: row_counts.append(df.count()) or original_rank(df),
    )
    report_df = workbook_withdrawal(spark, folder, output_dir, ("book_2.xlsx",))

    assert tuples(report_df, "outcome", "new_file_name") == {
        ("untouched", "book_1.xlsx"): 50,
        ("confirmed", "book_3.xlsx"): 1,
    }
    assert row_counts == [152, 1]


def test_backfills_missing_best_versions_table(spark, folder, output_dir):
    workbook_withdrawal(spark, folder, output_dir, ("book_1.xlsx",))
    with Store(spark, output_dir).commit() as transaction:
        versions_df = transaction.read(VERSIONS).select("*", "source_order.file_name")
        KeyedTable(VERSIONS, ("urn", "inspection_id", "file_name")).create(
            transaction, versions_df
        )
        del transaction.tables[BEST_VERSIONS.name]

    report_df = workbook_withdrawal(spark, folder, output_dir, ("book_2.xlsx",))
    assert tuples(report_df, "outcome", "new_file_name") == {
        ("confirmed", "book_3.xlsx"): 51
    }


def test_selective_bloom_semi_join_shuffles_few_rows(spark):
    df = spark.range(100_000).selectExpr("nullif(id, 0) AS key")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        matched_df = bloom_semi_join(
            df, df.filter("key IS NULL OR key % 100 = 0"), ["key"]
        )
        assert count_shuffled_rows(matched_df) < 10_000
        assert tuples(matched_df) == {
            (key or None,): 1 for key in range(0, 100_000, 100)
        }
