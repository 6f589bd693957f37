"""After naming rules are added, the stored extracts match a full load with all rules applied."""

from collections import Counter

from gradetrail.jobs.maintain.rules import EXTRACT, RULES, naming_rule_reload
from gradetrail.sources.store import Store
from tests.support import (
    assert_same_rows,
    run_reference_sql,
    read_rows,
    records,
    sheet,
    tuples,
    write_tables,
)


def test_rule_reload_matches_full_load_and_is_idempotent(
    spark, awkward_dir, tmp_path, output_dir
):
    new_rules = [("overal_grade", "overall_effectiveness"), ("x1", "inspection_id")]
    rules_dir = write_tables(tmp_path / "added", column_rules=new_rules)
    all_rules = [*read_rows(awkward_dir, RULES), *new_rules]
    extended_dir = write_tables(
        tmp_path / "extended", awkward_dir, column_rules=all_rules
    )
    before, after = (
        run_reference_sql(path, "monthly_extract_load")
        for path in (awkward_dir, extended_dir)
    )
    old_rows = {tuple(row.values()) for row in before}
    changed = Counter(
        row["sheet_id"] for row in after if tuple(row.values()) not in old_rows
    )

    report = naming_rule_reload(spark, awkward_dir, output_dir, rules_dir).collect()

    assert (
        changed
        and Counter({tab.sheet_id: tab.changed_rows for tab in report}) == changed
    )
    snapshot = Store(spark, output_dir).snapshot()
    assert_same_rows(records(EXTRACT.read(snapshot)), after)
    assert_same_rows(records(snapshot.read(RULES)), read_rows(extended_dir, RULES))

    rerun_df = naming_rule_reload(spark, awkward_dir, output_dir, rules_dir)
    assert tuples(rerun_df, "remapped_columns", "changed_rows") == {
        ("", 0): len(report)
    }
    assert Store(spark, output_dir).snapshot().version == snapshot.version


def test_similar_headers_are_fuzzy_matched_to_existing_rules(
    spark, tmp_path, output_dir
):
    input_dir = write_tables(
        tmp_path,
        column_rules=[
            ("number", "inspection_id"),
            ("education", "quality_of_education"),
            ("remarks", None),
        ],
        workbook_sheets=[
            sheet(1, ["Numbr", "Educaton", "Something else"]),
            sheet(2, ["Number", "Numbr", "Remark"]),
            sheet(3, ["Numbr", "Number"]),
            sheet(4, ["Educaton"]),
            sheet(5, ["Number", "Num"]),
        ],
        monthly_rows=[
            *[(1, 3, 1, ["a", "9"])] * 2,
            (1, 4, 1, [None, "9"]),
            (1, 5, 1, [None, None]),
            *((n, 3, 1, ["first", "second"]) for n in (2, 3, 5)),
        ],
    )

    # Tab 1: row 3 gains an ID, row 4's 9 equals the old default, and row 5's default 9 becomes null.
    assert tuples(naming_rule_reload(spark, input_dir, output_dir)) == Counter(
        [
            (1, "book_1.xlsx", "inspection_id,quality_of_education", 1, 3, 2, 1),
            (2, "book_2.xlsx", "", 0, 1, 0, 0),
            (3, "book_3.xlsx", "inspection_id", 0, 1, 1, 0),
            (4, "book_4.xlsx", "quality_of_education", 0, 0, 0, 0),
        ]
    )
    _, delta_path = Store(spark, output_dir).snapshot().paths(EXTRACT.name)
    assert set(tuples(spark.read.parquet(delta_path), *EXTRACT.keys)) == {
        (1, 3),
        (1, 5),
        (3, 3),
    }
