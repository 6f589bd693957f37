"""Test link validation rules and lineage tables on hand-computed cases."""

from gradetrail.jobs.lineage.admission import link_resolution, link_verdicts
from gradetrail.sources.store import Store
from tests.support import link_lines, school, tuples, write_tables


def make_age_details(low_age, high_age, phase="Primary"):
    return {
        "statutory_low_age": low_age,
        "statutory_high_age": high_age,
        "phase_of_education_name": phase,
    }


def named(name):
    return {"establishment_name": name}


# Each case is (expected failed rule or None, predecessor fields, successor fields).
SINGLE_LINKS = [
    (1, {"status": "Open"}, {}),
    (1, {"status": "NA"}, {}),
    (1, {}, {"status": "Proposed to open"}),
    (None, {"status": "Open, but proposed to close"}, {"status": ""}),
    (2, {"close_date": "2-1-2011"}, {"open_date": "1-1-2010"}),
    (None, {"close_date": "1-1-2011"}, {"open_date": "1-1-2010"}),
    (4, {"reason_establishment_closed_code": "01"}, {}),
    (4, {}, {"reason_establishment_opened_code": "1.0"}),
    (
        None,
        {"reason_establishment_opened_code": "1"},
        {"reason_establishment_closed_code": "1"},
    ),
    (8, make_age_details("4", "9"), make_age_details("4", "10", "Secondary")),
    (None, make_age_details("4", "9", "Nursery"), make_age_details("4", "11")),
    (8, make_age_details("7", "11", None), make_age_details("6", "11")),
    (None, make_age_details("7", "11"), make_age_details(None, "11")),
    (9, named("Sunflower School"), named("Oak PRIMARY")),
    (9, named("Oak Middle"), named("Oak (Primary)")),
    (None, named("Middleton School"), named("Oak Primary")),
    (None, named("Oak Infant and Junior"), named("Oak Primary")),
    (None, named("Oak Infant"), named("Oak Primaryé")),
    (None, named("Oak Primary Infants"), named("Oak Primary")),
    (None, named("Oak Infant"), named("First Oak Primary")),
]


def test_each_rule_on_single_link(spark, tmp_path):
    establishments = [
        school(2 * case + offset, **fields)
        for case, (_, *schools) in enumerate(SINGLE_LINKS)
        for offset, fields in enumerate(schools)
    ]
    link_rows = link_lines(
        *((2 * case, 2 * case + 1) for case in range(len(SINGLE_LINKS)))
    )
    folder = write_tables(
        tmp_path, establishments=establishments, establishment_links=link_rows
    )
    results = link_verdicts(spark, folder).orderBy("urn").collect()
    assert [row.failed_rule for row in results] == [rule for rule, *_ in SINGLE_LINKS]


def test_conflict_checks_ignore_links_rejected_by_earlier_rules(
    spark, tmp_path, output_dir
):
    expected = {
        (1, 2, "Successor - Merged"): 3,
        (1, 3): None,
        (4, 5): 5,
        (4, 6): 5,
        (7, 6): None,
        (8, 10): 6,
        (9, 10): 6,
        (11, 11): 7,
        (12, 12): 5,
        (12, 13): 5,
        (14, 99): 1,
    }
    folder = write_tables(
        tmp_path,
        establishments=[school(urn) for urn in range(15)],
        establishment_links=link_lines(*expected),
    )
    results_df = link_verdicts(spark, folder, output_dir)

    store = Store(spark, output_dir)
    assert set(tuples(results_df, "urn", "link_urn", "failed_rule")) == {
        (*link[:2], rule) for link, rule in expected.items()
    }
    assert set(tuples(store.read("admitted_links"))) == {(1, 3), (7, 6)}
    funnel = store.read("link_rule_funnel").orderBy("rule_no").collect()
    assert [step.rows_left for step in funnel] == [10, 10, 9, 9, 5, 3, 2, 2, 2]


def test_falls_back_to_predecessor_links_only_when_successor_is_missing(
    spark, tmp_path
):
    link_rows = link_lines(
        (2, 1, "Predecessor of a silent school"),
        (5, 3, "Predecessor that is overruled"),
        (3, 4),
        (6, None, "Successor left blank"),
        (7, 6, "Predecessor that fills it"),
        (6, 7),
        (8, 9, "successor in lower case"),
    )
    candidates_df = link_resolution(
        spark, write_tables(tmp_path, establishment_links=link_rows)
    )
    assert set(tuples(candidates_df)) == {
        (1, 2, None, "Predecessor of a silent school"),
        (3, 4, "Successor", "Predecessor that is overruled"),
        (6, 7, "Successor left blank", "Predecessor that fills it"),
    }
