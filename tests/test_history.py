"""Test inspection deduplication, attribution and inheritance on hand-computed cases."""

from collections import Counter
from itertools import pairwise

import numpy as np
import pytest
from numpy.polynomial import Polynomial
from gradetrail.jobs.ingest.loads import canonical_inspections, monthly_extract_load
from gradetrail.jobs.publish import legacy
from gradetrail.jobs.publish.attribution import inspected_school
from gradetrail.jobs.publish.legacy_routes import RouteCounts
from tests.support import (
    create_df,
    make_inspection,
    link_lines,
    school,
    sheet,
    tuples,
    write_tables,
)


def test_defaults_fill_missing_columns_but_not_empty_cells(spark, tmp_path):
    folder = write_tables(
        tmp_path,
        column_rules=[
            ("day", "inspection_date"),
            ("out", "publication_date"),
            ("a_new_synonym", "quality_of_education"),
        ],
        workbook_sheets=[
            sheet(1, ["Day"]),
            sheet(2, ["A new synonym", "Out", "Day"]),
            sheet(3, None),
        ],
        monthly_rows=[
            (1, 3, 1, ["2019-01-02"]),
            (2, 3, 1, ["NA", "", "2019-01-02"]),
            (3, 3, 1, ["x"]),
        ],
    )
    loaded_df = monthly_extract_load(spark, folder).selectExpr(
        "sheet_id",
        "string(publication_date)",
        "quality_of_education",
        "is_safeguarding_effective",
    )
    assert set(tuples(loaded_df)) == {
        (1, "2019-01-02", 9, "9"),
        (2, None, None, "9"),
        (3, None, 9, "9"),
    }


def test_deduplication_keeps_most_complete_version_intact(spark, tmp_path):
    rows = [
        make_inspection(1, 1, "a", quality_of_teaching="0", category="not judged"),
        make_inspection(2, 1, "a", quality_of_teaching=None, category="unknown sum"),
        make_inspection(3, 1, "a", quality_of_teaching="4", category="judged"),
        make_inspection(4, 2, "b", "2010-01-01", category="earlier"),
        make_inspection(5, 2, "b", "2010-02-02", category="later"),
        make_inspection(6, 2, "b", "2010-02-02", category="later, listed again"),
        make_inspection(7, None, "c", category="first report"),
        make_inspection(
            8, None, "d", first_published_date="2010-03-03", category="renumbered"
        ),
    ]
    canonical_df = canonical_inspections(
        spark, write_tables(tmp_path, historical_rows=rows)
    )
    assert dict(canonical_df.select("urn", "category").collect()) == {
        1: "judged",
        2: "later",
        None: "renumbered",
    }
    assert canonical_df.count() == 3


def test_inspection_is_attributed_to_earliest_closed_school(spark, tmp_path):
    close_dates = {1: "1-1-2012", 2: "1-1-2011", 3: "1-1-2011", 4: "", 5: ""}
    urns_by_inspection = {
        "first": [4, 1, 2],
        "tied": [1, 2, 3],
        "open": [5, 4],
        "nobody": [None, 4],
    }
    rows = [
        make_inspection(10 * case + position, urn, number, f"2010-01-0{case + 1}")
        for case, (number, urns) in enumerate(urns_by_inspection.items())
        for position, urn in enumerate(urns)
    ]
    establishments = [
        school(urn, close_date=close_date) for urn, close_date in close_dates.items()
    ]
    folder = write_tables(tmp_path, historical_rows=rows, establishments=establishments)
    attributions = set(
        tuples(inspected_school(spark, folder), "inspection_id", "inspection_urn")
    )
    assert attributions == {
        ("ITSfirst", 2),
        ("ITStied", None),
        ("ITSopen", 5),
        ("ITSnobody", None),
    }


def count_routes_by_length(max_hops):
    """Return the copy counts for 0 to `max_hops` hops, using exact integer convolution."""
    levels = [Polynomial(np.array([0, 1], object))]
    while levels[-1].degree() < max_hops:
        levels.append(levels[-1] * sum(levels[1:], levels[0]))
    coefficients = (
        next(p.coef for p in levels if p.degree() >= hops)
        for hops in range(max_hops + 1)
    )
    return [max(1, counts[hops]) for hops, counts in enumerate(coefficients)]


def test_legacy_copy_counts_match_route_counts_from_convolution(spark):
    counts_df = legacy.with_copy_count(
        create_df(spark, "hops int", [(hops,) for hops in range(521)])
    )
    expected = [
        count if count < 2**63 else None for count in count_routes_by_length(520)
    ]
    assert tuples(counts_df) == Counter(enumerate(expected))
    assert expected[1:10] == [1, 1, 1, 1, 2, 2, 2, 1, 11]
    assert (expected[33], expected[128], expected[129]) == (2_078_786, 1, None)


def test_legacy_copies_with_same_date_are_interleaved(spark, tmp_path):
    folder = write_tables(
        tmp_path,
        establishments=list(map(school, range(7))),
        establishment_links=link_lines(*pairwise(range(7))),
        historical_rows=[make_inspection(urn, urn, str(urn)) for urn in (0, 1, 5)],
    )
    export_df = (
        legacy.legacy_parity_export(spark, folder)
        .filter("urn = 6")
        .orderBy("history_order")
    )
    assert [row.inspection_urn for row in export_df.collect()] == [5, 1, 0, 1, 0]


def list_route_lengths(level):
    """Return the length of every route at the given level, in enumeration order."""
    if level == 1:
        return [1]
    suffix_lengths = [
        hops
        for lower_level in range(1, level)
        for hops in list_route_lengths(lower_level)
    ]
    return [
        prefix + suffix
        for prefix in list_route_lengths(level - 1)
        for suffix in suffix_lengths
    ]


def get_entry_order(distances):
    """Return the entry index at each output position, given ascending distances in one level."""
    route_lengths = list_route_lengths((2 * distances[0] - 1).bit_length())
    return [
        index
        for length in route_lengths
        for index, hops in enumerate(distances)
        if hops == length
    ]


@pytest.mark.parametrize(
    "distances", [[3, 4], [5, 5, 7], [9, 12, 12, 16], range(17, 33), [30, 32]]
)
def test_unranking_matches_full_route_enumeration(distances):
    expected = get_entry_order(distances)
    assert (
        RouteCounts().owners(np.array(distances), np.arange(len(expected))).tolist()
        == expected
    )


def test_unranks_large_positions_without_enumerating_earlier_routes():
    route_counts = RouteCounts()
    last_rank = route_counts.copies()[65] + route_counts.copies()[128] - 1
    assert last_rank > 10**13
    assert route_counts.owners(
        np.array([65, 128]), np.array([0, last_rank - 1, last_rank])
    ).tolist() == [0, 0, 1]


def test_copy_order_is_preserved_across_chunks_with_uninspected_chain(
    spark, tmp_path, monkeypatch
):
    inspected_urns = range(14)
    uninspected_urns = range(100, 171)
    folder = write_tables(
        tmp_path,
        establishments=list(map(school, [*inspected_urns, *uninspected_urns])),
        establishment_links=link_lines(
            *pairwise(inspected_urns), *pairwise(uninspected_urns)
        ),
        historical_rows=[make_inspection(urn, urn, str(urn)) for urn in (0, 3, 4)]
        + [make_inspection(9, 2, "2", "2005-01-01")],
    )
    monkeypatch.setattr(legacy, "_COPIES_PER_SHARE", 7)
    export_df = legacy.legacy_parity_export(spark, folder).filter("urn = 13")
    expected = [(4, 3, 0)[index] for index in get_entry_order([9, 10, 13])] + [2] * len(
        get_entry_order([11])
    )
    assert tuples(export_df, "history_order", "inspection_urn") == Counter(
        enumerate(expected, start=1)
    )


def test_exports_all_copies_for_long_chain(spark, tmp_path):
    urns = range(34)
    folder = write_tables(
        tmp_path,
        establishments=list(map(school, urns)),
        establishment_links=link_lines(*pairwise(urns)),
        historical_rows=[make_inspection(1, urns[0], "a")],
    )
    expected = dict(enumerate(count_routes_by_length(33)))
    export_counts_df = legacy.legacy_parity_export(spark, folder).groupBy("urn").count()
    assert dict(export_counts_df.collect()) == expected
    diff_df = legacy.legacy_migration_diff(spark, folder).select("urn", "legacy_rows")
    assert dict(diff_df.collect()) == {
        urn: count for urn, count in expected.items() if count > 1
    }


def test_legacy_export_preserves_known_quirks(spark, tmp_path):
    folder = write_tables(
        tmp_path,
        establishments=[school(urn, close_date=f"1-1-201{urn}") for urn in range(6)],
        establishment_links=link_lines(*pairwise(range(6))),
        historical_rows=[
            make_inspection(1, 0, "old", grade=None),
            make_inspection(2, 5, "old", grade="3"),
            make_inspection(3, 20, " "),
            make_inspection(4, 21, "tie", "2010-01-01", grade="1"),
            make_inspection(5, 21, "tie", "2010-02-02", grade="4"),
            make_inspection(6, 22, "same"),
        ],
    )
    export_df = legacy.legacy_parity_export(spark, folder)
    columns = ("urn", "inspection_id", "overall_effectiveness", "history_order")
    assert tuples(export_df, *columns) == Counter(
        [(0, "ITSold", None, 2), *((urn, "ITSold", None, 1) for urn in range(6))]
        + [(5, "ITSold", None, 2), (5, "ITSold", 3, 3), (5, "ITSold", 3, 4)]
        + [(20, "ITSNA", 2, 1), (21, "ITStie", 1, 1), (22, "ITSsame", 2, 1)]
    )
    assert set(tuples(legacy.legacy_migration_diff(spark, folder))) == {
        (0, "ITSold", "repeated", 2, 1),
        (5, "ITSold", "repeated", 4, 1),
        (20, "ITSNA", "placeholder_id", 1, 0),
        (21, "ITStie", "other_version", 1, 1),
    }
