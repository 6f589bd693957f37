"""Test the Jaccard similarity join against a brute-force comparison of all pairs."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from gradetrail.llm import token_groups
from gradetrail.llm.token_groups import drop_near_duplicates, jaccard_join
from tests.llm.corpus import (
    documents,
    apply_random_edits,
    find_connected_components,
    generate_sentence,
)
from tests.support import get_executed_plan, settings, tuples


def get_shingles(text, width):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[n : n + width])
        for n in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force_groups(rows, width, percent):
    ids = [row[0] for row in rows]
    shingle_sets = [get_shingles(row[1], width) for row in rows]
    pairs = [
        (i, j)
        for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2)
        if left and 100 * len(left & right) >= percent * len(left | right)
    ]
    return Counter(
        (doc_id, len(shingles), component_id, n_links)
        for doc_id, shingles, (n_links, component_id) in zip(
            ids, shingle_sets, find_connected_components(ids, pairs), strict=True
        )
    )


def make_numbered_words(start, stop):
    return " ".join(f"w{n}" for n in range(start, stop))


@pytest.mark.parametrize(("width", "percent"), [(5, 80), (2, 50)])
def test_links_and_components_match_brute_force(spark, width, percent):
    rng = random.Random(width)
    boilerplate = generate_sentence(rng, 25)
    frequent_text = generate_sentence(rng, 120)
    long_text = generate_sentence(rng, 3000)
    originals = [generate_sentence(rng, rng.randint(1, 150)) for _ in range(80)]
    texts = originals + [
        apply_random_edits(rng, text, rng.randint(0, 3)) for text in originals * 2
    ]
    texts += [
        apply_random_edits(rng, frequent_text, rng.randint(0, 4)) for _ in range(150)
    ]
    texts += [
        f"{boilerplate}\n{generate_sentence(rng, rng.randint(1, 12))}"
        for _ in range(60)
    ]
    texts += [make_numbered_words(start, start + 60) for start in range(0, 200, 5)]
    texts += [
        long_text,
        apply_random_edits(rng, long_text, 50),
        None,
        "",
        " \n",
        "A b",
        " a\x0bB ",
        "É b",
        "é b",
        "a",
    ]
    rows = [
        *enumerate(rng.sample(texts, len(texts))),
        (None, frequent_text),
        (None, "alone"),
    ]
    rows += [rows[0], (1, "Another text under an id that is taken.")]

    joined_df = jaccard_join(documents(spark, rows), width, percent, group_size=16)

    assert tuples(joined_df) == brute_force_groups(rows, width, percent)


def test_large_near_duplicate_cluster_is_counted_without_pairwise_comparison(
    spark, monkeypatch
):
    rng = random.Random(0)
    query_counts = []
    original_queries = token_groups._queries
    original = make_numbered_words(0, 120)
    near_duplicates = [apply_random_edits(rng, original, 1) for _ in range(600)]
    distant_variants = [
        apply_random_edits(rng, original, edits) for edits in (2, 2, 3, 3, 4)
    ]
    rows = list(
        enumerate([original, *near_duplicates, *near_duplicates[:9], *distant_variants])
    )

    def queries_spy(*args):
        blocks_df = original_queries(*args)
        query_counts.append(blocks_df.selectExpr("sum(size(queries))").first()[0])
        return blocks_df

    monkeypatch.setattr(token_groups, "_queries", queries_spy)
    joined_df = jaccard_join(documents(spark, rows), group_size=16)

    assert tuples(joined_df) == brute_force_groups(rows, 5, 80)
    assert 0 < query_counts[0] < len(rows) / 2


def test_documents_sharing_only_a_template_are_pruned_before_bound_check(
    spark, monkeypatch
):
    template = make_numbered_words(0, 170)
    block_counts = []
    original_queries = token_groups._queries
    rows = [
        (n, f"{template} {make_numbered_words(30 * n + 200, 30 * n + 230)}")
        for n in range(2000)
    ]

    def queries_spy(*args):
        block_counts.append((blocks_df := original_queries(*args)).count())
        return blocks_df

    monkeypatch.setattr(token_groups, "_queries", queries_spy)
    assert tuples(jaccard_join(documents(spark, rows)), "n_links") == {(0,): 2000}
    assert block_counts == [0]


@pytest.mark.parametrize(("member_size", "opens"), [(177, True), (178, False)])
def test_group_is_searched_only_if_smallest_member_could_match(member_size, opens):
    template = np.arange(166)
    members = pa.array([{"n_shingles": member_size, "tokens": template}])
    group = token_groups._TokenGroup(template, members, percent=80)
    assert len(group.matches(template, 196)) == opens == ("_holders" in vars(group))


@pytest.mark.parametrize(("size", "n_links"), [(18, 17), (17, 0)])
def test_link_counts_at_and_below_clique_threshold(spark, size, n_links):
    # Each text replaces a different word, so pairwise Jaccard is (size - 2) / (size + 2).
    texts = (
        f"{make_numbered_words(0, n)} own{n} {make_numbered_words(n + 1, size)}"
        for n in range(size)
    )
    joined_df = jaccard_join(documents(spark, enumerate(texts)), width=1, group_size=4)
    assert tuples(joined_df, "n_links") == {(n_links,): size}


def test_deduplication_keeps_one_row_per_group_with_inclusive_threshold(spark):
    long_text = make_numbered_words(1000, 300_000)
    expected_rows = [
        (1, make_numbered_words(0, 14)),
        (3, make_numbered_words(100, 114)),
        (4, make_numbered_words(100, 111)),
        (5, None),
    ]
    expected_rows += [(6, None), (7, long_text)]
    duplicate_rows = [
        (2, make_numbered_words(0, 12)),
        (8, f"{long_text} and more"),
        expected_rows[0],
        (None, expected_rows[1][1]),
    ]
    deduplicated_df = drop_near_duplicates(
        documents(spark, expected_rows + duplicate_rows)
    )
    assert tuples(deduplicated_df) == tuples(documents(spark, expected_rows))


def test_deduplication_shuffles_rows_once_and_breaks_ties_by_other_columns(spark):
    rows = [(1, "a", source) for source in "xyz"] + [
        (2, "b", source) for source in "zyx"
    ]
    deduplicated_df = drop_near_duplicates(documents(spark, rows))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert (
            get_executed_plan(deduplicated_df).count("Exchange hashpartitioning(key")
            == 2
        )
    assert tuples(deduplicated_df, "source") == {("x",): 2}


def test_empty_input_returns_no_rows(spark):
    assert jaccard_join(documents(spark, [])).isEmpty()
