"""Compare the generic operators with naive implementations on data with a skewed key."""

import random
from collections import Counter
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import first, isnotnull, last

from gradetrail.errors import DataCheckError, SchemaError
from gradetrail.operators import similarity
from gradetrail.operators.asof import as_of_join
from gradetrail.operators.batches import split_by_time
from gradetrail.operators.changes import diff_tables
from gradetrail.operators.checks import require_unique, strict_union
from gradetrail.operators.joins import lookup_join, salted_join, salted_lookup
from gradetrail.operators.ordered import OrderedGroups
from tests.support import get_executed_plan, create_df, settings, tuples

KEYS = [1, 1, 1, 1, 2, 3, None, None]


def test_ordered_groups_match_window_functions_and_split_skewed_group(spark):
    rng = random.Random(0)
    rows = [
        (rng.choice(KEYS), n, n if rng.random() < 0.01 else None) for n in range(2000)
    ]
    df = create_df(spark, "key int, place int, value int", [*rows, (1, None, -1)])
    window = Window.partitionBy("key").orderBy("place")
    expected = df.select(
        "*",
        last("value", True).over(window.rowsBetween(Window.unboundedPreceding, -1)),
        first("value", True).over(window.rowsBetween(1, Window.unboundedFollowing)),
        F.count("value").over(window),
    )

    many_partitions_conf = {
        "spark.sql.shuffle.partitions": "20",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, many_partitions_conf):
        groups = OrderedGroups.of(df, ["key"], ["place"])
    actual = (
        groups.with_previous(before="value")
        .with_next(after="value")
        .numbered("values_so_far", counted=isnotnull("value"))
    )

    assert tuples(actual.rows) == tuples(expected)
    assert max(tuples(groups.sliced, "_slice").values()) < 200


def test_as_of_join_returns_latest_state_on_or_before_date(spark):
    rng = random.Random(1)
    days = [date(2020, 1, 1) + timedelta(n) for n in range(30)] + [None]
    states = {
        (rng.choice(KEYS), rng.choice(days[5:])): rng.choice([1, 2, None])
        for _ in range(40)
    }
    queries = [(rng.choice([*KEYS, 4]), rng.choice(days)) for _ in range(300)]

    def get_state_as_of(key, day):
        start_dates = [
            since for state_key, since in states if key and state_key == key and since
        ]
        eligible = [since for since in start_dates if day and since <= day]
        return (max(eligible), states[key, max(eligible)]) if eligible else (None, None)

    joined_df = as_of_join(
        create_df(spark, "key int, day date", queries),
        create_df(
            spark, "key int, since date, grade int", [(*k, states[k]) for k in states]
        ),
        "key",
        "day",
        since="since",
    )
    assert tuples(joined_df) == Counter(
        (*query, *get_state_as_of(*query)) for query in queries
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_lookup_matches_unsalted_with_mixed_key_types(spark, how):
    key_expr = "int(array(1, 2, NULL, id)[id % 4]) AS key"
    df = spark.range(120_000).selectExpr(key_expr, "id % 7 AS value")
    lookup_df = create_df(
        spark, "key bigint, name string", [(1, "a"), (1, "b"), (None, "c"), (7, "d")]
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        salted_df = salted_lookup(df, lookup_df, ["key"], how, spread_by=["value"])
    assert "_salt" in get_executed_plan(salted_df)
    assert tuples(salted_df) == tuples(lookup_join(df, lookup_df, ["key"], how))


def test_salted_join_matches_unsalted_join(spark):
    rng = random.Random(2)
    left = create_df(
        spark, "key int, a int", [(rng.choice(KEYS), n % 90) for n in range(100)]
    )
    right = create_df(
        spark, "key int, b int", [(rng.choice([*KEYS, 5]), n % 50) for n in range(60)]
    )
    assert tuples(salted_join(left, right, ["key"], "a")) == tuples(
        left.join(right, "key")
    )


@pytest.mark.parametrize("threshold", [0.3, 0.5, 0.8])
def test_prefix_filtering_finds_all_similar_pairs(spark, threshold):
    rng = random.Random(3)
    left, right = (
        [
            (n, rng.choice([1, 1, 2]), rng.sample("abcdefghijkl", rng.randrange(11)))
            for n in ids
        ]
        for ids in (range(80), range(80, 200))
    )
    expected = Counter(
        (a, b, len({*x} & {*y}) / len({*x, *y}))
        for a, block, x in left
        for b, other_block, y in right
        if block == other_block and x and len({*x} & {*y}) / len({*x, *y}) >= threshold
    )
    schema = "id int, block int, tokens array<string>"
    dfs = create_df(spark, schema, [*left, (900, 1, None)]), create_df(
        spark, schema, right
    )
    assert (
        expected and tuples(similarity.find_similar_pairs(*dfs, threshold)) == expected
    )


def test_nearest_word_is_found_across_pages(spark, monkeypatch):
    monkeypatch.setattr(similarity, "_WORDS_PER_PAGE", 2)
    words = ["grade", "grace", "urn", "Urn", "category", "date", "rate"]
    nearest_df = similarity.nearest_by_edit_distance(
        create_df(spark, "text string", [("grate",), ("xrn",), ("catgory",)]),
        "text",
        create_df(
            spark, "size int, word string", [(len(word), word) for word in words]
        ),
        "word",
    )
    assert set(tuples(nearest_df, "text", "word", "distance", "size")) == {
        ("grate", "grace", 1, 5),
        ("xrn", "Urn", 1, 3),
        ("catgory", "category", 1, 8),
    }


def test_diff_tables_treats_nulls_as_equal(spark):
    old_df = create_df(
        spark, "key int, value int", [(None, 1), (1, None), (2, None), (3, None)]
    )
    new_df = create_df(
        spark, "key int, value int", [(None, 1), (1, None), (2, 5), (4, None)]
    )
    changes = dict(
        diff_tables(old_df, new_df, ["key"]).select("key", "change").collect()
    )
    assert changes == {2: "changed", 3: "removed", 4: "added"}


@pytest.mark.parametrize("count", [1, 3, 5])
def test_batches_contain_every_row_once_in_time_order(spark, count):
    rows = [(n, datetime(2021, 3, 14, 2, 30, 0, n // 3)) for n in range(30)]
    df = create_df(spark, "n int, at timestamp_ntz", rows)
    with settings(spark, {"spark.sql.session.timeZone": "America/Los_Angeles"}):
        batches = [
            sorted(tuples(batch).elements()) for batch in split_by_time(df, "at", count)
        ]
    assert len(batches) == count and all(batches)
    assert [row for batch in batches for row in batch] == rows


def test_strict_union_rejects_mismatched_types(spark):
    with pytest.raises(SchemaError, match="grade"):
        strict_union(
            create_df(spark, "grade int", []), create_df(spark, "grade string", [])
        )


def test_require_unique_rejects_duplicate_null_keys(spark):
    with pytest.raises(DataCheckError, match="not unique"):
        require_unique(create_df(spark, "urn int", [(None,), (None,), (1,)]), ["urn"])
