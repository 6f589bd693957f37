"""The Bloom filter anti join is exact, and table reads avoid shuffling unchanged rows."""

import random
from collections import Counter

import pytest

from gradetrail.operators import sieve
from gradetrail.sources.keyed import BUCKET_BYTES_SETTING, KeyedTable
from gradetrail.sources.store import Store
from tests.support import create_df, settings, count_shuffled_rows, tuples

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.mark.parametrize(
    "most_words", [1 << 21, 1], ids=["roomy filter", "saturated filter"]
)
@pytest.mark.parametrize("removed", [0, 300])
def test_bloom_anti_join_removes_exactly_the_matching_keys(
    spark, monkeypatch, most_words, removed
):
    rng = random.Random(removed)
    keys = [
        (number, name) for number in [None, *range(400)] for name in (None, "", "a")
    ]
    rows = [(*rng.choice(keys), value % 7) for value in range(3000)]
    excluded_keys = (keys[:4] + rng.choices(keys, k=removed))[:removed]
    monkeypatch.setattr(sieve, "_MOST_WORDS", most_words)

    with settings(spark, NO_BROADCAST_CONF):
        df = create_df(spark, "number bigint, name string, value int", rows)
        excluded_df = create_df(spark, "number int, name string", excluded_keys)
        actual = tuples(sieve.bloom_anti_join(df, excluded_df, ["number", "name"]))

    assert actual == Counter(row for row in rows if row[:2] not in excluded_keys)


@pytest.mark.parametrize(
    "setting", [{}, NO_BROADCAST_CONF], ids=["broadcast", "filter"]
)
def test_full_table_read_shuffles_few_unchanged_rows(spark, output_dir, setting):
    store = Store(spark, output_dir)
    table = KeyedTable("table", ("key",))
    df = spark.range(20_000).selectExpr("id AS key", "md5(string(id)) AS value")
    with settings(spark, {BUCKET_BYTES_SETTING: "100000"}), store.commit() as txn:
        table.create(txn, df)
        for value, delete_condition in (
            ("first", "key >= 19950"),
            ("second", "key = 100"),
        ):
            updates_df = df.filter(f"key <= 100 AND NOT {delete_condition}")
            updates_df = updates_df.selectExpr("key", f"'{value}' AS value")
            table.upsert(txn, updates_df, deleting=df.filter(delete_condition))
    expected = dict(df.filter("key < 19950 AND key != 100").collect())

    with settings(spark, setting):
        result_df = table.read(store.snapshot())
        assert tuples(result_df) == Counter(
            (expected | dict.fromkeys(range(100), "second")).items()
        )
        assert 0 < count_shuffled_rows(result_df) < 2000
