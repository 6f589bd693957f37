"""Test the ID index against an in-memory set and check how many folders each batch reads."""

import random
from collections import Counter
from itertools import pairwise

from gradetrail.sources.keyed import BUCKET_BYTES_SETTING, KeyedTable
from gradetrail.sources.ledger import IdIndex
from gradetrail.sources.store import Draft, Store
from tests.support import create_df, settings, tuples

LEDGER = IdIndex("seen", "id", compact_after=3)


def add(store, ids):
    with store.commit() as txn:
        new_ids_df = LEDGER.add_new(
            txn, create_df(store.spark, "id bigint", [(id_,) for id_ in ids])
        )
    return Counter(id_ for (id_,) in tuples(new_ids_df).elements())


def test_daily_batch_skips_most_index_folders(spark, output_dir, monkeypatch):
    store = Store(spark, output_dir)
    rng = random.Random(0)
    folder_counts = []
    read_folders = Draft.read_folders

    def read_and_count_folders(txn, name, folders):
        folder_counts.append(len(folders))
        return read_folders(txn, name, folders)

    monkeypatch.setattr(Draft, "read_folders", read_and_count_folders)
    delayed_ids = rng.sample(range(60_000), 50)
    seen_ids = set(range(60_000)) - set(delayed_ids)
    with settings(spark, {BUCKET_BYTES_SETTING: "8000"}):
        for part in range(3):
            add(store, sorted(seen_ids)[part::3])
        for day in range(5):
            new_ids = list(range(60_000 + 300 * day, 60_300 + 300 * day))
            late_ids, duplicate_ids = [delayed_ids.pop(), delayed_ids.pop(0)], [
                new_ids[0] - 2,
                *new_ids[-9:],
            ]
            delayed_ids.append(new_ids.pop(7))
            batch = [*new_ids, *late_ids, *duplicate_ids]

            assert add(store, batch) == Counter(set(batch) - seen_ids)

            seen_ids.update(batch)
            assert (
                folder_counts[-1]
                <= 3 + LEDGER.compact_after
                < len(store.snapshot().paths("seen")) / 4
            )

    assert tuples(store.read("seen")) == Counter((id_,) for id_ in seen_ids)
    compacted_ranges = sorted(store.snapshot().notes["seen"]["settled"].values())
    assert all(high < low for (_, high), (low, _) in pairwise(compacted_ranges))
    assert (
        add(store, [-5, 2**63 - 1]) == {-5: 1, 2**63 - 1: 1} and folder_counts[-1] == 0
    )
    assert not add(store, [bound for bounds in compacted_ranges for bound in bounds])


def test_folders_without_range_metadata_are_always_read(spark, output_dir):
    store = Store(spark, output_dir)
    with store.commit() as txn:
        KeyedTable("seen", ("id",)).create(
            txn, create_df(spark, "id bigint", [(1,), (9,)])
        )
    assert [add(store, ids) for ids in ([], [1, 2], [2, 9, 3])] == [{}, {2: 1}, {3: 1}]
