"""Merge-on-read tables that support upserts by key without a full rewrite for every batch."""

import math
from collections import Counter
from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc, lit, pmod, struct, xxhash64

from gradetrail.operators.changes import diff_tables
from gradetrail.operators.checks import strict_union
from gradetrail.operators.joins import semi_join, estimate_size_in_bytes
from gradetrail.operators.ranking import first_per_group
from gradetrail.operators.sieve import bloom_anti_join
from gradetrail.sources.scratch import materialize
from gradetrail.sources.store import Draft, Snapshot

BUCKET_BYTES_SETTING = "spark.gradetrail.store.bucketBytes"
_DEFAULT_BUCKET_BYTES = 128 << 20

_SERIAL = "_serial"
_DELETED = "_deleted"
_INCOMING = "_arriving"
_BUCKET = "key_bucket"


def get_bucket_count(snapshot: Snapshot, size_bytes: int) -> int:
    """Return the number of buckets needed for `size_bytes` at the configured bucket size."""
    bucket_bytes = int(
        snapshot.spark.conf.get(BUCKET_BYTES_SETTING, str(_DEFAULT_BUCKET_BYTES))
    )
    return max(1, math.ceil(size_bytes / bucket_bytes))


@dataclass(frozen=True)
class KeyedTable:
    """A table with one row per key, stored as base rows plus a change log.

    Rows are hash-bucketed by their first key column, and the table is rebucketed whenever it has
    doubled in size. A batch reads only the buckets for its keys and writes only the changed rows.
    A bucket's changes are compacted after `compact_after` batches. Until then, full table scans
    merge them on read, shuffling few rows besides the changed ones.

    Set `rows_stay` for cheaper reads if the table is insert-only (written only by `add_new`).
    """

    name: str
    keys: tuple[str, ...]
    compact_after: int = 16
    rows_stay: bool = False

    def create(self, txn: Draft, df: DataFrame) -> DataFrame:
        """Create or overwrite the table with `df`, and return the rows read back from storage."""
        self._start(txn, df, buckets=1)
        self._append(txn, df)
        self._grow(txn)
        return self.read(txn)

    def ensure(self, txn: Draft, template_df: DataFrame) -> None:
        """Create an empty table with the schema of `template_df` if the table does not exist."""
        if self.name not in txn:
            self._start(txn, template_df, buckets=1)

    def read(self, snapshot: Snapshot, among: DataFrame | None = None) -> DataFrame:
        """Return the current rows, optionally semi-joined to `among` on the key columns it has."""
        if among is None:
            return self._merged(snapshot)
        return self._current(
            snapshot, semi_join(self._near(snapshot, among), among, among.columns)
        )

    def upsert(
        self, txn: Draft, df: DataFrame, deleting: DataFrame | None = None
    ) -> DataFrame:
        """Upsert the rows in `df` and delete the keys in `deleting`; return both as written."""
        self.ensure(txn, df)
        if deleting is not None:
            df = df.withColumn(_DELETED, lit(False)).unionByName(
                deleting.select(*self.keys, lit(True).alias(_DELETED)),
                allowMissingColumns=True,
            )
        folder_counts = Counter(txn.partitions(self.name))
        if buckets_to_compact := {
            bucket
            for bucket, count in folder_counts.items()
            if count > self.compact_after
        }:
            self._compact(txn, buckets_to_compact)
        written_df = self._append(txn, df)
        self._grow(txn)
        return written_df.drop(_SERIAL, _DELETED)

    def add_new(self, txn: Draft, df: DataFrame) -> DataFrame:
        """Insert one row per new key and return the inserted rows. Scans `df` three times."""
        self.ensure(txn, df)
        key = struct(*self.keys).alias("_key")
        incoming_df = df.dropDuplicates(list(self.keys)).select("*", key)
        stored_keys_df = self._current(txn, self._near(txn, df)).select(key)
        matched_keys_df = stored_keys_df.join(df.select(key), "_key", "left_semi")
        return self.upsert(
            txn, incoming_df.join(matched_keys_df, "_key", "left_anti").drop("_key")
        )

    def keep_best(self, txn: Draft, df: DataFrame, order_by: list) -> DataFrame:
        """Upsert and return each key's top row by `order_by`, if new or outranking the stored row."""
        df = first_per_group(df, self.keys, order_by)
        if self.name not in txn or not txn.paths(self.name):
            return self.upsert(txn, df)
        df = materialize(df)
        stored_df = self.read(txn, among=df.select(*self.keys)).withColumn(
            _INCOMING, lit(False)
        )
        candidates_df = stored_df.unionByName(df.withColumn(_INCOMING, lit(True)))
        best_df = first_per_group(candidates_df, self.keys, [*order_by, _INCOMING])
        return self.upsert(txn, best_df.filter(_INCOMING).drop(_INCOMING))

    def replace(self, txn: Draft, old_df: DataFrame, new_df: DataFrame) -> DataFrame:
        """Replace the stored `old_df` with `new_df`, including deletes; return the changed keys."""
        return self.apply(txn, diff_tables(old_df, new_df, self.keys))

    def apply(self, txn: Draft, changes: DataFrame) -> DataFrame:
        """Apply the output of `diff_tables` and return the changed keys."""
        updates_df = changes.select(
            *self.keys, "new.*", col("new").isNull().alias(_DELETED)
        )
        return self.upsert(txn, updates_df).select(*self.keys)

    def _layout(self, snapshot: Snapshot) -> dict[str, int]:
        default_layout = {
            "buckets": 1,
            "bytes": 0,
            "writes": len(snapshot.paths(self.name)),
        }
        return snapshot.notes.setdefault(self.name, default_layout)

    def _bucket(self, snapshot: Snapshot) -> Column:
        first_key = col(self.keys[0]).cast("string")
        return pmod(xxhash64(first_key), lit(self._layout(snapshot)["buckets"]))

    def _near(self, snapshot: Snapshot, df: DataFrame) -> DataFrame:
        """Read the change log, pruned to the buckets that can contain the keys in `df`."""
        if self._layout(snapshot)["buckets"] == 1 or self.keys[0] not in df.columns:
            return snapshot.read(self.name)
        bucket_rows = df.select(self._bucket(snapshot)).distinct().collect()
        return snapshot.read(self.name, {bucket for (bucket,) in bucket_rows})

    def _current(self, snapshot: Snapshot, changes: DataFrame) -> DataFrame:
        if self._layout(snapshot)["writes"] > 1 and not self.rows_stay:
            changes = first_per_group(changes, self.keys, [desc(_SERIAL)])
        return _changes_to_rows(changes)

    def _merged(self, snapshot: Snapshot) -> DataFrame:
        """Return all current rows. A bucket's base folder has unique keys, so it is not ranked."""
        folders = snapshot.folders(self.name)
        base_folders = dict(
            zip(snapshot.partitions(self.name)[::-1], folders[::-1], strict=True)
        )
        change_folders = sorted(set(folders) - set(base_folders.values()))
        if self.rows_stay or not change_folders:
            return _changes_to_rows(snapshot.read(self.name))
        base_df, changes = (
            snapshot.read_folders(self.name, group)
            for group in (base_folders.values(), change_folders)
        )
        unchanged_df = bloom_anti_join(_changes_to_rows(base_df), changes, self.keys)
        return strict_union(unchanged_df, self._current(snapshot, changes))

    def _start(self, txn: Draft, template_df: DataFrame, buckets: int) -> None:
        txn.declare(self.name, _rows_to_changes(template_df, 0).schema)
        txn.notes[self.name] = {"buckets": buckets, "bytes": 0, "writes": 0}

    def _append(self, txn: Draft, df: DataFrame) -> DataFrame:
        layout = self._layout(txn)
        changes = _rows_to_changes(df, layout["writes"])
        if layout["buckets"] == 1:
            written_df = txn.append(self.name, changes)
        else:
            bucketed_df = changes.withColumn(_BUCKET, self._bucket(txn))
            written_df = txn.append_partitions(self.name, bucketed_df, _BUCKET)
        layout["writes"] += 1
        layout["bytes"] += estimate_size_in_bytes(written_df)
        return written_df

    def _compact(self, txn: Draft, buckets: Collection[int | None]) -> None:
        changes = txn.read(self.name, buckets)
        txn.drop_partitions(self.name, buckets)
        self._layout(txn)["bytes"] -= estimate_size_in_bytes(changes)
        self._append(txn, self._current(txn, changes))

    def _grow(self, txn: Draft) -> None:
        layout = self._layout(txn)
        target_buckets = get_bucket_count(txn, layout["bytes"])
        if target_buckets > 2 * layout["buckets"]:
            current_df = self.read(txn)
            self._start(txn, current_df, target_buckets)
            self._append(txn, current_df)


def _changes_to_rows(changes: DataFrame) -> DataFrame:
    return changes.filter(~col(_DELETED)).drop(_SERIAL, _DELETED)


def _rows_to_changes(df: DataFrame, sequence_no: int) -> DataFrame:
    is_deleted = col(_DELETED) if _DELETED in df.columns else lit(False)
    return df.withColumns({_DELETED: is_deleted, _SERIAL: lit(sequence_no)})
