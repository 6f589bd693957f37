"""A persistent index of previously seen ids, with min/max pruning to limit each batch's reads."""

import json
from bisect import bisect_left
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    from_json,
    get,
    lit,
    percentile_approx,
    when,
)

from gradetrail.operators.joins import estimate_size_in_bytes
from gradetrail.sources.keyed import get_bucket_count
from gradetrail.sources.scratch import materialize
from gradetrail.sources.store import Draft, Snapshot

_ID_RANGE = "id_range"
_FULL_ID_RANGE = (-(2**63), 2**63 - 1)


def _count_boundaries_below(boundaries: list[int], value: Column) -> Column:
    """Count the sorted boundaries that are less than `value`, using binary search."""
    boundary_array = from_json(lit(json.dumps(boundaries)), "array<bigint>")
    strides = lit(
        [1 << power for power in reversed(range(len(boundaries).bit_length()))]
    )

    def advance(count: Column, stride: Column) -> Column:
        return when(
            get(boundary_array, count + stride - 1) < value, count + stride
        ).otherwise(count)

    return aggregate(strides, lit(0), advance)


@dataclass(frozen=True)
class IdIndex:
    """An index of the values of `key`, a non-null integer column that mostly increases over time.

    The manifest records each folder's min and max id, and a batch reads only the folders whose
    range contains one of its ids. Each batch adds a folder, and a single late-arriving id can make
    its range wide. After `compact_after` batches, the recent folders and those whose ranges contain
    their ids are therefore compacted into non-overlapping ranges. An id then matches at most one
    compacted folder plus the recent ones, regardless of the age of the index.
    """

    name: str
    key: str
    compact_after: int = 16

    def add_new(self, txn: Draft, df: DataFrame) -> DataFrame:
        """Add unseen ids to the index and return one row for each. Scans `df` three times."""
        ids_df = df.select(self.key)
        if self.name not in txn:
            txn.declare(self.name, ids_df.schema)
        if (
            len(txn.folders(self.name)) - len(self._noted(txn)["settled"])
            >= self.compact_after
        ):
            self._compact(txn)
        stored_ids_df = self._read(txn, self._holding(self._ranges(txn), ids_df))
        matched_ids_df = stored_ids_df.join(ids_df.distinct(), self.key, "left_semi")
        new_df = materialize(
            df.dropDuplicates([self.key]).join(matched_ids_df, self.key, "left_anti")
        )
        min_id, max_id = new_df.agg(F.min(self.key), F.max(self.key)).first()
        if min_id is not None:
            txn.append(self.name, new_df.select(self.key).hint("rebalance"))
            self._noted(txn)["recent"][txn.folders(self.name)[-1]] = min_id, max_id
        return new_df

    def _noted(self, snapshot: Snapshot) -> dict[str, dict]:
        metadata = snapshot.notes.setdefault(self.name, {})
        return {tier: metadata.setdefault(tier, {}) for tier in ("settled", "recent")}

    def _ranges(self, snapshot: Snapshot) -> dict[str, tuple[int, int]]:
        compacted, recent = self._noted(snapshot).values()
        return (
            dict.fromkeys(snapshot.folders(self.name), _FULL_ID_RANGE)
            | compacted
            | recent
        )

    def _read(self, snapshot: Snapshot, folders: list[str]) -> DataFrame:
        return snapshot.read_folders(self.name, folders).select(self.key)

    def _holding(
        self, ranges: dict[str, tuple[int, int]], ids_df: DataFrame
    ) -> list[str]:
        """Return folders whose range contains any of the ids. Collects two values per boundary."""
        if not ranges:
            return []
        boundaries = sorted({bound for bounds in ranges.values() for bound in bounds})
        ids_by_interval = ids_df.groupBy(
            _count_boundaries_below(boundaries, col(self.key)).alias("gap")
        )
        interval_stats = (
            ids_by_interval.agg(F.min(self.key), F.max(self.key)).drop("gap").collect()
        )
        probe_ids = sorted(bound for bounds in interval_stats for bound in bounds)
        return [
            folder
            for folder, (min_id, max_id) in ranges.items()
            if bisect_left(probe_ids, min_id) < bisect_left(probe_ids, max_id + 1)
        ]

    def _compact(self, txn: Draft) -> None:
        compacted, recent = self._noted(txn).values()
        uncompacted = [
            folder for folder in txn.folders(self.name) if folder not in compacted
        ]
        # Include the highest range so that it fills up before a new one is created.
        tail_folders = sorted(compacted, key=lambda folder: compacted[folder][0])[-1:]
        folders_to_merge = {
            *uncompacted,
            *tail_folders,
            *self._holding(compacted, self._read(txn, uncompacted)),
        }
        ids_df = self._read(txn, sorted(folders_to_merge))
        for folder in folders_to_merge:
            compacted.pop(folder, None)
        recent.clear()

        # Split at the retained ranges so that no new range overlaps them.
        boundaries = {min_id for min_id, _ in compacted.values()}
        bucket_count = get_bucket_count(txn, estimate_size_in_bytes(ids_df))
        percentiles = [i / bucket_count for i in range(1, bucket_count + 1)]
        boundaries.update(
            ids_df.select(percentile_approx(self.key, percentiles)).first()[0] or [0]
        )
        bucketed_df = ids_df.withColumn(
            _ID_RANGE, _count_boundaries_below(sorted(boundaries), col(self.key))
        )
        range_stats = (
            bucketed_df.groupBy(_ID_RANGE)
            .agg(F.min(self.key), F.max(self.key))
            .collect()
        )
        range_bounds = {
            range_no: (min_id, max_id) for range_no, min_id, max_id in range_stats
        }

        txn.declare(self.name, ids_df.schema, compacted)
        txn.append_partitions(self.name, bucketed_df, _ID_RANGE)
        folder_partitions = zip(
            txn.folders(self.name), txn.partitions(self.name), strict=True
        )
        compacted |= {
            folder: range_bounds[range_no]
            for folder, range_no in folder_partitions
            if folder not in compacted
        }
