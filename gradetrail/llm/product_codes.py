"""Product quantisation (PQ) to one byte per subvector, with codebooks trained by Lloyd's algorithm.

Each vector is quantised to integers and split into subvectors, with one codebook per subspace
(`position`). Subvectors are grouped into shards (`owners`) keyed by (position, entry, salt), where
`entry` is the centroid index. Salting bounds the shard size even when clusters are skewed. In each
iteration, a shard merges its incoming subvectors, recomputes their nearest centroids, and emits
partial sums for the next codebook update.

Shards are stored in a table bucketed by the shard key, so only subvectors that change cluster are
shuffled. All arithmetic uses integers, so the result does not depend on partitioning or on task
retries.
"""

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    asc_nulls_last,
    col,
    expr,
    lit,
    size,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from gradetrail.llm.arrays import to_list_array, counts_to_offsets
from gradetrail.llm.steps import materialize_with_conf
from gradetrail.llm.vectors import get_matrix_shape, is_finite, quantise
from gradetrail.operators.joins import get_shuffle_partitions, repartition_evenly
from gradetrail.sources.scratch import drop_materialized, materialize_in_buckets, tidy

_log = logging.getLogger(__name__)

OWNER_KEY = ("position", "entry", "salt")

# One row per shard and `nearest` centroid, with the subvectors concatenated in `parts`.
_MEMBERS_SCHEMA = pa.schema(
    {
        **dict.fromkeys((*OWNER_KEY, "nearest", "count"), pa.int64()),
        "sums": pa.list_(pa.int64()),
        "parts": pa.list_(pa.int32()),
    }
)


def _is_valid_vector(col_name: str, width: int, scale: float) -> Column:
    """Check that a vector is finite and small enough for any squared distance to fit a bigint."""
    return is_finite(col_name, (math.isqrt(2**61 // width) - 1) / scale)


@dataclass(frozen=True)
class Codebooks:
    """PQ codebooks. `entries[position, index]` is an integer centroid, scaled by `scale`."""

    entries: np.ndarray
    scale: float

    @property
    def width(self) -> int:
        return self.entries.shape[0] * self.entries.shape[2]

    def parts_of(self, vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
        """Split vectors into quantised subvectors, indexed by subspace and row."""
        num_subspaces, _, subvector_dim = self.entries.shape
        quantised = quantise(vectors, self.width, self.scale)
        return quantised.reshape(len(quantised), num_subspaces, subvector_dim).swapaxes(
            0, 1
        )

    def nearest(self, position: int, parts: np.ndarray) -> np.ndarray:
        """Return each subvector's nearest centroid index, breaking ties by lowest index."""
        centroids = self.entries[position]
        return ((centroids**2).sum(axis=1) - 2 * parts @ centroids.T).argmin(axis=1)


def _assign_subvectors(
    codebooks: Codebooks, position: int, salt: int, parts: np.ndarray
) -> pa.Table:
    """Group subvectors by nearest centroid into rows of `_MEMBERS_SCHEMA`."""
    assignments = codebooks.nearest(position, parts)
    centroid_ids, counts = np.unique(assignments, return_counts=True)
    sorted_parts = parts[np.argsort(assignments, kind="stable")]
    columns = [
        np.full(len(centroid_ids), position),
        centroid_ids,
        np.full(len(centroid_ids), salt),
        centroid_ids,
        counts,
        list(np.add.reduceat(sorted_parts, counts_to_offsets(counts)[:-1])),
        to_list_array(sorted_parts.ravel().astype(np.int32), counts * parts.shape[1]),
    ]
    return pa.table(columns, schema=_MEMBERS_SCHEMA)


def distribute_subvectors(
    rows: DataFrame, codebooks: Codebooks, salts: int, run_rows: int
) -> DataFrame:
    """Shuffle subvectors to their initial shards. Each task salts chunks of rows round-robin.

    A retried task may receive its rows in a different order, so they are sorted first. Otherwise,
    shards that fetch from different task attempts would lose some subvectors and duplicate others.
    """

    def assign_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            b[i : i + run_rows] for b in batches for i in range(0, len(b), run_rows)
        )
        first_salt = np.random.default_rng(TaskContext.get().partitionId()).integers(
            salts
        )
        for salt, chunk in enumerate(chunks, first_salt):
            by_subspace = enumerate(codebooks.parts_of(chunk["embedding"]))
            tables = [
                _assign_subvectors(codebooks, i, salt % salts, parts)
                for i, parts in by_subspace
            ]
            yield from pa.concat_tables(tables).combine_chunks().to_batches()

    sorted_df = rows.sortWithinPartitions(xxhash64("embedding"), "embedding")
    return repartition_evenly(
        sorted_df.mapInArrow(assign_batches, from_arrow_schema(_MEMBERS_SCHEMA)),
        *OWNER_KEY,
    )


def reassign(owners: DataFrame, codebooks: Codebooks) -> DataFrame:
    """Shuffle subvectors that changed cluster to their new shards and recompute all assignments."""

    def reassign_shard(
        shard_key: tuple, retained: pa.Table, incoming: pa.Table
    ) -> pa.Table:
        position, entry, salt = (key.as_py() for key in shard_key)
        flat = [
            side["parts"].combine_chunks().flatten() for side in (retained, incoming)
        ]
        subvectors = np.concatenate(flat, dtype=np.int64).reshape(
            -1, codebooks.entries.shape[2]
        )
        members = _assign_subvectors(codebooks, position, salt, subvectors)
        return members.set_column(
            OWNER_KEY.index("entry"), "entry", [np.full(len(members), entry)]
        )

    retained_df = owners.filter("nearest = entry").select(*OWNER_KEY, "parts")
    moved_df = owners.filter("nearest != entry").select(
        "position", "nearest", "salt", "parts"
    )
    return (
        retained_df.groupBy(*OWNER_KEY)
        .cogroup(
            repartition_evenly(moved_df.toDF(*OWNER_KEY, "parts"), *OWNER_KEY).groupBy(
                *OWNER_KEY
            )
        )
        .applyInArrow(reassign_shard, from_arrow_schema(_MEMBERS_SCHEMA))
    )


def _update_codebooks(codebooks: Codebooks, owners: DataFrame) -> Codebooks:
    """Set each non-empty cluster's centroid to its floored mean, without reading `parts`."""
    totals = (
        owners.selectExpr("*", "posexplode(sums) AS (place, sum)")
        .groupBy("position", "nearest", "place")
        .agg(
            F.sum(col("sum").cast("decimal(28)")),
            F.sum("count"),
            expr("sum(if(place = 0 AND nearest != entry, count, 0)) AS leaving"),
        )
        .collect()
    )
    _log.info("%d parts change their entry", sum(row.leaving for row in totals))
    centroids = codebooks.entries.copy()
    for position, entry, dim, total, count, _ in totals:
        centroids[position, entry, dim] = int(total) // count
    return replace(codebooks, entries=centroids)


@tidy
def fit_codebooks(
    embeddings: DataFrame,
    positions: int = 8,
    entries: int = 16,
    rounds: int = 6,
    scale: float = 4096,
    owner_parts: int = 1 << 17,
) -> Codebooks:
    """Train `entries` centroids (at most 256) per subspace on all (vec_id, embedding) rows.

    Components are quantised as floor(scale * component). Centroids are initialised from the rows
    with the smallest ids. Each iteration assigns every subvector to its nearest centroid, breaking
    ties by lowest index, and sets each centroid to the floor of its cluster's mean. Empty clusters
    keep their centroid. A shard holds at most about `owner_parts` subvectors, and the driver holds
    only the codebooks.

    A vector is skipped if it is null, or if a component is null, non-finite, or large enough for a
    distance to overflow a bigint. Vectors are zero-padded to a common length divisible by
    `positions`. Duplicate rows are each counted. Null ids sort last, and equal ids sort by vector.
    Other columns are ignored. With fewer rows than `entries`, each codebook has one centroid per
    row, so empty input gives empty codebooks.
    """
    if not 0 < entries <= 256:
        raise ValueError(f"a byte cannot number {entries} entries")
    num_rows, max_dim = get_matrix_shape(embeddings.filter(is_finite()))
    subvector_dim = max(1, math.ceil(max_dim / positions))
    codebooks = Codebooks(np.zeros((positions, 0, subvector_dim), np.int64), scale)
    valid_df = embeddings.filter(_is_valid_vector("embedding", codebooks.width, scale))
    sorted_df = valid_df.select("vec_id", "embedding").orderBy(
        asc_nulls_last("vec_id"), "embedding"
    )
    seed_vectors = sorted_df.limit(entries).toArrow()["embedding"]
    codebooks = replace(codebooks, entries=codebooks.parts_of(seed_vectors))
    if not rounds or not codebooks.entries.size:
        return codebooks

    num_buckets = get_shuffle_partitions(valid_df)
    num_salts = max(
        math.ceil(num_rows / owner_parts), math.ceil(num_buckets / positions)
    )
    write_bucketed = partial(materialize_in_buckets, count=num_buckets, keys=OWNER_KEY)
    initial_df = distribute_subvectors(
        valid_df.select("embedding"),
        codebooks,
        num_salts,
        math.ceil(num_rows / num_salts / 4),
    )
    shards_df = materialize_with_conf(initial_df, write_bucketed)
    for _ in range(rounds - 1):
        codebooks = _update_codebooks(codebooks, shards_df)
        previous_df = shards_df
        shards_df = materialize_with_conf(
            reassign(previous_df, codebooks), write_bucketed
        )
        drop_materialized(previous_df)
    return _update_codebooks(codebooks, shards_df)


def encode_vector(codebooks: Codebooks, col_name: str = "embedding") -> Column:
    """Return a vector's PQ `code` (one byte per subvector) and squared reconstruction `error`.

    The result is null if the vector is invalid for training or longer than the codebook width.
    """

    @arrow_udf("struct<code: binary, error: bigint>")
    def encode_batch(vectors: pa.Array) -> pa.Array:
        num_subspaces = len(codebooks.entries)
        is_valid = np.asarray(vectors.is_valid())
        codes = np.zeros((len(vectors), num_subspaces), np.uint8)
        errors = np.zeros(len(vectors), int)
        if is_valid.any():
            for position, parts in enumerate(codebooks.parts_of(vectors.drop_null())):
                codes[is_valid, position] = nearest = codebooks.nearest(position, parts)
                errors[is_valid] += (
                    (parts - codebooks.entries[position, nearest]) ** 2
                ).sum(axis=1)
        columns = [pa.array(map(bytes, codes), pa.binary()), pa.array(errors)]
        return pa.StructArray.from_arrays(
            columns, ["code", "error"], mask=vectors.is_null()
        )

    is_encodable = _is_valid_vector(col_name, codebooks.width, codebooks.scale) & (
        size(col_name) <= codebooks.width
    )
    return encode_batch(
        when(is_encodable & lit(codebooks.entries.size > 0), col(col_name))
    )


def decoded(codebooks: Codebooks, col_name: str = "code") -> Column:
    """Reconstruct a vector from its PQ code at the original scale. Null codes decode to null."""
    subspaces = np.arange(len(codebooks.entries))

    @arrow_udf("array<double>")
    def decode_batch(codes: pa.Array) -> pa.Array:
        indexes = np.frombuffer(b"".join(codes.drop_null().to_pylist()), np.uint8)
        values = (
            codebooks.entries[subspaces, indexes.reshape(-1, len(subspaces))]
            / codebooks.scale
        )
        offsets = pa.array(
            counts_to_offsets(np.asarray(codes.is_valid()) * codebooks.width),
            pa.int32(),
        )
        return pa.ListArray.from_arrays(offsets, values.ravel(), mask=codes.is_null())

    return decode_batch(col_name)
