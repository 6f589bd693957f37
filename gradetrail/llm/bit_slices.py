"""Exact top-k search by integer inner product in a bit-sliced index (Rinfret et al., 2001).

Rows are hash-partitioned into segments. A segment stores one bitmap, called a slice, per bit of
each quantised attribute. A query computes a weighted sum of the slices with bitmap arithmetic, 64
rows per machine word, producing bit-sliced scores for all rows. The top rows are then selected
starting from the most significant slice, with ties at the cutoff broken by id.

Nothing is broadcast. Each (segment, query block) pair is scored within a task, which emits at most
`k` rows per query for that pair.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, explode, expr, lit, pmod, xxhash64

from gradetrail.llm.steps import materialize_with_conf
from gradetrail.llm.vectors import (
    get_matrix_shape,
    is_finite,
    deduplicate_by_id,
    quantise,
)
from gradetrail.operators.joins import get_shuffle_partitions, repartition_evenly
from gradetrail.operators.ranking import top_n_per_group
from gradetrail.sources.scratch import tidy

_SEGMENT_SCHEMA = """segment bigint, ids array<bigint>, lows array<bigint>, attributes array<bigint>,
    powers array<bigint>, slices binary"""
_HITS_SCHEMA = "query_id bigint, vec_id bigint, score decimal(38, 0)"
_HIT_TYPE = pa.struct(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.decimal128(38)}
)

# Below this limit, inner products of quantised vectors of up to 65,536 dimensions fit in 38 digits.
_MAX_SCALED_VALUE = 2.0**55


@dataclass(frozen=True)
class BitSlicedIndex:
    """An index of `count` segments over `width`-dimensional vectors scaled by `scale`.

    Slice n of a segment marks the rows where attribute `attributes[n]`, minus its minimum in
    `lows`, has bit `powers[n]` set. Rows follow the order of `ids`, which is sorted ascending.
    """

    segments: DataFrame
    count: int
    width: int
    scale: float


def _pack_bitmaps(flags: np.ndarray) -> np.ndarray:
    padding = [(0, 0)] * (flags.ndim - 1) + [(0, -flags.shape[-1] % 64)]
    packed = np.packbits(np.pad(flags, padding), axis=-1, bitorder="little")
    return np.ascontiguousarray(packed).view("<u8")


def _members(bitmap: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.unpackbits(bitmap.view(np.uint8), bitorder="little"))


def _build_segment(rows: pa.Table, width: int, scale: float) -> pa.Table:
    rows = rows.sort_by("vec_id")
    columns = quantise(rows["embedding"], width, scale).T
    min_values = columns.min(axis=1)
    columns = columns - min_values[:, None]
    bit_positions = range(max(1, int(columns.max(initial=0)).bit_length()))
    bit_planes = np.stack(
        [_pack_bitmaps(columns >> power & 1 == 1) for power in bit_positions]
    )
    powers, attributes = np.nonzero(bit_planes.any(axis=2))
    segment = {
        "segment": rows["segment"][0].as_py(),
        "ids": rows["vec_id"].to_numpy(),
        "lows": min_values,
        "attributes": attributes,
        "powers": powers,
        "slices": bit_planes[powers, attributes].tobytes(),
    }
    return pa.Table.from_pylist([segment])


def signed_digits(weights: np.ndarray) -> np.ndarray:
    """Convert weights to non-adjacent form (digits -1, 0 and 1), least significant digit first."""
    magnitudes = np.abs(weights)[:, None]
    shifts = np.arange(1, int(3 * magnitudes.max(initial=0)).bit_length())
    return np.sign(weights)[:, None] * (
        (3 * magnitudes >> shifts & 1) - (magnitudes >> shifts & 1)
    )


def add_bitmaps(bitmaps: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Sum bitmaps, overwriting the input, and return the lowest bit and the carries to the next.

    Each pass applies vectorised full adders, reducing every three bitmaps to a sum and a carry.
    """
    carries = []
    while num_adders := len(bitmaps) // 3:
        first, second, total = bitmaps[: 3 * num_adders].reshape(3, num_adders, -1)
        partial_sum = first ^ second
        carries.append(first & second | partial_sum & total)
        total ^= partial_sum
        bitmaps = bitmaps[2 * num_adders :]
    if len(bitmaps) == 2:
        carries.append(bitmaps[:1] & bitmaps[1:])
    return np.bitwise_xor.reduce(bitmaps), carries


def top_k_rows(slices: np.ndarray, candidates: np.ndarray, k: int) -> np.ndarray:
    """Return the row indices of the top `k` candidates, given slices ordered lowest bit first."""
    selected = np.zeros_like(candidates)
    tied = candidates
    for bit_slice in slices[::-1]:
        tentative = selected | tied & bit_slice
        if np.bitwise_count(tentative).sum() > k:
            tied = tied & bit_slice
        else:
            selected, tied = tentative, tied & ~bit_slice
    return np.concatenate([_members(selected), _members(tied)])[:k]


class _Segment:
    def __init__(self, stored: pa.Table):
        self.ids, self._lows, self._attributes, self._powers = (
            stored[name][0].values.to_numpy()
            for name in ("ids", "lows", "attributes", "powers")
        )
        shape = len(self._powers), math.ceil(len(self.ids) / 64)
        slices = np.frombuffer(stored["slices"][0].as_py(), "<u8").reshape(shape)
        self._plain_and_inverted = np.stack([slices, ~slices])

    def _weighted_sum(self, weights: np.ndarray) -> tuple[np.ndarray, int]:
        """Return the bit-sliced row scores and the constant offset to add back to them.

        A slice is subtracted by adding its complement and subtracting its weight from the offset.
        """
        digits = signed_digits(weights)[self._attributes]
        terms, shifts = np.nonzero(digits)
        inverted = (digits[terms, shifts] < 0).astype(int)
        positions = self._powers[terms] + shifts
        offset = sum(weights.astype(object) * self._lows.astype(object))
        slices = []
        carries = []
        max_position = positions.max(initial=0)
        for position in count():
            indices = np.flatnonzero(positions == position)
            offset -= int(inverted[indices].sum()) << position
            addends = self._plain_and_inverted[inverted[indices], terms[indices]]
            bit_slice, carries = add_bitmaps(np.concatenate([addends, *carries]))
            slices.append(bit_slice)
            if position >= max_position and not carries:
                return np.stack(slices), offset

    def best(
        self, query_id: int, weights: np.ndarray, k: int
    ) -> Iterator[tuple[int, int, int]]:
        """Yield (query_id, vec_id, score) for the top `k` rows, excluding self-matches."""
        slices, offset = self._weighted_sum(weights)
        for row in top_k_rows(slices, _pack_bitmaps(self.ids != query_id), k).tolist():
            score_bits = _pack_bitmaps(slices[:, row // 64] >> row % 64 & 1 == 1)
            yield query_id, self.ids[row], offset + int.from_bytes(score_bits, "little")


def _search_segments(
    stored: pa.Table, queries: pa.Table, width: int, scale: float, k: int
) -> pa.Table:
    hits = []
    if len(stored):
        segment = _Segment(stored)
        weights = quantise(queries["embedding"], width, scale)
        for query in zip(queries["vec_id"].to_pylist(), weights, strict=True):
            hits += segment.best(*query, k)
    return pa.Table.from_struct_array(pa.array(hits, _HIT_TYPE))


def _filter_valid_embeddings(embeddings: DataFrame, scale: float) -> DataFrame:
    return deduplicate_by_id(
        embeddings.filter(is_finite(below=_MAX_SCALED_VALUE / scale))
    )


def _shard_id(num_shards: int) -> Column:
    return pmod(xxhash64("vec_id"), lit(num_shards))


def _explode_shard_ids(num_shards: int) -> Column:
    return explode(expr(f"sequence(0L, {num_shards - 1}L)"))


def build_index(
    embeddings: DataFrame, scale: float = 256, segment_values: int = 1 << 21
) -> BitSlicedIndex:
    """Index (vec_id, embedding) rows, quantising each component to floor(scale * component).

    Each segment holds about `segment_values` components, regardless of the input vectors.

    Rows are dropped if the id or vector is null, or if any component is null, non-finite, or at
    least 2**55 after scaling. Shorter vectors are zero-padded. Rows are deduplicated by id,
    keeping the vector that sorts first. Other columns are ignored, and empty input produces an
    empty index.
    """
    valid_embeddings = _filter_valid_embeddings(embeddings, scale)
    num_rows, width = get_matrix_shape(valid_embeddings)
    num_segments = max(1, math.ceil(num_rows * max(width, 1) / segment_values))

    def index_group(rows: pa.Table) -> pa.Table:
        return _build_segment(rows, width, scale)

    grouped = valid_embeddings.withColumn("segment", _shard_id(num_segments)).groupBy(
        "segment"
    )
    return BitSlicedIndex(
        materialize_with_conf(grouped.applyInArrow(index_group, _SEGMENT_SCHEMA)),
        num_segments,
        width,
        scale,
    )


@tidy
def top_scores(
    index: BitSlicedIndex, queries: DataFrame, k: int = 5, block_queries: int = 8192
) -> DataFrame:
    """Find the top `k` indexed rows for each query (vec_id, embedding), excluding self-matches.

    Returns query_id, rank (1-based, ties broken by smaller id), vec_id and score, the inner product
    of the quantised vectors. A query returns fewer than `k` rows only if there are too few
    candidates. Scores that overflow bigint are ranked exactly but returned as null. Each task
    processes about `block_queries` queries at a time.

    Queries are validated and deduplicated as in `build_index`. Empty input returns no rows.
    """
    valid_queries = _filter_valid_embeddings(queries, index.scale)
    num_queries = valid_queries.count()
    min_blocks = min(
        num_queries, math.ceil(get_shuffle_partitions(valid_queries) / index.count)
    )
    num_blocks = max(1, math.ceil(num_queries / block_queries), min_blocks)
    search = partial(_search_segments, width=index.width, scale=index.scale, k=k)

    segments = index.segments.withColumn("block", _explode_shard_ids(num_blocks))
    replicated_queries = valid_queries.select(
        "vec_id",
        F.slice("embedding", 1, index.width).alias("embedding"),
        _shard_id(num_blocks).alias("block"),
        _explode_shard_ids(index.count).alias("segment"),
    )
    keys = ("segment", "block")
    segment_groups, query_groups = (
        repartition_evenly(df, *keys).groupBy(*keys)
        for df in (segments, replicated_queries)
    )
    hits = segment_groups.cogroup(query_groups).applyInArrow(
        lambda left, right: search(left, right), _HITS_SCHEMA
    )
    top_hits = top_n_per_group(hits, ["query_id"], [desc("score"), "vec_id"], k, "rank")
    return top_hits.selectExpr(
        "query_id", "rank", "vec_id", "try_cast(score AS bigint) AS score"
    )
