"""Approximate nearest neighbour search by inner product, using a random projection forest.

Each tree level has one random direction, and each node splits at the median projection. Every row
is indexed in one leaf per tree. A query traverses all trees with a single priority queue, always
visiting the nearest unvisited leaf next. Candidates from the visited leaves are then reranked by
exact score. The number of leaves to visit is calibrated against brute force for a target recall.

Only the splits are sent to every task. Leaf contents stay in a table that queries are joined to.
"""

import heapq
import logging
import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    col,
    collect_list,
    collect_set,
    dense_rank,
    desc,
    hypot,
    lit,
    monotonically_increasing_id,
    size,
    sort_array,
    struct,
)

from gradetrail.llm.arrays import to_list_array, run_start_mask
from gradetrail.llm.steps import materialize_with_conf
from gradetrail.llm.vectors import (
    NO_CLIQUE,
    to_matrix,
    normalise_rows,
    draw,
    in_tiles,
    is_usable,
    deduplicate_by_id,
)
from gradetrail.operators.checks import strict_union
from gradetrail.operators.joins import salted_lookup, repartition_evenly, anti_join
from gradetrail.operators.ranking import top_n_per_group
from gradetrail.sources.scratch import tidy

_log = logging.getLogger(__name__)

_RESULT_SCHEMA = "query_id bigint, rank int, vec_id bigint, score double"
_HITS_SCHEMA = "search bigint, vec_id bigint, score double"

_SAMPLES_PER_SPLIT = 16
_FIRST_REACH = 512
_SCORING_BATCH_SIZE = 1024
_SEARCHES_PER_TILE = 4096


@dataclass(frozen=True)
class Forest:
    """A random projection forest.

    `axes` holds a direction per tree and level, and `cuts[level]` a median per tree and node. At
    levels too deep for the sample to populate, nodes reuse the split threshold of their last
    sampled ancestor. This bounds the model size while the depth grows with the table.

    Each row is augmented with one component so that all rows have the same norm. This reduces
    maximum inner product search to nearest neighbour search (Bachrach et al., 2014).
    """

    axes: np.ndarray
    cuts: list[np.ndarray]
    longest: float

    @property
    def width(self) -> int:
        return self.axes.shape[2] - 1

    @property
    def depth(self) -> int:
        return self.axes.shape[1]

    def projections(self, rows: np.ndarray) -> np.ndarray:
        """Project each row onto the direction of each tree and level."""
        scaled = rows / self.longest
        extra_component = np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1), 0))
        return np.inner(np.column_stack([scaled, extra_component]), self.axes)

    def _shifts(self) -> list[int]:
        return [
            level + 1 - splits.shape[1].bit_length()
            for level, splits in enumerate(self.cuts)
        ]

    def leaves(self, rows: np.ndarray) -> np.ndarray:
        """Return each row's leaf id in each tree. Leaf ids are unique across the forest."""
        projected = self.projections(rows)
        trees = np.arange(len(self.axes))
        nodes = np.zeros((len(rows), len(trees)), np.int64)
        for level, shift in enumerate(self._shifts()):
            nodes = 2 * nodes + (
                projected[:, :, level] > self.cuts[level][trees, nodes >> shift]
            )
        return trees << self.depth | nodes

    def walk(self, unit_query: np.ndarray) -> Iterator[int]:
        """Yield all leaves, ordered by the query's total squared distance to the splits crossed."""
        projected = (self.axes[:, :, :-1] @ unit_query).tolist()
        shifts = self._shifts()
        depth = self.depth
        queue = [(0.0, tree, 0, 0) for tree in range(len(projected))]
        while queue:
            cost, tree, start_level, node = heapq.heappop(queue)
            for level in range(start_level, depth):
                margin = projected[tree][level] - self.cuts[level].item(
                    tree, node >> shifts[level]
                )
                node = 2 * node + (margin > 0)
                heapq.heappush(
                    queue, (cost + margin * margin, tree, level + 1, node ^ 1)
                )
            yield tree << depth | node


def fit_forest(sample: np.ndarray, longest: float, trees: int, depth: int) -> Forest:
    """Fit a forest with random directions, orthogonal within a tree, split at sample medians."""
    rng = np.random.default_rng(0)
    width = sample.shape[1] + 1
    bases = rng.normal(size=(trees, depth // width + 1, width, min(depth, width)))
    axes = np.linalg.qr(bases).Q.swapaxes(2, 3)
    axes = axes.reshape(trees, axes.shape[1] * axes.shape[2], width)[:, :depth]
    projected = Forest(axes, [], longest).projections(sample)
    nodes, num_nodes, splits = np.zeros((trees, len(sample)), np.int64), 1, []
    for values in projected.transpose(2, 1, 0):
        medians = np.array(
            [
                _median_splits(*tree, num_nodes)
                for tree in zip(values, nodes, strict=True)
            ]
        )
        splits.append(medians)
        if 2 * num_nodes * _SAMPLES_PER_SPLIT <= len(sample):
            nodes, num_nodes = (
                2 * nodes + (values > np.take_along_axis(medians, nodes, 1)),
                2 * num_nodes,
            )
    return Forest(axes, splits, longest)


def _median_splits(values: np.ndarray, nodes: np.ndarray, count: int) -> np.ndarray:
    """Return the midpoint of each node's two middle values (arbitrary with fewer than two)."""
    sorted_values = values[np.lexsort([values, nodes])]
    sizes = np.bincount(nodes, minlength=count)
    mid_idx = np.cumsum(sizes) - (sizes + 1) // 2
    return (
        sorted_values.take(mid_idx - 1, mode="clip")
        + sorted_values.take(mid_idx, mode="clip")
    ) / 2


class _TopKAccumulator:
    """Accumulate the top-k rows per query across batches. Each batch must be sorted by id."""

    def __init__(self, searches: np.ndarray, vectors: np.ndarray, wanted: int):
        self._searches = searches
        self._vectors = vectors
        self._wanted = wanted
        self._best = np.full((len(searches), wanted), -np.inf)
        self._hits = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]

    def score(
        self, query_indices: np.ndarray, ids: np.ndarray, rows: np.ndarray
    ) -> None:
        for start in range(0, len(ids), _SCORING_BATCH_SIZE):
            # Unlike matmul, einsum rounds a pair the same way at any position, preserving ties.
            block = rows[start : start + _SCORING_BATCH_SIZE]
            scores = np.einsum("qd,rd->qr", self._vectors[query_indices], block)
            merged = np.partition(
                np.hstack([self._best[query_indices], scores]), -self._wanted, axis=1
            )
            self._best[query_indices], cutoff = (
                merged[:, -self._wanted :],
                merged[:, [-self._wanted]],
            )
            tied = scores == cutoff
            first_tied = tied & (tied.cumsum(axis=1) <= self._wanted)
            query, row = np.nonzero((scores > cutoff) | first_tied)
            self._hits.append(
                (query_indices[query], ids[start + row], scores[query, row])
            )

    def result(self) -> pa.Table:
        query, ids, scores = map(np.concatenate, zip(*self._hits, strict=True))
        top_idx = np.flatnonzero(scores >= self._best.min(axis=1)[query])
        top_idx = top_idx[np.lexsort([ids[top_idx], -scores[top_idx], query[top_idx]])]
        top_idx = top_idx[
            np.arange(len(top_idx)) - np.searchsorted(query[top_idx], query[top_idx])
            < self._wanted
        ]
        columns = self._searches[query[top_idx]], ids[top_idx], scores[top_idx]
        return pa.table(list(columns), names=["search", "vec_id", "score"])


def _rerank(filed: pa.Table, searches: pa.Table, width: int, wanted: int) -> pa.Table:
    filed = filed.sort_by([("leaf", "ascending"), ("node", "ascending")])
    row_leaves = filed["leaf"].to_numpy()
    ids = filed["node"].to_numpy()
    rows = to_matrix(filed["embedding"], width)
    vectors = to_matrix(searches["embedding"], width)
    query_leaves = searches["leaves"].combine_chunks()
    leaves = query_leaves.flatten().to_numpy()
    query_indices = query_leaves.value_parent_indices().to_numpy()
    top_k = _TopKAccumulator(searches["node"].to_numpy(), vectors, wanted)
    order = np.argsort(leaves)
    for leaf_group in np.split(order, np.flatnonzero(run_start_mask(leaves[order])))[
        1:
    ]:
        start, stop = np.searchsorted(row_leaves, leaves[leaf_group[0]] + np.arange(2))
        top_k.score(query_indices[leaf_group], ids[start:stop], rows[start:stop])
    return top_k.result()


def _count_leaves_to_reach(
    traversal: Iterator[int], row_leaves: list[list[int]]
) -> list[int]:
    """Return the number of leaves visited to first reach each row, omitting unreached rows."""
    rows_by_leaf, steps = defaultdict(list), {}
    for row, leaves in enumerate(row_leaves):
        for leaf in leaves:
            rows_by_leaf[leaf].append(row)
    for step, leaf in enumerate(traversal, start=1):
        for row in rows_by_leaf.get(leaf, ()):
            steps.setdefault(row, step)
        if len(steps) == len(row_leaves):
            break
    return list(steps.values())


def _estimate_leaves_for_recall(
    filed: DataFrame, probes: pa.Table, forest: Forest, k: int, recall: float
) -> int:
    """Estimate how many leaves the probe queries must visit to reach the target `recall`.

    Traversals run on the executors, and the driver collects one number per true neighbour.
    """
    ids = probes["vec_id"].to_numpy()
    vectors = to_matrix(probes["embedding"], forest.width)

    def brute_force_search(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.sort_by("vec_id")
            top_k = _TopKAccumulator(ids, vectors, k + 1)
            row_ids = batch["vec_id"].to_numpy()
            rows = to_matrix(batch["embedding"], forest.width)
            top_k.score(np.arange(len(ids)), row_ids, rows)
            hits = top_k.result()
            leaves = batch["leaves"].take(
                np.searchsorted(row_ids, hits["vec_id"].to_numpy())
            )
            yield from hits.append_column("leaves", leaves).to_batches()

    hits_df = filed.mapInArrow(
        brute_force_search, f"{_HITS_SCHEMA}, leaves array<bigint>"
    )
    neighbours_df = hits_df.filter("search != vec_id")
    ground_truth_df = materialize_with_conf(
        top_n_per_group(neighbours_df, ["search"], [desc("score"), "vec_id"], k, "rank")
        .groupBy("search")
        .agg(collect_list("leaves").alias("homes"))
    )
    unit_queries = dict(zip(ids.tolist(), normalise_rows(vectors), strict=True))

    def count_steps(
        batches: Iterator[pa.RecordBatch], max_leaves: int
    ) -> Iterator[pa.RecordBatch]:
        for probe in (probe for batch in batches for probe in batch.to_pylist()):
            traversal = islice(forest.walk(unit_queries[probe["search"]]), max_leaves)
            steps = _count_leaves_to_reach(traversal, probe["homes"])
            unreached = [max_leaves + 1] * (len(probe["homes"]) - len(steps))
            yield pa.record_batch({"steps": steps + unreached})

    max_leaves = _FIRST_REACH
    while True:
        steps_df = repartition_evenly(ground_truth_df, "search").mapInArrow(
            partial(count_steps, max_leaves=max_leaves), "steps bigint"
        )
        steps = [0, *sorted(steps_df.toArrow()["steps"].to_pylist())]
        num_leaves = steps[math.ceil(recall * (len(steps) - 1))]
        if num_leaves <= max_leaves:
            _log.info("%d leaves give a recall of %s", num_leaves, recall)
            return max(num_leaves, len(forest.axes))
        max_leaves *= 4


def _assign_leaves(rows: DataFrame, forest: Forest) -> DataFrame:
    @arrow_udf("array<bigint>")
    def find_leaves(vectors: pa.Array) -> pa.Array:
        leaf_ids = forest.leaves(to_matrix(vectors, forest.width))
        return to_list_array(leaf_ids.ravel(), np.full(*leaf_ids.shape))

    return materialize_with_conf(rows.withColumn("leaves", find_leaves("embedding")))


@dataclass(frozen=True)
class _Tiling:
    """Tile size for reranking: a subtree `levels` deep, split into blocks of `rows` if larger."""

    levels: int
    rows: int


def _search_forest(
    filed: DataFrame,
    searches: DataFrame,
    forest: Forest,
    num_leaves: int,
    wanted: int,
    tiling: _Tiling,
) -> DataFrame:
    """Return each query with its top `hits`, best first, from its first `num_leaves` leaves."""
    leaf_groups_type = pa.list_(pa.list_(pa.int64()))

    @arrow_udf("array<array<bigint>>")
    def route_queries(vectors: pa.Array) -> pa.Array:
        def get_leaves_by_subtree(unit_query: np.ndarray) -> list[np.ndarray]:
            leaves = np.sort(
                np.fromiter(islice(forest.walk(unit_query), num_leaves), np.int64)
            )
            return np.split(
                leaves, np.flatnonzero(run_start_mask(leaves >> tiling.levels))[1:]
            )

        return pa.array(
            map(
                get_leaves_by_subtree, normalise_rows(to_matrix(vectors, forest.width))
            ),
            leaf_groups_type,
        )

    routed_df = materialize_with_conf(
        repartition_evenly(searches, "node").withColumn(
            "visits", route_queries("embedding")
        )
    )
    row_leaves_df = filed.selectExpr(
        "vec_id AS node", "embedding", "explode(leaves) AS leaf"
    )
    query_leaves_df = routed_df.selectExpr(
        "node", "embedding", "explode(visits) AS leaves"
    )
    no_clique = f"{NO_CLIQUE} AS clique"
    hits_df = in_tiles(
        row_leaves_df.selectExpr("*", f"leaf >> {tiling.levels} AS cell", no_clique),
        query_leaves_df.selectExpr(
            "*", f"leaves[0] >> {tiling.levels} AS cell", no_clique
        ),
        (tiling.rows, _SEARCHES_PER_TILE),
        partial(_rerank, width=forest.width, wanted=wanted),
        _HITS_SCHEMA,
    )
    # Use dense_rank so that duplicate hits from different trees share one rank.
    rank = dense_rank().over(
        Window.partitionBy("search").orderBy(desc("score"), "vec_id")
    )
    top_hits_df = (
        hits_df.withColumn("rank", rank)
        .filter(col("rank") <= wanted)
        .groupBy(col("search").alias("node"))
        .agg(sort_array(collect_set(struct("rank", "vec_id", "score"))).alias("hits"))
    )
    return materialize_with_conf(searches.join(top_hits_df, "node"))


@tidy
def nearest_neighbours(
    embeddings: DataFrame,
    queries: DataFrame,
    k: int = 20,
    recall: float = 0.95,
    trees: int = 8,
    leaf_rows: int = 128,
    tile_values: int = 1 << 21,
    sample_rows: int = 65_536,
    probe_queries: int = 256,
) -> DataFrame:
    """Find each query's approximate top `k` rows by inner product, excluding its own id.

    Both inputs have vec_id and embedding columns. Returns query_id, rank (1-based, with ties broken
    by smaller id), vec_id and the exact score. A query gets fewer than `k` rows only if no more
    exist.

    The forest is fitted on at most `sample_rows` rows, targeting leaves of up to `leaf_rows` rows.
    At most `probe_queries` queries are run by brute force to calibrate the number of leaves needed
    for `recall`. A task holds about `tile_values` components of indexed vectors at a time. Query
    vectors are deduplicated before the search.

    A row is skipped if its id is null, or if its vector is null, zero, or has a null or non-finite
    component. Shorter vectors are zero-padded. Rows are deduplicated by id, keeping the vector that
    sorts first. Other columns are ignored, and empty input returns no rows.
    """
    corpus_df, queries = (
        deduplicate_by_id(df.filter(is_usable())) for df in (embeddings, queries)
    )
    norm = aggregate("embedding", lit(0.0), lambda acc, x: hypot(acc, x))
    num_rows, max_norm = corpus_df.agg(F.count("*"), F.max(norm)).first()
    probes = draw(queries, probe_queries)
    if not num_rows or not len(probes):
        return corpus_df.sparkSession.createDataFrame([], _RESULT_SCHEMA)

    (width,) = corpus_df.union(queries).agg(F.max(size("embedding"))).first()
    depth = max(0, math.ceil(math.log2(num_rows / leaf_rows)))
    sample = to_matrix(draw(corpus_df, sample_rows)["embedding"], width)
    forest = fit_forest(sample, max_norm, trees, depth)
    indexed_df = _assign_leaves(corpus_df, forest)
    num_leaves = _estimate_leaves_for_recall(indexed_df, probes, forest, k, recall)
    tile_rows = max(leaf_rows, tile_values // width)
    tiling = _Tiling(min(depth, int(math.log2(tile_rows / leaf_rows))), tile_rows)

    distinct_df = queries.select("embedding").distinct()
    pending_df = materialize_with_conf(
        distinct_df.withColumn("node", monotonically_increasing_id())
    )
    result_dfs, num_hits = [], min(k + 1, num_rows)
    while not pending_df.isEmpty():
        hits_df = _search_forest(
            indexed_df, pending_df, forest, num_leaves, num_hits, tiling
        )
        result_dfs.append(hits_df.filter(size("hits") == num_hits))
        if num_leaves >= trees << depth:
            break
        # Retry queries that returned too few hits, visiting more leaves.
        pending_df = anti_join(pending_df, result_dfs[-1], ["node"])
        num_leaves = 4 * num_leaves

    query_hits_df = salted_lookup(
        queries, strict_union(*result_dfs), ["embedding"], "inner", spread_by=["vec_id"]
    )
    neighbours_expr = f"slice(filter(hits, hit -> hit.vec_id != vec_id), 1, {k})"
    return query_hits_df.selectExpr(
        "vec_id AS query_id", f"posexplode({neighbours_expr})"
    ).selectExpr("query_id", "pos + 1 AS rank", "col.vec_id", "col.score")
