"""Find near-duplicate embeddings with an inverted multi-index (Babenko and Lempitsky, 2012).

Each half of a vector is quantised with its own codebook, so two small codebooks form a grid of many
cells. A vector is indexed in its nearest (home) cell and, as a query, probes cells in order of
distance as far as the target recall requires. Each query (`visitors`) is then verified against the
cell's indexed vectors (`residents`) by exact cosine similarity. Neighbouring cells are batched into
strips, so a query is shuffled once per strip rather than once per cell.

Large duplicate groups take linear time. Exact duplicates are indexed once. Vectors within half the
threshold angle of one centre form a clique, whose links are counted without pairwise comparisons.
"""

import heapq
import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import product, takewhile

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    count,
    expr,
    monotonically_increasing_id,
    when,
)

from gradetrail.llm.links import LINK_SUMMARY_SCHEMA, summarise_links, with_components
from gradetrail.llm.steps import materialize_with_conf
from gradetrail.llm.vectors import (
    NO_CLIQUE,
    to_matrix,
    normalise_rows,
    draw,
    in_tiles,
    is_usable,
)
from gradetrail.operators.joins import (
    salted_lookup,
    get_shuffle_partitions,
    repartition_evenly,
)
from gradetrail.sources.scratch import materialize, tidy

_log = logging.getLogger(__name__)

_SAMPLE_PER_CENTROID = 16
_MIN_SAMPLE_SIZE = 8192
_KMEANS_ITERATIONS = 10
_CHUNK_ROWS = 1024
_PROBES = 1024
_MAX_CLIQUES = 256
_CLIQUE_SAMPLE_ROWS = 8
_QUERIES_PER_INDEXED_ROW = 4

# Allows for floating-point error in distances and cosines, always favouring more comparisons.
_ROUNDING_TOLERANCE = 1e-9


def _distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return squared distances to the centroids, minus each point's squared norm."""
    return (centroids**2).sum(axis=1) - 2 * points @ centroids.T


def _split_into_chunks(rows: np.ndarray) -> list[np.ndarray]:
    return np.split(rows, range(_CHUNK_ROWS, len(rows), _CHUNK_ROWS))


def multi_sequence(
    first: np.ndarray, second: np.ndarray
) -> Iterator[tuple[float, int, int]]:
    """Yield the pairwise sums of two ascending sequences in ascending order, with their indexes."""
    queue = [(first[0] + second[0], 0, 0)]
    while queue:
        _, row, column = nearest = heapq.heappop(queue)
        yield nearest
        if column == 0 and row + 1 < len(first):
            heapq.heappush(queue, (first[row + 1] + second[0], row + 1, 0))
        if column + 1 < len(second):
            heapq.heappush(queue, (first[row] + second[column + 1], row, column + 1))


@dataclass(frozen=True)
class MultiIndex:
    """An inverted multi-index with two codebooks and a set of clique centres.

    `reach` is the probe radius: the maximum extra squared distance relative to the home cell.
    """

    codebooks: tuple[np.ndarray, np.ndarray]
    centres: np.ndarray
    threshold: float
    reach: float = 0.0

    def _detours(self, unit_vectors: np.ndarray) -> Iterator[np.ndarray]:
        """For each half, yield the squared distances to all centroids minus the smallest one."""
        for half, codebook in zip(
            np.hsplit(unit_vectors, 2), self.codebooks, strict=True
        ):
            distances = _distances(half, codebook)
            yield distances - distances.min(axis=1, keepdims=True)

    def cells(self, unit_vectors: np.ndarray) -> Iterator[list[int]]:
        """Yield the cells within each vector's probe radius, starting with its home cell."""
        for chunk in _split_into_chunks(unit_vectors):
            for first, second in zip(*self._detours(chunk), strict=True):
                rows, columns = np.argsort(first), np.argsort(second)
                nearest_first = multi_sequence(first[rows], second[columns])
                probes = takewhile(lambda probe: probe[0] <= self.reach, nearest_first)
                yield [
                    rows[row] * len(second) + columns[column]
                    for _, row, column in probes
                ]

    def cliques(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Assign each vector to the first centre within half the threshold angle, or NO_CLIQUE."""
        is_member = (
            unit_vectors @ self.centres.T
            >= math.sqrt((1 + self.threshold) / 2) + _ROUNDING_TOLERANCE
        )
        return (
            np.column_stack([~is_member.any(axis=1), is_member]).argmax(axis=1)
            + NO_CLIQUE
        )

    def reach_needed(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the minimum radius at which one vector of each pair probes the other's cell."""
        forward = 0
        backward = 0
        pairs = np.arange(len(left))
        for left_dists, right_dists in zip(
            self._detours(left), self._detours(right), strict=True
        ):
            forward += left_dists[pairs, right_dists.argmin(axis=1)]
            backward += right_dists[pairs, left_dists.argmin(axis=1)]
        return np.minimum(forward, backward)


def _order_by_proximity(centroids: np.ndarray) -> np.ndarray:
    """Order centroids by greedy nearest-neighbour traversal, so that nearby cells share strips."""
    order, penalties = [0], (centroids**2).sum(axis=1)
    while len(order) < len(centroids):
        penalties[order[-1]] = np.inf
        order.append((penalties - 2 * (centroids @ centroids[order[-1]])).argmin())
    return centroids[order]


def _fit_codebook(points: np.ndarray, size: int) -> np.ndarray:
    """Run k-means initialised from the first `size` points, which must be in random order."""
    centroids = points[:size].copy()
    for _ in range(_KMEANS_ITERATIONS):
        labels = np.concatenate(
            [
                _distances(c, centroids).argmin(axis=1)
                for c in _split_into_chunks(points)
            ]
        )
        sums = np.zeros_like(centroids)
        counts = np.bincount(labels, minlength=size)[:, None]
        np.add.at(sums, labels, points)
        np.divide(sums, counts, out=centroids, where=counts > 0)
    return _order_by_proximity(centroids)


def _brute_force(sample: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Run an exact search over the sample, using its first _PROBES vectors as queries.

    Returns each matched query paired with its least similar match, and the dense cluster centres.
    """
    hardest_pairs = []
    centres = []
    covered = np.zeros(len(sample), bool)
    for query_idx, query in enumerate(sample[:_PROBES]):
        cosines = sample @ query
        matches = np.flatnonzero(cosines >= threshold)
        if len(matches) > 1:
            hardest_pairs.append((query_idx, matches[cosines[matches].argmin()]))
        if len(matches) >= _CLIQUE_SAMPLE_ROWS and not covered[query_idx]:
            centres.append(sample[matches].mean(axis=0))
            covered[matches] = True
    centres = np.reshape(centres[:_MAX_CLIQUES], (-1, sample.shape[1]))
    return np.array(hardest_pairs, int).reshape(-1, 2), normalise_rows(centres)


def _rotate_to_cosine(
    vectors: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    """Rotate each unit vector towards the previous row, to exactly `cosine` from the original."""
    targets = np.roll(vectors, 1, axis=0) + rng.normal(0, 1e-6, vectors.shape)
    orthogonal = normalise_rows(
        targets - (targets * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def fit_index(
    sample: np.ndarray, n_centroids: int, threshold: float, recall: float
) -> MultiIndex:
    """Fit the codebooks to unit vectors and calibrate the probe radius to the target recall.

    The radius must achieve that recall on the sample's least similar true matches, and also on
    synthetic pairs exactly at the threshold, since a small sample of a large table has few matches.
    """
    hardest_pairs, centres = _brute_force(sample, threshold)
    codebooks = tuple(_fit_codebook(half, n_centroids) for half in np.hsplit(sample, 2))
    index = MultiIndex(codebooks, centres, threshold)
    rng = np.random.default_rng(0)
    synthetic = [
        index.reach_needed(c, _rotate_to_cosine(c, threshold, rng))
        for c in _split_into_chunks(sample)
    ]
    observed = index.reach_needed(
        sample[hardest_pairs[:, 0]], sample[hardest_pairs[:, 1]]
    )
    radius = max(
        np.quantile(radii, recall)
        for radii in (np.concatenate(synthetic), observed)
        if len(radii)
    )
    radius += _ROUNDING_TOLERANCE
    _log.info(
        "A reach of %.4f finds %d of %d sampled links",
        radius,
        sum(observed <= radius),
        len(observed),
    )
    return replace(index, reach=radius)


def _verify_candidates(
    residents: pa.Table, visitors: pa.Table, width: int, threshold: float
) -> pa.Table:
    indexed, queries = (
        normalise_rows(to_matrix(t["embedding"], width)) for t in (residents, visitors)
    )
    match_idx, query_idx = np.nonzero(indexed @ queries.T >= threshold)
    combined = pa.concat_tables(
        t.select(["node", "copies", "clique"]) for t in (residents, visitors)
    )
    nodes, copies, cliques = (column.to_numpy() for column in combined.columns)

    # Vectors that probe each other's home cells match twice; keep the query with the lower node id.
    probes = residents["cells"].combine_chunks()
    probe_keys = (
        probes.value_parent_indices().to_numpy() << 32 | probes.flatten().to_numpy()
    )
    is_mutual = np.isin(
        match_idx << 32 | visitors["home"].to_numpy()[query_idx], probe_keys
    )
    query_idx = query_idx + len(residents)
    keep_mask = ~is_mutual | (nodes[query_idx] < nodes[match_idx])
    keep_mask &= (cliques[match_idx] != cliques[query_idx]) | (
        cliques[match_idx] == NO_CLIQUE
    )
    return summarise_links(nodes, copies, match_idx[keep_mask], query_idx[keep_mask])


def _blocks(
    rows: np.ndarray, cliques: np.ndarray, size: int
) -> Iterator[tuple[np.ndarray, int]]:
    """Yield blocks of at most `size` rows, each with its rows' common clique or NO_CLIQUE."""
    rows = rows[np.argsort(cliques[rows])]
    for start in range(0, len(rows), size):
        block = rows[start : start + size]
        first, last = cliques[block[[0, -1]]]
        yield block, first if first == last else NO_CLIQUE


def _verify_strip(
    residents: pa.Table,
    visitors: pa.Table,
    width: int,
    threshold: float,
    block_rows: int,
) -> pa.Table:
    """Verify the vectors in each cell of a strip against the queries that list it in `visits`."""
    home_cells = pc.list_element(residents["cells"], 0).to_numpy()
    probes = visitors["visits"].combine_chunks()
    query_rows = probes.value_parent_indices().to_numpy()
    probed_cells = probes.flatten().to_numpy()
    indexed_cliques, query_cliques = (
        side["clique"].to_numpy() for side in (residents, visitors)
    )
    summaries = [summarise_links(*np.zeros((4, 0), np.int64))]
    for cell in np.unique(home_cells):
        indexed_blocks = _blocks(
            np.flatnonzero(home_cells == cell), indexed_cliques, block_rows
        )
        query_blocks = _blocks(
            query_rows[probed_cells == cell], query_cliques, block_rows
        )
        summaries += [
            _verify_candidates(
                residents.take(indexed), visitors.take(queries), width, threshold
            )
            for (indexed, clique), (queries, query_clique) in product(
                indexed_blocks, query_blocks
            )
            if clique == NO_CLIQUE or clique != query_clique
        ]
    return pa.concat_tables(summaries).combine_chunks()


def _assign_cells(points: DataFrame, index: MultiIndex, width: int) -> DataFrame:
    @arrow_udf("struct<cells: array<bigint>, clique: bigint>")
    def assign_batch(vectors: pa.Array) -> pa.Array:
        unit_vectors = normalise_rows(to_matrix(vectors, width))
        cells = pa.array(index.cells(unit_vectors), pa.list_(pa.int64()))
        return pa.StructArray.from_arrays(
            [cells, index.cliques(unit_vectors)], ["cells", "clique"]
        )

    assigned = repartition_evenly(points, "node").withColumn(
        "place", assign_batch("embedding")
    )
    return materialize_with_conf(
        assigned.select("node", "copies", "embedding", "place.*")
    )


def _compute_link_summaries(
    assigned: DataFrame, width: int, threshold: float, block_rows: int, strip_size: int
) -> DataFrame:
    common_cols = ("node", "copies", "clique", "embedding")
    strip_expr = f"explode(array_distinct(transform(cells, visit -> visit DIV {strip_size}))) AS cell"
    queries = assigned.selectExpr("*", strip_expr).selectExpr(
        *common_cols,
        "cell",
        "cells[0] AS home",
        f"filter(cells, visit -> visit DIV {strip_size} = cell) AS visits",
    )
    verified_summaries = in_tiles(
        assigned.selectExpr(
            *common_cols, "cells", f"cells[0] DIV {strip_size} AS cell"
        ),
        queries,
        (
            block_rows * math.ceil(strip_size / _QUERIES_PER_INDEXED_ROW),
            block_rows * strip_size,
        ),
        partial(_verify_strip, width=width, threshold=threshold, block_rows=block_rows),
        LINK_SUMMARY_SCHEMA,
    )
    members = assigned.filter(col("clique") != NO_CLIQUE)
    # Safe to broadcast: one row per clique, and there are at most _MAX_CLIQUES.
    cliques = members.groupBy("clique").agg(
        expr("sum(copies) total"), expr("min(node) root")
    )
    clique_summaries = members.join(broadcast(cliques), "clique").selectExpr(
        "node", "total - copies AS n_links", "root"
    )
    return materialize_with_conf(verified_summaries.unionByName(clique_summaries))


@tidy
def near_duplicate_vectors(
    embeddings: DataFrame,
    threshold: float = 0.95,
    recall: float = 0.998,
    cell_rows: int = 128,
    block_rows: int = 1024,
    sample_rows: int = 65_536,
    strip_values: int = 1 << 22,
) -> DataFrame:
    """Link and cluster rows (vec_id, embedding) whose cosine similarity meets a positive threshold.

    Returns vec_id, n_links, component_id (the minimum vec_id in the connected component) and kept
    (whether component_id equals vec_id) for every row. There are no false positives. Pairs exactly
    at the threshold are found with probability about `recall`, and more similar pairs more often.

    The index is fitted on at most `sample_rows` vectors and targets `cell_rows` vectors per cell.
    A task compares two blocks of about `block_rows` vectors at a time, and batches as many cells as
    it can while keeping its queries to about `strip_values` vector elements.

    Vectors that are null or zero, or contain a null or non-finite element, get no links. Shorter
    vectors are zero-padded. Every row is a separate item, so duplicate rows link to each other.
    Rows with a null id are linked normally but never determine a component_id. Other columns are
    ignored regardless of name, and empty input returns no rows.
    """
    rows = embeddings.select(
        "vec_id", when(is_usable(), col("embedding")).alias("embedding")
    )
    points = materialize_with_conf(
        rows.dropna(subset="embedding")
        .groupBy("embedding")
        .agg(F.min("vec_id").alias("first_id"), count("*").alias("copies"))
        .withColumn("node", monotonically_increasing_id())
    )
    n_points, max_dim = points.agg(count("*"), F.max(F.size("embedding"))).first()
    summaries = points.sparkSession.createDataFrame([], LINK_SUMMARY_SCHEMA)
    if n_points:
        width = max_dim + max_dim % 2
        target_centroids = math.ceil(math.sqrt(n_points / cell_rows))
        n_samples = min(
            sample_rows, max(_MIN_SAMPLE_SIZE, _SAMPLE_PER_CENTROID * target_centroids)
        )
        sample = normalise_rows(
            to_matrix(draw(points.select("embedding"), n_samples)["embedding"], width)
        )
        n_centroids = min(
            target_centroids, math.ceil(len(sample) / _SAMPLE_PER_CENTROID)
        )
        index = fit_index(sample, n_centroids, threshold, recall)
        cells_per_task = n_centroids**2 // get_shuffle_partitions(points)
        strip_size = max(
            1, min(n_centroids, cells_per_task, strip_values // (width * block_rows))
        )
        summaries = _compute_link_summaries(
            _assign_cells(points, index, width),
            width,
            threshold,
            block_rows,
            strip_size,
        )
    linked = materialize(with_components(points, summaries).filter("n_links > 0"))
    return salted_lookup(rows, linked, ["embedding"], spread_by=["vec_id"]).selectExpr(
        "vec_id",
        "coalesce(n_links, 0) AS n_links",
        "coalesce(component_id, vec_id) AS component_id",
        "coalesce(component_id, vec_id) <=> vec_id AS kept",
    )
