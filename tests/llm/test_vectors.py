"""Test the multi-index and the projection forest against brute-force search."""

from collections import Counter, defaultdict
from itertools import islice

import numpy as np
import pytest

from gradetrail.llm import multi_index, projection_forest
from gradetrail.llm.multi_index import multi_sequence, near_duplicate_vectors
from gradetrail.llm.projection_forest import fit_forest, nearest_neighbours
from gradetrail.llm.vectors import NO_CLIQUE, normalise_rows, in_tiles
from tests.llm.corpus import embeddings, find_connected_components
from tests.support import tuples

INVALID_VECTORS = [
    None,
    [],
    [0.0, -0.0],
    [1.0, None],
    [1.0, float("nan")],
    [float("-inf"), 1.0],
]


def brute_force_similar_pairs(vectors):
    unit_vectors = normalise_rows(vectors)
    return np.argwhere(np.triu(unit_vectors @ unit_vectors.T >= 0.95, 1)).tolist()


def test_multi_sequence_yields_all_cells_in_order():
    first, second = np.sort(np.random.default_rng(0).random((2, 7)))
    expected = sorted(
        (a + b, i, j) for i, a in enumerate(first) for j, b in enumerate(second)
    )
    assert list(multi_sequence(first, second)) == expected


@pytest.mark.parametrize("strip_values", [1, 1 << 22])
def test_links_are_exact_for_skewed_cells_and_cliques(spark, strip_values):
    rng = np.random.default_rng(0)
    scattered = rng.normal(size=(500, 31))
    clustered = scattered[0] + rng.normal(size=(300, 31)) * rng.uniform(
        0.02, 0.2, (300, 1)
    )
    vectors = np.vstack(
        [
            scattered,
            clustered,
            3 * scattered[1:40],
            np.tile(scattered[50], (200, 1)),
            clustered[:9],
        ]
    )

    size_options = {"cell_rows": 30, "block_rows": 100, "strip_values": strip_values}
    result_df = near_duplicate_vectors(
        embeddings(spark, enumerate(vectors)), recall=1, **size_options
    )

    expected = enumerate(
        find_connected_components(
            range(len(vectors)), brute_force_similar_pairs(vectors)
        )
    )
    assert tuples(result_df) == Counter(
        (n, n_links, component_id, n == component_id)
        for n, (n_links, component_id) in expected
    )


def test_strips_shuffle_fewer_vectors_without_changing_links(spark, monkeypatch):
    rng = np.random.default_rng(5)
    originals = rng.normal(size=(1500, 64))
    vectors = np.vstack([originals, originals + rng.normal(0, 0.3, originals.shape)])
    df = embeddings(spark, enumerate(vectors))
    probe_counts = []

    def in_tiles_spy(indexed_df, probes_df, *args):
        probe_counts.append(probes_df.count())
        return in_tiles(indexed_df, probes_df, *args)

    monkeypatch.setattr(multi_index, "in_tiles", in_tiles_spy)
    per_cell_result = tuples(near_duplicate_vectors(df, cell_rows=16, strip_values=1))
    assert tuples(near_duplicate_vectors(df, cell_rows=16)) == per_cell_result
    assert probe_counts[1] < 0.6 * probe_counts[0]


def test_detects_dense_cluster_as_clique():
    rng = np.random.default_rng(1)
    unit_vectors = normalise_rows(
        np.vstack([rng.normal(mean, 0.05, (99, 32)) for mean in (0, 1)])
    )
    cliques = multi_index.fit_index(unit_vectors, 3, 0.95, 0.99).cliques(unit_vectors)
    assert cliques.tolist() == [NO_CLIQUE] * 99 + [0] * 99


def test_high_recall_near_threshold_without_false_positives(spark):
    rng = np.random.default_rng(2)
    originals = rng.normal(size=(1500, 64))
    vectors = np.vstack([originals, originals + rng.normal(0, 0.32, originals.shape)])
    expected = {
        (vec_id,) for pair in brute_force_similar_pairs(vectors) for vec_id in pair
    }

    actual = near_duplicate_vectors(embeddings(spark, enumerate(vectors)), cell_rows=16)

    actual = set(tuples(actual.filter("n_links > 0"), "vec_id"))
    assert actual <= expected and len(actual) >= 0.98 * len(expected) > 1000


def test_near_duplicate_detection_handles_edge_case_vectors(spark):
    rows = [
        (7, [1.0, 2.0]),
        (7, [1.0, 2.0]),
        (None, [1e200, 2e200, 0.0]),
        (8, [-1.0, -2.0]),
    ]
    result_df = near_duplicate_vectors(
        embeddings(spark, [*enumerate(INVALID_VECTORS), (6, None), *rows])
    )
    singletons = {(n, 0, n, True): 1 for n in (*range(7), 8)}
    assert tuples(result_df) == singletons | {
        (7, 2, 7, True): 2,
        (None, 2, 7, False): 1,
    }


def test_empty_input_returns_no_rows(spark):
    empty_df = embeddings(spark, [])
    assert near_duplicate_vectors(empty_df).isEmpty()
    assert nearest_neighbours(empty_df, empty_df).isEmpty()


def test_traversal_starts_at_query_leaves_and_visits_each_leaf_once():
    unit_vectors = normalise_rows(np.random.default_rng(3).normal(size=(70, 4)))
    forest = fit_forest(unit_vectors, longest=1.0, trees=3, depth=7)
    for vector, assigned_leaves in zip(
        unit_vectors[:9], forest.leaves(unit_vectors[:9]), strict=True
    ):
        assert list(islice(forest.walk(vector), 3)) == assigned_leaves.tolist()
    assert sorted(forest.walk(unit_vectors[0])) == list(range(3 << 7))


def test_neighbours_meet_recall_target_with_exact_scores_and_tie_breaking(
    spark, monkeypatch
):
    monkeypatch.setattr(projection_forest, "_FIRST_REACH", 4)
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(3000, 24)) * rng.uniform(0.5, 2, (3000, 1))
    vectors[::3] = 3 * vectors[1]
    df = embeddings(spark, enumerate(vectors))

    result_df = nearest_neighbours(
        df,
        df.filter("vec_id % 10 = 0"),
        leaf_rows=32,
        tile_values=6000,
        probe_queries=100,
    )

    neighbours, hits = defaultdict(list), 0
    for row in result_df.orderBy("rank").collect():
        neighbours[row.query_id].append(row.vec_id)
        assert row.rank == len(neighbours[row.query_id])
        assert row.score == pytest.approx(
            vectors[row.query_id] @ vectors[row.vec_id], rel=1e-12
        )
    for query_id in range(0, 3000, 10):
        ranked_ids = np.argsort(
            -(vectors * vectors[query_id]).sum(axis=1), kind="stable"
        )
        ground_truth = ranked_ids[ranked_ids != query_id][:20].tolist()
        assert len(set(neighbours[query_id])) == 20
        assert query_id % 3 or neighbours[query_id] == ground_truth
        hits += len(set(ground_truth) & set(neighbours[query_id]))
    assert hits >= 0.9 * 20 * 300


def test_returns_all_candidates_when_fewer_than_k(spark):
    valid_rows = [
        (7, [1.0, 2.0]),
        (7, [1.0, 2.0]),
        (9, [-1.0]),
        (8, [-1.0, 0.0]),
        (None, [1.0, 1.0]),
    ]
    df = embeddings(spark, [*enumerate(INVALID_VECTORS), *valid_rows])
    assert tuples(
        nearest_neighbours(df, df, recall=0, trees=1, leaf_rows=1)
    ) == Counter(
        [
            (7, 1, 8, -1),
            (7, 2, 9, -1),
            (8, 1, 9, 1),
            (8, 2, 7, -1),
            (9, 1, 8, 1),
            (9, 2, 7, -1),
        ]
    )
