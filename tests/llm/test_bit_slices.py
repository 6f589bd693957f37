"""Test the bit-sliced index against exact inner products computed with Python integers."""

import math
from collections import Counter

import numpy as np
import pytest

from gradetrail.llm import bit_slices
from gradetrail.llm.bit_slices import build_index, top_scores
from tests.llm.corpus import NON_FINITE_VECTORS, embeddings
from tests.support import get_executed_plan, tuples


def brute_force_top_k(vectors, query_ids, k=5):
    quantized = {
        vec_id: [math.floor(256 * x) for x in vector]
        for vec_id, vector in vectors.items()
    }
    for query_id in query_ids:
        scores = (
            (
                -sum(a * b for a, b in zip(quantized[query_id], row, strict=False)),
                vec_id,
            )
            for vec_id, row in quantized.items()
            if vec_id != query_id
        )
        for rank, (neg_score, vec_id) in enumerate(sorted(scores)[:k], start=1):
            yield query_id, rank, vec_id, -neg_score if abs(neg_score) < 2**63 else None


def test_signed_digits_encode_weights_in_non_adjacent_form():
    weights = np.array([*range(-300, 300), 2**55 - 1, -(2**55)])
    digits = bit_slices.signed_digits(weights)
    assert (digits @ (1 << np.arange(digits.shape[1]))).tolist() == weights.tolist()
    assert not (digits[:, 1:] * digits[:, :-1]).any()


@pytest.mark.parametrize("count", [0, 1, 2, 3, 4, 29])
def test_add_bitmaps_computes_per_row_sums(count):
    bitmaps = np.random.default_rng(count).integers(0, 256, (count, 8), np.uint8)
    expected = np.unpackbits(bitmaps, axis=1).sum(axis=0)
    sum_bits, carries = bit_slices.add_bitmaps(bitmaps)
    carry_counts = sum(np.unpackbits(carry, axis=1).sum(axis=0) for carry in carries)
    assert (np.unpackbits(sum_bits) + 2 * carry_counts).tolist() == expected.tolist()


def test_top_k_is_exact_with_ties_across_segments_and_blocks(spark):
    rng = np.random.default_rng(0)
    matrix = rng.normal(0, 0.2, (900, 12)) * rng.choice([0.01, 1, 3], (900, 1))
    matrix[::3] = 2 * matrix[1]
    matrix[:, 5], matrix[20] = -0.7, 0
    vectors = dict(enumerate(matrix.tolist(), start=-400))
    df = embeddings(spark, vectors.items())

    index = build_index(df, segment_values=1500)
    result = top_scores(index, df.filter("vec_id % 10 = 0"), k=7, block_queries=20)

    assert index.count == 8
    assert tuples(result) == Counter(
        brute_force_top_k(vectors, range(-400, 500, 10), k=7)
    )
    assert "Join" not in get_executed_plan(result)


def test_edge_case_vectors_have_defined_scores(spark):
    valid_vectors = {
        10: [1.0, -2.0],
        11: [-0.001],
        12: [],
        13: [1e13, 1e13],
        14: [1e13, 2e13, 5.0],
    }
    ignored_rows = [
        (10, [1.0, -2.0]),
        (11, [3.0]),
        (None, [1.0]),
        (15, [1e15]),
        *enumerate(NON_FINITE_VECTORS),
    ]
    df = embeddings(spark, [*valid_vectors.items(), *ignored_rows])
    result = top_scores(build_index(df, segment_values=2), df)
    assert tuples(result) == Counter(brute_force_top_k(valid_vectors, valid_vectors))


def test_supports_query_vectors_not_in_index(spark):
    index = build_index(embeddings(spark, [(1, [1.0]), (2, [-1.0])]), scale=1)
    result = top_scores(index, embeddings(spark, [(9, [-3.0, 100.0])]), k=1)
    assert tuples(result) == {(9, 1, 2, 3): 1}


def test_empty_input_returns_no_rows(spark):
    empty_df = embeddings(spark, [])
    single_row_df = embeddings(spark, [(1, [1.0])])
    for df, queries in [
        (empty_df, single_row_df),
        (single_row_df, empty_df),
        (single_row_df, single_row_df),
    ]:
        assert top_scores(build_index(df), queries).isEmpty()
