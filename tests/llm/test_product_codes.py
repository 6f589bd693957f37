"""Test product quantization codebooks against a NumPy implementation of Lloyd's algorithm."""

import re

import numpy as np
import pytest

from gradetrail.llm import product_codes
from gradetrail.llm.product_codes import decoded, encode_vector, fit_codebooks
from tests.llm.corpus import NON_FINITE_VECTORS, embeddings
from tests.support import get_executed_plan


def run_reference_lloyd(matrix, positions=8, entries=16, rounds=6):
    """Return codebooks, codes, errors and per-round reassignment counts for rows sorted by ID."""
    codebooks, assignments, errors = [], [], 0
    for subvectors in np.split(
        np.floor(4096 * matrix).astype(np.int64), positions, axis=1
    ):
        codebook = subvectors[:entries].copy()
        history = []
        for iteration in range(rounds + 1):
            distances = ((subvectors[:, None] - codebook) ** 2).sum(axis=2)
            history.append(nearest := distances.argmin(axis=1))
            for entry in set(nearest) if iteration < rounds else ():
                codebook[entry] = (
                    subvectors[nearest == entry].sum(axis=0) // (nearest == entry).sum()
                )
        codebooks.append(codebook)
        assignments.append(history)
        errors = errors + distances.min(axis=1)
    assignments = np.array(assignments, np.uint8)
    reassignment_counts = np.count_nonzero(
        np.diff(assignments, axis=1), axis=(0, 2)
    ).tolist()
    return (
        np.array(codebooks),
        list(map(bytes, assignments[:, -1].T)),
        errors.tolist(),
        reassignment_counts,
    )


def collect_codes(df, codebooks):
    rows = df.select("vec_id", encode_vector(codebooks)).collect()
    return {vec_id: encoded and tuple(encoded) for vec_id, encoded in rows}


def test_codes_match_reference_and_only_reassigned_subvectors_are_shuffled(
    spark, monkeypatch
):
    matrix = np.random.default_rng(0).normal(0, 0.1, (1200, 12))
    matrix[::3] = matrix[1]
    df = embeddings(spark, enumerate(matrix))
    round_stats = []
    reassign = product_codes.reassign

    def reassign_spy(owners, codebooks):
        sizes = owners.groupBy(*product_codes.OWNER_KEY).sum("count").collect()
        (num_reassigned,) = owners.selectExpr(
            "sum(if(nearest = entry, 0, count))"
        ).first()
        reassigned_df = reassign(owners, codebooks)
        round_stats.append(
            (
                num_reassigned,
                max(size[-1] for size in sizes),
                get_executed_plan(reassigned_df),
            )
        )
        return reassigned_df

    monkeypatch.setattr(product_codes, "reassign", reassign_spy)
    codebooks = fit_codebooks(df, positions=4, entries=6, rounds=4, owner_parts=100)

    expected_codebooks, codes, errors, expected_counts = run_reference_lloyd(
        matrix, positions=4, entries=6, rounds=4
    )
    assert codebooks.entries.tolist() == expected_codebooks.tolist()
    assert collect_codes(df, codebooks) == dict(
        enumerate(zip(codes, errors, strict=True))
    )
    reassignment_counts, max_owner_sizes, plans = zip(*round_stats, strict=True)
    assert (
        reassignment_counts == (0, *expected_counts[:2]) and max(max_owner_sizes) < 200
    )
    for plan in plans:
        assert plan.count("Exchange") == 1
        assert re.search(
            r"Exchange.*\n(.*Project.*\n)?.*Filter.*NOT \(nearest\S+ = entry", plan
        )


def test_subvector_distribution_is_independent_of_row_order(spark):
    matrix = np.random.default_rng(0).normal(0, 0.1, (200, 8))
    df = embeddings(spark, enumerate(matrix)).coalesce(1)
    codebooks = fit_codebooks(df, positions=2, entries=3, rounds=0)
    reversed_df = embeddings(spark, list(enumerate(matrix))[::-1]).coalesce(1)

    first, retried = (
        sorted(
            product_codes.distribute_subvectors(
                input_df, codebooks, salts=4, run_rows=7
            ).collect()
        )
        for input_df in (df, reversed_df)
    )
    assert first == retried and len({owner.salt for owner in first}) == 4


def test_encodes_and_decodes_edge_case_rows(spark):
    valid_rows = [(12, [-0.5, 2.0, 3.0]), (11, [4.0]), (11, [4.0]), (None, [])]
    df = embeddings(spark, [*enumerate(NON_FINITE_VECTORS), (10, [1e10]), *valid_rows])

    codebooks = fit_codebooks(df, positions=2, rounds=2, scale=1)

    first_codebook = [[4, 0], [4, 0], [-1, 2], [0, 0]]
    second_codebook = [[0, 0], [0, 0], [3, 0], [0, 0]]
    assert codebooks.entries.tolist() == [first_codebook, second_codebook]
    expected_nulls = dict.fromkeys([*range(len(NON_FINITE_VECTORS)), 10])
    expected_codes = {11: (b"\0\0", 0), 12: (b"\2\2", 0), None: (b"\3\0", 0)}
    assert collect_codes(df, codebooks) == expected_nulls | expected_codes
    codes_df = df.select("vec_id", encode_vector(codebooks)["code"].alias("code"))
    expected_vectors = {11: [4, 0, 0, 0], 12: [-1, 2, 3, 0], None: [0, 0, 0, 0]}
    assert (
        dict(codes_df.select("vec_id", decoded(codebooks)).collect())
        == expected_nulls | expected_vectors
    )


def test_empty_input_returns_empty_codebooks(spark):
    codebooks = fit_codebooks(embeddings(spark, []))
    assert codebooks.entries.size == 0
    assert collect_codes(embeddings(spark, [(1, [1.0])]), codebooks) == {1: None}


def test_rejects_codebook_too_large_for_one_byte_index(spark):
    with pytest.raises(ValueError, match="257 entries"):
        fit_codebooks(embeddings(spark, []), entries=257)
