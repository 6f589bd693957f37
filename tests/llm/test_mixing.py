"""Test data mixing against hand-computed targets, and thresholds against a sort-based reference."""

import random
from collections import Counter
from itertools import accumulate

from gradetrail.llm import mixing
from tests.llm.corpus import documents
from tests.support import tuples


def test_excess_quota_of_capped_sources_is_redistributed(spark):
    sizes = {"B": 10, "a": 60, "é": 730, None: 200}
    rows = [(n, "w " * size, source) for n, (source, size) in enumerate(sizes.items())]
    allocations = mixing.allocate_copies(documents(spark, rows), (5, 2, 1))
    assert set(tuples(allocations, "source", "source_size", "target", "taken")) == {
        ("B", 10, 30, 30),
        ("a", 60, 180, 180),
        ("é", 730, 190, 0),
        (None, 200, 600, 600),
    }


def test_thresholds_match_sorted_reference_and_budgets_are_nested(spark):
    rng = random.Random(0)
    rows = [(n, "w " * rng.randrange(30), rng.choice("aaaabc")) for n in range(20_000)]
    corpus = documents(spark, rows)
    sampling_hashes = dict(corpus.select("doc_id", mixing._sampling_hash(0)).collect())

    allocations = mixing.allocate_copies(
        corpus, {"a": 1, "b": 2, "c": 1}, budgets=(0.2, 0.9)
    ).toPandas()

    for _, group in allocations[allocations["size"] > 0].groupby(["source", "budget"]):
        group = group.sort_values("doc_id", key=lambda ids: ids.map(sampling_hashes))
        full_epochs, remainder = divmod(group.target.iloc[0], group["size"].sum())
        errors = [
            abs(total - remainder) for total in accumulate(group["size"], initial=0)
        ]
        assert (
            group.copies.is_monotonic_decreasing and group.copies.min() == full_epochs
        )
        assert abs(abs(group.taken.sum() - group.target.iloc[0]) - min(errors)) < 1e-6
    copies = allocations.pivot(index="doc_id", columns="budget", values="copies")
    assert (copies[0.2] <= copies[0.9]).all()


def test_mix_replicates_edge_case_rows_as_allocated(spark):
    rows = [(1, None, "a"), (2, " \t\x0b", "a"), (3, "x\N{NO-BREAK SPACE}y z", "b")]
    rows += [
        (None, "w", "b"),
        (4, "w w", "b"),
        (4, "w w", "b"),
        (5, "w " * 300_000, None),
    ]
    corpus = documents(spark, rows)

    allocations = mixing.allocate_copies(corpus, (1,))
    mixed = mixing.mix(corpus, (1,))

    assert tuples(allocations, "doc_id", "size", "copies") == Counter(
        [
            (1, 0, 0),
            (2, 0, 0),
            (3, 2, 3),
            (None, 1, 3),
            (4, 2, 3),
            (4, 2, 3),
            (5, 300_000, 1),
        ]
    )
    assert tuples(mixed, "doc_id") == {(3,): 3, (None,): 3, (4,): 6, (5,): 1}
    assert mixed.dtypes == corpus.dtypes and set(tuples(mixed)) <= set(tuples(corpus))


def test_empty_input_returns_empty_mix(spark):
    assert mixing.mix(documents(spark, []), (5, 2, 1)).isEmpty()
