"""Test the line classifier against brute force, numerical gradients and held-out labels."""

import random
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from gradetrail.llm import quality
from gradetrail.llm.line_features import FEATURES, describe_lines
from gradetrail.llm.queries import document_quality, read_corpus_table
from tests.llm.corpus import documents, generate_sentence, table, words
from tests.support import tuples

LABEL_SCHEMA = {"doc_id": pa.int64(), "quality": pa.int32()}
TEXTS = [
    "One line.",
    "Good start.\nBAD!! BAD!!\n\n12 | 13 | 14\nEnd, at last.",
    "a a\nb",
]


def generate_low_quality_text(rng):
    """Generate synthetic low-quality text that should be filtered out of a web crawl."""
    sampled_words = words(rng, 40)
    return rng.choice(
        [
            "!! ".join(sampled_words).upper(),
            " | ".join(sampled_words),
            " ".join(sampled_words[:1] * 40),
        ]
    )


@pytest.fixture(scope="module")
def field():
    chains = quality.LinearChains(describe_lines(pa.array(TEXTS)))
    return chains, np.random.default_rng(0).normal(size=3 * len(FEATURES) + 3)


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    good_texts = [
        "\n".join(generate_sentence(rng, rng.randint(3, 60)) for _ in range(n % 4 + 1))
        for n in range(90)
    ]
    bad_texts = [
        generate_low_quality_text(rng) + f"\n{generate_sentence(rng, 4)}" * (n % 2)
        for n in range(60)
    ]
    labels = [(n, int(n < 90)) for n in range(150)] + [
        (None, 1),
        (3, None),
        (150, 1),
        (999, 0),
    ]
    train_df = documents(spark, enumerate([*good_texts, *bad_texts, None]))
    return quality.fit_quality_model(train_df, table(spark, LABEL_SCHEMA, labels))


def test_extracts_line_features():
    lines = describe_lines(pa.array(["  Go go go go 42!  \n", "é."]))
    first_line = dict(zip(FEATURES, lines.features[0], strict=True))
    assert (lines.counts.tolist(), lines.lengths.tolist()) == ([2, 1], [15, 0, 2])
    assert (first_line["capitals"], first_line["digits"]) == pytest.approx(
        (1 / 15, 2 / 15)
    )
    assert (
        first_line["doubled_words"],
        first_line["repeated_word_pairs"],
    ) == pytest.approx((2 / 7, 1 / 7))
    assert (first_line["starts_with_capital"], first_line["ends_sentence"]) == (1, 0)
    assert not lines.features[1].any()


def test_marginals_match_brute_force_enumeration(field):
    chains, weights = field
    unary, pairwise = chains.potentials(weights)
    expected = []
    for first, last in zip(chains.firsts, chains.lasts, strict=True):
        labels = np.array(list(product((0, 1), repeat=last - first + 1)))
        same_label = labels[:, 1:] == labels[:, :-1]
        unnormalised_probs = np.exp(
            labels @ unary[first : last + 1] + same_label @ pairwise[first:last]
        )
        expected.extend(unnormalised_probs @ labels / unnormalised_probs.sum())
    assert chains.line_scores(weights) == pytest.approx(expected)


def test_gradients_match_finite_differences(field):
    chains, weights = field
    steps = 1e-6 * np.eye(len(weights))
    expected = [
        (chains.scores(weights + s) - chains.scores(weights - s)) / 2e-6 for s in steps
    ]
    assert chains.slopes(weights) == pytest.approx(np.transpose(expected), abs=1e-5)


def test_document_score_is_length_weighted_mean_of_line_scores(spark, model):
    rng = random.Random(1)
    lines = [generate_sentence(rng, 30) for _ in range(6)] + [
        generate_low_quality_text(rng) for _ in range(6)
    ]
    mixed_df = documents(spark, [(1, "\n".join(lines))])
    score, line_scores = mixed_df.select(model.score(), model.line_scores()).first()
    assert [prob > 0.5 for prob in line_scores[:5] + line_scores[7:]] == [True] * 5 + [
        False
    ] * 5
    assert score == pytest.approx(
        np.average(line_scores, weights=list(map(len, lines)))
    )


def test_scores_edge_case_rows_and_long_texts_without_truncation(spark, model):
    rng = random.Random(2)
    good_text = generate_sentence(rng, 50)
    long_lines = [generate_sentence(rng, 20) for _ in range(9000)]
    mixed_text = "\n".join(
        long_lines[:900] + [generate_low_quality_text(rng) for _ in range(900)]
    )
    rows = [
        (1, good_text),
        (1, good_text),
        (None, good_text),
        (2, None),
        (3, ""),
        (4, " \n\t\n"),
        (5, generate_low_quality_text(rng)),
    ]
    corpus_df = documents(spark, [*rows, (6, "\n".join(long_lines)), (7, mixed_text)])

    scored_df = quality.classify(corpus_df, model)
    assert tuples(scored_df.filter("predicted = 1"), "doc_id") == {
        (1,): 2,
        (None,): 1,
        (6,): 1,
    }
    assert tuples(scored_df.filter("doc_id IN (2, 3, 4)"), "score") == {(0.0,): 3}
    expected_df = corpus_df.filter("coalesce(doc_id IN (1, 6), true)")
    assert tuples(quality.filter_by_quality(corpus_df, model)) == tuples(expected_df)


def test_model_fitted_without_labels_returns_neutral_score(spark):
    model = quality.fit_quality_model(
        documents(spark, []), table(spark, LABEL_SCHEMA, [])
    )
    assert quality.classify(documents(spark, []), model).isEmpty()
    assert tuples(quality.classify(documents(spark, [(1, "Text.")]), model)) == {
        (1, 0.5, 0): 1
    }


def test_held_out_accuracy_meets_threshold(spark, sample_dir):
    scored_df = document_quality(spark, sample_dir).filter("held_out")
    labelled_df = scored_df.join(
        read_corpus_table(spark, sample_dir, "labels"), "doc_id"
    )
    assert labelled_df.selectExpr("avg(int(predicted = quality))").first()[0] >= 0.95
