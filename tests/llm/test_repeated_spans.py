"""Test suffix sorting against Python's sort, and span removal against a sliding-window scan."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from gradetrail.llm.difference_cover import COVER, PERIOD, SuffixOrder
from gradetrail.llm.repeated_spans import remove_repeated_spans
from tests.llm.corpus import documents, apply_random_edits, generate_sentence


def brute_force_repeated_spans(texts, length):
    seen = set()
    for doc_id, text in enumerate(texts):
        content = (text or "").encode()
        duplicate_mask = bytearray(len(content))
        for start in range(len(content) - length + 1):
            if content[start : start + length] in seen:
                duplicate_mask[start : start + length] = b"\1" * length
            seen.add(content[start : start + length])
        kept_bytes = bytes(
            byte
            for byte, is_duplicate in zip(content, duplicate_mask, strict=True)
            if not is_duplicate
        )
        yield doc_id, len(content), tuple(
            run.span() for run in re.finditer(b"\1+", duplicate_mask)
        ), kept_bytes


def collect_results(df):
    return Counter(
        (row.doc_id, row.n_bytes, tuple(map(tuple, row.removed)), row.kept)
        for row in df.collect()
    )


def test_difference_cover_generates_all_residues():
    assert {(a - b) % PERIOD for a in COVER for b in COVER} == set(range(PERIOD))


@pytest.mark.parametrize(
    "text",
    [
        b"a",
        b"a" * 700,
        bytes(300),
        b"ab\0" * 200 + bytes(70),
        random.Random(0).randbytes(150) * 5,
    ],
    ids=["one byte", "one letter", "zeros", "periodic", "long repeats"],
)
def test_buckets_respect_size_limit_and_form_suffix_array(text):
    buckets = list(SuffixOrder(text).buckets(np.arange(len(text)), 50))
    assert max(map(len, buckets)) <= 50
    assert np.concatenate(buckets).tolist() == sorted(
        range(len(text)), key=lambda n: text[n:]
    )


@pytest.mark.parametrize(("length", "task_stretches"), [(100, 8192), (24, 3)])
def test_removed_spans_match_brute_force(spark, length, task_stretches):
    rng = random.Random(length)
    passage = generate_sentence(rng, 80)
    long_text = generate_sentence(rng, 40_000)
    texts = [
        generate_sentence(rng, 9)
        + apply_random_edits(rng, passage, n % 4)
        + generate_sentence(rng, n)
        for n in range(60)
    ]
    texts += [
        f"{generate_sentence(rng, 30)}{passage[: length - 2]}{generate_sentence(rng, 30)}"
        for _ in range(40)
    ]
    texts += ["".join(rng.choices("ab", [30, 1], k=400)) for _ in range(10)]
    texts += [
        long_text,
        long_text[65_000:66_000],
        long_text[7:],
        "\0" * 333,
        "né " * 200,
        passage,
        passage,
    ]
    texts += [
        None,
        "",
        "x" * length,
        "y" * (length + 1),
        "z" * (length - 1),
        "z" * (length - 1),
    ]
    rng.shuffle(texts)

    cleaned_df = remove_repeated_spans(
        documents(spark, enumerate(texts)), length, task_stretches
    )

    assert collect_results(cleaned_df) == Counter(
        brute_force_repeated_spans(texts, length)
    )


def test_duplicate_rows_count_as_one_document_and_null_ids_sort_last(spark):
    rows = [(None, "abcdef"), (5, "abcde"), (5, "abcde"), (5, "vwxyz"), (6, "-wxyz")]
    assert collect_results(remove_repeated_spans(documents(spark, rows), length=4)) == {
        (None, 6, ((0, 5),), b"f"): 1,
        (5, 5, (), b"abcde"): 2,
        (5, 5, (), b"vwxyz"): 1,
        (6, 5, ((1, 5),), b"-"): 1,
    }


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_spans(documents(spark, [])).isEmpty()
