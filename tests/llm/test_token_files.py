"""Test token counts against the document lengths used to generate the files."""

import random
from collections import Counter
from itertools import accumulate

import numpy as np
import pytest

from gradetrail.llm.token_files import count_tokens, list_token_files
from tests.support import create_df, tuples

SEPARATOR_TOKEN_ID = 0x0102


def collect_counts_by_file(counts_df):
    file_name_expr = "url_decode(substring_index(path, '/', -1))"
    return tuples(counts_df.selectExpr(file_name_expr, "* EXCEPT (path)"))


@pytest.mark.parametrize(
    ("token_bytes", "block_tokens"), [(2, 1), (2, 16), (4, 10_000)]
)
def test_counts_document_tokens_across_block_boundaries(
    spark, tmp_path, token_bytes, block_tokens
):
    rng, expected = random.Random(0), Counter()
    for name, tail_length in {"whole.bin": 0, "cut short é.bin": 40}.items():
        sizes = rng.choices([0, 0, 1, 15, 16, 17, 90], k=25)
        # Two adjacent 0x0201 tokens contain the separator's bytes at an unaligned offset.
        tokens = [
            token for size in sizes for token in [0x0201] * size + [SEPARATOR_TOKEN_ID]
        ] + [7] * tail_length
        (tmp_path / name).write_bytes(
            np.array(tokens, f"<u{token_bytes}").tobytes() + b"\2"
        )
        offsets = list(accumulate((size + 1 for size in sizes), initial=0))
        expected.update(
            (name, n, offsets[n], size, True) for n, size in enumerate(sizes)
        )
        expected.update(
            [(name, 25, offsets[25], tail_length, False)] if tail_length else []
        )
    (tmp_path / "empty.bin").touch()
    (tmp_path / "stub.bin").write_bytes(b"\1")

    files_df = list_token_files(spark, str(tmp_path))
    dirty_files_df = files_df.union(files_df).union(
        create_df(spark, "path string, length bigint", [(None, 8)])
    )
    counts_df = count_tokens(
        dirty_files_df.selectExpr("*", "1 AS total"),
        SEPARATOR_TOKEN_ID,
        token_bytes,
        block_tokens,
    )

    assert collect_counts_by_file(counts_df) == expected


def test_empty_directory_returns_no_documents(spark, tmp_path):
    assert count_tokens(
        list_token_files(spark, str(tmp_path)), SEPARATOR_TOKEN_ID
    ).isEmpty()
