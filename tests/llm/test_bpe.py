"""Test chunked encoding against whole-text encoding by the tokenizers library."""

import os
import random
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from tokenizers import AddedToken, Tokenizer, models, pre_tokenizers

from gradetrail.llm import bpe
from gradetrail.llm.codec import Codec
from tests.llm.corpus import documents, apply_random_edits, generate_sentence
from tests.support import tuples

WORD_BPE_FILE = "word_bpe_49k.json"

# Synthetic fragments covering edge cases in normalizers, split patterns and special tokens.
FRAGMENTS = [*"aeé'sΣİ1.,!<|\0😀語あ", "<|endoftext|>", "'ll", "the", "́", "가"]
FRAGMENTS += [*" " * 9, *"\n\t\r\x1c\x85\xa0 　"]


def definition(name):
    return Path(os.environ["TOKENIZER_DIR"], name).read_text("utf-8")


def encode_with_reference(tokenizer, text):
    return np.array(
        tokenizer.encode(text, add_special_tokens=False).ids, "<u4"
    ).tobytes()


def assert_matches_reference(tokenizer, fragments):
    codec = Codec(tokenizer.to_str())
    rng = random.Random(0)
    for chunk_chars in (4, 40):
        texts = ["".join(rng.choices(fragments, k=size)) for size in range(300)]
        encoded = bpe.encode_by_chunks(codec, texts, chunk_chars, {})
        assert encoded == [encode_with_reference(tokenizer, text) for text in texts]
        token_ids = [np.frombuffer(ids, "<u4").tolist() for ids in encoded]
        assert codec.decode(encoded).to_pylist() == tokenizer.decode_batch(
            token_ids, False
        )


@pytest.mark.parametrize("name", [WORD_BPE_FILE, "byte_bpe_50k.json"])
def test_chunk_boundaries_are_repaired_at_any_position(name):
    tokenizer = Tokenizer.from_str(definition(name))
    assert_matches_reference(tokenizer, FRAGMENTS)
    assert_matches_reference(
        tokenizer, [fragment for fragment in FRAGMENTS if fragment != "<|endoftext|>"]
    )


@pytest.mark.parametrize("name", [WORD_BPE_FILE, "byte_bpe_50k.json"])
def test_added_tokens_match_reference_for_any_batch_size(name):
    tokenizer = Tokenizer.from_str(definition(name))
    long_token = "one of the longest tokens, by far " * 3
    tokenizer.add_tokens(
        ["node.js", "new york", long_token, AddedToken("<m>", lstrip=True, rstrip=True)]
    )
    texts = [
        "we use node.js in new york",
        "NEW \n York",
        "a   <m>   b",
        f"x {long_token}y",
        "new yolk.",
    ]
    codec = Codec(tokenizer.to_str())
    expected = [encode_with_reference(tokenizer, text) for text in texts]

    assert [codec.encode([text])[0] for text in texts] == expected
    assert codec.encode(texts * 2000) == expected * 2000
    assert bpe.encode_by_chunks(codec, texts, 4, {}) == expected


def test_unknown_tokenizer_type_skips_word_splitting():
    tokenizer = Tokenizer.from_str(definition("byte_bpe_50k.json"))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    assert Codec(tokenizer.to_str()).encode(["a.b c"]) == [
        encode_with_reference(tokenizer, "a.b c")
    ]


def test_chunk_boundaries_are_repaired_when_tokens_span_words():
    merges = [
        ("a", " "),
        ("a ", "a "),
        ("b", "a"),
        (" ", "b"),
        ("a a ", "a a "),
        ("a ", "ba"),
    ]
    tokens = [*"ab ", *map("".join, merges)]
    tokenizer = Tokenizer(
        models.BPE({token: n for n, token in enumerate(tokens)}, merges)
    )
    assert_matches_reference(tokenizer, ["a "] * 20 + [*"ab "])


def test_chunking_is_independent_of_passage_offset():
    passage = generate_sentence(random.Random(1), 3000)
    standalone_chunks, embedded_chunks = (
        {text[start:end] for start, end in bpe.chunk_bounds(text, 256)}
        for text in (passage, f"Something before. {passage} And after.")
    )
    assert len(standalone_chunks) > 30 and len(standalone_chunks - embedded_chunks) <= 3


def test_cached_chunk_is_not_reencoded():
    cache = {bpe._chunk_id("shared"): b"lent"}
    assert bpe.encode_by_chunks(
        Codec(definition(WORD_BPE_FILE)), ["shared"], 1024, cache
    ) == [b"lent"]


def test_document_ids_and_decoded_text_match_reference_tokenizer(spark):
    rng = random.Random(2)
    tokenizer = Tokenizer.from_str(definition(WORD_BPE_FILE))
    passage = generate_sentence(rng, 400)
    texts = [
        generate_sentence(rng, n) + apply_random_edits(rng, passage, n % 3)
        for n in range(40)
    ]
    texts += [
        passage * 3,
        None,
        "",
        " \n",
        "語" * 5000,
        "<|endoftext|>",
        generate_sentence(rng, 200_000),
    ]
    rows = [*enumerate(texts), (1, texts[1]), (1, "Another text."), (None, passage)]

    encoded = bpe.encode_documents(
        documents(spark, rows), WORD_BPE_FILE, 128, with_decoded=True
    )

    expected = Counter()
    for doc_id, text in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        decoded = tokenizer.decode(ids, skip_special_tokens=False)
        expected[
            doc_id, np.array(ids, "<u4").tobytes(), decoded, len(ids), decoded
        ] += 1
    assert (
        tuples(encoded.withColumn("again", bpe.decoded(spark, "ids", WORD_BPE_FILE)))
        == expected
    )


def test_empty_input_returns_no_rows(spark):
    assert bpe.encode_documents(documents(spark, []), WORD_BPE_FILE).isEmpty()
