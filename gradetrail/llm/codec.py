"""Batched BPE tokenization within a Spark task, encoding each distinct word only once.

Token ids are packed as little-endian uint32 bytes, readable with `numpy.frombuffer(ids, "<u4")`.
"""

import json
import os
import re
from collections.abc import Sequence
from functools import cached_property
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from gradetrail.llm.arrays import to_list_array, counts_to_offsets

TOKEN_ID_DTYPE = np.dtype("<u4")

_MAX_CACHE_BYTES = 24 << 20
_WORDS_PER_CALL = 2000

# UTF-8 lead bytes of the non-ASCII whitespace characters.
_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)
_IS_VISIBLE = (np.arange(256) > ord(" ")) & ~np.isin(np.arange(256), _SPACE_LEAD_BYTES)
_IS_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])

# Tokenizer pipeline steps that are known never to operate across a word boundary.
_WORDWISE_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "NFD"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
_WORD_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}


def _splits_words(definition: dict) -> bool:
    """Return whether the tokenizer is known to split at every word, ignoring added tokens."""

    def get_steps(stage: str, list_key: str) -> list[dict]:
        return (
            definition[stage].get(list_key, [definition[stage]])
            if definition[stage]
            else []
        )

    def is_plain_byte_level(step: dict) -> bool:
        return step.get("type") == "ByteLevel" and not step["add_prefix_space"]

    first, *rest = get_steps("pre_tokenizer", "pretokenizers") or [{}]
    return (
        all(
            step in _WORDWISE_NORMALIZERS
            for step in get_steps("normalizer", "normalizers")
        )
        and (
            first == _WORD_SPLIT or (is_plain_byte_level(first) and first["use_regex"])
        )
        and all(map(is_plain_byte_level, rest))
    )


def _split(content: bytes, offsets: np.ndarray) -> list[bytes]:
    return [content[start:stop] for start, stop in pairwise(offsets.tolist())]


def _word_offsets(
    content: bytes, text_offsets: np.ndarray, unsplit_rows: list[int]
) -> np.ndarray:
    """Return the byte offsets of word boundaries, leaving the texts at `unsplit_rows` whole.

    A word starts at a space before a visible character, or at a period or comma after a letter.
    """
    data = np.frombuffer(content, np.uint8)
    is_start = np.zeros(len(content) + 1, bool)
    is_start[:-2] = (data[:-1] == ord(" ")) & _IS_VISIBLE[data[1:]]
    before_punct = np.flatnonzero((data[1:] == ord(".")) | (data[1:] == ord(",")))
    is_start[before_punct[_IS_LETTER[data[before_punct]]] + 1] = True
    for i in unsplit_rows:
        is_start[text_offsets[i] : text_offsets[i + 1]] = False
    is_start[text_offsets] = True
    return np.flatnonzero(is_start)


class Codec:
    """A tokenizer loaded from JSON that does not truncate, pad or add special tokens."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        self._known = self._learn(pa.array([], pa.large_binary()))
        self._splits_words = _splits_words(json.loads(self._tokenizer.to_str()))

        self._added_token_searches = []
        added = self._tokenizer.get_added_tokens_decoder()
        normalizer = self._tokenizer.normalizer
        for is_normalized in {token.normalized for token in added.values()}:
            normalize = (
                normalizer.normalize_str
                if is_normalized and normalizer is not None
                else str
            )
            texts = (
                token.content
                for token in added.values()
                if token.normalized == is_normalized
            )
            pattern = re.compile("|".join(re.escape(normalize(text)) for text in texts))
            self._added_token_searches.append((pattern, normalize))

    def holds_added_token(self, text: str) -> bool:
        """Return whether the text contains an added token.

        Added tokens can span words and consume adjacent spaces, so such texts are never split.
        """
        return any(
            regex.search(normalize(text))
            for regex, normalize in self._added_token_searches
        )

    def encode(self, texts: Sequence[str]) -> list[bytes]:
        """Encode each text to packed token ids, independently of the rest of the batch."""
        if not self._splits_words:
            return self._by_library([text.encode() for text in texts])
        encoded = self._by_words(texts)
        pa.default_memory_pool().release_unused()
        return encoded

    def encode_whole(self, text: str) -> bytes:
        """Encode one text directly with the underlying tokenizer, bypassing the word cache."""
        return self._by_library([text.encode()])[0]

    def _by_library(self, contents: Sequence[bytes]) -> list[bytes]:
        rows = []
        for start in range(0, len(contents), _WORDS_PER_CALL):
            texts = [
                content.decode()
                for content in contents[start : start + _WORDS_PER_CALL]
            ]
            encodings = self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
            ids = pa.array(
                [encoding.ids for encoding in encodings], pa.large_list(pa.uint32())
            )
            packed = ids.flatten().to_numpy().astype(TOKEN_ID_DTYPE).tobytes()
            rows += _split(packed, TOKEN_ID_DTYPE.itemsize * ids.offsets.to_numpy())
        return rows

    def _by_words(self, texts: Sequence[str]) -> list[bytes]:
        contents = [text.encode() for text in texts]
        unsplit_rows = [
            i for i, text in enumerate(texts) if self.holds_added_token(text)
        ]
        content = b"".join(contents)
        text_offsets = counts_to_offsets(list(map(len, contents)))
        offsets = _word_offsets(content, text_offsets, unsplit_rows)
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(content)]
        words = pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
        words = words.dictionary_encode()
        ids = self._word_ids(words.dictionary).take(words.indices)
        id_offsets = counts_to_offsets(pc.binary_length(ids).to_numpy())
        return _split(
            ids.buffers()[2].to_pybytes(),
            id_offsets[offsets.searchsorted(text_offsets)],
        )

    def _learn(self, words: pa.Array) -> pa.Table:
        ids = self._by_library(words.to_numpy(zero_copy_only=False))
        return pa.table({"word": words, "ids": pa.array(ids, pa.binary())})

    def _word_ids(self, words: pa.Array) -> pa.Array:
        """Return the token ids of distinct words, caching new ones if they fit the size limit."""
        positions = pc.index_in(self._known["word"], value_set=words)
        hits = positions.drop_null().to_numpy()
        misses = np.delete(np.arange(len(words)), hits)
        new_entries = self._learn(words.take(misses))
        ids = [
            *self._known["ids"].filter(positions.is_valid()).chunks,
            *new_entries["ids"].chunks,
        ]
        if (
            len(new_entries)
            and self._known.nbytes + new_entries.nbytes <= _MAX_CACHE_BYTES
        ):
            self._known = pa.concat_tables([self._known, new_entries]).combine_chunks()
        return pa.concat_arrays(ids).take(np.argsort(np.concatenate([hits, misses])))

    @cached_property
    def _tokens(self) -> pa.Array:
        max_id = max(self._tokenizer.get_vocab().values())
        return pa.array(
            map(self._tokenizer.id_to_token, range(max_id + 1)), pa.string()
        )

    def decode(self, rows: Sequence[bytes]) -> pa.Array:
        """Decode each row of this tokenizer's packed ids to text, keeping special tokens."""
        ids = np.frombuffer(b"".join(rows), TOKEN_ID_DTYPE)
        counts = [len(row) // TOKEN_ID_DTYPE.itemsize for row in rows]
        if self._tokenizer.decoder is None:
            return pc.binary_join(to_list_array(self._tokens.take(ids), counts), " ")
        batch = [np.frombuffer(row, TOKEN_ID_DTYPE).tolist() for row in rows]
        return pa.array(
            self._tokenizer.decode_batch(batch, skip_special_tokens=False), pa.string()
        )


class BroadcastCodec:
    """Provides one `Codec` per Python worker, cached in a broadcast for reuse across tasks.

    Relative paths are resolved against the TOKENIZER_DIR environment variable.
    """

    def __init__(self, spark: SparkSession, tokenizer_file: str):
        path = Path(os.environ.get("TOKENIZER_DIR", ""), tokenizer_file)
        self._held = spark.sparkContext.broadcast(
            {"definition": path.read_text("utf-8")}
        )

    @property
    def value(self) -> Codec:
        cache = self._held.value
        if "codec" not in cache:
            # Default to single-threaded tokenization because each task has one core.
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            cache["codec"] = Codec(cache["definition"])
        return cache["codec"]
