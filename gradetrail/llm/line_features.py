"""Language-independent numeric features for each line of a text."""

import unicodedata
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from gradetrail.llm.arrays import counts_to_offsets, run_start_mask

FEATURES = (
    "length",
    "word_length",
    "capitals",
    "digits",
    "punctuation",
    "exclamations",
    "symbols",
    "starts_with_capital",
    "ends_sentence",
    "doubled_words",
    "repeated_words",
    "repeated_word_pairs",
)

_LETTER, _SPACE, _CAPITAL, _DIGIT, _COMMA, _STOP, _EXCLAMATION, _SYMBOL = _KINDS = (
    range(8)
)
_CHARS_BY_CLASS = {
    _COMMA: ",;:'\"()-’“”«»–—、，",
    _STOP: ".?…。？",
    _EXCLAMATION: "!！",
    _SPACE: "\t\r",
}
_CATEGORIES = {"L": _LETTER, "M": _LETTER, "N": _DIGIT, "Z": _SPACE}


@dataclass(frozen=True)
class LineBatch:
    """Flattened lines of a batch of texts. `counts` is per text; the other arrays are per line."""

    counts: np.ndarray
    lengths: np.ndarray
    features: np.ndarray


def describe_lines(texts: pa.Array) -> LineBatch:
    """Split valid, non-null texts on line feeds and compute features for each trimmed line."""
    lines_per_text = pc.split_pattern(texts, "\n")
    lines = pc.utf8_trim_whitespace(lines_per_text.flatten())
    lengths = pc.utf8_length(lines).to_numpy()
    columns = _character_features(lines, lengths) | _word_features(lines, lengths)
    features = (
        np.column_stack([columns[name] for name in FEATURES]) * (lengths > 0)[:, None]
    )
    return LineBatch(
        lines_per_text.value_lengths().to_numpy(), lengths, features.astype(np.float32)
    )


def _classify_character(character: str) -> int:
    for char_class, chars in _CHARS_BY_CLASS.items():
        if character in chars:
            return char_class
    category = unicodedata.category(character)
    return _CAPITAL if category == "Lu" else _CATEGORIES.get(category[0], _SYMBOL)


def _character_features(lines: pa.Array, lengths: np.ndarray) -> dict[str, np.ndarray]:
    # Append a sentinel space so that the offset of an empty last line stays in bounds.
    code_points = np.frombuffer(
        "".join([*lines.to_pylist(), " "]).encode("utf-32-le"), np.uint32
    )
    distinct = np.flatnonzero(np.bincount(code_points))
    class_lookup = np.zeros(distinct[-1] + 1, np.uint8)
    class_lookup[distinct] = [
        _classify_character(chr(code_point)) for code_point in distinct
    ]
    char_classes = class_lookup[code_points]

    bins = np.repeat(np.arange(len(lines)) * len(_KINDS), lengths) + char_classes[:-1]
    counts = np.bincount(bins, minlength=len(lines) * len(_KINDS)).reshape(
        -1, len(_KINDS)
    )
    ratios = counts / np.maximum(lengths, 1)[:, None]
    offsets = counts_to_offsets(lengths)
    return {
        "length": np.log1p(lengths) / 8,
        "capitals": ratios[:, _CAPITAL],
        "digits": ratios[:, _DIGIT],
        "punctuation": ratios[:, _COMMA] + ratios[:, _STOP],
        "exclamations": np.sqrt(ratios[:, _EXCLAMATION]),
        "symbols": np.sqrt(ratios[:, _SYMBOL]),
        "starts_with_capital": char_classes[offsets[:-1]] == _CAPITAL,
        "ends_sentence": char_classes[offsets[1:] - 1] == _STOP,
    }


def _word_features(lines: pa.Array, lengths: np.ndarray) -> dict[str, np.ndarray]:
    words_per_line = pc.utf8_split_whitespace(lines)
    counts = words_per_line.value_lengths().to_numpy()
    words = (
        pc.dictionary_encode(words_per_line.flatten())
        .indices.to_numpy()
        .astype(np.int64)
    )
    line_ids = np.repeat(np.arange(len(lines)), counts)
    has_next = np.flatnonzero(line_ids[1:] == line_ids[:-1])
    bigrams = pc.dictionary_encode(
        words[has_next] << 32 | words[has_next + 1]
    ).indices.to_numpy()

    def compute_ratio(match_line_ids: np.ndarray) -> np.ndarray:
        # Smooth the denominator so that one chance repeat in a short line does not score highly.
        return np.bincount(match_line_ids, minlength=len(lines)) / (counts + 2)

    def find_repeat_line_ids(
        item_line_ids: np.ndarray, items: np.ndarray
    ) -> np.ndarray:
        keys = np.sort(item_line_ids << 32 | items)
        return keys[~run_start_mask(keys)] >> 32

    return {
        "word_length": np.log1p(lengths / np.maximum(counts, 1)) / 4,
        "doubled_words": compute_ratio(
            line_ids[has_next[words[has_next] == words[has_next + 1]]]
        ),
        "repeated_words": compute_ratio(find_repeat_line_ids(line_ids, words)),
        "repeated_word_pairs": compute_ratio(
            find_repeat_line_ids(line_ids[has_next], bigrams)
        ),
    }
