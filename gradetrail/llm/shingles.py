"""Convert texts to sets of word shingles, each represented by a 64-bit hash."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from gradetrail.llm.arrays import (
    iter_array_chunks,
    counts_to_offsets,
    concat_ranges,
    run_start_mask,
)

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Yield the sorted, distinct shingle hashes of each non-null text.

    Texts are ASCII-lowercased and split on ASCII whitespace. A text with fewer than `width` words
    produces a single shingle containing all of them; a text with no words produces none.
    """
    for chunk in iter_array_chunks(texts):
        tokens = pc.ascii_split_whitespace(pc.ascii_lower(chunk))
        is_word = pc.not_equal(tokens.flatten(), "")
        words = pc.dictionary_encode(tokens.flatten().filter(is_word).cast(pa.binary()))
        word_counts = np.bincount(
            tokens.value_parent_indices().filter(is_word), minlength=len(chunk)
        )
        vocabulary = words.dictionary.to_numpy(zero_copy_only=False)
        word_hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64)

        # Zero-pad each text so that a short text still fills one complete shingle.
        *starts, total_length = counts_to_offsets(word_counts + width)
        padded_hashes = np.zeros(total_length + width, np.uint64)
        padded_hashes[concat_ranges(np.array(starts, int), word_counts)] = word_hashes[
            words.indices.to_numpy()
        ]
        shingles = np.zeros(total_length, np.uint64)
        for offset in range(width):
            shingles = (shingles ^ shingles >> np.uint64(29)) * _HASH_MULTIPLIER
            shingles += padded_hashes[offset : offset + total_length]

        shingle_counts = np.maximum(word_counts - width + 1, word_counts > 0)
        for start, count in zip(starts, shingle_counts, strict=True):
            sorted_shingles = np.sort(shingles[start : start + count].view(np.int64))
            yield sorted_shingles[run_start_mask(sorted_shingles)]
