"""Arrow and NumPy helpers for executor-side code."""

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise, starmap

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Intermediate NumPy arrays are many times larger than the input text, so process it in chunks.
_CHUNK_BYTES = 1 << 20

_HASH_MULTIPLIER = 0x9E3779B1


def chunk_slices(sizes: Sequence[int]) -> Iterator[slice]:
    """Return consecutive slices that group items into chunks of about 1 MiB."""
    boundaries = (
        np.flatnonzero(np.diff(np.cumsum(sizes, dtype=np.int64) // _CHUNK_BYTES)) + 1
    )
    return starmap(slice, pairwise([0, *boundaries, len(sizes)]))


def _text_chunk_slices(texts: pa.Array) -> Iterator[slice]:
    return chunk_slices(pc.binary_length(texts).fill_null(0).to_numpy())


def iter_array_chunks(texts: pa.Array) -> Iterator[pa.Array]:
    """Yield consecutive chunks of about 1 MiB without splitting individual texts."""
    return (texts[span] for span in _text_chunk_slices(texts))


def split_batches_by_size(
    batches: Iterable[pa.RecordBatch], text_col: str
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each holds about 1 MiB of data in `text_col`."""
    return (
        batch[span]
        for batch in batches
        if len(batch)
        for span in _text_chunk_slices(batch[text_col])
    )


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key_col: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by an integer key so that no key spans multiple batches."""
    pending = []
    for batch in batches:
        keys = batch[key_col].to_numpy()
        if last_group_start := len(keys) and np.searchsorted(keys, keys[-1]):
            yield pa.concat_batches([*pending, batch[:last_group_start]])
            pending = []
        pending.append(batch[last_group_start:])
    if pending:
        yield pa.concat_batches(pending)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the ranges [start, start + count) for each start and count."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first value and each value that differs from the previous one."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def to_list_array(values: np.ndarray | pa.Array, counts: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and per-list lengths."""
    return pa.ListArray.from_arrays(
        pa.array(counts_to_offsets(counts), pa.int32()), values
    )


def rolling_hashes(symbols: np.ndarray, width: int) -> np.ndarray:
    """Compute a 32-bit polynomial hash of each window of `width` symbols by repeated doubling."""
    if len(symbols) < width:
        return np.zeros(0, np.uint32)
    hashes = symbol_hashes = symbols.astype(np.uint32) + np.uint32(1)
    length = 1
    for bit in f"{width:b}"[1:]:
        hashes = (
            hashes[:-length] * np.uint32(pow(_HASH_MULTIPLIER, length, 2**32))
            + hashes[length:]
        )
        length *= 2
        if bit == "1":
            hashes = hashes[:-1] * np.uint32(_HASH_MULTIPLIER) + symbol_hashes[length:]
            length += 1
    return (hashes ^ (hashes >> np.uint32(15))) * np.uint32(_HASH_MULTIPLIER)
