"""Blockwise suffix sorting with a difference cover (Kärkkäinen, 2007), for one task's text.

For any two positions there is a shift, smaller than the period, that moves both onto the cover.
Once the suffixes on the cover are ranked, two suffixes that match for one period can be ordered by
comparing two ranks, regardless of their common prefix length. The suffix array can then be built
one bucket at a time.
"""

from collections.abc import Iterator

import numpy as np

from gradetrail.llm.arrays import concat_ranges, run_start_mask

# Every remainder modulo the period is the difference of two members of the cover.
PERIOD = 64
COVER = (1, 2, 3, 6, 15, 17, 35, 43, 60)

_ON_COVER = np.isin(np.arange(PERIOD), COVER)
_SHIFTED_ON_COVER = _ON_COVER[
    np.add.outer(np.arange(PERIOD), np.arange(PERIOD)) % PERIOD
]
_SHIFT = (_SHIFTED_ON_COVER[:, None] & _SHIFTED_ON_COVER[None, :]).argmax(axis=2)

_SPLITTER_SAMPLE_SIZE = 31


def substrings(text: bytes, length: int) -> np.ndarray:
    """Return a sliding-window view of all `length`-byte substrings as comparable NumPy strings."""
    return np.ndarray(len(text) - length + 1, f"S{length}", text, strides=1)


class SuffixOrder:
    """Lexicographic ordering of a text's suffixes, identified by their start offsets."""

    def __init__(self, text: bytes):
        self._heads = substrings(text + bytes(2 * PERIOD - 1), PERIOD)
        sample = np.flatnonzero(np.resize(_ON_COVER, len(self._heads)))
        self._ranks = np.zeros(len(self._heads), np.int32)
        self._ranks[sample] = self._rank_sample(sample)

    def _rank_sample(self, sample: np.ndarray) -> np.ndarray:
        """Rank the sampled suffixes by prefix doubling, in whole periods to stay on the cover."""
        count, step = len(sample), len(COVER)
        distinct, ranks = np.unique(self._heads[sample], return_inverse=True)
        while len(distinct) < count:
            # Pad past the end of the text so that shorter suffixes sort first.
            shifted = np.concatenate([count + ranks, np.arange(count)[::-1]])[
                step : step + count
            ]
            distinct, ranks = np.unique(
                2 * count * ranks + shifted, return_inverse=True
            )
            step = min(2 * step, count)
        return ranks

    def _tie_break(self, starts: np.ndarray, other_starts: np.ndarray) -> np.ndarray:
        """Compare suffixes whose first PERIOD bytes are equal, returning -1, 0 or 1 per pair."""
        shifts = _SHIFT[starts % PERIOD, other_starts % PERIOD]
        return np.sign(
            self._ranks[starts + shifts] - self._ranks[other_starts + shifts]
        )

    def _precede(self, starts: np.ndarray, splitter: np.ndarray) -> np.ndarray:
        prefixes = self._heads[starts]
        splitter_prefix = self._heads[splitter]
        is_less = prefixes < splitter_prefix
        is_tied = prefixes == splitter_prefix
        is_less[is_tied] = self._tie_break(starts[is_tied], splitter) < 0
        return is_less

    def _sorted(self, starts: np.ndarray) -> np.ndarray:
        """Sort by the first PERIOD bytes, then quicksort all tied runs at once by their ranks."""
        starts = starts[np.argsort(self._heads[starts])]
        is_run_start = run_start_mask(self._heads[starts])
        while not is_run_start.all():
            run_starts = np.flatnonzero(is_run_start)
            sizes = np.diff(run_starts, append=len(starts))
            run_starts = run_starts[sizes > 1]
            sizes = sizes[sizes > 1]
            tied = concat_ranges(run_starts, sizes)
            pivots = np.repeat(starts[run_starts + sizes // 2], sizes)
            sort_keys = 3 * np.repeat(run_starts, sizes) + self._tie_break(
                starts[tied], pivots
            )
            order = np.argsort(sort_keys)
            starts[tied], is_run_start[tied] = starts[tied][order], run_start_mask(
                sort_keys[order]
            )
        return starts

    def buckets(self, starts: np.ndarray, max_size: int) -> Iterator[np.ndarray]:
        """Yield the suffix array of distinct `starts` in ordered buckets of at most `max_size`."""
        pending = [starts]
        while pending:
            bucket = pending.pop()
            if len(bucket) <= max_size:
                yield self._sorted(bucket)
                continue
            sample = self._sorted(
                bucket[:: max(1, len(bucket) // _SPLITTER_SAMPLE_SIZE)]
            )
            chunks = np.split(bucket, range(max_size, len(bucket), max_size))
            is_less = np.concatenate(
                [self._precede(c, sample[[len(sample) // 2]]) for c in chunks]
            )
            pending += [bucket[~is_less], bucket[is_less]]
