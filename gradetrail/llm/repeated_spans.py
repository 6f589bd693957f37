"""Deduplication of long substrings using partitioned suffix arrays.

A *window* is the first `length` bytes of a suffix. Equal windows are adjacent in the suffix array,
and all but the earliest are duplicates. A corpus is too large to sort in one task, so suffixes are
partitioned in a way that co-locates equal windows:

* A window's *anchor* is its minimizer: the shorter substring with the smallest hash. Equal windows
  have the same anchor. Consecutive windows sharing an anchor form a *segment*, shuffled as a unit.
* A segment with a unique anchor has no duplicates. Identical segments are reduced to their first
  occurrence, so even a passage found in a third of all documents causes no skew.
* The distinct segments of an anchor go to one task, which sorts their suffixes using a difference
  cover. If an anchor has too many segments for one task, they are repartitioned by longer anchors.

Anchors, and identical segments with the same anchor, are identified by 64-bit hashes.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, collect_list, expr, struct

from gradetrail.llm.arrays import (
    split_batches_by_size,
    counts_to_offsets,
    concat_ranges,
    rolling_hashes,
    run_start_mask,
    rebatch_by_key,
)
from gradetrail.llm.difference_cover import SuffixOrder, substrings
from gradetrail.llm.steps import materialize_with_conf, text_bytes
from gradetrail.operators.checks import strict_union
from gradetrail.operators.joins import (
    salted_lookup_by_count,
    lookup_join,
    repartition_evenly,
)
from gradetrail.operators.ranking import first_per_group
from gradetrail.sources.scratch import tidy

_DOCUMENT_KEYS = ("doc_id", "variant")
_CHUNK_KEYS = (*_DOCUMENT_KEYS, "offset")
_POSITION_KEYS = (*_DOCUMENT_KEYS, "start")
_RUN_SCHEMA = "doc_id bigint, variant int, start bigint, windows bigint"
_RESULT_SCHEMA = """doc_id bigint, n_bytes bigint,
    removed array<struct<start bigint, end bigint>>, kept binary"""

_WINDOWS_PER_SECTION = 1 << 16
_SUFFIXES_PER_BUCKET = 1 << 16


def _sliding_minima(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values


def _hash_slices(content: bytes, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    slices = map(content.__getitem__, map(slice, starts.tolist(), stops.tolist()))
    return np.fromiter(map(xxhash.xxh3_64_intdigest, slices), np.uint64).view(np.int64)


def _iter_segments(
    content: bytes, length: int, width: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield (start, windows, anchor, digest) arrays for the segments in each section of a text."""
    for section_start in range(0, len(content) - length + 1, _WINDOWS_PER_SECTION):
        section = content[
            section_start : section_start + _WINDOWS_PER_SECTION + length - 1
        ]
        hashes = rolling_hashes(np.frombuffer(section, np.uint8), width).astype(
            np.int64
        )
        minimizers = _sliding_minima(
            hashes << 31 | np.arange(len(hashes)), length - width + 1
        )
        starts = np.flatnonzero(run_start_mask(minimizers))
        stops = np.append(starts[1:], len(minimizers))
        anchor_starts = minimizers[starts] % 2**31
        anchor_hashes = _hash_slices(section, anchor_starts, anchor_starts + width)
        digests = _hash_slices(section, starts, stops + length - 1)
        yield section_start + starts, stops - starts, anchor_hashes, digests


def _split_into_segments(pieces: DataFrame, length: int, width: int) -> DataFrame:
    """Split document chunks (`content` starting at `offset`) into segments."""

    def segment_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches, "content"):
            segments = [
                (np.full(len(columns[0]), row_idx), *columns)
                for row_idx, content in enumerate(batch["content"].to_pylist())
                for columns in _iter_segments(content, length, width)
            ]
            if segments:
                row_indices, *columns = map(np.concatenate, zip(*segments, strict=True))
                keys = batch.select(_CHUNK_KEYS).take(row_indices).columns
                names = [*_CHUNK_KEYS, "start", "windows", "anchor", "digest"]
                yield pa.record_batch([*keys, *columns], names=names)

    schema = """doc_id bigint, variant int, offset bigint,
        start bigint, windows bigint, anchor bigint, digest bigint"""
    return pieces.mapInArrow(segment_batches, schema).withColumn(
        "start", expr("offset + start")
    )


def _filter_shared_anchors(segments: DataFrame) -> DataFrame:
    """Keep segments whose anchor occurs more than once, adding the anchor's segment `count`."""
    anchor_counts = materialize_with_conf(
        segments.groupBy("anchor").count().filter("count > 1")
    )
    return salted_lookup_by_count(
        segments, anchor_counts, ["anchor"], "inner", spread_by=_POSITION_KEYS
    )


def _with_content(segments: DataFrame, pieces: DataFrame, length: int) -> DataFrame:
    segments_by_chunk = segments.groupBy(*_CHUNK_KEYS).agg(
        collect_list(struct("start", "windows", "anchor", "count")).alias("wanted")
    )
    # Bind the chunk's content to a lambda variable so Spark does not copy it for every segment.
    slice_expr = f"""transform(array(content), whole -> transform(wanted, it -> struct(
        it.start, it.anchor, it.count,
        substr(whole, int(it.start - offset + 1), int(it.windows + {length - 1})) AS content
    )))[0]"""
    extracted = lookup_join(pieces, segments_by_chunk, _CHUNK_KEYS, "inner").selectExpr(
        *_DOCUMENT_KEYS, f"inline({slice_expr})"
    )
    return extracted.toDF(*_POSITION_KEYS, "anchor", "count", "content").distinct()


def find_repeated_windows(text: bytes, starts: np.ndarray, length: int) -> np.ndarray:
    """Return the sorted `starts` whose window also occurs at a smaller offset in `starts`."""
    windows = substrings(text, length)
    sorted_buckets = []
    is_run_start = []
    prev_suffix = starts[:0]
    for bucket in SuffixOrder(text).buckets(starts, _SUFFIXES_PER_BUCKET):
        is_run_start.append(
            run_start_mask(windows[np.append(prev_suffix, bucket)])[len(prev_suffix) :]
        )
        sorted_buckets.append(bucket)
        prev_suffix = bucket[-1:]
    suffixes = np.concatenate(sorted_buckets)
    is_run_start = np.concatenate(is_run_start)
    first_occurrences = np.minimum.reduceat(suffixes, np.flatnonzero(is_run_start))
    return np.sort(suffixes[suffixes > first_occurrences[np.cumsum(is_run_start) - 1]])


def _sort_suffixes(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    """Yield runs of repeated windows. Segments must be sorted by anchor, then corpus order."""
    for batch in rebatch_by_key(batches, "anchor"):
        sizes = pc.binary_length(batch["content"]).to_numpy()
        offsets = counts_to_offsets(sizes)[:-1]
        text = b"".join(batch["content"].to_numpy(zero_copy_only=False))
        duplicates = find_repeated_windows(
            text, concat_ranges(offsets, sizes - length + 1), length
        )
        run_starts = np.flatnonzero(
            run_start_mask(duplicates - np.arange(len(duplicates)))
        )
        row_indices = np.searchsorted(offsets, duplicates[run_starts], side="right") - 1
        starts = (
            batch["start"].to_numpy()[row_indices]
            + duplicates[run_starts]
            - offsets[row_indices]
        )
        keys = batch.select(_DOCUMENT_KEYS).take(row_indices)
        run_lengths = np.diff(run_starts, append=len(duplicates))
        yield pa.record_batch(
            [*keys.columns, starts, run_lengths], [*_POSITION_KEYS, "windows"]
        )


@tidy
def _find_repeated_runs(
    pieces: DataFrame, length: int, widths: list[int], task_stretches: int
) -> DataFrame:
    """Find runs of repeated windows in document chunks, as a `start` offset and `windows` count."""
    corpus_order = [asc_nulls_last("doc_id"), "variant", "start"]
    segments = materialize_with_conf(
        _filter_shared_anchors(_split_into_segments(pieces, length, widths[0])).drop(
            "count"
        )
    )
    deduplicated = materialize_with_conf(
        first_per_group(segments, ["anchor", "digest"], corpus_order)
    )
    candidates = materialize_with_conf(
        _with_content(_filter_shared_anchors(deduplicated), pieces, length)
    )

    fits_in_task = col("count") <= task_stretches
    partitioned = repartition_evenly(
        candidates.filter(fits_in_task), "anchor"
    ).sortWithinPartitions("anchor", *corpus_order)
    run_dfs = [
        lookup_join(
            segments, deduplicated.select(*_POSITION_KEYS), _POSITION_KEYS, "left_anti"
        ).select(*_POSITION_KEYS, "windows"),
        partitioned.mapInArrow(partial(_sort_suffixes, length=length), _RUN_SCHEMA),
    ]
    skewed = candidates.filter(~fits_in_task).selectExpr(
        *_DOCUMENT_KEYS, "start AS offset", "content"
    )
    if not skewed.isEmpty():
        # Recursion terminates: the last anchor is the whole window, so it has one distinct segment.
        run_dfs.append(_find_repeated_runs(skewed, length, widths[1:], task_stretches))
    return materialize_with_conf(strict_union(*run_dfs))


def _remove_spans(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    span_type = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))

    def remove_runs(
        content: pa.BinaryScalar, runs: pa.ListScalar
    ) -> tuple[list, bytes]:
        content_bytes = content.as_py()
        if not runs.is_valid:
            return [], content_bytes
        starts, run_lengths = (column.to_numpy() for column in runs.values.flatten())
        starts, ends = np.sort(starts), np.sort(starts + run_lengths + length - 1)
        has_gap = starts[1:] > ends[:-1]
        starts, ends = (
            starts[np.append(True, has_gap)].tolist(),
            ends[np.append(has_gap, True)].tolist(),
        )
        retained_slices = (
            content_bytes[a:b] for a, b in zip([0, *ends], [*starts, None], strict=True)
        )
        return list(zip(starts, ends, strict=True)), b"".join(retained_slices)

    for batch in split_batches_by_size(batches, "content"):
        spans, retained_bytes = zip(
            *map(remove_runs, batch["content"], batch["runs"]), strict=True
        )
        sizes = pc.binary_length(batch["content"]).cast(pa.int64())
        columns = [
            batch["doc_id"],
            sizes,
            pa.array(spans, span_type),
            pa.array(retained_bytes, pa.binary()),
        ]
        yield pa.record_batch(columns, ["doc_id", "n_bytes", "removed", "kept"])


def remove_repeated_spans(
    documents: DataFrame, length: int = 100, task_stretches: int = 8192
) -> DataFrame:
    """Remove every byte covered by a `length`-byte substring that has an earlier occurrence.

    An occurrence is earlier if its document (doc_id, text) has a smaller id, or if it starts at a
    smaller offset in the same document. Substrings are matched against the original input and
    never cross document boundaries. For every row, returns doc_id, n_bytes, `removed` (maximal
    [start, end) spans) and the `kept` bytes. A span boundary may split a multi-byte character.
    Each task sorts at most `task_stretches` segments per anchor.

    Null text is treated as empty, and null ids sort last. Rows with the same id and text count as
    one document and get the same result; different texts with the same id are ordered by hash.
    Texts are never truncated. Other columns are ignored, and empty input returns no rows.
    """
    texts = documents.select(
        col("doc_id").cast("bigint"),
        F.hash("text").alias("variant"),
        text_bytes().alias("content"),
    )
    widths = [max(1, length // 3), length - length // 8, length]
    repeated_runs = _find_repeated_runs(
        texts.selectExpr("*", "0L AS offset"), length, widths, task_stretches
    )
    runs_by_doc = repeated_runs.groupBy(*_DOCUMENT_KEYS).agg(
        expr("collect_list(struct(start, windows)) AS runs")
    )
    return lookup_join(texts, runs_by_doc, _DOCUMENT_KEYS).mapInArrow(
        partial(_remove_spans, length=length), _RESULT_SCHEMA
    )
