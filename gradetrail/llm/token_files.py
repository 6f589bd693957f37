"""Count tokens per document in flat, unindexed token files.

Each file contains only little-endian token ids, with an end-of-document id after each document.
Files are split into blocks that tasks read and scan independently. A document may start many
blocks before its separator, so a prefix scan over the blocks carries the last separator forward.
Only one row per block is shuffled, never the tokens themselves.
"""

from collections.abc import Iterator
from functools import partial
from string import punctuation
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lit

from gradetrail.llm.arrays import to_list_array
from gradetrail.llm.steps import materialize_with_conf
from gradetrail.operators.joins import repartition_evenly


def list_token_files(
    spark: SparkSession, folder: str, pattern: str = "*.bin"
) -> DataFrame:
    """Return the path and length of non-empty files in `folder` without reading their content."""
    files = spark.read.load(folder, format="binaryFile", pathGlobFilter=pattern)
    return files.selectExpr("_metadata.file_path AS path", "length")


def _scan_separators(
    batches: Iterator[pa.RecordBatch], separator: int, token_bytes: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_idx, block in enumerate(batch.to_pylist()):
            filesystem, path = FileSystem.from_uri(
                quote(block["path"], safe=punctuation)
            )
            with filesystem.open_input_file(path) as file:
                content = file.read_at(
                    block["size"] * token_bytes, block["first"] * token_bytes
                )
            tokens = np.frombuffer(content, f"<u{token_bytes}", count=block["size"])
            positions = block["first"] + np.flatnonzero(tokens == separator)
            yield batch[row_idx : row_idx + 1].append_column(
                "separators", to_list_array(positions, [len(positions)])
            )


def count_tokens(
    files: DataFrame,
    separator: int,
    token_bytes: int = 2,
    tokens_per_block: int = 1 << 22,
) -> DataFrame:
    """Count tokens per document in `files` (path as a pyarrow-readable URI, length in bytes).

    Returns one row per document: path, doc_no and start (both zero-based per file), n_tokens
    excluding the separator, and a `terminated` flag. Consecutive separators delimit an empty
    document. Tokens after a file's last separator form an unterminated document, and a trailing
    partial token is ignored. Duplicate file entries count once, and rows with a null path or
    length are dropped. A document may span any number of blocks. Other columns are ignored, and
    empty input returns no rows.
    """
    file_totals = (
        files.selectExpr("path", f"length DIV {token_bytes} AS total")
        .dropna()
        .distinct()
    )
    blocks = (
        file_totals.filter("total > 0")
        .selectExpr(
            "*", f"explode(sequence(0, total - 1, {tokens_per_block})) AS first"
        )
        .selectExpr("*", f"least({tokens_per_block}, total - first) AS size")
    )
    scanned_blocks = materialize_with_conf(
        repartition_evenly(blocks, "path", "first").mapInArrow(
            partial(_scan_separators, separator=separator, token_bytes=token_bytes),
            "path string, total bigint, first bigint, size bigint, separators array<bigint>",
        )
    )

    # The window aggregates only two values per block: a few megabytes for a terabyte file.
    preceding_blocks = (
        Window.partitionBy("path")
        .orderBy("first")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_stats = scanned_blocks.selectExpr(
        "path", "first", "size(separators) AS found", "array_max(separators) AS last"
    ).select(
        "path",
        "first",
        coalesce(F.sum("found").over(preceding_blocks), lit(0)).alias("found_before"),
        coalesce(F.max("last").over(preceding_blocks), lit(-1)).alias("last_before"),
    )
    is_unterminated = (
        "first + size = total AND NOT array_contains(separators, total - 1)"
    )
    spans_expr = """transform(ends, (stop, n) ->
        named_struct('start', coalesce(get(ends, n - 1), last_before) + 1, 'stop', stop))"""
    return (
        scanned_blocks.join(prefix_stats, ["path", "first"])
        .withColumn(
            "ends",
            expr(f"if({is_unterminated}, separators || array(total), separators)"),
        )
        .selectExpr(
            "path", "total", "found_before", f"posexplode({spans_expr}) AS (n, span)"
        )
        .selectExpr(
            "path",
            "found_before + n AS doc_no",
            "span.start",
            "span.stop - span.start AS n_tokens",
            "span.stop < total AS terminated",
        )
    )
