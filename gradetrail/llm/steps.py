"""Shared helpers for multi-step operators: materialization, Bloom filtering and skew handling."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    expr,
    lit,
    make_valid_utf8,
    pmod,
    xxhash64,
)

from gradetrail.operators.joins import salted_lookup
from gradetrail.sources.scratch import materialize

_MATERIALIZE_CONF = {
    # A step's shuffle files are no longer needed once its output is materialized.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Python workers retain the memory allocated for their largest batch.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}

# The Bloom filter uses 16 bits per key, capped at 32 MB.
_KEYS_PER_WORD = 4
_MAX_FILTER_WORDS = 1 << 22


def materialize_with_conf(
    df: DataFrame, write: Callable[[DataFrame], DataFrame] = materialize
) -> DataFrame:
    """Materialize `df` via `write`, with temporary settings that save executor disk and memory."""
    conf = df.sparkSession.conf
    original_conf = {name: conf.get(name) for name in _MATERIALIZE_CONF}
    try:
        for name, value in _MATERIALIZE_CONF.items():
            conf.set(name, value)
        return write(df)
    finally:
        for name, value in original_conf.items():
            conf.set(name, value)


def bloom_prefilter(df: DataFrame, wanted: DataFrame, key: str) -> DataFrame:
    """Keep rows whose 64-bit hash `key` is in `wanted`, plus some false positives.

    Use this to prune wide rows before an exact join without shuffling `df`. The filter size is
    capped, so beyond roughly a hundred million keys only the false positive rate grows.
    """
    bitmap = np.zeros(
        min(wanted.count() // _KEYS_PER_WORD + 1, _MAX_FILTER_WORDS), np.int64
    )
    keys_by_word = wanted.groupBy(expr(f"pmod({key} >> 6, {len(bitmap)})"))
    word_indices, bitmasks = (
        keys_by_word.agg(expr(f"bit_or(1L << int({key} & 63))")).toArrow().columns
    )
    bitmap[word_indices.to_numpy()] = bitmasks.to_numpy()
    broadcast_bitmap = df.sparkSession.sparkContext.broadcast(bitmap)

    def filter_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch[key].to_numpy()
            bitmap = broadcast_bitmap.value
            yield batch.filter(
                (bitmap[(keys >> 6) % len(bitmap)] >> (keys & 63)) & 1 == 1
            )

    return df.mapInArrow(filter_batches, df.schema)


def valid_text(text_col: str = "text") -> Column:
    """Return decodable text, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(text_col, lit("")))


def text_bytes(text_col: str = "text") -> Column:
    """Return the raw bytes of a text column, treating null as empty."""
    return coalesce(text_col, lit("")).cast("binary")


def assign_blocks(
    df: DataFrame, keys: Sequence[str], weight: Column, spread_by: str
) -> DataFrame:
    """Add a `block` salt that splits each key's rows into groups of total `weight` about 1."""
    skewed_keys = (
        df.groupBy(*keys).agg(ceil(F.sum(weight)).alias("blocks")).filter("blocks > 1")
    )
    with_block_counts = salted_lookup(
        df, materialize(skewed_keys), keys, spread_by=[spread_by]
    )
    block = pmod(xxhash64(spread_by, *keys), coalesce("blocks", lit(1)))
    return with_block_counts.withColumn("block", block).drop("blocks")
