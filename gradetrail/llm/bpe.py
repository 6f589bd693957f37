"""BPE encoding with chunk-level deduplication, and decoding.

Texts are split by content-defined chunking with a rolling hash, so a passage produces the same
chunks in every document that contains it. Chunks that occur more than once in the corpus are
encoded once and joined back to their documents. A chunk boundary may fall inside a token, so each
boundary is re-encoded in a window that expands until it matches the encodings on both sides.
A text that contains one of the tokenizer's added tokens is treated as a single chunk.

Token ids exactly match those of the `tokenizers` library without added special tokens. They are
stored as little-endian uint32 bytes, readable with `numpy.frombuffer(ids, "<u4")`.
"""

import re
from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import partial
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    collect_list,
    count,
    expr,
    first,
    map_from_entries,
    struct,
    xxhash64,
)

from gradetrail.llm.arrays import split_batches_by_size, chunk_slices, rolling_hashes
from gradetrail.llm.codec import TOKEN_ID_DTYPE, Codec, BroadcastCodec
from gradetrail.llm.steps import materialize_with_conf, valid_text
from gradetrail.operators.joins import salted_lookup_by_count, lookup_join

_WORD_START = re.compile(r" (?=\S)")
_MAX_WORD_LENGTH = 64
_HASH_WIDTH = 32
_FIRST_REACH = 12


def chunk_bounds(text: str, chunk_chars: int) -> list[tuple[int, int]]:
    """Return (start, end) offsets of content-defined chunks of about `chunk_chars` characters."""
    code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    matches = np.flatnonzero(
        rolling_hashes(code_points[:-1], _HASH_WIDTH) < 2**32 // chunk_chars
    )
    candidates = matches[np.diff(matches, prepend=0) >= chunk_chars // 8] + _HASH_WIDTH
    # Skip boundaries deep inside a word, since repairing one would re-encode the whole word.
    boundaries = (
        c
        for c in candidates.tolist()
        if _WORD_START.search(text, c - _MAX_WORD_LENGTH, c)
    )
    return list(pairwise([0, *boundaries, len(text)]))


def _chunk_id(chunk: str) -> bytes:
    return xxhash.xxh3_128_digest(chunk.encode())


def _boundary_windows(
    text: str, boundary: int, end: int
) -> Iterator[tuple[str, str, str]]:
    """Yield expanding word-aligned windows around a boundary as (before, after, combined)."""
    start = boundary
    stop = boundary
    step = _FIRST_REACH
    while True:
        start -= step
        while start > 0 and not _WORD_START.match(text, start):
            start = text.rfind(" ", 0, start)
        next_word = _WORD_START.search(text, stop + step, end)
        start = max(start, 0)
        stop = next_word.start() if next_word else end
        step = 2 * step
        yield text[start:boundary], text[boundary:stop], text[start:stop]


class _EncodingCache(dict):
    """Token ids keyed by text. Initial texts are batch-encoded; misses are encoded on demand."""

    def __init__(self, codec: Codec, initial_texts: Sequence[str]):
        super().__init__(zip(initial_texts, codec.encode(initial_texts), strict=True))
        self._codec = codec

    def __missing__(self, text: str) -> bytes:
        return self._codec.encode_whole(text)


def _merge_chunk_encodings(
    text: str, bounds: list[tuple[int, int]], encodings: _EncodingCache
) -> bytes:
    """Merge the token ids of a text's chunks, re-encoding around each chunk boundary.

    A window is accepted if its edges are token boundaries on both sides and re-encoding it gives
    the same first and last tokens. No BPE merge can then cross its edges, so the result is exact.
    """
    ids = bytearray(encodings[text[: bounds[0][1]]])
    id_size = TOKEN_ID_DTYPE.itemsize
    for start, end in bounds[1:]:
        chunk_tokens = encodings[text[start:end]]
        for before, after, combined in _boundary_windows(text, start, end):
            left = encodings[before]
            right = encodings[after]
            window = encodings[combined]
            left_matches = ids.endswith(left) and window[:id_size] == left[:id_size]
            right_matches = (
                chunk_tokens.startswith(right) and window[-id_size:] == right[-id_size:]
            )
            if (left_matches or len(before) == start) and (
                right_matches or len(after) == end - start
            ):
                ids[len(ids) - len(left) :] = window + chunk_tokens[len(right) :]
                break
    return bytes(ids)


def encode_by_chunks(
    codec: Codec,
    texts: Sequence[str],
    chunk_chars: int,
    shared_encodings: Mapping[bytes, bytes],
) -> list[bytes]:
    """Encode each text by chunk, reusing token ids from `shared_encodings` where available."""

    def get_bounds(text: str) -> list[tuple[int, int]]:
        has_added_token = codec.holds_added_token(text)
        return [(0, len(text))] if has_added_token else chunk_bounds(text, chunk_chars)

    chunked_texts = [(text, get_bounds(text)) for text in texts]
    reused_encodings, texts_to_encode = {}, []
    for text, bounds in chunked_texts:
        for start, end in bounds:
            if (
                chunk_tokens := shared_encodings.get(_chunk_id(text[start:end]))
            ) is None:
                texts_to_encode.append(text[start:end])
            else:
                reused_encodings[text[start:end]] = chunk_tokens
            if start:
                texts_to_encode += next(_boundary_windows(text, start, end))
    encodings = _EncodingCache(codec, texts_to_encode)
    encodings.update(reused_encodings)
    return [
        _merge_chunk_encodings(text, bounds, encodings)
        for text, bounds in chunked_texts
    ]


def _split_into_chunks(df: DataFrame, chunk_chars: int) -> DataFrame:
    """Return (chunk_id, chunk, row_key) for each distinct chunk of each input row."""
    chunks_type = pa.list_(pa.struct({"chunk_id": pa.binary(), "chunk": pa.string()}))

    def get_distinct_chunks(text: str) -> list[tuple[bytes, str]]:
        chunks = dict.fromkeys(
            text[start:end] for start, end in chunk_bounds(text, chunk_chars)
        )
        return [(_chunk_id(chunk), chunk) for chunk in chunks]

    def explode_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches, "text"):
            chunks = pa.array(
                map(get_distinct_chunks, batch["text"].to_pylist()), chunks_type
            )
            keys = batch["row_key"].take(chunks.value_parent_indices())
            yield pa.RecordBatch.from_struct_array(chunks.flatten()).append_column(
                "row_key", keys
            )

    return df.mapInArrow(
        explode_chunks, "chunk_id binary, chunk string, row_key bigint"
    )


def _compress_values(values: Iterable[bytes]) -> pa.Array:
    """Compress values with zstd, since texts and token ids dominate the shuffle size."""
    return pa.array(map(zstandard.ZstdCompressor().compress, values), pa.binary())


def _compress_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        compressed = _compress_values(text.as_buffer() for text in batch["text"])
        yield batch.drop_columns("text").append_column("packed", compressed)


def _split_by_uncompressed_size(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    sizes = [
        zstandard.frame_content_size(frame.as_buffer()) for frame in batch["packed"]
    ]
    return (batch[span] for span in chunk_slices(sizes))


def _encode_batches(
    batches: Iterator[pa.RecordBatch],
    codec: BroadcastCodec,
    chunk_chars: int,
    with_decoded: bool,
) -> Iterator[pa.RecordBatch]:
    decompress = zstandard.ZstdDecompressor().decompress
    for batch in chain.from_iterable(map(_split_by_uncompressed_size, batches)):
        texts = [decompress(frame).decode() for frame in batch["packed"].to_pylist()]
        shared_entries = chain.from_iterable(batch["lent"].drop_null().to_pylist())
        shared_encodings = {
            chunk_id: decompress(frame) for chunk_id, frame in shared_entries
        }
        encoded = encode_by_chunks(codec.value, texts, chunk_chars, shared_encodings)
        columns = {"doc_id": batch["doc_id"], "ids": pa.array(encoded, pa.binary())}
        if with_decoded:
            columns["decoded"] = codec.value.decode(encoded)
        yield pa.record_batch(columns)


def encode_documents(
    documents: DataFrame,
    tokenizer_file: str,
    chunk_chars: int = 1024,
    with_decoded: bool = False,
) -> DataFrame:
    """Encode (doc_id, text) rows, returning doc_id, ids, n_tokens and optionally `decoded`.

    `tokenizer_file` is a BPE tokenizer's JSON file; relative paths are resolved against
    TOKENIZER_DIR. Truncation and padding are not applied. Null text is treated as empty. Rows with
    null or duplicate ids are encoded normally, and other columns are dropped. Texts of any length
    are encoded in full, and empty input returns no rows.
    """
    codec = BroadcastCodec(documents.sparkSession, tokenizer_file)
    # Hash collisions are harmless: the affected rows just receive extra, unused chunk encodings.
    row_key = xxhash64("doc_id", "text").alias("row_key")
    keyed_docs = documents.select("doc_id", row_key, valid_text().alias("text"))
    chunks = _split_into_chunks(keyed_docs, chunk_chars)

    @arrow_udf("binary")
    def encode_and_compress(texts: pa.Array) -> pa.Array:
        return _compress_values(codec.value.encode(texts.to_pylist()))

    shared_chunks = materialize_with_conf(
        chunks.groupBy("chunk_id")
        .agg(count("*").alias("count"), first("chunk").alias("chunk"))
        .filter("count > 1")
        .select("chunk_id", "count", encode_and_compress("chunk").alias("ids"))
    )
    chunk_refs = chunks.select("row_key", "chunk_id").distinct()
    encodings_by_row = (
        salted_lookup_by_count(
            chunk_refs, shared_chunks, ["chunk_id"], "inner", spread_by=["row_key"]
        )
        .groupBy("row_key")
        .agg(map_from_entries(collect_list(struct("chunk_id", "ids"))).alias("lent"))
    )
    doc_id_ddl = f"doc_id {keyed_docs.schema['doc_id'].dataType.simpleString()}"
    compressed_docs = keyed_docs.mapInArrow(
        _compress_texts, f"{doc_id_ddl}, row_key bigint, packed binary"
    )
    encoded_docs = lookup_join(
        compressed_docs, encodings_by_row, ["row_key"]
    ).mapInArrow(
        partial(
            _encode_batches,
            codec=codec,
            chunk_chars=chunk_chars,
            with_decoded=with_decoded,
        ),
        f"{doc_id_ddl}, ids binary" + ", decoded string" * with_decoded,
    )
    return encoded_docs.withColumn(
        "n_tokens", expr(f"length(ids) DIV {TOKEN_ID_DTYPE.itemsize}")
    )


def decoded(spark: SparkSession, ids: Column | str, tokenizer_file: str) -> Column:
    """Decode a column of token ids to text, keeping special tokens and preserving nulls."""
    codec = BroadcastCodec(spark, tokenizer_file)

    @arrow_udf("string")
    def decode_ids(token_ids: pa.Array) -> pa.Array:
        texts = codec.value.decode(token_ids.fill_null(b"").to_pylist())
        return pc.if_else(token_ids.is_valid(), texts, None)

    return decode_ids(ids)
