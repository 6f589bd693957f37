"""Exact similarity search on token sets and short strings."""

import json
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_min,
    array_size,
    col,
    collect_list,
    explode,
    from_json,
    levenshtein,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    transform,
    try_divide,
)

from gradetrail.operators.joins import salted_join
from gradetrail.sources.scratch import materialize

_TOKEN_BUCKETS = 16_384
_WORDS_PER_PAGE = 1000

# Floating-point tolerance, so a product such as 0.1 * 30 is not treated as greater than 3.
_TOLERANCE = 1e-9


def jaccard(left: Column | str, right: Column | str) -> Column:
    """Return the Jaccard similarity of two token sets, or null if both are empty."""
    overlap = array_size(array_intersect(left, right))
    return try_divide(overlap, array_size(left) + array_size(right) - overlap)


def find_similar_pairs(
    left: DataFrame, right: DataFrame, threshold: float, only: Column | str = "true"
) -> DataFrame:
    """Return all (left_id, right_id, similarity) in a block with Jaccard similarity >= `threshold`.

    Both sides have the columns `id`, `block` and `tokens` (a set). An id may be in several blocks,
    but a pair is expected to share at most one. `only` is a predicate on `left_id` and `right_id`;
    pairs that fail it are dropped during candidate generation, before being shuffled or scored.

    Uses prefix filtering (Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection").
    With tokens ordered rarest first, two similar sets must share a token in their prefixes, so rows
    are joined only on prefix tokens, and only where enough tokens remain to reach the threshold.
    There are no false negatives, and candidate pairs are then scored on their full token sets.
    """
    left = materialize(left)
    right = materialize(right)
    counts = _bucket_counts(left.unionByName(right))

    def select_prefix_tokens(df: DataFrame, side: str) -> DataFrame:
        columns = (f"{name} AS {side}_{name}" for name in ("id", "size", "remaining"))
        return _explode_prefix_tokens(df, counts, threshold).selectExpr(
            "meeting", *columns
        )

    def select_token_sets(df: DataFrame, side: str) -> DataFrame:
        return df.selectExpr(
            *(f"{name} AS {side}_{name}" for name in ("id", "block", "tokens"))
        )

    min_overlap = (
        f"{threshold / (1 + threshold)}D * (left_size + right_size) - {_TOLERANCE}D"
    )
    # Spark's size estimate assumes one token per set, so hint a merge join to prevent a broadcast.
    prefixes = select_prefix_tokens(left, "left").hint("merge"), select_prefix_tokens(
        right, "right"
    )
    candidates = (
        salted_join(*prefixes, ["meeting"], spread_by="left_id")
        .filter(f"least(left_remaining, right_remaining) >= {min_overlap}")
        .select("left_id", "right_id")
        .filter(only)
        .distinct()
    )
    return (
        candidates.join(select_token_sets(left, "left"), "left_id")
        .join(select_token_sets(right, "right"), "right_id")
        .filter("left_block = right_block")
        .select(
            "left_id",
            "right_id",
            jaccard("left_tokens", "right_tokens").alias("similarity"),
        )
        .filter(col("similarity") >= threshold)
    )


def _bucket(token: Column | str) -> Column:
    return pmod(F.hash(token), lit(_TOKEN_BUCKETS))


def _bucket_counts(df: DataFrame) -> Column:
    """Return the token count for each of a fixed number of hash buckets, as a constant array."""
    tokens = df.select(explode("tokens").alias("token"))
    counts_by_bucket = dict(tokens.groupBy(_bucket("token")).count().collect())
    counts = [counts_by_bucket.get(bucket, 0) for bucket in range(_TOKEN_BUCKETS)]
    return from_json(lit(json.dumps(counts)), "array<bigint>")


def _explode_prefix_tokens(
    df: DataFrame, counts: Column, threshold: float
) -> DataFrame:
    """Emit a join key (`meeting`) per prefix token. Similar sets must share at least one.

    Any fixed token order is correct; rarest first is only an optimization. Tokens are therefore
    ranked by their bucket's count plus their hash as a fraction, and each set is sorted within its
    row. Rank collisions only produce extra candidate pairs.
    """
    ranks = transform(
        "tokens", lambda token: counts[_bucket(token)] + F.hash(token) / 2**32
    )
    prefix_length = f"int(size - ceil({threshold}D * size - {_TOLERANCE}D) + 1)"
    return (
        df.withColumns({"ranks": sort_array(ranks), "size": array_size("tokens")})
        .selectExpr(
            "*", f"posexplode(slice(ranks, 1, {prefix_length})) AS (index, rank)"
        )
        .selectExpr(
            "xxhash64(block, rank) AS meeting",
            "id",
            "size",
            "size - index AS remaining",
        )
    )


def nearest_by_edit_distance(
    rows: DataFrame, text: str, vocabulary: DataFrame, word: str
) -> DataFrame:
    """Add the nearest vocabulary word's columns and Levenshtein `distance` to each distinct row.

    Ties go to the first word in code point order; an empty vocabulary gives nulls. There is no
    maximum distance, so every word must be compared. The vocabulary is packed into pages of about
    a thousand words, and a row scans each page without exploding it, keeping only the best match.
    """
    num_pages = max(1, math.ceil(vocabulary.count() / _WORDS_PER_PAGE))
    entry = struct(word, *(name for name in vocabulary.columns if name != word))
    pages = vocabulary.groupBy(pmod(F.hash(word), lit(num_pages)).alias("_page")).agg(
        collect_list(entry).alias("_entries")
    )

    def score_candidate(candidate: Column) -> Column:
        distance = levenshtein(text, candidate[word])
        return struct(distance.alias("distance"), candidate.alias("entry"))

    return (
        rows.withColumn("_page", explode(sequence(lit(0), lit(num_pages - 1))))
        .join(pages, "_page", "left")
        .groupBy(*rows.columns)
        .agg(F.min(array_min(transform("_entries", score_candidate))).alias("_nearest"))
        .select(*rows.columns, "_nearest.distance", "_nearest.entry.*")
    )
