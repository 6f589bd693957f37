"""Bloom filter semi and anti joins that keep or drop a few rows without shuffling the rest."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    expr,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from gradetrail.operators.checks import strict_union
from gradetrail.operators.joins import is_broadcastable, lookup_join, semi_join

_MAYBE_MATCH = "_suspect"

# Each key sets three bits in one word of the Bloom filter. The largest filter is a 64 MB broadcast,
# which rules out 99% of non-matching rows at up to 8 million keys, and half of them at 60 million.
_KEYS_PER_WORD = 4
_MOST_WORDS = 1 << 21


def _flag_possible_matches(
    rows: DataFrame, other_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Flag all rows with keys in `other_df`, plus some false positives, without shuffling them."""
    num_words = min(other_df.count() // _KEYS_PER_WORD + 1, _MOST_WORDS)
    key_hash = xxhash64(*(col(key).try_cast(rows.schema[key].dataType) for key in keys))
    word_index = pmod(shiftright(key_hash, 18), lit(num_words))
    bit_positions = (
        shiftright(key_hash, shift).bitwiseAND(63).cast("int") for shift in (0, 6, 12)
    )
    first, second, third = (
        call_function("shiftleft", expr("1L"), pos) for pos in bit_positions
    )
    mask = first.bitwiseOR(second).bitwiseOR(third)

    bloom_filter = other_df.groupBy(word_index.alias("_word")).agg(
        bit_or(mask).alias("_bits")
    )
    probed = rows.join(broadcast(bloom_filter), word_index == col("_word"), "left")
    is_possible_match = col("_bits").bitwiseAND(mask).eqNullSafe(mask)
    return probed.select(*rows.columns, is_possible_match.alias(_MAYBE_MATCH))


def bloom_semi_join(
    rows: DataFrame, other_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return exactly the rows whose keys appear in `other_df`; the complement of `bloom_anti_join`.

    `rows` is read once, and `other_df` multiple times.
    """
    other_df = other_df.select(*keys)
    if not is_broadcastable(other_df):
        rows = (
            _flag_possible_matches(rows, other_df, keys)
            .filter(_MAYBE_MATCH)
            .drop(_MAYBE_MATCH)
        )
    return semi_join(rows, other_df, keys)


def bloom_anti_join(
    rows: DataFrame, other_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return exactly the rows whose keys do not appear in `other_df`, using null-safe equality.

    If `other_df` is too large to broadcast, a Bloom filter of bounded size is broadcast instead,
    and only possible matches are shuffled. Both sides are then read more than once, so they should
    be materialized.
    """
    other_df = other_df.select(*keys)
    if is_broadcastable(other_df):
        return lookup_join(rows, other_df, keys, "left_anti")
    flagged = _flag_possible_matches(rows, other_df, keys)
    false_positives = lookup_join(
        flagged.filter(_MAYBE_MATCH), other_df.distinct(), keys, "left_anti"
    )
    return strict_union(flagged.filter(~col(_MAYBE_MATCH)), false_positives).drop(
        _MAYBE_MATCH
    )
