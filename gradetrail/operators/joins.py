"""Skew-aware joins that distribute hot keys across tasks.

A side is broadcast only if its measured size is within Spark's broadcast threshold or, for packed
lookups, within a separately configured limit.
"""

import logging
import math
from collections.abc import Sequence
from contextlib import suppress

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    floor,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    try_element_at,
    unix_date,
    xxhash64,
)

_log = logging.getLogger(__name__)

_SALT = "_salt"
_ROW_POSITION = "_place"

# Key counts are estimated from a sample, and a key gets one salt per `_ROWS_PER_SALT` rows. A key
# outside the top 100 has under 1% of the rows, and is left to adaptive query execution (AQE).
_SAMPLE_FRACTION = 0.01
_ROWS_PER_SALT = 10_000
_MAX_HOT_KEYS = 100

# A packed row costs two bigints plus its share of the page overhead in an executor's hash table.
PACKED_BYTES_SETTING = "spark.gradetrail.packedLookup.maxBytes"
_DEFAULT_PACKED_BYTES = 512 << 20
_BYTES_PER_PACKED_ROW = 20
_ROWS_PER_PAGE = 32


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def estimate_size_in_bytes(table: DataFrame) -> int:
    """Return Spark's size estimate for a table, which is the file size for a direct file scan."""
    return table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def _get_broadcast_threshold(table: DataFrame) -> int:
    return table.sparkSession._jconf.autoBroadcastJoinThreshold()


def is_broadcastable(table: DataFrame) -> bool:
    """Return whether the table's estimated size is within Spark's broadcast threshold."""
    return estimate_size_in_bytes(table) <= _get_broadcast_threshold(table)


def _with_row_position(rows: DataFrame) -> DataFrame:
    """Add a number that distinguishes exact duplicate rows and is stable across task retries.

    Rows read directly from Parquet use their row index in the file. Other rows may reach a retried
    task in a different order, so they are sorted by a content hash before being numbered.
    """
    with suppress(AnalysisException):
        metadata = rows.metadataColumn("_metadata")
        if "row_index" in rows.select(metadata).schema[0].dataType.names:
            return rows.withColumn(
                _ROW_POSITION, F.hash(spark_partition_id(), metadata["row_index"])
            )
    sorted_df = rows.sortWithinPartitions(xxhash64(*rows.columns))
    return sorted_df.withColumn(_ROW_POSITION, monotonically_increasing_id())


def repartition_evenly(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition rows across all shuffle partitions ahead of a step with high fan-out."""
    return rows.repartition(get_shuffle_partitions(rows), *keys)


def lookup_join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join `rows` to `table` on null-safe keys, with a plan that lets AQE split skewed partitions.

    AQE splits a skewed partition only if both sides come directly from a shuffle and no later step
    relies on the join's partitioning. A plain join next to an aggregate on the same key does not
    qualify. Null-safe keys are hashed differently from grouping keys, so this join gets its own
    shuffles.
    """
    key_aliases = {key: f"_other_{key}" for key in keys}
    condition = " AND ".join(f"`{key}` <=> `{key_aliases[key]}`" for key in keys)
    return rows.join(
        table.withColumnsRenamed(key_aliases), F.expr(condition), how
    ).drop(*key_aliases.values())


def salted_lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    spread_by: Sequence[str] = (),
    like: DataFrame | None = None,
) -> DataFrame:
    """Run a `lookup_join` that salts only the hot keys of `rows`, detected first by a Spark job.

    AQE measures skew in compressed bytes, so it misses hot keys whose rows are very similar. This
    counts rows instead. If `rows` is expensive to compute, pass a DataFrame with the same keys as
    `like` to count in its place. The salt is derived from `spread_by` and the row position, so
    exact duplicates are distributed too.

    If the table is small enough to broadcast, the rows are not shuffled and salting is skipped.
    """
    if is_broadcastable(table):
        return lookup_join(rows, table, keys, how)

    key_hash = _key_hash(rows, keys)
    sample = (
        (rows if like is None else like)
        .select(key_hash)
        .sample(_SAMPLE_FRACTION, seed=0)
    )
    key_counts = sample.groupBy("digest").agg(
        (F.count("*") / _SAMPLE_FRACTION).alias("count")
    )
    num_salts = _salts_per_key(key_counts, key_hash, keys)
    if num_salts is None:
        return lookup_join(rows, table, keys, how)
    salt = F.hash(_ROW_POSITION, *spread_by)
    return _lookup_by_salt(
        _with_row_position(rows), table, keys, how, salt, num_salts
    ).drop(_ROW_POSITION)


def can_pack(table: DataFrame) -> bool:
    """Return whether broadcasts are enabled and the row count fits the `packed_lookup` limit."""
    max_bytes = int(
        table.sparkSession.conf.get(PACKED_BYTES_SETTING, str(_DEFAULT_PACKED_BYTES))
    )
    return (
        _get_broadcast_threshold(table) >= 0
        and table.count() * _BYTES_PER_PACKED_ROW <= max_bytes
    )


def packed_lookup(rows: DataFrame, table: DataFrame, key: str, value: str) -> DataFrame:
    """Inner join a table of one integer `value` per unique integer key, without shuffling `rows`.

    The table must pass `can_pack`. It is broadcast as pages, each holding an array of keys and an
    array of values, which uses a third of the memory of a hash table with one row per key.
    """
    num_pages = max(1, table.count() // _ROWS_PER_PAGE)
    page_id = F.expr(f"pmod(xxhash64(bigint({key})), {num_pages})")
    packed = (
        table.groupBy(page_id.alias("_page"))
        .agg(collect_list(struct(key, value)).alias("pairs"))
        .selectExpr("_page", f"pairs.{key} AS _keys", f"pairs.{value} AS _values")
    )
    condition = (page_id == col("_page")) & F.expr(f"array_contains(_keys, {key})")
    matched_value = F.expr(f"element_at(_values, int(array_position(_keys, {key})))")
    return (
        rows.join(broadcast(packed), condition)
        .withColumn(value, matched_value)
        .drop(*packed.columns)
    )


def salted_lookup_by_count(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str,
    *,
    spread_by: Sequence[str],
) -> DataFrame:
    """Run a `salted_lookup` using the per-key row counts in the table's `count` column.

    `rows` is computed only once. `spread_by` must distinguish the rows within a key.
    """
    key_hash = _key_hash(rows, keys)
    key_counts = table.select(key_hash, "count")
    num_salts = (
        None if is_broadcastable(table) else _salts_per_key(key_counts, key_hash, keys)
    )
    if num_salts is None:
        return lookup_join(rows, table, keys, how)
    return _lookup_by_salt(rows, table, keys, how, F.hash(*spread_by), num_salts)


def _key_hash(rows: DataFrame, keys: Sequence[str]) -> Column:
    # Equal keys of different types must have the same hash, or their salts would not match.
    cast_keys = (col(key).try_cast(rows.schema[key].dataType) for key in keys)
    return xxhash64(*cast_keys).alias("digest")


def _salts_per_key(
    key_counts: DataFrame, key_hash: Column, keys: Sequence[str]
) -> Column | None:
    """Return each key's salt count, based on the `count` per `digest`, or None if no key is hot."""
    hot_keys = (
        key_counts.filter(f"count > {_ROWS_PER_SALT}")
        .orderBy(desc("count"))
        .take(_MAX_HOT_KEYS)
    )
    if not hot_keys:
        return None
    _log.info("Salting %d hot values of (%s)", len(hot_keys), ", ".join(keys))
    max_salts = 4 * get_shuffle_partitions(key_counts)
    map_entries = ", ".join(
        f"{key}L, {min(math.ceil(count / _ROWS_PER_SALT), max_salts)}"
        for key, count in hot_keys
    )
    return coalesce(try_element_at(F.expr(f"map({map_entries})"), key_hash), lit(1))


def _lookup_by_salt(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str,
    salt: Column,
    num_salts: Column,
) -> DataFrame:
    salted = rows.withColumn(_SALT, pmod(salt, num_salts))
    replicated = table.withColumn(_SALT, explode(sequence(lit(0), num_salts - 1)))
    return lookup_join(salted, replicated, [*keys, _SALT], how).drop(_SALT)


def semi_join(rows: DataFrame, other_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose keys appear in `other_df`."""
    return lookup_join(rows, other_df.select(*keys).distinct(), keys, "left_semi")


def anti_join(rows: DataFrame, other_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose keys do not appear in `other_df`."""
    return lookup_join(rows, other_df.select(*keys).distinct(), keys, "left_anti")


def flag_matches(
    rows: DataFrame, other_df: DataFrame, keys: Sequence[str], flag_column: str
) -> DataFrame:
    """Add a non-null boolean column indicating whether the row's keys appear in `other_df`."""
    flagged_keys = other_df.select(*keys).distinct().withColumn(flag_column, lit(True))
    return lookup_join(rows, flagged_keys, keys).withColumn(
        flag_column, col(flag_column).isNotNull()
    )


def compute_join_cardinality(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return one row of counts for a null-safe join of two key tables, without running the join.

    Keys are counted on both sides with partial aggregation, so hot keys cost nothing extra.
    """
    keys = [f"key_{i}" for i, _ in enumerate(left.columns)]
    combined = left.select("*", lit(True)).union(right.select("*", lit(False)))
    per_key = combined.toDF(*keys, "is_left").groupBy(*keys)
    metrics = {
        "left_rows": "lefts",
        "right_rows": "rights",
        "left_unmatched": "if(rights = 0, lefts, 0)",
        "right_unmatched": "if(lefts = 0, rights, 0)",
        "matched_pairs": "lefts * rights",
    }
    return per_key.agg(
        F.expr("count_if(is_left) AS lefts"), F.expr("count_if(NOT is_left) AS rights")
    ).selectExpr(
        *(f"coalesce(sum({expr}), 0) AS {name}" for name, expr in metrics.items())
    )


def salted_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], spread_by: str
) -> DataFrame:
    """Run a salted inner join for keys that may have many rows on both sides.

    Many-to-many keys skew the output, which row counts on either input do not reveal. All left
    rows are therefore salted by `spread_by`, and each right row is replicated to the salts in use
    for its key: once for a typical key, and at most once per shuffle partition for a hot key.
    """
    salt = pmod(xxhash64(spread_by), lit(get_shuffle_partitions(left)))
    salted = left.withColumn(_SALT, salt)
    replicated = lookup_join(
        right, salted.select(*keys, _SALT).distinct(), keys, "inner"
    )
    return salted.join(replicated, [*keys, _SALT]).drop(_SALT)


def date_bucket(day: Column | str, reach: int) -> Column:
    """Assign a date to a bucket of `reach` days, for use as an equi-join key on nearby dates."""
    return floor(unix_date(day) / reach)


def adjacent_date_buckets(day: Column | str, reach: int) -> Column:
    """Return the three `date_bucket` values that cover all dates within `reach` days of `day`."""
    bucket = date_bucket(day, reach)
    return sequence(bucket - 1, bucket + 1)
