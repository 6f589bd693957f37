"""Mix sources to target weights using hash-based sampling, without sorting any documents.

Every document has a deterministic sampling hash, `draw`. A source is repeated in full as often as
its target allows, and documents whose hash is below a threshold get one extra copy. The threshold
comes from a histogram of word counts by the hash's leading bits; only the bucket that reaches the
target is refined, using the next bits. A larger budget only raises thresholds, so smaller mixes are
subsets of larger ones.
"""

from collections.abc import Mapping, Sequence
from itertools import chain

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    create_map,
    explode,
    expr,
    get,
    least,
    lit,
    regexp_count,
    shiftright,
    shiftrightunsigned,
    struct,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from gradetrail.operators.checks import strict_union
from gradetrail.operators.joins import lookup_join, salted_lookup
from gradetrail.operators.ordered import OrderedGroups
from gradetrail.sources.scratch import materialize, tidy

# Weights keyed by source, or a sequence cycled over the sources in code point order, nulls last.
Weights = Mapping[str, float] | Sequence[float]

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_SAMPLING_HASH_BITS = 60
_BUCKET_BITS = 12
_QUOTA_KEY = ("source", "budget")


def _sampling_hash(seed: int) -> Column:
    sampling_key = coalesce(col("doc_id").cast("string"), "text")
    return shiftrightunsigned(
        xxhash64(lit(seed), sampling_key), 64 - _SAMPLING_HASH_BITS
    ).alias("draw")


def _measure_documents(documents: DataFrame, seed: int) -> DataFrame:
    word_count = coalesce(regexp_count("text", lit(_WORD_PATTERN)), lit(0)).cast(
        "bigint"
    )
    return materialize(
        documents.select(
            "doc_id", "source", word_count.alias("size"), _sampling_hash(seed)
        )
    )


def _with_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    if isinstance(weights, Mapping):
        entries = chain.from_iterable(
            (name, float(value)) for name, value in weights.items()
        )
        weight = try_element_at(create_map(*map(lit, entries)), "source")
        return sources.withColumn("weight", coalesce(weight, lit(0.0)))
    ordered_sources = OrderedGroups.of(
        sources.selectExpr("*", "0 AS corpus", "source IS NULL AS unnamed"),
        keys=["corpus"],
        order=["unnamed", "source"],
    )
    weight_index = ((col("place") - 1) % len(weights)).cast("int")
    weight = get(lit([float(value) for value in weights]), weight_index)
    return ordered_sources.numbered("place").rows.select(
        *sources.columns, weight.alias("weight")
    )


def _allocate_budget(sources: DataFrame, budget: float, most_repeats: int) -> DataFrame:
    """Allocate the budget by weight, iteratively redistributing the excess from capped sources."""
    limit = col("source_size") * most_repeats
    weight = col("weight")
    scale = 0.0
    while True:
        is_capped = limit < weight * scale
        remaining = F.sum("source_size") * budget - F.sum(
            when(is_capped, limit).otherwise(0)
        )
        (new_scale,) = sources.agg(
            try_divide(remaining, F.sum(when(~is_capped, weight)))
        ).first()
        if new_scale is None or new_scale <= scale:
            target = least(limit.cast("double"), weight * scale)
            return sources.withColumns({"budget": lit(float(budget)), "target": target})
        scale = new_scale


def _compute_thresholds(measured: DataFrame, quotas: DataFrame) -> DataFrame:
    """For each quota, find the hash threshold that samples closest to `wanted` words."""
    pending = quotas.selectExpr(*_QUOTA_KEY, "wanted", "0L AS prefix")
    resolved = []
    # Each window partition is one histogram, so it has at most 2 ** _BUCKET_BITS rows.
    running_total = F.sum("words").over(
        Window.partitionBy(*_QUOTA_KEY).orderBy("bucket")
    )
    for shift in range(_SAMPLING_HASH_BITS, 0, -_BUCKET_BITS):
        hashes = measured.filter("size > 0").withColumn(
            "prefix", shiftright("draw", shift)
        )
        histograms = (
            salted_lookup(
                hashes, pending, ["source", "prefix"], "inner", spread_by=["draw"]
            )
            .groupBy(
                *_QUOTA_KEY,
                "wanted",
                shiftright("draw", shift - _BUCKET_BITS).alias("bucket")
            )
            .agg(
                *map(
                    expr,
                    ("sum(size) AS words", "min(draw) AS least", "max(draw) AS most"),
                )
            )
        )
        cutoffs = materialize(
            histograms.withColumn(
                "wanted", col("wanted") - (running_total - col("words"))
            ).filter("wanted > 0 AND wanted <= words")
        )
        threshold_expr = "least + int(2 * wanted >= words) AS threshold"
        resolved.append(
            cutoffs.filter("least = most").selectExpr(*_QUOTA_KEY, threshold_expr)
        )
        pending = cutoffs.filter("least < most").selectExpr(
            *_QUOTA_KEY, "wanted", "bucket prefix"
        )
        if pending.isEmpty():
            break
    return strict_union(*resolved)


@tidy
def _build_sampling_plan(
    measured: DataFrame, weights: Weights, budgets: Sequence[float], most_repeats: int
) -> DataFrame:
    sizes = materialize(
        measured.groupBy("source").agg(F.sum("size").alias("source_size"))
    )
    sources = materialize(_with_weights(sizes, weights))
    quotas = (
        strict_union(
            *(
                _allocate_budget(sources, budget, most_repeats)
                for budget in set(budgets)
            )
        )
        .withColumn(
            "repeats", expr("coalesce(floor(try_divide(target, source_size)), 0)")
        )
        .withColumn("wanted", expr("target - repeats * source_size"))
    )
    return materialize(
        lookup_join(quotas, _compute_thresholds(measured, quotas), _QUOTA_KEY)
    )


def _with_copy_count(df: DataFrame, plan: DataFrame) -> DataFrame:
    joined = salted_lookup(df, plan, ["source"], "inner", spread_by=["draw"])
    return joined.withColumn(
        "copies", expr("int(repeats + if(draw < threshold, 1, 0))")
    )


def allocate_copies(
    documents: DataFrame,
    weights: Weights,
    budgets: Sequence[float] = (1.0,),
    most_repeats: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Compute the number of copies of each document (doc_id, text, source) for each budget.

    A budget is a fraction of the total word count. Returns doc_id, size (in words), source_size,
    the source's target, taken (size times copies), source, budget and copies, for every row and
    budget. Each source is within half a document of its target, and no row gets more than
    `most_repeats` copies.

    Null text counts as zero words, and a null source is treated as a separate source. Sources
    missing from a weights mapping get no copies. Rows that share an id are sampled as one document
    and get the same copy count; rows with a null id are hashed by their text. Texts are counted in
    full and never truncated. Other columns are ignored regardless of name, and empty input returns
    no rows.
    """
    measured = _measure_documents(documents, seed)
    return _with_copy_count(
        measured, _build_sampling_plan(measured, weights, budgets, most_repeats)
    ).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "budget",
        "copies",
    )


@tidy
def mix(
    documents: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    most_repeats: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Repeat each row as many times as `allocate_copies` specifies, preserving all columns."""
    plan = _build_sampling_plan(
        _measure_documents(documents, seed), weights, [budget], most_repeats
    )
    rows = documents.select(struct("*").alias("row"), "source", _sampling_hash(seed))
    repeated = _with_copy_count(rows, plan).select(
        "row", explode(array_repeat(lit(0), "copies"))
    )
    return repeated.select("row.*")
