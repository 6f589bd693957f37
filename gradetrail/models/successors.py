"""Train a record linkage model on the register and predict successors for closed schools.

Linkage uses agreement patterns (Fellegi and Sunter, "A Theory for Record Linkage"). A pair of
schools in the same local authority is described by the match fields on which they agree, and the
model is the fraction of historical pairs with each pattern that were true successor links.

Pairs are never enumerated. Schools that agree on a pattern's fields form a block, so block sizes
give the pair counts for training, and one lookup per pattern finds the best candidate among all
the authority's schools. The cost stays linear even if most schools share one postcode.
"""

from datetime import date
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    date_add,
    desc,
    expr,
    lit,
    nullif,
    regexp_extract,
    struct,
    substring_index,
    trim,
    unix_date,
    upper,
    xxhash64,
)

from gradetrail.functions.names import normalise_text
from gradetrail.operators.checks import strict_union
from gradetrail.operators.joins import lookup_join, repartition_evenly
from gradetrail.operators.ranking import first_per_group, top_n_per_group
from gradetrail.plans.register import ENTRY_COLUMNS, is_closed
from gradetrail.plans.stages import Stages
from gradetrail.session import run_concurrently
from gradetrail.sources.scratch import materialize
from gradetrail.sources.store import Store

TRAIN_BEFORE = date(2017, 1, 1)

# The first significant word of the name; the day after closure, matched to a successor's open date;
# the postcode district (outward code); and the full postcode.
MATCH_FIELDS = ("name", "handover", "district", "postcode")

# Every set of match fields on which two schools can agree. Equal postcodes imply equal districts.
AGREEMENT_PATTERNS = tuple(
    frozenset(fields)
    for size in range(len(MATCH_FIELDS), 0, -1)
    for fields in combinations(MATCH_FIELDS, size)
    if "district" in fields or "postcode" not in fields
)

_BLOCKING_KEYS = ("block", "pattern", "la_name")
_SIGNIFICANT_WORD_REGEX = r"\A(?:(?:the|st|saint|new|upper|lower) )*(\w*)"


def with_match_fields(register: DataFrame) -> DataFrame:
    """Return the `closing` and `opening` match fields of each school that has a local authority.

    `precedence` breaks ties between candidates in favour of the one that stayed open longest.
    """
    postcode = nullif(upper(trim("postcode")), lit(""))
    first_word = regexp_extract(
        normalise_text("establishment_name"), _SIGNIFICANT_WORD_REGEX, 1
    )
    name = nullif(first_word, lit(""))

    def build_match_struct(handover_date: Column) -> Column:
        values = (name, handover_date, substring_index(postcode, " ", 1), postcode)
        return struct(
            *(
                value.alias(field)
                for field, value in zip(MATCH_FIELDS, values, strict=True)
            )
        )

    return register.filter("la_name != ''").select(
        "urn",
        "la_name",
        "close_date",
        build_match_struct(date_add("close_date", 1)).alias("closing"),
        build_match_struct(col("open_date")).alias("opening"),
        struct(-unix_date("close_date"), xxhash64(*ENTRY_COLUMNS)).alias("precedence"),
    )


def _blocks(schools: DataFrame, struct_col: str) -> DataFrame:
    """Return a row per school and pattern with no null fields; `block` hashes the field values."""

    def build_hash_expr(pattern: frozenset[str]) -> str:
        columns = [
            f"{struct_col}.{field}" for field in MATCH_FIELDS if field in pattern
        ]
        all_non_null = " AND ".join(f"{column} IS NOT NULL" for column in columns)
        return f"if({all_non_null}, xxhash64({', '.join(columns)}), NULL)"

    blocks_expr = f"posexplode(array({', '.join(map(build_hash_expr, AGREEMENT_PATTERNS))})) AS (pattern, block)"
    return schools.selectExpr("urn", "la_name", "precedence", blocks_expr).filter(
        "block IS NOT NULL"
    )


def _count_pairs_per_pattern(
    closed_schools: DataFrame, schools: DataFrame
) -> dict[int, int]:
    members = strict_union(
        _blocks(closed_schools, "closing").withColumn("closes", lit(True)),
        _blocks(schools, "opening").withColumn("closes", lit(False)),
    )
    pair_count = expr("count_if(closes) * count_if(NOT closes) AS pairs")
    return dict(
        members.groupBy(*_BLOCKING_KEYS)
        .agg(pair_count)
        .groupBy("pattern")
        .sum("pairs")
        .collect()
    )


def _count_agreements(pairs: DataFrame) -> list[int]:
    conditions = (
        " AND ".join(f"closing.{c} = opening.{c}" for c in pattern)
        for pattern in AGREEMENT_PATTERNS
    )
    return list(
        pairs.selectExpr(
            *(f"count_if({condition})" for condition in conditions)
        ).first()
    )


def fit(
    closed_schools: DataFrame, schools: DataFrame, valid_links: DataFrame
) -> list[float]:
    """Estimate the link probability of pairs agreeing on exactly each of AGREEMENT_PATTERNS.

    A pattern never scores below its subsets, so a school's best block contains its best candidate.
    """
    linked_schools = closed_schools.drop("opening").join(valid_links, "urn")
    successors = schools.selectExpr("urn AS link_urn", "la_name", "opening")
    pair_counts, self_pair_counts, link_counts = run_concurrently(
        schools.sparkSession,
        lambda: _count_pairs_per_pattern(closed_schools, schools),
        lambda: _count_agreements(closed_schools),
        lambda: _count_agreements(
            linked_schools.join(successors, ["link_urn", "la_name"])
        ),
    )

    def to_exact_counts(cumulative_counts: list[int]) -> dict[frozenset[str], int]:
        exact = {}
        for pattern, count in zip(AGREEMENT_PATTERNS, cumulative_counts, strict=True):
            exact[pattern] = count - sum(
                n for superset, n in exact.items() if superset > pattern
            )
        return exact

    exact_pair_counts = to_exact_counts(
        [pair_counts.get(i, 0) - n_self for i, n_self in enumerate(self_pair_counts)]
    )
    match_rates = {
        pattern: n_links / (exact_pair_counts[pattern] + 1)
        for pattern, n_links in to_exact_counts(link_counts).items()
    }
    return [
        max(match_rates[subset] for subset in AGREEMENT_PATTERNS if subset <= pattern)
        for pattern in AGREEMENT_PATTERNS
    ]


def predict_successors(
    closed_schools: DataFrame, schools: DataFrame, match_probs: list[float]
) -> DataFrame:
    """Return the most likely successor of each closed school with a candidate scoring above zero."""

    def score_and_filter(blocks: DataFrame) -> DataFrame:
        return blocks.withColumn("score", lit(match_probs)[col("pattern")]).filter(
            "score > 0"
        )

    opening_blocks = score_and_filter(_blocks(schools, "opening"))
    # Schools in a block score the same, so keep the first, plus a second in case of a self-match.
    top_candidates = top_n_per_group(
        opening_blocks, _BLOCKING_KEYS, ["precedence", "urn"], 2, "place"
    )
    candidates = lookup_join(
        score_and_filter(_blocks(closed_schools, "closing")).drop("precedence"),
        top_candidates.selectExpr(
            *_BLOCKING_KEYS, "urn AS predicted_urn", "precedence"
        ),
        _BLOCKING_KEYS,
        "inner",
    ).filter("predicted_urn != urn")
    order = [desc("score"), "pattern", "precedence", "predicted_urn"]
    return first_per_group(candidates, ["urn"], order).select(
        "urn", "predicted_urn", "score"
    )


def successor_match_model(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    train_before: date = TRAIN_BEFORE,
) -> DataFrame:
    """Train on schools closed before `train_before` and predict successors for those closed since.

    Writes the accuracy on the held-out links, and the proposals for schools that have no link.
    """
    stages = Stages(spark, input_dir)
    register = stages.register
    schools, valid_links = run_concurrently(
        spark,
        lambda: materialize(with_match_fields(repartition_evenly(register, "urn"))),
        lambda: stages.admitted,
    )
    match_probs = fit(
        schools.filter(col("close_date") < train_before), schools, valid_links
    )

    is_recent = col("close_date") >= train_before
    predictions = (
        register.filter(is_closed() & is_recent)
        .select("urn")
        .join(valid_links.withColumnRenamed("link_urn", "linked_urn"), "urn", "left")
        .join(
            predict_successors(schools.filter(is_recent), schools, match_probs),
            "urn",
            "left",
        )
    )
    with Store(spark, output_dir).commit() as txn:
        matches = txn.write("successor_matches", predictions)
        accuracy = matches.filter("linked_urn IS NOT NULL").selectExpr(
            "count(*) AS held_out_links",
            "avg(int(linked_urn <=> predicted_urn)) AS accuracy",
        )
        txn.write("successor_quality", accuracy)
        unlinked = matches.filter("linked_urn IS NULL AND predicted_urn IS NOT NULL")
        txn.write("successor_proposals", unlinked.drop("linked_urn"))
    return matches
