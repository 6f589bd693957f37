"""Derive one-to-one school successions from the register's link file.

In every table here `urn` is the predecessor and `link_urn` its candidate successor.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, expr, isnull

from gradetrail.functions.logic import first_matching_label, is_true
from gradetrail.operators.joins import semi_join, salted_lookup
from gradetrail.operators.ranking import filter_singleton_keys
from gradetrail.plans.register import OPEN, PLANNED

# Link type patterns that identify a successor, a predecessor or a reorganisation.
SUCCESSOR = "Succ"
PREDECESSOR = "Pred"
REORGANISATION_REGEX = "(?i)amal|merg|split"

# The register's reason code for an amalgamation, and how long both schools may be open at once.
AMALGAMATION = 1
MAX_OVERLAP_DAYS = 365

# The upper age limit of an infant school and the lower age limit of a junior school.
INFANT_HIGH_AGE = 9
JUNIOR_LOW_AGE = 7

# Patterns for inferring a school's age range from its name.
YOUNGER_NAME_REGEX = "(?i)infant|first|lower"
OLDER_NAME_REGEX = r"(?i)junior|upper|(?<![\p{L}\p{Nd}_])middle(?![\p{L}\p{Nd}_])"
PRIMARY_NAME_REGEX = r"(?i)(?<![\p{L}\p{Nd}_])primary(?![\p{L}\p{Nd}_])"
PART_OF_PRIMARY_NAME_REGEX = "(?i)infant|first|junior"

# Rejection reason for each rule. The rules apply in this order, which matters for rules 5 and 6.
RULES = {
    1: "the school is still open, or its successor only planned",
    2: "both schools ran side by side for more than a year",
    3: "the link is labelled an amalgamation, merger or split",
    4: "the register gives amalgamation as a reason",
    5: "the school has several successors",
    6: "the successor has several predecessors",
    7: "the school is linked to itself",
    8: "the age range grew into that of a full primary school",
    9: "the name changed into that of a full primary school",
}

# Register columns joined to each side of a candidate, keyed by output column name.
_PREDECESSOR_COLUMN_MAP = {
    "urn_name": "establishment_name",
    "urn_status": "establishment_status",
    "urn_reason_establishment_closed": "reason_establishment_closed",
    "urn_close_date": "close_date",
    "urn_phase_of_education": "phase_of_education",
    "urn_statutory_low_age": "statutory_low_age",
    "urn_statutory_high_age": "statutory_high_age",
}
_SUCCESSOR_COLUMN_MAP = {
    "link_name": "establishment_name",
    "link_status": "establishment_status",
    "link_reason_establishment_opened": "reason_establishment_opened",
    "link_open_date": "open_date",
    "link_close_date": "close_date",
    "link_phase_of_education": "phase_of_education",
    "link_statutory_low_age": "statutory_low_age",
    "link_statutory_high_age": "statutory_high_age",
}

RULE_INPUT_COLUMNS = tuple(
    dict.fromkeys([*_PREDECESSOR_COLUMN_MAP.values(), *_SUCCESSOR_COLUMN_MAP.values()])
)

PAIR_KEYS = ("urn", "link_urn")
REGISTERED_FLAGS = tuple(f"{key}_is_registered" for key in PAIR_KEYS)


def is_successor_link() -> Column:
    """Return whether a link record marks link_urn as the successor of urn."""
    return col("link_type").contains(SUCCESSOR)


def is_predecessor_link() -> Column:
    """Return whether a link record marks link_urn as the predecessor of urn."""
    return col("link_type").contains(PREDECESSOR)


def _normalise_links(links: DataFrame) -> DataFrame:
    """Key each succession record by its predecessor, storing it as `forward` or `backward`."""
    link_struct = "struct(line_no, link_type)"
    forward = links.filter(is_successor_link()).selectExpr(
        "urn", "link_urn", f"{link_struct} AS forward"
    )
    backward = links.filter(is_predecessor_link()).selectExpr(
        "link_urn AS urn", "urn AS link_urn", f"{link_struct} AS backward"
    )
    return forward.unionByName(backward, allowMissingColumns=True).filter(
        "urn IS NOT NULL"
    )


def get_affected_schools(links: DataFrame) -> DataFrame:
    """Return the urns whose outgoing candidates may change if these links are added or removed."""
    return _normalise_links(links).select("urn")


def resolve_candidates(links: DataFrame, among: DataFrame | None = None) -> DataFrame:
    """Return one candidate per pair of schools, with the link type recorded by each side.

    A school's own successor records take precedence. Records that name it as a predecessor are a
    fallback, used only if it has no successor record or has one with a null successor. A pair from
    the school's own records takes its predecessor type from the first record that names the school
    as a predecessor, whichever successor that record belongs to.

    Only the first records matter, so links are aggregated per pair and per school instead of being
    self-joined. The cost stays linear even for a school with thousands of records on both sides.

    If `among` is given, only the outgoing candidates of those schools (urn) are computed.
    """
    edges = (
        _normalise_links(links)
        if among is None
        else semi_join(_normalise_links(links), among, ["urn"])
    )
    pairs = (
        edges.filter("link_urn IS NOT NULL")
        .groupBy(*PAIR_KEYS)
        .agg(F.min("forward").alias("forward"), F.min("backward").alias("backward"))
    )
    per_school = edges.groupBy("urn").agg(
        expr("count(forward) = 0 AS is_silent"),
        expr("min(forward) FILTER (WHERE link_urn IS NULL) AS blank"),
        expr("min(backward) AS first_backward"),
    )
    use_fallback = (
        "backward IS NOT NULL AND coalesce(blank.line_no < forward.line_no, false)"
    )
    return (
        salted_lookup(
            pairs, per_school, ["urn"], "inner", spread_by=PAIR_KEYS, like=edges
        )
        .filter("forward IS NOT NULL OR blank IS NOT NULL OR is_silent")
        .withColumn("named", expr(f"forward IS NOT NULL AND NOT ({use_fallback})"))
        .selectExpr(
            *PAIR_KEYS,
            "if(named, forward, blank).link_type AS successor_link_type",
            "if(named, first_backward, backward).link_type AS predecessor_link_type",
        )
    )


def enrich_candidates(candidates: DataFrame, register: DataFrame) -> DataFrame:
    """Add register attributes for both schools, with nulls for an unregistered school.

    The REGISTERED_FLAGS columns are true for a registered school and null otherwise.
    """
    enriched = candidates
    column_maps = (_PREDECESSOR_COLUMN_MAP, _SUCCESSOR_COLUMN_MAP)
    for join_key, flag, column_map in zip(
        PAIR_KEYS, REGISTERED_FLAGS, column_maps, strict=True
    ):
        alias_exprs = (f"{source} AS {name}" for name, source in column_map.items())
        lookup = register.selectExpr(
            f"urn AS {join_key}", f"true AS {flag}", *alias_exprs
        )
        enriched = salted_lookup(
            enriched, lookup, [join_key], spread_by=PAIR_KEYS, like=candidates
        )
    return enriched.select(
        *candidates.columns,
        *_PREDECESSOR_COLUMN_MAP,
        *_SUCCESSOR_COLUMN_MAP,
        *REGISTERED_FLAGS,
    )


def conversion_flags() -> dict[str, Column]:
    """Return flags for enriched candidates where an infant or junior school became a primary."""

    def matches(column: str, pattern: str) -> Column:
        return col(column).rlike(pattern)

    high_age_raised = expr(
        f"""urn_phase_of_education = 'Primary' AND urn_statutory_high_age <= {INFANT_HIGH_AGE}
            AND link_statutory_high_age > {INFANT_HIGH_AGE}"""
    )
    low_age_lowered = expr(
        f"""link_phase_of_education = 'Primary' AND urn_statutory_low_age >= {JUNIOR_LOW_AGE}
            AND link_statutory_low_age < {JUNIOR_LOW_AGE}"""
    )
    was_infant_or_junior = matches("urn_name", YOUNGER_NAME_REGEX) != matches(
        "urn_name", OLDER_NAME_REGEX
    )
    became_primary = ~matches("urn_name", PRIMARY_NAME_REGEX) & matches(
        "link_name", PRIMARY_NAME_REGEX
    )
    renamed_to_primary = (
        was_infant_or_junior
        & became_primary
        & ~matches("link_name", PART_OF_PRIMARY_NAME_REGEX)
    )
    return {
        "infant_to_primary": is_true(high_age_raised),
        "junior_to_primary": is_true(low_age_lowered),
        "primary_merge": is_true(renamed_to_primary),
    }


def screen(enriched: DataFrame, keep: Sequence[str] = PAIR_KEYS) -> DataFrame:
    """Return the `keep` columns and `own_fault`, the first row-level rule each candidate fails."""
    flags = conversion_flags()
    failed_rule = first_matching_label(
        {
            1: ~is_true(expr(f"urn_status != '{OPEN}' AND link_status != '{PLANNED}'")),
            2: datediff("urn_close_date", "link_open_date") > MAX_OVERLAP_DAYS,
            3: col("successor_link_type").rlike(REORGANISATION_REGEX)
            | col("predecessor_link_type").rlike(REORGANISATION_REGEX),
            4: (col("urn_reason_establishment_closed") == AMALGAMATION)
            | (col("link_reason_establishment_opened") == AMALGAMATION),
            7: expr("urn = link_urn"),
            8: flags["infant_to_primary"] | flags["junior_to_primary"],
            9: flags["primary_merge"],
        }
    )
    return enriched.select(*keep, failed_rule.alias("own_fault"))


def apply_rule_5(screened: DataFrame) -> DataFrame:
    """Keep candidates that are their school's only outgoing link to pass rules 1 to 4."""
    return filter_singleton_keys(
        screened.select(*PAIR_KEYS, "own_fault").filter("nvl(own_fault, 5) >= 5"), "urn"
    )


def _apply_rule_6(past_5: DataFrame) -> DataFrame:
    return filter_singleton_keys(past_5, "link_urn")


def admit_past_rule_5(past_5: DataFrame) -> DataFrame:
    """Apply rules 6 to 9. For each successor, `past_5` must hold all pairs that passed rule 5."""
    return _apply_rule_6(past_5).filter("own_fault IS NULL").select(*PAIR_KEYS)


def select_valid_links(screened: DataFrame) -> DataFrame:
    """Return the pairs that pass every rule. Both urn and link_urn are unique in the result."""
    return admit_past_rule_5(apply_rule_5(screened))


def verdicts(screened: DataFrame) -> DataFrame:
    """Return every candidate with the first rule it fails, if any."""
    past_5 = apply_rule_5(screened).selectExpr(*PAIR_KEYS, "true AS past_5")
    past_6 = _apply_rule_6(apply_rule_5(screened)).selectExpr(
        *PAIR_KEYS, "true AS past_6"
    )
    failed_rule = """CASE WHEN own_fault < 5 THEN own_fault
        WHEN past_5 IS NULL THEN 5 WHEN past_6 IS NULL THEN 6 ELSE own_fault END"""
    return (
        screened.join(past_5, list(PAIR_KEYS), "left")
        .join(past_6, list(PAIR_KEYS), "left")
        .selectExpr(*PAIR_KEYS, f"{failed_rule} AS failed_rule")
        .withColumn("admitted", isnull("failed_rule"))
    )
