"""Apply new column naming rules to stored extracts without reloading every workbook."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, expr

from gradetrail.columns import EXTRACT_COLUMNS
from gradetrail.jobs.ingest.sheets import suggest_rules
from gradetrail.operators.changes import diff_tables
from gradetrail.operators.checks import require_unique, strict_union
from gradetrail.operators.joins import flag_matches, semi_join, anti_join
from gradetrail.plans import extracts, headers
from gradetrail.plans.stages import Stages
from gradetrail.plans.tabs import TabIndex
from gradetrail.session import run_concurrently
from gradetrail.sources.keyed import KeyedTable
from gradetrail.sources.scratch import materialize, tidy
from gradetrail.sources.store import Snapshot, Store
from gradetrail.sources.tables import SCHEMAS, read_table

EXTRACT = KeyedTable("monthly_extract", ("sheet_id", "row_no"))
RULES = "column_rules"

# Maps each stored tab's canonical columns to their source cell indexes.
LOADED_TABS = "loaded_tabs"


def _parse_rows(raw_rows: DataFrame, cell_indexes: DataFrame) -> DataFrame:
    aligned = extracts.align_monthly(raw_rows, TabIndex(cell_indexes))
    return extracts.deduplicate_deliveries(aligned, "urn", *EXTRACT_COLUMNS)


def _cell_sources(stages: Stages) -> DataFrame:
    return stages.cell_indexes.select("sheet_id", "cell_index")


def _initialise_if_empty(store: Store, stages: Stages) -> None:
    if LOADED_TABS not in store.snapshot():
        with store.commit() as draft:
            EXTRACT.create(
                draft, _parse_rows(stages.table("monthly_rows"), stages.cell_indexes)
            )
            draft.write(LOADED_TABS, _cell_sources(stages))
            draft.write(RULES, stages.table(RULES))


def reload_stale_tabs(store: Store, stages: Stages) -> DataFrame:
    """Apply the rules in `stages` to the store and return the row changes from `diff_tables`.

    Only tabs whose column mapping changed are parsed, and only changed rows are written. Nothing is
    committed if the rules and tabs are unchanged.
    """
    snapshot = store.snapshot()
    mapping_diff = diff_tables(
        snapshot.read(LOADED_TABS), _cell_sources(stages), ["sheet_id"]
    )
    stale = materialize(mapping_diff.select("sheet_id"))
    # A header spelling is used over a contiguous period, so a range filter can often skip files.
    min_id, max_id = stale.agg(F.min("sheet_id"), F.max("sheet_id")).first()
    raw_rows = stages.table("monthly_rows").filter(
        col("sheet_id").between(min_id, max_id)
    )
    reloaded = _parse_rows(
        raw_rows, materialize(semi_join(stages.cell_indexes, stale, ["sheet_id"]))
    )
    changes = materialize(
        diff_tables(EXTRACT.read(snapshot, among=stale), reloaded, EXTRACT.keys)
    )
    if (
        min_id is not None
        or not stages.table(RULES).exceptAll(snapshot.read(RULES)).isEmpty()
    ):
        with store.commit() as draft:
            EXTRACT.apply(draft, changes)
            draft.write(LOADED_TABS, _cell_sources(stages))
            draft.write(RULES, stages.table(RULES))
    return changes


def _compute_header_impact(
    stages: Stages, old_rules: DataFrame, added_rules: DataFrame
) -> DataFrame:
    """Report remapped and unknown columns for each tab with a header matching an added rule."""
    old_mappings = headers.apply_header_rules(stages.data_sheets, old_rules).filter(
        "treatment = 'mapped'"
    )
    columns = flag_matches(
        stages.layout_columns, added_rules, ["column_name"], "is_named"
    )
    remapped_sql = "collect_list(canonical_name) FILTER (WHERE treatment = 'mapped' AND NOT as_before)"
    layouts = (
        flag_matches(
            columns,
            old_mappings,
            ["layout_id", "position", "canonical_name"],
            "as_before",
        )
        .groupBy("layout_id")
        .agg(
            bool_or("is_named").alias("is_affected"),
            expr(f"array_join(sort_array({remapped_sql}), ',') AS remapped_columns"),
            expr("int(count_if(treatment = 'unknown')) AS unknown_left"),
        )
        .filter("is_affected")
    )
    return headers.join_layouts_to_sheets(stages.data_sheets, layouts).select(
        "sheet_id", "file_name", "remapped_columns", "unknown_left"
    )


def _with_row_impact(
    tabs: DataFrame, snapshot: Snapshot, changes: DataFrame
) -> DataFrame:
    stored_rows = EXTRACT.read(snapshot, among=tabs.select("sheet_id"))
    row_counts = stored_rows.groupBy("sheet_id").agg(count("*").alias("row_count"))
    is_recovered = "old.inspection_id IS NULL AND new.inspection_id IS NOT NULL"
    change_counts = changes.groupBy("sheet_id").agg(
        count("new").alias("changed_rows"),
        expr(f"count_if({is_recovered}) AS recovered_rows"),
    )
    return (
        tabs.join(row_counts, "sheet_id", "left")
        .join(change_counts, "sheet_id", "left")
        .fillna(0)
    )


@tidy
def naming_rule_reload(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    rules_dir: str | None = None,
    most_edits: int = 2,
) -> DataFrame:
    """Upsert naming rules, reload the affected tabs and report the recovered data.

    Rules are read from the column_rules table in `rules_dir` and replace any existing rule for the
    same header. Without `rules_dir`, each unknown header within edit distance `most_edits` of a
    known header gets that header's rule. An empty store is initialised with the input directory's
    rules and maintains its own copy afterwards. The job is idempotent: adding the same rules again
    makes and reports no changes.

    Returns one row per data tab with a header matching an added rule. Each lists the remapped
    canonical columns and counts the remaining unknown columns, stored rows, changed rows and rows
    that gained an inspection id.
    """
    store = Store(spark, output_dir)
    base_stages = Stages(spark, input_dir)

    def get_rules_to_add() -> DataFrame:
        if rules_dir:
            rules = read_table(spark, rules_dir, RULES).distinct()
            require_unique(rules, ["column_name"])
            return rules
        fuzzy_matches = suggest_rules(base_stages).filter(col("distance") <= most_edits)
        return materialize(fuzzy_matches.select(*SCHEMAS[RULES]))

    added_rules, _ = run_concurrently(
        spark, get_rules_to_add, lambda: _initialise_if_empty(store, base_stages)
    )
    old_rules = store.read(RULES)
    merged_rules = materialize(
        strict_union(anti_join(old_rules, added_rules, ["column_name"]), added_rules)
    )
    stages = base_stages.replacing(column_rules=merged_rules)
    changes, tabs = run_concurrently(
        spark,
        lambda: reload_stale_tabs(store, stages),
        lambda: materialize(_compute_header_impact(stages, old_rules, added_rules)),
    )
    return _with_row_impact(tabs, store.snapshot(), changes)
