"""Daily job that builds the three published files and the release tag from the raw tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from gradetrail.columns import HISTORY_VALUES
from gradetrail.jobs.ingest.sheets import validate_workbook_schemas, require_all_passed
from gradetrail.jobs.ingest.workbooks import raw_tables, unpack
from gradetrail.jobs.publish import outputs, steps
from gradetrail.jobs.publish.tags import TAGS, record_release
from gradetrail.operators.meter import Meter
from gradetrail.plans.stages import DEFAULT_RUN_DATE, Stages
from gradetrail.session import run_concurrently
from gradetrail.sources.csv_files import read_dated_csv
from gradetrail.sources.scratch import materialize
from gradetrail.sources.store import Draft, Store

_SNAPSHOT_TABLES = ("establishments", "establishment_links")


def _write_history(draft: Draft, stages: Stages, log_matches: bool) -> outputs.FileSize:
    if not log_matches:
        return outputs.write_history(draft, stages)
    history = materialize(stages.history)
    size, _ = run_concurrently(
        draft.spark,
        lambda: outputs.write_history(draft, stages.replacing(history=history)),
        lambda: steps.write_join_matches(draft, stages, history),
    )
    return size


def daily_full_run(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
    downloads_dir: str | None = None,
    cuts_dir: str | None = None,
    strict: bool = False,
    log_matches: bool = False,
) -> DataFrame:
    """Publish the history, predecessors and current URNs, and tag a release if one is due.

    Returns the row and school counts read back from each file, with the release decision. The
    files, schema drift report, quarantined cycles, tag and counts are committed atomically: a
    failed run publishes nothing, and a rerun replaces the files without duplicating the tag. After
    the commit, the files are also copied to fixed paths under `current`.

    `step_counts` records the row count after each step, and `row_findings` the rows dropped by a
    rule or unmatched by a lookup. With `log_matches`, `join_matches` also records counts for both
    sides of every join.

    With `downloads_dir`, extracts are read from the xlsx workbooks in that directory. With
    `cuts_dir`, the register and links are read from that directory's CSV snapshots for the run
    date. With `strict`, a workbook that is unreadable or fails schema validation aborts the run
    instead of only being reported.
    """
    store, metrics = Store(spark, output_dir), Meter()
    with store.commit() as draft:
        tables = (
            raw_tables(*unpack(draft, downloads_dir, strict)) if downloads_dir else {}
        )
        if cuts_dir:
            for name in _SNAPSHOT_TABLES:
                tables[name] = materialize(
                    read_dated_csv(spark, cuts_dir, name, run_date)
                )
        stages = Stages(spark, input_dir, HISTORY_VALUES, tables, meter=metrics)
        if strict:
            require_all_passed(
                validate_workbook_schemas(stages.table("workbook_sheets"), stages.drift)
            )

        writers = {
            "history": lambda: _write_history(draft, stages, log_matches),
            "predecessors": lambda: outputs.size_of(
                outputs.write_predecessors(draft, stages)
            ),
            "current_urn": lambda: outputs.size_of(
                outputs.write_current_urns(draft, stages)
            ),
        }
        *sizes, decision, _, _, input_counts = run_concurrently(
            spark,
            *writers.values(),
            lambda: record_release(
                draft, stages.inspections, stages.table(TAGS), run_date
            ),
            lambda: outputs.quarantine_rings(draft, stages),
            lambda: draft.write("schema_drift", stages.drift),
            lambda: steps.input_sizes(stages),
        )
        sizes_by_file = dict(zip(writers, sizes, strict=True))
        summary, _ = run_concurrently(
            spark,
            lambda: draft.write("run_summary", _build_summary(sizes_by_file, decision)),
            lambda: steps.write_counts(draft, input_counts | metrics.readings()),
        )
    outputs.expose_files(store)
    return summary


def _build_summary(
    sizes: dict[str, outputs.FileSize], decision: DataFrame
) -> DataFrame:
    stack_args = ", ".join(
        f"'{name}', {rows}L, {schools}L" for name, (rows, schools) in sizes.items()
    )
    stack_sql = (
        f"stack({len(sizes)}, {stack_args}) AS (output_name, row_count, school_count)"
    )
    return decision.selectExpr(stack_sql, "tag_name", "is_new")


def join_match_log(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Run the daily job and log the number of unmatched rows in each join.

    Returns one row for each of the eight joins, with the total and unmatched row counts on each
    side and the number of matching pairs. Matching is null-safe, and all counts are exact.
    """
    store = Store(spark, output_dir)
    daily_full_run(spark, input_dir, store.root, run_date, log_matches=True)
    return store.read(steps.JOIN_MATCHES)
