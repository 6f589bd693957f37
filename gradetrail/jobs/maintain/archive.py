"""Archive all past history releases in one table so that an analysis can be reproduced on any.

A release is the history built from the workbooks up to a given period_end. Releases are not built
individually: each row carries its validity interval (span) and passes through the history pipeline
once. The cost therefore scales with the number of changes, not the number of releases.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from gradetrail.columns import HISTORY_COLUMNS, HISTORY_VALUES, INSPECTION_KEY
from gradetrail.operators.spans import Spans
from gradetrail.plans import canonical, history, lineage
from gradetrail.plans.stages import Stages
from gradetrail.session import run_concurrently
from gradetrail.sources.scratch import materialize, tidy
from gradetrail.sources.store import Store

ARCHIVE = "release_archive"
RELEASE_SPANS = Spans("from_period", "to_period")

# One new inspection renumbers all of a school's rows, so history_order is not archived.
_ARCHIVED_COLUMNS = [name for name in HISTORY_COLUMNS if name != "history_order"]


def build_canonical_spans(stages: Stages) -> DataFrame:
    """Return inspection versions with the span of releases in which each is canonical."""
    (first_release,) = stages.table("workbook_sheets").agg(F.min("period_end")).first()
    columns = canonical.columns_to_read(HISTORY_VALUES)
    versions = canonical.versions(
        stages.repaired(*columns).withColumn(RELEASE_SPANS.start, col("period_end")),
        stages.historical(columns).withColumn(
            RELEASE_SPANS.start, lit(first_release).cast("date")
        ),
        values=(*HISTORY_VALUES, RELEASE_SPANS.start),
    )
    best_versions = materialize(
        RELEASE_SPANS.reigns(versions, INSPECTION_KEY, canonical.version_sort_keys())
    )
    same_day_candidates = RELEASE_SPANS.aligned(
        best_versions, canonical.SCHOOL_DAY_KEYS
    )
    return materialize(
        canonical.best_per_day(same_day_candidates, within=[RELEASE_SPANS.start])
    )


def build_history_spans(stages: Stages) -> DataFrame:
    """Return each version of each history row with its contiguous span of releases."""
    inspections, walks = run_concurrently(
        stages.spark, lambda: build_canonical_spans(stages), lambda: stages.walks
    )
    listings, predecessors = run_concurrently(
        stages.spark,
        lambda: materialize(RELEASE_SPANS.aligned(inspections, ["inspection_id"])),
        lambda: lineage.predecessors(walks, among=inspections),
    )
    attributed = history.attribute_inspections(
        listings, stages.register, within=[RELEASE_SPANS.start]
    )
    entries = history.propagate_to_successors(
        attributed, predecessors, within=[RELEASE_SPANS.start]
    )
    history_rows = history.with_status(entries, stages.register)
    return RELEASE_SPANS.merged(
        history_rows.select(*_ARCHIVED_COLUMNS, RELEASE_SPANS.start, RELEASE_SPANS.end),
        INSPECTION_KEY,
    )


def read_release_as_of(store: Store, day: date) -> DataFrame:
    """Read the latest release as of `day` from the archive alone; empty before the first one."""
    return (
        store.read(ARCHIVE)
        .filter(RELEASE_SPANS.cover(lit(day)))
        .select(*_ARCHIVED_COLUMNS)
    )


@tidy
def release_archive(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Archive the history as of each publication in an SCD Type 2 table.

    from_period is the first release with a row version, and to_period is the first later release
    without it, or null if it is still current. A row that reappears or reverts starts a new span.
    The full historical extract, register and links are used in every release. There are no
    releases if there are no workbooks. Use `read_release_as_of` to read a single release.
    """
    return Store(spark, output_dir).publish(
        ARCHIVE, build_history_spans(Stages(spark, input_dir))
    )
