"""Diff the last two history releases and rewrite only the changed partitions."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_or,
    col,
    count,
    count_distinct,
    isnull,
    lit,
    when,
    year,
)

from gradetrail.columns import HISTORY_COLUMNS, HISTORY_VALUES, INSPECTION_KEY
from gradetrail.operators.changes import changed_columns, diff_tables
from gradetrail.operators.joins import semi_join
from gradetrail.operators.ranking import first_per_group
from gradetrail.plans import canonical, history
from gradetrail.plans.stages import Stages
from gradetrail.session import run_concurrently
from gradetrail.sources.scratch import materialize
from gradetrail.sources.store import Store

HISTORY_BY_YEAR = "history_by_year"
YEAR_COLUMN = "publication_year"


def build_last_two_releases(stages: Stages) -> list[DataFrame]:
    """Return the history without and with the latest period's workbooks, in that order.

    Both releases share the lineage and a single scan of the extracts, which keeps each
    inspection's best version from the latest period and its best from all other periods.
    """
    columns = canonical.columns_to_read(HISTORY_VALUES)

    def select_best_versions() -> DataFrame:
        latest_period = (
            stages.table("workbook_sheets").agg(F.max("period_end")).first()[0]
        )
        versions = canonical.versions(
            stages.repaired(*columns).withColumn(
                "is_newest", col("period_end") == latest_period
            ),
            stages.historical(columns).withColumn("is_newest", lit(False)),
            values=(*HISTORY_VALUES, "is_newest"),
        )
        return materialize(
            first_per_group(
                versions, [*INSPECTION_KEY, "is_newest"], canonical.version_sort_keys()
            )
        )

    def build_release(versions: DataFrame) -> DataFrame:
        inspections = materialize(canonical.select_canonical(versions))
        entries = history.build_history_entries(inspections, stages.register, walks)
        return history.number(entries, stages.register).select(*HISTORY_COLUMNS)

    best_versions, walks = run_concurrently(
        stages.spark, select_best_versions, lambda: stages.walks
    )
    return run_concurrently(
        stages.spark,
        partial(build_release, best_versions.filter("NOT is_newest")),
        partial(build_release, best_versions),
    )


def release_notes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return one row per school and inspection that differs, ignoring history_order."""
    compare_columns = [
        name for name in new.columns if name not in (*INSPECTION_KEY, "history_order")
    ]
    changes = diff_tables(
        old.drop("history_order"), new.drop("history_order"), INSPECTION_KEY
    )
    changed_names = when(
        col("change") == "changed", array_join(changed_columns(compare_columns), ",")
    )
    return changes.withColumn("changed_columns", changed_names).selectExpr(
        *INSPECTION_KEY,
        "change",
        "changed_columns",
        "old.overall_effectiveness AS old_grade",
        "new.overall_effectiveness AS new_grade",
    )


def history_release_diff(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the previous release, the new release and the diff between them."""
    old, new = build_last_two_releases(Stages(spark, input_dir))
    with Store(spark, output_dir).commit() as txn:
        releases = run_concurrently(
            spark,
            partial(txn.write, "old_release", old),
            partial(txn.write, "new_release", new),
        )
        return txn.write("release_notes", release_notes(*releases))


def _with_year(df: DataFrame) -> DataFrame:
    return df.withColumn(YEAR_COLUMN, year("publication_date"))


def refresh_year_partitions(store: Store, release: DataFrame) -> DataFrame:
    """Overwrite the year partitions that differ from `release` and return the affected years."""
    with store.commit() as txn:
        changes = diff_tables(txn.read(HISTORY_BY_YEAR), release, INSPECTION_KEY)
        affected_rows = changes.selectExpr("inline(array_compact(array(old, new)))")
        years = materialize(_with_year(affected_rows).select(YEAR_COLUMN).distinct())
        # Safe to collect: years have four digits, so there are few distinct values.
        txn.drop_partitions(
            HISTORY_BY_YEAR, [row[YEAR_COLUMN] for row in years.collect()]
        )
        txn.append_partitions(
            HISTORY_BY_YEAR,
            semi_join(_with_year(release), years, [YEAR_COLUMN]),
            YEAR_COLUMN,
        )
    return years


def history_year_store(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store the history partitioned by publication year, rewriting only the changed partitions.

    An empty store is first seeded with the previous release. history_order is not stored, since
    one new inspection renumbers a school's rows in every year. Returns current stats per year.
    `store.snapshot().read("history_by_year", [2019])` reads only that year's partition.
    """
    store = Store(spark, output_dir)
    old, new = (
        df.drop("history_order")
        for df in build_last_two_releases(Stages(spark, input_dir))
    )

    def seed_table_if_missing() -> None:
        if HISTORY_BY_YEAR not in store.snapshot():
            with store.commit() as txn:
                txn.append_partitions(HISTORY_BY_YEAR, _with_year(old), YEAR_COLUMN)

    _, release = run_concurrently(
        spark, seed_table_if_missing, partial(materialize, new)
    )
    rewritten_years = refresh_year_partitions(store, release)
    return (
        _with_year(store.read(HISTORY_BY_YEAR))
        .selectExpr(YEAR_COLUMN, "urn", "true AS is_stored")
        .unionByName(rewritten_years, allowMissingColumns=True)
        .groupBy(YEAR_COLUMN)
        .agg(
            count("is_stored").alias("row_count"),
            count_distinct("urn").alias("school_count"),
            bool_or(isnull("is_stored")).alias("rewritten"),
        )
    )
