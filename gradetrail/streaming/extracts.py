"""Streaming jobs for the rows and headers of the monthly workbooks."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, struct, trunc

from gradetrail.columns import EXTRACT_COLUMNS
from gradetrail.operators.checks import strict_union
from gradetrail.operators.joins import semi_join
from gradetrail.plans import headers
from gradetrail.plans.stages import Stages
from gradetrail.sources.keyed import KeyedTable
from gradetrail.sources.scratch import materialize
from gradetrail.sources.store import Draft, Store
from gradetrail.sources.tables import read_table
from gradetrail.streaming.feeds import read_table_stream, stream_to_store

LANDED = KeyedTable("landed_versions", ("urn", *EXTRACT_COLUMNS), rows_stay=True)
LANDING_LOG = "landing_log"
LATEST_RATINGS = KeyedTable("latest_ratings", ("urn",))
LATEST_LISTINGS = KeyedTable("newest_listings", ("inspection_id",))
PUBLICATION_COUNTS = "publication_counts"
DRIFT_ALERTS = KeyedTable("drift_alerts", ("column_name",))

_LISTING_ORDER_COLUMNS = ("landed_at", "sheet_id", "row_no")
_RATING_COLUMNS = ("publication_date", "overall_effectiveness")


def _latest_listing_order() -> list[Column]:
    return [desc(name) for name in _LISTING_ORDER_COLUMNS]


def append_new_versions(txn: Draft, received_count: int, repaired: DataFrame) -> None:
    """Append previously unseen versions and log counts of new, duplicate and non-inspection rows."""
    version_counts = materialize(repaired.groupBy(*LANDED.keys).count())
    inserted_count = LANDED.add_new(txn, version_counts.drop("count")).count()
    log_entry = version_counts.selectExpr(
        "coalesce(sum(count), 0) AS listings"
    ).selectExpr(
        f"{txn.batch}L AS batch",
        f"{received_count}L AS received",
        f"{inserted_count}L AS landed",
        f"listings - {inserted_count} AS repeats",
        f"{received_count} - listings AS not_inspections",
    )
    txn.append(LANDING_LOG, log_entry)


def stream_extract_landing(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    inbox_dir: str | None = None,
) -> DataFrame:
    """Align and repair incoming monthly rows, then store the deduplicated inspection versions."""
    stages = Stages(spark, input_dir)
    store = Store(spark, output_dir)

    def process_batch(txn: Draft, batch: DataFrame) -> None:
        append_new_versions(
            txn, batch.count(), stages.repaired(*EXTRACT_COLUMNS, rows=batch)
        )

    stream_to_store(
        store,
        read_table_stream(store, "monthly_rows", input_dir, inbox_dir),
        process_batch,
    )
    return LANDED.read(store.snapshot())


def stream_latest_rating(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    inbox_dir: str | None = None,
) -> DataFrame:
    """Maintain each school's most recently published rating, regardless of row arrival order."""
    stages = Stages(spark, input_dir)
    store = Store(spark, output_dir)
    sort_keys = [desc("publication_date"), *_latest_listing_order()]

    def process_batch(txn: Draft, batch: DataFrame) -> None:
        published = stages.repaired(*_RATING_COLUMNS, rows=batch).dropna(
            subset=["urn", "publication_date"]
        )
        ratings = published.select(
            "urn", "inspection_id", *_RATING_COLUMNS, *_LISTING_ORDER_COLUMNS
        )
        LATEST_RATINGS.keep_best(txn, ratings, sort_keys)

    stream_to_store(
        store,
        read_table_stream(store, "monthly_rows", input_dir, inbox_dir),
        process_batch,
    )
    return LATEST_RATINGS.read(store.snapshot()).drop("landed_at")


def update_publication_counts(txn: Draft, repaired: DataFrame) -> None:
    """For each inspection with a newer listing, decrement its old group and increment its new one."""
    group_keys = ["publication_month", "overall_effectiveness"]
    listings = (
        repaired.filter("publication_date IS NOT NULL")
        .withColumn("publication_month", trunc("publication_date", "month"))
        .select("inspection_id", *group_keys, *_LISTING_ORDER_COLUMNS)
    )
    LATEST_LISTINGS.ensure(txn, listings)
    existing = LATEST_LISTINGS.read(txn)
    upserted = LATEST_LISTINGS.keep_best(txn, listings, _latest_listing_order())
    partial_counts = [
        upserted.selectExpr(*group_keys, "1L AS inspections"),
        semi_join(existing, upserted, ["inspection_id"]).selectExpr(
            *group_keys, "-1L AS inspections"
        ),
    ]
    if PUBLICATION_COUNTS in txn:
        partial_counts.append(txn.read(PUBLICATION_COUNTS))
    counts = (
        strict_union(*partial_counts)
        .groupBy(*group_keys)
        .agg(F.sum("inspections").alias("inspections"))
    )
    txn.write(PUBLICATION_COUNTS, counts.filter("inspections > 0"))


def stream_publication_counts(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    inbox_dir: str | None = None,
) -> DataFrame:
    """Count inspections by publication month and grade, using only the latest listing of each."""
    stages = Stages(spark, input_dir)
    store = Store(spark, output_dir)

    def process_batch(txn: Draft, batch: DataFrame) -> None:
        update_publication_counts(txn, stages.repaired(*_RATING_COLUMNS, rows=batch))

    stream_to_store(
        store,
        read_table_stream(store, "monthly_rows", input_dir, inbox_dir),
        process_batch,
    )
    return store.read(PUBLICATION_COUNTS)


def find_unmapped_headers(sheets: DataFrame, rules: DataFrame) -> DataFrame:
    """Return data sheet headers missing a required rule, with sheet count and first occurrence."""
    occurrence_columns = ("landed_at", "sheet_id", "file_name")
    return (
        headers.explode_headers(
            sheets.filter(headers.is_data_tab()), *occurrence_columns
        )
        .filter(~col("column_name").rlike(headers.OTHER_INSPECTIONS_REGEX))
        .join(rules, "column_name", "left_anti")
        .select("column_name", *occurrence_columns)
        .dropDuplicates(["column_name", "sheet_id"])
        .groupBy("column_name")
        .agg(
            count("*").alias("sheet_count"),
            F.min(struct(*occurrence_columns)).alias("first"),
        )
        .selectExpr(
            "column_name",
            "sheet_count",
            "first.sheet_id AS first_sheet_id",
            "first.file_name AS first_file_name",
            "first.landed_at AS first_landed_at",
        )
    )


def stream_drift_alerts(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    inbox_dir: str | None = None,
) -> DataFrame:
    """Maintain one schema drift alert per unmapped header, starting when it first appears."""
    store = Store(spark, output_dir)
    sheets = read_table_stream(store, "workbook_sheets", input_dir, inbox_dir)
    alerts = find_unmapped_headers(sheets, read_table(spark, input_dir, "column_rules"))
    stream_to_store(store, alerts, DRIFT_ALERTS.upsert)
    return DRIFT_ALERTS.read(store.snapshot())
