"""Jobs that load the extracts, the register and the link file into typed tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from gradetrail.columns import EXTRACT_COLUMNS, HISTORY_VALUES, INSPECTION_KEY
from gradetrail.operators.checks import require_unique
from gradetrail.plans import extracts
from gradetrail.plans.register import parse_links, parse_register
from gradetrail.plans.stages import DEFAULT_RUN_DATE, Stages
from gradetrail.session import run_concurrently
from gradetrail.sources.csv_files import write_dated_csv, read_dated_csv
from gradetrail.sources.store import Draft, Store
from gradetrail.sources.tables import read_table


def monthly_extract_load(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Union the monthly extracts, whatever their schema, into one typed table.

    Column mappings are stored in a table, so a new alias needs no code change. Missing and
    unrecognised columns are written to a separate schema drift table.
    """
    stages = Stages(spark, input_dir)
    with Store(spark, output_dir).commit() as txn:

        def write_extract() -> DataFrame:
            df = extracts.deduplicate_deliveries(
                stages.monthly(), "urn", *EXTRACT_COLUMNS
            )
            return txn.write("monthly_extract", df)

        monthly_extract, _ = run_concurrently(
            spark, write_extract, lambda: txn.write("schema_drift", stages.drift)
        )
    return monthly_extract


def monthly_clean(spark: SparkSession, input_dir: str) -> DataFrame:
    """Clean ids and types, and deduplicate inspection listings repeated across months."""
    listings = extracts.deduplicate_listings(
        Stages(spark, input_dir).repaired(*EXTRACT_COLUMNS)
    )
    return listings.select(
        "source_order.sheet_id", "source_order.row_no", "urn", *EXTRACT_COLUMNS
    )


def historical_extract_load(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Align the ten-year historical extract, and quarantine rows without an inspection number."""
    raw_df = read_table(spark, input_dir, "historical_rows")
    with Store(spark, output_dir).commit() as txn:
        txn.write(
            "historical_quarantine", raw_df.filter(~extracts.has_inspection_number())
        )
        aligned = extracts.align_historical(raw_df).drop("source_order")
        return txn.write("historical_extract", aligned)


def canonical_inspections(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one row per school and inspection: the most fully graded version in either extract."""
    inspections = Stages(spark, input_dir, EXTRACT_COLUMNS).choose_inspections()
    output_df = inspections.selectExpr(
        "urn",
        "laestab",
        "urn_at_time_of_latest_full_inspection AS urn_at_time_of_inspection",
        "laestab_at_time_of_latest_full_inspection AS laestab_at_time_of_inspection",
        "inspection_id",
        *HISTORY_VALUES,
    )
    with Store(spark, output_dir).commit() as txn:
        table = txn.write("canonical_inspections", output_df)
        require_unique(table, INSPECTION_KEY)
        require_unique(table, ["urn", "inspection_date"])
    return table


def _read_daily_snapshot(
    txn: Draft, input_dir: str, cuts_dir: str | None, table: str, run_date: date
) -> DataFrame:
    if cuts_dir is None:
        cuts_dir = f"{txn.root}/{txn.new_folder('cuts')}"
        write_dated_csv(
            read_table(txn.spark, input_dir, table), cuts_dir, table, run_date
        )
    return read_dated_csv(txn.spark, cuts_dir, table, run_date)


def register_load(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
    cuts_dir: str | None = None,
) -> DataFrame:
    """Load the run date's CSV snapshot of the school register into a typed table.

    The snapshot must exist in `cuts_dir`. If `cuts_dir` is not set, the raw table is first
    archived in the output directory as that day's snapshot.
    """
    with Store(spark, output_dir).commit() as txn:
        snapshot = _read_daily_snapshot(
            txn, input_dir, cuts_dir, "establishments", run_date
        )
        return txn.write("register", parse_register(snapshot))


def link_load(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
    cuts_dir: str | None = None,
) -> DataFrame:
    """Load the run date's CSV snapshot of the link file into a typed table.

    The snapshot is located or archived as in `register_load`.
    """
    with Store(spark, output_dir).commit() as txn:
        snapshot = _read_daily_snapshot(
            txn, input_dir, cuts_dir, "establishment_links", run_date
        )
        return txn.write("links", parse_links(snapshot))
