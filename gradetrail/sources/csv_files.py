"""The CSV dialect of the published files, and I/O for date-stamped register snapshots."""

import re
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, from_csv, monotonically_increasing_id

from gradetrail.functions.text import whole_number
from gradetrail.operators.checks import require_columns
from gradetrail.operators.joins import estimate_size_in_bytes
from gradetrail.sources import files
from gradetrail.sources.csv_records import read_records
from gradetrail.sources.scratch import materialize
from gradetrail.sources.tables import SCHEMAS

# RFC 4180 with a header: quotes are escaped by doubling, and whitespace is preserved.
WRITE_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
READ_OPTIONS = {
    **WRITE_OPTIONS,
    "multiLine": "true",
    "mode": "FAILFAST",
    # Left at its default, this makes the reader drop NUL characters from quoted values.
    "charToEscapeQuoteEscaping": '"',
}

# The null marker in register files. A blank field is an empty string.
REGISTER_NULL = "NA"

# Most readers cannot split a multiline CSV file, so cap the rows a single task has to read.
ROWS_PER_FILE = 500_000


def dated_path(folder: str, table: str, run_date: date) -> str:
    """Where the day's cut of a register table lies, as in establishments20210104.csv."""
    return f"{folder}/{table}{run_date:%Y%m%d}.csv"


def write_dated_csv(df: DataFrame, folder: str, table: str, run_date: date) -> None:
    """Write a raw register table as the CSV snapshot for `run_date`."""
    options = {
        "nullValue": REGISTER_NULL,
        "quoteAll": "true",
        "maxRecordsPerFile": ROWS_PER_FILE,
    }
    df.write.options(**WRITE_OPTIONS, **options).csv(
        dated_path(folder, table, run_date)
    )


def _normalise_header(header: str) -> str:
    return re.sub("[^a-z0-9]", "", header.lower())


def _with_line_numbers(df: DataFrame) -> DataFrame:
    """Add line_no. Each part file is read by a single task, so its row ids are consecutive."""
    row_id = monotonically_increasing_id().alias("serial")
    lines_df = materialize(
        df.select("*", col("_metadata.file_name").alias("part"), row_id)
    )
    part_stats_df = lines_df.groupBy("part").agg(
        expr("count(*) AS lines"), expr("max(serial) AS last")
    )
    offsets_df = part_stats_df.selectExpr(
        "part", "sum(lines) OVER (ORDER BY part) - last AS shift"
    )
    return lines_df.join(offsets_df, "part").withColumn(
        "line_no", expr("string(serial + shift)")
    )


def _has_large_part(df: DataFrame, path: str) -> bool:
    """Return whether any part file exceeds spark.sql.files.maxPartitionBytes."""
    spark = df.sparkSession
    max_bytes = spark._jconf.filesMaxPartitionBytes()
    if estimate_size_in_bytes(df) <= max_bytes:
        return False
    return (
        not spark.read.load(path, format="binaryFile")
        .filter(col("length") > max_bytes)
        .isEmpty()
    )


def _read_in_splits(
    spark: SparkSession, path: str, schema: str, add_line_no: bool
) -> DataFrame:
    parsed_df = read_records(spark, path).withColumn(
        "row", from_csv("record", schema, READ_OPTIONS)
    )
    return parsed_df.selectExpr(
        "row.*", *["string(record_no) AS line_no"] * add_line_no
    )


def read_dated_csv(
    spark: SparkSession, folder: str, table: str, run_date: date
) -> DataFrame:
    """Read the snapshot for `run_date` with the table's declared schema; fail if it is missing.

    The file may have extra columns and any column order. Headers match on letters and digits only,
    so 'EstablishmentStatus (name)' maps to establishment_status_name. If a link file has no line_no
    column, its rows are numbered by part file name, then by position within the file.

    Each part file is read by one task unless it exceeds spark.sql.files.maxPartitionBytes. In that
    case record boundaries are detected first, which costs a shuffle but parallelizes the read.
    """
    path = dated_path(folder, table, run_date)
    if not files.exists(spark, path):
        raise FileNotFoundError(f"no cut of {table} for {run_date}: {path} is absent")
    schema = SCHEMAS[table]
    header_to_column = {_normalise_header(name): name for name in schema}
    headers = spark.read.options(**READ_OPTIONS).csv(path).columns
    columns = [
        header_to_column.pop(_normalise_header(header), f"unused_{i}")
        for i, header in enumerate(headers)
    ]
    string_schema = ", ".join(f"{name} string" for name in columns)
    df = spark.read.schema(string_schema).options(**READ_OPTIONS).csv(path)
    needs_line_no = "line_no" in schema and "line_no" not in columns
    if _has_large_part(df, path):
        df = _read_in_splits(spark, path, string_schema, needs_line_no)
    elif needs_line_no:
        df = _with_line_numbers(df)
    require_columns(df.columns, schema, path)

    df = df.select(*schema).fillna("")
    numeric_columns = {
        name: dtype for name, dtype in schema.items() if dtype != "string"
    }
    return df.withColumns(
        {
            name: whole_number(col(name), dtype)
            for name, dtype in numeric_columns.items()
        }
    )
