"""Helpers for building small test inputs and comparing results."""

import csv
from collections import Counter
from contextlib import contextmanager
from datetime import date, datetime
from itertools import count
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from gradetrail.plain_sql import build_statement
from gradetrail.sources import files
from gradetrail.sources.tables import SCHEMAS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}


def _to_arrow_table(column_types, rows):
    schema = pa.schema(
        {name: _ARROW_TYPES[dtype] for name, dtype in column_types.items()}
    )
    row_dicts = [
        row if isinstance(row, dict) else dict(zip(column_types, row, strict=False))
        for row in rows
    ]
    return pa.Table.from_pylist(row_dicts, schema)


def create_df(spark, ddl, rows):
    """Create a DataFrame from tuples or dicts, filling missing fields with null."""
    column_types = dict(column.split() for column in ddl.split(","))
    return spark.createDataFrame(_to_arrow_table(column_types, rows), ddl)


def write_rows(path, table, rows):
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(SCHEMAS[table], rows), path)


def read_rows(folder, table):
    return pq.read_table(f"{folder}/{table}.parquet").to_pylist()


def write_tables(folder, like=None, **tables):
    """Write an input folder. Omitted tables are copied from `like` if given, or left empty."""
    for table in SCHEMAS:
        rows = (
            tables[table] if table in tables else read_rows(like, table) if like else []
        )
        write_rows(f"{folder}/{table}.parquet", table, rows)
    return str(folder)


def copy_with_reordered_rows(like, folder):
    """Copy the input folder `like` to `folder`, reversing each table's row order."""
    return write_tables(
        folder, **{table: read_rows(like, table)[::-1] for table in SCHEMAS}
    )


def run_reference_sql(folder, query_name):
    """Run a reference query on an input folder with DuckDB and return the rows as dicts."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{folder}/{table}.parquet'"
            )
        result = connection.execute(build_statement(query_name))
        column_names = [column[0] for column in result.description]
        return [dict(zip(column_names, row, strict=True)) for row in result.fetchall()]


def read_csv(folder):
    """Read published CSV part files without Spark, as an external consumer would."""
    rows = []
    for part_path in Path(folder).glob("*.csv"):
        with part_path.open(newline="", encoding="utf-8") as file:
            rows += csv.DictReader(file)
    return rows


def format_csv_rows(rows):
    """Format values as they appear in a published CSV, with nulls as empty strings."""
    return [
        {name: "" if value is None else str(value) for name, value in row.items()}
        for row in rows
    ]


def index_by_key(rows, *keys):
    return {tuple(row[key] for key in keys): row for row in rows}


def diff_rows(old, new):
    for key in old.keys() | new.keys():
        if old.get(key) != new.get(key):
            change_type = (
                "added"
                if key not in old
                else "removed" if key not in new else "changed"
            )
            yield key, change_type, old.get(key, {}), new.get(key, {})


def records(rows):
    return [row.asDict() for row in rows.collect()]


def tuples(rows, *columns):
    """Collect the DataFrame's rows into a multiset of tuples."""
    return Counter(map(tuple, (rows.select(*columns) if columns else rows).collect()))


def _normalize_value(value):
    if isinstance(value, float):
        return f"{value:.9f}"
    return tuple(value) if isinstance(value, list) else value


def assert_same_rows(actual, expected):
    """Assert that two lists of dicts match in any row order. Duplicates and column order matter."""
    actual_counts, expected_counts = (
        Counter(
            tuple((name, _normalize_value(value)) for name, value in row.items())
            for row in rows
        )
        for rows in (actual, expected)
    )
    unexpected = list(actual_counts - expected_counts)[:3]
    missing = list(expected_counts - actual_counts)[:3]
    assert (
        not unexpected and not missing
    ), f"unexpected rows: {unexpected}\nabsent rows: {missing}"


@contextmanager
def settings(spark, values):
    original_conf = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def stopping_at_commit(number, after=False):
    """Raise InterruptedError just before, or just after, the nth commit in this context."""
    create_text = files.create_text
    commit_counter = count(1)

    def create_text_with_interrupt(*args):
        should_interrupt = next(commit_counter) == number
        if after or not should_interrupt:
            create_text(*args)
        if should_interrupt:
            raise InterruptedError

    with patch.object(files, "create_text", create_text_with_interrupt):
        yield


def get_executed_plan(rows):
    """Execute the DataFrame and return its final physical plan."""
    rows.collect()
    return (
        rows._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def count_shuffled_rows(rows):
    """Execute the DataFrame and return the number of shuffle records written."""

    def sum_shuffle_records(node):
        if node.nodeName().endswith("QueryStage"):
            return sum_shuffle_records(node.plan())
        metric = node.metrics().get("shuffleRecordsWritten")
        children = node.children()
        node_records = metric.get().value() if metric.isDefined() else 0
        return node_records + sum(
            sum_shuffle_records(children.apply(i)) for i in range(children.size())
        )

    rows.collect()
    return sum_shuffle_records(rows._jdf.queryExecution().executedPlan().executedPlan())


def school(urn, status="Closed", **columns):
    return {"urn": urn, "establishment_status_name": status, **columns}


def link_lines(*links):
    """Build numbered link file rows from (urn, link_urn) or (urn, link_urn, link_type) tuples."""
    return [
        (line_no, *(*link, "Successor")[:3])
        for line_no, link in enumerate(links, start=1)
    ]


def make_inspection(row_no, urn, number, day="2010-01-01", grade="2", **columns):
    """Build a row of the historical extract."""
    return {
        "row_no": row_no,
        "urn": urn,
        "inspection_number": number,
        "inspection_end_date": day,
        "first_published_date": day,
        "overall_effectiveness": grade,
        "how_well_do_pupils_achieve": "2",
        "quality_of_teaching": "2",
        "behaviour_and_safety_of_pupils": "2",
        **columns,
    }


def sheet(sheet_id, headers, **columns):
    return {
        "sheet_id": sheet_id,
        "file_name": f"book_{sheet_id}.xlsx",
        "sheet_no": 1,
        "sheet_name": "School level data",
        "period_end": date(2019, 3, 31),
        "landed_at": datetime(2019, 4, 9, 6),
        "headers": headers,
        **columns,
    }
