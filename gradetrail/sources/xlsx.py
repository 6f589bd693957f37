"""Read a folder of xlsx workbooks as rows of string cells.

Zip archives are not splittable, so a single task decompresses each workbook and splits its XML into
blocks of complete rows. Cells are then parsed in the JVM. Small workbooks are parsed in the same
task. For large ones, the remaining blocks are materialized and repartitioned across all tasks.

Most cells hold only an index into the workbook's shared string table. Strings are stored in order
of first use, so the common ones come first and are included with every block. The rest are resolved
with a join, so no task needs a workbook's entire shared string table.
"""

from collections.abc import Callable, Collection
from functools import partial

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat_ws,
    explode,
    expr,
    lit,
    posexplode,
    posexplode_outer,
    struct,
    transform,
    try_element_at,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from gradetrail.functions import sheet_xml
from gradetrail.operators.joins import salted_lookup, repartition_evenly
from gradetrail.session import run_concurrently
from gradetrail.sources import files, xlsx_blocks
from gradetrail.sources.scratch import materialize

BLOCK_CHARS_SETTING = "spark.gradetrail.xlsx.blockChars"
_DEFAULT_BLOCK_CHARS = 1 << 20

# Spark reads up to 4096 rows of a row group at once, so row groups containing blocks must be small.
_LARGE_VALUE_OPTIONS = {
    "parquet.block.size": 16 << 20,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 16,
}

_TAB_COLUMNS = ("file_name", "modified", "sheet_no", "sheet_name")
_ROW_KEYS = ["file_name", "piece_no", "place"]


def _list_workbook_names(spark: SparkSession, folder: str) -> list[str]:
    return [
        name
        for name in files.list_names(spark, folder)
        if name.lower().endswith(".xlsx")
    ]


def _create_file_name_df(spark: SparkSession, names: list[str]) -> DataFrame:
    return spark.createDataFrame(pa.table({"file_name": pa.array(names, pa.string())}))


def list_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    """Return the file_name of every xlsx file in the folder, including empty files."""
    return _create_file_name_df(spark, _list_workbook_names(spark, folder))


def _read_workbook_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """Read the compressed workbooks as binary files, repartitioned by file name.

    A scan packs files in size order, which would put all the largest ones in its first task.
    Spark's readers skip names starting with _ or a dot, so tasks must open those files directly.
    """
    binary_df = spark.read.load(
        folder, format="binaryFile", pathGlobFilter="*.[xX][lL][sS][xX]"
    )
    workbooks = binary_df.selectExpr(
        "substring_index(path, '/', -1) AS file_name",
        "unix_seconds(modificationTime) AS modified",
        "content",
    )
    if hidden_names := [
        name
        for name in _list_workbook_names(spark, folder)
        if name.startswith(("_", "."))
    ]:
        workbooks = workbooks.unionByName(
            _create_file_name_df(spark, hidden_names), allowMissingColumns=True
        )
    return repartition_evenly(workbooks, "file_name")


def _distribute_workbooks(
    spark: SparkSession, folder: str, names: DataFrame | None
) -> DataFrame:
    """Partition the workbooks for `xlsx_blocks.cut_up`, using only file names for a mounted folder.

    Each task then opens its own files, which avoids shuffling workbooks as large binary values
    and planning a scan of every file on the driver.
    """
    if not files.as_uri(spark, folder).startswith("file:") or not files.is_folder(
        spark, folder
    ):
        return _read_workbook_bytes(spark, folder)
    return repartition_evenly(
        list_workbooks(spark, folder) if names is None else names, "file_name"
    )


def _build_row_parser() -> Callable[[DataFrame], DataFrame]:
    """Build a transform that explodes 'rows' blocks into rows and passes other chunks through.

    Rows with unresolved shared strings are flagged as `waiting`, and their cells remain escaped.
    """
    is_row_block = col("kind") == "rows"
    cells = col("cells")
    # Use a generator so the shared strings are parsed once rather than once per cell.
    strings = explode(
        array(sheet_xml.shared_strings(when(is_row_block, col("first_strings"))))
    )
    workbook = sheet_xml.Workbook(col("strings"), col("date_styles"), col("epoch"))
    parsed_rows = when(is_row_block, workbook.rows(col("text"), col("before")))
    output_cells = when(col("waiting"), cells).otherwise(sheet_xml.unescaped(cells))

    def parse_rows(chunks: DataFrame) -> DataFrame:
        passthrough = when(~is_row_block, struct(*chunks.columns)).alias("piece")
        return (
            chunks.withColumn("strings", strings)
            .select(
                *_TAB_COLUMNS,
                "piece_no",
                "kind",
                passthrough,
                parsed_rows.alias("rows"),
            )
            .select("*", posexplode_outer("rows").alias("place", "row"))
            .select(*_TAB_COLUMNS, "piece_no", "kind", "piece", "place", "row.*")
            .withColumn("waiting", concat_ws("", cells).contains(sheet_xml.UNRESOLVED))
            .withColumn("cells", output_cells)
        )

    return parse_rows


def _repartition_pieces(decoded: DataFrame, kind: str) -> DataFrame:
    return repartition_evenly(
        decoded.filter(col("kind") == kind).select("piece.*"), "file_name", "piece_no"
    )


def _resolve_shared_strings(
    unresolved: DataFrame, string_blocks: DataFrame
) -> DataFrame:
    """Resolve shared string references. Set `cells` to null if a row references a missing string."""
    indexed_strings = posexplode(sheet_xml.shared_strings(col("text"))).alias(
        "offset", "string"
    )
    strings = string_blocks.select("file_name", "before", indexed_strings).selectExpr(
        "file_name", "before + offset AS string_no", "string"
    )
    placeholders = F.filter("cells", lambda cell: cell.startswith(sheet_xml.UNRESOLVED))
    refs = unresolved.select(
        *_ROW_KEYS, explode(array_distinct(placeholders)).alias("mark")
    ).withColumn("string_no", expr("try_cast(substr(mark, 2) AS bigint)"))
    strings_by_row = (
        salted_lookup(
            refs, materialize(strings), ["file_name", "string_no"], spread_by=_ROW_KEYS
        )
        .groupBy(*_ROW_KEYS)
        .agg(
            expr("map_from_entries(collect_list(struct(mark, string))) AS strings"),
            expr("count(string) = count(*) AS is_whole"),
        )
    )
    resolved_cells = transform(
        "cells", lambda cell: coalesce(try_element_at("strings", cell), cell)
    )
    return (
        unresolved.join(strings_by_row.hint("merge"), _ROW_KEYS)
        .withColumn("cells", when(col("is_whole"), resolved_cells))
        .withColumn("cells", sheet_xml.unescaped(col("cells")))
        .select(*unresolved.columns)
    )


def read_workbooks(
    spark: SparkSession,
    folder: str,
    wanted_tabs: Collection[str],
    names: DataFrame | None = None,
) -> DataFrame:
    """Parse every xlsx file in the folder. Each record has file_name and landed_at, and is one of:

    * a sheet, with sheet_no and sheet_name;
    * a row from `wanted_tabs`, which adds row_no and cells (dates as 'yyyy-MM-dd HH:mm:ss');
    * an error, meaning the file's other records may be unreliable.

    Empty files produce no records but appear in `list_workbooks`. Pass its result as `names` to
    avoid listing the folder again. The returned DataFrame reads only from materialized tables.
    """
    # Pickle the module by value so executors do not need this package installed.
    cloudpickle.register_pickle_by_value(xlsx_blocks)
    split_workbooks = partial(
        xlsx_blocks.cut_up,
        folder=files.as_uri(spark, folder),
        wanted_tabs=frozenset(wanted_tabs),
        block_chars=int(spark.conf.get(BLOCK_CHARS_SETTING, str(_DEFAULT_BLOCK_CHARS))),
    )
    workbooks, parse_rows = run_concurrently(
        spark, partial(_distribute_workbooks, spark, folder, names), _build_row_parser
    )
    chunks = workbooks.mapInArrow(split_workbooks, from_arrow_schema(xlsx_blocks.PIECE))
    rows = decoded = materialize(parse_rows(chunks), **_LARGE_VALUE_OPTIONS)
    if not decoded.filter("kind = 'later_rows'").isEmpty():
        deferred_blocks = _repartition_pieces(decoded, "later_rows").withColumn(
            "kind", lit("rows")
        )
        rows = rows.union(materialize(parse_rows(deferred_blocks)))

    rows = rows.filter("row_no IS NOT NULL").drop("piece")
    rows, unresolved = rows.filter("NOT waiting"), rows.filter("waiting")
    if not unresolved.isEmpty():
        resolved = _resolve_shared_strings(
            unresolved, _repartition_pieces(decoded, "strings")
        )
        rows = rows.union(materialize(resolved))

    error_expr = "concat('Row ', row_no, ' names a column or a shared string that does not exist.')"
    rows = rows.selectExpr(
        *_TAB_COLUMNS,
        "row_no",
        "cells",
        f"if(cells IS NULL, {error_expr}, NULL) AS error",
    )
    sheets_and_errors = decoded.filter("kind IN ('tab', 'error')").select(
        *_TAB_COLUMNS, "piece.error"
    )
    return rows.unionByName(sheets_and_errors, allowMissingColumns=True).selectExpr(
        "file_name",
        "TIMESTAMP_NTZ '1970-01-01' + modified * INTERVAL 1 SECOND AS landed_at",
        "* EXCEPT (file_name, modified)",
    )
