"""Intermediate tables in the shared folder that the cluster names in spark.checkpoint.dir."""

import tempfile
import uuid
from collections.abc import Callable, Sequence
from contextvars import ContextVar
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from gradetrail.sources import files

_CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"

# Maps each shared root to this application's scratch directory under it.
_scratch_folders: dict[str, str] = {}

# Tables written so far by the innermost active `@tidy` call, keyed by path.
_written: ContextVar[dict[str, SparkSession]] = ContextVar("written")


def get_shared_root(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    root = spark.conf.get(_CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {_CHECKPOINT_DIR_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="gradetrail-"))
    return sc.getCheckpointDir()


def new_folder(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared root for output that outlives the application."""
    return f"{get_shared_root(spark)}/gradetrail-{label}-{uuid.uuid4().hex}"


def _new_table_path(spark: SparkSession) -> str:
    root = get_shared_root(spark)
    if root not in _scratch_folders:
        _scratch_folders[root] = files.create_session_folder(
            spark, root, "gradetrail-scratch"
        )
    path = f"{_scratch_folders[root]}/{uuid.uuid4().hex}"
    _written.get({})[path] = spark
    return path


def _find_referenced_tables(
    rows: DataFrame, tables: dict[str, SparkSession]
) -> list[str]:
    input_folders = {file.split("/")[-2] for file in rows.inputFiles()}
    return [path for path in list(tables) if path.rpartition("/")[2] in input_folders]


def materialize(rows: DataFrame, **options) -> DataFrame:
    """Write the rows to a scratch table with the given Parquet options and read them back.

    This truncates lineage and survives executor loss. Unlike a checkpoint, the table also has
    size statistics and supports column pruning, so Spark broadcasts it only if it really is small.
    """
    path = _new_table_path(rows.sparkSession)
    rows.write.options(**options).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize_in_buckets(
    rows: DataFrame, count: int, keys: Sequence[str]
) -> DataFrame:
    """Materialize the rows as a bucketed table that can be grouped by `keys` without a shuffle.

    The input should already be partitioned by `keys` into `count` partitions. Otherwise, every
    task writes a file for every bucket.
    """
    spark = rows.sparkSession
    table_name = f"gradetrail_scratch_{uuid.uuid4().hex}"
    rows.write.bucketBy(count, *keys).saveAsTable(
        table_name, "parquet", path=_new_table_path(spark)
    )
    try:
        return spark.table(table_name)
    finally:
        # Bucketing requires a catalog entry. The resolved DataFrame and its files survive the drop.
        spark.sql(f"DROP TABLE {table_name}")


def drop_materialized(df: DataFrame) -> None:
    """Delete a scratch table early if it was materialized by the current `@tidy` call."""
    scratch_tables = _written.get({})
    for path in _find_referenced_tables(df, scratch_tables):
        files.remove_session_subfolder(scratch_tables.pop(path), path)


def tidy[**P, R](function: Callable[P, R]) -> Callable[P, R]:
    """Decorate a function to delete its scratch tables on return, except those its result reads.

    The function must return a DataFrame without subqueries, or a value containing no DataFrames.
    """

    @wraps(function)
    def wrapper(*args: P.args, **kwargs: P.kwargs) -> R:
        scratch_tables: dict[str, SparkSession] = {}
        token = _written.set(scratch_tables)
        try:
            result = function(*args, **kwargs)
        finally:
            _written.reset(token)
        referenced = (
            _find_referenced_tables(result, scratch_tables)
            if isinstance(result, DataFrame)
            else []
        )
        for path, spark in scratch_tables.items():
            if path in referenced:
                _written.get({})[path] = spark
            else:
                files.remove_session_subfolder(spark, path)
        return result

    return wrapper
