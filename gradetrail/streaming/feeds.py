"""Stream incoming files and apply each micro-batch to a store exactly once."""

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from gradetrail.sources import files
from gradetrail.sources.scratch import tidy
from gradetrail.sources.store import Draft, Store
from gradetrail.sources.tables import declared_schema, read_table, table_path

FILES_PER_BATCH = 1000
BACKFILL_BATCHES = 3
_MIN_ROWS_PER_TASK = 10_000


def read_inbox(
    spark: SparkSession, folder: str, table: str, files_per_batch: int
) -> DataFrame:
    """Stream Parquet files from the folder using the table's declared schema."""
    # Raise maxFileAge: by default, Spark ignores files over a week older than the newest one.
    options = {"maxFilesPerTrigger": files_per_batch, "maxFileAge": "36500d"}
    return (
        spark.readStream.schema(declared_schema(table))
        .options(**options)
        .parquet(folder)
    )


def read_table_stream(
    store: Store, table: str, input_dir: str, inbox_dir: str | None
) -> DataFrame:
    """Stream the table from its inbox folder, or backfill from `input_dir` if there is no inbox."""
    if inbox_dir is not None:
        return read_inbox(store.spark, f"{inbox_dir}/{table}", table, FILES_PER_BATCH)
    if _is_read_in_place(store, table, input_dir):
        source_path = _table_glob(input_dir, table)
    else:
        source_path = _copy_new_files_to_backlog(store, table, input_dir)
    input_files = (
        store.spark.read.schema(declared_schema(table))
        .parquet(source_path)
        .inputFiles()
    )
    return read_inbox(
        store.spark,
        source_path,
        table,
        min(_backfill_batch_size(len(input_files)), FILES_PER_BATCH),
    )


def _table_glob(input_dir: str, table: str) -> str:
    # Streaming file sources reject a path to a single file, but accept a glob that matches one.
    return table_path(input_dir, f"{{{table}}}")


def _is_read_in_place(store: Store, table: str, input_dir: str) -> bool:
    """Return whether the table has enough files (one per core per batch) to stream without a copy.

    Checkpoints record file paths, so the first run's decision is persisted and reused.
    """
    spark = store.spark
    marker_path = f"{store.root}/_in_place/{table}"
    input_files = read_table(spark, input_dir, table).inputFiles()
    has_enough_files = (
        len(input_files) >= BACKFILL_BATCHES * spark.sparkContext.defaultParallelism
    )
    if has_enough_files and not files.exists(spark, f"{store.root}/_taken/{table}"):
        files.create_marker(spark, marker_path)
    return files.exists(spark, marker_path)


def _copy_new_files_to_backlog(store: Store, table: str, input_dir: str) -> str:
    """Copy the table's new files to the store's backlog directory and return its path.

    A micro-batch reads whole files, so rows are split into files small enough for several batches.
    The copy is itself a streaming query, whose checkpoint ensures each file is copied exactly once.
    """
    spark = store.spark
    backlog_dir = f"{store.root}/backlog_{table}"
    rows_per_batch = _backfill_batch_size(read_table(spark, input_dir, table).count())
    rows_per_core = math.ceil(rows_per_batch / spark.sparkContext.defaultParallelism)
    source = read_inbox(spark, _table_glob(input_dir, table), table, FILES_PER_BATCH)
    _run_until_caught_up(
        source.writeStream.format("parquet").options(
            path=backlog_dir,
            checkpointLocation=f"{store.root}/_taken/{table}",
            maxRecordsPerFile=min(
                rows_per_batch, max(rows_per_core, _MIN_ROWS_PER_TASK)
            ),
        )
    )
    return backlog_dir


def _run_until_caught_up(writer: DataStreamWriter) -> None:
    query = writer.trigger(availableNow=True).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def _backfill_batch_size(total: int) -> int:
    """Return a size splitting `total` items into BACKFILL_BATCHES batches, or as few more as possible."""
    even_size = math.ceil(total / BACKFILL_BATCHES)
    return max(1, min(even_size, (total - 1) // (BACKFILL_BATCHES - 1)))


def stream_to_store(
    store: Store, stream: DataFrame, process_batch: Callable[[Draft, DataFrame], object]
) -> None:
    """Process all available data, with one commit to the store per micro-batch.

    Each commit records the batch ID, making writes idempotent. If the job stops after the commit
    but before Spark updates its checkpoint, the batch is replayed on restart but not reapplied.
    """

    @tidy
    def commit_batch(batch: DataFrame, batch_id: int) -> None:
        if batch_id <= store.snapshot().batch:
            # Stateful operators save their state only when the batch is computed.
            batch.write.format("noop").mode("append").save()
            return
        with store.commit() as txn:
            txn.batch = batch_id
            process_batch(txn, batch)

    writer = stream.writeStream.outputMode("update").foreachBatch(commit_batch)
    _run_until_caught_up(writer.option("checkpointLocation", f"{store.root}/_progress"))
    if store.snapshot().version == 0:
        # No files have arrived yet. Process an empty batch so the tables exist and can be read.
        with store.commit() as txn:
            process_batch(txn, store.spark.createDataFrame([], stream.schema))
