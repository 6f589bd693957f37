"""Atomic multi-table commits, so readers see either all of a run's output or none of it.

Spark writes each table to a uniquely named folder. A versioned manifest in `_commits`, written
last, lists the current folders. An interrupted run leaves only unreferenced folders, and a rerun
replaces a table by referencing new ones. Nothing is ever overwritten or deleted.

For readers that do not support manifests, `Store.expose` maintains CSV exports at stable paths.
"""

import json
import logging
import uuid
from collections.abc import Collection, Iterator
from contextlib import contextmanager
from copy import deepcopy
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import when
from pyspark.sql.types import StructType

from gradetrail.errors import ConcurrentCommitError
from gradetrail.session import run_concurrently
from gradetrail.sources import csv_files, files
from gradetrail.sources.scratch import new_folder

_log = logging.getLogger(__name__)

_WRITE_OPTIONS = {
    "parquet": {},
    "csv": {**csv_files.WRITE_OPTIONS, "maxRecordsPerFile": csv_files.ROWS_PER_FILE},
}
_READ_OPTIONS = {"parquet": {}, "csv": csv_files.READ_OPTIONS}


def _parse_partition_value(folder: str) -> int | None:
    value = folder.rpartition("=")[2]
    return int(value) if value.removeprefix("-").isdigit() else None


class Snapshot:
    """A view of a store's tables as of a single commit."""

    def __init__(self, spark: SparkSession, root: str, manifest: dict):
        self.spark = spark
        self.root = root
        self.version: int = manifest.get("version", 0)
        self.batch: int = manifest.get("batch", -1)
        self.tables: dict[str, dict] = manifest.get("tables", {})
        self.notes: dict[str, dict] = manifest.get("notes", {})

    def __contains__(self, name: str) -> bool:
        return name in self.tables

    def folders(self, name: str) -> list[str]:
        """Return the table's folders relative to the store root, oldest first."""
        return self.tables[name]["folders"] if name in self else []

    def partitions(self, name: str) -> list[int | None]:
        """Return the partition value of each of the table's folders, or None where there is none."""
        return list(map(_parse_partition_value, self.folders(name)))

    def paths(
        self, name: str, partitions: Collection[int | None] | None = None
    ) -> list[str]:
        """Return the full paths of the table's folders, optionally restricted to `partitions`."""
        return [
            f"{self.root}/{folder}"
            for folder in self.tables[name]["folders"]
            if partitions is None or _parse_partition_value(folder) in partitions
        ]

    def read(
        self, name: str, partitions: Collection[int | None] | None = None
    ) -> DataFrame:
        """Read the table with its stored schema, scanning only `partitions` if given."""
        return self._load(name, self.paths(name, partitions))

    def read_folders(self, name: str, folders: Collection[str]) -> DataFrame:
        """Read a subset of the table's folders."""
        return self._load(name, [f"{self.root}/{folder}" for folder in folders])

    def _load(self, name: str, paths: list[str]) -> DataFrame:
        metadata = self.tables[name]
        df = self.spark.read.load(
            paths,
            format=metadata["format"],
            schema=StructType.fromJson(metadata["schema"]),
            recursiveFileLookup=True,
            **_READ_OPTIONS[metadata["format"]],
        )
        return df if paths else df.limit(0)


class Draft(Snapshot):
    """A pending commit. Its writes are visible only within the transaction until it commits."""

    def frozen(self) -> Snapshot:
        """Return a snapshot of the current state, isolated from this transaction's later writes."""
        manifest = {"version": self.version, "tables": self.tables, "notes": self.notes}
        return Snapshot(self.spark, self.root, deepcopy(manifest))

    def new_folder(self, name: str) -> str:
        """Return a unique folder path under `name`, relative to the store root."""
        return f"{name}/v{self.version + 1:06d}-{uuid.uuid4().hex[:12]}"

    def declare(
        self,
        name: str,
        schema: StructType,
        folders: Collection[str] = (),
        fmt: str = "parquet",
    ) -> None:
        """Set the table's schema, folders and format. With no folders, the table is empty."""
        self.tables[name] = {
            "format": fmt,
            "folders": list(folders),
            "schema": schema.jsonValue(),
        }

    def write(
        self, name: str, df: DataFrame, fmt: str = "parquet", **options
    ) -> DataFrame:
        """Replace the table and return its rows, read back from the written files."""
        folder = self.new_folder(name)
        df.write.save(
            f"{self.root}/{folder}", format=fmt, **_WRITE_OPTIONS[fmt] | options
        )
        self.declare(name, df.schema, [folder], fmt)
        return self.read(name)

    def append(self, name: str, df: DataFrame) -> DataFrame:
        """Append to the table and return only the new rows, read back from the written files."""
        existing_folders = self.folders(name)
        appended_df = self.write(name, df)
        self.declare(name, df.schema, existing_folders + self.folders(name))
        return appended_df

    def write_apart(
        self, df: DataFrame, condition: Column, matched_table: str, unmatched_table: str
    ) -> None:
        """Replace two tables in one pass: one with the rows matching `condition`, one with the rest."""
        folder = self.new_folder(f"{matched_table}_and_{unmatched_table}")
        tagged_df = df.withColumn(
            "table", when(condition, matched_table).otherwise(unmatched_table)
        )
        tagged_df.write.partitionBy("table").parquet(f"{self.root}/{folder}")
        for name in (matched_table, unmatched_table):
            partition_folder = f"{folder}/table={name}"
            has_rows = files.exists(self.spark, f"{self.root}/{partition_folder}")
            self.declare(name, df.schema, [partition_folder] if has_rows else [])

    def append_partitions(
        self, name: str, df: DataFrame, partition_column: str
    ) -> DataFrame:
        """Append rows partitioned by an integer column and read them back without that column."""
        folder = self.new_folder(name)
        path = f"{self.root}/{folder}"
        df.hint("rebalance", partition_column).write.partitionBy(
            partition_column
        ).parquet(path)
        new_folders = [
            f"{folder}/{entry}"
            for entry in files.list_names(self.spark, path)
            if "=" in entry
        ]
        self.declare(
            name, df.drop(partition_column).schema, self.folders(name) + new_folders
        )
        return self._load(name, [path])

    def drop_partitions(self, name: str, values: Collection[int | None]) -> None:
        """Remove the partitions with these values from the table without deleting their files."""
        remaining = [
            folder
            for folder in self.folders(name)
            if _parse_partition_value(folder) not in values
        ]
        self.tables[name]["folders"] = remaining


class Store:
    """A versioned, single-writer table store. `root` defaults to a new folder in shared storage."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/") if root else new_folder(spark, "output")
        file_names = files.list_names(spark, f"{self.root}/_commits")
        versions = (
            int(name.removesuffix(".json"))
            for name in file_names
            if name.endswith(".json")
        )
        self._known_version = max(versions, default=0)

    def snapshot(self) -> Snapshot:
        """Return a snapshot of the latest commit, isolated from later commits."""
        return Snapshot(self.spark, self.root, self._latest_manifest())

    def read(self, name: str) -> DataFrame:
        """Read the latest committed version of a table."""
        return self.snapshot().read(name)

    @contextmanager
    def commit(self) -> Iterator[Draft]:
        """Yield a transaction and commit it on exit, unless the block raises."""
        txn = Draft(self.spark, self.root, self._latest_manifest())
        yield txn
        version = txn.version + 1
        manifest = json.dumps(
            {
                "version": version,
                "batch": txn.batch,
                "tables": txn.tables,
                "notes": txn.notes,
            }
        )
        try:
            files.create_text(self.spark, self._manifest_path(version), manifest)
        except FileExistsError as error:
            raise ConcurrentCommitError(
                f"{self.root} already has version {version}"
            ) from error
        _log.info(
            "Published version %d of %s: %s", version, self.root, ", ".join(txn.tables)
        )

    def publish(self, name: str, df: DataFrame, fmt: str = "parquet") -> DataFrame:
        """Replace a table in its own commit and return its rows, read back from the written files."""
        with self.commit() as txn:
            return txn.write(name, df, fmt)

    def expose(self, **tables: DataFrame) -> None:
        """Export rows from the latest commit as CSV to `current/<name>`, skipping up-to-date exports.

        All exports are staged first, then each folder is renamed into place. The previous export
        is archived under `superseded`. If interrupted, call this again to complete the export.
        """
        marker = f"_version_{self.snapshot().version}"
        export_id = uuid.uuid4().hex[:12]
        current_dir = f"{self.root}/current"
        staging_dir = f"{self.root}/_staged/{export_id}"
        exists = partial(files.exists, self.spark)
        stale_tables = [
            name for name in tables if not exists(f"{current_dir}/{name}/{marker}")
        ]

        def stage_table(name: str) -> None:
            tables[name].write.options(**_WRITE_OPTIONS["csv"]).csv(
                f"{staging_dir}/{name}"
            )
            files.create_marker(self.spark, f"{staging_dir}/{name}/{marker}")

        run_concurrently(
            self.spark, *(partial(stage_table, name) for name in stale_tables)
        )
        for name in stale_tables:
            if exists(f"{current_dir}/{name}"):
                files.move(
                    self.spark,
                    f"{current_dir}/{name}",
                    f"{self.root}/superseded/{export_id}/{name}",
                )
            files.move(self.spark, f"{staging_dir}/{name}", f"{current_dir}/{name}")

    def _manifest_path(self, version: int) -> str:
        return f"{self.root}/_commits/{version:010d}.json"

    def _latest_manifest(self) -> dict:
        version = self._known_version
        while files.exists(self.spark, self._manifest_path(version + 1)):
            version += 1
        self._known_version = version
        if version == 0:
            return {}
        return json.loads(files.read_text(self.spark, self._manifest_path(version)))
