"""Read a folder containing a large number of small files.

Spark's file readers collect the full file listing on the driver before scanning. Here the listing stays in a
DataFrame: tasks list the subfolders, and a shuffle distributes the files across the tasks that read them.
"""

import re
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rainlane.sources.folders import Folder, child
from rainlane.sources.task_files import BUFFER_BYTES, resolve_file_system
from rainlane.workspace import materialize

FILES_PER_TASK = 5000

_ENTRY_SCHEMA = "name string, millis bigint, is_file boolean"
_ENTRY_ARROW_SCHEMA = pa.schema(
    {"name": pa.string(), "millis": pa.int64(), "is_file": pa.bool_()}
)

# Matches metadata files and in-progress copies, which Spark's readers also skip.
_HIDDEN_FILE_PATTERN = re.compile(r"\A\.|\A_[^=]*\Z|\._COPYING_\Z")


def read_small_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per file with its relative path (``name``), modification time (``modified``) and ``content``.

    Hidden and empty files are skipped. Falls back to Spark's reader if PyArrow cannot open the path as a folder.
    """
    source_dir = Folder(spark, folder)
    if not _is_open_to_tasks(source_dir.location):
        files_df = (
            spark.read.format("binaryFile")
            .option("recursiveFileLookup", True)
            .load(folder)
        )
        modified = F.col("modificationTime").alias("modified")
        return files_df.select(
            source_dir.relative_path().alias("name"), modified, "content"
        )
    listing_df = _list_files(spark, source_dir.location)
    num_tasks = max(
        spark.sparkContext.defaultParallelism, listing_df.count() // FILES_PER_TASK
    )
    read_fn = partial(_read_file_batches, source_dir.location)
    files_df = listing_df.repartition(num_tasks, "name").mapInArrow(
        read_fn, "name string, millis bigint, content binary"
    )
    return files_df.selectExpr(
        "name", "timestamp_millis(millis) AS modified", "content"
    )


def _is_open_to_tasks(location: str) -> bool:
    try:
        fs, root = resolve_file_system(location)
        return fs.get_file_info(root).type == FileType.Directory
    except (pa.ArrowException, OSError):
        return False


def _list_files(spark: SparkSession, location: str) -> DataFrame:
    root_df = spark.sql("SELECT '' AS name")
    top_level_df = materialize(
        root_df.mapInArrow(partial(_list_entry_batches, location, False), _ENTRY_SCHEMA)
    )
    # Folder rows are small but expensive to process, so set the partition count to prevent AQE coalescing.
    subfolders_df = top_level_df.filter("NOT is_file").repartition(
        spark.sparkContext.defaultParallelism, "name"
    )
    nested_df = subfolders_df.mapInArrow(
        partial(_list_entry_batches, location, True), _ENTRY_SCHEMA
    )
    return materialize(top_level_df.union(nested_df).filter("is_file").drop("is_file"))


def _list_entry_batches(
    location: str, recursive: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, root = resolve_file_system(location)
    for batch in batches:
        pending_folders = batch["name"].to_pylist()
        while pending_folders:
            entries = list(_iter_entries(fs, root, pending_folders.pop()))
            if recursive:
                pending_folders += [
                    entry["name"] for entry in entries if not entry["is_file"]
                ]
            yield pa.RecordBatch.from_pylist(entries, _ENTRY_ARROW_SCHEMA)


def _iter_entries(fs: FileSystem, root: str, folder: str) -> Iterator[dict]:
    for entry in fs.get_file_info(FileSelector(child(root, folder))):
        try:
            name = entry.base_name
        except UnicodeDecodeError:
            continue
        if not _HIDDEN_FILE_PATTERN.search(name) and (
            entry.size or entry.type == FileType.Directory
        ):
            mtime_ms = (entry.mtime_ns or 0) // 1_000_000
            yield {
                "name": child(folder, name).lstrip("/"),
                "millis": mtime_ms,
                "is_file": entry.is_file,
            }


def _read_file_batches(
    location: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, root = resolve_file_system(location)
    rows, buffered_bytes = [], 0
    for entry in (entry for batch in batches for entry in batch.to_pylist()):
        with fs.open_input_file(child(root, entry["name"])) as file:
            rows.append(entry | {"content": file.read()})
        buffered_bytes += len(rows[-1]["content"])
        if buffered_bytes >= BUFFER_BYTES:
            yield pa.RecordBatch.from_pylist(rows)
            rows, buffered_bytes = [], 0
    if rows:
        yield pa.RecordBatch.from_pylist(rows)
