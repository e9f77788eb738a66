"""Read files as a stream and apply each micro-batch to a stored table.

Records can arrive months late and must still be counted, so no watermark could safely evict state.
These queries are therefore stateless: the target table holds the state, and each micro-batch reads only
the partitions it affects. The checkpoint is stored in the table's folder, and a micro-batch replayed
after a restart is detected by its batch ID and skipped.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from rainlane.sources.folders import child
from rainlane.sources.keyed_table import KeyedTable

# Spark skips files much older than the newest one it has seen, and late files keep their original modification time.
_MAX_FILE_AGE = "365000d"


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    files_per_batch: int = 10_000,
) -> DataFrame:
    """Stream the Parquet files that appear anywhere under ``path``, regardless of their age."""
    reader = spark.readStream.options(
        recursiveFileLookup=True,
        maxFilesPerTrigger=files_per_batch,
        maxFileAge=_MAX_FILE_AGE,
    )
    return reader.schema(schema).parquet(path)


def start_foreach_batch(
    stream_df: DataFrame,
    table: KeyedTable,
    process_batch: Callable[[str, DataFrame], None],
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that calls ``process_batch`` with each micro-batch's change ID and DataFrame.

    With a trigger ``interval`` such as ``"5 minutes"``, the query runs until it is stopped. Without one, it
    processes all available data and terminates.
    """
    writer = stream_df.writeStream.foreachBatch(
        lambda batch_df, batch_id: process_batch(f"batch {batch_id}", batch_df)
    )
    return _with_checkpoint_and_trigger(writer, table.path, interval).start()


def start_append_stream(
    stream_df: DataFrame, path: str, interval: str | None = None
) -> StreamingQuery:
    """Start a query that appends the stream to a Parquet table with exactly-once semantics."""
    return _with_checkpoint_and_trigger(
        stream_df.writeStream.format("parquet"), path, interval
    ).start(path)


def _with_checkpoint_and_trigger(
    writer: DataStreamWriter, path: str, interval: str | None
) -> DataStreamWriter:
    writer = writer.option("checkpointLocation", child(path, "_progress"))
    return (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
