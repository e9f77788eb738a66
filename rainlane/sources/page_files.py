"""Read and write downloaded weather pages, stored as ``<station>/<Y>-<M>-<D>.html``.

Characters that are not valid in a file name are percent-encoded.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rainlane.functions.values import percent_decode
from rainlane.sources.folders import Folder
from rainlane.sources.small_files import read_small_files
from rainlane.sources.station_files import file_stem, fits_file_name_limit
from rainlane.sources.task_files import resolve_file_system, replacing


def read_page_files(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read each file in the folder as a row of the ``station_pages`` table.

    The folder holds only the latest download of each path, so the modification time serves as the ``fetch_id``.
    Invalid UTF-8 bytes are replaced instead of failing the scan.
    """
    return read_small_files(spark, folder).select(
        F.unix_micros("modified").alias("fetch_id"),
        percent_decode(F.col("name")).alias("file_path"),
        F.col("modified").cast("timestamp_ntz").alias("fetched_at"),
        F.make_valid_utf8(F.col("content").cast("string")).alias("html"),
    )


def write_page_files(pages_df: DataFrame, folder: str) -> None:
    """Write the latest download of each path from the executors. A null page is written as an empty file.

    Paths are skipped unless they have the form ``<station>/<name>`` and both parts fit the file name length limit.
    """
    output_dir = Folder(pages_df.sparkSession, folder)
    location = output_dir.location

    def write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = resolve_file_system(location)
        for batch in batches:
            for station in batch["station"].unique().to_pylist():
                fs.create_dir(f"{root}/{station}")
            for page in batch.to_pylist():
                with replacing(fs, f"{root}/{page['station']}/{page['name']}") as file:
                    file.write(page["content"] or b"")
            yield batch.select(["name"])

    latest_df = pages_df.groupBy("file_path").agg(
        F.max_by("html", "fetch_id").cast("binary").alias("content")
    )
    station, name = (
        F.regexp_extract("file_path", r"\A([^/]+)/([^/]+)\z", group) for group in (1, 2)
    )
    valid_df = latest_df.filter(
        (name != "") & fits_file_name_limit(station) & fits_file_name_limit(name)
    )
    files_df = valid_df.select(
        file_stem(station).alias("station"), file_stem(name).alias("name"), "content"
    )
    files_df.mapInArrow(write_batches, "name string").count()
    output_dir.mark_finished()
