"""Cache tables in storage for reuse across runs."""

from collections.abc import Callable
from typing import Literal

from pyspark.sql import DataFrame, SparkSession

from rainlane.sources.csv_files import read_csv, store_csv
from rainlane.sources.folders import Folder
from rainlane.sources.parquet_files import store_parquet


def get_or_build_table(
    spark: SparkSession,
    path: str,
    schema: str,
    build: Callable[[], DataFrame],
    file_format: Literal["parquet", "csv"] = "parquet",
    refresh: bool = False,
) -> DataFrame:
    """Return the table cached at ``path``, building it only if it is missing, incomplete or ``refresh`` is set."""
    is_csv = file_format == "csv"
    if refresh or not Folder(spark, path).is_finished():
        return store_csv(build(), path) if is_csv else store_parquet(build(), path)
    return (
        read_csv(spark, path, schema)
        if is_csv
        else spark.read.schema(schema).parquet(path)
    )


def fingerprint_paths(spark: SparkSession, *paths: str) -> str:
    """Return a short hash that changes when a file under these paths is added, removed or rewritten.

    Include it in a cache key to invalidate the cache when its inputs change. Only file metadata is read.
    """
    files_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(list(paths))
    )
    digest = files_df.selectExpr(
        "bit_xor(xxhash64(path, length, modificationTime))"
    ).first()[0]
    return f"{(digest or 0) % 2**64:016x}"
