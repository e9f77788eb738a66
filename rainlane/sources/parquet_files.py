"""Helpers for writing Parquet tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rainlane.sources.folders import Folder


def write_parquet(rows: DataFrame, path: str, *partition_by: str) -> None:
    """Write rows as Parquet, overwriting any existing table."""
    Folder(rows.sparkSession, path).require_table_or_nothing()
    rows.write.mode("overwrite").partitionBy(*partition_by).parquet(path)


def store_parquet(rows: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Write rows as Parquet and return a DataFrame that reads them back."""
    write_parquet(rows, path, *partition_by)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def write_partitioned_by_verdict(validated_df: DataFrame, path: str) -> DataFrame:
    """Store rows without ``reasons`` under ``verdict=accepted`` and the others under ``verdict=rejected``.

    One pass writes both, so together they are always exactly the input.
    """
    verdict = F.when(F.col("reasons") == "", "accepted").otherwise("rejected")
    return store_parquet(validated_df.withColumn("verdict", verdict), path, "verdict")
