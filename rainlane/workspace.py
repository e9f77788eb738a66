"""Shared cluster storage for intermediate results that must survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from rainlane import __version__
from rainlane.sources.folders import Folder, child
from rainlane.sources.parquet_files import store_parquet

SHARED_FOLDER_CONF_KEY = "spark.checkpoint.dir"

_WORK_FOLDER_CONF_KEY = "spark.rainlane.workFolder"


def shared_folder(spark: SparkSession) -> str:
    """Return the configured folder shared by all executors, setting the checkpoint directory if needed.

    Only a local-mode session may leave it unset, in which case a temporary folder is used.
    """
    sc = spark.sparkContext
    configured_path = spark.conf.get(SHARED_FOLDER_CONF_KEY, None)
    if sc.getCheckpointDir() is None:
        if not configured_path and not sc.master.startswith("local"):
            raise ValueError(
                f"Set {SHARED_FOLDER_CONF_KEY} to a folder that every executor can reach"
            )
        sc.setCheckpointDir(configured_path or tempfile.mkdtemp(prefix="rainlane-"))
    return configured_path or sc.getCheckpointDir()


def cache_folder(spark: SparkSession) -> str:
    """Return the folder for cached tables that can be reused across runs and applications."""
    return child(shared_folder(spark), f"rainlane-cache-{__version__}")


def unique_work_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under this application's work folder in shared storage."""
    return child(_work_folder(spark), f"{prefix}-{uuid.uuid4().hex}")


@contextmanager
def temporary_workspace(spark: SparkSession) -> Iterator[None]:
    """Redirect the session's lookups, staged files and other intermediate data to a folder that is deleted on exit.

    A job's DataFrame may read from that folder, so write the result elsewhere before the block ends.
    """
    parent_folder = _work_folder(spark)
    with Folder(spark, parent_folder).temporary() as name:
        spark.conf.set(_WORK_FOLDER_CONF_KEY, child(parent_folder, name))
        try:
            yield
        finally:
            spark.conf.set(_WORK_FOLDER_CONF_KEY, parent_folder)


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared folder so that it survives executor loss."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def with_known_size(lookup: DataFrame) -> DataFrame:
    """Like :func:`materialize`, but write Parquet so that Spark has accurate size statistics.

    Spark estimates an aggregate of a large table to be large too, and only corrects this after shuffling
    the other side of a join. With accurate statistics, it plans a broadcast join for a small lookup up front
    and still shuffles a large one.
    """
    return store_parquet(lookup, unique_work_path(lookup.sparkSession, "lookup"))


def _work_folder(spark: SparkSession) -> str:
    app_folder = child(
        shared_folder(spark), f"rainlane-{spark.sparkContext.applicationId}"
    )
    return spark.conf.get(_WORK_FOLDER_CONF_KEY, app_folder)
