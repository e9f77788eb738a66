"""Limit executor memory overhead from Arrow batches and Python workers."""

import ctypes
import sys
import weakref

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import SparkSession

BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 8 << 20

_registered_tasks = weakref.WeakSet()


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the size of Arrow batches sent to Python, unless the session already configures a limit.

    Each running task holds several off-heap copies of its batch. Rows are never split across batches.
    """
    if spark.conf.get(BATCH_BYTES_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_KEY, BATCH_BYTES)


def release_memory_after_task() -> None:
    """Return the worker's freed memory to the OS when the current task ends. No-op outside a task.

    Workers are reused across tasks, so an idle worker would otherwise stay at its peak memory usage.
    """
    task = TaskContext.get()
    if task is not None and task not in _registered_tasks:
        _registered_tasks.add(task)
        weakref.finalize(task, _release_memory)


def _release_memory() -> None:
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)
