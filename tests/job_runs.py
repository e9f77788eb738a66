"""Precompute job results for the tests in a thread pool, since each job mostly waits on Spark."""

import inspect
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from functools import cache
from pathlib import Path

import pyarrow as pa

from rainlane.models.forests import ForestSettings

SMALL_FOREST = ForestSettings(trees=20)


class JobRuns:
    """Context manager that runs jobs on one set of tables and caches their results."""

    def __init__(
        self, spark, tables_dir: str, output_root: Path, jobs: Iterable[Callable]
    ):
        self.spark = spark
        self.tables_dir = tables_dir
        self._outputs = output_root
        self._run = cache(self._run_once)
        self._pool = ThreadPoolExecutor(5)
        self._started = {job: self._pool.submit(self._run, job) for job in jobs}

    def __enter__(self):
        return self

    def __exit__(self, *error):
        self._pool.shutdown(cancel_futures=True)

    def result(self, job: Callable) -> pa.Table:
        """Return a job's result, running the job immediately if it is still queued."""
        return (
            self._run(job)
            if self._started[job].cancel()
            else self._started[job].result()
        )

    def output_dir(self, job: Callable) -> Path:
        """Return a job's output directory."""
        return self._outputs / job.__name__

    def _run_once(self, job: Callable) -> pa.Table:
        options = {"output_dir": str(self.output_dir(job)), "forest": SMALL_FOREST}
        job_kwargs = {
            name: value
            for name, value in options.items()
            if name in inspect.signature(job).parameters
        }
        return job(self.spark, self.tables_dir, **job_kwargs).toArrow()
