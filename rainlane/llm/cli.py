"""Command-line interface for the corpus jobs. See ``python -m rainlane.llm --help``."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from rainlane.catalog import get_module_jobs
from rainlane.llm import jobs
from rainlane.session import build_session
from rainlane.sources.folders import child
from rainlane.sources.parquet_files import store_parquet
from rainlane.workspace import temporary_workspace


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one job, write its result to ``<output>/<job>.parquet`` and show the first rows."""
    options = vars(_build_parser().parse_args(arguments))
    job_name, tables_dir, output_dir = (
        options.pop(key) for key in ("job", "input", "output")
    )
    spark = SparkSession.getActiveSession() or build_session()
    with temporary_workspace(spark):
        result = get_module_jobs(jobs)[job_name](spark, tables_dir, **options)
        store_parquet(result, child(output_dir, f"{job_name}.parquet")).show()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="rainlane.llm", description="Prepare a text corpus for training."
    )
    commands = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in get_module_jobs(jobs).items():
        description = inspect.getdoc(job)
        command = commands.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        command.add_argument("--input", required=True, help="the folder of the tables")
        command.add_argument("--output", required=True, help="the folder to write into")
        for param in list(inspect.signature(job).parameters.values())[2:]:
            flag = f"--{param.name.replace('_', '-')}"
            arg_type = int if param.annotation is int else str
            command.add_argument(
                flag, type=arg_type, default=param.default, help="default: %(default)s"
            )
    return parser
