"""Command-line interface. See ``python -m rainlane --help``."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from dataclasses import fields

from pyspark.sql import DataFrame, SparkSession

from rainlane.catalog import discover_jobs, writes_files
from rainlane.models.forests import ForestSettings
from rainlane.operators.accidents import ANALYSIS_YEARS
from rainlane.operators.history import with_prior_mean
from rainlane.plans.exploration import explore
from rainlane.plans.hypotheses import run_main_hypothesis_tests
from rainlane.plans.inputs import PANEL_FILE
from rainlane.plans.model_suite import (
    COUNT_FOREST,
    LINEAR,
    LOGISTIC,
    RISK_FOREST,
    score_with_saved_models,
    train_and_publish,
)
from rainlane.plans.panel import export_panel, build_panel_from_files, read_panel
from rainlane.plans.weather import parse_page_folder
from rainlane.session import build_session
from rainlane.sources.csv_files import store_csv
from rainlane.sources.folders import child
from rainlane.sources.parquet_files import store_parquet
from rainlane.sources.raw_files import FILE_NAMES, RawFolder
from rainlane.workspace import temporary_workspace

PREVIEW_ROWS = 20


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one command and show the first rows of its result."""
    options = _build_parser().parse_args(arguments)
    if options.command == "list":
        for name, job in sorted(discover_jobs().items()):
            print(f"{name:32} {_get_docstring_summary(job)}")
    else:
        spark = SparkSession.getActiveSession() or build_session()
        with temporary_workspace(spark):
            options.action(spark, options).show(PREVIEW_ROWS, truncate=False)


def _run(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run a job on a folder of Parquet tables and store its result."""
    job = discover_jobs()[options.job]
    result = (
        job(spark, options.input, output_dir=options.output)
        if writes_files(job)
        else job(spark, options.input)
    )
    writer = store_csv if options.format == "csv" else store_parquet
    return writer(
        result, child(options.output, "results", f"{options.job}.{options.format}")
    )


def _run_export(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Build the panel for the given years from a folder of raw files, using a cached accident subset."""
    return export_panel(_open_raw_folder(spark, options), options.output, options.years)


def _run_panel(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Build the panel for a year range from a folder of raw files, including census data if available."""
    panel_df = build_panel_from_files(
        _open_raw_folder(spark, options), tuple(options.years)
    )
    return store_csv(panel_df, child(options.output, PANEL_FILE))


def _run_pages(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Parse a folder of saved weather pages into station files."""
    return parse_page_folder(spark, options.input, options.output)


def _run_explore(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Publish the ten exploratory analysis tables for a stored panel."""
    return explore(read_panel(spark, options.input), options.output)


def _run_hypothesis_tests(
    spark: SparkSession, options: argparse.Namespace
) -> DataFrame:
    """Run the three main hypothesis tests on a stored panel."""
    return store_csv(
        run_main_hypothesis_tests(read_panel(spark, options.input)),
        child(options.output, "hypothesis_tests.csv"),
    )


def _run_train(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Train, evaluate and save the four models on a stored panel."""
    forest_settings = ForestSettings(
        **{field.name: getattr(options, field.name) for field in fields(ForestSettings)}
    )
    report_df = train_and_publish(
        read_panel(spark, options.input), options.output, forest_settings
    )
    return store_csv(report_df, child(options.output, "model_report.csv"))


def _run_score(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Score a stored panel with the models saved by 'train'."""
    model_names = (RISK_FOREST, COUNT_FOREST) if options.forests else (LOGISTIC, LINEAR)
    scores_df = score_with_saved_models(
        with_prior_mean(read_panel(spark, options.input)), options.models, *model_names
    )
    return store_csv(scores_df, child(options.output, "scores.csv"))


def _open_raw_folder(spark: SparkSession, options: argparse.Namespace) -> RawFolder:
    file_names = {
        table: getattr(options, table)
        for table in FILE_NAMES
        if getattr(options, table)
    }
    return RawFolder(
        spark, options.input, file_names, multiline=not options.single_line
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="rainlane", description="Road accidents, weather and the calendar."
    )
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="List the jobs that 'run' knows.")

    def add_command(name: str, action: Callable) -> argparse.ArgumentParser:
        command = commands.add_parser(
            name,
            help=_get_docstring_summary(action),
            description=_get_docstring_summary(action),
        )
        command.set_defaults(action=action)
        command.add_argument(
            "--input", required=True, help="the folder or file to read"
        )
        command.add_argument("--output", required=True, help="the folder to write into")
        return command

    run_parser = add_command("run", _run)
    run_parser.add_argument(
        "job", choices=sorted(discover_jobs()), metavar="JOB", help="a name from 'list'"
    )
    run_parser.add_argument("--format", choices=("parquet", "csv"), default="parquet")

    panel_parser = add_command("panel", _run_panel)
    export_parser = add_command("export", _run_export)
    panel_parser.add_argument(
        "--years", type=int, nargs=2, default=ANALYSIS_YEARS, metavar=("FIRST", "LAST")
    )
    export_parser.add_argument(
        "--years", type=int, nargs="+", default=ANALYSIS_YEARS, metavar="YEAR"
    )
    for command in (panel_parser, export_parser):
        command.add_argument(
            "--single-line",
            action="store_true",
            help="no accident field holds a line break",
        )
        for table, name in FILE_NAMES.items():
            command.add_argument(
                f"--{table.replace('_', '-')}",
                metavar="NAME",
                help=f"read this instead of {name}",
            )

    add_command("pages", _run_pages)
    add_command("explore", _run_explore)
    add_command("test", _run_hypothesis_tests)
    train_parser = add_command("train", _run_train)
    for field in fields(ForestSettings):
        flag = f"--{field.name.replace('_', '-')}"
        train_parser.add_argument(
            flag,
            type=int,
            default=field.default,
            help="of both forests (default: %(default)s)",
        )
    score_parser = add_command("score", _run_score)
    score_parser.add_argument(
        "--models", required=True, help="the output folder of 'train'"
    )
    score_parser.add_argument(
        "--forests",
        action="store_true",
        help="use the forests instead of the regressions",
    )
    return parser


def _get_docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]
