"""Jobs that backfill a table by replaying historical data through its streaming query or incremental refresh.

When rerun with the same ``output_dir``, each job resumes where it stopped and ingests new rows from its
source table. It fails if previously staged rows or a static table have changed.
"""

from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rainlane.concurrency import map_concurrently
from rainlane.models.experiment import Experiment
from rainlane.models.serving import load_model, save_model
from rainlane.operators.city_days import finalize_totals
from rainlane.operators.frames import create_literal_df
from rainlane.operators.weather import deduplicate_daily_weather
from rainlane.plans.inputs import Inputs
from rainlane.plans.model_suite import LOGISTIC, model_path
from rainlane.sources.csv_files import to_struct_type
from rainlane.sources.folders import Folder, child
from rainlane.sources.tables import ACCIDENT_CORE_SCHEMA
from rainlane.streaming import accidents, weather
from rainlane.streaming.panel_refresh import IncrementalPanel, panel_table
from rainlane.streaming.replay import replay, require_unchanged, stage_new_rows
from rainlane.streaming.runner import start_append_stream
from rainlane.streaming.scoring import SCORE_SCHEMA, RiskScorer
from rainlane.workspace import materialize, unique_work_path, with_known_size

_TRAINED_UNTIL_FILE = "trained_until.txt"


def stream_city_day_counts(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update city-day counts from the accident stream.

    Records are aggregated by event date, regardless of how late they arrive.
    """
    inputs = Inputs(spark, tables_dir)
    output_dir = output_dir or unique_work_path(spark, "stream")
    table = accidents.totals_table(spark, child(output_dir, "city_day_counts"))
    _replay_accidents(
        inputs, table.path, partial(accidents.start_city_day_totals, table=table)
    )
    return finalize_totals(table.read())


def stream_weekly_windows(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate the accident stream per station city over a seven-day sliding window.

    The window slides by one day, so each accident falls in seven windows.
    """
    inputs = Inputs(spark, tables_dir)
    output_dir = output_dir or unique_work_path(spark, "stream")
    table = accidents.window_table(spark, child(output_dir, "weekly_windows"))
    _require_static_tables_unchanged(inputs, table.path, "stations")
    start = partial(
        accidents.start_weekly_windows, table=table, stations=inputs.table("stations")
    )
    _replay_accidents(inputs, table.path, start)
    return table.read()


def stream_severe_day_alerts(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Emit one alert per city-day as soon as a severe accident arrives, enriched with weather and holiday data.

    Alerts are appended to a log. Duplicate records and restarts do not produce duplicate alerts.
    """
    inputs = Inputs(spark, tables_dir)
    output_dir = output_dir or unique_work_path(spark, "stream")
    table = accidents.alert_table(spark, child(output_dir, "severe_day_alerts"))
    start = partial(
        accidents.start_severe_day_alerts,
        table=table,
        **_cache_static_tables(inputs, table.path),
    )
    _replay_accidents(inputs, table.path, start)
    return table.read()


def stream_weather_pages(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse weather pages as they arrive and keep the latest download for each station-day.

    An older download never replaces a newer one, but a newer malformed page does replace a valid one.
    """
    table = weather.page_table(
        spark, child(output_dir or unique_work_path(spark, "stream"), "newest_pages")
    )
    pages = Inputs(spark, tables_dir).table("station_pages")
    replay(
        pages,
        _epoch_seconds("fetched_at"),
        _replay_folder(table.path),
        partial(weather.start_newest_pages, table=table),
    )
    return table.read()


def stream_risk_scoring(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save the logistic risk model, then score each incoming weather record dated after its training cutoff.

    Records are scored whether or not their day had accidents. The result is empty if the model cannot be fitted.
    A resumed run reuses the saved model, so all stored scores come from the same model.
    """
    inputs = Inputs(spark, tables_dir)
    output_dir = output_dir or unique_work_path(spark, "stream")
    model, trained_until = _load_risk_model(inputs, output_dir)
    if model is None:
        return create_literal_df(spark, [], SCORE_SCHEMA)
    path = child(output_dir, "risk_scores")
    _require_static_tables_unchanged(inputs, path, "stations", "holidays")
    city_days = materialize(inputs.city_days())
    calendar = with_known_size(inputs.calendar())
    scorer = RiskScorer.of(
        model, city_days, inputs.table("stations"), calendar, trained_until
    )
    weather_df = inputs.table("station_weather")
    replay(
        weather_df,
        F.col("line_no"),
        _replay_folder(path),
        lambda stream: start_append_stream(scorer.scores(stream), path),
    )
    return spark.read.schema(SCORE_SCHEMA).parquet(path)


def incremental_panel_refresh(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the stored panel incrementally from one accident batch per arrival year, including late records.

    The result matches a full rebuild, but each batch writes only the rows it changes.
    """
    inputs = Inputs(spark, tables_dir)
    output_dir = output_dir or unique_work_path(spark, "refresh")
    table = panel_table(spark, child(output_dir, "city_day_panel"))
    panel = IncrementalPanel(table, **_cache_static_tables(inputs, table.path))
    records = _accident_records(inputs)
    staging_dir = _replay_folder(table.path)
    batch_names = stage_new_rows(
        records, lambda df: F.year(df["received_at"]), staging_dir
    )
    panel.apply(
        {
            name: spark.read.schema(records.schema).parquet(child(staging_dir, name))
            for name in batch_names
        }
    )
    return panel.read()


def _accident_records(inputs: Inputs) -> DataFrame:
    return inputs.table("accidents").select(
        *to_struct_type(ACCIDENT_CORE_SCHEMA).names, "received_at"
    )


def _replay_accidents(
    inputs: Inputs, table_path: str, start: Callable[[DataFrame], StreamingQuery]
) -> None:
    replay(
        _accident_records(inputs),
        _epoch_seconds("received_at"),
        _replay_folder(table_path),
        start,
    )


def _replay_folder(table_path: str) -> str:
    return f"{table_path}_deliveries"


def _load_risk_model(
    inputs: Inputs, output_dir: str
) -> tuple[PipelineModel | None, date | None]:
    """Return the saved model and its training cutoff date, training and saving it first if needed.

    The cutoff file is written last, so it also serves as the completion marker.
    """
    folder = Folder(inputs.spark, child(output_dir, LOGISTIC))
    if not folder.has(_TRAINED_UNTIL_FILE):
        experiment = Experiment.by_time(inputs.panel())
        if (model := experiment.logistic_model()) is None:
            return None, None
        save_model(model, model_path(output_dir, LOGISTIC))
        folder.write_text(
            _TRAINED_UNTIL_FILE,
            str(
                experiment.rows.filter("split = 'train'").agg(F.max("date")).first()[0]
            ),
        )
    return load_model(model_path(output_dir, LOGISTIC)), date.fromisoformat(
        folder.read_text(_TRAINED_UNTIL_FILE)
    )


def _require_static_tables_unchanged(
    inputs: Inputs, table_path: str, *names: str
) -> None:
    require_unchanged(
        {name: inputs.table(name) for name in names}, _replay_folder(table_path)
    )


def _cache_static_tables(inputs: Inputs, table_path: str) -> dict[str, DataFrame]:
    """Return the static lookup tables, parsed once and stored by date for reuse across batches."""
    _require_static_tables_unchanged(
        inputs, table_path, "stations", "station_weather", "holidays"
    )
    parsed_tables = (
        deduplicate_daily_weather(inputs.readings()).sortWithinPartitions("date"),
        inputs.calendar(),
    )
    daily_weather, calendar = map_concurrently(
        inputs.spark, with_known_size, parsed_tables
    )
    return {
        "stations": inputs.table("stations"),
        "weather": daily_weather,
        "calendar": calendar,
    }


def _epoch_seconds(timestamp_col: str) -> Column:
    return F.expr(f"bigint({timestamp_col} - TIMESTAMP_NTZ '1970-01-01')")
