"""Stored tables stay right through late records, stops and repeats."""

import os
import shutil
import time
from datetime import date
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from rainlane.concurrency import map_concurrently
from rainlane.operators.city_days import aggregate_station_city_days
from rainlane.operators.frames import create_literal_df
from rainlane.operators.panel import build_panel
from rainlane.operators.weather import deduplicate_daily_weather
from rainlane.plans import incremental
from rainlane.plans.inputs import Inputs
from rainlane.plans.sql import build_query
from rainlane.plans.weather import weather_backfill_merge
from rainlane.sources.keyed_table import KeyedTable
from rainlane.sources.tables import ACCIDENT_CORE_SCHEMA
from rainlane.streaming import accidents, weather
from rainlane.streaming.panel_refresh import IncrementalPanel, panel_table
from rainlane.streaming.replay import ChangedInputError, replay
from rainlane.streaming.runner import read_parquet_stream
from tests.odd_tables import page
from tests.support import (
    assert_same_rows,
    assert_same_table,
    run_sql,
    run_reference_query,
)


def make_alder_accidents(spark, *days_and_severities):
    rows = [
        ("R", f"2016-3-{day}", "Alder", "AA", severity)
        for day, severity in days_and_severities
    ]
    return create_literal_df(spark, rows, ACCIDENT_CORE_SCHEMA)


@pytest.mark.parametrize("after_the_write", [False, True])
def test_a_stream_that_fails_inside_a_batch_resumes_without_loss_or_doubling(
    spark, odd_tables, tmp_path, monkeypatch, after_the_write
):
    upsert = KeyedTable.upsert

    def fail_in_second_batch(table, change, rows):
        if after_the_write or change != "batch 1":
            upsert(table, change, rows)
        if change == "batch 1":
            raise OSError("a made-up outage")

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(KeyedTable, "upsert", fail_in_second_batch)
        incremental.stream_city_day_counts(spark, odd_tables, str(tmp_path))
    resumed = incremental.stream_city_day_counts(spark, odd_tables, str(tmp_path))
    assert_same_rows(resumed, Inputs(spark, odd_tables).all_city_days())


def test_a_running_stream_counts_late_records_in_old_files(spark, tmp_path):
    inbox = tmp_path / "inbox"
    table = accidents.totals_table(spark, str(tmp_path / "totals"))
    inbox.mkdir()
    stream = read_parquet_stream(spark, str(inbox), ACCIDENT_CORE_SCHEMA)
    query = accidents.start_city_day_totals(stream, table, interval="100 milliseconds")
    try:
        for number, delivery in enumerate(
            [
                make_alder_accidents(spark, (1, 1), (30, 2)),
                make_alder_accidents(spark, (1, 4), (1, None)),
            ]
        ):
            delivery.write.parquet(str(tmp_path / "outbox"))
            for file in (tmp_path / "outbox").iterdir():
                os.utime(file, (time.time() - number * 30 * 86_400,) * 2)
            (tmp_path / "outbox").rename(inbox / str(number))
            query.processAllAvailable()
    finally:
        query.stop()
    shown = table.read().select(
        F.day("date"), "accident_count", "average_severity", "high_severity_flag"
    )
    assert_same_rows(shown, [(1, 3, 2.5, 1), (30, 1, 2.0, 0)])


@pytest.mark.parametrize("tables", ["sample_tables", "odd_tables", "empty_tables"])
def test_every_severe_day_raises_exactly_one_alert(spark, request, tables, tmp_path):
    tables_dir = request.getfixturevalue(tables)
    alerts = incremental.stream_severe_day_alerts(spark, tables_dir, str(tmp_path))
    described = alerts.drop("accident_id", "severity")
    severe_days = Inputs(spark, tables_dir).panel().filter("high_severity_flag = 1")
    assert_same_rows(described, severe_days.select(described.columns))
    severe = run_reference_query("clean_accidents", tables_dir).query("severity >= 3")[
        alerts.columns[:5]
    ]
    assert {alert[:5] for alert in alerts.collect()} <= set(
        map(tuple, severe.values.tolist())
    )
    logged = [str(file) for file in (tmp_path / "severe_day_alerts").rglob("part-*")]
    assert (spark.read.parquet(*logged).count() if logged else 0) == alerts.count()


def test_the_newest_download_wins_in_any_order(spark, tmp_path):
    downloads = [(5, "A/2014-7-1.html", page(mean="5")), (2, "A/2014-7-2.html", page())]
    downloads += [(1, "A/2014-7-1.html", page(mean="1")), (3, "A/2014-7-2.html", None)]
    schema = "at int, fetch_id long, file_path string, html string"
    pages = create_literal_df(
        spark, [(at, *row) for at, row in enumerate(downloads)], schema
    )
    table = weather.page_table(spark, str(tmp_path / "pages"))
    replay(
        pages,
        F.col("at"),
        str(tmp_path / "replay"),
        partial(weather.start_newest_pages, table=table),
        deliveries=2,
    )
    assert table.applied() == ["batch 0", "batch 1"]
    expected = [
        ("A", date(2014, 7, 1), 5, True, 5.0, 0.0),
        ("A", date(2014, 7, 2), 3, False, None, None),
    ]
    assert_same_rows(table.read(), expected)


def test_merging_the_same_pages_again_changes_nothing(spark, odd_tables, tmp_path):
    merged = weather_backfill_merge(spark, odd_tables, str(tmp_path)).collect()
    assert {row.origin for row in merged} == {"kept", "inserted", "updated"}
    table = weather.station_day_table(spark, str(tmp_path / "station_days"))
    weather.backfill(
        table, "under another name", Inputs(spark, odd_tables).table("station_pages")
    )
    assert_same_rows(weather_backfill_merge(spark, odd_tables, str(tmp_path)), merged)


def test_a_delivery_rewrites_only_what_it_changes(spark, odd_tables, tmp_path):
    inputs = Inputs(spark, odd_tables)
    stations = inputs.table("stations")
    readings = inputs.readings()
    calendar = inputs.calendar()
    panel = IncrementalPanel(
        panel_table(spark, str(tmp_path)),
        stations,
        deduplicate_daily_weather(readings),
        calendar,
    )
    delivered = make_alder_accidents(spark)
    deliveries = {
        "month": (
            make_alder_accidents(
                spark,
                *[
                    (day, 1)
                    for day in range(1, 31)
                    for _ in range(day % 4)
                    if day != 11
                ],
            ),
            22,
        ),
        "late": (make_alder_accidents(spark, (11, 4)), 7),
        "later": (make_alder_accidents(spark, (2, 2), (29, 3)), 9),
        "useless": (make_alder_accidents(spark, (5, None)), 0),
    }
    for name, (rows, rewritten) in deliveries.items():
        panel.apply({name: rows})
        panel.apply({name: rows})
        delivered = delivered.union(rows)
        assert_same_rows(
            panel.read(),
            build_panel(
                aggregate_station_city_days(delivered, stations), readings, calendar
            ),
        )
        assert (
            spark.read.schema("city string")
            .parquet(str(next(tmp_path.glob(f"*-{name}"))))
            .count()
            == rewritten
        )
    assert panel.table.applied() == list(deliveries)


def test_a_delivery_opens_only_the_months_around_its_days(
    spark, odd_tables, tmp_path, monkeypatch
):
    inputs = Inputs(spark, odd_tables)
    stations = inputs.table("stations")
    readings = inputs.readings()
    calendar = inputs.calendar()
    panel = IncrementalPanel(
        panel_table(spark, str(tmp_path)),
        stations,
        deduplicate_daily_weather(readings),
        calendar,
    )
    days = [
        f"2016-{month}-{day}"
        for month in (1, 2, 3, 6, 8, 10, 11, 12)
        for day in (5, 15, 25)
    ]
    year, late = (
        create_literal_df(
            spark, [("R", day, "Alder", "AA", 2) for day in some], ACCIDENT_CORE_SCHEMA
        )
        for some in (days + days[::4], ["2016-6-1", "2016-6-30"])
    )
    panel.apply({"year": year})
    opened, read = [], KeyedTable.read
    with monkeypatch.context() as patch:
        patch.setattr(
            KeyedTable, "read", lambda *asked: opened.extend(asked[1]) or read(*asked)
        )
        panel.apply({"late": late})
    assert sorted(opened) == ["2016-02", "2016-03", "2016-06", "2016-08", "2016-10"]
    assert_same_rows(
        panel.read(),
        build_panel(
            aggregate_station_city_days(year.union(late), stations), readings, calendar
        ),
    )


def copy_with_halved_tables(tables_dir: str, folder, *names: str) -> str:
    """A copy of the tables in which the named ones have only their first half."""
    shutil.copytree(tables_dir, folder, copy_function=shutil.copyfile)
    for file in (folder / f"{name}.parquet" for name in names):
        rows = pq.read_table(file)
        pq.write_table(rows[: len(rows) // 2], file)
    return str(folder)


def test_a_rerun_takes_in_new_rows_and_refuses_lost_ones(spark, odd_tables, tmp_path):
    results = {
        incremental.incremental_panel_refresh: ("accidents", "city_day_panel"),
        incremental.stream_city_day_counts: ("accidents", "city_day_counts"),
        incremental.stream_weekly_windows: ("accidents", "weekly_windows"),
        incremental.stream_severe_day_alerts: ("accidents", None),
        incremental.stream_weather_pages: ("station_pages", "newest_page_readings"),
        weather_backfill_merge: ("station_weather", "weather_backfill_merge"),
    }

    def rerun(job):
        (grown, result), output = results[job], str(tmp_path / job.__name__ / "output")
        earlier = copy_with_halved_tables(
            odd_tables, tmp_path / job.__name__ / "tables", grown
        )
        job(spark, earlier, output)
        rows = job(spark, odd_tables, output).toArrow()
        if result:
            assert_same_table(rows, run_sql(build_query(result), odd_tables))
        else:
            assert (
                len(rows)
                == run_reference_query("city_day_panel", odd_tables)[
                    "high_severity_flag"
                ].sum()
            )
        with pytest.raises(ChangedInputError):
            job(spark, earlier, output)

    map_concurrently(spark, rerun, results)
    other_stations = copy_with_halved_tables(odd_tables, tmp_path / "other", "stations")
    with pytest.raises(ChangedInputError, match="stations"):
        incremental.stream_weekly_windows(
            spark, other_stations, str(tmp_path / "stream_weekly_windows" / "output")
        )


def test_resumed_scoring_keeps_its_model_and_scores_the_new_lines(
    spark, odd_tables, tmp_path, monkeypatch
):
    output = str(tmp_path / "output")
    earlier = copy_with_halved_tables(
        odd_tables, tmp_path / "tables", "station_weather"
    )
    first = incremental.stream_risk_scoring(spark, earlier, output).collect()
    monkeypatch.delattr(incremental, "Experiment")
    second = incremental.stream_risk_scoring(spark, odd_tables, output).collect()
    assert set(first) < set(second)
    trained_until = (
        run_reference_query("split_panel", odd_tables)
        .query("split == 'train'")["date"]
        .max()
    )
    lines = (
        Inputs(spark, odd_tables)
        .readings()
        .filter(F.col("state").isNotNull() & (F.col("date") > trained_until))
    )
    assert_same_rows([row[:2] for row in second], lines.select("station", "line_no"))
