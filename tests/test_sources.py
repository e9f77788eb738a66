"""Tests for file readers and writers, caches and keyed tables."""

import csv
import random
from datetime import date, datetime

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from rainlane.operators.calendar import build_holiday_calendar
from rainlane.operators.frames import NoRowsError, create_literal_df
from rainlane.plans.accidents import (
    accident_subset,
    get_or_build_subset,
    clean_accidents,
)
from rainlane.sources.cache import get_or_build_table
from rainlane.sources.csv_files import read_csv, store_csv, write_csv
from rainlane.sources.folders import Folder
from rainlane.sources.keyed_table import KeyedTable
from rainlane.sources.parquet_files import write_parquet
from rainlane.sources.raw_files import (
    RawFolder,
    read_demographics_file,
    read_holiday_file,
)
from rainlane.sources.station_files import read_station_files, write_station_files
from rainlane.sources.tables import ACCIDENT_CORE_SCHEMA, read_table
from tests.odd_tables import INFINITY, NAN, EDGE_CASE_STRINGS, write_tables
from tests.support import assert_same_rows

DAY = date(2020, 1, 1)


def test_csv_round_trip_preserves_values(spark, tmp_path):
    # Generate random strings from CSV special characters.
    rng = random.Random(3)
    texts = EDGE_CASE_STRINGS + [
        "".join(rng.choices('",\\\n\r\t #a’', k=rng.randrange(6))) for _ in range(1000)
    ]
    numbers = [None, NAN, -INFINITY, 0.1 + 0.2, 5e-324, 1e22]
    timestamp = datetime(2016, 3, 13, 2, 30, 0, 123456)
    rows = [
        (text, rng.choice(texts), rng.choice(numbers), 2**62 + n, timestamp, DAY)
        for n, text in enumerate(texts)
    ]
    df = create_literal_df(
        spark,
        rows,
        "a string, b string, number double, id long, time timestamp_ntz, day date",
    )
    path = str(tmp_path / "table")
    assert_same_rows(store_csv(df, path), rows, tolerance=0)
    assert_same_rows(
        read_csv(spark, path, "id long, b string"), [(row[3], row[1]) for row in rows]
    )


@pytest.mark.parametrize(
    "block_bytes, line_end", [(7, "\r\n"), (500, "\r\n"), (90, "\r")]
)
def test_multiline_csv_file_is_split_across_tasks(
    spark, tmp_path, block_bytes, line_end
):
    # Generate random strings from CSV special characters.
    rng = random.Random(4)
    path = tmp_path / "export.csv"
    rows = [
        (n, "".join(rng.choices('",\\\n\r é', k=rng.choice([1, 2, 5, 40]))))
        for n in range(150)
    ]
    with path.open("w", newline="", encoding="utf-8") as file:
        csv.writer(file, lineterminator=line_end).writerows([("ID", "Note"), *rows])
        file.write(f'150,a 5" pipe{line_end[-1]}151,"last\none"')
    df = read_csv(spark, str(path), "id int, note string", block_bytes=block_bytes)
    actual_rows = df.withColumn("task", F.spark_partition_id()).collect()
    assert_same_rows(
        [row[:2] for row in actual_rows],
        [*rows, (150, 'a 5" pipe'), (151, "last\none")],
    )
    assert len({row.task for row in actual_rows}) > 2


def test_station_files_preserve_line_breaks_and_quotes(spark, tmp_path):
    texts = ["a\nb", "c\r\nd", "e\r", '"', " f,g ", "\\n", "", None]
    rows = [("é" * 40, line_no, text, line_no) for line_no, text in enumerate(texts, 1)]
    readings_df = create_literal_df(
        spark,
        rows,
        "station string, line_no long, obs_date string, actual_mean_temp int",
    )
    write_station_files(
        readings_df.drop("line_no"), str(tmp_path), F.col("actual_mean_temp")
    )
    assert_same_rows(
        read_station_files(spark, str(tmp_path)).select(readings_df.columns), rows
    )


def test_csv_columns_are_resolved_by_name(spark, tmp_path):
    path = tmp_path / "export.csv"
    path.write_bytes(b"\xef\xbb\xbfID,Extra,MaxSeverity\r\nA-1,x,3.0\r\nA-2,y,high\r\n")
    df = read_csv(
        spark, str(path), "max_severity int, accident_id string", {"id": "accident_id"}
    )
    assert_same_rows(df, [(3, "A-1"), (None, "A-2")])
    with pytest.raises(AnalysisException):
        read_csv(spark, str(path), "city string")


def test_station_files_round_trip_preserves_rows(spark, odd_tables, tmp_path):
    readings_df = read_table(spark, odd_tables, "station_weather")
    raw_folder = RawFolder(spark, str(tmp_path / "raw data"))
    raw_folder.write("station_weather", readings_df)
    assert_same_rows(raw_folder.station_weather(), readings_df, tolerance=0)
    files = list((tmp_path / "raw data" / "weather").glob("[!._]*"))
    assert len(files) == readings_df.select("station").distinct().count()
    assert len({file.read_text().splitlines()[0] for file in files}) > 2


def test_station_reader_resolves_headers_and_numbers_lines_across_splits(
    spark, tmp_path
):
    csv_body = "".join(f"{n},2014-7-1,{n}\n" for n in range(500))
    (tmp_path / "A.csv").write_text(f"index,date,actual_mean_temp\n{csv_body}")
    (tmp_path / "B.csv").write_bytes(
        b'Actual_Mean_Temp,other,"date"\r\n71.0,"x,y",2014-7-2\r\n\r\n,,2014-7-3\r\n'
    )
    (tmp_path / "D.csv").write_bytes(
        b'date,"a\nnote",actual_mean_temp\r2014-7-6,"x\ry",72\r2014-7-7,,73'
    )
    (tmp_path / "empty.csv").write_text("date\n")
    (tmp_path / "notes.txt").write_text("date\n2014-7-4\n")
    for name in ("old", "year=2014", "folder.csv"):
        (tmp_path / name).mkdir()
        (tmp_path / name / "C.csv").write_text("date\n2014-7-5\n")
    expected = [("A", n + 1, n, "2014-7-1", n) for n in range(500)]
    expected += [("B", 1, None, "2014-7-2", 71), ("B", 3, None, "2014-7-3", None)]
    expected += [("D", 1, None, "2014-7-6", 72), ("D", 2, None, "2014-7-7", 73)]
    readings_df = read_station_files(spark, str(tmp_path), block_bytes=1000)
    assert_same_rows(
        readings_df.select(
            "station", "line_no", "file_index", "obs_date", "actual_mean_temp"
        ),
        expected,
    )


def test_station_writer_sorts_rows_and_overwrites_only_target_stations(
    spark, tmp_path, as_if_large
):
    for name in ("REWRITTEN", "EMPTIED", "OTHER"):
        (tmp_path / f"{name}.csv").write_text("earlier\n")
    df = spark.range(300).repartition(5).withColumn("station", F.lit("REWRITTEN"))
    write_station_files(
        df,
        str(tmp_path),
        F.col("id"),
        also_for=spark.sql("SELECT 'EMPTIED' AS station"),
    )
    assert {file.name: file.read_text().split() for file in tmp_path.glob("[!.]*")} == {
        "REWRITTEN.csv": ["id", *map(str, range(300))],
        "EMPTIED.csv": ["id"],
        "OTHER.csv": ["earlier"],
        "_SUCCESS": [],
    }


@pytest.mark.parametrize("write", [write_csv, write_parquet])
def test_write_does_not_overwrite_directory_with_unrelated_files(
    spark, tmp_path, write
):
    (tmp_path / "notes.txt").write_text("keep")
    with pytest.raises(FileExistsError):
        write(spark.range(1), str(tmp_path))
    assert (tmp_path / "notes.txt").exists()


def test_holiday_calendar_keeps_source_flags_and_first_row_per_date(spark, tmp_path):
    path = tmp_path / "holidays.csv"
    lines = [
        '2020-01-01,"One, first",True',
        "2020-1-1,Two,0",
        "2020-01-02,Three,0.0",
        "soon,Four,1",
    ]
    path.write_text("\n".join(["When,Holiday_Name,Is_Holiday", *lines]))
    calendar_df = build_holiday_calendar(
        read_holiday_file(spark, str(path), date_column="When")
    )
    assert_same_rows(
        calendar_df, [(DAY, 1, "One, first"), (date(2020, 1, 2), 0, "Three")]
    )


def test_demographics_reader_accepts_arbitrary_columns(spark, tmp_path):
    path = tmp_path / "census.csv"
    path.write_text("City,MedianIncome,Parks\n007,52000,3\n")
    census_df = read_demographics_file(spark, str(path))
    assert census_df.dtypes == [
        ("city", "string"),
        ("median_income", "double"),
        ("parks", "int"),
    ]
    assert_same_rows(census_df, [("007", 52000.0, 3)])


@pytest.mark.parametrize("file_format", ["parquet", "csv"])
def test_cache_is_built_only_when_missing_incomplete_or_refreshed(
    spark, tmp_path, file_format
):
    path = tmp_path / "cache"

    def count_cached_rows(num_rows: int, refresh: bool = False) -> int:
        return get_or_build_table(
            spark,
            str(path),
            "id long",
            lambda: spark.range(num_rows),
            file_format,
            refresh,
        ).count()

    assert [
        count_cached_rows(1),
        count_cached_rows(2),
        count_cached_rows(3, refresh=True),
    ] == [1, 1, 3]
    (path / "_SUCCESS").unlink()
    assert [count_cached_rows(4), count_cached_rows(5)] == [4, 4]


@pytest.mark.parametrize("job", [clean_accidents, accident_subset])
def test_job_reuses_cache_until_input_changes(spark, tmp_path, job):
    accident = ("R-1", "feed", 2, "2016-03-13 02:30:00.5", *[None] * 6, "Alder", "AA")
    tables_dir = write_tables(
        tmp_path, accidents=[accident], stations=[("A1", "Alder", "AA")]
    )
    output_dir = tmp_path / "output"
    first_df = job(spark, tables_dir, str(output_dir))
    part_files = set(output_dir.rglob("part-*"))
    second_df = job(spark, tables_dir, str(output_dir))
    assert (second_df.dtypes, second_df.collect(), set(output_dir.rglob("part-*"))) == (
        first_df.dtypes,
        first_df.collect(),
        part_files,
    )
    write_tables(tmp_path, accidents=[accident] * 2, stations=[("A1", "Alder", "AA")])
    assert job(spark, tables_dir, str(output_dir)).count() == 2


def test_empty_subset_raises_and_writes_nothing(spark, empty_tables, tmp_path):
    with pytest.raises(NoRowsError):
        accident_subset(spark, empty_tables, str(tmp_path))
    assert not list(tmp_path.iterdir())


def test_subset_build_scans_source_once(spark, tmp_path, as_if_large):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows_read(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    source_df = create_literal_df(
        spark, [("R", "2016-3-1", "Alder", "AA", 2)] * 5, ACCIDENT_CORE_SCHEMA
    )
    stations_df = create_literal_df(
        spark, [("Alder", "AA")], "city string, state string"
    )
    subset_df = get_or_build_subset(
        lambda: source_df.mapInArrow(count_rows_read, source_df.schema),
        stations_df,
        str(tmp_path),
        "1",
    )
    assert subset_df.count() == rows_read.value == 5


def make_keyed_df(spark, *pairs):
    return create_literal_df(
        spark,
        [(key, DAY, value) for key, value in pairs],
        "key string, date date, value int",
    )


@pytest.fixture
def table(spark, tmp_path):
    return KeyedTable(
        spark,
        str(tmp_path),
        "key string, date date, value int",
        ("key", "date"),
        compact_at=3,
    )


def test_upsert_replaces_by_key_and_is_idempotent_per_batch(spark, table):
    assert table.read().count() == 0
    table.upsert("first/load", make_keyed_df(spark, ("a", 1), ("b", 2)))
    table.upsert("second-load", make_keyed_df(spark, ("b", None), ("c", 3)))
    table.upsert("first/load", make_keyed_df(spark, ("a", 9)))
    assert table.applied() == ["first/load", "second-load"]
    assert_same_rows(table.read().drop("date"), [("a", 1), ("b", None), ("c", 3)])


def test_failed_upsert_is_not_committed_and_can_be_retried(spark, table, monkeypatch):
    original_move = Folder.move

    def fail_on_manifest_move(folder, source, target):
        if "manifest" in target:
            raise OSError("a made-up outage")
        original_move(folder, source, target)

    table.upsert("first", make_keyed_df(spark, ("a", 1)))
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Folder, "move", fail_on_manifest_move)
        table.upsert("second", make_keyed_df(spark, ("a", 2), ("b", 2)))
    assert_same_rows(table.read().drop("date"), [("a", 1)])
    table.upsert("second", make_keyed_df(spark, ("a", 3)))
    assert_same_rows(table.read().drop("date"), [("a", 3)])


def make_monthly_df(spark, months):
    rows = [("old", date(2019, month, 1), 0) for month in months]
    return create_literal_df(spark, rows, "key string, date date, value int")


def get_scanned_partitions(df) -> list[tuple[int, str]]:
    """Return the (version, month) of each partition directory that the DataFrame scans."""
    return sorted(
        {
            (int(file.split("/")[-3][:8]), file.split("/")[-2][-7:])
            for file in df.inputFiles()
        }
    )


def test_compaction_bounds_read_amplification_and_skips_other_partitions(spark, table):
    table.upsert("old", make_monthly_df(spark, [1]))
    for i in range(5):
        table.upsert(f"load {i}", make_keyed_df(spark, ("shared", i), (f"own {i}", i)))
    assert_same_rows(
        table.read().drop("date"),
        [("old", 0), ("shared", 4), *[(f"own {n}", n) for n in range(5)]],
    )
    assert get_scanned_partitions(table.read()) == [
        (1, "2019-01"),
        (5, "2020-01"),
        (6, "2020-01"),
    ]
    assert (len(table.applied()), len(table.superseded())) == (6, 3)


def test_new_and_late_arriving_rows_scan_and_list_only_affected_partitions(
    spark, table, monkeypatch
):
    table.upsert("year", make_monthly_df(spark, range(1, 13)))
    assert get_scanned_partitions(
        table.read_matching(make_monthly_df(spark, [1, 12]))
    ) == [(1, "2019-01"), (1, "2019-12")]
    listed_paths = []
    original_matching = Folder.matching
    monkeypatch.setattr(
        Folder,
        "matching",
        lambda *args: (
            listed_paths.append(name) or name for name in original_matching(*args)
        ),
    )
    table.merge(
        "late",
        make_monthly_df(spark, [1, 12]),
        lambda incoming_df, existing_df: incoming_df,
    )
    assert listed_paths == [
        f"00000002-change-late/period=2019-{month}" for month in ("01", "12")
    ]
