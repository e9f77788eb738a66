"""End-to-end CLI tests, from hand-written raw files to reports."""

from datetime import date

import pandas as pd
import pytest

from rainlane.catalog import discover_jobs
from rainlane.cli import main
from rainlane.models.serving import load_model
from rainlane.plans.exploration import REPORT_SECTIONS
from rainlane.plans.inputs import Inputs
from rainlane.plans.model_suite import RISK_FOREST, model_path, saved_model_scoring
from rainlane.plans.panel import read_panel
from rainlane.plans.sql import build_query
from rainlane.sources.csv_files import read_csv
from tests.support import assert_same_rows, assert_same_table, run_sql

# Synthetic rows in the format of the public exports.
RAW_FILES = {
    "accidents.csv": """ID,Severity,Start_Time,Description,City,State
A-1,2,2016-07-04 08:00:00,"Lane closed,
expect ""delays""\",Houston,TX
A-2,4,2016-07-04 09:00:00.000000000,,Houston,TX
A-3,2,2018-01-15 12:00:00,,Houston,TX
A-4,,2021-02-01 12:00:00,,Houston,TX
A-5,1,2021-01-01 12:00:00,,Chicago,IL
A-6,3,2021-01-01 12:00:00,,Dallas,TX
""",
    "holidays.csv": "Date,Holiday\n2016-07-04,Summer holiday\n",
    "demographics.csv": "City,Population\nHouston,2000000\n",
    "weather/KHOU.csv": "index,date,actual_mean_temp,actual_precipitation\n0,2016-7-4,88,0.25\n",
}


@pytest.fixture
def raw(spark, tmp_path):
    (tmp_path / "raw" / "weather").mkdir(parents=True)
    for name, text in RAW_FILES.items():
        (tmp_path / "raw" / name).write_text(text)
    return tmp_path / "raw"


def run(command, input_path, output_path, *extra_args):
    main(
        [command, "--input", str(input_path), "--output", str(output_path), *extra_args]
    )


def parts(csv_dir):
    return pd.concat(map(pd.read_csv, sorted(csv_dir.glob("part-*"))))


def test_export_is_sorted_and_resumes_after_interruption(spark, raw, tmp_path):
    panel_path = tmp_path / "city_day_panel.csv"
    run("export", raw, tmp_path)
    subset_files = set(tmp_path.glob("accident_subset-*/part-*"))
    (panel_path / "_SUCCESS").unlink()
    run("export", raw, tmp_path)
    assert set(tmp_path.glob("accident_subset-*/part-*")) == subset_files
    assert parts(panel_path)["date"].tolist() == [
        "2021-01-01",
        "2016-07-04",
        "2021-02-01",
    ]
    cols = [
        "date",
        "accident_count",
        "max_severity",
        "temperature",
        "is_holiday",
        "is_rainy",
        "accident_count_7d_ma",
    ]
    assert_same_rows(
        read_panel(spark, str(panel_path)).where("city = 'Houston'").select(cols),
        [
            (date(2016, 7, 4), 2, 4, 88.0, 1, 1, 2.0),
            (date(2021, 2, 1), 1, None, None, 0, 0, 1.5),
        ],
    )


def test_reports_run_on_panel_output(raw, tmp_path):
    panel_path = tmp_path / "city_day_panel.csv"
    run("panel", raw, tmp_path)
    assert sorted(parts(panel_path)["accidents_per_100k"].dropna()) == pytest.approx(
        [0.05, 0.1]
    )
    run("test", panel_path, tmp_path)
    assert sorted(parts(tmp_path / "hypothesis_tests.csv")["n1"]) == [1, 1, 1]


def test_years_and_file_names_are_configurable(raw, tmp_path):
    (raw / "accidents.csv").rename(raw / "other (1).csv")
    run("export", raw, tmp_path, "--years", "2018", "--accidents", "other (1).csv")
    assert parts(tmp_path / "city_day_panel.csv")["date"].tolist() == ["2018-01-15"]


def test_saved_models_score_a_panel_file(spark, odd_tables, tmp_path):
    expected_df = saved_model_scoring(spark, odd_tables, str(tmp_path / "models"))
    Inputs(spark, odd_tables).stored_panel(str(tmp_path))
    run(
        "score",
        tmp_path / "city_day_panel.csv",
        tmp_path,
        "--models",
        str(tmp_path / "models"),
    )
    assert_same_rows(
        read_csv(spark, str(tmp_path / "scores.csv"), expected_df.schema), expected_df
    )


def test_explore_skips_sections_with_missing_columns(raw, tmp_path):
    run("panel", raw, tmp_path)
    reduced_pdf = parts(tmp_path / "city_day_panel.csv").drop(
        columns=["precipitation", "is_rainy", "is_holiday"]
    )
    reduced_pdf.rename(columns={"accident_count": "AccidentCount"}).to_csv(
        tmp_path / "reduced.csv", index=False
    )
    run("explore", tmp_path / "reduced.csv", tmp_path / "report")
    assert {path.stem for path in (tmp_path / "report").iterdir()} == set(
        REPORT_SECTIONS
    ) - {"rain_box_stats"}
    assert len(parts(tmp_path / "report" / "panel_correlations.csv")) == 49
    profile_pdf = parts(tmp_path / "report" / "panel_numeric_profile.csv").set_index(
        "column_name"
    )
    assert profile_pdf.loc[
        ["accidents_per_100k", "population"], "max"
    ].tolist() == pytest.approx([0.1, 2_000_000])


def test_train_uses_parquet_panel_indicator_columns_and_forest_settings(
    spark, odd_tables, tmp_path
):
    panel_df = (
        Inputs(spark, odd_tables)
        .full_panel()
        .withColumnRenamed("accident_count", "AccidentCount")
    )
    panel_df.write.parquet(str(tmp_path / "panel.parquet"))
    run(
        "train",
        tmp_path / "panel.parquet",
        tmp_path / "models",
        "--trees",
        "3",
        "--max-depth",
        "9",
    )
    *_, assembler, forest = load_model(
        model_path(str(tmp_path / "models"), RISK_FOREST)
    ).stages
    assert {"is_snowy", "low_visibility"} <= set(assembler.getInputCols())
    assert (forest.getNumTrees, forest.getMaxDepth()) == (3, 9)


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        ("saved_page_weather", "parse_weather_pages"),
        ("city_day_export", "city_day_export"),
    ],
)
def test_result_persists_after_staging_cleanup(
    spark, odd_tables, tmp_path, job, statement
):
    main(["run", job, "--input", odd_tables, "--output", str(tmp_path)])
    result_df = spark.read.parquet(str(tmp_path / "results" / f"{job}.parquet"))
    assert_same_table(result_df.toArrow(), run_sql(build_query(statement), odd_tables))


def test_lists_jobs_and_runs_job_by_name(odd_tables, tmp_path, capsys):
    main(["list"])
    assert len(capsys.readouterr().out.splitlines()) == len(discover_jobs())
    run("run", odd_tables, tmp_path, "accident_quarantine")
    accepted_pdf = pd.read_parquet(tmp_path / "checked_accidents" / "verdict=accepted")
    rejected_pdf = pd.read_parquet(tmp_path / "checked_accidents" / "verdict=rejected")
    assert len(accepted_pdf) + len(rejected_pdf) == len(
        pd.read_parquet(f"{odd_tables}/accidents.parquet")
    )
    assert (
        len(rejected_pdf)
        == len(pd.read_parquet(tmp_path / "results" / "accident_quarantine.parquet"))
        > 0
    )
