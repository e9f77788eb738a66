"""Test each job that has a reference SQL query against it, on sample, edge-case and empty tables."""

from importlib.resources import files

import pytest

from rainlane.catalog import discover_jobs
from rainlane.operators.frames import NoRowsError
from rainlane.plans import sql
from tests.job_runs import JobRuns
from tests.support import LARGE_TABLE_SETTINGS, assert_same_table, configured, run_sql

# Jobs that use persisted state must produce the same rows as a batch query over the full dataset.
EQUIVALENT_QUERY_BY_JOB = {
    "stream_city_day_counts": "city_day_counts",
    "stream_weekly_windows": "weekly_windows",
    "stream_weather_pages": "newest_page_readings",
    "incremental_panel_refresh": "city_day_panel",
    "saved_page_weather": "parse_weather_pages",
}
JOBS = discover_jobs()
REFERENCE_QUERY_BY_JOB = EQUIVALENT_QUERY_BY_JOB | {
    name: name for name in JOBS if (files(sql) / f"{name}.sql").is_file()
}
JOBS_REQUIRING_ACCIDENTS = ("accident_subset", "city_day_export")


@pytest.fixture(scope="module", params=["sample_tables", "odd_tables", "empty_tables"])
def runs(request, spark, tmp_path_factory):
    """Run the jobs on one dataset, using large-table query plans for the edge-case tables."""
    tables_dir = request.getfixturevalue(request.param)
    output_dir = tmp_path_factory.mktemp("outputs")
    with (
        configured(
            spark, LARGE_TABLE_SETTINGS if request.param == "odd_tables" else {}
        ),
        JobRuns(
            spark,
            tables_dir,
            output_dir,
            [JOBS[name] for name in REFERENCE_QUERY_BY_JOB],
        ) as job_runs,
    ):
        yield job_runs


@pytest.mark.parametrize("name", REFERENCE_QUERY_BY_JOB)
def test_job_matches_reference_query(runs, name):
    expected = run_sql(sql.build_query(REFERENCE_QUERY_BY_JOB[name]), runs.tables_dir)
    if name in JOBS_REQUIRING_ACCIDENTS and len(expected) == 0:
        with pytest.raises(NoRowsError):
            runs.result(JOBS[name])
    else:
        assert_same_table(runs.result(JOBS[name]), expected)
