"""Test that results are unchanged when completed task output is lost mid-job and recomputed."""

import pytest

from rainlane.operators import joins
from rainlane.plans import accidents, panel, sql, training_data, weather
from tests.support import assert_same_table, run_sql


@pytest.mark.parametrize(
    "job",
    [
        panel.city_day_panel_demographics,
        weather.load_station_weather,
        accidents.city_rate_ranking,
    ],
)
def test_salting_numbering_and_ranking_tolerate_executor_loss(
    run_with_losses, sample_tables, as_if_large, monkeypatch, job
):
    monkeypatch.setattr(joins, "HOT_MATCHES", 0)
    assert_same_table(
        run_with_losses(job, sample_tables),
        run_sql(sql.build_query(job.__name__), sample_tables),
    )


def test_stratified_split_is_deterministic_after_executor_loss(
    spark, run_with_losses, sample_tables, as_if_large
):
    expected = training_data.stratified_split(spark, sample_tables).toArrow()
    assert_same_table(
        run_with_losses(training_data.stratified_split, sample_tables), expected
    )
