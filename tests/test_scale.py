"""Tests for the query plans that large and skewed tables rely on."""

import re
from itertools import accumulate
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from rainlane.operators.accidents import filter_station_cities
from rainlane.operators.joins import skew_left_join, join_lookup
from rainlane.operators.ranking import with_running_totals
from rainlane.plans.panel import city_day_panel
from rainlane.sources.folders import Folder
from rainlane.workspace import (
    materialize,
    unique_work_path,
    shared_folder,
    temporary_workspace,
    with_known_size,
)
from tests.support import assert_same_rows, configured, get_executed_plan

SPLIT_SMALL_PARTITIONS = {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
}


@pytest.fixture
def lopsided(spark):
    """Return a skewed DataFrame in which one city accounts for a third of the rows."""
    city_expr = "if(id % 3 = 0, 'hot', string(id % 500)) AS city"
    return spark.range(0, 30_000, 1, 12).selectExpr("id", city_expr, "'AA' AS state")


def max_partition_fraction(df) -> float:
    sizes = [row[1] for row in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def test_panel_prunes_accident_columns_and_pushes_down_filters(spark, sample_tables):
    with configured(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_executed_plan(city_day_panel(spark, sample_tables))
    (scan,) = [line for line in plan.splitlines() if "accidents.parquet" in line]
    assert (
        "ReadSchema: struct<accident_id:string,severity:int,start_time:string,city:string,state:string>"
        in scan
    )
    assert "GreaterThanOrEqual(start_time,2016-)" in scan
    assert not re.search("Python|NestedLoop|Cartesian|SinglePartition", plan)


def test_raw_accidents_are_never_shuffled_even_without_broadcasts(
    spark, sample_tables, as_if_large
):
    plan = get_executed_plan(city_day_panel(spark, sample_tables))
    plan_above_scan = plan[: plan.index("FileScan parquet [accident_id")]
    assert "Broadcast" not in plan
    assert plan_above_scan.rindex("partial_count") > plan_above_scan.rindex("Exchange")


def test_aqe_splits_hot_key_when_aggregated_lookup_is_too_large_to_broadcast(
    spark, lopsided, as_if_large
):
    with configured(spark, SPLIT_SMALL_PARTITIONS):
        joined_df = join_lookup(lopsided, lopsided.groupBy("city").count(), ["city"])
        assert "skew=true" in get_executed_plan(joined_df)


def test_aqe_splits_hot_key_when_station_table_is_too_large_to_broadcast(
    spark, lopsided, as_if_large
):
    stations_df = materialize(
        lopsided.select("city", "state").distinct().repartition(2)
    )
    with configured(spark, SPLIT_SMALL_PARTITIONS):
        assert (
            get_executed_plan(
                filter_station_cities(materialize(lopsided), stations_df)
            ).count("skew=true")
            == 2
        )


def test_skew_join_salts_right_side_hot_key(spark, lopsided, as_if_large):
    cities_df = spark.sql(
        "SELECT explode(array('hot', 'hot', '1', 'absent', NULL)) AS city"
    )
    joined_df = skew_left_join(cities_df, lopsided, ["city"])
    assert_same_rows(joined_df, cities_df.join(lopsided, "city", "left"))
    assert max_partition_fraction(joined_df) < 0.25


def test_skew_join_uses_single_unsalted_join_without_hot_keys(
    spark, lopsided, as_if_large
):
    cities_df = lopsided.select("city").distinct()
    uniform_df = lopsided.filter("city != 'hot'")
    joined_df = skew_left_join(cities_df, uniform_df, ["city"])
    assert_same_rows(joined_df, cities_df.join(uniform_df, "city", "left"))
    plan = get_executed_plan(joined_df)
    assert plan.count("Join") == 1 and "_lane" not in plan


@pytest.mark.parametrize("by", [[], ["group"]])
def test_running_totals_are_exact_across_partitions(spark, as_if_large, by):
    df = spark.range(3000).selectExpr(
        "id", "CASE WHEN id % 3 > 0 THEN id % 7 END AS group", "id % 5 AS amount"
    )
    groups, expected = {}, []
    for row in reversed(df.collect()):
        groups.setdefault(row.group if by else None, []).append(row)
    for group_rows in groups.values():
        prefix_sums = list(accumulate((row.amount for row in group_rows), initial=0))
        expected += [
            (*row, prefix_sum, prefix_sums[-1])
            for row, prefix_sum in zip(group_rows, prefix_sums)
        ]
    totals_df = with_running_totals(df, [F.desc("id")], ["amount"], by)
    assert_same_rows(totals_df, expected)
    assert "SinglePartition" not in get_executed_plan(totals_df)
    assert max_partition_fraction(totals_df.filter("amount_before >= 0")) < 0.5


def test_intermediate_data_uses_session_shared_directory(spark):
    assert materialize(spark.range(3)).count() == 3
    assert (
        shared_folder(spark).removeprefix("file:")
        in spark.sparkContext.getCheckpointDir()
    )
    assert unique_work_path(spark, "job").startswith(shared_folder(spark))
    assert unique_work_path(spark, "job") != unique_work_path(spark, "job")


def test_temporary_workspace_cleans_up_only_its_own_files_on_failure(spark):
    existing_df = with_known_size(spark.range(3))
    with pytest.raises(RuntimeError, match="failed job"), temporary_workspace(spark):
        work_dir = Folder(spark, unique_work_path(spark, "job"))
        work_dir.mark_finished()
        raise RuntimeError("failed job")
    assert not work_dir.is_finished()
    assert existing_df.count() == 3
    assert "_temporary" not in unique_work_path(spark, "job")


def test_cluster_without_checkpoint_directory_raises():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_folder(cluster_session)
