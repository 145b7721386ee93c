"""Tests that rows per task stay bounded as the input grows, using synthetic readings."""

from datetime import datetime

import pytest
from pyspark.sql.functions import lit, spark_partition_id

from frostline.operators.intervals import OPEN_END, aggregate_intervals
from frostline.operators.measures import max_measure, total
from frostline.operators.skew import HOT_KEY_ROWS_SETTING
from frostline.plans.conditions import episodes, series
from frostline.plans.conditions.points import (
    CONTAINER_KEYS,
    select_timestamped_readings,
)
from frostline.plans.learning import early_warning
from tests.support import session_settings

TASK_ROWS = 200


@pytest.fixture
def small_tasks(spark):
    settings = {
        "spark.frostline.scanTaskRows": str(TASK_ROWS),
        HOT_KEY_ROWS_SETTING: "100",
    }
    with session_settings(spark, settings):
        yield spark


def generate_fleet_readings(spark, containers=1000, each=4, minutes=15):
    """Generate `each` readings per container, `minutes` apart, alternating 5 and 9 degrees."""
    return spark.range(containers * each).selectExpr(
        f"concat('C-', id % {containers}) AS container_id",
        f"concat('Farm ', id % {containers} % 7) AS origin",
        f"concat('Port ', id % {containers} % 3) AS destination",
        f"5D + 4 * (id div {containers} % 2) AS temperature_c",
        "70D AS humidity_pct",
        f"TIMESTAMP_NTZ '2025-03-01' + INTERVAL {minutes} MINUTES * (id div {containers})"
        " AS event_timestamp",
    )


def assert_task_sizes_bounded(df, expected_row_count):
    partition_sizes = [
        size for _, size in df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == expected_row_count
    assert max(partition_sizes) < 2 * TASK_ROWS


def test_early_warning_scoring_bounds_task_size(small_tasks):
    readings_df = generate_fleet_readings(small_tasks)
    model = early_warning.train_breach_model(readings_df)
    assert_task_sizes_bounded(
        early_warning.score_points(model, readings_df, datetime(2025, 3, 1)), 4000
    )


def test_find_trips_bounds_task_size(small_tasks):
    assert_task_sizes_bounded(
        episodes.find_trips(generate_fleet_readings(small_tasks, minutes=800)), 4000
    )


def test_smooth_temperature_bounds_task_size_for_hot_key(small_tasks):
    smoothed_df = series.smooth_temperature(
        generate_fleet_readings(small_tasks, containers=1, each=4000)
    )
    assert_task_sizes_bounded(smoothed_df, 4000)
    assert smoothed_df.filter("points = 4 AND avg_temp_c = 7").count() == 3997


def test_smooth_temperature_bounds_task_size(small_tasks):
    assert_task_sizes_bounded(
        series.smooth_temperature(generate_fleet_readings(small_tasks)), 4000
    )


def test_find_reporting_gaps_bounds_task_size(small_tasks):
    assert_task_sizes_bounded(
        episodes.find_reporting_gaps(generate_fleet_readings(small_tasks, minutes=61)),
        3000,
    )


@pytest.mark.parametrize("containers", [1, 1000])
def test_resample_temperature_bounds_task_size(small_tasks, containers):
    readings_df = generate_fleet_readings(
        small_tasks, containers, each=4000 // containers
    )
    assert_task_sizes_bounded(series.resample_temperature(readings_df), 4000)


def test_find_health_changes_bounds_task_size(small_tasks):
    assert_task_sizes_bounded(
        episodes.find_health_changes(generate_fleet_readings(small_tasks)), 4000
    )


def test_aggregate_intervals_bounds_scan_task_size(small_tasks):
    def scan_with_partition_id(df, history):
        tracking_columns = {"task": spark_partition_id(), "one": lit(1)}
        return history.neighbours(df).withColumns(tracking_columns)

    readings_df = select_timestamped_readings(
        generate_fleet_readings(small_tasks), CONTAINER_KEYS
    )
    open_intervals_df = readings_df.selectExpr(
        "container_id", "0L AS first", f"{OPEN_END}L AS last"
    ).distinct()
    measures = {"task": max_measure("task"), "points": total("one")}
    result_df = aggregate_intervals(
        readings_df, open_intervals_df, CONTAINER_KEYS, measures, scan_with_partition_id
    )
    partition_sizes = [
        size for _, size in result_df.groupBy("task").sum("points").collect()
    ]
    assert sum(partition_sizes) == 4000
    assert max(partition_sizes) < 2 * TASK_ROWS
