"""Tests that approximate aggregates stay within their stated error bounds."""

import math
from collections import defaultdict

import pytest

from frostline import jobs
from frostline.plans.fleet.estimates import estimate_active_containers
from frostline.plans.fleet.sql import EXACT_ACTIVE_CONTAINERS
from frostline.sources.tables import RAW_TELEMETRY, SENSOR_COLUMNS
from tests.support import collect_records, run_sql

DATA_DIR_FIXTURES = ["sample_dir", "awkward_dir", "empty_dir"]


@pytest.mark.parametrize("folder", DATA_DIR_FIXTURES)
def test_percentile_rank_error_is_within_half_percent(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    values = defaultdict(list)
    for row in collect_records(RAW_TELEMETRY.read(spark, data_dir)):
        for sensor in SENSOR_COLUMNS:
            if row[sensor] is not None:
                values[row["commodity"], sensor].append(row[sensor])

    rows = jobs.approx_sensor_percentiles(spark, data_dir).collect()
    assert len({row[:3] for row in rows}) == len(rows) == 4 * len(values)
    for commodity, sensor, percentile, count, estimate in rows:
        sorted_values = sorted(values[commodity, sensor])
        min_rank = max(math.floor(count * (percentile - 0.5) / 100), 1)
        max_rank = min(math.ceil(count * (percentile + 0.5) / 100) + 1, count)
        assert count == len(sorted_values)
        assert sorted_values[min_rank - 1] <= estimate <= sorted_values[max_rank - 1]


@pytest.mark.parametrize("folder", DATA_DIR_FIXTURES)
def test_active_container_estimates_are_close_to_exact_counts(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    estimates = {
        row[:2]: row for row in jobs.approx_active_containers(spark, data_dir).collect()
    }
    exact_rows = run_sql(data_dir, EXACT_ACTIVE_CONTAINERS).to_pylist()
    assert len(estimates) == len(exact_rows)
    for exact in exact_rows:
        estimate = estimates[exact["destination"], exact["event_date"]]
        assert estimate.readings == exact["readings"]
        for column in ("containers_day", "containers_week"):
            assert estimate[column] == pytest.approx(exact[column], rel=0.05)


def test_weekly_estimate_counts_distinct_containers_in_large_fleet(spark):
    readings_df = spark.range(450_000).selectExpr(
        "string(id % 50000 + id div 50000 * 10000) AS container_id",
        "'Port' AS destination",
        "TIMESTAMP_NTZ '2025-03-01' + make_dt_interval(int(id div 50000)) AS event_timestamp",
    )
    for day, row in enumerate(
        estimate_active_containers(readings_df).orderBy("event_date").collect()
    ):
        assert row.containers_day == pytest.approx(50_000, rel=0.03)
        assert row.containers_week == pytest.approx(
            50_000 + 10_000 * min(day, 6), rel=0.03
        )
