"""Tests for forecast accuracy on held-out data, data leakage and prediction coverage."""

from datetime import datetime

import numpy as np
import pytest

from frostline import jobs
from frostline.plans.learning.training import DEFAULT_TRAIN_BEFORE
from frostline.plans.shipments.sql import SHIPMENT_CUMULATIVE_SPOILAGE
from tests.support import (
    STRESS_SETTINGS,
    timestamp_at_minute,
    make_reading,
    run_sql,
    session_settings,
    write_tables,
)

TRAIN_CUTOFF = f"TIMESTAMP '{DEFAULT_TRAIN_BEFORE}'"
POINT_COLUMNS = [
    "container_id",
    "origin",
    "destination",
    "event_timestamp",
    "temperature_c",
]
LABELLED_POINTS = """
SELECT *, (max(temperature_c) OVER (
    PARTITION BY container_id, origin, destination ORDER BY epoch_us(event_timestamp)
    RANGE BETWEEN 1 FOLLOWING AND 7200000000 FOLLOWING) > 12)::DOUBLE AS label
FROM (
    SELECT container_id, origin, destination, event_timestamp, max(temperature_c) AS temperature_c
    FROM raw_telemetry GROUP BY ALL
)
WHERE COLUMNS(*) IS NOT NULL
QUALIFY temperature_c <= 12
"""


def table(data_dir, sql):
    return run_sql(data_dir, sql).to_pandas()


def copy_with_overrides(data_dir, target_dir, **overrides):
    """Copy the forecast input tables, replacing the specified tables with query results."""
    table_names = ("raw_telemetry", "route_distances", "shipments")
    rows_by_table = {
        name: run_sql(data_dir, overrides.get(name, f"FROM {name}")).to_pylist()
        for name in table_names
    }
    return write_tables(target_dir, **rows_by_table)


def relative_squared_error(predicted, actual, baseline):
    return np.mean((predicted - actual) ** 2) / np.mean((baseline - actual) ** 2)


def test_spoilage_classifier_separates_classes(spark, sample_dir, tmp_path):
    scores = jobs.spoilage_classifier(spark, sample_dir, tmp_path).toPandas()
    shipments = table(sample_dir, "SELECT *, spoiled::DOUBLE AS label FROM shipments")
    held_out = scores.merge(shipments).dropna(subset="label")
    positive_scores, negative_scores = (
        held_out.spoil_probability[held_out.label == x].to_numpy() for x in (1, 0)
    )
    base_rate = shipments.label[shipments.dispatched_at < DEFAULT_TRAIN_BEFORE].mean()
    assert np.mean(positive_scores[:, None] > negative_scores) >= 0.8
    assert (
        relative_squared_error(held_out.spoil_probability, held_out.label, base_rate)
        < 0.8
    )
    assert (tmp_path / "models" / "spoilage" / "metadata").exists()


def test_travel_time_model_beats_planned_hours_baseline(spark, sample_dir):
    predictions = jobs.travel_time_model(spark, sample_dir).toPandas()
    durations_sql = "SELECT shipment_id, epoch(arrived_at - dispatched_at) / 3600 AS h FROM shipments"
    trips = predictions.merge(table(sample_dir, durations_sql)).query("h > 0")
    abs_error = (trips.predicted_hours - trips.h).abs()
    has_plan = trips.planned_hours.notna()
    assert (
        abs_error[has_plan].mean() <= 0.6 * (trips.planned_hours - trips.h).abs().mean()
    )
    assert abs_error[~has_plan].mean() < 0.6 * trips.h[~has_plan].mean()


@pytest.mark.parametrize(
    ("job", "hidden", "is_valid"),
    [
        ("spoilage_classifier", ["spoiled", "loss_pct"], lambda value: 0 <= value <= 1),
        (
            "travel_time_model",
            ["spoiled", "loss_pct", "arrived_at"],
            lambda value: value > 0,
        ),
    ],
)
def test_shipment_forecasts_avoid_target_leakage_and_handle_cold_start(
    spark, awkward_dir, tmp_path, job, hidden, is_valid
):
    def get_forecasts(data_dir):
        return {
            row[0]: row[-1] for row in getattr(jobs, job)(spark, data_dir).collect()
        }

    held_out_sql = f"FROM shipments WHERE dispatched_at >= {TRAIN_CUTOFF}"
    masked_columns = ", ".join(
        f"if(dispatched_at >= {TRAIN_CUTOFF}, NULL, {name}) AS {name}"
        for name in hidden
    )
    masked_sql = f"SELECT * REPLACE ({masked_columns}) FROM shipments"
    baseline = get_forecasts(awkward_dir)
    without_outcomes = get_forecasts(
        copy_with_overrides(awkward_dir, tmp_path / "blind", shipments=masked_sql)
    )
    without_history = get_forecasts(
        copy_with_overrides(awkward_dir, tmp_path / "new", shipments=held_out_sql)
    )
    assert without_outcomes == pytest.approx(baseline)
    assert (
        set(baseline)
        == set(without_history)
        == set(table(awkward_dir, held_out_sql).shipment_id)
    )
    assert all(map(is_valid, [*baseline.values(), *without_history.values()]))


def test_early_warnings_beat_base_rate(spark, sample_dir):
    points = table(sample_dir, LABELLED_POINTS)
    is_held_out = points.event_timestamp >= DEFAULT_TRAIN_BEFORE
    scores = jobs.high_risk_early_warning(spark, sample_dir).toPandas()
    scored_points = scores.merge(points, on=POINT_COLUMNS)
    assert len(scores) == len(scored_points) == is_held_out.sum()
    base_rate = points.label[~is_held_out].mean()
    assert (
        relative_squared_error(
            scored_points.breach_probability, scored_points.label, base_rate
        )
        <= 0.85
    )


def test_early_warnings_are_independent_of_future_readings_and_skew_handling(
    spark, awkward_dir, tmp_path
):
    def get_breach_probabilities(data_dir):
        rows = jobs.high_risk_early_warning(spark, data_dir).collect()
        return {row[:4]: row.breach_probability for row in rows}

    as_of = datetime(2025, 3, 22)
    as_of_sql = f"FROM raw_telemetry WHERE event_timestamp <= TIMESTAMP '{as_of}'"
    as_of_scores = get_breach_probabilities(
        copy_with_overrides(awkward_dir, tmp_path, raw_telemetry=as_of_sql)
    )
    with session_settings(spark, STRESS_SETTINGS):
        all_scores = get_breach_probabilities(awkward_dir)
    assert 0 < len(as_of_scores) < len(all_scores)
    assert as_of_scores == {
        point: p for point, p in all_scores.items() if point[3] <= as_of
    }


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_calibrated_rates_match_least_squares_fit(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    join_sql = (
        f"FROM ({SHIPMENT_CUMULATIVE_SPOILAGE}) JOIN shipments USING (shipment_id)"
    )
    training = table(data_dir, f"{join_sql} WHERE loss_pct >= 0 AND loss_pct < 100")
    hours = training[
        ["optimal_hours", "medium_risk_hours", "high_risk_hours"]
    ].to_numpy()
    coefficients = np.linalg.lstsq(hours, -np.log(1 - training.loss_pct / 100))[0]
    fitted = jobs.spoilage_rate_calibration(spark, data_dir).toPandas()
    assert list(fitted.container_health_status) == [
        "OPTIMAL",
        "MEDIUM_RISK",
        "HIGH_RISK",
    ]
    assert list(fitted.fitted_rate) == pytest.approx(
        1 - np.exp(-coefficients), rel=1e-9
    )
    assert list(fitted.hours) == pytest.approx(hours.sum(axis=0))
    assert set(fitted.shipment_count) == {len(training)}


def test_calibration_returns_null_rates_for_rank_deficient_input(spark, tmp_path):
    readings = [
        make_reading(temperature_c=t, event_timestamp=timestamp_at_minute(t * t))
        for t in (5, 9, 13)
    ]
    trip = (
        "C-1",
        None,
        None,
        None,
        timestamp_at_minute(0),
        timestamp_at_minute(200),
        None,
        None,
    )
    shipments = [(shipment_id, *trip, 10.0 + shipment_id) for shipment_id in range(5)]
    data_dir = write_tables(tmp_path, raw_telemetry=readings, shipments=shipments)
    rows = jobs.spoilage_rate_calibration(spark, data_dir).collect()
    assert [(row.fitted_rate, row.shipment_count) for row in rows] == [(None, 5)] * 3


def test_calibration_without_shipments(spark, empty_dir):
    rows = jobs.spoilage_rate_calibration(spark, empty_dir).collect()
    assert [row[2:] for row in rows] == [(None, 0.0, 0)] * 3


@pytest.mark.parametrize(
    "job", ["spoilage_classifier", "travel_time_model", "high_risk_early_warning"]
)
def test_empty_input_produces_no_forecasts(spark, empty_dir, job):
    assert getattr(jobs, job)(spark, empty_dir).isEmpty()
