"""Tests for temperature baselines, container clustering and anomaly scores."""

import random
import statistics
from collections import defaultdict

import numpy as np
import pytest

from frostline import jobs
from frostline.operators.skew import HOT_KEY_ROWS_SETTING
from frostline.plans.learning.clusters import PROFILE_COLUMNS
from frostline.sources.tables import RAW_TELEMETRY
from tests.support import (
    STRESS_SETTINGS,
    timestamp_at_minute,
    make_reading,
    collect_records,
    session_settings,
    write_tables,
)


def reference_sigma_clip(values):
    retained = values
    while True:
        mean, stddev = statistics.mean(retained), statistics.pstdev(retained)
        inliers = [value for value in retained if abs(value - mean) <= 3 * stddev]
        if len(inliers) == len(retained):
            return (
                len(values),
                len(retained),
                mean,
                stddev,
                min(retained),
                max(retained),
            )
        retained = inliers


def assert_baselines_match(spark, data_dir):
    temperatures = defaultdict(list)
    for row in collect_records(RAW_TELEMETRY.read(spark, data_dir)):
        if None not in (row["commodity"], row["temperature_c"]):
            temperatures[row["commodity"]].append(row["temperature_c"])
    rows = jobs.robust_temperature_baseline(spark, data_dir).collect()
    assert sorted(row.commodity for row in rows) == sorted(temperatures)
    for row in rows:
        assert row[1:] == pytest.approx(
            reference_sigma_clip(temperatures[row.commodity]), rel=1e-9
        )


def test_baselines_match_reference_on_sample_data(spark, sample_dir):
    assert_baselines_match(spark, sample_dir)


@pytest.mark.parametrize("hot_key_rows", ["1", "1000"])
def test_baselines_match_reference_with_and_without_hot_keys(
    spark, tmp_path, hot_key_rows
):
    temperatures = {
        "peeled one by one": [4.0, 5.0, 6.0] * 10 + [20.0, 200.0, 2000.0, None],
        "exactly on the limit": [0.0] * 9 + [10.0],
        "constant at last": [0.1] * 30 + [-127.0],
        "constant": [0.1] * 3,
        "never measured": [None],
        None: [5.0],
    }
    readings = [
        make_reading(commodity=commodity, temperature_c=value)
        for commodity, values in temperatures.items()
        for value in values
    ]
    with session_settings(spark, {HOT_KEY_ROWS_SETTING: hot_key_rows}):
        assert_baselines_match(spark, write_tables(tmp_path, raw_telemetry=readings))


def assert_valid_clusters(clusters_df):
    profiles = clusters_df.toPandas().sort_values(["avg_temp_c", "container_id"])
    features = profiles[list(PROFILE_COLUMNS)].to_numpy()
    stddevs = features.std(axis=0)
    points = (features - features.mean(axis=0)) / np.where(
        stddevs > 1e-9, stddevs, np.inf
    )
    labels = profiles.cluster.to_numpy()
    assert set(labels) == {0, 1, 2, 3}

    centroids = np.array(
        [points[labels == cluster].mean(axis=0) for cluster in range(4)]
    )
    sq_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assigned_sq_distances = sq_distances[np.arange(len(points)), labels]
    baseline_inertia = sum(
        ((quartile - quartile.mean(axis=0)) ** 2).sum()
        for quartile in np.array_split(points, 4)
    )
    assert np.mean(assigned_sq_distances <= sq_distances.min(axis=1) + 1e-12) >= 0.99
    assert assigned_sq_distances.sum() <= baseline_inertia + 1e-9


def test_clusters_are_valid_on_sample_data(spark, sample_dir):
    assert_valid_clusters(jobs.container_condition_clusters(spark, sample_dir))


def test_all_clusters_are_used_when_most_containers_are_identical(spark, tmp_path):
    readings = [
        make_reading(container_id=f"same {n}", vibration_g=0.1) for n in range(200)
    ]
    readings += [
        make_reading(container_id=f"{n}", humidity_pct=n, vibration_g=0.1)
        for n in range(20)
    ]
    readings += [
        make_reading(container_id=None),
        make_reading(container_id="partial", vibration_g=None),
    ]
    data_dir = write_tables(tmp_path, raw_telemetry=readings)
    clusters_df = jobs.container_condition_clusters(spark, data_dir)
    assert clusters_df.count() == 220
    assert_valid_clusters(clusters_df)


def test_anomalies_are_relative_to_container_and_commodity(spark, tmp_path):
    rng = random.Random(2)
    baseline_temps = {(f"C-{n}", "Spinach"): 2 + n / 10 for n in range(10)}
    baseline_temps |= {("steady", "Spinach"): 3.5, ("C-0", "Banana"): 13.0}
    readings = [
        make_reading(
            container_id=container_id,
            commodity=commodity,
            temperature_c=t + rng.uniform(-1, 1) / 4,
        )
        for (container_id, commodity), t in baseline_temps.items()
        for _ in range(60)
    ]
    outliers = [
        make_reading(
            commodity="Spinach",
            temperature_c=9.0,
            event_timestamp=timestamp_at_minute(1),
        ),
        make_reading(
            commodity="Banana",
            temperature_c=13,
            vibration_g=4.0,
            event_timestamp=timestamp_at_minute(2),
        ),
        make_reading(
            commodity="Spinach",
            temperature_c=2,
            humidity_pct=40,
            event_timestamp=timestamp_at_minute(3),
        ),
    ]
    data_dir = write_tables(tmp_path, raw_telemetry=readings + outliers)
    anomalies_df = jobs.sensor_anomaly_scores(spark, data_dir).where("is_anomaly")
    rows = (
        anomalies_df.orderBy("event_timestamp")
        .select("main_sensor", "missed_by_thresholds")
        .collect()
    )
    assert rows == [
        ("temperature_c", True),
        ("vibration_g", False),
        ("humidity_pct", True),
    ]


def test_each_reading_gets_one_score_regardless_of_hot_keys(spark, awkward_dir):
    def collect_scores():
        rows = jobs.sensor_anomaly_scores(spark, awkward_dir).collect()
        return sorted(row.anomaly_score for row in rows)

    baseline_scores = collect_scores()
    assert len(baseline_scores) == RAW_TELEMETRY.read(spark, awkward_dir).count()
    with session_settings(spark, STRESS_SETTINGS):
        assert collect_scores() == pytest.approx(baseline_scores)


@pytest.mark.parametrize(
    "job",
    [
        "robust_temperature_baseline",
        "container_condition_clusters",
        "sensor_anomaly_scores",
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, job):
    assert getattr(jobs, job)(spark, empty_dir).isEmpty()
