"""Tests for the alert digest, change detection and scheduled runs."""

from pathlib import Path

import pytest
from pyspark.sql.functions import desc, lit

from frostline import jobs
from frostline.plans.alerts.digest import summarize_alerts
from frostline.plans.alerts.outbox import Outbox, RunStatus
from frostline.plans.alerts.scheduled import StagingTestsFailed
from frostline.sources.warehouse import Warehouse
from tests.support import inject_failure, make_reading, write_tables

EXPECTED_MESSAGE = """\
Subject: [Reefer 100%] 1 urgent reroute(s) - 2 total recommendation(s)

REEFER 100%
=============================================

Alert #1
Container: C-2
Commodity: Avocado
Origin: Farm
Current Destination: Port
Recommended Market: Hall
Temperature: 16.5 C
Humidity: None %
Container Status: AT RISK
Distance: 120.0 km
Travel Time: 3.5 hours
Price/kg: None
Quality Premium: None
Recommendation: REROUTE RECOMMENDED
---------------------------------------------

Alert #2
Container: C-1
"""


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    readings = [
        make_reading(temperature_c=13.0),
        make_reading(container_id="C-2", temperature_c=16.5, humidity_pct=None),
        make_reading(container_id="C-3"),
    ]
    routes = [("Farm", "Port", 400.0, 10.0), ("Farm", "Hall", 120.0, 3.5)]
    input_dir = tmp_path_factory.mktemp("alerts")
    return write_tables(input_dir, raw_telemetry=readings, route_distances=routes)


@pytest.fixture(scope="module")
def alerts(spark, data_dir):
    return jobs.reroute_alerts(spark, data_dir)


def list_outbox_run_ids(out_dir):
    return sorted(
        path.name.removeprefix("run_id=") for path in out_dir.glob("outbox/*")
    )


def test_digest_writes_single_message_with_ordered_alerts(spark, data_dir, tmp_path):
    jobs.alert_digest(spark, data_dir, tmp_path, title="Reefer 100%", run_id="a/b")
    part_files = sorted(tmp_path.glob("outbox/*/part-*"))
    assert "".join(path.read_text("utf-8") for path in part_files).startswith(
        EXPECTED_MESSAGE
    )
    assert list_outbox_run_ids(tmp_path) == ["a%2Fb"]


def test_digest_writes_no_message_without_alerts(spark, empty_dir, tmp_path):
    assert jobs.alert_digest(spark, empty_dir, tmp_path).isEmpty()
    assert list_outbox_run_ids(tmp_path) == []


def test_signature_detects_value_changes_and_ignores_row_order(alerts):
    def get_signature(df):
        return summarize_alerts(df).signature

    assert len(bytes.fromhex(get_signature(alerts))) == 32
    assert get_signature(
        alerts.orderBy(desc("alert_number")).repartition(3)
    ) == get_signature(alerts)
    origins = [lit(text).cast("string") for text in (None, "", "None", "Farm")]
    assert (
        len({get_signature(alerts.withColumn("origin", origin)) for origin in origins})
        == 4
    )


def test_outbox_sends_only_on_change_and_resets_on_empty_alerts(
    spark, alerts, tmp_path
):
    a, b, empty = (
        summarize_alerts(alerts.filter(f"alert_number <= {n}")) for n in (2, 1, 0)
    )
    outbox = Outbox(Warehouse(spark, tmp_path))
    statuses = [
        outbox.send_if_changed(str(n), s)
        for n, s in enumerate([a, a, b, a, empty, a], 1)
    ]
    assert statuses == ["SENT", "UNCHANGED", "SENT", "SENT", "NO_ALERTS", "SENT"]
    assert list_outbox_run_ids(tmp_path) == ["1", "3", "4", "6"]


def test_corrupt_state_triggers_idempotent_resend(spark, alerts, tmp_path):
    outbox = Outbox(Warehouse(spark, tmp_path))
    alert_set = summarize_alerts(alerts)
    outbox.send_if_changed("1", alert_set)
    for part_file in Path(outbox.state_path).glob("part-*"):
        part_file.write_text("corrupted on purpose")
    assert outbox.send_if_changed("1", alert_set) is RunStatus.SENT
    assert list_outbox_run_ids(tmp_path) == ["1"]
    assert outbox.last_signature() == alert_set.signature


def test_failed_send_does_not_persist_signature(spark, alerts, tmp_path):
    outbox = Outbox(Warehouse(spark, tmp_path))
    with inject_failure(Outbox, "send"), pytest.raises(OSError):
        outbox.send_if_changed("1", summarize_alerts(alerts))
    assert outbox.last_signature() is None


def test_staging_failures_block_alerts_and_every_run_is_logged(
    spark, data_dir, tmp_path
):
    with pytest.raises(StagingTestsFailed) as exc_info:
        jobs.gated_alerts(spark, data_dir, tmp_path, run_id="1", strict=True)
    assert exc_info.value.result == (3, 1, 1, "BUILD_FAILED", None, None)
    assert not (tmp_path / "alert_state").exists()

    with inject_failure(Outbox, "send"), pytest.raises(OSError):
        jobs.gated_alerts(spark, data_dir, tmp_path, run_id="2")
    assert (
        jobs.gated_alerts(spark, data_dir, tmp_path, run_id="3").first().status
        == "SENT"
    )
    assert list_outbox_run_ids(tmp_path) == ["3"]

    log = (
        spark.read.parquet(str(tmp_path / "run_log"))
        .orderBy("run_id", desc("event"))
        .collect()
    )
    assert [entry.event for entry in log] == ["START", "OUTCOME", "END"] * 3
    assert [entry.detail.split(":")[0] for entry in log[1::3]] == [
        "BUILD_FAILED",
        "ERROR",
        "SENT",
    ]
