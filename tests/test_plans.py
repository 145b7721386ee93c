"""Tests for the physical plan properties that determine how the jobs scale."""

import re

import pytest

from frostline import jobs
from frostline.operators.skew import HOT_KEY_ROWS_SETTING
from frostline.plans.ingest.loading import (
    deduplicate_decoded_readings,
    get_processed_ids,
    find_missing_readings,
)
from frostline.plans.ingest.messages import decode_messages
from frostline.plans.models.catalog import ModelCatalog
from frostline.sources.tables import TELEMETRY_MESSAGES
from frostline.sources.telemetry_store import TelemetryStore
from frostline.sources.warehouse import Warehouse
from tests.support import event, create_df, make_messages, session_settings

# The JVM does not JIT-compile methods whose bytecode exceeds this many bytes.
HUGE_METHOD_LIMIT = 8000


@pytest.fixture
def explain(capsys):
    def capture_plan(df, mode="simple"):
        capsys.readouterr()
        with session_settings(
            df.sparkSession, {"spark.sql.maxMetadataStringLength": "1000"}
        ):
            df.explain(mode)
        return capsys.readouterr().out

    return capture_plan


@pytest.mark.parametrize(
    ("job", "shuffles"),
    [
        ("normalized_telemetry", 0),
        ("arbitrage_alerts", 0),
        ("spoilage_assessment", 0),
        ("temperature_excursions", 1),
        ("health_status_changes", 1),
        ("container_trips", 1),
        ("sensor_silences", 1),
        ("rolling_temperature", 1),
        ("resampled_temperature", 1),
    ],
)
def test_shuffle_counts(spark, sample_dir, explain, job, shuffles):
    plan = explain(getattr(jobs, job)(spark, sample_dir))
    assert len(re.findall(r"\bExchange ", plan)) == shuffles
    assert not re.search("SinglePartition|Cartesian|NestedLoop|Python|Pandas", plan)


@pytest.mark.parametrize(
    ("job", "scans", "shuffles"),
    [
        # Two of the three shuffles contain only the latest update per market and day.
        ("readings_priced_at_event_time", 1, 3),
        # These two jobs materialize their hot-key rows in an earlier scan, not counted here.
        ("rolling_temperature", 1, 6),
        ("shipment_cumulative_spoilage", 1, 5),
    ],
)
def test_scan_and_shuffle_counts_with_hot_keys(
    spark, sample_dir, explain, job, scans, shuffles
):
    with session_settings(spark, {HOT_KEY_ROWS_SETTING: "200"}):
        plan = explain(getattr(jobs, job)(spark, sample_dir))
    assert plan.count("raw_telemetry.parquet") == scans
    assert len(re.findall(r"\bExchange ", plan)) == shuffles


def test_load_and_backfill_push_down_range_filters(spark, tmp_path, explain):
    store = TelemetryStore.inside(Warehouse(spark, tmp_path))
    messages_df = create_df(
        spark, TELEMETRY_MESSAGES, make_messages([event()] * 3, first_id=70)
    )
    store.append_messages(decode_messages(messages_df))
    plan = explain(get_processed_ids(store, messages_df))
    assert "GreaterThanOrEqual(message_id,70), LessThanOrEqual(message_id,72)" in plan
    incoming_df = deduplicate_decoded_readings(store.loaded_messages())
    plan = explain(find_missing_readings(incoming_df, store))
    assert "LessThanOrEqual(event_timestamp,2025-03-01T" in plan


@pytest.mark.parametrize("job", ["reroute_recommendations", "latest_container_status"])
def test_readings_are_scanned_once_with_window_group_limit_before_shuffle(
    spark, sample_dir, explain, job
):
    plan = explain(getattr(jobs, job)(spark, sample_dir))
    [plan_above_scan, _] = plan.split("raw_telemetry.parquet")
    assert "row_number(), 1, Partial" in plan_above_scan.rpartition("Exchange ")[2]
    assert "SortMergeJoin" not in plan


@pytest.mark.parametrize("job", ["reroute_recommendations", "alternative_markets"])
def test_lookup_tables_above_threshold_are_not_broadcast(
    spark, sample_dir, explain, job
):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1k"}):
        assert "Broadcast" not in explain(getattr(jobs, job)(spark, sample_dir))


def test_published_recommendations_scan_prices_only_when_selected(
    spark, tmp_path, explain
):
    recommendations_df = spark.table(
        f"{ModelCatalog(Warehouse(spark, tmp_path)).name}.reroute_recommendations"
    )
    assert "market_prices" in explain(recommendations_df)
    assert "market_prices" not in explain(
        recommendations_df.groupBy("reroute_recommendation").count()
    )


def test_scans_use_predicate_pushdown_and_column_pruning(spark, sample_dir, explain):
    plan = explain(jobs.arbitrage_alerts(spark, sample_dir))
    assert "GreaterThanOrEqual(temperature_c,12.005)" in plan
    plan = explain(jobs.temperature_excursions(spark, sample_dir))
    assert "IsNotNull(temperature_c)" in plan
    assert (
        "struct<container_id:string,temperature_c:double,event_timestamp:timestamp_ntz>"
        in plan
    )


def test_payload_is_parsed_once_and_codegen_stays_under_jit_limit(
    spark, sample_dir, explain
):
    valid_df = decode_messages(TELEMETRY_MESSAGES.read(spark, sample_dir)).where(
        "reason IS NULL"
    )
    assert explain(valid_df).count("from_json") == 1
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", explain(valid_df, "codegen"))
    assert max(map(int, method_sizes)) < HUGE_METHOD_LIMIT
