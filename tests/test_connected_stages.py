"""Integration tests for chained jobs, using synthetic messages and a placeholder broker address."""

import json
import time
from concurrent.futures import ThreadPoolExecutor
from decimal import Decimal
from unittest import mock

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.streaming import DataStreamReader

from frostline import jobs
from frostline.plans.models.catalog import LABEL_COLUMNS, ModelCatalog, count_model_rows
from frostline.sources.catalog import refresh_and_read_table
from frostline.sources.feeds import follow, running
from frostline.sources.tables import (
    DEAD_LETTER_MESSAGES,
    RAW_TELEMETRY,
    TELEMETRY_MESSAGES,
    create_literal_df,
)
from frostline.sources.telemetry_store import TelemetryStore
from frostline.sources.topics import TELEMETRY_TOPIC, open_topics
from frostline.sources.warehouse import Warehouse
from frostline.streaming.ingest import topic_loader
from tests.expected_results import EXPECTED_SQL_BY_JOB
from tests.support import (
    append_file,
    assert_matches_sql,
    event,
    inject_failure,
    inject_publish_failure,
    create_df,
    make_messages,
    make_reading,
    write_tables,
)

BROKER_OPTIONS = {"kafka.bootstrap.servers": "broker.example:9092"}


def collect_container_ids(readings_df):
    return sorted(row.container_id for row in readings_df.collect())


def test_loader_consumes_from_both_producers_after_subscribing(spark, tmp_path):
    def publish(*events):
        append_file(data_dir, TELEMETRY_MESSAGES, make_messages(events))
        jobs.validate_and_route_messages(spark, data_dir, tmp_path)

    data_dir = append_file(
        tmp_path / "in", RAW_TELEMETRY, [make_reading(container_id="replayed")]
    )
    warehouse = Warehouse(spark, tmp_path)
    topics_dir = str(tmp_path / "topics")
    store = TelemetryStore.inside(warehouse)
    publish(event(container_id="earlier"))
    writer = topic_loader(
        open_topics(warehouse), store, warehouse.progress_path("topic_loader")
    )
    with running(spark, writer) as [query]:
        publish(event(), event(), event(temperature_c=99), event(origin=7))
        query.processAllAvailable()
        assert collect_container_ids(store.readings()) == ["C-1", "C-1"]

    jobs.encode_telemetry_messages(spark, data_dir, tmp_path)
    resumed_df = jobs.load_telemetry_topic(spark, topics_dir, tmp_path)
    assert collect_container_ids(resumed_df) == ["C-1", "C-1", "replayed"]
    assert [row.reason for row in store.dead_letters().collect()] == ["unloadable"]
    assert jobs.load_telemetry_topic(spark, topics_dir, from_start=True).count() == 4


def send_lines(warehouse, lines):
    records = [(TELEMETRY_TOPIC, line) for line in lines]
    open_topics(warehouse).send(
        create_literal_df(warehouse.spark, records, "topic string, value string")
    )


@pytest.mark.parametrize("earlier_deliveries", [1, 12])
def test_new_subscriber_skips_existing_messages(spark, tmp_path, earlier_deliveries):
    warehouse = Warehouse(spark, tmp_path / "with a blank é")
    payload = json.dumps(event())
    store = TelemetryStore.inside(warehouse)
    for _ in range(earlier_deliveries):
        send_lines(warehouse, [payload] * 5)
    writer = topic_loader(
        open_topics(warehouse), store, warehouse.progress_path("topic_loader")
    )
    with running(spark, writer) as [query]:
        query.processAllAvailable()
        send_lines(warehouse, [payload])
        query.processAllAvailable()
    assert collect_container_ids(store.readings()) == ["C-1"]
    assert sum(progress.numInputRows for progress in query.recentProgress) == 1


def test_loader_handles_null_duplicate_and_empty_messages(spark, tmp_path):
    warehouse = Warehouse(spark, tmp_path)
    null_id_payload = json.dumps(event(container_id=None))
    send_lines(warehouse, [null_id_payload, "earlier"])
    assert jobs.load_telemetry_topic(
        spark, warehouse.path("topics"), tmp_path
    ).isEmpty()
    send_lines(warehouse, [null_id_payload, null_id_payload, "", None, "broken"])
    loaded_df = jobs.load_telemetry_topic(spark, warehouse.path("topics"), tmp_path)
    assert [row.container_id for row in loaded_df.collect()] == [None, None]
    dead_letters = TelemetryStore.inside(warehouse).dead_letters().collect()
    assert sorted(row.corrupted_event for row in dead_letters) == ["", "", "broken"]


def test_validator_publishes_exactly_once_after_crash(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "in", telemetry_messages=make_messages([event(), "broken"])
    )
    with inject_publish_failure("topics"), pytest.raises(Exception, match="made up"):
        jobs.validate_and_route_messages(spark, data_dir, tmp_path)
    for _ in range(2):
        assert jobs.validate_and_route_messages(spark, data_dir, tmp_path).count() == 2
    assert spark.read.text(str(tmp_path / "topics")).count() == 2


def test_loader_subscribes_to_kafka(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "in", telemetry_messages=make_messages([event()])
    )
    messages_df = follow(
        spark, TELEMETRY_MESSAGES.path(data_dir), TELEMETRY_MESSAGES.schema
    )
    kafka_df = messages_df.selectExpr(
        "0 AS partition",
        "message_id AS offset",
        "now() AS timestamp",
        "binary(payload) AS value",
    )
    with mock.patch.object(
        DataStreamReader, "load", return_value=kafka_df
    ) as mock_load:
        loaded_df = jobs.load_telemetry_topic(spark, "kafka://broker.example:9092")
    subscription = {"subscribe": "iot_telemetry", "startingOffsets": "latest"}
    mock_load.assert_called_once_with(format="kafka", **BROKER_OPTIONS, **subscription)
    assert collect_container_ids(loaded_df) == ["C-1"]


def test_validator_publishes_to_kafka(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, telemetry_messages=make_messages([event(), "broken"])
    )
    with mock.patch.object(DataFrameWriter, "save", autospec=True) as mock_save:
        jobs.validate_and_route_messages(
            spark, data_dir, topics="kafka://broker.example:9092"
        )
    [writer], options = mock_save.call_args
    assert (writer._df.columns, options) == (
        ["topic", "value"],
        {"format": "kafka", **BROKER_OPTIONS},
    )
    assert {row.topic for row in writer._df.collect()} == {
        "iot_telemetry",
        "iot_telemetry_dlq",
    }


def test_dead_letters_are_triaged_and_replayed_once(spark, tmp_path):
    string_temp_event = event(temperature_c="5.0")
    first_batch = make_messages(
        [event(), string_temp_event, event(["origin"]), "broken"]
    )
    for messages in (
        first_batch,
        make_messages([string_temp_event, event(temperature_c="6")], first_id=10),
    ):
        data_dir = append_file(tmp_path / "in", TELEMETRY_MESSAGES, messages)
        rejected_df = jobs.ingest_and_recover_dead_letters(spark, data_dir, tmp_path)
    assert sorted(row[:6] for row in rejected_df.collect()) == [
        (1, "out_of_bounds", "C-1", None, "replayed", 5.0),
        (2, "missing_fields", "C-1", "origin", "kept", None),
        (3, "malformed", None, None, "kept", None),
        (10, "out_of_bounds", "C-1", None, "duplicate", 5.0),
        (11, "out_of_bounds", "C-1", None, "replayed", 6.0),
    ]
    stored_rows = TelemetryStore.inside(Warehouse(spark, tmp_path)).readings().collect()
    assert sorted(row.temperature_c for row in stored_rows) == [5.0, 5.0, 6.0]
    report_df = spark.read.parquet(str(tmp_path / "dead_letter_triage")).select(
        "cause", "messages"
    )
    assert dict(report_df.collect()) == {
        "out_of_bounds": 3,
        "missing_fields": 1,
        "malformed": 1,
    }
    unrecovered_df = spark.read.parquet(
        str(tmp_path / "unrecovered_dead_letters")
    ).filter("error IS NOT NULL")
    assert sorted(row.message_id for row in unrecovered_df.collect()) == [2, 3]

    (tmp_path / DEAD_LETTER_MESSAGES.path(".")).symlink_to(tmp_path / "dead_letters")
    triaged_df = jobs.dead_letter_triage(spark, str(tmp_path)).select(
        "cause", "messages"
    )
    assert dict(triaged_df.collect()) == {
        "out_of_bounds": 3,
        "missing_fields": 1,
        "unreadable": 1,
    }
    assert jobs.dead_letter_replay(spark, str(tmp_path)).count() == 2


def test_streaming_pipeline_runs_until_any_query_stops(spark, tmp_path):
    session = spark.newSession()
    warm_messages = make_messages([event(temperature_c=20)])
    data_dir = append_file(tmp_path / "in", TELEMETRY_MESSAGES, warm_messages)
    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            jobs.stream_messages_to_alerts, session, data_dir, keep_running=True
        )
        while len(session.streams.active) < 3 and not future.done():
            time.sleep(0.1)
        try:
            append_file(data_dir, TELEMETRY_MESSAGES, warm_messages)
            for query in session.streams.active * 3:
                query.processAllAvailable()
        finally:
            for query in session.streams.active[:1]:
                query.stop()
    assert [(row.container_id, row.alerts) for row in future.result().collect()] == [
        ("C-1", 2)
    ]
    assert not session.streams.active


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_published_models_are_readable_by_name_from_new_session(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    reader_session = spark.newSession()
    jobs.publish_model_catalog(spark, data_dir, namespace=folder)
    for name in LABEL_COLUMNS:
        assert_matches_sql(
            reader_session.table(f"{folder}.{name}"),
            data_dir,
            EXPECTED_SQL_BY_JOB[name],
        )


def test_views_reflect_raw_table_and_dropped_catalog_entries_are_recreated(
    spark, tmp_path
):
    def get_row_counts():
        names = ("spoilage_risk", "container_summary")
        return [
            refresh_and_read_table(reader_session, f"regained.{name}").count()
            for name in names
        ]

    catalog = ModelCatalog(Warehouse(spark, tmp_path), "regained")
    reader_session = spark.newSession()
    assert get_row_counts() == [0, 0]
    catalog.store.append_readings(create_df(spark, RAW_TELEMETRY, [make_reading()] * 2))
    assert get_row_counts() == [2, 0]
    catalog.refresh_summary()
    spark.sql("DROP DATABASE regained CASCADE")
    ModelCatalog(Warehouse(spark.newSession(), tmp_path), "regained")
    assert get_row_counts() == [2, 1]


def test_model_counts_include_nulls_and_duplicates_and_omit_empty_models(
    spark, tmp_path
):
    catalog = ModelCatalog(Warehouse(spark, tmp_path))
    assert count_model_rows(spark, catalog.name).collect() == []
    rows = [
        make_reading(container_id=container_id, commodity=None)
        for container_id in ("C-1", "C-1", "c-1", "", None)
    ]
    catalog.store.append_readings(create_df(spark, RAW_TELEMETRY, rows))
    catalog.refresh_summary()
    assert sorted(map(tuple, count_model_rows(spark, catalog.name).collect())) == [
        ("container_summary", None, 4, 3),
        ("environmental_risk", "LOW", 5, 3),
        ("normalized_telemetry", None, 5, 2),
        ("spoilage_assessment", "SAFE", 5, 3),
        ("spoilage_risk", "OPTIMAL", 5, 2),
    ]


def test_published_recommendations_use_cheapest_quote_with_nulls_last(spark, tmp_path):
    one, two = Decimal("1.00"), Decimal("2.00")
    sorted_quotes = {
        "Mango": [(one, two), (one, None), (two, one), (None, one)],
        "Okra": [(one, None), (two, one)],
        "Lime": [(None, one), (None, two), (None, None)],
    }
    prices = [
        (commodity, "Hall", *quote)
        for commodity, quotes in sorted_quotes.items()
        for quote in quotes
    ]
    data_dir = write_tables(
        tmp_path,
        raw_telemetry=[
            make_reading(container_id=name, commodity=name)
            for name in (*sorted_quotes, "", None)
        ],
        route_distances=[("Farm", "Hall", 10.0, 1.0)],
        market_prices=[*reversed(prices), (None, "Hall", one, one)] * 2,
    )
    jobs.publish_model_catalog(spark, data_dir, namespace="quoted")
    recommendations = spark.table("quoted.reroute_recommendations").collect()
    assert len(recommendations) == 5
    for row in recommendations:
        expected = sorted_quotes.get(row.commodity, [(None, None)])[0]
        assert (row.price_per_kg, row.quality_premium) == expected


def test_replay_writes_only_topic_messages(spark, tmp_path):
    data_dir = append_file(tmp_path / "in", RAW_TELEMETRY, [make_reading()] * 2)
    with inject_failure(DataFrameWriter, "parquet"):
        replayed_df = jobs.encode_telemetry_messages(spark, data_dir, tmp_path)
    append_file(data_dir, RAW_TELEMETRY, [make_reading(container_id="later")])
    sent_payloads = [
        row.value for row in spark.read.text(str(tmp_path / "topics")).collect()
    ]
    assert len(sent_payloads) == 2
    assert [row.payload for row in replayed_df.collect()] == sent_payloads
