"""Tests for raw table loading across reruns and failures, using synthetic messages."""

import pytest

from frostline import jobs
from frostline.plans.ingest.loading import (
    deduplicate_decoded_readings,
    find_missing_readings,
)
from frostline.sources.tables import RAW_TELEMETRY, READING_COLUMNS
from frostline.sources.telemetry_store import TelemetryStore
from frostline.sources.warehouse import Warehouse
from tests.support import (
    START,
    event,
    inject_publish_failure,
    create_df,
    count_spark_jobs,
    make_messages,
    timestamp_at_minute,
    make_reading,
    collect_records,
    write_tables,
)


def create_store(spark, warehouse_dir):
    return TelemetryStore.inside(Warehouse(spark, warehouse_dir))


def test_incremental_load_appends_only_new_messages(spark, tmp_path):
    first_batch = make_messages([event(), "broken", event()], first_id=10)
    second_batch = first_batch + make_messages(
        [event(container_id="C-2"), "{"], first_id=0
    )
    for batch_id, messages in enumerate([first_batch, second_batch]):
        data_dir = write_tables(tmp_path / f"in{batch_id}", telemetry_messages=messages)
        loaded = (
            jobs.load_raw_telemetry(spark, data_dir, tmp_path)
            .orderBy("message_id")
            .collect()
        )

    assert [row.message_id for row in loaded] == [0, 10, 12]
    assert loaded[0].ingested_at > loaded[1].ingested_at > START
    store = create_store(spark, tmp_path)
    raw_df = spark.sql(f"SELECT * FROM {store.raw_table}")
    assert (raw_df.columns, raw_df.count()) == ([*READING_COLUMNS, "ingested_at"], 3)
    dead_letters = store.dead_letters().filter("error IS NOT NULL").collect()
    assert {row.message_id: row.corrupted_event for row in dead_letters} == {
        1: "{",
        11: "broken",
    }


def test_retry_completes_partially_failed_load(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "in", telemetry_messages=make_messages([event(), "broken"])
    )
    with inject_publish_failure("dead_letters"), pytest.raises(OSError):
        jobs.load_raw_telemetry(spark, data_dir, tmp_path)
    assert jobs.load_raw_telemetry(spark, data_dir, tmp_path).count() == 1
    assert create_store(spark, tmp_path).dead_letters().count() == 1


def test_namespace_cannot_be_reused_at_another_location(spark, tmp_path):
    first, second = (
        Warehouse(spark, tmp_path / name) for name in ("first é", "second")
    )
    for _ in range(2):
        TelemetryStore.inside(first, namespace="taken")
    with pytest.raises(ValueError, match="already exists at"):
        TelemetryStore.inside(second, namespace="taken")


def test_reopening_store_triggers_no_spark_jobs(spark, tmp_path):
    create_store(spark, tmp_path)
    assert count_spark_jobs(spark, lambda: create_store(spark, tmp_path)) == 0


def test_stored_raw_table_is_readable_as_input(spark, tmp_path):
    store = TelemetryStore(
        spark, RAW_TELEMETRY.path(tmp_path), str(tmp_path / "letters")
    )
    store.append_readings(
        create_df(spark, RAW_TELEMETRY, [make_reading()]),
        ingested_at=timestamp_at_minute(5),
    )
    assert collect_records(RAW_TELEMETRY.read(spark, tmp_path)) == [
        make_reading(ingested_at=timestamp_at_minute(5))
    ]


def test_backfill_inserts_only_missing_readings_and_is_idempotent(spark, tmp_path):
    existing_event = event(humidity_pct=None, timestamp="2025-03-01T05:30:00+05:30")
    data_dir = write_tables(
        tmp_path / "in",
        raw_telemetry=[make_reading(humidity_pct=None)] * 2
        + [make_reading(event_timestamp=None)],
        telemetry_messages=make_messages(
            [existing_event, event(timestamp=None), event(), event()]
        ),
    )
    [inserted] = jobs.backfill_missing_readings(spark, data_dir, tmp_path).collect()
    assert (inserted.message_id, inserted.copies) == (2, 2)
    assert jobs.backfill_missing_readings(spark, data_dir, tmp_path).isEmpty()
    load_times = sorted(
        row.ingested_at for row in create_store(spark, tmp_path).readings().collect()
    )
    assert [load_time == START for load_time in load_times] == [True, True, True, False]


def test_dead_letter_replay_is_idempotent(spark, tmp_path):
    events = [
        event(temperature_c="5.0"),
        event(),
        event(temperature_c=99),
        event(["origin"]),
    ]
    dead_letters = make_messages(
        [{"corrupted_event": payload, "error": "timeout"} for payload in events]
    )
    data_dir = write_tables(tmp_path / "in", dead_letter_messages=dead_letters)
    for _ in range(2):
        assert jobs.dead_letter_replay(spark, data_dir, tmp_path).first().copies == 2
    assert create_store(spark, tmp_path).readings().count() == 1
    unrecovered = spark.read.parquet(
        str(tmp_path / "unrecovered_dead_letters")
    ).collect()
    assert sorted(row.message_id for row in unrecovered) == [2, 3]


def test_deduplicated_table_is_partitioned_by_date_and_overwritten(
    spark, awkward_dir, tmp_path
):
    jobs.deduplicate_raw_telemetry(spark, awkward_dir, tmp_path)
    data_dir = write_tables(
        tmp_path / "in", raw_telemetry=[make_reading(), make_reading()]
    )
    assert jobs.deduplicate_raw_telemetry(spark, data_dir, tmp_path).count() == 1
    partition_dirs = (tmp_path / "deduplicated_telemetry").glob("event_date=*")
    assert [path.name for path in partition_dirs] == ["event_date=2025-03-01"]


def test_small_backfill_prunes_date_partitions(spark, tmp_path):
    store = create_store(spark, tmp_path)
    history = [
        make_reading(event_timestamp=timestamp_at_minute(m))
        for m in range(0, 30 * 1440, 360)
    ]
    store.append_readings(create_df(spark, RAW_TELEMETRY, history))
    incoming_df = create_df(
        spark,
        RAW_TELEMETRY,
        [history[9], make_reading(event_timestamp=timestamp_at_minute(2881))],
    )
    missing_df = find_missing_readings(
        deduplicate_decoded_readings(incoming_df.selectExpr("*", "1L message_id")),
        store,
    )
    assert [row.event_timestamp for row in missing_df.collect()] == [
        timestamp_at_minute(2881)
    ]
    assert [path.split("/")[-2] for path in missing_df.inputFiles()] == [
        "event_date=2025-03-03"
    ]


def test_out_of_range_timestamps_go_to_boundary_partitions(spark, tmp_path):
    years = [*range(1700, 2000, 10), *range(2100, 10_000, 250)]
    messages = make_messages(
        event(timestamp=f"{year}-06-01T00:00:00") for year in years
    )
    data_dir = write_tables(tmp_path / "in", telemetry_messages=messages)
    assert jobs.backfill_missing_readings(spark, data_dir, tmp_path).count() == len(
        years
    )
    assert jobs.backfill_missing_readings(spark, data_dir, tmp_path).isEmpty()
    partitions = {path.name for path in tmp_path.glob("raw_telemetry/*/event_date=*")}
    assert partitions == {"event_date=2000-01-01", "event_date=2099-12-31"}
