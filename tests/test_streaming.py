"""Streaming tests for crash recovery, late data and new input files, using synthetic messages."""

import random
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from frostline import jobs
from frostline.sources.feeds import run_available_now, follow
from frostline.sources.incremental import get_affected_time_ranges
from frostline.sources.tables import PRICE_UPDATES, RAW_TELEMETRY, TELEMETRY_MESSAGES
from frostline.sources.telemetry_store import TelemetryStore
from frostline.streaming.incidents import IncidentsTable
from frostline.streaming.ingest import build_ingest_writer
from frostline.streaming.readings import DistinctReadingsTable
from tests.expected_results import IGNORED_COLUMNS, EXPECTED_SQL_BY_JOB
from tests.support import (
    INCREMENTAL_JOBS,
    INPUT_TABLES,
    STRESS_SETTINGS,
    append_file,
    assert_matches_sql,
    event,
    inject_failure,
    inject_publish_failure,
    create_df,
    make_messages,
    timestamp_at_minute,
    make_reading,
    collect_records,
    session_settings,
    write_tables,
)


def delete_last_commits(out_dir):
    """Delete each checkpoint's latest commit to simulate a crash between write and commit."""
    for commits_dir in out_dir.glob("progress/*/commits"):
        last_commit = max(commits_dir.glob("[0-9]*"), key=lambda path: int(path.name))
        last_commit.unlink()
        last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)


def run_on_growing_input(spark, folder, name, whole):
    data_dir = str(folder / "in")
    out_dir = folder / "out"
    job = getattr(jobs, name)
    with session_settings(spark, STRESS_SETTINGS):
        for run_index in range(3):
            for table in INPUT_TABLES:
                rows = pq.read_table(table.path(whole))
                shuffled_indices = random.Random(0).sample(range(len(rows)), len(rows))
                if table.arrival_column:
                    append_file(
                        data_dir, table, rows.take(shuffled_indices[run_index::3])
                    )
                elif run_index == 0:
                    append_file(data_dir, table, rows)
            job(spark, data_dir, out_dir)
        delete_last_commits(out_dir)
        result_df = job(spark, data_dir, out_dir).drop(*IGNORED_COLUMNS.get(name, []))
        assert_matches_sql(result_df, whole, EXPECTED_SQL_BY_JOB[name])


@pytest.mark.parametrize("whole", ["awkward_dir"])
@pytest.mark.parametrize("name", INCREMENTAL_JOBS)
def test_incremental_runs_with_retry_match_full_rebuild(
    request, side_by_side, name, whole
):
    side_by_side(request, run_on_growing_input)


@pytest.mark.parametrize("unwritten", ["raw_telemetry.parquet", "letters"])
def test_consumer_sees_each_reading_exactly_once_after_ingestion_crash(
    spark, tmp_path, unwritten
):
    def count_alerts():
        return jobs.stream_arbitrage_alerts(
            spark, str(tmp_path), tmp_path / "out"
        ).count()

    messages = make_messages([event(temperature_c=20), "broken"])
    data_dir = write_tables(tmp_path / "in", telemetry_messages=messages)
    store = TelemetryStore(
        spark, RAW_TELEMETRY.path(tmp_path), str(tmp_path / "letters")
    )
    messages_df = follow(
        spark, TELEMETRY_MESSAGES.path(data_dir), TELEMETRY_MESSAGES.schema
    )
    writer = build_ingest_writer(messages_df, store, str(tmp_path / "progress"))
    with inject_publish_failure(unwritten), pytest.raises(StreamingQueryException):
        run_available_now(writer)
    assert count_alerts() == (unwritten == "letters")
    run_available_now(writer)
    assert (store.readings().count(), store.dead_letters().count(), count_alerts()) == (
        1,
        1,
        1,
    )

    run_available_now(
        build_ingest_writer(messages_df, store, str(tmp_path / "another stream"))
    )
    assert (store.readings().count(), store.dead_letters().count()) == (2, 2)


def test_missing_source_table_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        jobs.stream_arbitrage_alerts(spark, str(tmp_path / "misspelt"))


def test_resuming_without_checkpoint_raises(spark, empty_dir, tmp_path):
    (tmp_path / "incidents").mkdir()
    with pytest.raises(ValueError, match="cannot be continued"):
        jobs.stream_high_risk_sessions(spark, empty_dir, tmp_path)


def test_first_batch_is_scanned_once_without_caching(spark, tmp_path):
    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    table = DistinctReadingsTable(spark, str(tmp_path))
    rows_read = spark.sparkContext.accumulator(0)
    readings_df = create_df(spark, RAW_TELEMETRY, [make_reading()] * 3).mapInArrow(
        count_rows, RAW_TELEMETRY.schema
    )
    with inject_failure(type(readings_df), "persist"):
        table.add(readings_df, 0)
    assert (rows_read.value, table.read().count()) == (3, 1)


def test_later_batches_reuse_row_count_from_time_range_scan(spark, tmp_path):
    rows = [
        make_reading(event_timestamp=time)
        for time in (
            timestamp_at_minute(0),
            timestamp_at_minute(0),
            timestamp_at_minute(1440),
            None,
        )
    ]
    table = DistinctReadingsTable(spark, str(tmp_path))
    readings_df = create_df(spark, RAW_TELEMETRY, rows)
    assert get_affected_time_ranges(readings_df, "event_timestamp").row_count == 4
    table.add(create_df(spark, RAW_TELEMETRY, rows[:1]), 0)
    with inject_failure(type(readings_df), "count"):
        table.add(readings_df, 1)
    assert table.read().count() == 3


@pytest.mark.parametrize("in_first_batch", [0, 3])
def test_deduplicates_readings_with_nulls_across_retries(
    spark, tmp_path, in_first_batch
):
    distinct_readings = [
        dict.fromkeys(make_reading()),
        make_reading(container_id=None),
        make_reading(event_timestamp=None),
        make_reading(container_id=""),
        make_reading(),
    ]
    table = DistinctReadingsTable(spark, str(tmp_path))
    for batch_id, rows in enumerate(
        [distinct_readings[:in_first_batch], [], distinct_readings]
    ):
        for _ in range(2):
            table.add(create_df(spark, RAW_TELEMETRY, rows * 2), batch_id)
    expected_df = create_df(spark, RAW_TELEMETRY, distinct_readings).drop("ingested_at")
    assert sorted(collect_records(table.read()), key=str) == sorted(
        collect_records(expected_df), key=str
    )


def test_late_reading_merges_incidents_across_days(spark, tmp_path):
    def process_batch(batch_id, minutes):
        rows = [
            make_reading(temperature_c=20.0, event_timestamp=timestamp_at_minute(m))
            for m in minutes
        ]
        incidents.add(create_df(spark, RAW_TELEMETRY, rows), batch_id)
        return sorted(
            (r.started_at, r.ended_at, r.readings) for r in incidents.read().collect()
        )

    incidents = IncidentsTable(spark, str(tmp_path / "incidents"))
    five_days = range(720, 7921, 60)
    assert process_batch(0, [600, *five_days]) == [
        (timestamp_at_minute(600), timestamp_at_minute(600), 1),
        (timestamp_at_minute(720), timestamp_at_minute(7920), 121),
    ]
    assert process_batch(1, [660]) == [
        (timestamp_at_minute(600), timestamp_at_minute(7920), 123)
    ]
    assert process_batch(2, [4000]) == [
        (timestamp_at_minute(600), timestamp_at_minute(7920), 124)
    ]

    one_day = range(20_000, 21_441, 60)
    assert process_batch(3, one_day)[1:] == [
        (timestamp_at_minute(20_000), timestamp_at_minute(21_440), 25)
    ]
    assert process_batch(4, [19_940])[1:] == [
        (timestamp_at_minute(19_940), timestamp_at_minute(21_440), 26)
    ]


def test_late_quote_joins_to_next_day_reading(spark, tmp_path):
    def process_batch(readings, updates):
        append_file(data_dir, RAW_TELEMETRY, readings)
        append_file(data_dir, PRICE_UPDATES, updates)
        joined_df = jobs.stream_high_risk_live_quotes(spark, data_dir, tmp_path / "out")
        return [row.quotes for row in joined_df.orderBy("event_timestamp").collect()]

    data_dir = str(tmp_path / "in")
    quote = (
        1,
        "Avocado",
        "Port",
        Decimal("4.00"),
        None,
        timestamp_at_minute(-30),
        None,
    )
    high_risk_readings = [
        make_reading(temperature_c=20.0, event_timestamp=timestamp_at_minute(m))
        for m in (10, 30, 31)
    ]
    assert process_batch(high_risk_readings[:1], []) == [0]
    assert process_batch([], [quote]) == [1]
    assert process_batch(high_risk_readings, [quote]) == [1, 1, 0]


def test_new_quote_rewrites_only_affected_readings(spark, tmp_path):
    high_risk_readings = [
        make_reading(
            temperature_c=20.0,
            destination=market,
            event_timestamp=timestamp_at_minute(m),
        )
        for market in ("Port", "Hall")
        for m in range(0, 1440, 30)
    ]
    quote = (
        1,
        "Avocado",
        "Port",
        Decimal("4.00"),
        None,
        timestamp_at_minute(610),
        None,
    )
    data_dir = append_file(tmp_path / "in", RAW_TELEMETRY, high_risk_readings)
    for updates in ([], [quote]):
        append_file(data_dir, PRICE_UPDATES, updates)
        joined_df = jobs.stream_high_risk_live_quotes(spark, data_dir, tmp_path)
    rewritten_rows = (
        spark.read.parquet(str(tmp_path / "live_quotes"))
        .filter("batch_id = 1")
        .collect()
    )
    assert sorted(row.event_timestamp for row in rewritten_rows) == [
        timestamp_at_minute(630),
        timestamp_at_minute(660),
    ]
    assert (joined_df.count(), joined_df.filter("quotes = 1").count()) == (
        len(high_risk_readings),
        2,
    )
