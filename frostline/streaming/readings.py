"""Streaming jobs that process each reading once and write append-only output."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from frostline.functions import risk
from frostline.functions.times import to_partition_date
from frostline.operators.sets import aggregate_new_keys
from frostline.plans.alerts.arbitrage import alert_on_readings
from frostline.plans.models.route import with_worst_case_status
from frostline.sources.feeds import StreamRunner, build_append_writer
from frostline.sources.incremental import AppendOnlyTable, get_affected_time_ranges
from frostline.sources.scratch import cached
from frostline.sources.tables import (
    RAW_TELEMETRY,
    READING_COLUMNS,
    READING_SCHEMA,
    ROUTE_DISTANCES,
)


def flag_at_risk(readings: DataFrame, routes: DataFrame) -> DataFrame:
    """Return readings whose cargo would spoil in transit, with the shortfall in hours."""
    return (
        with_worst_case_status(readings, routes)
        .filter(col("container_status") == risk.AT_RISK)
        .drop("vibration_g", "ingested_at", "container_status")
        .withColumn(
            "shortfall_hours", expr("travel_time_hours - time_to_spoilage_hours")
        )
    )


class DistinctReadingsTable:
    """Append-only table that deduplicates readings regardless of how late duplicates arrive.

    Duplicates share an event time, so only the batch's event-time ranges are scanned for matches.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._table = AppendOnlyTable(
            spark, path, f"{READING_SCHEMA}, event_date date", "event_date"
        )

    def add(self, readings: DataFrame, batch_id: int) -> None:
        """Append the distinct readings that did not appear in an earlier batch."""
        incoming = readings.select(*READING_COLUMNS)
        if batch_id == 0:
            # The first batch, often a large backlog, has no history to scan and needs no cache.
            self._append(batch_id, aggregate_new_keys(incoming, None, READING_COLUMNS))
            return
        with cached(incoming):
            time_ranges = get_affected_time_ranges(incoming, "event_timestamp")
            candidates = self._table.read(time_ranges.dates).filter(time_ranges.within)
            # Exclude rows written by an earlier attempt of this batch to keep retries idempotent.
            existing = candidates.filter(col("batch_id") < batch_id)
            new_readings = aggregate_new_keys(
                incoming, existing, READING_COLUMNS, offered_count=time_ranges.row_count
            )
            self._append(batch_id, new_readings)

    def _append(self, batch_id: int, new_readings: DataFrame) -> None:
        with_date = new_readings.withColumn(
            "event_date", to_partition_date("event_timestamp")
        )
        self._table.append(batch_id, with_date)

    def read(self) -> DataFrame:
        """Return all deduplicated readings written so far."""
        return self._table.read().select(*READING_COLUMNS)


def _run_append_stream(
    runner: StreamRunner, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Stream readings through a stateless `transform` in append mode and return the output table."""
    output = transform(runner.follow(RAW_TELEMETRY))
    runner.run(build_append_writer(output, runner.target_path, runner.progress_path))
    return runner.spark.read.schema(output.schema).parquet(runner.target_path)


def stream_arbitrage_alerts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    keep_running: bool = False,
) -> DataFrame:
    """Append an alert for each high-risk reading whose cargo would earn more in another market."""
    runner = StreamRunner(spark, "arbitrage_alert_log", data_dir, out_dir, keep_running)
    return _run_append_stream(runner, alert_on_readings)


def stream_at_risk_readings(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    keep_running: bool = False,
) -> DataFrame:
    """Append each incoming reading whose cargo would spoil before reaching its destination."""
    routes = ROUTE_DISTANCES.read(spark, data_dir)
    runner = StreamRunner(spark, "at_risk_readings", data_dir, out_dir, keep_running)
    return _run_append_stream(runner, lambda readings: flag_at_risk(readings, routes))


def stream_deduplicated_readings(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    keep_running: bool = False,
) -> DataFrame:
    """Write each reading exactly once, dropping duplicates from gateways and the loader."""
    runner = StreamRunner(spark, "distinct_readings", data_dir, out_dir, keep_running)
    table = DistinctReadingsTable(spark, runner.target_path)
    runner.run_batches(table.add, RAW_TELEMETRY)
    return table.read()
