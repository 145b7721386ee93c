"""Sessionize high-risk readings into incidents, so each fault triggers a single notification."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, explode, lit, sequence, upper, when

from frostline.functions import health
from frostline.functions.columns import all_not_null
from frostline.functions.times import (
    DAY,
    HOUR,
    to_partition_date,
    floor_to,
    from_micros,
    micros_between,
    to_micros,
)
from frostline.sources.feeds import StreamRunner
from frostline.sources.incremental import CopyOnWriteTable, get_affected_partitions
from frostline.sources.scratch import cached
from frostline.sources.tables import RAW_TELEMETRY

_INCIDENT_COLUMNS = (
    "container_id",
    "started_at",
    "ended_at",
    "readings",
    "peak_temp_c",
)


class IncidentsTable:
    """Stores per-container sessions of high-risk readings with gaps of at most `max_gap_micros`.

    Incidents are partitioned by end date, except for the rare ones longer than a day, which go in
    the null partition. A reading can therefore only match incidents in a few known partitions.

    An extended incident may move to another partition. Dynamic overwrite skips partitions that
    receive no rows, so a tombstone marked `replaced` is written to the old partition and remains
    until its next rewrite.
    """

    _SCHEMA = (
        "container_id string, started_at timestamp_ntz, ended_at timestamp_ntz, readings bigint, "
        "peak_temp_c double, replaced boolean, end_date date"
    )

    def __init__(self, spark: SparkSession, path: str, max_gap_micros: int = HOUR):
        self._table = CopyOnWriteTable(spark, path, self._SCHEMA, "end_date")
        self._max_gap = max_gap_micros

    def add(self, readings: DataFrame, batch_id: int) -> None:
        """Create, extend and merge incidents from a batch, including arbitrarily late readings."""
        intervals = self._fragments(readings)
        if self._table.is_new():
            self._table.rewrite(
                batch_id,
                lambda: _with_storage_columns(self._unite(intervals), replaced=False),
            )
            return
        with cached(intervals):
            self._table.rewrite(batch_id, lambda: self._affected_folders(intervals))

    def read(self) -> DataFrame:
        """Return all incidents, including those that may still be extended."""
        return self._table.read().filter("NOT replaced").select(*_INCIDENT_COLUMNS)

    def _fragments(self, readings: DataFrame) -> DataFrame:
        """Pre-aggregate high-risk readings into one interval per container and time bucket.

        The bucket width is the maximum gap. This bounds a container's downstream row count by the
        time range, regardless of how many readings it sends.
        """
        time_bucket = floor_to(to_micros("event_timestamp"), self._max_gap).alias(
            "block"
        )
        return (
            readings.filter(all_not_null("container_id", "event_timestamp"))
            .filter(health.is_high_risk())
            .groupBy(upper("container_id").alias("container_id"), time_bucket)
            .agg(
                F.min("event_timestamp").alias("started_at"),
                F.max("event_timestamp").alias("ended_at"),
                count("*").alias("readings"),
                F.max("temperature_c").alias("peak_temp_c"),
            )
            .drop("block")
        )

    def _unite(self, intervals: DataFrame) -> DataFrame:
        """Merge each container's intervals that overlap or are at most the maximum gap apart."""
        window = Window.partitionBy("container_id").orderBy("started_at", "ended_at")
        max_previous_end = F.max("ended_at").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        is_within_gap = (
            to_micros("started_at") - to_micros(max_previous_end) <= self._max_gap
        )
        return (
            intervals.withColumn("starts", when(is_within_gap, 0).otherwise(1))
            .withColumn("incident", F.sum("starts").over(window))
            .groupBy("container_id", "incident")
            .agg(
                F.min("started_at").alias("started_at"),
                F.max("ended_at").alias("ended_at"),
                F.sum("readings").alias("readings"),
                F.max("peak_temp_c").alias("peak_temp_c"),
            )
            .drop("incident")
        )

    def _affected_folders(self, intervals: DataFrame) -> DataFrame:
        """Return merged incidents and tombstones for every partition the intervals could affect."""
        candidate_end_dates = sequence(
            to_partition_date(from_micros(to_micros("started_at") - self._max_gap)),
            to_partition_date(from_micros(to_micros("ended_at") + self._max_gap + DAY)),
        )
        partitions = [
            None,
            *get_affected_partitions(intervals, explode(candidate_end_dates)),
        ]
        existing = (
            self._table.read(partitions)
            .filter("NOT replaced")
            .select(*_INCIDENT_COLUMNS)
        )
        merged = self._unite(existing.unionByName(intervals))
        superseded = existing.join(
            merged, ["container_id", "started_at", "ended_at"], "anti"
        )
        return _with_storage_columns(merged, replaced=False).unionByName(
            _with_storage_columns(superseded, replaced=True)
        )


def _with_storage_columns(incidents: DataFrame, replaced: bool) -> DataFrame:
    end_date = when(
        micros_between("started_at", "ended_at") <= DAY, to_partition_date("ended_at")
    )
    return incidents.withColumns({"replaced": lit(replaced), "end_date": end_date})


def stream_high_risk_sessions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    keep_running: bool = False,
) -> DataFrame:
    """Incrementally update the table of high-risk incidents per container."""
    runner = StreamRunner(spark, "incidents", data_dir, out_dir, keep_running)
    incidents = IncidentsTable(spark, runner.target_path)
    runner.run_batches(incidents.add, RAW_TELEMETRY)
    return incidents.read()
