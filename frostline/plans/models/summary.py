"""Dashboard summary per container and commodity, with full and incremental refresh."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, isnotnull, try_divide, when

from frostline.functions.times import timestamp_literal
from frostline.plans.models.loads import DEFAULT_REFRESH_FROM
from frostline.sources.feeds import StreamRunner
from frostline.sources.incremental import MergeOnReadTable
from frostline.sources.tables import RAW_TELEMETRY
from frostline.sources.warehouse import Warehouse, publish_view

SUMMARY_KEYS = ("container_id", "commodity")
SUMMARY_SCHEMA = (
    "container_id string, commodity string, last_telemetry_at timestamp_ntz, avg_temp_c double, "
    "avg_humidity_pct double"
)


def summarize_containers(readings: DataFrame) -> DataFrame:
    """Compute the latest event time and average temperature and humidity over all readings.

    Groups by container and commodity. Null keys form their own groups.
    """
    return readings.groupBy(*SUMMARY_KEYS).agg(
        F.max("event_timestamp").alias("last_telemetry_at"),
        avg("temperature_c").alias("avg_temp_c"),
        avg("humidity_pct").alias("avg_humidity_pct"),
    )


class IncrementalSummary:
    """A summary stored as sums and counts, so new batches merge without rescanning older readings."""

    _TOTALS = ("temp_sum", "temp_count", "humidity_sum", "humidity_count")
    _SCHEMA = (
        "container_id string, commodity string, last_telemetry_at timestamp_ntz, "
        "temp_sum double, temp_count bigint, humidity_sum double, humidity_count bigint, "
        "first_loaded_at timestamp_ntz, last_loaded_at timestamp_ntz"
    )

    def __init__(self, spark: SparkSession, path: str):
        self._table = MergeOnReadTable(spark, path, self._SCHEMA, self._combine)

    def add(self, readings: DataFrame, batch_id: int) -> None:
        """Upsert a batch, skipping it if `batch_id` has already been processed."""
        loaded_at = coalesce("ingested_at", timestamp_literal(datetime.max))
        changes = readings.select(
            *SUMMARY_KEYS,
            col("event_timestamp").alias("last_telemetry_at"),
            col("temperature_c").alias("temp_sum"),
            isnotnull("temperature_c").cast("long").alias("temp_count"),
            col("humidity_pct").alias("humidity_sum"),
            isnotnull("humidity_pct").cast("long").alias("humidity_count"),
            loaded_at.alias("first_loaded_at"),
            loaded_at.alias("last_loaded_at"),
        )
        self._table.add(batch_id, changes)

    def _combine(self, partial_aggregates: DataFrame) -> DataFrame:
        return partial_aggregates.groupBy(*SUMMARY_KEYS).agg(
            F.max("last_telemetry_at").alias("last_telemetry_at"),
            *[F.sum(name).alias(name) for name in self._TOTALS],
            F.min("first_loaded_at").alias("first_loaded_at"),
            F.max("last_loaded_at").alias("last_loaded_at"),
        )

    def read(self, changes_since: datetime | None = None) -> DataFrame:
        """Return the summary, with a `change_type` column if `changes_since` is given.

        `change_type` reflects the readings ingested at or after `changes_since`. Readings with a
        null `ingested_at` are treated as the most recently ingested.
        """
        columns = [
            *SUMMARY_KEYS,
            "last_telemetry_at",
            try_divide("temp_sum", "temp_count").alias("avg_temp_c"),
            try_divide("humidity_sum", "humidity_count").alias("avg_humidity_pct"),
        ]
        if changes_since is not None:
            cutoff = timestamp_literal(changes_since)
            columns.append(
                when(col("first_loaded_at") >= cutoff, "inserted")
                .when(col("last_loaded_at") >= cutoff, "updated")
                .otherwise("unchanged")
                .alias("change_type")
            )
        return self._table.read().select(*columns)


def container_summary(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rebuild, store and publish each container's latest event time and average conditions."""
    summary = summarize_containers(RAW_TELEMETRY.read(spark, data_dir))
    stored_df = Warehouse(spark, out_dir).replace("container_summary", summary)
    return publish_view("container_summary", stored_df)


def container_summary_refresh(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    refresh_from: datetime = DEFAULT_REFRESH_FROM,
) -> DataFrame:
    """Upsert new raw telemetry files into the stored summary and return it with `change_type`.

    `change_type` reflects the readings ingested at or after `refresh_from`. Each file is processed
    once per `out_dir`, so a rerun with no new files is a no-op.
    """
    runner = StreamRunner(spark, "refreshed_container_summary", data_dir, out_dir)
    summary = IncrementalSummary(spark, runner.target_path)
    runner.run_batches(summary.add, RAW_TELEMETRY)
    return summary.read(changes_since=refresh_from)
