"""Incremental hourly rollup for the dashboard's charts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, try_divide

from frostline.functions.columns import all_not_null
from frostline.functions.times import to_partition_date, start_of_hour
from frostline.sources.feeds import StreamRunner
from frostline.sources.incremental import CopyOnWriteTable
from frostline.sources.tables import RAW_TELEMETRY


class HourlyConditions:
    """Sum, count, min and max aggregates per container and hour, partitioned by event date."""

    _TOTALS = ("readings", "temp_sum", "temp_count", "humidity_sum", "humidity_count")
    _SCHEMA = (
        "container_id string, hour_start timestamp_ntz, readings bigint, temp_sum double, "
        "temp_count bigint, humidity_sum double, humidity_count bigint, min_temp_c double, "
        "max_temp_c double, max_vibration_g double, event_date date"
    )

    def __init__(self, spark: SparkSession, path: str):
        self._table = CopyOnWriteTable(spark, path, self._SCHEMA, "event_date")

    def add(self, readings: DataFrame, batch_id: int | str) -> None:
        """Merge a batch into the affected date partitions, unless it was already applied."""
        updates = readings.filter(
            all_not_null("container_id", "event_timestamp")
        ).select(
            "container_id",
            start_of_hour("event_timestamp").alias("hour_start"),
            lit(1).alias("readings"),
            col("temperature_c").alias("temp_sum"),
            isnotnull("temperature_c").cast("long").alias("temp_count"),
            col("humidity_pct").alias("humidity_sum"),
            isnotnull("humidity_pct").cast("long").alias("humidity_count"),
            col("temperature_c").alias("min_temp_c"),
            col("temperature_c").alias("max_temp_c"),
            col("vibration_g").alias("max_vibration_g"),
        )
        self._table.merge(batch_id, updates, self._combine)

    def _combine(self, df: DataFrame) -> DataFrame:
        return (
            df.groupBy("container_id", "hour_start")
            .agg(
                *[F.sum(name).alias(name) for name in self._TOTALS],
                F.min("min_temp_c").alias("min_temp_c"),
                F.max("max_temp_c").alias("max_temp_c"),
                F.max("max_vibration_g").alias("max_vibration_g"),
            )
            .withColumn("event_date", to_partition_date("hour_start"))
        )

    def read(self) -> DataFrame:
        """Return the rollup with averages computed from the stored sums and counts."""
        return self._table.read().select(
            "container_id",
            "hour_start",
            "readings",
            "min_temp_c",
            try_divide("temp_sum", "temp_count").alias("avg_temp_c"),
            "max_temp_c",
            try_divide("humidity_sum", "humidity_count").alias("avg_humidity_pct"),
            "max_vibration_g",
        )


def hourly_container_conditions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge new raw telemetry files into the hourly rollup, updating past dates with late data.

    Each file is processed once per `out_dir`, so a rerun without new files is a no-op.
    """
    runner = StreamRunner(spark, "hourly_conditions", data_dir, out_dir)
    rollup = HourlyConditions(spark, runner.target_path)
    runner.run_batches(rollup.add, RAW_TELEMETRY)
    return rollup.read()
