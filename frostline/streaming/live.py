"""End-to-end pipeline: ingest messages and stream the raw table into the summary and alerts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, struct, upper

from frostline.plans.alerts.arbitrage import alert_on_readings
from frostline.plans.models.summary import IncrementalSummary
from frostline.sources.feeds import (
    StreamRunner,
    build_append_writer,
    build_foreach_batch_writer,
    run_streams,
)
from frostline.sources.tables import TELEMETRY_MESSAGES
from frostline.sources.telemetry_store import TelemetryStore
from frostline.streaming.ingest import build_ingest_writer

_SUMMARY = "loaded_container_summary"
_ALERT_LOG = "loaded_arbitrage_alerts"


def with_alert_counts(summary: DataFrame, alerts: DataFrame) -> DataFrame:
    """Add the alert count and the first and last alert timestamps to each summary row.

    Alerts use uppercase container IDs, so IDs that differ only in case match the same alerts.
    """
    alert_stats = alerts.groupBy(struct("container_id", "commodity").alias("load")).agg(
        count("*").alias("alerts"),
        F.min("telemetry_at").alias("first_alert_at"),
        F.max("telemetry_at").alias("last_alert_at"),
    )
    join_key = struct(upper("container_id").alias("container_id"), "commodity")
    joined = summary.withColumn("load", join_key).join(alert_stats, "load", "left")
    return joined.drop("load").fillna(0, "alerts")


def stream_messages_to_alerts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    keep_running: bool = False,
) -> DataFrame:
    """Ingest gateway messages and incrementally update the summary and arbitrage alerts.

    The three streams have separate checkpoints, so each can fail and resume independently.
    """
    runner = StreamRunner(spark, "ingest", data_dir, out_dir)
    warehouse = runner.warehouse
    store = TelemetryStore.inside(runner.warehouse)
    summary = IncrementalSummary(spark, warehouse.path(_SUMMARY))
    alerts = alert_on_readings(store.follow_readings())
    run_streams(
        spark,
        build_ingest_writer(
            runner.follow(TELEMETRY_MESSAGES), store, runner.progress_path
        ),
        build_foreach_batch_writer(
            store.follow_readings(), summary.add, warehouse.progress_path(_SUMMARY)
        ),
        build_append_writer(
            alerts, warehouse.path(_ALERT_LOG), warehouse.progress_path(_ALERT_LOG)
        ),
        keep_running=keep_running,
    )
    alert_log = spark.read.schema(alerts.schema).parquet(warehouse.path(_ALERT_LOG))
    return with_alert_counts(summary.read(), alert_log)
