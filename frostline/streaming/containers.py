"""Streaming jobs that maintain tables with one row per container."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from frostline.functions import risk
from frostline.functions.columns import all_not_null
from frostline.functions.times import HOUR, MINUTE, micros_between
from frostline.operators.ranking import desc_nulls_last, first_per_group
from frostline.plans.models import route
from frostline.plans.models.summary import IncrementalSummary
from frostline.sources.feeds import StreamRunner
from frostline.sources.incremental import MergeOnReadTable
from frostline.sources.tables import MARKET_PRICES, RAW_TELEMETRY, ROUTE_DISTANCES
from frostline.sources.warehouse import publish_view


class RecommendationsTable:
    """Stores the best reroute candidate for each container.

    Each batch is ranked against the stored candidates rather than the full history. Routes and
    prices are assumed to be static; rebuild the table if they change.
    """

    _SCHEMA = (
        "container_id string, commodity string, origin string, current_destination string, "
        "alternative_market string, temperature_c double, humidity_pct double, "
        "container_status string, distance_km double, travel_time_hours double, "
        "event_timestamp timestamp_ntz"
    )

    def __init__(self, path: str, routes: DataFrame, prices: DataFrame):
        self._table = MergeOnReadTable(
            routes.sparkSession, path, self._SCHEMA, route.select_best_candidates
        )
        self._routes = routes
        self._prices = prices

    def add(self, readings: DataFrame, batch_id: int) -> None:
        """Upsert the best candidate for each container in the batch."""
        pruned_readings = route.prune_redundant_readings(readings)
        self._table.add(
            batch_id, route.build_reroute_candidates(pruned_readings, self._routes)
        )

    def read(self) -> DataFrame:
        """Return the current recommendations."""
        return route.build_recommendations(self._table.read(), self._prices)


class LastSeenTable:
    """Tracks each container's latest ingestion and whether any reading in it exceeded high limits."""

    _SCHEMA = "container_id string, last_heard_at timestamp_ntz, last_was_high boolean"

    def __init__(self, spark: SparkSession, path: str):
        self._table = MergeOnReadTable(spark, path, self._SCHEMA, self._latest)

    def add(self, readings: DataFrame, batch_id: int) -> None:
        """Upsert the last-seen record for each container in the batch."""
        updates = readings.filter(all_not_null("container_id", "ingested_at")).select(
            "container_id",
            col("ingested_at").alias("last_heard_at"),
            risk.exceeds_high_limits().alias("last_was_high"),
        )
        self._table.add(batch_id, updates)

    @staticmethod
    def _latest(df: DataFrame) -> DataFrame:
        sort_order = desc_nulls_last("last_heard_at", "last_was_high")
        return first_per_group(df, ["container_id"], sort_order)

    def silent(self, threshold_micros: int = 2 * HOUR) -> DataFrame:
        """Return containers inactive beyond the threshold, as of the table's latest ingestion."""
        last_seen = self._table.read()
        inactive_micros = micros_between(
            "last_heard_at", last_seen.agg(F.max("last_heard_at")).scalar()
        )
        return last_seen.filter(inactive_micros > threshold_micros).select(
            "container_id",
            "last_heard_at",
            (inactive_micros / MINUTE).alias("silent_minutes"),
            "last_was_high",
        )


def stream_container_summary(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    keep_running: bool = False,
) -> DataFrame:
    """Incrementally update the dashboard's container summary, resuming after restarts."""
    runner = StreamRunner(
        spark, "live_container_summary", data_dir, out_dir, keep_running
    )
    summary = IncrementalSummary(spark, runner.target_path)
    runner.run_batches(summary.add, RAW_TELEMETRY)
    return publish_view("live_container_summary", summary.read())


def stream_reroute_recommendations(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    keep_running: bool = False,
) -> DataFrame:
    """Incrementally update reroute recommendations without rescoring historical readings."""
    routes = ROUTE_DISTANCES.read(spark, data_dir)
    prices = MARKET_PRICES.read(spark, data_dir)
    runner = StreamRunner(
        spark, "live_recommendations", data_dir, out_dir, keep_running
    )
    recommendations = RecommendationsTable(runner.target_path, routes, prices)
    runner.run_batches(recommendations.add, RAW_TELEMETRY)
    return publish_view("live_recommendations", recommendations.read())


def stream_silent_containers(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    keep_running: bool = False,
) -> DataFrame:
    """Track each container's last-seen time and return those that have stopped reporting."""
    runner = StreamRunner(spark, "last_heard", data_dir, out_dir, keep_running)
    last_seen = LastSeenTable(spark, runner.target_path)
    runner.run_batches(last_seen.add, RAW_TELEMETRY)
    return last_seen.silent()
