"""Streaming market tables: sliding-window risk metrics and recent quotes for high-risk readings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    isnotnull,
    lit,
    sequence,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from frostline.functions import health, risk
from frostline.functions.columns import all_not_null
from frostline.functions.times import (
    HOUR,
    MINUTE,
    to_partition_date,
    floor_to,
    from_micros,
    to_micros,
)
from frostline.operators.measures import max_measure, min_measure, total
from frostline.operators.ranking import desc_nulls_last, first_per_group
from frostline.operators.timeline import Timeline, apply_per_timeline
from frostline.plans.prices.current import filter_valid_updates
from frostline.sources.feeds import StreamRunner, build_foreach_batch_writer
from frostline.sources.incremental import (
    AppendOnlyTable,
    CopyOnWriteTable,
    get_affected_time_ranges,
)
from frostline.sources.scratch import materialize, materialization_scope
from frostline.sources.tables import PRICE_UPDATES, RAW_TELEMETRY


class RiskWindowsTable:
    """Risk metrics per destination and sliding window, partitioned by window start date."""

    _SCHEMA = (
        "destination string, window_start timestamp_ntz, window_end timestamp_ntz, "
        "readings bigint, high_readings bigint, high_share double, max_temp_c double, "
        "window_date date"
    )

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        length: int = HOUR,
        slide: int = 15 * MINUTE,
    ):
        if length % slide:
            raise ValueError("the window length must be a multiple of the slide")
        self._table = CopyOnWriteTable(spark, path, self._SCHEMA, "window_date")
        self._length = length
        self._slide = slide

    def add(self, readings: DataFrame, batch_id: int) -> None:
        """Merge a micro-batch, pre-aggregating per slide interval before exploding into windows."""
        window_start = col("slide") - col("lead")
        windows = (
            readings.filter(all_not_null("destination", "event_timestamp"))
            .withColumn("slide", floor_to(to_micros("event_timestamp"), self._slide))
            .groupBy("destination", "slide")
            .agg(
                count("*").alias("readings"),
                count_if(risk.exceeds_high_limits()).alias("high_readings"),
                F.max("temperature_c").alias("max_temp_c"),
            )
            .withColumn("lead", explode(lit(list(range(0, self._length, self._slide)))))
            .withColumn("window_start", from_micros(window_start))
            .withColumn("window_end", from_micros(window_start + self._length))
        )
        self._table.merge(batch_id, windows, self._combine)

    @staticmethod
    def _combine(windows: DataFrame) -> DataFrame:
        return (
            windows.groupBy("destination", "window_start", "window_end")
            .agg(
                F.sum("readings").alias("readings"),
                F.sum("high_readings").alias("high_readings"),
                (F.sum("high_readings") / F.sum("readings")).alias("high_share"),
                F.max("max_temp_c").alias("max_temp_c"),
            )
            .withColumn("window_date", to_partition_date("window_start"))
        )

    def read(self) -> DataFrame:
        """Return all windows with at least one reading."""
        return self._table.read().drop("window_date")


class LiveQuotesTable:
    """Distinct high-risk readings joined to their destination's quotes in a lookback window.

    The quote log is partitioned by date. When either stream delivers rows, the affected hours of
    each market are recomputed from stored data, so neither stream waits for the other. Only new rows
    and rows whose quote count increased are appended; the version with the highest count is current.
    """

    _MARKET = ("commodity", "destination")
    _READING = ("container_id", *_MARKET, "event_timestamp")
    _SCHEMA = (
        "container_id string, commodity string, destination string, event_timestamp timestamp_ntz, "
        "quotes bigint, low_price decimal(10,2), high_price decimal(10,2), event_date date"
    )
    _QUOTE_SCHEMA = (
        "update_id bigint, commodity string, destination string, "
        "event_timestamp timestamp_ntz, price_per_kg decimal(10,2), quote_date date"
    )

    def __init__(
        self, spark: SparkSession, path: str, quote_log_path: str, lookback: int = HOUR
    ):
        self._table = AppendOnlyTable(spark, path, self._SCHEMA, "event_date")
        self._quote_log = AppendOnlyTable(
            spark, quote_log_path, self._QUOTE_SCHEMA, "quote_date"
        )
        self._lookback = lookback

    def writer(
        self, readings: DataFrame, updates: DataFrame, checkpoint_path: str
    ) -> DataStreamWriter:
        """Build a single writer over both streams so that they share a checkpoint."""
        high_risk = readings.filter(
            health.is_high_risk() & all_not_null(*self._READING)
        )
        quotes = (
            filter_valid_updates(updates)
            .filter("NOT withdrawn AND price_per_kg IS NOT NULL")
            .withColumnsRenamed(
                {"market": "destination", "effective_at": "event_timestamp"}
            )
            .select("update_id", *self._MARKET, "event_timestamp", "price_per_kg")
        )
        events = high_risk.select(*self._READING).unionByName(
            quotes, allowMissingColumns=True
        )
        return build_foreach_batch_writer(events, self._add, checkpoint_path)

    def _add(self, batch_df: DataFrame, batch_id: int) -> None:
        is_quote = isnotnull("update_id")
        partition_date = to_partition_date("event_timestamp")
        start = to_micros("event_timestamp")
        end = start + when(is_quote, self._lookback).otherwise(0)
        with materialization_scope(batch_df.sparkSession):
            batch_df = materialize(batch_df, "arrivals")
            affected_hours = materialize(
                self._hours(batch_df, start, end), "affected-hours"
            )
            quote_hours = self._hours(
                affected_hours, col("hour") - self._lookback, col("hour")
            )
            quotes = batch_df.filter(is_quote).drop("container_id")
            self._quote_log.append(
                batch_id, quotes.withColumn("quote_date", partition_date)
            )
            # Exclude rows written by an earlier attempt of this batch to keep retries idempotent.
            existing = self._during(self._table, affected_hours).filter(
                col("batch_id") < batch_id
            )
            readings = batch_df.filter(~is_quote).select(*self._READING)
            readings = readings.union(existing.select(*self._READING))
            enriched = self._pair(readings, self._during(self._quote_log, quote_hours))
            changed = enriched.join(existing, [*self._READING, "quotes"], "anti")
            self._table.append(
                batch_id, changed.withColumn("event_date", partition_date)
            )

    def _hours(self, df: DataFrame, start: Column, end: Column) -> DataFrame:
        """Return the distinct (market, `hour`) buckets that overlap any row's time range."""
        hours = sequence(floor_to(start, HOUR), floor_to(end, HOUR), lit(HOUR))
        return df.select(*self._MARKET, explode(hours).alias("hour")).distinct()

    def _during(self, table: AppendOnlyTable, market_hours: DataFrame) -> DataFrame:
        """Read the table's rows that fall in the given (market, `hour`) buckets."""
        hour_bounds = array(from_micros("hour"), from_micros(col("hour") + HOUR - 1))
        timestamps = market_hours.select(explode(hour_bounds).alias("event_timestamp"))
        time_ranges = get_affected_time_ranges(timestamps, "event_timestamp")
        df = table.read(time_ranges.dates).filter(time_ranges.within)
        with_hour = df.withColumn("hour", floor_to(to_micros("event_timestamp"), HOUR))
        return with_hour.join(market_hours, [*self._MARKET, "hour"], "semi")

    def _pair(self, readings: DataFrame, quotes: DataFrame) -> DataFrame:
        """Return each distinct reading with its lookback window's quote count and price range."""
        measures = {
            "quotes": total("one"),
            "low_price": min_measure("price_per_kg"),
            "high_price": max_measure("price_per_kg"),
        }

        def aggregate_quotes(df: DataFrame, timeline: Timeline) -> DataFrame:
            # Add one microsecond to make the start of the lookback window inclusive.
            aggregated = timeline.despite_crowds(
                timeline.trailing,
                timeline.distinct(df),
                measures,
                width=self._lookback + 1,
            )
            return aggregated.filter("update_id IS NULL").select(
                *self._READING, *measures
            )

        quote_events = quotes.select(
            "update_id",
            *self._MARKET,
            "event_timestamp",
            "price_per_kg",
            lit(1).alias("one")
        )
        events = readings.unionByName(quote_events, allowMissingColumns=True)
        with_micros = materialize(
            events.withColumn("at", to_micros("event_timestamp")), "events"
        )
        return apply_per_timeline(with_micros, self._MARKET, aggregate_quotes).fillna(
            0, "quotes"
        )

    def read(self) -> DataFrame:
        """Return every high-risk reading with its current quote count and price range."""
        versions = self._table.read().drop("event_date", "batch_id")
        return first_per_group(versions, self._READING, desc_nulls_last("quotes"))


def stream_market_risk_windows(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    keep_running: bool = False,
) -> DataFrame:
    """Maintain each market's reading count and high-risk share over one-hour sliding windows."""
    runner = StreamRunner(spark, "market_risk_windows", data_dir, out_dir, keep_running)
    table = RiskWindowsTable(spark, runner.target_path)
    runner.run_batches(table.add, RAW_TELEMETRY)
    return table.read()


def stream_high_risk_live_quotes(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    keep_running: bool = False,
) -> DataFrame:
    """Join each high-risk reading to its destination's quotes from the preceding hour."""
    runner = StreamRunner(spark, "live_quotes", data_dir, out_dir, keep_running)
    table = LiveQuotesTable(
        spark, runner.target_path, runner.warehouse.path("quote_log")
    )
    readings = runner.follow(RAW_TELEMETRY)
    updates = runner.follow(PRICE_UPDATES)
    runner.run(table.writer(readings, updates, runner.progress_path))
    return table.read()
