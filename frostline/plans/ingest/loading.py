"""Load messages into the raw table, incrementally or by backfilling missing readings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from frostline.operators.sets import aggregate_new_keys
from frostline.plans.ingest.messages import decode_messages, ensure_min_partitions
from frostline.sources.feeds import StreamRunner, get_batch_name
from frostline.sources.incremental import get_affected_time_ranges
from frostline.sources.scratch import materialize
from frostline.sources.tables import RAW_TELEMETRY, READING_COLUMNS, TELEMETRY_MESSAGES
from frostline.sources.telemetry_store import TelemetryStore
from frostline.sources.warehouse import Warehouse


def copy_new_readings(
    data_dir: str, store: TelemetryStore, warehouse: Warehouse
) -> None:
    """Incrementally import new raw table files from `data_dir` into the store."""

    def import_batch(batch_df: DataFrame, batch_id: int) -> None:
        store.import_history(batch_df, f"history-{get_batch_name(batch_df, batch_id)}")

    StreamRunner(warehouse.spark, "history", data_dir, warehouse.root).run_batches(
        import_batch, RAW_TELEMETRY
    )


def _message_id_range_filter(messages: DataFrame) -> Column:
    """Build a `message_id` range predicate so scans can skip files using min/max statistics."""
    [(min_id, max_id)] = messages.agg(
        F.min("message_id"), F.max("message_id")
    ).collect()
    return col("message_id").between(min_id, max_id)


def get_processed_ids(store: TelemetryStore, messages: DataFrame) -> DataFrame:
    """Return loaded and dead-lettered IDs, scanning only the ID range of `messages`."""
    loaded = store.loaded_messages()
    dead_letters = store.dead_letters()
    processed_ids = loaded.select("message_id").union(dead_letters.select("message_id"))
    return processed_ids.filter(_message_id_range_filter(messages))


def _filter_unprocessed(store: TelemetryStore, messages: DataFrame) -> DataFrame:
    """Return unprocessed messages, comparing only IDs to avoid reading old payloads."""
    processed_ids = get_processed_ids(store, messages)
    unprocessed_ids = messages.select("message_id").join(
        processed_ids, "message_id", "anti"
    )
    new_ids = materialize(unprocessed_ids, "ids")
    return messages.filter(_message_id_range_filter(new_ids)).join(
        new_ids, "message_id", "semi"
    )


def load_new_messages(store: TelemetryStore, messages: DataFrame) -> None:
    """Load messages not yet in the raw or dead-letter table, without revalidating temperatures.

    Progress is derived from the tables themselves, so the next run completes a partially failed
    load and IDs may arrive out of order.
    """
    if store.has_loads():
        messages = _filter_unprocessed(store, messages)
    store.append_messages(
        decode_messages(ensure_min_partitions(messages), check_temperature=False)
    )


def deduplicate_decoded_readings(decoded: DataFrame) -> DataFrame:
    """Deduplicate readings, keeping the lowest `message_id` and the row count as `copies`."""
    return (
        decoded.groupBy(*READING_COLUMNS)
        .agg(F.min("message_id").alias("message_id"), count("*").alias("copies"))
        .select("message_id", *READING_COLUMNS, "copies")
    )


def find_missing_readings(
    candidates: DataFrame, store: TelemetryStore, loads: str = "*"
) -> DataFrame:
    """Return the candidate readings that are missing from the store's `loads`.

    `candidates` is the output of `deduplicate_decoded_readings`. It is evaluated first to restrict
    the store scan to the affected dates and time ranges.
    """
    affected_ranges = get_affected_time_ranges(candidates, "event_timestamp")
    existing = store.readings(affected_ranges.dates, loads).filter(
        affected_ranges.within
    )
    agg_exprs = [F.max(name).alias(name) for name in ("message_id", "copies")]
    return aggregate_new_keys(candidates, existing, READING_COLUMNS, *agg_exprs).select(
        *candidates.columns
    )


def backfill(store: TelemetryStore, messages: DataFrame) -> DataFrame:
    """Insert and return the valid readings in `messages` that are missing from the raw table."""
    valid = decode_messages(messages).filter("reason IS NULL")
    candidates = materialize(deduplicate_decoded_readings(valid), "offered-readings")
    missing = materialize(find_missing_readings(candidates, store), "missing-readings")
    store.append_readings(missing)
    return missing


def load_raw_telemetry(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append new topic messages to the raw table and dead-letter those that violate its schema.

    Returns all readings loaded from messages so far.
    """
    store = TelemetryStore.inside(Warehouse(spark, out_dir))
    load_new_messages(store, TELEMETRY_MESSAGES.read(spark, data_dir))
    return store.loaded_messages()


def backfill_missing_readings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Reread the topic after an outage and backfill missing rows into a copy of the raw table."""
    warehouse = Warehouse(spark, out_dir)
    store = TelemetryStore.inside(warehouse)
    copy_new_readings(data_dir, store, warehouse)
    return backfill(
        store, ensure_min_partitions(TELEMETRY_MESSAGES.read(spark, data_dir))
    )
