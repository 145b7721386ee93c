"""Triage the dead-letter topic and replay recoverable readings."""

from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    isnotnull,
    isnull,
    lit,
    nullif,
    struct,
    when,
)

from frostline.functions import wire
from frostline.functions.columns import concat_matching_names
from frostline.plans.ingest import messages
from frostline.plans.ingest.loading import (
    deduplicate_decoded_readings,
    find_missing_readings,
)
from frostline.sources.feeds import build_append_writer, run_available_now
from frostline.sources.scratch import materialize
from frostline.sources.tables import DEAD_LETTER_MESSAGES, READING_COLUMNS
from frostline.sources.telemetry_store import TelemetryStore
from frostline.sources.warehouse import Warehouse

_ENVELOPE_TYPE = f"struct<corrupted_event: {messages.EVENT_TYPE}, error: variant>"


def parse_dead_letters(dead_letters: DataFrame) -> DataFrame:
    """Add each dead letter's `event` (null if the payload cannot be parsed) and its `cause`.

    The cause is the `reason` column written by ingestion, if present. Otherwise it is derived
    from the error text.
    """
    envelope = wire.parse_object("payload", _ENVELOPE_TYPE, "error")
    event = col("envelope.corrupted_event")
    error = wire.text_value(col("envelope.error"))
    inferred_cause = when(event.isNull(), "unreadable")
    for reason in (messages.MISSING_FIELDS, messages.OUT_OF_BOUNDS):
        inferred_cause = inferred_cause.when(
            error.startswith(messages.ERROR_TEXTS[reason]), reason
        )
    cause = (
        col("reason")
        if "reason" in dead_letters.columns
        else inferred_cause.otherwise("other")
    )
    parsed = messages.with_column_evaluated_once(dead_letters, "envelope", envelope)
    return parsed.select(
        *dead_letters.columns, event.alias("event"), cause.alias("cause")
    )


def _triage_columns() -> list[Column]:
    """Return columns for a parsed dead letter's sender and the wire keys missing from its event."""
    missing_key_checks = messages.absent_keys().items()
    missing_key_flags = struct(
        *[
            (isnotnull("event") & is_missing).alias(key)
            for key, is_missing in missing_key_checks
        ]
    )
    return [
        wire.text_value(col("event.container_id")).alias("sender"),
        missing_key_flags.alias("lacks"),
    ]


def _aggregate_by_sender_and_cause(triaged: DataFrame) -> DataFrame:
    missing_key_aggs = {
        key: bool_or(f"lacks.{key}") for key in sorted(messages.WIRE_KEYS)
    }
    return triaged.groupBy(col("sender").alias("container_id"), "cause").agg(
        count("*").alias("messages"),
        F.min("received_at").alias("first_received_at"),
        F.max("received_at").alias("last_received_at"),
        concat_matching_names(missing_key_aggs).alias("absent_keys"),
    )


def triage_dead_letters(dead_letters: DataFrame) -> DataFrame:
    """Count dead letters per container and cause, listing the wire keys missing from any event."""
    return _aggregate_by_sender_and_cause(
        parse_dead_letters(dead_letters).select(
            "received_at", "cause", *_triage_columns()
        )
    )


def recover_readings(dead_letters: DataFrame) -> DataFrame:
    """Add the triage columns, the reading columns and a `recovered` flag.

    An event is recovered if it is valid or its only defect is a temperature encoded as a string.
    """
    has_all_keys = concat_matching_names(messages.absent_keys()) == ""
    is_in_bounds = messages.temperature_in_bounds(col("temperature_c"))
    is_recovered = has_all_keys & is_in_bounds & (col("misfits") == "")
    return messages.with_reading_columns(parse_dead_letters(dead_letters)).select(
        *dead_letters.columns,
        "cause",
        *_triage_columns(),
        *READING_COLUMNS,
        is_recovered.alias("recovered"),
    )


def reprocess_dead_letters(store: TelemetryStore, warehouse: Warehouse) -> DataFrame:
    """Triage the store's dead letters, replay the recoverable ones and return each one's status.

    Dead letters are triaged incrementally, once each. A reading is replayed once, from the first
    dead letter that contains it, regardless of what regular ingestion has loaded.
    """
    table_name = "examined_dead_letters"
    triaged_stream = recover_readings(store.follow_dead_letters())
    run_available_now(
        build_append_writer(
            triaged_stream,
            warehouse.path(table_name),
            warehouse.progress_path(table_name),
        )
    )
    triaged = store.spark.read.schema(triaged_stream.schema).parquet(
        warehouse.path(table_name)
    )
    warehouse.replace("dead_letter_triage", _aggregate_by_sender_and_cause(triaged))

    recovered = deduplicate_decoded_readings(triaged.filter("recovered"))
    pending_replay = find_missing_readings(recovered, store, loads="replay-*")
    store.append_readings(pending_replay.drop("message_id"), f"replay-{uuid4().hex}")
    unrecovered = triaged.filter("NOT recovered").select(*store.dead_letters().columns)
    warehouse.replace("unrecovered_dead_letters", unrecovered)

    status = when(~col("recovered"), "kept").when(isnull("copies"), "duplicate")
    missing_keys = concat_matching_names(
        {key: col(f"lacks.{key}") for key in sorted(messages.WIRE_KEYS)}
    )
    return triaged.join(
        recovered.select("message_id", "copies"), "message_id", "left"
    ).select(
        "message_id",
        "cause",
        col("sender").alias("container_id"),
        nullif(missing_keys, lit("")).alias("absent_keys"),
        status.otherwise("replayed").alias("status"),
        when(col("recovered"), col("temperature_c")).alias("temperature_c"),
        when(col("recovered"), col("event_timestamp")).alias("event_timestamp"),
    )


def dead_letter_triage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the dead-letter topic by container and cause, including missing keys."""
    return triage_dead_letters(
        messages.ensure_min_partitions(DEAD_LETTER_MESSAGES.read(spark, data_dir))
    )


def dead_letter_replay(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the readings recovered from dead letters and save the unrecoverable messages.

    Returns every recovered reading. Readings already in the raw table are not appended again.
    """
    warehouse = Warehouse(spark, out_dir)
    store = TelemetryStore.inside(warehouse)
    dead_letters = messages.ensure_min_partitions(
        DEAD_LETTER_MESSAGES.read(spark, data_dir)
    )
    triaged = materialize(recover_readings(dead_letters), "examined-letters")
    recovered = deduplicate_decoded_readings(triaged.filter("recovered"))
    # The two topics assign message IDs independently, so dead-letter IDs must not count as loaded.
    store.append_readings(find_missing_readings(recovered, store).drop("message_id"))
    unrecovered = triaged.filter("NOT recovered").select(*dead_letters.columns)
    warehouse.replace("unrecovered_dead_letters", unrecovered)
    return recovered
