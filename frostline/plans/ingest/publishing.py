"""Publish messages to the telemetry and dead-letter topics, and monitor schema drift."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, isnull, lit, when

from frostline.functions import wire
from frostline.plans.ingest.messages import (
    MALFORMED,
    WIRE_KEYS,
    encode_readings,
    ensure_min_partitions,
    validate_messages,
    with_column_evaluated_once,
)
from frostline.sources import files
from frostline.sources.feeds import StreamRunner, get_batch_name
from frostline.sources.tables import RAW_TELEMETRY, TELEMETRY_MESSAGES
from frostline.sources.topics import DEAD_LETTER_TOPIC, TELEMETRY_TOPIC, open_topics
from frostline.sources.warehouse import Warehouse

_VALIDATION_RESULT_COLUMNS = (
    "message_id",
    "topic",
    "reason",
    "missing_fields",
    "error",
)
_VALIDATION_RESULT_SCHEMA = "message_id bigint, topic string, reason string, missing_fields string, error string"


def route_messages(validated: DataFrame) -> DataFrame:
    """Add the destination `topic` and single-line record `value` to each validated message."""
    is_valid = isnull("reason")
    dead_letter = wire.format_dead_letter(
        "payload", "error", col("reason") != MALFORMED
    )
    value = when(is_valid, wire.single_line("payload")).otherwise(dead_letter)
    topic = when(is_valid, TELEMETRY_TOPIC).otherwise(DEAD_LETTER_TOPIC)
    return validated.withColumns({"topic": topic, "value": value})


def profile_wire_format(messages: DataFrame) -> DataFrame:
    """Return the message count and first and last arrival time per top-level key and JSON type."""
    fields = wire.parse_object("payload", "map<string, variant>", "seal")
    return (
        with_column_evaluated_once(messages, "fields", fields)
        .select("received_at", explode("fields").alias("field_name", "value"))
        .groupBy(
            "field_name",
            wire.json_type(col("value")).alias("json_type"),
            col("field_name").isin(*WIRE_KEYS).alias("required"),
        )
        .agg(
            count("*").alias("messages"),
            F.min("received_at").alias("first_received_at"),
            F.max("received_at").alias("last_received_at"),
        )
    )


def validate_and_route_messages(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    topics: str | None = None,
    keep_running: bool = False,
) -> DataFrame:
    """Publish valid gateway messages to the telemetry topic; dead-letter the rest with an error.

    `topics` is `kafka://host:port` or a directory, by default `topics` under `out_dir`. Subsequent
    runs publish only new messages. Returns the validation results for all messages so far.
    """
    runner = StreamRunner(spark, "message_verdicts", data_dir, out_dir, keep_running)
    sink = open_topics(runner.warehouse, topics)

    def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
        routed = route_messages(validate_messages(ensure_min_partitions(batch_df)))
        writer = routed.select(*_VALIDATION_RESULT_COLUMNS, "value").write
        batch_path = files.write_once(
            spark, runner.target_path, f"batch={batch_id}", writer.parquet
        )
        records = spark.read.schema("topic string, value string").parquet(batch_path)
        sink.send(records, get_batch_name(batch_df, batch_id))

    runner.run_batches(publish_batch, TELEMETRY_MESSAGES)
    return files.read_or_empty(
        spark, runner.target_path, _VALIDATION_RESULT_SCHEMA
    ).select(*_VALIDATION_RESULT_COLUMNS)


def encode_telemetry_messages(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    topics: str | None = None,
) -> DataFrame:
    """Serialize stored readings as messages and replay them to the telemetry topic.

    See `validate_and_route_messages` for `topics`. Every run replays the full history. Only the
    topic is written, so evaluating the returned DataFrame re-encodes the same input files.
    """
    encoded = encode_readings(RAW_TELEMETRY.read(spark, data_dir))
    records = encoded.select(lit(TELEMETRY_TOPIC), "payload").toDF("topic", "value")
    open_topics(Warehouse(spark, out_dir), topics).send(records)
    return encoded


def message_schema_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the keys and JSON types in gateway messages to detect schema drift."""
    return profile_wire_format(
        ensure_min_partitions(TELEMETRY_MESSAGES.read(spark, data_dir))
    )
