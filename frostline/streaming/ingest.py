"""Streaming ingestion of gateway messages and reject rate monitoring."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit
from pyspark.sql.streaming import DataStreamWriter

from frostline.functions.times import start_of_hour
from frostline.plans.ingest.dead_letters import reprocess_dead_letters
from frostline.plans.ingest.loading import copy_new_readings
from frostline.plans.ingest.messages import (
    VALIDATION_REASONS,
    decode_messages,
    ensure_min_partitions,
    validate_messages,
)
from frostline.plans.models.route import publish_route_models
from frostline.sources import files
from frostline.sources.feeds import (
    StreamRunner,
    get_batch_name,
    build_foreach_batch_writer,
    run_streams,
)
from frostline.sources.tables import MARKET_PRICES, ROUTE_DISTANCES, TELEMETRY_MESSAGES
from frostline.sources.telemetry_store import TelemetryStore
from frostline.sources.topics import TELEMETRY_TOPIC, Topics, open_topics
from frostline.sources.warehouse import Warehouse, build_overwrite_writer

REJECT_RATE_SCHEMA = (
    "hour_start timestamp_ntz, messages bigint, malformed bigint, missing_fields bigint, "
    "out_of_bounds bigint, reject_share double"
)


def build_ingest_writer(
    messages: DataFrame,
    store: TelemetryStore,
    checkpoint_path: str,
    check_temperature: bool = True,
) -> DataStreamWriter:
    """Build a writer that appends valid messages to the raw table and dead-letters the rest.

    Load IDs are derived from the stream and batch. A retried batch therefore writes only its
    missing output, and a stream with a new checkpoint never collides with an older stream's loads.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        decoded_messages = decode_messages(
            ensure_min_partitions(batch_df), check_temperature
        )
        store.append_messages(decoded_messages, get_batch_name(batch_df, batch_id))

    return build_foreach_batch_writer(messages, write_batch, checkpoint_path)


def topic_loader(
    topics: Topics,
    store: TelemetryStore,
    checkpoint_path: str,
    from_start: bool = False,
) -> DataStreamWriter:
    """Build an ingest writer for the telemetry topic.

    Temperature validation is skipped because the producers have already applied it.
    """
    messages = topics.subscribe(TELEMETRY_TOPIC, checkpoint_path, from_start)
    return build_ingest_writer(
        messages, store, checkpoint_path, check_temperature=False
    )


def get_message_outcomes(store: TelemetryStore) -> DataFrame:
    """Return each message's outcome: the loaded reading, or the reject reason and raw payload."""
    loaded = store.loaded_messages().drop("ingested_at")
    readings = loaded.select(
        "message_id", lit("loaded").alias("outcome"), *loaded.columns[1:]
    )
    rejects = store.dead_letters().selectExpr(
        "message_id", "reason AS outcome", "corrupted_event"
    )
    return readings.unionByName(rejects, allowMissingColumns=True)


def compute_hourly_reject_rate(messages: DataFrame) -> DataFrame:
    """Compute the message count, reject counts by reason and reject rate per hour received."""
    return (
        validate_messages(messages)
        .groupBy(start_of_hour("received_at").alias("hour_start"))
        .agg(
            count("*").alias("messages"),
            *[
                count_if(col("reason") == reason).alias(reason)
                for reason in VALIDATION_REASONS
            ],
            (count("reason") / count("*")).alias("reject_share"),
        )
    )


def build_reject_rate_writer(
    messages: DataFrame, path: str, checkpoint_path: str
) -> DataStreamWriter:
    """Build a complete-mode writer that stores the output of `compute_hourly_reject_rate`.

    At 24 rows per day, the full aggregate fits in Spark's state store.
    """

    def overwrite_table(batch_df: DataFrame, _batch_id: int) -> None:
        build_overwrite_writer(batch_df).parquet(path)

    return build_foreach_batch_writer(
        compute_hourly_reject_rate(messages), overwrite_table, checkpoint_path
    ).outputMode("complete")


def _ingest(
    runner: StreamRunner, store: TelemetryStore, topics: str | None = None
) -> None:
    if topics is None:
        messages = runner.follow(TELEMETRY_MESSAGES)
    else:
        source = open_topics(runner.warehouse, topics)
        messages = source.subscribe(TELEMETRY_TOPIC, runner.progress_path)
    runner.run(build_ingest_writer(messages, store, runner.progress_path))


def stream_ingest_with_restart(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    keep_running: bool = False,
    topics: str | None = None,
) -> DataFrame:
    """Ingest messages into the raw and dead-letter tables, resuming after restarts.

    Messages are read from `data_dir` by default. If `topics` is `kafka://host:port` or a directory,
    they are read from its telemetry topic, where gateways publish without upstream validation.
    """
    runner = StreamRunner(spark, "ingest", data_dir, out_dir, keep_running)
    store = TelemetryStore.inside(runner.warehouse)
    _ingest(runner, store, topics)
    return get_message_outcomes(store)


def load_telemetry_topic(
    spark: SparkSession,
    topics: str,
    out_dir: str | None = None,
    keep_running: bool = False,
    from_start: bool = False,
) -> DataFrame:
    """Consume the telemetry topic and load its messages into the raw table.

    `topics` is `kafka://host:port` or a directory. The first run starts at the end of the topic
    unless `from_start` is set; later runs resume from the checkpoint. Messages that cannot be
    loaded go to the dead-letter table.
    """
    warehouse = Warehouse(spark, out_dir)
    store = TelemetryStore.inside(warehouse)
    checkpoint_path = warehouse.progress_path("topic_loader")
    writer = topic_loader(
        open_topics(warehouse, topics), store, checkpoint_path, from_start
    )
    run_streams(spark, writer, keep_running=keep_running)
    return store.readings()


def ingest_and_recover_dead_letters(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest messages, triage the rejects, load the recoverable ones and report each outcome."""
    runner = StreamRunner(spark, "ingest", data_dir, out_dir)
    store = TelemetryStore.inside(runner.warehouse)
    _ingest(runner, store)
    return reprocess_dead_letters(store, runner.warehouse)


def messages_to_recommendations(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the full pipeline: load historical readings, ingest messages and publish route models."""
    routes = ROUTE_DISTANCES.read(spark, data_dir)
    prices = MARKET_PRICES.read(spark, data_dir)
    runner = StreamRunner(spark, "ingest", data_dir, out_dir)
    store = TelemetryStore.inside(runner.warehouse)
    copy_new_readings(data_dir, store, runner.warehouse)
    _ingest(runner, store)
    return publish_route_models(
        store.readings(), routes, prices
    ).reroute_recommendations


def stream_reject_rate(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    keep_running: bool = False,
) -> DataFrame:
    """Monitor the hourly message reject rate to detect bad firmware releases early."""
    runner = StreamRunner(spark, "reject_rate", data_dir, out_dir, keep_running)
    messages = runner.follow(TELEMETRY_MESSAGES)
    runner.run(
        build_reject_rate_writer(messages, runner.target_path, runner.progress_path)
    )
    return files.read_or_empty(spark, runner.target_path, REJECT_RATE_SCHEMA)
