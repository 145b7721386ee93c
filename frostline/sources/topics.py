"""Message topics backed by Kafka or by newline-delimited text files.

In both backends, `send` publishes (`topic`, `value`) rows and `subscribe` returns a stream of
(`message_id`, `received_at`, `payload`). Kafka requires Spark's `spark-sql-kafka-0-10` package on
the classpath.
"""

from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, shiftleft, substring_index, unix_micros, xxhash64

from frostline.functions.times import from_micros
from frostline.sources import files
from frostline.sources.feeds import build_file_stream_reader
from frostline.sources.tables import create_literal_df
from frostline.sources.warehouse import Warehouse

# Topics for valid and rejected events.
TELEMETRY_TOPIC = "iot_telemetry"
DEAD_LETTER_TOPIC = "iot_telemetry_dlq"

KAFKA_PREFIX = "kafka://"
_OFFSET_BITS = 48


def messages_from_kafka(records: DataFrame) -> DataFrame:
    """Convert Kafka records to `message_id`, `received_at` and `payload` columns.

    The ID encodes the partition and offset, so it is stable across replays.
    """
    partition_bits = shiftleft(col("partition").cast("long"), _OFFSET_BITS)
    return records.select(
        *_message_columns(partition_bits + col("offset"), "timestamp")
    )


def _message_columns(message_id: Column, timestamp_column: str) -> list[Column]:
    return [
        message_id.alias("message_id"),
        from_micros(unix_micros(timestamp_column)).alias("received_at"),
        col("value").cast("string").alias("payload"),
    ]


class KafkaTopics:
    """Kafka-backed topics. Delivery is at least once, so retries may produce duplicates."""

    def __init__(self, spark: SparkSession, bootstrap_servers: str):
        self._spark = spark
        self._connection = {"kafka.bootstrap.servers": bootstrap_servers}

    def send(self, records: DataFrame, delivery_id: str | None = None) -> None:
        """Publish each value to its topic without a message key."""
        records.select("topic", "value").write.save(format="kafka", **self._connection)

    def subscribe(
        self, topic: str, checkpoint_path: str, from_start: bool = False
    ) -> DataFrame:
        """Read the topic as a stream.

        Without a checkpoint, start at the latest offsets, or the earliest if `from_start` is set.
        """
        options = {
            "subscribe": topic,
            "startingOffsets": "earliest" if from_start else "latest",
        }
        records = self._spark.readStream.load(
            format="kafka", **self._connection, **options
        )
        return messages_from_kafka(records)


class FileTopics:
    """File-backed topics, stored as UTF-8 text under `delivery=<id>/topic=<name>` directories."""

    def __init__(self, spark: SparkSession, root_dir: str):
        self._spark = spark
        self._folder = root_dir

    def send(self, records: DataFrame, delivery_id: str | None = None) -> None:
        """Append each value to its topic. Values must not contain line breaks.

        The write is atomic across topics and is skipped if `delivery_id` already exists.
        """
        writer = records.select("topic", "value").write.partitionBy("topic")
        delivery_partition = f"delivery={delivery_id or uuid4().hex}"
        files.write_once(self._spark, self._folder, delivery_partition, writer.text)

    def subscribe(
        self, topic: str, checkpoint_path: str, from_start: bool = False
    ) -> DataFrame:
        """Read the topic as a stream.

        Without a checkpoint, skip existing deliveries unless `from_start` is set. Files have no
        offsets, so the skipped deliveries are saved with the checkpoint, and each message ID is a
        hash of the file path and payload.
        """

        def write_skipped_deliveries(path: str) -> None:
            names = (
                []
                if from_start
                else files.list_matching_names(self._spark, delivery_glob)
            )
            create_literal_df(self._spark, zip(names), "delivery string").coalesce(
                1
            ).write.text(path)

        delivery_glob = f"{self._folder}/delivery=*"
        skip_list_path = files.write_once(
            self._spark, checkpoint_path, "passed_over", write_skipped_deliveries
        )
        skipped_deliveries = [
            name for (name,) in self._spark.read.text(skip_list_path).collect()
        ]
        file_path = col("_metadata.file_path")
        delivery_partition = substring_index(
            substring_index(file_path, "/", -3), "/", 1
        )
        return (
            build_file_stream_reader(self._spark)
            .text(f"{delivery_glob}/topic={topic}")
            # Filtering only on the path lets Spark prune these files without opening them.
            .filter(~delivery_partition.isin(skipped_deliveries))
            .select(
                *_message_columns(
                    xxhash64(file_path, "value"), "_metadata.file_modification_time"
                )
            )
        )


Topics = KafkaTopics | FileTopics


def open_topics(warehouse: Warehouse, address: str | None = None) -> Topics:
    """Open topics at `kafka://host:port` or in a directory (default: `<warehouse>/topics`)."""
    address = str(address or warehouse.path("topics"))
    if address.startswith(KAFKA_PREFIX):
        return KafkaTopics(warehouse.spark, address.removeprefix(KAFKA_PREFIX))
    return FileTopics(warehouse.spark, address)
