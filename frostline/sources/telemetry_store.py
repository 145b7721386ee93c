"""Storage for the raw telemetry and dead-letter tables."""

import hashlib
from collections.abc import Collection
from datetime import date, datetime
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, when

from frostline.functions import wire
from frostline.functions.columns import all_not_null
from frostline.functions.times import to_partition_date, timestamp_literal, utc_now
from frostline.sources import files
from frostline.sources.catalog import Namespace
from frostline.sources.feeds import follow
from frostline.sources.incremental import build_partition_glob
from frostline.sources.tables import MESSAGE_SCHEMA, RAW_TELEMETRY, READING_COLUMNS
from frostline.sources.warehouse import Warehouse

DEAD_LETTER_SCHEMA = (
    f"{MESSAGE_SCHEMA}, reason string, corrupted_event string, error string"
)
_TRACED_SCHEMA = f"message_id bigint, {RAW_TELEMETRY.schema}"


class TelemetryStore:
    """Two append-only catalog tables, `raw_telemetry` and `dead_letters`, created if missing.

    Both tables are partitioned by load ID, and the raw table also by event date. Each load is
    staged, committed by a rename and immutable afterwards, so batch and streaming readers see it
    atomically and exactly once. Both tables must be on the same file system, which must support
    atomic renames.

    The raw table's schema has the nine columns that the models read; its files also store each
    reading's source `message_id`. A dead letter's `payload` uses the dead-letter topic's format,
    so either table can serve as an input table.
    """

    def __init__(
        self,
        spark: SparkSession,
        raw_path: str,
        dead_letter_path: str,
        namespace: str | None = None,
    ):
        self.spark = spark
        self.raw_path = raw_path
        self.dead_letter_path = dead_letter_path
        namespace = (
            namespace
            or f"cold_chain_{hashlib.sha256(raw_path.encode()).hexdigest()[:12]}"
        )
        self.namespace = Namespace(spark, namespace, f"{raw_path}/_namespace")
        self.raw_table = self.namespace.add_table(
            "raw_telemetry", raw_path, RAW_TELEMETRY.schema
        )
        self.dead_letter_table = self.namespace.add_table(
            "dead_letters", dead_letter_path, DEAD_LETTER_SCHEMA
        )

    @classmethod
    def inside(
        cls, warehouse: Warehouse, namespace: str | None = None
    ) -> "TelemetryStore":
        """Create a store with both tables under the warehouse root."""
        paths = warehouse.path("raw_telemetry"), warehouse.path("dead_letters")
        return cls(warehouse.spark, *paths, namespace)

    def readings(
        self, dates: Collection[date | None] | None = None, load_id_glob: str = "*"
    ) -> DataFrame:
        """Read the raw table, optionally filtered by partition dates and a load ID glob."""
        if dates is None and load_id_glob == "*":
            return self._read(self.raw_path, RAW_TELEMETRY.schema)
        partition_glob = (
            "*=*" if dates is None else build_partition_glob("event_date", dates)
        )
        return self._read(
            f"{self.raw_path}/load_id={load_id_glob}/{partition_glob}",
            RAW_TELEMETRY.schema,
        )

    def dead_letters(self) -> DataFrame:
        """Read the rejected messages and their rejection reasons."""
        return self._read(self.dead_letter_path, DEAD_LETTER_SCHEMA)

    def loaded_messages(self) -> DataFrame:
        """Return the readings ingested from the telemetry topic, with their `message_id`."""
        return self._read(self.raw_path, _TRACED_SCHEMA).filter(
            all_not_null("message_id")
        )

    def _read(self, path_glob: str, schema: str) -> DataFrame:
        return files.read_or_empty(
            self.spark, path_glob, schema, recursiveFileLookup="true"
        )

    def follow_readings(self) -> DataFrame:
        """Read the raw table as a stream."""
        return follow(self.spark, self.raw_path, RAW_TELEMETRY.schema)

    def follow_dead_letters(self) -> DataFrame:
        """Read the dead-letter table as a stream."""
        return follow(self.spark, self.dead_letter_path, DEAD_LETTER_SCHEMA)

    def has_loads(self) -> bool:
        """Return whether the raw table has any committed loads."""
        return files.count_matches(self.spark, f"{self.raw_path}/load_id=*") > 0

    def import_history(self, readings: DataFrame, load_id: str) -> None:
        """Append readings that already have `ingested_at`. No-op if `load_id` already exists."""
        dated_readings = readings.withColumn(
            "event_date", to_partition_date("event_timestamp")
        )
        writer = dated_readings.hint("rebalance", "event_date").write.partitionBy(
            "event_date"
        )
        files.write_once(
            self.spark, self.raw_path, f"load_id={load_id}", writer.parquet
        )
        self.spark.catalog.refreshTable(self.raw_table)

    def append_readings(
        self,
        readings: DataFrame,
        load_id: str | None = None,
        ingested_at: datetime | None = None,
    ) -> None:
        """Append readings. `load_id` defaults to a new ID and `ingested_at` to the current time."""
        ingested_at_col = (
            utc_now() if ingested_at is None else timestamp_literal(ingested_at)
        )
        lineage_columns = ["message_id"] if "message_id" in readings.columns else []
        timestamped_readings = readings.select(
            *READING_COLUMNS, ingested_at_col.alias("ingested_at"), *lineage_columns
        )
        self.import_history(timestamped_readings, load_id or _new_load_id())

    def append_messages(
        self, decoded_messages: DataFrame, load_id: str | None = None
    ) -> None:
        """Append valid messages to the raw table and those with a `reason` to the dead letters.

        A single job writes both outputs. If a previous attempt failed between the two renames and
        left the load in only one table, only the missing output is committed.
        """
        load_partition = f"load_id={load_id or _new_load_id()}"
        table_paths = {"false": self.raw_path, "true": self.dead_letter_path}
        target_paths = {
            rejected: f"{path}/{load_partition}"
            for rejected, path in table_paths.items()
        }
        pending_paths = {
            rejected: path
            for rejected, path in target_paths.items()
            if not files.exists(self.spark, path)
        }
        if not pending_paths:
            return
        with files.staging(self.spark, self.raw_path) as staging_dir:
            decoded_messages.select(*_stored_columns()).write.parquet(
                staging_dir, partitionBy=["rejected", "event_date"]
            )
            for rejected, path in pending_paths.items():
                staged_path = files.make_folder(
                    self.spark, f"{staging_dir}/rejected={rejected}"
                )
                files.rename(self.spark, staged_path, path)
        for table in (self.raw_table, self.dead_letter_table):
            self.spark.catalog.refreshTable(table)


def _new_load_id() -> str:
    return f"run-{uuid4().hex}"


def _stored_columns() -> list[Column]:
    """Return the combined columns of the raw and dead-letter tables.

    Columns that do not apply to a row's target table are null and take no storage space.
    """
    is_rejected = isnotnull("reason")
    reading_columns = {
        **{name: col(name) for name in READING_COLUMNS},
        "ingested_at": utc_now(),
    }
    dead_letter_columns = {
        "received_at": col("received_at"),
        "payload": wire.format_dead_letter(
            "payload", "error", col("reason") != wire.MALFORMED
        ),
        "corrupted_event": col("payload"),
    }
    return [
        *map(col, ["message_id", "reason", "error"]),
        *(
            when(~is_rejected, value).alias(name)
            for name, value in reading_columns.items()
        ),
        *(
            when(is_rejected, value).alias(name)
            for name, value in dead_letter_columns.items()
        ),
        is_rejected.alias("rejected"),
        when(~is_rejected, to_partition_date("event_timestamp")).alias("event_date"),
    ]
