"""Input table definitions and schemas.

Each table is stored in the data directory as `<name>.parquet`, either a single file or a directory
of files. All timestamps are timezone-naive UTC.
"""

from collections.abc import Iterable, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

TEXT_COLUMNS = ("container_id", "commodity", "origin", "destination")
LANE = ["origin", "destination"]
SENSOR_COLUMNS = ("temperature_c", "humidity_pct", "vibration_g")
# Data logger fields. Rows that match on all of them are duplicates, regardless of ingestion time.
READING_COLUMNS = (*TEXT_COLUMNS, *SENSOR_COLUMNS, "event_timestamp")

READING_SCHEMA = (
    "container_id string, commodity string, origin string, destination string, "
    "temperature_c double, humidity_pct double, vibration_g double, event_timestamp timestamp_ntz"
)
MESSAGE_SCHEMA = "message_id bigint, received_at timestamp_ntz, payload string"


class InputTable(NamedTuple):
    """A table in the data directory. For growing tables, `arrival_column` defines arrival order."""

    name: str
    schema: str
    arrival_column: str | None = None

    def path(self, data_dir: str) -> str:
        """Return the table's path under `data_dir`."""
        return f"{data_dir}/{self.name}.parquet"

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the table with its declared schema. Files added after this call are not included."""
        schema = StructType.fromDDL(self.schema)
        return spark.read.schema(schema).parquet(self.path(data_dir)).to(schema)


RAW_TELEMETRY = InputTable(
    "raw_telemetry", f"{READING_SCHEMA}, ingested_at timestamp_ntz", "ingested_at"
)
TELEMETRY_MESSAGES = InputTable("telemetry_messages", MESSAGE_SCHEMA, "received_at")
DEAD_LETTER_MESSAGES = InputTable("dead_letter_messages", MESSAGE_SCHEMA, "received_at")
ROUTE_DISTANCES = InputTable(
    "route_distances",
    "origin string, market string, distance_km double, travel_time_hours double",
)
MARKET_PRICES = InputTable(
    "market_prices",
    "commodity string, market string, price_per_kg decimal(10,2), quality_premium decimal(10,2)",
)
PRICE_UPDATES = InputTable(
    "price_updates",
    f"update_id bigint, {MARKET_PRICES.schema}, effective_at timestamp_ntz, withdrawn boolean",
    "effective_at",
)
SHIPMENTS = InputTable(
    "shipments",
    "shipment_id bigint, container_id string, commodity string, origin string, "
    "destination string, dispatched_at timestamp_ntz, arrived_at timestamp_ntz, load_kg int, "
    "spoiled boolean, loss_pct double",
)


def read_route_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Read the telemetry, route and price tables used by every rerouting job."""
    return (
        RAW_TELEMETRY.read(spark, data_dir),
        ROUTE_DISTANCES.read(spark, data_dir),
        MARKET_PRICES.read(spark, data_dir),
    )


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from local rows, with exact size statistics for the optimizer."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )
