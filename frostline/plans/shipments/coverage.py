"""Find shipments with no matching readings and classify the likely cause."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, isnotnull, lit, when, zeroifnull

from frostline.operators.measures import total
from frostline.plans.audits.readings import canonical_id
from frostline.plans.conditions.points import CONTAINER_KEYS
from frostline.plans.shipments.exposure import aggregate_shipment_readings
from frostline.sources.scratch import materialize
from frostline.sources.tables import LANE, RAW_TELEMETRY, SHIPMENTS

# Placeholder ID that loggers send until they are assigned their own.
FACTORY_DEFAULT_ID = "LOGGER-0000000"


def find_unmonitored_shipments(
    shipments: DataFrame, readings: DataFrame, factory_id: str = FACTORY_DEFAULT_ID
) -> DataFrame:
    """Return shipments with no readings for their container ID, each with a `likely_cause`.

    `respelled_readings` counts readings sent during the trip under a variant spelling of the ID.
    `factory_id_readings` counts those sent under the factory ID for the same commodity and lane.
    """

    def count_readings(
        trips: DataFrame,
        telemetry: DataFrame,
        join_keys: Sequence[str],
        output_col: str,
    ) -> DataFrame:
        return aggregate_shipment_readings(
            trips, telemetry, {output_col: total("one")}, join_keys
        )

    readings = readings.withColumns({"one": lit(1), "canonical_id": canonical_id()})
    monitored = count_readings(shipments, readings, CONTAINER_KEYS, "readings")
    unmonitored = materialize(
        shipments.join(monitored, "shipment_id", "anti").withColumn(
            "canonical_id", canonical_id()
        ),
        "unmonitored",
    )
    variant_id_counts = count_readings(
        unmonitored, readings, ["canonical_id"], "respelled"
    )
    factory_id_readings = readings.filter(col("container_id") == factory_id)
    factory_id_counts = count_readings(
        unmonitored, factory_id_readings, ["commodity", *LANE], "unnamed"
    )
    valid_booking_sql = "container_id IS NOT NULL AND dispatched_at <= coalesce(arrived_at, dispatched_at)"
    likely_cause = (
        when(expr(f"({valid_booking_sql}) IS NOT TRUE"), "faulty_booking")
        .when(isnotnull("respelled"), "misspelt_id")
        .when(isnotnull("unnamed"), "factory_id")
        .otherwise("no_signal")
    )
    return (
        unmonitored.join(variant_id_counts, "shipment_id", "left")
        .join(factory_id_counts, "shipment_id", "left")
        .select(
            "shipment_id",
            "container_id",
            zeroifnull("respelled").alias("respelled_readings"),
            zeroifnull("unnamed").alias("factory_id_readings"),
            likely_cause.alias("likely_cause"),
        )
    )


def unmonitored_shipments(
    spark: SparkSession, data_dir: str, factory_id: str = FACTORY_DEFAULT_ID
) -> DataFrame:
    """Find shipments without telemetry, for which no model could have raised an alert."""
    shipments = SHIPMENTS.read(spark, data_dir)
    readings = RAW_TELEMETRY.read(spark, data_dir)
    return find_unmonitored_shipments(shipments, readings, factory_id)
