"""Resolve the container ID of readings sent under a misspelt or factory-default ID."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, inline, lit, struct, when

from frostline.functions.columns import all_not_null
from frostline.functions.times import to_micros
from frostline.operators.intervals import OPEN_END
from frostline.operators.measures import total
from frostline.operators.timeline import Timeline, apply_per_timeline
from frostline.plans.audits.readings import canonical_id
from frostline.plans.shipments.coverage import (
    FACTORY_DEFAULT_ID,
    find_unmonitored_shipments,
)
from frostline.sources.scratch import materialize
from frostline.sources.tables import LANE, RAW_TELEMETRY, SHIPMENTS
from frostline.sources.warehouse import Warehouse

_LOAD_KEYS = ("commodity", *LANE)
_CANDIDATE_AGGREGATES = {
    "candidates": total("step"),
    "number_sum": total("signed_number"),
}


def _find_candidate_trips(
    shipments: DataFrame, readings: DataFrame, factory_id: str
) -> DataFrame:
    """Return trips matching only factory-ID readings, with a surrogate key `number` per container."""
    factory_id_shipments = find_unmonitored_shipments(
        shipments, readings, factory_id
    ).filter("likely_cause = 'factory_id'")
    trips = shipments.join(factory_id_shipments, "shipment_id", "semi").withColumn(
        "real_id", canonical_id()
    )
    trips = materialize(trips, "candidate-trips")
    return trips.join(
        trips.groupBy("real_id").agg(F.min("shipment_id").alias("number")), "real_id"
    )


def _build_trip_boundary_events(trips: DataFrame) -> DataFrame:
    """Emit `step` 1 when a container starts carrying a commodity on a lane, and -1 when it stops.

    Overlapping bookings of the same container are merged.
    """

    def build_event(event_time: Column, delta: int) -> Column:
        return struct(event_time.alias("at"), lit(delta).alias("bookings"))

    after_arrival = coalesce(to_micros("arrived_at") + 1, lit(OPEN_END))
    boundary_events = inline(
        array(
            build_event(to_micros("dispatched_at"), 1), build_event(after_arrival, -1)
        )
    )
    active_bookings = F.sum("bookings").over(
        Window.partitionBy(*_LOAD_KEYS, "number").orderBy("at")
    )
    step = (active_bookings > 0).cast("int") - (active_bookings > col("bookings")).cast(
        "int"
    )
    return (
        trips.select(*_LOAD_KEYS, "number", boundary_events)
        .groupBy(*_LOAD_KEYS, "number", "at")
        .agg(F.sum("bookings").alias("bookings"))
        .withColumn("step", step)
        .withColumn("signed_number", col("number").cast("decimal(20,0)") * col("step"))
        .drop("number", "bookings")
    )


def _attribute_readings(readings: DataFrame, trips: DataFrame) -> DataFrame:
    """Add each reading's count of matching containers (`candidates`) and, if unique, the `real_id`.

    When exactly one container is active for a commodity and lane, the running sum of signed
    surrogate keys equals its key. This avoids a range join between readings and their lane's trips.
    """

    def add_active_candidates(df: DataFrame, timeline: Timeline) -> DataFrame:
        return timeline.despite_crowds(
            timeline.running, df, _CANDIDATE_AGGREGATES
        ).filter("step IS NULL")

    events = readings.withColumn("at", to_micros("event_timestamp")).unionByName(
        materialize(_build_trip_boundary_events(trips), "comings"),
        allowMissingColumns=True,
    )
    unique_candidate_key = when(
        col("candidates") == 1, col("number_sum").cast("bigint")
    )
    return (
        apply_per_timeline(events, _LOAD_KEYS, add_active_candidates)
        .withColumn("number", unique_candidate_key)
        .join(trips.select("number", "real_id").distinct(), "number", "left")
        .select(*readings.columns, "candidates", "real_id")
    )


def repair_ids(
    readings: DataFrame, shipments: DataFrame, factory_id: str = FACTORY_DEFAULT_ID
) -> DataFrame:
    """Add `repaired_id` and the `repair` type to every reading, leaving other columns unchanged.

    A factory-ID reading is `attributed` if exactly one otherwise unmonitored container was carrying
    its commodity on its lane at the time. If not, it is `ambiguous` or `unmatched` and keeps its
    ID. All other IDs are trimmed and uppercased, and labelled `respelt` or `unchanged`.
    """
    has_factory_id = col("container_id").eqNullSafe(factory_id)
    is_attributable = has_factory_id & all_not_null(*_LOAD_KEYS, "event_timestamp")
    trips = _find_candidate_trips(shipments, readings, factory_id)
    annotated_readings = _attribute_readings(
        readings.filter(is_attributable), trips
    ).unionByName(readings.filter(~is_attributable), allowMissingColumns=True)
    repaired_id = when(has_factory_id, coalesce("real_id", "container_id")).otherwise(
        canonical_id()
    )
    repair_type = (
        when(col("candidates") == 1, "attributed")
        .when(col("candidates") > 1, "ambiguous")
        .when(has_factory_id, "unmatched")
        .when(repaired_id != col("container_id"), "respelt")
        .otherwise("unchanged")
    )
    return annotated_readings.select(
        *readings.columns, repaired_id.alias("repaired_id"), repair_type.alias("repair")
    )


def repair_container_ids(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    factory_id: str = FACTORY_DEFAULT_ID,
) -> DataFrame:
    """Write the telemetry history with misspelt and factory-default container IDs repaired.

    The `repaired_telemetry` table stores the repaired ID as `container_id`, so models can read it
    in place of the raw table, and the original ID as `sent_id`. A rerun overwrites the table.
    """
    readings = RAW_TELEMETRY.read(spark, data_dir)
    repaired_readings = repair_ids(
        readings, SHIPMENTS.read(spark, data_dir), factory_id
    )
    other_columns = readings.columns[1:]
    output_df = repaired_readings.selectExpr(
        "repaired_id AS container_id",
        *other_columns,
        "container_id AS sent_id",
        "repair"
    )
    stored_df = Warehouse(spark, out_dir).replace("repaired_telemetry", output_df)
    return stored_df.selectExpr(
        "sent_id AS container_id",
        *other_columns,
        "container_id AS repaired_id",
        "repair"
    )
