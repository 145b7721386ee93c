"""Current fleet status, based on each container's latest reading."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, get, grouping_id, lit

from frostline.functions import risk
from frostline.functions.columns import all_not_null
from frostline.operators.ranking import desc_nulls_last, first_per_group
from frostline.plans.models.route import with_worst_case_status
from frostline.sources.tables import RAW_TELEMETRY, READING_COLUMNS, ROUTE_DISTANCES
from frostline.sources.warehouse import publish_view

# Rollup level labels, indexed by Spark's `grouping_id`.
_GROUPING_LEVELS = ["commodity_destination", "commodity", "destination", "all"]


def get_latest_readings(readings: DataFrame) -> DataFrame:
    """Return each container's latest reading by event time, regardless of ingestion time.

    Ties are broken by the remaining reading columns so the result is deterministic.
    """
    valid_readings = readings.filter(all_not_null("container_id", "event_timestamp"))
    sort_order = desc_nulls_last("event_timestamp", *READING_COLUMNS[1:-1])
    return first_per_group(
        valid_readings.select(*READING_COLUMNS), ["container_id"], sort_order
    )


def get_current_status(readings: DataFrame, routes: DataFrame) -> DataFrame:
    """Return each container's latest reading with its shelf life, travel time and status."""
    return with_worst_case_status(get_latest_readings(readings), routes)


def get_at_risk_containers(readings: DataFrame, routes: DataFrame) -> DataFrame:
    """Filter `get_current_status` to containers whose cargo would spoil before arrival."""
    return get_current_status(readings, routes).filter(
        col("container_status") == risk.AT_RISK
    )


def roll_up_risk(readings: DataFrame) -> DataFrame:
    """Count containers by current risk class per commodity and destination, with all subtotals."""
    risk_class_counts = [
        count_if(col("risk") == label).alias(f"{label.lower()}_containers")
        for label in reversed(risk.RISK_CLASSES)
    ]
    grouping_level = get(lit(_GROUPING_LEVELS), grouping_id().cast("int")).alias(
        "grouping_level"
    )
    risk_cube = (
        get_latest_readings(readings)
        .withColumn("risk", risk.risk_class())
        .cube("commodity", "destination")
        .agg(count("*").alias("containers"), *risk_class_counts, grouping_level)
    )
    return risk_cube.select("grouping_level", *risk_cube.columns[:-1])


def latest_container_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the dashboard's main view: each container's latest reading and status."""
    readings = RAW_TELEMETRY.read(spark, data_dir)
    routes = ROUTE_DISTANCES.read(spark, data_dir)
    return publish_view("latest_container_status", get_current_status(readings, routes))


def fleet_risk_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count containers by current risk class at every dashboard drill-down level."""
    return roll_up_risk(RAW_TELEMETRY.read(spark, data_dir))
