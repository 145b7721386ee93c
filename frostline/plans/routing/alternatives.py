"""Alternative markets reachable in a single leg from a load's origin."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, dense_rank, expr, isnotnull, when

from frostline.functions import risk
from frostline.functions.columns import all_not_null
from frostline.operators.ranking import asc_nulls_last, desc_nulls_last, first_per_group
from frostline.plans.fleet.status import get_at_risk_containers, get_latest_readings
from frostline.plans.models import route
from frostline.sources.tables import (
    LANE,
    RAW_TELEMETRY,
    ROUTE_DISTANCES,
    TEXT_COLUMNS,
    read_route_inputs,
)


def list_alternatives(
    readings: DataFrame, routes: DataFrame, prices: DataFrame
) -> DataFrame:
    """List each distinct load's alternative markets, with prices and distance and time ranks.

    Ranks depend only on the lane, so they are computed once per lane rather than per load.
    """

    def rank_by(metric: str) -> Column:
        lane_window = Window.partitionBy(*LANE).orderBy(*asc_nulls_last(metric))
        return when(isnotnull(metric), dense_rank().over(lane_window))

    loads = readings.select(*TEXT_COLUMNS).distinct()
    ranked_legs = (
        readings.select(*LANE)
        .distinct()
        .join(routes, "origin")
        .filter("market <> destination")
        .withColumns(
            {
                "distance_rank": rank_by("distance_km"),
                "time_rank": rank_by("travel_time_hours"),
            }
        )
    )
    return (
        loads.join(ranked_legs, LANE)
        .join(prices, ["commodity", "market"], "left")
        .selectExpr(
            "container_id",
            "commodity",
            "origin",
            "destination AS current_destination",
            "market AS alternative_market",
            "distance_km",
            "travel_time_hours",
            "price_per_kg",
            "quality_premium",
            "distance_rank",
            "time_rank",
        )
    )


def find_reachable_offers(
    loads: DataFrame, routes: DataFrame, prices: DataFrame
) -> DataFrame:
    """Join each load to the alternative markets reachable within its shelf life.

    `value_per_kg` is null for unpriced markets. A load with no reachable market keeps one row with
    null offer columns.
    """
    legs = routes.selectExpr("origin AS leg_origin", "market", "travel_time_hours")
    is_reachable = expr(
        "leg_origin = origin AND market <> destination"
        " AND travel_time_hours < time_to_spoilage_hours"
    )
    return (
        loads.join(legs, is_reachable, "left")
        .join(prices, ["commodity", "market"], "left")
        .select(
            *loads.columns,
            "market",
            "travel_time_hours",
            expr("price_per_kg * quality_premium").alias("value_per_kg"),
        )
    )


def select_best_offers(
    at_risk: DataFrame, routes: DataFrame, prices: DataFrame
) -> DataFrame:
    """Select each at-risk container's highest-value reachable market, or nulls if it has none."""
    loads = at_risk.select(*TEXT_COLUMNS, "time_to_spoilage_hours")
    order = [
        *desc_nulls_last("value_per_kg"),
        *asc_nulls_last("travel_time_hours", "market"),
    ]
    has_value = isnotnull("value_per_kg")
    return first_per_group(
        find_reachable_offers(loads, routes, prices), ["container_id"], order
    ).select(
        *loads.columns,
        when(has_value, col("market")).alias("best_market"),
        when(has_value, col("travel_time_hours")).alias("travel_time_hours"),
        "value_per_kg",
    )


def find_stranded_containers(readings: DataFrame, routes: DataFrame) -> DataFrame:
    """Aggregate at-risk and warning readings with no alternative market, by container and lane."""
    # An origin has an alternative market if its min or max market differs from the destination.
    market_bounds = routes.groupBy("origin").agg(
        F.min("market").alias("first_market"), F.max("market").alias("last_market")
    )
    status = col("container_status")
    return (
        route.with_worst_case_status(
            readings.filter(all_not_null("container_id")), routes
        )
        .filter(status != risk.SAFE)
        .join(market_bounds, "origin", "left")
        .filter(
            "(first_market <> destination OR last_market <> destination) IS NOT TRUE"
        )
        .groupBy("container_id", *LANE)
        .agg(
            count_if(status == risk.AT_RISK).alias("at_risk_readings"),
            count_if(status == risk.WARNING).alias("warning_readings"),
            F.min("time_to_spoilage_hours").alias("min_shelf_life_hours"),
            F.max("event_timestamp").alias("last_event_at"),
        )
    )


def alternative_markets(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every alternative market for each load, priced and ranked."""
    return list_alternatives(*read_route_inputs(spark, data_dir))


def reroute_from_latest_reading(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend reroutes from each container's latest reading only, to avoid stale alerts."""
    readings, routes, prices = read_route_inputs(spark, data_dir)
    candidates = route.build_reroute_candidates(get_latest_readings(readings), routes)
    return route.build_recommendations(
        route.select_best_candidates(candidates), prices, "event_timestamp"
    )


def best_reachable_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the highest-value market each currently at-risk container can reach before spoiling."""
    readings, routes, prices = read_route_inputs(spark, data_dir)
    return select_best_offers(get_at_risk_containers(readings, routes), routes, prices)


def stranded_containers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find at-risk and warning loads with no alternative market, and so no recommendation."""
    return find_stranded_containers(
        RAW_TELEMETRY.read(spark, data_dir), ROUTE_DISTANCES.read(spark, data_dir)
    )
