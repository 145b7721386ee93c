"""Route models that assess the risk of spoilage in transit and recommend alternative markets."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lit, struct, when

from frostline.functions import risk
from frostline.functions.columns import all_not_null
from frostline.operators.ranking import (
    asc_nulls_last,
    desc_nulls_last,
    first_per_group,
    top_per_group,
)
from frostline.plans.models.data_tests import DataTest, not_null, publish_test_results
from frostline.sources.tables import (
    LANE,
    RAW_TELEMETRY,
    READING_COLUMNS,
    read_route_inputs,
)
from frostline.sources.warehouse import publish_view

# A reading needs all of these columns to reliably raise or clear an alert.
REQUIRED_COLUMNS = (
    "container_id",
    "commodity",
    "temperature_c",
    "humidity_pct",
    "event_timestamp",
)
STAGING_TESTS = (
    *not_null("environmental_risk", *REQUIRED_COLUMNS, "environmental_risk"),
    DataTest("environmental_risk", "environmental_risk", risk.RISK_CLASSES),
)

CANDIDATE_COLUMNS = (
    "container_id",
    "commodity",
    "origin",
    "current_destination",
    "alternative_market",
    "temperature_c",
    "humidity_pct",
    "container_status",
    "distance_km",
    "travel_time_hours",
)
RECOMMENDATION_COLUMNS = (
    *CANDIDATE_COLUMNS,
    "price_per_kg",
    "quality_premium",
    "reroute_recommendation",
)


def stage_readings(readings: DataFrame) -> DataFrame:
    """Add `environmental_risk` to each reading, leaving the other columns unchanged."""
    return readings.withColumn("environmental_risk", risk.risk_class())


def _with_lane_status(readings: DataFrame, routes: DataFrame) -> DataFrame:
    """Left join readings to every route on their lane, and add shelf life and container status."""
    status = risk.container_status("time_to_spoilage_hours", "travel_time_hours")
    return (
        readings.join(routes.withColumnRenamed("market", "destination"), LANE, "left")
        .withColumn("time_to_spoilage_hours", risk.shelf_life_hours())
        .withColumn("container_status", status)
    )


def assess_spoilage(
    staged_df: DataFrame, routes: DataFrame, prices: DataFrame
) -> DataFrame:
    """Enrich readings with the destination's price and route, container status and premium at risk.

    Readings with no matching price or route are kept. Multiple matches yield one row per combination.
    """
    destination_prices = prices.withColumn("destination", col("market"))
    return (
        staged_df.join(destination_prices, ["commodity", "destination"], "left")
        .transform(_with_lane_status, routes)
        .select(
            *READING_COLUMNS,
            "environmental_risk",
            "market",
            "price_per_kg",
            "quality_premium",
            "distance_km",
            "travel_time_hours",
            "time_to_spoilage_hours",
            "container_status",
            risk.premium_at_risk(
                "container_status", "price_per_kg", "quality_premium"
            ).alias("spoilage_arbitrage_value"),
        )
    )


def get_longest_travel_times(routes: DataFrame) -> DataFrame:
    """Return the maximum `travel_time_hours` for each lane."""
    return routes.groupBy("origin", col("market").alias("destination")).agg(
        F.max("travel_time_hours").alias("travel_time_hours")
    )


def with_worst_case_status(readings: DataFrame, routes: DataFrame) -> DataFrame:
    """Add shelf life, travel time and container status without join fan-out.

    If a lane has multiple routes, the longest travel time is used.
    """
    shelf_life = risk.shelf_life_hours()
    return readings.join(get_longest_travel_times(routes), LANE, "left").select(
        *readings.columns,
        shelf_life.alias("time_to_spoilage_hours"),
        "travel_time_hours",
        risk.container_status(shelf_life, "travel_time_hours").alias(
            "container_status"
        ),
    )


def _detour_cost(is_urgent: Column) -> Column:
    """Return the cost used to rank detours: travel time for at-risk containers, otherwise distance."""
    return when(is_urgent, col("travel_time_hours")).otherwise(col("distance_km"))


def _get_top_two_markets(routes: DataFrame) -> DataFrame:
    """Return the `best` and `runner_up` legs, to distinct markets, for each origin and urgency.

    Only a container's current destination is excluded, so its best alternative is one of the two.
    """
    legs = (
        routes.filter(all_not_null("origin", "market"))
        .repartition("origin")
        .withColumn("urgent", explode(lit([True, False])))
    )
    order_by = [
        _detour_cost(col("urgent")).asc_nulls_last(),
        *asc_nulls_last("market", "distance_km", "travel_time_hours"),
    ]
    best_per_market = first_per_group(legs, ["origin", "urgent", "market"], order_by)
    leg = struct("market", "distance_km", "travel_time_hours")
    rank = col("place")
    return (
        top_per_group(best_per_market, ["origin", "urgent"], order_by, 2, "place")
        .groupBy("origin", "urgent")
        .agg(F.min(when(rank == 1, leg)), F.min(when(rank == 2, leg)))
        .toDF("origin", "urgent", "best", "runner_up")
    )


def prune_redundant_readings(readings: DataFrame) -> DataFrame:
    """Deduplicate readings, keeping the latest per container, lane and shelf life.

    Readings in each group share the same status and alternatives, so only the latest can be
    selected for the recommendation. Dropping the rest early reduces the input to later joins.
    """
    dedup_keys = ["container_id", *LANE, "shelf_life"]
    order_by = desc_nulls_last("event_timestamp") + asc_nulls_last(
        "commodity", "temperature_c", "humidity_pct"
    )
    shelf_life_df = readings.withColumn("shelf_life", risk.shelf_life_hours())
    return first_per_group(shelf_life_df, dedup_keys, order_by).drop("shelf_life")


def build_reroute_candidates(readings: DataFrame, routes: DataFrame) -> DataFrame:
    """Add each reading's status and best alternative leg, dropping readings with no alternative.

    Legs are ranked before the join to avoid fanning out each reading to every leg from its origin.
    """
    leg = expr(
        "CASE best.market = destination WHEN false THEN best WHEN true THEN runner_up END"
    )
    return (
        _with_lane_status(readings, routes)
        .withColumn("urgent", col("container_status") == risk.AT_RISK)
        .join(_get_top_two_markets(routes), ["origin", "urgent"])
        .withColumns(
            {
                "current_destination": col("destination"),
                "alternative_market": leg["market"],
                "distance_km": leg["distance_km"],
                "travel_time_hours": leg["travel_time_hours"],
            }
        )
        .filter("alternative_market IS NOT NULL")
        .select(*CANDIDATE_COLUMNS, "event_timestamp")
    )


def select_best_candidates(candidates: DataFrame) -> DataFrame:
    """The one candidate per container with the least cost; the newest reading wins a tie.

    Hours and kilometres are compared as plain numbers. Hours are the smaller, so in effect any
    reading that was ever at risk outranks the container's other readings.
    """
    order_by = [
        _detour_cost(col("container_status") == risk.AT_RISK).asc_nulls_last(),
        *desc_nulls_last("event_timestamp"),
        *asc_nulls_last(*dict.fromkeys(["alternative_market", *CANDIDATE_COLUMNS[1:]])),
    ]
    return first_per_group(candidates, ["container_id"], order_by)


def build_recommendations(
    candidates: DataFrame, prices: DataFrame, *extra_columns: str
) -> DataFrame:
    """Add the alternative market's lowest price and a recommendation to the selected candidates."""
    lowest_prices = first_per_group(
        prices,
        ["commodity", "market"],
        asc_nulls_last("price_per_kg", "quality_premium"),
    ).withColumnRenamed("market", "alternative_market")
    return (
        candidates.join(lowest_prices, ["commodity", "alternative_market"], "left")
        .withColumn(
            "reroute_recommendation", risk.reroute_recommendation("container_status")
        )
        .select(*RECOMMENDATION_COLUMNS, *extra_columns)
    )


def recommend_reroutes(
    readings: DataFrame, routes: DataFrame, prices: DataFrame
) -> DataFrame:
    """Recommend at most one alternative market per container, based on all its readings.

    Distance, time, price and premium refer to the alternative. Price does not affect the ranking.
    """
    candidates = build_reroute_candidates(prune_redundant_readings(readings), routes)
    return build_recommendations(select_best_candidates(candidates), prices)


class RouteModels(NamedTuple):
    """The route models in build order. Field names match the published view names."""

    environmental_risk: DataFrame
    spoilage_assessment: DataFrame
    reroute_recommendations: DataFrame


def publish_route_models(
    readings: DataFrame, routes: DataFrame, prices: DataFrame
) -> RouteModels:
    """Build the three route models on the same readings and publish them as views."""
    staged_df = publish_view("environmental_risk", stage_readings(readings))
    assessments = publish_view(
        "spoilage_assessment", assess_spoilage(staged_df, routes, prices)
    )
    recommendations = publish_view(
        "reroute_recommendations", recommend_reroutes(staged_df, routes, prices)
    )
    return RouteModels(staged_df, assessments, recommendations)


def environmental_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and test the route models' staging view: readings with their risk class."""
    staged_df = publish_view(
        "environmental_risk", stage_readings(RAW_TELEMETRY.read(spark, data_dir))
    )
    publish_test_results("environmental_risk", staged_df, STAGING_TESTS)
    return staged_df


def spoilage_assessment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a per-reading assessment of whether the cargo will spoil before arrival."""
    readings, routes, prices = read_route_inputs(spark, data_dir)
    staged_df = publish_view("environmental_risk", stage_readings(readings))
    return publish_view(
        "spoilage_assessment", assess_spoilage(staged_df, routes, prices)
    )


def reroute_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each container's best alternative market and reroute recommendation."""
    return publish_route_models(
        *read_route_inputs(spark, data_dir)
    ).reroute_recommendations
