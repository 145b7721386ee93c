"""Multi-hop routing: alternative markets reachable over any number of legs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, isnotnull, struct, when

from frostline.operators.paths import fastest_paths, get_valid_legs
from frostline.plans.fleet.status import get_at_risk_containers
from frostline.sources.scratch import materialize
from frostline.sources.tables import ROUTE_DISTANCES, read_route_inputs
from frostline.sources.warehouse import Warehouse


def find_fastest_paths(routes: DataFrame) -> DataFrame:
    """Return the fastest path for each connected origin and market, with any direct travel time."""
    direct_legs = get_valid_legs(routes).withColumnRenamed(
        "travel_time_hours", "direct_hours"
    )
    return (
        fastest_paths(routes)
        .join(direct_legs, ["origin", "market"], "left")
        .select("origin", "market", "travel_time_hours", "direct_hours", "next_stop")
    )


def find_best_multi_hop_markets(
    at_risk: DataFrame, routes: DataFrame, prices: DataFrame
) -> DataFrame:
    """Count the markets each at-risk container can reach in time and select the highest-priced.

    Containers with the same commodity, lane and shelf life have the same result, so the search runs
    once per distinct combination and is bounded by the longest shelf life at each origin.
    """
    search_key = struct("commodity", "origin", "destination", "time_to_spoilage_hours")
    loads = materialize(
        at_risk.select("container_id", search_key.alias("situation")), "at-risk"
    )
    distinct_keys = (
        loads.select("situation").distinct().select("situation", "situation.*")
    )
    horizons = distinct_keys.groupBy("origin").agg(
        F.max("time_to_spoilage_hours").alias("horizon_hours")
    )
    max_prices = prices.groupBy("commodity", "market").agg(
        F.max("price_per_kg").alias("price")
    )
    offer = expr("struct(-price AS cost, travel_time_hours, market, price)")
    best_markets = (
        distinct_keys.join(fastest_paths(routes, horizons), "origin")
        .filter("market <> destination AND travel_time_hours < time_to_spoilage_hours")
        .join(max_prices, ["commodity", "market"], "left")
        .groupBy("situation")
        .agg(
            count("*").alias("reachable"),
            F.min(when(isnotnull("price"), offer)).alias("best"),
        )
    )
    return loads.join(
        materialize(best_markets, "answers"), "situation", "left"
    ).selectExpr(
        "container_id",
        "zeroifnull(reachable) AS reachable_markets",
        "best.market AS best_market",
        "best.price AS price_per_kg",
        "best.travel_time_hours",
    )


def fastest_multi_hop_routes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the fastest path from every origin to every reachable market."""
    paths = find_fastest_paths(ROUTE_DISTANCES.read(spark, data_dir))
    return Warehouse(spark, out_dir).replace("fastest_connections", paths)


def multi_hop_reroute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the highest-priced market each currently at-risk container can reach before spoiling.

    Paths may have any number of legs.
    """
    readings, routes, prices = read_route_inputs(spark, data_dir)
    return find_best_multi_hop_markets(
        get_at_risk_containers(readings, routes), routes, prices
    )
