"""Allocate at-risk loads to reachable markets without exceeding market capacity.

Optimally allocating indivisible loads is a generalized assignment problem, which is intractable at
fleet scale. This module approximates it with an iterative auction: each load bids for the best
market with enough remaining capacity, and each market accepts the highest-priority bids that fit.
Rejected loads bid again until no unassigned load fits in any market.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count_distinct,
    desc,
    desc_nulls_first,
    expr,
    floor,
    isnotnull,
    isnull,
    lead,
    lit,
    pmod,
    row_number,
    when,
    xxhash64,
    zeroifnull,
)

from frostline.functions.times import date_of, hours_between
from frostline.operators.measures import total
from frostline.operators.ranking import asc_nulls_last, desc_nulls_last, first_per_group
from frostline.operators.timeline import Timeline
from frostline.plans.fleet.status import get_at_risk_containers
from frostline.plans.models.loads import get_readings_as_of
from frostline.plans.routing.alternatives import find_reachable_offers
from frostline.sources.scratch import materialize
from frostline.sources.tables import LANE, SHIPMENTS, TEXT_COLUMNS, read_route_inputs

# Fallback load weight when no shipment has a recorded weight.
DEFAULT_LOAD_KG = 18_000

# The bid sort key holds the priority in its high bits and a container hash in its low bits, so that
# a market's bids can be split into slices even when all priorities are equal.
_TIEBREAK_BUCKETS = 2**20
_TIEBREAK_BUCKETS_PER_SLICE = 2**12


def compute_mean_load_kg(shipments: DataFrame) -> int:
    """Return the mean of the positive shipment weights, or `DEFAULT_LOAD_KG` if there are none."""
    [(mean_kg,)] = shipments.filter("load_kg > 0").agg(avg("load_kg")).collect()
    return round(mean_kg or DEFAULT_LOAD_KG)


def with_load_weights(
    at_risk: DataFrame, shipments: DataFrame, default_kg: int, as_of_time: Column
) -> DataFrame:
    """Add each container's weight from its latest shipment on the lane, or else `default_kg`.

    `closed` gives the reason a load can no longer be rerouted at `as_of_time`: `DELIVERED` if that
    shipment has arrived, or `EXPIRED` if its shelf life has elapsed since its latest reading.
    """
    join_keys = ["container_id", *LANE]
    dispatched = shipments.filter(
        (col("dispatched_at") <= as_of_time) | isnull("dispatched_at")
    )
    order = [
        *desc_nulls_last("dispatched_at"),
        desc_nulls_first("arrived_at"),
        desc("load_kg"),
    ]
    latest_shipments = first_per_group(dispatched, join_keys, order).select(
        *join_keys, "load_kg", "arrived_at"
    )
    weight = when(col("load_kg") > 0, col("load_kg"))
    is_expired = hours_between("event_timestamp", as_of_time) > col(
        "time_to_spoilage_hours"
    )
    return at_risk.join(latest_shipments, join_keys, "left").select(
        *TEXT_COLUMNS,
        "time_to_spoilage_hours",
        coalesce(weight, lit(default_kg)).alias("load_kg"),
        weight.isNull().alias("weight_estimated"),
        when(col("arrived_at") <= as_of_time, "DELIVERED")
        .when(is_expired, "EXPIRED")
        .alias("closed"),
    )


def compute_mean_daily_intake(shipments: DataFrame) -> DataFrame:
    """Compute each market's `intake_kg`: the mean daily weight received on days with arrivals."""
    arrival_days = count_distinct(date_of("arrived_at"))
    return (
        shipments.filter("load_kg > 0 AND arrived_at IS NOT NULL")
        .groupBy(col("destination").alias("market"))
        .agg((F.sum("load_kg") / arrival_days).alias("intake_kg"))
    )


def _build_bids(open_offers: DataFrame) -> DataFrame:
    """Select each load's best offer and add `turn`, its sort key among that market's bids.

    A bid's priority is its value per kg minus half the value of the load's second-best offer,
    which is discounted because that market may be full by the next round.
    """
    order = [
        *desc_nulls_last("value_per_kg"),
        *asc_nulls_last("travel_time_hours", "market"),
    ]
    container_window = Window.partitionBy("container_id").orderBy(*order)
    next_best_value = zeroifnull(lead("value_per_kg").over(container_window))
    priority = ((col("value_per_kg") - next_best_value / 2) * 10_000).cast("long")
    tiebreaker = pmod(xxhash64("container_id"), lit(_TIEBREAK_BUCKETS))
    rank_columns = {
        "turn": tiebreaker - priority * _TIEBREAK_BUCKETS,
        "choice": row_number().over(container_window),
    }
    return open_offers.withColumns(rank_columns).filter("choice = 1")


def allocate_market_capacity(offers: DataFrame) -> DataFrame:
    """Choose at most one offer per container, within each market's `market_capacity_kg`.

    `offers` has one row per container and market, and is scanned on every iteration. Every market
    that receives a bid accepts at least one, so the loop terminates.
    """
    bid_timeline = Timeline(
        ("market",), ("turn", "container_id"), _TIEBREAK_BUCKETS_PER_SLICE
    )
    assignments = offers.limit(0)
    while True:
        used_capacity = assignments.groupBy("market").agg(
            F.sum("load_kg").alias("taken_kg")
        )
        open_offers = (
            offers.join(assignments, "container_id", "anti")
            .join(used_capacity, "market", "left")
            .withColumn("room_kg", expr("market_capacity_kg - zeroifnull(taken_kg)"))
            .filter("load_kg <= room_kg")
        )
        bids = materialize(_build_bids(open_offers), "bids")
        if bids.isEmpty():
            return assignments
        cumulative_bids = bid_timeline.running(bids, {"queued_kg": total("load_kg")})
        accepted_bids = cumulative_bids.filter("queued_kg <= room_kg").select(
            *offers.columns
        )
        assignments = assignments.unionByName(materialize(accepted_bids, "accepted"))


def plan_reroutes(
    at_risk: DataFrame,
    routes: DataFrame,
    prices: DataFrame,
    shipments: DataFrame,
    as_of_time: Column,
    days_of_intake: float = 1.0,
) -> DataFrame:
    """Return each at-risk container's assigned market and revenue, or the reason it is unassigned.

    Loads that are `DELIVERED` or `EXPIRED` by `as_of_time` use no capacity and earn no revenue.
    A market accepts at most `days_of_intake` times its mean daily intake on top of its normal
    volume. Markets with no shipment history default to one average load per day.
    """
    mean_load_kg = compute_mean_load_kg(shipments)
    loads = materialize(
        with_load_weights(at_risk, shipments, mean_load_kg, as_of_time), "loads"
    )
    active_loads = loads.filter("closed IS NULL")
    eligible_offers = find_reachable_offers(active_loads, routes, prices).filter(
        "value_per_kg > 0"
    )
    offer_order = [
        *desc_nulls_last("value_per_kg"),
        *asc_nulls_last("travel_time_hours"),
    ]
    capacity = floor(coalesce("intake_kg", lit(mean_load_kg)) * days_of_intake)
    offers = materialize(
        first_per_group(eligible_offers, ["container_id", "market"], offer_order)
        .join(compute_mean_daily_intake(shipments), "market", "left")
        .select(
            "container_id",
            "load_kg",
            "market",
            "travel_time_hours",
            "value_per_kg",
            capacity.alias("market_capacity_kg"),
        ),
        "offers",
    )
    status = (
        when(isnotnull("closed"), col("closed"))
        .when(isnotnull("market"), "ASSIGNED")
        .when(isnotnull("count"), "MARKETS_FULL")
        .otherwise("NO_MARKET_IN_REACH")
    )
    return (
        loads.join(offers.groupBy("container_id").count(), "container_id", "left")
        .join(allocate_market_capacity(offers).drop("load_kg"), "container_id", "left")
        .select(
            *loads.drop("closed").columns,
            status.alias("plan_status"),
            col("market").alias("assigned_market"),
            "travel_time_hours",
            "value_per_kg",
            expr("value_per_kg * load_kg").cast("decimal(30,2)").alias("revenue_usd"),
            "market_capacity_kg",
        )
    )


def capacity_limited_reroute_plan(
    spark: SparkSession,
    data_dir: str,
    days_of_intake: float = 1.0,
    as_of: datetime | None = None,
) -> DataFrame:
    """Allocate at-risk loads to reachable markets, aiming for high revenue within capacity limits.

    The plan is computed at `as_of`, which defaults to the latest ingestion time.
    """
    readings, routes, prices = read_route_inputs(spark, data_dir)
    readings, as_of_time = get_readings_as_of(readings, as_of)
    at_risk = get_at_risk_containers(readings, routes)
    shipments = SHIPMENTS.read(spark, data_dir)
    return plan_reroutes(at_risk, routes, prices, shipments, as_of_time, days_of_intake)
