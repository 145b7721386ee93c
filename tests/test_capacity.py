"""Tests that the capacity-limited plan is feasible, maximal and near-optimal."""

import random
from collections import Counter, defaultdict
from decimal import Decimal
from itertools import product

import pytest

from frostline import jobs
from frostline.plans.routing.capacity import allocate_market_capacity
from frostline.plans.routing.sql import CONTAINERS_AT_RISK, REACHABLE_OFFERS
from frostline.sources.tables import create_literal_df
from tests.support import timestamp_at_minute, make_reading, run_sql, write_tables

CLOSED_STATUSES = ("DELIVERED", "EXPIRED")
OFFERS_SCHEMA = (
    "container_id string, load_kg int, market string, travel_time_hours double, "
    "value_per_kg decimal(21,4), market_capacity_kg bigint"
)


def brute_force_max_revenue(offers):
    """Return the maximum revenue over all feasible assignments of at most one offer per container."""
    choices = defaultdict(lambda: [None])
    for offer in offers:
        choices[offer[0]].append(offer)
    max_revenue = 0
    for plan in product(*choices.values()):
        allocated_kg, revenue = Counter(), 0
        for _, load_kg, market, _, value_per_kg, capacity in filter(None, plan):
            allocated_kg[market, capacity] += load_kg
            revenue += load_kg * value_per_kg
        if all(load_kg <= capacity for (_, capacity), load_kg in allocated_kg.items()):
            max_revenue = max(max_revenue, revenue)
    return max_revenue


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir", "empty_dir"])
def test_plan_is_feasible_and_no_unassigned_load_fits(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    rows = jobs.capacity_limited_reroute_plan(spark, data_dir).collect()
    at_risk_ids = run_sql(data_dir, CONTAINERS_AT_RISK)["container_id"].to_pylist()
    assert sorted(row.container_id for row in rows) == sorted(at_risk_ids)

    offers = defaultdict(set)
    for container_id, *offer in map(
        dict.values, run_sql(data_dir, REACHABLE_OFFERS).to_pylist()
    ):
        offers[container_id].add(tuple(offer))
    assigned = [row for row in rows if row.plan_status == "ASSIGNED"]
    remaining_kg = {row.assigned_market: row.market_capacity_kg for row in assigned}
    for row in assigned:
        offer = (row.assigned_market, row.travel_time_hours, row.value_per_kg)
        assert offer in offers[row.container_id]
        remaining_kg[row.assigned_market] -= row.load_kg
    assert all(capacity_kg >= 0 for capacity_kg in remaining_kg.values())
    for row in (
        row for row in rows if row.plan_status not in ("ASSIGNED", *CLOSED_STATUSES)
    ):
        assert (row.plan_status == "MARKETS_FULL") == bool(offers[row.container_id])
        assert all(
            remaining_kg.get(market, 0) < row.load_kg
            for market, *_ in offers[row.container_id]
        )


def test_unlimited_capacity_assigns_each_load_to_best_market(spark, sample_dir):
    plan = jobs.capacity_limited_reroute_plan(
        spark, sample_dir, days_of_intake=1000
    ).collect()
    best_markets = jobs.best_reachable_market(spark, sample_dir).collect()
    closed_ids = {
        row.container_id for row in plan if row.plan_status in CLOSED_STATUSES
    }
    assert len(closed_ids) < len(plan)
    assert {row.container_id: row.assigned_market for row in plan} == {
        row.container_id: None if row.container_id in closed_ids else row.best_market
        for row in best_markets
    }


def test_only_in_transit_loads_consume_capacity(spark, tmp_path):
    def make_warm_reading(container_id, hour):
        timestamps = {
            "event_timestamp": timestamp_at_minute(60 * hour),
            "ingested_at": timestamp_at_minute(60 * hour),
        }
        return make_reading(container_id=container_id, temperature_c=20.0, **timestamps)

    def run_plan(**options):
        plan = jobs.capacity_limited_reroute_plan(spark, data_dir, **options).collect()
        return {row.container_id: (row.plan_status, row.revenue_usd) for row in plan}

    lane = ("Avocado", "Farm", "Port")
    data_dir = write_tables(
        tmp_path,
        raw_telemetry=[
            make_warm_reading("silent", 0),
            make_warm_reading("arrived", 9),
            make_warm_reading("moving", 12),
        ],
        route_distances=[("Farm", "Port", 900.0, 10.0), ("Farm", "Hall", 100.0, 2.0)],
        market_prices=[("Avocado", "Hall", Decimal(2), Decimal(1))],
        shipments=[
            (
                1,
                "arrived",
                *lane,
                timestamp_at_minute(0),
                timestamp_at_minute(660),
                1000,
            ),
            (2, "moving", *lane, timestamp_at_minute(0), None, 1000),
        ],
    )
    expired = ("EXPIRED", None)
    assigned = ("ASSIGNED", 2000)
    assert run_plan() == {
        "silent": expired,
        "arrived": ("DELIVERED", None),
        "moving": assigned,
    }
    assert run_plan(as_of=timestamp_at_minute(600)) == {
        "silent": expired,
        "arrived": assigned,
    }


def test_contested_market_goes_to_load_without_alternative(spark):
    offers = [
        ("flexible", 10, "Port", 1.0, Decimal(5), 10),
        ("flexible", 10, "Hall", 1.0, Decimal(4), 10),
        ("bound", 10, "Port", 1.0, Decimal(4), 10),
    ]
    plan = allocate_market_capacity(
        create_literal_df(spark, offers, OFFERS_SCHEMA)
    ).collect()
    assert {row.container_id: row.market for row in plan} == {
        "flexible": "Hall",
        "bound": "Port",
    }


def test_revenue_is_close_to_brute_force_optimum(spark):
    rng = random.Random(11)
    regional_offers = []
    for region in range(25):
        weights = {f"load {region}-{n}": rng.randint(8, 27) for n in range(6)}
        capacities = {f"market {region}-{n}": rng.randint(15, 60) for n in range(3)}
        regional_offers.append(
            [
                (
                    load,
                    weights[load],
                    market,
                    1.0,
                    Decimal(rng.randint(1, 6)),
                    capacities[market],
                )
                for load, market in product(weights, capacities)
                if rng.random() < 0.7
            ]
        )
    plan = allocate_market_capacity(
        create_literal_df(spark, sum(regional_offers, []), OFFERS_SCHEMA)
    ).collect()
    revenue = sum(row.load_kg * row.value_per_kg for row in plan)
    assert 0.9 <= revenue / sum(map(brute_force_max_revenue, regional_offers)) <= 1
