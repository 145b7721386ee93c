"""Small synthetic inputs and hand-calculated expected results for each report.

Timestamps are minute offsets from the start of 1 March 2025, and dates are days of that month.
"""

from decimal import Decimal

from frostline.plans.shipments.coverage import FACTORY_DEFAULT_ID
from tests.support import make_messages, timestamp_at_minute, make_reading

MINUTES_PER_DAY = 1440
LOAD = ("Avocado", "Farm", "Port")


def _optional_timestamp(minute):
    return None if minute is None else timestamp_at_minute(minute)


def at(event_minute, temperature=5.0, container_id="C-1", loaded=None, **overrides):
    """Build a reading whose ingestion time (`loaded`) defaults to its event time."""
    timestamps = {
        "event_timestamp": _optional_timestamp(event_minute),
        "ingested_at": _optional_timestamp(loaded or event_minute),
    }
    return make_reading(
        container_id=container_id, temperature_c=temperature, **timestamps, **overrides
    )


def make_shipment(
    shipment_id,
    container_id,
    start_minute,
    end_minute,
    load_kg=1000,
    spoiled=None,
    destination="Port",
):
    return (
        shipment_id,
        container_id,
        *LOAD[:2],
        destination,
        _optional_timestamp(start_minute),
        _optional_timestamp(end_minute),
        load_kg,
        spoiled,
    )


def make_price(market, price, premium="1"):
    return "Avocado", market, price and Decimal(price), Decimal(premium)


def update(update_id, effective_minute, price, market="Port", withdrawn=False):
    return (
        update_id,
        *make_price(market, price),
        timestamp_at_minute(effective_minute),
        withdrawn,
    )


# From Farm, Port takes 10 hours, Hall has the shortest distance and Isle the shortest travel time.
ROUTES = [
    ("Farm", "Port", 500.0, 10.0),
    ("Farm", "Hall", 100.0, 6.0),
    ("Farm", "Isle", 200.0, 3.0),
]
PRICES = [make_price("Hall", "4", "1.1"), make_price("Isle", "4.2")]
NETWORK = {"route_distances": ROUTES, "market_prices": PRICES}

# Job name -> (input readings, other input tables, expected rows).
CASES = {
    "alternative_markets": (
        [at(0), at(10)],
        NETWORK,
        [
            ("C-1", *LOAD, "Hall", 100, 6, 4, 1.1, 1, 2),
            ("C-1", *LOAD, "Isle", 200, 3, 4.2, 1, 2, 1),
        ],
    ),
    "approx_chatty_containers": (
        [at(0)] * 2999 + [at(0, 5, "C-2")],
        {},
        [(1, "C-1", 2999, 3000)],
    ),
    "best_reachable_market": (
        [at(0, 16), at(0, 16, "C-2"), at(5, 5, "C-2")],
        NETWORK,
        [("C-1", *LOAD, 8, "Hall", 6, 4.4)],
    ),
    "cargo_at_risk_daily": (
        [
            at(1320, 16),
            at(1321, 16, "C-2"),
            at(1400, 5, loaded=MINUTES_PER_DAY + 1),
            at(1100, 16, "C-3"),
        ],
        {
            **NETWORK,
            "shipments": [
                make_shipment(1, "C-1", 1200, 2 * MINUTES_PER_DAY + 1),
                make_shipment(2, "C-2", 1200, 2 * MINUTES_PER_DAY, None),
                make_shipment(3, "C-3", MINUTES_PER_DAY, MINUTES_PER_DAY + 1, 700),
            ],
        },
        [
            (MINUTES_PER_DAY, "Port", "AT RISK", 1, 1000),
            (MINUTES_PER_DAY, "Port", "WARNING", 1, None),
            (MINUTES_PER_DAY, "Port", "UNOBSERVED", 1, 700),
            (2 * MINUTES_PER_DAY, "Port", "SAFE", 1, 1000),
        ],
    ),
    "container_id_variants": (
        [at(0), at(5, 5, " c-1"), at(9, 5, " c-1"), at(0, 5, "C-2")],
        {},
        [("C-1", "C-1", 2, 1, 0, 0, False), (" c-1", "C-1", 2, 2, 5, 9, True)],
    ),
    "container_summary_refresh": (
        [
            at(0, 4),
            at(9, 8, loaded=21 * MINUTES_PER_DAY),
            at(0, 5, "old"),
            at(None, None, "new"),
        ],
        {},
        [
            ("C-1", "Avocado", 9, 6, 70, "updated"),
            ("old", "Avocado", 0, 5, 70, "unchanged"),
            ("new", "Avocado", None, None, 70, "inserted"),
        ],
    ),
    "container_trips": (
        [at(0), at(720, 13), at(1441), at(1442, destination="Hall")],
        {},
        [
            ("C-1", 1, "Farm", "Port", 0, 720, 2, 1, 13),
            ("C-1", 2, "Farm", "Port", 1441, 1441, 1, 0, 5),
            ("C-1", 3, "Farm", "Hall", 1442, 1442, 1, 0, 5),
        ],
    ),
    "fleet_risk_rollup": (
        [at(0, 20), at(5, 11), at(0, 13, "C-2", commodity=None)],
        {},
        [
            ("commodity_destination", "Avocado", "Port", 1, 0, 1, 0),
            ("commodity_destination", None, "Port", 1, 1, 0, 0),
            ("commodity", "Avocado", None, 1, 0, 1, 0),
            ("commodity", None, None, 1, 1, 0, 0),
            ("destination", None, "Port", 2, 1, 1, 0),
            ("all", None, None, 2, 1, 1, 0),
        ],
    ),
    "health_status_changes": (
        [at(0), at(10, 8.004, "c-1"), at(20), at(20, 12.005), at(900, 13)],
        {},
        [
            ("C-1", 0, "OPTIMAL", None, 20, 2),
            ("C-1", 20, "HIGH_RISK", "OPTIMAL", None, 2),
        ],
    ),
    "hourly_container_conditions": (
        [at(0, 4), at(59, 8, vibration_g=2.0), at(60, None), at(None)],
        {},
        [("C-1", 0, 2, 4, 6, 8, 70, 2), ("C-1", 60, 1, None, None, None, 70, 0.5)],
    ),
    "ingestion_lag_daily": (
        [at(10, loaded=11), at(5, loaded=15), at(20, loaded=22), at(31, loaded=30)],
        {},
        [(1, 4, 1, 1, 60, 600, 600)],
    ),
    "lane_risk_daily": (
        [at(0, 16), at(5, 16), at(0, 13, "C-2"), at(0, 5, None)],
        {"route_distances": ROUTES * 2},
        [(1, "Farm", "Port", 4, 2, 1, 2, 1)],
    ),
    "lane_travel_time_audit": (
        [],
        {
            **NETWORK,
            "shipments": [
                make_shipment(n, "C-1", 0, 60 * n) for n in (0, 9, 10, 11, 20)
            ],
        },
        [("Farm", "Port", 10, 4, 10.5, 20, 2)],
    ),
    "latest_container_status": (
        [at(30, 13), at(0, 20, loaded=60)],
        NETWORK,
        [("C-1", *LOAD, 13, 70, 0.5, 30, 16, 10, "WARNING")],
    ),
    "margin_opportunity_daily": (
        [at(0, 13), at(1, 13, "c-1"), at(2, 9), at(3, 5), at(4, commodity="Okra")],
        {},
        [(1, "Avocado", "Port", 4, (0.11 + 0.11 - 0.34 - 0.61) / 4, 2, 1)],
    ),
    "market_price_spread_daily": (
        [],
        {
            "price_updates": [
                update(1, 0, "9"),
                update(2, 10, "3"),
                update(3, 0, "4.5", "Hall"),
                update(4, 0, "1", "Isle"),
                update(5, 0, "1", "Isle", withdrawn=True),
            ]
        },
        [("Avocado", 1, 2, "Port", 3, "Hall", 4.5, 1.5)],
    ),
    "message_schema_profile": (
        [],
        {
            "telemetry_messages": make_messages(
                [{"origin": "7"}, {"origin": "x", "gps": {}}, "{"]
            )
        },
        [("origin", "string", True, 2, 0, 1), ("gps", "object", False, 1, 1, 1)],
    ),
    "multi_hop_reroute": (
        [at(0, 16)],
        {
            "route_distances": [
                *ROUTES,
                ("Isle", "Cape", 1.0, 4.5),
                ("Isle", "Far", 1.0, 5.0),
            ],
            "market_prices": [*PRICES, make_price("Cape", "5"), make_price("Far", "9")],
        },
        [("C-1", 3, "Cape", 5, 7.5)],
    ),
    "price_book_coverage": (
        [at(0), at(0, 5, "c-1"), at(0, commodity="mango")],
        {},
        [
            ("Avocado", 4.5, 3.8, 31, 2, 1),
            ("Mango", 3.2, 2.7, 31, 0, 0),
            ("Banana", 1.8, 1.4, 31, 0, 0),
            ("Tomato", 2.1, 1.6, 31, 0, 0),
            ("mango", None, None, None, 1, 1),
        ],
    ),
    "price_history_periods": (
        [],
        {
            "price_updates": [
                update(1, 0, "3"),
                update(2, 10, "9"),
                update(3, 10, "3"),
                update(4, 20, "3", withdrawn=True),
                update(5, 30, "3"),
            ]
        },
        [("Avocado", "Port", 0, 20, 3, 1), ("Avocado", "Port", 30, None, 3, 1)],
    ),
    "readings_priced_at_event_time": (
        [
            at(None),
            at(9),
            at(10),
            at(3 * MINUTES_PER_DAY),
            at(5 * MINUTES_PER_DAY),
            at(400 * MINUTES_PER_DAY),
        ],
        {
            "price_updates": [
                update(1, 10, "2"),
                update(2, 10, "3"),
                update(3, 4 * MINUTES_PER_DAY, "3", withdrawn=True),
                update(4, 5 * MINUTES_PER_DAY + 1, "4"),
            ]
        },
        [
            ("C-1", "Avocado", "Port", *values)
            for values in [
                (None, None, None, None),
                (9, None, None, None),
                (10, 3, 1, 10),
                (3 * MINUTES_PER_DAY, 3, 1, 10),
                (5 * MINUTES_PER_DAY, None, None, None),
                (400 * MINUTES_PER_DAY, 4, 1, 5 * MINUTES_PER_DAY + 1),
            ]
        ],
    ),
    "recommendation_changes": (
        [
            at(0),
            at(0, 5, "same"),
            at(21 * MINUTES_PER_DAY, 16),
            at(21 * MINUTES_PER_DAY, 5, "new"),
        ],
        NETWORK,
        [
            (
                "C-1",
                "advice_changed",
                "Hall",
                "Isle",
                "NO ACTION",
                "REROUTE RECOMMENDED",
            ),
            ("new", "new", None, "Hall", None, "NO ACTION"),
        ],
    ),
    "reference_data_gaps": (
        [at(0), at(5, origin="Moor")],
        {"route_distances": ROUTES, "market_prices": [make_price("Port", None)] * 2},
        [
            ("route", "Moor", "Port", "no_row", 1, 1, 5),
            ("price", "Avocado", "Port", "no_value", 2, 1, 5),
        ],
    ),
    "reference_key_conflicts": (
        [at(0), at(0)],
        {
            "route_distances": [*ROUTES, ROUTES[0]],
            "market_prices": [*PRICES, make_price("Hall", "7")],
        },
        [
            ("route_distances", "Farm", "Port", 2, 1, 2),
            ("market_prices", "Avocado", "Hall", 2, 2, 0),
        ],
    ),
    "repair_container_ids": (
        [
            at(0, 5, " c-9"),
            *(at(minute, 5, FACTORY_DEFAULT_ID) for minute in (10, 20, 31)),
        ],
        {
            "shipments": [
                make_shipment(1, "C-1", 0, 20),
                make_shipment(2, "c-1", 5, 15),
                make_shipment(3, "C-2", 20, 30),
            ]
        },
        [
            (" c-9", *LOAD, 5, 70, 0.5, 0, 0, "C-9", "respelt"),
            (FACTORY_DEFAULT_ID, *LOAD, 5, 70, 0.5, 10, 10, "C-1", "attributed"),
            (
                FACTORY_DEFAULT_ID,
                *LOAD,
                5,
                70,
                0.5,
                20,
                20,
                FACTORY_DEFAULT_ID,
                "ambiguous",
            ),
            (
                FACTORY_DEFAULT_ID,
                *LOAD,
                5,
                70,
                0.5,
                31,
                31,
                FACTORY_DEFAULT_ID,
                "unmatched",
            ),
        ],
    ),
    "reroute_alert_audit": (
        [
            at(0, 16, "silent"),
            at(120, 16, "fresh"),
            at(None, 16, "undated"),
            at(600, 5, "newest"),
        ],
        NETWORK,
        [
            ("silent", "REROUTE RECOMMENDED", "Isle", 10, 8, 3, "stale"),
            ("undated", "REROUTE RECOMMENDED", "Isle", None, 8, 3, "undated"),
        ],
    ),
    "reroute_from_latest_reading": (
        [at(0, 16), at(10)],
        NETWORK,
        [("C-1", *LOAD, "Hall", 5, 70, "SAFE", 100, 6, 4, 1.1, "NO ACTION", 10)],
    ),
    "resampled_temperature": (
        [at(10, 2), at(30, 6), at(30, 1), at(91, 9)],
        {},
        [("C-1", 15, 3, True), ("C-1", 30, 6, False)],
    ),
    "risk_model_agreement": (
        [at(0), at(0), at(0, 9), at(0, 12.004)],
        {},
        [
            ("Avocado", "LOW", "OPTIMAL", 2, 0.5, True),
            ("Avocado", "LOW", "MEDIUM_RISK", 1, 0.25, False),
            ("Avocado", "HIGH", "MEDIUM_RISK", 1, 0.25, False),
        ],
    ),
    "risk_threshold_backtest": (
        [at(0, 12), at(0, 5, "C-2", humidity_pct=90.0), at(99, 20, "C-2")],
        {
            "shipments": [
                make_shipment(1, "C-1", 0, None, spoiled=True),
                make_shipment(2, "C-2", 0, 9, spoiled=False),
            ]
        },
        [
            (
                temp_threshold,
                humidity_threshold,
                true_positives,
                false_positives,
                1 - true_positives,
                1 - false_positives,
            )
            for temp_threshold, true_positives in [(8, 1), (10, 1), (12, 0), (15, 0)]
            for humidity_threshold, false_positives in [(85, 1), (90, 0), (95, 0)]
        ],
    ),
    "rolling_temperature": (
        [at(0, 9), at(30, 1), at(30, 3), at(60, 5)],
        {},
        [("C-1", 0, 9, 1, 9, 9), ("C-1", 30, 3, 2, 6, 9), ("C-1", 60, 5, 2, 4, 5)],
    ),
    "sensor_silences": (
        [at(0), at(60, 6), at(60, 7), at(90, destination="Hall"), at(121, None)],
        {},
        [("C-1", "Farm", "Port", 60, 121, 61, 7, None)],
    ),
    "shipment_cold_chain_report": (
        [at(0, 0), at(60, 20), at(30, 99, vibration_g=3.0), at(61, 30)],
        {
            "shipments": [
                make_shipment(1, "C-1", 0, 60),
                make_shipment(2, "C-2", 0, None),
            ]
        },
        [(1, 3, 2, 0, 20, 14.8161, 3), (2, 0, 0, None, None, None, None)],
    ),
    "shipment_cumulative_spoilage": (
        [at(60, 5), at(180, 9), at(180, 13), at(240, 9), at(300, 20)],
        {
            "shipments": [
                make_shipment(1, "C-1", 0, 300),
                make_shipment(2, "C-1", 0, None),
            ]
        },
        [(1, 2, 1, 1, 0.98 * 0.98 * 0.92 * 0.82)],
    ),
    "shipment_reroute_gain": (
        [at(-1, 20), at(10, 12.004), at(30, 12.005), at(40, 20)],
        {
            "shipments": [
                make_shipment(1, "C-1", 0, 120),
                make_shipment(2, "C-1", 0, 29),
            ]
        },
        [(1, "Avocado", 30, 0.11, 110, 1.5)],
    ),
    "stranded_containers": (
        [at(0, 16), at(5, 13), at(9, 5)],
        {"route_distances": ROUTES[:1]},
        [("C-1", "Farm", "Port", 1, 1, 8, 5)],
    ),
    "stuck_sensor_runs": (
        [
            *(at(n, 3) for n in range(6)),
            at(2.5, None),
            *(at(n // 2, 4) for n in range(20, 30)),
        ],
        {},
        [("C-1", 0, 5, 6, 3)],
    ),
    "temperature_excursions": (
        [at(0, 13), at(60, 5), at(60, 15), at(121, 14), at(130, 12), at(140, 13)],
        {},
        [
            ("C-1", 0, 60, 60, 2, 15),
            ("C-1", 121, 121, 0, 1, 14),
            ("C-1", 140, 140, 0, 1, 13),
        ],
    ),
    "top_risk_containers": (
        [at(0, 13)] * 5
        + [at(0)] * 15
        + [at(0, 13, "few")] * 19
        + [at(0, 13, "bad")] * 20,
        {},
        [("Avocado", 1, "bad", 20, 20, 1), ("Avocado", 2, "C-1", 20, 5, 0.25)],
    ),
    "unmonitored_shipments": (
        [at(5), at(15, 5, "c-2"), at(15, 5, FACTORY_DEFAULT_ID)],
        {
            "shipments": [
                make_shipment(1, "C-1", 0, 20),
                make_shipment(2, "C-2", 0, 20),
                make_shipment(3, "C-3", 0, None),
                make_shipment(4, "C-4", 0, 20, destination="Hall"),
                make_shipment(5, "C-5", 20, 0),
            ]
        },
        [
            (2, "C-2", 1, 1, "misspelt_id"),
            (3, "C-3", 0, 1, "factory_id"),
            (4, "C-4", 0, 0, "no_signal"),
            (5, "C-5", 0, 0, "faulty_booking"),
        ],
    ),
    "vibration_shock_aftermath": (
        [
            at(-1),
            at(0, 2),
            at(120, 4, vibration_g=6.0),
            at(240, 9, vibration_g=5.0),
            at(241),
        ],
        {},
        [("C-1", 120, 6, 2, 1, 3, 9)],
    ),
}
