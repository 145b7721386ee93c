"""Generate small synthetic tables by randomly sampling edge-case values."""

import random
from datetime import datetime, timedelta
from decimal import Decimal

from frostline.plans.shipments.coverage import FACTORY_DEFAULT_ID
from tests.support import event, make_messages, write_tables

CONTAINERS = [FACTORY_DEFAULT_ID] * 5 + [
    "C-1",
    "c-1",
    " C-1",
    "É-2",
    "é-2",
    "C-3",
    "C-4",
    "",
    None,
]
COMMODITIES = ["Avocado"] * 6 + [
    "Mango",
    "Mango",
    "Banana",
    "Tomato",
    "mango",
    "Okra",
    None,
]
PLACES = (
    ["Port"] * 4
    + ["Farm"] * 3
    + ["Hall", 'Gate "2", East', "Öst", "Port ", "Isle", None]
)
TEMPERATURES = [
    None,
    -127.0,
    -20.0,
    0.0,
    1.005,
    5.0,
    7.125,
    8.0,
    8.005,
    10.0,
    10.01,
    12.0,
    12.004,
]
TEMPERATURES += [12.005, 13.0, 15.0, 15.01, 50.0, 85.0]
HUMIDITIES = [70.0] * 12 + [None, 85.0, 85.004, 85.005, 90.0, 90.01, 95.0, 95.01, 250.0]
VIBRATIONS = [0.5] * 12 + [None, 0.0625, 5.0, 5.001, 8.0]
PRICES = [None, *map(Decimal, ["1.00", "1.00", "2.25", "4.50"])]
PREMIUMS = [None, *map(Decimal, ["0.90", "1.00", "1.00", "1.10"])]
HOURS = [None, -1.0, 0.0, 2.0, 2.0, 5.5, 8.0, 16.0, 24.0, 48.0]
DISTANCES = [None, 2.0, 100.0, 100.0, 250.5]

# Evenings before a daylight-saving transition and before each cutoff date used by a job.
BASE_TIMESTAMPS = [datetime(2025, 3, day, 22) for day in (8, 14, 19, 21)]
ONE_MICROSECOND = timedelta(microseconds=1)
STEPS = [
    timedelta(minutes=m) for m in (0, 0, 0.25, 1, 7, 15, 15, 15, 30, 60, 60, 120)
] + [ONE_MICROSECOND]
LONG_STEPS = [
    timedelta(hours=12),
    timedelta(hours=12) + ONE_MICROSECOND,
    timedelta(hours=1) + ONE_MICROSECOND,
]
INGESTION_LAGS = [
    timedelta(seconds=s) for s in (-0.5, 0, 1, 1, 2.5, 900, 3600, 300_000)
]

# Malformed payloads, and values that are invalid for at least one field.
MALFORMED_PAYLOADS = [
    None,
    "",
    "null",
    "42",
    "[]",
    "{}",
    "{",
    "RESTART",
    "{'a': 1}",
    '{"a": 1} x',
]
EDGE_CASE_VALUES = [
    None,
    True,
    7,
    50.01,
    float("nan"),
    "7.5",
    "",
    "7,5",
    "NaN",
    "x" * 51,
    "x" * 101,
]
EDGE_CASE_VALUES += [
    [1],
    {"raw": 1},
    "2025-02-30T00:00:00",
    "2025-03-09T02:30:00.1234567-03:30",
]


def _generate_timestamps(rng, count):
    """Yield ordered timestamps whose gaps hit the time thresholds used by the jobs."""
    timestamp = rng.choice(BASE_TIMESTAMPS)
    for _ in range(count):
        timestamp += rng.choice(STEPS if rng.random() < 0.95 else LONG_STEPS)
        yield timestamp


def _maybe_null(rng, value):
    return None if rng.random() < 0.04 else value


def _generate_readings(rng):
    rows = []
    for trip in range(70):
        container_id = rng.choice(CONTAINERS) if trip < 40 else f"T-{trip}"
        trip_fields = (
            container_id,
            rng.choice(COMMODITIES),
            rng.choice(PLACES),
            rng.choice(PLACES),
        )
        if trip < 6:
            trip_fields = (FACTORY_DEFAULT_ID, "Avocado", "Farm", "Port")
        temperature = 5.0
        for timestamp in _generate_timestamps(
            rng, rng.randint(10, 30) if trip < 40 else 2
        ):
            if rng.random() < 0.35 or trip >= 40:
                temperature = rng.choice(TEMPERATURES)
            sensor_values = (
                temperature,
                rng.choice(HUMIDITIES),
                rng.choice(VIBRATIONS),
            )
            ingested_at = _maybe_null(rng, timestamp + rng.choice(INGESTION_LAGS))
            rows.append(
                (*trip_fields, *sensor_values, _maybe_null(rng, timestamp), ingested_at)
            )
    pre_epoch_rows = [
        (*row[:7], datetime(1969, 12, 31, 23, 50), row[8])
        for row in rng.sample(rows, 5)
    ]
    return rows + rng.sample(rows, 40) + [rows[3]] * 80 + pre_epoch_rows


def _generate_events(rng, readings):
    keys = list(event())
    for row in rng.sample(readings, 300):
        payload = dict(
            zip(keys, [*row[:7], row[7] and row[7].isoformat() + rng.choice(["", "Z"])])
        )
        fault_draw = rng.random()
        if fault_draw < 0.4:
            payload[rng.choice([*keys, "extra"])] = rng.choice(EDGE_CASE_VALUES)
        elif fault_draw < 0.5:
            payload = {
                key: value for key, value in payload.items() if rng.random() < 0.8
            }
        yield payload


def _generate_dead_letters(rng, readings):
    errors = [
        None,
        "Missing mandatory fields: x",
        "Temperature value out of bounds: 9",
        "timeout",
    ]
    dead_letters = [
        {"corrupted_event": e, "error": rng.choice(errors)}
        for e in _generate_events(rng, readings)
    ]
    return dead_letters + [
        {"corrupted_event": value, "error": errors[1]} for value in EDGE_CASE_VALUES
    ]


def _generate_price_updates(rng):
    rows = []
    for _ in range(25):
        key = (rng.choice(COMMODITIES), rng.choice(PLACES))
        for timestamp in _generate_timestamps(rng, 20):
            values = (rng.choice(PRICES), rng.choice(PREMIUMS))
            withdrawn = rng.choice([False] * 5 + [True, None])
            rows.append((*key, *values, _maybe_null(rng, timestamp), withdrawn))
    rng.shuffle(rows)
    updates = [(update_id, *row) for update_id, row in enumerate(rows)]
    return updates + rng.sample(updates, 40)


def _generate_shipments(rng):
    for shipment_id in range(120):
        trip_fields = [
            rng.choice(values) for values in (CONTAINERS, COMMODITIES, PLACES, PLACES)
        ]
        dispatched_at = rng.choice(BASE_TIMESTAMPS) + rng.choice(STEPS)
        arrived_at = dispatched_at + rng.choice(
            [*STEPS, *LONG_STEPS * 4, -ONE_MICROSECOND]
        )
        timestamps = (
            _maybe_null(rng, dispatched_at),
            rng.choice([arrived_at] * 6 + [None]),
        )
        inspection = (
            rng.choice([True, False, None]),
            rng.choice([None, 0.0, 2.5, 40.0, 100.0]),
        )
        yield (
            shipment_id,
            *trip_fields,
            *timestamps,
            rng.choice([None, 0, 900, 18_000]),
            *inspection,
        )


def write_edge_case_tables(data_dir, seed=1):
    """Write all input tables to `data_dir` and return its path."""
    rng = random.Random(seed)

    def sample_rows(count, *column_values):
        return [
            tuple(rng.choice(values) for values in column_values) for _ in range(count)
        ]

    readings = _generate_readings(rng)
    return write_tables(
        data_dir,
        raw_telemetry=readings,
        telemetry_messages=make_messages(
            [*_generate_events(rng, readings), *MALFORMED_PAYLOADS]
        ),
        dead_letter_messages=make_messages(
            [*_generate_dead_letters(rng, readings), *MALFORMED_PAYLOADS]
        ),
        route_distances=sample_rows(
            45, PLACES[:-2] + [None], PLACES[3:], DISTANCES, HOURS
        ),
        market_prices=sample_rows(50, COMMODITIES, PLACES[3:], PRICES, PREMIUMS),
        price_updates=_generate_price_updates(rng),
        shipments=list(_generate_shipments(rng)),
    )
