"""The wire format. All payloads are made up, and many are corrupted on purpose."""

import json
import random
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql.functions import lit

from frostline import jobs
from frostline.plans.ingest import messages
from frostline.plans.ingest.messages import WIRE_KEYS, decode_messages, encode_readings
from frostline.sources.tables import (
    RAW_TELEMETRY,
    READING_COLUMNS,
    TELEMETRY_MESSAGES,
    create_literal_df,
)
from frostline.sources.topics import messages_from_kafka
from tests.support import (
    event,
    create_df,
    make_messages,
    make_reading,
    collect_records,
    write_tables,
)

NAN = float("nan")
VALID_PAYLOAD = json.dumps(event())
PAYLOADS_BY_REASON = {
    None: [
        event(temperature_c=-20),
        event(origin="Infinity", commodity='"INF\\', extra=NAN),
        event(temperature_c=50.0),
        event(humidity_pct=None, container_id=None, timestamp=None),
        event(humidity_pct=250, extra={"temperature_c": 99}),
        event(vibration_g="-.5e1", container_id="é" * 50, origin="🚚" * 100),
        f" \n{json.dumps(event(), indent=2)}\r\n",
    ],
    "malformed": [
        None,
        "",
        "null",
        '"ping"',
        VALID_PAYLOAD[:-1],
        f"[{VALID_PAYLOAD}]",
        f"{VALID_PAYLOAD} x",
        f"{VALID_PAYLOAD}{VALID_PAYLOAD}",
        f"{VALID_PAYLOAD},{VALID_PAYLOAD}",
        f"{VALID_PAYLOAD},null]",
        f"{VALID_PAYLOAD},null]}}",
        f'{VALID_PAYLOAD},null],"x":[{{}}',
        f'{{}}],"elements":[{{}},{VALID_PAYLOAD}',
        VALID_PAYLOAD.replace("}", ', "x": +INF}'),
        VALID_PAYLOAD.replace("}", ', "x": ["\\"", -Infinity]}'),
        event(humidity_pct=float("inf")),
        VALID_PAYLOAD.replace("}", ",}"),
        VALID_PAYLOAD.replace('"', "'"),
        VALID_PAYLOAD.replace("5.0", "05.0"),
        VALID_PAYLOAD.replace('Farm"', "Farm\t"),
    ],
    "missing_fields": [
        {},
        event(without=["humidity_pct"], temperature_c=99),
        event(without=["timestamp"], Timestamp="2025-03-01T00:00:00Z"),
        {"nested": event()},
    ],
    "out_of_bounds": [
        event(temperature_c=value)
        for value in (-20.01, 50.01, NAN, None, "7.5", True, [7])
    ],
    "unloadable": [
        event(container_id="x" * 51),
        event(destination="x" * 101),
        event(commodity=7),
        *[
            event(humidity_pct=v)
            for v in ("", "7,5", "7d", "NaN", "1e999", NAN, False, {})
        ],
        *[
            event(timestamp=text)
            for text in (
                "2025-02-30T00:00:00",
                "2025-03-01T24:00:00",
                "2025-03-01 00:00:00",
                "2025-03-01T00:00:00\n",
                "2025-03-01T00:00:00+0100",
                "2025-03-01",
                1740787200,
            )
        ],
    ],
}


def decode(spark, payloads, **options):
    decoded_df = decode_messages(
        create_df(spark, TELEMETRY_MESSAGES, make_messages(payloads)), **options
    )
    return decoded_df.orderBy("message_id").collect()


def read_topic_lines(topics_dir, topic):
    part_files = sorted(Path(topics_dir).glob(f"*/topic={topic}/part-*"))
    contents = [path.read_text("utf-8") for path in part_files]
    return "".join(contents).split("\n")[:-1]


@pytest.mark.parametrize("reason", PAYLOADS_BY_REASON)
def test_assigns_first_matching_rejection_reason(spark, reason):
    for row in decode(spark, PAYLOADS_BY_REASON[reason]):
        assert row.reason == reason, row.payload
        assert (row.error is None) == (reason is None)


def test_malformed_detection_matches_python_json_on_fuzzed_payloads(spark):
    rng = random.Random(1)
    fuzz_tokens = [*'{}[]",:\\ \t\n\x000-+.e/', "", "null", "NaN"]

    def generate_fuzzed_payload():
        start = rng.randrange(len(VALID_PAYLOAD) + 1)
        return (
            VALID_PAYLOAD[:start]
            + rng.choice(fuzz_tokens)
            + VALID_PAYLOAD[start + rng.choice([0, 1, 3]) :]
        )

    for row in decode(spark, [generate_fuzzed_payload() for _ in range(20_000)]):
        try:
            is_json_object = isinstance(json.loads(row.payload), dict)
        except ValueError:
            is_json_object = False
        assert (row.reason != "malformed") == is_json_object, row.payload


def test_error_messages_identify_invalid_fields_and_values(spark):
    payloads = [
        event(without=["vibration_g", "commodity"]),
        event(temperature_c="7.5"),
        event(temperature_c=None),
        event(origin=1, timestamp="soon"),
    ]
    assert [row.error for row in decode(spark, payloads)] == [
        "Missing mandatory fields: commodity,vibration_g",
        'Temperature value out of bounds: "7.5"',
        "Temperature value out of bounds: null",
        "Values do not fit the raw table: origin,timestamp",
    ]


def test_accepts_any_finite_temperature_when_check_is_disabled(spark):
    payloads = [event(temperature_c=value) for value in (-127, "7.5", None, True, NAN)]
    rows = decode(spark, payloads, check_temperature=False)
    assert [row.temperature_c for row in rows[:3]] == [-127.0, 7.5, None]
    assert [row.reason for row in rows] == [
        None,
        None,
        None,
        "unloadable",
        "unloadable",
    ]


def test_timestamps_are_converted_to_utc_and_truncated_to_microseconds(spark):
    suffixes = ["", "Z", "+05:30", "-03:30", ".1234569"]
    rows = decode(
        spark, [event(timestamp=f"2025-03-01T00:00:00{suffix}") for suffix in suffixes]
    )
    assert [row.event_timestamp for row in rows] == [
        datetime(2025, 3, 1),
        datetime(2025, 3, 1),
        datetime(2025, 2, 28, 18, 30),
        datetime(2025, 3, 1, 3, 30),
        datetime(2025, 3, 1, 0, 0, 0, 123_456),
    ]


def test_encode_decode_round_trip_is_lossless(spark, awkward_dir):
    edge_case = make_reading(
        container_id='a"\\\n\t🚚', temperature_c=1 / 3, vibration_g=1.5e-9
    )
    readings_df = RAW_TELEMETRY.read(spark, awkward_dir).union(
        create_df(spark, RAW_TELEMETRY, [edge_case])
    )
    encoded = collect_records(encode_readings(readings_df))
    for row, decoded in zip(
        encoded, decode(spark, [row["payload"] for row in encoded]), strict=True
    ):
        expected = {**row, "timestamp": row["timestamp_text"]}
        assert json.loads(row["payload"]) == {key: expected[key] for key in WIRE_KEYS}
        assert [decoded[name] for name in READING_COLUMNS] == [
            row[name] for name in READING_COLUMNS
        ]
        assert decoded.reason is None


def test_replayed_history_is_written_one_message_per_line(spark, awkward_dir, tmp_path):
    encoded = jobs.encode_telemetry_messages(spark, awkward_dir, tmp_path).collect()
    written = read_topic_lines(tmp_path / "topics", "iot_telemetry")
    assert sorted(written) == sorted(row.payload for row in encoded)


def test_each_message_is_routed_to_exactly_one_topic(spark, tmp_path):
    valid = event(origin="Öst\nDock")
    out_of_bounds = event(temperature_c=99)
    payloads = [
        json.dumps(valid, indent=2, ensure_ascii=False),
        out_of_bounds,
        '{"cut\noff',
        None,
    ]
    data_dir = write_tables(tmp_path / "in", telemetry_messages=make_messages(payloads))
    validated_df = jobs.validate_and_route_messages(spark, data_dir, tmp_path).orderBy(
        "message_id"
    )
    errors = [row.error for row in validated_df.collect()]

    topics_dir = tmp_path / "topics"
    assert [*map(json.loads, read_topic_lines(topics_dir, "iot_telemetry"))] == [valid]
    dead_letters = [*map(json.loads, read_topic_lines(topics_dir, "iot_telemetry_dlq"))]
    expected = [
        {"corrupted_event": p, "error": e} for p, e in zip(payloads[1:], errors[1:])
    ]
    assert sorted(dead_letters, key=repr) == sorted(expected, key=repr)


def test_kafka_records_become_messages_with_distinct_ids(spark):
    rows = [
        (partition, offset, "é".encode()) for partition in (0, 1) for offset in (0, 1)
    ]
    kafka_df = create_literal_df(
        spark, rows, "partition int, offset bigint, value binary"
    ).selectExpr("*", "TIMESTAMP '2025-03-01 05:30:00+05:30' AS timestamp")
    messages = messages_from_kafka(kafka_df).collect()
    assert len({row.message_id for row in messages}) == 4
    assert {(row.received_at, row.payload) for row in messages} == {
        (datetime(2025, 3, 1), "é")
    }


def test_valid_messages_use_fast_path_regardless_of_json_formatting(spark):
    valid_event = event(
        origin='Öst "Dock"\n', commodity=None, vibration_g=1.5e-9, humidity_pct=70
    )
    payloads = [
        json.dumps(valid_event),
        json.dumps(valid_event, separators=(",", ":"), ensure_ascii=False),
        json.dumps(valid_event, indent=2, sort_keys=True),
    ]
    parsed_df = messages.with_fast_path_readings(
        create_df(spark, TELEMETRY_MESSAGES, make_messages(payloads))
    )
    expected = {name: make_reading(**valid_event)[name] for name in READING_COLUMNS}
    assert [row["plain"] for row in collect_records(parsed_df)] == [expected] * 3


@pytest.mark.parametrize("check_temperature", [True, False])
def test_fast_path_matches_full_validation(spark, monkeypatch, check_temperature):
    rng = random.Random(2)
    numbers = [
        *"-0 -0.0 -0e0 0 5. .5 5e0 1E+1 1e99 1e400 9007199254740993 0.00000000000000000001".split(),
        *(
            f"{rng.uniform(-30, 60):.{rng.randrange(24)}{rng.choice('fe')}}"
            for _ in range(2000)
        ),
    ]
    strings = r"\ud83d \ude9a \ud83d\ude9a 🚚 \u0000 \u00e9 \u12 \/ \x \\ null Infinity".split()
    payloads = [
        *(payload for cases in PAYLOADS_BY_REASON.values() for payload in cases),
        *(
            VALID_PAYLOAD.replace(old, number)
            for old in ("5.0", "70.0")
            for number in numbers
        ),
        *(
            VALID_PAYLOAD.replace("Farm", text * repeats)
            for text in strings
            for repeats in (0, 1, 100, 101)
        ),
        VALID_PAYLOAD.replace("commodity", "origin"),
        VALID_PAYLOAD.replace("origin", r"\u006frigin"),
        *(
            VALID_PAYLOAD.replace("}", suffix)
            for suffix in (",", ", ", "}}", "}\f", ', "origin": "X"}')
        ),
    ]
    fast_path_rows = decode(spark, payloads, check_temperature=check_temperature)
    monkeypatch.setattr(messages, "_plain_reading", lambda _: lit(None))
    slow_path_rows = decode(spark, payloads, check_temperature=check_temperature)
    assert [*map(repr, fast_path_rows)] == [*map(repr, slow_path_rows)]


def test_fast_path_avoids_interpreted_lambdas(spark, capsys):
    parsed_df = messages.with_fast_path_readings(
        create_df(spark, TELEMETRY_MESSAGES, make_messages([VALID_PAYLOAD]))
    )
    parsed_df.explain()
    plan = capsys.readouterr().out
    assert "json_tuple" in plan
    assert "lambdafunction" not in plan
