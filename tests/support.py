"""Helpers for building test tables and comparing Spark results with DuckDB."""

import json
import math
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path
from unittest import mock
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from frostline import jobs
from frostline.operators.intervals import DIRECT_INTERVALS_SETTING
from frostline.operators.skew import HOT_KEY_ROWS_SETTING
from frostline.sources import files, tables

INPUT_TABLES = [
    value for value in vars(tables).values() if isinstance(value, tables.InputTable)
]
# Jobs that read only new input files when rerun with the same `out_dir`.
INCREMENTAL_JOBS = [
    *(name for name in jobs.__all__ if name.startswith("stream_")),
    "container_summary_refresh",
    "hourly_container_conditions",
    "ingest_and_recover_dead_letters",
    "messages_to_recommendations",
    "publish_model_catalog",
    "validate_and_route_messages",
]
ARROW_TYPES = {
    "string": pa.string(),
    "double": pa.float64(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(10,2)": pa.decimal128(10, 2),
}
# Force the hot-key code paths on a few dozen rows, in a time zone with daylight saving time.
STRESS_SETTINGS = {
    HOT_KEY_ROWS_SETTING: "60",
    DIRECT_INTERVALS_SETTING: "5",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.session.timeZone": "America/New_York",
}
START = datetime(2025, 3, 1)


def timestamp_at_minute(minute):
    return START + timedelta(minutes=minute)


def make_reading(**overrides):
    """Build a reading with normal default values and the given column overrides."""
    defaults = {
        "container_id": "C-1",
        "commodity": "Avocado",
        "origin": "Farm",
        "destination": "Port",
        "temperature_c": 5.0,
        "humidity_pct": 70.0,
        "vibration_g": 0.5,
        "event_timestamp": START,
        "ingested_at": START,
    }
    return {**defaults, **overrides}


def event(without=(), **overrides):
    """Build the gateway payload for the default reading, with keys overridden or omitted."""
    defaults = {**make_reading(), "timestamp": "2025-03-01T00:00:00+00:00"}
    excluded = {"event_timestamp", "ingested_at", *without}
    return {
        key: value
        for key, value in {**defaults, **overrides}.items()
        if key not in excluded
    }


def make_messages(payloads, first_id=0):
    """Build message rows one minute apart. Dicts are JSON-encoded; other payloads are used as is."""
    return [
        {
            "message_id": message_id,
            "received_at": timestamp_at_minute(message_id),
            "payload": json.dumps(payload) if isinstance(payload, dict) else payload,
        }
        for message_id, payload in enumerate(payloads, start=first_id)
    ]


def create_arrow_table(table, rows):
    """Create an Arrow table with the schema of `table` from dicts or tuples in column order."""
    fields = [field.split(" ") for field in table.schema.split(", ")]
    schema = pa.schema([(name, ARROW_TYPES[data_type]) for name, data_type in fields])
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def create_df(spark, table, rows):
    return spark.createDataFrame(create_arrow_table(table, rows), table.schema)


def write_tables(data_dir, **rows_by_table):
    """Write all input tables to `data_dir` as Parquet. Unspecified tables are written empty."""
    Path(data_dir).mkdir(parents=True, exist_ok=True)
    for table in INPUT_TABLES:
        pq.write_table(
            create_arrow_table(table, rows_by_table.get(table.name, [])),
            table.path(data_dir),
        )
    return str(data_dir)


def append_file(data_dir, table, rows):
    """Append rows to a table in `data_dir` as one new Parquet file."""
    table_dir = Path(table.path(data_dir))
    table_dir.mkdir(parents=True, exist_ok=True)
    rows = rows if isinstance(rows, pa.Table) else create_arrow_table(table, rows)
    pq.write_table(rows, table_dir / "_partial")
    (table_dir / "_partial").rename(
        table_dir / f"{len(list(table_dir.iterdir()))}.parquet"
    )
    return str(data_dir)


def collect_records(df):
    """Collect a DataFrame as a list of dicts."""
    return df.toArrow().to_pylist()


def run_sql(data_dir, sql):
    """Run a DuckDB query against the tables in `data_dir` and return an Arrow table."""
    with duckdb.connect() as connection:
        for table in INPUT_TABLES:
            connection.execute(
                f"CREATE VIEW {table.name} AS FROM '{table.path(data_dir)}'"
            )
        return pa.table(connection.sql(sql))


def _sorted_rows(table):
    exact_indices = [
        i
        for i, field in enumerate(table.schema)
        if not pa.types.is_floating(field.type)
    ]
    float_indices = [i for i in range(table.num_columns) if i not in exact_indices]

    def sort_key(row):
        rounded = [None if row[i] is None else round(row[i], 7) for i in float_indices]
        return [
            (value is None, value)
            for value in [*(row[i] for i in exact_indices), *rounded]
        ]

    return sorted(zip(*[column.to_pylist() for column in table.columns]), key=sort_key)


def _same_value(actual, expected):
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-10, abs_tol=1e-10)
    return actual == expected


def assert_matches_sql(df, data_dir, sql):
    """Assert that column names, types and rows match the DuckDB result, ignoring row order."""
    actual = df.toArrow()
    expected = run_sql(data_dir, sql)
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert all(
            map(_same_value, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert actual.num_rows == expected.num_rows


def inject_failure(target, attribute):
    """Patch a function or method to raise OSError within a `with` block."""
    return mock.patch.object(
        target, attribute, side_effect=OSError("failure made up for the test")
    )


def inject_publish_failure(dir_name):
    """Make renames into the named directory raise OSError within a `with` block."""
    original_rename = files.rename

    def rename_or_fail(spark, source, target):
        if f"/{dir_name}/" in target:
            raise OSError("failure made up for the test")
        original_rename(spark, source, target)

    return mock.patch.object(files, "rename", rename_or_fail)


def count_spark_jobs(spark, action):
    """Call `action` and return the number of Spark jobs it triggers."""
    sc, group_id = spark.sparkContext, uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", group_id)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    return len(sc.statusTracker().getJobIdsForGroup(group_id))


@contextmanager
def session_settings(spark, settings):
    """Override Spark session settings and restore them on exit."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
