"""Validate, decode and encode telemetry messages. None of these steps requires a shuffle."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    explode,
    expr,
    ifnull,
    isnotnull,
    isnull,
    json_tuple,
    length,
    lit,
    nullif,
    struct,
    to_json,
    when,
)

from frostline.functions import wire
from frostline.functions.columns import (
    all_of,
    cache_expression,
    first_match,
    concat_matching_names,
)
from frostline.sources.tables import READING_COLUMNS, SENSOR_COLUMNS, TEXT_COLUMNS

# Required message keys, the raw table's maximum length for each text field, and the valid
# temperature range.
WIRE_KEYS = (*TEXT_COLUMNS, *SENSOR_COLUMNS, "timestamp")
TEXT_LENGTHS = {"container_id": 50, "commodity": 50, "origin": 100, "destination": 100}
TEMPERATURE_BOUNDS_C = (-20, 50)

VALIDATION_REASONS = MALFORMED, MISSING_FIELDS, OUT_OF_BOUNDS = (
    wire.MALFORMED,
    "missing_fields",
    "out_of_bounds",
)
UNLOADABLE = "unloadable"
# Error message prefix for each rejection reason.
ERROR_TEXTS = {
    MALFORMED: "Payload is not one complete JSON object",
    MISSING_FIELDS: "Missing mandatory fields",
    OUT_OF_BOUNDS: "Temperature value out of bounds",
    UNLOADABLE: "Values do not fit the raw table",
}

EVENT_TYPE = f"struct<{', '.join(f'{key}: variant' for key in WIRE_KEYS)}>"
_FAST_PATH_FIELDS = {key: f"_plain_{key}" for key in WIRE_KEYS}


def with_column_evaluated_once(rows: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column, ensuring it is evaluated only once per row.

    Predicate pushdown inlines a regular column's expression into every filter that references it,
    which would parse a payload dozens of times. Filters on a generator's output are not pushed down.
    """
    return rows.withColumn(name, explode(array(value)))


def ensure_min_partitions(messages: DataFrame) -> DataFrame:
    """Repartition to parallelize parsing if the input has fewer partitions than there are cores."""
    parallelism = messages.sparkSession.sparkContext.defaultParallelism
    return (
        messages.repartition(parallelism)
        if messages.rdd.getNumPartitions() < parallelism
        else messages
    )


def temperature_in_bounds(temperature: Column) -> Column:
    """Check whether a temperature is within the valid range. Nulls evaluate to false."""
    return temperature.between(*TEMPERATURE_BOUNDS_C).eqNullSafe(True)


def absent_keys() -> dict[str, Column]:
    """Map each required key, in sorted order, to whether it is missing from `event`.

    A key whose value is JSON null counts as present.
    """
    return {key: isnull(f"event.{key}") for key in sorted(WIRE_KEYS)}


@cache_expression
def _parse_event() -> Column:
    return wire.parse_object("payload", EVENT_TYPE, WIRE_KEYS[0])


@cache_expression
def _missing_fields() -> Column:
    return when(
        isnotnull("event"), nullif(concat_matching_names(absent_keys()), lit(""))
    )


@cache_expression
def _reading_struct() -> Column:
    fields = {key: col(f"event.{key}") for key in WIRE_KEYS}
    return struct(
        *[
            wire.text_value(fields[key], max_len).alias(key)
            for key, max_len in TEXT_LENGTHS.items()
        ],
        *[wire.parse_sensor_value(fields[key]).alias(key) for key in SENSOR_COLUMNS],
        wire.parse_event_time(fields["timestamp"].cast("string")).alias(
            "event_timestamp"
        ),
    )


@cache_expression
def _extract_fast_path_fields() -> Column:
    is_flat = wire.matches_flat_schema("payload", WIRE_KEYS, SENSOR_COLUMNS)
    return json_tuple(when(is_flat, col("payload")), *WIRE_KEYS)


@cache_expression
def _plain_reading(check_temperature: bool) -> Column:
    """Build the fast-path reading struct, or null if it is invalid or has no temperature."""
    fields = {key: col(name) for key, name in _FAST_PATH_FIELDS.items()}
    temperature = fields["temperature_c"].cast("double")
    is_valid_temperature = temperature_in_bounds if check_temperature else isnotnull
    length_checks = [
        ifnull(length(fields[key]) <= n, lit(True)) for key, n in TEXT_LENGTHS.items()
    ]
    timestamp_check = isnotnull("_plain_time") | fields["timestamp"].isNull()
    reading = struct(
        *[fields[key].alias(key) for key in TEXT_COLUMNS],
        *[fields[key].cast("double").alias(key) for key in SENSOR_COLUMNS],
        col("_plain_time").alias("event_timestamp"),
    )
    return when(
        all_of([is_valid_temperature(temperature), *length_checks, timestamp_check]),
        reading,
    )


@cache_expression
def _unloadable_fields() -> Column:
    return concat_matching_names(
        {
            key: expr(f"reading.{name} IS NULL AND NOT is_variant_null(event.{key})")
            for key, name in zip(WIRE_KEYS, READING_COLUMNS, strict=True)
        }
    )


@cache_expression
def _rejection_columns(reasons: tuple[str, ...]) -> dict[str, Column]:
    """Build the `reason` and `error` columns for the first failed check in `reasons`."""
    temperature = col("event.temperature_c")
    conditions = {
        MALFORMED: isnull("event"),
        MISSING_FIELDS: isnotnull("missing_fields"),
        OUT_OF_BOUNDS: ~temperature_in_bounds(wire.parse_json_number(temperature)),
        UNLOADABLE: col("misfits") != "",
    }
    details = {
        MALFORMED: lit(None),
        MISSING_FIELDS: "missing_fields",
        OUT_OF_BOUNDS: to_json(temperature),
        UNLOADABLE: "misfits",
    }
    reason = first_match((conditions[name], name) for name in reasons)
    error = first_match(
        (conditions[name], concat_ws(": ", lit(ERROR_TEXTS[name]), details[name]))
        for name in reasons
    )
    return {"reason": reason, "error": error}


def with_reading_columns(events: DataFrame) -> DataFrame:
    """Add the eight reading columns decoded from `event`, plus `misfits`.

    `misfits` lists the keys whose non-null values do not conform to the raw table schema.
    """
    return _expand_reading(events, _reading_struct())


def _expand_reading(events: DataFrame, reading: Column) -> DataFrame:
    decoded = with_column_evaluated_once(events, "reading", reading)
    return decoded.select(
        *events.columns, "reading.*", _unloadable_fields().alias("misfits")
    )


def with_fast_path_readings(
    messages: DataFrame, check_temperature: bool = True
) -> DataFrame:
    """Add `plain`: the decoded reading if the message passes the fast-path checks, else null."""
    extracted = messages.select(
        "*", _extract_fast_path_fields().alias(*_FAST_PATH_FIELDS.values())
    )
    timestamped = extracted.withColumn(
        "_plain_time", wire.parse_event_time(_FAST_PATH_FIELDS["timestamp"])
    )
    decoded = with_column_evaluated_once(
        timestamped, "plain", _plain_reading(check_temperature)
    )
    return decoded.drop("_plain_time", *_FAST_PATH_FIELDS.values())


def _with_parsed_event(messages: DataFrame, event: Column) -> DataFrame:
    events = with_column_evaluated_once(messages, "event", event)
    return events.withColumn("missing_fields", _missing_fields())


def validate_messages(messages: DataFrame) -> DataFrame:
    """Add `reason`, `missing_fields` and `error`, which are all null for a valid message.

    A valid payload is a single JSON object with all required keys and a temperature that is an
    unquoted number within the valid range.
    """
    return (
        _with_parsed_event(messages, _parse_event())
        .withColumns(_rejection_columns(VALIDATION_REASONS))
        .drop("event")
    )


def decode_messages(messages: DataFrame, check_temperature: bool = True) -> DataFrame:
    """Add the reading columns, plus `reason` and `error` for rejected messages.

    Disable `check_temperature` for topics validated upstream; messages are then rejected only if
    they do not conform to the raw table schema. Full per-field validation runs only on messages
    that `with_fast_path_readings` could not decode.
    """
    checks = VALIDATION_REASONS if check_temperature else (MALFORMED, MISSING_FIELDS)
    needs_slow_path = isnull("plain")
    events = _with_parsed_event(
        with_fast_path_readings(messages, check_temperature),
        when(needs_slow_path, _parse_event()),
    )
    decoded = _expand_reading(events, coalesce("plain", _reading_struct()))
    rejection_cols = _rejection_columns((*checks, UNLOADABLE))
    validated = decoded.withColumns(
        {name: when(needs_slow_path, value) for name, value in rejection_cols.items()}
    )
    return validated.drop("plain", "event", "misfits")


def encode_readings(readings: DataFrame) -> DataFrame:
    """Serialize readings that would pass validation, adding `timestamp_text` and `payload`."""
    payload = wire.json_object(
        *TEXT_COLUMNS, *SENSOR_COLUMNS, col("timestamp_text").alias("timestamp")
    )
    return (
        readings.filter(col("temperature_c").between(*TEMPERATURE_BOUNDS_C))
        .select(
            *READING_COLUMNS,
            wire.format_event_time("event_timestamp").alias("timestamp_text"),
        )
        .withColumn("payload", payload)
    )
