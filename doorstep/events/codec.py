"""JSON encoding and decoding of the topic's messages."""

import operator
from functools import reduce
from secrets import token_hex

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from doorstep import schemas
from doorstep.functions.structs import explode_structs, expand_struct_once
from doorstep.functions.text import parse_iso_seconds
from doorstep.functions.times import iso_seconds, microseconds
from doorstep.rules import LIFECYCLE, MAX_EVENT_TIME_SKEW

REQUIRED_KEYS = schemas.EVENT_PAYLOAD.names
EVENT_COLUMNS = ["order_id", "status", "event_time", *schemas.ORDER_DETAILS.names]

# Spark's JSON parser ignores trailing content after the first value. To detect it, wrap the message
# in a two-element array ending in a sentinel that is reached only after exactly one complete value.
# The array's key and the sentinel are random, so a message cannot close the array and forge them.
_SENTINEL = f"seal_{token_hex(8)}"
_ENVELOPE_START = f'{{"{_SENTINEL}":['
_ENVELOPE_END = f',{{"status":"{_SENTINEL}"}}]}}'
_CORRUPT_RECORD_SCHEMA = schemas.schema(faulty_json=schemas.TEXT)
_ENVELOPE_SCHEMA = schemas.schema(
    _CORRUPT_RECORD_SCHEMA, **{_SENTINEL: ArrayType(schemas.EVENT_PAYLOAD)}
)
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "faulty_json",
}


def decode(messages: DataFrame) -> DataFrame:
    """Parse each message, adding typed event fields and validation columns.

    ``is_object`` indicates whether ``value`` is a single JSON object, ``missing_fields`` lists the
    required keys that the object lacks, and ``usable`` flags events with an order id, a lifecycle
    status and a valid timestamp. A field of the wrong type becomes null without affecting the
    others. Supports batch and streaming DataFrames, and never fails on malformed input.
    """
    enveloped = F.concat(F.lit(_ENVELOPE_START), "value", F.lit(_ENVELOPE_END))
    parsed = messages.select(
        "*",
        expand_struct_once(
            F.from_json(enveloped, _ENVELOPE_SCHEMA, _STRICT_JSON_OPTIONS)
        ),
    )

    # The parser flags both type mismatches and syntax errors as corrupt records. Parsing with no
    # data fields isolates the syntax errors.
    syntax_error = F.from_json("value", _CORRUPT_RECORD_SCHEMA, _STRICT_JSON_OPTIONS)[
        "faulty_json"
    ]
    has_valid_syntax = F.isnull("faulty_json") | F.isnull(syntax_error)
    is_single_value = (F.get(_SENTINEL, 1)["status"] == _SENTINEL) & has_valid_syntax
    payload_struct = F.struct(
        F.when(is_single_value, F.get(_SENTINEL, 0)).alias("payload")
    )
    payload = F.col("payload")
    events = parsed.select("*", expand_struct_once(payload_struct)).select(
        *messages.columns,
        payload.isNotNull().alias("is_object"),
        _find_missing_keys(payload).alias("missing_fields"),
        *[_extract_raw_field(payload, name) for name in ("order_id", "status")],
        expand_struct_once(
            F.struct(parse_iso_seconds(payload["timestamp"]).alias("event_time"))
        ),
        *[_extract_raw_field(payload, name) for name in schemas.ORDER_DETAILS.names],
    )
    is_usable = (
        F.isnotnull("order_id") & has_lifecycle_status() & F.isnotnull("event_time")
    )
    return events.withColumn("usable", is_usable)


def parse_valid_events(messages: DataFrame) -> DataFrame:
    """Return the usable events with their offset and arrival time."""
    return decode(messages).filter("usable").select(schemas.EVENT.names)


def parse_events_with_status(messages: DataFrame, status: str) -> DataFrame:
    """Return the usable events with the given lifecycle status.

    JSON encodes a letter either literally or as a Unicode escape. Messages containing neither the
    status string nor such an escape cannot match, so they are filtered out before parsing.
    """
    raw_json = F.col("value")
    candidates = messages.filter(raw_json.contains(status) | raw_json.contains("\\u"))
    return parse_valid_events(candidates).filter(F.col("status") == status)


def has_lifecycle_status() -> Column:
    return F.col("status").isin(*LIFECYCLE).eqNullSafe(True)


def is_well_formed() -> Column:
    """Check that a decoded message has all required keys, even if null, and a lifecycle status."""
    return has_lifecycle_status() & (F.size("missing_fields") == 0)


def is_within_time_tolerance() -> Column:
    """Check that the event time is within the allowed skew of the broker arrival time."""
    skew_micros = F.abs(F.unix_micros("event_time") - F.unix_micros("received_at"))
    return skew_micros <= microseconds(MAX_EVENT_TIME_SKEW)


def rejection_reason() -> Column:
    """Return the first validation error of a decoded message, or null if it is valid."""
    return (
        F.when(~F.col("is_object"), "not_json")
        .when(F.size("missing_fields") > 0, "missing_fields")
        .when(~has_lifecycle_status(), "bad_status")
        .when(F.isnull("order_id"), "null_order_id")
        .when(F.isnull("event_time"), "bad_timestamp")
    )


def encode_lifecycles(orders: DataFrame) -> DataFrame:
    """Encode each completed order as four lifecycle messages.

    The cooking event is timestamped midway between placement and pickup.
    """
    placed, picked, delivered = map(F.unix_seconds, schemas.ORDER_TIMES.names)
    event_times = (placed, F.floor((placed + picked) / 2), picked, delivered)
    event_structs = [
        F.struct(
            F.lit(status).alias("status"),
            F.timestamp_seconds(seconds).alias("event_time"),
        )
        for status, seconds in zip(LIFECYCLE, event_times, strict=True)
    ]
    events = orders.select("*", explode_structs(event_structs))
    value = F.to_json(F.struct(*REQUIRED_KEYS), {"ignoreNullFields": "false"})
    return events.withColumn("timestamp", iso_seconds("event_time")).select(
        "order_id", "status", "event_time", value.alias("value")
    )


def extract_event_keys(lines: DataFrame) -> DataFrame:
    """Extract the order id, status and event time from each line.

    Cheaper than :func:`decode`, but requires valid JSON.
    """
    keys = ["order_id", "status", "timestamp"]
    event_time = parse_iso_seconds(F.col("timestamp")).alias("event_time")
    fields = lines.select(F.json_tuple("value", *keys).alias(*keys), "value")
    return fields.select("order_id", "status", event_time, "value")


def _extract_raw_field(payload: Column, name: str) -> Column:
    """Extract a payload field.

    Numbers in string fields are read from the raw JSON because the parser reformats them.
    """
    parsed = payload[name]
    if schemas.EVENT_PAYLOAD[name].dataType != schemas.TEXT:
        return parsed.alias(name)
    raw_number = F.regexp_extract(
        "value", rf'[{{,]\s*"{name}"\s*:\s*(-?\d[\d.eE+-]*)', 1
    )
    is_same_number = raw_number.try_cast("double") == F.btrim(
        parsed, F.lit('"')
    ).try_cast("double")
    may_be_number = parsed < ":"
    return (
        F.when(may_be_number & is_same_number, raw_number).otherwise(parsed).alias(name)
    )


def _find_missing_keys(payload: Column) -> Column:
    """Return the required keys missing from a message.

    Only messages with a null field are reparsed, to distinguish missing keys from null values.
    """
    all_non_null = reduce(
        operator.and_, (payload[key].isNotNull() for key in REQUIRED_KEYS)
    )
    missing = F.array_except(F.lit(REQUIRED_KEYS), F.json_object_keys("value"))
    return F.when(all_non_null, F.array().cast("array<string>")).when(
        payload.isNotNull(), missing
    )
