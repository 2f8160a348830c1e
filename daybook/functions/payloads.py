"""Strict parsing of the JSON payloads that producers write to the stream buffer."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    dayofmonth,
    left,
    length,
    lit,
    overlay,
    pmod,
    right,
    schema_of_variant,
    timestamp_micros,
    transform,
    try_parse_json,
    try_variant_get,
    unix_micros,
    upper,
    when,
    xxhash64,
)

from daybook.functions.calendar import DAY_US, MINUTE_US, SECOND_US, local_day

# An RFC 3339 date-time: date, time, optional fraction, then Z or an offset.
RFC_3339 = (
    r"\A\d{4}-\d\d-\d\d[Tt]\d\d:\d\d:\d\d(\.\d+)?([Zz]|[+-]([01]\d|2[0-3]):[0-5]\d)\z"
)


def _sentinel_value(payload: Column) -> Column:
    return xxhash64(payload)


def parse_with_sentinel(payload: Column) -> Column:
    """Parse ``payload`` as the first element of a JSON array, followed by a sentinel.

    Spark's parser stops after the first value and would accept ``{...} junk``. The sentinel is at
    index 1 only if the payload is exactly one value, which :func:`extract_validated_object` checks.
    """
    sentinel = _sentinel_value(payload).cast("string")
    return try_parse_json(concat(lit("["), payload, lit(","), sentinel, lit("]")))


def extract_validated_object(parsed: Column, payload: Column) -> Column:
    """Extract the value parsed by :func:`parse_with_sentinel`; null unless there is exactly one."""
    is_single_value = try_variant_get(parsed, "$[1]", "bigint") == _sentinel_value(
        payload
    )
    return when(is_single_value, try_variant_get(parsed, "$[0]", "variant"))


def _json_type(document: Column, name: str) -> Column:
    return schema_of_variant(try_variant_get(document, f"$.{name}", "variant"))


def has_json_field(document: Column, name: str) -> Column:
    """Check whether the field is present and non-null."""
    return coalesce(_json_type(document, name) != "VOID", lit(False))


def get_typed_field(document: Column, name: str, data_type: str) -> Column:
    """Return the field if it matches ``data_type`` (``STRING`` or ``BIGINT``), otherwise null.

    No type coercion is applied: ``"100"`` and ``100.0`` are not integers, nor is ``7`` a string.
    """
    return when(
        _json_type(document, name) == data_type,
        try_variant_get(document, f"$.{name}", data_type),
    )


def parse_rfc3339_timestamp(text: Column) -> Column:
    """Parse an RFC 3339 timestamp, returning null for malformed text or invalid dates.

    The offset is applied manually because Spark's cast only accepts offsets up to 18 hours. A leap
    second is only valid at the end of a UTC month and maps to the first second of the next month.
    """
    is_leap_second = text.substr(18, 2) == "60"
    normalized = upper(
        when(is_leap_second, overlay(text, lit("59"), 18)).otherwise(text)
    )
    offset = right(normalized, lit(6))
    minutes = offset.substr(2, 2).cast("long") * 60 + offset.substr(5, 2).cast("long")
    offset_us = when(offset.startswith("-"), -minutes).otherwise(minutes) * MINUTE_US
    wall_clock = concat(left(normalized, length(normalized) - 6), lit("Z")).try_cast(
        "timestamp"
    )
    micros = when(
        normalized.endswith("Z"), unix_micros(normalized.try_cast("timestamp"))
    ).otherwise(unix_micros(wall_clock) - offset_us)

    def validate_month_start(time: Column) -> Column:
        is_midnight = pmod(unix_micros(time), DAY_US) < SECOND_US
        return when(is_midnight & (dayofmonth(local_day(time, "UTC")) == 1), time)

    # Transform a single-element array so the timestamp is parsed once for all three uses.
    leap_timestamp = transform(
        array(timestamp_micros(micros + SECOND_US)), validate_month_start
    )[0]
    return when(
        text.rlike(RFC_3339),
        when(is_leap_second, leap_timestamp).otherwise(timestamp_micros(micros)),
    )
