"""Tests for event payload parsing and validation. The malformed payloads are synthetic."""

import json
from datetime import UTC, datetime

from daybook.operators.messages import parse_messages, with_event_time
from tests.support import at, frame, rows, uuid

MESSAGE_FIELDS = {
    "event_id": uuid(10).upper(),
    "event_type": "purchase",
    "event_time": "2025-01-23T09:00:00+09:00",
    "user_id": "손님 ",
    "session_id": "",
}


def payload(raw_json: str = "", **members) -> str:
    """Build a payload from valid defaults, overriding ``members`` and appending ``raw_json`` inside the braces."""
    return json.dumps(MESSAGE_FIELDS | members)[:-1] + raw_json + "}"


def messages(spark, payloads):
    message_rows = [
        (message_id, at("2025-01-24"), text) for message_id, text in enumerate(payloads)
    ]
    return frame(spark, "event_messages", message_rows)


def test_only_well_formed_json_objects_matching_schema_are_valid(spark):
    valid = [
        payload(),
        f" \n{payload()}\t",
        payload(amount=-(2**31), course_id=None, error_code="7"),
        payload(extra={"amount": "nested", "list": [1.5, None]}),
        payload(',"huge":1e999,"long":' + "9" * 60),
    ]
    invalid = [
        None,
        "",
        "ping",
        "null",
        json.dumps(payload()),
        f"[{payload()}]",
        payload()[:-1],
        payload() + " x",
        payload() + "]",
        payload() + ",1]",
        payload() * 2,
        f"{payload()},{payload()}",
        payload(","),
        payload(',"x":NaN'),
        payload().replace('"', "'"),
        payload().replace("user_id", "USER_ID"),
        payload(',"amount":1e3'),
        *[payload(amount=amount) for amount in ("100", 100.0, True, 2**31, 2**70, [1])],
        *[payload(user_id=user_id) for user_id in (None, 7, False, {"id": "u"})],
        payload(course_id=7),
        payload(error_code=["E"]),
        payload(event_id=uuid(1) + "\n"),
        payload(event_type="Purchase"),
    ]
    parsed_df = parse_messages(messages(spark, valid + invalid)).select(
        "payload", "is_valid"
    )
    assert dict(rows(parsed_df)) == dict.fromkeys(valid, True) | dict.fromkeys(
        invalid, False
    )


def test_only_valid_rfc_3339_timestamps_are_parsed(spark):
    midnight = datetime(2025, 1, 23, tzinfo=UTC)
    expected = {
        "2025-01-23T00:00:00Z": midnight,
        "2025-01-23t00:00:00z": midnight,
        "2025-01-23T09:00:00+09:00": midnight,
        "2025-01-22T20:30:00-03:30": midnight,
        "2025-01-23T23:00:00+23:00": midnight,
        "2025-01-23T00:00:00.5Z": midnight.replace(microsecond=500_000),
        "2025-01-23T09:00:00.1234569999+09:00": midnight.replace(microsecond=123_456),
        "2016-12-31T23:59:60Z": datetime(2017, 1, 1, tzinfo=UTC),
        "2017-01-01T08:59:60.5+09:00": datetime(2017, 1, 1, 0, 0, 0, 500_000, UTC),
        "2025-01-23T23:59:60Z": None,
        "2016-12-31T23:58:60Z": None,
        "2016-12-31T23:59:61Z": None,
        "2025-02-29T00:00:00Z": None,
        "2025-01-23T24:00:00Z": None,
        "2025-01-23T00:60:00+09:00": None,
        "2025-01-23T00:00:00+24:00": None,
        "2025-01-23T00:00:00": None,
        "2025-01-23T00:00:00Z\n": None,
        "2025-01-23": None,
        "n/a": None,
        1737590400: None,
    }
    timestamped_df = with_event_time(
        messages(spark, [json.dumps({"event_time": ts}) for ts in expected])
    )
    timestamps = [
        ts for (ts,) in rows(timestamped_df.orderBy("message_id").select("event_time"))
    ]
    assert dict(zip(expected, timestamps)) == expected


def test_both_parsers_accept_oversized_fields_and_leap_seconds(spark):
    nested_json = "[" * 30_000 + '{"a":"]}\\""}' + "]" * 30_000
    extra_fields = [
        f',"deep":{nested_json}',
        ',"digits":' + "7" * 5000,
        f',"{"n" * 60_000}":1',
    ]
    valid = [*map(payload, extra_fields), payload(event_time="2016-12-31T23:59:60Z")]
    malformed = [
        payload(f',"deep":{nested_json[:-1]}'),
        payload(f',"deep":{nested_json.replace(":", ",")}'),
    ]
    malformed += [valid[0] + "{}", valid[1] + "]", valid[2][:-1], f"[{valid[0]}]"]
    malformed += [payload(extra_fields[1] + ',"x":NaN')]
    type_mismatches = [
        payload(',"amount":' + "7" * 5000),
        payload(f',"course_id":{nested_json}'),
    ]

    messages_df = messages(spark, valid + malformed + type_mismatches)
    valid_df = (
        parse_messages(messages_df).filter("is_valid").select("payload", "user_id")
    )
    assert sorted(rows(valid_df)) == sorted(
        (text, MESSAGE_FIELDS["user_id"]) for text in valid
    )
    timestamped_df = (
        with_event_time(messages_df).filter("event_time IS NOT NULL").select("payload")
    )
    assert sorted(text for (text,) in rows(timestamped_df)) == sorted(
        valid + type_mismatches
    )
