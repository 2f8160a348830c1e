"""Small edge-case tables with many ties, duplicates, nulls, boundary timestamps and unusual text.

All rows, including the malformed ids and payloads, are synthetic test data.
"""

import json
import random
from datetime import UTC, timedelta

from daybook.schema import EVENT_COLUMNS, EVENT_TYPES
from tests.support import at, uuid

# The last two ids sort differently in UTF-16 order and code point order.
USER_IDS = ["heavy"] * 5 + ["u1", "U1", "u1 ", "", "손님", "￮", "\U0001f3a7"]
SESSION_IDS = ["long"] * 4 + ["s1", "s2", "s3", "S1", ""]
COURSE_IDS = (
    [None] * 4
    + ["c1"] * 4
    + ["c2", "c3", "c4", "c5", "C1", "c1 ", "", "home", "bought"]
)
AMOUNTS = [40_000] * 4 + [50_000, 0, -1, None, 2**31 - 1, -(2**31)]
ERROR_CODES = ["E_A", "E_A", "E_B", "e_a", "", None, "line\nbreak " * 500]
EVENT_TYPE_WEIGHTS = (10, 2, 4, 4, 3, 3)

# The dates span a DST transition in the test session's time zone and include long gaps.
FIRST_DAY = at("2024-10-20 00:00")
DAY_OFFSETS = [0, 1, 3, 13, 14, 14, 15, 17, 50, 56, 57]
TIMES_OF_DAY = [
    timedelta(hours=hours, minutes=minutes, microseconds=micros)
    for hours in (0, 12, 13)
    for minutes, micros in ((0, 0), (0, 0), (0, 1), (30, 0), (60, -1), (0, -1))
]

COURSES = [
    ("c1", 'A "quoted", title', "요리", 50_000, 40_000, False),
    ("c2", "Free\nlesson", "요리", 0, None, True),
    ("c3", "Zero discount", "Data", 40_000, 0, False),
    ("c4", "Dear discount", "data", 30_001, 50_000, False),
    ("c5", "Free with a price", "", 40_000, None, True),
    ("", "No key", "Data", -5, None, False),
    ("home", "Named like a page", "Data ", 50_000, None, False),
    ("c9", "Unsold", "Data", 2**31 - 1, None, False),
]


def _generate_timestamp(rng: random.Random):
    return (
        FIRST_DAY + timedelta(days=rng.choice(DAY_OFFSETS)) + rng.choice(TIMES_OF_DAY)
    )


def _generate_event(rng: random.Random) -> tuple:
    [event_type] = rng.choices(EVENT_TYPES, EVENT_TYPE_WEIGHTS)
    is_rare_user = rng.random() < 0.15
    return (
        uuid(rng.randrange(400)),
        event_type,
        _generate_timestamp(rng),
        f"rare{rng.randrange(40)}" if is_rare_user else rng.choice(USER_IDS),
        f"own{rng.randrange(150)}" if is_rare_user else rng.choice(SESSION_IDS),
        rng.choice(COURSE_IDS),
        (
            rng.choice(AMOUNTS)
            if event_type in ("purchase", "refund") or rng.random() < 0.05
            else None
        ),
        (
            rng.choice(ERROR_CODES)
            if event_type == "error" or rng.random() < 0.05
            else None
        ),
    )


def _replace_field(row: tuple, index: int, value) -> tuple:
    return (*row[:index], value, *row[index + 1 :])


def _generate_event_log(rng: random.Random) -> list[tuple]:
    events = [_generate_event(rng) for _ in range(700)]
    for row in rng.sample(events, 120):
        index = rng.randrange(1, len(row))
        events.append(_replace_field(row, index, _generate_event(rng)[index]))
    events += rng.sample(events, 40) + [events[0]] * 90
    rng.shuffle(events)
    return events


def _generate_archive(rng: random.Random, event_log: list[tuple]) -> list[tuple]:
    """Generate archive rows that partly overlap the event log.

    Some days predate the log, some match it, and some have a missing, duplicated or modified row.
    """
    days = sorted({row[2].date() for row in event_log})
    (
        matching_day,
        missing_row_day,
        duplicate_day,
        modified_day,
        other_matching_day,
        latest_day,
    ) = (
        [row for row in event_log if row[2].date() == day]
        for day in (*days[:5], days[-1])
    )
    older_rows = [
        _replace_field(row, 2, row[2] - timedelta(days=90))
        for row in rng.sample(event_log, 60)
    ]
    mismatched_days = [
        *missing_row_day[1:],
        *duplicate_day,
        duplicate_day[0],
        _replace_field(modified_day[0], 7, "edited"),
        *modified_day[1:],
    ]
    return older_rows + matching_day + other_matching_day + latest_day + mismatched_days


def _corrupt_event(rng: random.Random, row: tuple) -> tuple:
    corruptions = [(index, None) for index in range(5)]
    corruptions += [
        (0, row[0] + "\n"),
        (0, row[0][1:]),
        (0, ""),
        (1, "PAGE_VIEW"),
        (6, 2**31),
    ]
    for index, value in rng.sample(corruptions, rng.choice((1, 2))):
        row = _replace_field(row, index, value)
    return row


def _generate_event_batches(rng: random.Random) -> list[tuple]:
    batch_rows = []
    for row_id in range(150):
        batch_id = rng.randrange(10)
        event_id = uuid(rng.randrange(380, 480))
        row = _replace_field(
            _generate_event(rng), 0, rng.choice((event_id, event_id.upper()))
        )
        row = _replace_field(row, 2, row[2] + timedelta(days=1))
        if batch_id < 3 and rng.random() < 0.6:
            row = _corrupt_event(rng, row)
        batch_rows.append((row_id, batch_id, *row))
    return rng.sample(batch_rows, len(batch_rows))


def _generate_course_batches(rng: random.Random) -> list[tuple]:
    batch_rows = []
    for row_id in range(50):
        batch_id = rng.randrange(2, 13)
        row = rng.choice(COURSES)
        if rng.random() < 0.7:
            row = _replace_field(
                row, 0, rng.choice(["c1", "C1", "c2 ", "n1", "n2", f"n{row_id}"])
            )
        if batch_id in (5, 12):
            corruptions = [
                (0, None),
                (1, None),
                (2, None),
                (3, None),
                (5, None),
                (3, 2**31),
                (4, 2**40),
            ]
            row = _replace_field(row, *rng.choice(corruptions))
        batch_rows.append((row_id, batch_id, *row))
    return rng.sample(batch_rows, len(batch_rows))


def _generate_messages(rng: random.Random) -> list[tuple]:
    messages = []
    for message_id, _, *row in _generate_event_batches(rng):
        fields = dict(zip(EVENT_COLUMNS, row))
        if event_time := fields["event_time"]:
            fields["event_time"] = rng.choice(
                (event_time, event_time.astimezone(UTC))
            ).isoformat()
        fields |= rng.choice(
            [{}] * 6 + [{"amount": "7"}, {"user_id": 7}, {"extra": {"a": [1]}}]
        )
        text = json.dumps(fields, ensure_ascii=rng.random() < 0.5)
        payload = rng.choice(
            [text] * 12 + [None, "", "ping", text[:-9], text + "x", f"[{text}]"]
        )
        messages.append((message_id, _generate_timestamp(rng), payload))
    return messages


def _generate_ranges(rng: random.Random) -> list[tuple]:
    timestamp = _generate_timestamp(rng)
    bounds = [
        sorted((_generate_timestamp(rng), _generate_timestamp(rng))) for _ in range(12)
    ]
    bounds += [bounds[0], bounds[1][::-1], (timestamp, timestamp)]
    bounds += [
        (at("1990-01-01"), at("2100-01-01")),
        (at("2030-01-01"), at("2030-01-02")),
    ]
    return [(range_id, *pair) for range_id, pair in enumerate(bounds)]


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate rows for every input table, keyed by table name."""
    rng = random.Random(seed)
    event_log = _generate_event_log(rng)
    return {
        "event_log": event_log,
        "event_archive": _generate_archive(rng, event_log),
        "courses": COURSES,
        "event_batches": _generate_event_batches(rng),
        "course_batches": _generate_course_batches(rng),
        "event_messages": _generate_messages(rng),
        "dashboard_ranges": _generate_ranges(rng),
    }
