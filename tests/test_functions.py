"""Edge-case tests for the shared column expressions."""

from datetime import UTC, date, datetime, timedelta
from zoneinfo import ZoneInfo

import pytest
from pyspark.sql.functions import lit

from daybook.functions import calendar
from daybook.functions.labels import format_byte_size, partition_name
from daybook.functions.measures import error_status, exact_ratio, percent
from daybook.session import setting, create_small_df
from tests.support import at, rows


def evaluate(spark, *expressions) -> tuple:
    return rows(
        spark.range(1).select(*[e.alias(f"e{n}") for n, e in enumerate(expressions)])
    )[0]


@pytest.mark.parametrize(
    ("part", "whole", "expected"),
    [
        (23, 160, 14.38),
        (201, 20_000, 1.01),
        (0, 5, 0.0),
        (0, 0, None),
        (1005 * 10**11 - 1, 10**16, 1.0),
    ],
)
def test_percent_is_exact(spark, part, whole, expected):
    assert evaluate(spark, percent(lit(part), lit(whole))) == (expected,)


def test_negative_ratio_rounds_half_away_from_zero(spark):
    assert evaluate(spark, exact_ratio(lit(-1), lit(8), 2)) == (-0.13,)


def test_error_status_changes_at_thresholds(spark):
    statuses = [
        error_status(lit(rate).cast("double")) for rate in (1.99, 2, 4.99, 5, None)
    ]
    assert evaluate(spark, *statuses) == ("green", "yellow", "yellow", "red", None)


def test_format_byte_size(spark):
    expected = {
        0: "0 B",
        1023: "1,023 B",
        1024: "1.0 KB",
        1024**2 - 1: "1,024.0 KB",
        3 * 2**19: "1.5 MB",
        5 * 1024**3: "5.0 GB",
        2000 * 1024**4: "2,000.0 TB",
    }
    formatted = evaluate(spark, *[format_byte_size(lit(size)) for size in expected])
    assert dict(zip(expected, formatted)) == expected


@pytest.mark.parametrize(
    "session_zone", ["UTC", "America/New_York", "Asia/Seoul", "Asia/Kathmandu"]
)
@pytest.mark.parametrize("zone", ["Asia/Seoul", "America/New_York"])
def test_calendar_ignores_session_time_zone(spark, session_zone, zone):
    starts = (datetime(2024, 11, 2, tzinfo=UTC), datetime(1969, 12, 30, tzinfo=UTC))
    hours = [
        start + timedelta(hours=offset) for start in starts for offset in range(72)
    ]
    timestamps = hours + [hour - timedelta(microseconds=1) for hour in hours]

    def compute_expected_row(timestamp: datetime) -> tuple:
        local = timestamp.astimezone(ZoneInfo(zone))
        monday = local.date() - timedelta(days=local.weekday())
        day_start = local.replace(hour=0, minute=0, second=0, microsecond=0).astimezone(
            UTC
        )
        return local.date(), local.hour, monday, day_start, f"events_{local:%Y%m%d}"

    with setting(spark, "spark.sql.session.timeZone", session_zone):
        day = calendar.local_day("time", zone)
        actual = create_small_df(
            spark, "time timestamp", [(timestamp,) for timestamp in timestamps]
        ).select(
            day,
            calendar.local_hour("time", zone),
            calendar.local_week("time", zone),
            calendar.start_of_day(day, zone),
            partition_name(day),
        )
        assert rows(actual) == [
            compute_expected_row(timestamp) for timestamp in timestamps
        ]


def test_timestamps_preserve_microsecond_precision(spark):
    timestamp = at("2025-01-01 00:00:00.000001")
    assert evaluate(spark, calendar.timestamp_literal(timestamp)) == (timestamp,)
    assert calendar.from_micros(calendar.to_micros(timestamp)) == timestamp
    assert evaluate(
        spark, calendar.local_day(calendar.timestamp_literal(timestamp))
    ) == (
        date(2025, 1, 1),
    )


def test_to_micros_rejects_naive_datetime():
    with pytest.raises(ValueError, match="no time zone"):
        calendar.to_micros(datetime(2025, 1, 1))
