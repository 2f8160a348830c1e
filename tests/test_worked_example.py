"""Check operators against hand-calculated results for a 16-event dataset."""

from datetime import date

import pytest
from pyspark.sql.functions import col

from daybook.operators import (
    analyses,
    audience,
    audits,
    dashboard,
    funnels,
    periods,
    revenue,
    sessions,
)
from daybook.operators.ranges import create_single_range
from tests.support import at, to_multiset, make_event, frame, rows, uuid

COURSES = [
    ("c1", "Intro SQL", "개발", 50_000, 40_000, False),
    ("c2", "Sketching", "design", 0, None, True),
    ("c3", "Growth", "marketing", 40_000, None, False),
    ("c4", "Unsold", "marketing", 99_000, None, False),
]

# Event 1 falls on the previous day in UTC, events 7 and 8 span midnight, and 3 March has no events.
EVENTS = [
    make_event(1, "page_view", "2024-03-01 08:59:59"),
    make_event(2, "signup", "2024-03-01 09:00:30"),
    make_event(3, "page_view", "2024-03-01 09:01:00", course="c1"),
    make_event(4, "error", "2024-03-01 09:01:01", course="c1", code="E_SERVER"),
    make_event(5, "enroll", "2024-03-01 09:02:00", course="c1"),
    make_event(6, "purchase", "2024-03-01 09:04:00", course="c1", amount=40_000),
    make_event(7, "page_view", "2024-03-01 23:59:59", "u2", "s2"),
    make_event(8, "page_view", "2024-03-02 00:00:00", "u2", "s2", "c2"),
    make_event(9, "enroll", "2024-03-02 00:01:00", "u2", "s2", "c2"),
    make_event(10, "page_view", "2024-03-02 20:00:00", "u3", "s3", "c3"),
    make_event(11, "enroll", "2024-03-02 20:01:00", "u3", "s3", "c3"),
    make_event(12, "purchase", "2024-03-02 20:03:00", "u3", "s3", "c3", 40_000),
    make_event(13, "purchase", "2024-03-02 21:00:00", "u4", "s4", "unknown", 70_000),
    make_event(14, "refund", "2024-03-04 08:04:00", course="c1", amount=40_000),
    make_event(15, "page_view", "2024-03-05 20:00:00", "u2", "s5"),
    make_event(16, "signup", "2024-03-05 20:01:00", "u2", "s5"),
]


def march_date(day: int) -> date:
    return date(2024, 3, day)


@pytest.fixture
def events(spark):
    return frame(spark, "event_log", EVENTS)


@pytest.fixture
def courses(spark):
    return frame(spark, "courses", COURSES)


@pytest.fixture
def span(spark):
    """Return a time range with an event exactly on each boundary."""
    return create_single_range(
        spark, at("2024-03-02 00:00:00"), at("2024-03-04 08:04:00")
    )


def test_event_type_shares_round_half_up(events):
    assert rows(analyses.event_type_share(events)) == [
        ("page_view", 6, 37.5),
        ("enroll", 3, 18.8),
        ("purchase", 3, 18.8),
        ("signup", 2, 12.5),
        ("error", 1, 6.3),
        ("refund", 1, 6.3),
    ]


def test_top_users_and_courses(events, courses):
    assert rows(analyses.top_users(events, n=3)) == [("u1", 7), ("u2", 5), ("u3", 3)]
    assert rows(analyses.top_courses(events, courses)) == [
        ("c1", "Intro SQL", "개발", 1, 40_000),
        ("c3", "Growth", "marketing", 1, 40_000),
    ]


def test_hour_of_day_profile_uses_local_time(events):
    expected = [(0, 2), (8, 2), (9, 5), (20, 5), (21, 1), (23, 1)]
    assert rows(analyses.hour_of_day_profile(events)) == expected


def test_time_zone_override_shifts_day_boundaries(events):
    totals_df = analyses.daily_error_rate(events, zone="UTC").select("day", "total")
    assert rows(totals_df) == [
        (date(2024, 2, 29), 1),
        (march_date(1), 8),
        (march_date(2), 4),
        (march_date(3), 1),
        (march_date(5), 2),
    ]


def test_daily_metrics(events):
    assert rows(analyses.daily_error_rate(events))[0] == (march_date(1), 1, 7, 14.29)
    assert rows(analyses.daily_new_visitors(events)) == [
        (march_date(1), 2),
        (march_date(2), 1),
    ]
    assert rows(analyses.daily_revenue(events)) == [
        (march_date(1), 40_000, 0, 40_000),
        (march_date(2), 110_000, 0, 110_000),
        (march_date(4), 0, 40_000, -40_000),
        (march_date(5), 0, 0, 0),
    ]
    assert sorted(rows(audience.compute_daily_kpis(events))) == [
        (march_date(1), 3, 2, 1, 1),
        (march_date(2), 2, 2, 0, 2),
        (march_date(4), 0, 0, 0, 0),
        (march_date(5), 1, 1, 1, 0),
    ]


def test_partitions_include_the_empty_day(events):
    names = [name for name, *_ in rows(periods.build_day_partitions(events))]
    assert names == [f"events_2024030{day}" for day in range(1, 6)]


def test_panels_include_both_range_boundaries(events, span):
    activity_df = dashboard.aggregate_range_activity(events, span)
    assert rows(dashboard.total_events(activity_df, span)) == [(0, 7)]
    assert rows(dashboard.error_rate(activity_df, span)) == [(0, 0.0, "green")]
    assert rows(dashboard.net_revenue(activity_df, span)) == [(0, 70_000)]
    assert sorted(rows(dashboard.compute_daily_revenue(activity_df))) == [
        (0, march_date(2), "03-02", 110_000, 0),
        (0, march_date(4), "03-04", 0, 40_000),
    ]


def test_new_visitors_excludes_returning_users(events, span):
    assert rows(dashboard.new_visitors(events, span)) == [(0, 1)]


def test_series_bucket_size_must_be_multiple_of_15_minutes(events, span):
    with pytest.raises(ValueError, match="quarter hours"):
        dashboard.series_by_type(
            dashboard.aggregate_range_activity(events, span), bucket_us=1
        )


def test_session_duration_excludes_refunds(events):
    durations_df = sessions.summarize_sessions(events).select(
        "session_id", col("duration_us") / 1e6
    )
    assert dict(rows(durations_df)) == {
        "s1": 241,
        "s2": 61,
        "s3": 180,
        "s4": 0,
        "s5": 60,
    }


def test_funnel(events):
    assert to_multiset(funnels.course_funnel(events)) == to_multiset(
        [
            ("c1", 1, 1, 1, 1, 100.0, 100.0, 100.0),
            ("c2", 1, 1, 0, 0, 100.0, 0.0, None),
            ("c3", 1, 1, 1, 0, 100.0, 100.0, 0.0),
        ]
    )


def test_refund_is_matched_to_purchase(events):
    expected = (uuid(14), uuid(6), "u1", "c1", 40_000, 71 * 3600 * 10**6, True)
    assert rows(revenue.refund_match(events)) == [expected]


def test_audits(events, courses):
    counts = dict(rows(audits.audit_event_rows(events, courses)))
    counts.update(rows(audits.audit_event_order(events)))
    assert len(counts) == 13
    assert {rule: count for rule, count in counts.items() if count} == {
        "late_signup": 1,
        "orphan_course": 1,
        "purchase_without_enroll": 1,
        "session_entry": 2,
    }
