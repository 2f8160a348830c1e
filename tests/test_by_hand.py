"""Query tests with hand-computed expected results, covering ties, nulls and boundaries."""

from datetime import date, timedelta
from decimal import Decimal

import pytest

from daybook.plans import discover_queries
from tests.support import at, to_multiset, course, make_event, rows, uuid, write_inputs

QUERIES = discover_queries()
SUNDAY, MONDAY, TUESDAY, WEDNESDAY = (date(2025, 1, day) for day in (5, 6, 7, 8))
LAST_MOMENT = "2025-01-05 23:59:59.999999"


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a named query on an event log and optional input tables."""

    def run_query(name: str, log=(), **tables) -> list[tuple]:
        return rows(
            QUERIES[name](spark, write_inputs(tmp_path, event_log=log, **tables))
        )

    return run_query


def make_monday_event(event_number, event_type, time_of_day, **fields):
    return make_event(event_number, event_type, f"2025-01-06 {time_of_day}", **fields)


def test_course_pricing(run):
    courses = [
        course("zero is no discount", "a", price=100, discount=0),
        course("discount above the price", "a", price=100, discount=101),
        course("free with a price", "a", price=900, discount=5, is_free=True),
        course("only free", "", is_free=True),
        *(course(f"c{n}", "a ", price=-(n == 0)) for n in range(8)),
    ]
    expected = [("a", 3, 1, 1, 100.5), ("", 1, 1, 0, None), ("a ", 8, 0, 0, -0.13)]
    assert to_multiset(run("course_pricing", courses=courses)) == to_multiset(expected)


def test_skew_profile_with_exact_power_law_and_all_null_column(run):
    counts = {"a": 6, "b": 3, "c": 2}
    log = [
        make_monday_event(1, "signup", "10:00", user=u)
        for u, n in counts.items()
        for _ in range(n)
    ]
    expected = [("user_id", 3, 100.0, 1.0, 1.0), ("course_id", 0, None, None, None)]
    assert to_multiset(run("skew_profile", log)) == to_multiset(expected)


def test_skew_profile_with_uniform_counts_and_constant_column(run):
    log = [
        make_monday_event(1, "page_view", "10:00", user=f"u{n}", course="c")
        for n in range(12)
    ]
    expected = [("user_id", 12, 83.33, 0.0, 1.0), ("course_id", 1, 100.0, None, None)]
    assert to_multiset(run("skew_profile", log)) == to_multiset(expected)


def test_error_breakdown(run):
    log = [
        make_monday_event(1, "page_view", "10:00", code="ignored"),
        make_monday_event(2, "enroll", "10:00"),
        make_monday_event(3, "error", "10:00", code="E"),
        make_monday_event(4, "error", "10:01", code="E"),
        make_monday_event(4, "error", "10:01", code="E"),
        make_monday_event(5, "purchase", "10:02"),
        make_monday_event(6, "error", "10:02"),
        make_monday_event(7, "error", "10:03"),
        make_monday_event(8, "error", "10:03", user="other", code="E"),
    ]
    assert to_multiset(run("error_breakdown", log)) == to_multiset(
        [
            ("E", None, 2, 33.33),
            ("E", "enroll", 2, 33.33),
            (None, "enroll", 1, 16.67),
            (None, "purchase", 1, 16.67),
        ]
    )


def test_error_incidents(run):
    def make_hour_events(time_of_day, view_count, code=None, user="u1"):
        error = make_monday_event(1, "error", time_of_day, user=user, code=code)
        return [error] + [make_monday_event(2, "page_view", time_of_day)] * view_count

    log = (
        make_hour_events("10:59:59", 49, "b")
        + make_hour_events("11:00", 19, "a", "u2")
        + make_hour_events("13:00", 24)
    )
    log += make_hour_events("14:00", 50, "just below two percent")
    assert sorted(run("error_incidents", log)) == [
        (at("2025-01-06 10:00"), at("2025-01-06 12:00"), 2, 70, 5.0, "red", 2, "a"),
        (at("2025-01-06 13:00"), at("2025-01-06 14:00"), 1, 25, 4.0, "yellow", 1, None),
    ]


def test_session_paths(run):
    log = [
        make_monday_event(2, "page_view", "10:00", course=""),
        make_monday_event(1, "page_view", "10:00"),
        make_monday_event(3, "page_view", "10:01", course="c2"),
        make_monday_event(4, "error", "10:02"),
        make_monday_event(4, "enroll", "10:02"),
        make_monday_event(5, "refund", "10:03"),
        *(
            make_monday_event(6, "page_view", "10:00", user=user)
            for user in ("u2", "u2", "u3")
        ),
        make_monday_event(7, "refund", "10:00", user="u4"),
    ]
    expected = [("home", 2, 66.67), ("home>course>enroll>error", 1, 33.33)]
    assert sorted(run("session_paths", log)) == expected


def test_concurrent_sessions(run):
    log = [
        make_event(1, "page_view", "2025-01-05 22:00", session="long"),
        make_event(2, "page_view", "2025-01-07 00:00", session="long"),
        make_event(3, "page_view", "2025-01-05 21:00", session="ends as it starts"),
        make_event(4, "page_view", "2025-01-05 22:00", session="ends as it starts"),
        make_event(5, "page_view", "2025-01-05 23:00", session="an instant"),
        make_event(6, "refund", "2025-01-08 12:00", session="long"),
    ]
    assert sorted(run("concurrent_sessions", log)) == [
        (SUNDAY, 3, 2, at("2025-01-05 22:00")),
        (MONDAY, 1, 1, at("2025-01-06 00:00")),
        (TUESDAY, 1, 1, at("2025-01-07 00:00")),
    ]


def test_cohort_retention(run):
    log = [
        *(
            make_event(1, "page_view", LAST_MOMENT, user)
            for user in ("a", "b", "c", "c")
        ),
        make_event(2, "signup", LAST_MOMENT, "d"),
        make_event(3, "page_view", "2025-01-06 00:00", "d"),
        make_event(4, "purchase", "2025-01-08", "b"),
        make_event(5, "page_view", "2025-01-13 00:00", "a"),
    ]
    assert sorted(run("cohort_retention", log)) == [
        (date(2024, 12, 30), 0, 3, 3, 100.0),
        (date(2024, 12, 30), 1, 3, 0, 0.0),
        (date(2024, 12, 30), 2, 3, 1, 33.33),
        (MONDAY, 0, 1, 1, 100.0),
        (MONDAY, 1, 1, 0, 0.0),
    ]


def test_rolling_active_users(run):
    views = [(1, "a"), (1, "b"), (2, "b"), (29, "c")]
    log = [make_event(1, "page_view", f"2025-01-{day:02}", user) for day, user in views]
    log.append(make_event(2, "signup", "2025-01-30", "d"))
    counts_by_day = {
        day.day: counts for day, *counts in run("rolling_active_users", log)
    }
    assert sorted(counts_by_day) == list(range(1, 30))
    assert [counts_by_day[day] for day in (1, 2, 7, 8, 9, 28, 29)] == [
        [2, 2, 2],
        [1, 2, 2],
        [0, 2, 2],
        [0, 1, 2],
        [0, 0, 2],
        [0, 0, 2],
        [1, 1, 2],
    ]


def test_signup_conversion(run):
    log = [
        *(make_monday_event(1, "signup", "10:00", user=user) for user in "abc"),
        make_monday_event(2, "purchase", "10:00", user="a"),
        make_monday_event(3, "purchase", "10:00:05", user="b"),
        make_event(4, "enroll", "2025-03-01", "b"),
        make_monday_event(5, "purchase", "09:59", user="c"),
        make_event(6, "signup", "2025-01-07", "c"),
        make_event(7, "signup", "2025-01-07", "d"),
    ]
    assert sorted(run("signup_conversion", log)) == [
        (MONDAY, 3, 1, 2, 0),
        (TUESDAY, 1, 0, 0, None),
    ]


def test_unpaid_enrollments(run):
    courses = [
        course("full", discount=0),
        course("cut", discount=7),
        course("free", is_free=True),
    ]
    log = [
        *(
            make_monday_event(1, "enroll", "10:00", course=course_id)
            for course_id in ("full", "cut", "free", "gone")
        ),
        make_monday_event(2, "enroll", "11:00", course="full"),
        make_monday_event(3, "purchase", "09:00", course="full"),
        *(
            make_monday_event(4, "error", time_of_day, course="full")
            for time_of_day in ("09:59", "10:00", "10:00")
        ),
        make_monday_event(5, "enroll", "10:00", user="paid", course="cut"),
        make_monday_event(6, "purchase", "10:00", user="paid", course="cut"),
    ]
    enrolled_at = at("2025-01-06 10:00")
    assert sorted(run("unpaid_enrollments", log, courses=courses)) == [
        ("u1", "cut", enrolled_at, 7, 0),
        ("u1", "full", enrolled_at, 50_000, 2),
    ]


def test_revenue_by_purchase_day(run):
    log = [
        make_event(1, "purchase", LAST_MOMENT, course="c", amount=100),
        make_event(2, "purchase", "2025-01-06", course="c"),
        make_event(3, "refund", "2025-01-06", course="c", amount=30),
        *[make_event(4, "refund", "2025-01-07", course="c", amount=4)] * 2,
        make_event(5, "purchase", "2025-01-06", amount=50),
        make_event(6, "refund", "2025-01-08", amount=9),
    ]
    assert sorted(run("revenue_by_purchase_day", log)) == [
        (SUNDAY, 100, 30, 0, 70),
        (MONDAY, 50, 8, 0, 42),
        (WEDNESDAY, 0, 0, 9, -9),
    ]


def test_category_revenue_rollup(run):
    log = [
        make_event(1, "purchase", LAST_MOMENT, course="c1", amount=2_000_000_000),
        make_event(2, "purchase", "2025-01-06", course="c1", amount=2_000_000_000),
        make_event(3, "refund", "2025-01-06", "u2", course="c2", amount=5),
        make_event(4, "purchase", "2025-01-06", "u3", course="gone", amount=1),
    ]
    previous_week = date(2024, 12, 30)
    two_billion = 2_000_000_000
    four_billion = 4_000_000_000
    actual = run(
        "category_revenue_rollup", log, courses=[course("c1", "a"), course("c2", "")]
    )
    assert to_multiset(actual) == to_multiset(
        [
            ("week_category", previous_week, "a", 1, two_billion, 0, two_billion),
            ("week_category", MONDAY, "a", 1, two_billion, 0, two_billion),
            ("week_category", MONDAY, "", 0, 0, 5, -5),
            ("week", previous_week, None, 1, two_billion, 0, two_billion),
            ("week", MONDAY, None, 1, two_billion, 5, two_billion - 5),
            ("category", None, "a", 1, four_billion, 0, four_billion),
            ("category", None, "", 0, 0, 5, -5),
            ("total", None, None, 1, four_billion, 5, four_billion - 5),
        ]
    )


def test_course_daily_metrics(run):
    log = [
        make_event(1, "page_view", LAST_MOMENT, course="c"),
        *(
            make_event(2, "page_view", "2025-01-06", user, course="c")
            for user in ("u1", "u1", "u1 ")
        ),
        make_event(3, "enroll", "2025-01-06", "u3", course="c"),
        make_event(4, "purchase", "2025-01-06", course="c", amount=10),
        make_event(5, "refund", "2025-01-07", course="c", amount=4),
        make_event(6, "page_view", "2025-01-08", course="C"),
    ]
    assert sorted(run("course_daily_metrics", log, courses=[course("c")])) == [
        (SUNDAY, "c", "craft", 1, 1, 1, 0, 0, 0, 0),
        (MONDAY, "c", "craft", 3, 2, 1, 1, 10, 0, 10),
        (TUESDAY, "c", "craft", 0, 0, 0, 0, 0, 4, -4),
    ]


def test_user_summary(run):
    log = [
        make_event(1, "page_view", LAST_MOMENT, course="c1"),
        make_event(2, "page_view", "2025-01-06", course="c2"),
        *(
            make_event(3, "enroll", "2025-01-07", "u1", "s2", course_id)
            for course_id in ("gone", "gone", None)
        ),
        make_event(4, "refund", "2025-01-08", amount=3),
        make_event(5, "signup", "2025-01-06", "u2"),
    ]
    assert sorted(
        run("user_summary", log, courses=[course("c1", "a"), course("c2", "Z")])
    ) == [
        ("u1", at(LAST_MOMENT), at("2025-01-08"), 2, 1, 1, -3, "Z"),
        ("u2", at("2025-01-06"), at("2025-01-06"), 0, 0, 0, 0, None),
    ]


def test_validate_batch(run):
    # These batches intentionally contain invalid rows.
    event_time = at("2025-01-06")
    events = [
        (1, 1, uuid(10).upper(), "signup", event_time, "", "", None, 2**31 - 1, None),
        (2, 1, uuid(1) + "\n", "Signup", event_time, "u", "s", None, 2**31, None),
        (3, 1, "", "signup", event_time, "u", "s", None, -(2**31), None),
        (4, 2, None, None, None, None, None, None, -(2**31) - 1, None),
    ]
    courses = [
        (1, 1, None, "", None, 2**31, None, None),
        (2, 2, "c", "t", None, None, 2**31, True),
    ]
    actual = run("validate_batch", event_batches=events, course_batches=courses)
    rules_violated_once = """event_id_null event_type_null event_time_null user_id_null session_id_null
        event_type_unknown course_id_null price_null is_free_null price_range
        discount_price_range"""
    assert {rule: (count, batches) for _, rule, count, batches in actual} == {
        **dict.fromkeys(rules_violated_once.split(), (1, 1)),
        "event_id_form": (2, 1),
        "amount_range": (2, 2),
        "category_null": (2, 2),
        "title_null": (0, 0),
    }


def test_verify_archive(run):
    unchanged = make_event(1, "signup", "2025-01-06")
    duplicated = make_event(2, "signup", "2025-01-07")
    live = [
        unchanged,
        *[duplicated] * 3,
        make_event(3, "error", "2025-01-07"),
        make_event(4, "signup", "2025-01-08"),
    ]
    changed = make_event(3, "error", "2025-01-07", code="")
    archived = [make_event(0, "signup", LAST_MOMENT), unchanged, duplicated, changed]
    assert sorted(run("verify_archive", live, event_archive=archived)) == [
        (SUNDAY, 0, 1, 0, 1, "archive_only"),
        (MONDAY, 1, 1, 0, 0, "equal"),
        (TUESDAY, 4, 2, 3, 1, "different"),
        (WEDNESDAY, 1, 0, 1, 0, "live_only"),
    ]


BOTH_TIERS = {
    "log": [
        make_monday_event(1, "page_view", "00:00"),
        make_monday_event(2, "error", "10:00"),
        make_monday_event(3, "refund", "10:00", amount=7),
    ],
    "event_archive": [
        make_event(4, "page_view", LAST_MOMENT),
        make_event(5, "purchase", "2025-01-05 08:00"),
        make_monday_event(6, "page_view", "09:00", user="only in a stale copy"),
    ],
}


def test_tiered_daily_metrics(run):
    expected = [(SUNDAY, "archive", 2, 0, 0, 1), (MONDAY, "live", 3, 1, -7, 0)]
    assert sorted(run("tiered_daily_metrics", **BOTH_TIERS)) == expected


def test_tiered_dashboard(run):
    bounds = at(LAST_MOMENT), at("2025-01-06 09:30")
    actual = run(
        "tiered_dashboard",
        **BOTH_TIERS,
        dashboard_ranges=[(1, *bounds), (2, *bounds[::-1])],
    )
    assert {tuple(key): value for *key, value in actual} == {
        (1, "total", "all", "total_events"): 2,
        (1, "error_rate", "all", "error_rate_pct"): Decimal("0.00"),
        (1, "new_visitors", "all", "new_visitors"): 1,
        (1, "net_revenue", "all", "net_amount"): 0,
        (1, "hourly", "2025-01-05 23", "page_view"): 1,
        (1, "hourly", "2025-01-06 00", "page_view"): 1,
        (1, "daily_revenue", "2025-01-05", "purchase_amount"): 0,
        (1, "daily_revenue", "2025-01-05", "refund_amount"): 0,
        (1, "daily_revenue", "2025-01-06", "purchase_amount"): 0,
        (1, "daily_revenue", "2025-01-06", "refund_amount"): 0,
        (1, "type_counts", "page_view", "cnt"): 2,
        (1, "top_users", "u1", "event_cnt"): 2,
        (2, "total", "all", "total_events"): 0,
        (2, "error_rate", "all", "error_rate_pct"): None,
        (2, "new_visitors", "all", "new_visitors"): 0,
        (2, "net_revenue", "all", "net_amount"): 0,
    }


def test_range_hourly_wide(run):
    view_times = ("10:29:59.999999", "10:30", "10:30", "12:00:00.000001")
    log = [
        *(make_monday_event(1, "page_view", time_of_day) for time_of_day in view_times),
        make_monday_event(2, "error", "12:00"),
    ]
    start = at("2025-01-06 10:30")
    end = at("2025-01-06 12:00")
    ranges = [(1, start, end), (2, end, end), (3, end, start)]
    assert sorted(run("range_hourly_wide", log, dashboard_ranges=ranges)) == [
        (1, at("2025-01-06 10:00"), 2, None, None, None, None, None),
        (1, end, None, None, None, None, None, 1),
        (2, end, None, None, None, None, None, 1),
    ]


def test_volume_anomalies(run):
    daily_counts = [4, 4, 4, 9, 4, 4, 4, 2, 8, 1, 9, 0, 1]
    log = [
        make_event(1, "signup", at("2025-01-01") + timedelta(days=day))
        for day, count in enumerate(daily_counts)
        for _ in range(count)
    ]
    actual = sorted(run("volume_anomalies", log))
    assert len(actual) == 12 * 6
    assert [row[2:] for row in actual if row[1] == "signup"][6:] == [
        (4, None, "unknown"),
        (2, 4, "normal"),
        (8, 4, "normal"),
        (1, 4, "low"),
        (9, 4, "high"),
        (0, 4, "missing"),
    ]
    assert [row[2:] for row in actual if row[1] == "refund"][-1] == (0, 0, "normal")
