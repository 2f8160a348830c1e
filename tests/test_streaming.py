"""Streaming results match batch results regardless of row order, batching, restarts or replays."""

import os
import re
import time
from datetime import date, datetime, timedelta

import pyarrow.parquet as pq
import pytest

from daybook.jobs import archiving, compaction
from daybook.plans import get_equivalent_sql
from daybook.schema import EVENT_COLUMNS
from daybook.session import setting
from daybook.sources.inputs import stream_input
from daybook.sources.tables import read_live_events
from daybook.streaming import ingest, leaderboard, metrics, refunds, visitors, visits
from tests.awkward import COURSES, generate_edge_case_tables
from tests.support import (
    at,
    to_multiset,
    get_parquet_mtimes,
    make_event,
    frame,
    rows,
    count_rows_read,
    run_sql,
    uuid,
    write_rows,
)


def leaderboard_job(events, store):
    return leaderboard.top_courses(
        events, frame(store.spark, "courses", COURSES), store
    )


# Maps each query name to its streaming job and a function that reads its result from the store.
JOBS = {
    "stream_ingest": (ingest.ingest_messages, ingest.message_outcomes),
    "stream_dedup_events": (
        ingest.ingest_distinct,
        lambda s: read_live_events(s).select(EVENT_COLUMNS),
    ),
    "stream_hourly_by_type": (
        metrics.hourly_by_type,
        lambda s: s.read(metrics.HOURLY_BY_TYPE),
    ),
    "stream_error_alerts": (
        metrics.error_alerts,
        lambda s: s.read(metrics.ERROR_ALERTS),
    ),
    "stream_daily_revenue": (
        metrics.daily_revenue,
        lambda s: s.read(metrics.DAILY_REVENUE),
    ),
    "stream_arrival_lag": (metrics.arrival_lag, lambda s: s.read(metrics.ARRIVAL_LAG)),
    "stream_new_visitors": (
        visitors.new_visitors,
        lambda s: s.read(visitors.NEW_VISITORS),
    ),
    "stream_top_courses": (leaderboard_job, lambda s: s.read(leaderboard.LEADERBOARD)),
    "stream_sessions": (visits.track_visits, visits.read_visits),
    "stream_refund_match": (refunds.match_refunds, refunds.read_pairs),
}


class StreamFeeder:
    """Writes batches of rows to a stream's source directory, restarting the job for each batch."""

    def __init__(self, name: str, store, folder):
        self.job, self.result = JOBS[name]
        reads_messages = name in ("stream_ingest", "stream_arrival_lag")
        self.source = "event_messages" if reads_messages else "event_log"
        self.store = store
        self.folder = folder
        self.files = 0

    def deliver(self, *input_rows: tuple) -> list[tuple]:
        self.take_in(input_rows)
        return rows(self.result(self.store))

    def take_in(self, input_rows) -> None:
        self.files += 1
        path = self.folder / f"{self.source}.parquet" / f"{self.files}.parquet"
        write_rows(path, self.source, input_rows)
        # Backdate each file to a month before the previous one to simulate a restored backup.
        mtime = time.time() - self.files * 30 * 86_400
        os.utime(path, (mtime, mtime))
        stream_df = stream_input(self.store.spark, str(self.folder), self.source)
        self.job(stream_df, self.store).awaitTermination()


@pytest.fixture
def feed(warehouse, tmp_path):
    return lambda name: StreamFeeder(name, warehouse.live, tmp_path / "arrivals")


def test_messages_with_duplicate_json_keys_and_extreme_timestamps_are_parsed(feed):
    # Synthetic payloads, each with a duplicate JSON key.
    template = (
        '{{"event_id": "{}", "event_type": "signup", "event_time": "{}", '
        '"user_id": "u1", "session_id": "s1", "tag": 1, "tag": 2}}'
    )
    timestamps = [
        "0001-01-01T00:00:00Z",
        "1582-10-10T00:00:00Z",
        "9999-12-31T23:59:59Z",
    ]
    messages = [
        (n, at("2025-01-06"), template.format(uuid(n), t))
        for n, t in enumerate(timestamps)
    ]
    stored_rows = sorted(feed("stream_ingest").deliver(*messages))
    assert [row[4] for row in stored_rows] == list(
        map(datetime.fromisoformat, timestamps)
    )
    [(_, received, missing_time, early, *_)] = feed("stream_arrival_lag").deliver(
        *messages
    )
    assert (received, missing_time, early) == (3, 0, 1)


def test_stream_continues_after_concurrent_compaction(feed, monkeypatch):
    events = [make_event(n, "signup", "2025-01-06") for n in range(3)]
    stream = feed("stream_dedup_events")
    stream.deliver(events[0])
    stream.deliver(events[1])

    def compact_then_add_events(txn, events):
        monkeypatch.undo()
        compaction.compact_days(stream.store)
        return ingest.add_events(txn, events)

    monkeypatch.setattr(ingest, "add_events", compact_then_add_events)
    assert sorted(stream.deliver(*events)) == events
    assert stream.store.snapshot().version == 4


def test_alert_clears_when_window_error_rate_recovers(feed):
    stream = feed("stream_error_alerts")
    assert [
        row[-1] for row in stream.deliver(make_event(0, "error", "2025-01-06 12:00"))
    ] == ["red"] * 4
    views = [make_event(n, "page_view", "2025-01-06 12:01") for n in range(1, 51)]
    assert [row[-1] for row in stream.deliver(*views[:49])] == ["yellow"] * 4
    assert stream.deliver(views[49]) == []


def test_late_page_view_moves_first_visit_to_earlier_day(feed):
    stream = feed("stream_new_visitors")
    stream.deliver(make_event(1, "page_view", "2025-01-08 12:00"))
    assert stream.deliver(make_event(2, "page_view", "2025-01-06 12:00")) == [
        (date(2025, 1, 6), 1)
    ]


def test_first_visit_date_never_increases(feed):
    stream = feed("stream_new_visitors")
    for day, first_day in ((8, 8), (7, 7), (9, 7), (6, 6)):
        counts = stream.deliver(make_event(day, "page_view", f"2025-01-0{day} 12:00"))
        assert counts == [(date(2025, 1, first_day), 1)]


def test_new_visitors_are_counted_without_python_workers(spark, warehouse, awkward_dir):
    query = visitors.new_visitors(
        stream_input(spark, awkward_dir, "event_log"), warehouse.live
    )
    query.awaitTermination()
    plan = query._jsq.explainInternal(False)
    assert "partial_min" in plan and not re.search("Python|Pandas|Arrow", plan)


def test_null_and_empty_user_ids_count_as_visitors(feed, monkeypatch):
    def make_views(day: int, *user_ids: str | None) -> list[tuple]:
        return [
            make_event(1, "page_view", f"2025-01-0{day} 12:00", user_id)
            for user_id in user_ids
        ]

    monkeypatch.setattr(compaction, "FAN_IN", 2)
    stream = feed("stream_new_visitors")
    null_time_view = make_event(2, "page_view", None, "u1")
    assert (
        stream.deliver(
            make_event(3, "signup", "2025-01-01"), make_event(4, None, "2025-01-01")
        )
        == []
    )
    counts = stream.deliver(
        *make_views(8, None, None, "", "u1", "u1", "U1"), null_time_view
    )
    assert counts == [(date(2025, 1, 8), 4)]
    counts = stream.deliver(
        *make_views(7, None, ""), *make_views(8, "u1"), *make_views(9, "U1")
    )
    assert sorted(counts) == [(date(2025, 1, 7), 2), (date(2025, 1, 8), 2)]
    counts = stream.deliver(
        *make_views(5, None), *make_views(6, None, "u1"), *make_views(7, "", "u2")
    )
    assert {day.day: user_count for day, user_count in counts} == {
        5: 1,
        6: 1,
        7: 2,
        8: 1,
    }


def test_null_first_visit_date_is_replaced_by_first_known_date(feed):
    stream = feed("stream_new_visitors")
    assert stream.deliver(make_event(1, "page_view", None)) == [(None, 1)]
    assert stream.deliver(make_event(2, "page_view", "2025-01-08 12:00")) == [
        (date(2025, 1, 8), 1)
    ]


def test_late_page_view_does_not_scan_visitors_from_earlier_days(spark, feed):
    stream = feed("stream_new_visitors")
    stream.take_in(
        [make_event(n, "page_view", "2025-01-06", f"u{n}") for n in range(2000)]
    )
    stream.take_in([make_event(2000, "page_view", "2025-01-08", "late")])
    late_views = [
        make_event(2001, "page_view", "2025-01-07", user_id)
        for user_id in ("late", "u1")
    ]
    assert count_rows_read(spark, lambda: stream.take_in(late_views)) < 50
    assert sorted(stream.deliver()) == [(date(2025, 1, 6), 2000), (date(2025, 1, 7), 1)]


@pytest.mark.parametrize(
    "name",
    [
        "stream_dedup_events",
        "stream_new_visitors",
        "stream_sessions",
        "stream_refund_match",
    ],
)
def test_small_batch_into_large_partition_reads_and_writes_few_rows(spark, feed, name):
    def make_same_day_events(offsets):
        event_types = ("page_view", "purchase", "refund")
        start = at("2025-01-06")
        return [
            make_event(
                n,
                event_types[n % 3],
                start + timedelta(seconds=n),
                f"u{n // 3}",
                f"s{n // 3}",
                "c1",
            )
            for n in offsets
        ]

    stream = feed(name)
    with setting(spark, "parquet.page.row.count.limit", 100):
        stream.take_in(make_same_day_events(range(15_000)))
    mtimes_before = get_parquet_mtimes(stream.store.root.path)
    rows_read = count_rows_read(
        spark, lambda: stream.take_in(make_same_day_events([30, 31, 32, 20_000]))
    )
    new_files = get_parquet_mtimes(stream.store.root.path).keys() - mtimes_before.keys()
    assert rows_read < 500
    assert sum(pq.read_metadata(path).num_rows for path in new_files) < 10


@pytest.mark.parametrize("name", ["stream_dedup_events", "stream_sessions"])
def test_snapshot_folder_count_stays_bounded_across_batches(feed, monkeypatch, name):
    monkeypatch.setattr(compaction, "FAN_IN", 3)
    events = [
        make_event(n, "page_view", at("2025-01-06") + timedelta(minutes=n))
        for n in range(8)
    ]
    stream = feed(name)
    for event in events:
        stream.take_in([event])
        assert sum(map(len, stream.store.snapshot().folders.values())) < 3
    expected_visits = [("s1", "u1", events[0][2], events[-1][2], 8, 0)]
    assert sorted(stream.deliver()) == (
        expected_visits if name == "stream_sessions" else events
    )


def test_duplicate_is_detected_after_its_partition_expires(feed, warehouse):
    events = [
        make_event(n, "signup", f"2025-01-0{day}") for n, day in enumerate((6, 6, 8))
    ]
    stream = feed("stream_dedup_events")
    stream.deliver(*events[1:])
    archiving.archive_pending_days(warehouse)
    archiving.drop_expired_days(warehouse, hot_days=1)
    assert stream.deliver(events[1]) == [events[2]]
    assert sorted(stream.deliver(*events)) == events


def test_late_event_merges_two_visits_across_midnight(feed):
    stream = feed("stream_sessions")
    start = at("2025-01-06 23:30")
    end = at("2025-01-07 00:30")
    assert (
        len(
            stream.deliver(
                make_event(1, "page_view", start), make_event(2, "page_view", end)
            )
        )
        == 2
    )
    merged_visits = stream.deliver(
        make_event(3, "purchase", "2025-01-07 00:00", amount=5)
    )
    assert merged_visits == [("s1", "u1", start, end, 3, 5)]


@pytest.mark.parametrize("lanes", [1, 30])
def test_refund_pairs_are_independent_of_lane_count(
    feed, awkward_dir, monkeypatch, lanes
):
    monkeypatch.setattr(refunds, "LANES", lanes)
    pairs = feed("stream_refund_match").deliver(
        *generate_edge_case_tables(seed=1)["event_log"]
    )
    assert to_multiset(pairs) == to_multiset(
        run_sql(awkward_dir, get_equivalent_sql()["stream_refund_match"])
    )


def test_late_purchase_matches_previously_unmatched_refund(feed):
    stream = feed("stream_refund_match")
    [unmatched] = stream.deliver(
        make_event(1, "refund", "2025-01-09 00:00", course="c1")
    )
    assert unmatched[:2] == (uuid(1), None)
    [matched] = stream.deliver(
        make_event(2, "purchase", "2025-01-06 00:00", course="c1"),
        make_event(3, "purchase", "2025-01-05 23:59:59.999999", course="c1"),
        make_event(4, "purchase", "2025-01-09 00:00", course="c1"),
    )
    assert matched[:2] == (uuid(1), uuid(2))
