"""Tests for refreshing derived tables and reports."""

from datetime import date, timedelta

import pytest

from daybook.jobs import reports, summaries
from daybook.sources.inputs import read_courses, read_events
from tests.support import at, to_multiset, make_event, frame, rows


@pytest.fixture
def events(spark, awkward_dir):
    return read_events(spark, awkward_dir)


def test_incremental_refresh_matches_full_refresh_and_rewrites_one_partition(
    spark, warehouse, events
):
    store, day = warehouse.reports, date(2024, 10, 20)
    summaries.refresh_daily_rollup(store, events)
    folders_before = set(store.snapshot().folders_of(summaries.DAILY_ROLLUP))
    late_event = make_event(1, "signup", "2024-10-20 05:00", "latecomer")
    all_events_df = events.union(frame(spark, "event_log", [late_event]))
    for _ in range(2):
        refreshed_df = summaries.refresh_daily_rollup(store, all_events_df, [day])
        assert to_multiset(refreshed_df) == to_multiset(
            summaries.refresh_daily_rollup(warehouse.live, all_events_df)
        )
    [replaced_folder] = folders_before - set(
        store.snapshot().folders_of(summaries.DAILY_ROLLUP)
    )
    assert replaced_folder.endswith("2024-10-20")


def test_upsert_retains_visitors_after_their_events_expire(warehouse, events):
    initial_df = summaries.upsert_visitors(warehouse.reports, events)
    rerun_df = summaries.upsert_visitors(
        warehouse.reports, events.filter("event_time > '2024-12-01'")
    )
    assert to_multiset(rerun_df.drop("action")) == to_multiset(
        initial_df.drop("action")
    )
    assert set(rows(rerun_df.select("action"))) == {("unchanged",)}


def test_each_analysis_is_published_to_its_own_table(
    spark, warehouse, events, awkward_dir
):
    reports.publish_analyses(
        warehouse.reports, events, read_courses(spark, awkward_dir)
    )
    assert len(reports.ANALYSES) == 7
    assert all(
        rows(warehouse.reports.read(table)) for table in reports.ANALYSES.values()
    )


def test_dashboard_refresh_replaces_all_panels(spark, warehouse):
    def refresh_and_get_metrics(events, **options) -> dict:
        reports.refresh_dashboard(
            warehouse.reports, frame(spark, "event_log", events), **options
        )
        published_rows = rows(reports.unpivot_dashboard(warehouse.reports.snapshot()))
        assert len({row[:3] for row in published_rows}) == len(published_rows)
        return {(panel, key): value for panel, key, _, value in published_rows}

    event_rows = [
        make_event(1, "page_view", "2025-01-01 11:59:59.999999", "old"),
        make_event(2, "page_view", "2025-01-01 12:00", "on the edge"),
        make_event(3, "page_view", "2025-01-08 12:00", "old"),
    ]
    weekly_metrics = refresh_and_get_metrics(event_rows)
    assert (weekly_metrics["total", "all"], weekly_metrics["new_visitors", "all"]) == (
        2,
        1,
    )
    empty_range_metrics = refresh_and_get_metrics(
        event_rows, end=at("2025-01-05"), span=timedelta(days=1)
    )
    assert empty_range_metrics == {
        ("total", "all"): 0,
        ("error_rate", "all"): None,
        ("new_visitors", "all"): 0,
        ("net_revenue", "all"): 0,
    }
    assert refresh_and_get_metrics([]) == {}
