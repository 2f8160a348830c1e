"""Tests for the physical plan properties that let queries scale to very large event logs."""

import re

import pyarrow.parquet as pq
import pytest

from daybook.jobs.loading import load_once
from daybook.operators import dashboard, periods
from daybook.operators.ranges import create_single_range
from daybook.plans import discover_queries
from daybook.sources.inputs import read_events
from daybook.sources.tables import read_live_events
from tests.support import at, get_physical_plan, count_rows_read, write_inputs

QUERIES = discover_queries()
ANALYTIC_MODULES = ("analyses", "dashboard", "behaviour", "quality", "estimates")
ANALYTIC_QUERIES = [
    name
    for name, query in QUERIES.items()
    if query.__module__.endswith(ANALYTIC_MODULES)
]


def extract_plan_field(plan: str, field_name: str) -> str:
    return " ".join(re.findall(rf"^{field_name}: (.*)$", plan, re.MULTILINE))


@pytest.mark.parametrize("name", ANALYTIC_QUERIES)
def test_plan_has_no_cross_join_python_udf_or_forced_broadcast(
    spark, sample_dir, no_broadcasts, name
):
    plan = get_physical_plan(QUERIES[name](spark, sample_dir))
    assert not re.search("Cartesian|NestedLoop|Python|Pandas|BroadcastExchange", plan)


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("top_users", {"user_id"}),
        ("daily_revenue", {"event_type", "event_time", "amount"}),
        ("daily_new_visitors", {"event_type", "event_time", "user_id"}),
        ("course_funnel", {"event_type", "event_time", "user_id", "course_id"}),
    ],
)
def test_unused_columns_are_pruned(spark, sample_dir, name, columns):
    read_schemas = extract_plan_field(
        get_physical_plan(QUERIES[name](spark, sample_dir)), "ReadSchema"
    )
    assert set(re.findall(r"(\w+):", read_schemas)) == columns


def test_event_type_filter_is_pushed_down(spark, sample_dir):
    plan = get_physical_plan(QUERIES["top_courses"](spark, sample_dir))
    assert "EqualTo(event_type,purchase)" in extract_plan_field(plan, "PushedFilters")


def test_top_k_limit_is_applied_before_shuffle(spark, sample_dir):
    assert "TakeOrderedAndProject" in get_physical_plan(
        QUERIES["top_users"](spark, sample_dir)
    )
    assert "10, Partial" in get_physical_plan(
        QUERIES["range_top_users"](spark, sample_dir)
    )


def test_time_ranges_prune_date_partitions(spark, warehouse, awkward_dir):
    load_once(warehouse.live, read_events(spark, awkward_dir))
    live_df = read_live_events(warehouse.live)
    start = at("2024-11-03 00:00")
    end = at("2024-11-04 06:00")
    plan = get_physical_plan(periods.filter_time_range(live_df, start, end))
    assert re.search(
        ">= 2024-11-03.*<= 2024-11-04", extract_plan_field(plan, "PartitionFilters")
    )
    assert "GreaterThanOrEqual(event_time" in extract_plan_field(plan, "PushedFilters")
    dashboard_plan = get_physical_plan(
        dashboard.aggregate_range_activity(
            live_df, create_single_range(spark, start, end)
        )
    )
    assert "event_date" in extract_plan_field(dashboard_plan, "PartitionFilters")


@pytest.fixture(scope="module")
def two_distant_ranges(tmp_path_factory, large_sample_dir):
    """Return an input directory whose event log has many time-sorted row groups, and the log's row count."""
    bounds = [
        ("2024-12-10 20:00", "2024-12-10 21:00"),
        ("2025-01-17 20:00", "2025-01-17 21:00"),
    ]
    ranges = [
        (range_id, at(start), at(end)) for range_id, (start, end) in enumerate(bounds)
    ]
    data_dir = write_inputs(tmp_path_factory.mktemp("ranges"), dashboard_ranges=ranges)
    events_table = pq.read_table(f"{large_sample_dir}/event_log.parquet").sort_by(
        "event_time"
    )
    pq.write_table(events_table, f"{data_dir}/event_log.parquet", row_group_size=1000)
    return data_dir, events_table.num_rows


@pytest.mark.parametrize(
    "name",
    [
        name
        for name in QUERIES
        if name.startswith("range_") and name != "range_new_visitors"
    ],
)
def test_range_queries_skip_row_groups_outside_and_between_ranges(
    spark, two_distant_ranges, name
):
    data_dir, row_count = two_distant_ranges
    result_df = QUERIES[name](spark, data_dir)
    assert "GreaterThanOrEqual(event_time,2024" in extract_plan_field(
        get_physical_plan(result_df), "PushedFilters"
    )
    assert 0 < count_rows_read(spark, result_df.collect) < row_count / 30


def test_prefilter_keeps_matching_events_when_ranges_exceed_interval_limit(
    spark, sample_dir, monkeypatch
):
    monkeypatch.setattr(periods, "MAX_STRETCHES", 3)
    events_df = read_events(spark, sample_dir)
    purchases_df = events_df.where("event_type = 'purchase'")
    prefiltered_df = periods.prefilter_by_spans(
        events_df, purchases_df, "event_time", "event_time"
    )
    assert (
        purchases_df.exceptAll(prefiltered_df).isEmpty()
        and prefiltered_df.count() < events_df.count()
    )
