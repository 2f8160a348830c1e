"""Tests that loads are atomic and idempotent."""

from datetime import date

import pytest

from daybook.jobs import catalogue, deliveries, loading, reports
from daybook.jobs.archiving import SIZE_REPORT
from daybook.operators.validation import InvalidRows
from daybook.sources import catalog
from daybook.sources.files import Folder
from daybook.sources.inputs import read_courses, read_events, read_input
from daybook.sources.tables import (
    LIVE_EVENTS,
    QUARANTINED_EVENTS,
    read_live_courses,
    read_live_events,
)
from daybook.sources.workspace import generate_unique_name
from tests.support import (
    to_multiset,
    course,
    get_parquet_mtimes,
    make_event,
    frame,
    is_sorted_file,
    rows,
    uuid,
)


@pytest.fixture
def inputs(spark, awkward_dir):
    return read_events(spark, awkward_dir), read_courses(spark, awkward_dir)


@pytest.fixture
def batches(spark, awkward_dir):
    return [
        read_input(spark, awkward_dir, name)
        for name in ("event_batches", "course_batches")
    ]


@pytest.fixture
def live(warehouse, inputs):
    loading.load_once(warehouse.live, *inputs)
    return warehouse.live


def snapshot_live_tables(live) -> list:
    return [
        to_multiset(read_live_events(live)),
        to_multiset(read_live_courses(live)),
        to_multiset(live.read(QUARANTINED_EVENTS)),
    ]


def test_invalid_event_aborts_load_before_any_write(spark, warehouse):
    event_rows = [
        make_event(1, "signup", "2025-01-06"),
        make_event(2, "like", "2025-01-06"),
    ]
    events_df = frame(spark, "event_log", event_rows)
    with pytest.raises(InvalidRows) as exc_info:
        loading.load_once(
            warehouse.live, events_df, frame(spark, "courses", [course("c1")])
        )
    assert exc_info.value.violations == {"event_type_unknown": 1}
    assert not get_parquet_mtimes(warehouse.root)


def test_invalid_course_also_aborts_event_load(spark, warehouse, inputs):
    with pytest.raises(InvalidRows, match="price_null"):
        courses_df = frame(spark, "courses", [course("c1", price=None)])
        loading.load_once(warehouse.live, inputs[0], courses_df)
    assert not get_parquet_mtimes(warehouse.root)


def test_empty_load_does_not_block_next_load(spark, warehouse, inputs):
    assert loading.load_once(warehouse.live, frame(spark, "event_log", []), inputs[1])
    assert loading.load_once(warehouse.live, *inputs)
    assert not loading.load_once(warehouse.live, *inputs)
    assert to_multiset(read_live_courses(warehouse.live)) == to_multiset(inputs[1])


def test_load_writes_one_time_sorted_file_per_partition(live):
    paths = get_parquet_mtimes(f"{live.root.path}/events")
    assert len(paths) == len(live.snapshot().days(LIVE_EVENTS))
    assert all(is_sorted_file(path, "event_time") for path in paths)


def test_full_load_produces_statistics_and_reports(spark, warehouse, inputs):
    table_name = generate_unique_name("events")
    event_count = inputs[0].count()
    assert loading.load_and_archive(warehouse, *inputs, table_name)
    assert not loading.load_and_archive(warehouse, *inputs, table_name)
    metadata = {
        key: value
        for key, value, _ in rows(spark.sql(f"DESCRIBE EXTENDED {table_name}"))
    }
    assert metadata["Statistics"].endswith(f" {event_count} rows")
    assert rows(warehouse.reports.read(reports.LOAD_SUMMARY))[0][0] == event_count
    assert warehouse.reports.read(reports.LOAD_TYPE_SHARE).count() == 6
    assert (
        rows(warehouse.reports.read(SIZE_REPORT).filter("name = 'total'"))[0][1]
        == event_count
    )


def test_rerun_completes_post_commit_steps(spark, warehouse, live, inputs):
    table_name = generate_unique_name("events")
    assert not loading.load_and_archive(warehouse, *inputs, table_name)
    assert (
        spark.table(table_name).count()
        == rows(warehouse.reports.read(reports.LOAD_SUMMARY))[0][0]
    )


def test_rerun_computes_missing_statistics(spark, warehouse, live, inputs):
    table_name = generate_unique_name("events")
    catalog.register_events(live.snapshot(), table_name)
    loading.load_and_archive(warehouse, *inputs, table_name)
    assert rows(catalog.read_statistics(spark, table_name))[0][1] == inputs[0].count()
    assert catalog.has_statistics(live.snapshot(), table_name)


DELIVERIES = {
    "append": deliveries.append_batches,
    "quarantine": lambda live, events_df, _: deliveries.quarantine_bad_events(
        live, events_df
    ),
    "merge": lambda live, events_df, _: deliveries.merge_events(live, events_df),
    "add courses": lambda live, _, courses_df: catalogue.load_courses(live, courses_df),
    "update courses": lambda live, _, courses_df: catalogue.upsert_courses(
        live, courses_df
    ),
}


@pytest.mark.parametrize("kind", DELIVERIES)
def test_batch_load_is_atomic_and_idempotent(live, batches, monkeypatch, kind):
    def interrupt_commit(*_):
        raise InterruptedError

    tables_before = snapshot_live_tables(live)
    mtimes_before = get_parquet_mtimes(live.root.path)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Folder, "create_text", interrupt_commit)
        DELIVERIES[kind](live, *batches)
    assert snapshot_live_tables(live) == tables_before

    DELIVERIES[kind](live, *batches)
    tables_after = snapshot_live_tables(live)
    DELIVERIES[kind](live, *batches)
    assert snapshot_live_tables(live) == tables_after != tables_before
    assert mtimes_before.items() <= get_parquet_mtimes(live.root.path).items()
    assert all(row[0] == row[0].lower() for row in tables_after[0])


def test_quarantine_stores_invalid_rows_unmodified(spark, warehouse):
    # Synthetic row with three validation errors.
    invalid_row = (1, 7, "NOT-A-UUID", "purchase", None, "u1", "", None, 2**40, None)
    deliveries.quarantine_bad_events(
        warehouse.live, frame(spark, "event_batches", [invalid_row])
    )
    assert rows(warehouse.live.read(QUARANTINED_EVENTS)) == [
        (*invalid_row, "event_id,event_time,amount")
    ]


def test_new_rows_in_known_batch_are_loaded_or_quarantined_exactly_once(
    spark, warehouse
):
    first_row, second_row = (
        (n, 7, *make_event(n, "signup", "2025-01-06")) for n in (1, 2)
    )
    invalid_row = (3, 7, *make_event(3, "like", "2025-01-06"))
    for batch_rows in (
        [first_row],
        [first_row, second_row, invalid_row],
        [invalid_row],
        [],
    ):
        deliveries.quarantine_bad_events(
            warehouse.live, frame(spark, "event_batches", batch_rows)
        )
    assert sorted(rows(warehouse.live.read(LIVE_EVENTS).select("row_id"))) == [
        (1,),
        (2,),
    ]
    assert rows(warehouse.live.read(QUARANTINED_EVENTS).select("row_id")) == [(3,)]


@pytest.mark.parametrize("earlier", ["quarantine", "merge"])
def test_append_loads_courses_when_batch_events_already_exist(
    spark, warehouse, earlier
):
    events_df = frame(
        spark, "event_batches", [(1, 7, *make_event(1, "signup", "2025-01-06"))]
    )
    courses_df = frame(spark, "course_batches", [(1, 7, *course("c1"))])
    DELIVERIES[earlier](warehouse.live, events_df, courses_df)
    report_df = deliveries.append_batches(warehouse.live, events_df, courses_df)
    assert rows(report_df.select("accepted", "events_added", "courses_added")) == [
        (True, 1, 1)
    ]


def test_merge_deduplicates_ids_case_insensitively_across_partitions(spark, warehouse):
    existing_df = frame(spark, "event_log", [make_event(10, "signup", "2025-01-06")])
    loading.load_once(warehouse.live, existing_df)
    duplicate_event = (uuid(10).upper(), *make_event(10, "signup", "2025-01-08")[1:])
    batch_rows = [
        (1, 1, *duplicate_event),
        (3, 1, *make_event(11, "signup", "2025-01-06")),
        (2, 1, *make_event(11, "signup", "2025-01-07")),
    ]
    report_df = deliveries.merge_events(
        warehouse.live, frame(spark, "event_batches", batch_rows)
    )
    assert sorted(rows(report_df)) == [
        (date(2025, 1, 6), 1, 0, 1, 0),
        (date(2025, 1, 7), 0, 1, 1, 0),
    ]
