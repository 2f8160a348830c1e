"""Tests for how archiving, retention, compaction and alternative layouts affect data files."""

import os
from collections import Counter
from datetime import date, datetime
from unittest.mock import Mock

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from daybook.jobs import archiving, compaction
from daybook.jobs.deliveries import merge_events
from daybook.jobs.loading import load_once
from daybook.operators.copies import filter_new_rows
from daybook.operators.tiers import verify_archive, union_tiers
from daybook.plans import lifecycle
from daybook.schema import EVENT_COLUMNS
from daybook.session import setting, create_small_df
from daybook.sources import catalog
from daybook.sources.files import Folder
from daybook.sources.inputs import read_events, read_input
from daybook.sources.tables import LIVE_EVENTS, add_events, read_live_events, read_day
from daybook.sources.user_layout import UserLayout
from daybook.sources.workspace import generate_unique_name
from tests.support import (
    to_multiset,
    get_parquet_mtimes,
    make_event,
    frame,
    is_sorted_file,
    get_input_files,
    get_physical_plan,
    rows,
    count_rows_read,
    count_rows_shuffled,
    run_sql,
    uuid,
    write_inputs,
)

EVENT_DAY_SQL = "(event_time AT TIME ZONE 'Asia/Seoul')::DATE"


@pytest.fixture
def events(spark, awkward_dir):
    return read_events(spark, awkward_dir)


@pytest.fixture
def loaded(warehouse, events):
    load_once(warehouse.live, events)
    return warehouse


def day_of(path: str) -> date:
    return date.fromisoformat(path.split("event_date=")[1][:10])


def test_archive_files_are_sorted_zstd_with_fixed_schema(warehouse, events):
    for _ in range(2):
        warehouse.archive.export(events)
    assert to_multiset(warehouse.archive.read().drop("event_date")) == to_multiset(
        events
    )
    for path in get_parquet_mtimes(warehouse.archive.path):
        parquet_file = pq.ParquetFile(path)
        assert parquet_file.schema_arrow.names == EVENT_COLUMNS
        assert parquet_file.schema_arrow.field("event_time").type == pa.timestamp(
            "us", "UTC"
        )
        assert parquet_file.schema_arrow.field("amount").type == pa.int32()
        assert parquet_file.metadata.row_group(0).column(0).compression == "ZSTD"
        assert is_sorted_file(path, "event_time")


def test_archiving_rewrites_only_pending_partitions(
    spark, warehouse, loaded, awkward_dir
):
    warehouse.archive.export(read_input(spark, awkward_dir, "event_archive"))
    mtimes_before = get_parquet_mtimes(warehouse.archive.path)
    actions = dict(
        rows(archiving.archive_pending_days(warehouse).select("day", "action"))
    )
    mtimes_after = get_parquet_mtimes(warehouse.archive.path)
    assert set(actions.values()) == {
        "archive_only",
        "open",
        "added",
        "kept",
        "replaced",
    }
    rewritten_days = {
        day_of(path) for path, _ in mtimes_before.items() ^ mtimes_after.items()
    }
    assert rewritten_days == {
        day for day, action in actions.items() if action in ("added", "replaced")
    }

    rerun_report = rows(archiving.archive_pending_days(warehouse))
    assert {action for _, action, *_ in rerun_report} == {
        "archive_only",
        "open",
        "kept",
    }
    assert get_parquet_mtimes(warehouse.archive.path) == mtimes_after


def test_dropping_expired_partitions_preserves_events_and_files(loaded, events):
    archiving.archive_pending_days(loaded)
    mtimes_before = get_parquet_mtimes(loaded.root)
    outcomes = rows(archiving.drop_expired_days(loaded))
    dropped_days = {day for day, outcome, *_ in outcomes if outcome == "dropped"}
    assert dropped_days and dropped_days == set(
        map(day_of, loaded.live.unused_folders())
    )
    assert get_parquet_mtimes(loaded.root) == mtimes_before
    history_df = union_tiers(read_live_events(loaded.live), loaded.archive.read())
    assert to_multiset(history_df.select(*EVENT_COLUMNS)) == to_multiset(events)


def test_late_event_does_not_overwrite_expired_partition(spark, loaded, events):
    archiving.archive_pending_days(loaded)
    archiving.drop_expired_days(loaded)
    late_df = frame(spark, "event_log", [make_event(999, "signup", "2024-10-20 05:00")])
    with loaded.live.change() as txn:
        add_events(txn, late_df)
    for _ in range(2):
        archiving.archive_pending_days(loaded)
    history_df = union_tiers(read_live_events(loaded.live), loaded.archive.read())
    assert to_multiset(history_df.select(*EVENT_COLUMNS)) == to_multiset(
        events.union(late_df)
    )
    assert to_multiset(
        loaded.archive.read().filter("event_date = '2024-10-20'")
    ) == to_multiset(read_live_events(loaded.live, [date(2024, 10, 20)]))


def test_late_events_restore_expired_partition_atomically_and_idempotently(
    spark, warehouse, monkeypatch
):
    expired_events = [make_event(n, "signup", "2025-01-06 10:00") for n in (10, 11, 12)]
    other_events = [
        make_event(13, "signup", "2025-01-07"),
        make_event(14, "signup", "2025-01-08"),
    ]
    load_once(warehouse.live, frame(spark, "event_log", expired_events + other_events))
    archiving.archive_pending_days(warehouse)
    archiving.drop_expired_days(warehouse, hot_days=1)

    def merge_batch(*event_rows: tuple) -> None:
        batch_rows = [(row_id, 1, *row) for row_id, row in enumerate(event_rows)]
        merge_events(warehouse.live, frame(spark, "event_batches", batch_rows))

    merge_batch(expired_events[0], (uuid(13).upper(), *other_events[1][1:]))
    assert warehouse.live.snapshot().days(LIVE_EVENTS) == [date(2025, 1, 8)]

    late_event = make_event(15, "signup", "2025-01-06 09:00")
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Folder, "create_text", Mock(side_effect=InterruptedError))
        merge_batch(late_event)
    assert warehouse.live.snapshot().days(LIVE_EVENTS) == [date(2025, 1, 8)]

    unaffected_mtimes = get_parquet_mtimes(
        f"{warehouse.archive.path}/event_date=2025-01-07"
    )
    for _ in range(2):
        merge_batch(expired_events[1], late_event)
        assert to_multiset(
            read_live_events(warehouse.live).drop("event_date")
        ) == to_multiset([*expired_events, late_event, other_events[1]])
        archiving.archive_pending_days(warehouse)
    assert to_multiset(warehouse.archive.read().drop("event_date")) == to_multiset(
        [*expired_events, late_event, other_events[0]]
    )
    assert (
        unaffected_mtimes.items() <= get_parquet_mtimes(warehouse.archive.path).items()
    )


def test_partitions_move_between_tiers_without_shuffle(spark, warehouse):
    expired_events = [
        make_event(n, "signup", f"2025-01-06 10:{n % 60:02}") for n in range(1000)
    ]
    recent_event = make_event(1000, "signup", "2025-01-08")
    late_event = make_event(1001, "signup", "2025-01-06 10:30")
    load_once(
        warehouse.live, frame(spark, "event_log", [*expired_events, recent_event])
    )
    assert (
        count_rows_shuffled(spark, lambda: archiving.archive_pending_days(warehouse))
        < 100
    )
    assert all(
        is_sorted_file(path, "event_time")
        for path in get_parquet_mtimes(warehouse.archive.path)
    )
    archiving.drop_expired_days(warehouse, hot_days=1)
    assert warehouse.live.snapshot().days(LIVE_EVENTS) == [date(2025, 1, 8)]

    batch_df = frame(spark, "event_batches", [(1, 1, *late_event)])
    assert (
        count_rows_shuffled(spark, lambda: merge_events(warehouse.live, batch_df)) < 100
    )
    archiving.archive_pending_days(warehouse)
    assert to_multiset(warehouse.archive.read().drop("event_date")) == to_multiset(
        [*expired_events, late_event]
    )
    (exported_path,) = get_parquet_mtimes(warehouse.archive.path)
    assert is_sorted_file(exported_path, "event_time")


def test_daily_maintenance_does_not_scan_unaffected_partitions(spark, warehouse):
    archived_events = [make_event(n, "signup", "2024-01-06") for n in range(1000)]
    warehouse.archive.export(frame(spark, "event_log", archived_events))
    live_events = [make_event(n, "signup", f"2025-01-0{6 + n % 2}") for n in range(200)]
    load_once(warehouse.live, frame(spark, "event_log", live_events))
    assert (
        count_rows_read(spark, lambda: archiving.archive_pending_days(warehouse)) == 100
    )
    assert (
        count_rows_read(
            spark, lambda: archiving.drop_expired_days(warehouse, hot_days=1)
        )
        <= 500
    )
    assert to_multiset(
        archiving.read_event_history(warehouse).select(*EVENT_COLUMNS)
    ) == to_multiset(archived_events + live_events)


def test_empty_partition_directory_is_not_treated_as_archived(spark, warehouse):
    event_rows = [make_event(day, "signup", f"2025-01-0{day}") for day in (6, 7, 8)]
    load_once(warehouse.live, frame(spark, "event_log", event_rows))
    refund = make_event(4, "refund", "2025-01-04", amount=9)
    warehouse.archive.export(frame(spark, "event_log", [refund]))
    for day in (5, 6):
        os.mkdir(f"{warehouse.archive.path}/event_date=2025-01-0{day}")
    assert {
        day.day: rest for day, *rest in rows(archiving.archive_pending_days(warehouse))
    } == {
        4: ["archive_only", 1, 9],
        6: ["added", 1, 0],
        7: ["added", 1, 0],
        8: ["open", 0, 0],
    }


def test_restore_avoids_redundant_scans_of_expired_partitions(spark, tmp_path):
    event_rows = [make_event(n, "signup", "2025-01-06") for n in range(1000)]
    event_rows += [
        make_event(1000, "signup", "2025-01-07"),
        make_event(1001, "signup", "2025-01-08"),
    ]
    late_row = (1, 1, *make_event(1002, "signup", "2025-01-07"))
    data_dir = write_inputs(tmp_path, event_log=event_rows, event_batches=[late_row])
    # Expected scans: load, export, ID lookup and read-back, plus a count and a verification per tier.
    assert (
        count_rows_read(
            spark, lambda: rows(lifecycle.reopen_retired_day(spark, data_dir))
        )
        < 8100
    )


def test_restore_reports_duplicate_and_incomplete_rows(spark, tmp_path):
    duplicate_event = make_event(1, "purchase", "2025-01-06", amount=5)
    null_id_event = (None, *make_event(2, "signup", "2025-01-07", None)[1:])
    batch_rows = [
        (None, None, *make_event(4, "purchase", "2025-01-06", amount=2)),
        (1, 1, *make_event(5, "signup", "2025-01-05")),
        (2, 1, *make_event(5, "signup", "2025-01-07")),
        (3, 1, *make_event(6, "signup", "2025-01-07", None)),
        (4, 1, *duplicate_event),
    ]
    event_rows = [
        duplicate_event,
        duplicate_event,
        null_id_event,
        make_event(3, "signup", "2025-01-08"),
    ]
    data_dir = write_inputs(tmp_path, event_log=event_rows, event_batches=batch_rows)
    assert {
        day.day: rest
        for day, *rest in rows(lifecycle.reopen_retired_day(spark, data_dir))
    } == {
        5: [False, 0, 1, 1, 1, 0],
        6: [True, 2, 1, 3, 3, 12],
        7: [False, 1, 0, 0, 1, 0],
        8: [False, 1, 0, 1, 0, 0],
    }


def test_large_batch_shuffles_existing_keys_once(spark, no_broadcasts):
    existing_df = create_small_df(
        spark, "id string", [(None,), ("7",), *((str(n),) for n in range(1000))]
    )
    incoming_df = create_small_df(
        spark, "id string, n int", [(None, 1), ("7", 2), ("8", 3), ("new", 4)]
    )
    new_df = filter_new_rows(incoming_df, existing_df, ["id"])
    assert count_rows_shuffled(spark, new_df.collect) < 1100
    assert rows(new_df) == [("new", 4)]


def test_verify_archive_compares_ids_as_exact_strings(spark):
    base_id = uuid(0xABC)
    ids = [
        base_id,
        base_id.upper(),
        base_id.replace("-", ""),
        base_id + "\n",
        uuid(1),
        "",
        "x",
        None,
    ]
    id_pairs = [(live_id, archived_id) for live_id in ids for archived_id in ids]
    days = [
        date.fromordinal(date(2025, 1, 1).toordinal() + n) for n in range(len(id_pairs))
    ]

    def build_tier_df(tier_index: int):
        other_fields = (make_event(0, "signup", str(day))[1:] for day in days)
        return frame(
            spark,
            "event_log",
            [(pair[tier_index], *rest) for pair, rest in zip(id_pairs, other_fields)],
        )

    statuses = rows(
        verify_archive(build_tier_df(0), build_tier_df(1))
        .orderBy("day")
        .select("status")
    )
    assert statuses == [
        ("equal" if live_id == archived_id else "different",)
        for live_id, archived_id in id_pairs
    ]


def test_concurrent_append_during_expiry_does_not_overwrite_partition(
    spark, warehouse, monkeypatch
):
    event_rows = [
        make_event(1, "signup", "2025-01-06"),
        make_event(2, "signup", "2025-01-08"),
    ]
    late_event = make_event(3, "signup", "2025-01-06")
    load_once(warehouse.live, frame(spark, "event_log", event_rows))
    archiving.archive_pending_days(warehouse)

    def append_then_verify(*args):
        monkeypatch.undo()
        with warehouse.live.change() as txn:
            add_events(txn, frame(spark, "event_log", [late_event]))
        return archiving.proven_days(*args)

    monkeypatch.setattr(archiving, "proven_days", append_then_verify)
    archiving.drop_expired_days(warehouse, hot_days=1)
    archiving.archive_pending_days(warehouse)
    assert to_multiset(warehouse.archive.read().drop("event_date")) == to_multiset(
        [event_rows[0], late_event]
    )


def test_maintenance_handles_min_and_max_dates(spark, warehouse):
    timestamps = [
        "0001-01-01T00:00:00Z",
        "2025-01-06T00:00:00Z",
        "9999-12-31T23:59:59Z",
    ]
    event_rows = [
        make_event(n, "signup", datetime.fromisoformat(ts))
        for n, ts in enumerate(timestamps)
    ]
    for _ in range(2):
        with warehouse.live.change() as txn:
            add_events(txn, frame(spark, "event_log", event_rows))
    compaction.compact_days(warehouse.live)
    archiving.export_live_days(warehouse)
    actions = dict(
        rows(archiving.archive_pending_days(warehouse).select("day", "action"))
    )
    assert actions == {date.min: "kept", date(2025, 1, 6): "kept", date.max: "open"}
    archiving.drop_expired_days(warehouse)
    assert to_multiset(
        archiving.read_event_history(warehouse).select(*EVENT_COLUMNS)
    ) == to_multiset(event_rows * 2)


def test_size_report_matches_files_on_disk(loaded, events):
    def get_partition_sizes(directory: str) -> Counter:
        sizes = Counter()
        for path in get_parquet_mtimes(directory):
            sizes[f"events_{day_of(path):%Y%m%d}"] += os.path.getsize(path)
        return sizes + Counter(total=sizes.total())

    loaded.archive.export(events)
    report = {
        name: metrics for name, *metrics in rows(archiving.publish_size_report(loaded))
    }
    table_sizes = get_partition_sizes(loaded.live.root.path)
    archive_sizes = get_partition_sizes(loaded.archive.path)
    assert report.keys() == table_sizes.keys()
    assert report["total"][0] == events.count()
    for name, (
        _,
        table_bytes,
        archive_bytes,
        ratio,
        formatted_size,
        _,
    ) in report.items():
        assert (table_bytes, archive_bytes) == (table_sizes[name], archive_sizes[name])
        assert ratio == pytest.approx(table_bytes / archive_bytes, abs=0.0501)
        assert formatted_size == f"{table_bytes / 1024:,.1f} KB"


def test_read_day_scans_only_requested_partition(loaded):
    day_df = read_day(loaded.live, date(2024, 11, 3))
    assert set(map(day_of, get_input_files(day_df))) == {date(2024, 11, 3)}
    timestamps = [row[2] for row in rows(day_df)]
    assert timestamps and timestamps == sorted(timestamps)


def test_compaction_preserves_totals_and_writes_one_file_per_partition(
    spark, awkward_dir
):
    report_df = lifecycle.compact_days(spark, awkward_dir)
    expected = run_sql(
        awkward_dir,
        f"SELECT {EVENT_DAY_SQL}, count(*), count(DISTINCT event_id), coalesce(sum(amount), 0)::BIGINT, 1 "
        "FROM event_log GROUP BY 1",
    )
    assert to_multiset(report_df.drop("files_before")) == to_multiset(expected)
    assert max(rows(report_df.select("files_before"))) == (4,)


def test_compaction_splits_large_partitions_and_skips_unfragmented_ones(
    spark, loaded, events
):
    unfragmented_df = frame(spark, "event_log", [make_event(1, "signup", "2025-06-01")])
    with loaded.live.change() as txn:
        add_events(txn, events.union(unfragmented_df))
    rows_before = to_multiset(read_live_events(loaded.live))
    txn = compaction.compact_days(loaded.live, rows_per_file=60)

    assert to_multiset(read_live_events(loaded.live)) == rows_before
    paths = get_input_files(read_live_events(loaded.live))
    file_counts = Counter(map(day_of, paths))
    row_counts = Counter(row[-1] for row in rows_before.elements())
    assert all(
        file_counts[day] == 1
        for day, row_count in row_counts.items()
        if row_count <= 60
    )
    assert file_counts[row_counts.most_common(1)[0][0]] > 1
    assert all(is_sorted_file(path, "event_time") for path in paths)
    skipped_days = [date(2025, 6, 1)]
    assert txn.after.folders_of(LIVE_EVENTS, skipped_days) == txn.before.folders_of(
        LIVE_EVENTS, skipped_days
    )
    assert compaction.find_fragmented_days(txn.after) == []


def test_compaction_reads_each_row_once(spark, warehouse):
    event_rows = [make_event(n, "signup", f"2025-01-0{6 + n % 2}") for n in range(500)]
    for _ in range(2):
        with warehouse.live.change() as txn:
            add_events(txn, frame(spark, "event_log", event_rows))
    assert (
        count_rows_read(spark, lambda: compaction.compact_days(warehouse.live)) < 1010
    )
    assert to_multiset(
        read_live_events(warehouse.live).drop("event_date")
    ) == to_multiset(event_rows * 2)
    assert spark.conf.get("spark.sql.parquet.aggregatePushdown") == "false"
    assert "parquet" in spark.conf.get("spark.sql.sources.useV1SourceList")


def test_compaction_sizes_partitions_by_total_row_count_across_files(spark, warehouse):
    null_id_event = (None, *make_event(1, "signup", "2025-01-06", None)[1:])
    at_limit_events = [null_id_event] * 100 + [
        make_event(2, "signup", "2025-01-06")
    ] * 200
    over_limit_events = [make_event(n, "signup", "2025-01-07") for n in range(301)]
    event_rows = [*at_limit_events, *over_limit_events, make_event(3, "signup", None)]
    # Force each file to have many row groups and to be read in several input splits.
    with (
        setting(spark, "parquet.block.size", 1),
        setting(spark, "spark.sql.files.maxPartitionBytes", 2048),
    ):
        for _ in range(2):
            with warehouse.live.change() as txn:
                add_events(txn, frame(spark, "event_log", event_rows))
        txn = compaction.compact_days(warehouse.live, rows_per_file=600)
    report_df = compaction.build_compaction_report(txn).orderBy("day")
    assert rows(report_df.select("row_count", "distinct_event_ids", "files_after")) == [
        (600, 1, 1),
        (602, 301, 2),
        (2, 1, 1),
    ]
    assert to_multiset(
        read_live_events(warehouse.live).drop("event_date")
    ) == to_multiset(event_rows * 2)


def test_catalog_table_matches_committed_partitions(spark, loaded):
    table_name = generate_unique_name("events")
    catalog.register_events(loaded.live.snapshot(), table_name)
    mtimes_before = get_parquet_mtimes(loaded.root)
    with loaded.live.change() as txn:
        txn.drop(LIVE_EVENTS, txn.before.days(LIVE_EVENTS)[:3])
        add_events(
            txn, frame(spark, "event_log", [make_event(1, "signup", "2025-06-01")])
        )
    catalog.register_events(txn.after, table_name)
    assert to_multiset(spark.table(table_name).drop("write_id")) == to_multiset(
        read_live_events(loaded.live)
    )
    assert mtimes_before.items() <= get_parquet_mtimes(loaded.root).items()


def test_register_events_rejects_table_name_conflict(spark, loaded):
    table_name = generate_unique_name("other")
    spark.range(3).write.saveAsTable(table_name)
    with pytest.raises(ValueError, match="another table"):
        catalog.register_events(loaded.live.snapshot(), table_name)


def test_read_user_prunes_to_one_bucket(spark, tmp_path, events):
    layout = UserLayout(spark, str(tmp_path / "layout"))
    layout.write(events)
    assert all(
        is_sorted_file(path, "user_id", "event_time")
        for path in get_parquet_mtimes(layout.path)
    )
    history_df = layout.read_user("u1 ")
    assert to_multiset(history_df) == to_multiset(events.filter("user_id = 'u1 '"))
    [partition_filters] = [
        line
        for line in get_physical_plan(history_df).splitlines()
        if "PartitionFilters" in line
    ]
    assert "bucket" in partition_filters


def test_user_history_is_sorted_by_time_and_scans_one_bucket(
    spark, awkward_dir, events
):
    history_rows = rows(lifecycle.user_history(spark, awkward_dir))
    for lookup in ("most", "fewest"):
        timestamps = [row[3] for row in history_rows if row[0] == lookup]
        assert timestamps and timestamps == sorted(timestamps)
    unknown_user_df = lifecycle.user_history(spark, awkward_dir, "nobody")
    assert count_rows_read(spark, unknown_user_df.collect) < events.count() / 4
    assert rows(unknown_user_df) == []


def test_layout_assigns_each_user_to_one_bucket(spark, awkward_dir):
    report_df = lifecycle.time_user_layout(spark, awkward_dir)
    expected = run_sql(
        awkward_dir,
        f"SELECT {EVENT_DAY_SQL}, user_id, count(*), min(event_time), max(event_time) "
        "FROM event_log GROUP BY ALL",
    )
    assert to_multiset(report_df.drop("bucket")) == to_multiset(expected)
    user_buckets = set(rows(report_df.select("user_id", "bucket")))
    assert len(user_buckets) == len(dict(user_buckets))
    assert len({bucket for _, bucket in user_buckets} & set(range(16))) > 12
