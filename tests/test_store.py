"""Store commits are atomic across tables, and data files are immutable."""

import os
from datetime import date
from functools import partial
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from daybook.jobs.compaction import compact_table
from daybook.session import run_concurrently, setting, create_small_df
from daybook.sources.store import Store, Table, WriteConflictError
from daybook.sources.tables import add_events
from daybook.sources.workspace import materialize, drop_materialized, get_checkpoint_dir
from tests.support import get_parquet_mtimes, make_event, frame, get_input_files, rows

NOTES = Table("notes", "text string")
DAILY = Table("daily", "day date, value int", day_column="day", order=("value",))
MONDAY = date(2025, 1, 6)
TUESDAY = date(2025, 1, 7)


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "a store"))


@pytest.fixture
def daily(spark):
    return lambda *records: create_small_df(spark, DAILY.columns, records)


def test_unwritten_table_reads_as_empty(store):
    assert store.read(DAILY).dtypes == [("day", "date"), ("value", "int")]
    assert rows(store.read(DAILY)) == []


def test_writes_are_visible_only_after_commit(spark, store, daily):
    with store.change() as txn:
        txn.append(DAILY, daily((MONDAY, 1)))
        txn.append(NOTES, create_small_df(spark, NOTES.columns, [("hello",)]))
        assert rows(txn.after.read(DAILY)) == [(MONDAY, 1)]
        assert rows(store.read(DAILY)) == rows(store.read(NOTES)) == []
    assert rows(store.read(DAILY)) == [(MONDAY, 1)]
    assert rows(store.read(NOTES)) == [("hello",)]


def test_failed_transaction_commits_nothing(store, daily):
    store.publish(DAILY, daily((MONDAY, 1)))
    with pytest.raises(ZeroDivisionError), store.change() as txn:
        txn.replace(DAILY, daily((TUESDAY, 2)))
        raise ZeroDivisionError
    assert rows(store.read(DAILY)) == [(MONDAY, 1)]
    assert len(store.unused_folders()) == 1


def test_stale_transaction_raises_write_conflict(store, daily):
    with pytest.raises(WriteConflictError, match="daily"), store.change() as stale_txn:
        stale_txn.append(DAILY, daily((MONDAY, 1)))
        store.publish(DAILY, daily((TUESDAY, 2)))
    assert rows(store.read(DAILY)) == [(TUESDAY, 2)]


def test_rewrite_preserves_concurrent_appends(store, daily):
    store.publish(DAILY, daily((MONDAY, 1)))
    with store.change(allow_appends=True) as rewrite_txn:
        rewrite_txn.replace(DAILY, daily((MONDAY, 10)))
        with store.change() as append_txn:
            append_txn.append(DAILY, daily((MONDAY, 2)))
    assert sorted(rows(store.read(DAILY))) == [(MONDAY, 2), (MONDAY, 10)]


def test_concurrent_rewrites_of_different_partitions_do_not_conflict(store, daily):
    store.publish(DAILY, daily((MONDAY, 1), (TUESDAY, 2)))
    with store.change(allow_appends=True) as rewrite_txn:
        rewrite_txn.replace(DAILY, daily((MONDAY, 10)), [MONDAY])
        store.publish(DAILY, daily((TUESDAY, 20)), [TUESDAY])
    assert sorted(rows(store.read(DAILY))) == [(MONDAY, 10), (TUESDAY, 20)]


def test_conflicting_rewrites_do_not_duplicate_rows(store, daily):
    store.publish(DAILY, daily((MONDAY, 1)))
    with pytest.raises(WriteConflictError), store.change(
        allow_appends=True
    ) as rewrite_txn:
        rewrite_txn.replace(DAILY, rewrite_txn.before.read(DAILY))
        store.publish(DAILY, store.read(DAILY))
    assert rows(store.read(DAILY)) == [(MONDAY, 1)]


def test_concurrent_writes_to_different_metadata_keys_do_not_conflict(store):
    def write_notes(writer_id: int) -> None:
        for value in range(5):
            with store.change() as txn:
                txn.note(f"writer {writer_id}", value)

    run_concurrently(
        store.spark, [partial(write_notes, writer_id) for writer_id in range(6)]
    )
    assert store.snapshot().notes == {
        f"writer {writer_id}": 4 for writer_id in range(6)
    }
    assert store.snapshot().version == 30


def test_partition_overwrite_preserves_other_partitions_and_old_snapshots(store, daily):
    old_df = store.publish(DAILY, daily((MONDAY, 1), (TUESDAY, 2)))
    mtimes_before = get_parquet_mtimes(store.root.path)
    new_df = store.publish(DAILY, daily((TUESDAY, 3)), [TUESDAY])
    assert sorted(rows(new_df)) == [(MONDAY, 1), (TUESDAY, 3)]
    assert sorted(rows(old_df)) == [(MONDAY, 1), (TUESDAY, 2)]
    assert mtimes_before.items() <= get_parquet_mtimes(store.root.path).items()
    [unused_folder] = store.unused_folders()
    assert unused_folder.endswith("day=2025-01-07")


def test_snapshot_returns_latest_commit(store):
    for version in range(1, 19):
        with store.change() as txn:
            txn.note("number", version)
        assert (store.snapshot().version, store.snapshot().notes) == (
            version,
            {"number": version},
        )


def test_timestamps_are_written_with_min_max_statistics(spark, store):
    config_key = "spark.sql.parquet.outputTimestampType"
    original = spark.conf.get(config_key)
    with store.change() as txn:
        add_events(
            txn,
            frame(spark, "event_log", [make_event(1, "signup", "2025-01-06 12:00")]),
        )
    [path] = get_parquet_mtimes(store.root.path)
    assert pq.ParquetFile(path).metadata.row_group(0).column(2).statistics.has_min_max
    assert spark.conf.get(config_key) == original


def test_overlapping_overrides_restore_original_config(spark):
    key = "spark.sql.shuffle.partitions"
    original = spark.conf.get(key)
    first = setting(spark, key, 3)
    second = setting(spark, key, 5)
    first.__enter__()
    with second:
        first.__exit__(None, None, None)
        assert spark.conf.get(key) == "5"
    assert spark.conf.get(key) == original


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_appends_to_unpartitioned_table_can_be_compacted(spark, store):
    for text in ("one", "two", "two"):
        with store.change() as txn:
            txn.append(NOTES, create_small_df(spark, NOTES.columns, [(text,)]))
    compact_table(store, NOTES)
    assert sorted(rows(store.read(NOTES))) == [("one",), ("two",), ("two",)]
    assert len(get_input_files(store.read(NOTES))) == 1


def test_materialize_writes_to_checkpoint_dir(spark):
    df = materialize(spark.range(3), "example")
    checkpoint_dir = get_checkpoint_dir(spark).removeprefix("file:")
    assert all(path.startswith(checkpoint_dir) for path in get_input_files(df))


def test_drop_materialized_deletes_only_tables_materialized_by_this_run(
    spark, tmp_path
):
    spark.range(3).write.parquet(str(tmp_path / "theirs"))
    external_df = spark.read.parquet(str(tmp_path / "theirs"))
    temp_df = materialize(spark.range(3), "ours")
    temp_files = get_input_files(temp_df)
    drop_materialized(external_df, temp_df, temp_df)
    assert (
        get_parquet_mtimes(tmp_path)
        and temp_files
        and not any(map(os.path.exists, temp_files))
    )
