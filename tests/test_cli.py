"""End-to-end CLI tests covering the warehouse lifecycle."""

import pytest

from daybook.cli import STREAMING_JOBS, main
from daybook.jobs import reports, summaries
from daybook.jobs.loading import load_once
from daybook.operators.tiers import union_tiers
from daybook.plans import get_equivalent_sql
from daybook.sources.inputs import read_events, read_input
from daybook.sources.tables import LIVE_EVENTS, read_live_events
from daybook.sources.workspace import generate_unique_name
from tests.support import (
    to_multiset,
    get_parquet_mtimes,
    make_event,
    rows,
    run_sql,
    write_inputs,
)


def test_query_writes_result_to_parquet(spark, awkward_dir, tmp_path):
    output = str(tmp_path / "result")
    assert (
        main(["query", "daily_revenue", "--data", awkward_dir, "--output", output]) == 0
    )
    expected = run_sql(awkward_dir, get_equivalent_sql()["daily_revenue"])
    assert to_multiset(spark.read.parquet(output)) == to_multiset(expected)


def test_rejected_load_exits_with_error(warehouse, tmp_path):
    data_dir = write_inputs(
        tmp_path / "inputs", event_log=[make_event(1, "like", "2025-01-06")]
    )
    assert main(["load", "--data", data_dir, "--warehouse", warehouse.root]) == 1
    assert not get_parquet_mtimes(warehouse.root)


def test_sql_queries_warehouse_in_business_time_zone(
    spark, warehouse, awkward_dir, tmp_path
):
    load_once(warehouse.live, read_events(spark, awkward_dir))
    statement = "SELECT extract(hour FROM event_time) AS h, count(*) AS n FROM events GROUP BY 1"
    output = str(tmp_path / "result")
    assert (
        main(["sql", statement, "--warehouse", warehouse.root, "--output", output]) == 0
    )
    expected = run_sql(awkward_dir, get_equivalent_sql()["hour_of_day_profile"])
    assert to_multiset(spark.read.parquet(output)) == to_multiset(expected)


def test_user_and_ranges_commands_read_both_tiers(
    spark, warehouse, awkward_dir, tmp_path
):
    events = read_events(spark, awkward_dir)
    archived = read_input(spark, awkward_dir, "event_archive")
    load_once(warehouse.live, events)
    warehouse.archive.export(archived)
    layout_dir, history_dir, panels_dir = (
        str(tmp_path / name) for name in ("layout", "history", "panels")
    )
    assert main(["layout", "--warehouse", warehouse.root, "--layout", layout_dir]) == 0
    assert main(["user", "u1", "--layout", layout_dir, "--output", history_dir]) == 0
    expected_history = (
        union_tiers(events, archived).filter("user_id = 'u1'").select(*events.columns)
    )
    assert to_multiset(spark.read.parquet(history_dir)) == to_multiset(expected_history)

    path_args = ["--data", awkward_dir, "--warehouse", warehouse.root]
    assert main(["ranges", *path_args, "--output", panels_dir]) == 0
    expected = run_sql(awkward_dir, get_equivalent_sql()["tiered_dashboard"])
    assert to_multiset(spark.read.parquet(panels_dir)) == to_multiset(expected)


def test_reports_count_all_events_after_live_partitions_expire(
    warehouse, awkward_dir, capsys
):
    def run_cli(*args: str) -> None:
        assert main([*args, "--warehouse", warehouse.root]) == 0

    table = generate_unique_name("events")
    run_cli("load", "--data", awkward_dir, "--table", table)
    for mode in ("batches", "quarantine", "merge"):
        run_cli("deliver", "--data", awkward_dir, "--mode", mode)
    run_cli("courses", "--data", awkward_dir, "--update")
    run_cli("stream", "ingest", "--data", awkward_dir)
    total_events = read_live_events(warehouse.live).count()
    for command in ("compact", "archive", "retire", "report", "dashboard", "summarise"):
        run_cli(command)
    run_cli("analyze", "--table", table)

    assert len(warehouse.live.snapshot().days(LIVE_EVENTS)) <= 7
    assert (
        sum(row[1] for row in rows(warehouse.reports.read(reports.ANALYSES["hours"])))
        == total_events
    )
    assert rows(warehouse.reports.read(summaries.USERS))
    capsys.readouterr()
    run_cli("unused")
    assert warehouse.root in capsys.readouterr().out


@pytest.mark.parametrize("name", STREAMING_JOBS)
def test_streaming_job_runs_and_writes_output(warehouse, awkward_dir, name):
    assert (
        main(["stream", name, "--data", awkward_dir, "--warehouse", warehouse.root])
        == 0
    )
    assert get_parquet_mtimes(warehouse.root)
