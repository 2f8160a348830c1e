"""The command line: one subcommand for each job that runs against a warehouse."""

import argparse
import json
import logging
from collections.abc import Callable, Sequence
from datetime import datetime, timedelta
from pathlib import Path
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame, SparkSession

from daybook.jobs import (
    archiving,
    catalogue,
    compaction,
    deliveries,
    loading,
    reports,
    summaries,
)
from daybook.jobs.database_loading import load_database
from daybook.operators.analyses import summarize_load
from daybook.operators.validation import InvalidRows
from daybook.plans import discover_queries
from daybook.schema import BUSINESS_ZONE
from daybook.session import build_session, setting
from daybook.sources import tables
from daybook.sources.catalog import refresh_statistics, read_statistics
from daybook.sources.database import EventDatabase
from daybook.sources.inputs import read_courses, read_events, read_input, stream_input
from daybook.sources.parquet import write_parquet
from daybook.sources.tables import read_live_courses, read_live_events
from daybook.sources.user_layout import UserLayout
from daybook.sources.warehouse import Warehouse
from daybook.sources.workspace import materialize
from daybook.streaming import ingest, leaderboard, metrics, refunds, visitors, visits

log = logging.getLogger(__name__)

Options = argparse.Namespace
Command = Callable[[SparkSession, Options], DataFrame | None]

STREAMING_JOBS = {
    "ingest": ingest.ingest_messages,
    "distinct": ingest.ingest_distinct,
    "lag": metrics.arrival_lag,
    "hourly": metrics.hourly_by_type,
    "alerts": metrics.error_alerts,
    "revenue": metrics.daily_revenue,
    "visitors": visitors.new_visitors,
    "visits": visits.track_visits,
    "refunds": refunds.match_refunds,
    "leaderboard": leaderboard.top_courses,
}


def _moment(text: str) -> datetime:
    """An ISO 8601 time, which is business time unless it has an offset."""
    moment = datetime.fromisoformat(text)
    return moment if moment.tzinfo else moment.replace(tzinfo=ZoneInfo(BUSINESS_ZONE))


def _query(spark: SparkSession, options: Options) -> DataFrame:
    """Run one ready-made query over an input folder."""
    return discover_queries()[options.name](spark, options.data)


def _load(spark: SparkSession, options: Options) -> DataFrame:
    """Load the log and the catalogue once, archive every day and report the sizes."""
    warehouse = Warehouse(spark, options.warehouse)
    events = read_events(spark, options.data)
    courses = read_courses(spark, options.data)
    loading.load_and_archive(warehouse, events, courses, options.table)
    return warehouse.reports.read(archiving.SIZE_REPORT).orderBy("name")


def _sql(spark: SparkSession, options: Options) -> DataFrame:
    """Run a Spark SQL statement, in business time, over the views events and courses."""
    warehouse = Warehouse(spark, options.warehouse)
    archiving.read_event_history(warehouse).createOrReplaceTempView("events")
    read_live_courses(warehouse.live).createOrReplaceTempView("courses")
    return spark.sql(options.statement)


def _create_database_client(spark: SparkSession, options: Options) -> EventDatabase:
    properties = (
        json.loads(options.properties.read_text()) if options.properties else {}
    )
    return EventDatabase(spark, options.url, options.table, properties)


def _pull(spark: SparkSession, options: Options) -> DataFrame:
    """Fill an empty live table with the events of a database table."""
    live = Warehouse(spark, options.warehouse).live
    database = _create_database_client(spark, options)
    loading.load_once(
        live, materialize(database.read(database.days()), "pulled_events")
    )
    return summarize_load(read_live_events(live))


def _push(spark: SparkSession, options: Options) -> None:
    """Copy the live events into a new database table."""
    _create_database_client(spark, options).write(
        read_live_events(Warehouse(spark, options.warehouse).live)
    )


def _insert(spark: SparkSession, options: Options) -> DataFrame:
    """Take delivered batches into existing database tables of events and courses."""
    events = read_input(spark, options.data, "event_batches")
    courses = read_input(spark, options.data, "course_batches")
    return load_database(
        _create_database_client(spark, options), options.courses_table, events, courses
    )


def _layout(spark: SparkSession, options: Options) -> None:
    """Copy all events into a new folder that is laid out for reading one user's history."""
    history = archiving.read_event_history(Warehouse(spark, options.warehouse))
    UserLayout(spark, options.layout).write(history)


def _user(spark: SparkSession, options: Options) -> DataFrame:
    """Read one user's events, in time order, from the folder that the layout command wrote."""
    return UserLayout(spark, options.layout).read_user(options.user_id)


def _deliver(spark: SparkSession, options: Options) -> DataFrame:
    """Take delivered batches into the live tables."""
    live = Warehouse(spark, options.warehouse).live
    events = read_input(spark, options.data, "event_batches")
    if options.mode == "merge":
        return deliveries.merge_events(live, events)
    if options.mode == "quarantine":
        deliveries.quarantine_bad_events(live, events)
        return live.read(tables.QUARANTINED_EVENTS)
    courses = read_input(spark, options.data, "course_batches")
    return deliveries.append_batches(live, events, courses)


def _courses(spark: SparkSession, options: Options) -> DataFrame:
    """Add delivered courses to the catalogue, or let them update it."""
    job = catalogue.upsert_courses if options.update else catalogue.load_courses
    live = Warehouse(spark, options.warehouse).live
    return job(live, read_input(spark, options.data, "course_batches"))


def _stream(spark: SparkSession, options: Options) -> None:
    """Run a streaming job until it has caught up, or for good with --every."""
    warehouse = Warehouse(spark, options.warehouse)
    name = options.name
    source = "event_messages" if name in ("ingest", "lag") else "event_log"
    inputs = [stream_input(spark, options.data, source)]
    if name == "leaderboard":
        inputs.append(read_live_courses(warehouse.live))
    store = warehouse.live if name in ("ingest", "distinct") else warehouse.reports
    STREAMING_JOBS[name](*inputs, store, options.every).awaitTermination()


def _archive(spark: SparkSession, options: Options) -> DataFrame:
    """Export the finished days that the archive lacks or holds wrongly."""
    return archiving.archive_pending_days(Warehouse(spark, options.warehouse))


def _retire(spark: SparkSession, options: Options) -> DataFrame:
    """Drop the old live days that are safely archived."""
    return archiving.drop_expired_days(
        Warehouse(spark, options.warehouse), options.hot_days
    )


def _compact(spark: SparkSession, options: Options) -> DataFrame:
    """Rewrite the live tables and days that consist of many small files."""
    live = Warehouse(spark, options.warehouse).live
    for table in tables.UNPARTITIONED_TABLES:
        compaction.compact_table(live, table)
    return compaction.build_compaction_report(compaction.compact_days(live))


def _analyze(spark: SparkSession, options: Options) -> DataFrame:
    """Show SQL users the current live table, and refresh its statistics."""
    refresh_statistics(
        Warehouse(spark, options.warehouse).live.snapshot(), options.table
    )
    return read_statistics(spark, options.table)


def _report(spark: SparkSession, options: Options) -> DataFrame:
    """Publish the seven standard analyses."""
    warehouse = Warehouse(spark, options.warehouse)
    events = archiving.read_event_history(warehouse)
    courses = read_live_courses(warehouse.live)
    return reports.unpivot_analyses(
        reports.publish_analyses(warehouse.reports, events, courses)
    )


def _dashboard(spark: SparkSession, options: Options) -> DataFrame:
    """Publish the eight dashboard panels."""
    warehouse = Warehouse(spark, options.warehouse)
    events = archiving.read_event_history(warehouse)
    span = timedelta(days=options.days)
    published = reports.refresh_dashboard(warehouse.reports, events, options.end, span)
    return reports.unpivot_dashboard(published)


def _ranges(spark: SparkSession, options: Options) -> DataFrame:
    """Answer the eight panels for every saved range, over live and archived days."""
    history = archiving.read_event_history(Warehouse(spark, options.warehouse))
    return reports.compute_range_metrics(
        history, read_input(spark, options.data, "dashboard_ranges")
    )


def _summarise(spark: SparkSession, options: Options) -> None:
    """Refresh the tables of days, visitors, users and courses that are derived from the log."""
    warehouse = Warehouse(spark, options.warehouse)
    history = archiving.read_event_history(warehouse)
    store = warehouse.reports
    live = warehouse.live.snapshot()
    recent = read_live_events(live)
    courses = read_live_courses(live)
    summaries.refresh_daily_rollup(store, recent, live.days(tables.LIVE_EVENTS))
    summaries.upsert_visitors(store, recent)
    summaries.update_visitor_sketches(store, recent)
    summaries.publish_course_metrics(store, history, courses)
    summaries.publish_users(store, history, courses)


def _unused(spark: SparkSession, options: Options) -> None:
    """Print the folders that no table uses any more. Nothing is removed."""
    warehouse = Warehouse(spark, options.warehouse)
    for folder in warehouse.live.unused_folders() + warehouse.reports.unused_folders():
        print(folder)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="daybook", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(command: Command, *folders: str) -> argparse.ArgumentParser:
        name = command.__name__.lstrip("_")
        purpose = command.__doc__
        sub = commands.add_parser(name, help=purpose, description=purpose)
        sub.set_defaults(command=command)
        for folder in folders:
            sub.add_argument(f"--{folder}", required=True, metavar="FOLDER")
        sub.add_argument(
            "--output", help="write the whole result to this new Parquet folder"
        )
        sub.add_argument(
            "--rows", type=int, default=50, help="without --output, rows to print"
        )
        return sub

    add(_query, "data").add_argument("name", choices=sorted(discover_queries()))
    add(_load, "data", "warehouse").add_argument("--table", default="events")
    add(_sql, "warehouse").add_argument("statement")
    insert = add(_insert, "data")
    insert.add_argument("--courses-table", default="courses")
    for transfer in (add(_pull, "warehouse"), add(_push, "warehouse"), insert):
        transfer.add_argument(
            "--url", required=True, help="the JDBC address of the database"
        )
        transfer.add_argument("--table", default="events")
        transfer.add_argument(
            "--properties", type=Path, help="a JSON file with user and password"
        )
    add(_deliver, "data", "warehouse").add_argument(
        "--mode", choices=("batches", "quarantine", "merge"), default="batches"
    )
    add(_courses, "data", "warehouse").add_argument("--update", action="store_true")
    stream = add(_stream, "data", "warehouse")
    stream.add_argument("name", choices=STREAMING_JOBS)
    stream.add_argument(
        "--every", help="the pause between micro-batches, such as '1 minute'"
    )
    add(_archive, "warehouse")
    add(_retire, "warehouse").add_argument(
        "--hot-days", type=int, default=archiving.HOT_DAYS
    )
    add(_compact, "warehouse")
    add(_analyze, "warehouse").add_argument("--table", default="events")
    add(_report, "warehouse")
    dashboard = add(_dashboard, "warehouse")
    dashboard.add_argument("--days", type=float, default=reports.DASHBOARD_SPAN.days)
    dashboard.add_argument(
        "--end", type=_moment, help="by default the time of the newest event"
    )
    add(_ranges, "data", "warehouse")
    add(_layout, "warehouse", "layout")
    add(_user, "layout").add_argument("user_id")
    add(_summarise, "warehouse")
    add(_unused, "warehouse")
    return parser


def _run(spark: SparkSession, options: Options) -> None:
    """Run the command and save or print its result. SQL and printed times use business time."""
    with setting(spark, "spark.sql.session.timeZone", BUSINESS_ZONE):
        result = options.command(spark, options)
        if result is not None and options.output:
            write_parquet(result, options.output)
        elif result is not None:
            result.show(options.rows, truncate=40)


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command. Returns the exit status, which is 1 if a load was refused."""
    options = _parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("daybook").setLevel(logging.INFO)
    try:
        _run(build_session(), options)
    except InvalidRows as error:
        log.error("the load was refused: %s", error)
        return 1
    return 0
