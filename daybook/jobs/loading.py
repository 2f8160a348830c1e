"""Initial bulk load of the live tables, and the end-to-end load and archive job."""

import logging
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame

from daybook.jobs.archiving import export_live_days, publish_size_report
from daybook.jobs.catalogue import add_new_courses
from daybook.jobs.reports import LOAD_SUMMARY, publish_load_report
from daybook.operators.validation import (
    normalize_events,
    course_rules,
    event_rules,
    require_valid,
)
from daybook.session import run_concurrently
from daybook.sources.catalog import has_statistics, refresh_statistics
from daybook.sources.store import Snapshot, Store
from daybook.sources.tables import LIVE_EVENTS, add_events, read_live_events
from daybook.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def load_once(
    live: Store,
    events: DataFrame,
    courses: DataFrame | None = None,
    *,
    validate: bool = True,
    before_commit: Callable[[Snapshot], None] | None = None,
) -> bool:
    """Load events and courses in one transaction, unless the live table already contains events.

    Returns whether the load ran. With ``validate``, any invalid row raises ``InvalidRows``
    before anything is written; otherwise rows are written as is. ``before_commit`` receives the
    snapshot that is about to be committed and can abort the load by raising.
    """
    with live.change() as txn:
        if txn.before.has_rows(LIVE_EVENTS):
            log.info("the live table holds events, so the load is skipped")
            return False
        checks = [lambda: require_valid(events, event_rules())]
        writes = [
            partial(add_events, txn, normalize_events(events) if validate else events)
        ]
        if courses is not None:
            checks.append(lambda: require_valid(courses, course_rules()))
            writes.append(partial(add_new_courses, txn, courses))
        if validate:
            run_concurrently(live.spark, checks)
        run_concurrently(live.spark, writes)
        if before_commit:
            before_commit(txn.after)
    return True


def load_and_archive(
    warehouse: Warehouse,
    events: DataFrame,
    courses: DataFrame,
    table_name: str = "events",
) -> bool:
    """Load, refresh statistics, summarise, archive all days and report both storage tiers' sizes.

    Returns whether the load ran. A rerun skips the load, completes any steps an interrupted run
    missed, and repeats the archive and size report. Events are exposed to SQL as ``table_name``.
    """
    loaded = load_once(warehouse.live, events, courses)
    snapshot = warehouse.live.snapshot()
    steps = [lambda: export_live_days(warehouse)]
    if not has_statistics(snapshot, table_name):
        steps.append(lambda: refresh_statistics(snapshot, table_name))
    if loaded or not warehouse.reports.snapshot().folders_of(LOAD_SUMMARY):
        steps.append(
            lambda: publish_load_report(warehouse.reports, read_live_events(snapshot))
        )
    run_concurrently(warehouse.spark, steps)
    publish_size_report(warehouse)
    return loaded
