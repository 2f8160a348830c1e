"""Three strategies for ingesting batches into a live table while it is in use.

They differ in how they handle invalid data: reject the whole batch, quarantine the invalid rows, or
drop both invalid rows and events that are already stored.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lower

from daybook.functions.measures import zero_if_null, sum_or_zero
from daybook.jobs.catalogue import add_new_courses
from daybook.operators.copies import first_per_key, filter_new_rows
from daybook.operators.joins import salted_join
from daybook.operators.validation import (
    normalize_events,
    bad_columns,
    event_rules,
    is_valid,
    summarize_batch_validation,
    filter_valid_events,
)
from daybook.session import run_concurrently, create_small_df
from daybook.sources.store import Snapshot, Store, Table
from daybook.sources.tables import (
    LIVE_COURSES,
    LIVE_EVENTS,
    QUARANTINED_EVENTS,
    INGESTED_ROWS,
    add_events,
    read_all_events,
    read_live_events,
    get_retired_days,
)
from daybook.sources.workspace import materialize


def _filter_unprocessed_events(
    snapshot: Snapshot, event_batches: DataFrame
) -> DataFrame:
    """Return the rows not yet ingested, limiting the lookup to the incoming ``row_id`` range."""
    if not snapshot.folders_of(INGESTED_ROWS):
        return event_batches
    min_id, max_id = event_batches.agg(F.min("row_id"), F.max("row_id")).first()
    ingested = snapshot.read(INGESTED_ROWS).filter(
        col("row_id").between(min_id, max_id)
    )
    return event_batches.join(ingested, ingested.columns, "left_anti")


def append_batches(
    live: Store, event_batches: DataFrame, course_batches: DataFrame
) -> DataFrame:
    """Append each batch of events and courses, rejecting the whole batch if any row is invalid.

    Ingested row ids are committed with the data, so reruns are idempotent. Returns one row per
    input batch, with its validation result and its row counts in the live tables.
    """
    validation_results = materialize(
        summarize_batch_validation(event_batches, course_batches), "batch_verdicts"
    )
    with live.change() as txn:
        accepted_ids = validation_results.filter("accepted").select("batch_id")
        unprocessed = _filter_unprocessed_events(txn.before, event_batches)
        events = normalize_events(
            salted_join(unprocessed, accepted_ids, ["batch_id"], "left_semi")
        )
        courses = salted_join(course_batches, accepted_ids, ["batch_id"], "left_semi")
        run_concurrently(
            live.spark,
            [
                lambda: add_events(txn, events),
                lambda: add_new_courses(txn, courses),
                lambda: txn.append(INGESTED_ROWS, events),
            ],
        )

    def add_row_count(report: DataFrame, table: Table, count_col: str) -> DataFrame:
        batch_rows = txn.after.read(table).filter(col("batch_id").isNotNull())
        counts = batch_rows.groupBy("batch_id").agg(count("*").alias(count_col))
        return report.join(counts, "batch_id", "left").withColumn(
            count_col, zero_if_null(count_col)
        )

    report = add_row_count(validation_results, LIVE_EVENTS, "events_added")
    return add_row_count(report, LIVE_COURSES, "courses_added")


def quarantine_bad_events(live: Store, event_batches: DataFrame) -> None:
    """Append valid rows and quarantine invalid rows unchanged, listing the columns that failed.

    Previously ingested rows are skipped, so each row is either appended or quarantined, once.
    """
    rules = event_rules()
    with live.change() as txn:
        unprocessed = _filter_unprocessed_events(txn.before, event_batches)
        invalid = unprocessed.filter(~is_valid(rules)).withColumn(
            "bad_columns", bad_columns(rules)
        )
        run_concurrently(
            live.spark,
            [
                lambda: add_events(txn, filter_valid_events(unprocessed)),
                lambda: txn.append(QUARANTINED_EVENTS, invalid),
                lambda: txn.append(INGESTED_ROWS, unprocessed),
            ],
        )


def merge_events(live: Store, event_batches: DataFrame) -> DataFrame:
    """Deduplicate valid incoming events and insert those whose id is not stored in any partition.

    Ids are also checked against retired days, and a retired day is restored if it gains a row.
    Existing files are never modified. Returns one row per live or retired day, with its row counts
    (before, inserted and after) and its total amount.
    """
    incoming = materialize(
        first_per_key(filter_valid_events(event_batches), ["event_id"], ["row_id"]),
        "arrivals",
    )
    with live.change() as txn:
        existing = read_all_events(txn.before)
        existing_ids = existing.select(lower("event_id").alias("event_id"))
        inserted = add_events(
            txn, filter_new_rows(incoming, existing_ids, ["event_id"])
        )
        if inserted.has_rows(LIVE_EVENTS):
            txn.append(INGESTED_ROWS, inserted.read(LIVE_EVENTS))

    def aggregate_by_day(
        events: DataFrame, count_col: str, amount_col: str
    ) -> DataFrame:
        by_day = events.groupBy(col("event_date").alias("day"))
        return by_day.agg(
            count("*").alias(count_col), sum_or_zero("amount").alias(amount_col)
        )

    days = get_retired_days(txn.after).union(txn.after.days(LIVE_EVENTS))
    # Aggregate each side separately so that selecting only ``inserted`` scans no existing rows.
    return (
        create_small_df(live.spark, "day date", [(day,) for day in sorted(days)])
        .join(aggregate_by_day(existing, "rows_before", "amount_before"), "day", "left")
        .join(
            aggregate_by_day(read_live_events(inserted), "inserted", "amount_inserted"),
            "day",
            "left",
        )
        .fillna(0)
        .select(
            "day",
            "rows_before",
            "inserted",
            (col("rows_before") + col("inserted")).alias("rows_after"),
            (col("amount_before") + col("amount_inserted")).alias("amount_after"),
        )
    )
