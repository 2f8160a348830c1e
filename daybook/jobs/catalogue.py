"""Insert and upsert incoming batches into the stored course catalogue."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct, when

from daybook.operators.copies import first_per_key, last_per_key
from daybook.operators.joins import salted_join
from daybook.operators.validation import course_rules, is_valid
from daybook.schema import COURSE_COLUMNS
from daybook.sources.store import Transaction, Store
from daybook.sources.tables import LIVE_COURSES, read_live_courses, with_origin_columns


def add_new_courses(change: Transaction, courses: DataFrame) -> None:
    """Append courses whose key is not yet stored, keeping the first row received per key."""
    order = ["row_id"] if "row_id" in courses.columns else []
    existing_courses = read_live_courses(change.after)
    new_courses = first_per_key(courses, ["course_id"], order).join(
        existing_courses, "course_id", "left_anti"
    )
    change.append(LIVE_COURSES, with_origin_columns(new_courses))


def load_courses(live: Store, course_batches: DataFrame) -> DataFrame:
    """Insert courses with new keys, rejecting any batch that contains an invalid row.

    Returns the stored catalogue, with ``added`` marking the courses inserted by this call.
    """
    rejected_batches = (
        course_batches.filter(~is_valid(course_rules())).select("batch_id").distinct()
    )
    with live.change() as change:
        add_new_courses(
            change,
            salted_join(course_batches, rejected_batches, ["batch_id"], "left_anti"),
        )
    return _join_previous_version(change).select(
        *COURSE_COLUMNS, col("before").isNull().alias("added")
    )


def upsert_courses(live: Store, course_batches: DataFrame) -> DataFrame:
    """Upsert the latest valid row for each course. No courses are deleted.

    Returns the stored catalogue, with the ``action`` that this call took on each course.
    """
    valid = course_batches.filter(is_valid(course_rules()))
    latest = last_per_key(valid, ["course_id"], ["row_id"]).drop("row_id")
    with live.change() as change:
        unmatched = change.before.read(LIVE_COURSES).join(
            latest, "course_id", "left_anti"
        )
        change.replace(LIVE_COURSES, unmatched.unionByName(latest))
    action = (
        when(col("before").isNull(), "inserted")
        .when(col("before") == struct(*COURSE_COLUMNS), "unchanged")
        .otherwise("updated")
    )
    return _join_previous_version(change).select(
        *COURSE_COLUMNS, action.alias("action")
    )


def _join_previous_version(change: Transaction) -> DataFrame:
    """Return the updated catalogue with each course's previous row, if any, in ``before``."""
    previous = read_live_courses(change.before).select(
        "course_id", struct(*COURSE_COLUMNS).alias("before")
    )
    return read_live_courses(change.after).join(previous, "course_id", "left")
