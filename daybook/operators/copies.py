"""Deduplicate rows by key and filter out rows that are already stored.

Deduplication uses aggregations, not windows, so a key with many duplicates is reduced map-side.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct

from daybook.schema import EVENT_COLUMNS
from daybook.session import fits_broadcast

# Keep the earliest duplicate of an event; the other columns break ties, nulls first.
DEDUP_ORDER = (
    "event_time",
    "event_type",
    "user_id",
    "session_id",
    "course_id",
    "amount",
    "error_code",
)


def _select_row_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    agg_func: Callable[[Column], Column],
) -> DataFrame:
    other_cols = [name for name in df.columns if name not in (*keys, *order)]
    deduplicated = df.groupBy(*keys).agg(
        agg_func(struct(*order, *other_cols)).alias("chosen")
    )
    return deduplicated.select(*keys, "chosen.*").select(*df.columns)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str] = ()
) -> DataFrame:
    """Return the first row per key, ordered by ``order`` and then the remaining columns."""
    return _select_row_per_key(df, keys, order, F.min)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str] = ()
) -> DataFrame:
    """Return the last row per key, ordered by ``order`` and then the remaining columns."""
    return _select_row_per_key(df, keys, order, F.max)


def dedup_events(events: DataFrame) -> DataFrame:
    """Deduplicate by event id, adding a ``copies`` count and a ``conflicting`` payload flag."""
    payload = struct(*DEDUP_ORDER)
    deduplicated = events.groupBy("event_id").agg(
        F.min(payload).alias("kept"),
        count("*").alias("copies"),
        (F.min(payload) != F.max(payload)).alias("conflicting"),
    )
    return deduplicated.select("*", "kept.*").select(
        *EVENT_COLUMNS, "copies", "conflicting"
    )


def _null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    right_keys = right.select(*[col(key).alias(f"_other_{key}") for key in keys])
    join_conditions = [col(key).eqNullSafe(col(f"_other_{key}")) for key in keys]
    return left.join(right_keys, join_conditions, how)


def semi_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return rows of ``left`` whose keys exist in ``right``, using null-safe equality."""
    return _null_safe_join(left, right, keys, "left_semi")


def anti_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return rows of ``left`` whose keys do not exist in ``right``, using null-safe equality."""
    return _null_safe_join(left, right, keys, "left_anti")


def _in_both(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return the distinct intersection of two DataFrames, treating nulls as equal."""
    return (
        left.withColumn("_side", lit(0))
        .unionByName(right.withColumn("_side", lit(1)))
        .groupBy(*left.columns)
        .agg((F.min("_side") < F.max("_side")).alias("_in_both"))
        .filter("_in_both")
        .drop("_in_both")
    )


def filter_new_rows(
    incoming: DataFrame, existing: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the ``incoming`` rows whose keys are not in the much larger ``existing`` table.

    ``incoming`` must be unique by ``keys``.

    A direct anti join would shuffle the whole existing table. If the incoming keys can be
    broadcast, a semi join finds the matches first, so the table is only scanned. Otherwise its keys
    are shuffled once, in an aggregation that keeps only those also present in ``incoming``.
    """
    existing_keys = existing.select(*keys)
    if fits_broadcast(incoming.select(*keys)):
        existing_keys = semi_join(existing_keys, incoming, keys).distinct()
    else:
        existing_keys = _in_both(existing_keys, incoming.select(*keys))
    return anti_join(incoming, existing_keys, keys)
