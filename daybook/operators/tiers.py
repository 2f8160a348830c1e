"""Reconcile the live and archive storage tiers, and query them as one table."""

from collections.abc import Collection, Mapping
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, replace, unhex, when

from daybook.functions.calendar import day_literal, storage_day
from daybook.functions.measures import (
    count_event_type,
    net_amount,
    zero_if_null,
    sum_or_zero,
)
from daybook.operators.analyses import get_first_visits, count_new_visitors_per_day
from daybook.operators.periods import (
    business_day,
    collect_distinct_days,
    filter_days,
    count_rows_per_day,
)
from daybook.schema import EVENT_COLUMNS
from daybook.session import run_concurrently, create_small_df

# Matches lowercase hyphenated UUIDs, the ids that can be encoded losslessly as 16 bytes.
_LOWERCASE_UUID_PATTERN = (
    r"\A[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}\z"
)


def _count_unmatched_rows(
    live: DataFrame, archive: DataFrame, days: Collection[date]
) -> DataFrame:
    """Count the archive's missing and extra rows for each day on which the tiers differ.

    Compares full rows rather than checksums, and duplicate counts must match on both sides. The
    event id is the largest field, so it is shuffled as binary whenever that is lossless.
    """
    event_id = col("event_id")
    id_bytes = when(
        event_id.rlike(_LOWERCASE_UUID_PATTERN), unhex(replace(event_id, lit("-")))
    )

    def select_signed_rows(events: DataFrame, sign: int) -> DataFrame:
        return (
            filter_days(events, days)
            .select(*EVENT_COLUMNS, id_bytes.alias("id_bytes"), lit(sign).alias("sign"))
            .withColumn("event_id", when(isnull("id_bytes"), event_id))
        )

    count_diff = col("balance")
    return (
        select_signed_rows(live, 1)
        .unionByName(select_signed_rows(archive, -1))
        .groupBy(*EVENT_COLUMNS, "id_bytes")
        .agg(F.sum("sign").alias("balance"))
        .filter(count_diff != 0)
        .groupBy(storage_day().alias("day"))
        .agg(
            sum_or_zero(when(count_diff > 0, count_diff)).alias("missing_rows"),
            sum_or_zero(when(count_diff < 0, -count_diff)).alias("extra_rows"),
        )
    )


def count_rows_by_tier(live: DataFrame, archive: DataFrame) -> list[dict[date, int]]:
    """Return the daily row counts of the live table and the archive, in that order."""
    count_jobs = [lambda: count_rows_per_day(live), lambda: count_rows_per_day(archive)]
    return run_concurrently(live.sparkSession, count_jobs)


def verify_archive(live: DataFrame, archive: DataFrame) -> DataFrame:
    """Report each day's row count per tier, the archive's missing and extra rows, and a status.

    Days present in both tiers are compared row by row; other days are only counted.
    """
    live_counts, archive_counts = count_rows_by_tier(live, archive)
    daily_counts = create_small_df(
        live.sparkSession,
        "day date, live_rows bigint, archive_rows bigint",
        [
            (day, live_counts.get(day, 0), archive_counts.get(day, 0))
            for day in live_counts | archive_counts
        ],
    )
    live_rows = col("live_rows")
    archive_rows = col("archive_rows")
    status = (
        when(archive_rows == 0, "live_only")
        .when(live_rows == 0, "archive_only")
        .when(col("missing_rows").isNull(), "equal")
        .otherwise("different")
    )
    mismatches = _count_unmatched_rows(
        live, archive, live_counts.keys() & archive_counts.keys()
    )
    return daily_counts.join(mismatches, "day", "left").withColumns(
        {
            "missing_rows": when(archive_rows == 0, live_rows).otherwise(
                zero_if_null("missing_rows")
            ),
            "extra_rows": when(live_rows == 0, archive_rows).otherwise(
                zero_if_null("extra_rows")
            ),
            "status": status,
        }
    )


def proven_days(
    live: DataFrame,
    archive: DataFrame,
    live_counts: Mapping[date, int],
    archive_counts: Mapping[date, int],
) -> set[date]:
    """Return the days in ``live_counts`` on which the archive exactly matches the live table.

    Differing row counts rule out a day cheaply. Equal counts do not guarantee a match, so those
    days are compared row by row.
    """
    candidates = {
        day for day, count in live_counts.items() if archive_counts.get(day) == count
    }
    return candidates - set(
        collect_distinct_days(
            _count_unmatched_rows(live, archive, candidates), col("day")
        )
    )


def union_tiers(
    live: DataFrame, archive: DataFrame, live_days: Collection[date] | None = None
) -> DataFrame:
    """Union both tiers with a ``tier`` column, ignoring the archive on days that have live rows.

    Finding those days requires a scan unless ``live_days`` is provided.
    """

    def with_tier(events: DataFrame, tier: str) -> DataFrame:
        day = business_day(events).alias("event_date")
        return events.select(*EVENT_COLUMNS, day, lit(tier).alias("tier"))

    live_days = collect_distinct_days(live) if live_days is None else live_days
    archived_only = archive.filter(
        ~business_day(archive).isin(*map(day_literal, live_days))
    )
    return with_tier(live, "live").unionByName(with_tier(archived_only, "archive"))


def tiered_daily_metrics(live: DataFrame, archive: DataFrame) -> DataFrame:
    """Compute daily traffic, errors, net revenue and new visitors over :func:`union_tiers`."""
    all_events = union_tiers(live, archive)
    totals = all_events.groupBy(col("event_date").alias("day"), "tier").agg(
        F.count("*").alias("total"),
        count_event_type("error").alias("errors"),
        net_amount().alias("net_amount"),
    )
    new_visitors = count_new_visitors_per_day(get_first_visits(all_events))
    return totals.join(new_visitors, "day", "left").withColumn(
        "new_visitors", zero_if_null("new_visitors")
    )
