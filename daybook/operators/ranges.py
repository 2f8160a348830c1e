"""Aggregate events over many, possibly overlapping, time ranges in a single scan.

Joining events directly to ranges would duplicate each event once per range. Instead, the timeline
is split into slots at a regular grain and at every range boundary, so each slot is entirely inside
or outside any range. Events are pre-aggregated per slot, and only the aggregates join the ranges.

The ranges are pushed down as literal bounds, so the scan skips data outside and between them.
Both joins are equi-joins on time buckets. The number of ranges is not assumed to be small: Spark
broadcasts them if their size allows it and shuffles otherwise.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    lead,
    sequence,
    timestamp_micros,
    unix_micros,
)

from daybook.functions.calendar import (
    MINUTE_US,
    WEEK_US,
    floor_div,
    floor_to_multiple,
    timestamp_literal,
)
from daybook.operators.periods import prefilter_by_spans

QUARTER_HOUR_US = 15 * MINUTE_US


def create_single_range(
    spark: SparkSession, start: datetime, end: datetime
) -> DataFrame:
    """Create a single-row ranges DataFrame with ``range_id`` 0."""
    return spark.range(1, numPartitions=1).select(
        col("id").alias("range_id"),
        timestamp_literal(start).alias("range_start"),
        timestamp_literal(end).alias("range_end"),
    )


def filter_valid_ranges(ranges: DataFrame) -> DataFrame:
    """Keep the ranges that end at or after their start. Other ranges match no rows."""
    return ranges.filter(col("range_start") <= col("range_end"))


def join_ranges(df: DataFrame, ranges: DataFrame, time_col: str) -> DataFrame:
    """Join each row to every range that contains its ``time_col``, adding ``range_id``."""

    def week_bucket(column: str) -> Column:
        return floor_div(unix_micros(column), WEEK_US)

    range_weeks = filter_valid_ranges(ranges).withColumn(
        "range_week",
        explode(sequence(week_bucket("range_start"), week_bucket("range_end"))),
    )
    in_range = col(time_col).between(col("range_start"), col("range_end"))
    joined = df.join(
        range_weeks, (week_bucket(time_col) == col("range_week")) & in_range
    )
    return joined.select("range_id", *df.columns)


def _build_boundary_slots(ranges: DataFrame, grain_us: int) -> DataFrame:
    """Build the slots that run from a range boundary to the next boundary or the next bucket.

    Each slot gets one row per ``quarter`` hour it overlaps, so no join key covers a whole day.
    """
    boundaries = array(unix_micros("range_start"), unix_micros("range_end") + 1)
    next_boundary = lead("slot_from").over(
        Window.partitionBy("bucket").orderBy("slot_from")
    )
    slot_bounds = col("slot_from"), col("slot_to") - 1
    quarter_hours = sequence(
        *(floor_div(bound, QUARTER_HOUR_US) for bound in slot_bounds)
    )
    return (
        filter_valid_ranges(ranges)
        .select(explode(boundaries).alias("slot_from"))
        .withColumn("bucket", floor_to_multiple(col("slot_from"), grain_us))
        .withColumn("slot_to", coalesce(next_boundary, col("bucket") + grain_us))
        .filter(col("slot_from") < col("slot_to"))
        .select("slot_from", "slot_to", explode(quarter_hours).alias("quarter"))
    )


def aggregate_by_slot(
    events: DataFrame,
    ranges: DataFrame,
    keys: Sequence[str],
    measures: Sequence[Column],
    grain_us: int,
) -> DataFrame:
    """Aggregate ``measures`` by ``range_id``, slot and ``keys``. Range bounds are inclusive.

    Each slot's start is returned as ``event_time``. A slot never crosses a multiple of
    ``grain_us``, so the result can be rolled up to any period made of whole buckets of that size.
    """
    time_us = unix_micros("event_time")
    bucket = floor_to_multiple(time_us, grain_us)
    in_quarter_hour = floor_div(time_us, QUARTER_HOUR_US) == col("quarter")
    in_slot = (
        in_quarter_hour & (time_us >= col("slot_from")) & (time_us < col("slot_to"))
    )
    slot_totals = (
        prefilter_by_spans(
            events, filter_valid_ranges(ranges), "range_start", "range_end"
        )
        .join(_build_boundary_slots(ranges, grain_us), in_slot, "left")
        .groupBy(
            timestamp_micros(coalesce("slot_from", bucket)).alias("event_time"), *keys
        )
        .agg(*measures)
    )
    return join_ranges(slot_totals, ranges, "event_time")
