"""Approximate aggregations using bounded-size sketches, for when exact ones shuffle too much."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    lit,
    percentile_approx,
    spark_partition_id,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    theta_union_agg,
    xxhash64,
)

from daybook.functions.calendar import hour_start, local_day, micros_between
from daybook.functions.measures import is_event_type, zero_if_null
from daybook.operators.catalogue import filter_course_views
from daybook.operators.joins import grid, salted_join, tiled_join
from daybook.operators.profiles import KEY_COLUMNS
from daybook.operators.ranges import filter_valid_ranges, join_ranges
from daybook.operators.sessions import get_session_spans
from daybook.schema import BUSINESS_ZONE, LEARNER_KEY
from daybook.session import get_shuffle_parallelism
from daybook.sources.workspace import materialize

# User sketches have 2**14 buckets, which gives a standard error of about 0.8%.
SKETCH_BITS = 14

# Approximate quantiles have a rank error of at most 0.1%.
QUANTILE_ACCURACY = 1000


def _user_hash() -> Column:
    """Hash ``user_id``, because sketches ignore the empty string even though it is a valid id."""
    return xxhash64("user_id")


def _merge_salt(df: DataFrame) -> Column:
    """Return a salt column that spreads the merging of one group's sketches across tasks."""
    return (spark_partition_id() % get_shuffle_parallelism(df.sparkSession)).alias(
        "lane"
    )


def build_hourly_visitor_sketches(events: DataFrame) -> DataFrame:
    """Build a mergeable HyperLogLog ``sketch`` of visitors per ``hour``, at most 16 KB each."""
    return (
        events.filter(is_event_type("page_view"))
        .groupBy(hour_start().alias("hour"))
        .agg(hll_sketch_agg(_user_hash(), SKETCH_BITS).alias("sketch"))
    )


def estimate_range_visitors(sketches: DataFrame, ranges: DataFrame) -> DataFrame:
    """Estimate distinct visitors per range, widened to whole hours, using only the sketches."""
    aligned_ranges = filter_valid_ranges(ranges).withColumn(
        "range_start", hour_start("range_start")
    )
    estimates = (
        join_ranges(sketches, aligned_ranges, "hour")
        .groupBy("range_id")
        .agg(hll_sketch_estimate(hll_union_agg("sketch")).alias("visitors"))
    )
    return ranges.join(estimates, "range_id", "left").select(
        "range_id", zero_if_null("visitors").alias("visitors")
    )


def find_heavy_hitters(
    events: DataFrame, keys: Sequence[str] = KEY_COLUMNS, share: float = 0.01
) -> DataFrame:
    """Find the values that exceed ``share`` of each key column's rows, with estimated counts.

    All such values are reported, and none below half that share. A frequent-items sketch keeps a
    few thousand counters instead of one per value, with an error of at most ``share / 8``.
    """
    num_counters = math.ceil(30 / share)
    threshold = 0.75 * share
    values = events.unpivot([], list(keys), "key_column", "value").filter(
        col("value").isNotNull()
    )
    partial_sketches = (
        values.select("*", _merge_salt(values))
        .groupBy("key_column", "lane")
        .agg(
            call_function(
                "approx_top_k_accumulate", col("value"), lit(num_counters)
            ).alias("sketch"),
            count("*").alias("rows"),
        )
    )
    merged_sketches = partial_sketches.groupBy("key_column").agg(
        call_function("approx_top_k_combine", col("sketch"), lit(num_counters)).alias(
            "sketch"
        ),
        F.sum("rows").alias("rows"),
    )
    top_k = call_function(
        "approx_top_k_estimate", col("sketch"), lit(math.ceil(2 / share))
    )
    return (
        merged_sketches.select("key_column", "rows", inline(top_k))
        .filter(col("count") >= threshold * col("rows"))
        .select(
            "key_column", col("item").alias("key_value"), col("count").alias("events")
        )
    )


def estimate_session_quantiles(
    events: DataFrame, zone: str = BUSINESS_ZONE
) -> DataFrame:
    """Estimate the p50, p90 and p99 session duration by session start day."""
    percentiles = (50, 90, 99)
    durations = percentile_approx(
        micros_between("started_at", "ended_at"),
        [p / 100 for p in percentiles],
        QUANTILE_ACCURACY,
    )
    return (
        get_session_spans(events)
        .groupBy(local_day("started_at", zone).alias("day"))
        .agg(
            count("*").alias("sessions"),
            *[
                durations[index].alias(f"p{p}_us")
                for index, p in enumerate(percentiles)
            ],
        )
    )


def estimate_audience_overlap(events: DataFrame, courses: DataFrame) -> DataFrame:
    """For each pair of categories, estimate how many users viewed either and how many viewed both.

    Each audience is reduced to one theta sketch, which avoids a user-level self-join.
    """
    views = salted_join(
        filter_course_views(events).select(*LEARNER_KEY),
        courses.select("course_id", "category"),
        ["course_id"],
    )
    audiences = materialize(
        views.select("category", "user_id", _merge_salt(views))
        .groupBy("category", "lane")
        .agg(theta_sketch_agg(_user_hash(), SKETCH_BITS).alias("sketch"))
        .groupBy("category")
        .agg(theta_union_agg("sketch", SKETCH_BITS).alias("sketch")),
        "audiences",
    )
    grid_size = lit(math.isqrt(get_shuffle_parallelism(events.sparkSession)))
    tiled = audiences.withColumn("grid", grid(grid_size, grid_size))
    left, right = (
        tiled.toDF(f"category_{side}", f"sketch_{side}", "grid") for side in "ab"
    )
    union_size = theta_sketch_estimate(theta_union("sketch_a", "sketch_b", SKETCH_BITS))
    intersection_size = theta_sketch_estimate(
        theta_intersection("sketch_a", "sketch_b")
    )
    return (
        tiled_join(left, right, [])
        .filter(col("category_a") < col("category_b"))
        .select(
            "category_a",
            "category_b",
            union_size.alias("either_users"),
            least(intersection_size, union_size).alias("both_users"),
        )
    )
