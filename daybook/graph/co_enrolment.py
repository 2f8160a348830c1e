"""Compute the exact top-N co-enrolled courses for each course.

Enumerating course pairs is cheap for a typical user but prohibitive for a crawler enrolled in the
whole catalogue, so the highest-degree users are excluded from the self-join. Each is assigned one
bit in a per-course bitmask, and their contribution to a pair's count comes from a bitwise AND.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    lit,
)

from daybook.functions.measures import is_event_type, zero_if_null
from daybook.operators.joins import grid, salted_join, tiled_join
from daybook.operators.ranking import top_per_group
from daybook.schema import LEARNER_KEY
from daybook.session import create_small_df
from daybook.sources.workspace import materialize

# Users with more courses than this are high-degree. Also the tile side length for tiled joins.
HIGH_DEGREE_THRESHOLD = 128

# Each of the highest-degree users gets one bit of a positive int64. Bit-keyed tables are broadcast.
MASK_BITS = 62


def _get_enrolments(events: DataFrame, courses: DataFrame) -> DataFrame:
    pairs = events.filter(is_event_type("enroll")).select(*LEARNER_KEY).distinct()
    return salted_join(pairs, courses.select("course_id"), ["course_id"])


def _count_course_pairs(enrolments: DataFrame) -> DataFrame:
    """Count shared users not covered by the bitmask, returning each course pair in both orders.

    If high-degree users outnumber the mask bits, the remaining users' pairs are split into tiles.
    Each join key yields at most about ``HIGH_DEGREE_THRESHOLD`` squared rows, aggregated map-side.
    """
    user_courses = enrolments.select("user_id", "grid", "course_id")
    pairs = tiled_join(
        user_courses,
        user_courses.withColumnRenamed("course_id", "other_course_id"),
        ["user_id"],
    )
    grouped_pairs = pairs.filter("course_id < other_course_id").groupBy(
        "course_id", "other_course_id"
    )
    stack_expr = "stack(2, course_id, other_course_id, other_course_id, course_id)"
    symmetric_pairs_expr = f"{stack_expr} AS (course_id, other_course_id)"
    return grouped_pairs.count().selectExpr(symmetric_pairs_expr, "count AS paired")


def _get_high_degree_candidate_pairs(
    enrolments: DataFrame, n: int, tile_size: int
) -> DataFrame:
    """Return all pairs that could rank in a course's top ``n`` from high-degree users alone.

    For each pair, take the shared user with the highest bit: the pair's count is the overlap of the
    two masks up to that bit. That user's courses with the same truncated mask are equivalent, and
    ties are broken by lowest id, so ``n`` + 1 representatives per equivalence class are enough.
    """
    group_keys = ["bit", "kind"]
    courses = enrolments.select(
        "bit", col("mask").bitwiseAND(col("bit") * 2 - 1).alias("kind"), "course_id"
    )
    representatives = materialize(
        top_per_group(courses, group_keys, ["course_id"], n + 1), "delegates"
    )
    num_bands = ceil(count("*") / tile_size)
    grids = representatives.groupBy("bit").agg(grid(num_bands, num_bands).alias("grid"))
    representatives = representatives.join(broadcast(grids), "bit")
    candidates = tiled_join(
        representatives.filter(col("rank") == 1).select(*group_keys, "grid"),
        representatives.selectExpr(
            "bit", "kind AS other_kind", "course_id AS other_course_id", "grid"
        ),
        ["bit"],
    )
    sort_keys = [_count_shared_bits("kind", "other_kind").desc(), "other_course_id"]
    return courses.join(
        top_per_group(candidates, group_keys, sort_keys, n + 1), group_keys
    ).select("course_id", "other_course_id", lit(0).alias("paired"))


def _count_shared_bits(mask: str, other_mask: str) -> Column:
    return bit_count(col(mask).bitwiseAND(col(other_mask)))


def co_enrolled_courses(
    events: DataFrame,
    courses: DataFrame,
    n: int = 5,
    wide_from: int = HIGH_DEGREE_THRESHOLD,
) -> DataFrame:
    """Return the top ``n`` courses by shared learners for each course, with Jaccard similarity.

    All users are counted, regardless of degree. Ties are broken by lowest course id.
    """
    enrolments = materialize(_get_enrolments(events, courses), "enrolments")
    user_degrees = enrolments.groupBy("user_id").agg(count("*").alias("width"))
    high_degree_users = materialize(
        user_degrees.filter(col("width") > wide_from), "wide_users"
    )
    bitmask_users = high_degree_users.orderBy(desc("width"), "user_id").take(MASK_BITS)
    user_bits = create_small_df(
        events.sparkSession,
        "user_id string, bit bigint",
        [
            (user.user_id, 1 << bit_index)
            for bit_index, user in enumerate(bitmask_users)
        ],
    )
    enrolments_with_bits = enrolments.join(broadcast(user_bits), "user_id", "left")
    profiles = materialize(
        enrolments_with_bits.groupBy("course_id").agg(
            count("*").alias("size"), zero_if_null(bit_or("bit")).alias("mask")
        ),
        "course_profiles",
    )

    has_bit = col("bit").isNotNull()
    num_bands = coalesce(ceil(col("width") / wide_from), lit(1))
    pairwise_enrolments = enrolments_with_bits.filter(~has_bit).join(
        high_degree_users, "user_id", "left"
    )
    pairs = _count_course_pairs(
        pairwise_enrolments.withColumn("grid", grid(num_bands, num_bands))
    )
    if bitmask_users:
        bitmask_enrolments = enrolments_with_bits.filter(has_bit).join(
            profiles, "course_id"
        )
        pairs = pairs.unionByName(
            _get_high_degree_candidate_pairs(bitmask_enrolments, n, wide_from)
        )

    other_profiles = profiles.toDF("other_course_id", "other_size", "other_mask")
    scored_pairs = (
        pairs.filter(col("course_id") != col("other_course_id"))
        .groupBy("course_id", "other_course_id")
        .agg(F.sum("paired").alias("paired"))
        .transform(salted_join, profiles, ["course_id"])
        .transform(salted_join, other_profiles, ["other_course_id"])
        .withColumn(
            "shared_users", col("paired") + _count_shared_bits("mask", "other_mask")
        )
    )
    shared_users = col("shared_users")
    jaccard = shared_users / (col("size") + col("other_size") - shared_users)
    return top_per_group(
        scored_pairs, ["course_id"], [shared_users.desc(), "other_course_id"], n
    ).select(
        "course_id", "rank", "other_course_id", "shared_users", jaccard.alias("jaccard")
    )
