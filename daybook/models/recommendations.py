"""Per-user course recommendations.

The probability that a course is a user's next enrolment is a weighted blend of three signals:
global popularity, popularity within the categories that the user browses, and the user's previous
views. The blend weights are tuned on the last week of history.

The exact top courses under this model are found without scoring every user-course pair. Within a
category, courses that a user has not interacted with always rank by popularity, so only the top
entries of each popularity ranking need to be considered.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    desc,
    explode,
    least,
    lit,
    log,
    sequence,
    struct,
)

from daybook.functions.calendar import timestamp_literal
from daybook.functions.measures import zero_if_null
from daybook.models.fitting import WEEK, get_log_end_time
from daybook.operators.catalogue import get_course_interactions
from daybook.operators.history import with_history
from daybook.operators.joins import salted_join
from daybook.operators.periods import before
from daybook.operators.ranking import top_per_group
from daybook.schema import LEARNER_KEY
from daybook.session import run_concurrently
from daybook.sources.workspace import materialize, materialize_with_metrics

# Popularity = enrolled users + INTEREST_WEIGHT * (interacting users + 1).
INTEREST_WEIGHT = 0.1

# Columns holding the probability that each signal assigns to a course.
SIGNAL_COLUMNS = ("by_crowd", "by_taste", "by_return")

# Weights are searched in steps of 0.1, and every signal gets a nonzero weight.
BLEND_WEIGHT_GRID = [
    (a / 10, b / 10, (10 - a - b) / 10) for a in range(1, 9) for b in range(1, 10 - a)
]
UNIFORM_BLEND_WEIGHTS = (1 / 3, 1 / 3, 1 / 3)

RANKS_PER_PAGE = 4096


@dataclass(frozen=True)
class _RecommenderModel:
    """Course popularity, user totals and category preferences for a training period."""

    courses: DataFrame
    users: DataFrame
    tastes: DataFrame

    def chances(self, pairs: DataFrame, was_viewed: Column) -> DataFrame:
        """Add each signal's probability to (user, course, ``category``) rows of known users."""
        return (
            salted_join(pairs, self.courses.drop("category"), ["course_id"])
            .transform(
                salted_join, self.users.select("user_id", "touched"), ["user_id"]
            )
            .transform(
                salted_join,
                self.tastes.drop("enrolled"),
                ["user_id", "category"],
                "left",
            )
            .withColumn("by_taste", col("category_share") * zero_if_null("taste"))
            .withColumn("by_return", was_viewed.cast("int") / col("touched"))
        )


def _compute_popularity_shares(
    interactions: DataFrame, courses: DataFrame
) -> DataFrame:
    """Compute each course's share of global popularity (``by_crowd``) and of its category's."""
    demand = interactions.groupBy("course_id").agg(
        (count_if("is_owned") + INTEREST_WEIGHT * count("*")).alias("demand")
    )
    popularity = (zero_if_null("demand") + INTEREST_WEIGHT).alias("popularity")
    scored = courses.join(demand, "course_id", "left").select(
        "course_id", "category", popularity
    )
    scored, metrics = materialize_with_metrics(
        scored, "popularity", total=F.sum("popularity")
    )
    category_totals = scored.groupBy("category").agg(
        F.sum("popularity").alias("category_total")
    )
    shares = salted_join(scored, category_totals, ["category"]).select(
        "course_id",
        "category",
        (col("popularity") / lit(metrics["total"])).alias("by_crowd"),
        (col("popularity") / col("category_total")).alias("category_share"),
    )
    return materialize(shares, "course_shares")


def _compute_user_preferences(interactions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Compute per-user interaction and enrolment counts, and interaction shares by category."""
    counts = interactions.groupBy("user_id", "category").agg(
        count("*").alias("in_category"), count_if("is_owned").alias("enrolled")
    )
    counts = materialize(counts, "tastes")
    users = counts.groupBy("user_id").agg(
        F.sum("in_category").alias("touched"), F.sum("enrolled").alias("enrolled")
    )
    users = materialize(users, "users")
    preferences = counts.join(users.drop("enrolled"), "user_id").select(
        "user_id",
        "category",
        "enrolled",
        (col("in_category") / col("touched")).alias("taste"),
    )
    return users, preferences


def _fit(history: DataFrame, courses: DataFrame, cutoff: datetime) -> _RecommenderModel:
    interactions = history.filter(
        col("touched_at") < timestamp_literal(cutoff)
    ).withColumn("is_owned", col("enrolled_at") < timestamp_literal(cutoff))
    jobs = [
        lambda: _compute_popularity_shares(interactions, courses),
        lambda: _compute_user_preferences(interactions),
    ]
    shares, (users, preferences) = run_concurrently(history.sparkSession, jobs)
    return _RecommenderModel(shares, users, preferences)


def _blended_score(weights: Sequence[float] | Column) -> Column:
    return sum(
        col(signal) * weights[index] for index, signal in enumerate(SIGNAL_COLUMNS)
    )


def _tune_blend_weights(
    history: DataFrame, courses: DataFrame, cutoff: datetime
) -> Sequence[float]:
    """Fit before ``cutoff`` and grid-search the weights by the likelihood of later enrolments."""
    validation_df = history.filter(col("enrolled_at") >= timestamp_literal(cutoff))
    best = (
        _fit(history, courses, cutoff)
        .chances(
            validation_df, was_viewed=col("touched_at") < timestamp_literal(cutoff)
        )
        .withColumn(
            "blend", explode(lit([list(weights) for weights in BLEND_WEIGHT_GRID]))
        )
        .groupBy("blend")
        .agg(F.sum(log(_blended_score(col("blend")))).alias("likelihood"))
        .orderBy(desc("likelihood"), "blend")
        .first()
    )
    return best.blend if best else UNIFORM_BLEND_WEIGHTS


def _get_popular_candidates(model: _RecommenderModel, n: int) -> DataFrame:
    """For each user, return the most popular courses overall and in each category they browse.

    Each ranking contributes ``n`` courses, plus one for each of the user's enrolments in it.
    Candidates found only in the global ranking get a ``by_taste`` of zero. This is safe: either the
    user has no preference for that category, or ``n`` courses in it already score higher.
    """
    global_key = struct(lit(True).alias("is_overall"), lit("").alias("category"))
    category_key = struct(lit(False).alias("is_overall"), "category")
    entries = model.courses.select(
        "*", explode(array(global_key, category_key)).alias("chart")
    ).withColumn("obscurity", -col("by_crowd"))
    order_by = ["obscurity", "course_id", "by_crowd", "category_share"]
    within_limit = col("seq") <= model.users.agg(F.max("enrolled") + n).scalar()
    rankings = materialize(
        with_history(entries, ["chart"], order_by).filter(within_limit), "charts"
    )

    user_rankings = model.tastes.select(
        "user_id", "taste", category_key.alias("chart"), "enrolled"
    ).union(model.users.select("user_id", lit(0.0), global_key, "enrolled"))
    # Generate ranks in pages to bound the array size, even for outliers such as crawlers.
    max_rank = col("enrolled") + n
    page = col("page")
    candidate_ranks = user_rankings.withColumn(
        "page", explode(sequence(lit(1), max_rank, lit(RANKS_PER_PAGE).cast("long")))
    ).withColumn(
        "seq", explode(sequence(page, least(page + RANKS_PER_PAGE - 1, max_rank)))
    )
    return salted_join(candidate_ranks, rankings, ["chart", "seq"]).select(
        *LEARNER_KEY,
        "by_crowd",
        (col("category_share") * col("taste")).alias("by_taste")
    )


def _generate_candidates(
    history: DataFrame, model: _RecommenderModel, n: int
) -> DataFrame:
    """Return each user's candidate courses with signal probabilities. May contain duplicates."""
    interacted = model.chances(history, lit(True)).select(
        *LEARNER_KEY, *SIGNAL_COLUMNS, "enrolled_at"
    )
    popular = _get_popular_candidates(model, n).withColumn("by_return", lit(0.0))
    return interacted.unionByName(popular, allowMissingColumns=True)


def recommend_courses(
    events: DataFrame, courses: DataFrame, n: int = 10, cutoff: datetime | None = None
) -> DataFrame:
    """Recommend the top ``n`` courses for each user with history, excluding existing enrolments.

    History is the views and enrolments of catalogued courses before ``cutoff``, which defaults to a
    week before the latest event so that recommendations can be evaluated on that week. Any finer
    grouping, such as course communities, can be passed as ``category`` for more precise preferences.
    """
    cutoff = cutoff or get_log_end_time(events) - WEEK
    history = materialize(
        get_course_interactions(before(events, cutoff), courses), "history"
    )
    candidates, weights = run_concurrently(
        events.sparkSession,
        [
            lambda: _generate_candidates(history, _fit(history, courses, cutoff), n),
            lambda: _tune_blend_weights(history, courses, cutoff - WEEK),
        ],
    )
    scored = (
        candidates.groupBy(*LEARNER_KEY)
        .agg(
            F.max(_blended_score(weights)).alias("score"),
            count("enrolled_at").alias("owned"),
        )
        .filter(col("owned") == 0)
    )
    recommendations = top_per_group(
        scored, ["user_id"], [desc("score"), "course_id"], n
    )
    return recommendations.select("user_id", "rank", "course_id", "score")
