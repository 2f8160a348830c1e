"""Random walks over visitors' page-to-page transitions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, lit, struct, substr, when

from daybook.functions.measures import (
    is_event_type,
    when_event_type,
    zero_if_null,
    sum_or_zero,
)
from daybook.graph.flow import compute_total_flow
from daybook.operators.catalogue import filter_course_views
from daybook.operators.history import with_history
from daybook.operators.joins import salted_join
from daybook.schema import SESSION_KEY
from daybook.sources.workspace import materialize

# Probability of following a transition instead of teleporting to a random course.
DAMPING = 0.85

# Maximum relative error of a PageRank score.
RANK_ERROR = 5e-7

# States of the purchase Markov chain. The prefix stops course ids colliding with the other two.
HOME = "home"
BOUGHT = "bought"
COURSE_PREFIX = "course:"


def course_navigation_rank(
    events: DataFrame, courses: DataFrame, damping: float = DAMPING
) -> DataFrame:
    """Compute each catalogued course's PageRank over in-session transitions between course pages.

    Teleportation is uniform, so the scores are proportional to the total flow when each course is
    seeded with 1. Scores sum to 1.
    """
    order = ["event_time", "event_id", "course_id"]
    views = filter_course_views(events).select(*SESSION_KEY, *order)
    catalogued_views = salted_join(
        views, courses.select("course_id"), ["course_id"], "left_semi"
    )
    transitions = materialize(
        with_history(
            catalogued_views,
            SESSION_KEY,
            order,
            sample_from=views,
            source=col("course_id"),
        )
        .filter(col("source") != col("course_id"))
        .groupBy("source", col("course_id").alias("target"))
        .count(),
        "moves",
    )
    exit_counts = transitions.groupBy("source").agg(F.sum("count").alias("exits"))
    edges = salted_join(transitions, exit_counts, ["source"]).select(
        "source", "target", (damping * col("count") / col("exits")).alias("weight")
    )
    seeds = courses.select(col("course_id").alias("node"), lit(1.0).alias("value"))
    flow = compute_total_flow(seeds, edges, RANK_ERROR * (1 - damping))
    score = col("value") / flow.agg(F.sum("value")).scalar()
    return flow.select(col("node").alias("course_id"), score.alias("score"))


def _count_transitions(events: DataFrame) -> DataFrame:
    """Count transitions from each ``page`` (null at the start of a session) to each ``state``.

    Duplicate rows count once, and a session ends at its first purchase.
    """
    page = coalesce(concat(lit(COURSE_PREFIX), "course_id"), lit(HOME))
    state = when(is_event_type("purchase"), BOUGHT).otherwise(page)
    history = with_history(
        events.filter(is_event_type("page_view", "purchase")),
        SESSION_KEY,
        ["event_time", "event_type", "event_id", "course_id"],
        prev_time=col("event_time"),
        prev_id=col("event_id"),
        page=state,
        has_bought=when_event_type("purchase", lit(True)),
    )
    is_new_event = struct("prev_time", "prev_id", "page") != struct(
        "event_time", "event_id", state
    )
    transitions = history.filter(col("has_bought").isNull() & is_new_event)
    return transitions.groupBy("page", state.alias("state")).count()


def purchase_reach_probability(events: DataFrame) -> DataFrame:
    """Return each page's views and the probability that a random walk from it reaches a purchase.

    The walk follows observed transitions. The home page has a null ``course_id``. Probability
    propagates backwards from purchases, so it is exactly 0 for pages with no path to one. Reloads
    do not affect it and are excluded from the walk.
    """
    transitions = materialize(_count_transitions(events), "transitions")
    is_reload = col("page").eqNullSafe(col("state"))
    pages = materialize(
        transitions.filter(col("state") != BOUGHT)
        .groupBy("state")
        .agg(
            F.sum("count").alias("views"),
            sum_or_zero(when(~is_reload, col("count"))).alias("exits"),
        )
        .withColumnRenamed("state", "page"),
        "pages",
    )
    edges = salted_join(transitions.filter(~is_reload), pages, ["page"]).select(
        col("state").alias("source"),
        col("page").alias("target"),
        (col("count") / col("exits")).alias("weight"),
    )
    purchase_seed = events.sparkSession.range(1, numPartitions=1).select(
        lit(BOUGHT).alias("node"), lit(1.0).alias("value")
    )
    course_id = when(col("page") != HOME, substr("page", lit(len(COURSE_PREFIX) + 1)))
    return pages.join(
        compute_total_flow(purchase_seed, edges), col("page") == col("node"), "left"
    ).select(
        course_id.alias("course_id"),
        "views",
        zero_if_null("value").alias("probability"),
    )
