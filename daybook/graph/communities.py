"""Detect communities of courses with shared learners, as a basis for bundles and finer categories.

Runs label propagation on the bipartite graph of users and all their enrolled courses. In each pass
a learner proposes their top labels as candidates, and all learners of a course then vote on its
candidates. This avoids generating every course pair for high-degree users. Passes alternate between
moving whole communities and single courses to maximise modularity gain. Enrolment time is ignored.

Every intermediate table scales with the users or courses, so all joins are shuffle joins. When all
learners have few courses, candidate selection and voting run in one step with far fewer shuffles.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    inline,
    isnotnull,
    isnull,
    lit,
    max_by,
    mean,
    min_by,
    posexplode,
    size,
    sort_array,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
)

from daybook.functions.measures import zero_if_null
from daybook.operators.catalogue import get_course_interactions
from daybook.operators.joins import salted_join, make_salted_join
from daybook.operators.ranking import top_per_group
from daybook.session import shuffled_joins
from daybook.sources.workspace import (
    materialize,
    materialize_with_metrics,
    drop_materialized,
)

# Courses are grouped when their user overlap exceeds this multiple of the expected random overlap.
RESOLUTION = 3.0

# Candidate labels each learner proposes per pass. Their votes also count for others' candidates.
CANDIDATE_LABELS_PER_USER = 4

# Stop when at most this fraction of courses prefer another label, or at the pass limit.
CONVERGENCE_THRESHOLD = 0.01
MAX_PASSES = 20

# Use the pairwise strategy when the mean and maximum number of pairs per enrolment are within
# these limits. Both strategies give the same result.
PAIRWISE_MEAN_DEGREE_LIMIT = 32
PAIRWISE_MAX_DEGREE_LIMIT = 1024


def _build_memberships(interactions: DataFrame) -> DataFrame:
    """Return user-course pairs for multi-course users, with their course count as ``breadth``."""
    user_degrees = (
        interactions.groupBy("user_id")
        .agg(count("*").alias("breadth"))
        .filter("breadth > 1")
    )
    pairs = interactions.select("user_id", "course_id")
    return materialize(salted_join(pairs, user_degrees, ["user_id"]), "memberships")


def _count_user_labels(
    labelled: DataFrame, volumes: DataFrame, join: Callable = salted_join
) -> DataFrame:
    """Count courses per user and ``candidate`` label as ``held``, and add the label ``volume``."""
    label_counts = labelled.groupBy("user_id", "breadth", "label").agg(
        F.sum("has").alias("held")
    )
    label_counts = join(label_counts, volumes, ["label"])
    return materialize(label_counts.withColumnRenamed("label", "candidate"), "holdings")


def _select_candidate_labels(
    labelled: DataFrame, preferred_labels: DataFrame, join: Callable = salted_join
) -> DataFrame:
    """Collect each mover's current label and its users' preferred labels into ``nominees``."""
    user_candidates = preferred_labels.groupBy("user_id").agg(
        collect_list("candidate").alias("offers")
    )
    exploded = join(labelled, user_candidates, ["user_id"]).select(
        "mover", explode(array_append("offers", col("label"))).alias("candidate")
    )
    candidates = exploded.groupBy("mover").agg(
        collect_set("candidate").alias("nominees")
    )
    return materialize(candidates, "nominees")


def _sum_votes() -> Column:
    """Sum a candidate's votes as ``support``, using decimals to be independent of row order."""
    self_count = when(col("candidate") == col("label"), col("has")).otherwise(0)
    votes = col("has") * (col("held") - self_count) / (col("breadth") - 1)
    return F.sum(votes.cast("decimal(30,9)")).cast("double").alias("support")


def _compute_label_support(
    labelled: DataFrame,
    holdings: DataFrame,
    candidates: DataFrame,
    join: Callable = salted_join,
) -> DataFrame:
    """Sum the edge weight from each ``mover`` to each of its candidate labels over all its users.

    ``labelled`` has one row per user and mover, with the user's course count in that mover
    (``has``) and the mover's ``label``. Each of a user's courses has one vote, split among their
    other courses.
    """
    candidate_counts = candidates.select("mover", size("nominees").alias("nominated"))
    with_counts = join(labelled, candidate_counts, ["mover"])
    # Explode the shorter list for each row: the user's label counts or the mover's candidates.
    is_low_degree = col("breadth") <= col("nominated")
    label_columns = ["candidate", "held", "volume"]
    candidate = explode("nominees").alias("candidate")
    user_labels = holdings.groupBy("user_id").agg(
        collect_list(struct(*label_columns)).alias("holdings")
    )
    low_degree = join(with_counts.filter(is_low_degree), user_labels, ["user_id"])
    low_degree = low_degree.select(*labelled.columns, inline("holdings"))
    high_degree = join(with_counts.filter(~is_low_degree), candidates, ["mover"])
    high_degree = high_degree.select(*labelled.columns, candidate)
    # Both sides are shuffled only for this join, so AQE can split its skewed partitions.
    high_degree = high_degree.join(
        holdings.select("user_id", *label_columns), ["user_id", "candidate"]
    )
    return (
        low_degree.unionByName(high_degree)
        .groupBy("mover", "label", "candidate", "volume")
        .agg(_sum_votes())
        .join(
            candidates.select("mover", candidate), ["mover", "candidate"], "left_semi"
        )
    )


def _compute_label_volumes(labels: DataFrame) -> DataFrame:
    return labels.groupBy("label").agg(F.sum("degree").alias("volume"))


def _compute_pairwise_support(
    join_memberships: Callable, labels: DataFrame, order: list[Column]
) -> DataFrame:
    """Compute the result of :func:`_compute_label_support` from votes on all of a user's labels.

    Each user proposes their top labels, ranked by ``order``, as candidates.
    """
    label_struct = struct(*order, "candidate", "held", "volume")
    user_labels = collect_set(label_struct).over(Window.partitionBy("user_id"))
    is_candidate = (col("place") < CANDIDATE_LABELS_PER_USER) | (
        col("candidate") == col("label")
    )
    return (
        join_memberships(salted_join(labels, _compute_label_volumes(labels), ["label"]))
        .repartition("user_id")
        .groupBy(
            "user_id", "breadth", "mover", col("label").alias("candidate"), "volume"
        )
        .agg(count("*").alias("has"))
        .withColumn(
            "held", F.sum("has").over(Window.partitionBy("user_id", "candidate"))
        )
        .withColumns({"holdings": user_labels, "label": col("candidate")})
        .select("*", posexplode(sort_array("holdings")).alias("place", "holding"))
        .select("breadth", "mover", "label", "has", "place", "holding.*")
        .groupBy("mover", "label", "candidate", "volume")
        .agg(_sum_votes(), bool_or(is_candidate).alias("is_nominee"))
        .filter("is_nominee")
        .drop("is_nominee")
    )


def _compute_general_support(
    join_memberships: Callable, labels: DataFrame, order: list[Column]
) -> tuple[DataFrame, list[DataFrame]]:
    """Return label support for users of any degree, and the intermediate tables it depends on."""
    labelled = (
        join_memberships(labels)
        .groupBy("user_id", "breadth", "mover", "label")
        .agg(count("*").alias("has"))
    )
    labelled = materialize(labelled, "labelled")
    join = make_salted_join(labelled)
    label_counts = _count_user_labels(labelled, _compute_label_volumes(labels), join)
    preferred_labels = top_per_group(
        label_counts, ["user_id"], order, CANDIDATE_LABELS_PER_USER
    )
    candidates = _select_candidate_labels(labelled, preferred_labels, join)
    return _compute_label_support(labelled, label_counts, candidates, join), [
        labelled,
        label_counts,
        candidates,
    ]


def _move(
    join_memberships: Callable,
    labels: DataFrame,
    mover_column: str,
    null_model_scale: float,
    iteration: int,
    use_pairwise: bool,
) -> tuple[DataFrame, float]:
    """Run one pass that relabels courses, or whole communities if ``mover_column`` is ``label``.

    Labels get hashed priorities and moves only go to a lower one, so two movers cannot swap labels
    indefinitely. ``join_memberships`` joins a table of courses to their memberships. Returns the
    new labels and the fraction of courses that preferred another label.
    """
    labels = labels.withColumn("mover", col(mover_column))
    sizes = labels.groupBy("mover").agg(F.sum("degree").alias("size"))
    expected_minus_observed = null_model_scale * col("breadth") * col("volume") - col(
        "held"
    )
    order = [expected_minus_observed, xxhash64(lit(iteration), "user_id", "candidate")]
    if use_pairwise:
        support = _compute_pairwise_support(join_memberships, labels, order)
        intermediate_tables = []
    else:
        support, intermediate_tables = _compute_general_support(
            join_memberships, labels, order
        )

    is_current_label = col("candidate") == col("label")
    expected_support = (
        null_model_scale
        * col("size")
        * (col("volume") - is_current_label.cast("int") * col("size"))
    )
    gain = col("support") - expected_support
    if mover_column == "label":
        # Normalise by size so that large communities do not absorb all the others.
        gain = zero_if_null(try_divide(gain, sqrt(expected_support)))
    best_labels = (
        support.join(sizes, "mover")
        .groupBy("mover")
        .agg(
            max_by("candidate", struct(gain, is_current_label, "candidate")).alias(
                "choice"
            )
        )
    )

    def hash_priority(column: str) -> Column:
        return xxhash64(lit(iteration), column)

    new_label = when(
        hash_priority("choice") < hash_priority("label"), col("choice")
    ).otherwise(col("label"))
    updated_labels = salted_join(labels, best_labels, ["mover"]).select(
        "course_id",
        "degree",
        new_label.alias("label"),
        expr("int(choice != label) AS unsettled"),
    )
    updated_labels, metrics = materialize_with_metrics(
        updated_labels, "labels", unsettled=mean("unsettled")
    )
    drop_materialized(*intermediate_tables)
    return updated_labels, metrics["unsettled"] or 0


def _propagate_learner_labels(memberships: DataFrame, resolution: float) -> DataFrame:
    """Assign a ``label`` to each course in ``memberships`` by label propagation."""
    membership_count, pair_count, max_degree = memberships.agg(
        count("*"), F.sum("breadth"), F.max("breadth")
    ).first()
    use_pairwise = not membership_count or (
        pair_count <= PAIRWISE_MEAN_DEGREE_LIMIT * membership_count
        and max_degree <= PAIRWISE_MAX_DEGREE_LIMIT
    )
    null_model_scale = resolution / max(membership_count, 1)
    degrees = memberships.groupBy("course_id").agg(count("*").alias("degree"))
    labels = materialize(degrees.withColumn("label", col("course_id")), "labels")
    stable_passes = 0
    join_memberships = partial(
        make_salted_join(memberships), memberships, keys=["course_id"]
    )
    for iteration in range(MAX_PASSES):
        previous_labels = labels
        mover_column = "course_id" if iteration % 2 else "label"
        labels, unconverged_fraction = _move(
            join_memberships,
            labels,
            mover_column,
            null_model_scale,
            iteration,
            use_pairwise,
        )
        drop_materialized(previous_labels)
        stable_passes = (
            stable_passes + 1 if unconverged_fraction <= CONVERGENCE_THRESHOLD else 0
        )
        if stable_passes == 2:
            break
    return labels.select("course_id", "label")


def _assign_by_learners(memberships: DataFrame, labels: DataFrame) -> DataFrame:
    """Return courses that share a learner with their community, with internal and total votes."""
    labelled = materialize(salted_join(memberships, labels, ["course_id"]), "labelled")
    label_counts = labelled.groupBy("user_id", "label").agg(count("*").alias("held"))
    internal_votes = F.sum((col("held") - 1) / (col("breadth") - 1))
    by_course = salted_join(labelled, label_counts, ["user_id", "label"]).groupBy(
        "course_id", "label"
    )
    assignments = by_course.agg(
        internal_votes.alias("inside"), count("*").alias("votes")
    ).filter("inside > 0")
    return materialize(assignments, "tied_courses")


def _assign_by_visitors(
    visits: DataFrame, learner_assignments: DataFrame, resolution: float
) -> DataFrame:
    """Assign remaining courses to the community with the best positive visitor gain, if any."""
    labelled = salted_join(
        visits, learner_assignments.select("course_id", "label"), ["course_id"], "left"
    )
    labelled = labelled.withColumnRenamed("course_id", "mover").withColumn(
        "has", lit(1)
    )
    labelled, metrics = materialize_with_metrics(
        labelled, "labelled", volume=count("label")
    )
    null_model_scale = resolution / max(metrics["volume"], 1)
    degrees = labelled.groupBy("mover", "label").agg(count("*").alias("degree"))
    gain = col("support") - null_model_scale * col("degree") * col("volume")
    join = make_salted_join(labelled)
    unassigned = labelled.filter(isnull("label"))
    label_counts = _count_user_labels(labelled, _compute_label_volumes(degrees), join)
    # A positive gain needs above-expected support from some visitor, so this pruning is lossless.
    is_preferred = col("held") / (col("breadth") - 1) >= null_model_scale * col(
        "volume"
    )
    candidates = _select_candidate_labels(
        unassigned, label_counts.filter(is_preferred), join
    )
    return (
        _compute_label_support(unassigned, label_counts, candidates, join)
        .join(degrees.drop("label"), "mover")
        .filter(gain > 0)
        .groupBy(col("mover").alias("course_id"))
        .agg(max_by("candidate", struct(gain, "candidate")).alias("label"))
    )


def _detect_communities(
    events: DataFrame, courses: DataFrame, resolution: float
) -> DataFrame:
    interactions = materialize(get_course_interactions(events, courses), "touches")
    enrolments = _build_memberships(interactions.filter(isnotnull("enrolled_at")))
    learner_assignments = _assign_by_learners(
        enrolments, _propagate_learner_labels(enrolments, resolution)
    )
    visitor_assignments = _assign_by_visitors(
        _build_memberships(interactions), learner_assignments, resolution
    )
    assignments = learner_assignments.withColumn(
        "placed_by", lit("learners")
    ).unionByName(
        visitor_assignments.withColumn("placed_by", lit("visitors")),
        allowMissingColumns=True,
    )

    learner_counts = interactions.groupBy("course_id").agg(
        count("enrolled_at").alias("learners")
    )
    members = courses.join(learner_counts, "course_id", "left").join(
        assignments, "course_id", "left"
    )
    members = materialize(members.fillna(0, "learners"), "members")
    precedence = struct("placed_by", -col("learners"), "course_id")
    communities = members.groupBy("label").agg(
        min_by("course_id", precedence).alias("name"),
        count("*").alias("size"),
        F.round(F.sum("inside") / F.sum("votes"), 6).alias("cohesion"),
    )
    return salted_join(members, communities, ["label"], "left").select(
        "course_id",
        coalesce("name", "course_id").alias("community_id"),
        coalesce("size", lit(1)).alias("community_size"),
        zero_if_null("cohesion").alias("cohesion"),
        "placed_by",
        "category",
        "learners",
    )


def course_communities(
    events: DataFrame, courses: DataFrame, resolution: float = RESOLUTION
) -> DataFrame:
    """Assign every catalogued course to a community. A higher ``resolution`` gives smaller ones.

    Communities are built from enrolments and identified by their course with the most learners.
    ``cohesion`` is the fraction of learner votes internal to the community. ``placed_by`` is
    ``learners`` for a course that shares a learner with another member, ``visitors`` for one
    assigned by page views only, and null for a singleton community.
    """
    with shuffled_joins(events.sparkSession):
        return materialize(
            _detect_communities(events, courses, resolution), "communities"
        )
