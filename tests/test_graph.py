"""Test the graph algorithms against reference implementations in Python."""

import random
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import groupby, pairwise, permutations, takewhile

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit, pmod, xxhash64

from daybook.graph import co_enrolment, communities, flow, navigation
from daybook.graph.contraction import connected_components
from daybook.plans import get_equivalent_sql, graphs
from daybook.session import setting, create_small_df
from daybook.sources.inputs import read_courses, read_events
from tests.support import (
    at,
    to_multiset,
    course,
    make_event,
    frame,
    rows,
    run_sql,
    write_inputs,
)


def query_sessions(data_dir: str, statement: str) -> list[list[tuple]]:
    """Run a query and group its sorted rows by the first two columns (session and user)."""
    sorted_rows = rows(run_sql(data_dir, f"{statement} ORDER BY ALL NULLS FIRST"))
    return [list(group) for _, group in groupby(sorted_rows, key=lambda row: row[:2])]


def compute_expected_pagerank(data_dir: str) -> dict:
    ids = [
        course_id
        for (course_id,) in rows(run_sql(data_dir, "SELECT course_id FROM courses"))
    ]
    course_index = {course_id: n for n, course_id in enumerate(ids)}
    transition_counts = np.zeros((len(ids), len(ids)))
    for session in query_sessions(
        data_dir,
        """SELECT session_id, user_id, event_time, event_id, course_id
           FROM event_log SEMI JOIN courses USING (course_id) WHERE event_type = 'page_view'""",
    ):
        for src, dst in pairwise(course_index[row[-1]] for row in session):
            transition_counts[src, dst] += src != dst
    out_degrees = transition_counts.sum(axis=1, keepdims=True)
    transition_matrix = np.where(
        out_degrees,
        0.85 * transition_counts / out_degrees.clip(min=1) + 0.15 / len(ids),
        1 / len(ids),
    )
    scores = np.full(len(ids), 1 / len(ids))
    for _ in range(300):
        scores = scores @ transition_matrix
    return dict(zip(ids, scores))


def compute_expected_reach_probabilities(data_dir: str) -> dict:
    view_counts = Counter()
    transition_counts = Counter()
    purchase_counts = Counter()
    for session in query_sessions(
        data_dir,
        """SELECT DISTINCT session_id, user_id, event_time, event_type, event_id, course_id
           FROM event_log WHERE event_type IN ('page_view', 'purchase')""",
    ):
        for row, next_row in pairwise([*session, None]):
            if row[3] == "purchase":
                break
            view_counts[row[5]] += 1
            if next_row and next_row[3] == "purchase":
                purchase_counts[row[5]] += 1
            elif next_row:
                transition_counts[row[5], next_row[5]] += 1
    page_index = {page: n for n, page in enumerate(view_counts)}
    coefficients = np.diag([float(count) for count in view_counts.values()])
    for (page, next_page), count in transition_counts.items():
        coefficients[page_index[page], page_index[next_page]] -= count
    probabilities = np.linalg.solve(
        coefficients, [purchase_counts[page] for page in view_counts]
    )
    return {
        page: (view_counts[page], probabilities[page_index[page]])
        for page in view_counts
    }


def assert_reach_matches_reference(spark, data_dir: str) -> None:
    actual = rows(graphs.purchase_reach_probability(spark, data_dir))
    expected = compute_expected_reach_probabilities(data_dir)
    assert {page: (views, probability) for page, views, probability in actual} == {
        page: (views, pytest.approx(probability, rel=1e-4, abs=1e-15))
        for page, (views, probability) in expected.items()
    }


def make_session_events(session: str, pages: list[str], buys: bool) -> list[tuple]:
    """Build a session's page views in order, followed by a purchase if ``buys`` is true."""
    steps = [("page_view", page) for page in pages] + [("purchase", None)] * buys
    return [
        make_event(
            n,
            event_type,
            at("2025-01-06") + timedelta(seconds=n),
            session=session,
            course=page,
        )
        for n, (event_type, page) in enumerate(steps)
    ]


@pytest.mark.parametrize("folder", ["awkward_dir", "large_sample_dir"])
def test_navigation_rank(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    scores = dict(rows(graphs.course_navigation_rank(spark, data_dir)))
    assert scores == pytest.approx(compute_expected_pagerank(data_dir), rel=1e-6)


@pytest.mark.parametrize("folder", ["awkward_dir", "large_sample_dir"])
def test_reach_probability(spark, request, folder):
    assert_reach_matches_reference(spark, request.getfixturevalue(folder))


def test_pagerank_and_reach_when_hot_sessions_are_split(
    spark, awkward_dir, tiny_slices
):
    scores = dict(rows(graphs.course_navigation_rank(spark, awkward_dir)))
    assert scores == pytest.approx(compute_expected_pagerank(awkward_dir), rel=1e-6)
    assert_reach_matches_reference(spark, awkward_dir)


@pytest.fixture
def many_partitions(spark, no_broadcasts):
    """Disable AQE so that even a small graph spans multiple shuffle partitions."""
    with setting(spark, "spark.sql.adaptive.enabled", False):
        with setting(spark, "spark.sql.shuffle.partitions", 3):
            yield


def test_pagerank_and_reach_across_multiple_partitions(
    spark, sample_dir, many_partitions
):
    scores = dict(rows(graphs.course_navigation_rank(spark, sample_dir)))
    assert scores == pytest.approx(compute_expected_pagerank(sample_dir), rel=1e-6)
    assert_reach_matches_reference(spark, sample_dir)


def test_reach_probability_with_long_chains_cycles_and_dead_ends(
    spark, many_partitions
):
    random_walk = random.Random(0).choices([f"room{n}" for n in range(20)], k=10_000)
    log = [
        *make_session_events("chain", [f"link{n}" for n in range(1500)], buys=True),
        *make_session_events("loop", ["ping", "pong"] * 20_000, buys=True),
        *make_session_events("maze", random_walk, buys=True),
        *make_session_events("reloads", ["again"] * 500, buys=True),
        *make_session_events("lost", ["here", "there"] * 50, buys=False),
    ]
    actual = rows(navigation.purchase_reach_probability(frame(spark, "event_log", log)))
    probabilities = {page: probability for page, _, probability in actual}
    assert (probabilities.pop("here"), probabilities.pop("there")) == (0, 0)
    assert probabilities == pytest.approx(dict.fromkeys(probabilities, 1), rel=1e-5)


def test_node_elimination_preserves_reach_probabilities(
    spark, awkward_dir, monkeypatch
):
    monkeypatch.setattr(flow, "PATIENCE", 0)
    assert_reach_matches_reference(spark, awkward_dir)


def test_connected_components_with_chains_and_hubs_across_partitions(spark):
    edges = [(f"chain{n:04}", f"chain{n + 1:04}") for n in range(300)]
    edges += [("hub", f"hub{n}") for n in range(300)] + [
        ("pair1", "pair2"),
        ("pair2", "pair1"),
    ]
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", False):
        labelled_nodes = rows(
            connected_components(create_small_df(spark, "a string, b string", edges))
        )
    prefixes_by_component = defaultdict(set)
    for node, component in labelled_nodes:
        prefixes_by_component[component].add(node.rstrip("0123456789"))
    assert len(labelled_nodes) == 301 + 301 + 2
    assert sorted(map(tuple, prefixes_by_component.values())) == [
        ("chain",),
        ("hub",),
        ("pair",),
    ]


@pytest.mark.parametrize("wide_from", [2, 9, 30])
def test_co_enrolment_counts_high_degree_users_without_pair_expansion(
    spark, tmp_path, wide_from
):
    rng = random.Random(wide_from)
    ids = [f"c{n:03}" for n in range(200)]
    user_degrees = [200, 190, 120, 40, 35, 12, 10] + [
        rng.randint(1, 5) for _ in range(120)
    ]
    log = [
        make_event(0, "enroll", "2025-01-06", f"u{user}", course=course_id)
        for user, degree in enumerate(user_degrees)
        for course_id in rng.sample(ids, degree)
    ]
    data_dir = write_inputs(
        tmp_path, event_log=log, courses=[course(course_id) for course_id in ids]
    )
    actual = co_enrolment.co_enrolled_courses(
        read_events(spark, data_dir), read_courses(spark, data_dir), wide_from=wide_from
    )
    assert to_multiset(actual) == to_multiset(
        run_sql(data_dir, get_equivalent_sql()["co_enrolled_courses"])
    )


def test_recovers_planted_communities_despite_crawler(spark):
    rng = random.Random(0)
    topics = [[f"t{topic:02}-{n}" for n in range(8)] for topic in range(12)]
    ids = [course_id for topic in topics for course_id in topic]
    baskets = [
        rng.sample(rng.choice(topics), 3) + rng.sample(ids, n % 8 == 0)
        for n in range(900)
    ]
    log = [
        make_event(
            0,
            "enroll",
            at("2025-01-06") + timedelta(minutes=n),
            f"u{user}",
            course=course_id,
        )
        for user, course_ids in enumerate([*baskets, rng.sample(ids, len(ids))])
        for n, course_id in enumerate(course_ids)
    ]
    actual = communities.course_communities(
        frame(spark, "event_log", log),
        frame(spark, "courses", map(course, [*ids, "unsold"])),
    )
    members = defaultdict(list)
    for row in actual.orderBy("course_id").collect():
        members[row.community_id].append(row.course_id)
        assert row.community_size == (8 if row.learners else 1)
        assert row.cohesion > 0.8 if row.learners else row.cohesion == 0
    assert sorted(members.values()) == [*topics, ["unsold"]]
    assert all(
        community_id in course_ids for community_id, course_ids in members.items()
    )


def test_communities_ignore_enrolment_order_and_flag_view_only_courses(spark):
    topics = [[f"t{topic}-{n}" for n in range(5)] for topic in range(8)]
    courses = frame(
        spark, "courses", map(course, [*sum(topics, []), "browsed", "unseen"])
    )

    def detect_communities(seed: int) -> list[tuple]:
        log = [
            make_event(
                0,
                "enroll",
                at("2025-01-06") + timedelta(minutes=n),
                f"u{user}",
                course=course_id,
            )
            for user in range(24)
            for n, course_id in enumerate(
                random.Random(seed + user).sample(topics[user % 8], 5)
            )
        ]
        log += [make_event(0, "page_view", "2025-01-07", "u0", course="browsed")]
        result = communities.course_communities(frame(spark, "event_log", log), courses)
        return sorted(rows(result.select("course_id", "community_id", "placed_by")))

    assigned_by_learners = [
        (course_id, topic[0], "learners") for topic in topics for course_id in topic
    ]
    expected = [
        ("browsed", "t0-0", "visitors"),
        *assigned_by_learners,
        ("unseen", "unseen", None),
    ]
    assert detect_communities(1) == detect_communities(100) == expected


def capture_executed_plans(spark, action) -> list[str]:
    """Run ``action`` and return the final physical plan of every query it triggers."""

    def iter_executions_newest_first():
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        executions = spark._jsparkSession.sharedState().statusStore().executionsList()
        return (executions.apply(n) for n in reversed(range(executions.size())))

    last_execution_id = next(
        (execution.executionId() for execution in iter_executions_newest_first()), -1
    )
    action()
    new_executions = takewhile(
        lambda execution: execution.executionId() > last_execution_id,
        iter_executions_newest_first(),
    )
    return [execution.physicalPlanDescription() for execution in new_executions]


def test_communities_do_not_broadcast_user_or_course_tables(spark):
    log = [
        make_event(0, "enroll", "2025-01-06", f"u{n // 2}", course=f"c{n}")
        for n in range(4)
    ]
    log.append(make_event(0, "page_view", "2025-01-07", "u0", course="c4"))
    events = frame(spark, "event_log", log)
    courses = frame(spark, "courses", [course(f"c{n}") for n in range(5)])
    original_threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    plans = capture_executed_plans(
        spark, lambda: rows(communities.course_communities(events, courses))
    )
    assert plans and not any("BroadcastExchange" in plan for plan in plans)
    assert spark.conf.get("spark.sql.autoBroadcastJoinThreshold") == original_threshold


def test_pairwise_support_matches_general_support(spark, tiny_slices):
    rng = random.Random(0)
    baskets = [
        rng.sample(range(30), size) for size in [30, 17, 12, 9, 9, 5, 3, 3, 2, 2]
    ]
    input_rows = [
        (user, course_id, len(course_ids))
        for user, course_ids in enumerate(baskets)
        for course_id in course_ids
    ]
    memberships = create_small_df(
        spark, "user_id int, course_id int, breadth bigint", input_rows
    )
    degrees = Counter(course_id for _, course_id, _ in input_rows)
    labels = create_small_df(
        spark,
        "course_id int, degree bigint, mover int, label int",
        [
            (course_id, degree, course_id % 24, course_id % 12)
            for course_id, degree in degrees.items()
        ],
    )
    sort_keys = [col("volume") / 10 - col("held"), xxhash64("user_id", "candidate")]

    def with_users(courses):
        return memberships.join(courses, "course_id")

    columns = ["mover", "label", "candidate", "volume", "support"]
    pairwise_support = to_multiset(
        communities._compute_pairwise_support(with_users, labels, sort_keys).select(
            columns
        )
    )
    general_support, _ = communities._compute_general_support(
        with_users, labels, sort_keys
    )
    assert pairwise_support == to_multiset(general_support.select(columns))
    assert 24 * communities.CANDIDATE_LABELS_PER_USER < len(pairwise_support) < 24 * 12


@pytest.mark.parametrize(
    ("breadths", "paired"),
    [([3] * 50, True), ([50] * 3, False), ([1100] + [2] * 30_000, False)],
)
def test_high_degree_learners_disable_pairwise_support(
    spark, monkeypatch, breadths, paired
):
    input_rows = [
        (user, course_id, degree)
        for user, degree in enumerate(breadths)
        for course_id in range(degree)
    ]
    pairwise_flags = set()

    def fake_move(with_users, labels, mover, chance, step, is_paired):
        pairwise_flags.add(is_paired)
        return labels, 0

    monkeypatch.setattr(communities, "_move", fake_move)
    memberships = create_small_df(
        spark, "user_id int, course_id int, breadth bigint", input_rows
    )
    communities._propagate_learner_labels(memberships, communities.RESOLUTION)
    assert pairwise_flags == {paired}


def test_visitors_contribute_support_to_all_their_communities(spark):
    course_labels, visits = {"common": "shared"}, []
    for user in "abcdef":
        user_course_labels = {f"{user}{n}": f"{user}-group{n // 2}" for n in range(8)}
        visits += [
            (user, course_id, 10)
            for course_id in [*user_course_labels, "common", "browsed"]
        ]
        course_labels |= user_course_labels
    assignments = communities._assign_by_visitors(
        create_small_df(
            spark, "user_id string, course_id string, breadth bigint", visits
        ),
        create_small_df(
            spark, "course_id string, label string", list(course_labels.items())
        ),
        resolution=0.5,
    )
    assert rows(assignments) == [("browsed", "shared")]


def test_candidate_support_includes_low_and_high_degree_users_who_did_not_propose_it(
    spark,
):
    baskets = {"narrow": "ab", "middling": "abc", "wide": "abcde"}
    input_rows = [
        (user, len(course_ids), course_id, course_id, 1)
        for user, course_ids in baskets.items()
        for course_id in course_ids
    ]
    schema = "user_id string, breadth bigint, mover string, label string, has bigint"
    labelled = create_small_df(spark, schema, input_rows)
    volumes = labelled.groupBy("label").agg(F.count("*").alias("volume"))
    user_label_counts = communities._count_user_labels(labelled, volumes)
    candidates = communities._select_candidate_labels(
        labelled, user_label_counts.filter("user_id = 'middling'")
    )
    support = communities._compute_label_support(
        labelled, user_label_counts, candidates
    ).filter("mover = 'a'")
    assert dict(rows(support.select("candidate", "support"))) == {
        "a": 0,
        "b": 1.75,
        "c": 0.75,
    }


def test_communities_have_higher_holdout_modularity_than_categories(
    spark, large_sample_dir
):
    events = read_events(spark, large_sample_dir)
    courses = read_courses(spark, large_sample_dir)
    is_held_out = pmod(xxhash64("user_id"), lit(5)) == 0
    assignments = communities.course_communities(events.filter(~is_held_out), courses)
    community_by_course = dict(rows(assignments.select("course_id", "community_id")))
    category_by_course = dict(rows(assignments.select("course_id", "category")))
    baskets = (
        events.filter(is_held_out & (events.event_type == "enroll"))
        .join(courses, "course_id")
        .groupBy("user_id")
        .agg(collect_set("course_id"))
    )
    pairs = [pair for _, basket in rows(baskets) for pair in permutations(basket, 2)]

    def compute_modularity(labels: dict) -> float:
        intra_group_fraction = sum(
            labels[src] == labels[dst] for src, dst in pairs
        ) / len(pairs)
        volumes = Counter(labels[src] for src, _ in pairs)
        return intra_group_fraction - sum(
            (volume / len(pairs)) ** 2 for volume in volumes.values()
        )

    assert len(set(community_by_course.values())) > 3 * len(
        set(category_by_course.values())
    )
    assert compute_modularity(community_by_course) > 1.3 * compute_modularity(
        category_by_course
    )
