"""Tests that compare sketch-based estimates with exact results."""

from bisect import bisect_left, bisect_right
from itertools import combinations

import pytest

from daybook.jobs.summaries import update_visitor_sketches
from daybook.operators import profiles, sketches
from daybook.plans import estimates
from daybook.sources.inputs import read_events, read_input
from tests.support import course, frame, rows, run_sql, uuid


@pytest.fixture(params=["awkward_dir", "large_sample_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_range_visitor_estimates_are_within_tolerance(spark, data_dir):
    exact = run_sql(
        data_dir,
        """SELECT range_id, count(DISTINCT user_id) FROM dashboard_ranges LEFT JOIN event_log
           ON event_type = 'page_view' AND range_start <= range_end
           AND event_time >= time_bucket(INTERVAL 1 HOUR, range_start)
           AND event_time < time_bucket(INTERVAL 1 HOUR, range_end) + INTERVAL 1 HOUR
           GROUP BY ALL""",
    )
    expected = {
        range_id: count and pytest.approx(count, rel=0.05, abs=2)
        for range_id, count in rows(exact)
    }
    assert dict(rows(estimates.approx_range_visitors(spark, data_dir))) == expected


def test_incremental_sketch_updates_handle_new_and_duplicate_events(
    spark, warehouse, awkward_dir
):
    events_df = read_events(spark, awkward_dir)
    update_visitor_sketches(
        warehouse.reports, events_df.filter(events_df.event_id < uuid(250))
    )
    sketches_df = update_visitor_sketches(
        warehouse.reports, events_df.filter(events_df.event_id > uuid(150))
    )
    estimates_df = sketches.estimate_range_visitors(
        sketches_df, read_input(spark, awkward_dir, "dashboard_ranges")
    )
    assert dict(rows(estimates_df)) == dict(
        rows(estimates.approx_range_visitors(spark, awkward_dir))
    )


def test_heavy_hitter_estimates_are_within_tolerance(spark, data_dir):
    estimated = rows(estimates.approx_heavy_keys(spark, data_dir))
    for column in profiles.KEY_COLUMNS:
        count_sql = f"SELECT {column}, count(*) FROM event_log WHERE {column} IS NOT NULL GROUP BY 1"
        exact = dict(rows(run_sql(data_dir, count_sql)))
        total = sum(exact.values())
        heavy_hitters = {
            value: count for name, value, count in estimated if name == column
        }
        assert heavy_hitters.keys() >= {
            value for value, count in exact.items() if count > total / 100
        }
        for value, count in heavy_hitters.items():
            assert exact[value] >= total / 200 >= abs(count - exact[value])


def test_heavy_hitters_are_found_when_cardinality_exceeds_sketch_capacity(spark):
    events_df = spark.range(1_000_000, numPartitions=20).selectExpr(
        "CASE WHEN id % 1000 < 11 THEN 'heavy' WHEN id % 1000 < 15 THEN 'light' "
        "ELSE string(id) END AS user_id"
    )
    [(_, value, count)] = rows(sketches.find_heavy_hitters(events_df, ["user_id"]))
    assert (value, count) == ("heavy", pytest.approx(11_000, abs=1250))


def test_session_quantiles_are_within_rank_error(spark, data_dir):
    exact = run_sql(
        data_dir,
        """SELECT day, list(length ORDER BY length) FROM (
               SELECT (min(event_time) AT TIME ZONE 'Asia/Seoul')::DATE AS day,
                      epoch_us(max(event_time)) - epoch_us(min(event_time)) AS length
               FROM event_log WHERE event_type <> 'refund' GROUP BY session_id, user_id
           ) GROUP BY day""",
    )
    durations = dict(rows(exact))
    estimated = rows(estimates.approx_session_quantiles(spark, data_dir))
    assert {day: count for day, count, *_ in estimated} == {
        d: len(v) for d, v in durations.items()
    }
    for day, count, *quantiles in estimated:
        for probability, value in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            assert value in durations[day]
            assert (
                bisect_right(durations[day], value) >= (probability - 0.005) * count - 1
            )
            assert (
                bisect_left(durations[day], value) <= (probability + 0.005) * count + 1
            )


def test_audience_overlap_estimates_are_within_tolerance(spark, data_dir):
    exact = run_sql(
        data_dir,
        """SELECT category, list(DISTINCT user_id) FROM event_log JOIN courses USING (course_id)
           WHERE event_type = 'page_view' GROUP BY 1""",
    )
    audiences = {category: set(users) for category, users in rows(exact)}
    estimated = rows(estimates.approx_audience_overlap(spark, data_dir))
    assert sorted(row[:2] for row in estimated) == list(
        combinations(sorted(audiences), 2)
    )
    for category_a, category_b, union_estimate, intersection_estimate in estimated:
        union_size = len(audiences[category_a] | audiences[category_b])
        expected = (union_size, len(audiences[category_a] & audiences[category_b]))
        assert (union_estimate, intersection_estimate) == pytest.approx(
            expected, abs=max(2, union_size / 20)
        )


def test_audience_overlap_is_accurate_beyond_sketch_capacity(spark):
    events_df = spark.range(600_000).selectExpr(
        "'page_view' AS event_type",
        "string(id % 500000) AS user_id",
        "if(id < 300000, 'c1', 'c2') AS course_id",
    )
    courses_df = frame(spark, "courses", [course("c1", "art"), course("c2", "music")])
    [(_, _, union_estimate, intersection_estimate)] = rows(
        sketches.estimate_audience_overlap(events_df, courses_df)
    )
    assert (union_estimate, intersection_estimate) == pytest.approx(
        (500_000, 100_000), abs=25_000
    )


def test_column_profile_estimates_are_within_tolerance(spark, sample_dir):
    events_df = read_events(spark, sample_dir)
    exact = sorted(rows(profiles.profile_columns(events_df)))
    expected = [
        (name, null_count, pytest.approx(distinct_count, rel=0.06))
        for name, null_count, distinct_count in exact
    ]
    assert sorted(rows(profiles.estimate_column_profile(events_df))) == expected
