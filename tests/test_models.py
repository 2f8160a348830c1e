"""Tests that evaluate models on holdout weeks and check for data leakage."""

import random
from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array_repeat, col, explode, timestamp_seconds, when

from daybook.functions.calendar import timestamp_literal
from daybook.models import conversion, forecast, recommendations, returning
from daybook.operators.periods import before
from daybook.plans import models
from daybook.sources.inputs import read_courses, read_events
from tests.support import at, make_event, frame, rows, run_sql

CUTOFF_SQL = "(SELECT max(event_time) - INTERVAL 168 HOUR FROM event_log)"

SPLIT_TIME = at("2025-01-05 12:00")


def compute_roc_auc(y_true: pd.Series, y_score: pd.Series) -> float:
    positives = y_true.sum()
    negatives = (~y_true).sum()
    return (y_score.rank()[y_true].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def to_pandas(df) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def scores(df, *keys: str) -> dict:
    return {row[:-1]: row[-1] for row in rows(df.select(*keys, df.columns[-1]))}


@pytest.fixture
def sample(spark, sample_dir):
    return read_events(spark, sample_dir), read_courses(spark, sample_dir)


@pytest.mark.parametrize(
    ("name", "label"), [("enroll_propensity", "enrolled"), ("refund_risk", "refunded")]
)
def test_conversion_scores_meet_auc_threshold_and_are_calibrated(
    spark, large_sample_dir, name, label
):
    predictions = to_pandas(getattr(models, name)(spark, large_sample_dir))
    assert compute_roc_auc(predictions[label], predictions.score) > 0.63
    assert predictions.score.mean() == pytest.approx(
        predictions[label].mean(), rel=0.15
    )


@pytest.mark.parametrize(
    "model", [conversion.enroll_propensity, conversion.refund_risk]
)
def test_conversion_scores_do_not_leak_future_outcomes(sample, model):
    events_df, courses_df = sample
    censor_time = timestamp_literal(SPLIT_TIME + timedelta(days=2))
    is_outcome = col("event_type").isin("enroll", "refund")
    censored_df = events_df.where(~is_outcome | (col("event_time") < censor_time))

    def get_early_scores(df) -> dict:
        predictions = model(df, courses_df, cutoff=SPLIT_TIME)
        return scores(
            predictions.where(predictions[2] <= censor_time), *predictions.columns[:3]
        )

    expected = get_early_scores(events_df)
    assert expected and get_early_scores(censored_df) == pytest.approx(expected)


def test_return_scores_beat_recency_baseline_and_are_calibrated(
    spark, large_sample_dir
):
    predictions = to_pandas(models.return_prediction(spark, large_sample_dir))
    last_seen = run_sql(
        large_sample_dir,
        "SELECT user_id, epoch_us(max(event_time)) FROM event_log "
        f"WHERE event_time < {CUTOFF_SQL} GROUP BY 1",
    )
    recency = predictions.user_id.map(dict(rows(last_seen)))
    baseline_auc = compute_roc_auc(predictions.returned, recency)
    assert compute_roc_auc(predictions.returned, predictions.score) > baseline_auc
    assert predictions.score.mean() == pytest.approx(
        predictions.returned.mean(), rel=0.1
    )


def test_return_scores_do_not_leak_holdout_week(sample):
    events_df, _ = sample
    without_holdout_df = returning.predict_returning_users(
        before(events_df, SPLIT_TIME), SPLIT_TIME
    )
    with_holdout_df = returning.predict_returning_users(events_df, SPLIT_TIME)
    assert scores(without_holdout_df, "user_id") == pytest.approx(
        scores(with_holdout_df, "user_id")
    )


@pytest.mark.parametrize("folder", ["awkward_dir", "large_sample_dir"])
def test_recommendations_are_valid_complete_and_meet_popularity_baseline(
    spark, request, folder
):
    data_dir = request.getfixturevalue(folder)
    course_ids = sorted(
        course_id
        for (course_id,) in rows(run_sql(data_dir, "SELECT course_id FROM courses"))
    )
    interactions = run_sql(
        data_dir,
        f"""SELECT DISTINCT user_id, course_id, event_type = 'enroll', event_time < {CUTOFF_SQL}
            FROM event_log SEMI JOIN courses USING (course_id)
            WHERE event_type IN ('page_view', 'enroll')""",
    )
    past_enrollments = {
        user_id: set() for user_id, _, _, is_history in rows(interactions) if is_history
    }
    holdout_enrollments = defaultdict(set)
    for user_id, course_id, is_enrollment, is_history in rows(interactions):
        if is_enrollment:
            (past_enrollments if is_history else holdout_enrollments)[user_id].add(
                course_id
            )
    enrollment_counts = Counter(
        course_id
        for enrolled_ids in past_enrollments.values()
        for course_id in enrolled_ids
    )
    by_popularity = sorted(
        course_ids, key=lambda course_id: -enrollment_counts[course_id]
    )

    recs_by_user = defaultdict(list)
    for user_id, *rec in sorted(rows(models.course_recommendations(spark, data_dir))):
        recs_by_user[user_id].append(rec)
    assert recs_by_user.keys() <= past_enrollments.keys()
    hits = baseline_hits = 0
    for user_id, enrolled_ids in past_enrollments.items():
        ranks, rec_ids, rec_scores = (
            zip(*recs_by_user[user_id]) if recs_by_user[user_id] else ((), (), ())
        )
        assert ranks == tuple(
            range(1, min(10, len(course_ids) - len(enrolled_ids)) + 1)
        )
        assert len(set(rec_ids) - enrolled_ids) == len(rec_ids)
        assert list(rec_scores) == sorted(rec_scores, reverse=True)
        baseline_ids = [
            course_id
            for course_id in by_popularity[: 10 + len(enrolled_ids)]
            if course_id not in enrolled_ids
        ][:10]
        hits += not holdout_enrollments[user_id].isdisjoint(rec_ids)
        baseline_hits += not holdout_enrollments[user_id].isdisjoint(baseline_ids)
    assert hits >= baseline_hits * (1.3 if len(course_ids) > 10 else 1)


def test_top_k_recommendations_match_head_of_full_ranking(sample):
    events_df, courses_df = sample
    top_k_df = recommendations.recommend_courses(
        before(events_df, SPLIT_TIME), courses_df, 3, SPLIT_TIME
    )
    full_ranking_df = recommendations.recommend_courses(
        events_df, courses_df, courses_df.count(), SPLIT_TIME
    )
    keys = ("user_id", "rank", "course_id")
    assert scores(top_k_df, *keys) == pytest.approx(
        scores(full_ranking_df.where("rank <= 3"), *keys)
    )


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
def test_forecast_beats_seasonal_naive_baseline(spark, sample_root, scale):
    data_dir = str(sample_root / scale)
    count_sql = "SELECT time_bucket(INTERVAL 1 HOUR, event_time), count(*) FROM event_log GROUP BY 1"
    hourly_counts = Counter(dict(rows(run_sql(data_dir, count_sql))))
    forecast_rows = rows(models.traffic_forecast(spark, data_dir))
    abs_error = sum(abs(actual - predicted) for _, actual, predicted in forecast_rows)
    assert abs_error < sum(
        abs(actual - hourly_counts[hour - timedelta(days=7)])
        for hour, actual, _ in forecast_rows
    )


def test_forecast_ignores_holdout_week_and_is_robust_to_spikes(sample):
    events_df, _ = sample

    def forecast_with_spike(spike_time: str) -> dict:
        spike_df = events_df.withColumn("event_time", timestamp_literal(at(spike_time)))
        return scores(
            forecast.forecast_traffic(events_df.union(spike_df)), "hour_start"
        )

    baseline = scores(forecast.forecast_traffic(events_df), "hour_start")
    assert forecast_with_spike("2025-01-15 20:00") == pytest.approx(baseline)
    assert forecast_with_spike("2025-01-08 20:00") == pytest.approx(baseline, rel=0.05)


def test_forecast_uses_full_history(spark):
    def forecast_total(early_rate: int) -> float:
        hourly_rate = when(col("id") < 6 * 168, early_rate).otherwise(10)
        events_df = spark.range(20 * 168).select(
            explode(array_repeat(timestamp_seconds(col("id") * 3600), hourly_rate))
        )
        forecast_df = forecast.forecast_traffic(events_df.toDF("event_time"))
        return forecast_df.agg(F.sum("forecast")).first()[0]

    assert forecast_total(10) == pytest.approx(1680, rel=0.01)
    assert forecast_total(30) < 0.9 * 1680


def test_return_scores_are_calibrated_to_full_week_with_short_history(spark):
    # Synthetic users with the same daily visit probability: six days of history, then a holdout week.
    rng = random.Random(0)
    event_rows = [
        make_event(
            0, "page_view", at("2025-01-01 12:00") + timedelta(days=day), f"u{user}"
        )
        for user in range(20_000)
        for day in range(13)
        if rng.random() < 0.12
    ]
    predictions = returning.predict_returning_users(
        frame(spark, "event_log", event_rows), at("2025-01-07")
    )
    predictions = to_pandas(predictions)
    assert predictions.score.mean() == pytest.approx(
        predictions.returned.mean(), rel=0.15
    )


def test_forecast_is_zero_without_history(spark):
    events_df = frame(spark, "event_log", [make_event(1, "signup", "2025-01-06")])
    forecast_rows = rows(forecast.forecast_traffic(events_df))
    assert [row[1:] for row in forecast_rows] == [(0, 0.0)] * 168
