"""Tests for the models, using held-out data and synthetic data with known ground truth."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from chattermill.models.profile_language import impute_profile_language
from chattermill.models.stories import build_story_timeline
from chattermill.models.volume import backtest
from chattermill.plans.predictions import (
    language_volume_forecast,
    profile_language_impute,
    trend_topics,
)
from chattermill.sources.tables import read_table
from tests.builders import epoch_ms_at, make_statuses, make_df
from tests.comparing import collect_sorted_rows


def held_out():
    return F.col("user_id") % 5 == 0


def test_forecast_outperforms_naive_baseline(spark, data_dir):
    forecast_df = language_volume_forecast(spark, data_dir)
    model_mae, naive_mae = forecast_df.selectExpr(
        "avg(abs(actual - predicted))", "avg(abs(actual - naive))"
    ).first()
    assert model_mae < 0.85 * naive_mae


def test_forecast_has_one_row_per_test_window_and_training_language(spark, odd_dir):
    stats_df = read_table(spark, odd_dir, "stats_docs")
    docs_oldest_first = collect_sorted_rows(
        stats_df, "indexed_at", "doc_id", "window_start_ms", "lang", "doc_count"
    )
    counts = Counter({(start, lang): n for _, _, start, lang, n in docs_oldest_first})
    window_starts = sorted({start for start, _ in counts})
    split_index = len(window_starts) - len(window_starts) // 5
    languages = sorted(
        {lang for start, lang in counts if start < window_starts[split_index]}
    )
    forecast_df = language_volume_forecast(spark, odd_dir)
    assert collect_sorted_rows(
        forecast_df.filter("predicted between 0 and 1000").drop("predicted")
    ) == [
        (
            window_starts[step],
            lang,
            counts[window_starts[step], lang],
            counts[window_starts[step - 1], lang],
        )
        for step in range(split_index, len(window_starts))
        for lang in languages
    ]


def test_backtest_does_not_leak_current_or_future_counts(spark):
    def collect_forecasts(surge: int) -> list[tuple]:
        rows = [
            (step * 10_000, "en", 50 + step + step % 7 + (surge if step >= 90 else 0))
            for step in range(100)
        ]
        counts_df = make_df(
            spark, "window_start_ms bigint, lang string, doc_count bigint", rows
        )
        return collect_sorted_rows(backtest(counts_df), "window_start_ms", "predicted")

    baseline = collect_forecasts(0)
    with_surge = collect_forecasts(1000)
    assert baseline[:11] == with_surge[:11] and baseline[11:] != with_surge[11:]


def test_forecast_is_robust_to_a_training_outlier(spark):
    rng = random.Random(6)
    rows = [
        (step * 10_000, "en", 10**9 if step == 100 else rng.randint(80, 120))
        for step in range(500)
    ]
    forecast_df = backtest(
        make_df(spark, "window_start_ms bigint, lang string, doc_count bigint", rows)
    )
    assert all(
        85 <= predicted <= 115
        for (predicted,) in collect_sorted_rows(forecast_df, "predicted")
    )


def collect_labelled_statuses(spark, data_dir: str) -> list[tuple]:
    """Return (status ID, held-out flag, detected language, profile language) for each distinct status."""
    rows = set(
        collect_sorted_rows(
            read_table(spark, data_dir, "statuses"),
            "status_id",
            "user_id",
            "lang",
            "author.lang",
        )
    )
    return [
        (status_id, user_id is not None and user_id % 5 == 0, *languages)
        for status_id, user_id, *languages in rows
    ]


def test_imputation_outperforms_detected_language_baseline(spark, data_dir):
    rows = collect_labelled_statuses(spark, data_dir)
    label_counts = defaultdict(Counter)
    for _, is_held_out, detected, actual in rows:
        if actual is not None and not is_held_out:
            label_counts[detected][actual] += 1
    baseline = {
        detected: counts.most_common(1)[0][0]
        for detected, counts in label_counts.items()
    }
    baseline_correct = sum(
        baseline.get(detected) == actual
        for _, is_held_out, detected, actual in rows
        if is_held_out
    )
    assert (
        profile_language_impute(spark, data_dir).filter("actual = predicted").count()
        > baseline_correct
    )


def test_held_out_and_unlabelled_statuses_are_assigned_a_training_label(spark, odd_dir):
    rows = collect_labelled_statuses(spark, odd_dir)
    predictions = collect_sorted_rows(profile_language_impute(spark, odd_dir))
    expected = [
        (status_id, actual)
        for status_id, is_held_out, _, actual in rows
        if is_held_out or actual is None
    ]
    training_labels = {
        actual
        for _, is_held_out, _, actual in rows
        if not is_held_out and actual is not None
    }
    assert [row[:2] for row in predictions] == sorted(expected)
    assert {predicted for _, _, predicted in predictions} <= training_labels


def test_imputation_learns_predictive_feature_and_ignores_held_out_labels(spark):
    lang_by_time_zone = {"East": "ja", "West": "es"}
    rows = [
        {"user_id": n, "author": {"time_zone": "West" if n % 3 else "East"}}
        for n in range(90)
    ]
    for row in rows:
        row["author"]["lang"] = (
            lang_by_time_zone[row["author"]["time_zone"]]
            if row["user_id"] % 5
            else "secret"
        )
    predictions = collect_sorted_rows(
        impute_profile_language(
            make_statuses(spark, [*rows, {"lang": "unseen"}]), held_out()
        ),
        "status_id",
        "predicted",
    )
    assert predictions == [
        *((n, "es" if n % 3 else "ja") for n in range(0, 90, 5)),
        (90, "es"),
    ]


def test_predictions_are_null_without_training_rows(spark):
    statuses_df = make_statuses(
        spark, [{"user_id": 5, "author": {"lang": "en"}}, {"user_id": 6}]
    )
    assert collect_sorted_rows(impute_profile_language(statuses_df, held_out())) == [
        (0, "en", None),
        (1, None, None),
    ]


def test_timeline_separates_synthetic_stories_and_ignores_single_user_spam(spark):
    rng = random.Random(2)
    window_by_story = {
        "quake tremor rubble rescue": 1,
        "final goal keeper penalty": 1,
        "ballot voter recount": 4,
    }
    noise_words = [f"filler{n}" for n in range(30)]
    rows = [
        (window, rng.sample(noise_words, 3)) for window in range(6) for _ in range(120)
    ]
    for story, window in window_by_story.items():
        rows += [
            (window, rng.sample(story.split(), 2) + rng.sample(noise_words, 2))
            for _ in range(40)
        ]
    posts = [
        {
            "user_id": user_id,
            "timestamp_ms": epoch_ms_at(600 * window),
            "text": " ".join(words),
        }
        for user_id, (window, words) in enumerate(rows)
    ]
    posts += [
        {"user_id": -1, "timestamp_ms": epoch_ms_at(1800), "text": "cheap pills"}
    ] * 400
    posts += [
        {"text": None, "user_id": -2},
        {"text": ""},
        *[{"text": "written by nobody"}] * 40,
    ]
    statuses_df = make_statuses(spark, posts)

    timeline = build_story_timeline(
        statuses_df.union(statuses_df.filter("status_id > 700"))
    ).collect()
    detected_stories = {
        (row.window_start_ms, frozenset(row.keywords)): (row.messages, row.share)
        for row in timeline
    }
    assert detected_stories == {
        (epoch_ms_at(600 * window), frozenset(story.split())): (
            40,
            pytest.approx(0.2 if window == 1 else 0.25),
        )
        for story, window in window_by_story.items()
    }


def test_story_clusters_generalize_to_held_out_users(spark, data_dir):
    def map_terms_to_stories(df) -> dict[str, str]:
        return {
            term: row.story
            for row in build_story_timeline(df).collect()
            for term in row.keywords
        }

    statuses_df = read_table(spark, data_dir, "statuses")
    in_first_half = F.pmod(F.xxhash64("user_id"), F.lit(2)) == 0
    first_clusters = map_terms_to_stories(statuses_df.filter(in_first_half))
    second_clusters = map_terms_to_stories(statuses_df.filter(~in_first_half))
    term_pairs = [
        (term, story)
        for term, story in first_clusters.items()
        if term != story and {term, story} <= second_clusters.keys()
    ]
    assert len(term_pairs) > 30
    assert sum(
        second_clusters[term] == second_clusters[story] for term, story in term_pairs
    ) > 0.7 * len(term_pairs)


def test_story_shares_sum_to_at_most_one_per_window(spark, data_dir):
    shares_df = trend_topics(spark, data_dir).groupBy("window_start_ms").sum("share")
    assert all(0 < share <= 1 for _, share in collect_sorted_rows(shares_df))
