"""Test analytics queries on small synthetic datasets against hand-computed results."""

import json

import pytest

from chattermill.plans import accounts, feed, stats_index, watermarks
from tests.builders import epoch_ms_at, to_datetime, message
from tests.comparing import collect_sorted_rows
from tests.odd_tables import write_tables


@pytest.fixture
def result(spark, tmp_path):
    """Return a function that writes the given rows as input tables and runs a query over them."""
    return lambda query, **tables: query(spark, write_tables(tmp_path, tables))


def make_topic_records(*payloads: str) -> list[tuple]:
    return [
        (i, 0, i, to_datetime(epoch_ms_at(i)), payload)
        for i, payload in enumerate(payloads)
    ]


def make_top_list_records(*top_lists: tuple[int, str]) -> list[tuple]:
    labelled_lists = [
        (to_datetime(epoch_ms_at(second)).strftime("%a %b %d %H:%M:%S UTC %Y"), entries)
        for second, entries in top_lists
    ]
    return [
        (i, to_datetime(epoch_ms_at(i)), f"{label} - ({label},[{entries}])")
        for i, (label, entries) in enumerate(labelled_lists)
    ]


def test_late_word_is_dropped_only_from_closed_windows(result):
    # The watermark is at 25 s, so two of the late word's six windows are closed: those ending at 10 s and 20 s.
    records = make_topic_records(
        message(epoch_ms_at(85), "first"), message(epoch_ms_at(5), "late late")
    )
    dropped_df = result(watermarks.top_words_lost_to_lateness, topic_records=records)
    assert collect_sorted_rows(dropped_df, "label_ms", "word", "n") == [
        (epoch_ms_at(0), "late", 2),
        (epoch_ms_at(10), "late", 2),
    ]


def test_decrease_in_withheld_total_is_treated_as_counter_reset(result):
    lines = [
        (0, message(0)),
        (1, '{"limit":{"track":2}}'),
        (2, '{"limit":{"track":3}}'),
    ]
    lines += [(60, '{"limit":{"track":1}}'), (61, message(0)), (120, "")]
    coverage_df = result(
        feed.feed_coverage_by_minute,
        feed_lines=[(s, to_datetime(epoch_ms_at(s)), line) for s, line in lines],
    )
    assert collect_sorted_rows(coverage_df) == [
        (epoch_ms_at(0), 1, 3, 0.25),
        (epoch_ms_at(60), 1, 1, 0.5),
        (epoch_ms_at(120), 0, 0, None),
    ]


def test_five_minute_gap_ends_flooding_session(result):
    seconds = [0, 1, 2, 301, 600, 600, 900, 901]
    statuses = [
        {
            "status_id": s,
            "user_id": 1,
            "timestamp_ms": epoch_ms_at(s),
            "text": "ab"[s % 2],
        }
        for s in seconds
    ]
    assert collect_sorted_rows(
        result(accounts.flooding_authors, statuses=statuses)
    ) == [(1, epoch_ms_at(0), epoch_ms_at(600), 5, 2, 3)]


def test_idle_partition_watermark_lags(result):
    arrivals = [(0, 0), (1, 10), (0, 70), (0, 131)]
    records = [
        (i, partition, i, to_datetime(epoch_ms_at(s)), message(epoch_ms_at(s)))
        for i, (partition, s) in enumerate(arrivals)
    ]
    assert collect_sorted_rows(
        result(watermarks.watermark_partition_lag, topic_records=records)
    ) == [
        (epoch_ms_at(0), 2, epoch_ms_at(-60), epoch_ms_at(-50), 0, 0),
        (epoch_ms_at(60), 2, epoch_ms_at(-50), epoch_ms_at(10), 1, 0),
        (epoch_ms_at(120), 2, epoch_ms_at(-50), epoch_ms_at(71), 1, 1),
    ]


def test_spike_baseline_includes_windows_reported_by_any_language(result):
    counts = [
        (0, "en", 6),
        (10, "en", 6),
        (20, "es", 13),
        (100, "en", 10),
        (100, "es", 10),
    ]
    documents = [
        (str(i), to_datetime(0), epoch_ms_at(second), lang, count)
        for i, (second, lang, count) in enumerate(counts)
    ]
    assert collect_sorted_rows(
        result(stats_index.language_volume_spikes, stats_docs=documents)
    ) == [(epoch_ms_at(100), "en", 10, 3, 4.0)]


def test_returning_to_previous_language_starts_new_period(result):
    language_events = [
        (1, 0, "en"),
        (1, 1, None),
        (1, 2, "en"),
        (1, 2, ""),
        (1, 2, "en"),
        (2, 0, "en"),
    ]
    statuses = [
        {
            "status_id": i,
            "user_id": user_id,
            "timestamp_ms": epoch_ms_at(second),
            "author": {"lang": lang},
        }
        for i, (user_id, second, lang) in enumerate(language_events)
    ]
    assert collect_sorted_rows(
        result(accounts.author_language_history, statuses=statuses * 2)
    ) == [
        (1, 1, "en", epoch_ms_at(0), epoch_ms_at(2), 2),
        (1, 2, "", epoch_ms_at(2), epoch_ms_at(2), 1),
        (1, 3, "en", epoch_ms_at(2), None, 1),
        (2, 1, "en", epoch_ms_at(0), None, 1),
    ]
