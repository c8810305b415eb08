"""Tests for the ingest job and the smaller streaming jobs, using synthetic valid and invalid messages."""

import dataclasses
import itertools
import logging
import os
import time

import pytest

from chattermill.analytics.lateness import find_late_records
from chattermill.analytics.topic_health import compute_partition_health
from chattermill.operators import running
from chattermill.plans.staging import build_job_settings
from chattermill.session import cores
from chattermill.settings import Settings
from chattermill.sinks.index import open_stats_index
from chattermill.sources.tables import SCHEMAS, stream_table
from chattermill.sources.topics import message_topic
from chattermill.storage import files
from chattermill.streaming.control import await_queries
from chattermill.streaming.etl import EtlJob
from chattermill.streaming.feed_census import open_census_table, start_feed_census
from chattermill.streaming.ingest import IngestJob
from chattermill.streaming.language_counts import (
    LosslessCountsJob,
    start_corrected_counts,
    start_distinct_counts,
)
from chattermill.streaming.monitoring import ThroughputReporter
from chattermill.streaming.profiles import open_profile_table, start_profile_upserts
from chattermill.streaming.retractions import RetractionJob
from tests.builders import (
    epoch_ms_at,
    to_datetime,
    simulate_crash_before_commit,
    message,
    make_records,
    make_statuses,
    make_df,
)
from tests.comparing import collect_sorted_rows


@pytest.fixture
def landing(tmp_path):
    partition_dir = tmp_path / "landing" / "hour=2025-04-01-00"
    partition_dir.mkdir(parents=True)
    return partition_dir


@pytest.fixture
def settings(tmp_path, landing):
    return Settings(
        "statuses", str(tmp_path), feed_path=str(landing.parent), state_partitions=2
    )


def stream_statuses(spark, settings, rows):
    """Append rows to the statuses directory and return a streaming DataFrame over it."""
    make_statuses(spark, rows).coalesce(1).write.mode("append").parquet(
        settings.folder("statuses")
    )
    return stream_table(spark, settings.folder("statuses"), "statuses")


def test_ingest_publishes_lines_unchanged_exactly_once(spark, settings, landing):
    valid_lines = [' {"text":"\\u00e9 é"} #end', '{"text":null}', '{"text":null}']
    (landing / "1.jsonl").write_text(
        "\n".join([valid_lines[0], "", '{"limit":1}', '{"text":', valid_lines[1]]),
        encoding="utf-8",
    )
    await_queries(IngestJob(spark, settings).start(drain=True))
    simulate_crash_before_commit(settings)
    (landing / "2.jsonl").write_text(f"{valid_lines[2]}\r\n[1]\r\n")
    job = IngestJob(spark, settings)
    await_queries(job.start(drain=True))

    assert collect_sorted_rows(job.topic.read(), "payload") == [
        (line,) for line in valid_lines
    ]
    assert collect_sorted_rows(job.quarantined(), "reason", "line") == [
        ("malformed", '{"text":'),
        ("not_object", "[1]"),
    ]
    byte_sizes = [len(line.encode()) for line in valid_lines]
    assert job.totals().first()[:5] == (7, 3, sum(byte_sizes), max(byte_sizes), 2)


def test_ingest_and_etl_run_concurrently_from_empty_source(spark, settings, landing):
    settings = dataclasses.replace(
        settings, words_topic="top-words", trigger_ms=100, archive_trigger_ms=100
    )
    etl_job = EtlJob(spark, settings)
    queries = [IngestJob(spark, settings).start(), *etl_job.start()]
    try:
        for step in range(3):
            (landing / "_unfinished").write_text(message(epoch_ms_at(200 * step)))
            (landing / "_unfinished").rename(landing / f"{step}.jsonl")
            for query in queries:
                query.processAllAvailable()
            output_dfs = (
                etl_job.archive.lines(),
                etl_job.index.read(),
                etl_job.words_topic.read(),
            )
            assert [df.count() for df in output_dfs] == [step + 1, step, 6 * step]
    finally:
        for query in queries:
            query.stop()


def test_throughput_is_logged_at_each_multiple_of_line_interval(caplog):
    reporter = ThroughputReporter(5000, clock=itertools.count(step=2).__next__)
    with caplog.at_level(logging.INFO, "chattermill"):
        for line_count in (3000, 3000, 3999, 1):
            reporter.add(line_count, line_count * 1024)
    assert [entry.split(",")[0] for entry in caplog.messages] == [
        "kept 6000 lines in 2.0 s: 3000 lines/s",
        "kept 4000 lines in 2.0 s: 2000 lines/s",
    ]


def test_feed_census_counts_each_file_exactly_once(spark, settings, landing):
    for name in ("1.jsonl", "2.jsonl"):
        (landing / name).write_text('{"text":1}\n\n')
        await_queries(start_feed_census(spark, settings, drain=True))
        simulate_crash_before_commit(settings)
    assert collect_sorted_rows(open_census_table(spark, settings).read()) == [
        (epoch_ms_at(0), "blank", 2, 0),
        (epoch_ms_at(0), "status", 2, 20),
    ]


def test_late_records_update_counts_until_window_expires(spark, settings):
    settings = dataclasses.replace(settings, state_store="heap")
    for event_times in (
        [epoch_ms_at(0), epoch_ms_at(10), epoch_ms_at(610)],
        [epoch_ms_at(1), epoch_ms_at(11)],
    ):
        message_topic(spark, settings).restore(
            make_records(spark, list(map(message, event_times)))
        )
        await_queries(start_corrected_counts(spark, settings, drain=True))
    simulate_crash_before_commit(settings)
    query = start_corrected_counts(spark, settings, drain=True)
    await_queries(query)
    assert collect_sorted_rows(open_stats_index(spark, settings).read()) == [
        (epoch_ms_at(0), "en", 1),
        (epoch_ms_at(10), "en", 2),
        (epoch_ms_at(610), "en", 1),
    ]
    assert query.lastProgress.stateOperators[0].numRowsTotal == 2


def test_each_record_is_counted_or_routed_to_late_table(spark, settings):
    for event_times in (
        [epoch_ms_at(0), epoch_ms_at(70)],
        [epoch_ms_at(9.999), epoch_ms_at(10)],
    ):
        job = LosslessCountsJob(spark, settings)
        job.topic.restore(make_records(spark, list(map(message, event_times))))
        await_queries(job.start(drain=True))
        simulate_crash_before_commit(settings)
    assert collect_sorted_rows(job.counts.read()) == [
        (epoch_ms_at(0), "en", 1),
        (epoch_ms_at(10), "en", 1),
        (epoch_ms_at(70), "en", 1),
    ]
    assert collect_sorted_rows(job.too_late(), "payload", "watermark_ms") == [
        (message(epoch_ms_at(9.999)), epoch_ms_at(10))
    ]


def test_distinct_counts_deduplicate_across_restarts_and_evict_expired_ids(
    spark, settings
):
    settings = dataclasses.replace(settings, state_store="heap")
    for event_seconds in ([0, 0, 100], [0, 100, 101, 300]):
        rows = [
            {
                "status_id": second,
                "timestamp_ms": epoch_ms_at(second),
                "author": {"lang": "en"},
            }
            for second in event_seconds
        ]
        query = start_distinct_counts(
            stream_statuses(spark, settings, rows), settings, drain=True
        )
        await_queries(query)
    assert collect_sorted_rows(open_stats_index(spark, settings).read()) == [
        (epoch_ms_at(0), "en", 1),
        (epoch_ms_at(100), "en", 2),
    ]
    assert [state.numRowsTotal for state in query.lastProgress.stateOperators] == [0, 1]


def test_older_status_does_not_overwrite_profile(spark, settings):
    for status_id, second, name in [(5, 10, "tied"), (6, 10, None), (7, 0, "older")]:
        row = {
            "status_id": status_id,
            "user_id": 1,
            "timestamp_ms": epoch_ms_at(second),
            "author": {"screen_name": name},
        }
        await_queries(
            start_profile_upserts(
                stream_statuses(spark, settings, [row]), settings, drain=True
            )
        )
    assert collect_sorted_rows(open_profile_table(spark, settings).read()) == [
        (1, 6, epoch_ms_at(10), None, None, None, epoch_ms_at(0))
    ]


def test_file_with_year_old_mtime_is_published_once_after_restart(
    spark, settings, landing
):
    for name, age_days in [("new", 0), ("newer", 0), ("old", 365), ("newest", 0)]:
        (landing / name).write_text(message(epoch_ms_at(0), name))
        os.utime(landing / name, (0, time.time() - age_days * 86_400))
        await_queries(IngestJob(spark, settings).start(drain=True))
    published = collect_sorted_rows(message_topic(spark, settings).read(), "payload")
    assert published == [
        (message(epoch_ms_at(0), name),) for name in ("new", "newer", "newest", "old")
    ]


def test_text_ingest_has_contiguous_offsets_and_deterministic_arrival_order(
    spark, settings, landing, monkeypatch
):
    for batch_id in range(3):
        for file_index in range(2):
            event_times = (
                epoch_ms_at(1000 * batch_id + 200 * (i % 2 == 0)) for i in range(500)
            )
            (landing / f"{batch_id}-{file_index}.jsonl").write_text(
                "\n".join(map(message, event_times))
            )
        await_queries(IngestJob(spark, settings).start(drain=True))
    topic_df = message_topic(spark, settings).read()
    health_rows = collect_sorted_rows(
        compute_partition_health(topic_df),
        "records",
        "first_offset",
        "last_offset",
        "gaps",
    )
    assert health_rows == [(1500, 0, 1499, 0)] * 2

    sliced_dfs = []
    original_with_slices = running.with_slices
    monkeypatch.setattr(
        running,
        "with_slices",
        lambda *args: sliced_dfs.append(original_with_slices(*args)) or sliced_dfs[-1],
    )
    late_rows = collect_sorted_rows(find_late_records(topic_df))
    assert (
        len(late_rows) == 1500
        and collect_sorted_rows(find_late_records(topic_df.repartition(7))) == late_rows
    )
    assert (
        max(size for _, size in sliced_dfs[0].groupBy("_slice").count().collect())
        < 1000
    )


def test_huge_input_uses_one_state_partition_per_core_and_same_state_store(
    spark, data_dir, monkeypatch
):
    small_settings = build_job_settings(spark, data_dir, "topic_records", {})
    monkeypatch.setattr(files, "size_of", lambda *_: 100 * 10**12)
    huge_settings = build_job_settings(spark, data_dir, "topic_records", {})
    assert (huge_settings.state_partitions, huge_settings.state_store) == (
        cores(spark),
        small_settings.state_store,
    )


def test_retraction_job_recovers_state_on_restart_and_evicts_expired_rows(
    spark, settings
):
    def delete_notice(status_id):
        return f'{{"delete":{{"status":{{"id":{status_id}}}}}}}'

    first, second, third, fourth = (
        message(0, id=status_id) for status_id in (1, 2, 3, 4)
    )
    batches = [
        [
            (0, first),
            (0, delete_notice(2)),
            (0, third),
            (1, delete_notice(2)),
            (1, delete_notice(4)),
        ],
        [
            (99, delete_notice(1)),
            (99, delete_notice(1)),
            (100, second),
            (100.001, delete_notice(3)),
            (100.5, second),
        ],
        [
            (100, delete_notice(1)),
            (101.001, fourth),
            (900, message(0, id=8)),
            (900, delete_notice(9)),
        ],
    ]
    settings = dataclasses.replace(
        settings, feed_format="parquet", retraction_horizon_ms=100_000
    )
    for batch_id, batch in enumerate(batches):
        rows = [
            (10 * batch_id + i, to_datetime(epoch_ms_at(seconds)), line)
            for i, (seconds, line) in enumerate(batch)
        ]
        make_df(spark, SCHEMAS["feed_lines"], rows).coalesce(1).write.parquet(
            f"{settings.feed_path}/{batch_id}"
        )
        job = RetractionJob(spark, dataclasses.replace(settings, state_store="heap"))
        await_queries(query := job.start(drain=True))
        simulate_crash_before_commit(settings)
    assert collect_sorted_rows(job.retractions()) == [
        (0, 1, 10, 99_000),
        (12, 2, 1, -100_000),
        (14, 2, 3, -99_500),
    ]
    # The remaining state is one message plus one delete notice replicated across eight salt values.
    assert query.lastProgress.stateOperators[0].numRowsTotal == 9
