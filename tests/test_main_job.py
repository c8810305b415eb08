"""End-to-end tests for the streaming ETL job, using synthetic valid and invalid messages."""

import dataclasses
import json
import logging
import os
import time
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.streaming.listener import QueryProgressEvent

from chattermill.analytics.language_stats import recompute_counts
from chattermill.functions.json_values import as_declared_type, as_text
from chattermill.functions.times import MAX_ABS_EVENT_MS
from chattermill.operators.messages import INTEGER, STRING, json_object_schema
from chattermill.settings import Settings, SettingsError
from chattermill.sinks.archive import open_archive
from chattermill.sources.topics import message_topic
from chattermill.storage import files
from chattermill.streaming.control import await_queries
from chattermill.streaming.etl import EtlJob, run_etl
from chattermill.streaming.monitoring import ProgressLogger
from tests.builders import epoch_ms_at, message, make_records
from tests.comparing import collect_sorted_rows


@pytest.fixture
def settings(tmp_path):
    return Settings(
        "statuses", str(tmp_path), words_topic="top-words", state_partitions=2
    )


def publish_payloads(spark, settings, *payloads) -> None:
    message_topic(spark, settings).restore(make_records(spark, payloads).coalesce(1))


def test_message_is_written_to_all_three_outputs(spark, settings):
    english_payload = message(epoch_ms_at(2), "b a b", "en", id=7)
    publish_payloads(
        spark,
        settings,
        english_payload,
        message(epoch_ms_at(70), "later", "es"),
        '{"text":"no time"}',
        None,
    )
    earliest_bucket = time.strftime("%Y-%m-%d-%H-%M", time.gmtime())
    job = EtlJob(spark, settings).drain()

    [(bucket, line)] = collect_sorted_rows(job.archive.lines(), "bucket_name", "line")
    assert json.loads(line) == json.loads(english_payload)
    assert earliest_bucket <= bucket <= time.strftime("%Y-%m-%d-%H-%M", time.gmtime())
    assert collect_sorted_rows(job.index.read()) == [(epoch_ms_at(0), "en", 1)]
    label = "Tue Apr 01 00:00:00 UTC 2025"
    assert collect_sorted_rows(job.words_topic.read(), "payload") == [
        (f"{label} - ({label},[(b,2), (a,1)])",)
    ]
    assert collect_sorted_rows(job.quarantined()) == [
        (2, 0, 2, "no_timestamp", '{"text":"no time"}'),
        (3, 0, 3, "malformed", None),
    ]


def test_window_closes_exactly_one_watermark_delay_after_its_end(spark, settings):
    publish_payloads(
        spark,
        settings,
        message(epoch_ms_at(0)),
        message(epoch_ms_at(69.999), user=None),
        f'{{"timestamp_ms":{epoch_ms_at(999)}}}',
    )
    assert EtlJob(spark, settings).drain().index.read().isEmpty()
    publish_payloads(
        spark,
        settings,
        message(epoch_ms_at(9.999)),
        message(epoch_ms_at(70), user=None),
    )
    assert collect_sorted_rows(EtlJob(spark, settings).drain().index.read()) == [
        (epoch_ms_at(0), "en", 2)
    ]


def test_extreme_event_times_are_windowed_or_rejected_in_batch_and_streaming(
    spark, settings
):
    epoch_micros = 1000 * epoch_ms_at(0)
    out_of_range_times = [
        1000 * epoch_micros,
        1000 * epoch_micros + 10**9,
        2**63 - 1,
        -(2**63),
    ]
    publish_payloads(
        spark,
        settings,
        *map(message, [-MAX_ABS_EVENT_MS, -1, epoch_micros, *out_of_range_times]),
    )
    publish_payloads(spark, settings, message(MAX_ABS_EVENT_MS, user=None))
    job = EtlJob(spark, settings).drain()

    window_starts = [-MAX_ABS_EVENT_MS, -10_000, epoch_micros]
    assert (
        collect_sorted_rows(job.index.read())
        == collect_sorted_rows(recompute_counts(job.topic.read()))
        == [(start, "en", 1) for start in window_starts]
    )
    assert collect_sorted_rows(job.quarantined(), "reason") == [
        ("time_out_of_range",)
    ] * len(out_of_range_times)
    labels, payloads = zip(
        *collect_sorted_rows(job.words_topic.read(), "record_id", "payload")
    )
    assert labels == tuple(
        start + step for start in window_starts for step in range(0, 60_000, 10_000)
    )
    assert len(set(payloads)) == len(labels)


def test_pre_epoch_windows_close_normally(spark, settings):
    settings = dataclasses.replace(
        settings, outputs=("stats",), step_ms=11_000, word_window_ms=11_000
    )
    publish_payloads(spark, settings, message(-100_000), message(-60_000), message(0))
    assert collect_sorted_rows(EtlJob(spark, settings).drain().index.read()) == [
        (-110_000, "en", 1)
    ]


def test_backlog_is_processed_in_bounded_batches_without_loss_from_file_order(
    spark, settings, tmp_path
):
    settings = dataclasses.replace(
        settings, outputs=("archive", "stats"), batch_bytes=1
    )
    for start_second in (0, 1000, 2000):
        payloads = [
            message(epoch_ms_at(start_second + second))
            for second in range(0, 1000, 100)
        ]
        message_topic(spark, settings).publish(
            make_records(spark, payloads).repartition(4)
        )
    for age_days, file in enumerate(sorted(tmp_path.glob("topics/statuses/*/part-*"))):
        os.utime(file, (0, 10**9 - age_days * 86_400))

    job = EtlJob(spark, settings, replay=True).drain()
    assert collect_sorted_rows(job.index.read()) == [
        (epoch_ms_at(second), "en", 1) for second in range(0, 2900, 100)
    ]
    assert job.archive.lines().count() == 30
    assert len(list(Path(job.run.folder("archive", "commits")).glob("[0-9]*"))) == 3


def test_followers_are_summed_per_time_zone_across_a_restart(spark, settings):
    def make_payload(second, time_zone, followers):
        return json.dumps(
            {
                "text": "x",
                "sent": second,
                "user": {"time_zone": time_zone, "followers_count": followers},
            }
        )

    hooks = {
        "fields": json_object_schema(
            sent=INTEGER,
            user=json_object_schema(time_zone=STRING, followers_count=INTEGER),
        ),
        "event_time": 1000 * as_declared_type("fields.sent", INTEGER),
        "key": as_text("fields.user.time_zone"),
        "aggregates": {
            "reach": F.sum(as_declared_type("fields.user.followers_count", INTEGER))
        },
        "document": F.struct("window_start_ms", "key", "n", "reach"),
    }
    publish_payloads(
        spark,
        settings,
        make_payload(1, "Lima", 5),
        make_payload(2, None, 1),
        message(epoch_ms_at(0)),
    )
    EtlJob(spark, settings, **hooks).drain()
    publish_payloads(
        spark,
        settings,
        make_payload(9, "Lima", 7),
        make_payload(3, "Lima", "many"),
        make_payload(70, "Oslo", 1),
    )
    job = EtlJob(spark, settings, **hooks).drain()

    documents_df = job.index.read_documents(
        "window_start_ms bigint, key string, n bigint, reach bigint"
    )
    assert collect_sorted_rows(documents_df) == [(0, "Lima", 3, 12), (0, "null", 1, 1)]
    assert collect_sorted_rows(job.quarantined(), "reason") == [("no_timestamp",)]


def test_replay_starts_with_empty_archive_and_replaces_documents(
    spark, settings, tmp_path
):
    settings = dataclasses.replace(
        settings, archive_path=str(tmp_path / "lines"), outputs=("archive", "stats")
    )
    publish_payloads(
        spark, settings, message(epoch_ms_at(0)), message(epoch_ms_at(200))
    )
    EtlJob(spark, settings).drain()
    publish_payloads(spark, settings, message(epoch_ms_at(1)))
    replay_job = EtlJob(spark, settings, replay=True)
    assert open_archive(spark, settings.archive_path).lines().isEmpty()
    assert collect_sorted_rows(replay_job.drain().index.read()) == [
        (epoch_ms_at(0), "en", 2)
    ]
    assert open_archive(spark, settings.archive_path).lines().count() == 3
    assert EtlJob(spark, settings).run.name == replay_job.run.name


@pytest.mark.parametrize("renames", [0, 2])
def test_external_reader_sees_only_committed_lines_exactly_once(
    spark, settings, tmp_path, monkeypatch, renames
):
    def read_visible_lines() -> list[tuple]:
        run_dir = (
            tmp_path
            / "archive"
            / (tmp_path / "archive" / "CURRENT").read_text().strip()
        )
        visible_files = [file for file in run_dir.rglob("[!.]*") if file.is_file()]
        lines = [
            (file.parent, line)
            for file in visible_files
            for line in file.read_text().splitlines()
        ]
        return sorted(
            (str(folder.relative_to(run_dir)), line) for folder, line in lines
        )

    settings = dataclasses.replace(
        settings, outputs=("archive",), archive_clock="event"
    )
    expected = [
        (f"2025-04-01-00-0{minute}", message(epoch_ms_at(60 * minute)))
        for minute in range(3)
    ]
    publish_payloads(spark, settings, "junk", *(line for _, line in expected))
    calls_before_failure = [files.rename] * renames
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(files, "rename", lambda *args: calls_before_failure.pop()(*args))
        EtlJob(spark, settings).drain()
    assert (
        set(read_visible_lines()) < set(expected)
        and len(read_visible_lines()) <= renames
    )

    for replay in (False, True):
        archive = EtlJob(spark, settings, replay=replay).drain().archive
        assert read_visible_lines() == expected
    assert (
        collect_sorted_rows(
            archive.lines_between("2025-04-01-00-01", "2026"), "bucket_name", "line"
        )
        == expected[1:]
    )


def test_compressed_archive_is_read_transparently(spark, settings):
    publish_payloads(spark, settings, message(epoch_ms_at(0)))
    job = EtlJob(
        spark,
        dataclasses.replace(settings, outputs=("archive",), archive_compression="gzip"),
    ).drain()
    [(file_name, line)] = collect_sorted_rows(job.archive.lines(), "file_name", "line")
    assert file_name.endswith(".gz") and json.loads(line) == json.loads(
        message(epoch_ms_at(0))
    )


def test_archive_filter_and_message_format_are_configurable(spark, settings):
    publish_payloads(
        spark, settings, message(epoch_ms_at(0), "keep", "ja"), message(epoch_ms_at(70))
    )
    job = EtlJob(
        spark,
        settings,
        is_archived=F.col("text") == "keep",
        render=lambda _, top_words: F.to_json(top_words),
    ).drain()
    assert [
        json.loads(line)["text"]
        for (line,) in collect_sorted_rows(job.archive.lines(), "line")
    ] == ["keep"]
    assert collect_sorted_rows(job.words_topic.read(), "record_id", "payload") == [
        (epoch_ms_at(0), '[{"word":"keep","n":1}]')
    ]


def test_running_job_publishes_incrementally_and_evicts_closed_window_state(
    spark, settings
):
    job = EtlJob(
        spark,
        dataclasses.replace(
            settings, trigger_ms=0, state_store="heap", outputs=("stats",)
        ),
    )
    query = job.start_windows()
    try:
        for step in range(3):
            publish_payloads(spark, settings, message(epoch_ms_at(100 * step)))
            query.processAllAvailable()
            assert job.index.read().count() == step
        batches = [
            progress
            for progress in query.recentProgress
            if "addBatch" in progress.durationMs
        ]
        assert batches[-1].stateOperators[0].numRowsTotal == 1
    finally:
        query.stop()


def test_progress_log_reports_record_counts_and_watermark(spark, settings, caplog):
    job = EtlJob(spark, dataclasses.replace(settings, outputs=("archive", "stats")))
    publish_payloads(spark, settings, message(epoch_ms_at(200)))
    job.drain()
    publish_payloads(
        spark,
        settings,
        message(epoch_ms_at(0)),
        message(epoch_ms_at(200), lang="es"),
        "junk",
    )
    queries = job.start(drain=True)
    await_queries(*queries)
    with caplog.at_level(logging.INFO, "chattermill"):
        for query in queries:
            ProgressLogger().onQueryProgress(
                QueryProgressEvent(query.recentProgress[0])
            )
    windows_log, archive_log = caplog.messages
    assert "rows=3" in windows_log and windows_log.endswith(
        "watermark=2025-04-01T00:02:20.000Z late_counts=1"
    )
    assert archive_log.endswith("quarantined=1 archived=1")


@pytest.mark.parametrize(
    ("given", "missing"), [("topic", "wc-topic"), ("wc-topic", "topic")]
)
def test_both_topic_names_are_required(spark, tmp_path, given, missing):
    properties_path = tmp_path / "job.properties"
    properties_path.write_text(f"{given}: name\nwork.dir: {tmp_path}\n")
    with pytest.raises(SettingsError, match=f"'{missing}' is required"):
        run_etl(spark, str(properties_path), drain=True)
