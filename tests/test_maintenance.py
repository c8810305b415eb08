"""Tests for archive, index and topic maintenance, using synthetic valid and invalid messages."""

import json
from pathlib import Path

import pytest

from chattermill.analytics.topic_health import find_first_invalid_records
from chattermill.functions.times import MAX_ABS_EVENT_MS
from chattermill.maintenance import archives, topics
from chattermill.maintenance.indexes import export_documents, upsert_counts
from chattermill.maintenance.topics import (
    InvalidTopicError,
    write_decoded_table,
    require_no_invalid_records,
    restore_topic,
    write_top_words_table,
)
from chattermill.plans.archives import archive_restore_topic
from chattermill.sinks.archive import open_archive, write_archive
from chattermill.sinks.index import FolderIndex
from chattermill.sources.topics import FolderTopic
from tests.builders import epoch_ms_at, message, make_records, make_df
from tests.comparing import connect_duckdb, collect_sorted_rows

COUNTS_SCHEMA = "window_start_ms bigint, lang string, doc_count bigint"


def make_archive_df(spark, *entries):
    """Build a DataFrame of archive lines from (``HH-mm``, line) pairs."""
    rows = [(f"2025-04-01-{minute}", "part-0", line) for minute, line in entries]
    return make_df(spark, "bucket_name string, file_name string, line string", rows)


def test_backfill_is_idempotent(spark, tmp_path):
    records_df = make_records(
        spark, [message(epoch_ms_at(60), lang=lang) for lang in ("en", "a/b", "", "de")]
    )
    for _ in range(2):
        archives.backfill(records_df, str(tmp_path), ["en", "a/b", ""])
    lines_df = open_archive(
        spark, str(tmp_path), archives.LANGUAGE_PARTITION_COLUMNS
    ).lines()
    assert collect_sorted_rows(lines_df, "lang", "bucket_name") == [
        (lang, "2025-04-01-00-01") for lang in ("", "a/b", "en")
    ]


def test_compaction_keeps_earliest_duplicate_and_writes_one_file_per_hour(
    spark, tmp_path
):
    entries = [
        ("01-00", "{}"),
        ("00-59", "{}"),
        ("00-58", '{"a":1}'),
        ("01-00", " {}"),
        ("01-01", "{"),
        ("01-02", "{"),
    ]
    compacted = archives.compact_hourly(make_archive_df(spark, *entries), str(tmp_path))
    expected = [
        ("2025-04-01-00", '{"a":1}'),
        ("2025-04-01-00", "{}"),
        ("2025-04-01-01", " {}"),
    ]
    assert collect_sorted_rows(compacted.lines(), "bucket_name", "line") == expected
    assert len(list(Path(compacted.path).glob("shelf=messages/*/part-*"))) == 2
    quarantined_df = compacted.quarantined("reason string, times bigint, line string")
    assert collect_sorted_rows(quarantined_df) == [
        ("2025-04-01-01", "malformed", 2, "{")
    ]

    recompacted = archives.compact_hourly(compacted.lines(), str(tmp_path))
    assert collect_sorted_rows(recompacted.lines(), "bucket_name", "line") == expected


def test_repartition_by_event_time_archives_or_quarantines_every_line(spark, tmp_path):
    timestamped_line = f'{{"timestamp_ms":{epoch_ms_at(61)}}}'
    null_timestamp_line = '{"timestamp_ms":null}'
    lines_df = make_archive_df(
        spark,
        *[
            ("00-05", line)
            for line in (
                timestamped_line,
                timestamped_line,
                null_timestamp_line,
                "{}",
                '{"time',
            )
        ],
    )
    repartitioned = archives.repartition_by_event_time(lines_df, str(tmp_path))
    expected = [
        ("1970-01-01-00-00", null_timestamp_line),
        ("2025-04-01-00-01", timestamped_line),
        ("2025-04-01-00-01", timestamped_line),
    ]
    assert collect_sorted_rows(repartitioned.lines(), "bucket_name", "line") == expected
    quarantined_df = repartitioned.quarantined("reason string, line string")
    assert collect_sorted_rows(quarantined_df, "reason", "line") == [
        ("malformed", '{"time'),
        ("no_timestamp", "{}"),
    ]


def test_purge_removes_all_copies_and_is_idempotent(spark, tmp_path):
    retained_lines = ["", '{"id":"7"}', '{"id":7', '{"id":8,"user":{"id":7}}']
    archive = write_archive(
        make_archive_df(
            spark, *[("00-00", line) for line in ['{"id":7}'] * 2 + retained_lines]
        ),
        str(tmp_path),
    )
    for _ in range(2):
        archive = archives.purge_statuses(
            archive, make_df(spark, "status_id bigint", [(7,), (9,)]), str(tmp_path)
        )
        assert collect_sorted_rows(archive.lines(), "line") == [
            (line,) for line in retained_lines
        ]


def test_range_read_scans_only_matching_partitions(spark, tmp_path):
    archive = write_archive(
        make_archive_df(spark, *[(f"00-{minute:02}", "{}") for minute in range(8, 13)]),
        str(tmp_path),
    )
    input_files = archive.lines_between(
        "2025-04-01-00-09", "2025-04-01-00-11"
    ).inputFiles()
    assert sorted(Path(file).parent.name[-2:] for file in input_files) == [
        "09",
        "10",
        "11",
    ]
    assert archive.lines_between("2024", "2025").isEmpty()


def test_upsert_counts_is_idempotent(spark, tmp_path):
    index = FolderIndex(spark, str(tmp_path))
    index.upsert(make_df(spark, COUNTS_SCHEMA, [(0, "a", 1), (0, "b", 2), (0, "c", 3)]))
    recomputed_df = make_df(
        spark, COUNTS_SCHEMA, [(0, "b", 2), (0, "c", 1), (0, "d", 4)]
    )
    first_result, second_result = (
        collect_sorted_rows(upsert_counts(index, recomputed_df).drop("window_start_ms"))
        for _ in range(2)
    )
    assert first_result == [
        ("a", 1, 1, "kept"),
        ("b", 2, 2, "confirmed"),
        ("c", 1, 3, "updated"),
        ("d", 4, None, "inserted"),
    ]
    assert second_result == [
        ("a", 1, 1, "kept"),
        ("b", 2, 2, "confirmed"),
        ("c", 1, 1, "confirmed"),
        ("d", 4, 4, "confirmed"),
    ]


def test_export_writes_json_lines_with_ids(spark, tmp_path):
    export_documents(
        make_df(spark, COUNTS_SCHEMA, [(-10, "", 3)]), str(tmp_path / "export")
    )
    lines = [
        line
        for file in tmp_path.glob("export/part-*")
        for line in file.read_text().splitlines()
    ]
    assert list(map(json.loads, lines)) == [
        {"_id": "-10-", "_source": {"count": 3, "lang": "", "window-start": -10}}
    ]


def test_decoded_table_is_partitioned_by_event_hour(spark, tmp_path):
    decoded = write_decoded_table(
        make_records(spark, [message(epoch_ms_at(3600)), message(0), "{}"]),
        str(tmp_path / "table"),
    )
    partition_dirs = sorted(
        folder.name for folder in tmp_path.glob("table/shelf=messages/*")
    )
    assert partition_dirs == ["event_hour=1970-01-01-00", "event_hour=2025-04-01-01"]
    assert collect_sorted_rows(
        decoded.quarantine, "log_offset", "reason", "payload"
    ) == [(2, "no_timestamp", "{}")]


def test_malformed_top_words_payloads_are_quarantined(spark, tmp_path):
    label = "Tue Apr 01 00:00:00 UTC 2025"
    valid_payload = f"{label} - ({label},[(a,1)])"
    table = write_top_words_table(
        make_records(spark, [valid_payload, valid_payload[:-2], None]),
        str(tmp_path / "table"),
    )
    assert collect_sorted_rows(table.messages, "label_ms", "top_words") == [
        (epoch_ms_at(0), [("a", 1)])
    ]
    assert collect_sorted_rows(table.quarantine, "payload") == [
        (valid_payload[:-2],),
        (None,),
    ]


def test_validation_reports_first_invalid_record(spark):
    require_no_invalid_records(
        find_first_invalid_records(make_records(spark, [message(1)]))
    )
    with pytest.raises(InvalidTopicError, match="partition 0 at offset 1: not_object$"):
        require_no_invalid_records(
            find_first_invalid_records(make_records(spark, [message(1), "[]", "{"]))
        )


def test_validation_reports_every_partition_with_invalid_records(spark):
    records_df = make_records(spark, ["junk"] * 25).selectExpr(
        "* EXCEPT (partition_id)", "record_id AS partition_id"
    )
    with pytest.raises(InvalidTopicError) as exc_info:
        require_no_invalid_records(find_first_invalid_records(records_df))
    assert all(
        f"partition {i} at offset {i}: malformed" in str(exc_info.value)
        for i in range(25)
    )


def test_restore_retry_publishes_only_missing_records(spark, tmp_path, monkeypatch):
    payloads = [message(epoch_ms_at(second)) for second in range(40)]
    lines_df = make_archive_df(
        spark, *[("00-00", line) for line in [*reversed(payloads), payloads[3], '{"te']]
    )
    topic = FolderTopic(spark, str(tmp_path / "topic"))
    quarantine_path = str(tmp_path / "quarantine")
    monkeypatch.setattr(topics, "cores", lambda _: 1)
    monkeypatch.setattr(topics, "_RESTORED_PER_CORE", 15)
    calls_before_failure = [FolderTopic.restore]
    with monkeypatch.context() as patch, pytest.raises(IndexError):
        patch.setattr(
            FolderTopic, "restore", lambda *args: calls_before_failure.pop()(*args)
        )
        restore_topic(lines_df, topic, 3, quarantine_path)
    assert topic.read().count() == 15

    for _ in range(2):
        restore_topic(lines_df, topic, 3, quarantine_path)
        restored_rows = collect_sorted_rows(
            topic.read(), "log_offset", "partition_id", "payload"
        )
        assert restored_rows == [
            (*divmod(i, 3), line) for i, line in enumerate(payloads)
        ]
    assert collect_sorted_rows(
        spark.read.parquet(f"{quarantine_path}/version-000003"), "reason", "line"
    ) == [("malformed", '{"te')]
    with pytest.raises(InvalidTopicError):
        restore_topic(
            make_archive_df(spark, ("00-00", message(1))), topic, 3, quarantine_path
        )


@pytest.mark.parametrize("folder", ["data_dir", "odd_dir"])
def test_restored_topic_has_distinct_valid_lines_in_balanced_ordered_partitions(
    spark, request, folder
):
    def is_valid(line: str) -> bool:
        try:
            value, _ = json.JSONDecoder().raw_decode(line.lstrip())
        except ValueError:
            return False
        has_required_fields = (
            isinstance(value, dict) and {"text", "timestamp_ms"} <= value.keys()
        )
        return has_required_fields and not (
            isinstance(value["timestamp_ms"], int)
            and abs(value["timestamp_ms"]) > MAX_ABS_EVENT_MS
        )

    data_dir = request.getfixturevalue(folder)
    first_occurrences = (
        connect_duckdb(data_dir)
        .sql("SELECT min(line_id), line FROM archive_lines GROUP BY line ORDER BY 1")
        .fetchall()
    )
    restored_df = archive_restore_topic(spark, data_dir)
    assert collect_sorted_rows(restored_df, "line_id", "payload") == [
        row for row in first_occurrences if is_valid(row[1])
    ]
    positions = collect_sorted_rows(
        restored_df, "log_offset", "partition_id", "event_ms"
    )
    assert [position[:2] for position in positions] == [
        divmod(i, 8) for i in range(len(positions))
    ]
    assert [position[2] for position in positions] == sorted(
        position[2] for position in positions
    )
