"""End-to-end tests that chain CLI commands on shared outputs. All messages, including malformed ones, are synthetic."""

import json

import pytest

from chattermill.cli import main
from chattermill.sinks.archive import open_archive
from chattermill.sources.topics import FolderTopic
from tests.builders import epoch_ms_at, message, make_records
from tests.comparing import collect_sorted_rows

SPANISH_USER = {"id": 7, "lang": "es"}


@pytest.fixture
def run(spark, capsys):
    """Provide a function that runs a CLI command, asserts that it succeeds and returns its stdout."""

    def run_command(*args) -> str:
        assert main(list(map(str, args))) == 0
        return capsys.readouterr().out

    return run_command


@pytest.fixture
def properties(tmp_path):
    lines = [
        message(epoch_ms_at(0), "good day", id=1),
        message(epoch_ms_at(1), id=2),
        message(epoch_ms_at(200), user=SPANISH_USER, id=3),
    ]
    (tmp_path / "feed").mkdir()
    (tmp_path / "feed" / "1.jsonl").write_text(
        "\n".join([*lines, '{"delete":{"status":{"id":2}}}'])
    )
    path = tmp_path / "job.properties"
    dir_settings = f"work.dir: {tmp_path}\nfeed.path: {tmp_path}/feed\n"
    path.write_text(
        f"topic: statuses\nwc-topic: words\nstate.partitions: 2\n{dir_settings}"
    )
    return path


def test_pipeline_and_maintenance_commands_end_to_end(spark, run, properties, tmp_path):
    run("ingest", properties, "--drain")
    run("etl", properties, "--validate", "--drain")
    assert "good day" in run("tail", properties)
    assert "[(day,1), (good,1), (hello,1)]" in run("tail", properties, "--words")

    assert "inserted" in run("recount-index", properties)
    run("compact-index", properties)
    run("export-index", properties, tmp_path / "export")
    exported = [
        json.loads(line)
        for file in tmp_path.glob("export/part-*")
        for line in file.read_text().splitlines()
    ]
    assert {doc["_id"]: doc["_source"]["count"] for doc in exported} == {
        f"{epoch_ms_at(0)}-en": 2,
        f"{epoch_ms_at(200)}-es": 1,
    }

    assert main(["refile-archive", f"{tmp_path}/archive", f"{tmp_path}/archive"]) == 1
    run("refile-archive", tmp_path / "archive", tmp_path / "tidy")
    run("purge-archive", properties, tmp_path / "tidy", tmp_path / "tidy")
    assert collect_sorted_rows(
        open_archive(spark, str(tmp_path / "tidy")).lines(), "bucket_name"
    ) == [("2025-04-01-00-00",)]
    assert "2025-04-01-00" in run(
        "compact-archive", tmp_path / "tidy", tmp_path / "hours"
    )
    assert "2025-04-01-00" in run(
        "compact-archive", tmp_path / "hours", tmp_path / "hours"
    )


def test_backfilled_archive_can_be_purged(run, properties, tmp_path):
    run("ingest", properties, "--drain")
    run("backfill-archive", properties, tmp_path / "backfill")
    run("purge-archive", properties, tmp_path / "backfill", tmp_path / "purged")
    [file] = tmp_path.glob(
        "purged/*/shelf=messages/lang=en/bucket_name=2025-04-01-00-00/part-*"
    )
    assert json.loads(file.read_text())["id"] == 1


def test_top_words_backfill_for_late_records_is_idempotent(
    spark, run, properties, tmp_path
):
    def read_published_ids() -> list[int]:
        return [
            record_id
            for (record_id,) in collect_sorted_rows(
                FolderTopic(spark, f"{tmp_path}/topics/words").read(), "record_id"
            )
        ]

    (tmp_path / "feed" / "2.jsonl").write_text(message(epoch_ms_at(270)))
    run("ingest", properties, "--drain")
    run("etl", properties, "--drain")
    (tmp_path / "feed" / "3.jsonl").write_text(message(epoch_ms_at(170)))
    run("ingest", properties, "--drain")
    initial_ids = read_published_ids()
    for _ in range(2):
        run("backfill-words", properties)
        assert read_published_ids() == sorted(
            [*initial_ids, epoch_ms_at(170), epoch_ms_at(180), epoch_ms_at(190)]
        )


def test_validation_failure_aborts_etl(run, properties, tmp_path, capsys):
    (tmp_path / "feed" / "2.jsonl").write_text('{"text":"no time"}')
    run("ingest", properties, "--drain")
    assert main(["etl", str(properties), "--validate", "--drain"]) == 1
    assert "no_timestamp" in capsys.readouterr().err
    assert not (tmp_path / "archive").exists()


def test_single_file_topic_is_validated(spark, properties, data_dir, capsys):
    properties.write_text(
        f"{properties.read_text()}topic.path: {data_dir}/topic_records.parquet"
    )
    assert main(["etl", str(properties), "--validate", "--drain"]) == 1
    assert "bad records in partition" in capsys.readouterr().err


def test_nonexistent_feed_path_is_reported(spark, properties, tmp_path, capsys):
    properties.write_text(f"{properties.read_text()}feed.path: {tmp_path}/mistyped")
    assert main(["ingest", str(properties), "--drain"]) == 1
    assert "'feed.path'" in capsys.readouterr().err


def test_import_archive_reads_plain_minute_directories(spark, run, tmp_path):
    bucket_dir = tmp_path / "plain" / "2025-04-01-00-05"
    bucket_dir.mkdir(parents=True)
    (bucket_dir / "part-0-0").write_text("{}\n")
    (bucket_dir / "_part-0-1.in-progress").write_text('{"te')
    run("import-archive", bucket_dir.parent, tmp_path / "imported")
    lines_df = open_archive(spark, str(tmp_path / "imported")).lines()
    assert collect_sorted_rows(lines_df, "bucket_name", "line") == [
        ("2025-04-01-00-05", "{}")
    ]


@pytest.mark.parametrize(
    "job",
    [
        "feed-census",
        "corrected-counts",
        "lossless-counts",
        "distinct-counts",
        "profiles",
        "retractions",
    ],
)
def test_streaming_jobs_write_output_tables(spark, run, properties, tmp_path, job):
    run("ingest", properties, "--drain")
    run("stream", job, properties, "--drain")
    output_dir = "indexes" if job in ("corrected-counts", "distinct-counts") else job
    assert not spark.read.parquet(
        *map(str, tmp_path.glob(f"{output_dir}/**/*.parquet"))
    ).isEmpty()


def test_tail_shows_every_partition(spark, run, properties, tmp_path):
    records_df = make_records(spark, [f"<{n}>" for n in range(600)])
    partitioned_df = records_df.selectExpr(
        "* EXCEPT (partition_id)", "record_id % 30 AS partition_id"
    )
    FolderTopic(spark, f"{tmp_path}/topics/statuses").restore(partitioned_df)
    stdout = run("tail", properties)
    assert all(f"<{n}>" in stdout for n in range(600))


def test_purge_covers_dated_and_undated_records_and_reports_unpurged_directories(
    run, properties, tmp_path
):
    undated = [
        '{"id":2,"text":"regret"}',
        '{"id":2,"text":"regret and',
        '{"id":4,"text":"harmless","user":{"id":2}}',
    ]
    (tmp_path / "feed" / "2.jsonl").write_text(
        "\n".join([message(epoch_ms_at(2), "regret", id=2), *undated])
    )
    properties.write_text(f"{properties.read_text()}outputs: archive")
    run("ingest", properties, "--drain")
    for _ in range(2):
        run("etl", properties, "--replay", "--drain")

    stdout = run("purge-archive", properties, tmp_path / "archive", tmp_path / "purged")
    remaining_text = "".join(
        file.read_text() for file in tmp_path.glob("purged/**/part-*")
    )
    assert (
        "regret" not in remaining_text
        and "harmless" in remaining_text
        and "good day" in remaining_text
    )
    unpurged_dirs = {
        str(file.parent.parent)
        for file in tmp_path.glob("archive/**/part-*")
        if "regret" in file.read_text()
    }
    assert (
        len(unpurged_dirs) == 4
        and {line.split()[-1] for line in stdout.splitlines()[1:]} == unpurged_dirs
    )


def test_repaired_record_is_archived_exactly_once(spark, run, properties, tmp_path):
    base_record = {
        "created_at": "Tue Apr 01 00:03:00 +0000 2025",
        "user": {"lang": "en"},
        "text": "x",
    }
    records = [
        base_record | {"id": 5},
        base_record | {"id": 6, "timestamp_ms": "soon"},
        base_record | {"id": 7, "timestamp_ms": 2**62},
    ]
    (tmp_path / "feed" / "2.jsonl").write_text("\n".join(map(json.dumps, records)))
    properties.write_text(f"{properties.read_text()}outputs: archive")
    run("ingest", properties, "--drain")
    for resent_count in (2, 0):
        assert run("repair-times", properties) == f"sent again: {resent_count}\n"
        run("etl", properties, "--drain")
    archived = collect_sorted_rows(
        open_archive(spark, str(tmp_path / "archive")).lines(), "line"
    )
    assert sorted(json.loads(line)["id"] for (line,) in archived) == [1, 2, 5, 6, 7]
