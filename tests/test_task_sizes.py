"""Test that streaming jobs scale task count rather than task size as input grows, using synthetic messages."""

import pyarrow.parquet as pq
import pytest

from chattermill.plans import main_job, staging
from chattermill.session import cores, scoped_conf
from chattermill.settings import Settings
from chattermill.sources.tables import SCHEMAS, table_path
from chattermill.storage import files
from chattermill.streaming.control import Run, small_scan_tasks
from chattermill.streaming.etl import EtlJob, run_etl
from chattermill.streaming.ingest import run_ingest
from tests.builders import make_arrow_table, epoch_ms_at, to_datetime, message
from tests.comparing import collect_sorted_rows

MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"
SINGLE_CORE_CONF = {"spark.sql.files.minPartitionNum": "1"}
SMALL_MESSAGES = [
    message(epoch_ms_at(2), "b a b"),
    message(epoch_ms_at(70), "c a", "es"),
    message(epoch_ms_at(200), "last"),
]


def make_large_messages() -> list[str]:
    """Return 20 messages, each slightly larger than 1 MiB."""
    return [
        message(epoch_ms_at(second), padding="x" * (1 << 20)) for second in range(20)
    ]


def store(data_dir, table_name, rows) -> str:
    path = table_path(str(data_dir), table_name)
    pq.write_table(
        make_arrow_table(SCHEMAS[table_name], rows),
        path,
        row_group_size=1,
        compression="none",
    )
    return path


def store_topic(data_dir, payloads) -> str:
    return store(
        data_dir,
        "topic_records",
        [
            (i, 0, i, to_datetime(epoch_ms_at(i - 1)), payload)
            for i, payload in enumerate(payloads)
        ],
    )


def store_feed(data_dir, lines) -> str:
    return store(
        data_dir,
        "feed_lines",
        [(i, to_datetime(epoch_ms_at(i)), line) for i, line in enumerate(lines)],
    )


@pytest.fixture
def run_as_if_stored_in(spark, tmp_path, monkeypatch):
    """Provide a query runner that mocks table size in MiB per core and returns (state partitions per core, rows)."""

    def run(query, mib_per_core):
        work_dir = tmp_path / f"work-{mib_per_core}"
        monkeypatch.setattr(staging, "new_folder", lambda *_: str(work_dir))
        monkeypatch.setattr(
            files, "size_of", lambda *_: cores(spark) * mib_per_core << 20
        )
        rows = collect_sorted_rows(query(spark, str(tmp_path)))
        return (
            len(list(work_dir.glob("checkpoints/etl/*/windows/state/0/[0-9]*")))
            / cores(spark),
            rows,
        )

    return run


@pytest.mark.parametrize(
    "query", [main_job.etl_three_sinks, main_job.trending_words_to_topic]
)
def test_large_input_adds_word_state_partitions_without_changing_results(
    tmp_path, run_as_if_stored_in, query
):
    store_topic(tmp_path, SMALL_MESSAGES)
    partitions_per_core, rows = run_as_if_stored_in(query, 1)
    assert partitions_per_core == 1 and rows
    assert run_as_if_stored_in(query, 12) == (2, rows)


@pytest.mark.parametrize(
    ("query", "partitions"),
    [(main_job.etl_resume_after_stop, 2), (main_job.language_stats_to_index, 1)],
)
def test_only_word_count_jobs_scale_state_partitions(
    tmp_path, run_as_if_stored_in, query, partitions
):
    store_topic(tmp_path, SMALL_MESSAGES)
    assert run_as_if_stored_in(query, 12)[0] == partitions


@pytest.mark.parametrize(
    ("per_core", "drain", "closed"),
    [(1, True, None), (2, False, None), (2, True, "true")],
)
def test_drain_unloads_state_stores_when_partitions_exceed_cores(
    spark, tmp_path, per_core, drain, closed
):
    run = Run.new(
        spark,
        Settings("statuses", str(tmp_path), state_partitions=per_core * cores(spark)),
        "etl",
    )
    assert (
        run._query_conf(drain).get("spark.sql.streaming.stateStore.unloadOnCommit")
        == closed
    )


@pytest.mark.parametrize("from_file", [True, False])
def test_etl_job_splits_large_file_into_small_tasks(spark, tmp_path, from_file):
    overrides = {
        "topic.path": store_topic(tmp_path, make_large_messages()),
        "outputs": "archive",
        "source.partitions": "",
    }
    job_args = (spark, str(tmp_path), "topic_records", overrides)
    with scoped_conf(spark, SINGLE_CORE_CONF):
        if from_file:
            job = run_etl(spark, staging.write_job_properties(*job_args), drain=True)
        else:
            job = EtlJob(spark, staging.build_job_settings(*job_args)).drain()
    lines_per_task = [
        count for _, count in job.archive.lines().groupBy("file_name").count().collect()
    ]
    assert sum(lines_per_task) == 20 and max(lines_per_task) <= 16
    assert spark.conf.get(MAX_PARTITION_BYTES_KEY, None) is None


def test_ingest_job_splits_large_file_into_small_tasks(spark, tmp_path):
    lines = make_large_messages()
    overrides = {
        "feed.path": store_feed(tmp_path, lines),
        "feed.format": "parquet",
        "source.partitions": "",
    }
    with scoped_conf(spark, SINGLE_CORE_CONF):
        job = run_ingest(
            spark,
            staging.write_job_properties(spark, str(tmp_path), "feed_lines", overrides),
            drain=True,
        )
    assert collect_sorted_rows(job.topic.read(), "record_id", "payload") == list(
        enumerate(lines)
    )
    assert (
        max(
            count
            for _, count in job.topic.read().groupBy("partition_id").count().collect()
        )
        <= 16
    )
    assert spark.conf.get(MAX_PARTITION_BYTES_KEY, None) is None


def test_ingest_and_etl_scale_with_feed_size_and_account_for_every_line(
    spark, tmp_path, run_as_if_stored_in
):
    store_feed(
        tmp_path,
        [
            *make_large_messages(),
            message(epoch_ms_at(200), lang="es"),
            '{"text":"no time"}',
            "",
        ],
    )
    with scoped_conf(spark, SINGLE_CORE_CONF):
        partitions_per_core, rows = run_as_if_stored_in(main_job.ingest_then_etl, 12)
    rows_per_file = [
        pq.read_metadata(file).num_rows
        for file in tmp_path.glob("work-12/topics/statuses/commit-*/part-*")
    ]
    assert partitions_per_core == 2 and max(rows_per_file) <= 16
    assert dict(rows) == {
        "read": 23,
        "published": 22,
        "quarantined": 1,
        "counted": 21,
        "archived": 20,
        "documents": 2,
        "indexed": 20,
        "top_lists": 7,
    }


@pytest.mark.parametrize(
    ("own", "during"), [("1m", "1m"), ("4096", "4096"), ("1GB", str(16 << 20))]
)
def test_small_scan_tasks_caps_and_restores_max_partition_bytes(spark, own, during):
    with scoped_conf(spark, {MAX_PARTITION_BYTES_KEY: own}):
        with small_scan_tasks(spark):
            assert spark.conf.get(MAX_PARTITION_BYTES_KEY) == during
        assert spark.conf.get(MAX_PARTITION_BYTES_KEY) == own
