import time
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from chattermill.plans.staging import in_any_batches, in_order
from chattermill.session import scoped_conf
from chattermill.sinks.index import FolderIndex
from chattermill.sinks.keyed_table import KeyedTable
from chattermill.sources.tables import stream_files
from chattermill.storage import files
from chattermill.storage.commits import CommitFolder, CommitLog
from chattermill.storage.scratch import (
    materialize,
    get_shared_root,
    temporary_folder,
    workspace,
)
from tests.builders import feed_lines, make_df
from tests.comparing import collect_sorted_rows


def test_failed_write_is_not_visible_and_retry_is_idempotent(spark, tmp_path):
    commits = CommitFolder(spark, str(tmp_path))

    def write_and_fail(path):
        spark.range(5).write.parquet(path)
        raise OSError("lost")

    with pytest.raises(OSError, match="lost"):
        commits.add(write_and_fail, "batch")
    assert commits.read("id bigint").isEmpty()
    commits.add(spark.range(1).write.parquet, "batch")
    commits.add(spark.range(9).write.parquet, "batch")
    assert collect_sorted_rows(commits.read("id bigint")) == [(0,)]


def test_upsert_is_idempotent_across_compaction(spark, tmp_path):
    schema = "key string, n bigint"
    totals = KeyedTable(
        spark,
        str(tmp_path),
        schema,
        lambda df: df.groupBy("key").agg(F.sum("n").alias("n")),
    )
    batch_df = make_df(spark, schema, [("a", 1)])
    totals.upsert(batch_df, "first")
    totals.upsert(batch_df, "second")
    superseded = totals.compact()
    totals.upsert(batch_df, "second")
    totals.upsert(batch_df, "third")
    assert collect_sorted_rows(totals.read()) == [("a", 3)]
    assert not any(
        folder in file for folder in superseded for file in totals.read().inputFiles()
    )


def test_index_upsert_replaces_documents_with_snapshot_isolation(spark, tmp_path):
    schema = "window_start_ms bigint, lang string, doc_count bigint"
    index = FolderIndex(spark, str(tmp_path))
    index.upsert(make_df(spark, schema, [(0, "en", 5), (0, "", 2)]), "z")
    snapshot_df = index.read()
    index.upsert(make_df(spark, schema, [(0, "en", 3)]), "a")
    joined_df = snapshot_df.join(
        index.read().withColumnRenamed("doc_count", "now"), ["window_start_ms", "lang"]
    )
    assert collect_sorted_rows(joined_df) == [(0, "", 2, 2), (0, "en", 5, 3)]


def test_materialize_writes_under_shared_root(spark):
    assert all(
        get_shared_root(spark).removeprefix("file:") in file
        for file in materialize(spark.range(3)).inputFiles()
    )


def test_shared_root_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_root(SimpleNamespace(conf={}, sparkContext=context))


def test_temporary_folder_is_deleted_on_exit(spark):
    with temporary_folder(spark, "test") as folder:
        assert Path(folder.removeprefix("file:")).is_dir()
    assert not Path(folder.removeprefix("file:")).exists()


def test_scoped_conf_restores_previous_values(spark):
    with scoped_conf(
        spark,
        {"spark.sql.shuffle.partitions": "3", "spark.sql.files.maxRecordsPerFile": "1"},
    ):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "3"
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
    assert spark.conf.get("spark.sql.files.maxRecordsPerFile", None) is None


def test_materialized_result_survives_workspace_cleanup(spark):
    with workspace(spark) as scratch:
        result_df = materialize(scratch.store(spark.range(3)))
    assert (
        not Path(scratch.folder.removeprefix("file:")).exists()
        and result_df.count() == 3
    )


def test_commit_conflict_retries_with_next_version(spark, tmp_path):
    log = CommitLog(spark, str(tmp_path))
    attempted_versions = []

    def write_with_conflict(path, version):
        if not attempted_versions:
            log.append(lambda *_: None, "quick")
        attempted_versions.append(version)

    log.append(write_with_conflict, "slow")
    log.append(write_with_conflict, "slow")
    assert (attempted_versions, log.last(), log.has("quick"), log.has("other")) == (
        [1, 2],
        2,
        True,
        False,
    )


def test_compacted_commits_count_each_batch_exactly_once(spark, tmp_path):
    totals = KeyedTable(
        spark, str(tmp_path), "id bigint", lambda df: df.agg(F.sum("id").alias("id"))
    )
    for batch_id in range(17):
        totals.upsert(
            spark.range(2**batch_id, 2**batch_id + 1, numPartitions=1),
            f"batch-{batch_id}",
        )
        if batch_id == 9:
            assert (collect_sorted_rows(totals.read()), len(totals.folders())) == (
                [(2**10 - 1,)],
                3,
            )
            totals.compact()
    assert (collect_sorted_rows(totals.read()), len(totals.folders())) == (
        [(2**17 - 1,)],
        3,
    )


def test_read_scans_few_folders_after_thousands_of_commits(spark, tmp_path):
    log = CommitLog(spark, str(tmp_path))
    for version in range(1, 3601):
        Path(log.path(version)).mkdir()
    expected_versions = [3600, 3592, *range(3584, 0, -512)]
    assert KeyedTable(spark, log.root, "id bigint", lambda df: df).folders() == list(
        map(log.path, expected_versions)
    )
    assert [
        len(files.glob_paths(spark, log.pattern_up_to(version)))
        for version in (1, 99, 2047)
    ] == [1, 99, 2047]


def test_index_keeps_latest_write_when_clock_moves_backwards(
    spark, tmp_path, monkeypatch
):
    index = FolderIndex(spark, str(tmp_path))
    schema = "window_start_ms bigint, lang string, doc_count bigint"
    index.upsert(make_df(spark, schema, [(0, "en", 5)]))
    monkeypatch.setattr(time, "time_ns", lambda: 0)
    index.upsert(make_df(spark, schema, [(0, "en", 3)]))
    assert collect_sorted_rows(index.read()) == [(0, "en", 3)]


@pytest.mark.parametrize("size", [0, 2, 4, 9001])
def test_replay_produces_expected_batch_count_and_preserves_order(
    spark, tmp_path, size
):
    batches = []
    with in_order(spark.range(size).repartition(3), 4, ["id DIV 5000", "id"]) as replay:
        writer = stream_files(spark, replay.path, "parquet", "id bigint").writeStream
        writer = writer.foreachBatch(
            lambda batch_df, _: batches.append(collect_sorted_rows(batch_df))
        )
        replay.play(writer.start(checkpointLocation=str(tmp_path)))
    assert len(batches) == min(size, 4)
    assert [row_id for batch in batches for (row_id,) in batch] == list(range(size))


@pytest.mark.parametrize(("size", "stored_files"), [(4, 1), (901, 1), (901, 9)])
def test_table_is_copied_only_when_it_has_fewer_files_than_batches(
    spark, tmp_path, size, stored_files
):
    source_path = str(tmp_path / "feed_lines.parquet")
    batches = []
    feed_lines(spark, [""] * size).repartition(stored_files).write.parquet(source_path)
    with in_any_batches(spark, str(tmp_path), "feed_lines", 4) as (
        path,
        files_per_batch,
    ):
        writer = stream_files(
            spark, path, "parquet", "line_id bigint", files_per_batch
        ).writeStream
        writer = writer.trigger(availableNow=True).foreachBatch(
            lambda batch_df, _: batches.append(collect_sorted_rows(batch_df))
        )
        writer.start(checkpointLocation=str(tmp_path / "checkpoint")).awaitTermination()
    assert (path == source_path) == (stored_files >= 4) and len(
        list(filter(None, batches))
    ) >= 4
    assert sorted(line_id for batch in batches for (line_id,) in batch) == list(
        range(size)
    )
