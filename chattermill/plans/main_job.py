"""Queries that run the main ETL job on the stored topic: all sinks, single sinks, resume and replay.

All results are read back from the job's sinks. A window is included once the maximum event time
has passed the window end by the watermark delay.
"""

import functools
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chattermill.functions.formats import parse_top_words_entries
from chattermill.functions.json_values import as_declared_type, as_text
from chattermill.functions.times import MINUTE_MS, floor_to, parse_created_at
from chattermill.operators.messages import (
    INTEGER,
    STRING,
    parse_archived_messages,
    filter_countable,
    json_object_schema,
    parse_messages,
)
from chattermill.plans.staging import (
    STOP_AT,
    deliveries,
    word_state_settings,
    write_job_properties,
)
from chattermill.settings import ARCHIVE, STATS, WORDS
from chattermill.sinks.archive import CURRENT
from chattermill.sources.minute_folders import read_minute_folders
from chattermill.sources.tables import table_path
from chattermill.storage import files
from chattermill.storage.scratch import materialize, new_folder
from chattermill.streaming.etl import EtlJob, run_etl
from chattermill.streaming.ingest import run_ingest

TABLE = "topic_records"


def etl_three_sinks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main job and return archived lines per event minute, language counts per window, and top words."""
    job = _run_on_stored_topic(
        spark, data_dir, **word_state_settings(spark, data_dir, TABLE)
    )
    return _union_with_label(
        "sink",
        {
            ARCHIVE: _read_archive_counts(job),
            STATS: _read_index_counts(job),
            WORDS: _read_top_word_counts(job),
        },
    )


def archive_english(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the archive branch and return each archived message's ID, event time and text."""
    job = _run_on_stored_topic(spark, data_dir, outputs=ARCHIVE)
    return parse_archived_messages(job.archive.lines()).select(
        "status_id", "event_ms", "text"
    )


def language_stats_to_index(
    spark: SparkSession, data_dir: str, stop_at: datetime = STOP_AT
) -> DataFrame:
    """Run the statistics branch across a restart and return the index."""
    for settings in deliveries(spark, data_dir, stop_at, outputs=STATS):
        job = EtlJob(spark, settings).drain()
    return job.index.read()


def trending_words_to_topic(
    spark: SparkSession, data_dir: str, stop_at: datetime = STOP_AT
) -> DataFrame:
    """Run the top-words branch across a restart and return the published messages."""
    for settings in deliveries(
        spark,
        data_dir,
        stop_at,
        outputs=WORDS,
        **word_state_settings(spark, data_dir, TABLE),
    ):
        job = EtlJob(spark, settings).drain()
    return (
        job.words_topic.read()
        .select("record_id", "payload")
        .toDF("label_ms", "message")
    )


def etl_resume_after_stop(
    spark: SparkSession, data_dir: str, stop_at: datetime = STOP_AT
) -> DataFrame:
    """Stop and resume the main job, and return each output's size at the stop (delivery 1) and the end (delivery 2).

    The final sizes are measured after an extra restart with no new records, which must be a no-op.
    """
    sizes = {}
    delivery_settings = deliveries(
        spark, data_dir, stop_at, **word_state_settings(spark, data_dir, TABLE)
    )
    for delivery_number, settings in enumerate(delivery_settings, start=1):
        job = EtlJob(spark, settings).drain()
        sizes[delivery_number] = _output_sizes(
            job if delivery_number == 1 else job.drain()
        )
    return _union_with_label("delivery", sizes)


def etl_replay_from_start(
    spark: SparkSession, data_dir: str, stop_at: datetime = STOP_AT
) -> DataFrame:
    """Stop the main job, replay the full topic into its sinks, and return counts before (``first_n``) and after."""
    run_counts = []
    for settings in deliveries(spark, data_dir, stop_at, outputs=f"{ARCHIVE},{STATS}"):
        job = EtlJob(spark, settings, replay=True).drain()
        run_counts.append(
            _union_with_label(
                "sink",
                {ARCHIVE: _read_archive_counts(job), STATS: _read_index_counts(job)},
            )
        )
    first_df, replayed_df = run_counts
    return replayed_df.join(
        first_df.withColumnRenamed("n", "first_n"), ["sink", "at_ms", "item"], "left"
    )


def etl_custom_statistics(
    spark: SparkSession, data_dir: str, stop_at: datetime = STOP_AT
) -> DataFrame:
    """Run the main job across a restart, with hooks that sum followers per time zone and ``created_at`` window."""
    followers = F.zeroifnull(as_declared_type("fields.user.followers_count", INTEGER))
    hooks = {
        "fields": json_object_schema(
            created_at=STRING,
            user=json_object_schema(time_zone=STRING, followers_count=INTEGER),
        ),
        "event_time": parse_created_at(as_declared_type("fields.created_at", STRING)),
        "key": as_text("fields.user.time_zone"),
        "aggregates": {"followers": F.try_sum(followers)},
        "document": F.expr(
            "struct(window_start_ms AS `window-start`, key AS `time-zone`, n AS messages, followers)"
        ),
    }
    for settings in deliveries(spark, data_dir, stop_at, outputs=STATS):
        job = EtlJob(spark, settings, **hooks).drain()
    documents_df = job.index.read_documents(
        "`window-start` bigint, `time-zone` string, messages bigint, followers bigint"
    )
    return documents_df.toDF("window_start_ms", "time_zone", "messages", "followers")


def archive_for_outside_readers(
    spark: SparkSession, data_dir: str, stop_at: datetime = STOP_AT
) -> DataFrame:
    """Count the lines per event time visible at the archive's fixed path after a run, a replay and a resume."""
    path = new_folder(spark, "archive")

    def snapshot_line_counts() -> DataFrame:
        lines_df = read_minute_folders(
            spark, f"{path}/{files.read_text(spark, f'{path}/{CURRENT}').strip()}"
        )
        return materialize(
            parse_archived_messages(lines_df)
            .groupBy("event_ms")
            .agg(F.count("*").alias("lines"))
        )

    stage_counts = {}
    delivery_settings = deliveries(
        spark, data_dir, stop_at, outputs=ARCHIVE, sinkPath=path
    )
    for settings, stages in zip(
        delivery_settings, [("run", "replay"), ("resume",)], strict=True
    ):
        for stage in stages:
            EtlJob(spark, settings, replay=stage == "replay").drain()
            stage_counts[stage] = snapshot_line_counts()
    return _union_with_label("stage", stage_counts)


def ingest_then_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ingest and ETL jobs from one properties file and return the record count at each pipeline stage."""
    feed_config = {
        "feed.path": table_path(data_dir, "feed_lines"),
        "feed.format": "parquet",
    }
    properties_path = write_job_properties(
        spark,
        data_dir,
        "feed_lines",
        feed_config | word_state_settings(spark, data_dir, "feed_lines"),
    )
    ingest = run_ingest(spark, properties_path, drain=True)
    etl = run_etl(spark, properties_path, drain=True)
    row_count = F.count("*").alias("n")
    stage_counts = {
        "read": ingest.totals().select(F.col("lines").alias("n")),
        "published": etl.topic.read().agg(row_count),
        "quarantined": etl.quarantined().agg(row_count),
        "counted": filter_countable(parse_messages(etl.topic.read())).agg(row_count),
        "archived": etl.archive.lines().agg(row_count),
        "documents": etl.index.read().agg(row_count),
        "indexed": etl.index.read().agg(F.zeroifnull(F.sum("doc_count")).alias("n")),
        "top_lists": etl.words_topic.read().agg(row_count),
    }
    return _union_with_label("stage", stage_counts)


def _run_on_stored_topic(spark: SparkSession, data_dir: str, **chosen: str) -> EtlJob:
    properties_path = write_job_properties(
        spark, data_dir, TABLE, {"topic.path": table_path(data_dir, TABLE), **chosen}
    )
    return run_etl(spark, properties_path, drain=True)


def _read_archive_counts(job: EtlJob) -> DataFrame:
    messages_df = parse_messages(job.archive.lines(), "line")
    return (
        messages_df.groupBy(floor_to("event_ms", MINUTE_MS), "lang")
        .count()
        .toDF("at_ms", "item", "n")
    )


def _read_index_counts(job: EtlJob) -> DataFrame:
    return job.index.read().toDF("at_ms", "item", "n")


def _read_top_word_counts(job: EtlJob) -> DataFrame:
    return (
        job.words_topic.read()
        .select("record_id", F.inline(parse_top_words_entries("payload")))
        .toDF("at_ms", "item", "n")
    )


def _output_sizes(job: EtlJob) -> DataFrame:
    total = F.zeroifnull(F.sum("n"))
    sizes = {
        ARCHIVE: job.archive.lines().agg(F.count("*"), F.count("*")),
        STATS: _read_index_counts(job).agg(F.count("*"), total),
        WORDS: _read_top_word_counts(job).agg(F.count_distinct("at_ms"), total),
    }
    return _union_with_label(
        "sink",
        {sink: size_df.toDF("items", "total") for sink, size_df in sizes.items()},
    )


def _union_with_label(name: str, dfs_by_label: dict[object, DataFrame]) -> DataFrame:
    """Union the DataFrames, adding a leading column called ``name`` that holds each one's label."""
    labeled_dfs = [
        df.select(F.lit(label).alias(name), "*") for label, df in dfs_by_label.items()
    ]
    return functools.reduce(DataFrame.unionByName, labeled_dfs)
