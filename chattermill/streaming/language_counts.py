"""Language statistics that handle late and duplicate messages differently from the main ETL job."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chattermill.operators.messages import parse_messages, filter_valid
from chattermill.operators.windows import tumbling_windows
from chattermill.settings import Settings
from chattermill.sinks.batch_log import BatchLog
from chattermill.sinks.index import open_stats_index
from chattermill.sinks.keyed_table import KeyedTable
from chattermill.sources.topics import message_topic
from chattermill.storage.commits import CommitFolder
from chattermill.streaming.control import Run, cached, coalesce_by_size
from chattermill.streaming.event_time import (
    count_by_window,
    assign_windows,
    with_watermark,
)

_COUNTS_SCHEMA = "window_start_ms bigint, lang string, doc_count bigint"
_LATE_RECORDS_SCHEMA = """
    record_id bigint, partition_id bigint, log_offset bigint, lang string,
    event_ms bigint, window_start_ms bigint, watermark_ms bigint, payload string
"""


def start_corrected_counts(
    spark: SparkSession, settings: Settings, drain: bool = False
) -> StreamingQuery:
    """Upsert counts into the index as they change, accepting late data within the correction period."""
    messages = filter_valid(
        parse_messages(message_topic(spark, settings).stream())
    ).select("event_ms", "lang")
    windowed = assign_windows(
        with_watermark(messages, settings.correction_ms),
        tumbling_windows(settings.step_ms),
    )
    run = Run.resume(spark, settings, "corrected-counts")
    return _start_indexing(count_by_window(windowed, ["lang"]), run, "update", drain)


def start_distinct_counts(
    statuses: DataFrame, settings: Settings, drain: bool = False
) -> StreamingQuery:
    """Index distinct message counts for each closed window, given a stream with the ``statuses`` schema.

    Duplicates share an event time, so an ID is evicted from state once the watermark passes its window:
    any further duplicates are dropped as late. Deduplication uses an aggregation which, unlike
    ``dropDuplicates``, combines rows before the shuffle, so heavily duplicated IDs do not cause skew.
    """
    messages = statuses.selectExpr(
        "status_id", "timestamp_ms AS event_ms", "author.lang"
    ).filter(F.isnotnull("lang"))
    windowed = assign_windows(
        with_watermark(messages, settings.watermark_delay_ms),
        tumbling_windows(settings.step_ms),
    )
    deduplicated = windowed.groupBy(
        "window", "window_start_ms", "lang", "status_id"
    ).count()
    run = Run.resume(statuses.sparkSession, settings, "distinct-counts")
    return _start_indexing(
        count_by_window(deduplicated, ["lang"]), run, "append", drain
    )


def _start_indexing(
    counts: DataFrame, run: Run, output_mode: str, drain: bool
) -> StreamingQuery:
    index = open_stats_index(run.spark, run.settings)

    def upsert_batch(batch: DataFrame, batch_id: int) -> None:
        # Filter out null languages only here. Spark would push an earlier filter below the
        # watermark operator, and these messages must still advance the watermark.
        with cached(
            batch.filter(F.isnotnull("lang")).withColumnRenamed("n", "doc_count")
        ) as documents:
            # Always run the count: a batch must update its state even if it is already indexed.
            if row_count := documents.count():
                index.upsert(
                    coalesce_by_size(documents, row_count), run.label(batch_id)
                )

    return run.start(
        counts.writeStream.outputMode(output_mode).foreachBatch(upsert_batch),
        "counts",
        drain,
    )


class LosslessCountsJob:
    """Counts messages per language and window, routing late records to a side table.

    Spark does not expose the rows dropped by a watermark. This job therefore logs the maximum event
    time after each batch and uses it to split the next batch into on-time and late records, so every
    message with a language is either counted in its window or written to the side table.
    """

    def __init__(self, spark: SparkSession, settings: Settings) -> None:
        self.settings = settings
        self.topic = message_topic(spark, settings)
        self.run = Run.resume(spark, settings, "lossless-counts")
        output_dir = settings.folder(self.run.job, self.run.name)
        self.counts = KeyedTable(
            spark, f"{output_dir}/counts", _COUNTS_SCHEMA, _sum_counts
        )
        self._too_late = CommitFolder(spark, f"{output_dir}/too-late")
        self._clock = BatchLog(spark, f"{output_dir}/clock")

    def start(self, drain: bool = False) -> StreamingQuery:
        """Start the job. With ``drain``, it stops once it has caught up with the topic."""
        messages = filter_valid(parse_messages(self.topic.stream())).drop("text")
        return self.run.start(
            messages.writeStream.foreachBatch(self._divide), "divide", drain
        )

    def too_late(self) -> DataFrame:
        """Return the late records, each with its payload and the watermark in effect when it arrived."""
        return self._too_late.read(_LATE_RECORDS_SCHEMA)

    def _divide(self, messages: DataFrame, batch_id: int) -> None:
        batch_label = self.run.label(batch_id)
        previous_max_ms = (
            self._clock.entry(self.run.label(batch_id - 1))["newest_ms"]
            if batch_id
            else None
        )
        previous_max_col = F.lit(previous_max_ms).cast("bigint")
        watermark = previous_max_col - self.settings.watermark_delay_ms
        window_start = tumbling_windows(self.settings.step_ms).last_start("event_ms")
        is_late = F.coalesce(
            window_start <= watermark - self.settings.step_ms, F.lit(False)
        ) & F.isnotnull("lang")
        flagged = messages.select(
            *["record_id", "partition_id", "log_offset", "lang", "event_ms"],
            window_start.alias("window_start_ms"),
            watermark.alias("watermark_ms"),
            F.when(is_late, F.col("payload")).alias("payload"),
            is_late.alias("is_late"),
        )
        with cached(flagged):
            max_event_ms, late_count = flagged.agg(
                F.greatest(F.max("event_ms"), previous_max_col), F.count_if("is_late")
            ).first()
            on_time = flagged.filter("lang is not null and not is_late").withColumn(
                "doc_count", F.lit(1)
            )
            self.counts.upsert(_sum_counts(on_time), batch_label)
            if late_count:
                self._too_late.add(
                    flagged.filter("is_late").drop("is_late").write.parquet, batch_label
                )
        self._clock.record(batch_label, {"newest_ms": max_event_ms})


def _sum_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("window_start_ms", "lang").agg(
        F.sum("doc_count").alias("doc_count")
    )
