"""Ingest job: reads the raw feed and publishes to the message topic."""

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chattermill.operators.feed import classify_lines, is_corrupt, is_publishable
from chattermill.settings import Settings, load_settings
from chattermill.sinks.batch_log import BatchLog
from chattermill.sources.feed import stream_feed
from chattermill.sources.topics import message_topic
from chattermill.storage.commits import CommitFolder
from chattermill.streaming.control import Run, cached, small_scan_tasks, await_queries
from chattermill.streaming.monitoring import ThroughputReporter

JOB = "ingest"

_QUARANTINE_SCHEMA = "line_id bigint, received_at timestamp, line string, reason string"
_LOG_SCHEMA = """
    run string, batch_id bigint, lines bigint, kept bigint, quarantined bigint,
    kept_bytes bigint, longest_bytes bigint, seconds double, kept_per_s double
"""


class IngestJob:
    """Publishes feed lines that are JSON objects with a ``text`` field, without modifying them.

    Blank lines and notices are dropped, and lines that are not JSON objects are quarantined.
    Metrics are logged for every batch. The job resumes from its last checkpoint.
    """

    def __init__(self, spark: SparkSession, settings: Settings) -> None:
        self.feed = stream_feed(spark, settings)
        self.topic = message_topic(spark, settings)
        self.run = Run.resume(spark, settings, JOB)
        self._quarantine = CommitFolder(spark, settings.folder(JOB, "quarantine"))
        self._log = BatchLog(spark, settings.folder(JOB, "batches"))
        self._report = ThroughputReporter(settings.report_every)

    def start(self, drain: bool = False) -> StreamingQuery:
        """Start the job. With ``drain``, it stops once it has caught up with the feed."""
        return self.run.start(
            classify_lines(self.feed).writeStream.foreachBatch(self._publish),
            "publish",
            drain,
        )

    def quarantined(self) -> DataFrame:
        """Return the quarantined lines with their rejection reasons."""
        return self._quarantine.read(_QUARANTINE_SCHEMA)

    def batches(self) -> DataFrame:
        """Return per-batch metrics: line counts, bytes, duration and throughput."""
        return self._log.read(_LOG_SCHEMA)

    def totals(self) -> DataFrame:
        """Aggregate the metrics of all non-empty batches into a single row."""
        return (
            self.batches()
            .filter("lines > 0")
            .agg(
                *[
                    F.zeroifnull(F.sum(name)).alias(name)
                    for name in ("lines", "kept", "kept_bytes")
                ],
                F.max("longest_bytes").alias("longest_bytes"),
                F.count("*").alias("batches"),
                F.zeroifnull(F.try_divide(F.sum("kept"), F.sum("seconds"))).alias(
                    "kept_per_s"
                ),
            )
        )

    def _publish(self, lines: DataFrame, batch_id: int) -> None:
        start_time = time.perf_counter()
        batch_label = self.run.label(batch_id)
        payload_bytes = F.when(is_publishable(), F.octet_length("line"))
        with cached(lines):
            metrics = lines.agg(
                F.count("*").alias("lines"),
                F.count_if(is_publishable()).alias("kept"),
                F.count_if(is_corrupt()).alias("quarantined"),
                F.zeroifnull(F.sum(payload_bytes)).alias("kept_bytes"),
                F.max(payload_bytes).alias("longest_bytes"),
            ).first()
            if metrics.kept:
                self.topic.publish(
                    lines.filter(is_publishable())
                    .select("line_id", "line")
                    .toDF("record_id", "payload"),
                    batch_label,
                )
            if metrics.quarantined:
                self._quarantine.add(
                    lines.filter(is_corrupt())
                    .withColumnRenamed("kind", "reason")
                    .write.parquet,
                    batch_label,
                )
        elapsed_seconds = time.perf_counter() - start_time
        timing = {
            "seconds": elapsed_seconds,
            "kept_per_s": metrics.kept / elapsed_seconds,
        }
        self._log.record(
            batch_label,
            {"run": self.run.name, "batch_id": batch_id, **metrics.asDict(), **timing},
        )
        self._report.add(metrics.kept, metrics.kept_bytes)


def run_ingest(
    spark: SparkSession, properties_path: str, *, drain: bool = False
) -> IngestJob:
    """Run the ingest job from a properties file until it is stopped or, with ``drain``, until it has caught up."""
    job = IngestJob(spark, load_settings(spark, properties_path))
    with small_scan_tasks(spark):
        await_queries(job.start(drain))
    return job
