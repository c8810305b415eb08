"""Retractions for downstream consumers, produced by matching messages to delete notices in either arrival order."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chattermill.operators.feed import extract_delete_notices, extract_statuses_with_id
from chattermill.settings import Settings
from chattermill.sinks.keyed_table import KeyedTable
from chattermill.sources.feed import stream_feed
from chattermill.sources.topics import open_topic
from chattermill.streaming.control import Run, cached, coalesce_by_size
from chattermill.streaming.event_time import with_watermark

JOB = "retractions"

_RETRACTION_SCHEMA = (
    "line_id bigint, status_id bigint, notice_line_id bigint, lag_ms bigint"
)
_NOTICE_SCHEMA = (
    "status_id bigint, notice_us bigint, notice_ms bigint, notice_line_id bigint"
)
_NUM_SALT_BUCKETS = 8


class RetractionJob:
    """Publishes one retraction per message line that has a delete notice within the horizon, before or after it.

    A stream-stream semi join buffers unmatched lines in state, emits each message once on its first match, and
    evicts rows behind the watermark. The join key is salted to spread duplicates of a message across tasks.
    Recent notices are also stored in a small table, used to look up the earliest notice for each matched message.
    """

    def __init__(self, spark: SparkSession, settings: Settings) -> None:
        self.settings = settings
        self.feed = stream_feed(spark, settings)
        self.topic = open_topic(spark, settings, settings.retractions_topic)
        self.run = Run.resume(spark, settings, JOB)

    def start(self, drain: bool = False) -> StreamingQuery:
        """Start the job from its last checkpoint. With ``drain``, it stops once it has caught up with the feed."""
        messages = self._clocked(extract_statuses_with_id(self.feed))
        notices = self._clocked(extract_delete_notices(self.feed))
        salted_notices = notices.selectExpr(
            "status_id AS named_id",
            "received_us AS notice_us",
            "event_time AS notice_time",
            f"explode(sequence(0, {_NUM_SALT_BUCKETS - 1})) AS salt",
        )
        horizon = f"INTERVAL {self.settings.retraction_horizon_ms} MILLISECONDS"
        join_condition = F.expr(
            f"""
            status_id = named_id AND pmod(hash(line_id, received_us), {_NUM_SALT_BUCKETS}) = salt
            AND event_time >= notice_time - {horizon} AND event_time <= notice_time + {horizon}"""
        )
        matched = messages.join(
            salted_notices, join_condition & self._within_horizon(), "left_semi"
        )
        lines = matched.withColumn("is_notice", F.lit(False)).unionByName(
            notices.withColumn("is_notice", F.lit(True))
        )
        return self.run.start(
            lines.drop("event_time").writeStream.foreachBatch(self._publish),
            "match",
            drain,
        )

    def retractions(self) -> DataFrame:
        """Return the published retractions: the message's ``line_id`` and ``status_id``, ``notice_line_id`` and ``lag_ms``."""
        return (
            self.topic.read()
            .select(F.from_json("payload", _RETRACTION_SCHEMA).alias("retraction"))
            .select("retraction.*")
        )

    def _clocked(self, lines: DataFrame) -> DataFrame:
        events = lines.selectExpr(
            "line_id",
            "status_id",
            "unix_micros(received_at) AS received_us",
            "unix_millis(received_at) AS event_ms",
        )
        # Add 1 ms: Spark treats a row exactly at the watermark as late, and the next batch may start in that millisecond.
        return with_watermark(events, self.settings.watermark_delay_ms + 1)

    def _within_horizon(self) -> Column:
        return (
            F.abs(F.col("notice_us") - F.col("received_us"))
            <= 1000 * self.settings.retraction_horizon_ms
        )

    def _publish(self, lines: DataFrame, batch_id: int) -> None:
        batch_label = self.run.label(batch_id)
        with cached(lines):
            batch_stats = lines.selectExpr(
                "count_if(is_notice)", "count_if(NOT is_notice)", "min(event_ms)"
            )
            notice_count, matched_count, earliest_ms = batch_stats.first()
            if not notice_count and not matched_count:
                return
            lookback_ms = (
                self.settings.retraction_horizon_ms + self.settings.watermark_delay_ms
            )
            notice_table = self._notices_since(earliest_ms - lookback_ms)
            if notice_count:
                new_notices = lines.filter("is_notice").selectExpr(
                    "status_id",
                    "received_us AS notice_us",
                    "event_ms AS notice_ms",
                    "line_id AS notice_line_id",
                )
                notice_table.upsert(
                    coalesce_by_size(new_notices, notice_count), batch_label
                )
            if matched_count:
                self.topic.publish(
                    self._retracted(lines.filter("NOT is_notice"), notice_table.read()),
                    batch_label,
                )

    def _notices_since(self, cutoff_ms: int) -> KeyedTable:
        def merge(notices: DataFrame) -> DataFrame:
            grouped = notices.filter(F.col("notice_ms") >= cutoff_ms).groupBy(
                "status_id", "notice_us", "notice_ms"
            )
            return grouped.agg(F.min("notice_line_id").alias("notice_line_id"))

        return KeyedTable(
            self.run.spark,
            self.settings.folder(JOB, self.run.name, "notices"),
            _NOTICE_SCHEMA,
            merge,
        )

    def _retracted(self, matched: DataFrame, notices: DataFrame) -> DataFrame:
        join_keys = ["status_id", "received_us"]
        earliest_notices = (
            matched.select(*join_keys)
            .distinct()
            .join(notices, "status_id")
            .filter(self._within_horizon())
            .groupBy(*join_keys)
            .agg(
                F.min(F.struct("notice_us", "notice_line_id", "notice_ms")).alias(
                    "notice"
                )
            )
        )
        retraction = "struct(line_id, status_id, notice.notice_line_id, notice.notice_ms - event_ms AS lag_ms)"
        return matched.join(earliest_notices, join_keys).selectExpr(
            "status_id AS record_id", f"to_json({retraction}) AS payload"
        )
