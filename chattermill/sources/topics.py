"""Message topics, backed by Kafka or a directory of Parquet files.

Both backends return records with the ``topic_records`` schema, and both publish rows of
``record_id`` (the nullable message key) and ``payload``.
"""

import bisect
import json
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chattermill.session import cores
from chattermill.settings import Settings
from chattermill.sources.tables import SCHEMAS, stream_glob, stream_table
from chattermill.storage import files
from chattermill.storage.commits import CommitFolder, CommitLog

_RECORD_SCHEMA = SCHEMAS["topic_records"]
# monotonically_increasing_id stores the row number within a task in the lower 33 bits.
_ROWS_PER_TASK = 1 << 33
# Small row groups let several tasks parse one file. Payloads rarely repeat, so dictionary encoding is disabled.
_PAYLOAD_WRITE_OPTIONS = {
    "parquet.block.row.count.limit": 10_000,
    "parquet.enable.dictionary": False,
}
_BATCH_RECORDS_PER_CORE = 250_000
_FIRST_OFFSETS_FILE = "_first-offsets.json"
_CUMULATIVE_BYTES_FILE = "_bytes-so-far"


@dataclass(frozen=True)
class FolderTopic:
    """A file-based topic. Batch writes are atomic, and idempotent per label."""

    spark: SparkSession
    path: str
    batch_files: int | None = None
    partitions: int | None = None

    def stream(self, up_to: int | None = None) -> DataFrame:
        """Stream records from the beginning, limited to the first ``up_to`` commits if given."""
        if not files.exists(self.spark, self.path):
            files.make_folder(self.spark, self.path)
        if up_to:
            records_df = stream_glob(
                self.spark, self._log.pattern_up_to(up_to), "parquet", _RECORD_SCHEMA
            )
        else:
            records_df = stream_table(
                self.spark, self.path, "topic_records", self.batch_files
            )
        return (
            records_df.repartition(self.partitions, "partition_id", "log_offset")
            if self.partitions
            else records_df
        )

    def read(self) -> DataFrame:
        """Read all records published so far."""
        if files.is_file(self.spark, self.path):
            return self.spark.read.schema(_RECORD_SCHEMA).parquet(self.path)
        return CommitFolder(self.spark, self.path).read(_RECORD_SCHEMA)

    def publish(self, messages_df: DataFrame, label: str | None = None) -> None:
        """Publish messages. Each task writes one topic partition, continuing from that partition's last offset."""

        def write_commit(path: str, commit_id: int) -> None:
            offsets_json = json.dumps(self._next_offsets(commit_id - 1))
            partition = F.spark_partition_id()
            base_offset = F.try_element_at(
                F.from_json(F.lit(offsets_json), "map<string, bigint>"),
                partition.cast("string"),
            )
            records_df = messages_df.select(
                F.col("record_id").cast("bigint"),
                partition.cast("bigint").alias("partition_id"),
                (
                    F.zeroifnull(base_offset)
                    + F.monotonically_increasing_id() % _ROWS_PER_TASK
                ).alias("log_offset"),
                F.current_timestamp().alias("appended_at"),
                "payload",
            )
            self._write(records_df, path, commit_id)
            files.write_text(self.spark, f"{path}/{_FIRST_OFFSETS_FILE}", offsets_json)

        self._log.append(write_commit, label)

    def restore(self, records_df: DataFrame, label: str | None = None) -> None:
        """Append stored records to the topic, preserving their partitions, offsets and timestamps."""
        self._log.append(
            lambda path, commit_id: self._write(records_df, path, commit_id), label
        )

    def next_stop(self, after: int, batch_bytes: int) -> int | None:
        """Return the commit where a batch following ``after`` reaches ``batch_bytes``; None if it takes the rest."""
        last_commit = self._log.last()
        target_bytes = self._bytes_up_to(after) + batch_bytes
        end_commit = bisect.bisect_left(
            range(last_commit), target_bytes, lo=after + 1, key=self._bytes_up_to
        )
        return end_commit if end_commit < last_commit else None

    @property
    def _log(self) -> CommitLog:
        return CommitLog(self.spark, self.path)

    def _write(self, records_df: DataFrame, path: str, commit_id: int) -> None:
        records_df.write.options(**_PAYLOAD_WRITE_OPTIONS).parquet(path)
        cumulative_bytes = self._bytes_up_to(commit_id - 1) + files.size_of(
            self.spark, path
        )
        files.write_text(
            self.spark, f"{path}/{_CUMULATIVE_BYTES_FILE}", str(cumulative_bytes)
        )

    def _bytes_up_to(self, commit_id: int) -> int:
        return (
            int(
                files.read_text(
                    self.spark, f"{self._log.path(commit_id)}/{_CUMULATIVE_BYTES_FILE}"
                )
            )
            if commit_id
            else 0
        )

    def _next_offsets(self, commit_id: int) -> dict[str, int]:
        """Return each partition's next offset after a commit, scanning back only to the latest ``publish`` commit."""
        offsets, paths = {}, []
        for path in map(self._log.path, range(commit_id, 0, -1)):
            paths.append(path)
            if files.exists(self.spark, f"{path}/{_FIRST_OFFSETS_FILE}"):
                offsets = json.loads(
                    files.read_text(self.spark, f"{path}/{_FIRST_OFFSETS_FILE}")
                )
                break
        if paths:
            max_offsets_df = (
                self.spark.read.load(paths, "parquet", _RECORD_SCHEMA)
                .groupBy("partition_id")
                .max("log_offset")
            )
            offsets |= {
                str(partition): max_offset + 1
                for partition, max_offset in max_offsets_df.collect()
            }
        return offsets


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires the ``spark-sql-kafka-0-10`` package.

    Spark writes to Kafka with at-least-once semantics. A resent message keeps its key, if it has one.
    """

    spark: SparkSession
    name: str
    settings: Settings

    def client_options(self) -> dict[str, str]:
        """Return the Kafka options shared by readers and writers."""
        return {
            "kafka.bootstrap.servers": self.settings.require("brokers"),
            **self.settings.options_for("kafka."),
        }

    def stream_options(self) -> dict[str, str]:
        """Return the streaming source options."""
        options = {
            **self.client_options(),
            "subscribe": self.name,
            "startingOffsets": self.settings.first_offsets,
            "maxOffsetsPerTrigger": self.settings.batch_records
            or cores(self.spark) * _BATCH_RECORDS_PER_CORE,
            "minPartitions": self.settings.source_partitions,
        }
        return {key: str(value) for key, value in options.items() if value}

    def stream(self) -> DataFrame:
        """Stream records from the topic."""
        return from_kafka(
            self.spark.readStream.format("kafka")
            .options(**self.stream_options())
            .load()
        )

    def read(self) -> DataFrame:
        """Read all records still retained by the brokers."""
        return from_kafka(
            self.spark.read.format("kafka")
            .options(**self.client_options(), subscribe=self.name)
            .load()
        )

    def publish(self, messages_df: DataFrame, label: str | None = None) -> None:
        """Publish messages. The label is unused because Kafka cannot report whether a batch was already written."""
        to_kafka(messages_df).write.format("kafka").options(
            **self.client_options(), topic=self.name
        ).save()

    def restore(self, records_df: DataFrame, label: str | None = None) -> None:
        """Send stored records to their original partitions, in offset order."""
        sorted_df = records_df.repartition("partition_id").sortWithinPartitions(
            "partition_id", "log_offset"
        )
        kafka_df = to_kafka(
            sorted_df, F.col("partition_id").cast("int").alias("partition")
        )
        kafka_df.write.format("kafka").options(
            **self.client_options(), topic=self.name
        ).save()


Topic = FolderTopic | KafkaTopic


def from_kafka(kafka_df: DataFrame) -> DataFrame:
    """Convert Kafka source rows to the ``topic_records`` schema."""
    return kafka_df.select(
        F.col("key").cast("string").try_cast("bigint").alias("record_id"),
        F.col("partition").cast("bigint").alias("partition_id"),
        F.col("offset").alias("log_offset"),
        F.col("timestamp").alias("appended_at"),
        F.col("value").cast("string").alias("payload"),
    )


def to_kafka(df: DataFrame, *extra_cols: Column) -> DataFrame:
    """Convert messages to rows for the Kafka sink, which encodes strings as UTF-8."""
    return df.select(
        F.col("record_id").cast("string").alias("key"),
        F.col("payload").alias("value"),
        *extra_cols,
    )


def message_topic(spark: SparkSession, settings: Settings) -> Topic:
    """Return the topic that the ingest job writes and the main job reads."""
    return open_topic(spark, settings, settings.topic, settings.topic_path)


def words_topic(spark: SparkSession, settings: Settings) -> Topic:
    """Return the topic for top-words messages."""
    return open_topic(spark, settings, settings.require("words_topic"))


def retry_topic(spark: SparkSession, settings: Settings) -> Topic:
    """Return the topic for repaired records, defaulting to the message topic."""
    return (
        open_topic(spark, settings, settings.retry_topic)
        if settings.retry_topic
        else message_topic(spark, settings)
    )


def open_topic(
    spark: SparkSession, settings: Settings, name: str, path: str | None = None
) -> Topic:
    """Open the topic at ``path`` if given, otherwise the named topic on the brokers or in the work directory."""
    if settings.brokers and not path:
        return KafkaTopic(spark, name, settings)
    return FolderTopic(
        spark,
        path or settings.folder("topics", name),
        settings.batch_files,
        settings.source_partitions,
    )
