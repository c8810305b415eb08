"""Validate, repair and restore topics, and export them as tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chattermill.analytics.top_lists import parse_lists
from chattermill.analytics.trends import nest_top_words
from chattermill.functions.formats import top_words_message
from chattermill.functions.times import hour_name
from chattermill.operators.messages import (
    parse_archived_messages,
    decode_messages,
    find_undated_messages,
    filter_valid,
)
from chattermill.operators.running import with_row_number
from chattermill.session import cores
from chattermill.sinks.archive import to_single_line_json
from chattermill.sinks.shelves import ValidatedTable, write_with_quarantine
from chattermill.sources.topics import Topic
from chattermill.storage.commits import VersionedFolder
from chattermill.storage.scratch import materialize_with_metrics, workspace

NOT_WELL_FORMED = "not_well_formed"

_RESTORED_PER_CORE = 250_000


class InvalidTopicError(ValueError):
    """Raised when a topic contains a record that fails strict validation."""


def require_no_invalid_records(first_invalid: DataFrame) -> None:
    """Raise an error listing the partition, offset and reason of each ``find_first_invalid_records`` failure."""
    invalid_rows = (
        first_invalid.filter(F.isnotnull("reason")).orderBy("partition_id").collect()
    )
    errors = [
        f"partition {row.partition_id} at offset {row.stop_offset}: {row.reason}"
        for row in invalid_rows
    ]
    if errors:
        raise InvalidTopicError(
            f"nothing is published, because of bad records in {'; '.join(errors)}"
        )


def repair_timestamps(records: DataFrame) -> DataFrame:
    """Build retry records for messages quarantined for their event time, deriving a new one from ``created_at``.

    The new ``timestamp_ms`` is appended as the last key, overriding an out-of-range value but keeping it for auditing.
    Messages whose timestamp parses as 0 are valid and already archived, so they are excluded.
    """
    json_line = to_single_line_json("payload")
    payload = F.format_string(
        '%s,"timestamp_ms":"%d"}',
        F.left(json_line, F.length(json_line) - 1),
        "created_ms",
    )
    return (
        find_undated_messages(records)
        .filter(F.isnotnull("created_ms"))
        .select("record_id", payload.alias("payload"))
    )


def publish_repaired_records(records: DataFrame, retry_topic: Topic) -> int:
    """Publish the records from ``repair_timestamps`` that are not yet on the retry topic, and return their count."""
    sent = (
        retry_topic.read()
        .select("record_id", "payload")
        .filter(F.col("payload").rlike(r',"timestamp_ms":"-?\d+"\}\z'))
    )
    with workspace(records.sparkSession) as scratch:
        pending, metrics = scratch.store_measured(
            repair_timestamps(records).exceptAll(sent), size=F.count("*")
        )
        if metrics["size"]:
            retry_topic.publish(pending)
    return metrics["size"]


def restore_topic(
    lines: DataFrame, topic: Topic, num_partitions: int, quarantine: str
) -> None:
    """Publish an archive's valid lines to a topic, deduplicated and ordered by event time.

    Lines are assigned to partitions round-robin and published in chronological chunks, so a replay can consume them
    in bounded batches. The smallest ``line_id`` among duplicates, if any, becomes the record key. Invalid lines are
    written with their reasons as a new version under ``quarantine``. A rerun publishes only the missing records.
    Raises ``InvalidTopicError`` if the topic contains any other records.
    """
    spark = lines.sparkSession
    if "line_id" not in lines.columns:
        lines = lines.withColumn("line_id", F.lit(None).cast("bigint"))
    parsed = parse_archived_messages(lines)
    VersionedFolder(spark, quarantine).add(
        parsed.filter(F.isnotnull("reason"))
        .select(*lines.columns, "reason")
        .write.parquet
    )

    sort_keys = ["event_ms", "hash", "checksum"]
    hashed = filter_valid(parsed).withColumns(
        {"hash": F.xxhash64("line"), "checksum": F.crc32("line")}
    )
    deduped = hashed.groupBy(*sort_keys, "line").agg(
        F.min("line_id").alias("record_id")
    )
    with workspace(spark) as scratch:
        planned, metrics = scratch.store_measured(
            with_row_number(deduped, sort_keys, "place").selectExpr(
                "record_id",
                f"(place - 1) % {num_partitions} AS partition_id",
                f"(place - 1) DIV {num_partitions} AS log_offset",
                "current_timestamp() AS appended_at",
                "line AS payload",
            ),
            last_offset=F.max("log_offset"),
        )
        join_keys = ["partition_id", "log_offset", "payload"]
        existing = topic.read()
        if not existing.isEmpty():
            if not existing.join(planned, join_keys, "left_anti").isEmpty():
                raise InvalidTopicError(
                    "the topic to restore holds records that are not from this archive"
                )
            planned = scratch.store(
                planned.join(existing, join_keys, "left_anti").select(*planned.columns)
            )
        offsets_per_batch = max(cores(spark) * _RESTORED_PER_CORE // num_partitions, 1)
        for start_offset in range(
            0, (metrics["last_offset"] or 0) + 1, offsets_per_batch
        ):
            batch = planned.filter(
                F.col("log_offset").between(
                    start_offset, start_offset + offsets_per_batch - 1
                )
            )
            if not batch.isEmpty():
                topic.restore(batch)


def find_missing_top_words(ranked: DataFrame, published: DataFrame) -> DataFrame:
    """Build messages for the ``top_words`` lists missing from the top-words topic, up to its latest label.

    Later windows are left to the main job, which may still have them open.
    """
    labels, metrics = materialize_with_metrics(
        parse_lists(published).filter("well_formed").select("label_ms").distinct(),
        newest=F.max("label_ms"),
    )
    expected = nest_top_words(
        ranked.filter(F.col("label_ms") < F.lit(metrics["newest"]))
    )
    missing = expected.join(labels, "label_ms", "left_anti")
    return missing.select("label_ms", top_words_message("label_ms", "top_words")).toDF(
        "record_id", "payload"
    )


def write_decoded_table(records: DataFrame, path: str) -> ValidatedTable:
    """Write decoded messages to a new table partitioned by ``event_hour``.

    Invalid records are quarantined with their raw payload, partitioned by arrival hour.
    """
    is_valid = F.isnull("reason")
    partition_ms = F.when(is_valid, F.col("event_ms")).otherwise(
        F.unix_millis("appended_at")
    )
    decoded = decode_messages(records).withColumns(
        {
            "event_hour": hour_name(partition_ms),
            "payload": F.when(~is_valid, F.col("payload")),
        }
    )
    return write_with_quarantine(decoded, path, ["event_hour"])


def write_top_words_table(records: DataFrame, path: str) -> ValidatedTable:
    """Write the top-words topic to a new table of ``label_ms`` and ``top_words``.

    Malformed records are quarantined with their raw payload.
    """
    is_malformed = ~F.col("well_formed")
    parsed = parse_lists(records).withColumns(
        {
            "reason": F.when(is_malformed, NOT_WELL_FORMED),
            "payload": F.when(is_malformed, F.col("payload")),
        }
    )
    return write_with_quarantine(parsed, path)
