"""Backfill, compact, repartition and purge archives.

*Lines* are rows with ``bucket_name``, ``file_name`` and ``line``, as provided by ``Archive.lines`` and
the ``archive_lines`` table. Every job writes a complete new version under its ``root``, so reruns
create no duplicates and a failed run leaves the previous version active. Records quarantined by an
earlier job stay in place; only a purge copies them to the new version.
"""

import functools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chattermill.functions.times import is_valid_event_time, minute_name
from chattermill.operators.json_objects import MALFORMED, NOT_OBJECT
from chattermill.operators.messages import (
    NO_TEXT,
    TIME_OUT_OF_RANGE,
    parse_archived_messages,
    filter_countable,
    parse_messages,
    with_status_id,
)
from chattermill.sinks.archive import (
    Archive,
    to_single_line_json,
    route_archive_lines,
    write_archive,
)
from chattermill.sinks.shelves import QUARANTINE
from chattermill.storage.scratch import materialize

LANGUAGE_PARTITION_COLUMNS = ("lang", "bucket_name")


def backfill(records: DataFrame, root: str, languages: Sequence[str]) -> Archive:
    """Archive a stored topic's messages in the given profile languages, partitioned by language and event minute."""
    messages = filter_countable(parse_messages(records)).filter(
        F.col("lang").isin(list(languages))
    )
    lines = messages.select(
        "lang", minute_name("event_ms"), to_single_line_json("payload")
    )
    return write_archive(
        lines.toDF(*LANGUAGE_PARTITION_COLUMNS, "line"),
        root,
        LANGUAGE_PARTITION_COLUMNS,
    )


def build_inventory(archive: Archive) -> DataFrame:
    """Return the number of ``lines`` and the earliest and latest event time for each partition."""
    return (
        parse_archived_messages(archive.lines())
        .groupBy(*archive.folders)
        .agg(
            F.count("*").alias("lines"),
            F.min("event_ms").alias("first_ms"),
            F.max("event_ms").alias("last_ms"),
        )
    )


def compact_hourly(lines: DataFrame, root: str) -> Archive:
    """Compact minute partitions into hourly ones, deduplicating lines by keeping the earliest occurrence.

    Malformed lines are quarantined once per hour, with their occurrence count in ``times``.
    """
    reason = F.col("reason")
    parsed = parse_archived_messages(lines).withColumn(
        "reason", F.when(reason.isin(MALFORMED, NOT_OBJECT), reason)
    )
    # Lines share a common prefix, so sorting is slow unless the grouping key starts with a hash.
    grouped = parsed.groupBy(
        F.xxhash64("line"),
        "line",
        "reason",
        F.when(F.isnotnull("reason"), _hour_bucket_name()),
    )
    deduped = grouped.agg(
        F.min(_hour_bucket_name()).alias("bucket_name"), F.count("*").alias("times")
    )
    return write_archive(
        route_archive_lines(deduped, F.col("line"), ["reason", "times", "line"]), root
    )


def compaction_report(lines: DataFrame, compacted: Archive) -> DataFrame:
    """Return hourly counts of input files and lines, and of malformed, duplicate and output lines."""
    before = lines.groupBy(_hour_bucket_name().alias("hour_name")).agg(
        F.count_distinct("bucket_name", "file_name").alias("files_in"),
        F.count("*").alias("lines_in"),
    )
    malformed = compacted.quarantined("times bigint").toDF("hour_name", "torn")
    after = compacted.lines().select(
        _hour_bucket_name().alias("hour_name"), F.lit(1).alias("lines_out")
    )
    duplicates = (F.col("lines_in") - F.col("torn") - F.col("lines_out")).alias(
        "copies"
    )
    return _sum_by_key("hour_name", before, malformed, after).select(
        *before.columns, "torn", duplicates, "lines_out"
    )


def repartition_by_event_time(lines: DataFrame, root: str) -> Archive:
    """Write each line unchanged to its event-minute partition, quarantining lines without a valid event time."""
    bucketed = _with_event_bucket(lines).withColumn(
        "bucket_name", F.coalesce("event_bucket", "bucket_name")
    )
    return write_archive(
        route_archive_lines(bucketed, F.col("line"), ["reason", "file_name", "line"]),
        root,
    )


def build_repartition_report(lines: DataFrame, repartitioned: Archive) -> DataFrame:
    """Count the total lines, moved lines and source partitions for each new partition."""
    moves = (
        _with_event_bucket(lines)
        .filter(F.isnull("reason"))
        .groupBy("event_bucket", "bucket_name")
        .count()
    )
    sources = moves.select(
        "event_bucket",
        F.when(F.col("bucket_name") != F.col("event_bucket"), F.col("count")).alias(
            "moved"
        ),
        F.lit(1).alias("source_buckets"),
    )
    after = repartitioned.lines().select(
        F.col("bucket_name").alias("event_bucket"), F.lit(1).alias("lines")
    )
    return _sum_by_key("event_bucket", after, sources)


def purge_statuses(archive: Archive, status_ids: DataFrame, root: str) -> Archive:
    """Rewrite the archive and its quarantine without the messages whose ``id`` matches a given ``status_id``."""
    lines = archive.both_shelves()
    retained = _with_message_id(lines).join(
        materialize(status_ids), "status_id", "left_anti"
    )
    return write_archive(
        retained, root, lines.drop("shelf", "file_name", "line").columns
    )


def find_unpurged_paths(
    archives: Sequence[Archive], status_ids: DataFrame
) -> list[str]:
    """Return the archives' data and quarantine directories that still contain lines to purge."""
    scans = [
        archive.both_shelves().selectExpr(f"{i} AS archive", "shelf", "line")
        for i, archive in enumerate(archives)
    ]
    matched = _with_message_id(functools.reduce(DataFrame.union, scans)).join(
        status_ids, "status_id", "left_semi"
    )
    return sorted(
        archives[i].shelf_path(name)
        for i, name in matched.select("archive", "shelf").distinct().collect()
    )


def _with_message_id(lines: DataFrame) -> DataFrame:
    """Add ``status_id``. Quarantined messages are unwrapped, falling back to the first ``id`` if malformed."""
    entry = F.from_json("line", "payload string, line string")
    wrapped = F.when(
        F.col("shelf") == QUARANTINE, F.coalesce(entry["payload"], entry["line"])
    )
    unwrapped = lines.withColumn("wrapped", wrapped).withColumn(
        "message", F.coalesce("wrapped", "line")
    )
    first_id = F.regexp_extract("wrapped", r'"id"\s*:\s*(-?\d+)', 1).try_cast("bigint")
    with_ids = with_status_id(unwrapped, "message").withColumn(
        "status_id", F.coalesce("status_id", first_id)
    )
    return with_ids.drop("wrapped", "message")


def build_purge_report(before: Archive, after: Archive) -> DataFrame:
    """Return the line counts of each minute partition before and after a purge."""
    totals = _sum_by_key(
        "bucket_name",
        before.lines().select("bucket_name", F.lit(1).alias("lines_before")),
        after.lines().select("bucket_name", F.lit(1).alias("lines_after")),
    )
    removed = (F.col("lines_before") - F.col("lines_after")).alias("removed")
    return totals.select("bucket_name", "lines_before", removed, "lines_after")


def _hour_bucket_name() -> Column:
    return F.left("bucket_name", F.lit(len("yyyy-MM-dd-HH")))


def _with_event_bucket(lines: DataFrame) -> DataFrame:
    reason = F.when(~is_valid_event_time("event_ms"), TIME_OUT_OF_RANGE).otherwise(
        F.nullif("reason", F.lit(NO_TEXT))
    )
    parsed = parse_archived_messages(lines).withColumn("reason", reason)
    return parsed.withColumn(
        "event_bucket", F.when(F.isnull("reason"), minute_name("event_ms"))
    )


def _sum_by_key(key: str, df: DataFrame, *other_dfs: DataFrame) -> DataFrame:
    """Union the DataFrames and sum each non-key column by ``key``, using 0 where a DataFrame lacks the key."""
    for other_df in other_dfs:
        df = df.unionByName(other_df, allowMissingColumns=True)
    return df.groupBy(key).agg(
        *[F.zeroifnull(F.sum(name)).alias(name) for name in df.columns if name != key]
    )
