"""Repost cascade analytics over the stored topic."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chattermill.operators.messages import filter_valid, with_repost_fields
from chattermill.operators.windows import WORD_WINDOWS, SlidingWindows, window_counts
from chattermill.storage.scratch import materialize


def summarize_cascades(
    records: DataFrame, windows: SlidingWindows = WORD_WINDOWS
) -> DataFrame:
    """Return repost and account counts, follower reach, time range and peak window count per reposted message.

    Redeliveries are deduplicated by status id, keeping the first record that has an event time. Data is
    aggregated before joining, so a viral message does not skew the joins.
    """
    first_record = F.min(
        F.struct(
            "appended_at",
            "record_id",
            "event_ms",
            "original_id",
            "user_id",
            "followers",
        )
    )
    messages = materialize(
        filter_valid(with_repost_fields(records))
        .filter("status_id IS NOT NULL AND event_ms > 0")
        .groupBy("status_id")
        .agg(first_record.alias("first"))
        .select(
            "status_id",
            "first.event_ms",
            "first.original_id",
            "first.user_id",
            "first.followers",
        )
    )
    reposts = messages.filter(F.isnotnull("original_id"))
    account_stats = reposts.groupBy("original_id", "user_id").agg(
        F.count("*").alias("reposts"),
        F.max("followers").alias("followers"),
        F.min("event_ms").alias("first_ms"),
        F.max("event_ms").alias("last_ms"),
    )
    totals = account_stats.groupBy("original_id").agg(
        F.sum("reposts").alias("reposts"),
        F.count("user_id").alias("accounts"),
        F.expr("try_sum(if(user_id IS NULL, 0, coalesce(followers, 0))) AS reach"),
        F.min("first_ms").alias("first_ms"),
        F.max("last_ms").alias("last_ms"),
    )
    peaks = (
        window_counts(reposts, ["original_id"], windows)
        .groupBy("original_id")
        .agg(F.max("n").alias("peak"))
    )
    seen_ids = messages.selectExpr("status_id AS original_id", "true AS seen")
    return (
        totals.join(peaks, "original_id")
        .join(seen_ids, "original_id", "left")
        .select(
            "original_id",
            F.isnotnull("seen").alias("original_seen"),
            *totals.columns[1:],
            "peak"
        )
    )
