"""Throughput, volume and composition metrics for the raw feed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chattermill.functions.text import utf16_length
from chattermill.functions.times import HOUR_MS, MINUTE_MS, SECOND_MS, floor_to
from chattermill.operators.feed import (
    classify_lines,
    is_publishable,
    with_withheld_totals,
)
from chattermill.operators.running import with_row_number, running_sum
from chattermill.operators.windows import trailing_sums
from chattermill.storage.scratch import materialize

MIB = 1 << 20
GIB = 1 << 30


def count_kinds_by_hour(feed: DataFrame) -> DataFrame:
    """Count lines and characters by kind and arrival hour. Also supports streaming DataFrames."""
    return (
        classify_lines(feed)
        .groupBy(
            floor_to(F.unix_millis("received_at"), HOUR_MS).alias("hour_ms"), "kind"
        )
        .agg(F.count("*").alias("lines"), F.sum(F.length("line")).alias("chars"))
    )


def compute_rates_every_n(feed: DataFrame, intervals: Sequence[int]) -> DataFrame:
    """Compute throughput between samples taken every n publishable lines, for each n in ``intervals``.

    Volumes use the same cheap estimate as a live report, which assumes every line is as long as the
    sampled one. Use ``compute_rates_by_minute`` for exact volumes.
    """
    publishable_lines = (
        classify_lines(feed)
        .filter(is_publishable())
        .select(
            F.unix_micros("received_at").alias("received_us"),
            "line_id",
            utf16_length("line").alias("length"),
        )
    )
    samples = (
        with_row_number(publishable_lines, ["received_us", "line_id"], "ordinal")
        .withColumn("every_n", F.explode(F.lit(sorted(set(intervals)))))
        .filter("ordinal % every_n = 0")
        .withColumn("mark", F.expr("ordinal div every_n"))
        .withColumn("received_ms", F.unix_millis(F.timestamp_micros("received_us")))
    )
    elapsed_ms = F.col("received_ms") - F.col("previous_ms")
    rate = F.try_divide(F.col("every_n").cast("bigint") * SECOND_MS, elapsed_ms)
    return (
        trailing_sums(
            samples, ["every_n"], "mark", F.col("received_ms"), {"previous_ms": (1, 1)}
        )
        .filter("mark > 1")
        .select(
            "every_n",
            "ordinal",
            elapsed_ms.alias("time_diff_ms"),
            rate.alias("elements_per_s"),
            (rate * F.col("length") / MIB).alias("mb_per_s"),
            F.expr(f"ordinal * length div {GIB}").alias("gb_total"),
        )
    )


def compute_rates_by_minute(feed: DataFrame) -> DataFrame:
    """Return line and byte counts, mean rates, peak per-second rate and cumulative bytes per arrival minute."""
    second_stats = (
        classify_lines(feed)
        .groupBy(floor_to(F.unix_millis("received_at"), SECOND_MS).alias("second_ms"))
        .agg(
            F.count("*").alias("lines"),
            F.count_if(is_publishable()).alias("kept"),
            F.sum(F.when(is_publishable(), F.octet_length("line")).otherwise(0)).alias(
                "kept_bytes"
            ),
        )
    )
    seconds_per_minute = MINUTE_MS // SECOND_MS
    minute_stats = second_stats.groupBy(
        floor_to("second_ms", MINUTE_MS).alias("minute_ms")
    ).agg(
        *[F.sum(name).alias(name) for name in ("lines", "kept", "kept_bytes")],
        (F.sum("kept") / seconds_per_minute).alias("kept_per_s"),
        (F.sum("kept_bytes") / seconds_per_minute / MIB).alias("mb_per_s"),
        F.max("kept").alias("peak_per_s"),
    )
    return running_sum(minute_stats, ["minute_ms"], F.col("kept_bytes"), "total_bytes")


def compute_coverage_by_minute(feed: DataFrame) -> DataFrame:
    """Return ``kept`` and ``withheld`` message counts and the fraction kept for each arrival minute.

    Limit notices carry a running total. A decrease means the counter was reset by a new connection.
    """
    received_us = F.unix_micros("received_at").alias("received_us")
    notice = F.when(F.isnotnull("track"), F.struct(received_us, "line_id", "track"))
    pre_aggregated = materialize(
        with_withheld_totals(feed)
        .groupBy(
            floor_to(F.unix_millis("received_at"), MINUTE_MS).alias("minute_ms"),
            notice.alias("notice"),
        )
        .agg(F.count_if("is_kept").alias("kept"))
    )
    notices = pre_aggregated.filter(F.isnotnull("notice")).select(
        "minute_ms", "notice.*"
    )
    numbered_notices = with_row_number(notices, ["received_us", "line_id"], "place")
    notices_with_previous = trailing_sums(
        numbered_notices, [], "place", F.col("track"), {"previous": (1, 1)}
    )
    return (
        notices_with_previous.selectExpr(
            "minute_ms",
            "0 AS kept",
            "if(track < previous, track, track - previous) AS withheld",
        )
        .unionByName(pre_aggregated.selectExpr("minute_ms", "kept", "0 AS withheld"))
        .groupBy("minute_ms")
        .agg(F.sum("kept").alias("kept"), F.sum("withheld").alias("withheld"))
        .withColumn("coverage", F.expr("try_divide(kept, kept + withheld)"))
    )
