"""Approximate aggregations using mergeable sketches, whose memory use is independent of group size."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chattermill.analytics.trends import explode_words
from chattermill.functions.times import HOUR_MS, MINUTE_MS, floor_to
from chattermill.operators.messages import parse_messages, filter_valid
from chattermill.operators.windows import WORD_WINDOWS, SlidingWindows

# 2^14 registers give a standard error of 0.8%, so a 5% error is six standard errors.
_HLL_LOG_REGISTERS = 14
# A frequent-items sketch that tracks k items has an error below 3 / k of the total item count.
_TRACKED_ITEMS_PER_ERROR = 3
# A quantile's rank error is at most the group size divided by this value.
_QUANTILE_ACCURACY = 5000
_QUANTILES = {"p50_ms": 0.5, "p90_ms": 0.9, "p99_ms": 0.99}


def find_heavy_hitters(
    messages: DataFrame,
    window_ms: int = 10 * MINUTE_MS,
    min_share: float = 0.005,
    max_error: float = 0.001,
) -> DataFrame:
    """Return all words with at least ``min_share`` of a window's words, and none below ``min_share - 2 * max_error``.

    The error of each ``estimate`` is at most ``max_error`` times the window's ``total_words``.
    """
    share_threshold = min_share - max_error
    max_items_reported = math.ceil(1 / (share_threshold - max_error))
    max_items_tracked = max(
        math.ceil(_TRACKED_ITEMS_PER_ERROR / max_error), max_items_reported
    )
    frequent_items = F.call_function(
        "approx_top_k",
        F.col("word"),
        F.lit(max_items_reported),
        F.lit(max_items_tracked),
    )
    return (
        explode_words(messages)
        .groupBy(floor_to("event_ms", window_ms).alias("window_start_ms"))
        .agg(frequent_items.alias("frequent"), F.count("*").alias("total_words"))
        .select(
            "window_start_ms",
            F.inline("frequent").alias("word", "estimate"),
            "total_words",
        )
        .filter(F.col("estimate") >= share_threshold * F.col("total_words"))
    )


def build_author_sketches(statuses: DataFrame) -> DataFrame:
    """Return the row count and a HyperLogLog sketch of accounts for each minute and profile language."""
    return (
        statuses.filter("user_id is not null and author.lang is not null")
        .groupBy(
            floor_to("timestamp_ms", MINUTE_MS).alias("minute_ms"),
            F.col("author.lang").alias("lang"),
        )
        .agg(
            F.count("*").alias("messages"),
            F.hll_sketch_agg("user_id", _HLL_LOG_REGISTERS).alias("sketch"),
        )
    )


def estimate_reach(sketches: DataFrame) -> DataFrame:
    """Roll up ``build_author_sketches`` output into messages and estimated accounts per minute, hour and overall."""
    grains = {
        "minute": F.col("minute_ms"),
        "hour": floor_to("minute_ms", HOUR_MS),
        "all": F.lit(0),
    }
    buckets = F.map_from_arrays(F.lit(list(grains)), F.array(*grains.values()))
    return (
        sketches.select("*", F.explode(buckets).alias("grain", "bucket_ms"))
        .groupBy("grain", "bucket_ms", "lang")
        .agg(
            F.sum("messages").alias("messages"),
            _estimate_distinct_count("sketch").alias("authors"),
        )
    )


def estimate_vocabulary_sizes(
    messages: DataFrame, windows: SlidingWindows = WORD_WINDOWS
) -> DataFrame:
    """Return each window's total and approximate distinct word counts by merging per-pane sketches."""
    # Hash words first because the sketch ignores the empty string, which counts as a word here.
    sketch = F.hll_sketch_agg(F.xxhash64("word"), _HLL_LOG_REGISTERS)
    panes = (
        explode_words(messages)
        .groupBy(windows.last_start("event_ms").alias("pane_ms"))
        .agg(F.count("*").alias("words"), sketch.alias("sketch"))
    )
    window_starts = F.sequence(
        windows.first_start("pane_ms"), "pane_ms", F.lit(windows.slide_ms)
    )
    return (
        panes.withColumn("window_start_ms", F.explode(window_starts))
        .groupBy("window_start_ms")
        .agg(
            F.sum("words").alias("total_words"),
            _estimate_distinct_count("sketch").alias("distinct_words"),
        )
    )


def estimate_delay_quantiles(records: DataFrame) -> DataFrame:
    """Estimate event-to-arrival delay quantiles per partition and hour, for records with a parseable event time."""
    arrival_ms = F.unix_millis("appended_at")
    delay_ms = arrival_ms - F.col("event_ms")
    quantiles = F.percentile_approx(
        delay_ms, list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        filter_valid(parse_messages(records))
        .filter("event_ms > 0")
        .groupBy("partition_id", floor_to(arrival_ms, HOUR_MS).alias("hour_ms"))
        .agg(
            F.count("*").alias("records"),
            F.max(delay_ms).alias("max_ms"),
            *[quantiles[index].alias(name) for index, name in enumerate(_QUANTILES)],
        )
    )


def _estimate_distinct_count(sketch_col: str) -> Column:
    """Merge a group's HyperLogLog sketches and estimate the distinct count.

    A sketch's estimate depends on insertion order. Unioning the sketch with itself makes the estimate
    depend only on its registers, so the result is deterministic for the same items.
    """
    merged = F.hll_union_agg(sketch_col)
    return F.hll_sketch_estimate(F.hll_union(merged, merged))
