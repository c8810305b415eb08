"""Compute language statistics from the topic and analyse the index that stores them.

*Documents* use the ``stats_docs`` schema, where replays leave duplicates for a window and language.
*Counts* have one row per window and language: ``window_start_ms``, ``lang`` and ``doc_count``.
"""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chattermill.functions.times import DAY_MS, HOUR_MS, MINUTE_MS, floor_to
from chattermill.operators.messages import filter_countable, parse_messages
from chattermill.operators.runs import merge_runs, with_next_first
from chattermill.operators.windows import (
    LANGUAGE_WINDOWS,
    trailing_sums,
    tumbling_windows,
    window_counts,
)
from chattermill.storage.scratch import materialize

WINDOW_MS = LANGUAGE_WINDOWS.size_ms
ALL_LANGUAGES = "*"

_GRAINS_MS = {"minute": MINUTE_MS, "hour": HOUR_MS, "day": DAY_MS}
_WINDOWS_PER_BLOCK = 1024


def recompute_counts(records: DataFrame, window_ms: int = WINDOW_MS) -> DataFrame:
    """Recompute counts per window and language from the stored topic, including all late records."""
    counts = window_counts(
        filter_countable(parse_messages(records)), ["lang"], tumbling_windows(window_ms)
    )
    return counts.withColumnRenamed("n", "doc_count")


def get_latest_documents(documents: DataFrame) -> DataFrame:
    """Return the latest document per window and language, with the number of copies and their min and max counts."""
    latest = F.max(F.struct("indexed_at", "doc_id", "doc_count"))
    return documents.groupBy("window_start_ms", "lang").agg(
        latest["doc_id"].alias("doc_id"),
        latest["doc_count"].alias("doc_count"),
        F.count("*").alias("copies"),
        F.min("doc_count").alias("min_count"),
        F.max("doc_count").alias("max_count"),
    )


def get_latest_counts(documents: DataFrame) -> DataFrame:
    """Return the count from the latest document for each window and language."""
    return get_latest_documents(documents).select(
        "window_start_ms", "lang", "doc_count"
    )


def detect_outages(documents: DataFrame, window_ms: int = WINDOW_MS) -> DataFrame:
    """Return the time ranges with no documents and the number of consecutive windows before each gap."""
    windows = documents.select(F.col("window_start_ms").alias("first")).distinct()
    intervals = windows.withColumns({"last": F.col("first"), "windows": F.lit(1)})
    block_ms = _WINDOWS_PER_BLOCK * window_ms
    runs = merge_runs(intervals, [], window_ms, block_ms, {"windows": F.sum})
    return (
        with_next_first(runs, [], block_ms)
        .filter(F.isnotnull("next_first"))
        .select(
            (F.col("last") + window_ms).alias("gap_start_ms"),
            F.col("next_first").alias("gap_end_ms"),
            F.expr(f"(next_first - last - 1) div {window_ms}").alias("missing_windows"),
            F.col("windows").alias("windows_before"),
        )
    )


def compute_rollups(counts: DataFrame) -> DataFrame:
    """Return the total, number of windows and peak count by minute, hour and day, per language and overall."""
    # Compute per-language and overall counts in a single pass; a null series means all languages.
    series_counts = (
        counts.withColumn("series", F.explode(F.array("lang", F.lit(None))))
        .groupBy("window_start_ms", "series")
        .agg(F.sum("doc_count").alias("n"))
    )
    buckets = F.map_from_arrays(
        F.lit(list(_GRAINS_MS)),
        F.array(
            *[floor_to("window_start_ms", grain_ms) for grain_ms in _GRAINS_MS.values()]
        ),
    )
    return (
        series_counts.select(
            F.explode(buckets).alias("grain", "bucket_ms"), "series", "n"
        )
        .groupBy(
            "grain",
            "bucket_ms",
            F.isnull("series").alias("all_languages"),
            F.coalesce("series", F.lit(ALL_LANGUAGES)).alias("lang"),
        )
        .agg(
            F.sum("n").alias("total"),
            F.count("*").alias("windows"),
            F.max("n").alias("peak"),
        )
    )


def build_stacked_timeline(counts: DataFrame, top_n: int = 5) -> DataFrame:
    """Return messages per minute for the ``top_n`` languages, with the rest combined into one extra series."""
    minute_counts = materialize(
        counts.groupBy(
            floor_to("window_start_ms", MINUTE_MS).alias("minute_ms"), "lang"
        ).agg(F.sum("doc_count").alias("n"))
    )
    lang_totals = (
        minute_counts.groupBy("lang")
        .agg(F.sum("n").alias("n"))
        .orderBy(F.desc("n"), "lang")
    )
    ranked_langs = [row.lang for row in lang_totals.take(top_n + 1)]
    top_langs = ranked_langs[:top_n]
    series_conditions = {lang: F.col("lang") == lang for lang in top_langs}
    if len(ranked_langs) > top_n or not ranked_langs:
        series_conditions[None] = ~F.col("lang").isin(top_langs)
    series = [
        F.struct(
            F.lit(series_id).alias("series"),
            F.lit(lang).cast("string").alias("lang"),
            F.sum(F.when(condition, F.col("n")).otherwise(0)).alias("n"),
        )
        for series_id, (lang, condition) in enumerate(
            series_conditions.items(), start=1
        )
    ]
    return (
        minute_counts.groupBy("minute_ms")
        .agg(F.array(*series).alias("stack"), F.sum("n").alias("total"))
        .select("minute_ms", "total", F.inline("stack"))
        .select(
            "minute_ms",
            "series",
            "lang",
            "n",
            F.try_divide("n", "total").alias("share"),
        )
    )


def detect_spikes(
    counts: DataFrame,
    factor: Fraction = Fraction(5, 2),
    min_count: int = 10,
    min_windows: int = 3,
    baseline_ms: int = 5 * MINUTE_MS,
) -> DataFrame:
    """Return counts that are at least ``factor`` times their language's mean over the preceding ``baseline_ms``.

    The mean only includes windows that have a document in any language, so an outage does not lower it.
    """
    baseline_range = (WINDOW_MS, baseline_ms)
    reported_windows = counts.select("window_start_ms").distinct()
    baseline_windows = trailing_sums(
        reported_windows,
        [],
        "window_start_ms",
        F.lit(1),
        {"baseline_windows": baseline_range},
    )
    baseline_totals = trailing_sums(
        counts,
        ["lang"],
        "window_start_ms",
        F.col("doc_count"),
        {"baseline_total": baseline_range},
    )
    count = F.col("doc_count").cast("decimal(20,0)")
    total = F.col("baseline_total").cast("decimal(20,0)")
    return (
        baseline_totals.filter(F.col("doc_count") >= min_count)
        .join(
            baseline_windows.filter(F.col("baseline_windows") >= min_windows),
            "window_start_ms",
        )
        .filter(
            count * F.col("baseline_windows") * factor.denominator
            >= total * factor.numerator
        )
        .withColumn(
            "baseline_mean", F.col("baseline_total") / F.col("baseline_windows")
        )
        .select(
            "window_start_ms", "lang", "doc_count", "baseline_windows", "baseline_mean"
        )
    )
