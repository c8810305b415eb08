"""Account behaviour analytics over the ``statuses`` table. Redelivered statuses are deduplicated."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chattermill.functions.times import DAY_MS, MINUTE_MS, floor_to
from chattermill.operators.lookups import build_lookup
from chattermill.operators.running import with_row_number
from chattermill.operators.runs import merge_runs
from chattermill.storage.scratch import materialize

NO_LANGUAGE = "(none)"


def sessionize_statuses(
    statuses: DataFrame, gap_minutes: int = 5, min_messages: int = 5
) -> DataFrame:
    """Group each account's statuses into sessions, with message and distinct text counts.

    A gap of at least ``gap_minutes`` starts a new session. Statuses are pre-aggregated to one row per
    account and minute, so high-volume accounts do not skew the sessionization.
    """
    gap_ms = gap_minutes * MINUTE_MS
    posts = statuses.filter(F.isnotnull("user_id"))
    minute_stats = (
        posts.select("status_id", "user_id", "timestamp_ms")
        .distinct()
        .groupBy("user_id", floor_to("timestamp_ms", MINUTE_MS).alias("minute_ms"))
        .agg(
            F.min("timestamp_ms").alias("first"),
            F.max("timestamp_ms").alias("last"),
            F.count("*").alias("messages"),
        )
        .withColumn("peak_per_minute", F.col("messages"))
    )
    sessions = merge_runs(
        minute_stats,
        ["user_id"],
        gap_ms - 1,
        DAY_MS,
        {"messages": F.sum, "peak_per_minute": F.max},
    )
    # A slot of gap_ms overlaps at most one session per account, so texts can be matched to sessions by an equi-join.
    slots = F.sequence(
        floor_to("first", gap_ms), floor_to("last", gap_ms), F.lit(gap_ms)
    )
    session_slots = sessions.filter(F.col("messages") >= min_messages).withColumn(
        "slot_ms", F.explode(slots)
    )
    return (
        posts.select(
            "user_id", floor_to("timestamp_ms", gap_ms).alias("slot_ms"), "text"
        )
        .join(materialize(session_slots), ["user_id", "slot_ms"])
        .groupBy(
            "user_id",
            F.col("first").alias("first_ms"),
            F.col("last").alias("last_ms"),
            "messages",
        )
        .agg(
            F.count_distinct("text").alias("distinct_texts"),
            F.max("peak_per_minute").alias("peak_per_minute"),
        )
    )


def compute_language_agreement(statuses: DataFrame) -> DataFrame:
    """Count messages and accounts per (profile, detected) language pair, with its share of each language's messages."""
    pair_counts = materialize(
        statuses.select(
            "status_id",
            "user_id",
            F.coalesce("author.lang", F.lit(NO_LANGUAGE)).alias("profile_lang"),
            F.coalesce("lang", F.lit(NO_LANGUAGE)).alias("detected_lang"),
        )
        .distinct()
        .groupBy("profile_lang", "detected_lang")
        .agg(
            F.count("*").alias("messages"), F.count_distinct("user_id").alias("authors")
        )
    )
    profile_totals = pair_counts.groupBy("profile_lang").agg(
        F.sum("messages").alias("of_profile")
    )
    detected_totals = pair_counts.groupBy("detected_lang").agg(
        F.sum("messages").alias("of_detected")
    )
    return (
        pair_counts.join(profile_totals, "profile_lang")
        .join(detected_totals, "detected_lang")
        .select(
            *pair_counts.columns,
            (F.col("messages") / F.col("of_profile")).alias("share_of_profile"),
            (F.col("messages") / F.col("of_detected")).alias("share_of_detected"),
        )
    )


def build_language_history(statuses: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each account's profile language; the latest ``version`` is open-ended.

    Statuses and periods get global row numbers, and adjacent rows are matched by a self-join on that number.
    This avoids sending all of a high-volume account to one task, even if its language changes with every status.
    """
    posts = (
        statuses.select("user_id", "timestamp_ms", "status_id", "author.lang")
        .dropna()
        .distinct()
    )
    posts = materialize(
        with_row_number(posts, ["user_id", "timestamp_ms", "status_id"], "place").drop(
            "status_id"
        )
    )
    previous_posts = posts.withColumn("place", F.col("place") + 1)
    period_starts = materialize(
        with_row_number(
            posts.join(previous_posts, ["place", "user_id", "lang"], "left_anti"),
            ["place"],
            "period",
        )
    )
    next_starts = period_starts.selectExpr(
        "user_id",
        "period - 1 AS period",
        "timestamp_ms AS valid_to_ms",
        "place AS next_place",
    )
    posts_and_starts = posts.unionByName(period_starts, allowMissingColumns=True)
    return (
        period_starts.join(next_starts, ["user_id", "period"], "left")
        .join(
            build_lookup(
                posts_and_starts,
                ["user_id"],
                first_period=F.min("period"),
                last_place=F.max("place"),
            ),
            "user_id",
        )
        .selectExpr(
            "user_id",
            "period - first_period + 1 AS version",
            "lang",
            "timestamp_ms AS valid_from_ms",
            "valid_to_ms",
            "coalesce(next_place, last_place + 1) - place AS messages",
        )
    )
