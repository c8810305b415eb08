"""Maintains a table of each user's latest profile from a stream of statuses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chattermill.settings import Settings
from chattermill.sinks.keyed_table import KeyedTable
from chattermill.streaming.control import Run

JOB = "profiles"

_SCHEMA = """
    user_id bigint, status_id bigint, last_ms bigint,
    screen_name string, profile_lang string, followers_count bigint, first_ms bigint
"""


def open_profile_table(spark: SparkSession, settings: Settings) -> KeyedTable:
    """Open the profile table, keyed by ``user_id``."""
    return KeyedTable(spark, settings.folder(JOB), _SCHEMA, newest_profiles)


def start_profile_upserts(
    statuses: DataFrame, settings: Settings, drain: bool = False
) -> StreamingQuery:
    """Upsert profiles from a stream with the ``statuses`` schema, resuming from the last checkpoint."""
    table = open_profile_table(statuses.sparkSession, settings)
    run = Run.resume(statuses.sparkSession, settings, JOB)
    profile_updates = statuses.filter(
        "user_id is not null and author is not null"
    ).select(
        "user_id",
        "status_id",
        F.col("timestamp_ms").alias("last_ms"),
        "author.screen_name",
        F.col("author.lang").alias("profile_lang"),
        "author.followers_count",
        F.col("timestamp_ms").alias("first_ms"),
    )

    def upsert_batch(batch: DataFrame, batch_id: int) -> None:
        table.upsert(newest_profiles(batch), run.label(batch_id))

    return run.start(
        profile_updates.writeStream.foreachBatch(upsert_batch), "upsert", drain
    )


def newest_profiles(profiles: DataFrame) -> DataFrame:
    """Return the latest profile for each user, along with the time the user was first seen.

    Only max and min aggregates are used, so ordering, batching and duplicates do not affect the result.
    """
    profile_struct = F.struct(
        "last_ms", "status_id", "screen_name", "profile_lang", "followers_count"
    )
    merged = profiles.groupBy("user_id").agg(
        F.max(profile_struct).alias("newest"), F.min("first_ms").alias("first_ms")
    )
    return merged.select("user_id", "newest.*", "first_ms").select(*profiles.columns)
