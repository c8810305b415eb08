"""Queries on ``statuses`` covering author activity and the mention, reply and hashtag graphs."""

from pyspark.sql import DataFrame, SparkSession

from chattermill.analytics import accounts, estimates, networks
from chattermill.sources.tables import read_table
from chattermill.storage.folders import write_table
from chattermill.storage.scratch import new_folder


def _read_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "statuses")


def flooding_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each account's sessions of five or more statuses, using a five-minute inactivity gap."""
    return accounts.sessionize_statuses(_read_statuses(spark, data_dir))


def profile_vs_detected_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure agreement between the profile language, which the main job uses, and the detected language."""
    return accounts.compute_language_agreement(_read_statuses(spark, data_dir))


def author_language_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each account's profile languages with validity periods, showing when it entered or left the archive."""
    return write_table(
        accounts.build_language_history(_read_statuses(spark, data_dir)),
        new_folder(spark, "language-history"),
    )


def approx_distinct_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write distinct-author sketches per language and minute, then roll them up into hourly and total estimates."""
    sketches = estimates.build_author_sketches(_read_statuses(spark, data_dir))
    return estimates.estimate_reach(
        write_table(sketches, new_folder(spark, "author-sketches"))
    )


def reply_thread_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each status to the root of its reply thread, at any depth."""
    return networks.build_reply_threads(_read_statuses(spark, data_dir))


def mention_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each account's influence using PageRank on the mention graph."""
    return networks.compute_mention_pagerank(_read_statuses(spark, data_dir))


def hashtag_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster co-occurring hashtags so that a single event appears as a single trend."""
    return networks.cluster_hashtags(_read_statuses(spark, data_dir))
