"""Queries that fit and apply models on the stored tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chattermill.analytics.language_stats import get_latest_counts
from chattermill.models.profile_language import impute_profile_language
from chattermill.models.stories import build_story_timeline
from chattermill.models.volume import backtest
from chattermill.sources.tables import read_table


def language_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the first 80% of the statistics index and forecast each later window one step ahead."""
    return backtest(get_latest_counts(read_table(spark, data_dir, "stats_docs")))


def profile_language_impute(
    spark: SparkSession, data_dir: str, hold_out_one_in: int = 5
) -> DataFrame:
    """Impute missing profile languages and score a holdout set (by default one account in five) to show accuracy."""
    return impute_profile_language(
        read_table(spark, data_dir, "statuses"), F.col("user_id") % hold_out_one_in == 0
    )


def trend_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster trending terms into stories and track each story's share of messages over time."""
    return build_story_timeline(read_table(spark, data_dir, "statuses"))
