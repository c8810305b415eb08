"""Running counts of feed lines by hour and kind."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chattermill.analytics.throughput import count_kinds_by_hour
from chattermill.settings import Settings
from chattermill.sinks.keyed_table import KeyedTable
from chattermill.sources.feed import stream_feed
from chattermill.streaming.control import Run

JOB = "feed-census"

_SCHEMA = "hour_ms bigint, kind string, lines bigint, chars bigint"


def open_census_table(spark: SparkSession, settings: Settings) -> KeyedTable:
    """Open the table of ``lines`` and ``chars`` totals, keyed by ``hour_ms`` and ``kind``."""
    return KeyedTable(spark, settings.folder(JOB), _SCHEMA, _sum_counts)


def start_feed_census(
    spark: SparkSession, settings: Settings, drain: bool = False
) -> StreamingQuery:
    """Add each batch's counts to the table. The query is stateless, so late-arriving files are always counted."""
    table = open_census_table(spark, settings)
    run = Run.resume(spark, settings, JOB)

    def upsert_batch(lines: DataFrame, batch_id: int) -> None:
        table.upsert(count_kinds_by_hour(lines), run.label(batch_id))

    return run.start(
        stream_feed(spark, settings).writeStream.foreachBatch(upsert_batch),
        "count",
        drain,
    )


def _sum_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("hour_ms", "kind").agg(
        F.sum("lines").alias("lines"), F.sum("chars").alias("chars")
    )
