"""Read the raw feed as a stream with the ``feed_lines`` schema."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chattermill.functions.text import replace_line_breaks
from chattermill.functions.times import hour_name, parse_utc
from chattermill.session import cores
from chattermill.settings import Settings, SettingsError
from chattermill.sources.tables import SCHEMAS, stream_files
from chattermill.storage import files
from chattermill.storage.folders import write_lines

_BATCH_BYTES_PER_CORE = 128 << 20


def write_landing_zone(feed_df: DataFrame, path: str) -> None:
    """Write feed lines to a new landing zone as JSON Lines files, partitioned by UTC hour of receipt."""
    lines_df = feed_df.select(
        hour_name(F.unix_millis("received_at")).alias("hour"),
        replace_line_breaks("line", " ").alias("line"),
    )
    write_lines(lines_df, path, ["hour"])


def stream_feed(spark: SparkSession, settings: Settings) -> DataFrame:
    """Stream the configured feed, either a landing zone of text files or lines stored in Parquet.

    Each file is read once. Unless a file limit is configured, micro-batches are capped in bytes so that
    a job can cache a batch while writing it to multiple sinks.
    """
    path = settings.require("feed_path")
    file_format = settings.feed_format
    if not files.exists(spark, path):
        raise SettingsError(f"setting 'feed.path': {path} does not exist")
    batch_bytes = min(
        settings.batch_bytes or math.inf, cores(spark) * _BATCH_BYTES_PER_CORE
    )
    limit_options = {} if settings.batch_files else {"maxBytesPerTrigger": batch_bytes}
    schema = "line string" if file_format == "text" else SCHEMAS["feed_lines"]
    feed_df = stream_files(
        spark, path, file_format, schema, settings.batch_files, **limit_options
    )
    if file_format == "text":
        feed_df = _to_feed_lines(feed_df)
    return (
        feed_df.repartition(settings.source_partitions)
        if settings.source_partitions
        else feed_df
    )


def read_feed(spark: SparkSession, settings: Settings) -> DataFrame:
    """Batch-read every ``line`` currently in the configured feed."""
    reader = spark.read.option("recursiveFileLookup", "true")
    path = settings.require("feed_path")
    return (
        reader.text(path).toDF("line")
        if settings.feed_format == "text"
        else reader.parquet(path).select("line")
    )


def _to_feed_lines(df: DataFrame) -> DataFrame:
    """Add a null ``line_id``, and derive ``received_at`` from the ``hour=`` partition or else the file's mtime."""
    hour = F.regexp_extract("_metadata.file_path", r"/hour=([\d-]{13})/", 1)
    hour_start = F.timestamp_millis(
        F.when(hour != "", parse_utc(hour, "yyyy-MM-dd-HH"))
    )
    received_at = F.coalesce(hour_start, "_metadata.file_modification_time")
    return df.select(
        F.lit(None).cast("bigint").alias("line_id"),
        received_at.alias("received_at"),
        "line",
    )
