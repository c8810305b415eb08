"""Read stored tables, each a Parquet file or directory at ``<data_dir>/<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from chattermill.session import cores
from chattermill.storage import files

SCHEMAS = {
    "feed_lines": "line_id bigint, received_at timestamp, line string",
    "topic_records": (
        "record_id bigint, partition_id bigint, log_offset bigint, appended_at timestamp, payload string"
    ),
    "statuses": """
        status_id bigint, user_id bigint, timestamp_ms bigint, text string, lang string, source_html string,
        in_reply_to_status_id bigint, in_reply_to_user_id bigint,
        author struct<
            screen_name: string, name: string, lang: string, location: string, time_zone: string,
            utc_offset: bigint, verified: boolean,
            followers_count: bigint, friends_count: bigint, statuses_count: bigint>,
        entities struct<
            hashtags: array<string>, urls: array<string>,
            user_mentions: array<struct<id: bigint, screen_name: string>>>
    """,
    "archive_lines": "line_id bigint, bucket_name string, file_name string, line string",
    "stats_docs": "doc_id string, indexed_at timestamp, window_start_ms bigint, lang string, doc_count bigint",
    "top_word_records": "record_id bigint, appended_at timestamp, payload string",
}

# Spark assigns at least 4 MiB to each scan task, so less input than this per core leaves some cores idle.
_MIN_BYTES_PER_CORE = 4 << 20
# By default, a file stream silently skips files more than seven days older than the newest file it has seen.
_UNLIMITED_FILE_AGE = "100000000d"


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the named table."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_repartitioned(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table for expensive per-row processing, repartitioning it if needed; see ``spread``."""
    return spread(read_table(spark, data_dir, name), table_path(data_dir, name))


def spread(df: DataFrame, path: str) -> DataFrame:
    """Repartition a DataFrame read from ``path`` across all cores if the scan would leave some idle.

    Only tables of a few megabytes incur this shuffle.
    """
    spark = df.sparkSession
    if underutilizes_cores(spark, files.size_of(spark, path)):
        return df.repartition(cores(spark), df.columns[0])
    return df


def underutilizes_cores(spark: SparkSession, size_bytes: int) -> bool:
    """Return whether an input of this size is too small to give every core a scan task."""
    return size_bytes < cores(spark) * _MIN_BYTES_PER_CORE


def stream_glob(
    spark: SparkSession,
    pattern: str,
    file_format: str,
    schema: str,
    max_files: int | None = None,
    **options: object,
) -> DataFrame:
    """Stream all files at or under the paths matching a glob pattern, oldest first and with no age limit."""
    if max_files:
        options["maxFilesPerTrigger"] = max_files
    return spark.readStream.load(
        pattern,
        file_format,
        schema,
        recursiveFileLookup=True,
        maxFileAge=_UNLIMITED_FILE_AGE,
        **options,
    )


def stream_files(
    spark: SparkSession,
    path: str,
    file_format: str,
    schema: str,
    max_files: int | None = None,
    **options: object,
) -> DataFrame:
    """Stream a single file, or every file that appears under a directory."""
    # The file source requires a directory unless given a glob, so build a glob that matches only this path.
    parent, slash, name = path.rstrip("/").rpartition("/")
    pattern = f"{parent}{slash}{{{files.escape_glob(name)}}}"
    return stream_glob(spark, pattern, file_format, schema, max_files, **options)


def stream_table(
    spark: SparkSession, path: str, table_name: str, max_files: int | None = None
) -> DataFrame:
    """Stream Parquet files using the named table's schema."""
    return stream_files(spark, path, "parquet", SCHEMAS[table_name], max_files)
