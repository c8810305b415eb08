"""Command-line interface for streaming jobs, maintenance tasks and predefined queries."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from chattermill.analytics.language_stats import recompute_counts
from chattermill.analytics.topic_health import (
    get_latest_records,
    find_first_invalid_records,
)
from chattermill.analytics.trends import top_words
from chattermill.maintenance import archives, indexes, topics
from chattermill.operators.feed import get_deleted_ids
from chattermill.operators.messages import to_statuses, filter_countable, parse_messages
from chattermill.plans.catalog import get_all_queries
from chattermill.session import build_session
from chattermill.settings import SettingsError, load_settings
from chattermill.sinks.archive import list_archives, open_archive, write_archive
from chattermill.sinks.index import FolderIndex, open_stats_index
from chattermill.sources.feed import read_feed
from chattermill.sources.minute_folders import read_minute_folders
from chattermill.sources.topics import (
    message_topic,
    open_topic,
    retry_topic,
    words_topic,
)
from chattermill.storage.scratch import materialize, temporary_folder
from chattermill.streaming.control import cached, await_queries
from chattermill.streaming.etl import run_etl
from chattermill.streaming.feed_census import start_feed_census
from chattermill.streaming.ingest import run_ingest
from chattermill.streaming.language_counts import (
    LosslessCountsJob,
    start_corrected_counts,
    start_distinct_counts,
)
from chattermill.streaming.monitoring import ProgressLogger
from chattermill.streaming.profiles import start_profile_upserts
from chattermill.streaming.retractions import RetractionJob

_PREVIEW_ROWS = 200
_SIDE_JOBS = (
    "feed-census",
    "corrected-counts",
    "lossless-counts",
    "distinct-counts",
    "profiles",
    "retractions",
)
_ARGUMENTS = {
    "properties": {"help": "the properties file"},
    "source": {"help": "the archive to read"},
    "target": {"help": "the folder to write to"},
    "job": {"choices": _SIDE_JOBS},
    "name": {
        "choices": get_all_queries(),
        "metavar": "name",
        "help": "one of those that 'queries' lists",
    },
    "data_dir": {"help": "the folder of the stored tables"},
    "--drain": {
        "action": "store_true",
        "help": "end once everything that is there now has been processed",
    },
    "--replay": {
        "action": "store_true",
        "help": "start over from the earliest record instead of resuming",
    },
    "--validate": {
        "action": "store_true",
        "help": "check the whole topic first, and do not start if a record is bad",
    },
    "--words": {
        "action": "store_true",
        "help": "the top-words topic instead of the message topic",
    },
    "--follow": {"action": "store_true", "help": "go on showing each new batch"},
    "--size": {"type": int, "default": 20, "help": "how many records to show"},
    "--output": {
        "help": "write the whole result to this new Parquet folder instead of showing its first rows"
    },
}


def ingest(spark: SparkSession, properties: str, *, drain: bool) -> None:
    """Stream messages from the feed to the message topic."""
    run_ingest(spark, properties, drain=drain)


def etl(
    spark: SparkSession, properties: str, *, replay: bool, validate: bool, drain: bool
) -> None:
    """Stream the message topic to the archive, the statistics index and the top-words topic."""
    if validate:
        topics.require_no_invalid_records(
            find_first_invalid_records(
                message_topic(spark, load_settings(spark, properties)).read()
            )
        )
    run_etl(spark, properties, replay=replay, drain=drain)


def stream(spark: SparkSession, job: str, properties: str, *, drain: bool) -> None:
    """Run an auxiliary streaming job."""
    settings = load_settings(spark, properties)
    match job:
        case "feed-census":
            await_queries(start_feed_census(spark, settings, drain))
        case "corrected-counts":
            await_queries(start_corrected_counts(spark, settings, drain))
        case "lossless-counts":
            await_queries(LosslessCountsJob(spark, settings).start(drain))
        case "distinct-counts":
            await_queries(
                start_distinct_counts(
                    to_statuses(message_topic(spark, settings).stream()),
                    settings,
                    drain,
                )
            )
        case "profiles":
            await_queries(
                start_profile_upserts(
                    to_statuses(message_topic(spark, settings).stream()),
                    settings,
                    drain,
                )
            )
        case "retractions":
            await_queries(RetractionJob(spark, settings).start(drain))


def tail(
    spark: SparkSession, properties: str, *, words: bool, follow: bool, size: int
) -> None:
    """Show the latest records in each partition of a topic."""
    topic = (words_topic if words else message_topic)(
        spark, load_settings(spark, properties)
    )
    if follow:
        writer = (
            topic.stream()
            .writeStream.format("console")
            .options(numRows=size, truncate=False)
        )
        with temporary_folder(spark, "tail") as checkpoint_dir:
            await_queries(writer.start(checkpointLocation=checkpoint_dir))
    else:
        _show(
            get_latest_records(topic.read(), size).orderBy("partition_id", "log_offset")
        )


def import_archive(spark: SparkSession, source: str, target: str) -> None:
    """Import an archive stored as plain per-minute folders."""
    print(write_archive(read_minute_folders(spark, source), target).path)


def backfill_archive(spark: SparkSession, properties: str, target: str) -> None:
    """Archive the entire topic, partitioned by language and event-time minute."""
    settings = load_settings(spark, properties)
    print(
        archives.backfill(
            message_topic(spark, settings).read(), target, settings.archive_languages
        ).path
    )


def compact_archive(spark: SparkSession, source: str, target: str) -> None:
    """Compact an archive's minute partitions into hourly ones, dropping truncated and duplicate lines."""
    lines_df = open_archive(spark, source).lines()
    _show(
        archives.compaction_report(
            lines_df, archives.compact_hourly(lines_df, target)
        ).orderBy("hour_name")
    )


def refile_archive(spark: SparkSession, source: str, target: str) -> None:
    """Repartition an archive by event-time minute."""
    print(
        archives.repartition_by_event_time(
            open_archive(spark, source).lines(), target
        ).path
    )


def purge_archive(
    spark: SparkSession, properties: str, source: str, target: str
) -> None:
    """Rewrite an archive without the messages referenced by the feed's delete notices."""
    deleted_ids_df = materialize(
        get_deleted_ids(read_feed(spark, load_settings(spark, properties)))
    )
    purged = archives.purge_statuses(
        open_archive(spark, source), deleted_ids_df, target
    )
    old_archives = [
        archive
        for root in {source, target}
        for archive in list_archives(spark, root)
        if archive.path != purged.path
    ]
    print(f"wrote {purged.path}")
    for path in archives.find_unpurged_paths(old_archives, deleted_ids_df):
        print(f"deleted messages remain until you remove {path}")


def restore_topic(spark: SparkSession, properties: str, source: str) -> None:
    """Rebuild a topic from an archive to recover data that the brokers no longer retain."""
    settings = load_settings(spark, properties)
    topic = open_topic(spark, settings, settings.restore_topic)
    lines_df = open_archive(spark, source).lines()
    topics.restore_topic(
        lines_df,
        topic,
        settings.restore_partitions,
        settings.folder("restore-quarantine"),
    )


def repair_times(spark: SparkSession, properties: str) -> None:
    """Use created_at to repair records quarantined for an invalid event time, and republish each once."""
    settings = load_settings(spark, properties)
    print(
        "sent again:",
        topics.publish_repaired_records(
            message_topic(spark, settings).read(), retry_topic(spark, settings)
        ),
    )


def recount_index(spark: SparkSession, properties: str) -> None:
    """Recompute counts for the entire topic, including late records, and upsert them into the statistics index."""
    settings = load_settings(spark, properties)
    counts_df = recompute_counts(
        message_topic(spark, settings).read(), settings.step_ms
    )
    _show(
        indexes.upsert_counts(open_stats_index(spark, settings), counts_df)
        .groupBy("action")
        .count()
        .orderBy("action")
    )


def export_index(spark: SparkSession, properties: str, target: str) -> None:
    """Export the statistics index as JSON Lines with stable IDs."""
    indexes.export_documents(
        open_stats_index(spark, load_settings(spark, properties)).read(), target
    )


def compact_index(spark: SparkSession, properties: str) -> None:
    """Compact a file-based index into a single batch so that the older files can be removed."""
    index = open_stats_index(spark, load_settings(spark, properties))
    if not isinstance(index, FolderIndex):
        raise SettingsError("only an index that is kept as files needs compacting")
    index.documents.compact()
    print(
        "the Parquet files of all commits before this one are no longer read:",
        index.documents.folders()[-1],
    )


def backfill_words(spark: SparkSession, properties: str) -> None:
    """Recompute the top words from the entire topic and publish any missing lists."""
    settings = load_settings(spark, properties)
    messages_df = filter_countable(
        parse_messages(message_topic(spark, settings).read())
    )
    ranked_df = top_words(
        messages_df, windows=settings.word_windows, size=settings.top_size
    )
    output_topic = words_topic(spark, settings)
    output_topic.publish(topics.find_missing_top_words(ranked_df, output_topic.read()))


def query(spark: SparkSession, name: str, data_dir: str, *, output: str | None) -> None:
    """Run a predefined query over stored tables."""
    result_df = get_all_queries()[name](spark, data_dir)
    if output:
        result_df.write.parquet(output)
    else:
        result_df.show(_PREVIEW_ROWS, truncate=False)


_COMMANDS: Sequence[Callable[..., None]] = (
    ingest,
    etl,
    stream,
    tail,
    import_archive,
    backfill_archive,
    compact_archive,
    refile_archive,
    purge_archive,
    restore_topic,
    repair_times,
    recount_index,
    export_index,
    compact_index,
    backfill_words,
    query,
)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    arguments = vars(_build_parser().parse_args(argv))
    command = arguments.pop("command", None)
    if command is None:
        for name, query_fn in get_all_queries().items():
            print(f"{name}: {inspect.getdoc(query_fn).splitlines()[0]}")
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    spark = build_session(f"chattermill {command.__name__}")
    listener = ProgressLogger()
    spark.streams.addListener(listener)
    try:
        command(spark, **arguments)
    except (SettingsError, topics.InvalidTopicError, FileExistsError) as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    finally:
        spark.streams.removeListener(listener)
    return 0


def _build_parser() -> argparse.ArgumentParser:
    """Build the parser from command signatures: keyword-only parameters are options, the rest are positional."""
    parser = argparse.ArgumentParser(prog="chattermill", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command in _COMMANDS:
        subparser = subparsers.add_parser(
            command.__name__.replace("_", "-"), help=command.__doc__
        )
        subparser.set_defaults(command=command)
        for parameter in list(inspect.signature(command).parameters.values())[1:]:
            arg_name = (
                f"--{parameter.name}"
                if parameter.kind is parameter.KEYWORD_ONLY
                else parameter.name
            )
            subparser.add_argument(arg_name, **_ARGUMENTS[arg_name])
    subparsers.add_parser("queries", help="List the ready-made queries.")
    return parser


def _show(df: DataFrame) -> None:
    """Show all rows of a report."""
    with cached(df):
        df.show(df.count(), truncate=False)
