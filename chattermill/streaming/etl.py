"""Main ETL job: reads the message topic and writes the archive, statistics index and top-words topic.

It runs as two queries, each of which parses a record once::

    topic -+- archive query (stateless) --+- archived languages, by minute
           |                              +- quarantine
           +- windows query (stateful) ---+- statistics per key and window ---> index
                                          +- top words per sliding window ------> topic

The queries are separate so that an index outage never blocks archiving.
"""

import dataclasses
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from chattermill.analytics.trends import nest_top_words
from chattermill.functions.formats import stats_document_id, top_words_message
from chattermill.functions.text import Tokeniser, split_words
from chattermill.functions.times import minute_name
from chattermill.operators.messages import (
    DEAD_LETTER_COLUMNS,
    DEAD_LETTER_SCHEMA,
    fail_on_invalid,
    parse_messages,
    filter_valid,
)
from chattermill.operators.ranking import top_n_per_group
from chattermill.operators.windows import SlidingWindows, tumbling_windows
from chattermill.session import cores
from chattermill.settings import ARCHIVE, STATS, WORDS, Settings, load_settings
from chattermill.sinks.archive import (
    RollingArchive,
    to_single_line_json,
    route_archive_lines,
)
from chattermill.sinks.index import open_stats_index
from chattermill.sources.topics import FolderTopic, message_topic, words_topic
from chattermill.storage import files
from chattermill.streaming.control import (
    Run,
    cached,
    coalesce_by_size,
    small_scan_tasks,
    await_queries,
)
from chattermill.streaming.event_time import (
    count_by_window,
    assign_windows,
    with_watermark,
)

JOB = "etl"

_BATCH_BYTES_PER_CORE = 32 << 20
_COUNT_DOCUMENT_EXPR = (
    "struct(n AS count, key AS lang, window_start_ms AS `window-start`)"
)


class EtlJob:
    """A run of the main ETL job, with readers for its outputs.

    Resumes the latest run by default. With ``replay``, starts a new run that reads the topic from the
    earliest offset with fresh state, writes to an empty archive and overwrites existing documents.

    The hooks below are expressions over the output of ``parse_messages``, including any extra JSON keys declared
    in ``fields``. The defaults produce the English archive, the language statistics and the top words.

    - ``event_time``: event time in epoch milliseconds; messages where it is null are quarantined
    - ``is_archived``: archive predicate that replaces the language filter
    - ``key``: grouping key for the statistics; messages with a null key are excluded from them
    - ``aggregates``: named aggregates computed per window and key, in addition to the count ``n``
    - ``document``: the struct to index, built from ``window_start_ms``, ``key``, ``n`` and the aggregates
    - ``tokeniser`` splits text into words, and ``render`` formats a window label and its top words as a message
    """

    def __init__(
        self,
        spark: SparkSession,
        settings: Settings,
        *,
        replay: bool = False,
        fields: StructType | None = None,
        event_time: Column | None = None,
        is_archived: Column | None = None,
        key: Column | None = None,
        aggregates: Mapping[str, Column] | None = None,
        document: Column | None = None,
        tokeniser: Tokeniser = split_words,
        render: Callable[[Column, Column], Column] = top_words_message,
    ) -> None:
        if replay:
            settings = dataclasses.replace(settings, first_offsets="earliest")
        self.settings = settings
        self.fields, self.event_time = fields, event_time
        self.is_archived = (
            F.col("lang").isin(*settings.archive_languages)
            if is_archived is None
            else is_archived
        )
        self.key = F.col("lang") if key is None else key.cast("string")
        self.aggregates = aggregates or {}
        self.document = F.expr(_COUNT_DOCUMENT_EXPR) if document is None else document
        self.tokeniser, self.render = tokeniser, render
        self.topic = message_topic(spark, settings)
        self.index = open_stats_index(spark, settings)
        self.words_topic = (
            words_topic(spark, settings) if WORDS in settings.outputs else None
        )
        self.windows: SlidingWindows = (
            settings.word_windows
            if self.words_topic
            else tumbling_windows(settings.step_ms)
        )
        self.run = (Run.new if replay else Run.resume)(spark, settings, JOB)
        self.archive = RollingArchive.begin(
            spark, settings.archive_path or settings.folder("archive"), self.run.name
        )

    def start(self, drain: bool = False) -> list[StreamingQuery]:
        """Start the job's queries. With ``drain``, they stop once they have caught up with the topic.

        If a folder topic's backlog exceeds one batch, all but the last batch is processed before this returns.
        """
        if isinstance(self.topic, FolderTopic):
            self._catch_up(self.topic)
        return self._start_both(self._messages(self.topic.stream()), drain)

    def drain(self) -> "EtlJob":
        """Process all available records on the topic, then stop."""
        with small_scan_tasks(self.run.spark):
            await_queries(*self.start(drain=True))
        return self

    def quarantined(self) -> DataFrame:
        """Return the records quarantined by this run, with their offsets and rejection reasons."""
        return self.archive.quarantined(DEAD_LETTER_SCHEMA).select(*DEAD_LETTER_COLUMNS)

    def start_archive(self, drain: bool = False) -> StreamingQuery:
        """Start only the query that archives messages, regardless of lateness, and quarantines invalid records."""
        return self._start_archive(self._messages(self.topic.stream()), drain)

    def start_windows(self, drain: bool = False) -> StreamingQuery:
        """Start only the query that publishes each window's statistics and top words once, when the window closes."""
        return self._start_windows(self._messages(self.topic.stream()), drain)

    def _catch_up(self, topic: FolderTopic) -> None:
        """Process the backlog in batches aligned to commit boundaries.

        Files in a commit cover the same time range. Splitting them across batches, as Spark's own rate limits do,
        would let some files advance the watermark past the records in the others.
        """
        spark = self.run.spark
        markers_dir = self.run.folder("backlog")
        batch_end = max(map(int, files.list_names(spark, markers_dir)), default=0)
        while batch_end := topic.next_stop(
            batch_end, self.settings.batch_bytes or cores(spark) * _BATCH_BYTES_PER_CORE
        ):
            await_queries(
                *self._start_both(
                    self._messages(topic.stream(up_to=batch_end)), drain=True
                )
            )
            files.make_folder(spark, f"{markers_dir}/{batch_end}")

    def _messages(self, records: DataFrame) -> DataFrame:
        messages = parse_messages(
            records, fields=self.fields, event_time=self.event_time
        )
        return (
            fail_on_invalid(messages)
            if self.settings.on_bad_record == "fail"
            else messages
        )

    def _start_both(self, messages: DataFrame, drain: bool) -> list[StreamingQuery]:
        queries = (
            [self._start_windows(messages, drain)]
            if {STATS, WORDS} & set(self.settings.outputs)
            else []
        )
        try:
            return [*queries, self._start_archive(messages, drain)]
        except Exception:
            for query in queries:
                query.stop()
            raise

    def _start_archive(self, messages: DataFrame, drain: bool) -> StreamingQuery:
        is_archived = (
            self.is_archived if ARCHIVE in self.settings.outputs else F.lit(False)
        )
        messages = messages.observe(
            "records",
            F.count("reason").alias("quarantined"),
            F.count_if(F.isnull("reason") & is_archived).alias("archived"),
        )
        filtered = messages.filter(F.isnotnull("reason") | is_archived)
        bucket_time_ms = F.unix_millis(F.current_timestamp())
        if self.settings.archive_clock == "event":
            bucket_time_ms = F.when(F.isnull("reason"), F.col("event_ms")).otherwise(
                bucket_time_ms
            )
        lines = route_archive_lines(
            filtered, to_single_line_json("payload"), DEAD_LETTER_COLUMNS
        ).select("shelf", minute_name(bucket_time_ms).alias("bucket_name"), "line")

        def write_batch(batch: DataFrame, batch_id: int) -> None:
            self.archive.add(
                batch, self.run.label(batch_id), self.settings.archive_compression
            )

        return self.run.start(
            lines.writeStream.foreachBatch(write_batch),
            "archive",
            drain,
            self.settings.archive_trigger_ms,
        )

    def _start_windows(self, messages: DataFrame, drain: bool) -> StreamingQuery:
        writer = (
            self._closed_windows(messages)
            .writeStream.outputMode("append")
            .foreachBatch(self._publish)
        )
        return self.run.start(writer, "windows", drain)

    def _closed_windows(self, messages: DataFrame) -> DataFrame:
        """Aggregate keys and words together as *items*, using a single aggregation and watermark.

        Each statistics window is the last pane of the word window with the same end time, so both close
        together. Messages with no key or language produce no items but still advance the watermark.
        """
        keys = F.array(self.key) if STATS in self.settings.outputs else F.array()
        words = (
            F.when(F.isnotnull("lang"), self.tokeniser(F.col("text")))
            if self.words_topic
            else F.array()
        )
        items = F.concat(keys, F.coalesce(words, F.array()))
        watermarked = with_watermark(
            filter_valid(messages), self.settings.watermark_delay_ms
        ).withColumn("items", items)
        # With an inner explode, Spark would filter out messages with no items before they advance the watermark.
        occurrences = (
            assign_windows(watermarked, self.windows)
            .select("*", F.posexplode_outer("items").alias("place", "item"))
            .withColumn(
                "is_word", F.col("place") >= int(STATS in self.settings.outputs)
            )
            .filter(F.isnotnull("item"))
            .filter(
                F.col("is_word")
                | (F.col("event_ms") >= self.windows.label("window_start_ms"))
            )
        )
        return count_by_window(occurrences, ["is_word", "item"], **self.aggregates)

    def _publish(self, counts: DataFrame, batch_id: int) -> None:
        batch_label = self.run.label(batch_id)
        # Each key is ranked in its own group, so a single pass keeps every key but only the top words.
        group_cols = ["window_start_ms", F.expr("if(is_word, NULL, item)")]
        ranked = top_n_per_group(
            counts, group_cols, [F.desc("n"), "item"], self.settings.top_size
        )
        with cached(
            ranked.withColumn("label_ms", self.windows.label("window_start_ms"))
        ) as results:
            word_count, key_count = results.selectExpr(
                "count_if(is_word)", "count_if(NOT is_word)"
            ).first()
            coalesced = coalesce_by_size(results, word_count + key_count)
            if key_count:
                self._index(coalesced.filter("NOT is_word"), batch_label)
            if word_count:
                self._publish_words(coalesced.filter("is_word"), batch_label)

    def _index(self, results: DataFrame, batch_label: str) -> None:
        statistics = results.withColumns(
            {"window_start_ms": F.col("label_ms"), "key": F.col("item")}
        )
        self.index.put(
            statistics.select(
                stats_document_id("key").alias("id"), self.document.alias("document")
            ),
            batch_label,
        )

    def _publish_words(self, results: DataFrame, batch_label: str) -> None:
        top_words = nest_top_words(results.withColumnRenamed("item", "word")).orderBy(
            "label_ms"
        )
        payload = self.render(F.col("label_ms"), F.col("top_words"))
        self.words_topic.publish(
            top_words.select(
                F.col("label_ms").alias("record_id"), payload.alias("payload")
            ),
            batch_label,
        )


def run_etl(
    spark: SparkSession,
    properties_path: str,
    *,
    replay: bool = False,
    drain: bool = False,
) -> EtlJob:
    """Run the main ETL job from a properties file until it is stopped or, with ``drain``, until it has caught up."""
    job = EtlJob(spark, load_settings(spark, properties_path), replay=replay)
    with small_scan_tasks(spark):
        await_queries(*job.start(drain))
    return job
