"""Streaming job settings and properties file parsing."""

import dataclasses
import logging
import re
from collections.abc import Callable, Mapping
from typing import Any

from pyspark.sql import SparkSession

from chattermill.functions.times import HOUR_MS, MINUTE_MS, SECOND_MS
from chattermill.operators.messages import ENGLISH
from chattermill.operators.windows import WORD_WINDOWS, SlidingWindows
from chattermill.storage import files
from chattermill.storage.scratch import get_shared_root

logger = logging.getLogger(__name__)

ARCHIVE = "archive"
STATS = "stats"
WORDS = "words"

_PROPERTY_PATTERN = re.compile(r"([^:=\s]+)\s*[:=]?\s*(.*)")
_CONNECTOR_PREFIXES = ("kafka.", "es.")


class SettingsError(ValueError):
    """Raised when a setting is missing or invalid."""


def _min_int_parser(minimum: int) -> Callable[[str], int]:
    def parse(text: str) -> int:
        if int(text) < minimum:
            raise ValueError(f"must be at least {minimum}")
        return int(text)

    return parse


def _choice_parser(*choices: str) -> Callable[[str], str]:
    def parse(text: str) -> str:
        if text not in choices:
            raise ValueError(f"must be one of {', '.join(choices)}")
        return text

    return parse


def _list_parser(parse_item: Callable[[str], str]) -> Callable[[str], tuple[str, ...]]:
    return lambda text: tuple(parse_item(item.strip()) for item in text.split(","))


def _setting_field(
    key: str, default: Any = dataclasses.MISSING, parse: Callable[[str], Any] = str
) -> Any:
    return dataclasses.field(default=default, metadata={"key": key, "parse": parse})


@dataclasses.dataclass(frozen=True)
class Settings:
    """One set of settings serves all jobs. ``conf/chattermill.properties`` explains every key."""

    topic: str = _setting_field("topic")
    work_dir: str = _setting_field("work.dir")
    words_topic: str | None = _setting_field("wc-topic", None)
    retry_topic: str | None = _setting_field("retry.topic", None)
    retractions_topic: str = _setting_field("retractions.topic", "retractions")
    restore_topic: str = _setting_field("restore.topic", "restored")
    restore_partitions: int = _setting_field(
        "restore.partitions", 8, _min_int_parser(1)
    )

    brokers: str | None = _setting_field("bootstrap.servers", None)
    first_offsets: str = _setting_field(
        "auto.offset.reset", "earliest", _choice_parser("earliest", "latest")
    )
    topic_path: str | None = _setting_field("topic.path", None)
    feed_path: str | None = _setting_field("feed.path", None)
    feed_format: str = _setting_field(
        "feed.format", "text", _choice_parser("text", "parquet")
    )

    outputs: tuple[str, ...] = _setting_field(
        "outputs",
        (ARCHIVE, STATS, WORDS),
        _list_parser(_choice_parser(ARCHIVE, STATS, WORDS)),
    )
    on_bad_record: str = _setting_field(
        "on.bad.record", "quarantine", _choice_parser("quarantine", "fail")
    )
    archive_path: str | None = _setting_field("sinkPath", None)
    archive_languages: tuple[str, ...] = _setting_field(
        "archive.languages", (ENGLISH,), _list_parser(str)
    )
    archive_clock: str = _setting_field(
        "archive.clock", "wall", _choice_parser("wall", "event")
    )
    archive_trigger_ms: int = _setting_field(
        "archive.interval.ms", 10 * SECOND_MS, _min_int_parser(0)
    )
    archive_compression: str = _setting_field(
        "archive.compression", "none", _choice_parser("none", "gzip", "bzip2")
    )
    index_name: str = _setting_field("index.name", "language-stats")
    index_batch_size: int | None = _setting_field(
        "bulk.flush.max.actions", None, _min_int_parser(1)
    )

    watermark_delay_ms: int = _setting_field(
        "watermark.delay.ms", MINUTE_MS, _min_int_parser(0)
    )
    correction_ms: int = _setting_field(
        "correction.period.ms", 10 * MINUTE_MS, _min_int_parser(0)
    )
    retraction_horizon_ms: int = _setting_field(
        "retractions.horizon.ms", HOUR_MS, _min_int_parser(0)
    )
    step_ms: int = _setting_field(
        "window.step.ms", WORD_WINDOWS.slide_ms, _min_int_parser(1)
    )
    word_window_ms: int = _setting_field(
        "words.window.ms", WORD_WINDOWS.size_ms, _min_int_parser(1)
    )
    top_size: int = _setting_field("words.top", 10, _min_int_parser(1))
    report_every: int = _setting_field("throughput.every", 5000, _min_int_parser(1))

    trigger_ms: int = _setting_field(
        "trigger.interval.ms", SECOND_MS, _min_int_parser(0)
    )
    batch_files: int | None = _setting_field(
        "batch.max.files", None, _min_int_parser(1)
    )
    batch_bytes: int | None = _setting_field(
        "batch.max.bytes", None, _min_int_parser(1)
    )
    batch_records: int | None = _setting_field(
        "batch.max.records", None, _min_int_parser(1)
    )
    source_partitions: int | None = _setting_field(
        "source.partitions", None, _min_int_parser(1)
    )
    state_partitions: int | None = _setting_field(
        "state.partitions", None, _min_int_parser(1)
    )
    state_store: str = _setting_field(
        "state.store", "rocksdb", _choice_parser("heap", "rocksdb")
    )

    connector_options: Mapping[str, str] = dataclasses.field(default_factory=dict)

    def __post_init__(self) -> None:
        if self.word_window_ms % self.step_ms:
            raise SettingsError(
                "setting 'words.window.ms': must be a multiple of 'window.step.ms'"
            )

    @classmethod
    def from_properties(cls, properties: Mapping[str, str]) -> "Settings":
        """Parse and validate properties. A key with an empty value is treated as unset."""
        remaining = {key: value for key, value in properties.items() if value}
        values = {}
        for name, field in _get_setting_fields().items():
            key = field.metadata["key"]
            if key in remaining:
                try:
                    values[name] = field.metadata["parse"](remaining.pop(key))
                except ValueError as error:
                    raise SettingsError(f"setting '{key}': {error}") from error
            elif field.default is dataclasses.MISSING:
                raise SettingsError(f"setting '{key}' is required")
        connector_options = {
            key: value
            for key, value in remaining.items()
            if key.startswith(_CONNECTOR_PREFIXES)
        }
        for key in sorted(remaining.keys() - connector_options.keys()):
            logger.warning("ignoring unknown setting '%s'", key)
        return cls(**values, connector_options=connector_options)

    def require(self, name: str) -> Any:
        """Return a setting that only some jobs require, raising ``SettingsError`` if it is unset."""
        value = getattr(self, name)
        if value is None:
            raise SettingsError(
                f"setting '{_get_setting_fields()[name].metadata['key']}' is required"
            )
        return value

    def folder(self, *segments: str) -> str:
        """Build a path under the work directory."""
        return "/".join([self.work_dir.rstrip("/"), *segments])

    def options_for(self, prefix: str) -> dict[str, str]:
        """Return one connector's options. Other connectors' options are excluded, as they may hold credentials."""
        return {
            key: value
            for key, value in self.connector_options.items()
            if key.startswith(prefix)
        }

    @property
    def word_windows(self) -> SlidingWindows:
        """Sliding windows for the word count. The slide interval equals the language window duration."""
        return SlidingWindows(self.word_window_ms, self.step_ms)


def _get_setting_fields() -> dict[str, dataclasses.Field]:
    return {
        field.name: field for field in dataclasses.fields(Settings) if field.metadata
    }


def parse_properties(text: str) -> dict[str, str]:
    """Parse ``key: value`` and ``key=value`` lines.

    Lines starting with ``#`` or ``!`` are comments. A trailing backslash marks a line continuation.
    """
    lines = (line.strip() for line in text.splitlines())
    joined = "\n".join(
        line for line in lines if not line.startswith(("#", "!"))
    ).replace("\\\n", "")
    return dict(
        match.groups()
        for match in map(_PROPERTY_PATTERN.fullmatch, joined.split("\n"))
        if match
    )


def load_settings(spark: SparkSession, path: str) -> Settings:
    """Load settings from a properties file on any file system that Spark can access.

    If ``work.dir`` is unset, it defaults to a path under the session's shared root, or under the
    current directory for a single-node session with no shared root.
    """
    properties = parse_properties(files.read_text(spark, path))
    if not properties.get("work.dir"):
        properties["work.dir"] = f"{get_shared_root(spark) or '.'}/chattermill-work"
    return Settings.from_properties(properties)
