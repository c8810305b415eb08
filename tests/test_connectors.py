"""Check the options and rows passed to the Kafka and Elasticsearch connectors. Hosts are fake and never contacted."""

import json
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from chattermill.functions.formats import stats_document_fields
from chattermill.settings import Settings
from chattermill.sinks.index import FolderIndex, open_stats_index
from chattermill.sources.tables import SCHEMAS
from chattermill.sources.topics import (
    FolderTopic,
    from_kafka,
    message_topic,
    to_kafka,
    words_topic,
)
from tests.builders import to_datetime, make_df
from tests.comparing import collect_sorted_rows

COUNTS_SCHEMA = "window_start_ms bigint, lang string, doc_count bigint"
SETTINGS = Settings.from_properties(
    {
        "topic": "statuses",
        "wc-topic": "top-words",
        "work.dir": "/work",
        "bootstrap.servers": "broker.example:9092",
        "kafka.security.protocol": "SSL",
        "batch.max.records": "1000",
        "source.partitions": "64",
        "es.nodes": "search.example",
        "bulk.flush.max.actions": "1",
    }
)


@pytest.fixture
def written(monkeypatch):
    """Patch DataFrameWriter to capture the format, options and rows of the last write instead of sending it."""
    captured = {}
    monkeypatch.setattr(
        DataFrameWriter,
        "format",
        lambda writer, name: captured.update(format=name) or writer,
    )
    monkeypatch.setattr(
        DataFrameWriter,
        "options",
        lambda writer, **options: captured.update(options) or writer,
    )
    monkeypatch.setattr(
        DataFrameWriter,
        "save",
        lambda writer: captured.update(rows=writer._df.toArrow().to_pylist()),
    )
    return captured


def test_kafka_stream_options_exclude_unrelated_settings(spark):
    assert message_topic(spark, SETTINGS).stream_options() == {
        "kafka.bootstrap.servers": "broker.example:9092",
        "kafka.security.protocol": "SSL",
        "subscribe": "statuses",
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": "1000",
        "minPartitions": "64",
    }


def test_publish_writes_keyed_messages_to_kafka_topic(spark, written):
    words_topic(spark, SETTINGS).publish(
        make_df(spark, "record_id bigint, payload string", [(10, "text")])
    )
    assert (written["format"], written["topic"]) == ("kafka", "top-words")
    assert written["rows"] == [{"key": "10", "value": "text"}]


def test_elasticsearch_upsert_uses_stable_document_id(spark, written):
    open_stats_index(spark, SETTINGS).upsert(
        make_df(spark, COUNTS_SCHEMA, [(10, "en", 3)])
    )
    assert written == {
        "format": "org.elasticsearch.spark.sql",
        "es.nodes": "search.example",
        "es.resource": "language-stats",
        "es.batch.size.entries": "1",
        "es.mapping.id": "id",
        "es.mapping.exclude": "id",
        "es.mapping.date.rich": "false",
        "rows": [{"id": "10-en", "count": 3, "lang": "en", "window-start": 10}],
    }


def test_falls_back_to_filesystem_when_no_server_is_configured(spark):
    settings = Settings("statuses", "/work")
    assert message_topic(spark, settings) == FolderTopic(spark, "/work/topics/statuses")
    assert isinstance(open_stats_index(spark, settings), FolderIndex)


def test_kafka_record_conversion_round_trips(spark):
    schema = (
        "key binary, value binary, partition int, offset bigint, timestamp timestamp"
    )
    rows = [
        (b"7", "é😂".encode(), 1, 5, to_datetime(0)),
        (b"x", None, 1, 6, to_datetime(0)),
    ]
    records_df = from_kafka(make_df(spark, schema, rows))
    assert records_df.dtypes == make_df(spark, SCHEMAS["topic_records"], []).dtypes
    assert collect_sorted_rows(to_kafka(records_df)) == [("7", "é😂"), (None, None)]


def test_index_mapping_matches_document_fields(spark):
    mapping = json.loads(
        (Path(__file__).parent.parent / "conf" / "index-mapping.json").read_text()
    )
    counts_df = make_df(spark, COUNTS_SCHEMA, [])
    assert counts_df.select(*stats_document_fields()).columns == list(
        mapping["mappings"]["properties"]
    )


def test_restore_preserves_kafka_partition_and_offset_order(spark, written):
    rows = [(None, 3, offset, to_datetime(0), f"line {offset}") for offset in (1, 0)]
    message_topic(spark, SETTINGS).restore(
        make_df(spark, SCHEMAS["topic_records"], rows)
    )
    assert written["rows"] == [
        {"key": None, "value": f"line {offset}", "partition": 3} for offset in (0, 1)
    ]


def test_kafka_batch_size_is_bounded_by_default(spark):
    settings = Settings("statuses", "/work", brokers="broker.example:9092")
    assert (
        int(message_topic(spark, settings).stream_options()["maxOffsetsPerTrigger"]) > 0
    )
