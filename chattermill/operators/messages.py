"""Parse and validate status messages. All functions support both batch and streaming DataFrames.

A message is *valid* if it is a JSON object with ``timestamp_ms`` and ``text``, and its event time passes
``is_valid_event_time``. A valid message is *countable* if it also has ``user.lang``, the author's profile
language. The top-level ``lang`` is the detected language and does not affect either check.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from chattermill.functions.json_values import as_declared_type, as_integer, as_text
from chattermill.functions.times import is_valid_event_time, parse_created_at
from chattermill.operators.json_objects import evaluate_once, parse_fields

ENGLISH = "en"
NO_TIMESTAMP = "no_timestamp"
NO_TEXT = "no_text"
TIME_OUT_OF_RANGE = "time_out_of_range"

DEAD_LETTER_SCHEMA = "record_id bigint, partition_id bigint, log_offset bigint, reason string, payload string"
DEAD_LETTER_COLUMNS = ("record_id", "partition_id", "log_offset", "reason", "payload")

STRING = StringType()
INTEGER = LongType()
BOOLEAN = BooleanType()


def json_object_schema(**fields: DataType) -> StructType:
    """Build the schema of a JSON object with the given fields."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


MESSAGE_SCHEMA = json_object_schema(
    id=INTEGER,
    created_at=STRING,
    text=STRING,
    lang=STRING,
    source=STRING,
    in_reply_to_status_id=INTEGER,
    in_reply_to_user_id=INTEGER,
    user=json_object_schema(
        id=INTEGER,
        screen_name=STRING,
        name=STRING,
        lang=STRING,
        location=STRING,
        time_zone=STRING,
        utc_offset=INTEGER,
        verified=BOOLEAN,
        followers_count=INTEGER,
        friends_count=INTEGER,
        statuses_count=INTEGER,
    ),
    entities=json_object_schema(
        hashtags=ArrayType(json_object_schema(text=STRING)),
        urls=ArrayType(json_object_schema(url=STRING)),
        user_mentions=ArrayType(json_object_schema(id=INTEGER, screen_name=STRING)),
    ),
)


def _merge_schemas(left: StructType, right: StructType) -> StructType:
    """Recursively merge the fields of two struct schemas."""
    fields = {field.name: field.dataType for field in left}
    for field in right:
        existing_type = fields.get(field.name)
        both_structs = isinstance(existing_type, StructType) and isinstance(
            field.dataType, StructType
        )
        fields[field.name] = (
            _merge_schemas(existing_type, field.dataType)
            if both_structs
            else field.dataType
        )
    return json_object_schema(**fields)


def _validate(
    records: DataFrame,
    column: str,
    schema: StructType,
    event_time: Column | None = None,
    **extra_columns: Column,
) -> DataFrame:
    """Add ``reason``, ``event_ms`` and ``extra_columns``, which may read the keys in ``schema`` from ``fields``."""
    if event_time is None:
        event_time = F.when(
            F.isnotnull("fields.timestamp_ms"), as_integer("fields.timestamp_ms")
        )
    parsed = parse_fields(
        records, column, _merge_schemas(schema, json_object_schema(timestamp_ms=STRING))
    )
    reason = (
        F.when(F.isnotnull("json_fault"), F.col("json_fault"))
        .when(F.isnull("_stated_ms"), NO_TIMESTAMP)
        .when(F.isnull("fields.text"), NO_TEXT)
        .when(~is_valid_event_time("_stated_ms"), TIME_OUT_OF_RANGE)
    )
    columns = {
        "reason": reason,
        "event_ms": F.zeroifnull("_stated_ms"),
        **extra_columns,
    }
    temp_columns = {"fields", "json_fault", "_stated_ms"} - extra_columns.keys()
    return (
        evaluate_once(parsed, "_stated_ms", event_time.cast("bigint"))
        .withColumns(columns)
        .drop(*temp_columns)
    )


def parse_messages(
    records: DataFrame,
    column: str = "payload",
    fields: StructType | None = None,
    event_time: Column | None = None,
) -> DataFrame:
    """Parse each record's JSON and add the columns the jobs need, without dropping any records.

    - ``reason``: the validation failure reason, or null if the message is valid
    - ``event_ms``: the message's ``timestamp_ms``, or 0 if it is not numeric
    - ``text`` and ``lang`` (``user.lang``): converted with ``as_text``; null only if missing
    - ``lang_is_null``: whether ``user.lang`` is JSON null rather than the string ``null``

    Additional keys in ``fields`` are parsed in the same pass into a ``fields`` column with VARIANT leaves.
    ``event_time`` overrides ``timestamp_ms`` with epoch milliseconds derived from those keys (null if unavailable).
    """
    return _validate(
        records,
        column,
        _merge_schemas(
            fields or StructType(),
            json_object_schema(text=STRING, user=json_object_schema(lang=STRING)),
        ),
        event_time,
        text=as_text("fields.text"),
        lang=as_text("fields.user.lang"),
        lang_is_null=F.is_variant_null("fields.user.lang"),
        **({"fields": F.col("fields")} if fields else {}),
    )


def decode_messages(records: DataFrame) -> DataFrame:
    """Add ``reason``, ``event_ms``, ``created_ms`` and the typed ``message``, without dropping any records.

    ``message`` follows ``MESSAGE_SCHEMA``. A field with a mismatched JSON type is null; other fields are unaffected.
    """
    decoded = _validate(
        records,
        "payload",
        MESSAGE_SCHEMA,
        message=as_declared_type("fields", MESSAGE_SCHEMA),
    )
    return decoded.withColumn("created_ms", parse_created_at("message.created_at"))


def to_statuses(records: DataFrame) -> DataFrame:
    """Convert valid messages that have an ``id`` to the ``statuses`` table schema."""
    entities = "struct(entities.hashtags.text AS hashtags, entities.urls.url AS urls, entities.user_mentions)"
    return (
        filter_valid(decode_messages(records))
        .select("event_ms", "message.*")
        .filter(F.isnotnull("id"))
        .withColumn("author", F.col("user").dropFields("id"))
        .selectExpr(
            "id AS status_id",
            "user.id AS user_id",
            "event_ms AS timestamp_ms",
            "text",
            "lang",
            "source AS source_html",
            "in_reply_to_status_id",
            "in_reply_to_user_id",
            "author",
            f"if(entities IS NULL, NULL, {entities}) AS entities",
        )
    )


def parse_archived_messages(lines: DataFrame) -> DataFrame:
    """Add ``reason``, ``event_ms``, ``status_id`` and ``text`` to archive lines; ``text`` is null only if missing."""
    schema = json_object_schema(id=INTEGER, text=STRING)
    return _validate(
        lines,
        "line",
        schema,
        status_id=as_declared_type("fields.id", INTEGER),
        text=as_text("fields.text"),
    )


def find_undated_messages(records: DataFrame) -> DataFrame:
    """Return records that fail only event-time validation, adding ``created_ms`` (parsed ``created_at``, or null)."""
    schema = json_object_schema(text=STRING, created_at=STRING)
    created_ms = parse_created_at(as_declared_type("fields.created_at", STRING))
    parsed = _validate(
        records,
        "payload",
        schema,
        has_text=F.isnotnull("fields.text"),
        created_ms=created_ms,
    )
    return parsed.filter("has_text AND reason IS NOT NULL").select(
        *records.columns, "created_ms"
    )


def with_repost_fields(records: DataFrame) -> DataFrame:
    """Add ``reason``, ``event_ms`` and the integers ``status_id``, ``original_id``, ``user_id`` and ``followers``."""
    paths = {
        "status_id": "id",
        "original_id": "retweeted_status.id",
        "user_id": "user.id",
        "followers": "user.followers_count",
    }
    user_schema = json_object_schema(id=INTEGER, followers_count=INTEGER)
    schema = json_object_schema(
        id=INTEGER,
        text=STRING,
        user=user_schema,
        retweeted_status=json_object_schema(id=INTEGER),
    )
    integer_columns = {
        name: as_declared_type(f"fields.{path}", INTEGER)
        for name, path in paths.items()
    }
    return _validate(records, "payload", schema, **integer_columns)


def with_status_id(records: DataFrame, column: str) -> DataFrame:
    """Add ``status_id``: the top-level ``id`` if it is a 64-bit JSON integer, else null."""
    parsed = parse_fields(records, column, json_object_schema(id=INTEGER))
    return parsed.withColumn("status_id", as_declared_type("fields.id", INTEGER)).drop(
        "fields", "json_fault"
    )


def filter_valid(messages: DataFrame) -> DataFrame:
    """Return the parsed messages that passed validation. These advance event time."""
    return messages.filter(F.isnull("reason"))


def filter_countable(messages: DataFrame) -> DataFrame:
    """Return the valid messages that have a profile language. Only these are included in outputs."""
    return messages.filter(F.isnull("reason") & F.isnotnull("lang"))


def get_dead_letters(messages: DataFrame) -> DataFrame:
    """Return the invalid records with their topic partition, offset, failure reason and payload."""
    return messages.filter(F.isnotnull("reason")).select(*DEAD_LETTER_COLUMNS)


def fail_on_invalid(messages: DataFrame) -> DataFrame:
    """Make evaluating ``reason`` on an invalid message raise an error with its partition and offset."""
    error_message = F.format_string(
        "bad record in partition %d at offset %d: %s",
        "partition_id",
        "log_offset",
        "reason",
    )
    return messages.withColumn(
        "reason",
        F.when(F.isnotnull("reason"), F.raise_error(error_message)).cast("string"),
    )
