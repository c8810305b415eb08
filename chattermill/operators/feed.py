"""Classify raw feed lines. All functions support both batch and streaming DataFrames."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chattermill.functions.json_values import as_declared_type
from chattermill.operators.json_objects import MALFORMED, NOT_OBJECT, parse_fields
from chattermill.operators.messages import INTEGER, STRING, json_object_schema


def classify_lines(feed: DataFrame) -> DataFrame:
    """Add ``kind``, the first match among blank, malformed, not_object, status, delete, limit and other.

    A status is any object with a top-level ``text`` key, regardless of its value.
    """
    parsed = parse_fields(
        feed, "line", json_object_schema(text=STRING, delete=STRING, limit=STRING)
    )
    unparsed_kind = F.when(F.btrim("line", F.lit(" \t\r\n")) == "", "blank").otherwise(
        F.col("json_fault")
    )
    kind = (
        F.when(F.isnull("fields"), unparsed_kind)
        .when(F.isnotnull("fields.text"), "status")
        .when(F.isnotnull("fields.delete"), "delete")
        .when(F.isnotnull("fields.limit"), "limit")
        .otherwise("other")
    )
    return parsed.withColumn("kind", kind).drop("fields", "json_fault")


def is_publishable() -> Column:
    """Return a predicate for the classified lines that the ingest job publishes."""
    return F.col("kind") == "status"


def is_corrupt() -> Column:
    """Return a predicate for the classified lines that the ingest job quarantines."""
    return F.col("kind").isin(MALFORMED, NOT_OBJECT)


def with_withheld_totals(feed: DataFrame) -> DataFrame:
    """Add ``is_kept`` and, for limit notices, ``track``: the number of messages withheld since the feed connected."""
    parsed = parse_fields(
        feed,
        "line",
        json_object_schema(text=STRING, limit=json_object_schema(track=INTEGER)),
    )
    track = F.when(
        F.isnull("fields.text"), as_declared_type("fields.limit.track", INTEGER)
    )
    return parsed.withColumns(
        {"is_kept": F.isnotnull("fields.text"), "track": track}
    ).drop("fields", "json_fault")


def extract_delete_notices(feed: DataFrame) -> DataFrame:
    """Return the delete notices, each with the ``status_id`` it references."""
    notice_schema = json_object_schema(
        delete=json_object_schema(status=json_object_schema(id=INTEGER))
    )
    # Prefilter to avoid parsing every line: the key appears either literally or with a Unicode-escaped letter.
    line = F.col("line")
    candidates = feed.filter(
        line.contains('"delete"') | line.contains("\\u006") | line.contains("\\u0074")
    )
    status_id = as_declared_type("fields.delete.status.id", INTEGER).alias("status_id")
    return (
        parse_fields(candidates, "line", notice_schema)
        .select(*feed.columns, status_id)
        .dropna(subset="status_id")
    )


def get_deleted_ids(feed: DataFrame) -> DataFrame:
    """Return the distinct ``status_id`` values referenced by delete notices."""
    return extract_delete_notices(feed).select("status_id").distinct()


def extract_statuses_with_id(feed: DataFrame) -> DataFrame:
    """Return the lines that have ``text`` and an integer ``id``, adding the ID as ``status_id``."""
    parsed = parse_fields(
        feed, "line", json_object_schema(text=STRING, id=INTEGER)
    ).filter(F.isnotnull("fields.text"))
    return parsed.select(
        *feed.columns, as_declared_type("fields.id", INTEGER).alias("status_id")
    ).dropna(subset="status_id")
