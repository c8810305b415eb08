"""Upsert counts into the statistics index, and export them for loading into a new index."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chattermill.functions.formats import stats_document_fields, stats_document_id
from chattermill.sinks.index import Index
from chattermill.storage.scratch import materialize

_KEY_COLUMNS = ["window_start_ms", "lang"]


def upsert_counts(index: Index, counts: DataFrame) -> DataFrame:
    """Upsert counts and return the full index with each document's ``previous_count`` and ``action``.

    The action is ``inserted``, ``updated``, ``confirmed`` if the count is unchanged, or ``kept`` if
    there was no new count. The upsert is idempotent: reapplied counts are reported as ``confirmed``.
    """
    existing = index.read().withColumnRenamed("doc_count", "previous_count")
    action = (
        F.when(F.isnull("previous_count"), "inserted")
        .when(F.col("previous_count") != F.col("doc_count"), "updated")
        .otherwise("confirmed")
    )
    changes = materialize(
        counts.join(existing, _KEY_COLUMNS, "left").withColumn("action", action)
    )
    index.upsert(changes.filter("action != 'confirmed'"))
    is_unmatched = F.isnull("action")
    return (
        index.read()
        .join(changes.drop("doc_count"), _KEY_COLUMNS, "left")
        .withColumn(
            "previous_count",
            F.when(is_unmatched, F.col("doc_count")).otherwise(F.col("previous_count")),
        )
        .fillna({"action": "kept"})
    )


def export_documents(counts: DataFrame, path: str) -> None:
    """Write counts to a new directory as JSON lines of the form ``{"_id":...,"_source":{...}}``."""
    source = F.struct(*stats_document_fields())
    counts.select(stats_document_id().alias("_id"), source.alias("_source")).write.json(
        path
    )


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """Read an export as ``document_id`` and ``document``, keeping each document as raw JSON text."""
    return (
        spark.read.schema("_id string, _source string")
        .json(path)
        .toDF("document_id", "document")
    )
