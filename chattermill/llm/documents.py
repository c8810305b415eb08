"""Row keys for identifying documents and joining operator results back to their source rows."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_ROW_TYPE = "struct<doc_id: bigint, text_hash: bigint>"

ROW_KEY_DDL = f"row {_ROW_TYPE}"
"""Document key schema. Includes the text hash because IDs may be null or duplicated. Null IDs match in joins."""

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def row_key() -> Column:
    """Build a document's ``row`` key with exactly its stored type, since a cast in a join would add a shuffle."""
    return F.struct("doc_id", F.xxhash64("text")).cast(_ROW_TYPE).alias("row")


def text_bytes() -> Column:
    """Return ``text`` as UTF-8 bytes, treating null as empty."""
    return F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("text")


def keyed_texts(docs: DataFrame) -> DataFrame:
    """Select the ``row`` key and binary ``text`` of each document."""
    return docs.select(row_key(), text_bytes())


def keyed_documents(docs: DataFrame) -> DataFrame:
    """Select the ``row`` key and nest all input columns in a ``doc`` struct to avoid name collisions."""
    return docs.select(row_key(), F.struct("*").alias("doc"))


def deduplicate_by_row_key(keyed_df: DataFrame, order_by: Column) -> DataFrame:
    """Keep the first record per ``row`` key, sorted by ``order_by``. Each task shuffles only its first per key."""
    row_number = F.row_number().over(Window.partitionBy("row").orderBy(order_by))
    return keyed_df.withColumn("_place", row_number).filter("_place = 1").drop("_place")
