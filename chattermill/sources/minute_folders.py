"""Read archives of plain JSON Lines files in directories named ``yyyy-MM-dd-HH-mm``."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_minute_folders(spark: SparkSession, roots: str | list[str]) -> DataFrame:
    """Read ``bucket_name``, ``file_name`` and ``line`` from all files except in-progress ones prefixed with ``_``."""
    # Add a unique option: Spark treats scans with the same paths and options as identical, even after new files arrive.
    lines_df = spark.read.option("scan", uuid.uuid4().hex).text(
        roots, recursiveFileLookup=True
    )
    parent_dir = F.element_at(F.split("_metadata.file_path", "/"), -2)
    return lines_df.select(
        parent_dir.alias("bucket_name"),
        "_metadata.file_name",
        F.col("value").alias("line"),
    )
