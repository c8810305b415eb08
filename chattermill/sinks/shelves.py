"""Write valid and quarantined rows in a single pass, partitioned by the ``shelf`` column."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chattermill.storage.folders import write_table

MESSAGES, QUARANTINE = "messages", "quarantine"


def validity_partition() -> Column:
    """Return a row's partition value: quarantine if it has a ``reason``, otherwise messages."""
    return F.when(F.isnull("reason"), MESSAGES).otherwise(QUARANTINE)


@dataclass(frozen=True)
class ValidatedTable:
    """The valid and quarantine partitions of a Parquet table. Each DataFrame scans only its own partition."""

    messages: DataFrame
    quarantine: DataFrame


def write_with_quarantine(
    df: DataFrame, path: str, partition_cols: Sequence[str] = ()
) -> ValidatedTable:
    """Write rows to a new table, partitioned by ``shelf`` and then by ``partition_cols``."""
    table_df = write_table(
        df.withColumn("shelf", validity_partition()), path, ["shelf", *partition_cols]
    )
    return ValidatedTable(
        messages=table_df.filter(F.col("shelf") == MESSAGES).drop("shelf", "reason"),
        quarantine=table_df.filter(F.col("shelf") == QUARANTINE).drop("shelf"),
    )
