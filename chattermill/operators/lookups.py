"""Aggregate lookup tables for joining back to data with skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chattermill.functions.columns import alias_columns

_MAX_BROADCAST_ROWS = 200_000


def build_lookup(df: DataFrame, keys: Sequence[str], **aggregates: Column) -> DataFrame:
    """Aggregate by ``keys`` into a lookup table that is eligible for skew join optimization.

    AQE splits a skewed join only if both sides come directly from a shuffle, but a plain aggregate
    is joined using its existing partitioning. Adding a hash to the grouping keys forces another shuffle.
    """
    return (
        df.groupBy(F.xxhash64(*keys).alias("_hash"), *keys)
        .agg(*alias_columns(aggregates))
        .drop("_hash")
    )


def broadcast_if_small(df: DataFrame, row_count: int) -> DataFrame:
    """Broadcast a narrow DataFrame if ``row_count`` is small enough, regardless of the session's threshold."""
    return F.broadcast(df) if row_count <= _MAX_BROADCAST_ROWS else df
