"""Builders for small test datasets. All messages, accounts and faults are synthetic."""

import json
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from chattermill.settings import Settings
from chattermill.sources.tables import SCHEMAS

MIDNIGHT_MS = 1_743_465_600_000
"""2025-04-01 00:00 UTC."""


def epoch_ms_at(seconds: float) -> int:
    """Return the epoch milliseconds at an offset of ``seconds`` from ``MIDNIGHT_MS``."""
    return MIDNIGHT_MS + round(seconds * 1000)


def to_datetime(epoch_ms: float) -> datetime:
    return datetime(1970, 1, 1, tzinfo=UTC) + timedelta(milliseconds=epoch_ms)


def make_arrow_table(schema: str, rows: list) -> pa.Table:
    """Build an Arrow table from tuples or dicts. Columns missing from a dict are null."""
    spark_schema = StructType.fromDDL(schema)
    row_dicts = [
        (
            row
            if isinstance(row, dict)
            else dict(zip(spark_schema.names, row, strict=True))
        )
        for row in rows
    ]
    return pa.Table.from_pylist(row_dicts, to_arrow_schema(spark_schema))


def make_df(spark: SparkSession, schema: str, rows: list) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def message(event_ms: int, text="hello", lang="en", **more) -> str:
    """Build a status message as a JSON string."""
    return json.dumps(
        {"text": text, "user": {"lang": lang}, "timestamp_ms": str(event_ms), **more}
    )


def make_records(spark: SparkSession, payloads: list, first_id: int = 0) -> DataFrame:
    """Build single-partition topic records from payloads, with arrival times 1 ms apart."""
    rows = [
        (i, 0, i, to_datetime(MIDNIGHT_MS + i), payload)
        for i, payload in enumerate(payloads, first_id)
    ]
    return make_df(spark, SCHEMAS["topic_records"], rows)


def feed_lines(spark: SparkSession, lines: list[str]) -> DataFrame:
    """Build feed lines with arrival times 1 ms apart."""
    return make_df(
        spark,
        SCHEMAS["feed_lines"],
        [(i, to_datetime(MIDNIGHT_MS + i), line) for i, line in enumerate(lines)],
    )


def make_statuses(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Build statuses, defaulting to sequential IDs and a timestamp of ``MIDNIGHT_MS``."""
    rows_with_defaults = [
        {"status_id": i, "timestamp_ms": MIDNIGHT_MS, **row}
        for i, row in enumerate(rows)
    ]
    return make_df(spark, SCHEMAS["statuses"], rows_with_defaults)


def simulate_crash_before_commit(settings: Settings) -> None:
    """Delete each stopped query's last checkpoint commit, as if it had crashed after writing that batch's output."""
    for commits_dir in Path(settings.folder("checkpoints")).glob("*/*/*/commits"):
        last_commit = max(commits_dir.glob("[0-9]*"))
        last_commit.unlink()
        (commits_dir / f".{last_commit.name}.crc").unlink(missing_ok=True)
