"""A durable log with one small entry per streaming micro-batch."""

import json
from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from chattermill.storage import files
from chattermill.storage.commits import CommitFolder


class BatchLog:
    """An idempotent log of JSON objects. A retried batch keeps its original entry."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._commits = CommitFolder(spark, path)

    def record(self, label: str, entry: Mapping[str, Any]) -> None:
        """Write the log entry for a batch."""
        self._commits.add(
            lambda path: files.write_text(
                self._spark, f"{path}/entry.json", json.dumps(entry)
            ),
            label,
        )

    def entry(self, label: str) -> dict[str, Any]:
        """Return the entry for a previously logged batch."""
        return json.loads(
            files.read_text(self._spark, f"{self._commits.root}/{label}/entry.json")
        )

    def read(self, schema: str) -> DataFrame:
        """Read all entries as a DataFrame."""
        return self._commits.read(schema, "json")
