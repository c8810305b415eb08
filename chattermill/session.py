"""Helpers for creating a Spark session and configuring a caller-owned one."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession


def build_session(app_name: str = "chattermill") -> SparkSession:
    """Get or create a session for the CLI. Master, memory and partition settings come from ``spark-submit``."""
    return (
        SparkSession.builder.appName(app_name)
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )


def is_single_node(spark: SparkSession) -> bool:
    """Return whether Spark runs in local mode, where all tasks share this machine's file system."""
    return spark.sparkContext.master.startswith("local")


def cores(spark: SparkSession) -> int:
    """Return the default parallelism, used as the number of tasks that can run concurrently."""
    return spark.sparkContext.defaultParallelism


@contextmanager
def scoped_conf(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply Spark SQL settings and restore the previous values on exit."""
    previous_values = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
