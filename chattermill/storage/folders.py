"""Write Hive-style ``name=value`` partitions with few, evenly sized files, and read text partitions back."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from chattermill.session import cores, scoped_conf

# Opening a file per partition costs more than writing its rows, so even small outputs are written by all cores.
_PARALLEL_WRITE_CONF = {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k"}
# JSON compresses about 8x in a shuffle, so a skewed partition produces text files of about 128 MiB.
_TEXT_FILE_SIZE_CONF = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m"}


def _write_partitioned(
    df: DataFrame, path: str, partition_cols: Sequence[str], file_format: str
) -> None:
    """Write with a rebalance hint, which gives small partitions one file and splits skewed ones across tasks."""
    with scoped_conf(df.sparkSession, _PARALLEL_WRITE_CONF):
        df.hint("rebalance", *partition_cols).write.partitionBy(*partition_cols).format(
            file_format
        ).save(path)


def write_table(
    df: DataFrame, path: str, partition_cols: Sequence[str] = ()
) -> DataFrame:
    """Write a new Parquet table, partitioned by the given columns, and return a DataFrame that reads it."""
    if partition_cols:
        _write_partitioned(df, path, partition_cols, "parquet")
    else:
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def write_lines(df: DataFrame, path: str, partition_cols: Sequence[str]) -> None:
    """Write the ``line`` column, which must not contain line breaks, as text files to a new path."""
    with scoped_conf(df.sparkSession, _TEXT_FILE_SIZE_CONF):
        _write_partitioned(
            df.select(*partition_cols, "line"), path, partition_cols, "text"
        )


def read_lines(
    spark: SparkSession,
    base_path: str,
    partition_cols: Sequence[str],
    paths: Sequence[str],
) -> DataFrame:
    """Read the partition values, ``file_name`` and ``line`` from all text files in ``paths`` under ``base_path``.

    ``partition_cols`` supplies the partition column names when there are no files to discover them from.
    """
    discovery_conf = {
        "spark.sql.sources.partitionColumnTypeInference.enabled": "false",
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(cores(spark)),
    }
    with scoped_conf(spark, discovery_conf):
        lines_df = spark.read.option("basePath", base_path).text(list(paths))
    # Spark writes an empty-string partition value as null.
    discovered_exprs = [
        f"coalesce(`{name}`, '') AS `{name}`" for name in lines_df.columns[1:]
    ]
    partition_exprs = discovered_exprs or [f"'' AS `{name}`" for name in partition_cols]
    return lines_df.selectExpr(*partition_exprs, "_metadata.file_name", "value AS line")
