"""Replay stored rows through a file stream in multiple batches."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chattermill.operators.running import with_row_number
from chattermill.storage import files


@dataclass(frozen=True)
class Playback:
    """Staged batches, one per directory. Each is renamed into ``path``, so ordering does not depend on file mtimes."""

    spark: SparkSession
    folder: str

    @classmethod
    def prepare(
        cls, df: DataFrame, folder: str, num_batches: int, order_by: Sequence[str]
    ) -> "Playback":
        """Split rows into equal-sized batches by ``order_by``, integer SQL expressions that form a unique key.

        Only the keys are shuffled to find the batch boundaries; the rows are written without a shuffle.
        """
        key_cols = [f"key_{i}" for i in range(len(order_by))]
        row_count = df.count()
        boundary_positions = sorted(
            {row_count * i // num_batches + 1 for i in range(1, num_batches)}
        )
        keys_df = with_row_number(
            df.selectExpr(*order_by).toDF(*key_cols), key_cols, "place"
        )
        bounds = (
            keys_df.filter(F.col("place").isin(boundary_positions))
            .select(*key_cols)
            .collect()
        )
        key = F.array(*map(F.expr, order_by))
        batch_id = sum(
            (
                (key >= F.lit(list(bound)).cast("array<bigint>")).cast("int")
                for bound in bounds
            ),
            F.lit(0),
        )
        df.withColumn("_batch", batch_id).write.partitionBy("_batch").parquet(
            f"{folder}/waiting"
        )
        playback = cls(df.sparkSession, folder)
        files.make_folder(playback.spark, playback.path)
        return playback

    @property
    def path(self) -> str:
        """The input directory for the file stream."""
        return f"{self.folder}/played"

    def play(self, query: StreamingQuery) -> None:
        """Feed the batches to a running query one at a time, then stop the query."""
        staged_paths = files.glob_paths(
            self.spark, f"{files.escape_glob(self.folder)}/waiting/_batch=*"
        )
        try:
            for batch_id, batch_path in sorted(
                (int(path.rpartition("=")[2]), path) for path in staged_paths
            ):
                files.rename(self.spark, batch_path, f"{self.path}/batch-{batch_id}")
                # Wait twice: a trigger that started before the rename can end the first wait without seeing the batch.
                query.processAllAvailable()
                query.processAllAvailable()
        finally:
            query.stop()


def files_per_batch(df: DataFrame, num_batches: int) -> int:
    """Return a per-batch file limit that yields at least ``num_batches`` non-empty batches, or 0 if too few files."""
    return df.select("_metadata.file_path").distinct().count() // num_batches


def write_split_files(df: DataFrame, path: str, min_files: int) -> DataFrame:
    """Write at least ``min_files`` files, given enough rows, and return a DataFrame that reads them."""
    df.write.option("maxRecordsPerFile", max(df.count() // min_files, 1)).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
