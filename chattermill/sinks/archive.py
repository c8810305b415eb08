"""JSON Lines archives.

A batch job writes an archive as two ``shelf`` partitions in a single pass::

    shelf=messages/bucket_name=2025-04-01-00-05/part-....txt     one message per line
    shelf=quarantine/bucket_name=2025-04-01-00-05/part-....txt   quarantined records, each with its reason

The main job's *rolling* archive is laid out for consumers that know only its root path::

    CURRENT                                           one-line pointer file naming the run to read
    run-000002-1f2e3d4c/2025-04-01-00-05/....txt      committed message files only
    _quarantine/run-000002-1f2e3d4c/2025-04-01-00-05/....txt
"""

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from os.path import commonprefix
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chattermill.functions.columns import ColumnOrName, to_column
from chattermill.functions.text import replace_line_breaks
from chattermill.sinks.shelves import MESSAGES, QUARANTINE, validity_partition
from chattermill.sources.minute_folders import read_minute_folders
from chattermill.storage import files
from chattermill.storage.commits import CommitFolder, VersionedFolder
from chattermill.storage.folders import read_lines, write_lines

MINUTE_PARTITION_COLUMNS = ("bucket_name",)
CURRENT = "CURRENT"

_MAX_CONCURRENT_RENAMES = 8
# Matches from the end of the previous match through the next brace outside a JSON string.
_NEXT_BRACE_PATTERN = r'(?s)\G(?:[^"{}]++|"(?:[^"\\]++|\\.)*+")*+[{}]'


def to_single_line_json(payload: ColumnOrName) -> Column:
    """Extract the payload's leading JSON object verbatim, except that line breaks become spaces."""

    def advance_scan(acc: Column, segment: Column) -> Column:
        depth = acc["depth"] + F.when(segment.endswith("{"), 1).otherwise(-1)
        next_state = F.struct(
            depth.alias("depth"),
            (acc["bytes"] + F.octet_length(segment)).alias("bytes"),
        )
        return F.when((acc["depth"] == 0) & (acc["bytes"] > 0), acc).otherwise(
            next_state
        )

    initial_state = F.struct(F.lit(0).alias("depth"), F.lit(0).alias("bytes"))
    byte_length = F.aggregate(
        F.regexp_extract_all(payload, F.lit(_NEXT_BRACE_PATTERN), 0),
        initial_state,
        advance_scan,
    )["bytes"]
    json_object = F.substring(to_column(payload).cast("binary"), 1, byte_length).cast(
        "string"
    )
    return replace_line_breaks(F.ltrim(json_object, F.lit(" \t\r\n")), " ")


def route_archive_lines(
    df: DataFrame, line: Column, quarantine_cols: Sequence[str]
) -> DataFrame:
    """Set ``shelf`` and ``line``. Rows with a ``reason`` are quarantined as JSON objects of ``quarantine_cols``."""
    quarantine_json = F.to_json(F.struct(*quarantine_cols))
    return df.withColumns(
        {
            "shelf": validity_partition(),
            "line": F.when(F.isnull("reason"), line).otherwise(quarantine_json),
        }
    )


@dataclass(frozen=True)
class Archive:
    """Reader for a partitioned JSON Lines archive."""

    spark: SparkSession
    path: str
    folders: Sequence[str] = MINUTE_PARTITION_COLUMNS

    def lines(self) -> DataFrame:
        """Read the messages, returning the partition columns, ``file_name`` and ``line``."""
        return self._shelf(MESSAGES)

    def lines_between(self, first: str, last: str) -> DataFrame:
        """Read messages in the top-level partitions from ``first`` to ``last`` inclusive, pruning all others."""
        partition_col = self.folders[0]
        messages_path = self.shelf_path(MESSAGES)
        candidates = files.list_names(
            self.spark, messages_path, f"{partition_col}={commonprefix([first, last])}"
        )
        partition_names = [
            name
            for name in candidates
            if first <= unquote(name.removeprefix(f"{partition_col}=")) <= last
        ]
        paths = [f"{messages_path}/{name}" for name in partition_names]
        return read_lines(self.spark, self.path, ["shelf", *self.folders], paths).drop(
            "shelf"
        )

    def quarantined(self, schema: str) -> DataFrame:
        """Read the quarantined records, returning the partition columns and the fields in ``schema``."""
        quarantine_df = self._shelf(QUARANTINE).withColumn(
            "entry", F.from_json("line", schema)
        )
        return quarantine_df.select(*self.folders, "entry.*")

    def both_shelves(self) -> DataFrame:
        """Read message and quarantine lines with their ``shelf`` column, in the format ``write_archive`` expects."""
        return read_lines(self.spark, self.path, ["shelf", *self.folders], [self.path])

    def shelf_path(self, partition: str) -> str:
        """Return the directory of the messages or quarantine partition."""
        return f"{self.path}/shelf={partition}"

    def _shelf(self, partition: str) -> DataFrame:
        return self.both_shelves().filter(F.col("shelf") == partition).drop("shelf")


class RollingArchive(Archive):
    """Archive for a single run of the main job, appended to by each micro-batch."""

    @classmethod
    def begin(cls, spark: SparkSession, root: str, run_name: str) -> "RollingArchive":
        """Create or reopen a run's archive and point the ``CURRENT`` file under ``root`` at it."""
        current_run = _read_current_run(spark, root)
        if current_run is not None and current_run not in files.list_names(
            spark, root, "run-"
        ):
            raise FileExistsError(
                f"{root}/{CURRENT} names no run of the main job, and would be overwritten"
            )
        archive = cls(spark, f"{root}/{run_name}")
        for partition in (MESSAGES, QUARANTINE):
            files.make_folder(spark, archive.shelf_path(partition))
        if current_run != run_name:
            files.write_pointer(spark, root, CURRENT, run_name)
        return archive

    def add(self, lines_df: DataFrame, label: str, compression: str) -> None:
        """Append a batch of ``shelf``, ``bucket_name`` and ``line`` rows. The write is idempotent per label.

        The batch is committed to a staging directory, then its files are renamed into their minute directories.
        If interrupted, retrying the same call moves the remaining files.
        """
        staging = CommitFolder(self.spark, self._beside("staged"))
        staging.add(
            lines_df.write.partitionBy("shelf", "bucket_name")
            .option("compression", compression)
            .text,
            label,
        )
        moves = {}
        for source in files.glob_paths(
            self.spark, files.escape_glob(f"{staging.root}/{label}") + "/*=*/*=*/part-*"
        ):
            partition, minute, file_name = (
                part.rpartition("=")[2] for part in source.split("/")[-3:]
            )
            moves[source] = f"{self.shelf_path(partition)}/{minute}/{file_name}"
        for target_dir in {target.rpartition("/")[0] for target in moves.values()}:
            files.make_folder(self.spark, target_dir)
        with ThreadPoolExecutor(_MAX_CONCURRENT_RENAMES) as pool:
            list(pool.map(lambda move: files.rename(self.spark, *move), moves.items()))

    def lines_between(self, first: str, last: str) -> DataFrame:
        """Read messages in the minute directories from ``first`` to ``last`` inclusive, pruning all others."""
        candidates = files.list_names(
            self.spark, self.path, commonprefix([first, last])
        )
        return read_minute_folders(
            self.spark,
            [f"{self.path}/{name}" for name in candidates if first <= name <= last],
        )

    def both_shelves(self) -> DataFrame:
        """Read message and quarantine lines with their ``shelf`` column, in the format ``write_archive`` expects."""
        dfs = [
            self._shelf(partition).select(F.lit(partition).alias("shelf"), "*")
            for partition in (MESSAGES, QUARANTINE)
        ]
        return DataFrame.unionByName(*dfs)

    def shelf_path(self, partition: str) -> str:
        """Return the directory of the messages or quarantine partition."""
        return self.path if partition == MESSAGES else self._beside(partition)

    def _shelf(self, partition: str) -> DataFrame:
        return read_minute_folders(self.spark, self.shelf_path(partition))

    def _beside(self, name: str) -> str:
        root, _, run_name = self.path.rpartition("/")
        return f"{root}/_{name}/{run_name}"


def write_archive(
    lines_df: DataFrame,
    root: str,
    partition_cols: Sequence[str] = MINUTE_PARTITION_COLUMNS,
) -> Archive:
    """Write a complete archive as a new version under ``root``, superseding any earlier version.

    If there is no ``shelf`` column, all rows are treated as messages. Embedded line breaks are replaced
    with tabs, which JSON allows and forbids in the same positions, so each line keeps its meaning.
    """
    versions = VersionedFolder(lines_df.sparkSession, root)
    if len(files.list_names(lines_df.sparkSession, root)) > len(versions.paths()):
        raise FileExistsError(
            f"{root} holds something other than versions of an archive, which a new one would hide"
        )
    if "shelf" not in lines_df.columns:
        lines_df = lines_df.withColumn("shelf", F.lit(MESSAGES))
    single_line_df = lines_df.withColumn("line", replace_line_breaks("line", "\t"))
    path = versions.add(
        lambda staging_path: write_lines(
            single_line_df, staging_path, ["shelf", *partition_cols]
        )
    )
    return Archive(lines_df.sparkSession, path, partition_cols)


def open_archive(
    spark: SparkSession,
    root: str,
    partition_cols: Sequence[str] = MINUTE_PARTITION_COLUMNS,
) -> Archive:
    """Open the main job's current run under ``root``, falling back to the latest version, then ``root`` itself."""
    current_run = _read_current_run(spark, root)
    return (
        RollingArchive(spark, f"{root}/{current_run}")
        if current_run
        else list_archives(spark, root, partition_cols)[-1]
    )


def list_archives(
    spark: SparkSession,
    root: str,
    partition_cols: Sequence[str] = MINUTE_PARTITION_COLUMNS,
) -> list[Archive]:
    """List all versions or runs under ``root``, oldest first, or the archive at ``root`` itself if there are none."""
    paths = [
        f"{root}/{name}"
        for name in files.list_names(spark, root)
        if name.startswith(("version-", "run-"))
    ]
    return [
        (
            RollingArchive(spark, path)
            if _is_run_dir(spark, path)
            else Archive(spark, path, partition_cols)
        )
        for path in paths or [root.rstrip("/")]
    ]


def _is_run_dir(spark: SparkSession, path: str) -> bool:
    return files.is_file(spark, f"{path.rpartition('/')[0]}/{CURRENT}")


def _read_current_run(spark: SparkSession, root: str) -> str | None:
    pointer_path = f"{root}/{CURRENT}"
    return (
        files.read_text(spark, pointer_path).strip()
        if files.exists(spark, pointer_path)
        else None
    )
