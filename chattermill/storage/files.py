"""File operations using Hadoop's FileSystem API, so that paths resolve as they do in Spark."""

import re
import uuid

from pyspark.sql import SparkSession

_GLOB_CHARACTER = re.compile(r"[\\*?\[\]{},]")


def _get_jvm_class(spark: SparkSession, name: str):
    """Look up a JVM class in one Py4J call instead of one per name segment."""
    return getattr(spark._jvm, name)


def get_fs_and_path(spark: SparkSession, path: str):
    """Return the JVM ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = _get_jvm_class(spark, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that the path matches literally."""
    return _GLOB_CHARACTER.sub(r"\\\g<0>", path)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path exists and is a file."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isFile()


def is_local(spark: SparkSession, path: str) -> bool:
    """Return whether the path is on the local file system rather than a distributed store."""
    return get_fs_and_path(spark, path)[0].getUri().getScheme() == "file"


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    if not fs.mkdirs(hadoop_path):
        raise OSError(f"cannot create {path}")


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths matching a glob pattern, fetching them all from the JVM in a single call."""
    fs, hadoop_path = get_fs_and_path(spark, pattern)
    matches = _get_jvm_class(spark, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        fs.globStatus(hadoop_path)
    )
    if not matches:
        return []
    # Copy into an Object[], since Py4J requires an array's type to match the parameter type exactly.
    paths = spark.sparkContext._gateway.new_array(
        _get_jvm_class(spark, "java.lang.Object"), len(matches)
    )
    _get_jvm_class(spark, "java.lang.System").arraycopy(
        matches, 0, paths, 0, len(matches)
    )
    return sorted(
        _get_jvm_class(spark, "org.apache.commons.lang3.StringUtils")
        .join(paths, "\0")
        .split("\0")
    )


def has_glob_match(spark: SparkSession, pattern: str) -> bool:
    """Return whether any path matches a glob pattern."""
    fs, hadoop_path = get_fs_and_path(spark, pattern)
    return bool(fs.globStatus(hadoop_path))


def list_names(spark: SparkSession, folder: str, prefix: str = "") -> list[str]:
    """Return the sorted names in a directory that start with ``prefix``, excluding those Spark treats as hidden."""
    names = (
        path.rpartition("/")[2]
        for path in glob_paths(spark, escape_glob(f"{folder}/{prefix}") + "*")
    )
    return [name for name in names if not name.startswith(("_", "."))]


def size_of(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory, raising ``FileExistsError`` if the target exists."""
    fs, source_path = get_fs_and_path(spark, source)
    if exists(spark, target):
        raise FileExistsError(target)
    if not fs.rename(source_path, get_fs_and_path(spark, target)[1]):
        raise OSError(f"cannot rename {source} to {target}")


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, failing if it already exists."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file, failing if it already exists."""
    write_bytes(spark, path, text.encode())


def write_pointer(spark: SparkSession, folder: str, pointer: str, name: str) -> None:
    """Atomically set a one-line pointer file to ``name``, so that readers never see a partial write."""
    staging_path = f"{folder}/_pending-{uuid.uuid4().hex}"
    write_text(spark, staging_path, f"{name}\n")
    fs, source = get_fs_and_path(spark, staging_path)
    hadoop = spark._jvm.org.apache.hadoop.fs
    options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    options[0] = hadoop.Options.Rename.OVERWRITE
    file_context = hadoop.FileContext.getFileContext(
        fs.getUri(), spark._jsc.hadoopConfiguration()
    )
    file_context.rename(
        source, get_fs_and_path(spark, f"{folder}/{pointer}")[1], options
    )
