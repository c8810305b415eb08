"""Helpers for running this package's Python code in Spark tasks on Arrow batches of bounded size."""

import functools
import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chattermill.llm.kernels.arrays import counts_to_offsets, chunk_by_size, run_bounds
from chattermill.storage import files, scratch

Batches = Iterator[pa.RecordBatch]

# Sized so that intermediate arrays, which are tens of times larger than the text, still fit in the CPU cache.
_TEXT_CHUNK_BYTES = 1 << 19
_PACKAGE = Path(__file__).resolve().parents[1]
_ARCHIVE = f"{_PACKAGE.name}-tasks.zip"


def ship_package(spark: SparkSession) -> None:
    """Make the package importable on executors. No-op if it was already shipped or submitted as an archive."""
    sc = spark.sparkContext
    if not _PACKAGE.is_dir() or any(name.endswith(_ARCHIVE) for name in sc.listFiles):
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source in _PACKAGE.rglob("*.py"):
            archive.writestr(
                source.relative_to(_PACKAGE.parent).as_posix(), source.read_bytes()
            )
    path = f"{scratch.create_session_folder(spark, 'code')}/{_ARCHIVE}"
    files.write_bytes(spark, path, buffer.getvalue())
    sc.addPyFile(path)


def map_batches(
    rows: DataFrame, func: Callable[..., Batches], schema: str, **kwargs: object
) -> DataFrame:
    """Apply ``func(batches, **kwargs)`` to each partition with ``mapInArrow``."""
    ship_package(rows.sparkSession)
    return rows.mapInArrow(lambda batches: func(batches, **kwargs), schema)


def make_arrow_udf(
    spark: SparkSession,
    func: Callable[..., pa.Array],
    return_type: str,
    **kwargs: object,
) -> Callable[..., Column]:
    """Create an Arrow UDF that evaluates ``func(*arrays, **kwargs)``."""
    ship_package(spark)
    bound_func = functools.partial(func, **kwargs)
    return F.arrow_udf(lambda *arrays: bound_func(*arrays), return_type)


def iter_text_chunks(texts: pa.Array) -> Iterator[tuple[slice, list[bytes]]]:
    """Yield the row slice and values of each bounded-size chunk of a binary column. Nulls are treated as empty."""
    texts = texts.fill_null(b"")
    for start, end in chunk_by_size(
        pc.binary_length(texts).to_numpy() + 64, _TEXT_CHUNK_BYTES
    ):
        yield slice(start, end), texts[start:end].to_pylist()


def iter_batches_with_texts(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Yield batches of bounded size, each with the values of its binary ``text`` column."""
    for batch in batches:
        for row_slice, texts in iter_text_chunks(batch["text"]):
            yield batch[row_slice], texts


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch rows sorted by an integer key so that no group is split. Yield each batch with its group boundaries."""
    pending = None
    for batch in filter(len, batches):
        pending = batch if pending is None else pa.concat_batches([pending, batch])
        bounds = run_bounds(pending[key].to_numpy())[:-1]
        if bounds[-1]:
            yield pending[: bounds[-1]], bounds
            pending = pending[bounds[-1] :]
    if pending is not None:
        yield pending, np.array([0, len(pending)])


def rows_as_binary(matrix: np.ndarray) -> pa.Array:
    """Serialize each matrix row as a single binary value."""
    row_type = pa.binary(matrix.shape[1] * matrix.itemsize)
    return pa.Array.from_buffers(
        row_type, len(matrix), [None, pa.py_buffer(matrix.tobytes())]
    ).cast(pa.binary())


def binary_as_rows(values: pa.Array, dtype: type, width: int) -> np.ndarray:
    """Deserialize the output of ``rows_as_binary`` into a matrix."""
    return np.frombuffer(b"".join(values.to_pylist()), dtype).reshape(-1, width)


def to_list_array(
    values: Sequence | np.ndarray | pa.Array, counts: Sequence[int] | np.ndarray
) -> pa.Array:
    """Build an Arrow list array from flat values and the length of each list."""
    return pa.ListArray.from_arrays(counts_to_offsets(counts).astype(np.int32), values)
