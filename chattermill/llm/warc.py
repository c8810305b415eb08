"""Write web pages to WARC files (ISO 28500), and split possibly corrupt WARC files into records.

Tasks stream files directly through Arrow filesystems (mounted directories, S3, GCS, HDFS), so neither a file nor a
record has to be fully loaded into memory.
"""

import base64
import gzip
import hashlib
import io
import math
import posixpath
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from itertools import chain, groupby, starmap
from typing import BinaryIO, NamedTuple

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chattermill.llm.tasks import Batches, map_batches
from chattermill.storage import files
from chattermill.storage.scratch import materialize

_GZIP_MAGIC = b"\x1f\x8b\x08"
_WARC_MAGIC = b"WARC/1."
_BLANK_LINE = b"\r\n\r\n"
_INITIAL_READ_BYTES = 1 << 12
_MAX_READ_BYTES = 1 << 20
_HEADER_FIELD_PATTERN = re.compile(rb"\r\n([\w-]+):[ \t]*([^\r\n]*)")


class Segment(NamedTuple):
    """A byte range holding a valid record (``sound``) or corrupt data between records. ``digest`` is its SHA-256."""

    offset: int
    length: int
    digest: bytes
    sound: bool
    record_id: str | None
    url: str | None


def write_warc(
    pages: DataFrame, folder: str, crawled_at: str, pages_per_file: int = 20_000
) -> DataFrame:
    """Write ``page_id``, ``url`` and ``html`` rows as gzipped WARC to a new directory; return ``file`` and ``records``.

    ``crawled_at`` is an ISO 8601 timestamp. Every row becomes a record; null HTML is written as empty and a null URL
    as ``about:blank``. There is no shuffle: each partition writes its own files atomically, and a retried task
    produces identical output.
    """
    if files.exists(pages.sparkSession, folder):
        raise FileExistsError(folder)
    files.make_folder(pages.sparkSession, folder)
    rows = pages.selectExpr(
        "page_id",
        r"regexp_replace(coalesce(url, 'about:blank'), '[\\x00-\\x20]', '%20') AS url",
        "binary(coalesce(html, '')) AS html",
    )
    ordered = rows.sortWithinPartitions("page_id", "url", "html").withColumn(
        "part", F.spark_partition_id()
    )
    # Fully qualify the path, since tasks do not share the driver's working directory or default filesystem.
    fs, fs_path = files.get_fs_and_path(pages.sparkSession, folder)
    uri = fs.makeQualified(fs_path).toUri().toASCIIString()
    options = {"folder": uri, "date": crawled_at, "pages_per_file": pages_per_file}
    return materialize(
        map_batches(ordered, _write_files, "file string, records bigint", **options)
    )


def build_resource_record(
    record_id: uuid.UUID, url: str, date: str, html: bytes
) -> bytes:
    """Build an uncompressed WARC resource record."""
    fields = {
        "WARC-Type": "resource",
        "WARC-Record-ID": f"<{record_id.urn}>",
        "WARC-Date": date,
        "WARC-Target-URI": url,
        "WARC-Block-Digest": "sha1:"
        + base64.b32encode(hashlib.sha1(html).digest()).decode(),
        "Content-Type": "text/html",
        "Content-Length": len(html),
    }
    header = "\r\n".join(
        ["WARC/1.1", *(f"{name}: {value}" for name, value in fields.items())]
    )
    return header.encode() + _BLANK_LINE + html + _BLANK_LINE


def open_file(path: str) -> BinaryIO:
    """Open an absolute path or URI as a buffered, seekable reader."""
    fs, fs_path = FileSystem.from_uri(path)
    return io.BufferedReader(fs.open_input_file(fs_path), _MAX_READ_BYTES)


def write_file(path: str, chunks: Iterable[bytes]) -> int:
    """Write to a hidden temporary file and rename it, so task retries are safe. Return the number of chunks."""
    fs, fs_path = FileSystem.from_uri(path)
    temp_path = f"{posixpath.dirname(fs_path)}/_pending-{uuid.uuid4().hex}"
    num_chunks = 0
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=_MAX_READ_BYTES
    ) as stream:
        for chunk in chunks:
            stream.write(chunk)
            num_chunks += 1
    fs.move(temp_path, fs_path)
    return num_chunks


def scan_segments(
    file: BinaryIO, gzipped: bool, start: int = 0, stop: float = math.inf
) -> Iterator[Segment]:
    """Split a file into segments covering every byte, resuming at the next valid record after corrupt data.

    With ``start`` and ``stop``, yield only the valid records that begin in that range and any corrupt data following
    them. Corrupt data at the start of the file belongs to the first range.
    """
    size = file.seek(0, io.SEEK_END)
    marker = _GZIP_MAGIC if gzipped else _WARC_MAGIC

    def find_next_record(search_start: int, search_end: float) -> int:
        candidates = _find_marker_offsets(
            file, marker, search_start, search_end + len(marker) - 1
        )
        return next(
            (
                candidate
                for candidate in candidates
                if _read_record_at(file, candidate, gzipped)
            ),
            size,
        )

    offset = find_next_record(start, stop) if start else 0
    while offset < size:
        record = _read_record_at(file, offset, gzipped)
        if record and offset >= stop:
            return
        end, fields = record or (find_next_record(offset + 1, size), {})
        digest = hashlib.sha256()
        for chunk in _read_chunks(file, offset, end):
            digest.update(chunk)
        identifiers = fields.get("warc-record-id"), fields.get("warc-target-uri")
        yield Segment(
            offset, end - offset, digest.digest(), record is not None, *identifiers
        )
        offset = end


def _write_files(
    batches: Batches, folder: str, date: str, pages_per_file: int
) -> Batches:
    def encode_page(row_index: int, page: dict) -> bytes:
        record_id = uuid.uuid5(
            uuid.NAMESPACE_URL, f"{page['url']} {date} {page['part']} {row_index}"
        )
        return gzip.compress(
            build_resource_record(record_id, page["url"], date, page["html"]),
            compresslevel=1,
            mtime=0,
        )

    pages = enumerate(chain.from_iterable(batch.to_pylist() for batch in batches))
    for (partition_id, file_index), group in groupby(
        pages, lambda page: (page[1]["part"], page[0] // pages_per_file)
    ):
        name = f"pages-{partition_id:06d}-{file_index:04d}.warc.gz"
        yield pa.record_batch(
            {
                "file": [name],
                "records": [
                    write_file(f"{folder}/{name}", starmap(encode_page, group))
                ],
            }
        )


def _read_chunks(file: BinaryIO, start: int, end: float = math.inf) -> Iterator[bytes]:
    size = _INITIAL_READ_BYTES
    while file.seek(start) < end and (chunk := file.read(min(size, end - start))):
        yield chunk
        start = start + len(chunk)
        size = min(2 * size, _MAX_READ_BYTES)


def _find_marker_offsets(
    file: BinaryIO, marker: bytes, start: int, end: float
) -> Iterator[int]:
    overlap = b""
    for chunk in _read_chunks(file, start, end):
        yield from (
            start - len(overlap) + match.start()
            for match in re.finditer(re.escape(marker), overlap + chunk)
        )
        start, overlap = start + len(chunk), (overlap + chunk)[1 - len(marker) :]


def _read_record_at(
    file: BinaryIO, offset: int, gzipped: bool
) -> tuple[int, dict[str, str]] | None:
    """Return the end offset and header fields of the record at ``offset``, or None if no valid record starts there."""
    if not gzipped:
        record = _parse_record(_read_chunks(file, offset))
        return record and (offset + record[0], record[1])

    decompressor = zlib.decompressobj(wbits=31)

    def decompress_chunks() -> Iterator[bytes]:
        for chunk in _read_chunks(file, offset):
            while not decompressor.eof and (
                content := decompressor.decompress(chunk, _MAX_READ_BYTES)
            ):
                yield content
                chunk = decompressor.unconsumed_tail
            if decompressor.eof:
                return

    try:
        content = decompress_chunks()
        record = _parse_record(content)
        if record and all(content) and decompressor.eof:
            return file.tell() - len(decompressor.unused_data), record[1]
    except zlib.error:
        pass
    return None


def _parse_record(chunks: Iterator[bytes]) -> tuple[int, dict[str, str]] | None:
    """Return the first record's length and header fields, or None if its framing or block digest is invalid."""
    buffer = b""
    while _BLANK_LINE not in buffer:
        chunk = next(chunks, b"")
        buffer += chunk
        if (
            not chunk
            or len(buffer) > 2 * _MAX_READ_BYTES
            or not _WARC_MAGIC.startswith(buffer[: len(_WARC_MAGIC)])
        ):
            return None
    header, _, rest = buffer.partition(_BLANK_LINE)
    fields = {
        name.decode().lower(): value.decode(errors="replace").strip()
        for name, value in _HEADER_FIELD_PATTERN.findall(header)
    }
    if not re.fullmatch(r"[0-9]{1,18}", fields.get("content-length", "")):
        return None

    algorithm, _, expected_digest = (
        fields.get("warc-block-digest", "").lower().partition(":")
    )
    digest = (
        hashlib.new(algorithm)
        if algorithm in ("md5", "sha1", "sha256", "sha512")
        else None
    )
    remaining = int(fields["content-length"])
    trailer = b""
    for chunk in chain([rest], chunks):
        if digest:
            digest.update(chunk[:remaining])
        remaining, trailer = (
            max(remaining - len(chunk), 0),
            trailer + chunk[remaining : remaining + len(_BLANK_LINE)],
        )
        if len(trailer) >= len(_BLANK_LINE):
            break
    if digest and expected_digest.rstrip("=") not in (
        digest.hexdigest(),
        _base32(digest.digest()),
    ):
        return None
    length = len(header) + int(fields["content-length"]) + 2 * len(_BLANK_LINE)
    return (length, fields) if trailer.startswith(_BLANK_LINE) else None


def _base32(digest: bytes) -> str:
    return base64.b32encode(digest).decode().rstrip("=").lower()
